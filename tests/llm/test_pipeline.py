"""The stages of the corpus pipeline on small documents made up for the tests."""

import os

import numpy as np
import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCS).repartition(4)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_repeated_and_null_ids_lose_no_text(spark, stage):
    other = "quite different words that nobody else has written down here today"
    rows = [(1, "a b c d"), (2, "a b c d"), (2, "only here"), (3, other), (3, other), (None, "a b c d"), (None, "x y"), (None, "x y"), (4, None)]
    docs = frame(spark, rows)
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "x y"), (1, "a b c d"), (2, "only here"), (3, other), (4, "")]
    assert stage(spark, docs.where("doc_id < 0"), "").count() == 0


def test_whole_pipeline(spark, scratch):
    rng = np.random.default_rng(8)
    prose = lambda n: " ".join(f"word{k}" for k in rng.integers(0, 3_000, n))
    rows = [(i, prose(80)) for i in range(40)]
    rows += [(100 + i, rows[i][1]) for i in range(5)] + [(200, None), (201, "")]
    frame(spark, rows).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(os.path.join(scratch, "labels.parquet"))
    pieces = corpus_pipeline.run(spark, scratch).collect()
    # Without labels all documents are good; copies go, and one of the two texts without words stays.
    assert sorted({r.doc_id for r in pieces}) == [*range(40), 200]


def test_pipeline_without_documents(spark, scratch):
    frame(spark, [(1, "a")]).where("doc_id < 0").write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(os.path.join(scratch, "labels.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
