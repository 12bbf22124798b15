"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. Its result is written as
Parquet and read again as the next stage's ``docs``, so a stage can be run again alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.catalog import read_table
from waferline.llm.exact import exact_duplicates
from waferline.llm.packing import pack, token_pieces
from waferline.llm.quality import score_quality, train_quality
from waferline.llm.queries import PAGE_METADATA, tokenizer_file
from waferline.llm.simhash import simhash_groups
from waferline.llm.substrings import remove_repeated_windows
from waferline.session import shared_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = train_quality(docs, read_table(spark, folder, "labels"), PAGE_METADATA)
    return score_quality(docs, model).where("kept").select(*docs.columns)


def _with_row_ids(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with an id of its own for every row, and the name of its column.

    That is ``doc_id`` where it does so. Otherwise rows with equal ids are numbered, and null ids
    come last; the numbers are stored, so a task that runs again finds the same ones.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs, "doc_id"
    name = f"row_{uuid.uuid4().hex}"
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("number"))
    numbered = docs.withColumn(name, row)
    path = f"{shared_path(docs.sparkSession, 'numbered_documents')}/{name}"
    numbered.write.parquet(path)
    return docs.sparkSession.read.schema(numbered.schema).parquet(path), name


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts, also where ids repeat or are null."""
    rows, row = _with_row_ids(docs)
    copies = exact_duplicates(rows, row).where("not kept").select(row)
    return rows.join(copies, row, "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with linked SimHash fingerprints, also where ids repeat or are null."""
    rows, row = _with_row_ids(docs)
    near = simhash_groups(rows, row, shingle_words=3, max_bits=3).where(F.col(row) != F.col("component_id")).select(row)
    return rows.join(near, row, "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 13 or more words that an earlier document has."""
    cut = remove_repeated_windows(docs, window_words=13)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 2048 tokens."""
    return pack(token_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    base = f"{shared_path(spark, 'corpus_pipeline', folder)}/{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        path = f"{base}/stage{k}"
        done = stage(spark, docs, folder)
        done.write.parquet(path)
        docs = spark.read.schema(done.schema).parquet(path)
    return docs
