"""Exact duplicate documents by radix partitioning from the first byte on."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_path

# Bytes compared in the first pass, next to the length; each later pass compares 64 times as many.
FIRST_BYTES = 64
_GROWTH = 64


def normalised(text: str | Column) -> Column:
    """The text with every run of white space as one space; null as empty."""
    return F.coalesce(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), F.lit(""))


def _stored(rows: DataFrame) -> DataFrame:
    """The rows from Parquet files in the shared folder, where text takes less room than in a checkpoint."""
    path = f"{shared_path(rows.sparkSession, 'exact_duplicates')}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return a["id"].eqNullSafe(b["row_id"]) & (a["tag"] == b["row_tag"])


def _split(rows: DataFrame) -> DataFrame:
    """Split every group by ``digits``; returns the rows of groups of two or more.

    A group is named by the smallest id in it, and by a hash of that row's text in case an id
    comes twice. The hash only names groups; membership is decided by the bytes themselves. The
    groups are stored before they meet the rows, so Spark knows their size and can divide the
    rows of a large group among tasks.
    """
    keys = [c for c in rows.columns if c not in ("id", "tag")]
    name = F.struct(F.col("id").isNull().alias("no_id"), "id", "tag")
    groups = _stored(
        rows.groupBy(*keys).agg(F.min(name).alias("next"), F.count("*").alias("size")).where("size > 1")
    )
    return _stored(
        rows.join(groups, keys)
        .select(F.col("id").alias("row_id"), F.col("tag").alias("row_tag"), "length", F.col("next").alias("group"), "size")
        .distinct()
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents are equal after white space is normalised, and which one of them stays.

    Returns one row per row of ``docs``: the id, ``keep_id`` (the smallest id among its equals),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Groups are split by length and then by successive bytes. A document that is alone leaves at
    once, so most texts are only compared up to their first bytes; equal documents go on until
    their texts end. The bytes are compared themselves; the SHA-256 is an output. A null text
    counts as empty, a null id as the largest. Rows that repeat an id and its text share one
    fate. An empty table gives an empty result.
    """
    every = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col).cast("string")).alias("text"))
    tagged = every.withColumns({"tag": F.xxhash64("text"), "length": F.octet_length("text")})
    digits = "substring(cast(text as binary), {}, {}) as digits"
    done, width = FIRST_BYTES, FIRST_BYTES * _GROWTH
    groups = _split(tagged.selectExpr("id", "tag", "length", digits.format(1, done)))
    ended = [groups.where(F.col("length") <= done)]
    live = groups.where(F.col("length") > done)
    while not live.isEmpty():
        # Only the bytes of this pass move, and only those of rows that still have equals are stored.
        # The join is the same at every size, so disk and time grow with the texts.
        longer = tagged.where(F.col("length") > done).selectExpr("id", "tag", digits.format(done + 1, width)).hint("merge")
        groups = _split(_stored(longer.join(live, _same_row(longer, live)).select("id", "tag", "group", "length", "digits")))
        done, width = done + width, width * _GROWTH
        ended.append(groups.where(F.col("length") <= done))
        live = groups.where(F.col("length") > done)
    found = ended[0]
    for part in ended[1:]:
        found = found.unionByName(part)
    rows = tagged.select("id", "tag", F.sha2("text", 256).alias("text_sha256"))
    keep = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("group.id"))
    return rows.join(found, _same_row(rows, found), "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"),
        "text_sha256",
    )
