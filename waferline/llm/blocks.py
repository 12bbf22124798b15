"""Documents dealt into blocks that exchange hashes instead of texts.

Finding what many documents share needs every hash of a text to meet its equals. A block of
documents sends each of its distinct hashes once to the bucket that the hash belongs to, and
the bucket answers with the hashes that other blocks have too. So a passage that a third of all
documents contain arrives once per block, not once per document. The texts themselves are
shuffled once, by block; Spark reuses that exchange each time the answers come back to them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text in one block; a task holds one block at a time.
BLOCK_BYTES = 8_000_000
# A null id counts as the largest one.
LAST_ID = 2**63 - 1

HASHES = "bucket int, block int, hashes binary, ids binary"
ANSWERS = "block int, hashes binary"


def block_count(docs: DataFrame, text_col: str, block_bytes: int = BLOCK_BYTES) -> int:
    """Enough blocks that the average one has ``block_bytes`` of text, and one per shuffle partition."""
    total = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // block_bytes))


def in_blocks(docs: DataFrame, id_col: str, text_col: str, blocks: int) -> DataFrame:
    """Columns ``block``, ``id``, ``text`` and ``rest`` (a struct of the other columns)."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID))
    return docs.select(
        F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block"), key.alias("id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), F.struct(*rest).alias("rest"),
    )


def distinct_hashes(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes in order, with the smallest and the largest id that each one has."""
    if not len(hashes):
        return hashes, ids, ids
    order = np.argsort(hashes)
    hashes, ids = hashes[order], ids[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    return hashes[first], np.minimum.reduceat(ids, first), np.maximum.reduceat(ids, first)


def sent(block: int, buckets: int, hashes: np.ndarray, ids: np.ndarray | None = None) -> pa.Table:
    """One row per bucket with the block's hashes for it; ``hashes`` are distinct and sorted."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(edges))
    parts = [(int(b), slice(edges[b], edges[b + 1])) for b in used]
    return pa.table({
        "bucket": pa.array([b for b, _ in parts], pa.int32()),
        "block": pa.array([block] * len(parts), pa.int32()),
        "hashes": pa.array([hashes[s].tobytes() for _, s in parts], pa.binary()),
        "ids": pa.array([b"" if ids is None else ids[s].tobytes() for _, s in parts], pa.binary()),
    })


def received(answers: pa.Table) -> np.ndarray:
    """All hashes that the buckets returned to a block, sorted."""
    parts = [np.frombuffer(x, np.uint64) for x in answers.column("hashes").to_pylist() if x]
    return np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def answer(hashes: DataFrame, earlier_only: bool) -> DataFrame:
    """For each block, which of its hashes another block has too.

    With ``earlier_only``, only those that another block has in a document with a smaller id
    than any of the block's own.
    """
    def respond(rows: pa.Table) -> pa.Table:
        blocks = rows.column("block").to_numpy()
        parts = [np.frombuffer(x, np.uint64) for x in rows.column("hashes").to_pylist()]
        sizes = np.array([len(x) for x in parts])
        values = np.concatenate(parts)
        order = np.argsort(values)
        ranked = values[order]
        fresh = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        group, first = np.cumsum(fresh) - 1, np.flatnonzero(fresh)
        marked = np.zeros(len(values), bool)
        if earlier_only:
            ids = np.concatenate([np.frombuffer(x, np.int64) for x in rows.column("ids").to_pylist()])[order]
            marked[order] = ids > np.minimum.reduceat(ids, first)[group]
        else:
            marked[order] = np.diff(np.append(first, len(ranked)))[group] > 1
        ends = np.cumsum(sizes)
        found = [values[e - n : e][marked[e - n : e]] for e, n in zip(ends, sizes)]
        return pa.table({
            "block": pa.array(blocks, pa.int32()),
            "hashes": pa.array([x.tobytes() for x in found], pa.binary()),
        })

    return hashes.groupBy("bucket").applyInArrow(respond, ANSWERS)


def with_answers(
    blocks: DataFrame, answers: DataFrame, work: Callable[[pa.Table, np.ndarray], pa.Table], schema: str
) -> DataFrame:
    """Run ``work(documents of a block, hashes returned to it)`` for every block."""
    def together(rows: pa.Table, returned: pa.Table) -> pa.Table:
        return work(rows, received(returned))

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(together, schema)
