"""Packing of documents into training sequences of fixed length.

How documents combine depends only on their lengths. The driver therefore sees one count per
length, finds patterns of a few lengths that fill a sequence, and decides how often to repeat
each. Executors then give every document its place in the repeated patterns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import materialize
from .encoding import load_encoder
from .words import texts_of

SEQUENCE_TOKENS = 2048
PATTERNS_PER_LENGTH = 12
_FIT_STEPS = 300


def token_pieces(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
    end_id: int = 0, max_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """The token ids of every document, cut where a document is longer than ``max_tokens``.

    Columns: the id, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). ``end_id`` follows each document, so
    a null or empty text is one piece of one id.
    """
    def batches(parts):
        encoder = load_encoder(tokenizer_file)
        for batch in parts:
            at = 0
            for ids, sizes in encoder.encode(texts_of(batch.column(1))):
                ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
                sizes = sizes + 1
                pieces = -(-sizes // max_tokens)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * max_tokens
                length = np.minimum(sizes[doc] - start, max_tokens)
                ends = np.cumsum(length)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(at + doc)), pa.array(piece, pa.int32()), pa.array(start),
                    pa.array(length),
                    pa.Array.from_buffers(pa.large_binary(), len(doc), [
                        None, pa.py_buffer(np.concatenate([[0], ends * 4])), pa.py_buffer(ids),
                    ]).cast(pa.binary()),
                ], names=["id", "piece", "start", "length", "ids"])
                at += len(sizes)

    id_type = docs.schema[id_col].dataType.simpleString()
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    pieces = chosen.mapInArrow(batches, f"id {id_type}, piece int, start bigint, length bigint, ids binary")
    return pieces.withColumnRenamed("id", id_col)


@dataclass
class Plan:
    """Repeated patterns: ``lengths[i]`` side by side fill ``repeats[i]`` sequences."""

    lengths: list[tuple[int, ...]] = field(default_factory=list)
    repeats: list[int] = field(default_factory=list)

    def slots(self) -> dict[str, np.ndarray]:
        """Where the documents of each length go: those ranked from ``rank`` on fill one slot of
        sequence ``sequence``, ``sequence + 1``, ... at ``offset``. Sorted by length and rank."""
        used: dict[int, int] = {}
        rows, sequence = [], 0
        for lengths, times in zip(self.lengths, self.repeats):
            offset = 0
            for length in lengths:
                rank = used.get(length, 0)
                rows.append((length, rank, sequence, offset))
                used[length] = rank + times
                offset += length
            sequence += times
        table = np.array(sorted(rows), np.int64).reshape(-1, 4)
        return dict(zip(("length", "rank", "sequence", "offset"), table.T))


def _fill(left: np.ndarray, room: int, tries: int = 48) -> list[int]:
    """Lengths that still have documents and fill ``room`` well: the best of pairs that start
    with one of the largest lengths, or single largest ones in turn."""
    chosen: list[int] = []
    left = left[: room + 1].copy()
    while room > 0:
        open_lengths = np.flatnonzero(left[: room + 1])
        if not len(open_lengths):
            break
        largest = int(open_lengths[-1])
        if largest == room:
            return [*chosen, largest]
        first = open_lengths[::-1][:tries]
        partner = room - first
        exact = first[(left[partner] > 0) & ((partner != first) | (left[partner] > 1))]
        if len(exact):
            return [*chosen, int(exact[0]), int(room - exact[0])]
        chosen.append(largest)
        left[largest] -= 1
        room -= largest
    return chosen


def _candidates(counts: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """Patterns of up to four lengths that fill a sequence exactly."""
    present = np.flatnonzero(counts)
    share = counts[present] / counts[present].sum() if len(present) else []
    rng = np.random.default_rng(0)
    found = {(int(n), capacity - int(n)) for n in present if n < capacity and counts[capacity - n]}
    if len(present) and counts[capacity]:
        found.add((capacity,))
    for parts in (3, 4):
        # Frequent lengths are drawn more often; the last part is what fills the sequence.
        drawn = rng.choice(present, (len(present) * PATTERNS_PER_LENGTH, parts - 2), p=share) if len(present) else []
        base = np.repeat(present, PATTERNS_PER_LENGTH)
        last = capacity - base - np.sum(drawn, axis=1) if len(present) else np.zeros(0, int)
        for k in np.flatnonzero(last > 0):
            if counts[last[k]]:
                found.add((int(base[k]), *map(int, drawn[k]), int(last[k])))
    return sorted({tuple(sorted(p, reverse=True)) for p in found})


def _fit(patterns: list[tuple[int, ...]], counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares: repeats whose lengths add up to the histogram.

    Projected gradient steps with momentum; each length weighs as the inverse of its count.
    """
    sizes = np.array([len(p) for p in patterns])
    column = np.repeat(np.arange(len(patterns)), sizes)
    length = np.concatenate([np.array(p) for p in patterns])
    weight = 1 / np.maximum(counts, 1)
    load = np.bincount(length, minlength=len(counts))
    # A bound on the largest eigenvalue keeps every step stable.
    step = 1 / (np.max(load * weight) * sizes.max())
    repeats = ahead = np.zeros(len(patterns))
    for k in range(_FIT_STEPS):
        residual = (np.bincount(length, ahead[column], len(counts)) - counts) * weight
        after = np.maximum(ahead - step * np.bincount(column, residual[length], len(patterns)), 0)
        ahead = after + k / (k + 3) * (after - repeats)
        repeats = after
    return repeats


def plan_packing(counts: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> Plan:
    """Patterns for documents of which ``counts[n]`` have length n, for n up to ``capacity``."""
    left = np.asarray(counts, np.int64).copy()
    plan = Plan()

    def use(pattern: tuple[int, ...], times: int) -> None:
        lengths, each = np.unique(pattern, return_counts=True)
        times = int(min(times, np.min(left[lengths] // each)))
        if times > 0:
            left[lengths] -= times * each
            plan.lengths.append(pattern)
            plan.repeats.append(times)

    patterns = _candidates(left, capacity)
    if patterns:
        repeats = np.floor(_fit(patterns, left)).astype(np.int64)
        for k in np.flatnonzero(repeats):
            use(patterns[k], int(repeats[k]))
    # What rounding left over: the largest length with its best filling, as often as it lasts.
    while left.any():
        largest = int(np.flatnonzero(left)[-1])
        left[largest] -= 1
        filling = _fill(left, capacity - largest)
        left[largest] += 1
        use((largest, *filling), int(left[largest]))
    return plan


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: places in as few sequences of ``capacity`` as can be found.

    ``pieces`` has one row per piece, its length from 1 to ``capacity``; other lengths are an
    error. Within a sequence, pieces follow each other without gaps. Equal rows each get a place
    of their own, and columns named like the new ones are replaced. An empty table gives an
    empty result. Only one count per length reaches the driver.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = materialize(pieces.withColumns({
        "_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id(), "_n": F.col(length_col).cast("long"),
    }))
    by_part = rows.groupBy("_part", "_n").agg(F.count("*").alias("_count"))
    histogram = {r["_n"]: r["total"] for r in by_part.groupBy("_n").agg(F.sum("_count").alias("total")).collect()}
    if any(n is None or not 1 <= n <= capacity for n in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    slots = plan_packing(counts, capacity).slots()

    # The rank of a row among all rows of its length: those of earlier partitions come first.
    before = Window.partitionBy("_n").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_part.select("_part", "_n", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_part", "_n").orderBy("_row")
    ranked = rows.withColumn("_nth", F.row_number().over(within) - 1).join(starts, ["_part", "_n"])
    ranked = ranked.select(*pieces.columns, "_n", (F.col("_start") + F.col("_nth")).alias("_rank"))

    def place(batches):
        span = int(counts.max()) + 1
        keys = slots["length"] * span + slots["rank"]
        for batch in batches:
            length, rank = (batch.column(k).to_numpy() for k in (batch.num_columns - 2, batch.num_columns - 1))
            slot = np.searchsorted(keys, length * span + rank, "right") - 1
            sequence = slots["sequence"][slot] + rank - slots["rank"][slot] if len(slot) else slot
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(sequence, pa.int64()), pa.array(slots["offset"][slot] if len(slot) else slot, pa.int64())],
                names=[*batch.schema.names[:-2], "sequence_id", "offset"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")
