"""Token ids in compact files, compressed by a grammar.

Re-Pair: frequent pairs of neighbouring symbols become new symbols, again and again until no pair
is frequent.
A file row is a block of documents with its own rules. It keeps how many ids each symbol stands
for and where each document's symbols are, so one document can be decoded without the others.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import join_small
from .encoding import load_encoder, ranges
from .words import texts_of

# A pair must occur this often in a block to become a rule.
LEAST_COUNT = 16
_BUCKET_BITS = 20


@dataclass
class Grammar:
    """Symbol ``first_rule + i`` stands for the pair ``rules[i]`` and for ``sizes[i]`` ids."""

    first_rule: int
    rules: np.ndarray
    sizes: np.ndarray

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that the symbols stand for."""
        size = np.concatenate([np.ones(self.first_rule, np.int64), self.sizes])
        # Every symbol that occurs is expanded once, and its ids are copied to all its places.
        occurs = np.zeros(len(size), bool)
        occurs[symbols] = True
        ids = np.flatnonzero(occurs)
        first = np.zeros(len(size), np.int64)
        first[ids] = np.cumsum(size[ids]) - size[ids]
        while (rule := ids >= self.first_rule).any():
            at = np.cumsum(1 + rule) - 1 - rule
            out = np.empty(len(ids) + int(rule.sum()), np.int64)
            out[at] = ids
            pairs = self.rules[ids[rule] - self.first_rule]
            out[at[rule]], out[at[rule] + 1] = pairs[:, 0], pairs[:, 1]
            ids = out
        return ids.astype(np.uint32)[ranges(first[symbols], size[symbols])]


def _sorted(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two columns of small numbers, in the order of the first and then of the second."""
    bits = int(second.max(initial=0)).bit_length()
    if int(first.max(initial=0)).bit_length() + bits > 63:
        order = np.lexsort((second, first))
        return first[order], second[order]
    # Both fit into one number, and sorting numbers is much faster than sorting places by them.
    both = np.sort(first.astype(np.int64) << bits | second)
    return both >> bits, both & ((1 << bits) - 1)


def compress(ids: np.ndarray, starts: np.ndarray) -> tuple[Grammar, np.ndarray, np.ndarray]:
    """The grammar, the symbols, and where each document's symbols start.

    ``starts`` are the places of the documents' first ids; no rule crosses them. Each round
    replaces all frequent pairs from left to right; the last one leaves no frequent pair. No
    occurrence of a replaced pair is left, so after the first round only pairs with a symbol of the
    round before can be frequent.
    """
    symbols, starts = ids.astype(np.int32), starts.astype(np.int64)
    first_rule = int(symbols.max(initial=0)) + 1
    sizes = np.ones(first_rule, np.int64)
    rules = [np.zeros((0, 2), np.int64)]
    latest = 0
    while len(symbols) > 1:
        fresh = symbols >= latest
        fresh = fresh[:-1] | fresh[1:]
        fresh[starts[1:] - 1] = False
        place = np.flatnonzero(fresh)
        width = len(sizes).bit_length()
        pairs = symbols[place].astype(np.int64) << width | symbols[place + 1]
        # Rare pairs fall away by a coarse count; what is left is counted exactly.
        bucket = (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
        often = np.flatnonzero((np.bincount(bucket, minlength=1 << _BUCKET_BITS) >= LEAST_COUNT)[bucket])
        pairs, place = _sorted(pairs[often], place[often])
        edges = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1], [True]]))
        count = np.diff(edges) if len(pairs) else np.zeros(0, np.int64)
        chosen = np.flatnonzero(count >= LEAST_COUNT)
        if not len(chosen):
            break
        found, latest = pairs[edges[chosen]], len(sizes)
        place, symbol = _sorted(place[np.repeat(count >= LEAST_COUNT, count)], np.repeat(np.arange(len(chosen)) + latest, count[chosen]))
        # Of overlapping pairs, every second one in a run is taken.
        run = np.concatenate([[True], np.diff(place) > 1])
        nth = np.arange(len(place)) - np.flatnonzero(run)[np.cumsum(run) - 1]
        place, symbol = place[nth % 2 == 0], symbol[nth % 2 == 0]
        symbols[place] = symbol
        keep = np.ones(len(symbols), bool)
        keep[place + 1] = False
        symbols = symbols[keep]
        starts = starts - np.searchsorted(place, starts)
        new = np.column_stack([found >> width, found & ((1 << width) - 1)])
        rules.append(new)
        sizes = np.concatenate([sizes, sizes[new].sum(1)])
    return Grammar(first_rule, np.concatenate(rules), sizes[first_rule:]), symbols, starts


def _to_bytes(symbols: np.ndarray) -> tuple[int, bytes]:
    """The symbols in 2, 3 or 4 bytes each. Of three, all lowest bytes come first and all highest
    ones, which are nearly alike, last."""
    width = 2 if symbols.max() < 1 << 16 else 3 if symbols.max() < 1 << 24 else 4
    if width != 3:
        return width, symbols.astype(f"<u{width}").tobytes()
    return width, symbols.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].T.tobytes()


def _from_bytes(width: int, raw: bytes) -> np.ndarray:
    if width != 3:
        return np.frombuffer(raw, f"<u{width}")
    low, middle, high = np.frombuffer(raw, np.uint8).reshape(3, -1).astype(np.uint32)
    return low | middle << 8 | high << 16


_BLOCK = ("first_id bigint, last_id bigint, ids binary, n_tokens binary, tokens_before bigint, tokens bigint, first_rule int, symbol_bytes int, rules binary, "
          "rule_sizes binary, symbols binary, symbol_starts binary")


def write_token_files(
    docs: DataFrame, tokenizer_file: str, path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2,
) -> None:
    """Encode every document, append ``end_id``, and write the ids in ascending order of the
    documents' integer ids.

    A null text is an empty one, a null id comes last, and rows with equal ids all stay. The
    files are Parquet, so any storage that Spark writes to can hold them, and a lost task is
    simply written again.
    """
    def blocks(batches):
        encoder = load_encoder(tokenizer_file)
        before = 0
        for batch in batches:
            doc_ids, at = batch.column(0).to_numpy(), 0
            for ids, sizes in encoder.encode(texts_of(batch.column(1))):
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                sizes = sizes + 1
                grammar, symbols, starts = compress(ids, np.cumsum(sizes) - sizes)
                width, packed = _to_bytes(symbols)
                yield pa.RecordBatch.from_pylist([{
                    "first_id": int(doc_ids[at]), "last_id": int(doc_ids[at + len(sizes) - 1]),
                    "ids": doc_ids[at : at + len(sizes)].astype("<i8").tobytes(),
                    "n_tokens": sizes.astype("<u4").tobytes(), "tokens_before": before, "tokens": len(ids),
                    "first_rule": grammar.first_rule, "symbol_bytes": width,
                    "rules": grammar.rules.astype("<u4").tobytes(), "rule_sizes": grammar.sizes.astype("<u4").tobytes(),
                    "symbols": packed, "symbol_starts": starts.astype("<u4").tobytes(),
                }], schema=_ARROW_BLOCK)
                at += len(sizes)
                before += len(ids)

    key = F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("id")
    ordered = docs.select(key, F.col(text_col).cast("string").alias("text")).orderBy("id")
    ordered.mapInArrow(blocks, _BLOCK).withColumn("part", F.spark_partition_id()).write.parquet(path, compression="zstd")


_ARROW_BLOCK = pa.schema([
    (name, {"binary": pa.binary(), "bigint": pa.int64(), "int": pa.int32()}[kind])
    for name, kind in (field.split() for field in _BLOCK.split(", "))
])


def read_token_files(spark: SparkSession, path: str, doc_ids: Collection[int] | None = None) -> DataFrame:
    """Decode the files: per document its id, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    With ``doc_ids``, only these documents are decoded: blocks without them are left out, and of
    the others only the symbols of these documents are expanded.
    """
    wanted = None if doc_ids is None else np.unique(np.array(list(doc_ids), np.int64))

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = np.frombuffer(row["ids"], "<i8")
                chosen = np.ones(len(found), bool) if wanted is None else np.isin(found, wanted)
                if not chosen.any():
                    continue
                grammar = Grammar(
                    row["first_rule"], np.frombuffer(row["rules"], "<u4").reshape(-1, 2).astype(np.int64),
                    np.frombuffer(row["rule_sizes"], "<u4"),
                )
                symbols = _from_bytes(row["symbol_bytes"], row["symbols"])
                if not chosen.all():
                    starts = np.frombuffer(row["symbol_starts"], "<u4").astype(np.int64)
                    symbols = symbols[np.repeat(chosen, np.diff(starts, append=len(symbols)))]
                ids = grammar.expand(symbols).astype("<u4")
                n = np.frombuffer(row["n_tokens"], "<u4").astype(np.int64)
                start = (row["tokens_before"] + np.cumsum(n) - n)[chosen]
                n = n[chosen]
                ends = np.cumsum(n)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(n), row["part"]), pa.int32()), pa.array(found[chosen]), pa.array(start), pa.array(n),
                    pa.Array.from_buffers(pa.large_binary(), len(n), [
                        None, pa.py_buffer(np.concatenate([[0], ends * 4])), pa.py_buffer(ids),
                    ]).cast(pa.binary()),
                ], names=["part", "id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(_BLOCK + ", part int").parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))
    if wanted is not None:
        # Ids ascend from block to block, so the files' statistics already rule most blocks out.
        least, most = (int(wanted[0]), int(wanted[-1])) if len(wanted) else (1, 0)
        blocks = blocks.where((F.col("last_id") >= least) & (F.col("first_id") <= most))
    decoded = blocks.mapInArrow(decode, "part int, id bigint, start bigint, n_tokens bigint, ids binary")
    return join_small(decoded, starts, "part").select(
        "id", (F.col("part_start") + F.col("start")).alias("start"), "n_tokens", "ids"
    )
