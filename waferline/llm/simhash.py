"""Near-duplicate documents by SimHash fingerprints.

Fingerprints: every shingle of consecutive words is hashed with XXH64; a fingerprint bit is 1
when it is set in over half of the shingles' hashes. Fingerprints that differ in few bits are
found through anchor points, the codewords of a covering code.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import materialize
from ..operators.components import connected_components
from .words import Texts, join_words, slices, texts_of, words_of

SEED = 42
_U = np.uint64
# Constants of the public XXH64 algorithm.
_P1, _P2, _P3, _P4, _P5 = (
    _U(0x9E3779B185EBCA87), _U(0xC2B2AE3D27D4EB4F), _U(0x165667B19E3779F9),
    _U(0x85EBCA77C2B2AE63), _U(0x27D4EB2F165667C5),
)


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << _U(bits)) | (x >> _U(64 - bits))


def _round(acc: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _rotate(acc + lane * _P2, 31) * _P1


def xxh64_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = SEED) -> np.ndarray:
    """XXH64 of ``data[start[i]:end[i]]`` for all i at once."""
    if not len(start):
        return np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    halves = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))
    length = (end - start).astype(np.uint64)
    at = start.copy()
    seed = _U(seed)
    h = np.full(len(start), seed + _P5)
    long = np.flatnonzero(length >= _U(32))
    if len(long):
        with np.errstate(over="ignore"):
            acc = [np.full(len(long), s) for s in (seed + _P1 + _P2, seed + _P2, seed, seed - _P1)]
        active = np.arange(len(long))
        while len(active):
            p = at[long[active]]
            for k in range(4):
                acc[k][active] = _round(acc[k][active], lanes[p + 8 * k])
            at[long[active]] += 32
            active = active[end[long[active]] - at[long[active]] >= 32]
        merged = _rotate(acc[0], 1) + _rotate(acc[1], 7) + _rotate(acc[2], 12) + _rotate(acc[3], 18)
        for a in acc:
            merged = (merged ^ _round(np.zeros_like(a), a)) * _P1 + _P4
        h[long] = merged
    h += length
    left = end - at
    for _ in range(3):
        i = np.flatnonzero(left >= 8)
        if not len(i):
            break
        h[i] = _rotate(h[i] ^ _round(np.zeros(len(i), np.uint64), lanes[at[i]]), 27) * _P1 + _P4
        at[i] += 8
        left[i] -= 8
    i = np.flatnonzero(left >= 4)
    h[i] = _rotate(h[i] ^ (halves[at[i]].astype(np.uint64) * _P1), 23) * _P2 + _P3
    at[i] += 4
    left[i] -= 4
    for _ in range(3):
        i = np.flatnonzero(left >= 1)
        h[i] = _rotate(h[i] ^ (padded[at[i]].astype(np.uint64) * _P5), 11) * _P1
        at[i] += 1
        left[i] -= 1
    h = (h ^ (h >> _U(33))) * _P2
    h = (h ^ (h >> _U(29))) * _P3
    return h ^ (h >> _U(32))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Four 16-bit counters fit in one 64-bit value, so runs of at most this many hashes are summed.
_RUN = 65_535
_COUNTER = _U(0x0001000100010001)


def majority_bits(hashes: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Per group ``hashes[first[i]:first[i] + count[i]]``, the bits set in over half of them."""
    out = np.zeros(len(first), np.uint64)
    some = np.flatnonzero(count)
    if not len(some):
        return out
    runs = -(-count[some] // _RUN)
    group = np.repeat(np.arange(len(some)), runs)
    nth = np.arange(len(group)) - np.repeat(np.cumsum(runs) - runs, runs)
    at = first[some][group] + nth * _RUN
    firsts = np.cumsum(runs) - runs
    for shift in range(16):
        sums = np.add.reduceat((hashes >> _U(shift)) & _COUNTER, at)
        for lane in range(4):
            ones = np.add.reduceat((sums >> _U(16 * lane)) & _U(0xFFFF), firsts)
            out[some] |= (2 * ones.astype(np.int64) > count[some]).astype(np.uint64) << _U(16 * lane + shift)
    return out


def fingerprints(texts: Texts, shingle_words: int = 3) -> np.ndarray:
    """The 64-bit fingerprint of every text; zero for a text without words."""
    joined = join_words(texts, words_of(texts))
    joined = Texts(_LOWER[joined.data], joined.offsets)
    words = words_of(joined)
    n_words = np.bincount(words.doc, minlength=len(texts))
    first_word = np.cumsum(n_words) - n_words
    # A text with fewer words than a shingle is hashed as one shingle.
    count = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    first = np.cumsum(count) - count
    doc = np.repeat(np.arange(len(texts)), count)
    begin = first_word[doc] + np.arange(len(doc)) - first[doc]
    last = np.minimum(begin + shingle_words, first_word[doc] + n_words[doc]) - 1
    hashes = xxh64_spans(joined.data, words.start[begin], words.end[last])
    return majority_bits(hashes, first, count)


def with_fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """One row per document: its id and its fingerprint as a signed 64-bit number."""
    def batches(parts):
        for batch in parts:
            texts = texts_of(batch.column(1))
            done = [fingerprints(part, shingle_words) for _, _, part in slices(texts)]
            found = np.concatenate(done) if done else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"]
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(batches, f"id {id_type}, fingerprint bigint")


# Anchors: the codewords of the binary Hamming code of length 31. Every 31-bit word lies within
# one bit of exactly one codeword, so the code covers the space with radius 1.
_ANCHOR_BITS = 31
_PARITY_MASKS = [sum(1 << (i - 1) for i in range(1, _ANCHOR_BITS + 1) if i >> k & 1) for k in range(5)]


def _anchor_columns(half: int) -> list[Column]:
    """The 31 low bits of one half of the fingerprint and their syndrome: the place (1 to 31)
    of the bit that differs from the covering codeword, or 0."""
    word = F.shiftrightunsigned("fingerprint", 32 * half).bitwiseAND(F.lit((1 << _ANCHOR_BITS) - 1))
    syndrome = sum(
        (F.bit_count(word.bitwiseAND(F.lit(mask))) % 2) * (1 << k) for k, mask in enumerate(_PARITY_MASKS)
    )
    return [F.lit(half).alias("half"), word.alias("word"), syndrome.cast("int").alias("place")]


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values in ``fingerprint`` that differ in at most
    ``max_bits`` bits.

    Two such values differ in at most one bit in one of their halves. There, the anchor that
    covers the first lies within radius plus one of the second. Every value is therefore copied
    to all anchors within two bits of each half, and compared there with the values that the
    anchor covers. No pair is missed, and a bucket is one of two times 2**26.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3: the anchors cover one differing bit in a half")
    halves = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(*_anchor_columns(half)) for half in (0, 1)
    ])).alias("h")).select("fingerprint", "h.*")
    bit = "shiftleft(1L, {} - 1)"
    nearest = F.expr(f"IF(place = 0, word, word ^ {bit.format('place')})")
    # Codewords two bits away flip two places whose exclusive or is the syndrome.
    second = F.expr(
        f"transform(filter(sequence(1, {_ANCHOR_BITS}), i -> (i ^ place) > i), "
        f"i -> word ^ {bit.format('i')} ^ {bit.format('(i ^ place)')})"
    )
    covered = halves.select(F.col("fingerprint").alias("x"), "half", nearest.alias("anchor"))
    copied = halves.select(
        F.col("fingerprint").alias("y"), "half",
        F.explode(F.when(F.col("place") == 0, F.array(nearest)).otherwise(F.concat(F.array(nearest), second)))
        .alias("anchor"),
    )
    near = (F.col("x") != F.col("y")) & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_bits)
    return (
        covered.join(copied, ["half", "anchor"]).where(near)
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    )


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of its group. Words are compared with A-Z in lower case.
    A text with fewer words than a shingle is one shingle. A null text or one without words has
    fingerprint zero and is linked like any other. Rows with equal fingerprints are one node,
    so large groups of copies cost no pairs. An empty table gives an empty result.
    """
    prints = materialize(with_fingerprints(docs, id_col, text_col, shingle_words))
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    member = connected_components(fingerprint_links(nodes, max_bits))
    grouped = nodes.join(member.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
