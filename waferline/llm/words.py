"""Vectorised access to the words of many documents at once.

A column of texts arrives as one Arrow buffer of UTF-8 bytes with one offset per document. The
functions here find, hash and cut the words of all those documents with NumPy, so no Python
code runs per word. A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Text handled at a time; the NumPy arrays of one slice take about 40 times as much memory.
SLICE_BYTES = 500_000

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_U = np.uint64
_BYTE_VALUES = np.random.default_rng(20_011).integers(0, 2**64, 256, dtype=np.uint64) | _U(1)
_BYTE_BASE = _U(0x9E3779B97F4A7C15)
_WORD_BASE = _U(0xD6E8FEB86659FD93)
# Masks that keep the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


@dataclass
class Texts:
    """Documents as one byte array; document i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The bytes of a string column without copying them; nulls count as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(raw[at[0] : at[-1]], at - at[0])


def slices(texts: Texts, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Consecutive documents of at most ``max_bytes`` together (a longer one comes alone)."""
    lo = 0
    while lo < len(texts):
        hi = int(np.searchsorted(texts.offsets, texts.offsets[lo] + max_bytes, "right")) - 1
        hi = min(max(hi, lo + 1), len(texts))
        a, b = texts.offsets[lo], texts.offsets[hi]
        yield lo, hi, Texts(texts.data[a:b], texts.offsets[lo : hi + 1] - a)
        lo = hi


def string_array(texts: Texts) -> pa.Array:
    """The documents as an Arrow string column."""
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(np.ascontiguousarray(texts.offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(texts.data)),
    ).cast(pa.string())


@dataclass
class Words:
    """First byte, end byte and document of every word, in text order."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray

    def __len__(self) -> int:
        return len(self.start)


def words_of(texts: Texts) -> Words:
    inside = ~IS_SPACE[texts.data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    # A document's first and last byte end a word even without white space between documents.
    cuts = texts.offsets[1:-1]
    cuts = cuts[cuts < len(inside)]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = texts.offsets[1:-1]
    ends = ends[ends > 0] - 1
    last[ends] = inside[ends]
    start = np.flatnonzero(first)
    return Words(start, np.flatnonzero(last) + 1, np.searchsorted(texts.offsets, start, "right") - 1)


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span.

    Every eight bytes are scrambled with their place before they are added up, so that no pattern in
    a text makes the sums of different spans equal.
    """
    if not len(start):
        return np.zeros(0, np.uint64)
    length = (end - start).astype(np.int64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    parts = np.maximum((length + 7) >> 3, 1)
    if parts.max() == 1:
        total = scramble((eights[start] & _FIRST_BYTES[length]) + _WORD_BASE)
    else:
        first = np.cumsum(parts) - parts
        nth = np.arange(int(parts.sum())) - np.repeat(first, parts)
        left = np.minimum(np.repeat(length, parts) - 8 * nth, 8)
        eight = eights[np.repeat(start, parts) + 8 * nth] & _FIRST_BYTES[left]
        total = np.add.reduceat(scramble(eight + (nth + 1).astype(np.uint64) * _WORD_BASE), first)
    return scramble(total + length.astype(np.uint64) * _BYTE_BASE)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, length):
        out *= _WORD_BASE
        out += words[k : n + k]
    return scramble(out)


def join_words(texts: Texts, words: Words, keep: np.ndarray | None = None) -> Texts:
    """The kept words of each document joined by one space."""
    if keep is None:
        keep = np.ones(len(words), bool)
    start, end, doc = words.start[keep], words.end[keep], words.doc[keep]
    followed = np.zeros(len(doc), bool)
    followed[:-1] = doc[1:] == doc[:-1]
    length = end - start
    edges = np.zeros(len(texts.data) + 1, np.int8)
    edges[start] = 1
    edges[end] -= 1
    chosen = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    data = texts.data
    if followed.any():
        # White space follows every word that is not its document's last one.
        data = data.copy()
        data[end[followed]] = 32
        chosen[end[followed]] = True
    sizes = np.bincount(doc, weights=length + followed, minlength=len(texts)).astype(np.int64)
    return Texts(data[chosen], np.concatenate([[0], np.cumsum(sizes)]))


def contains(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of the wanted values are among the sorted ones."""
    if not len(sorted_values):
        return np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return sorted_values[at] == wanted


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` bytes, built from runs of half the length."""
    if length > len(data):
        return np.zeros(0, np.uint64)
    out, done = _BYTE_VALUES[data], 1
    for bit in bin(length)[3:]:
        power = _U(pow(int(_BYTE_BASE), done, 2**64))
        out = out[: len(out) - done] * power + out[done:]
        done *= 2
        if bit == "1":
            out = out[:-1] * _BYTE_BASE + _BYTE_VALUES[data[done : done + len(out) - 1]]
            done += 1
    return out
