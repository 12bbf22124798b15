"""Removal of byte strings that earlier documents contain already, by suffix arrays.

Suffixes are sorted with a difference cover: those at two of every three places are named by
their first three symbols, the names are sorted in the same way, and the remaining suffixes are
merged in. Neighbours in the sorted order are then compared by their first bytes.

One suffix array over a whole corpus would need many times its size on disk. Equal strings hold
equal anchors, though: the smallest hash among the shorter strings inside them. So stretches of
text meet in the bucket of their anchor, each bucket sorts its own suffixes, and stretches whose
anchor no other document has are left out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import HASHES, answer, block_count, distinct_hashes, in_blocks, sent, with_answers
from .words import Texts, contains, scramble, slices, string_hashes, texts_of

_U = np.uint64
# Anchors are strings of this many bytes, or half the wanted length if that is less.
ANCHOR_BYTES = 20
# Strings that start next to each other and share an anchor travel as one stretch.
STRETCH = 32
# Text whose stretches are looked for at a time; its arrays stay in a processor's own cache.
_SLICE_BYTES = 60_000

# Text whose suffixes are sorted together, as far as anchors allow.
SORT_BYTES = 250_000

_STRETCHES = "bucket int, block int, bytes binary, counts binary, ids binary, shares binary"
_LATE = "block int, hashes binary, masks binary"


def _order(key: np.ndarray) -> np.ndarray:
    """Places of the values in ascending order."""
    bits = len(key).bit_length()
    if int(key.max(initial=0)).bit_length() + bits > 63:
        return np.argsort(key)
    # Values that carry their own place sort several times faster than places.
    return np.sort((key << bits) | np.arange(len(key))) & ((1 << bits) - 1)


def _names(key: np.ndarray) -> np.ndarray:
    """Numbers from 1 in the order of the values, equal for equal values."""
    order = _order(key)
    ranked = key[order]
    names = np.empty(len(key), np.int64)
    names[order] = np.cumsum(np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(key)])
    return names


def _joined(*columns: np.ndarray) -> np.ndarray:
    """One number per row that orders rows as the columns do, equal for equal rows."""
    key, place = columns[0], len(columns[0]).bit_length()
    for column in columns[1:]:
        bits = int(column.max(initial=0)).bit_length()
        if int(key.max(initial=0)).bit_length() + bits + place > 63:
            key = _names(key)
        key = (key << bits) | column
    return key


def suffix_order(text: np.ndarray, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Starts of the wanted suffixes (or all), sorted by at least their first ``depth`` symbols."""
    n = len(text)
    t = np.concatenate([text.astype(np.int64) + 1, np.zeros(3, np.int64)])
    if wanted is None:
        wanted = np.ones(n, bool)
    if depth <= 3 or n < 3:
        place = np.flatnonzero(wanted)
        return place[_order(_joined(t[place], t[place + 1], t[place + 2]))]
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    names = _names(_joined(t[sample], t[sample + 1], t[sample + 2]))
    # The merge looks up the ranks of the wanted suffixes and of the two that follow each.
    needed = np.zeros(n + 2, bool)
    for k in range(3):
        needed[k : n + k] |= wanted
    if names.max() < len(names):
        order = suffix_order(names, -(-depth // 3), needed[sample])
    else:
        order = _order(names)
    # Suffixes that are equal up to the depth may come in any order.
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(order) + 1)
    sampled = sample[order]
    sampled = sampled[sampled < n]
    sampled = sampled[wanted[sampled]]
    zeros = 3 * np.flatnonzero(wanted[::3])
    # A suffix at a place divisible by three is its first symbol and a sampled suffix.
    bits = len(order).bit_length()
    short = lambda at: (t[at] << bits) | rank[at + 1]
    zeros = zeros[_order(short(zeros))]
    first, second = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    both = np.concatenate([second, zeros])
    long = _joined(t[both], t[both + 1], rank[both + 2])
    at = np.searchsorted(short(first), short(zeros)) + np.searchsorted(long[: len(second)], long[len(second) :])
    return np.insert(sampled, at, zeros)


def _equal_neighbours(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes share their first ``length`` bytes with the one sorted before them."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))
    same = np.ones(max(len(order) - 1, 0), bool)
    for offset in [*range(0, length - 8, 8), max(length - 8, 0)]:
        lane = lanes[order + offset]
        if length < 8:
            lane = lane & _U((1 << (8 * length)) - 1)
        same &= lane[1:] == lane[:-1]
    return same


@dataclass
class _Stretches:
    """Runs of up to 32 strings that start side by side and share an anchor.

    ``start`` is the first byte in the block, ``count`` the number of strings, ``anchor`` and
    ``hashes`` identify the anchor and the bytes, ``ids`` the document.
    """

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    hashes: np.ndarray
    ids: np.ndarray


def _anchor_bytes(length: int) -> int:
    return min(ANCHOR_BYTES, -(-length // 2))


def _stretch_hashes(short: np.ndarray, start: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all bytes of each stretch, from the hashes of the anchor-sized strings that cover it."""
    step = _anchor_bytes(length)
    last = count + (length - 1 - step)
    total = count.astype(np.uint64)
    for offset in range(0, STRETCH + length - 1, step):
        total = (total ^ (total >> _U(29))) * _U(0x9E3779B97F4A7C15) + short[start + np.minimum(offset, last)]
    return scramble(total)


def _stretches(texts: Texts, ids: np.ndarray, length: int) -> _Stretches:
    anchor_bytes = _anchor_bytes(length)
    width, found, at = length - anchor_bytes + 1, [], 0
    for lo, _, part in slices(texts, _SLICE_BYTES):
        n = len(part.data) - length + 1
        if n > 0:
            short = string_hashes(part.data, anchor_bytes)
            least, done = short, 1
            while done < width:
                step = min(done, width - done)
                least = np.minimum(least[: len(least) - step], least[step:])
                done += step
            # Strings that reach into the next document do not count.
            ends = np.zeros(n + 1, np.int32)
            cuts = part.offsets[1:-1]
            np.add.at(ends, np.clip(cuts - length + 1, 0, n), 1)
            np.add.at(ends, np.clip(cuts, 0, n), -1)
            valid = np.cumsum(ends[:-1], dtype=np.int32) == 0
            new = valid.copy()
            new[1:] &= ~valid[:-1] | (least[1:] != least[:-1])
            stop = valid.copy()
            stop[:-1] &= ~valid[1:] | new[1:]
            start, end = np.flatnonzero(new), np.flatnonzero(stop) + 1
            pieces = -(-(end - start) // STRETCH)
            nth = np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.repeat(start, pieces) + nth * STRETCH
            count = np.minimum(np.repeat(end, pieces) - start, STRETCH)
            doc = np.searchsorted(part.offsets, start, "right") - 1
            # Smallest hashes are small numbers; scrambled, they spread evenly over the buckets.
            found.append((
                start + at, count, scramble(least[start]), _stretch_hashes(short, start, count, length), ids[lo + doc],
            ))
        at += len(part.data)
    if not found:
        none = np.zeros(0, np.int64)
        return _Stretches(none, none, none.astype(np.uint64), none.astype(np.uint64), none)
    return _Stretches(*(np.concatenate(c) for c in zip(*found)))


def _spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)


def _late_strings(
    text: np.ndarray, counts: np.ndarray, ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each stretch its hash, and one bit per string that a document with a smaller id has too."""
    size = counts + length - 1
    start = np.cumsum(size) - size
    hashes = _stretch_hashes(string_hashes(text, _anchor_bytes(length)), start, counts, length)
    # Equal stretches of several blocks are sorted once.
    _, example, which = np.unique(hashes, return_index=True, return_inverse=True)
    first_id = np.full(len(example), 2**63 - 1)
    np.minimum.at(first_id, which, ids)
    short = text[_spans(start[example], size[example])]
    size_, count_ = size[example], counts[example]
    begin = np.cumsum(size_) - size_
    strings = _spans(begin, count_)
    wanted = np.zeros(len(short), bool)
    wanted[strings] = True
    earliest_of = np.zeros(len(short), np.int64)
    earliest_of[strings] = np.repeat(first_id, count_)
    order = suffix_order(short, length, wanted)
    first = np.flatnonzero(np.concatenate([[True], ~_equal_neighbours(short, order, length)]))
    least = np.empty(len(short), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(earliest_of[order], first), np.diff(np.append(first, len(order))))
    # One bit for each string of each stretch that came in.
    own = _spans(begin[which], counts)
    row = np.repeat(np.arange(len(counts)), counts)
    late = (least[own] < ids[row]).astype(np.uint32) << (own - begin[which][row]).astype(np.uint32)
    return hashes, np.bitwise_or.reduceat(late, np.cumsum(counts) - counts)


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50
) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts in a document
    with a smaller id.

    Returns the rows of ``docs`` with ``kept`` (the remaining UTF-8 bytes, concatenated) in
    place of the text, and ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs);
    these replace columns of the same names. Strings never cross documents and are judged on the
    input. Ids are integers; a null id counts as the largest, and rows with equal ids do not
    count as earlier than each other. A null text is an empty one.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    count = block_count(docs, text_col)
    blocks = in_blocks(docs, id_col, text_col, count)

    def of_block(rows: pa.Table) -> tuple[Texts, _Stretches]:
        texts = texts_of(rows.column("text"))
        return texts, _stretches(texts, rows.column("id").to_numpy(), length)

    def send_anchors(rows: pa.Table) -> pa.Table:
        _, found = of_block(rows)
        return sent(rows.column("block")[0].as_py(), count, np.unique(found.anchor))

    def send_stretches(rows: pa.Table, returned: np.ndarray) -> pa.Table:
        texts, found = of_block(rows)
        anchors, low, high = distinct_hashes(found.anchor, found.ids)
        shared = contains(anchors[low < high], found.anchor) | contains(returned, found.anchor)
        at = np.flatnonzero(shared)
        # Of equal stretches in the block, the one in the earliest document goes.
        at = at[np.lexsort((found.ids[at], found.hashes[at]))]
        at = at[np.concatenate([[True], np.diff(found.hashes[at].view(np.int64)) != 0])] if len(at) else at
        place = (found.anchor[at] >> _U(32)) * _U(count)
        order = np.argsort(place, kind="stable")
        at, place = at[order], place[order]
        # The share of a bucket that an anchor falls into lets it be sorted part by part.
        bucket, share = (place >> _U(32)).astype(np.int64), (place >> _U(24)).astype(np.uint8)
        edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(at) else [0]
        out = {name: [] for name in ("bucket", "block", "bytes", "counts", "ids", "shares")}
        block = rows.column("block")[0].as_py()
        for a, b in zip(edges[:-1], edges[1:]):
            part = at[a:b]
            out["bucket"].append(int(bucket[a]))
            out["block"].append(block)
            out["bytes"].append(texts.data[_spans(found.start[part], found.count[part] + length - 1)].tobytes())
            out["counts"].append(found.count[part].astype(np.uint8).tobytes())
            out["ids"].append(found.ids[part].tobytes())
            out["shares"].append(share[a:b].tobytes())
        kinds = (pa.int32(), pa.int32(), *[pa.binary()] * 4)
        return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(out.items(), kinds)})

    def sort_suffixes(rows: pa.Table) -> pa.Table:
        """For each block, its stretches with strings that an earlier document has."""
        join = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in rows.column(name).to_pylist()])
        text, counts, ids = join("bytes", np.uint8), join("counts", np.uint8).astype(np.int64), join("ids", np.int64)
        block = np.repeat(rows.column("block").to_numpy(), [len(x) for x in rows.column("counts").to_pylist()])
        size = counts + length - 1
        start = np.cumsum(size) - size
        share = join("shares", np.uint8)
        total = np.bincount(share, weights=size, minlength=256)
        part = ((np.cumsum(total) - total) // SORT_BYTES)[share]
        hashes, masks = np.zeros(len(counts), np.uint64), np.zeros(len(counts), np.uint32)
        for p in np.unique(part):
            mine = np.flatnonzero(part == p)
            hashes[mine], masks[mine] = _late_strings(
                text[_spans(start[mine], size[mine])], counts[mine], ids[mine], length
            )
        out = {"block": [], "hashes": [], "masks": []}
        for b in np.unique(block):
            mine = (block == b) & (masks > 0)
            out["block"].append(int(b))
            out["hashes"].append(hashes[mine].tobytes())
            out["masks"].append(masks[mine].tobytes())
        return pa.table({"block": pa.array(out["block"], pa.int32()), "hashes": out["hashes"], "masks": out["masks"]})

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        texts, found = of_block(rows)
        masks = np.zeros(len(found.start), np.uint32)
        returned = np.concatenate([np.frombuffer(x, np.uint64) for x in answers.column("hashes").to_pylist()] or [np.zeros(0, np.uint64)])
        if len(returned):
            order = np.argsort(returned)
            returned = returned[order]
            given = np.concatenate([np.frombuffer(x, np.uint32) for x in answers.column("masks").to_pylist()])[order]
            at = np.minimum(np.searchsorted(returned, found.hashes), len(returned) - 1)
            masks = np.where(returned[at] == found.hashes, given[at], masks)
        if len(found.start):
            distinct, low, _ = distinct_hashes(found.hashes, found.ids)
            masks[found.ids > low[np.searchsorted(distinct, found.hashes)]] = 0xFFFFFFFF
        some = np.flatnonzero(masks)
        own = _spans(found.start[some], found.count[some])
        row = np.repeat(some, found.count[some])
        own = own[masks[row] >> (own - found.start[row]).astype(np.uint32) & 1 == 1]
        edges = np.zeros(len(texts.data) + 1, np.int32)
        edges[own] += 1
        edges[own + length] -= 1
        gone = np.cumsum(edges[:-1], dtype=np.int32) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        heads = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        begins[heads] = gone[heads]
        total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[texts.offsets])
        removed = total(gone)
        size = np.diff(texts.offsets)
        kept = pa.Array.from_buffers(pa.large_binary(), len(size), [
            None, pa.py_buffer(np.concatenate([[0], np.cumsum(size - removed)]).astype(np.int64)),
            pa.py_buffer(texts.data[~gone]),
        ]).cast(pa.binary())
        return pa.table({"rest": rows.column("rest"), "kept": kept, "n_bytes": size, "n_removed": removed, "n_spans": total(begins)})

    anchors = blocks.groupBy("block").applyInArrow(send_anchors, HASHES)
    stretches = with_answers(blocks, answer(anchors, earlier_only=False), send_stretches, _STRETCHES)
    late = stretches.groupBy("bucket").applyInArrow(sort_suffixes, _LATE)
    rest = blocks.schema["rest"].dataType.simpleString()
    done = blocks.groupBy("block").cogroup(late.groupBy("block")).applyInArrow(
        cut, f"rest {rest}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    )
    columns = [F.col(f"rest.`{c}`") for c in docs.columns if c != text_col]
    return done.select(*columns, "kept", "n_bytes", "n_removed", "n_spans")
