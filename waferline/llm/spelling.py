"""Spelling variants: words one letter apart, the rare ones led to their frequent form.

Two words are near if they differ by exactly one inserted, deleted or replaced code point. Such
a difference leaves one half of a word untouched. So each word is looked up twice in a pair of
FM-indexes, one over the words and one over the reversed words: one half is matched exactly and
the search goes on across the other half with one error allowed. Each step only narrows an
interval of suffix ranks, however many words share it.

Words meet where they share the half that is matched exactly. Those halves are dealt into
buckets, and each bucket has its own index. A half that very many words share is split over
several buckets, and the words to look up are sent to all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import materialize

# Words indexed together on average, and the most that one shared half brings into one bucket.
BUCKET_WORDS = 30_000
HALF_WORDS = 60_000
# Latin letters, as in the words of European languages.
LETTERS = r"A-Za-zÀ-ÿ"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_FOUND = "word string, n bigint, n_near bigint, near string, near_n bigint"


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_letters: int = 1) -> DataFrame:
    """One row per maximal run of Latin letters in a text: the document's id and ``word``.

    Only A-Z are lower-cased. Shorter runs than ``least_letters`` are left out; a null text has none.
    """
    runs = docs.select(F.col(id_col), F.explode(F.split(F.col(text_col), f"[^{LETTERS}]+")).alias("word"))
    runs = runs.where(F.length("word") >= max(least_letters, 1))
    return runs.withColumn("word", F.translate("word", _UPPER, _UPPER.lower()))


class _Index:
    """Suffix ranks of a set of words, for matching from the last letter to the first."""

    def __init__(self, letters: np.ndarray, start: np.ndarray, size: np.ndarray, symbols: int):
        # Every word is followed by an end mark, 0.
        ends = np.cumsum(size + 1) - 1
        text = np.zeros(int(ends[-1]) + 1, np.int64)
        word = np.repeat(np.arange(len(size)), size)
        text[np.arange(len(word)) + word] = letters[_spans(start, size)]
        end = np.repeat(ends, size + 1)
        # Suffixes are ordered by 1, 2, 4, ... letters until nothing changes; equal ones keep their order.
        rank, known, step = text, 0, 1
        while True:
            pair = rank * (len(text) + 1) + rank[np.minimum(np.arange(len(text)) + step, end)]
            distinct, rank = np.unique(pair, return_inverse=True)
            if len(distinct) == known:
                break
            known, step = len(distinct), 2 * step
        order = np.argsort(rank, kind="stable")
        before = np.concatenate([[0], text[:-1]])[order]
        self.words = np.searchsorted(ends, order[before == 0])
        # For every symbol: one bit per suffix that it precedes, and running counts by 64 suffixes.
        blocks = len(text) // 64 + 1
        padded = np.full(blocks * 64, -1, np.int64)
        padded[: len(text)] = before
        self.bits = np.empty((symbols + 1, blocks), np.uint64)
        for c in range(symbols + 1):
            self.bits[c] = np.packbits(padded == c, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(self.bits).astype(np.int64)
        smaller = np.concatenate([[0], np.cumsum(counts.sum(1))[:-1]])
        self.counts = (np.cumsum(counts, axis=1) - counts + smaller[:, None]).ravel()
        self.bits, self.blocks = self.bits.ravel(), blocks
        self.ended = len(size)

    def extend(self, symbol: np.ndarray | int, rank: np.ndarray) -> np.ndarray:
        """Where an interval's edge moves when the symbol is put before its suffixes."""
        at = symbol * self.blocks + (rank >> 6)
        below = (np.uint64(1) << (rank & 63).astype(np.uint64)) - np.uint64(1)
        return self.counts[at] + np.bitwise_count(self.bits[at] & below)


def _spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)


def _one_error(
    index: _Index, letters: np.ndarray, end: np.ndarray, size: np.ndarray, exact: np.ndarray, symbols: int, reverse: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (looked-up word, indexed word) with one letter replaced by a larger one, or deleted.

    The last ``exact`` letters match. The other word of a pair finds the smaller letter or the
    insertion, so that each pair comes once. Of equal letters side by side, only the first one in
    the unreversed word counts as deleted.
    """
    def narrowed(who, low, high):
        some = high > low
        return who[some], low[some], high[some]

    none = np.zeros(0, np.int64)
    who = np.arange(len(size))
    low, high = np.zeros(len(size), np.int64), np.full(len(size), index.ended)
    tried = (none, none, none)
    found = []
    for j in range(int(size.max(initial=0))):
        on = size[who] > j
        who, low, high = who[on], low[on], high[on]
        letter = letters[end[who] - 1 - j]
        parts = []
        if len(tried[0]):
            next_letter = letters[end[tried[0]] - 1 - j]
            parts.append(narrowed(tried[0], index.extend(next_letter, tried[1]), index.extend(next_letter, tried[2])))
        free = np.flatnonzero(j >= exact[who])
        if len(free):
            w, a, lo, hi = who[free], letter[free], low[free], high[free]
            if reverse:
                first = letters[end[w] - j] != a if j else np.ones(len(w), bool)
            else:
                last = size[w] == j + 1
                first = last | (letters[end[w] - 2 - j + last] != a)
            parts.append((w[first], lo[first], hi[first]))
            for c in range(2, symbols + 1):
                less = np.flatnonzero(a < c)
                if len(less):
                    parts.append(narrowed(w[less], index.extend(c, lo[less]), index.extend(c, hi[less])))
        who, low, high = narrowed(who, index.extend(letter, low), index.extend(letter, high))
        if parts:
            tried = tuple(np.concatenate(column) for column in zip(*parts))
            done = size[tried[0]] == j + 1
            # A whole word matches where the end mark of another word, or nothing, comes before it.
            w, lo, hi = (column[done] for column in tried)
            lo, hi = index.extend(0, lo), index.extend(0, hi)
            found.append((w[hi > lo], index.words[lo[hi > lo]]))
            tried = tuple(column[~done] for column in tried)
    if not found:
        return none, none
    return tuple(np.concatenate(column) for column in zip(*found))


def _near_words(rows: pa.Table) -> pa.Table:
    """For the words of a bucket: how many near words it has for them, and the most frequent one."""
    rows = rows.combine_chunks().sort_by("word")
    words, n = rows.column("word").combine_chunks(), rows.column("n").to_numpy()
    looked_up, indexed = rows.column("looked_up").to_numpy(), rows.column("indexed").to_numpy()
    reverse = bool(rows.column("side")[0].as_py())
    # A word that came with two halves is one word.
    fresh = np.ones(len(words), bool)
    if len(words) > 1:
        fresh[1:] = pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    heads = np.flatnonzero(fresh)
    words, n = words.take(pa.array(heads)), n[heads]
    looked_up, indexed = np.logical_or.reduceat(looked_up, heads), np.logical_or.reduceat(indexed, heads)
    size = pc.utf8_length(words).to_numpy().astype(np.int64)
    code_points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    alphabet, letters = np.unique(code_points, return_inverse=True)
    letters, symbols = letters + 1, len(alphabet)
    end = np.cumsum(size)
    if reverse:
        letters = letters[np.repeat(end + end - size - 1, size) - np.arange(len(letters))]
    some, ask = np.flatnonzero(indexed), np.flatnonzero(looked_up)
    pair = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(some) and len(ask):
        index = _Index(letters, (end - size)[some], size[some], symbols)
        exact = (size[ask] + 1) // 2 if reverse else size[ask] // 2
        a, b = _one_error(index, letters, end[ask], size[ask], exact, symbols, reverse)
        pair = ask[a], some[b]
    one, other = np.concatenate(pair), np.concatenate(pair[::-1])
    # The words are sorted, so of equally frequent ones the first is the smallest.
    order = np.lexsort((other, -n[other], one))
    one, other = one[order], other[order]
    first = np.flatnonzero(np.diff(one, prepend=-1))
    n_near = np.bincount(one, minlength=len(words))
    best = np.full(len(words), -1)
    best[one[first]] = other[first]
    out = np.flatnonzero(looked_up & indexed | (n_near > 0))
    near = pa.array(best[out], mask=best[out] < 0)
    return pa.table({
        "word": words.take(pa.array(out)), "n": n[out], "n_near": n_near[out].astype(np.int64),
        "near": words.take(near), "near_n": pa.array(n[best[out]], mask=best[out] < 0),
    })


def _halves(size: Column) -> Column:
    """The halves by which a word is looked up or found: from its end (side 0) or start (side 1)."""
    def half(side: int, letters: Column, looked_up: bool) -> Column:
        part = F.substring("word", F.lit(1), letters) if side else F.substring("word", -letters, letters)
        return F.struct(F.lit(side).alias("side"), part.alias("half"), F.lit(looked_up).alias("looked_up"))

    whole = lambda x: x.cast("int")
    short, long = whole(F.floor(size / 2)), whole(F.floor((size + 1) / 2))
    # A word is also found by words that are one letter longer.
    also = F.when(size % 2 == 1, half(0, long, False)).otherwise(half(1, whole(size / 2 + 1), False))
    return F.array(half(0, short, True), half(1, long, True), also)


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last word that a chain of forms leads to."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = materialize(roots.join(onward, "root", "left"))
        if step.where("further is not null").isEmpty():
            return roots
        roots = step.select("word", F.coalesce("further", "root").alias("root"))


def spelling_forms(
    words: DataFrame, word_col: str = "word", least_letters: int = 7, least_count: int = 2, ratio: int = 10
) -> DataFrame:
    """Lead each word to the frequent word that it is a variant of.

    ``words`` has one row per occurrence. Words of at least ``least_letters`` code points and
    ``least_count`` occurrences are compared. Returns one row for each of them: ``word``, its
    ``form`` (the most frequent near word, the smallest of equals, if that one has at least
    ``ratio`` times the word's occurrences), ``root`` (where following the forms ends; the word
    itself if it has none), ``n`` occurrences, ``n_near`` near words, and ``form_n``, the form's
    occurrences. Null words do not count, and other columns are ignored. An empty table gives none.
    """
    if ratio < 2 or least_letters < 2:
        raise ValueError("ratio and least_letters must be at least 2")
    word = F.col(word_col).cast("string")
    counted = words.select(word.alias("word")).where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialize(counted.where(F.col("n") >= least_count))
    halves = vocabulary.select("word", "n", F.inline(_halves(F.length("word"))))
    shared = halves.groupBy("side", "half").agg(F.count("*").alias("sharing"))
    # At most one such half for every HALF_WORDS rows, so this table is small beside the words.
    crowded = shared.where(F.col("sharing") > HALF_WORDS).select(
        "side", "half", F.ceil(F.col("sharing") / HALF_WORDS).cast("int").alias("parts")
    )
    halves = halves.join(F.broadcast(crowded), ["side", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    sent = F.when(F.col("looked_up"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own))
    dealt = halves.withColumn("own", own).withColumn("part", F.explode(sent))
    buckets = max(1, 3 * vocabulary.count() // (2 * BUCKET_WORDS))
    # Each part of a crowded half is a bucket of its own: a word that is looked up in several
    # buckets must not find another one twice.
    alone = F.when(F.col("parts") > 1, F.struct("half", "part"))
    bucket = F.when(alone.isNull(), F.pmod(F.xxhash64("half"), F.lit(buckets)))
    dealt = dealt.select(
        bucket.alias("bucket"), alone.alias("alone"), "side", "word", "n", "looked_up",
        (F.col("part") == F.col("own")).alias("indexed"),
    )
    found = dealt.groupBy("side", "bucket", "alone").applyInArrow(_near_words, _FOUND)
    best = F.min(F.when(F.col("near").isNotNull(), F.struct(-F.col("near_n"), "near")))
    summed = found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    leads = -F.col("best.col1") >= ratio * F.col("n")
    forms = materialize(summed.select(
        "word", "n", "n_near", F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.col1")).alias("form_n"),
    ))
    roots = _roots(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
