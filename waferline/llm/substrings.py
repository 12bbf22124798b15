"""Removal of word passages that earlier documents contain already."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import HASHES, answer, block_count, distinct_hashes, in_blocks, sent, with_answers
from .words import contains, join_words, slices, span_hashes, string_array, texts_of, window_hashes, words_of

# Levels start at the first length of at most this many words.
SEED_WORDS = 7


def doubling_levels(window_words: int, seed_words: int = SEED_WORDS) -> list[int]:
    """Window lengths, each at most twice the one before, up to ``window_words``."""
    levels = [window_words]
    while levels[0] > seed_words:
        levels.insert(0, -(-levels[0] // 2))
    return levels


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


class _Windows:
    """All windows of ``length`` words in a block's documents."""

    def __init__(self, rows: pa.Table, length: int, levels: list[int]):
        ids = rows.column("id").to_numpy()
        self.texts = texts_of(rows.column("text"))
        at, starts, id_parts, parts = 0, [], [], {n: [] for n in levels}
        for lo, _, part in slices(self.texts):
            words = words_of(part)
            single = span_hashes(part.data, words.start, words.end)
            first = np.arange(max(len(words) - length + 1, 0))
            whole = words.doc[first] == words.doc[first + length - 1]
            for n in levels:
                # Equal windows have the same smallest hash among the shorter ones inside them.
                parts[n].append(_sliding_minimum(window_hashes(single, n), length - n + 1)[: len(first)][whole])
            id_parts.append(ids[lo + words.doc[first[whole]]])
            starts.append(at + first[whole])
            at += len(words)
        self.first = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        self.ids = np.concatenate(id_parts) if id_parts else np.zeros(0, np.int64)
        self.values = {n: np.concatenate(p) if p else np.zeros(0, np.uint64) for n, p in parts.items()}
        self.n_words = at


def remove_repeated_windows(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = 13
) -> DataFrame:
    """Remove each word covered by a window of ``window_words`` words that also starts in a
    document with a smaller id.

    Returns the rows of ``docs`` with the kept words joined by one space as their text, and
    ``n_words`` and ``n_removed`` (these replace columns of the same names). Windows are judged
    on the input, not on what is left. Ids are integers; a null id counts as the largest, and
    rows with equal ids do not count as earlier than each other. A null text is an empty one.

    Windows grow level by level: short ones that only one document has end there, and the rest
    are extended to twice their length until they have ``window_words`` words. At the short
    levels a window is represented by the smallest hash inside it, so neighbours share one.
    """
    docs = docs.drop("n_words", "n_removed")
    count = block_count(docs, text_col)
    blocks = in_blocks(docs, id_col, text_col, count)
    levels = doubling_levels(window_words)

    def survivors(windows: _Windows, level: int, returned: np.ndarray) -> np.ndarray:
        """Windows whose hash at this level is in another document, of this block or another."""
        values = windows.values[level]
        distinct, low, high = distinct_hashes(values, windows.ids)
        return contains(distinct[low < high], values) | contains(returned, values)

    def send(rows: pa.Table, returned: np.ndarray | None, before: int | None, level: int) -> pa.Table:
        windows = _Windows(rows, window_words, [level] if before is None else [before, level])
        values, ids = windows.values[level], windows.ids
        if before is not None:
            alive = survivors(windows, before, returned)
            values, ids = values[alive], ids[alive]
        distinct, low, _ = distinct_hashes(values, ids)
        last = level == window_words
        return sent(rows.column("block")[0].as_py(), count, distinct, low if last else None)

    def cut(rows: pa.Table, earlier: np.ndarray) -> pa.Table:
        windows = _Windows(rows, window_words, [window_words])
        values = windows.values[window_words]
        distinct, low, _ = distinct_hashes(values, windows.ids)
        late = contains(earlier, values)
        if len(distinct):
            late |= windows.ids > low[np.searchsorted(distinct, values)]
        edges = np.zeros(windows.n_words + 1, np.int32)
        np.add.at(edges, windows.first[late], 1)
        np.add.at(edges, windows.first[late] + window_words, -1)
        keep = np.cumsum(edges[:-1]) == 0
        at, texts, n_words, n_removed = 0, [], [], []
        for _, _, part in slices(windows.texts):
            words = words_of(part)
            kept = keep[at : at + len(words)]
            at += len(words)
            texts.append(string_array(join_words(part, words, kept)))
            n_words.append(np.bincount(words.doc, minlength=len(part)))
            n_removed.append(np.bincount(words.doc[~kept], minlength=len(part)))
        return pa.table({
            "rest": rows.column("rest"), "text": pa.chunked_array(texts, pa.string()),
            "n_words": np.concatenate(n_words).astype(np.int64),
            "n_removed": np.concatenate(n_removed).astype(np.int64),
        })

    first = levels[0]
    hashes = blocks.groupBy("block").applyInArrow(lambda rows: send(rows, None, None, first), HASHES)
    for before, level in zip(levels, levels[1:]):
        step = lambda rows, returned, before=before, level=level: send(rows, returned, before, level)
        hashes = with_answers(blocks, answer(hashes, earlier_only=False), step, HASHES)
    rest_type = blocks.schema["rest"].dataType.simpleString()
    done = with_answers(
        blocks, answer(hashes, earlier_only=True), cut,
        f"rest {rest_type}, text string, n_words bigint, n_removed bigint",
    )
    columns = [F.col("text").alias(c) if c == text_col else F.col(f"rest.`{c}`") for c in docs.columns]
    return done.select(*columns, "n_words", "n_removed")
