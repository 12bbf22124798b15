"""SentencePiece encoding with merge dropout, and decoding.

Byte-pair encoding joins neighbouring symbols in the order of their scores. With dropout, some
of the joins are skipped, so a model sees the same words cut in different ways. A hash of the
seed, the document's id and the word's place decides which, so every occurrence of a word is cut
on its own, a rerun gives the same ids, and another seed gives others.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Collection
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .encoding import TextEncoder, ranges
from .words import Texts, contains, scramble, slices, texts_of

SPACE = "▁"  # how the vocabulary writes a space
# A piece with more joins than this seldom meets the same skips twice.
_FEW_JOINS = 40
# Pieces with no more symbols than this (at most 64) are joined many at a time.
_FEW_SYMBOLS = 64
_SYMBOLS_AT_ONCE = 1 << 17
_NEVER = 1 << 24  # later than the turn of any join
# Bytes encoded and ids decoded at a time; the arrays for them take many times as much memory.
_BYTES_AT_ONCE = 1_500_000
_IDS_AT_ONCE = 300_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary:
    """The pieces of a SentencePiece model of merge type with byte fallback."""

    def __init__(self, file: str):
        model = SentencePieceProcessor(model_file=file)
        n = model.get_piece_size()
        self.ids: dict[str, int] = {}
        self.order: dict[str, float] = {}
        self.byte_ids = [0] * 256
        spelled = []
        # Two bytes side by side in some piece: a text cannot be cut between them.
        self.joined = np.zeros((256, 256), bool)
        for i in range(n):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:-1], 16)] = i
                spelled.append(bytes([int(piece[3:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                spelled.append(b"")
            else:
                self.ids[piece] = i
                self.order[piece] = -model.get_score(i)
                spelled.append(piece.replace(SPACE, " ").encode())
                raw = np.frombuffer(spelled[-1], np.uint8)
                self.joined[raw[:-1], raw[1:]] = True
        self.joined[:, 0x80:0xC0] = True  # the inner bytes of a character
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.sizes = np.array([len(s) for s in spelled])
        self.starts = np.cumsum(self.sizes) - self.sizes
        # To join many pieces at a time: the ids of characters, and what two ids join to and in which turn.
        self.char_ids = np.full(0x110000, -1, np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
        self.char_ids[ord(" ")], self.char_ids[ord(SPACE)] = self.char_ids[ord(SPACE)], -1
        pairs = {2**63 - 1: -1}  # stands for all pairs that join to nothing
        for piece, i in self.ids.items():
            for k in range(1, len(piece)):
                left, right = self.ids.get(piece[:k]), self.ids.get(piece[k:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        self.pairs, self.pair_ids = np.array(sorted(pairs.items()), np.int64).T.copy()
        turns = np.unique([self.order[model.id_to_piece(i)] for i in self.pair_ids[:-1].tolist()], return_inverse=True)[1]
        self.pair_turns = np.append(turns, _NEVER).astype(np.int32)

    def encode(self, text: str, skips: Collection[int] = ()) -> tuple[list[int], int]:
        """The ids of ``text``, and how many joins came up. ``skips`` are the numbers of those
        that are left out, counted from 0 in the order in which they come up."""
        # A character that looks like the space sign is spelled in bytes and joins with nothing.
        symbols = [SPACE if c == " " else "\0" + c if c == SPACE else c for c in text]
        joins = self._join(symbols, skips)
        out = [self.ids.get(s) for s in symbols if s]
        if None in out:
            out = []
            for s in filter(None, symbols):
                known = self.ids.get(s)
                out.extend([self.byte_ids[b] for b in s.lstrip("\0").encode() or b"\0"] if known is None else [known])
        return out, joins

    def _join(self, symbols: list[str], skips: Collection[int]) -> int:
        """Join symbols in place; what has become part of another one is left empty."""
        n, order, joins = len(symbols), self.order, 0
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            piece = symbols[left] + symbols[right]
            score = order.get(piece)
            if score is not None:
                heapq.heappush(agenda, (score, left, right, piece))

        for i in range(n - 1):
            offer(i, i + 1)
        while agenda:
            _, left, right, piece = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != piece or after[left] != right:
                continue
            joins += 1
            if joins - 1 in skips:
                continue
            symbols[left], symbols[right] = piece, ""
            after[left] = after[right]
            if after[right] < n:
                before[after[right]] = left
                offer(left, after[right])
            if before[left] >= 0:
                offer(before[left], left)
        return joins

    def encode_all(
        self, data: np.ndarray, start: np.ndarray, end: np.ndarray, skips: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of many pieces in a row, how many each has, and how many joins came up in each.
        ``skips`` has a row for each piece."""
        text = data[ranges(start, end - start)]
        characters = np.frombuffer(text.tobytes().decode().encode("utf-32-le"), "<i4")
        symbols = self.char_ids[characters]
        symbols = np.where(symbols < 0, -2 - characters, symbols)  # unknown ones join with nothing
        first = np.cumsum(end - start) - (end - start)
        length = np.add.reduceat((text & 0xC0) != 0x80, first, dtype=np.int64) if len(first) else first
        at = np.cumsum(length) - length
        few = length <= _FEW_SYMBOLS
        rows = np.flatnonzero(few)
        rows, done = rows[np.argsort(length[rows], kind="stable")], []
        while len(rows):
            # Pieces of similar lengths, one in each column.
            most = 2 * int(length[rows[0]])
            alike = int(np.searchsorted(length[rows], most, "right"))
            some, rows = np.split(rows, [min(alike, _SYMBOLS_AT_ONCE // most)])
            table = np.full((int(length[some[-1]]) + 1, len(some)), -1, np.int32)
            column = np.repeat(np.arange(len(some)), length[some])
            table[ranges(np.zeros(len(some), np.int64), length[some]), column] = symbols[ranges(at[some], length[some])]
            joins = self._join_columns(table, skips[some])
            done.append((some, table.T[table.T != -1], (table != -1).sum(0), joins))
        for k in np.flatnonzero(~few):
            ids, joins = self.encode(data[start[k] : end[k]].tobytes().decode(), skips[k].tolist())
            done.append(([k], ids, [len(ids)], [joins]))
        if not done:
            return np.zeros(0, np.uint32), length, length
        order, ids, count, joins = (np.concatenate(part) for part in zip(*done))
        unknown = ids < 0
        if unknown.any():
            characters = -2 - ids[unknown]
            size = np.ones(len(ids), np.int64)
            size[unknown] += np.searchsorted([0x80, 0x800, 0x10000], characters, "right")
            spelled = characters.astype("<i4").tobytes().decode("utf-32-le").encode()
            ids, unknown = np.repeat(ids, size), np.repeat(unknown, size)
            ids[unknown] = np.array(self.byte_ids)[np.frombuffer(spelled, np.uint8)]
            count = np.add.reduceat(size, np.cumsum(count) - count)
        place = np.argsort(order)
        return ids.astype(np.uint32)[ranges((np.cumsum(count) - count)[place], count[place])], count[place], joins[place]

    def _join_columns(self, symbols: np.ndarray, skips: np.ndarray) -> np.ndarray:
        """Join the symbols of each column in place, and return the numbers of joins that came up.
        What has become part of another symbol is -1, as is the last row, which stands for both ends."""
        def offer(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            pair = left.astype(np.int64) << 32 | right
            found = np.searchsorted(self.pairs, pair)
            found[self.pairs[found] != pair] = -1
            return self.pair_ids[found], self.pair_turns[found]

        rows, columns = symbols.shape
        after = np.repeat(np.arange(1, rows + 1)[:, None], columns, 1)
        before = after - 2
        joined, turn = np.full_like(symbols, -1), np.full_like(symbols, _NEVER << 6)
        joined[:-1], turns = offer(symbols[:-1], symbols[1:])
        # The first turn is the leftmost of equal ones, so it also says where the pair is.
        turn[:-1] = turns << 6 | np.arange(rows - 1, dtype=np.int32)[:, None]
        joins, live = np.zeros(columns, np.int64), np.arange(columns)  # the columns that ``turn`` still has
        while len(live):
            best = turn.min(0)
            busy = np.flatnonzero(best < _NEVER << 6)
            if 2 * len(busy) <= len(live):
                turn, live, best, busy = turn[:, busy], live[busy], best[busy], np.arange(len(busy))
            at, column = best[busy] & 63, live[busy]
            turn[at, busy] = _NEVER << 6
            made = (skips[column] != joins[column, None]).all(1)
            joins[column] += 1
            at, column, busy = at[made], column[made], busy[made]
            right = after[at, column]
            symbols[at, column], symbols[right, column] = joined[at, column], -1
            turn[right, busy] = _NEVER << 6
            behind, ahead = after[right, column], before[at, column]
            after[at, column], before[behind, column] = behind, at
            for left, right in ((at, behind), (ahead, at)):
                joined[left, column], turns = offer(symbols[left, column], symbols[right, column])
                turn[left, busy] = turns << 6 | (left & 63)
        return joins


@lru_cache(maxsize=2)
def load_vocabulary(file: str) -> Vocabulary:
    """The vocabulary, read once per process."""
    return Vocabulary(file)


class DropoutEncoder(TextEncoder):
    """Encodes texts piece by piece with merge dropout.

    What a piece becomes depends only on its text and on which joins are skipped, so that is
    remembered. Which ones are skipped is drawn anew for every place.
    """

    def __init__(self, vocabulary: Vocabulary, dropout: float):
        super().__init__(None)
        self.vocabulary, self.dropout = vocabulary, dropout

    def cuts(self, texts: Texts) -> np.ndarray:
        cut = np.zeros(len(texts.data), bool)
        cut[1:] = ~self.vocabulary.joined[texts.data[:-1], texts.data[1:]]
        starts = texts.offsets[:-1]
        cut[starts[starts < len(cut)]] = True
        return np.flatnonzero(cut)

    def _forget(self) -> None:
        super()._forget()
        self.joins = np.zeros(0, np.int64)

    def _passed(self, places: np.ndarray, nth: np.ndarray | int) -> np.ndarray:
        """How many joins are made at each place between its skip number ``nth`` and the one before."""
        chance = (scramble(places + np.asarray(nth, np.uint64) * _STEP) >> np.uint64(11)) * 2.0**-53
        passed = np.log1p(-chance) / np.log1p(-min(self.dropout, 1 - 2.0**-53))
        return np.minimum(passed, 2.0**40).astype(np.int64)

    def _all_skips(self, place: np.uint64, most: int) -> set[int]:
        """The skips at one place among its first ``most`` joins."""
        skips = np.cumsum(self._passed(place, np.arange(most)) + 1) - 1
        return set(skips[skips < most].tolist())

    def _entries(
        self, keys: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray, places: np.ndarray | None
    ) -> np.ndarray:
        def meet(keys: np.ndarray, encode) -> np.ndarray:
            """The number of joins by key; ``encode`` gives what is new for some rows of ``keys``."""
            distinct, example, which = np.unique(keys, return_index=True, return_inverse=True)
            new = ~contains(self.hashes, distinct)
            ids, count, joins = encode(example[new])
            self.joins = np.insert(self.joins, np.searchsorted(self.hashes, distinct[new]), joins)
            self._learn(distinct[new], ids, count)
            return self.joins[np.searchsorted(self.hashes, distinct)][which]

        def encode_some(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            return self.vocabulary.encode_all(data, start[at[rows]], end[at[rows]], skips[rows])

        def encode_alone(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            found = []
            for k in alone[rows].tolist():
                # Every symbol that a join makes can bring up two more.
                skipped = self._all_skips(places[k], 3 * int(end[k] - start[k]))
                found.append(self.vocabulary.encode(data[start[k] : end[k]].tobytes().decode(), skipped))
            count = np.array([len(ids) for ids, _ in found])
            return np.concatenate([ids for ids, _ in found] or [[]]), count, np.array([joins for _, joins in found])

        keys, at = keys.copy(), np.arange(len(keys))
        skips = np.zeros((len(keys), 0), np.int64)
        joins = meet(keys, encode_some)
        while self.dropout > 0 and len(at):
            # The next skip at each place; where it lies behind the last join, the piece is done.
            last = skips[:, -1] if skips.shape[1] else -1
            skip = last + 1 + self._passed(places[at], skips.shape[1])
            some, many = (skip < joins) & (joins <= _FEW_JOINS), (skip < joins) & (joins > _FEW_JOINS)
            if many.any():
                alone = at[many]
                keys[alone] = scramble(keys[alone] ^ places[alone])
                meet(keys[alone], encode_alone)
            at, skips = at[some], np.column_stack([skips[some], skip[some]])
            keys[at] = scramble(keys[at] + (skips[:, -1] + 1).astype(np.uint64))
            joins = meet(keys[at], encode_some)
        return np.searchsorted(self.hashes, keys)


@lru_cache(maxsize=1)
def load_dropout_encoder(file: str, dropout: float) -> DropoutEncoder:
    """A worker process keeps the encoder, and what it remembers, for all its tasks."""
    return DropoutEncoder(load_vocabulary(file), dropout)


def _with_leading_space(texts: Texts) -> Texts:
    """The encoding puts a space before every text that is not empty."""
    some = np.diff(texts.offsets) > 0
    data = np.insert(texts.data, texts.offsets[:-1][some], np.uint8(32))
    return Texts(data, texts.offsets + np.concatenate([[0], np.cumsum(some)]))


def encode_with_dropout(
    docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Add ``token_ids`` to the rows of ``docs`` (replacing a column of that name).

    With ``dropout`` 0 these are the ids of the SentencePiece library. The seed, the
    document's id and a word's place in it decide how the word is cut. A null or empty text has no ids.
    """
    docs = docs.drop("token_ids")
    text_at = docs.columns.index(text_col)

    def encode(batches):
        encoder = load_dropout_encoder(model_file, dropout)
        for batch in batches:
            salts = batch.column(batch.num_columns - 1).to_numpy().view(np.uint64)
            texts, at = _with_leading_space(texts_of(batch.column(text_at))), 0
            for ids, sizes in encoder.encode(texts, salts, _BYTES_AT_ONCE):
                ends = np.cumsum(np.concatenate([[0], sizes]))
                column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(at, len(sizes)).columns[:-1], column], names=[*batch.schema.names[:-1], "token_ids"]
                )
                at += len(sizes)

    schema = docs.withColumn("token_ids", F.lit(None).cast("array<int>")).schema
    return docs.withColumn("_salt", F.xxhash64(F.lit(seed), F.col(id_col))).mapInArrow(encode, schema)


def decode_pieces(rows: DataFrame, model_file: str, ids_col: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add the text that the ids spell. No ids give an empty text."""
    rows = rows.drop(to)
    at = rows.columns.index(ids_col)

    def decode(batches):
        vocabulary = load_vocabulary(model_file)
        for batch in batches:
            column = batch.column(at)
            all_ids, offsets = column.flatten().to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            for lo, hi, part in slices(Texts(all_ids, offsets - offsets[0]), _IDS_AT_ONCE):
                ids, counts = part.data, np.diff(part.offsets)
                sizes = vocabulary.sizes[ids]
                ends = np.cumsum(sizes)
                place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(vocabulary.starts[ids] - (ends - sizes), sizes)
                edges = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
                keep = np.ones(len(place), bool)
                keep[edges[:-1][np.diff(edges) > 0]] = False  # the space before every text
                left = edges - np.concatenate([[0], np.cumsum(np.diff(edges) > 0)])
                text = pa.LargeStringArray.from_buffers(
                    len(counts), pa.py_buffer(left.astype(np.int64)), pa.py_buffer(vocabulary.bytes[place][keep])
                ).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(lo, hi - lo).columns, text], names=[*batch.schema.names, to])

    return rows.mapInArrow(decode, rows.withColumn(to, F.lit("").cast("string")).schema)
