"""Fast encoding of many texts with a tokenizer of the tokenizers library.

Most words come many times, so each distinct piece of text is encoded once per batch and its
ids are copied to every place where it occurs. Texts are cut only where the tokenizers in use never join
what lies on the two sides, so the ids are those of the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from .words import Texts, contains, scramble, slices, span_hashes

# Text whose pieces are looked up together.
BATCH_BYTES = 5_000_000

# Distinct pieces remembered from one batch to the next; then the memory starts anew.
REMEMBERED = 1_000_000
_AT_ONCE = 2_000
# New pieces that are encoded as one text, where they can be told apart afterwards.
_JOINED = 50

# A word may start with these bytes; C2, E1, E2 and E3 can also start other white space.
_STARTS_WORD = np.zeros(256, bool)
_STARTS_WORD[33:127] = True
_STARTS_WORD[0xC3:0xF5] = True
_STARTS_WORD[[0xE1, 0xE2, 0xE3]] = False
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[[ord(c) for c in ".,!?;:"]] = True


def _pieces(texts: Texts) -> np.ndarray:
    """Start of every piece; each ends where the next one starts.

    A piece starts at a text's start, at a space before a word, at a mark after a letter, and
    on both sides of a single line feed between words. No token spans these places.
    """
    data = texts.data
    cut = np.zeros(len(data), bool)
    word = _STARTS_WORD[data]
    cut[:-1] = (data[:-1] == 32) & word[1:]
    cut[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
    line = np.flatnonzero((data[1:-1] == 10) & word[2:] & (_LETTER | _MARK)[data[:-2]]) + 1
    cut[line] = cut[line + 1] = True
    starts = texts.offsets[:-1]
    cut[starts[starts < len(cut)]] = True
    return np.flatnonzero(cut)


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (count[0] values), then the same for every other range."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - count), count)


def _bytes_of_ids(tokenizer: Tokenizer) -> np.ndarray | None:
    """How many bytes of a text each id stands for; None for a tokenizer that alters texts first."""
    kind = tokenizer.pre_tokenizer
    if tokenizer.normalizer is not None or not isinstance(kind, ByteLevel) or kind.add_prefix_space:
        return None
    # Such a vocabulary writes every byte as one character, except in added tokens.
    sizes = {i: len(piece) for piece, i in tokenizer.get_vocab(with_added_tokens=False).items()}
    sizes |= {i: len(added.content.encode()) for i, added in tokenizer.get_added_tokens_decoder().items()}
    out = np.zeros(max(sizes, default=-1) + 1, np.int64)
    out[list(sizes)] = list(sizes.values())
    return out


class TextEncoder:
    """Encodes texts with one tokenizer and remembers the pieces that it has met."""

    def __init__(self, tokenizer: Tokenizer | None):
        self.tokenizer = tokenizer
        self.bytes_of_ids = None if tokenizer is None else _bytes_of_ids(tokenizer)
        self._forget()

    def cuts(self, texts: Texts) -> np.ndarray:
        """Start of every piece."""
        return _pieces(texts)

    def encode_pieces(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each piece has."""
        size = end - start
        text, ends = data[ranges(start, size)], np.cumsum(size)
        if self.bytes_of_ids is not None and len(size):
            # A space before a word starts a piece whatever comes before it, so such a piece can
            # follow any other one in a text. The bytes behind the ids tell where each piece ends.
            first = ends - size
            alone = (size < 2) | (text[first] != 32) | ~_STARTS_WORD[text[np.minimum(first + 1, len(text) - 1)]]
            alone[::_JOINED] = True
            ids, _ = self._encode_texts(text, first[alone], _AT_ONCE // _JOINED)
            reached = np.cumsum(self.bytes_of_ids[ids])
            last = np.searchsorted(reached, ends)
            if len(ids) and reached[-1] == ends[-1] and (reached[last] == ends).all():
                return ids, np.diff(last, prepend=-1)
        return self._encode_texts(text, ends - size, _AT_ONCE)

    def _encode_texts(self, data: np.ndarray, starts: np.ndarray, at_once: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that lie side by side, and how many each text has."""
        raw, edges = data.tobytes(), [*starts.tolist(), len(data)]
        texts = [raw[a:b].decode() for a, b in zip(edges, edges[1:])]
        found: list[list[int]] = []
        for lo in range(0, len(texts), at_once):  # an encoding holds much more than its ids
            some = self.tokenizer.encode_batch_fast(texts[lo : lo + at_once], add_special_tokens=False)
            found.extend([e.ids for e in some])
        count = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(count.sum())), count

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.first = self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, ids: np.ndarray, count: np.ndarray) -> None:
        """Remember new pieces by ascending hashes; ``ids`` and ``count`` are as in ``encode_pieces``."""
        first = np.cumsum(count) - count + len(self.ids)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.first = np.insert(self.first, at, first)
        self.count = np.insert(self.count, at, count)
        self.ids = np.concatenate([self.ids, ids])

    def _entries(
        self, keys: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray, places: np.ndarray | None
    ) -> np.ndarray:
        """Where the ids of each piece are remembered; new pieces are encoded first. ``keys`` are
        the hashes of the pieces' texts, ``places`` those of where they stand."""
        distinct, example, which = np.unique(keys, return_index=True, return_inverse=True)
        new = ~contains(self.hashes, distinct)
        self._learn(distinct[new], *self.encode_pieces(data, start[example[new]], end[example[new]]))
        return np.searchsorted(self.hashes, distinct)[which]

    def encode(
        self, texts: Texts, salts: np.ndarray | None = None, max_bytes: int = BATCH_BYTES
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Token ids (unsigned 32 bits) of consecutive documents, with the number of each one's ids.

        With ``salts``, one number per document, an encoder can treat equal pieces differently at
        each place of each document.
        """
        for lo, _, batch in slices(texts, max_bytes):
            starts, hashes, at = [], [], 0
            for _, _, part in slices(batch):
                start = self.cuts(part)
                hashes.append(span_hashes(part.data, start, np.append(start[1:], len(part.data))))
                starts.append(start + at)
                at += len(part.data)
            start = np.concatenate(starts)
            end = np.append(start[1:], len(batch.data))
            doc = np.searchsorted(batch.offsets, start, "right") - 1
            keys = np.concatenate(hashes)
            places = None if salts is None else scramble(salts[lo + doc] ^ (start - batch.offsets[doc]).astype(np.uint64))
            if len(self.hashes) > REMEMBERED:
                self._forget()
            entry = self._entries(keys, batch.data, start, end, places)
            sizes = np.bincount(doc, weights=self.count[entry], minlength=len(batch)).astype(np.int64)
            yield self.ids[ranges(self.first[entry], self.count[entry])], sizes


@lru_cache(maxsize=1)
def load_encoder(file: str) -> TextEncoder:
    """The encoder for a tokenizer file. A worker process keeps it, and what it remembers, for all its tasks."""
    return TextEncoder(Tokenizer.from_file(file))
