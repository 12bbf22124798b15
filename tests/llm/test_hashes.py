"""Texts made up so that sums of weighted bytes are equal must still count as different."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from waferline.llm import grammar, packing, sentencepieces
from waferline.llm.substrings import remove_repeated_windows
from waferline.llm.words import Texts, span_hashes, words_of


@pytest.fixture(scope="module")
def pair():
    """Each half is the opposite of the other, down to the smallest ones."""
    word = "a"
    while len(word) < 1024:
        word += word.translate(str.maketrans("ab", "ba"))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_spans_of_all_lengths():
    rng = np.random.default_rng(2)
    words = sorted({bytes(rng.choice([97, 98, 0xC3], rng.integers(1, 30)).astype(np.uint8)) for _ in range(5_000)})
    data = np.frombuffer(b" ".join(words * 2), np.uint8)
    found = words_of(Texts(data, np.array([0, len(data)])))
    hashes = span_hashes(data, found.start, found.end)
    assert (hashes[: len(words)] == hashes[len(words) :]).all() and len(set(hashes.tolist())) == len(words)
    assert span_hashes(data, found.start[:1], found.start[:1]).shape == (1,)


def test_operators_tell_them_apart(spark, pair, scratch):
    texts = [" ".join([*"cdefghijklmn", word]) for word in pair]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert {r.n_removed for r in remove_repeated_windows(docs).collect()} == {0}
    folder = os.environ["TOKENIZER_DIR"]
    model = f"{folder}/piece_bpe_32k.model"
    decoded = sentencepieces.decode_pieces(sentencepieces.encode_with_dropout(docs, model, dropout=0.1), model)
    assert [r.decoded for r in decoded.orderBy("doc_id").collect()] == texts
    ids = lambda raw: np.frombuffer(raw, "<u4").tolist()
    file = f"{folder}/word_bpe_49k.json"
    want = [Tokenizer.from_file(file).encode(t, add_special_tokens=False).ids + [0] for t in texts]
    assert [ids(r.ids) for r in packing.token_pieces(docs, file).orderBy("doc_id").collect()] == want
    file = f"{folder}/byte_bpe_50k.json"
    grammar.write_token_files(docs, file, f"{scratch}/ids")
    want = [Tokenizer.from_file(file).encode(t, add_special_tokens=False).ids + [2] for t in texts]
    assert [ids(r.ids) for r in grammar.read_token_files(spark, f"{scratch}/ids").orderBy("id").collect()] == want
