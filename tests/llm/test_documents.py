"""Operators on documents against plain versions, on small tables made up for the tests."""

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from tests.llm.brute import SPACE, components, without_repeats, words
from waferline.llm import encoding, grammar, packing, quality, sentencepieces, sharding
from waferline.llm.exact import exact_duplicates
from waferline.llm.simhash import simhash_groups
from waferline.llm.substrings import remove_repeated_windows
from waferline.llm.suffixes import _stretches, remove_repeated_bytes, suffix_order
from waferline.llm.words import texts_of

SCHEMA = "doc_id long, text string, lang string, n_words long, shard string"


def made_up_rows():
    rng = np.random.default_rng(3)
    vocabulary = [f"w{k}" for k in range(400)] + ["é", "日本", "x" * 70]
    prose = lambda n: " ".join(rng.choice(vocabulary, n))
    shared, long = prose(30), prose(5_000)
    texts = [
        None, "", "  \t ", "a", "a", "A b", "a  b", "a b", "a\nb ", long, long, long + " more", shared,
        "one " + shared + " two", shared + " " + prose(40), prose(20) + "\n\n" + shared, "z" * 300, "z" * 400,
        "it's (a) test.", "▁ x", *[prose(int(n)) for n in rng.integers(1, 60, 25)],
    ]
    texts += texts[20:26] + [t + " end" for t in texts[20:24]]
    order = rng.permutation(len(texts))
    return [(int(i), t, ["en", None, "fr"][i % 3], 7, "s") for i, t in zip(order, texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_duplicates(docs, rows, none):
    plain = {i: re.sub(SPACE, " ", t or "") for i, t, *_ in rows}
    groups = defaultdict(list)
    for i, t in plain.items():
        groups[t].append(i)
    got = {r.doc_id: r[1:] for r in exact_duplicates(docs).collect()}
    want = {
        i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for i, t in plain.items()
    }
    assert got == want
    assert exact_duplicates(none).count() == 0


def test_exact_duplicates_with_null_and_repeated_ids(spark):
    long = "y" * 5_000
    made_up = [(None, "a b"), (4, "a  b"), (9, "a\tb"), (2, long + "1"), (1, long + "2"), (3, long + "2"), (3, long + "2"), (None, "c")]
    found = exact_duplicates(spark.createDataFrame(made_up, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 0, 1, True), (0, 4, 3, False), (1, 1, 3, True), (2, 2, 1, True), (3, 1, 3, False), (3, 1, 3, False),
        (4, 4, 3, True), (9, 4, 3, False),
    ]


def test_simhash_groups(docs, rows, none):
    def fingerprint(text):
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t, *_ in rows}
    least = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: r[1:] for r in simhash_groups(docs).collect()}
    assert got == {i: (f"{p:016x}", least[i]) for i, p in prints.items()}
    assert simhash_groups(none).count() == 0


def test_fingerprint_links_miss_no_pair(spark):
    from waferline.llm.simhash import fingerprint_links

    rng = np.random.default_rng(5)
    values = {int(v) for v in rng.integers(-(2**63), 2**63, 150)}
    for v in list(values):
        flipped = v & (2**64 - 1)
        for bit in rng.choice(64, rng.integers(1, 5), replace=False):
            flipped ^= 1 << int(bit)
        values.add(flipped - 2**64 if flipped >= 2**63 else flipped)
    got = {tuple(r) for r in fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()}
    close = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 3
    assert got == {(a, b) for a in values for b in values if a < b and close(a, b)}


def test_repeated_windows(docs, rows, none):
    units = {i: words(t) for i, t, *_ in rows}
    gone = without_repeats(units, 13)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed, r.lang) for r in remove_repeated_windows(docs).collect()}
    assert got == {
        i: (" ".join(w for w, g in zip(units[i], gone[i]) if not g), len(units[i]), sum(gone[i]), lang)
        for i, _, lang, *_ in rows
    }
    assert sum(map(sum, gone.values())) > 5_000
    assert remove_repeated_windows(none).count() == 0


def test_repeated_bytes(docs, rows, none):
    units = {i: (t or "").encode() for i, t, *_ in rows}
    gone = without_repeats(units, 50)
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_bytes(docs).collect()}
    assert got == {
        i: (bytes(b for b, g in zip(raw, gone[i]) if not g), len(raw), sum(gone[i]),
            len([run for run in bytes(gone[i]).split(b"\0") if run]))
        for i, raw in units.items()
    }
    assert remove_repeated_bytes(none).count() == 0


@pytest.mark.parametrize("alphabet", [1, 2, 5, 250])
def test_suffix_order(alphabet):
    rng = np.random.default_rng(alphabet)
    for n in [*range(12), 100, 700]:
        text = rng.integers(0, alphabet, n).astype(np.uint8)
        raw = text.tobytes()
        assert suffix_order(text, n + 1).tolist() == sorted(range(n), key=lambda i: raw[i:])


@pytest.mark.parametrize("alphabet", [1, 2, 250])
def test_suffix_order_of_wanted_places(alphabet):
    rng = np.random.default_rng(alphabet)
    for n in [*range(12), 100, 700]:
        text, wanted = rng.integers(0, alphabet, n).astype(np.uint8), rng.random(n) < 0.3
        raw = text.tobytes()
        assert suffix_order(text, n + 1, wanted).tolist() == sorted(np.flatnonzero(wanted), key=lambda i: raw[i:])


def test_anchors_spread_evenly():
    texts = texts_of(pa.array([bytes(np.random.default_rng(5).integers(97, 123, 200_000).astype(np.uint8)).decode()]))
    anchors = _stretches(texts, np.zeros(1, np.int64), 50).anchor
    shares = np.bincount((anchors >> np.uint64(61)).astype(np.int64), minlength=8) / len(anchors)
    assert shares.min() > 0.1 and shares.max() < 0.15


def test_packing_holds_every_token(docs, rows, none):
    file = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    got = packing.pack(packing.token_pieces(docs, file)).collect()
    texts = defaultdict(dict)
    places = defaultdict(list)
    for r in got:
        texts[r.doc_id][r.piece] = np.frombuffer(r.ids, "<u4").tolist()
        places[r.sequence_id].append((r.offset, r.length))
    for i, t, *_ in rows:
        want = library.encode(t or "", add_special_tokens=False).ids + [0]
        assert [texts[i][k] for k in sorted(texts[i])] == [want[k : k + 2048] for k in range(0, len(want), 2048)]
    for used in places.values():
        end = 0
        for offset, length in sorted(used):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack(packing.token_pieces(none, file)).count() == 0


def test_packing_plan_is_close_to_the_least():
    rng = np.random.default_rng(1)
    lengths = np.minimum(rng.lognormal(6, 1, 50_000).astype(int) + 1, 2048)
    plan = packing.plan_packing(np.bincount(lengths, minlength=2049))
    assert sum(plan.repeats) <= 1.002 * lengths.sum() / 2048 + 1


def test_token_files(spark, docs, rows, none, scratch):
    file = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    grammar.write_token_files(docs, file, scratch + "/ids")
    got = {r.id: r for r in grammar.read_token_files(spark, scratch + "/ids").collect()}
    start = 0
    for i, t, *_ in sorted(rows):
        want = library.encode(t or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, got[i].n_tokens, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, len(want), want)
        start += len(want)
    for some in ([], [-5], [7], [0, 3, 4, 20, max(got)], list(got)):
        picked = grammar.read_token_files(spark, scratch + "/ids", some).collect()
        assert {r.id: r for r in picked} == {i: got[i] for i in some if i in got}
    grammar.write_token_files(none, file, scratch + "/none")
    assert grammar.read_token_files(spark, scratch + "/none").count() == 0


class CountingTokenizer:
    """A tokenizer that counts the texts that it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def __getattr__(self, name):
        return getattr(self.tokenizer, name)

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


@pytest.mark.parametrize("name, most", [("byte_bpe_50k.json", 300), ("word_bpe_49k.json", 5_000)])
def test_new_words_are_encoded_many_at_a_time(name, most):
    rng = np.random.default_rng(9)
    parts = [" ", "\n", "\r\n", "'s", ",", "é", " 日本", "\u00a0", "<|endoftext|>", "▁", "12", " the", "A"]
    texts = [" ".join(f"word{k}" for k in rng.integers(0, 10**6, 4_000)), *("".join(rng.choice(parts, 30)) for _ in range(20))]
    library = CountingTokenizer(Tokenizer.from_file(tokenizer(name)))
    [(ids, sizes)] = encoding.TextEncoder(library).encode(texts_of(pa.array(texts)))
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == want
    assert library.texts < most


def test_grammar_leaves_no_frequent_pair():
    rng = np.random.default_rng(6)
    passage = rng.integers(0, 50_000, 256)
    parts = [np.concatenate([rng.integers(0, 50_000, 5), passage]) for _ in range(40)]
    ids, starts = np.concatenate(parts), np.arange(40) * 261
    rules, symbols, heads = grammar.compress(ids, starts)
    assert len(symbols) <= 40 * 7  # the repeated passage has become one or two symbols
    assert rules.expand(symbols).tolist() == ids.tolist()
    assert [len(rules.expand(part)) for part in np.split(symbols, heads[1:])] == [261] * 40


@pytest.mark.parametrize("largest", [65_535, 65_536, 2**24])
def test_symbols_keep_their_values(largest):
    symbols = np.array([0, 255, 256, 65_535, largest])
    assert grammar._from_bytes(*grammar._to_bytes(symbols)).tolist() == symbols.tolist()


def test_dropout_encoding(spark, docs, rows, none):
    file = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    text = {i: t or "" for i, t, *_ in rows}
    exact = {r.doc_id: r.token_ids for r in sentencepieces.encode_with_dropout(docs, file, dropout=0.0).collect()}
    assert all(exact[i] == library.encode(t) for i, t in text.items() if "▁" not in t)
    seen = []
    for seed in (1, 1, 2):
        encoded = sentencepieces.encode_with_dropout(docs, file, dropout=0.2, seed=seed)
        back = sentencepieces.decode_pieces(encoded, file).collect()
        assert all(r.decoded == text[r.doc_id] for r in back)
        seen.append({r.doc_id: r.token_ids for r in back})
    assert seen[0] == seen[1] != seen[2]
    assert sentencepieces.encode_with_dropout(none, file).count() == 0


def test_dropout_cuts_every_occurrence_on_its_own(spark):
    file = tokenizer("piece_bpe_32k.model")
    rows = [(i, " ".join(["house"] * 50)) for i in range(200)]
    encoded = sentencepieces.encode_with_dropout(spark.createDataFrame(rows, "doc_id long, text string"), file, dropout=0.1)
    vocabulary = sentencepieces.load_vocabulary(file)
    spelled = lambda i: vocabulary.bytes[vocabulary.starts[i] :][: vocabulary.sizes[i]].tobytes().decode()
    cuts = [re.findall(r" [^ ]+", "|".join(map(spelled, r.token_ids))) for r in encoded.collect()]
    cuts = [[c.strip("|") for c in some] for some in cuts]
    assert all(len(some) == 50 for some in cuts)
    assert len({tuple(some) for some in cuts}) == 200  # no two documents alike
    assert min(len(set(some)) for some in cuts) > 1  # nor all repeats within one
    # As often whole as with joins skipped by plain chance.
    rng = np.random.default_rng(8)
    whole = vocabulary.encode(" house")[0]
    by_chance = [vocabulary.encode(" house", np.flatnonzero(rng.random(20) < 0.1).tolist())[0] == whole for _ in range(10_000)]
    assert abs(np.mean([c == " house" for some in cuts for c in some]) - np.mean(by_chance)) < 0.02


def test_dropout_does_not_depend_on_what_is_remembered(monkeypatch):
    vocabulary = sentencepieces.load_vocabulary(tokenizer("piece_bpe_32k.model"))
    texts = texts_of(pa.array([" international" * 300, " " + "z" * 90 + " houses" * 200]))
    salts = np.array([5, 6], np.uint64)
    found = []
    for few in (40, 0):  # by remembered skips, and every place alone
        monkeypatch.setattr(sentencepieces, "_FEW_JOINS", few)
        monkeypatch.setattr(sentencepieces, "_FEW_SYMBOLS", few)
        [(ids, sizes)] = sentencepieces.DropoutEncoder(vocabulary, 0.3).encode(texts, salts)
        found.append((ids.tolist(), sizes.tolist()))
    assert found[0] == found[1]


def test_short_pieces_are_joined_many_at_a_time(monkeypatch):
    vocabulary = sentencepieces.Vocabulary(tokenizer("piece_bpe_32k.model"))
    rng = np.random.default_rng(10)
    parts = [" ", "▁", "\0", "日本", "😀", "é", "ing", "the", "an", "house", "th", "\n", "ж", "international"]
    texts = ["".join(parts[k] for k in rng.integers(0, len(parts), n)) for n in rng.integers(1, 10, 3_000)]
    texts.append("international" * 9)
    skips = np.cumsum(rng.integers(1, 6, (len(texts), 3)), 1) - 1
    want = [vocabulary.encode(t, some.tolist()) for t, some in zip(texts, skips)]
    asked, encode = [], vocabulary.encode
    monkeypatch.setattr(vocabulary, "encode", lambda text, skips=(): asked.append(text) or encode(text, skips))
    found = texts_of(pa.array(texts))
    ids, count, joins = vocabulary.encode_all(found.data, found.offsets[:-1], found.offsets[1:], skips)
    assert [(part.tolist(), n) for part, n in zip(np.split(ids, np.cumsum(count)[:-1]), joins.tolist())] == want
    assert asked == [t for t in texts if len(t) > 64]


def test_hilbert_curve_steps_to_neighbours(spark):
    from itertools import product

    cells = spark.createDataFrame([(list(c),) for c in product(range(4), repeat=3)], "c array<int>")
    path = [tuple(r) for r in cells.select(sharding.hilbert_index("c", 3, 2), "c").collect()]
    path = [c for _, c in sorted(path)]
    assert len(path) == 64
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(path, path[1:]))


def test_hilbert_shards(docs, rows, none):
    got = sharding.hilbert_shards(docs, ["lang", "n_words"], shards=8).collect()
    assert {r.doc_id: r.text for r in got} == {i: t for i, t, *_ in rows}
    sizes = [sorted(r.slot for r in got if r.shard == k) for k in range(8)]
    assert all(s == list(range(len(s))) for s in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert sharding.hilbert_shards(none, ["lang"]).count() == 0


def test_quality_on_labels_it_has_not_seen(spark):
    # Made-up documents: good ones are varied words, bad ones repeat a few words in capitals.
    rng = np.random.default_rng(4)
    good = lambda: " ".join(f"word{k}" for k in rng.integers(0, 500, 60))
    bad = lambda: " ".join(["BUY!!", "NOW!!"][k] for k in rng.integers(0, 2, 60))
    rows = [(i, good() if i % 3 else bad(), "en", 400 if i % 3 else 350) for i in range(600)] + [(600, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept long")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(7, None)], "doc_id long, quality int")
    model = quality.train_quality(docs, labels, ["lang"])
    got = {r.doc_id: r.kept for r in quality.score_quality(docs, model).collect()}
    assert len(got) == 601
    assert np.mean([got[i] == (i % 3 > 0) for i in range(200, 600)]) > 0.98
    untrained = quality.train_quality(docs, labels.where("quality = 1"), ["lang"])
    assert untrained is None and quality.score_quality(docs, untrained).where("kept").count() == 601


def test_quality_learns_from_pages_that_no_label_covers(spark):
    # Made-up documents: all of one source are bad, and none of them has a label.
    rng = np.random.default_rng(5)
    good = lambda: " ".join(f"word{k}" for k in rng.integers(0, 500, 60))
    bad = lambda: " ".join(["BUY!!", "NOW!!"][k] for k in rng.integers(0, 2, 60))
    rows = [(i, good() if i % 3 else bad(), "web" if i % 3 or i % 2 else "shop") for i in range(600)] + [(i, bad(), "rare") for i in range(600, 640)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    asked = docs.where("doc_id in (1, 600)")
    score = lambda model: {r.source: r.metadata_score for r in quality.score_quality(asked, model).collect()}
    alone = score(quality.train_quality(docs.where("source <> 'rare'"), labels, ["source"]))
    taught = score(quality.train_quality(docs, labels, ["source"]))
    # The metadata alone tells that they are bad, once the text has taught it so.
    assert taught["rare"] < alone["rare"] - 0.1 and abs(taught["web"] - alone["web"]) < 0.1


def test_sums_over_taught_documents_equal_a_plain_sum(spark):
    rng = np.random.default_rng(6)
    rows = [(" ".join(f"w{k}" for k in rng.integers(0, 50, 20)), ["a", "b"][k % 2]) for k in range(300)]
    docs = spark.createDataFrame(rows, "text string, source string").repartition(6)
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["text", "source"])
    features = quality._features(batch, 0, [1])
    views = [quality.Logistic.fit(x, np.arange(300) % 2) for x in features]
    got = quality._teach(docs, views, sure=0.6)
    for view, x in enumerate(features):
        odds = views[1 - view].log_odds(features[1 - view])
        for label, chosen in ((1, odds >= np.log(1.5)), (0, odds <= -np.log(1.5))):
            one = np.column_stack([np.ones(chosen.sum()), x[chosen]])
            errors = (label - 1 / (1 + np.exp(-views[view].log_odds(x[chosen])))) @ one
            assert chosen.any() and np.allclose(got[view][label], np.vstack([one.T @ one, errors]))
