"""Spelling variants against a plain comparison of all words."""

import random
from collections import Counter

import pytest

from waferline.llm import spelling
from waferline.llm.spelling import letter_runs, spelling_forms


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(occurrences, least_letters, least_count, ratio):
    n = {w: k for w, k in Counter(occurrences).items() if w and len(w) >= least_letters and k >= least_count}
    near = {w: [v for v in n if one_apart(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n[form[w]] if form[w] else 0) for w in n)


@pytest.mark.parametrize("crowded", [False, True])
def test_forms_equal_a_plain_version(spark, monkeypatch, crowded):
    if crowded:
        # Many small buckets, and halves that are split over several of them.
        monkeypatch.setattr(spelling, "BUCKET_WORDS", 20)
        monkeypatch.setattr(spelling, "HALF_WORDS", 3)
    choose = random.Random(5)
    words = ["".join(choose.choice("abé") for _ in range(choose.randint(3, 8))) for _ in range(250)]
    occurrences = [w for w in words for _ in range(choose.choice([1, 2, 5, 30, 400]))]
    occurrences += [None, "", "aaaaaaa", "aaaaaaa", "aaaaaaaa", "aaaaaaaa", "z" * 3000, "z" * 3000, "z" * 3001, "z" * 3001]
    rows = spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int")
    got = spelling_forms(rows, least_letters=4, least_count=2, ratio=3).collect()
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in got) == plain(occurrences, 4, 2, 3)


def test_no_words(spark):
    rows = spark.createDataFrame([], "word string")
    assert spelling_forms(rows).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert spelling_forms(rows).count() == 0


def test_letter_runs(spark):
    rows = spark.createDataFrame([(1, "It's ÉTÉ, x9Ab\nŒuvre"), (2, None), (3, ""), (None, "Tea")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.word) for r in letter_runs(rows).collect())
    assert got == sorted([(1, "it"), (1, "s"), (1, "ÉtÉ"), (1, "x"), (1, "ab"), (1, "uvre"), (0, "tea")])
