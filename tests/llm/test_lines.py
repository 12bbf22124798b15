"""Line cleaning: counts against a plain version, and verdicts on small documents made up for the test."""

import re
from collections import Counter

from waferline.llm.lines import clean_lines, line_fault

GOOD = "The boats left early that morning. Nobody on the pier had seen the storm coming."


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(triples)
    covered = {j for i, t in enumerate(triples) if often[t] > 1 for j in (i, i + 1, i + 2)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


ODD = [
    None, "", "  \n\t ", "one", "two words", "a b c", "a b c a b c", "x\ny\nx\n\n\nx \n", "\x0b\x0ca\rb c  d",
    "#*$%&|<> ## é𝄞 ü", "a a a a a", "last\n", " ".join(["la", "li", "lu"] * 3000), "one " * 20_000,
]


def test_counts_equal_a_plain_version(spark):
    rows = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    got = {r.doc_id: r for r in clean_lines(rows).collect()}
    for i, text in enumerate(ODD):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text), text and text[:40]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_faults(spark):
    lines = [
        (GOOD, None), ("Home | News | Sport | Weather.", "navigation"), ("Copyright 2020, All Rights Reserved.", "boilerplate"),
        ("no end of a sentence", "punctuation"), ("WIN!! NOW!! FREE!! CASH!! HERE!!", "punctuation"), ('She said: "Go."', None),
    ]
    rows = spark.createDataFrame([(a,) for a, _ in lines], "line string")
    assert {r[0]: r[1] for r in rows.select("line", line_fault(rows.line)).collect()} == dict(lines)


def test_bad_lines_go_and_documents_that_lose_too_much_go(spark):
    page = "\n".join(" ".join(f"word{i}x{j}" for j in range(12)) + "." for i in range(8))
    menu = "\n".join(f"{w} | {w}{w} | next | previous" for w in "abcdefghijklmnopqrst")
    rows = spark.createDataFrame(
        [(1, page + "\nHome | News | Sport", 5, True), (2, menu + "\n" + page, 6, False), (None, page, 7, None)],
        "doc_id long, text string, n_words int, kept boolean",
    )
    got = {r.doc_id: r for r in clean_lines(rows).where("clean_text is not null").collect()}
    assert got[1].kept and got[1].clean_text == page and got[1].n_lost_words == 5
    assert not got[2].kept and not got[2].base_failed and got[2].clean_text == page
    assert got[None].kept and got[None].n_words == counts(page)[0]
    assert clean_lines(rows.limit(0)).columns[:2] == ["doc_id", "text"]
    assert clean_lines(rows.limit(0)).count() == 0
    assert clean_lines(rows).where("kept").count() == 2
