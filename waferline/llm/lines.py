"""Line-first cleaning: judge each line of a document, remove the bad ones, then judge what is left.

Menus, shouting and notices stand on lines of their own in most pages. Without them the rest of a
page is often good, so a document is rejected only if it loses too much of its text, or if its
words fail the basic rules. All rules are Spark expressions over arrays within one row; nothing is
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space between words; everything else belongs to a word.
SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# The end of a line whose last sentence is complete, with closing quotes and brackets.
SENTENCE_END = r"""[.!?…:;。！？]["'”’»)\]]*$"""
# Marks that separate the entries of a menu, and marks that a sentence has few of.
MENU = "|›»•·>"
MARKS = ".,;:!?…#*$%&|<>"
# Phrases, in lower case, of notices that say nothing about a page's subject.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "uses cookies", "privacy policy", "terms of service", "terms of use",
    "enable javascript", "is licensed under", "licensed under the", "lorem ipsum", "subscribe to our newsletter",
    "log in to", "sign up for", "powered by", "click here to",
)

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
NEW_COLUMNS = (*_COUNTS, "n_lost_words", "clean_text", "base_failed", "kept")


def _words(text: Column) -> Column:
    # Splitting at one fixed character needs no regular expression.
    return F.array_remove(F.split(F.translate(text, SPACE[1:], " " * 5), " "), "")


def _count_of(marks: str, text: Column) -> Column:
    return F.length(F.regexp_replace(text, f"[^{marks}]+", ""))


def line_fault(line: Column, phrases: Sequence[str] = BOILERPLATE) -> Column:
    """Why a line is removed, or null.

    ``navigation``: at least two menu marks, and one for every 24 characters; ``boilerplate``: one of
    the phrases, in lower case, in a line of at most 240 characters; ``punctuation``: no end of a
    sentence, or over two marks more than one for every 12 characters.
    """
    size = F.length(line)
    menu = reduce(Column.__or__, [F.contains(line, F.lit(mark)) for mark in MENU])
    menu_marks = F.when(menu, _count_of(MENU, line)).otherwise(0)
    notice = F.lower(line).rlike("|".join(phrases)) if phrases else F.lit(False)
    ending = F.substring(F.rtrim(line, F.lit(SPACE)), -8, 8)
    return (
        F.when((menu_marks >= 2) & (menu_marks * 24 >= size), "navigation")
        .when((size <= 240) & notice, "boilerplate")
        .when(~ending.rlike(SENTENCE_END) | (_count_of(MARKS, line) > 2 + size / 12), "punctuation")
    )


def _repeated(triples: Column) -> Column:
    """Places of the three-word windows that occur more than once; ``triples`` are sorted."""
    same = lambda i, j: F.get(triples, i)["words"].eqNullSafe(F.get(triples, j)["words"])
    marked = F.transform(triples, lambda t, i: F.when(same(i, i - 1) | same(i, i + 1), t["at"]))
    return F.array_compact(marked)


def clean_lines(
    docs: DataFrame, text_col: str = "text", least_words: int = 50, most_lost: float = 0.3,
    phrases: Sequence[str] = BOILERPLATE,
) -> DataFrame:
    """Every document with its lines cleaned and a verdict.

    New columns, which replace columns of the same names:

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of ``#*$%&|<>``),
      ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words`` (words
      in three-word windows that occur more than once), all of the text as given;
    * ``clean_text``, the lines that pass ``line_fault``, and ``n_lost_words`` in the others;
    * ``base_failed``: fewer than ``least_words`` words, or over half of them in repeated windows;
    * ``kept``: the basic rules pass and at most ``most_lost`` of the words were lost.

    A null text has no words and is rejected; so is one with white space only.
    """
    docs = docs.drop(*NEW_COLUMNS)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    # Each step uses the arrays of the one before as plain columns, so none is computed twice.
    with_word = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    split = docs.select(row, text.alias("text"), _words(text).alias("words"), with_word.alias("lines"))
    word = lambda i: F.get("words", i)
    triples = F.transform("words", lambda w, i: F.concat(w, F.lit(" "), word(i + 1), F.lit(" "), word(i + 2)))
    judged = split.select(
        "*", F.slice(triples, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))).alias("triples"),
        F.transform("lines", lambda line: F.struct(line.alias("line"), line_fault(line, phrases).alias("fault"))).alias("judged"),
    )
    numbered = F.sort_array(F.transform("triples", lambda t, i: F.struct(t.alias("words"), i.alias("at"))))
    # Most documents repeat no window, which is quick to see.
    repeats = F.size(F.array_distinct("triples")) < F.size("triples")
    found = judged.select(
        "row", "text", "words", "lines", "judged",
        F.when(repeats, numbered).otherwise(F.array().cast("array<struct<words:string,at:int>>")).alias("triples"),
    ).select("row", "text", "words", "lines", "judged", _repeated(F.col("triples")).alias("at"))
    lines = lambda chosen: F.array_join(F.transform(F.filter("judged", chosen), lambda x: x["line"]), "\n")
    after = lambda k: F.transform("at", lambda i: i + k)
    counted = found.select(
        "row", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count_of(SYMBOLS, F.col("text")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_union(F.array_union("at", after(1)), after(2))).cast("long").alias("n_repeat_words"),
        lines(lambda x: x["fault"].isNull()).alias("clean_text"),
        F.size(_words(lines(lambda x: x["fault"].isNotNull()))).cast("long").alias("n_lost_words"),
    )
    # A filter on the verdict stays above this one-element array, so it does not compute all this again.
    counted = counted.select(F.inline(F.array(F.struct(*counted.columns))))
    base_failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    verdict = counted.withColumn("base_failed", base_failed)
    return verdict.select(
        *[F.col(f"row.`{c}`").alias(c) for c in docs.columns], *_COUNTS, "n_lost_words", "clean_text", "base_failed",
        (~F.col("base_failed") & (F.col("n_lost_words") <= most_lost * F.col("n_words"))).alias("kept"),
    )
