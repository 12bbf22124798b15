"""The trie of conversations against a plain one. All chat turns here are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from waferline.llm import prefixes
from waferline.llm.prefixes import conversation_paths, ended_conversations, id_list_digests, nest_turns, prefix_trie

TURNS = "conv_id long, turns array<struct<role:string,text:string>>"


def plain(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations:
        turns = tuple((t and t[0] or "", t and t[1] or "") for t in turns or ())
        ends[turns].append(conv)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        words = (len(convs) - 1) * len(node[-1][1].split()) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += words
    least = lambda convs: min((c for c in convs if c is not None), default=-1)
    digest = lambda convs: hashlib.sha256(",".join(map(str, sorted(c for c in convs if c is not None))).encode()).hexdigest()
    return sorted(
        (len(n), least(m), least(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n], digest(ends[n]))
        for n, m in members.items()
    )


def trie(spark, conversations):
    paths = conversation_paths(spark.createDataFrame(conversations, TURNS))
    ends = {r.node: r.ids_sha256 for r in id_list_digests(ended_conversations(paths)).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    return sorted(
        (r.depth, -1 if r.id is None else r.id, -1 if r.parent_id is None else r.parent_id, r.n_convs, r.n_children,
         r.n_leaves, r.saved_words, ends.get(r.node, nothing))
        for r in prefix_trie(paths).collect()
    )


@pytest.mark.parametrize("together", [2, 64])
def test_trie_equals_a_plain_one(spark, monkeypatch, together):
    # Tasks whose open nodes are closed in one step or in several.
    monkeypatch.setattr(prefixes, "_TOGETHER", together)
    choose = random.Random(together)
    turn = lambda: choose.choice([("user", "Hello there"), ("user", "Hi"), ("bot", "Hi"), ("bot", "How are you today")])
    conversations = [(i * 1000, [turn() for _ in range(choose.randint(0, 6))]) for i in range(300)]
    # One opening that a third of all share, many equal ones, a long one, and odd ones.
    conversations += [(i, [("user", "Hello there"), ("bot", str(i % 50))]) for i in range(1, 200)]
    conversations += [(-i, [("user", "Same"), ("bot", "Same")]) for i in range(1, 100)]
    long = [("user", f"Step {i}") for i in range(400)]
    conversations += [(7, long), (8, long[:390]), (9, None), (None, [("user", None), (None, "Hi")]), (10, [None, ("", "Hi")])]
    assert trie(spark, conversations) == plain(conversations)


def test_small_tables(spark):
    assert trie(spark, []) == []
    assert trie(spark, [(3, None)]) == plain([(3, None)])


def test_turns_are_nested_in_order(spark):
    rows = spark.createDataFrame(
        [(1, 2, "b", "late", 0), (1, None, None, "first", 0), (1, 0, "a", None, 0), (1, 2, "a", "z", 0), (None, 0, "a", "x", 0)],
        "conv_id long, turn long, role string, text string, turns int",
    )
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in nest_turns(rows).collect()}
    assert got == {1: [("", "first"), ("a", ""), ("a", "z"), ("b", "late")], None: [("a", "x")]}
