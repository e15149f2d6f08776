"""The prefix trie against one built turn by turn in memory. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from tagpulse.llm import prefixes

TURNS = "conv_id bigint, turn bigint, role string, text string, node string, at string"


def trie_of(conversations):
    """Nodes by (smallest member, depth) from a dict of conversation id to its list of (role, text)."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    nodes = {}
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in members)]
        ends = sorted(c for c in convs if len(conversations[c]) == len(path))
        nodes[min(convs), len(path)] = (
            min(members[path[:-1]]) if path else None, len(convs), sum(len(p) == len(path) + 1 for p in below), len(leaves),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None)
    return nodes


def found(trie):
    rows = trie.nodes.join(trie.end_digests(), "node", "left").collect()
    nodes = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars, r.ends_sha256) for r in rows}
    assert len(nodes) == len(rows)
    return nodes


def table(spark, conversations):
    rows = [(c, i, role, text, "kept", "kept") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, TURNS)


@pytest.mark.parametrize("block_bits", [1, 16])
def test_trie_equals_one_built_in_memory(spark, monkeypatch, block_bits):
    monkeypatch.setattr(prefixes, "BLOCK_BITS", block_bits)
    monkeypatch.setattr(prefixes, "LIST_BITS", 2)
    draw = random.Random(7)
    conversations = {c - 20: [(draw.choice("ua"), draw.choice(["", "yes", "né"])) for _ in range(draw.choice([0, 1, 2, 3, 9]))]
                     for c in range(120)}
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id bigint")
    assert found(prefixes.prefix_trie(table(spark, conversations), ids)) == trie_of(conversations)


def test_order_of_turns_nulls_and_repeated_rows(spark):
    rows = [(1, 2, "a", "b"), (1, None, None, None), (2, 1, "", ""), (2, 2, "a", "b"), (3, 5, "a", "b"), (3, 5, "a", "b"),
            (None, 1, "a", "b"), (4, 1, "a", "x"), (4, 1, "a", "y"), (5, 1, "a", "y"), (5, 1, "a", "x")]
    nodes = prefixes.prefix_trie(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).nodes
    ends = {(r.conv_id, r.depth): r.n_convs for r in nodes.collect()}
    assert ends == {(1, 0): 5, (1, 1): 2, (1, 2): 2, (3, 1): 1, (3, 2): 1, (4, 1): 2, (4, 2): 2}


def test_long_conversation_and_empty_table(spark):
    long = {1: [("u", "x" * 50_000)] + [("a", str(i)) for i in range(3_000)]}
    trie = prefixes.prefix_trie(table(spark, long))
    assert trie.nodes.count() == 3_002
    assert trie.nodes.agg({"saved_chars": "max"}).first()[0] == 0
    assert found(prefixes.prefix_trie(table(spark, {}))) == {}
