"""The prefix tree of conversations against nodes built from every prefix; all turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from carelake.llm.turn_tries import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, prefix string"


def brute(conversations):
    """Nodes from the set of members of every prefix."""
    members = defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
    out = set()
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = sum(not any(q[:len(p)] == p and len(q) > len(p) for q in below) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(map(str, sorted(c for c in convs if tuple(conversations[c]) == path)))
        out.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children), leaves, saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def found(spark, conversations, **options):
    rows = [(c, k or None, r or None, t or None, "other") for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes = [tuple(r) for r in prefix_tree(spark.createDataFrame(rows, SCHEMA), members, **options).collect()]
    assert len(nodes) == len(set(nodes))
    return set(nodes)


@pytest.mark.parametrize("container", [1, 5, 4096])
def test_nodes_equal_those_of_all_prefixes(spark, container):
    pick = random.Random(4)
    say = lambda: (pick.choice(["user", "", "tool"]), pick.choice(["hm", "Größe", "", "hm,user"]))
    conversations = {c: [say() for _ in range(pick.randrange(6))] for c in range(-20, 100)}
    conversations |= {c: [("user", "copy"), ("tool", "copy")] for c in range(200, 260)}
    conversations[300] = [("user", "long")] * 300
    assert found(spark, conversations, container=container) == brute(conversations)


def test_no_conversations_have_no_nodes(spark):
    assert found(spark, {}) == set()
    assert found(spark, {7: []}) == brute({7: []})


def test_rows_without_a_key_go(spark):
    turns = spark.createDataFrame([(None, 0, "user", "x", ""), (3, 0, "user", "y", ""), (3, None, "user", "z", "")], SCHEMA)
    nodes = {(r.conv_id, r.depth, r.n_convs) for r in prefix_tree(turns).collect()}
    assert nodes == {(3, 0, 1), (3, 1, 1), (3, 2, 1)}
