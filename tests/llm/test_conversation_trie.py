import random

import pytest

from loanwise.llm import conversation_trie
from loanwise.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, prefix string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_characters"]


def brute_force(rows, silent=()):
    turns = {c: [] for c in silent}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    lines = {c: tuple(t[2:] for t in sorted(said)) for c, said in turns.items()}
    members = {}
    for conv, line in lines.items():
        for d in range(len(line) + 1):
            members.setdefault(line[:d], []).append(conv)
    children = {node: 0 for node in members}
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    nodes = [(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node])
             for node, convs in members.items()]
    return sorted(nodes, key=str), {c: (min(members[line]), len(line)) for c, line in lines.items()}


def checked(spark, rows, silent=()):
    """Made-up turns, compared with a plain trie."""
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    trie = prefix_trie(turns, spark.createDataFrame([(c,) for c in silent], "conv_id long"))
    nodes, ends = brute_force(rows, silent)
    found = trie.nodes.collect()
    assert sorted((tuple(r[c] for c in COLUMNS) for r in found), key=str) == nodes
    named = {r.prefix: (r.conv_id, r.depth) for r in found}
    assert {r.conv_id: named[r.prefix] for r in trie.ends.collect()} == ends


@pytest.mark.parametrize("block", [1, 3, 8])
def test_nodes_are_those_of_a_plain_trie(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_trie, "BLOCK_TURNS", block)
    rng = random.Random(12)
    rows = []
    for conv in rng.sample(range(1000), 150):
        for turn in range(rng.choice([0, 1, 2, 5, 17])):
            rows.append((conv, turn, "user" if turn % 2 else "assistant", "hello" * (rng.random() < 0.15) + str(turn)))
    rows += rows[:30] + [(5000, None, None, None), (5000, None, "user", ""), (5000, 0, "", "a"), (5000, 0, "a", ""), (None, 1, "user", "a")]
    checked(spark, rows, silent=[3, 5000, 9000, 9000])


def test_snapshots_of_one_long_conversation(spark):
    rows = [(conv, turn, "user", f"{turn}") for conv in range(1, 40) for turn in range(conv)]
    checked(spark, rows + [(100, turn, "user", f"{turn}") for turn in range(400)])


def test_without_conversations_there_is_no_node(spark):
    checked(spark, [])
    checked(spark, [], silent=[7, 4])
