"""The trie of shared beginnings against brute force, on conversations made up for these tests."""

from __future__ import annotations

import hashlib
import random

from gaugeflow.llm.prefix_trie import shard_nodes, trie_report, turn_of

SCHEMA = "conv_id long, place int, role string, text string, node int, shard string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, own in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(y[:-1] == x for y in members if y)]
        ends = ",".join(map(str, sorted(c for c in own if len(conversations[c]) == len(node))))
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children),
                  len(leaves), sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_matches_brute_force(spark):
    rng = random.Random(2)
    conversations = {c * 3 - 20: [(rng.choice(["user", ""]), rng.choice(["ja", "né", ""]))
                                  for _ in range(rng.choice([0, 1, 2, 3, 6]))] for c in range(80)}
    conversations |= {1000 + c: [("user", "same")] * 4 for c in range(40)}
    rows = [(c, None, None, None, 1, "x") for c in conversations] + [
        (c, 2 * k, role or None, text or None, 1, "x") for c, turns in conversations.items()
        for k, (role, text) in enumerate(turns)] + [(None, 1, "user", "lost", 1, "x")]
    rng.shuffle(rows)
    report = trie_report(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    found = {tuple(r) for r in report}
    assert len(report) == len(found) and found == brute_force(conversations)


def test_shards_add_up_to_the_whole():
    talks = [(c, [turn_of("user", x) for x in "abc"[:c % 4]]) for c in range(12)]
    nodes = shard_nodes(talks)
    assert [(n[5], n[6], n[7]) for n in nodes] == [(0, 12, 0), (1, 9, 1), (2, 6, 2), (3, 3, 3)]
    assert nodes[0][2] == 4 and nodes[1][9] == "1,5,9"


def test_no_turns_give_no_nodes(spark):
    assert trie_report(spark.createDataFrame([], SCHEMA)).count() == 0
