"""The trie of conversations against plain Python; all chats are made up for the test."""

import collections
import hashlib
import random

from weft.llm.jobs import shared_beginnings
from weft.llm.prefix_trie import _fattest, build_trie
from weft.storage import Scratch

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def brute_force(conversations):
    """Rows as the query returns them, from ``{conv_id: [(role, text), ...]}``."""
    members = collections.defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].split()) if node else 0
    rows = []
    for node, own in members.items():
        ends = ",".join(map(str, sorted(c for c in own if len(conversations[c]) == len(node))))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_matches_brute_force(spark):
    rng = random.Random(4)
    said = [("user", "hi there"), ("assistant", "hello"), ("user", ""), ("system", "be  kind\nand brief"), ("assistant", "a b c")]
    chats = {c: [rng.choice(said[:1 + c % 5]) for _ in range(rng.randint(0, 9))] for c in range(300)}
    chats |= {1000 + c: said[:4] for c in range(60)}  # copies
    chats |= {70_000 + c: said * 9 + said[:c] for c in range(5)} | {80_000: said * 30}
    rows = [(c, d, r, t or None, "clash") for c, turns in chats.items() for d, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = shared_beginnings(spark.createDataFrame(rows, SCHEMA).repartition(5), ids, Scratch(spark, "t"))
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(chats)


def test_odd_rows(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (2, 0, "", "a"), (2, 0, "", "a"), (None, 1, "", "a")]
    turns = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    nodes = build_trie(turns, Scratch(spark, "t")).nodes.orderBy("depth", "conv_id").collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_children) for r in nodes] == [(1, 0, 3, 1), (1, 1, 3, 2), (1, 2, 1, 0), (2, 2, 1, 0)]
    assert shared_beginnings(turns.limit(0), turns.select("conv_id").limit(0), Scratch(spark, "t")).count() == 0


def test_numbers_with_the_highest_power_of_two(spark):
    pairs = [(a, b) for b in range(1, 40) for a in range(b)]
    table = spark.createDataFrame(pairs, "a int, b int")
    for r in table.select("a", "b", _fattest(table.a, table.b).alias("f")).collect():
        assert r.f == max(range(r.a + 1, r.b + 1), key=lambda n: n & -n)
