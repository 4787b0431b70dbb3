"""Forests, bridges, cores and spreading news against plain Python on small made-up graphs."""

import collections
import os
import random

import pytest

from tests.sql_check import connect
from weft.operators.cores import core_numbers
from weft.operators.spread import earliest_arrival
from weft.plans import social, traffic
from weft.storage import Scratch


def reachable(start, links):
    near = collections.defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    seen, todo = {start}, [start]
    while todo:
        for v in near[todo.pop()] - seen:
            seen.add(v)
            todo.append(v)
    return seen


@pytest.fixture(scope="module")
def links():
    rng = random.Random(5)
    found = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(55)}  # sparse: trees, cycles and bridges
    found |= {(i, i + 1) for i in range(100, 170)} | {(100, 130), (150, 169)}  # a long chain with loops
    found |= {(200, i) for i in range(201, 230)} | {(i, j) for i in range(201, 207) for j in range(i + 1, 207)}  # a hub and a clique
    return sorted(found)


def strongest(weighted):
    group, kept = {v: v for a, b, _ in weighted for v in (a, b)}, set()
    for a, b, _ in sorted(weighted, key=lambda r: (-r[2], r[0], r[1])):
        if group[a] != group[b]:
            kept.add((a, b))
            old, new = group[a], group[b]
            group = {v: new if g == old else g for v, g in group.items()}
    return kept


def splitting(links):
    found = set()
    for a, b in links:
        side = reachable(a, [link for link in links if link != (a, b)])
        if b not in side:
            found.add((a, b, min(len(side), len(reachable(a, links)) - len(side))))
    return found


def peeled(links):
    left, core, k = set(links), {}, 0
    while left:
        degree = collections.Counter(v for link in left for v in link)
        weak = {v for v, d in degree.items() if d <= k}
        left = {(a, b) for a, b in left if a not in weak and b not in weak}
        core |= {v: k for v in set(degree) - {v for link in left for v in link}}
        k += not weak
    return core


def spread(calls, source):
    """``{id: (reached, told_by, steps)}``; a call at the moment someone learns of it passes nothing on."""
    knows, told = {source: (-1, None, 0)}, collections.defaultdict(list)
    for a, b, t in calls:
        told[t].append((a, b))
    for at in sorted(told):
        now = {}
        for x, y in (way for a, b in told[at] for way in ((a, b), (b, a))):
            if x in knows and y not in knows:
                now[y] = min(x, now.get(y, x))
        knows |= {y: (at, x, knows[x][2] + 1) for y, x in now.items()}
    return {v: k for v, k in knows.items() if v != source}


def test_core_numbers(spark, links):
    core = peeled(links)
    edges = [(b, a) if a % 2 else (a, b) for a, b in links] + links[:20] + [(7, 7), (999, 999)]
    found = core_numbers(spark.createDataFrame(edges, "src long, dst long"), Scratch(spark, "t"))
    assert {r.id: r.core for r in found.collect()} == core and max(core.values()) == 6


def test_news_travels_forward_in_time(spark):
    rng = random.Random(2)
    calls = [(rng.randrange(40), rng.randrange(40), rng.randrange(60)) for _ in range(150)] + [(100, 101, 5)]
    expected = spread(calls, 0)
    found = earliest_arrival(spark.createDataFrame(calls, "a long, b long, at long"), 0, Scratch(spark, "t")).collect()
    assert {tuple(r) for r in found} == {(v, *k) for v, k in expected.items()} and len(expected) > 20


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_over_whole_tables(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    con = connect(data_dir)
    links = con.sql("SELECT DISTINCT least(src, dst), greatest(src, dst) FROM follows WHERE src <> dst").fetchall()
    members = {v for v, in con.sql("SELECT member_id FROM members UNION SELECT src FROM follows UNION SELECT dst FROM follows").fetchall()}
    cores = peeled(links)
    assert {tuple(r) for r in social.core_numbers(spark, data_dir).collect()} == {(v, cores.get(v, 0)) for v in members}
    if len(links) < 1000:  # the plain version tries every link
        assert {tuple(r) for r in social.follow_bridges(spark, data_dir).collect()} == splitting(links)
    calls = con.sql("""SELECT least(caller, callee), greatest(caller, callee), coalesce(duration, 0), epoch_us(started_at)
        FROM (SELECT * FROM call_records QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY received_at DESC) = 1)
        WHERE caller <> callee""").fetchall()
    number, talked, others = collections.Counter(), collections.Counter(), collections.defaultdict(set)
    for a, b, duration, _ in calls:
        number[a, b] += 1
        talked[a, b] += duration
        others[a].add(b)
        others[b].add(a)
    kept = strongest([(*tie, n) for tie, n in talked.items()])
    assert {tuple(r) for r in traffic.strongest_ties(spark, data_dir).collect()} == {(*t, number[t], talked[t]) for t in kept}
    source = min(others, key=lambda v: (-len(others[v]), v))
    found = traffic.earliest_contact(spark, data_dir).selectExpr("number", "unix_micros(reached_at)", "told_by", "steps")
    assert {tuple(r) for r in found.collect()} == {(v, *k) for v, k in spread([(a, b, t) for a, b, _, t in calls], source).items()}
