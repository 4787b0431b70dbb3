"""Similar sets and random walks against plain Python on small made-up graphs."""

import itertools
import os
import random

import numpy as np
import pytest

from tests.sql_check import assert_same, connect
from weft.operators.similar_sets import similar_sets
from weft.plans import social
from weft.storage import Scratch


def made_up_sets():
    rng = random.Random(4)
    sets = {i: set(rng.sample(range(12), rng.randint(1, 7))) for i in range(60)}  # few items, so all are popular
    sets |= {i: {100, 101, 102} for i in range(60, 75)}  # equal sets
    sets |= {75: {100, 101, 102, 103, 104, 105}, 76: {100, 101, 200}, 77: {100, 300, 301}}  # exactly a half; a half; less
    return sets | {i: set(range(400 + i, 440 + i)) for i in range(80, 100)}  # long ones that shift item by item


@pytest.mark.parametrize("popular, least", [(5, 0.5), (1000, 0.8)])
def test_similar_sets_are_all_found(spark, popular, least):
    sets = {i: s for i, s in made_up_sets().items() if len(s) >= 3}
    expected = {(a, b, len(x & y), len(x & y) / len(x | y)) for (a, x), (b, y) in itertools.combinations(sorted(sets.items()), 2)
                if len(x & y) >= least * len(x | y)}
    rows = [(i, item) for i, s in made_up_sets().items() for item in s]
    found = similar_sets(spark.createDataFrame(rows, "id long, item long"), Scratch(spark, "t"), least, popular=popular).collect()
    assert sorted(map(tuple, found)) == sorted(expected) and len(expected) > 100


def test_sets_that_may_share_one_item_are_refused(spark):
    with pytest.raises(ValueError):
        similar_sets(spark.createDataFrame([], "id long, item long"), Scratch(spark, "t"), least=0.5, smallest=2)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_similar_followings_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same(social.similar_followings(spark, data_dir), connect(data_dir), social.SIMILAR_FOLLOWINGS_SQL)


def exact_visits(edges, n, steps):
    step = np.zeros((n, n))
    for a, b in edges:
        step[a, b] = 1
    step = 0.85 * step / np.maximum(step.sum(1), 1)[:, None]
    return sum(np.linalg.matrix_power(step, k) for k in range(1, steps + 1))


@pytest.fixture(scope="module")
def edges():
    rng = random.Random(8)
    found = {tuple(rng.sample(range(100), 2)) for _ in range(350)}
    found |= {(i, 0) for i in range(1, 90, 2)} | {(1, i) for i in range(2, 100)}  # one whom many follow, one who follows nearly all
    return sorted(found | {(100, 101), (101, 102), (102, 100), (103, 104)})  # a ring that walks stay in, and a dead end


def test_suggestions_and_their_visits_are_close_to_exact(spark, edges):
    exact = exact_visits(edges, 105, 8)
    for a, b in edges:
        exact[a, b] = 0
    np.fill_diagonal(exact, 0)
    rows = [tuple(r) for r in social.most_met(spark.createDataFrame(edges, "src long, dst long"), Scratch(spark, "t"), most=100, steps=8).collect()]
    assert len({r[:2] for r in rows}) == len(rows) and all(exact[a, b] > 0 for a, b, _ in rows)
    seen = np.zeros_like(exact)
    for a, b, visits in rows:
        seen[a, b] = visits
    assert np.abs(seen - exact).mean() < 0.01 and np.abs(seen - exact)[100:].max() < 0.02
    best = np.argsort(-seen, 1)[:, :5]
    assert np.take_along_axis(exact, best, 1).sum() >= 0.95 * np.sort(exact, 1)[:, -5:].sum()
    assert {b for a, b, _ in rows if a == 100} == {102} and not [r for r in rows if r[0] == 103]


def test_nobody_follows_anyone(spark):
    empty = spark.createDataFrame([], "src long, dst long")
    assert social.most_met(empty, Scratch(spark, "t")).isEmpty()
    assert similar_sets(empty.toDF("id", "item"), Scratch(spark, "t")).isEmpty()
