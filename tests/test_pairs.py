import os

import duckdb
import pytest

from tests.sql_check import assert_same, connect
from weft.plans import pairs
from weft.sources.generated import generate_pairs, pseudo_random_int_sql


def test_same_pairs_whatever_the_partitioning(spark):
    one = {tuple(r) for r in generate_pairs(spark, 5000, seed=7, partitions=1).collect()}
    many = {tuple(r) for r in generate_pairs(spark, 5000, seed=7, partitions=13).collect()}
    assert one == many and len(one) == 5000
    assert {k for k, _ in one} == set(range(5000))
    other_seed = {tuple(r) for r in generate_pairs(spark, 5000, seed=8).collect()}
    assert other_seed != one


def test_values_span_signed_32_bit_range(spark):
    values = [r.value for r in generate_pairs(spark, 20000).collect()]
    assert min(values) < -2**30 and max(values) > 2**30
    assert len(set(values)) > 19900


def test_sql_formula_matches(spark):
    got = {tuple(r) for r in generate_pairs(spark, 1000, seed=42).collect()}
    sql = f"SELECT i::INTEGER, {pseudo_random_int_sql('i', 42)} FROM range(1000) r(i)"
    assert got == set(duckdb.sql(sql).fetchall())


def test_grouped_keys_cover_every_key(spark):
    grouped = pairs.group_keys_by_value(generate_pairs(spark, 3000)).collect()
    keys = [k for r in grouped for k in r["keys"]]
    assert sorted(keys) == list(range(3000))


@pytest.mark.parametrize("query, sql", [
    (pairs.generate_pairs, pairs.GENERATED_PAIRS_SQL),
    (pairs.swap_and_group_pairs, pairs.KEYS_BY_VALUE_SQL),
    (pairs.limit_rows, pairs.FIRST_SWAPPED_PAIRS_SQL),
])
def test_pair_queries_match_sql(spark, data_root, query, sql):
    data_dir = os.path.join(data_root, "sf0.001")
    assert_same(query(spark, data_dir), connect(data_dir), sql)
