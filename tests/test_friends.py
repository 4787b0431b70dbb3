import os
import re

import pytest

from pyspark.sql import functions as F

from tests.sql_check import assert_same, connect
from weft.plans import friends

LISTS = [(1, "2 3 4"), (2, "1 3 4 5"), (3, "1 2 4"), (4, "1 2 3"), (5, "2 6"), (6, "5 7 8"), (7, "6"), (8, "6")]


def candidates(spark, rows):
    df = spark.createDataFrame(rows, "member_id long, friends string")
    return {r.member_id: r.candidates for r in friends.friend_of_friend_candidates(df).collect()}


def test_second_degree_fixture(spark):
    assert candidates(spark, LISTS) == {1: [5], 2: [6], 3: [5], 4: [5], 5: [1, 3, 4, 7, 8], 6: [2], 7: [5, 8],
                                        8: [5, 7]}


def test_second_degree_takes_lists_as_given(spark):
    assert candidates(spark, [(1, "2 3"), (2, "4")]) == {2: [3]}
    assert candidates(spark, [(1, "2"), (2, "1")]) == {1: [], 2: []}


def test_malformed_rows_are_ignored_and_rows_merge(spark):
    rows = [(1, "2 3"), (1, "4"), (2, "n/a 1"), (2, None), (3, ""), (4, "1  2")]
    df = spark.createDataFrame(rows, "member_id long, friends string")
    merged = {r.member_id: r.friend_ids for r in friends.merged_friend_sets(df).collect()}
    assert merged == {1: [2, 3, 4], 2: [], 3: [], 4: []}
    one_sided = {r.member_id: r.unreciprocated for r in friends.unreciprocated_friends(df).collect()}
    assert one_sided == {1: [2, 3, 4]}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", [
    (friends.parse_friend_ids, friends.FRIEND_ID_SETS_SQL),
    (friends.set_remove, friends.FRIEND_IDS_WITHOUT_SELF_SQL),
    (friends.set_union_by_key, friends.MERGED_FRIEND_SETS_SQL),
    (friends.set_difference, friends.UNRECIPROCATED_SQL),
    (friends.second_degree_friends, friends.SECOND_DEGREE_SQL),
    (friends.join_left, friends.MEMBERS_WITH_LISTS_SQL),
])
def test_friend_queries_match_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same(query(spark, data_dir), connect(data_dir), sql)


def test_one_sided_lists_can_count_both_ways(spark):
    lists = spark.createDataFrame([(1, "2 3"), (4, "3")], "member_id long, friends string")
    found = friends.friend_of_friend_candidates(lists, symmetrize=True)
    assert {r.member_id: r.candidates for r in found.collect()} == {1: [4], 2: [3], 3: [2], 4: [1]}


def test_a_long_list_is_shared_out_and_complete(spark):
    lists = spark.createDataFrame([(0, " ".join(map(str, range(1, 601)))), (1, "0")], "member_id long, friends string")
    found = friends.friend_of_friend_candidates(lists)
    assert {r.member_id: len(r.candidates) for r in found.collect()} == {0: 0, 1: 599}


def test_pairs_of_people_are_not_moved(spark):
    lists = spark.createDataFrame(LISTS, "member_id long, friends string")
    plan = friends.friend_of_friend_candidates(lists)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(f#" in plan and not re.search(r"hashpartitioning\(f#\d+L?, g#", plan)


def test_tasks_follow_the_pairs_that_lists_make(spark):
    everyone = " ".join(map(str, range(1, 1201)))
    lists = spark.createDataFrame([(0, everyone), *((i, "0") for i in range(1, 1201))], "member_id long, friends string")
    found = friends.friend_of_friend_candidates(lists)
    assert found.select(F.spark_partition_id()).distinct().count() == 3  # for 1,200 times 1,200 pairs


def test_second_degree_with_missing_ids_and_empty_lists(spark):
    assert candidates(spark, [(None, "1 2"), (1, "2 2 1"), (2, ""), (3, None)]) == {1: []}
    assert candidates(spark, [(1, None)]) == {}


def suggested(spark, rows):
    found = friends.suggest_friends(spark.createDataFrame(rows, "member_id long, friends string"))
    return found.select(F.spark_partition_id()).distinct().count(), sorted(map(tuple, found.collect()))


def test_suggestions_count_common_friends_both_ways(spark):
    assert suggested(spark, [(1, "2 3"), (1, "2 2 1"), (4, "3 2"), (5, "4"), (None, "1 5"), (2, ""), (3, None), (6, "x 1")])[1] == [
        (1, 4, 2), (2, 3, 2), (2, 5, 1), (3, 2, 2), (3, 5, 1), (4, 1, 2), (5, 2, 1), (5, 3, 1)]
    assert suggested(spark, [(1, "2"), (3, None)])[1] == []


def test_tasks_follow_the_pairs_that_are_suggested(spark):
    tasks, found = suggested(spark, [(0, " ".join(map(str, range(1, 1601))))])
    assert tasks == 3 and len(found) == 1600 * 1599  # half of them are counted
