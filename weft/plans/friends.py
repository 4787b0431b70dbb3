"""Friend-list jobs: parsing raw adjacency lists into id sets, set algebra
per member, and friend-of-friend suggestions.

A friends string is split on single spaces; a row whose string is null or
empty or holds any token that is not a 64-bit decimal integer is malformed
and ignored.  Rows of one member merge into ``N(u)``.  Everything is kept as
exploded ``(member, friend)`` pairs until the final per-member collect, so no
list is ever held whole except as one output row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.fields import parse_id_set
from weft.plans.sql import split_sql
from weft.storage import Scratch
from weft.tables import load

def _empty_ids():
    return F.array().cast("array<bigint>")


def parsed_rows(friend_lists: DataFrame) -> DataFrame:
    """Well-formed rows only: ``member_id, friend_ids`` (sorted, distinct)."""
    return friend_lists.select("member_id", parse_id_set("friends").alias("friend_ids")).filter(
        F.col("friend_ids").isNotNull()
    )


def friend_pairs(friend_lists: DataFrame) -> DataFrame:
    """Distinct ``(member_id, friend)`` pairs: ``friend`` is in ``N(member_id)``."""
    return parsed_rows(friend_lists).select("member_id", F.explode("friend_ids").alias("friend")).distinct()


def _collect_sorted(pairs: DataFrame, owners: DataFrame, value: str, name: str) -> DataFrame:
    """Per owner, the sorted distinct values (an empty array when none)."""
    grouped = pairs.groupBy("member_id").agg(F.array_sort(F.collect_set(value)).alias(name))
    return owners.join(grouped, "member_id", "left").select(
        "member_id", F.coalesce(F.col(name), _empty_ids()).alias(name)
    )


def merged_friend_sets(friend_lists: DataFrame) -> DataFrame:
    """One row per member_id in the lists: union of its well-formed rows."""
    owners = friend_lists.select("member_id").distinct()
    return _collect_sorted(friend_pairs(friend_lists), owners, "friend", "friend_ids")


def unreciprocated_friends(friend_lists: DataFrame) -> DataFrame:
    """Per member with a well-formed row: listed ids that do not list it back."""
    pairs = friend_pairs(friend_lists)
    reversed_ = pairs.select(F.col("friend").alias("member_id"), F.col("member_id").alias("friend"))
    one_sided = pairs.join(reversed_, ["member_id", "friend"], "left_anti")
    owners = parsed_rows(friend_lists).select("member_id").distinct()
    return _collect_sorted(one_sided, owners, "friend", "unreciprocated")


#: Friends of one list that a task pairs with the whole list at once.
_SHARE = 256

#: Pairs of people that a task should hold.  Lists say little of that by their
#: size in bytes, as each of them is told to everyone on it.
_HELD = 500_000


def _tasks(pairs: DataFrame, made: Column) -> int:
    """Tasks among which to deal the pairs of people that arise, ``made`` of
    them from each list.  There are two at least: Spark gives up dealing by key
    for one."""
    arising = pairs.groupBy("member_id").agg(made.alias("n")).agg(F.sum("n")).first()[0] or 0
    return max(2, math.ceil(arising / _HELD))


def _shares(pairs: DataFrame):
    """``pairs`` with the ``share`` of the list that each belongs to, and a
    function that repeats pairs for every share of their list.  A long list is
    divided into shares that each meet the whole list in a task of their own."""
    shares = pairs.groupBy("member_id").agg((1 + F.floor(F.count(F.lit(1)) / _SHARE)).alias("shares"))
    one = pairs.join(shares, "member_id").select("member_id", "friend", F.pmod(F.xxhash64("friend"), F.col("shares")).alias("share"))

    def whole(some: DataFrame) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share")
        return some.join(shares, "member_id").select("member_id", "friend", every)

    return one, whole


def _co_listed(pairs: DataFrame, tasks: int) -> DataFrame:
    """``f, g`` for every two entries of one list, once for each list, made in
    so many tasks.  A join keeps the rows of one key on its right side in
    memory, so the short shares stand there and not the whole lists."""
    one, whole = _shares(pairs)
    dealt = lambda some: some.repartition(tasks, "member_id", "share")
    return dealt(whole(pairs)).alias("b").join(dealt(one).alias("a"), ["member_id", "share"]).select(
        F.col("a.friend").alias("f"), F.col("b.friend").alias("g"))


def _either_way(pairs: DataFrame) -> DataFrame:
    return pairs.unionByName(pairs.select(F.col("friend").alias("member_id"), F.col("member_id").alias("friend"))).distinct()


def friend_of_friend_candidates(friend_lists: DataFrame, symmetrize: bool = False) -> DataFrame:
    """``member_id, candidates`` = (union of N(u) over u listing f) - f - N(f).

    Only members listed by someone and owning a well-formed row appear.
    Friendship is taken as listed, or with ``symmetrize`` as mutual if either
    lists the other; then everyone listed by a well-formed row has a list.
    Lists travel to those they name in shares of about ``_SHARE`` ids, as
    arrays, and so does everyone's own list.  They are only taken apart where
    they arrive, so no pair of people is ever moved.  Tasks there are as many
    as the pairs need, which are counted first.
    """
    pairs = friend_pairs(friend_lists)
    if symmetrize:
        pairs = _either_way(pairs)
    owners = (pairs if symmetrize else parsed_rows(friend_lists)).select(F.col("member_id").alias("friend")).distinct()
    pairs = Scratch(friend_lists.sparkSession, "friend-pairs").save(
        pairs.join(owners.withColumn("owns", F.lit(True)), "friend", "left"), "pairs")
    tasks = _tasks(pairs, F.count(F.lit(1)).cast("double") * (1 + F.count("owns")))
    one, whole = _shares(pairs)
    lists = one.groupBy("member_id", "share").agg(F.collect_list("friend").alias("ids"))
    told = whole(pairs.filter("owns")).join(lists, ["member_id", "share"]).select(
        F.col("friend").alias("f"), "ids", F.lit(False).alias("own"))
    arrived = told.unionByName(lists.select(F.col("member_id").alias("f"), "ids", F.lit(True).alias("own"))).repartition(tasks, "f")
    known = arrived.select("f", "own", F.explode("ids").alias("g")).groupBy("f", "g").agg(
        F.max("own").alias("own"), F.min("own").alias("only_own"))
    # Who is listed by someone is told of at least one id, the own one.
    stranger = F.when(~F.col("own") & (F.col("f") != F.col("g")), F.col("g"))
    return known.groupBy(F.col("f").alias("member_id")).agg(
        F.array_sort(F.collect_list(stranger)).alias("candidates"), F.min("only_own").alias("_unlisted")
    ).filter("not _unlisted").select("member_id", "candidates")


def suggest_friends(friend_lists: DataFrame) -> DataFrame:
    """``member_id, suggested_id, common_friends`` for every two people who are
    not friends but share one.  Being listed by either side makes friends.

    Common friends are counted for the lower id first and then written for
    both, so each pair moves once.  Friends are found by that same count.
    """
    pairs = _either_way(friend_pairs(friend_lists).filter(F.col("member_id") != F.col("friend")))
    pairs = Scratch(friend_lists.sparkSession, "friend-pairs").save(pairs, "pairs")
    tasks = _tasks(pairs, F.pow(F.count(F.lit(1)), F.lit(2)) / 2)
    friends = pairs.select(F.col("member_id").alias("f"), F.col("friend").alias("g"), F.lit(True).alias("friends"))
    met = _co_listed(pairs, tasks).withColumn("friends", F.lit(False)).unionByName(friends).filter(F.col("f") < F.col("g"))
    strangers = met.repartition(tasks, "f", "g").groupBy("f", "g").agg(
        F.count(F.lit(1)).alias("common_friends"), F.max("friends").alias("friends")).filter("not friends")
    return strangers.select(F.inline(F.array(
        F.struct(F.col("f").alias("member_id"), F.col("g").alias("suggested_id"), "common_friends"),
        F.struct(F.col("g").alias("member_id"), F.col("f").alias("suggested_id"), "common_friends"),
    )))


# ---------------------------------------------------------------------------
# Query functions over a folder of input tables.

def parse_friend_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_rows(load(spark, data_dir, "friend_lists"))


def set_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = parsed_rows(load(spark, data_dir, "friend_lists"))
    return rows.select("member_id", F.array_remove("friend_ids", F.col("member_id")).alias("friend_ids"))


def set_union_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_friend_sets(load(spark, data_dir, "friend_lists"))


def set_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    return unreciprocated_friends(load(spark, data_dir, "friend_lists"))


def second_degree_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    return friend_of_friend_candidates(load(spark, data_dir, "friend_lists"))


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return suggest_friends(load(spark, data_dir, "friend_lists"))


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    members = load(spark, data_dir, "members").select("member_id", "name", "age")
    lists = load(spark, data_dir, "friend_lists").select("member_id", "friends", F.lit(True).alias("_matched"))
    joined = members.join(lists, "member_id", "left")
    return joined.select(
        "member_id", "name", "age",
        F.when(F.col("_matched").isNull(), F.lit("")).otherwise(F.col("friends")).alias("friends"),
    )


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL.

_TOKENS = f"(SELECT member_id, friends, {split_sql('friends', ' ')} AS t FROM friend_lists)"

_WELL_FORMED = (
    "(SELECT member_id, list_sort(list_distinct(list_transform(t, lambda x: x::BIGINT))) AS ids FROM "
    f"{_TOKENS} WHERE friends IS NOT NULL AND friends <> '' "
    "AND list_bool_and(list_transform(t, lambda x: regexp_full_match(x, '[+-]?[0-9]+') "
    "AND TRY_CAST(x AS BIGINT) IS NOT NULL)) IS NOT FALSE)"
)

_PAIRS = f"(SELECT DISTINCT member_id AS u, unnest(ids) AS f FROM {_WELL_FORMED})"

FRIEND_ID_SETS_SQL = f"SELECT member_id, ids AS friend_ids FROM {_WELL_FORMED}"

FRIEND_IDS_WITHOUT_SELF_SQL = (
    f"SELECT member_id, list_filter(ids, lambda x: x <> member_id) AS friend_ids FROM {_WELL_FORMED}"
)

MERGED_FRIEND_SETS_SQL = (
    "SELECT o.member_id, coalesce(s.ids, []::BIGINT[]) AS friend_ids "
    "FROM (SELECT DISTINCT member_id FROM friend_lists) o LEFT JOIN "
    f"(SELECT u AS member_id, list_sort(list(f)) AS ids FROM {_PAIRS} GROUP BY u) s USING (member_id)"
)

UNRECIPROCATED_SQL = (
    "SELECT o.member_id, coalesce(s.ids, []::BIGINT[]) AS unreciprocated "
    f"FROM (SELECT DISTINCT member_id FROM {_WELL_FORMED}) o LEFT JOIN "
    f"(SELECT u AS member_id, list_sort(list(f)) AS ids FROM (SELECT u, f FROM {_PAIRS} "
    f"EXCEPT SELECT f, u FROM {_PAIRS}) GROUP BY u) s USING (member_id)"
)

SECOND_DEGREE_SQL = f"""
WITH p AS {_PAIRS},
co AS (SELECT DISTINCT a.f, b.f AS g FROM p a JOIN p b ON a.u = b.u WHERE a.f <> b.f),
cand AS (SELECT f, g FROM co EXCEPT SELECT u, f FROM p),
subjects AS (SELECT DISTINCT f AS member_id FROM p WHERE f IN (SELECT member_id FROM {_WELL_FORMED}))
SELECT s.member_id, coalesce(c.ids, []::BIGINT[]) AS candidates
FROM subjects s LEFT JOIN (SELECT f, list_sort(list(g)) AS ids FROM cand GROUP BY f) c ON c.f = s.member_id
"""

FRIEND_SUGGESTIONS_SQL = f"""
WITH one AS (SELECT u, f FROM {_PAIRS} WHERE u <> f),
p AS (SELECT u, f FROM one UNION SELECT f, u FROM one)
SELECT a.f AS member_id, b.f AS suggested_id, count(*)::BIGINT AS common_friends
FROM p a JOIN p b ON a.u = b.u AND a.f <> b.f
WHERE (a.f, b.f) NOT IN (SELECT (u, f) FROM p)
GROUP BY 1, 2
"""

MEMBERS_WITH_LISTS_SQL = (
    "SELECT m.member_id, m.name, m.age, CASE WHEN l.member_id IS NULL THEN '' ELSE l.friends END AS friends "
    "FROM members m LEFT JOIN friend_lists l ON l.member_id = m.member_id"
)
