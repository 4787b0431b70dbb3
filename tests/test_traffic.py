import os

import pytest
from pyspark.sql import functions as F

from tests.sql_check import assert_same, connect
from weft.plans import friends, social, traffic
from weft.storage import Scratch


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", [
    (traffic.peak_concurrent_calls, traffic.PEAK_CONCURRENT_CALLS_SQL),
    (traffic.regional_call_traffic, traffic.REGIONAL_CALL_TRAFFIC_SQL),
    (traffic.registered_call_graph, traffic.REGISTERED_CALL_GRAPH_SQL),
    (traffic.call_communities, traffic.CALL_COMMUNITIES_SQL),
    (social.triangle_counts, social.TRIANGLE_COUNTS_SQL),
    (social.hops_to_most_followed, social.HOPS_TO_MOST_FOLLOWED_SQL),
    (friends.friend_suggestions, friends.FRIEND_SUGGESTIONS_SQL),
])
def test_queries_match_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same(query(spark, data_dir), connect(data_dir), sql)


def test_malformed_lines_are_set_aside_or_raise(spark, tmp_dir):
    # Made-up call lines: two good ones, one dropped, three malformed.
    rows = ["1,2,主叫,5", "2,1,漫游被叫,7", "-", "1,2,主叫", "x,2,主叫,5", "1,2,主叫,99999999999999999999"]
    lines = spark.createDataFrame([("cdr/1", r) for r in rows], "path string, line string")
    kept = traffic.load_registered_calls(lines, Scratch(spark, "test"), os.path.join(tmp_dir, "malformed"))
    assert sorted(map(tuple, kept.collect())) == [(1, 2, 5, "主叫"), (2, 1, 7, "被叫")]
    aside = spark.read.parquet(os.path.join(tmp_dir, "malformed"))
    assert sorted(r.line for r in aside.collect()) == sorted(rows[3:])
    with pytest.raises(ValueError, match="malformed call line"):
        traffic.load_registered_calls(lines, Scratch(spark, "test"), None)


def test_regions_hold_from_their_start_and_are_not_filled_in(spark):
    import datetime as dt

    hour = [dt.datetime(2017, 3, 1, h) for h in range(8)]
    # Made-up entries and calls.
    entries = spark.createDataFrame(
        [(1, " North ", hour[1]), (1, None, hour[3]), (1, "South", hour[5]), (2, "east", hour[0])],
        "number long, region string, valid_from timestamp")
    calls = spark.createDataFrame([(h, 1, 2, hour[h]) for h in range(8)], "call_id long, caller long, callee long, started_at timestamp")
    found = traffic.regions_at_start(calls, entries, Scratch(spark, "test")).orderBy("call_id").collect()
    assert [r.caller_region for r in found] == [None, "north", "north", None, None, "south", "south", "south"]
    assert {r.callee_region for r in found} == {"east"}


def test_duration_summaries_merge(spark):
    import datetime as dt
    import random

    # Made-up calls: one busy hour beyond the size of a summary, one with a single call, one without known durations.
    rng = random.Random(3)
    start = dt.datetime(2017, 3, 1, 5)
    rows = [(start + dt.timedelta(seconds=rng.randrange(3600)), int(rng.expovariate(0.01))) for _ in range(30_000)]
    rows += [(start + dt.timedelta(hours=2), 77), (start + dt.timedelta(hours=4), None)]
    saved = traffic.duration_summaries(spark.createDataFrame(rows, "started_at timestamp, duration int").repartition(5)).cache()
    hours = {r.period.hour: r for r in traffic.summarized_durations(saved, F.col("hour")).collect()}
    assert set(hours) == {5, 7} and tuple(hours[7])[1:] == (1, 77, 77)
    day = traffic.summarized_durations(saved, F.to_date("hour")).collect()
    assert len(day) == 1 and day[0].calls == 30_001
    known = [d for _, d in rows if d is not None]
    for found, own in ((hours[5], known[:-1]), (day[0], known)):
        for value, share in ((found.median_duration, 0.5), (found.p99_duration, 0.99)):
            assert value in own and sum(d < value for d in own) <= (share + 0.005) * len(own)
            assert sum(d <= value for d in own) >= (share - 0.005) * len(own)
