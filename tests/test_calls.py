import os

import pytest
from pyspark.sql import functions as F

from tests.sql_check import assert_same, connect
from weft.plans import calls
from weft.storage import Scratch


def test_registered_calls_fixture(spark):
    # Calls from the original example: only those between 1 and 2 remain.
    rows = [(1, 2, 176, "主叫"), (1, 2, 32, "主叫"), (1, 3, 12, "主叫"), (2, 3, 78, "主叫"),
            (2, 3, 12, "被叫"), (2, 5, 52, "被叫"), (2, 4, 28, "主叫")]
    df = spark.createDataFrame(rows, "caller long, callee long, duration int, call_type string")
    got = sorted(tuple(r) for r in calls.keep_registered_calls(df, Scratch(spark, "test")).collect())
    assert got == [(1, 2, 32, "主叫"), (1, 2, 176, "主叫")]


def test_clean_call_files_writes_and_counts(spark, tmp_dir):
    lines = spark.createDataFrame([("1,2,本地主叫,30",), ("-",), ("x",), ("1,2,未知,3",)], "line string")
    result = calls.clean_call_files(spark, lines, os.path.join(tmp_dir, "out"))
    assert result.kept == 2
    assert sorted(r.value for r in spark.read.text(result.path).collect()) == ["1,2,主叫,30", "x"]
    with pytest.raises(Exception):
        calls.clean_call_files(spark, lines, os.path.join(tmp_dir, "out"))


def test_call_type_summary_positions(spark):
    lines = spark.createDataFrame([(v,) for v in ["1,2,b,3", "1,2,a,3", "1,2,b", "1,2", "", "-", "1,2,,4"]],
                                  "line string")
    got = [tuple(r) for r in calls.summarize_call_types(lines, Scratch(spark, "t")).orderBy("position").collect()]
    assert got == [("b", 2, 1), ("", 1, 2), ("a", 1, 3)]


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP '2017-03-01 23:30:00 UTC' AS ts").select(calls.utc_day(F.col("ts")).alias("d"))
        assert str(df.first().d) == "2017-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_utc_hour_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        df = spark.sql(
            "SELECT * FROM VALUES (TIMESTAMP '2017-03-01 23:30:00 UTC'), (TIMESTAMP '1969-12-31 22:15:00 UTC') AS t(ts)"
        ).select(calls.utc_hour(F.col("ts")).alias("h"))
        assert sorted(r.h for r in df.collect()) == [22, 23]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", [
    (calls.call_type_summary, calls.CALL_TYPE_SUMMARY_SQL),
    (calls.normalize_call_types, calls.NORMALIZED_LINES_SQL),
    (calls.call_cleaning_audit, calls.CLEANING_AUDIT_SQL),
    (calls.registered_calls, calls.REGISTERED_CALLS_SQL),
    (calls.sum_by_key, calls.SUM_BY_CALLER_SQL),
    (calls.count_rows, calls.COUNT_ROWS_SQL),
    (calls.filter_not_equal, calls.FILTER_NOT_EQUAL_SQL),
    (calls.split_call_fields, calls.SPLIT_FIELDS_SQL),
    (calls.call_type_field, calls.CALL_TYPE_FIELD_SQL),
    (calls.call_field_count, calls.FIELD_COUNT_SQL),
    (calls.replace_call_type, calls.REPLACE_CALL_TYPE_SQL),
    (calls.text_sink, calls.TEXT_SINK_SQL),
    (calls.graph_from_edges, calls.CALL_GRAPH_VERTICES_SQL),
    (calls.join_vertices, calls.CALLER_OUT_DEGREE_SQL),
    (calls.export_edges, calls.EXPORT_EDGES_SQL),
    (calls.call_duration_by_type, calls.DURATION_BY_TYPE_SQL),
    (calls.caller_day_activity, calls.CALLER_DAY_ACTIVITY_SQL),
    (calls.reciprocal_call_pairs, calls.RECIPROCAL_CALL_PAIRS_SQL),
    (calls.call_hour_profile, calls.CALL_HOUR_PROFILE_SQL),
    (calls.busiest_callees_per_day, calls.BUSIEST_CALLEES_SQL),
    (calls.long_call_share, calls.LONG_CALL_SHARE_SQL),
    (calls.call_minutes_histogram, calls.CALL_MINUTES_HISTOGRAM_SQL),
])
def test_call_queries_match_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same(query(spark, data_dir), connect(data_dir), sql)


def test_distinct_callers_estimate_is_close(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r.day: r.callers_estimate for r in calls.approx_distinct_callers(spark, data_dir).collect()}
    exact = dict(connect(data_dir).sql(
        "SELECT (started_at AT TIME ZONE 'UTC')::DATE, count(DISTINCT caller) FROM call_records GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_reciprocal_pairs_against_brute_force(spark):
    # Made-up calls with repeats, a self-call, a one-way pair and a hot number.
    rows = [(1, 2), (2, 1), (2, 1), (3, 3), (3, 3), (4, 5), (9, 1), (1, 9), (9, 2), (2, 9), (9, 4), (4, 9), (9, 4)]
    df = spark.createDataFrame([(a, b, 10, "主叫") for a, b in rows],
                               "caller long, callee long, duration int, call_type string")
    counts = {}
    for a, b in rows:
        counts[(a, b)] = counts.get((a, b), 0) + 1
    want = sorted((a, b, n, counts[(b, a)]) for (a, b), n in counts.items() if a < b and (b, a) in counts)
    assert sorted(tuple(r) for r in calls.reciprocal_pairs(df).collect()) == want


def test_activity_by_caller_day_splits_at_utc_midnight(spark):
    df = spark.sql(
        "SELECT * FROM VALUES "
        "(1L, 2L, 10, TIMESTAMP '2017-03-01 23:59:59 UTC'), (1L, 2L, 5, TIMESTAMP '2017-03-02 00:00:00 UTC'), "
        "(1L, 3L, 7, TIMESTAMP '2017-03-02 12:00:00 UTC'), (1L, 2L, 1, TIMESTAMP '2017-03-02 13:00:00 UTC') "
        "AS t(caller, callee, duration, started_at)"
    )
    got = sorted((r.caller, str(r.day), r.calls, r.distinct_callees, r.total_duration)
                 for r in calls.activity_by_caller_day(df).collect())
    assert got == [(1, "2017-03-01", 1, 1, 10), (1, "2017-03-02", 3, 2, 13)]


def test_busiest_callees_by_day_ranks_ties_by_number(spark):
    # Made-up calls over two UTC days; numbers 5 and 7 tie on the first day.
    df = spark.sql(
        "SELECT * FROM VALUES "
        "(1L, 7L, TIMESTAMP '2017-03-01 01:00:00 UTC'), (2L, 7L, TIMESTAMP '2017-03-01 02:00:00 UTC'), "
        "(1L, 5L, TIMESTAMP '2017-03-01 03:00:00 UTC'), (3L, 5L, TIMESTAMP '2017-03-01 23:59:59 UTC'), "
        "(1L, 9L, TIMESTAMP '2017-03-01 04:00:00 UTC'), (1L, 8L, TIMESTAMP '2017-03-01 05:00:00 UTC'), "
        "(1L, 9L, TIMESTAMP '2017-03-02 00:00:00 UTC') AS t(caller, callee, started_at)"
    )
    got = sorted((str(r.day), r.rank, r.callee, r.calls) for r in calls.busiest_callees_by_day(df, 3).collect())
    assert got == [("2017-03-01", 1, 5, 2), ("2017-03-01", 2, 7, 2), ("2017-03-01", 3, 8, 1), ("2017-03-02", 1, 9, 1)]


def test_long_call_shares_against_brute_force(spark):
    # Made-up calls: one number with many calls, a null duration, and a call
    # exactly at the threshold, which is not long.
    rows = [(1, 301), (1, 300), (1, None), (1, 5000), (2, 10), (3, 301)] + [(4, d) for d in range(0, 1000, 7)]
    df = spark.createDataFrame(rows, "caller long, duration int")
    want = {}
    for caller, d in rows:
        n, k = want.get(caller, (0, 0))
        want[caller] = (n + 1, k + (1 if d is not None and d > 300 else 0))
    got = {r.caller: (r.calls, r.long_calls, r.long_share) for r in calls.long_call_shares(df, 300).collect()}
    assert got == {c: (n, k, k / n) for c, (n, k) in want.items()}


def test_minutes_histogram_bands_and_skips(spark):
    # Made-up calls: band edges at 59/60 seconds, a null duration and a type
    # carrying neither marker.
    rows = [(59, "主叫"), (60, "主叫"), (119, "主叫X"), (0, "被叫"), (None, "主叫"), (300, "呼转")]
    df = spark.createDataFrame(rows, "duration int, call_type string")
    got = sorted(tuple(r) for r in calls.minutes_histogram(df).collect())
    assert got == [("主叫", 0, 1), ("主叫", 1, 2), ("被叫", 0, 1)]
