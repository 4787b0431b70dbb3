import os

from pyspark.sql import functions as F

from tests.sql_check import assert_same, connect
from weft.plans.calls import normalize_call_lines
from weft.streaming.jobs import (
    call_records_table,
    call_type_counts_table,
    start_call_cleaning,
    start_call_record_ingest,
    start_call_type_counts,
    word_counts_table,
)

DRAIN = {"availableNow": True}


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def waves(df, parts):
    key = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    return [df.filter(key == k) for k in range(parts)]


def test_cleaning_resumes_without_loss_or_repeats(spark, data_root, tmp_dir):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "cdr_lines.parquet"))
    source, out, ckpt = (os.path.join(tmp_dir, d) for d in ("src", "out", "ckpt"))
    for part in waves(lines, 3):
        part.write.mode("append").parquet(source)
        run(start_call_cleaning(spark, source, out, ckpt, DRAIN))
    run(start_call_cleaning(spark, source, out, ckpt, DRAIN))  # restart with nothing new
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == sorted(r.line for r in normalize_call_lines(lines).collect())


def test_call_type_counts_stream(spark, data_root, tmp_dir):
    from weft.plans.calls import CALL_TYPE_COUNTS_SQL

    data_dir = os.path.join(data_root, "sf0.001")
    lines = spark.read.parquet(os.path.join(data_dir, "cdr_lines.parquet"))
    source, ckpt = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "ckpt")
    table = call_type_counts_table(os.path.join(tmp_dir, "counts"), buckets=4)
    for part in waves(lines, 2):
        part.write.mode("append").parquet(source)
        run(start_call_type_counts(spark, source, table, ckpt, DRAIN))
    assert_same(table.read(spark), connect(data_dir), CALL_TYPE_COUNTS_SQL)


def test_ingest_keeps_latest_copy_and_replays_idempotently(spark, tmp_dir):
    import datetime as dt

    schema = ("call_id BIGINT, caller BIGINT, callee BIGINT, duration INT, call_type STRING, "
              "started_at TIMESTAMP, received_at TIMESTAMP")
    day = [dt.datetime(2017, 3, d) for d in range(1, 4)]  # made-up call records
    newer = spark.createDataFrame([(1, 10, 20, 5, "x", day[0], day[2]), (2, 11, 21, 6, None, day[0], day[0])], schema)
    older = spark.createDataFrame([(1, 10, 20, None, "y", day[0], day[1])], schema)
    source, ckpt = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "ckpt")
    table = call_records_table(os.path.join(tmp_dir, "calls"), buckets=4)
    for batch in (newer, older):  # the copy received earlier arrives last
        batch.write.mode("append").parquet(source)
        run(start_call_record_ingest(spark, source, table, ckpt, DRAIN))
    table.merge(older, 99)  # a replayed batch changes nothing
    got = {r.call_id: (r.duration, r.call_type) for r in table.read(spark).collect()}
    assert got == {1: (5, "x"), 2: (6, None)}


def test_keyed_table_refuses_foreign_folders(spark, tmp_dir):
    import pytest

    folder = os.path.join(tmp_dir, "someone-elses")
    spark.createDataFrame([(1,)], "x int").write.parquet(folder)
    table = word_counts_table(folder, buckets=2)
    with pytest.raises(ValueError):
        table.merge(spark.createDataFrame([("w", 1)], "word string, count bigint"), 0)
    assert spark.read.parquet(folder).count() == 1


def test_merge_stopped_at_any_step_can_be_replayed(spark, tmp_dir, monkeypatch):
    import pytest

    from weft.streaming import keyed

    table = word_counts_table(os.path.join(tmp_dir, "counts"), buckets=2)
    batches = [spark.createDataFrame([(w, n) for w in "abcdef"[:n + 3]], "word string, count bigint") for n in (1, 2, 3)]
    expected = {}
    for epoch, batch in enumerate(batches):
        for step in ("write_marker", "rename_path"):
            def stop(*args):
                raise OSError("stopped for the test")

            with monkeypatch.context() as patch:
                patch.setattr(keyed, step, stop)
                with pytest.raises(OSError):
                    table.merge(batch, epoch)
            if expected:
                assert {r.word: r["count"] for r in table.read(spark).collect()} == expected
        table.merge(batch, epoch)
        table.merge(batch, epoch)
        expected |= {r.word: r["count"] for r in batch.collect()}
        assert {r.word: r["count"] for r in table.read(spark).collect()} == expected


def test_hourly_traffic_takes_back_older_copies_and_survives_stops(spark, tmp_dir, monkeypatch):
    import datetime as dt

    import pytest

    from weft.streaming.jobs import CALL_RECORD_SCHEMA, HourlyTraffic

    def record(call, duration, hour, received):  # a made-up call record
        return call, 1, 2, duration, "x", dt.datetime(2017, 3, 1, hour, 30), dt.datetime(2017, 3, 2, received)

    batches = [
        ([record(1, 10, 5, 1), record(2, None, 5, 1), record(2, None, 5, 1)], {5: (2, 10)}),
        ([record(1, 20, 6, 3), record(3, 7, 5, 1)], {5: (2, 7), 6: (1, 20)}),
        ([record(1, 99, 7, 2), record(2, 4, 8, 4), record(3, 1, 8, 4)], {6: (1, 20), 8: (2, 5)}),
    ]
    traffic = HourlyTraffic(os.path.join(tmp_dir, "traffic"), buckets=2)
    for epoch, (rows, expected) in enumerate(batches):
        batch = spark.createDataFrame(rows, CALL_RECORD_SCHEMA)

        def stop(*args):
            raise OSError("stopped for the test")

        with monkeypatch.context() as patch:  # totals are written, the copies are not
            patch.setattr(traffic.calls, "merge", stop)
            with pytest.raises(OSError):
                traffic.add(batch, epoch)
        traffic.add(batch, epoch)
        traffic.add(batch, epoch)
        got = {r.hour.hour: (r.calls, r.total_duration) for r in traffic.read(spark).collect()}
        assert got == expected


def test_sessions_join_split_and_move_as_copies_arrive(spark, tmp_dir, monkeypatch):
    import datetime as dt

    import pytest

    from weft.streaming.jobs import CALL_RECORD_SCHEMA
    from weft.streaming.sessions import CallerSessions

    start = dt.datetime(2017, 3, 1, 12)

    def record(call, caller, minute, received, duration=1):  # a made-up call record
        return call, caller, 9, duration, "x", start + dt.timedelta(minutes=minute), start + dt.timedelta(days=received)

    batches = [
        [record(1, 1, 0, 1), record(2, 1, 60, 1), record(3, 2, 5, 1, None), record(3, 2, 5, 1, None)],
        [record(4, 1, 30, 1, 7)],  # joins the two sessions, exactly the quiet time from both
        [record(4, 2, 31, 3), record(5, 1, 200, 1), record(5, 1, 190, 0)],  # moves to another caller; an older copy changes nothing
        [record(3, 1, 210, 4, 5), record(4, 3, 0, 5), record(4, 1, 0, 2)],  # the second caller has no call left
    ]
    expected, latest = [], {}
    for rows in batches:
        for r in rows:
            if r[0] not in latest or r[6] > latest[r[0]][6]:
                latest[r[0]] = r
        sessions = []
        for _, caller, _, duration, _, at, _ in sorted(latest.values(), key=lambda r: (r[1], r[5])):
            if sessions and sessions[-1][0] == caller and at - sessions[-1][2] <= dt.timedelta(minutes=30):
                sessions[-1] = (caller, sessions[-1][1], at, sessions[-1][3] + 1, sessions[-1][4] + (duration or 0))
            else:
                sessions.append((caller, at, at, 1, duration or 0))
        expected.append(sessions)
    table = CallerSessions(os.path.join(tmp_dir, "sessions"), buckets=2)
    for epoch, (rows, sessions) in enumerate(zip(batches, expected)):
        batch = spark.createDataFrame(rows, CALL_RECORD_SCHEMA)

        def stop(*args):
            raise OSError("stopped for the test")

        for step in (table.slots, table.calls) if epoch % 2 else (table.sessions,):
            with monkeypatch.context() as patch:
                patch.setattr(step, "merge", stop)
                with pytest.raises(OSError):
                    table.add(batch, epoch)
        table.add(batch, epoch)
        assert sorted(map(tuple, table.read(spark).collect())) == sessions


def test_sessions_read_a_batch_and_its_slots_once(spark, tmp_dir):
    import datetime as dt

    from weft.streaming.jobs import CALL_RECORD_SCHEMA
    from weft.streaming.sessions import CallerSessions, join_slots

    at = dt.datetime(2017, 3, 1, 12)
    # Made-up call records, some without a caller, a start or a time of receipt.
    rows = [(1, 1, 9, 5, "x", at, at), (2, None, 9, 5, "x", at, at), (3, 1, 9, 5, "x", None, at), (4, 2, 9, None, None, at, at),
            (5, 3, 9, 5, "x", at, None)]
    table, read = CallerSessions(os.path.join(tmp_dir, "sessions"), buckets=2), spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    for epoch in range(2):
        table.add(spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), CALL_RECORD_SCHEMA), epoch)
        assert sorted(map(tuple, table.read(spark).collect())) == [(1, at, at, 1, 5), (2, at, at, 1, 0)]
        assert read.value == (epoch + 1) * len(rows)
    plan = join_slots(table.slots.read(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_keyed_table_removes_what_it_replaced(spark, tmp_dir):
    path = os.path.join(tmp_dir, "counts")
    table, rows = word_counts_table(path, buckets=2), [(f"word{i}", i) for i in range(2000)]
    size = lambda: sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names)
    for epoch in range(12):
        table.merge(spark.createDataFrame(rows, "word string, count bigint"), epoch)
        first = size() if not epoch else first
    assert size() < 4 * first and table.read(spark).count() == 2000
    # Another run leaves alone what it has not written itself.
    before = set(os.listdir(os.path.join(path, "data")))
    word_counts_table(path, buckets=2).merge(spark.createDataFrame(rows, "word string, count bigint"), 99)
    assert before < set(os.listdir(os.path.join(path, "data")))


def test_history_is_the_same_in_any_order_of_arrival(spark, tmp_dir, monkeypatch):
    import datetime as dt
    import random

    import pytest

    from weft.streaming.history import SUBSCRIBER_SCHEMA, SubscriberHistory

    day = lambda n: dt.datetime(2017, 3, 1) + dt.timedelta(days=n)
    # Made-up entries: regions differ in case and spaces, some are missing, some entries arrive twice.
    entries = [(1, "a", " North", day(0)), (1, "b", "NORTH ", day(1)), (1, "a", "South", day(2)), (1, "a", None, day(3)), (1, "a", "  ", day(4)),
               (1, "a", "north", day(5)), (2, None, None, day(0)), (2, None, "x", day(9)), (3, "c", "x", day(1))]
    expected = [(1, "north", day(0), day(2)), (1, "south", day(2), day(3)), (1, None, day(3), day(5)), (1, "north", day(5), None),
                (2, None, day(0), day(9)), (2, "x", day(9), None), (3, "x", day(1), None)]
    for seed in range(3):
        arriving = entries + entries[:3]
        random.Random(seed).shuffle(arriving)
        history = SubscriberHistory(os.path.join(tmp_dir, f"history-{seed}"), buckets=2)
        for epoch in range(3):
            batch = spark.createDataFrame(arriving[epoch * 4:epoch * 4 + 4], SUBSCRIBER_SCHEMA)

            def stop(*args):
                raise OSError("stopped for the test")

            with monkeypatch.context() as patch:
                patch.setattr(history.entries, "_publish", stop)
                with pytest.raises(OSError):
                    history.add(batch, epoch)
            history.add(batch, epoch)
            history.add(batch, epoch)
        assert sorted(map(tuple, history.read(spark).collect()), key=lambda r: (r[0], r[2])) == expected
