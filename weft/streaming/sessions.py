"""Calling sessions kept current while call records arrive.

A session is a run of calls by one number, each started at most ``QUIET``
after the one before.  Calls of a number that start in the same slot of that
length always belong together.  So slots are summed first, and sessions are
put together from slots: a number with very many calls has no more of them
than one that calls every half hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weft.streaming.jobs import CALL_RECORD_SCHEMA, arriving, start_query
from weft.streaming.keyed import KeyedTable

QUIET = 30 * 60  # seconds


class CallerSessions:
    """Each call counts as its last received copy, whenever that arrives.

    Of four tables, the last to be written says where the counted copy of each
    call lies.  A batch that is replayed after a stop therefore finds the same
    changes again, and writing them twice changes nothing.
    """

    def __init__(self, path: str, buckets: int = 64):
        table = lambda name, *args, **more: KeyedTable(f"{path}/{name}", *args, buckets=buckets, **more)
        place = ["caller", "slot"]
        self.calls = table("calls", ["call_id"], ["call_id", *place, "received_at"], order=F.col("received_at"))
        self.copies = table("copies", [*place, "call_id"], [*place, "call_id", "received_at", "counts", "started_at", "duration"],
                            order=F.col("received_at"), spread_by=place)
        self.slots = table("slots", place, [*place, "first_at", "last_at", "calls", "total_duration"], spread_by=["caller"])
        self.sessions = table("sessions", ["caller"], ["caller", "sessions"])

    def add(self, batch: DataFrame, epoch_id: int) -> None:
        copies = self._changed_copies(batch)
        try:
            self.copies.merge(copies, epoch_id)
            counted = lambda c: F.when(F.col("counts"), F.col(c))
            slots = self.copies.stored_for(copies, ["caller", "slot"]).groupBy("caller", "slot").agg(
                F.min(counted("started_at")).alias("first_at"), F.max(counted("started_at")).alias("last_at"),
                F.count_if("counts").alias("calls"), F.coalesce(F.sum(counted("duration")), F.lit(0)).cast("bigint").alias("total_duration")).persist()
            try:
                self.slots.merge(slots, epoch_id)
                self.sessions.merge(join_slots(self.slots.stored_for(slots, ["caller"])), epoch_id)
            finally:
                slots.unpersist()
            self.calls.merge(copies.filter("counts").select(*self.calls.columns), epoch_id)
        finally:
            copies.unpersist()

    def _changed_copies(self, batch: DataFrame) -> DataFrame:
        """The batch's newer copies, and a mark where one is no longer counted.
        They are persisted, so the batch is read only once."""
        slot = F.floor(F.unix_timestamp("started_at") / QUIET).alias("slot")
        newest = batch.groupBy("call_id").agg(
            F.max_by(F.struct("caller", slot, "received_at", "started_at", "duration"), F.col("received_at")).alias("new")).select("call_id", "new.*").persist()
        try:
            old = self.calls.stored_for(newest.select(*self.calls.columns)).select(
                "call_id", F.struct("caller", "slot", "received_at").alias("old"))
            changed = newest.join(old, "call_id", "left").filter(F.col("old").isNull() | (F.col("received_at") > F.col("old.received_at")))
            moved = (F.col("caller") != F.col("old.caller")) | (F.col("slot") != F.col("old.slot"))
            marked = changed.withColumn("counts", F.explode(F.when(moved, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
            place = {c: F.when(F.col("counts"), F.col(c)).otherwise(F.col(f"old.{c}")) for c in ("caller", "slot")}
            copies = marked.withColumns(place).select(*self.copies.columns).persist()
            copies.count()  # fills the cache before what it comes from is released
            return copies
        finally:
            newest.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """``caller, session_start, last_call_at, calls, total_duration``."""
        return self.sessions.read(spark).select("caller", F.inline("sessions"))


def join_slots(slots: DataFrame) -> DataFrame:
    """``caller, sessions`` from all slots of some callers; the sessions are
    empty if none of a caller's calls is counted any more."""
    by_time = Window.partitionBy("caller").orderBy("slot")
    before = F.last("last_at", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.unix_micros("first_at") - F.unix_micros(before) > QUIET * 1_000_000, F.lit(True))
    numbered = slots.withColumn("begins", (F.col("calls") > 0) & begins).withColumn("number", F.count_if("begins").over(by_time))
    sessions = numbered.groupBy("caller", "number").agg(
        F.min("first_at").alias("session_start"), F.max("last_at").alias("last_call_at"),
        F.sum("calls").alias("calls"), F.sum("total_duration").alias("total_duration"))
    counted = F.when(F.col("calls") > 0, F.struct("session_start", "last_call_at", "calls", "total_duration"))
    return sessions.groupBy("caller").agg(F.sort_array(F.collect_list(counted)).alias("sessions"))


def start_caller_sessions(spark: SparkSession, source: str, sessions: CallerSessions, checkpoint: str,
                          trigger: dict | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep ``sessions`` current with the call records that arrive."""
    records = arriving(spark, source, CALL_RECORD_SCHEMA, files_per_batch)
    return start_query(records.writeStream.foreachBatch(sessions.add), checkpoint, trigger)
