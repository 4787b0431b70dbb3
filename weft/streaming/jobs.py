"""Streaming versions of the call-cleaning, counting and ingest jobs.

Sources are folders that new Parquet files arrive in.  Every job takes a
``checkpoint`` folder; starting it again with the same folder resumes after
the last committed batch.  ``trigger`` is passed to ``DataStreamWriter``
(for example ``{"availableNow": True}`` to drain what has arrived and stop,
or ``{"processingTime": "1 minute"}`` to run continuously).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weft.functions.fields import field_at
from weft.plans.calls import TYPE_FIELD, call_fields, normalize_call_lines, start_of_hour
from weft.plans.text import words
from weft.streaming.keyed import KeyedTable

CDR_SCHEMA = "path STRING, line STRING"
TEXT_SCHEMA = "path STRING, line STRING"
CALL_RECORD_SCHEMA = (
    "call_id BIGINT, caller BIGINT, callee BIGINT, duration INT, call_type STRING, "
    "started_at TIMESTAMP, received_at TIMESTAMP"
)
CALL_RECORD_COLUMNS = ["call_id", "caller", "callee", "duration", "call_type", "started_at", "received_at"]


def arriving(spark: SparkSession, source: str, schema: str | StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files that land in ``source``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_query(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_call_cleaning(spark: SparkSession, source: str, output: str, checkpoint: str,
                        trigger: dict | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Clean arriving call lines into text part files under ``output``.

    The file sink records committed files in ``output/_spark_metadata``, so
    readers of ``output`` see each kept line exactly once across restarts.
    """
    cleaned = normalize_call_lines(arriving(spark, source, CDR_SCHEMA, files_per_batch))
    return start_query(cleaned.writeStream.format("text").option("path", output), checkpoint, trigger)


def call_type_counts_table(path: str, buckets: int = 64) -> KeyedTable:
    return KeyedTable(path, ["call_type"], ["call_type", "lines"], buckets=buckets)


def start_call_type_counts(spark: SparkSession, source: str, table: KeyedTable, checkpoint: str,
                           trigger: dict | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Running line counts per raw call type, upserted into ``table``.

    Totals live in the streaming state store; each batch emits the new totals
    of the types it touched (update mode) and replaces them in the table.
    """
    lines = arriving(spark, source, CDR_SCHEMA, files_per_batch)
    counts = (
        lines.select(call_fields("line").alias("_f"))
        .filter(F.size("_f") > TYPE_FIELD)
        .groupBy(field_at("_f", TYPE_FIELD).alias("call_type"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(table.merge)
    return start_query(writer, checkpoint, trigger)


def word_counts_table(path: str, buckets: int = 64) -> KeyedTable:
    return KeyedTable(path, ["word"], ["word", "count"], buckets=buckets)


def start_word_counts(spark: SparkSession, source: str, table: KeyedTable, checkpoint: str,
                      trigger: dict | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Running word counts over arriving text lines, upserted into ``table``."""
    lines = arriving(spark, source, TEXT_SCHEMA, files_per_batch)
    counts = words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(table.merge)
    return start_query(writer, checkpoint, trigger)


def call_records_table(path: str, buckets: int = 64) -> KeyedTable:
    """Latest copy per call: the greatest ``received_at`` wins."""
    return KeyedTable(path, ["call_id"], CALL_RECORD_COLUMNS, order=F.col("received_at"), buckets=buckets)


def start_call_record_ingest(spark: SparkSession, source: str, table: KeyedTable, checkpoint: str,
                             trigger: dict | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Upsert arriving call records into ``table`` keyed by ``call_id``.

    A copy that arrives later but was received earlier never replaces a
    newer one, because rows compete on ``received_at``, not arrival order.
    """
    records = arriving(spark, source, CALL_RECORD_SCHEMA, files_per_batch)
    writer = records.writeStream.foreachBatch(table.merge)
    return start_query(writer, checkpoint, trigger)


class HourlyTraffic:
    """Calls and talk time per UTC hour of call start, kept current as records
    arrive late or are sent again.

    A batch is compared with the stored copy of each call.  What a newer copy
    changes is added to the totals, then the copies are stored.  Each total
    names the last batch in it, so a batch that is replayed after a stop
    between these steps is not added twice.  Both tables belong to one
    checkpoint, whose batch numbers they follow.
    """

    def __init__(self, path: str, buckets: int = 64):
        self.calls = call_records_table(f"{path}/calls", buckets)
        self.totals = KeyedTable(f"{path}/totals", ["hour"], ["hour", "calls", "total_duration", "batch"], buckets=buckets)

    def add(self, batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            self._add_changes(batch, epoch_id)
            self.calls.merge(batch, epoch_id)
        finally:
            batch.unpersist()

    def _add_changes(self, batch: DataFrame, epoch_id: int) -> None:
        copy = F.struct("received_at", "started_at", "duration")
        newest = batch.groupBy("call_id").agg(F.max_by(copy, F.col("received_at")).alias("new"))
        stored = self.calls.stored_for(batch).select("call_id", copy.alias("old"))
        changed = newest.join(stored, "call_id", "left").filter(
            F.col("old").isNull() | (F.col("new.received_at") > F.col("old.received_at")))

        def share(of: str, sign: int):
            return F.struct(start_of_hour(F.col(f"{of}.started_at")).alias("hour"), F.lit(sign).alias("calls"),
                            (F.coalesce(F.col(f"{of}.duration"), F.lit(0)).cast("bigint") * sign).alias("total_duration"))

        changes = changed.select(F.inline(F.array(share("new", 1), share("old", -1)))).filter(
            F.col("hour").isNotNull()).groupBy("hour").agg(
            F.sum("calls").alias("calls"), F.sum("total_duration").alias("total_duration")).withColumn(
            "batch", F.lit(epoch_id).cast("bigint")).persist()
        try:
            before = self.totals.stored_for(changes).select(
                "hour", F.col("calls").alias("_calls"), F.col("total_duration").alias("_duration"), F.col("batch").alias("_batch"))
            fresh = changes.join(before, "hour", "left").filter(F.col("_batch").isNull() | (F.col("_batch") < epoch_id))
            self.totals.merge(fresh.select(
                "hour", (F.col("calls") + F.coalesce("_calls", F.lit(0))).alias("calls"),
                (F.col("total_duration") + F.coalesce("_duration", F.lit(0))).alias("total_duration"), "batch"), epoch_id)
        finally:
            changes.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """``hour, calls, total_duration`` for hours in which a call started."""
        return self.totals.read(spark).filter(F.col("calls") > 0).select("hour", "calls", "total_duration")


def start_hourly_traffic(spark: SparkSession, source: str, traffic: HourlyTraffic, checkpoint: str,
                         trigger: dict | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep ``traffic`` current with the call records that arrive."""
    records = arriving(spark, source, CALL_RECORD_SCHEMA, files_per_batch)
    return start_query(records.writeStream.foreachBatch(traffic.add), checkpoint, trigger)
