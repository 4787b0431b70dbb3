"""Where each phone number belonged, and from when until when, kept current
while subscriber entries arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weft.streaming.jobs import arriving, start_query
from weft.streaming.keyed import KeyedTable

SUBSCRIBER_SCHEMA = "number BIGINT, name STRING, region STRING, valid_from TIMESTAMP"


class SubscriberHistory:
    """One table holds every entry, marked if a stay begins with it.

    A batch works out the stays of its numbers anew from all their entries, so
    a late one can start, split or extend a stay.  The result replaces the old
    entries in one step: a batch that is replayed after a stop changes nothing.
    """

    def __init__(self, path: str, buckets: int = 64):
        self.entries = KeyedTable(path, ["number", "valid_from"], ["number", "valid_from", "region", "begins", "valid_to"],
                                  buckets=buckets, spread_by=["number"])

    def add(self, batch: DataFrame, epoch_id: int) -> None:
        arrived = batch.select(
            "number", "valid_from", F.nullif(F.lower(F.trim("region")), F.lit("")).alias("region"),
            F.lit(False).alias("begins"), F.lit(None).cast("timestamp").alias("valid_to"))
        known = self.entries.stored_for(arrived, ["number"])
        self.entries.merge(mark_stays(known.unionByName(arrived)), epoch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """``number, region, valid_from, valid_to``, one row per stay."""
        return self.entries.read(spark).filter("begins").select("number", "region", "valid_from", "valid_to")


def mark_stays(entries: DataFrame) -> DataFrame:
    """``number, valid_from, region, begins, valid_to`` from all entries of
    some numbers.  An entry begins a stay unless the one before has the same
    region.  Of several entries for one moment, the greatest region counts."""
    by_time = Window.partitionBy("number").orderBy("valid_from")
    moments = entries.groupBy("number", "valid_from").agg(F.max("region").alias("region"))
    same = F.lag(F.struct("region")).over(by_time).eqNullSafe(F.struct("region"))
    marked = moments.withColumn("begins", ~same)
    next_stay = F.lead("valid_from").over(Window.partitionBy("number", "begins").orderBy("valid_from"))
    return marked.withColumn("valid_to", F.when(F.col("begins"), next_stay))


def start_subscriber_history(spark: SparkSession, source: str, history: SubscriberHistory, checkpoint: str,
                             trigger: dict | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep ``history`` current with the subscriber entries that arrive."""
    entries = arriving(spark, source, SUBSCRIBER_SCHEMA, files_per_batch)
    return start_query(entries.writeStream.foreachBatch(history.add), checkpoint, trigger)
