"""A Parquet table holding one row per key, merged batch by batch.

Rows are spread over ``buckets`` by a hash of the key.  A merge reads only the
buckets its batch touches, picks the winning row per key and writes those
buckets to a new folder.  Then it publishes a list of where each bucket lies,
by renaming one small file.  Readers and later merges follow the newest list,
so a merge that stops anywhere before the rename has changed nothing, and one
that is replayed leaves the table as a single run would.

What a merge replaces stays readable for the next ``KEPT`` merges and is then
removed, if this object wrote it.  So the folder stays within a few times the
table's size, but for what earlier runs have left.

The table owns its folder: a merge refuses one that holds anything else.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.storage import list_children, remove_own, rename_path, write_marker

BUCKET = "bucket"
#: Merges for which replaced rows and lists can still be read.
KEPT = 2
_PARTS = {"data", "lists", "unpublished"}


class KeyedTable:
    def __init__(self, path: str, keys: list[str], columns: list[str], order: Column | None = None,
                 buckets: int = 64, spread_by: list[str] | None = None):
        """``order`` ranks competing rows of one key (greatest wins); without
        it the row from the newer batch wins.  Buckets are dealt by
        ``spread_by``, which is some of the keys, or else by all of them."""
        self.path = path
        self.keys = list(keys)
        self.columns = list(columns)
        self.order = order
        self.buckets = buckets
        self.spread_by = list(spread_by or keys)
        self._made: set[str] = set()
        self._replaced: list[tuple[int, str]] = []

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.spread_by]), F.lit(self.buckets)).cast("int")

    def _placed(self, spark: SparkSession) -> tuple[int, dict[str, str]]:
        """Number of the newest list, and the folder of each bucket in it."""
        found = list_children(spark, self.path)
        if set(found) - _PARTS:
            raise ValueError(f"{self.path} exists and is not a keyed table; refusing to write there")
        numbers = [int(name) for name in list_children(spark, f"{self.path}/lists")]
        if not numbers:
            return 0, {}
        text = spark.read.text(f"{self.path}/lists/{max(numbers)}", wholetext=True).first()[0]
        return max(numbers), json.loads(text)

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return spark.read.parquet(*[f"{self.path}/data/{folder}" for folder in folders]).select(*self.columns)

    def merge(self, batch: DataFrame, epoch_id: int) -> None:
        """Upsert the rows of ``batch``."""
        spark = batch.sparkSession
        number, placed = self._placed(spark)
        incoming = batch.select(*self.columns).withColumn(BUCKET, self._bucket()).persist()
        try:
            touched = [str(row[0]) for row in incoming.select(BUCKET).distinct().collect()]
            if not touched:
                return
            rows = incoming.withColumn("_newer", F.lit(1))
            known = [placed[b] for b in touched if b in placed]
            if known:
                current = self._rows(spark, known).withColumn(BUCKET, self._bucket())
                rows = current.withColumn("_newer", F.lit(0)).unionByName(rows)
            rank = F.struct(self.order, F.col("_newer")) if self.order is not None else F.col("_newer")
            winners = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*self.columns, BUCKET), rank).alias("_row")).select("_row.*")
            folder = f"{epoch_id}-{uuid.uuid4().hex}"
            winners.write.partitionBy(BUCKET).parquet(f"{self.path}/data/{folder}")
        finally:
            incoming.unpersist()
        self._made |= {f"data/{folder}/{BUCKET}={b}" for b in touched} | {f"lists/{number + 1}"}
        replaced = [(number + 1, f"data/{placed[b]}") for b in touched if b in placed] + [(number + 1, f"lists/{number}")]
        placed |= {b: f"{folder}/{BUCKET}={b}" for b in touched}
        self._publish(spark, number + 1, placed)
        self._replaced += replaced
        self._remove_replaced(spark, number + 1 - KEPT)

    def _remove_replaced(self, spark: SparkSession, until: int) -> None:
        for _, name in [r for r in self._replaced if r[0] <= until and r[1] in self._made]:
            remove_own(spark, f"{self.path}/{name}")
            self._made.discard(name)
        self._replaced = [r for r in self._replaced if r[0] > until]

    def stored_for(self, batch: DataFrame, on: list[str] | None = None) -> DataFrame:
        """Rows of the table with the keys of ``batch``, which has the table's
        columns, read only from the buckets that can hold them.  ``on`` names
        some of the keys, among them those that rows are spread by."""
        spark, on = batch.sparkSession, on or self.keys
        keys = batch.select(*on).distinct()
        placed = self._placed(spark)[1]
        folders = [placed[str(row[0])] for row in keys.select(self._bucket()).distinct().collect() if str(row[0]) in placed]
        if not folders:
            return spark.createDataFrame([], batch.select(*self.columns).schema)
        return self._rows(spark, folders).join(keys, on, "left_semi")

    def _publish(self, spark: SparkSession, number: int, placed: dict[str, str]) -> None:
        draft = f"{self.path}/unpublished/{uuid.uuid4().hex}"
        write_marker(spark, draft, json.dumps(placed))
        rename_path(spark, draft, f"{self.path}/lists/{number}")

    def read(self, spark: SparkSession) -> DataFrame:
        return self._rows(spark, sorted(self._placed(spark)[1].values()))
