"""Intermediate tables written to the shared checkpoint folder.

Iterative jobs (PageRank, components) and order-dependent steps save each
stage as Parquet and read it back.  That cuts the logical plan so it does not
grow with the number of rounds, gives the optimizer real size statistics for
the next round, and lets a lost executor's work be re-read instead of
recomputed from the first round.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from weft.session import checkpoint_root


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _filesystem(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, p = _filesystem(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (fails if it already exists)."""
    fs, p = _filesystem(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    fs, src = _filesystem(spark, source)
    _, dst = _filesystem(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder.  Only for what the caller itself has made in this run."""
    fs, p = _filesystem(spark, path)
    fs.delete(p, True)


class Scratch:
    """A run-specific folder of Parquet stages under the checkpoint root.

    Only folders created through this object are ever deleted, and only by
    :meth:`drop`.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
        self._made: set[str] = set()
        self._tables: dict[str, str] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return a DataFrame that reads it back."""
        target = self.path(name)
        df.write.parquet(target)
        self._made.add(name)
        return self.spark.read.parquet(target)

    def save_bucketed(self, df: DataFrame, name: str, keys: list[str], buckets: int) -> DataFrame:
        """Write ``df`` hash-bucketed and sorted by ``keys`` and return it as a
        table.  A join on ``keys`` against data already hash-partitioned the
        same way (for example the output of a grouping on them with
        ``buckets`` shuffle partitions) then moves neither side."""
        target = self.path(name)
        table = f"scratch_{uuid.uuid4().hex}"
        df.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", target).saveAsTable(table)
        self._made.add(name)
        self._tables[name] = table
        return self.spark.table(table)

    def forget(self, name: str) -> None:
        """Delete a folder that was written under this scratch root directly
        (not through :meth:`save`), such as a partitioned append target."""
        self._made.add(name)
        self.drop(name)

    def drop(self, name: str) -> None:
        if name not in self._made:
            return
        table = self._tables.pop(name, None)
        if table is not None:
            self.spark.catalog.dropTempView(table)
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        fs, p = _filesystem(self.spark, self.path(name))
        fs.delete(p, True)
        self._made.discard(name)
