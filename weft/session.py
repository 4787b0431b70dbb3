"""Session construction and shared storage for intermediate results."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job in this library relies on: adaptive execution so joins on
# hot keys (call-centre trunks, celebrity accounts) are split at run time, and
# UTC so timestamps turn into calendar days the same way on every machine.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "weft",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for lineage-cutting tables: the session's checkpoint directory.

    On a cluster this must be a shared file system named by
    ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).  Only a
    local-mode session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative jobs need a shared "
                "folder for their intermediate tables"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="weft-checkpoint-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")
