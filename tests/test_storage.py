from pyspark.sql import functions as F

from weft.storage import Scratch, path_exists


def test_bucketed_stage_keeps_rows_and_is_removed_with_its_table(spark):
    scratch = Scratch(spark, "bucketed")
    rows = spark.range(0, 1000).select((F.col("id") % 37).alias("src"), F.col("id").alias("dst"))
    saved = scratch.save_bucketed(rows, "links", ["src"], 8)
    assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, rows.collect()))
    table = [t for t in spark.catalog.listTables() if t.name.startswith("scratch_")]
    assert len(table) == 1
    scratch.drop("links")
    assert not path_exists(spark, scratch.path("links"))
    assert not [t for t in spark.catalog.listTables() if t.name == table[0].name]


def test_bucketed_stage_joins_grouped_rows_without_moving_the_stage(spark):
    scratch = Scratch(spark, "bucketed")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = scratch.save_bucketed(
        spark.range(0, 1000).select((F.col("id") % 37).alias("src"), F.col("id").alias("dst")), "links", ["src"],
        partitions,
    )
    grouped = links.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    with_broadcast_off = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = links.join(grouped, links.src == grouped.id)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_broadcast_off)
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange") == 1
    scratch.drop("links")
