"""Communities and closeness in an undirected or directed graph of ``src, dst``.

Tables that edges are joined to are saved first, so that both sides of the
join are dealt out anew and adaptive execution can split a hot vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.storage import Scratch

#: Most steps that a distance search takes in one Spark job.
STEPS_PER_JOB = 8


def both_ways(edges: DataFrame) -> DataFrame:
    """Distinct ``id, other`` of two different vertices that an edge joins."""
    ends = F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("other")),
                   F.struct(F.col("dst").alias("id"), F.col("src").alias("other")))
    return edges.filter(F.col("src") != F.col("dst")).select(F.inline(ends)).distinct()


def propagate_labels(edges: DataFrame, scratch: Scratch, rounds: int) -> DataFrame:
    """``id, label, size`` after ``rounds`` of label propagation.

    Every vertex starts with its id as label.  In a round, all take the most
    frequent label among their neighbours and themselves, the lowest on ties.
    ``size`` is the number of vertices with the label.
    """
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    near = scratch.save(both_ways(edges).unionByName(ids.select("id", F.col("id").alias("other"))), "near")
    labels = scratch.save(ids.select("id", F.col("id").alias("label")), "labels-0")
    for done in range(rounds):
        votes = near.join(labels.withColumnRenamed("id", "other"), "other").groupBy("id", "label").agg(
            F.count(F.lit(1)).alias("votes"))
        best = F.min(F.struct((-F.col("votes")).alias("fewest"), "label")).alias("best")
        labels = scratch.save(votes.groupBy("id").agg(best).select("id", "best.label"), f"labels-{done + 1}")
        scratch.drop(f"labels-{done}")
    scratch.drop("near")
    sizes = scratch.save(labels.groupBy("label").agg(F.count(F.lit(1)).alias("size")), "sizes")
    return labels.join(sizes, "label").select("id", "label", "size")


def count_triangles(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``id, neighbours, triangles`` of every vertex with a neighbour.

    Each link points from the vertex with fewer neighbours to the one with
    more.  No vertex then has more than about the square root of twice all
    links going out, however many neighbours it has, and every triangle is
    found once, at its vertex with the fewest neighbours.
    """
    links = scratch.save(both_ways(edges), "links")
    degrees = scratch.save(links.groupBy("id").agg(F.count(F.lit(1)).alias("neighbours")), "degrees")
    other = degrees.select(F.col("id").alias("other"), F.col("neighbours").alias("other_neighbours"))
    up = scratch.save(
        links.filter(F.col("id") < F.col("other")).join(degrees, "id").join(other, "other").select(
            F.inline(F.array(F.when(
                F.struct("neighbours", "id") < F.struct(F.col("other_neighbours").alias("neighbours"), F.col("other").alias("id")),
                F.struct(F.col("id").alias("low"), F.col("other").alias("high"))
            ).otherwise(F.struct(F.col("other").alias("low"), F.col("id").alias("high")))))), "up")
    pairs = up.alias("a").join(up.alias("b"), (F.col("a.low") == F.col("b.low")) & (F.col("a.high") < F.col("b.high"))).select(
        F.col("a.low").alias("corner"), F.col("a.high").alias("p"), F.col("b.high").alias("q"))
    closing = up.select(F.least("low", "high").alias("p"), F.greatest("low", "high").alias("q"))
    corners = pairs.join(closing, ["p", "q"]).select(F.explode(F.array("corner", "p", "q")).alias("id"))
    found = corners.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    return degrees.join(found, "id", "left").select(
        "id", "neighbours", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))


def hops_to(edges: DataFrame, targets: list[int], scratch: Scratch) -> DataFrame:
    """``id, target, hops``: the fewest edges on a path from ``id`` to each of
    a few targets, for every vertex that has one.

    The search goes back from the targets.  Early steps reach most vertices
    and are a job each; later ones follow what is left of long chains, several
    to a job.  Vertices that one job finds twice keep the shorter path.
    """
    spark = edges.sparkSession
    back = scratch.save(edges.filter(F.col("src") != F.col("dst")).select("src", F.col("dst").alias("id")).distinct(), "back")
    start = spark.createDataFrame([(t, t, 0) for t in targets], "id bigint, target bigint, hops bigint")
    edge_of_search = scratch.save(start, "hops-0")
    folders, reached = [scratch.path("hops-0")], 0
    while not edge_of_search.isEmpty():
        known = spark.read.parquet(*folders).select("id", "target")
        steps = min(STEPS_PER_JOB, max(1, reached // 4))
        latest, found = edge_of_search.select("id", "target"), None
        for step in range(1, steps + 1):
            latest = back.join(latest, "id").select(F.col("src").alias("id"), "target").distinct().join(
                known, ["id", "target"], "left_anti")
            level = latest.withColumn("hops", F.lit(reached + step).cast("bigint"))
            found = level if found is None else found.unionByName(level)
        reached += steps
        saved = scratch.save(found.groupBy("id", "target").agg(F.min("hops").alias("hops")), f"hops-{reached}")
        folders.append(scratch.path(f"hops-{reached}"))
        edge_of_search = saved.filter(F.col("hops") == reached)
    scratch.drop("back")
    return spark.read.parquet(*folders)
