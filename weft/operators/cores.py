"""How deep each vertex sits in a graph: its core number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.operators.communities import both_ways
from weft.operators.links import Links, shuffle_partitions
from weft.storage import Scratch

_COUNTS = "array<struct<core:bigint,n:bigint>>"


def _greatest_shared(counts: Column) -> Column:
    """The greatest k for which the counts from k upwards sum to k or more.
    Of equal cores, those that go come first, so no sum is ever too high."""
    highest_first = F.array_sort(counts, lambda x, y: F.when(x.core != y.core, F.signum(y.core - x.core)).otherwise(F.signum(x.n - y.n)).cast("int"))
    start = F.struct(F.lit(0).cast("bigint").alias("so_far"), F.lit(0).cast("bigint").alias("core"))
    return F.aggregate(highest_first, start, lambda seen, x: F.struct(
        (seen.so_far + x.n).alias("so_far"), F.greatest(seen.core, F.least(x.core, seen.so_far + x.n)).alias("core")), lambda seen: seen.core)


def core_numbers(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``id, core`` for every vertex that ``src, dst`` joins to another.

    Vertices start with their number of neighbours.  In every round each takes
    the greatest k for which k of its neighbours have k or more, until none
    changes (Lü et al., "The H-index of a network node and its relation to
    degree and coreness", 2016).  Each vertex remembers how many neighbours
    have which number, so only those whose own has changed tell others.
    Neighbours are counted by value before they meet, so a vertex with very
    many of them is not one task's work.
    """
    near = Links(scratch.save(both_ways(edges), "pairs"), ["id"], scratch, "near")
    scratch.drop("pairs")
    buckets = shuffle_partitions(scratch.spark)
    # Saved in buckets too, so that only what vertices are told moves in a round.
    keep = lambda rows, number: scratch.save_bucketed(rows, f"cores-{number}", ["id"], buckets)
    cores = keep(near.rows.groupBy("id").agg(F.count(F.lit(1)).alias("core")).select(
        "id", "core", F.lit(None).cast("bigint").alias("was"), F.array().cast(_COUNTS).alias("counts")).repartition(buckets, "id"), 0)
    number = 0
    while not (news := cores.filter("was is null or core < was").select("id", "core", "was")).isEmpty():
        told = near.meet(news).groupBy(F.col("other").alias("id"), "core", "was").agg(F.count(F.lit(1)).alias("n"))
        change = F.array(F.struct("core", "n"), F.struct(F.col("was").alias("core"), (-F.col("n")).alias("n")))
        heard = told.groupBy("id").agg(F.flatten(F.collect_list(change)).alias("heard"))
        counts = F.filter(F.concat("counts", F.coalesce("heard", F.array().cast(_COUNTS))), lambda x: x.core.isNotNull())
        sunk = cores.join(heard, "id", "left").select("id", F.col("core").alias("was"), counts.alias("counts")).withColumn(
            "core", F.least("was", _greatest_shared(F.col("counts"))))
        # Cores only ever sink, so what lies above a vertex's own need not be told apart.
        above = F.aggregate("counts", F.lit(0).cast("bigint"), lambda n, x: n + F.when(x.core >= F.col("core"), x.n).otherwise(0))
        kept = F.concat(F.array(F.struct("core", above.alias("n"))), F.filter("counts", lambda x: x.core < F.col("core")))
        number += 1
        cores = keep(sunk.select("id", "core", "was", kept.alias("counts")), number)
        scratch.drop(f"cores-{number - 1}")
    near.drop()
    found = scratch.save(cores.select("id", "core"), "cores")
    scratch.drop(f"cores-{number}")
    return found
