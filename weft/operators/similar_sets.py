"""All pairs of sets that largely agree, without comparing every two."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.storage import Scratch

#: An item in more sets than this brings two of them together only along with a second item.
POPULAR = 1000


def similar_sets(entries: DataFrame, scratch: Scratch, least: float = 0.5, smallest: int = 3, popular: int = POPULAR) -> DataFrame:
    """``a, b, common, similarity`` for all pairs ``a < b`` of sets with a
    Jaccard similarity of ``least`` or more, from distinct ``id, item`` rows.
    Sets of fewer than ``smallest`` items are left out.

    Items are ordered from rare to popular.  Two similar sets must then meet
    early: their first common item is among the first of either (prefix
    filtering; Chaudhuri et al., "A primitive operator for similarity joins",
    2006), and so is their second, one place later.  Sets are joined on the
    first, or on both if the first is popular, and every pair found is counted
    out.  Equal sets take part as one and are paired at the end.
    """
    if round(least * smallest, 9) <= 1:
        raise ValueError("similar sets must have two items in common: raise least or smallest")
    mark = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), "item"))
    content = ["size", "mark_1", "mark_2"]
    sets = scratch.save(entries.groupBy("id").agg(
        F.count(F.lit(1)).alias("size"), mark(1).alias("mark_1"), mark(2).alias("mark_2")).filter(F.col("size") >= smallest), "sets")
    kinds = scratch.save(sets.groupBy(*content).agg(F.min("id").alias("kind")), "kinds")
    members = scratch.save(sets.join(kinds, content).select("id", "kind"), "members")

    kept = entries.join(kinds.select(F.col("kind").alias("id"), "size"), "id")
    uses = kept.groupBy("item").agg(F.count(F.lit(1)).alias("uses"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("uses", "item"))
    items = scratch.save(kept.join(uses, "item").select("id", "size", "item", "uses", place.alias("place")), "items")
    # So many of its items a set shares with any similar one; the rounding only ever admits more.
    last_first = F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1
    firsts = items.filter(F.col("place") <= last_first)
    seconds = items.filter((F.col("place") <= last_first + 1) & (F.col("uses") > popular)).select(
        "id", F.col("item").alias("second"), F.col("place").alias("_place"))
    alone = firsts.filter(F.col("uses") <= popular).select("id", "size", "item", F.col("item").alias("second"))
    together = firsts.filter(F.col("uses") > popular).join(seconds, "id").filter("_place > place").select("id", "size", "item", "second")
    keys = scratch.save(alone.unionByName(together), "keys")

    side = lambda rows, name: rows.withColumnsRenamed({"id": name, "size": f"size_{name}"})
    close = (F.col("size_a") >= F.col("size_b") * least - 1e-9) & (F.col("size_b") >= F.col("size_a") * least - 1e-9)
    met = side(keys, "a").join(side(keys, "b"), ["item", "second"]).filter((F.col("a") < F.col("b")) & close).select(
        "a", "b", "size_a", "size_b").distinct()
    in_a, in_b = items.select(F.col("id").alias("a"), "item"), items.select(F.col("id").alias("b"), "item")
    counted = met.join(in_a, "a").join(in_b, ["b", "item"]).groupBy("a", "b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("common"))
    similar = counted.withColumn("similarity", F.col("common") / (F.col("size_a") + F.col("size_b") - F.col("common"))).filter(
        F.col("similarity") >= least).select("a", "b", "common", "similarity")
    equal = kinds.select(F.col("kind").alias("a"), F.col("kind").alias("b"), F.col("size").alias("common"), F.lit(1.0).alias("similarity"))

    of_a, of_b = members.select(F.col("kind").alias("a"), F.col("id").alias("x")), members.select(F.col("kind").alias("b"), F.col("id").alias("y"))
    pairs = scratch.save(similar.unionByName(equal), "pairs").join(of_a, "a").join(of_b, "b").filter("a != b OR x < y")
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "common", "similarity")
