"""Weakly and strongly connected components, labelled by their lowest id.

Both algorithms take a number of rounds that grows with the logarithm of
the path lengths rather than with the paths themselves, so long follow
chains do not turn into hundreds of Spark jobs.  Every round is saved to the
checkpoint folder, so plans stay one round deep and a lost executor only
costs the current one.

What edges are joined to (a row for each id) is saved first too.  Both sides
of the join are then shuffled for it, and only such joins are split by
adaptive execution where one id has a large part of all edges.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.operators.graph import Graph
from weft.operators.links import Links
from weft.storage import Scratch

log = logging.getLogger(__name__)


# ---------------------------------------------------------------------------
# Weak components: alternating large-star and small-star (Kiveris et al.,
# "Connected Components in MapReduce and Beyond", 2014).  Edges are kept
# oriented as (hi, lo) with hi > lo.  The run ends when the edge set is a
# forest of stars: no id is both a hi and a lo, and every hi has one edge.
# Each star's centre is the lowest id of its component.

def _large_star(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    lowest = scratch.save(both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")), name)
    return (
        both.filter(F.col("v") > F.col("u"))
        .join(lowest, "u")
        .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    lowest = scratch.save(edges.groupBy("hi").agg(F.min("lo").alias("m")), name)
    to_centre = (
        edges.join(lowest, "hi")
        .select(F.col("lo").alias("x"), F.col("m"))
        .filter(F.col("x") != F.col("m"))
        .unionByName(lowest.select(F.col("hi").alias("x"), F.col("m")))
    )
    return to_centre.select(
        F.greatest("x", "m").alias("hi"), F.least("x", "m").alias("lo")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    roles = edges.select(
        F.explode(F.array(
            F.struct(F.col("hi").alias("id"), F.lit(1).alias("h"), F.lit(0).alias("l")),
            F.struct(F.col("lo").alias("id"), F.lit(0).alias("h"), F.lit(1).alias("l")),
        )).alias("r")
    )
    per_id = roles.groupBy("r.id").agg(F.sum("r.h").alias("h"), F.sum("r.l").alias("l"))
    bad = per_id.filter((F.col("h") > 1) | ((F.col("h") >= 1) & (F.col("l") >= 1)))
    return bad.isEmpty()


def connected_components(graph: Graph, scratch: Scratch, max_rounds: int | None = None) -> DataFrame:
    """``(id, component)``: lowest id connected to each vertex, ignoring
    direction; isolated vertices label themselves."""
    edges = scratch.save(
        graph.edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct(),
        "cc-0",
    )
    rounds = 0
    while not _is_star_forest(edges):
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        large = scratch.save(_large_star(edges, scratch, "cc-large-lowest"), "cc-large")
        scratch.drop(f"cc-{rounds}")
        rounds += 1
        edges = scratch.save(_small_star(large, scratch, "cc-small-lowest"), f"cc-{rounds}")
        for name in ("cc-large-lowest", "cc-large", "cc-small-lowest"):
            scratch.drop(name)
    log.debug("weak components: %d rounds", rounds)
    labels = edges.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    result = graph.vertices.select("id").join(labels, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )
    saved = scratch.save(result, "components")
    scratch.drop(f"cc-{rounds}")
    return saved


# ---------------------------------------------------------------------------
# Strong components.  For the current edge set, F(v) is the lowest id that
# reaches v and B(v) the lowest id that v reaches (both include v itself).
# When F(v) == B(v) = m, m and v reach each other and m is the lowest id of
# v's component, so v is finished with label m.  Members of one component
# share (F, B), so edges between different (F, B) pairs are dropped and the
# rest repeats.  The lowest id of every (F, B) class finishes in the next
# round, and chains split into singletons in one or two rounds.
#
# F and B come from one min-label propagation over a direction-tagged graph
# (dir 0: edges as given, dir 1: reversed), with pointer jumping: a label is
# always a vertex that reaches v, and the label of that vertex reaches it
# too, so ``label(v) = min(label(v), label(label(v)))`` stays sound and
# shortens long paths geometrically.

def _propagation_step(edges: Links, labels: DataFrame, news: DataFrame) -> DataFrame:
    """One step: take the lowest label among in-neighbours, then jump through
    the (previous) label of that label.  ``labels`` is read, never the
    intermediate result, so the step's plan holds each input once.  ``news``
    are the labels that changed in the last step; others have been told."""
    incoming = (
        edges.meet(news.select("dir", F.col("id").alias("src"), "label"))
        .groupBy("dir", F.col("dst").alias("id"))
        .agg(F.min("label").alias("_in"))
    )
    spread = labels.join(incoming, ["dir", "id"], "left").select(
        "dir", "id", F.col("label").alias("_old"), F.least("label", F.coalesce("_in", "label")).alias("label")
    )
    via = labels.select("dir", F.col("id").alias("label"), F.col("label").alias("_via"))
    return spread.join(via, ["dir", "label"], "left").select(
        "dir", "id", "_old", F.least("label", F.coalesce("_via", "label")).alias("label")
    )


def _lowest_reachers(edges: DataFrame, scratch: Scratch, tag: str, max_steps: int | None) -> str:
    """Propagate to a fixed point; returns the name of the saved label stage."""
    links = Links(edges, ["dir", "src"], scratch, f"{tag}-edges")
    ids = edges.select("dir", F.explode(F.array("src", "dst")).alias("id")).distinct()
    current = f"{tag}-0"
    labels = news = scratch.save(ids.withColumn("label", F.col("id")), current)
    step = 0
    while True:
        if max_steps is not None and step >= max_steps:
            raise RuntimeError(f"label propagation did not converge in {max_steps} steps")
        nxt = _propagation_step(links, labels, news)
        marked = nxt.select("dir", "id", "label", (F.col("label") != F.col("_old")).alias("_changed"))
        step += 1
        name = f"{tag}-{step}"
        saved = scratch.save(marked, name)
        scratch.drop(current)
        current = name
        labels, news = saved.select("dir", "id", "label"), saved.filter("_changed").select("dir", "id", "label")
        if news.isEmpty():
            links.drop()
            log.debug("%s: labels stable after %d steps", tag, step)
            return current


def _on_possible_cycles(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Edges between ids that are entered and left by some edge; all other ids
    are components of their own."""
    roles = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(True).alias("left")),
        F.struct(F.col("dst").alias("id"), F.lit(False).alias("left")),
    )).alias("r"))
    passed = scratch.save(
        roles.groupBy("r.id").agg(F.min("r.left").alias("a"), F.max("r.left").alias("b")).filter("a != b").select("id"), name
    )
    return edges.join(passed.withColumnRenamed("id", "src"), "src", "left_semi").join(
        passed.withColumnRenamed("id", "dst"), "dst", "left_semi"
    ).select("src", "dst")


#: Steps away from its best linked vertex in which a core is looked for.
CORE_STEPS = 12


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.lit(0).alias("dir"), "src", "dst").unionByName(
        edges.select(F.lit(1).alias("dir"), F.col("dst").alias("src"), F.col("src").alias("dst"))
    )


def merge_core(graph: Graph, scratch: Scratch, max_steps: int = CORE_STEPS) -> tuple[Graph, int | None]:
    """The graph with a large strongly connected part merged into its lowest
    id, and that id; the graph as it is and None if there is none.

    Most graphs of people have one such part with most links in it.  It is found
    by going both ways from the vertex with most links in and out, which looks at
    each link once.  What is not met within ``max_steps`` stays outside, so this
    may leave some of the component out but never puts a wrong vertex in.  Weak
    and strong components of the rest, and of the lowest id for all merged, are
    those of the whole graph.
    """
    links = _both_ways(graph.edges.filter(F.col("src") != F.col("dst")))
    degrees = links.groupBy(F.col("src").alias("id")).agg(F.count_if(F.col("dir") == 0).alias("out"), F.count_if(F.col("dir") == 1).alias("in"))
    best = degrees.filter((F.col("out") > 0) & (F.col("in") > 0)).orderBy(F.least("out", "in").desc(), "id").select("id").first()
    if best is None:
        return graph, None
    kept = Links(links, ["dir", "src"], scratch, "core-links")
    start = scratch.spark.range(2).select(F.col("id").cast("int").alias("dir"), F.lit(best.id).alias("id"))
    met = news = scratch.save(start, "core-0")
    made = ["core-0"]
    for step in range(1, max_steps + 1):
        reached = kept.meet(news.withColumnRenamed("id", "src")).select("dir", F.col("dst").alias("id")).distinct()
        made.append(f"core-{step}")
        news = scratch.save(reached.join(met, ["dir", "id"], "left_anti"), made[-1])
        if news.isEmpty():
            break
        met = met.unionByName(news)
    kept.drop()
    core = scratch.save(met.groupBy("id").agg(F.count(F.lit(1)).alias("ways")).filter("ways = 2").select("id"), "core")
    lowest = core.agg(F.min("id")).first()[0]
    edges = graph.edges.select("src", "dst")
    for end in ("src", "dst"):
        inside = core.select(F.col("id").alias(end), F.lit(lowest).alias("_core"))
        edges = edges.join(inside, end, "left").withColumn(end, F.coalesce("_core", end)).drop("_core")
    rest = scratch.save(edges.filter("src != dst").distinct(), "core-rest")
    outside = scratch.save(graph.vertices.select("id").join(core.filter(F.col("id") != lowest), "id", "left_anti"), "core-outside")
    for name in [*made, "core"]:
        scratch.drop(name)
    return Graph(outside, rest), lowest


def strongly_connected_components(graph: Graph, scratch: Scratch, max_rounds: int | None = None) -> DataFrame:
    """``(id, component)``: lowest id that each vertex reaches and is reached by.

    Runs until all labels are final.  With ``max_rounds`` it raises if those
    are not enough, rather than returning partial labels.
    """
    edges = scratch.save(
        _on_possible_cycles(graph.edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct(),
                            scratch, "scc-passed-0"),
        "scc-edges-0",
    )
    scratch.drop("scc-passed-0")
    edges_stage = "scc-edges-0"
    outer = 0
    while not edges.isEmpty():
        outer += 1
        if max_rounds is not None and outer > max_rounds:
            raise RuntimeError(f"strong components did not converge in {max_rounds} rounds")
        stage = _lowest_reachers(_both_ways(edges), scratch, f"scc-{outer}-labels", max_rounds)
        labels = scratch.spark.read.parquet(scratch.path(stage))
        classes = (
            labels.filter(F.col("dir") == 0).select("id", F.col("label").alias("f"))
            .join(labels.filter(F.col("dir") == 1).select("id", F.col("label").alias("b")), "id")
        )
        classes = scratch.save(classes, f"scc-{outer}-classes")
        scratch.drop(stage)
        scratch.save(
            classes.filter(F.col("f") == F.col("b")).select("id", F.col("f").alias("component")),
            f"scc-done/round={outer}",
        )
        open_ = classes.filter(F.col("f") != F.col("b"))
        kept = (
            edges.join(open_.select(F.col("id").alias("src"), F.col("f").alias("sf"), F.col("b").alias("sb")), "src")
            .join(open_.select(F.col("id").alias("dst"), F.col("f").alias("df"), F.col("b").alias("db")), "dst")
            .filter((F.col("sf") == F.col("df")) & (F.col("sb") == F.col("db")))
            .select("src", "dst")
        )
        edges = scratch.save(_on_possible_cycles(kept, scratch, f"scc-passed-{outer}"), f"scc-edges-{outer}")
        scratch.drop(f"scc-passed-{outer}")
        scratch.drop(edges_stage)
        edges_stage = f"scc-edges-{outer}"
        scratch.drop(f"scc-{outer}-classes")
        if log.isEnabledFor(logging.DEBUG):
            log.debug("strong components round %d: %d edges left", outer, edges.count())
    vertices = graph.vertices.select("id")
    if outer == 0:
        result = vertices.select("id", F.col("id").alias("component"))
    else:
        done = scratch.spark.read.parquet(scratch.path("scc-done")).select("id", "component")
        result = vertices.join(done, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    saved = scratch.save(result, "scc-components")
    scratch.drop(edges_stage)
    scratch.forget("scc-done")
    return saved
