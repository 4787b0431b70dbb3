"""PageRank by delta propagation.

Every vertex starts with ``rank = delta = reset``.  In each round every
vertex whose delta is above the tolerance sends ``delta / out_degree``
along each of its out-edges (parallel edges each carry a share); a vertex
that receives messages sets ``delta = (1 - reset) * sum`` and adds it to
its rank; all others get delta 0.  The run stops when nothing is sent.
Sinks pass nothing on and ranks are not rescaled unless asked.

Only the deltas of one round move between rounds.  The links are saved
once, those of a sender together in one row, in as many buckets by sender as
there are shuffle partitions.  Deltas are summed up in the same partitions, so
each round joins them to the links where both are, and only what is sent is
dealt out.  If a sender has very many links, they are kept in several parts,
each in a bucket of its own, and its delta goes to all of them.  Each round's
deltas are saved to the checkpoint folder, and the ranks are ``reset`` plus the
sum of all deltas a vertex received, computed once at the end.

In a large graph where no sender has that many links, ranks to a tolerance are
computed on blocks of vertices instead, which takes less time a round (see
``rank_blocks``).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.operators.graph import Graph
from weft.operators.links import shuffle_partitions
from weft.operators.rank_blocks import gains
from weft.storage import Scratch, path_exists


#: Out-edges of a sender in one part, about.
PART_LINKS = 1 << 17
#: Links from which on blocks of vertices are worth their setup.
LARGE_GRAPH = 1 << 17
#: What buckets go by if some senders have several parts.
BY_PART = ["src", "part"]


def _most_parts(keys: list[str]) -> list[Column]:
    return [F.max("parts").alias("parts")] if "part" in keys else []


def _links(graph: Graph, scratch: Scratch, part_links: int) -> DataFrame:
    """``(src, part, dst)``, where ``dst`` lists ``id``, ``share`` and ``parts`` of
    receivers: parallel edges merged, share = multiplicity / out-degree; ``parts``
    is how many a receiver has its own links in."""
    edges = graph.edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    # Saved, so that both sides of the join are shuffled and a hot vertex can be split.
    senders = scratch.save(edges.groupBy("src").agg(F.count(F.lit(1)).alias("out")).withColumn(
        "parts", (1 + F.floor(F.col("out") / part_links)).cast("int")), "senders")
    split = F.broadcast(senders.filter("parts > 1").select(F.col("src").alias("dst"), F.col("parts").alias("_parts")))
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult")).join(split, "dst", "left")
    receiver = F.struct(F.col("dst").alias("id"), (F.col("mult") / F.col("out")).alias("share"), F.coalesce("_parts", F.lit(1)).alias("parts"))
    return pairs.join(senders, "src").groupBy(
        "src", F.pmod(F.xxhash64("dst"), F.col("parts")).cast("int").alias("part")).agg(F.collect_list(receiver).alias("dst"))


def _step(links: DataFrame, active: DataFrame, reset: float, keys: list[str]) -> DataFrame:
    """Deltas received in one round from the ``active`` senders, with ``parts`` if any has several."""
    part = [F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")] if "part" in keys else []
    sent = active.select(F.col("id").alias("src"), "delta", *part)
    # The next round asks for ids that are not null; said here, it shares the plan of this one.
    received = links.join(sent, keys).select("delta", F.inline("dst")).filter("id is not null").groupBy("id")
    return received.agg((F.lit(1.0 - reset) * F.sum(F.col("delta") * F.col("share"))).alias("delta"), *_most_parts(keys))


def _rounds(links: DataFrame, active: DataFrame, reset: float, tol: float | None, first: int, count: int,
            keys: list[str] = BY_PART) -> DataFrame:
    """``count`` rounds in one plan, each derived from the one before it, as
    ``(id, delta, parts, round)`` with numbers from ``first`` on.  Without a
    tolerance everyone keeps sending."""
    together = None
    for number in range(first, first + count):
        received = _step(links, active, reset, keys)
        numbered = received.withColumn("round", F.lit(number))
        together = numbered if together is None else together.unionByName(numbered)
        active = received if tol is None else received.filter(F.col("delta") > F.lit(float(tol)))
    return together


def _saved_links(graph: Graph, scratch: Scratch, reset: float, part_links: int) -> tuple[DataFrame, DataFrame, list[str]]:
    """The links in their buckets, what every sender has to send first, and what the buckets go by."""
    links, buckets = _links(graph, scratch, part_links), shuffle_partitions(scratch.spark)
    senders = scratch.spark.read.parquet(scratch.path("senders"))
    keys = ["src"] if senders.filter("parts > 1").isEmpty() else BY_PART
    # Dealt out first, so that each bucket is one file and not one from every task.
    links = scratch.save_bucketed(links.repartition(buckets, *keys), "links", keys, buckets)
    # The joins ask for this anyway; said here, all rounds share one plan and none is computed twice.
    links = links.filter(" and ".join(f"{c} is not null" for c in [*keys, "dst"]))
    return links, senders.select(F.col("src").alias("id"), F.lit(float(reset)).alias("delta"), *(["parts"] if keys == BY_PART else [])), keys


def _ranks(graph: Graph, received: DataFrame, reset: float) -> DataFrame:
    gained = received.groupBy("id").agg(F.sum("delta").alias("_gain"))
    return graph.vertices.select("id").join(gained, "id", "left").select(
        "id", (F.lit(float(reset)) + F.coalesce("_gain", F.lit(0.0))).alias("rank")
    )


def _run(graph: Graph, scratch: Scratch, reset: float, tol: float, stop_delta: float | None,
         max_rounds: int | None, rounds_per_job: int, part_links: int = PART_LINKS) -> tuple[DataFrame, int]:
    """Rounds are computed ``rounds_per_job`` at a time and written together,
    partitioned by round.  Rounds after the last send
    receive nothing and write no rows, so batching never changes a rank."""
    edges = graph.edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    degrees = scratch.save(edges.groupBy("src").agg(F.count(F.lit(1)).alias("out")), "degrees")
    most, total = degrees.agg(F.max("out"), F.sum("out")).first()
    if total and total >= LARGE_GRAPH and most < part_links:
        received, rounds = gains(edges, degrees, scratch, reset, tol, max_rounds, rounds_per_job)
        result = scratch.save(_ranks(graph, received, reset), "ranks")
        scratch.drop("gained")
        scratch.drop("degrees")
        return result, rounds
    scratch.drop("degrees")
    links, active, keys = _saved_links(graph, scratch, reset, part_links)
    rounds = 0
    while True:
        batch = _rounds(links, active, reset, tol, rounds, rounds_per_job, keys)
        rounds += rounds_per_job
        batch.write.mode("append").partitionBy("round").parquet(scratch.path("rounds"))
        last = scratch.spark.read.schema("id BIGINT, delta DOUBLE, parts INT").parquet(
            scratch.path(f"rounds/round={rounds - 1}")
        ) if path_exists(scratch.spark, scratch.path(f"rounds/round={rounds - 1}")) else None
        if last is None:
            break
        if stop_delta is not None:
            largest = last.agg(F.max("delta")).first()[0]
            if largest is None or largest <= stop_delta:
                break
        active = last.filter(F.col("delta") > F.lit(float(tol)))
        if active.isEmpty():
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
    spark = scratch.spark
    if path_exists(spark, scratch.path("rounds")):
        received = spark.read.schema("id BIGINT, delta DOUBLE, round INT").parquet(scratch.path("rounds"))
    else:
        received = spark.createDataFrame([], "id BIGINT, delta DOUBLE")
    result = scratch.save(_ranks(graph, received, reset), "ranks")
    scratch.forget("rounds")
    scratch.drop("links")
    scratch.drop("senders")
    return result, rounds


def pagerank(graph: Graph, scratch: Scratch, tol: float = 1e-4, reset: float = 0.15,
             normalize: bool = False, max_rounds: int | None = None, rounds_per_job: int = 8) -> DataFrame:
    """``(id, rank)`` by delta propagation to a per-vertex tolerance.

    With ``normalize`` the ranks are scaled so they sum to the vertex count.
    """
    ranks, _ = _run(graph, scratch, reset, tol, None, max_rounds, rounds_per_job)
    if not normalize:
        return ranks
    total, count = ranks.agg(F.sum("rank"), F.count(F.lit(1))).first()
    factor = float(count) / total if total else 1.0
    return ranks.select("id", (F.col("rank") * F.lit(factor)).alias("rank"))


def _weighted(deltas: list[str], weights: list[float]) -> Column:
    return sum((F.col(name) * F.lit(float(weight)) for name, weight in zip(deltas, weights)), F.lit(0.0))


def _missing_after(taken: np.ndarray) -> np.ndarray:
    """Weights of the deltas in what ranks still miss once ``taken`` of each but the last was added."""
    return np.append(1.0, taken) - np.append(taken, 0.0)


def _best_shares(table: DataFrame, deltas: list[str]) -> np.ndarray:
    """How much of each delta but the last to add to the ranks, so that the
    squares of what they then miss have the lowest sum."""
    pairs = [(i, j) for i in range(len(deltas)) for j in range(i, len(deltas))]
    sums = table.agg(*[F.sum(F.col(deltas[i]) * F.col(deltas[j])) for i, j in pairs]).first()
    products = np.zeros((len(deltas), len(deltas)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    plain = np.ones(len(deltas) - 1)
    change = np.eye(len(deltas))[:, :-1] - np.eye(len(deltas), k=-1)[:, :-1]
    best = np.linalg.lstsq(change.T @ products @ change, change.T @ products[:, 0], rcond=1e-12)[0]
    # Plain rounds always come closer, so others count only if they are no worse.
    left, left_plain = table.agg(*[F.sum(F.abs(_weighted(deltas, _missing_after(shares)))) for shares in (best, plain)]).first()
    return best if left <= left_plain else plain


def pagerank_fixed_point(graph: Graph, scratch: Scratch, rel_error: float = 0.01,
                         reset: float = 0.15, max_rounds: int | None = None,
                         rounds_per_job: int = 8) -> DataFrame:
    """``(id, rank)`` within ``rel_error`` of the exact solution of
    ``r(v) = reset + (1 - reset) * sum over u->v of r(u) / out(u)``.

    Every vertex that received something keeps sending.  Ranks ``x`` miss
    ``d = reset + A x - x`` (``A`` the propagation step), and their error
    ``(I - A)^-1 d`` is at most ``(max(|d|) / reset) * r``.  So once no vertex
    misses more than ``rel_error * reset``, every rank is within ``rel_error``
    of its exact value.

    Where ranks go round in circles, a round makes up for only ``reset`` of
    what is missing.  After every ``rounds_per_job`` rounds, their deltas are
    therefore weighted so that as little as possible is missing, which takes
    far fewer rounds.
    """
    links, senders, keys = _saved_links(graph, scratch, reset, PART_LINKS)
    missing = scratch.save(_step(links, senders, reset, keys), "missing")
    deltas = [f"d{number}" for number in range(rounds_per_job + 1)]
    gains, rounds, made = [], 1, ["missing", "links", "senders"]
    while (missing.agg(F.max(F.abs("delta"))).first()[0] or 0.0) > rel_error * reset:
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
        sent = missing.withColumn("round", F.lit(0)).unionByName(_rounds(links, missing, reset, None, 1, rounds_per_job, keys))
        by_round = [F.sum(F.when(F.col("round") == number, F.col("delta")).otherwise(0.0)).alias(name) for number, name in enumerate(deltas)]
        made.append(f"deltas-{rounds}")
        table = scratch.save(sent.groupBy("id").agg(*by_round, *_most_parts(keys)), made[-1])
        shares = _best_shares(table, deltas)
        gains.append(table.select("id", _weighted(deltas, shares).alias("delta")))
        missing = table.select("id", _weighted(deltas, _missing_after(shares)).alias("delta"), *table.columns[len(deltas) + 1:])
        rounds += rounds_per_job
    gained = missing.select("id", "delta")
    for gain in gains:
        gained = gained.unionByName(gain)
    result = scratch.save(_ranks(graph, gained, reset), "ranks")
    for name in made:
        scratch.drop(name)
    return result
