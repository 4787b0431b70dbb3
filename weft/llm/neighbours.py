"""Approximate nearest neighbours by learned partitions.

On a bounded sample the exact neighbour graph is computed and cut into parts
of equal size that separate few neighbours; a small classifier learns to tell
a vector's part from its components (Dong et al., "Learning Space Partitions
for Nearest Neighbor Search", 2020).  Every vector is filed under its most
probable part.  A query is compared with all vectors of its several most
probable parts: as many as it takes for their probabilities to add up to a
limit, so a query amid one part visits few and one between parts visits more.
The limit is the one that finds the wanted share of the neighbours of sample
vectors that the classifier was not fitted on.

Small parts share a group, to which a query is sent once.  Groups and the
queries that visit them are compared in cells of bounded size, so a part with
a third of all vectors is the work of many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.storage import Scratch

#: Vectors and queries that meet in one cell at most, about.
CELL_VECTORS, CELL_QUERIES = 8192, 2048


@dataclass
class PartitionModel:
    """Softmax regression from a vector to its part."""

    weights: np.ndarray
    bias: np.ndarray
    limit: float = 1.0

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """The most probable part of each vector."""
        return (vectors @ self.weights + self.bias).argmax(1)

    def likelier(self, vectors: np.ndarray, amounts: np.ndarray | None = None) -> np.ndarray:
        """For each vector and part, the sum over all parts that are more
        probable: of their probabilities, or of what ``amounts`` has for them."""
        logits = vectors @ self.weights + self.bias
        order = np.argsort(-logits, axis=1, kind="stable")
        if amounts is None:
            chance = np.exp(logits - logits.max(1, keepdims=True))
            ranked = np.take_along_axis(chance / chance.sum(1, keepdims=True), order, 1)
        else:
            ranked = amounts[order]
        before = np.empty(ranked.shape)
        np.put_along_axis(before, order, ranked.cumsum(1) - ranked, 1)
        return before

    def visits(self, vectors: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
        """Which parts, of these ``sizes``, each vector visits.  Together they
        hold at least ``least`` vectors, if there are so many."""
        return (self.likelier(vectors) <= self.limit) | (self.likelier(vectors, sizes) < least)


def neighbour_graph(vectors: np.ndarray, links: int) -> np.ndarray:
    """For each vector the ``links`` others with the largest inner product."""
    out = np.empty((len(vectors), links), np.int64)
    for start in range(0, len(vectors), 1024):
        near = vectors[start:start + 1024] @ vectors.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
        out[start:start + 1024] = np.argpartition(-near, links - 1, axis=1)[:, :links]
    return out


def balanced_parts(graph: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """Cut a neighbour graph into parts of equal size, give or take one.

    From parts around random vectors on, every vector moves to the part with
    most of its neighbours that has room; those with the clearest preference
    choose first."""
    rng = np.random.default_rng(1)
    room = -(-len(vectors) // parts)
    liking = vectors @ vectors[rng.choice(len(vectors), parts, replace=False)].T
    label = np.zeros(len(vectors), np.int64)
    for _ in range(rounds):
        wish = np.argsort(-liking, axis=1, kind="stable")
        ordered = np.take_along_axis(liking, wish[:, :2], 1)
        free = np.full(parts, room)
        waiting = np.argsort(ordered[:, 1] - ordered[:, 0], kind="stable")
        for choice in range(parts):
            wanted = wish[waiting, choice]
            nth = np.empty(len(waiting), np.int64)  # place in the queue for the wanted part
            by_part = np.argsort(wanted, kind="stable")
            counts = np.bincount(wanted, minlength=parts)
            nth[by_part] = np.arange(len(waiting)) - np.repeat(np.cumsum(counts) - counts, counts)
            served = nth < free[wanted]
            label[waiting[served]] = wanted[served]
            free -= np.bincount(wanted[served], minlength=parts)
            waiting = waiting[~served]
            if not len(waiting):
                break
        centres = np.stack([vectors[label == p].mean(0) if (label == p).any() else vectors[0] for p in range(parts)])
        liking = 0.1 * (vectors @ centres.T)
        for link in graph.T:
            liking[np.arange(len(vectors)), label[link]] += 1
    return label


def fit_partitions(vectors: np.ndarray, parts: int, recall: float, links: int = 20, steps: int = 600) -> PartitionModel:
    """Learn ``parts`` parts from sample ``vectors``, or one for every 32 of
    them if that is less, and how far to search."""
    parts = max(1, min(parts, len(vectors) // 32))
    if parts == 1:
        return PartitionModel(np.zeros((vectors.shape[1], 1)), np.zeros(1))
    links = min(links, len(vectors) - 1)
    graph = neighbour_graph(vectors, links)
    label = balanced_parts(graph, vectors, parts)
    target = np.zeros((len(vectors), parts))
    np.add.at(target, (np.arange(len(vectors)), label), 1)
    for link in graph.T:
        np.add.at(target, (np.arange(len(vectors)), label[link]), 1)
    target /= target.sum(1, keepdims=True)
    held = np.arange(len(vectors)) % 8 == 0
    scale = np.sqrt((vectors ** 2).mean()) + 1e-12
    x, y = vectors[~held] / scale, target[~held]
    rng = np.random.default_rng(2)
    model = [np.zeros((x.shape[1], parts)), np.zeros(parts)]
    moments = [[0.0, 0.0], [0.0, 0.0]]
    for step in range(1, steps + 1):
        some = rng.integers(0, len(x), 512)
        logits = x[some] @ model[0] + model[1]
        p = np.exp(logits - logits.max(1, keepdims=True))
        slope = (p / p.sum(1, keepdims=True) - y[some]) / 512
        for w, g, m in zip(model, (x[some].T @ slope + 1e-4 * model[0], slope.sum(0)), moments):
            m[0] = 0.9 * m[0] + 0.1 * g
            m[1] = 0.99 * m[1] + 0.01 * g * g
            w -= 0.03 * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-8)
    found = PartitionModel(model[0] / scale, model[1])
    # How far each held-out vector has to search for each of its neighbours.
    needed = np.take_along_axis(found.likelier(vectors[held]), found.home(vectors)[graph[held]], 1)
    found.limit = float(np.quantile(needed, recall, method="higher"))
    return found


def grouped_parts(sizes: np.ndarray, most: int) -> list[np.ndarray]:
    """Parts in groups of up to ``most`` vectors; a larger part is alone."""
    groups, held = [], 0
    for part, size in enumerate(sizes):
        if not groups or held + size > most:
            groups.append([])
            held = 0
        groups[-1].append(part)
        held += size
    return [np.array(group) for group in groups]


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int, int]:
    """``(id, vector)`` with doubles, without vectors that have no direction
    or another number of components than most; that number; how many they are."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(
        F.col("id").isNotNull()
        & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("vector", lambda v: v != 0)
    )
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    components, count = (size["size"], size["count"]) if size else (0, 0)
    return rows.filter(F.size("vector") == components), components, count


def _sample(usable: DataFrame, count: int, most: int) -> pa.Table:
    """The ``most`` vectors whose ids have the smallest hashes.  Tasks only
    pass on about twice as many in all, however many tasks there are."""
    order = F.shiftrightunsigned(F.xxhash64("id"), 1)
    below = int(min(1.0, 2 * most / max(count, 1)) * (2 ** 63 - 1))
    return usable.filter(order <= min(below, 2 ** 63 - 1)).orderBy(order, "id").limit(most).select("vector").toArrow()


def nearest(vectors: DataFrame, is_query: Column, scratch: Scratch, id_col: str = "vec_id", vector_col: str = "embedding",
            k: int = 20, parts: int | None = None, sample: int = 8192, recall: float = 0.95) -> DataFrame:
    """``(query_id, rank, id, score)``: for every row that the condition
    ``is_query`` (on a column ``id``) selects, the ``k`` others found with the
    largest inner product, nearest first, ties to the smaller id.

    Vectors that are null, all zero, of an unusual length or with null or
    non-finite components take no part, nor do rows without an id.  Of rows
    with equal ids none is another's neighbour.  The model is fitted on at
    most ``sample`` vectors; ``recall`` is the share of neighbours whose parts
    a query should visit.  There are ``parts`` parts, or as many as the square
    root of the number of vectors, but no more than the sample can teach.
    """
    usable, components, count = _usable(vectors, id_col, vector_col)
    spark = vectors.sparkSession
    rows = _matrix(_sample(usable, count, sample)["vector"].combine_chunks()).reshape(-1, max(components, 1))
    model = fit_partitions(rows, parts or math.isqrt(count), recall)
    shared = spark.sparkContext.broadcast(model)
    kind = usable.schema["id"].dataType.simpleString()

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                home = shared.value.home(_matrix(batch.column(1))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home)], ["id", "vector", "part"])

    filed = scratch.save(usable.mapInArrow(file, f"id {kind}, vector array<double>, part int"), "filed")
    sizes = np.zeros(len(model.bias), np.int64)
    for row in filed.groupBy("part").count().collect():  # one number for each part
        sizes[row["part"]] = row["count"]
    groups = grouped_parts(sizes, CELL_VECTORS)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            visits = shared.value.visits(_matrix(batch.column(1)), sizes, k + 1)
            for group, members in enumerate(groups):
                own = visits[:, members]
                some = np.flatnonzero(own.any(1))
                if len(some):
                    wanted = pa.array([members[row].astype(np.int32) for row in own[some]], pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays(
                        [*batch.take(pa.array(some)).columns, pa.array(np.full(len(some), group, np.int32)), wanted],
                        ["id", "vector", "group", "parts"])

    queries = scratch.save(filed.filter(is_query).select("id", "vector").mapInArrow(
        route, f"id {kind}, vector array<double>, group int, parts array<int>"), "queries")
    asked = {r["group"]: r["count"] for r in queries.groupBy("group").count().collect()}
    grid = spark.createDataFrame(
        [(int(part), group, -(-int(sizes[members].sum()) // CELL_VECTORS), -(-asked[group] // CELL_QUERIES))
         for group, members in enumerate(groups) if group in asked for part in members],
        "part int, group int, vector_cells long, query_cells long")

    def spread(rows: DataFrame, own: str, other: str, part: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.col(f"{own}_cells")).alias(f"{own}_cell")
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_cells") - 1)).alias(f"{other}_cell")
        return rows.select("id", "vector", part, "group", mine, every)

    def compare(key: tuple, asking: pa.Table, stored: pa.Table) -> pa.Table:
        stored = stored.sort_by("part")
        ids, found = stored["id"].to_numpy(), {"query_id": [], "id": [], "score": []}
        if len(asking) and len(stored):
            all_ids, all_vectors = asking["id"].to_numpy(), _matrix(asking["vector"].combine_chunks())
            matrix = _matrix(stored["vector"].combine_chunks())
            here, first = np.unique(stored["part"].to_numpy(), return_index=True)
            ranges = list(zip(here, first, [*first[1:], len(ids)]))
            wanted = asking["parts"].combine_chunks()
            visits = np.zeros((len(all_ids), len(sizes)), bool)
            visits[pc.list_parent_indices(wanted).to_numpy(), pc.list_flatten(wanted).to_numpy()] = True
            for start in range(0, len(all_ids), 256):
                own = all_ids[start:start + 256]
                near = np.full((len(own), len(ids)), -np.inf)
                for part, begin, end in ranges:
                    some = np.flatnonzero(visits[start:start + 256, part])
                    near[some, begin:end] = all_vectors[start + some] @ matrix[begin:end].T
                near[own[:, None] == ids] = -np.inf
                least = np.partition(near, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                for i, (query, row) in enumerate(zip(own, near)):
                    # Equal vectors must score equally, which the fast product doesn't promise.
                    close = np.flatnonzero((row >= least[i] - 1e-9 * (1 + abs(least[i]))) & (row > -np.inf)) \
                        if least[i] > -np.inf else np.flatnonzero(row > -np.inf)
                    score = (matrix[close] * all_vectors[start + i]).sum(1)
                    best = np.lexsort([ids[close], -score])[:k]
                    found["query_id"].append(np.full(len(best), query))
                    found["id"].append(ids[close[best]])
                    found["score"].append(score[best])
        empty = {"query_id": ids[:0], "id": ids[:0], "score": np.zeros(0)}
        return pa.table({n: np.concatenate([empty[n], *v]) for n, v in found.items()})

    left = spread(queries.join(F.broadcast(grid.drop("part").distinct()), "group"), "query", "vector", "parts")
    right = spread(filed.join(F.broadcast(grid), "part"), "vector", "query", "part")
    keys = ["group", "vector_cell", "query_cell"]
    compared = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, f"query_id {kind}, id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return compared.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score"
    )
