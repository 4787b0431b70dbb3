"""Compress vectors to a few bytes: one small codebook per part of a vector.

Vectors are put on an integer grid and cut into equal parts.  Each part is
replaced by the number of the nearest entry of its codebook, and codebooks
are refined by replacing entries with the means of their parts.  All sums and
distances are integers, so results don't depend on the order of rows.

The nearest entry is found by equal-average search (Guan and Kamel,
"Equal-average hyperplane partitioning method for vector quantization of
image data", 1992): entries are sorted by the sum of their components, and a
part looks outwards from its own sum.  The squared difference of two sums over the
number of components is at most the squared distance, so the search ends
where that bound exceeds the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.storage import Scratch


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the index of the nearest row of ``entries``,
    the lower one of equally near ones, and the squared distance."""
    order = np.argsort(entries.sum(1), kind="stable")
    sums, own = entries.sum(1)[order], parts.sum(1)
    right = np.searchsorted(sums, own)
    left = right - 1
    best = np.full(len(parts), np.iinfo(np.int64).max)
    found = np.full(len(parts), len(entries))
    rows = np.arange(len(parts))
    while len(rows):
        # The gap to the next entry on either side; none left is endlessly far.
        far = np.iinfo(np.int64).max
        below = np.where(left[rows] >= 0, own[rows] - sums[np.maximum(left[rows], 0)], far)
        above = np.where(right[rows] < len(sums), sums[np.minimum(right[rows], len(sums) - 1)] - own[rows], far)
        gap = np.minimum(below, above)
        # As floats, so that no square overflows; the margin only costs a look too many.
        near = (gap < far) & (gap.astype(float) ** 2 / parts.shape[1] <= best[rows] * (1 + 1e-9))
        rows, downwards = rows[near], (below <= above)[near]
        entry = order[np.where(downwards, left[rows], right[rows])]
        left[rows[downwards]] -= 1
        right[rows[~downwards]] += 1
        distance = ((parts[rows] - entries[entry]) ** 2).sum(1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (entry < found[rows]))
        best[rows[better]], found[rows[better]] = distance[better], entry[better]
    return found, best


@dataclass
class Codebooks:
    """``entries[part]`` has an integer vector in each row."""

    entries: list[np.ndarray]

    def nearest(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry and squared distance, by vector and part."""
        found = [nearest_entries(part, own) for part, own in zip(np.split(cells, len(self.entries), 1), self.entries)]
        return np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)

    def components(self) -> list[int]:
        """All components by part, entry and position."""
        return [int(x) for own in self.entries for x in own.ravel()]


def on_grid(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null for vectors that are null,
    empty or hold a null or a component that isn't finite."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    farthest = F.floor(F.sqrt(F.lit(2.0 ** 60) / F.size(numbers))).cast("double")  # keeps all sums of squares within a long
    cells = F.transform(numbers, lambda x: F.floor(F.greatest(F.least(x * scale, farthest), -farthest)).cast("int"))
    return F.when(finite & (F.size(numbers) > 0), cells)


def _cells(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _part_sums(grid: DataFrame, books: Codebooks) -> list[dict]:
    """Number and sum of the parts nearest to each entry.  Every task sends one
    row for each entry it met."""
    shared = grid.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = shared.value.entries
        count = [np.zeros(len(own), np.int64) for own in entries]
        total = [np.zeros_like(own) for own in entries]
        for batch in batches:
            if batch.num_rows:
                cells = _cells(batch.column(0))
                found, _ = shared.value.nearest(cells)
                for part, own in enumerate(np.split(cells, len(entries), 1)):
                    count[part] += np.bincount(found[:, part], minlength=len(count[part]))
                    np.add.at(total[part], found[:, part], own)
        for part, own in enumerate(count):
            met = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(met), part)), pa.array(met), pa.array(own[met]), pa.array(total[part][met].tolist(), pa.list_(pa.int64())),
            ], ["part", "entry", "n", "sums"])

    partial = grid.select("cells").mapInArrow(run, "part long, entry long, n long, sums array<long>")
    # Exact for any number of rows: a long would overflow at 2**36 rows of 2**27.
    width = books.entries[0].shape[1]
    sums = [F.sum(F.col("sums")[i].cast("decimal(20,0)")).alias(f"s{i}") for i in range(width)]
    rows = partial.groupBy("part", "entry").agg(F.sum("n").alias("n"), *sums).collect()  # one row for each entry
    return [{"part": r["part"], "entry": r["entry"], "mean": [int(r[f"s{i}"]) // r["n"] for i in range(width)]} for r in rows]


def compress_vectors(vectors: DataFrame, scratch: Scratch, id_col: str = "vec_id", vector_col: str = "embedding",
                     parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, Codebooks | None]:
    """``vectors`` with ``code`` and ``error`` in place of the vector, and the
    codebooks.

    ``code`` has two hexadecimal digits for each part, the index of its entry;
    ``error`` is the squared distance on the grid between the vector and its
    entries.  Codebooks start as the parts of the vectors with the smallest
    ids; unused entries stay as they are.

    Rows are left out if their vector is null, empty, or holds a null or a
    component that isn't finite, or if it has another length than the one with
    the smallest id.  Grid values count as at most 2**30 over the square root
    of that length (2**27 for 64 components).  Null ids come last, and rows of
    one id go by their vectors.  An empty table has
    no codebooks.  ``parts`` must divide the vectors' length, and ``entries``
    is at most 256.
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part, so at most 256 entries")
    others = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    made = vectors.select(F.struct(*others).alias("row"), F.col(id_col).alias("id"), on_grid(F.col(vector_col), scale).alias("cells"))
    grid = scratch.save(made.filter("cells is not null"), "grid")
    by_id = [F.col("id").asc_nulls_last(), "cells"]
    first = grid.orderBy(*by_id).select(F.size("cells")).first()
    if first is None:
        return vectors.select(*others, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).limit(0), None
    if first[0] % parts:
        raise ValueError(f"vectors of {first[0]} components can't be cut into {parts} equal parts")
    grid = grid.filter(F.size("cells") == first[0])
    start = np.array([r["cells"] for r in grid.orderBy(*by_id).select("cells").limit(entries).collect()], np.int64)
    books = Codebooks(np.split(start, parts, 1))
    for _ in range(rounds):
        means = _part_sums(grid, books)
        books = Codebooks([own.copy() for own in books.entries])
        for r in means:
            books.entries[r["part"]][r["entry"]] = r["mean"]
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found, distance = shared.value.nearest(_cells(batch.column(1)))
                codes = [row.tobytes().hex() for row in found.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes), pa.array(distance.sum(1))], ["row", "code", "error"])

    schema = grid.select("row").schema.add("code", "string").add("error", "long")
    coded = grid.select("row", "cells").mapInArrow(run, schema)
    return coded.select(*[F.col("row")[c].alias(c) for c in others], "code", "error"), books
