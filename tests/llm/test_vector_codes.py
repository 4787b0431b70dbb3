"""Vector compression against plain Python over small vectors made up for the test."""

import numpy as np
import pytest

from weft.llm.vector_codes import compress_vectors, nearest_entries
from weft.storage import Scratch


def brute_force(rows, parts, entries, rounds, scale):
    cells = {i: [int(np.floor(scale * float(x))) for x in v] for i, v in rows}
    width = len(next(iter(cells.values()))) // parts
    cut = {i: [c[p * width:(p + 1) * width] for p in range(parts)] for i, c in cells.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            own = [[] for _ in books[p]]
            for c in cut.values():
                own[nearest(c[p], books[p])[1]].append(c[p])
            books[p] = [[sum(x) // len(g) for x in zip(*g)] if g else e for g, e in zip(own, books[p])]
    found = {i: [nearest(c[p], books[p]) for p in range(parts)] for i, c in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes_match_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(400, 12)).astype(np.float32)
    vectors[100:160] = vectors[100]  # copies
    vectors[3] = vectors[1]  # equal entries from the start: the lower one wins
    vectors[7, 2] = 3000.0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(-5, None), (-4, []), (-3, [float("nan")] * 12), (-2, [None] * 12), (-1, [float("-inf")] + [0.0] * 11), (900, [1.0])]
    table = spark.createDataFrame([(i, "c", v, "e") for i, v in rows + odd], "vec_id long, code string, embedding array<float>, row string")
    coded, books = compress_vectors(table.repartition(5), Scratch(spark, "t"), parts=4, entries=6, rounds=3, scale=64)
    expected, expected_books = brute_force(rows, 4, 6, 3, 64)
    assert coded.columns == ["vec_id", "row", "code", "error"]
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == expected
    assert [own.tolist() for own in books.entries] == expected_books


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(2, [1.5, -0.3]), (None, [0.0, 9.0])], "vec_id long, embedding array<double>")
    coded, books = compress_vectors(table, Scratch(spark, "t"), parts=2)
    assert {(r.vec_id, r.code, r.error) for r in coded.collect()} == {(2, "0000", 0), (None, "0101", 0)}
    assert books.components() == [6144, 0, -1229, 36864]
    coded, books = compress_vectors(table.limit(0), Scratch(spark, "t"), parts=2)
    assert coded.count() == 0 and books is None
    with pytest.raises(ValueError):
        compress_vectors(table, Scratch(spark, "t"), parts=8)


def test_search_outwards_finds_the_nearest():
    rng = np.random.default_rng(1)
    for high in (3, 1000, 1 << 27):
        parts, entries = rng.integers(-high, high, (500, 4)), rng.integers(-high, high, (20, 4))
        distance = ((parts[:, None] - entries[None]) ** 2).sum(2)
        found, best = nearest_entries(parts, entries)
        assert (found == distance.argmin(1)).all() and (best == distance.min(1)).all()
