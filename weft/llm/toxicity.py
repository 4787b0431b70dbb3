"""Toxicity scores by a factorization machine over hashed terms.

A text's terms are its words and the beginnings of longer words, which catch
inflected and compounded insults.  Each term has a weight and a short vector;
the products of two terms' vectors are weights for pairs, so an insult that
is only hurtful next to a group's name can be told from a harmless one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from weft.llm import textops
from weft.llm.sampling import sample_ids

BITS = 20
_PREFIXES = (4, 5, 6, 8)


def hashed_terms(block: textops.Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``BITS`` bits of all terms, and the row of each.

    Words are runs without ASCII white space, A-Z in lower case, without
    ASCII signs and digits at either end."""
    data = textops.TO_LOWER[block.data]
    letter = (data >= 128) | ((data >= 97) & (data <= 122))
    starts, ends, first = textops.word_spans(block)
    row = np.repeat(np.arange(block.rows), np.diff(first))
    places = np.flatnonzero(letter)
    if not len(places) or not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.searchsorted(places, starts)
    until = np.searchsorted(places, ends)
    full = until > at
    starts, ends, row = places[at[full]], places[until[full] - 1] + 1, row[full]
    hashes = textops.SubstringHashes(data)
    terms, rows = [hashes.of(starts, ends)], [row]
    for size in _PREFIXES:
        longer = ends - starts > size
        terms.append(textops.mix(hashes.of(starts[longer], starts[longer] + size) ^ np.uint64(size)))
        rows.append(row[longer])
    return (np.concatenate(terms) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(rows)


@dataclass
class ToxicityModel:
    """``column[term]`` is the place of a term's weight, or the last for
    terms without one."""

    column: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def presence(self, block: textops.Block) -> np.ndarray:
        terms, rows = hashed_terms(block)
        columns = self.column[terms]
        known = columns < len(self.weights)
        found = np.zeros((block.rows, len(self.weights)), np.float32)
        found[rows[known], columns[known]] = 1
        return found

    def logits(self, found: np.ndarray) -> np.ndarray:
        pairs = ((found @ self.vectors) ** 2 - found @ self.vectors ** 2).sum(1) / 2
        return self.bias + found @ self.weights + pairs

    def score(self, column: pa.Array) -> np.ndarray:
        logits = [self.logits(self.presence(b)) for b in textops.blocks(column)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *logits]).astype(float), -30, 30)))


def _telling_terms(seen: np.ndarray, toxic: np.ndarray, share: float, most: int) -> np.ndarray:
    """The terms whose share of toxic texts differs most surely from chance,
    from how many texts and how many toxic ones each is in."""
    surprise = np.abs(toxic - share * seen) / np.sqrt(share * (1 - share) * (seen + 1))
    best = np.argsort(-surprise, kind="stable")[:most]
    return np.sort(best[surprise[best] > 3])


def _telling_pairs(found: np.ndarray, toxic: np.ndarray, most: int) -> np.ndarray:
    """Columns of ``found`` (texts by terms) that decide together what neither
    decides alone: those of the pairs whose share of toxic texts is furthest
    from what the shares of both terms add up to."""
    share = toxic.mean()
    both, bad = found.T @ found, found.T @ (found * toxic[:, None].astype(np.float32))
    alone = np.diag(bad) / np.maximum(np.diag(both), 1)
    expected = np.clip(alone[:, None] + alone[None] - share, share / 4, 1 - share / 4)
    surprise = np.triu(np.abs(bad - both * expected) / np.sqrt(both * expected * (1 - expected) + 1), 1)
    best = np.argsort(-surprise, axis=None, kind="stable")[:most]
    best = best[surprise.ravel()[best] > 6]  # one in a billion pairs by chance
    return np.unique(np.concatenate(np.unravel_index(best, surprise.shape)))


def _presence(table: pa.Table, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``terms`` each text has, and the column of every hash."""
    column = np.full(1 << BITS, len(terms), np.int32)
    column[terms] = np.arange(len(terms))
    x = np.zeros((len(table), len(terms)), np.float32)
    for own, found, rows in _parts(table):
        columns = column[found]
        known = columns < len(terms)
        x[own][rows[known], columns[known]] = 1
    return x, column


def _parts(table: pa.Table, rows: int = 512) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The table's terms a few texts at a time, with the row of each."""
    for start in range(0, len(table), rows):
        lists = table["terms"].slice(start, rows).combine_chunks()
        sizes = np.diff(np.asarray(lists.offsets))
        yield slice(start, start + len(lists)), lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), sizes)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample: int = 12_000, terms: int = 1024, paired: int = 2048,
                 factors: int = 4, steps: int = 300) -> ToxicityModel | None:
    """Learn from at most ``sample`` labelled ids.

    The model knows the ``terms`` most telling terms, and those that only tell
    something as pairs, at most ``terms / 4`` pairs among the ``paired`` terms
    that split the texts most evenly.  Null labels are left out; an id with
    several labels is toxic if one says so.  None if there are no toxic or no
    harmless examples among them."""
    known = labels.filter(F.col(label_col).isNotNull())
    chosen = known.join(F.broadcast(sample_ids(known, id_col, sample)), id_col).groupBy(id_col).agg(
        F.max(F.col(label_col).cast("int")).alias("toxic")
    )
    source = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select("toxic", text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in textops.blocks(batch.column(1)):
                found, rows = hashed_terms(block)
                pairs = np.unique(rows << BITS | found)
                cuts = np.searchsorted(pairs >> BITS, np.arange(block.rows + 1))
                values = pa.array((pairs & ((1 << BITS) - 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, block.rows),
                    pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), values),
                ], ["toxic", "terms"])

    table = source.mapInArrow(run, "toxic int, terms array<int>").toArrow()
    toxic = table["toxic"].to_numpy().astype(np.float64)
    if not 0 < toxic.sum() < len(toxic):
        return None
    seen, bad = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for own, found, rows in _parts(table):
        seen += np.bincount(found, minlength=1 << BITS)
        bad += np.bincount(found, toxic[own][rows], minlength=1 << BITS)
    common = np.argsort(-seen * (len(toxic) - seen), kind="stable")[:paired]
    common = common[seen[common] > 0]
    pairs = common[_telling_pairs(_presence(table, common)[0], toxic, terms // 4)]
    x, column = _presence(table, np.union1d(_telling_terms(seen, bad, toxic.mean(), terms), pairs))
    del table
    order = np.lexsort([x @ np.arange(1, x.shape[1] + 1), toxic])  # rows arrive in any order
    x, toxic = x[order], toxic[order]

    rng = np.random.default_rng(1)
    share = toxic.mean()
    model = ToxicityModel(column, float(np.log(share / (1 - share))), np.zeros(x.shape[1], np.float32),
                          rng.normal(0, 0.01, (x.shape[1], factors)).astype(np.float32))
    moments = [[0.0, 0.0] for _ in range(3)]
    for step in range(1, steps + 1):
        summed = x @ model.vectors
        slope = (1 / (1 + np.exp(-np.clip(model.logits(x), -30, 30))) - toxic).astype(np.float32) / len(toxic)
        pull = x.T @ slope
        grads = [slope.sum(), pull + 1e-6 * model.weights,
                 x.T @ (slope[:, None] * summed) - model.vectors * pull[:, None] + 1e-5 * model.vectors]
        moved = []
        for g, m in zip(grads, moments):
            m[0] = 0.9 * m[0] + 0.1 * g
            m[1] = 0.99 * m[1] + 0.01 * g * g
            moved.append(0.05 * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-8))
        model.bias -= float(moved[0])
        model.weights -= moved[1].astype(np.float32)
        model.vectors -= moved[2].astype(np.float32)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is likelier toxic) in place of
    the text.  Null and empty texts have no terms and score as low as the
    share of toxic texts makes it; without a model every score is 0."""
    others = [c for c in docs.columns if c not in (text_col, "score")]
    source = docs.select(*others, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model = shared.value
            scores = model.score(batch.columns[-1]) if model else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], [*others, "score"])

    return source.mapInArrow(run, StructType([*source.schema.fields[:-1], StructField("score", DoubleType())]))
