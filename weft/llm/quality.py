"""Document quality from trusted good examples and unlabelled text.

Bad text has no labels worth trusting, so the classifier is learned from
positives and unlabelled documents alone, minimizing the non-negative
unbiased risk of Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator" (2017).  The share of good documents that this
needs is estimated too.  The inputs are measures of a text's form: how it
uses letters, signs and lines and how much it repeats itself.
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

_B = np.arange(256)
_UPPER = (_B >= 65) & (_B <= 90)
_DIGIT = (_B >= 48) & (_B <= 57)
_SENTENCE_SIGN = np.isin(_B, list(b".,;:?'\"()-"))
_ALNUM = _UPPER | _DIGIT | ((_B >= 97) & (_B <= 122)) | (_B >= 128)
_OTHER_SIGN = ~_ALNUM & ~_SENTENCE_SIGN & ~textops.IS_SPACE
FEATURES = 16


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return (total[bounds[1:]] - total[bounds[:-1]]).astype(float)


def text_measures(block: textops.Block) -> np.ndarray:
    """``FEATURES`` numbers for each text of the block; all but the lengths
    are shares, so long and short texts compare."""
    data, bounds = block.data, block.bounds
    starts, ends, first = textops.word_spans(block)
    size, words = np.diff(bounds).astype(float), np.diff(first).astype(float)
    per_byte, per_word = np.maximum(size, 1), np.maximum(words, 1)
    hashes = textops.SubstringHashes(textops.TO_LOWER[data]).of(starts, ends) if len(starts) else np.zeros(0, np.uint64)
    row = np.repeat(np.arange(block.rows), np.diff(first))

    def distinct(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        keys = np.sort((values >> np.uint64(20)) | (rows.astype(np.uint64) << np.uint64(44)))
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        return np.bincount((keys[new] >> np.uint64(44)).astype(np.int64), minlength=block.rows)

    threes, three_bounds = textops.shingle_hashes(hashes, first, 3)
    three_count = np.diff(three_bounds)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    lines = _sums(data == 0x0A, bounds) + 1
    return np.stack([
        np.log1p(size),
        np.log1p(words / lines),
        _sums(_UPPER[data], bounds) / per_byte,
        _sums(_DIGIT[data], bounds) / per_byte,
        _sums(_SENTENCE_SIGN[data], bounds) / per_byte,
        _sums(_OTHER_SIGN[data], bounds) / per_byte,
        _sums(textops.IS_SPACE[data], bounds) / per_byte,
        np.log1p(_sums(ends - starts, first) / per_word),
        _sums(ends - starts > 15, first) / per_word,
        _sums(~_ALNUM[data[starts]], first) / per_word,
        _sums(_OTHER_SIGN[data[ends - 1]], first) / per_word,
        _sums(_UPPER[data[starts]] & _UPPER[data[ends - 1]], first) / per_word,
        _sums(data[ends - 1] == 0x2E, first) / per_word,
        _sums(again, first) / per_word,
        distinct(hashes, row) / np.maximum(words, 1) ** 0.8,
        1 - distinct(threes, np.repeat(np.arange(block.rows), three_count)) / np.maximum(three_count, 1) * (three_count > 0),
    ], axis=1)


def _measured(column: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros((0, FEATURES)), *map(text_measures, textops.blocks(column))])


@dataclass
class QualityModel:
    """A network with one hidden layer over standardized text measures."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    prior: float

    def logits(self, measures: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh(np.clip((measures - self.mean) / self.scale, -8, 8) @ a + b) @ c + d[0]

    def score(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(measures), -30, 30)))


def _train(model: QualityModel, good: np.ndarray, mixed: np.ndarray, prior: float | None, steps: int, seed: int) -> None:
    """Minimize the non-negative risk for the class ``prior``; without one,
    tell good from unlabelled by the plain logistic loss."""
    rng = np.random.default_rng(seed)
    scaled = [np.clip((x - model.mean) / model.scale, -8, 8) for x in (good, mixed)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in model.weights]
    for step in range(1, steps + 1):
        x = np.concatenate([s[rng.integers(0, len(s), 512)] for s in scaled])
        a, b, c, d = model.weights
        hidden = np.tanh(x @ a + b)
        p = 1 / (1 + np.exp(-np.clip(hidden @ c + d[0], -30, 30)))
        is_good = np.arange(1024) < 512
        if prior is None:
            slope = np.where(is_good, p - 1, p) / 512
        else:
            # Risk of calling unlabelled text good, less the part due to good text in it.
            loss = -np.log(np.maximum(1 - p, 1e-12))
            bad_risk = loss[~is_good].mean() - prior * loss[is_good].mean()
            as_bad = np.where(is_good, -prior * p, p) / 512
            slope = np.where(is_good, prior * (p - 1), 0) / 512 + as_bad if bad_risk >= 0 else -as_bad
        back = slope[:, None] * c * (1 - hidden ** 2)
        grads = [x.T @ back + 1e-5 * a, back.sum(0), hidden.T @ slope + 1e-5 * c, np.array([slope.sum()])]
        rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, m in zip(model.weights, grads, moments):
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.01 * (g * g - m[1])
            w -= rate * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-8)


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good text among unlabelled text, from the scores of both.

    Above any threshold there are at least ``share * good`` unlabelled texts,
    so the share is at most the least ratio of the two tails.  Each ratio is
    taken one standard error higher, or the least one would be a small tail's
    chance; tails with under a tenth of the good texts don't count.
    """
    cuts = np.quantile(good, np.linspace(0.01, 0.9, 90))
    own, all_ = (np.array([(x >= c).mean() for c in cuts]) for x in (good, mixed))
    error = np.sqrt((1 - own) / (own * len(good)) + (1 - all_) / (np.maximum(all_, 1e-9) * len(mixed)))
    return float(np.clip((all_ / own * (1 + error)).min(), 0.05, 0.99))


def fit_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                sample: int = 20_000, steps: int = 3000, prior: float | None = None) -> QualityModel | None:
    """Learn from the texts in ``docs`` whose ids ``trusted`` lists as good
    and from ``docs`` at large, at most ``sample`` ids of each.  None if
    either is empty."""
    chosen = sample_ids(trusted, id_col, sample).withColumn("good", F.lit(True)).unionByName(
        sample_ids(docs, id_col, sample).withColumn("good", F.lit(False))
    )
    source = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select("good", text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(_measured(batch.column(1))), pa.list_(pa.float64()))], ["good", "x"])

    rows = source.mapInArrow(run, "good boolean, x array<double>").toArrow()
    is_good = rows["good"].to_numpy()
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    order = np.lexsort([*x.T, is_good])  # rows arrive in any order
    is_good, x = is_good[order].astype(bool), x[order]
    good, mixed = x[is_good], x[~is_good]
    if not len(good) or not len(mixed):
        return None

    def fresh() -> QualityModel:
        rng = np.random.default_rng(1)
        weights = [rng.normal(0, 0.3, (FEATURES, 24)), np.zeros(24), rng.normal(0, 0.2, 24), np.zeros(1)]
        return QualityModel(mixed.mean(0), mixed.std(0) + 1e-3, weights, 0.5)

    if prior is None:
        # Texts are judged by rough models of the other four fifths: where a
        # model was fitted, good texts score higher than they should.  Equal
        # texts, such as a trusted one among the unlabelled, stay together.
        folds = [textops.mix(np.ascontiguousarray(x).view(np.uint64).sum(axis=1)) % np.uint64(5) for x in (good, mixed)]
        scores = [np.zeros(len(good)), np.zeros(len(mixed))]
        for fold in range(5):
            seen = [x[f != fold] if (f != fold).any() else x for x, f in zip((good, mixed), folds)]
            rough = fresh()
            _train(rough, *seen, None, steps // 10, 2)
            for own, x, f in zip(scores, (good, mixed), folds):
                own[f == fold] = rough.score(x[f == fold])
        prior = estimate_prior(*scores)
    model = fresh()
    model.prior = prior
    _train(model, good, mixed, prior, steps, 3)
    return model


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) in place of the
    text.  Null and empty texts are scored by their measures like any other;
    without a model every score is 0.5."""
    others = [c for c in docs.columns if c not in (text_col, "score")]
    source = docs.select(*others, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model = shared.value
            scores = model.score(_measured(batch.columns[-1])) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], [*others, "score"])

    return source.mapInArrow(run, StructType([*source.schema.fields[:-1], StructField("score", DoubleType())]))


def keep_good(docs: DataFrame, model: QualityModel | None, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all their
    columns; all rows if there is no model."""
    if model is None:
        return docs
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.score(_measured(batch.column(at))) >= threshold))

    return docs.mapInArrow(run, docs.schema)
