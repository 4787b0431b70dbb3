"""Bounded training samples for the classifiers that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """True for ids whose CRC-32, taken over their decimal text, leaves
    ``fold`` when divided by ``folds``; null ids are in every fold."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(True))


def sample_ids(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """At most ``most`` different ids, chosen by their hash: the same ones
    wherever and however often this runs."""
    return rows.filter(F.col(id_col).isNotNull()).select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(most)
