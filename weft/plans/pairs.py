"""Generated integer pairs: a distributed source sized by the call table,
re-keyed and grouped.

The source stands for a large set of random key/value pairs: keys ``0..n-1``
and a seeded pseudo-random 32-bit value per key, with ``n`` the row count of
``call_records`` so the work grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.sources.generated import generate_pairs as pair_source
from weft.sources.generated import pseudo_random_int_sql
from weft.tables import load

SEED = 42
FIRST_ROWS = 100


def sized_pairs(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    n = load(spark, data_dir, "call_records").count()
    return pair_source(spark, n, seed)


def group_keys_by_value(pairs: DataFrame) -> DataFrame:
    """Swap to ``(value, key)`` and collect the keys of each value, ascending."""
    return pairs.select("value", "key").groupBy("value").agg(F.array_sort(F.collect_list("key")).alias("keys"))


def generate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sized_pairs(spark, data_dir)


def swap_and_group_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_keys_by_value(sized_pairs(spark, data_dir))


def limit_rows(spark: SparkSession, data_dir: str, n: int = FIRST_ROWS) -> DataFrame:
    return sized_pairs(spark, data_dir).select("value", "key").orderBy("key").limit(n)


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL, using the same arithmetic generator.

_PAIRS = (
    "(SELECT i::INTEGER AS key, " + pseudo_random_int_sql("i", SEED) + " AS value "
    "FROM range((SELECT count(*) FROM call_records)) r(i))"
)

GENERATED_PAIRS_SQL = f"SELECT key, value FROM {_PAIRS}"

KEYS_BY_VALUE_SQL = f"SELECT value, list_sort(list(key)) AS keys FROM {_PAIRS} GROUP BY value"

FIRST_SWAPPED_PAIRS_SQL = f"SELECT value, key FROM {_PAIRS} ORDER BY key LIMIT {FIRST_ROWS}"
