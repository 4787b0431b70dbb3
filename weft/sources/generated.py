"""A distributed source of (index, pseudo-random int) pairs.

Values come from integer arithmetic on the key and a seed only, so the same
seed and row count give the same pairs however the range is partitioned,
and the same formula can be evaluated by any SQL engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# 32-bit mixing constants: the golden-ratio multiplier for spreading keys and
# the integer-hash multiplier 0x45d9f3b applied twice with xor-shifts.
_GOLDEN = 2654435761
_MIX = 0x45D9F3B
_MASK32 = 1 << 32


def _mix32(x: Column) -> Column:
    x = F.pmod((x.bitwiseXOR(F.shiftright(x, 16))) * F.lit(_MIX), F.lit(_MASK32))
    x = F.pmod((x.bitwiseXOR(F.shiftright(x, 16))) * F.lit(_MIX), F.lit(_MASK32))
    return x.bitwiseXOR(F.shiftright(x, 16))


def pseudo_random_int(key: Column, seed: int) -> Column:
    """Signed 32-bit value determined by ``key`` (0 <= key < 2**31) and ``seed``."""
    start = F.pmod(key.cast("bigint") * F.lit(_GOLDEN) + F.lit(int(seed) % _MASK32), F.lit(_MASK32))
    unsigned = _mix32(start)
    return F.when(unsigned >= F.lit(1 << 31), unsigned - F.lit(_MASK32)).otherwise(unsigned).cast("int")


def generate_pairs(spark: SparkSession, n: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` rows of ``key`` = 0..n-1 and a seeded pseudo-random ``value``."""
    if n >= 1 << 31:
        raise ValueError("keys are 32-bit integers")
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    return ids.select(F.col("id").cast("int").alias("key"), pseudo_random_int(F.col("id"), seed).alias("value"))


def pseudo_random_int_sql(key: str, seed: int) -> str:
    """The same formula as :func:`pseudo_random_int`, as standard SQL."""
    start = f"(({key} * {_GOLDEN} + {int(seed) % _MASK32}) % {_MASK32})"
    x = f"((xor({start}, {start} >> 16) * {_MIX}) % {_MASK32})"
    x = f"((xor({x}, {x} >> 16) * {_MIX}) % {_MASK32})"
    x = f"xor({x}, {x} >> 16)"
    return f"CAST(CASE WHEN {x} >= {1 << 31} THEN {x} - {_MASK32} ELSE {x} END AS INTEGER)"
