"""Raw call-record files, one folder a day, as a typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.fields import field_at, split_fields


def _whole_number(index: int) -> Column:
    digits = field_at("_fields", index)
    return F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("bigint"))


def read_call_files(spark: SparkSession, folder: str, malformed: str = "drop") -> DataFrame:
    """``day, caller, callee, call_type, duration`` from the lines of
    ``<folder>/<yyyymmdd>/<file>``.

    A line is well-formed if it has exactly four fields and all but the call
    type are digits that fit 64 bits.  Others are left out, or with
    ``malformed="fail"`` end the query that meets one.

    The day comes from the path, so Spark applies a filter on it to the list of
    files and opens only those of matching days.  That also holds for SQL, once
    the table has a name: ``read_call_files(...).createOrReplaceTempView("calls")``.
    """
    if malformed not in ("drop", "fail"):
        raise ValueError("malformed is 'drop' or 'fail'")
    lines = spark.read.text(f"{folder.rstrip('/')}/*/*").select(
        F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]{8})/[^/]+\z", 1).alias("day"),
        "value", split_fields("value", ",").alias("_fields"))
    typed = lines.select(
        "day", "value", F.size("_fields").alias("_size"), _whole_number(0).alias("caller"), _whole_number(1).alias("callee"),
        field_at("_fields", 2).alias("call_type"), _whole_number(3).alias("duration"))
    whole = (F.col("_size") == 4) & F.col("caller").isNotNull() & F.col("callee").isNotNull() & F.col("duration").isNotNull()
    if malformed == "fail":
        whole = F.when(whole, True).otherwise(
            F.raise_error(F.concat(F.lit("malformed call record: "), "value")).cast("boolean"))
    return typed.filter(whole).select("day", "caller", "callee", "call_type", "duration")
