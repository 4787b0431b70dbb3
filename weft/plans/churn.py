"""Which active callers will stop calling."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.plans.traffic import latest_calls
from weft.storage import Scratch
from weft.tables import load

CUTOFF = dt.datetime(2017, 4, 10, tzinfo=dt.timezone.utc)
#: Days of calls that a caller is judged by.
SPAN = 20

_DAY = 86_400_000_000  # microseconds
_FEATURES = ["few_calls", "few_days", "days_since_last"]


def caller_activity(calls: DataFrame, cutoff: dt.datetime, span: int) -> DataFrame:
    """``caller, period, calls`` and what callers are judged by, for spans of
    ``span`` days: -1 ends at the cutoff, -2 before that; 0 is all from it on."""
    before = F.lit(int(cutoff.timestamp()) * 1_000_000) - F.unix_micros("started_at")  # above 0 up to the cutoff
    period = F.least(F.lit(0), F.floor(-before / (span * _DAY))).cast("int")
    days = calls.select("caller", period.alias("period"), before.alias("before")).filter("period >= -2").groupBy(
        "caller", "period", F.floor(F.col("before") / _DAY).alias("day")).agg(F.count(F.lit(1)).alias("calls"), F.min("before").alias("last"))
    since_end = F.min("last") / _DAY + (F.col("period") + 1) * span
    return days.groupBy("caller", "period").agg(
        F.sum("calls").alias("calls"), (-F.log(F.sum("calls"))).alias("few_calls"), (-F.log(F.count(F.lit(1)))).alias("few_days"),
        since_end.alias("days_since_last"))


def churn_chances(calls: DataFrame, scratch: Scratch, cutoff: dt.datetime = CUTOFF, span: int = SPAN) -> DataFrame:
    """``caller, calls, probability, went_silent`` for everyone who called in
    the ``span`` days before the cutoff, from calls that each count once.

    ``probability`` is the predicted chance of no call from the cutoff on.  A
    logistic regression learns it one span earlier: from who called in the
    span before last, and who of them was silent in the last.  So no call from
    the cutoff on has a part in it.  If nobody called that early, all get 0.5.
    """
    activity = scratch.save(caller_activity(calls, cutoff, span), "activity")
    seen = lambda period: activity.filter(F.col("period") == period)
    silent_in = lambda rows, period, name: rows.join(
        seen(period).select("caller", F.lit(True).alias("_called")), "caller", "left").withColumn(name, F.col("_called").isNull())
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    past = vectors.transform(silent_in(seen(-2), -1, "silent")).select("features", F.col("silent").cast("double").alias("label"))
    judged = silent_in(seen(-1), 0, "went_silent")
    if past.isEmpty():
        return judged.select("caller", "calls", F.lit(0.5).alias("probability"), "went_silent")
    model = LogisticRegression(regParam=0.001).fit(past)
    return model.transform(vectors.transform(judged)).select(
        "caller", "calls", vector_to_array("probability")[1].alias("probability"), "went_silent")


def caller_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each active caller stops calling, and what it then did."""
    calls = latest_calls(load(spark, data_dir, "call_records"), ["caller", "started_at"])
    return churn_chances(calls, Scratch(spark, "churn"))
