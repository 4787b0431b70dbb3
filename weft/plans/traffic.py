"""Network traffic from call records: load over time, traffic between regions
and the graph of calls between registered numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions.fields import field_at
from weft.operators.communities import propagate_labels
from weft.operators.forests import strongest_forest
from weft.operators.spread import earliest_arrival
from weft.plans.calls import (
    INCOMING, OUTGOING, TYPE_FIELD, call_fields, call_outcome, keep_registered_calls, start_of_hour,
)
from weft.plans.sql import split_sql
from weft.storage import Scratch
from weft.tables import load

HOUR = 3_600_000_000  # microseconds
MINUTE = 60_000_000
COMMUNITY_ROUNDS = 5
#: Size of a duration summary: its quantiles are off by about 0.1% of the calls.
SUMMARY_SIZE = 4096


def latest_calls(records: DataFrame, columns: list[str]) -> DataFrame:
    """Each ``call_id`` once, with ``columns`` of its last received record."""
    last = F.max_by(F.struct(*columns), F.col("received_at")).alias("_last")
    return records.groupBy("call_id").agg(last).select("call_id", "_last.*")


def _start_of(micros: Column, unit: int) -> Column:
    return micros - F.pmod(micros, F.lit(unit))


def concurrent_calls(calls: DataFrame) -> DataFrame:
    """``hour, peak_calls, peak_at, mean_calls`` from ``started_at`` and
    ``duration``, for every UTC hour with a call in progress.

    A call counts from its start until just before its end.  It is cut at the
    hours it spans; what starts and ends is summed for each moment, then in
    each minute, and minutes are put together within their hour.  So a busy
    hour is spread over sixty groups.
    """
    start = F.unix_micros("started_at")
    spans = calls.filter(F.col("duration") > 0).select(
        start.alias("start"), (start + F.col("duration").cast("bigint") * 1_000_000).alias("end"))
    cut = spans.select(
        "start", "end",
        F.explode(F.sequence(_start_of(F.col("start"), HOUR), _start_of(F.col("end") - 1, HOUR), F.lit(HOUR))).alias("hour"),
    ).select("hour", F.greatest("start", "hour").alias("start"), F.least(F.col("end"), F.col("hour") + HOUR).alias("end"))
    moments = cut.select("hour", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), (F.col("end") - F.col("start")).alias("busy")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("busy")),
    ))).filter(F.col("at") < F.col("hour") + HOUR).groupBy("hour", _start_of(F.col("at"), MINUTE).alias("minute"), "at").agg(
        F.sum("change").alias("change"), F.sum("busy").alias("busy"))
    so_far = F.sum("change").over(Window.partitionBy("hour", "minute").orderBy("at"))
    minutes = moments.withColumn("calls", so_far).groupBy("hour", "minute").agg(
        F.max(F.struct("calls", (-F.col("at")).alias("before"))).alias("peak"),
        F.sum("change").alias("change"), F.sum("busy").alias("busy"))
    earlier = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    hours = minutes.withColumn("calls", F.col("peak.calls") + carried).groupBy("hour").agg(
        F.max(F.struct("calls", "peak.before")).alias("peak"), F.sum("busy").alias("busy"))
    return hours.select(
        F.timestamp_micros("hour").alias("hour"), F.col("peak.calls").alias("peak_calls"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_at"), (F.col("busy") / F.lit(float(HOUR))).alias("mean_calls"))


def regions_at_start(calls: DataFrame, subscribers: DataFrame, scratch: Scratch) -> DataFrame:
    """``call_id, caller_region, callee_region``: where both numbers of a call
    belonged when it started, by the latest subscriber entry not after that.
    Regions are trimmed and lower-cased; an empty one is null.

    Calls and entries of a number are put on one timeline, cut into hours.  A
    call looks back within its hour, and before that to the last entry of
    earlier hours.  So neither a number with very many calls nor one with very
    many entries is one task's work.
    """
    entry = F.struct(F.nullif(F.lower(F.trim("region")), F.lit("")).alias("region"))
    entries = subscribers.select("number", F.col("valid_from").alias("at"), entry.alias("entry"))
    ends = calls.select(F.inline(F.array(*[
        F.struct(F.col(role).alias("number"), F.col("started_at").alias("at"), "call_id", F.lit(role).alias("role"))
        for role in ("caller", "callee")])))
    timeline = scratch.save(ends.unionByName(entries, allowMissingColumns=True).withColumn(
        "hour", _start_of(F.unix_micros("at"), HOUR)), "timeline")
    last_entry = F.max_by("entry", F.when(F.col("entry").isNotNull(), F.col("at"))).alias("entry")
    earlier = Window.partitionBy("number").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = timeline.groupBy("number", "hour").agg(last_entry).select(
        "number", "hour", F.last("entry", ignorenulls=True).over(earlier).alias("before"))
    # An entry that starts with the call holds for it: entries, without a role, come first.
    so_far = Window.partitionBy("number", "hour").orderBy("at", F.col("role").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = timeline.withColumn("entry", F.last("entry", ignorenulls=True).over(so_far)).filter(
        F.col("role").isNotNull()).join(before, ["number", "hour"]).select(
        "call_id", "role", F.coalesce("entry", "before")["region"].alias("region"))
    return found.groupBy("call_id").agg(*[
        F.max(F.when(F.col("role") == role, F.col("region"))).alias(f"{role}_region") for role in ("caller", "callee")])


def traffic_between_regions(calls: DataFrame, subscribers: DataFrame, scratch: Scratch) -> DataFrame:
    """``caller_region, callee_region, calls, total_duration, callers`` of
    calls that each have a ``call_id`` of their own."""
    calls = scratch.save(calls, "calls")
    placed = calls.join(regions_at_start(calls, subscribers, scratch), "call_id")
    regions = ["caller_region", "callee_region"]
    by_caller = placed.groupBy(*regions, "caller").agg(
        F.count(F.lit(1)).alias("calls"), F.sum(F.coalesce("duration", F.lit(0)).cast("bigint")).alias("total_duration"))
    return by_caller.groupBy(*regions).agg(
        F.sum("calls").alias("calls"), F.sum("total_duration").alias("total_duration"), F.count(F.lit(1)).alias("callers"))


def parse_calls(lines: DataFrame) -> DataFrame:
    """``path, line, outcome, caller, callee, duration, call_type``, where the
    outcome is ``loaded``, ``dropped`` or ``malformed``.  A line is malformed
    if it has not four fields, or if a number in it is not a 64-bit integer."""
    split = lines.select("path", "line", call_fields("line").alias("_f"))
    rule = split.withColumn("_rule", call_outcome(F.col("line"), F.col("_f")))

    def number(index: int) -> Column:
        digits = field_at("_f", index)
        return F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("bigint"))

    typed = rule.select(
        "path", "line", "_rule", number(0).alias("caller"), number(1).alias("callee"), number(3).alias("duration"),
        F.when(F.col("_rule") == "outgoing", OUTGOING).when(F.col("_rule") == "incoming", INCOMING).alias("call_type"))
    whole = F.col("caller").isNotNull() & F.col("callee").isNotNull() & F.col("duration").isNotNull()
    outcome = (F.when(F.col("_rule").isin("sentinel", "dropped"), "dropped")
               .when((F.col("_rule") == "unchanged") | ~whole, "malformed").otherwise("loaded"))
    return typed.withColumn("outcome", outcome).drop("_rule")


def load_registered_calls(lines: DataFrame, scratch: Scratch, malformed_path: str | None) -> DataFrame:
    """Typed calls to numbers that place calls themselves.

    Malformed lines are written with their paths to ``malformed_path``, a new
    folder; without one, the first of them raises ``ValueError``.
    """
    parsed = parse_calls(lines)
    malformed = parsed.filter(F.col("outcome") == "malformed").select("path", "line")
    if malformed_path is None:
        found = malformed.first()
        if found is not None:
            raise ValueError(f"malformed call line in {found.path}: {found.line[:200]!r}")
    else:
        malformed.write.parquet(malformed_path)
    calls = scratch.save(
        parsed.filter(F.col("outcome") == "loaded").select("caller", "callee", "duration", "call_type"), "calls")
    return keep_registered_calls(calls, scratch)


# ---------------------------------------------------------------------------
# Query functions over a folder of input tables.

def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return concurrent_calls(latest_calls(load(spark, data_dir, "call_records"), ["started_at", "duration"]))


def regional_call_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = latest_calls(load(spark, data_dir, "call_records"), ["caller", "callee", "started_at", "duration"])
    return traffic_between_regions(calls, load(spark, data_dir, "subscribers"), Scratch(spark, "regional-traffic"))


def registered_call_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    scratch = Scratch(spark, "registered-call-graph")
    return load_registered_calls(load(spark, data_dir, "cdr_lines"), scratch, scratch.path("malformed"))


def call_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = load(spark, data_dir, "call_records").select(F.col("caller").alias("src"), F.col("callee").alias("dst"))
    labels = propagate_labels(calls, Scratch(spark, "call-communities"), COMMUNITY_ROUNDS)
    return labels.select(F.col("id").alias("number"), F.col("label").alias("community"), F.col("size").alias("community_size"))


def duration_summaries(calls: DataFrame) -> DataFrame:
    """``hour, calls, summary`` from ``started_at`` and ``duration``: a quantile
    sketch of the known durations of each UTC hour's calls.  A sketch holds
    about 35 KB at most, however many calls an hour has, and tasks build
    their own parts of it before anything moves."""
    return calls.filter(F.col("duration").isNotNull()).groupBy(start_of_hour(F.col("started_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("calls"), F.kll_sketch_agg_bigint(F.col("duration").cast("bigint"), SUMMARY_SIZE).alias("summary"))


def summarized_durations(summaries: DataFrame, period: Column) -> DataFrame:
    """``period, calls, median_duration, p99_duration`` from saved summaries
    alone; ``period`` is an expression over their ``hour``."""
    merged = summaries.groupBy(period.alias("period")).agg(
        F.sum("calls").alias("calls"), F.kll_merge_agg_bigint("summary", SUMMARY_SIZE).alias("summary"))
    share = lambda p: F.kll_sketch_get_quantile_bigint("summary", F.lit(p)).cast("int")
    return merged.select("period", "calls", share(0.5).alias("median_duration"), share(0.99).alias("p99_duration"))


def duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 99th percentile of call length for every hour."""
    calls = latest_calls(load(spark, data_dir, "call_records"), ["started_at", "duration"])
    saved = Scratch(spark, "durations").save(duration_summaries(calls), "hours")
    return summarized_durations(saved, F.col("hour")).withColumnRenamed("period", "hour")


def strongest_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ties with the most talk time that are just enough to keep all
    connected numbers connected."""
    scratch = Scratch(spark, "ties")
    calls = latest_calls(load(spark, data_dir, "call_records"), ["caller", "callee", "duration"]).filter("caller != callee")
    ties = scratch.save(calls.groupBy(F.least("caller", "callee").alias("a"), F.greatest("caller", "callee").alias("b")).agg(
        F.count(F.lit(1)).alias("calls"), F.sum(F.coalesce("duration", F.lit(0)).cast("bigint")).alias("weight")), "all")
    backbone = strongest_forest(ties.select("a", "b", "weight"), scratch)
    return ties.join(backbone, ["a", "b"]).select(
        F.col("a").alias("number_a"), F.col("b").alias("number_b"), "calls", F.col("weight").alias("total_duration"))


def earliest_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon news from the number with the most contacts could have reached
    every other number by phone, and through whom."""
    scratch = Scratch(spark, "news")
    calls = latest_calls(load(spark, data_dir, "call_records"), ["caller", "callee", "started_at"]).filter("caller != callee")
    contacts = scratch.save(calls.select(F.col("caller").alias("a"), F.col("callee").alias("b"), F.unix_micros("started_at").alias("at")), "calls")
    ends = F.inline(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")), F.struct(F.col("b").alias("id"), F.col("a").alias("other"))))
    best = contacts.select(ends).distinct().groupBy("id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "id").first()
    found = earliest_arrival(contacts, best["id"] if best else 0, scratch)
    return found.select(F.col("id").alias("number"), F.timestamp_micros("reached").alias("reached_at"), "told_by", "steps")



# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL.

_LATEST = "(SELECT * FROM call_records QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY received_at DESC) = 1)"

PEAK_CONCURRENT_CALLS_SQL = f"""
WITH spans AS (
  SELECT epoch_us(started_at) AS s, epoch_us(started_at) + duration::BIGINT * 1000000 AS e FROM {_LATEST} WHERE duration > 0),
cut AS (
  SELECT h * {HOUR} AS hour, greatest(s, h * {HOUR}) AS s, least(e, (h + 1) * {HOUR}) AS e
  FROM (SELECT s, e, unnest(generate_series(s // {HOUR}, (e - 1) // {HOUR})) AS h FROM spans)),
changes AS (
  SELECT hour, moment, sum(n) AS n FROM (SELECT hour, s AS moment, 1 AS n FROM cut UNION ALL SELECT hour, e, -1 FROM cut)
  WHERE moment < hour + {HOUR} GROUP BY hour, moment),
running AS (SELECT hour, moment, sum(n) OVER (PARTITION BY hour ORDER BY moment) AS calls FROM changes),
peaks AS (SELECT * FROM running QUALIFY row_number() OVER (PARTITION BY hour ORDER BY calls DESC, moment) = 1)
SELECT make_timestamp(hour) AS hour, calls::BIGINT AS peak_calls, make_timestamp(moment) AS peak_at, mean_calls
FROM peaks JOIN (SELECT hour, sum(e - s) / {HOUR}.0 AS mean_calls FROM cut GROUP BY hour) USING (hour)
"""

REGIONAL_CALL_TRAFFIC_SQL = f"""
WITH h AS (SELECT DISTINCT number, valid_from, nullif(lower(trim(region)), '') AS region FROM subscribers)
SELECT a.region AS caller_region, b.region AS callee_region, count(*)::BIGINT AS calls,
       sum(coalesce(duration, 0))::BIGINT AS total_duration, count(DISTINCT caller)::BIGINT AS callers
FROM {_LATEST} c ASOF LEFT JOIN h a ON c.caller = a.number AND c.started_at >= a.valid_from
ASOF LEFT JOIN h b ON c.callee = b.number AND c.started_at >= b.valid_from
GROUP BY 1, 2
"""

REGISTERED_CALL_GRAPH_SQL = f"""
WITH f AS (SELECT {split_sql('line', ',')} AS f FROM cdr_lines WHERE line <> '-'),
calls AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS caller, TRY_CAST(f[2] AS BIGINT) AS callee, TRY_CAST(f[4] AS BIGINT) AS duration,
         CASE WHEN contains(f[{TYPE_FIELD + 1}], '{OUTGOING}') THEN '{OUTGOING}' ELSE '{INCOMING}' END AS call_type
  FROM f WHERE len(f) = 4 AND (contains(f[3], '{OUTGOING}') OR contains(f[3], '{INCOMING}'))
    AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')),
loaded AS (SELECT * FROM calls WHERE caller IS NOT NULL AND callee IS NOT NULL AND duration IS NOT NULL)
SELECT * FROM loaded WHERE callee IN (SELECT caller FROM loaded)
"""

_ROUND_SQL = """
r{n} AS (SELECT id, label FROM (SELECT a.id, l.label, count(*) AS n FROM near a JOIN r{m} l ON l.id = a.other GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, label) = 1)"""

CALL_COMMUNITIES_SQL = f"""
WITH near AS (
  SELECT caller AS id, callee AS other FROM call_records UNION SELECT callee, caller FROM call_records
  UNION SELECT caller, caller FROM call_records UNION SELECT callee, callee FROM call_records),
r0 AS (SELECT DISTINCT id, id AS label FROM near),
{",".join(_ROUND_SQL.format(n=n + 1, m=n) for n in range(COMMUNITY_ROUNDS))}
SELECT id AS number, label AS community, count(*) OVER (PARTITION BY label)::BIGINT AS community_size FROM r{COMMUNITY_ROUNDS}
"""
