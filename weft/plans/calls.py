"""Call-record jobs: cleaning raw call lines and analysing the call graph.

Raw lines (``cdr_lines``) hold ``caller,callee,call_type,duration``.  The
call type is field 2 and comes in many spellings; cleaning reduces it to
outgoing or incoming.  Structured calls (``call_records``) form a directed
graph from caller to callee.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions.fields import field_at, replace_field, split_fields
from weft.operators.components import strongly_connected_components
from weft.operators.graph import Graph
from weft.operators.ordering import with_position
from weft.plans.sql import split_sql
from weft.sources.text import write_text
from weft.storage import Scratch
from weft.tables import load

# Call-type markers: outgoing ("主叫") and incoming ("被叫"); a line that is
# exactly "-" is the rejection sentinel and is always dropped.
OUTGOING = "主叫"
INCOMING = "被叫"
SENTINEL = "-"
FIELD_SEP = ","
TYPE_FIELD = 2
RECORD_FIELDS = 4
TOP_CALLEES = 3       # numbers reported per day by calls received
LONG_CALL_SECONDS = 300  # a call lasting longer than this counts as long


def call_fields(line="line") -> Column:
    return split_fields(line, FIELD_SEP)


def call_outcome(line="line", fields: Column | None = None) -> Column:
    """Which cleaning rule applies to a raw line, first match wins.

    ``fields`` is the line's split, when it is already a column.
    """
    col = F.col(line) if isinstance(line, str) else line
    fields = call_fields(col) if fields is None else fields
    kind = field_at(fields, TYPE_FIELD)
    return (
        F.when(col == F.lit(SENTINEL), F.lit("sentinel"))
        .when(F.size(fields) != RECORD_FIELDS, F.lit("unchanged"))
        .when(kind.contains(OUTGOING), F.lit("outgoing"))
        .when(kind.contains(INCOMING), F.lit("incoming"))
        .otherwise(F.lit("dropped"))
    )


def _with_type(fields: Column, value: str) -> Column:
    parts = [field_at(fields, i) for i in range(RECORD_FIELDS)]
    parts[TYPE_FIELD] = F.lit(value)
    return F.concat_ws(FIELD_SEP, *parts)


def clean_call_line(line="line", fields: Column | None = None) -> Column:
    """The cleaned line, or null when the line is dropped."""
    col = F.col(line) if isinstance(line, str) else line
    fields = call_fields(col) if fields is None else fields
    kind = field_at(fields, TYPE_FIELD)
    return (
        F.when(col == F.lit(SENTINEL), F.lit(None).cast("string"))
        .when(F.size(fields) != RECORD_FIELDS, col)
        .when(kind.contains(OUTGOING), _with_type(fields, OUTGOING))
        .when(kind.contains(INCOMING), _with_type(fields, INCOMING))
    )


def normalize_call_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Kept lines after cleaning, one per kept input row: ``line``.

    The line is split once into a column; every rule reads that column.
    """
    split = lines.select(F.col(column).alias("_line"), call_fields(column).alias("_f"))
    return split.select(clean_call_line(F.col("_line"), F.col("_f")).alias("line")).filter(F.col("line").isNotNull())


@dataclass(frozen=True)
class CleaningResult:
    path: str
    kept: int


def clean_call_files(spark: SparkSession, lines: DataFrame, output_path: str, column: str = "line") -> CleaningResult:
    """Write cleaned lines as text to a new folder and count what was written."""
    write_text(normalize_call_lines(lines, column), output_path, "line")
    kept = spark.read.text(output_path).count()
    return CleaningResult(output_path, kept)


def summarize_call_types(lines: DataFrame, scratch: Scratch, column: str = "line") -> DataFrame:
    """``call_type, lines, position`` for lines with at least three fields."""
    fields = call_fields(column)
    counts = (
        lines.select(fields.alias("_f"))
        .filter(F.size("_f") > TYPE_FIELD)
        .groupBy(field_at("_f", TYPE_FIELD).alias("call_type"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    ranked = with_position(counts, [F.col("lines").desc(), F.col("call_type").asc()], scratch)
    return ranked.select("call_type", "lines", F.col("position").cast("int").alias("position"))


def audit_call_cleaning(lines: DataFrame) -> DataFrame:
    """``day, outcome, lines``: rule outcomes per day folder."""
    day = F.regexp_extract(F.col("path"), r"cdr/([0-9]{8})/", 1)
    split = lines.select(day.alias("day"), "line", call_fields("line").alias("_f"))
    return split.groupBy("day", call_outcome(F.col("line"), F.col("_f")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def keep_registered_calls(calls: DataFrame, scratch: Scratch, caller: str = "caller", callee: str = "callee") -> DataFrame:
    """Calls whose callee is also a caller somewhere (one pass, no fixed point).

    The callers are saved first, so that adaptive execution can split the
    calls to a number that very many call."""
    callers = scratch.save(calls.select(F.col(caller).alias("_registered")).distinct(), "callers")
    return calls.join(callers, calls[callee] == callers["_registered"], "left_semi")


def call_graph(calls: DataFrame) -> Graph:
    """Directed call graph: an edge from caller to callee per call."""
    edges = calls.withColumnRenamed("caller", "src").withColumnRenamed("callee", "dst")
    return Graph.from_edges(edges, default=0)


def calling_circle_table(calls: DataFrame, scratch: Scratch) -> DataFrame:
    """One row per strongly connected component of the call graph."""
    graph = call_graph(calls.select("caller", "callee"))
    labels = strongly_connected_components(graph, scratch)
    return labels.groupBy(F.col("component").alias("circle_id")).agg(
        F.array_join(F.array_sort(F.collect_list("id")).cast("array<string>"), ",").alias("members"),
        F.count(F.lit(1)).alias("size"),
    )


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of the day (0-23) of an instant in UTC, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def start_of_hour(ts: Column) -> Column:
    """The UTC clock hour that an instant lies in, as a timestamp."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


# ---------------------------------------------------------------------------
# Query functions over a folder of input tables.

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "cdr_lines")


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "cdr_lines").agg(F.count(F.lit(1)).alias("rows"))


def filter_not_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "cdr_lines").filter(F.col("line") != F.lit(SENTINEL)).select("path", "line")


def split_call_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select("line", call_fields("line").alias("fields"))


def call_type_field(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select("line", field_at(call_fields("line"), TYPE_FIELD).alias("call_type"))


def call_field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select("line", F.size(call_fields("line")).alias("n_fields"))


def replace_call_type(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return lines.select(replace_field("line", FIELD_SEP, TYPE_FIELD, OUTGOING, RECORD_FIELDS).alias("line"))


def call_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_call_types(_lines(spark, data_dir), Scratch(spark, "call-type-summary"))


def normalize_call_types(spark: SparkSession, data_dir: str) -> DataFrame:
    scratch = Scratch(spark, "normalize-call-types")
    result = clean_call_files(spark, _lines(spark, data_dir), scratch.path("kept"))
    return spark.read.text(result.path).select(F.col("value").alias("line"))


def call_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_call_cleaning(_lines(spark, data_dir))


def text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    scratch = Scratch(spark, "text-sink")
    path = write_text(load(spark, data_dir, "cdr_lines"), scratch.path("lines"), "line")
    return spark.read.text(path)


def registered_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = load(spark, data_dir, "call_records")
    return keep_registered_calls(calls, Scratch(spark, "registered")).select("call_id", "caller", "callee", "duration", "call_type")


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = load(spark, data_dir, "call_records")
    return calls.groupBy("caller").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.col("duration").cast("bigint")).alias("total_duration"),
    )


def activity_by_caller_day(calls: DataFrame) -> DataFrame:
    """``caller, day, calls, distinct_callees, total_duration`` per calling
    number and UTC day of call start.

    The exact distinct count is planned as two aggregations, the first keyed
    by ``(caller, day, callee)``, so a number placing a large share of all
    calls is spread by its callees before its per-day rows are combined.
    """
    return calls.groupBy("caller", utc_day(F.col("started_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.countDistinct("callee").alias("distinct_callees"),
        F.sum(F.col("duration").cast("bigint")).alias("total_duration"),
    )


def caller_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_by_caller_day(load(spark, data_dir, "call_records"))


def reciprocal_pairs(calls: DataFrame) -> DataFrame:
    """``number_a < number_b`` pairs that have called each other, with the
    number of calls each way.  Calls to oneself are left out.

    Calls are first counted per directed pair (combined map-side), and the
    two directions meet in a join keyed by the pair itself, so a number that
    takes part in a large share of all calls is spread over its partners.
    """
    directed = calls.filter(F.col("caller") != F.col("callee")).groupBy("caller", "callee").agg(
        F.count(F.lit(1)).alias("calls")
    )
    forward = directed.filter(F.col("caller") < F.col("callee")).select(
        F.col("caller").alias("number_a"), F.col("callee").alias("number_b"), F.col("calls").alias("calls_a_to_b")
    )
    backward = directed.filter(F.col("caller") > F.col("callee")).select(
        F.col("callee").alias("number_a"), F.col("caller").alias("number_b"), F.col("calls").alias("calls_b_to_a")
    )
    return forward.join(backward, ["number_a", "number_b"])


def reciprocal_call_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reciprocal_pairs(load(spark, data_dir, "call_records"))


def approx_distinct_callers(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct callers per UTC day from mergeable HLL sketches (2**lg_k
    buckets each; relative standard error about 0.8% at the default)."""
    calls = load(spark, data_dir, "call_records")
    return calls.groupBy(utc_day(F.col("started_at")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("caller", lg_k)).cast("double").alias("callers_estimate")
    )


def calling_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    return calling_circle_table(load(spark, data_dir, "call_records"), Scratch(spark, "calling-circles"))


def graph_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = call_graph(load(spark, data_dir, "call_records").select("caller", "callee"))
    return graph.vertices.select("id", F.col("attr").cast("int").alias("attr"))


def join_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = call_graph(load(spark, data_dir, "call_records").select("caller", "callee"))
    out = graph.out_degrees()
    joined = graph.vertices.join(out, "id", "left")
    return joined.select(
        "id",
        F.when(F.col("out_degree").isNotNull(), F.col("out_degree")).otherwise(F.col("attr")).cast("bigint").alias("attr"),
    )


def normalized_call_type(call_type="call_type") -> Column:
    """Outgoing or incoming marker of a raw call type (outgoing wins), else null."""
    col = F.col(call_type) if isinstance(call_type, str) else call_type
    return F.when(col.contains(OUTGOING), F.lit(OUTGOING)).when(col.contains(INCOMING), F.lit(INCOMING))


def durations_by_type(calls: DataFrame) -> DataFrame:
    """``call_type, calls, total_duration, mean_duration`` per normalized type;
    calls whose type has neither marker (or is null) are left out."""
    typed = calls.select(normalized_call_type().alias("call_type"), "duration").filter(F.col("call_type").isNotNull())
    return typed.groupBy("call_type").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.col("duration").cast("bigint")).alias("total_duration"),
        F.avg("duration").alias("mean_duration"),
    )


def hourly_profile(calls: DataFrame) -> DataFrame:
    """``hour, call_type, calls, mean_duration`` per UTC hour of call start
    (0-23) and normalized call type; calls of neither type are left out."""
    typed = calls.select(
        utc_hour(F.col("started_at")).alias("hour"),
        normalized_call_type().alias("call_type"),
        "duration",
    ).filter(F.col("call_type").isNotNull())
    return typed.groupBy("hour", "call_type").agg(
        F.count(F.lit(1)).alias("calls"), F.avg("duration").alias("mean_duration")
    )


def call_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_profile(load(spark, data_dir, "call_records"))


def busiest_callees_by_day(calls: DataFrame, k: int = TOP_CALLEES) -> DataFrame:
    """``day, rank, callee, calls``: per UTC day of call start, the ``k``
    most-called numbers (ties to the lower number), ranked from 1.

    Calls are counted per ``(day, callee)`` with map-side combining, and the
    ``rank <= k`` filter lets Spark keep only ``k`` rows per day in every
    task before the final per-day sort.
    """
    counts = calls.groupBy(utc_day(F.col("started_at")).alias("day"), "callee").agg(
        F.count(F.lit(1)).alias("calls")
    )
    order = Window.partitionBy("day").orderBy(F.col("calls").desc(), F.col("callee").asc())
    return counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "day", "rank", "callee", "calls"
    )


def busiest_callees_per_day(spark: SparkSession, data_dir: str, k: int = TOP_CALLEES) -> DataFrame:
    return busiest_callees_by_day(load(spark, data_dir, "call_records"), k)


def long_call_shares(calls: DataFrame, threshold: int = LONG_CALL_SECONDS) -> DataFrame:
    """``caller, calls, long_calls, long_share`` per calling number: how many
    of its calls lasted longer than ``threshold`` seconds, and that count as
    a share of all its calls.  Calls of unknown duration count as calls but
    not as long ones.

    One aggregation keyed by caller with map-side partial sums, so a number
    placing a large share of all calls arrives at its reducer as one partial
    row per task, not as its raw calls.
    """
    long_call = F.when(F.col("duration") > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))
    counted = calls.groupBy("caller").agg(
        F.count(F.lit(1)).alias("calls"), F.sum(long_call).cast("bigint").alias("long_calls")
    )
    return counted.withColumn("long_share", F.col("long_calls") / F.col("calls"))


def long_call_share(spark: SparkSession, data_dir: str, threshold: int = LONG_CALL_SECONDS) -> DataFrame:
    return long_call_shares(load(spark, data_dir, "call_records").select("caller", "duration"), threshold)


def minutes_histogram(calls: DataFrame) -> DataFrame:
    """``call_type, minutes, calls``: how many calls of each normalized type
    lasted each whole number of minutes (duration in seconds divided by 60,
    rounded down).  Calls of unknown duration or of neither type are left
    out.  One aggregation over a small key space, combined map-side."""
    typed = calls.select(
        normalized_call_type().alias("call_type"),
        F.floor(F.col("duration") / F.lit(60)).cast("int").alias("minutes"),
    ).filter(F.col("call_type").isNotNull() & F.col("minutes").isNotNull())
    return typed.groupBy("call_type", "minutes").agg(F.count(F.lit(1)).alias("calls"))


def call_minutes_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return minutes_histogram(load(spark, data_dir, "call_records"))


def call_duration_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations_by_type(load(spark, data_dir, "call_records"))


def export_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = call_graph(load(spark, data_dir, "call_records"))
    return graph.edges.select("src", "dst", "duration", "call_type")


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL, for the jobs whose result SQL can state.

_CDR_FIELDS = f"(SELECT path, line, {split_sql('line', ',')} AS f FROM cdr_lines)"

COUNT_ROWS_SQL = "SELECT count(*)::BIGINT AS rows FROM cdr_lines"

FILTER_NOT_EQUAL_SQL = "SELECT path, line FROM cdr_lines WHERE line <> '-'"

SPLIT_FIELDS_SQL = f"SELECT line, f AS fields FROM {_CDR_FIELDS}"

CALL_TYPE_FIELD_SQL = f"SELECT line, CASE WHEN len(f) >= 3 THEN f[3] END AS call_type FROM {_CDR_FIELDS}"

FIELD_COUNT_SQL = f"SELECT line, len(f)::INTEGER AS n_fields FROM {_CDR_FIELDS}"

REPLACE_CALL_TYPE_SQL = (
    "SELECT CASE WHEN len(f) = 4 THEN array_to_string([f[1], f[2], '主叫', f[4]], ',') ELSE line END AS line "
    f"FROM {_CDR_FIELDS}"
)

_OUTCOME = (
    "CASE WHEN line = '-' THEN 'sentinel' WHEN len(f) <> 4 THEN 'unchanged' "
    "WHEN contains(f[3], '主叫') THEN 'outgoing' WHEN contains(f[3], '被叫') THEN 'incoming' "
    "ELSE 'dropped' END"
)

NORMALIZED_LINES_SQL = (
    "SELECT CASE o WHEN 'unchanged' THEN line "
    "WHEN 'outgoing' THEN array_to_string([f[1], f[2], '主叫', f[4]], ',') "
    "ELSE array_to_string([f[1], f[2], '被叫', f[4]], ',') END AS line "
    f"FROM (SELECT line, f, {_OUTCOME} AS o FROM {_CDR_FIELDS}) WHERE o IN ('unchanged', 'outgoing', 'incoming')"
)

CLEANING_AUDIT_SQL = (
    "SELECT regexp_extract(path, 'cdr/([0-9]{8})/', 1) AS day, o AS outcome, count(*)::BIGINT AS lines "
    f"FROM (SELECT path, {_OUTCOME} AS o FROM {_CDR_FIELDS}) GROUP BY ALL"
)

CALL_TYPE_SUMMARY_SQL = (
    "SELECT call_type, lines, (row_number() OVER (ORDER BY lines DESC, call_type))::INTEGER AS position "
    f"FROM (SELECT f[3] AS call_type, count(*)::BIGINT AS lines FROM {_CDR_FIELDS} WHERE len(f) >= 3 GROUP BY 1)"
)

TEXT_SINK_SQL = "SELECT line AS value FROM cdr_lines"

REGISTERED_CALLS_SQL = (
    "SELECT call_id, caller, callee, duration, call_type FROM call_records "
    "WHERE callee IN (SELECT caller FROM call_records)"
)

SUM_BY_CALLER_SQL = (
    "SELECT caller, count(*)::BIGINT AS calls, sum(duration)::BIGINT AS total_duration "
    "FROM call_records GROUP BY caller"
)

CALL_GRAPH_VERTICES_SQL = (
    "SELECT id, 0::INTEGER AS attr FROM (SELECT caller AS id FROM call_records UNION SELECT callee FROM call_records)"
)

CALLER_OUT_DEGREE_SQL = (
    "SELECT v.id, coalesce(o.n, 0)::BIGINT AS attr "
    "FROM (SELECT caller AS id FROM call_records UNION SELECT callee FROM call_records) v "
    "LEFT JOIN (SELECT caller, count(*) AS n FROM call_records GROUP BY caller) o ON o.caller = v.id"
)

EXPORT_EDGES_SQL = "SELECT caller AS src, callee AS dst, duration, call_type FROM call_records"

CALL_TYPE_COUNTS_SQL = f"SELECT f[3] AS call_type, count(*)::BIGINT AS lines FROM {_CDR_FIELDS} WHERE len(f) >= 3 GROUP BY 1"

DURATION_BY_TYPE_SQL = (
    "SELECT t AS call_type, count(*)::BIGINT AS calls, sum(duration)::BIGINT AS total_duration, "
    "avg(duration) AS mean_duration FROM (SELECT CASE WHEN contains(call_type, '主叫') THEN '主叫' "
    "WHEN contains(call_type, '被叫') THEN '被叫' END AS t, duration FROM call_records) WHERE t IS NOT NULL GROUP BY t"
)

CALLER_DAY_ACTIVITY_SQL = (
    "SELECT caller, CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS calls, "
    "count(DISTINCT callee)::BIGINT AS distinct_callees, sum(duration)::BIGINT AS total_duration "
    "FROM call_records GROUP BY 1, 2"
)

RECIPROCAL_CALL_PAIRS_SQL = (
    "SELECT a.caller AS number_a, a.callee AS number_b, a.n AS calls_a_to_b, b.n AS calls_b_to_a FROM "
    "(SELECT caller, callee, count(*)::BIGINT AS n FROM call_records GROUP BY 1, 2) a JOIN "
    "(SELECT caller, callee, count(*)::BIGINT AS n FROM call_records GROUP BY 1, 2) b "
    "ON a.caller = b.callee AND a.callee = b.caller WHERE a.caller < a.callee"
)

CALL_HOUR_PROFILE_SQL = (
    "SELECT hour(started_at AT TIME ZONE 'UTC')::INTEGER AS hour, t AS call_type, count(*)::BIGINT AS calls, "
    "avg(duration) AS mean_duration FROM (SELECT started_at, duration, CASE WHEN contains(call_type, '主叫') "
    "THEN '主叫' WHEN contains(call_type, '被叫') THEN '被叫' END AS t FROM call_records) WHERE t IS NOT NULL "
    "GROUP BY 1, 2"
)

BUSIEST_CALLEES_SQL = (
    "SELECT day, rank, callee, calls FROM (SELECT day, callee, calls, row_number() OVER "
    "(PARTITION BY day ORDER BY calls DESC, callee ASC) AS rank FROM (SELECT CAST(started_at AT TIME ZONE 'UTC' "
    "AS DATE) AS day, callee, count(*)::BIGINT AS calls FROM call_records GROUP BY 1, 2)) WHERE rank <= 3"
)

LONG_CALL_SHARE_SQL = (
    "SELECT caller, count(*)::BIGINT AS calls, count(*) FILTER (WHERE duration > 300)::BIGINT AS long_calls, "
    "(count(*) FILTER (WHERE duration > 300))::DOUBLE / count(*) AS long_share FROM call_records GROUP BY 1"
)

CALL_MINUTES_HISTOGRAM_SQL = (
    "SELECT call_type, minutes, count(*)::BIGINT AS calls FROM (SELECT CASE WHEN contains(call_type, '主叫') "
    "THEN '主叫' WHEN contains(call_type, '被叫') THEN '被叫' END AS call_type, "
    "floor(duration / 60)::INTEGER AS minutes FROM call_records) "
    "WHERE call_type IS NOT NULL AND minutes IS NOT NULL GROUP BY 1, 2"
)
