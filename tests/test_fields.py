from pyspark.sql import functions as F

from weft.functions.fields import field_at, format_sentence, parse_id_set, replace_field, split_fields
from weft.plans.calls import normalize_call_lines


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_split_drops_trailing_empty_fields(spark):
    cases = {"a,b,,": ["a", "b"], ",,": [], "": [""], ",a,,b": ["", "a", "", "b"], "a": ["a"],
             "a，b": ["a，b"], " a , b ": [" a ", " b "]}
    df = one_column(spark, list(cases)).select("v", split_fields("v", ",").alias("f"))
    assert {r.v: r.f for r in df.collect()} == cases


def test_split_of_null_is_null(spark):
    df = spark.createDataFrame([(None,)], "v string").select(split_fields("v", ",").alias("f"))
    assert df.first().f is None


def test_field_at_is_null_when_short(spark):
    df = one_column(spark, ["a,b", "a,b,c"]).select(field_at(split_fields("v", ","), 2).alias("x"))
    assert sorted(r.x or "-" for r in df.collect()) == ["-", "c"]


def test_replace_field_only_touches_four_field_lines(spark):
    df = one_column(spark, ["1,2,x,4", "1,2,x", "1,2,x,4,,", "1,2,x,4,5"]).select(
        replace_field("v", ",", 2, "Y", 4).alias("r"))
    assert [r.r for r in df.collect()] == ["1,2,Y,4", "1,2,x", "1,2,Y,4", "1,2,x,4,5"]


def test_call_line_cleaning_rules(spark):
    # Made-up call lines covering each cleaning rule.
    cases = [
        ("1,2,本地主叫,30", "1,2,主叫,30"),
        ("1,2,漫游被叫,30", "1,2,被叫,30"),
        ("1,2,被叫转主叫,30", "1,2,主叫,30"),
        ("1,2,未知,30", None),
        ("1,2,未知", "1,2,未知"),
        ("1,2,本地主叫,30,x", "1,2,本地主叫,30,x"),
        ("1,2,本地主叫,", "1,2,本地主叫,"),
        ("1,2,本地主叫,30,,", "1,2,主叫,30"),
        ("-", None),
        ("1,2, 本地主叫 ,30", "1,2,主叫,30"),
    ]
    df = normalize_call_lines(one_column(spark, [c[0] for c in cases], "line"))
    assert sorted(r.line for r in df.collect()) == sorted(c[1] for c in cases if c[1] is not None)


def test_parse_id_set(spark):
    cases = {"5 3 5": [3, 5], "1 2 ": [1, 2], "": None, "1  2": None, "n/a 3": None, " ": [],
             "99999999999999999999": None, "-4 7": [-4, 7]}
    df = one_column(spark, list(cases)).select("v", parse_id_set("v").alias("ids"))
    assert {r.v: r.ids for r in df.collect()} == cases


def test_format_sentence_writes_null(spark):
    df = spark.createDataFrame([("Tavi", 41), (None, 3), ("x", None)], "n string, a int")
    got = [r.s for r in df.select(format_sentence("n", "is", "a").alias("s")).collect()]
    assert got == ["Tavi is 41", "null is 3", "x is null"]


def test_split_stays_in_the_jvm(spark):
    df = one_column(spark, ["a,b"]).select(split_fields("v", ",").alias("f"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
