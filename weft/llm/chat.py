"""Conversations as training windows of a bounded number of tokens.

Running sums of the turns' tokens decide where a conversation is cut, always
between turns.  Each window repeats the system turn and the last few turns
before it, and its loss mask covers what the assistant says for the first
time there, so every answer is learned once.

Template: ``[INST]role\\ntext[/INST]`` for what the model reads and
``<s>assistant\\ntext</s>`` for what it says.  Those four strings inside a
text get a backslash before their last character (one more if there are some
already), which :func:`unescape` takes away again.  Roles are URL-encoded.

Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.storage import Scratch

ASSISTANT, SYSTEM = "assistant", "system"
_CONTROL = r"(</?s|\[/?INST)(\\*)"
#: Turns whose tokens are summed in one go; longer conversations take several.
_TURNS = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL + r"([>\]])", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL + r"\\([>\]])", "$1$2$3")


def about_tokens(text: Column) -> Column:
    """A token for every two ASCII letters or spaces and one for every other
    byte.  Byte-level vocabularies need fewer for any prose, Chinese and
    numbers included; only random letters can take more."""
    other = F.octet_length(F.regexp_replace(text, "[A-Za-z ]", ""))
    return F.ceil((F.octet_length(text) - other) / 2).cast("long") + other


def _formatted(role: Column, text: Column) -> Column:
    """A turn from its opening up to and with its end."""
    says = role == ASSISTANT
    return F.concat(_opening(role), escape(text), F.when(says, "</s>").otherwise("[/INST]"))


def _opening(role: Column) -> Column:
    return F.concat(F.when(role == ASSISTANT, "<s>").otherwise("[INST]"), F.url_encode(role), F.lit("\n"))


def format_windows(turns: DataFrame, scratch: Scratch, budget: int = 2048, history: int = 256,
                   tokens: Callable[[Column], Column] = about_tokens) -> DataFrame:
    """``(conv_id, window, text, loss, repeated)`` from rows of ``(conv_id,
    turn, role, text)``.

    ``loss`` lists the ``start`` (from 0) and ``length`` of each stretch of
    ``text`` to learn, in code points; the first ``repeated`` turns of a
    window stand in earlier ones too.  A window has at most ``budget`` tokens,
    as ``tokens`` counts those of formatted turns, unless one turn or the
    system turn alone leaves no room; turns are never cut.  Null texts and
    roles are empty, rows of one turn number follow by role and text, null
    turn numbers come first, and repeated rows are turns of their own.  Rows
    without a conversation id are one conversation.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / _TURNS), F.lit(-(1 << 62))).alias("part"),
    ).withColumn("tokens", tokens(_formatted(F.col("role"), F.col("text"))))
    # Running sums within parts of a conversation, then over its parts.
    order = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("end", F.sum("tokens").over(order))
    parts = rows.groupBy("conv_id", "part").agg(F.sum("tokens").alias("total")).select(
        F.col("conv_id").alias("_conv"), F.col("part").alias("_part"),
        F.coalesce(F.sum("total").over(
            Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    placed = summed.join(parts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part"))).select(
        "conv_id", "role", "text", "tokens", (F.col("_before") + F.col("end") - F.col("tokens")).alias("begin")
    )
    placed = scratch.save(placed, "turns")
    system = placed.filter(F.col("role") == SYSTEM).groupBy("conv_id").agg(
        F.min_by(F.struct("role", "text", "tokens", "begin"), "begin").alias("system")
    ).select(F.col("conv_id").alias("_conv"), "system")
    held = placed.join(system, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    # Windows start every three quarters of the room.  A turn that would
    # reach beyond the room gets a window of its own.
    room = F.greatest(budget - history - F.coalesce("system.tokens", F.lit(0)), F.lit(budget // 4))
    step = F.floor(room * 3 / 4)
    number = F.floor(F.col("begin") / step)
    beyond = F.col("begin") + F.col("tokens") > number * step + room
    cut = scratch.save(held.withColumn("window", 2 * number + F.when(beyond, 1).otherwise(0)).withColumn(
        "fits", F.col("tokens") <= room), "cut")
    windows = cut.groupBy("conv_id", "window").agg(
        F.min("begin").alias("start"), F.max("begin").alias("last"), F.every("fits").alias("fits"), F.first("system").alias("system")
    )
    follows = Window.partitionBy("conv_id").orderBy("window")
    windows = scratch.save(windows.withColumn("next", F.lead(F.struct("window", "start", "fits")).over(follows)), "windows")
    is_system = F.coalesce(F.col("begin") == F.col("system.begin"), F.lit(False))
    nexts = windows.select(F.col("conv_id").alias("_conv"), F.col("window").alias("_window"), "next").filter("next.fits")
    recent = cut.filter(~is_system).join(
        nexts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("window") == F.col("_window"))
    ).filter(F.col("next.start") - F.col("begin") <= history)
    kept = ["conv_id", "window", "begin", "role", "text", "again"]
    lines = (
        cut.withColumn("again", F.lit(False)).select(kept)
        .unionByName(recent.withColumn("window", F.col("next.window")).withColumn("again", F.lit(True)).select(kept))
        .unionByName(windows.filter(F.col("start") > F.col("system.begin")).select(
            "conv_id", "window", "system.begin", "system.role", "system.text", F.lit(True).alias("again")))
    )
    says = F.col("role") == ASSISTANT
    formatted = lines.select(
        "conv_id", "window", "begin", "again", (says & ~F.col("again")).alias("learned"),
        F.length(_opening(F.col("role"))).alias("lead"), F.length(escape(F.col("text"))).alias("size"),
        _formatted(F.col("role"), F.col("text")).alias("piece"),
    )
    so_far = Window.partitionBy("conv_id", "window").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    formatted = formatted.withColumn("at", F.coalesce(F.sum(F.length("piece")).over(so_far), F.lit(0)))
    gathered = formatted.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct("begin", "piece", "learned", (F.col("at") + F.col("lead")).alias("start"),
                                             F.col("size").cast("long").alias("length")))).alias("turns"),
        F.sum(F.col("again").cast("int")).alias("repeated"),
    )
    return gathered.select(
        "conv_id", "window", F.array_join("turns.piece", "").alias("text"),
        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["start"], t["length"])).alias("loss"),
        "repeated",
    )


def read_back(windows: DataFrame) -> DataFrame:
    """``(conv_id, window, turns, learned)`` from the output of
    :func:`format_windows`: the turns that each window adds, with ``role`` and
    ``text``, and the texts under its loss mask, all unescaped."""
    bodies = F.regexp_extract_all("text", F.lit(r"(?s)(?:\[INST\]|<s>)(.*?)(?:\[/INST\]|</s>)"), 1)
    new = F.slice(bodies, F.col("repeated") + 1, F.greatest(F.size(bodies) - F.col("repeated"), F.lit(0)))

    def turn(body: Column) -> Column:
        break_at = F.call_function("locate", F.lit("\n"), body)
        return F.struct(
            F.url_decode(F.call_function("substring", body, F.lit(1), break_at - 1)).alias("role"),
            unescape(F.call_function("substring", body, break_at + 1)).alias("text"),
        )

    def masked(span: Column) -> Column:
        return unescape(F.call_function("substring", F.col("text"), (span["start"] + 1).cast("int"), span["length"].cast("int")))

    return windows.select("conv_id", "window", F.transform(new, turn).alias("turns"), F.transform("loss", masked).alias("learned"))
