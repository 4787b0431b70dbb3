"""Drop lines that many documents share, keeping each in one document.

Every long enough line is reduced to a 128-bit hash of its normalized form.
The hashes are range-partitioned and sorted with the document as secondary
key, and one pass over each hash's documents in that order decides where it
stays.  A hot line (a footer on a third of all pages) is first thinned out in
salted parts, so no task sees more than a few documents of it at once.  Only
hashes, ids and line positions move; the result is one bitmap of kept lines
per affected document, a bit per line.

Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.storage import Scratch

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SPACES = " \t\n\x0b\x0c\r"
_SALTS = 64


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z in lower case."""
    trimmed = F.trim(line, F.lit(_SPACES))
    # For ASCII lines lower() gives the same and is much faster.
    return F.when(F.length(trimmed) == F.octet_length(trimmed), F.lower(trimmed)).otherwise(
        F.translate(trimmed, _UPPER, _LOWER)
    )


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _body(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_bitmaps(docs: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text",
                 min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``(id, body, keep)`` for each document that loses lines.

    Lines whose key has at least ``min_chars`` code points and that stand in
    at least ``min_docs`` documents (different ids) stay only in the document
    with the largest id.  Bit ``i % 64`` of ``keep[i / 64]`` is 1 if line
    ``i`` (from 0) stays; lines beyond the bitmap stay.  ``body`` is a hash of
    the text, so different texts under one id have a bitmap each.  Repeated
    rows count as one document; null ids count as one document with the
    smallest id; null and empty texts are one empty line.
    """
    held = (
        docs.select(F.col(id_col).alias("id"), _body(F.col(text_col)).alias("body"),
                    F.posexplode(_lines(F.col(text_col))).alias("line", "text"))
        .select("id", "body", "line", line_key(F.col("text")).alias("key"))
        .filter(F.length("key") >= min_chars)
        .select("id", "body", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                F.pmod(F.xxhash64("id"), F.lit(_SALTS)).alias("salt"))
        .groupBy("h1", "h2", "salt", "id", "body").agg(F.collect_set("line").alias("lines"))
    )
    newest = F.col("id").desc_nulls_last()
    part = Window.partitionBy("h1", "h2", "salt").orderBy(newest)
    ranked = scratch.save(held.withColumn("rank", F.dense_rank().over(part)), "line-holders")
    # Beyond the first min_docs documents of a part, a line is known to be
    # common and to stand in a document with a larger id.
    known = ranked.filter(F.col("rank") > min_docs)
    same = Window.partitionBy("h1", "h2")
    rest = (
        ranked.filter(F.col("rank") <= min_docs)
        .repartitionByRange("h1", "h2")
        .withColumn("rank", F.dense_rank().over(same.orderBy(newest)))
        .withColumn("docs", F.max("rank").over(same))
        .filter((F.col("docs") >= min_docs) & (F.col("rank") > 1))
    )
    dropped = known.select("id", "body", "lines").unionByName(rest.select("id", "body", "lines"))
    words = (
        dropped.select("id", "body", F.explode("lines").alias("line"))
        .groupBy("id", "body", F.expr("line div 64").cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, line % 64)")).alias("bits"))
        .groupBy("id", "body")
        .agg(F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("bits").alias("bits")))).alias("words"))
    )

    def after_gap(word: Column, i: Column) -> Column:
        previous = F.when(i == 0, F.lit(-1)).otherwise(F.get(F.col("words"), i - 1)["word"])
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), word["word"] - previous - 1), F.array(word["bits"]))

    return words.select("id", "body", F.flatten(F.transform("words", after_gap)).alias("keep"))


def drop_common_lines(docs: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """All rows of ``docs`` with the lines that :func:`keep_bitmaps` drops cut
    from the text, plus ``n_lines`` (before) and ``n_dropped``.  Columns of
    ``docs`` with those two names are replaced."""
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    row, text = F.col("row"), F.col("row")[text_col]
    bitmaps = keep_bitmaps(docs, scratch, id_col, text_col, min_chars, min_docs)
    # Rows travel as one column, whatever the names of theirs.
    joined = docs.select(F.struct(*others).alias("row")).join(
        bitmaps, row[id_col].eqNullSafe(F.col("id")) & (_body(text) == F.col("body")), "left"
    )

    def stays(_: Column, i: Column) -> Column:
        word = F.coalesce(F.get(F.col("keep"), F.floor(i / 64).cast("int")), F.lit(-1).cast("long"))
        return F.call_function("shiftrightunsigned", word, i % 64).bitwiseAND(F.lit(1)) == 1

    cut = joined.select(
        "row", F.size(_lines(text)).cast("long").alias("n_lines"),
        F.when(F.col("keep").isNotNull(), F.filter(_lines(text), stays)).alias("kept"),
    )
    is_cut = F.col("kept").isNotNull()
    new_text = F.when(is_cut, F.array_join("kept", "\n")).otherwise(text)
    return cut.select(
        *[(new_text if c == text_col else row[c]).alias(c) for c in others], "n_lines",
        F.when(is_cut, F.col("n_lines") - F.size("kept")).otherwise(0).cast("long").alias("n_dropped"),
    )
