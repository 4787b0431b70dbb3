"""Splitting delimited text the way line-oriented record jobs expect.

Rule for every separator split in this library:

* a value made only of separators gives no fields;
* otherwise trailing empty fields are dropped and inner ones stay;
* the empty string gives one empty field.

So ``'a,b,,'`` gives ``['a', 'b']``, ``',,'`` gives ``[]`` and ``',a,,b'``
gives ``['', 'a', '', 'b']``.  Spark's ``split`` keeps trailing empty
fields, so the trailing separators are trimmed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weft._columns import as_column


def _regex_literal(sep: str) -> str:
    return "\\Q" + sep + "\\E"


def split_fields(value, sep: str) -> Column:
    """Fields of ``value`` split on the single character ``sep``."""
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    col = as_column(value)
    trimmed = F.rtrim(col, F.lit(sep))
    only_separators = (col != F.lit("")) & (trimmed == F.lit(""))
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, _regex_literal(sep), -1)
    )


def field_at(fields, index: int) -> Column:
    """Zero-based element of an array column, null when it is too short."""
    return F.get(as_column(fields), index)


def replace_field(value, sep: str, index: int, replacement, n_fields: int) -> Column:
    """Replace field ``index`` of lines with exactly ``n_fields`` fields.

    The fields are re-joined with ``sep`` (so trailing separators are lost);
    lines with another field count come back unchanged.
    """
    col = as_column(value)
    fields = split_fields(col, sep)
    new = as_column(replacement) if isinstance(replacement, Column) else F.lit(replacement)
    parts = [F.get(fields, i) for i in range(n_fields)]
    parts[index] = new
    return F.when(F.size(fields) == n_fields, F.concat_ws(sep, *parts)).otherwise(col)


# A token is an id when it is a decimal integer that fits in 64 bits.
_ID_TOKEN = "^[+-]?[0-9]+$"


def parse_id_set(value, sep: str = " ") -> Column:
    """Sorted, distinct ``array<bigint>`` of the ids in a separated string.

    Null when the string is null or empty, or when any token (including an
    empty token from doubled separators) is not a 64-bit decimal integer.
    """
    col = as_column(value)
    tokens = split_fields(col, sep)
    ids = F.transform(tokens, lambda t: F.when(t.rlike(_ID_TOKEN), t.try_cast("bigint")))
    well_formed = (col != F.lit("")) & F.forall(ids, lambda x: x.isNotNull())
    return F.when(well_formed, F.array_sort(F.array_distinct(ids)))


def format_sentence(subject, verb: str, obj) -> Column:
    """``'<subject> <verb> <obj>'`` with ``'null'`` written for missing parts."""
    return F.concat(
        F.coalesce(as_column(subject).cast("string"), F.lit("null")),
        F.lit(f" {verb} "),
        F.coalesce(as_column(obj).cast("string"), F.lit("null")),
    )
