"""Column expressions shared by the jobs; all run inside the JVM."""

from weft.functions.fields import (
    field_at,
    format_sentence,
    parse_id_set,
    replace_field,
    split_fields,
)

__all__ = ["field_at", "format_sentence", "parse_id_set", "replace_field", "split_fields"]
