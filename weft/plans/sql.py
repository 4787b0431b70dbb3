"""Reusable SQL fragments for the expected-result SQL kept beside each job."""


def split_sql(value: str, sep: str) -> str:
    """SQL for the library's split rule (see :mod:`weft.functions.fields`)."""
    trimmed = f"rtrim({value}, '{sep}')"
    return (
        f"(CASE WHEN {value} <> '' AND {trimmed} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({trimmed}, '{sep}') END)"
    )
