"""Typed reads of text columns.

Source numbers and dates arrive as text. The strict readers fail the job on a
present value that does not parse, whatever the session's ANSI setting, so a
bad feed is never silently turned into NULLs. The lenient readers return NULL
instead, for quarantining.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text as the feeds write it: optional sign, digits with an optional
# fraction, or a bare fraction. Nothing may follow, not even a line feed, which
# "$" would allow.
DECIMAL_TEXT = r"(?s)^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)(?!.)"

# ISO calendar date text.
ISO_DATE_TEXT = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(?!.)"


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_double(c) -> Column:
    """Decimal text as double; NULL when absent or not decimal text."""
    c = _as_column(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def try_iso_date(c) -> Column:
    """'yyyy-mm-dd' text as a date; NULL when absent or not a valid ISO date."""
    c = _as_column(c)
    return F.when(c.rlike(ISO_DATE_TEXT), c.try_cast("date"))


def _strict(c: Column, parsed: Column, what: str) -> Column:
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot read {what}: "), c)),
    ).otherwise(parsed)


def parse_double(name: str, on_error: str = "error") -> Column:
    """Read decimal text column ``name`` as double; ``on_error`` is "error" (any
    other present value, such as 'NaN' or '12d', fails the job) or "null" (such
    a value becomes NULL)."""
    parsed = try_double(name)
    if on_error == "null":
        return parsed
    return _strict(F.col(name), parsed, f"{name} as a number")


def parse_iso_date(name: str, on_error: str = "error") -> Column:
    """Read text column ``name`` as an ISO date; ``on_error`` is "error" or "null"."""
    parsed = try_iso_date(name)
    if on_error == "null":
        return parsed
    return _strict(F.col(name), parsed, f"{name} as a date")


def parse_columns(df, doubles=(), dates=(), on_error: str = "error"):
    """Replace text columns by their typed values in place, keeping column order."""
    exprs = {c: parse_double(c, on_error) for c in doubles}
    exprs.update({c: parse_iso_date(c, on_error) for c in dates})
    return df.withColumns(exprs)


def strict_double_sql(name: str) -> str:
    """SQL form of :func:`parse_double` with ``on_error="error"``."""
    return (
        f"CASE WHEN {name} IS NULL THEN CAST(NULL AS DOUBLE) "
        f"WHEN {name} RLIKE '{DECIMAL_TEXT}' THEN TRY_CAST({name} AS DOUBLE) "
        f"ELSE raise_error(concat('cannot read {name} as a number: ', {name})) END"
    )


def strict_date_sql(name: str) -> str:
    """SQL form of :func:`parse_iso_date` with ``on_error="error"``."""
    return (
        f"CASE WHEN {name} IS NULL THEN CAST(NULL AS DATE) "
        f"WHEN {name} RLIKE '{ISO_DATE_TEXT}' AND TRY_CAST({name} AS DATE) IS NOT NULL "
        f"THEN TRY_CAST({name} AS DATE) "
        f"ELSE raise_error(concat('cannot read {name} as a date: ', {name})) END"
    )
