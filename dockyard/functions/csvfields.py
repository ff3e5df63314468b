"""Split and type CSV lines held in a text column (RFC 4180 rules).

Landed files are ingested line by line (file, line number, text) so every
row keeps its lineage and bad lines can be quarantined with a reason.  The
splitting uses Spark's own CSV parser (``from_csv``) with doubled-quote
escaping; field counts come from a quote-aware regular expression.  All of
it runs as JVM expressions inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockyard.functions.dates import flexible_date

INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
ISO_DATE_TEXT = r"^\s*\d{4}-\d{2}-\d{2}\s*$"

_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def strip_cr(c: Column | str) -> Column:
    """Drop one trailing carriage return (files written with CRLF endings)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, "\r$", "")


def blank_line(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(r"^\s*$")


def field_count(c: Column | str) -> Column:
    """Number of RFC 4180 fields: commas outside double-quoted sections + 1.
    A doubled quote ends one section and opens the next, which counts the same."""
    col = F.col(c) if isinstance(c, str) else c
    unquoted = F.regexp_replace(col, r'"[^"]*"', "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def csv_fields(c: Column | str, names: list[str]) -> Column:
    """Struct of the first ``len(names)`` fields as text.

    Doubled quotes inside quotes become one quote; missing trailing fields
    and empty fields are null; fields past the last name are dropped.
    """
    col = F.col(c) if isinstance(c, str) else c
    schema = ", ".join(f"`{n}` STRING" for n in names)
    return F.from_csv(col, schema, _CSV_OPTIONS)


def as_integer(c: Column, type_name: str = "bigint") -> Column:
    """Integer text (leading zeros, surrounding spaces) to ``type_name``; else null."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def as_decimal(c: Column) -> Column:
    """Decimal-number text to double; anything else (``n/a``, ``NaN``) is null."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def as_date(c: Column) -> Column:
    """ISO date or dd-MMM-yy (any case, 20yy); else null."""
    return flexible_date(c)


def invalid(c: Column, typed: Column) -> Column:
    """True when a non-empty field failed to convert to its type."""
    return c.isNotNull() & typed.isNull()
