"""Text normalisation for matching names, categories and statuses."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def squeeze(c: Column | str) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(col, r"\s+", " "), r"^ | $", "")


def squeeze_lower(c: Column | str) -> Column:
    """Trim, collapse inner white-space runs to one space, lower-case."""
    return F.lower(squeeze(c))


def trim_lower(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def is_blank(c: Column | str) -> Column:
    """True for empty or white-space-only text (null stays null)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(r"^\s*$")


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normalisation (Spark SQL has no built-in for it).

    Arrow-batched; the only per-value Python work in the text helpers."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


@pandas_udf(StringType())
def nfc_casefold(s: pd.Series) -> pd.Series:
    """NFC, then Unicode case folding (``ß`` -> ``ss``), Arrow-batched."""
    return s.map(lambda v: unicodedata.normalize("NFC", v).casefold() if isinstance(v, str) else None)


def identity_name(c: Column | str) -> Column:
    """Name key for identity matching: NFC, trimmed, single spaces, case-folded."""
    return nfc_casefold(squeeze(c))
