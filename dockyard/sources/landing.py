"""Landed CSV files held as lines: (file, line_no, line).

Keeping files as lines gives every parsed row its lineage (file and line
number) and lets bad lines be quarantined with a reason instead of being
silently dropped or nulled by a file reader.  On a cluster the same shape
comes from ``spark.read.text`` with the file path column of its metadata;
``lines_from_files`` does that for folders of real files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions.csvfields import (as_date, as_decimal, as_integer, blank_line, csv_fields,
                                          field_count, strip_cr)


@dataclass(frozen=True)
class Feed:
    """A landed feed: its folder name, columns and their types, and the
    header line its files start with (None for headerless feeds)."""

    name: str
    columns: tuple[str, ...]
    types: tuple[str, ...]
    header: str | None = None

    @property
    def prefix(self) -> str:
        return f"landing/{self.name}/"


# The three feeds: column names, and per column one of
# bigint, int, double, date (ISO or dd-MMM-yy) or string.
TXNS = Feed("txns", ("txnid", "dt", "cid", "amt", "category", "product", "city", "state", "transtype"),
            ("bigint", "date", "bigint", "double", "string", "string", "string", "string", "string"))
CUST = Feed("cust", ("id", "name", "age"), ("bigint", "string", "int"))
PATIENTS = Feed("patients", ("patientid", "visit", "drugid", "dose", "status"),
                ("bigint", "int", "bigint", "double", "string"),
                header="patientid,visit,drugid,dose,status")
FEEDS = {f.name: f for f in (TXNS, CUST, PATIENTS)}


def lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into (file, line_no, line).

    Large files are read in several splits.  A line's number is its
    position within its split plus the line counts of the file's earlier
    splits (``operators.sequences.running_sums`` with the split as the
    block), so no file is ever numbered by a single task."""
    from dockyard.operators.sequences import running_sums

    df = (spark.read.option("lineSep", "\n").text(path)
          .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"),
                  F.spark_partition_id().alias("_split"), F.monotonically_increasing_id().alias("_pos")))
    numbered = running_sums(df, "file", "_split", ["_pos"], {"line_no": F.lit(1)})
    return numbered.select("file", F.col("line_no").cast("int").alias("line_no"), "line")


def feed_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Lines of ``feed``'s files with the trailing carriage return dropped
    (``text``) and flags for blank and header lines."""
    df = lines.where(F.col("file").startswith(feed.prefix)).withColumn("text", strip_cr("line"))
    header = F.lit(False) if feed.header is None else (F.col("text") == F.lit(feed.header))
    return df.withColumn("is_blank", blank_line("text")).withColumn("is_header", header & ~F.col("is_blank"))


def convert(raw: Column, type_name: str) -> Column:
    if type_name in ("bigint", "int"):
        return as_integer(raw, type_name)
    if type_name == "double":
        return as_decimal(raw)
    if type_name == "date":
        return as_date(raw)
    return raw


def parse_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Typed rows of the non-blank, non-header lines of ``feed``.

    Adds ``file``, ``line_no``, the raw ``line``, ``text``, ``n_fields`` (RFC 4180 count),
    the typed columns, and ``bad_<column>`` flags for non-empty fields that
    are not valid values of their type (the typed value is then null).
    """
    df = feed_lines(lines, feed).where(~F.col("is_blank") & ~F.col("is_header"))
    raw = csv_fields(F.col("text"), [f"_{c}" for c in feed.columns])
    df = df.select("file", "line_no", "line", "text", field_count("text").alias("n_fields"), raw.alias("_r"))
    cols = ["file", "line_no", "line", "text", "n_fields"]
    for c, t in zip(feed.columns, feed.types):
        r = F.col(f"_r._{c}")
        typed = convert(r, t)
        cols += [typed.alias(c), (r.isNotNull() & typed.isNull()).alias(f"bad_{c}")]
    return df.select(*cols)


def rows_of(parsed: DataFrame, feed: Feed, lineage: bool = False) -> DataFrame:
    out = list(feed.columns)
    return parsed.select(*(["file", "line_no"] if lineage else []), *out)
