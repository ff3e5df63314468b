"""Data-quality audits of the raw tables before integration.

Each audit reads a table once and computes all of its counters in a single
aggregation; per-column results are unpivoted from that one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from dockyard.functions.text import nfc
from dockyard.sources.tables import read_table_files

RAW_TABLES = ["drugs", "drug_changes", "patients", "cust_data", "txns", "landing_lines", "pos_events"]


def column_null_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column of ``df``: rows, nulls, NaNs (floating columns) and empty
    or blank texts (text columns), from one pass over the table."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
        if isinstance(f.dataType, (DoubleType, FloatType)):
            aggs.append(F.count(F.when(F.isnan(c), 1)).alias(f"f{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"f{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count(F.when(c.rlike("^\\s*$"), 1)).alias(f"e{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"e{i}"))
    one = df.agg(*aggs)
    per_col = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                 F.col(f"f{i}").cast("bigint").alias("nan_count"), F.col(f"e{i}").cast("bigint").alias("empty_count"))
        for i, f in enumerate(df.schema.fields)]))
    return one.select(F.lit(name.lower()).alias("table_name"), "row_count", per_col.alias("c")).select(
        "table_name", "c.column_name", "row_count", "c.null_count", "c.nan_count", "c.empty_count")


def duplicate_row_report(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct whole rows, extra copies and rows occurring more than
    once; one grouping by all columns with map-side combining."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_k"))
    return groups.agg(
        F.sum("_k").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("_k") > 1, 1)).alias("repeated_rows"),
    ).select(F.lit(name.lower()).alias("table_name"), F.coalesce("row_count", F.lit(0)).alias("row_count"),
             "distinct_rows", (F.coalesce("row_count", F.lit(0)) - F.col("distinct_rows")).alias("extra_copies"),
             "repeated_rows")


def customer_rule_violations(customers: DataFrame) -> DataFrame:
    """Customer rows breaking a validity rule, with the first rule broken:
    name_missing, age_missing, age_out_of_range, id_conflict (an id with
    more than one distinct (name, age), names trimmed and NFC-normalised)."""
    keyed = customers.select("id", nfc(F.trim("name")).alias("_n"), "age")
    conflicts = (keyed.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("_k"))
                 .where(F.col("_k") > 1).select("id", F.lit(True).alias("_conflict")))
    c = customers.join(conflicts, "id", "left")
    reason = (F.when(F.col("name").isNull() | F.col("name").rlike(r"^\s*$"), "name_missing")
              .when(F.col("age").isNull(), "age_missing")
              .when((F.col("age") < 0) | (F.col("age") > 120), "age_out_of_range")
              .when(F.col("_conflict"), "id_conflict"))
    return c.select("id", "name", "age", reason.alias("reason")).where(F.col("reason").isNotNull())


CUSTOMER_RULE_VIOLATIONS_SQL = """
WITH k AS (SELECT id, count(*) AS k FROM (SELECT DISTINCT id, nfc_normalize(trim(name)) AS n, age FROM cust_data) d
           GROUP BY id HAVING count(*) > 1),
r AS (SELECT c.id, c.name, c.age,
             CASE WHEN c.name IS NULL OR regexp_matches(c.name, '^\\s*$') THEN 'name_missing'
                  WHEN c.age IS NULL THEN 'age_missing'
                  WHEN c.age < 0 OR c.age > 120 THEN 'age_out_of_range'
                  WHEN k.id IS NOT NULL THEN 'id_conflict' END AS reason
      FROM cust_data c LEFT JOIN k ON c.id = k.id)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def column_null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for t in RAW_TABLES:
        part = column_null_profile(t, read_table_files(spark, data_dir, t))
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_row_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for t in RAW_TABLES:
        part = duplicate_row_report(t, read_table_files(spark, data_dir, t))
        out = part if out is None else out.unionByName(part)
    return out


def customer_rule_violations_job(spark, data_dir):
    return customer_rule_violations(read_table_files(spark, data_dir, "cust_data"))


def _null_profile_sql() -> str:
    from dockyard import schemas
    tables = {"drugs": schemas.DRUGS, "drug_changes": schemas.DRUG_CHANGES, "patients": schemas.PATIENTS,
              "cust_data": schemas.CUST_DATA, "txns": schemas.TXNS, "landing_lines": schemas.LANDING_LINES,
              "pos_events": schemas.POS_EVENTS}
    parts = []
    for t, ddl in tables.items():
        for col_def in ddl.split(","):
            c, typ = col_def.split()
            nan = f"count(*) FILTER (WHERE isnan({c}))" if typ == "double" else "0"
            empty = f"count(*) FILTER (WHERE regexp_full_match({c}, '[ \\t\\n\\v\\f\\r]*'))" if typ == "string" else "0"
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, {nan} AS nan_count, "
                         f"{empty} AS empty_count FROM {t}")
    return "\nUNION ALL ".join(parts)


COLUMN_NULL_PROFILE_SQL = _null_profile_sql()

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, sum(k)::BIGINT AS row_count, count(*) AS distinct_rows, "
    f"sum(k)::BIGINT - count(*) AS extra_copies, count(*) FILTER (WHERE k > 1) AS repeated_rows "
    f"FROM (SELECT *, count(*) AS k FROM {t} GROUP BY ALL) g" for t in RAW_TABLES)
