"""Retail sales marts over the transactions table.

Transactions may be appended more than once; rows that share a ``txnid``
are copies, so every mart starts from one row per ``txnid``
(:func:`unique_txns`).  All marts are single-pass aggregations whose
partial aggregates are combined map-side before the shuffle, so one state
or customer holding a large share of rows does not overload one task.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockyard import schemas
from dockyard.conn import Connection, derby_memory
from dockyard.functions.dates import month_start
from dockyard.functions.text import squeeze_lower
from dockyard.operators.cleaning import deduplicate
from dockyard.operators.sequences import running_sums
from dockyard.sinks.jdbc import replace_jdbc_table
from dockyard.sinks.table import ensure_table, insert
from dockyard.sources.jdbc import read_jdbc
from dockyard.sources.tables import read_table_files
from dockyard.store import new_database, unique_name


def unique_txns(txns: DataFrame) -> DataFrame:
    """One row per ``txnid`` (copies of a transaction are equal rows)."""
    return deduplicate(txns, ["txnid"])


def daily_state_sales(txns: DataFrame) -> DataFrame:
    """Per (dt, state): transaction count and amount (null if no amounts).
    Null and empty state are separate groups."""
    return (unique_txns(txns).groupBy("dt", "state")
            .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amt").alias("amount_total")))


DAILY_STATE_SALES_SQL = """
SELECT dt, state, count(*) AS txn_count, sum(amt) AS amount_total
FROM (SELECT DISTINCT ON (txnid) * FROM txns) t
GROUP BY dt, state
"""


def monthly_category_revenue(txns: DataFrame) -> DataFrame:
    """Per month and normalised category: count, revenue (positive amounts)
    and refunds (negative amounts, as a negative number or 0)."""
    t = unique_txns(txns).select(month_start("dt").alias("month"),
                                 squeeze_lower("category").alias("category"), "amt")
    return t.groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum(F.when(F.col("amt") > 0, F.col("amt"))), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("amt") < 0, F.col("amt"))), F.lit(0.0)).alias("refunds"),
    )


MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT date_trunc('month', dt)::DATE AS month,
       lower(regexp_replace(regexp_replace(category, '\\s+', ' ', 'g'), '^ | $', '', 'g')) AS category,
       count(*) AS txn_count,
       coalesce(sum(amt) FILTER (WHERE amt > 0), 0) AS revenue,
       coalesce(sum(amt) FILTER (WHERE amt < 0), 0) AS refunds
FROM (SELECT DISTINCT ON (txnid) * FROM txns) t
GROUP BY 1, 2
"""


def customer_spend_summary(txns: DataFrame) -> DataFrame:
    """Per customer id: transactions, lifetime amount (0 if none), first and
    last day and distinct active days; ids missing from the master count."""
    t = unique_txns(txns).where(F.col("cid").isNotNull())
    return t.groupBy("cid").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum("amt"), F.lit(0.0)).alias("amount_total"),
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.countDistinct("dt").alias("active_days"),
    )


CUSTOMER_SPEND_SUMMARY_SQL = """
SELECT cid, count(*) AS txn_count, coalesce(sum(amt), 0) AS amount_total,
       min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS active_days
FROM (SELECT DISTINCT ON (txnid) * FROM txns) t
WHERE cid IS NOT NULL
GROUP BY cid
"""


def top_products_per_state(txns: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the largest amount in each state (ties by
    product name).  The window runs over per-(state, product) totals, so
    its partitions hold one row per product, not per transaction."""
    totals = (unique_txns(txns).where(F.col("state").isNotNull())
              .groupBy("state", "product").agg(F.sum("amt").alias("amount_total")))
    w = Window.partitionBy("state").orderBy(F.col("amount_total").desc_nulls_last(),
                                            F.col("product").asc_nulls_first())
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("state", "rank", "product", "amount_total"))


TOP_PRODUCTS_PER_STATE_SQL = """
SELECT state, rank, product, amount_total FROM (
  SELECT state, product, amount_total,
         CAST(row_number() OVER (PARTITION BY state
              ORDER BY amount_total DESC NULLS LAST, product ASC NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT state, product, sum(amt) AS amount_total
        FROM (SELECT DISTINCT ON (txnid) * FROM txns) t
        WHERE state IS NOT NULL GROUP BY state, product) s) r
WHERE rank <= 3
"""


def sales_rollup_state_city(txns: DataFrame) -> DataFrame:
    """Totals per (state, city), per state and overall in one result;
    ``level`` tells roll-up nulls (1, 2) from data nulls (0)."""
    t = unique_txns(txns)
    r = t.rollup("state", "city").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amt").alias("amount_total"),
        F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return r.select(level.alias("level"), "state", "city", "txn_count", "amount_total")


SALES_ROLLUP_STATE_CITY_SQL = """
SELECT CAST(CASE grouping(state, city) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       state, city, count(*) AS txn_count, sum(amt) AS amount_total
FROM (SELECT DISTINCT ON (txnid) * FROM txns) t
GROUP BY ROLLUP (state, city)
"""

# Payment types with their own pivot column, in output order.
PAYMENT_TYPES = ["cash", "credit", "debit"]


def transtype_mix_by_state(txns: DataFrame) -> DataFrame:
    """Amount per payment type for each state, as columns (0 if none), plus
    ``other`` for any other or missing type.  Conditional sums in one
    aggregation: no pivot pre-pass over the data is needed."""
    t = unique_txns(txns)
    known = F.col("transtype").isin(PAYMENT_TYPES)
    aggs = [F.coalesce(F.sum(F.when(F.col("transtype") == p, F.col("amt"))), F.lit(0.0)).alias(p)
            for p in PAYMENT_TYPES]
    aggs.append(F.coalesce(F.sum(F.when(known.isNull() | ~known, F.col("amt"))), F.lit(0.0)).alias("other"))
    return t.groupBy("state").agg(*aggs)


TRANSTYPE_MIX_BY_STATE_SQL = """
SELECT state,
       coalesce(sum(amt) FILTER (WHERE transtype = 'cash'), 0) AS cash,
       coalesce(sum(amt) FILTER (WHERE transtype = 'credit'), 0) AS credit,
       coalesce(sum(amt) FILTER (WHERE transtype = 'debit'), 0) AS debit,
       coalesce(sum(amt) FILTER (WHERE transtype IS NULL OR transtype NOT IN ('cash', 'credit', 'debit')), 0) AS other
FROM (SELECT DISTINCT ON (txnid) * FROM txns) t
GROUP BY state
"""


def age_band(age: Column) -> Column:
    """18-29, 30-44, 45-64, 65+ (up to 120); anything else is unknown."""
    return (F.when(age.isNull() | (age < 18) | (age > 120), "unknown")
            .when(age < 30, "18-29").when(age < 45, "30-44").when(age < 65, "45-64")
            .otherwise("65+"))


def age_band_spend(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend by customer age band.  A customer's age is the largest known
    age among its master rows; the master is first reduced to one row per
    id, so the join cannot multiply transactions."""
    ages = customers.groupBy("id").agg(F.max("age").alias("age"))
    t = unique_txns(txns).join(ages, F.col("cid") == F.col("id"), "left")
    t = t.select(age_band(F.col("age")).alias("band"), "cid", "amt")
    return t.groupBy("band").agg(F.count(F.lit(1)).alias("txn_count"),
                                 F.countDistinct("cid").alias("customers"),
                                 F.sum("amt").alias("amount_total"))


AGE_BAND_SPEND_SQL = """
WITH a AS (SELECT id, max(age) AS age FROM cust_data GROUP BY id),
t AS (SELECT t.*, a.age FROM (SELECT DISTINCT ON (txnid) * FROM txns) t LEFT JOIN a ON t.cid = a.id)
SELECT CASE WHEN age IS NULL OR age < 18 OR age > 120 THEN 'unknown'
            WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44' WHEN age < 65 THEN '45-64'
            ELSE '65+' END AS band,
       count(*) AS txn_count, count(DISTINCT cid) AS customers, sum(amt) AS amount_total
FROM t GROUP BY 1
"""


def customer_running_balance(txns: DataFrame) -> DataFrame:
    """Running total of spend per customer in (dt, txnid) order, with the
    1-based position.  Missing amounts count as 0.

    A plain window would sort each customer's whole history in one task;
    the prefix sums run per (customer, day) and add the totals of the
    customer's earlier days (``operators.sequences``), so the largest unit
    of work is one customer-day.
    """
    t = unique_txns(txns).where(F.col("cid").isNotNull()).select("txnid", "cid", "dt", "amt")
    out = running_sums(t, "cid", "dt", ["dt", "txnid"],
                       {"seq": F.lit(1).cast("bigint"), "running_total": F.coalesce(F.col("amt"), F.lit(0.0))})
    return out.select("txnid", "cid", "dt", "amt", "seq", "running_total")


CUSTOMER_RUNNING_BALANCE_SQL = """
SELECT txnid, cid, dt, amt,
       row_number() OVER (PARTITION BY cid ORDER BY dt, txnid) AS seq,
       sum(coalesce(amt, 0)) OVER (PARTITION BY cid ORDER BY dt, txnid
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM (SELECT DISTINCT ON (txnid) * FROM txns) t
WHERE cid IS NOT NULL
"""


def monthly_cohort_retention(txns: DataFrame) -> DataFrame:
    """Of the customers first seen in a month, how many are active in each
    later calendar month (offset 0 is the cohort month itself)."""
    t = unique_txns(txns).where(F.col("cid").isNotNull()).select("cid", month_start("dt").alias("month"))
    active = t.distinct()
    cohorts = active.groupBy("cid").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    counts = (active.join(cohorts, "cid")
              .groupBy("cohort_month", offset.alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "active_customers", "cohort_size")


MONTHLY_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT cid, date_trunc('month', dt)::DATE AS month
           FROM (SELECT DISTINCT ON (txnid) * FROM txns) t WHERE cid IS NOT NULL),
c AS (SELECT cid, min(month) AS cohort_month FROM a GROUP BY cid),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
       count(*) AS active_customers, s.cohort_size
FROM a JOIN c USING (cid) JOIN s USING (cohort_month)
GROUP BY c.cohort_month, month_offset, s.cohort_size
"""


def orphan_transactions(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Transaction rows whose non-null customer id is absent from the
    master; repeats stay.  An anti join: only master ids are shuffled."""
    ids = customers.select(F.col("id")).where(F.col("id").isNotNull())
    return txns.where(F.col("cid").isNotNull()).join(ids, txns["cid"] == ids["id"], "left_anti")


ORPHAN_TRANSACTIONS_SQL = """
SELECT * FROM txns t
WHERE cid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cust_data c WHERE c.id = t.cid)
"""


def sample_unit(key: Column, seed: int) -> Column:
    """A uniform number in [0, 1) derived from ``key`` and ``seed`` only, so
    a sample does not depend on partitioning, task order or retries."""
    bits = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 53))
    return bits.cast("double") / float(1 << 53)


def txn_sample_by_state(txns: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of one row per ``txnid``: each transaction is kept
    independently with probability ``fraction``, so every state (null
    included) is sampled at the same rate.  Same seed, same sample."""
    return unique_txns(txns).where(sample_unit(F.col("txnid"), seed) < F.lit(fraction))


def publish_sales_to_database(txns: DataFrame, db: Connection, table: str = "daily_state_sales",
                              source_table: str = "txns") -> DataFrame:
    """Replace the database copy of the daily state sales mart in one
    transaction and return it as read back."""
    if table.strip().lower() == source_table.strip().lower():
        raise ValueError(f"target {table!r} is also a source")
    mart = daily_state_sales(txns)
    replace_jdbc_table(mart, db, table)
    return read_jdbc(txns.sparkSession, db, table,
                     schema="dt date, state string, txn_count bigint, amount_total double")


def txns_to_partitioned_table(txns: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Load one row per ``txnid`` into a catalog table partitioned by month,
    then state.  A rerun replaces whole months it loads and keeps others.

    ``state`` stays a data column: null and empty state share the default
    partition folder but read back as the distinct values they were.
    """
    spark = txns.sparkSession
    rows = unique_txns(txns).select(*schemas.TXN_COLUMNS, month_start("dt").alias("month"),
                                    F.col("state").alias("state_part"))
    ensure_table(spark, table, rows.schema, ["month", "state_part"], path)
    rows = rows.hint("rebalance", "month", "state_part")
    insert(rows, table, overwrite=True, dynamic=True)
    # The new folders are in place; folders of these months that the load did
    # not write hold states that have no rows any more.
    name = lambda r: (str(r["month"]), r["state_part"] or None)
    loaded = {name(r) for r in rows.select("month", "state_part").distinct().collect()}
    months = {month for month, _ in loaded}
    for (spec,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
        month, state = (unquote(x.partition("=")[2]) for x in spec.split("/"))
        state = None if state in ("__HIVE_DEFAULT_PARTITION__", "null") else state
        if month in months and (month, state) not in loaded:
            value = "null" if state is None else "'" + state.replace("\\", "\\\\").replace("'", "\\'") + "'"
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (month = DATE'{month}', state_part = {value})")
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*schemas.TXN_COLUMNS, "month")


TXNS_TO_PARTITIONED_TABLE_SQL = """
SELECT *, date_trunc('month', dt)::DATE AS month FROM (SELECT DISTINCT ON (txnid) * FROM txns) t
"""


# ----------------------------------------------------------------------------
# Jobs over the raw tables.

def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_files(spark, data_dir, "txns")


def daily_state_sales_job(spark, data_dir):
    return daily_state_sales(_txns(spark, data_dir))


def monthly_category_revenue_job(spark, data_dir):
    return monthly_category_revenue(_txns(spark, data_dir))


def customer_spend_summary_job(spark, data_dir):
    return customer_spend_summary(_txns(spark, data_dir))


def top_products_per_state_job(spark, data_dir):
    return top_products_per_state(_txns(spark, data_dir))


def sales_rollup_state_city_job(spark, data_dir):
    return sales_rollup_state_city(_txns(spark, data_dir))


def transtype_mix_by_state_job(spark, data_dir):
    return transtype_mix_by_state(_txns(spark, data_dir))


def age_band_spend_job(spark, data_dir):
    return age_band_spend(_txns(spark, data_dir), read_table_files(spark, data_dir, "cust_data"))


def customer_running_balance_job(spark, data_dir):
    return customer_running_balance(_txns(spark, data_dir))


def monthly_cohort_retention_job(spark, data_dir):
    return monthly_cohort_retention(_txns(spark, data_dir))


def orphan_transactions_job(spark, data_dir):
    return orphan_transactions(_txns(spark, data_dir), read_table_files(spark, data_dir, "cust_data"))


def txn_sample_by_state_job(spark, data_dir):
    return txn_sample_by_state(_txns(spark, data_dir))


def publish_sales_to_database_job(spark, data_dir):
    return publish_sales_to_database(_txns(spark, data_dir), derby_memory(unique_name("ops")))


def txns_to_partitioned_table_job(spark, data_dir):
    database = new_database(spark, "analytics")
    return txns_to_partitioned_table(_txns(spark, data_dir), f"{database}.txns_by_month")
