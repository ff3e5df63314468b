"""History and audits of the daily drug extracts (one batch per ``loaddt``).

A drug appears on a random set of days; its rows on a day form that day's
*content*: the set of distinct (drugname, brand, price), with null equal to
null and NaN equal to NaN.  Per-drug windows here run over one row per
(drug, day), never over raw rows, so their partitions stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockyard.functions.dates import parse_day
from dockyard.operators.cleaning import complete_row
from dockyard.sources.tables import read_table_files


def valid_price() -> Column:
    return F.col("price").isNotNull() & ~F.isnan("price")


def drug_price_changes(drugs: DataFrame) -> DataFrame:
    """Day-over-day price change of each drug: the day's largest valid
    price against the drug's nearest earlier day with a valid price."""
    daily = drugs.where(valid_price()).groupBy("uniqueid", "loaddt").agg(F.max("price").alias("price"))
    w = Window.partitionBy("uniqueid").orderBy("loaddt")
    prev_d, prev_p = F.lag("loaddt").over(w), F.lag("price").over(w)
    out = daily.select("uniqueid", "loaddt", "price", prev_d.alias("prev_loaddt"), prev_p.alias("prev_price"))
    pct = F.when(F.col("prev_price").isNotNull() & (F.col("prev_price") != 0),
                 F.lit(100.0) * (F.col("price") - F.col("prev_price")) / F.col("prev_price"))
    return out.withColumn("change_pct", pct)


DRUG_PRICE_CHANGES_SQL = """
WITH d AS (SELECT uniqueid, loaddt, max(price) AS price FROM drugs
           WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY uniqueid, loaddt),
l AS (SELECT *, lag(loaddt) OVER (PARTITION BY uniqueid ORDER BY loaddt) AS prev_loaddt,
             lag(price) OVER (PARTITION BY uniqueid ORDER BY loaddt) AS prev_price FROM d)
SELECT uniqueid, loaddt, price, prev_loaddt, prev_price,
       CASE WHEN prev_price IS NULL OR prev_price = 0 THEN NULL
            ELSE 100.0 * (price - prev_price) / prev_price END AS change_pct
FROM l
"""


def content_rows(drugs: DataFrame) -> DataFrame:
    """Distinct (uniqueid, loaddt, drugname, brand, price) with NaN kept as a
    flag so that set comparisons treat NaN as equal to NaN."""
    return drugs.select(
        "uniqueid", "loaddt", "drugname", "brand",
        F.when(~F.isnan("price"), F.col("price")).alias("price"),
        F.coalesce(F.isnan("price"), F.lit(False)).alias("price_nan"),
    ).distinct()


def drug_day_diff(drugs: DataFrame, old_day="2021-12-25", new_day="2021-12-26") -> DataFrame:
    """Drugs added, removed or changed between two daily extracts.

    Set difference of the two days' contents (EXCEPT, null-safe), then
    anti and semi joins on the drug ids; no per-drug grouping of rows."""
    c = content_rows(drugs)
    cols = ["uniqueid", "drugname", "brand", "price", "price_nan"]
    o = c.where(F.col("loaddt") == F.lit(parse_day(old_day))).select(*cols)
    n = c.where(F.col("loaddt") == F.lit(parse_day(new_day))).select(*cols)
    ids_o, ids_n = o.select("uniqueid").distinct(), n.select("uniqueid").distinct()
    differing = o.subtract(n).select("uniqueid").union(n.subtract(o).select("uniqueid")).distinct()
    added = ids_n.join(ids_o, "uniqueid", "left_anti").withColumn("kind", F.lit("added"))
    removed = ids_o.join(ids_n, "uniqueid", "left_anti").withColumn("kind", F.lit("removed"))
    changed = (differing.join(ids_o, "uniqueid", "left_semi").join(ids_n, "uniqueid", "left_semi")
               .withColumn("kind", F.lit("changed")))
    return added.unionByName(removed).unionByName(changed)


DRUG_DAY_DIFF_SQL = """
WITH c AS (SELECT DISTINCT uniqueid, loaddt, drugname, brand,
                  CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
                  coalesce(isnan(price), false) AS price_nan FROM drugs),
o AS (SELECT uniqueid, drugname, brand, price, price_nan FROM c WHERE loaddt = DATE '2021-12-25'),
n AS (SELECT uniqueid, drugname, brand, price, price_nan FROM c WHERE loaddt = DATE '2021-12-26'),
io AS (SELECT DISTINCT uniqueid FROM o), inn AS (SELECT DISTINCT uniqueid FROM n),
df AS (SELECT uniqueid FROM (SELECT * FROM o EXCEPT SELECT * FROM n)
       UNION SELECT uniqueid FROM (SELECT * FROM n EXCEPT SELECT * FROM o))
SELECT uniqueid, 'added' AS kind FROM inn WHERE uniqueid NOT IN (SELECT uniqueid FROM io)
UNION ALL SELECT uniqueid, 'removed' FROM io WHERE uniqueid NOT IN (SELECT uniqueid FROM inn)
UNION ALL SELECT uniqueid, 'changed' FROM io
  WHERE uniqueid IN (SELECT uniqueid FROM inn) AND uniqueid IN (SELECT uniqueid FROM df)
"""


def drug_history_from_extracts(drugs: DataFrame) -> DataFrame:
    """Version history from the extracts alone: a version starts on a
    drug's first day and on every day whose content differs from the
    drug's previous present day; one row per version.

    Each (drug, day) content is reduced to a canonical signature (the
    sorted set of its distinct rows), so the per-drug window runs over one
    row per day present."""
    c = content_rows(drugs)
    sig = (c.groupBy("uniqueid", "loaddt")
           .agg(F.sort_array(F.collect_list(F.struct("drugname", "brand", "price_nan", "price"))).alias("_s"))
           .select("uniqueid", "loaddt", F.to_json("_s").alias("_sig"), F.size("_s").alias("content_rows")))
    w = Window.partitionBy("uniqueid").orderBy("loaddt")
    starts = sig.withColumn("_new", F.when(F.lag("_sig").over(w).eqNullSafe(F.col("_sig")), 0).otherwise(1))
    vid = starts.withColumn("_v", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return vid.groupBy("uniqueid", "_v").agg(
        F.min("loaddt").alias("valid_from"), F.max("loaddt").alias("last_seen"),
        F.count(F.lit(1)).alias("days"), F.first("content_rows").cast("bigint").alias("content_rows"),
    ).drop("_v")


DRUG_HISTORY_FROM_EXTRACTS_SQL = """
WITH c AS (SELECT DISTINCT uniqueid, loaddt, drugname, brand,
                  CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
                  coalesce(isnan(price), false) AS price_nan FROM drugs),
s AS (SELECT uniqueid, loaddt, count(*) AS content_rows,
             string_agg(coalesce(drugname, '<null>') || '|' || coalesce(brand, '<null>') || '|' ||
                        CAST(price_nan AS VARCHAR) || '|' || coalesce(CAST(price AS VARCHAR), '<null>'), '#'
                        ORDER BY coalesce(drugname, '<null>'), coalesce(brand, '<null>'), price_nan,
                                 coalesce(CAST(price AS VARCHAR), '<null>')) AS sig
      FROM c GROUP BY uniqueid, loaddt),
st AS (SELECT *, CASE WHEN lag(sig) OVER (PARTITION BY uniqueid ORDER BY loaddt) IS NOT DISTINCT FROM sig
                      THEN 0 ELSE 1 END AS new FROM s),
v AS (SELECT *, sum(new) OVER (PARTITION BY uniqueid ORDER BY loaddt ROWS UNBOUNDED PRECEDING) AS vid FROM st)
SELECT uniqueid, min(loaddt) AS valid_from, max(loaddt) AS last_seen, count(*) AS days,
       CAST(first(content_rows) AS BIGINT) AS content_rows
FROM v GROUP BY uniqueid, vid
"""


def load_date_audit(drugs: DataFrame) -> DataFrame:
    """Per load date: rows, complete rows, distinct rows, distinct drugs and
    drugs with more than one distinct row that day."""
    totals = drugs.groupBy("loaddt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(complete_row(drugs), 1)).alias("complete_rows"))
    per_drug = drugs.distinct().groupBy("loaddt", "uniqueid").agg(F.count(F.lit(1)).alias("_k"))
    per_day = per_drug.groupBy("loaddt").agg(
        F.sum("_k").alias("distinct_rows"), F.count(F.lit(1)).alias("distinct_drugs"),
        F.count(F.when(F.col("_k") > 1, 1)).alias("conflicting_drugs"))
    return totals.join(per_day, "loaddt").select(
        "loaddt", "rows", "complete_rows", F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        "distinct_drugs", "conflicting_drugs")


LOAD_DATE_AUDIT_SQL = """
WITH t AS (SELECT loaddt, count(*) AS rows,
                  count(*) FILTER (WHERE uniqueid IS NOT NULL AND drugname IS NOT NULL AND brand IS NOT NULL
                                   AND price IS NOT NULL AND NOT isnan(price) AND loaddt IS NOT NULL) AS complete_rows
           FROM drugs GROUP BY loaddt),
k AS (SELECT loaddt, uniqueid, count(*) AS k FROM (SELECT DISTINCT * FROM drugs) d GROUP BY loaddt, uniqueid),
p AS (SELECT loaddt, sum(k) AS distinct_rows, count(*) AS distinct_drugs,
             count(*) FILTER (WHERE k > 1) AS conflicting_drugs FROM k GROUP BY loaddt)
SELECT t.loaddt, rows, complete_rows, CAST(distinct_rows AS BIGINT) AS distinct_rows, distinct_drugs, conflicting_drugs
FROM t JOIN p ON t.loaddt = p.loaddt
"""


def _drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_files(spark, data_dir, "drugs")


def drug_price_changes_job(spark, data_dir):
    return drug_price_changes(_drugs(spark, data_dir))


def drug_day_diff_job(spark, data_dir):
    return drug_day_diff(_drugs(spark, data_dir))


def drug_history_from_extracts_job(spark, data_dir):
    return drug_history_from_extracts(_drugs(spark, data_dir))


def load_date_audit_job(spark, data_dir):
    return load_date_audit(_drugs(spark, data_dir))
