"""Patient-visit marts over the warehouse ``patients`` table.

The table is bulk-appended: batches can arrive twice (exact repeated rows)
and later corrections of a visit arrive as new rows with a later
``loaded_at``.  Marts that count visits first reduce it to distinct whole
rows.  One drug is prescribed on about a tenth of all visits, so per-drug
work relies on partial (map-side) aggregation and never gathers a drug's
rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockyard import schemas
from dockyard.functions.dates import month_start
from dockyard.functions.stamps import run_stamp
from dockyard.functions.times import utc_micros
from dockyard.functions.text import trim_lower
from dockyard.operators.cleaning import deduplicate, drop_incomplete
from dockyard.operators.columns import derive
from dockyard.operators.joins import wide_join
from dockyard.operators.limits import preview
from dockyard.operators.sequences import running_sums
from dockyard.sources.tables import read_table_files

PREVIEW_ORDER = ["patientid", "visit", "loaded_at", "visit_ts", "drugid", "dose", "status"]


def valid_dose():
    return F.col("dose").isNotNull() & ~F.isnan("dose")


def drug_utilization(patients: DataFrame) -> DataFrame:
    """Per prescribed drug: visits, distinct patients, total non-negative
    dose (0 if none), first and last visit time."""
    p = deduplicate(patients).where(F.col("drugid").isNotNull())
    good = valid_dose() & (F.col("dose") >= 0)
    return p.groupBy("drugid").agg(
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct("patientid").alias("patients"),
        F.coalesce(F.sum(F.when(good, F.col("dose"))), F.lit(0.0)).alias("total_dose"),
        F.min("visit_ts").alias("first_visit"), F.max("visit_ts").alias("last_visit"),
    )


DRUG_UTILIZATION_SQL = """
SELECT drugid, count(*) AS visits, count(DISTINCT patientid) AS patients,
       coalesce(sum(dose) FILTER (WHERE dose IS NOT NULL AND NOT isnan(dose) AND dose >= 0), 0) AS total_dose,
       min(visit_ts) AS first_visit, max(visit_ts) AS last_visit
FROM (SELECT DISTINCT * FROM patients) p
WHERE drugid IS NOT NULL
GROUP BY drugid
"""


def latest_brand(drugs: DataFrame) -> DataFrame:
    """Each drug's manufacturer: among its rows with a brand, those of the
    latest load date; the smallest brand (binary order) if they differ.
    Two partial aggregations, no join and no per-drug sort."""
    per_day = (drugs.where(F.col("brand").isNotNull())
               .groupBy("uniqueid", "loaddt").agg(F.min("brand").alias("brand")))
    return per_day.groupBy("uniqueid").agg(F.max_by("brand", "loaddt").alias("brand"))


def brand_share(patients: DataFrame, drugs: DataFrame) -> DataFrame:
    """Share of distinct visits by manufacturer (null brand is a group).
    Visits are counted per drug before the join, so no drug's visits meet in one task."""
    p = (deduplicate(patients).where(F.col("drugid").isNotNull())
         .groupBy("drugid").agg(F.count(F.lit(1)).alias("visits")))
    brands = latest_brand(drugs)
    joined = p.join(brands, p["drugid"] == brands["uniqueid"], "left")
    counts = joined.groupBy("brand").agg(F.sum("visits").alias("visits"))
    # One row per manufacturer reaches this window: the total is taken over
    # the aggregated counts, not over visits.
    total = F.sum("visits").over(Window.partitionBy())
    return counts.select("brand", "visits", (F.col("visits") / total).alias("share"))


BRAND_SHARE_SQL = """
WITH p AS (SELECT DISTINCT * FROM patients),
p2 AS (SELECT * FROM p WHERE drugid IS NOT NULL),
b AS (SELECT uniqueid, brand, loaddt FROM drugs WHERE brand IS NOT NULL),
l AS (SELECT uniqueid, max(loaddt) AS d FROM b GROUP BY uniqueid),
br AS (SELECT b.uniqueid, min(b.brand) AS brand FROM b JOIN l ON b.uniqueid = l.uniqueid AND b.loaddt = l.d
       GROUP BY b.uniqueid),
c AS (SELECT br.brand, count(*) AS visits FROM p2 LEFT JOIN br ON p2.drugid = br.uniqueid GROUP BY br.brand)
SELECT brand, visits, visits / sum(visits) OVER () AS share FROM c
"""


def patient_drug_history(patients: DataFrame) -> DataFrame:
    """Per patient: drugs prescribed in (visit, loaded_at, drugid) order,
    distinct visits, first and last visit time."""
    p = deduplicate(patients).where(F.col("drugid").isNotNull())
    ordered = F.sort_array(F.collect_list(F.struct("visit", "loaded_at", "drugid")))
    return p.groupBy("patientid").agg(
        ordered.alias("_h"), F.countDistinct("visit").alias("visits"),
        F.min("visit_ts").alias("first_visit_ts"), F.max("visit_ts").alias("last_visit_ts"),
    ).select("patientid", F.col("_h.drugid").alias("drugs"), "visits", "first_visit_ts", "last_visit_ts")


PATIENT_DRUG_HISTORY_SQL = """
SELECT patientid, list(drugid ORDER BY visit, loaded_at, drugid) AS drugs,
       count(DISTINCT visit) AS visits, min(visit_ts) AS first_visit_ts, max(visit_ts) AS last_visit_ts
FROM (SELECT DISTINCT * FROM patients) p
WHERE drugid IS NOT NULL
GROUP BY patientid
"""


def exact_percentiles(values: DataFrame, key: str, value: str, ps: dict[str, float]) -> DataFrame:
    """Exact linear-interpolation percentiles of ``value`` per ``key``.

    Values are first counted per (key, value) with map-side combining; the
    ranks at (n - 1) * p are then located by cumulative counts over the
    distinct values, computed in blocks of ``floor(value)``
    (``operators.sequences``).  No key's values are gathered in one task.
    """
    vc = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c")).withColumn("_blk", F.floor(value))
    vc = running_sums(vc, key, "_blk", [value], {"_cum": F.col("_c")})
    n = vc.groupBy(key).agg(F.sum("_c").alias("_n"))
    vc = vc.join(n, key)
    aggs = [F.first("_n").alias("n")]
    for name, p in ps.items():
        pos = (F.col("_n") - 1) * F.lit(p)
        lo, hi = F.floor(pos), F.ceil(pos)
        start_rank = F.col("_cum") - F.col("_c")
        at = lambda r: (start_rank <= r) & (r < F.col("_cum"))
        aggs += [F.max(F.when(at(lo), F.col(value))).alias(f"_{name}_lo"),
                 F.max(F.when(at(hi), F.col(value))).alias(f"_{name}_hi"),
                 F.max(pos - lo).alias(f"_{name}_f")]
    r = vc.groupBy(key).agg(*aggs)
    out = [key, F.col("n").cast("bigint").alias("n")]
    for name in ps:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        out.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    return r.select(*out)


def dose_percentiles(patients: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of valid, non-negative doses per
    drug over distinct visit rows, interpolated at (n - 1) * p."""
    p = deduplicate(patients).where(F.col("drugid").isNotNull() & valid_dose() & (F.col("dose") >= 0))
    return exact_percentiles(p.select("drugid", "dose"), "drugid", "dose", {"p50": 0.5, "p90": 0.9})


DOSE_PERCENTILES_SQL = """
SELECT drugid, count(*) AS n, quantile_cont(dose, 0.5) AS p50, quantile_cont(dose, 0.9) AS p90
FROM (SELECT DISTINCT * FROM patients) p
WHERE drugid IS NOT NULL AND dose IS NOT NULL AND NOT isnan(dose) AND dose >= 0
GROUP BY drugid
"""


def status_mix_by_month(patients: DataFrame) -> DataFrame:
    """Visits and distinct patients per month and normalised status."""
    p = deduplicate(patients).select(month_start("visit_ts").alias("month"),
                                     trim_lower("status").alias("status"), "patientid")
    return p.groupBy("month", "status").agg(F.count(F.lit(1)).alias("visits"),
                                            F.countDistinct("patientid").alias("patients"))


STATUS_MIX_BY_MONTH_SQL = """
SELECT date_trunc('month', visit_ts)::DATE AS month, lower(trim(status)) AS status,
       count(*) AS visits, count(DISTINCT patientid) AS patients
FROM (SELECT DISTINCT * FROM patients) p
GROUP BY 1, 2
"""


def latest_patient_visits(patients: DataFrame) -> DataFrame:
    """Resolve corrections: per (patientid, visit) the distinct rows with the
    greatest ``loaded_at`` (all of them if several share it).

    The latest load time per visit is a small aggregate joined back, so no
    visit's rows are gathered into a window partition."""
    latest = patients.groupBy("patientid", "visit").agg(F.max("loaded_at").alias("loaded_at"))
    return deduplicate(patients.join(latest, ["patientid", "visit", "loaded_at"], "left_semi"))


LATEST_PATIENT_VISITS_SQL = """
SELECT DISTINCT p.* FROM patients p
JOIN (SELECT patientid, visit, max(loaded_at) AS m FROM patients GROUP BY patientid, visit) l
  ON p.patientid = l.patientid AND p.visit = l.visit AND p.loaded_at = l.m
"""


def readmissions_30d(patients: DataFrame, days: int = 30) -> DataFrame:
    """Discharges followed by a later visit of the same patient (greater
    visit number) within ``days`` days after the discharge time.

    A range join made an equi-join: visits are bucketed into ``days``-long
    periods and a discharge is matched only against its own and the next
    bucket, so candidate pairs are limited to nearby visits instead of all
    pairs of a patient's visits."""
    span = days * 86400
    v = latest_patient_visits(patients).select(
        "patientid", "visit", "visit_ts", trim_lower("status").alias("status"))
    secs = lambda c: F.floor(utc_micros(c) / F.lit(1_000_000))
    d = (v.where(F.col("status") == "discharged")
         .select("patientid", "visit", F.col("visit_ts").alias("discharge_ts")).distinct()
         .withColumn("_b", F.explode(F.array(F.floor(secs("discharge_ts") / span),
                                             F.floor(secs("discharge_ts") / span) + 1))))
    n = v.select("patientid", F.col("visit").alias("next_visit"), F.col("visit_ts").alias("next_visit_ts"),
                 F.floor(secs("visit_ts") / span).alias("_b")).distinct()
    pairs = d.join(n, ["patientid", "_b"]).where(
        (F.col("next_visit") > F.col("visit")) & (F.col("next_visit_ts") > F.col("discharge_ts"))
        & (F.col("next_visit_ts") <= F.col("discharge_ts") + F.expr(f"INTERVAL {days * 24} HOURS")))
    first = pairs.groupBy("patientid", "visit", "discharge_ts").agg(
        F.min(F.struct("next_visit", "next_visit_ts")).alias("_n"))
    return first.select("patientid", "visit", "discharge_ts",
                        F.col("_n.next_visit").alias("next_visit"),
                        F.col("_n.next_visit_ts").alias("next_visit_ts"))


READMISSIONS_30D_SQL = """
WITH l AS (SELECT DISTINCT p.* FROM patients p
           JOIN (SELECT patientid, visit, max(loaded_at) AS m FROM patients GROUP BY patientid, visit) x
             ON p.patientid = x.patientid AND p.visit = x.visit AND p.loaded_at = x.m),
v AS (SELECT patientid, visit, visit_ts, lower(trim(status)) AS status FROM l),
d AS (SELECT DISTINCT patientid, visit, visit_ts AS discharge_ts FROM v WHERE status = 'discharged'),
pr AS (SELECT d.*, n.visit AS next_visit, n.visit_ts AS next_visit_ts
       FROM d JOIN v n ON d.patientid = n.patientid
       WHERE n.visit > d.visit AND n.visit_ts > d.discharge_ts
         AND n.visit_ts <= d.discharge_ts + INTERVAL 720 HOUR)
SELECT patientid, visit, discharge_ts, min(next_visit) AS next_visit,
       arg_min(next_visit_ts, next_visit) AS next_visit_ts
FROM pr GROUP BY patientid, visit, discharge_ts
"""


def load_latency_daily(patients: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per calendar date of loading: rows, rows loaded more than
    ``late_hours`` after the visit, and the largest latency in hours."""
    lat = (utc_micros("loaded_at") - utc_micros("visit_ts")) / F.lit(3600.0 * 1e6)
    p = patients.select(F.to_date("loaded_at").alias("load_date"), lat.alias("h"))
    return p.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("h") > late_hours, 1)).alias("late_rows"),
        F.max("h").alias("max_latency_hours"))


LOAD_LATENCY_DAILY_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at > visit_ts + INTERVAL 48 HOUR) AS late_rows,
       max(epoch_us(loaded_at) - epoch_us(visit_ts)) / 3600e6 AS max_latency_hours
FROM patients GROUP BY 1
"""


def visit_price_as_of(patients: DataFrame, drugs: DataFrame) -> DataFrame:
    """Attach to each visit the price of its drug from the latest extract on
    or before the visit date (the largest price of that date).

    The as-of join becomes an equi-join: prices are reduced to one per
    (drug, load date), each is given the days it stays current (until the
    drug's next extract, the last one until the latest visit day), and
    visits join on (drug, day).  Visits of one busy drug spread over its
    days; no visit is paired with more than one price row.  The days multiply
    the prices, which Spark's size estimates do not see, so the merge hint
    keeps them from being broadcast whole to every executor.
    """
    prices = (drugs.where(F.col("price").isNotNull() & ~F.isnan("price"))
              .groupBy("uniqueid", "loaddt").agg(F.max("price").alias("price")))
    v = patients.select("patientid", "visit", "drugid", "visit_ts", F.to_date("visit_ts").alias("_day"))
    last_day = v.agg(F.max("_day")).first()[0]
    if last_day is None:
        return v.select("patientid", "visit", "drugid", "visit_ts",
                        F.lit(None).cast("date").alias("price_date"), F.lit(None).cast("double").alias("price"))
    nxt = F.lead("loaddt").over(Window.partitionBy("uniqueid").orderBy("loaddt"))
    valid = prices.select("uniqueid", "loaddt", "price",
                          F.coalesce(F.date_sub(nxt, 1), F.greatest(F.lit(last_day), F.col("loaddt"))).alias("_to"))
    days = valid.select("uniqueid", F.col("loaddt").alias("price_date"), "price",
                        F.explode(F.sequence("loaddt", "_to")).alias("_day"))
    j = v.join(days.hint("merge"), (v["drugid"] == days["uniqueid"]) & (v["_day"] == days["_day"]), "left")
    return j.select("patientid", "visit", "drugid", "visit_ts", "price_date", "price")


VISIT_PRICE_AS_OF_SQL = """
WITH pr AS (SELECT uniqueid, loaddt, max(price) AS price FROM drugs
            WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY uniqueid, loaddt)
SELECT p.patientid, p.visit, p.drugid, p.visit_ts,
       (SELECT max(loaddt) FROM pr WHERE pr.uniqueid = p.drugid AND pr.loaddt <= CAST(p.visit_ts AS DATE)) AS price_date,
       (SELECT price FROM pr WHERE pr.uniqueid = p.drugid AND pr.loaddt =
           (SELECT max(loaddt) FROM pr WHERE pr.uniqueid = p.drugid AND pr.loaddt <= CAST(p.visit_ts AS DATE))) AS price
FROM patients p
"""


def orphan_prescriptions(patients: DataFrame, drugs: DataFrame) -> DataFrame:
    """Visit rows whose non-null drug never appears in any extract."""
    ids = drugs.select("uniqueid").distinct()
    return patients.where(F.col("drugid").isNotNull()).join(
        ids, patients["drugid"] == ids["uniqueid"], "left_anti")


ORPHAN_PRESCRIPTIONS_SQL = """
SELECT * FROM patients p
WHERE drugid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM drugs d WHERE d.uniqueid = p.drugid)
"""


def stamp_rows(patients: DataFrame) -> DataFrame:
    """Each visit with a 14-digit stamp of its visit time."""
    return derive(patients, {"visit_stamp": run_stamp("visit_ts")}, ["patientid", "visit", "visit_ts", "visit_stamp"])


STAMP_ROWS_SQL = """
SELECT patientid, visit, visit_ts, strftime(visit_ts, '%Y%m%d%H%M%S') AS visit_stamp FROM patients
"""


def preview_rows(patients: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` visits in a fixed order, with their rank."""
    return preview(patients, n, PREVIEW_ORDER, rank_column="rank").select(
        "rank", *schemas.PATIENT_COLUMNS)


PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY patientid NULLS FIRST, visit NULLS FIRST, loaded_at NULLS FIRST,
       visit_ts NULLS FIRST, drugid NULLS FIRST, dose NULLS FIRST, status NULLS FIRST) AS INTEGER) AS rank, *
FROM patients
ORDER BY rank LIMIT 20
"""

DROP_INCOMPLETE_ROWS_SQL = """
SELECT * FROM patients
WHERE patientid IS NOT NULL AND visit IS NOT NULL AND drugid IS NOT NULL AND dose IS NOT NULL
  AND NOT isnan(dose) AND status IS NOT NULL AND visit_ts IS NOT NULL AND loaded_at IS NOT NULL
"""

DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM patients"

WIDE_INNER_JOIN_SQL = "SELECT d.*, p.* FROM drugs d JOIN patients p ON d.uniqueid = p.drugid"


# ----------------------------------------------------------------------------
# Jobs over the raw tables.

def _patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_files(spark, data_dir, "patients")


def _drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_files(spark, data_dir, "drugs")


def drug_utilization_job(spark, data_dir):
    return drug_utilization(_patients(spark, data_dir))


def brand_share_job(spark, data_dir):
    return brand_share(_patients(spark, data_dir), _drugs(spark, data_dir))


def patient_drug_history_job(spark, data_dir):
    return patient_drug_history(_patients(spark, data_dir))


def dose_percentiles_job(spark, data_dir):
    return dose_percentiles(_patients(spark, data_dir))


def status_mix_by_month_job(spark, data_dir):
    return status_mix_by_month(_patients(spark, data_dir))


def latest_patient_visits_job(spark, data_dir):
    return latest_patient_visits(_patients(spark, data_dir))


def readmissions_30d_job(spark, data_dir):
    return readmissions_30d(_patients(spark, data_dir))


def load_latency_daily_job(spark, data_dir):
    return load_latency_daily(_patients(spark, data_dir))


def visit_price_as_of_job(spark, data_dir):
    return visit_price_as_of(_patients(spark, data_dir), _drugs(spark, data_dir))


def orphan_prescriptions_job(spark, data_dir):
    return orphan_prescriptions(_patients(spark, data_dir), _drugs(spark, data_dir))


def stamp_rows_job(spark, data_dir):
    return stamp_rows(_patients(spark, data_dir))


def preview_rows_job(spark, data_dir):
    return preview_rows(_patients(spark, data_dir))


def drop_incomplete_rows_job(spark, data_dir):
    return drop_incomplete(_patients(spark, data_dir))


def drop_duplicate_rows_job(spark, data_dir):
    return deduplicate(_patients(spark, data_dir))


def wide_inner_join_job(spark, data_dir):
    # One drug is on about a tenth of all visits: salt drugs above 2% of visits.
    return wide_join(_drugs(spark, data_dir), _patients(spark, data_dir), "uniqueid", "drugid",
                     hot_key_share=0.02)
