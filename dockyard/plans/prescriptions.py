"""Reviews of prescribing and pricing: drugs given together, unusual prices."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockyard.functions.dates import parse_day
from dockyard.sources.tables import read_table_files


def co_prescribed_drugs(patients: DataFrame, min_patients: int = 5) -> DataFrame:
    """Pairs of drugs that at least ``min_patients`` patients both have, with
    the lift over chance.

    Drugs with fewer patients than that cannot be part of such a pair; they
    leave before pairs are formed, so pairs grow with a patient's common
    drugs only and are counted map-side."""
    has = patients.where(F.col("drugid").isNotNull()).select("patientid", "drugid").distinct()
    per_drug = has.groupBy("drugid").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_patients)
    everyone = has.agg(F.countDistinct("patientid").alias("everyone"))  # one row
    common = has.join(per_drug.select("drugid"), "drugid", "left_semi").select("patientid", "drugid")
    a, b = common.toDF("patientid", "drug_a"), common.toDF("patientid", "drug_b")
    pairs = (a.join(b, "patientid").where("drug_a < drug_b").groupBy("drug_a", "drug_b")
             .agg(F.count(F.lit(1)).alias("patients")).where(F.col("patients") >= min_patients))
    return (pairs.join(per_drug.toDF("drug_a", "patients_a"), "drug_a")
            .join(per_drug.toDF("drug_b", "patients_b"), "drug_b")
            .join(F.broadcast(everyone))
            .select("drug_a", "drug_b", "patients", "patients_a", "patients_b",
                    (F.col("patients").cast("double") * F.col("everyone")
                     / (F.col("patients_a").cast("double") * F.col("patients_b"))).alias("lift")))


CO_PRESCRIBED_DRUGS_SQL = """
WITH h AS (SELECT DISTINCT patientid, drugid FROM patients WHERE drugid IS NOT NULL),
n AS (SELECT drugid, count(*) AS n FROM h GROUP BY drugid),
c AS (SELECT a.drugid AS drug_a, b.drugid AS drug_b, count(*) AS patients
      FROM h a JOIN h b ON a.patientid = b.patientid AND a.drugid < b.drugid
      GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT drug_a, drug_b, patients, na.n AS patients_a, nb.n AS patients_b,
       patients::DOUBLE * (SELECT count(DISTINCT patientid) FROM h) / (na.n::DOUBLE * nb.n) AS lift
FROM c JOIN n na ON na.drugid = drug_a JOIN n nb ON nb.drugid = drug_b
"""


def _median(ordered: Column) -> Column:
    """Median of a sorted array; the mean of the middle two for an even size."""
    size = F.size(ordered)
    middle = lambda shift: F.get(ordered, F.floor((size - shift) / 2).cast("int"))
    return (middle(1) + middle(0)) / 2


def drug_price_outliers(drugs: DataFrame, day=None, history_days: int = 30, least_history: int = 5,
                        limit: float = 3.5) -> DataFrame:
    """Each distinct price of a drug and load date against the drug's prices
    of the ``history_days`` days before: robust z-score (median and median
    absolute deviation) and whether it lies beyond ``limit``.

    With ``day``, only that load date is judged and only its history is read,
    so a daily run can flag prices before the day is integrated.  A drug's
    prices are gathered per day first; the window then holds one row per day."""
    p = drugs.where(F.abs("price") < F.lit(float("inf")))  # drops null, NaN (greatest of all) and infinite prices
    if day is not None:
        day = parse_day(day)
        p = p.where(F.col("loaddt").between(F.lit(day - _dt.timedelta(history_days)), F.lit(day)))
    per_day = (p.select("uniqueid", "loaddt", "price").distinct()
               .groupBy("uniqueid", "loaddt").agg(F.collect_list("price").alias("prices")))
    before = (Window.partitionBy("uniqueid").orderBy(F.datediff("loaddt", F.lit(_dt.date(1970, 1, 1))))
              .rangeBetween(-history_days, -1))
    history = F.sort_array(F.flatten(F.collect_list("prices").over(before)))
    per_day = per_day.select("*", history.alias("history"))
    if day is not None:
        per_day = per_day.where(F.col("loaddt") == F.lit(day))
    enough = F.size("history") >= least_history
    per_day = per_day.withColumn("median_price", F.when(enough, _median(F.col("history"))))
    away = F.sort_array(F.transform("history", lambda x: F.abs(x - F.col("median_price"))))
    per_day = per_day.withColumn("mad", F.when(enough, _median(away)))
    score = F.when(F.col("mad") != 0, F.round(0.6745 * (F.col("price") - F.col("median_price")) / F.col("mad"), 8))
    return (per_day.select("uniqueid", "loaddt", F.explode("prices").alias("price"),
                           F.size("history").cast("long").alias("history_prices"), "median_price", "mad")
            .withColumn("score", score)
            .withColumn("is_outlier", F.coalesce(F.when(F.col("mad") == 0, F.col("price") != F.col("median_price"))
                                                 .otherwise(F.abs("score") > limit), F.lit(False))))


DRUG_PRICE_OUTLIERS_SQL = """
WITH p AS (SELECT DISTINCT uniqueid, loaddt, price FROM drugs WHERE price IS NOT NULL AND isfinite(price)),
m AS (SELECT p.uniqueid, p.loaddt, p.price, count(h.price) AS n, median(h.price) AS med
      FROM p LEFT JOIN p h ON h.uniqueid = p.uniqueid AND h.loaddt BETWEEN p.loaddt - 30 AND p.loaddt - 1
      GROUP BY 1, 2, 3),
d AS (SELECT m.uniqueid, m.loaddt, m.price, any_value(n) AS n, any_value(med) AS med, median(abs(h.price - med)) AS mad
      FROM m LEFT JOIN p h ON h.uniqueid = m.uniqueid AND h.loaddt BETWEEN m.loaddt - 30 AND m.loaddt - 1
      GROUP BY 1, 2, 3),
s AS (SELECT *, CASE WHEN n >= 5 AND mad <> 0 THEN round(0.6745 * (price - med) / mad, 8) END AS score FROM d)
SELECT uniqueid, loaddt, price, n AS history_prices, CASE WHEN n >= 5 THEN med END AS median_price,
       CASE WHEN n >= 5 THEN mad END AS mad, score,
       n >= 5 AND CASE WHEN mad = 0 THEN price <> med ELSE abs(score) > 3.5 END AS is_outlier
FROM s
"""


def co_prescribed_drugs_job(spark, data_dir):
    return co_prescribed_drugs(read_table_files(spark, data_dir, "patients"))


def drug_price_outliers_job(spark, data_dir):
    return drug_price_outliers(read_table_files(spark, data_dir, "drugs"))
