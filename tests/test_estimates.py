"""Sketch-based estimates stay within their error bounds of exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from dockyard.plans import estimates
from tests.conftest import duck


def test_patients_per_drug_within_bounds(spark, small_dir):
    est = {r["drugid"]: r["patients_est"] for r in estimates.approx_patients_per_drug_job(spark, small_dir).collect()}
    exact = duck("SELECT drugid, count(DISTINCT patientid) AS n FROM patients WHERE drugid IS NOT NULL "
                 "GROUP BY drugid", small_dir)
    truth = dict(zip(exact["drugid"], exact["n"]))
    assert set(est) == set(truth)
    errs = [abs(est[k] - truth[k]) / truth[k] for k in truth]
    assert max(errs) <= 0.10
    assert sum(e <= 0.03 for e in errs) >= 0.95 * len(errs)


def test_dose_quantiles_rank_bounds(spark, small_dir):
    got = estimates.approx_dose_quantiles_job(spark, small_dir).collect()
    doses = duck("SELECT drugid, dose FROM patients WHERE drugid IS NOT NULL AND dose IS NOT NULL "
                 "AND NOT isnan(dose)", small_dir)
    by_drug = doses.groupby("drugid")["dose"].apply(lambda s: sorted(float(x) for x in s)).to_dict()
    assert {r["drugid"] for r in got} == set(by_drug)
    for r in got:
        vals = by_drug[r["drugid"]]
        n = len(vals)
        assert r["n"] == n
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{v} is not one of the drug's doses"
            assert min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_quantiles_handle_nan_and_null(spark):
    # Made-up doses: a NaN and a null must not count.
    df = spark.createDataFrame([(1, 5, 1.0), (1, 6, float("nan")), (1, 7, None), (2, 8, 3.0)],
                               "drugid bigint, patientid bigint, dose double")
    out = {r["drugid"]: r for r in estimates.approx_dose_quantiles(df).collect()}
    assert out[1]["n"] == 1 and out[1]["p50"] == 1.0
    assert out[2]["p99"] == 3.0
    assert estimates.approx_patients_per_drug(df).where(F.col("drugid") == 1).first()["patients_est"] == 3
