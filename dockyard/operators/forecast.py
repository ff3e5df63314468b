"""Per-series linear trend with an optional periodic effect, fitted by
ordinary least squares from sums.

Each series' fit needs only five sums (n, sum t, sum y, sum t^2, sum t*y),
so all series are fitted in one aggregation with map-side combining; the
periodic effect is the mean residual per phase.  No series is ever
collected into one task or onto the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_trend(history: DataFrame, keys: list[str], t: str = "t", y: str = "y") -> DataFrame:
    """Per series: intercept ``a`` and slope ``b`` of y = a + b t.  A series
    with a single distinct t gets slope 0 (its mean)."""
    s = history.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(t).alias("st"), F.sum(y).alias("sy"),
        F.sum(F.col(t) * F.col(t)).alias("stt"), F.sum(F.col(t) * F.col(y)).alias("sty"))
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    b = F.when(den != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / den).otherwise(F.lit(0.0))
    return s.select(*keys, b.alias("b"), "n", "st", "sy").select(
        *keys, ((F.col("sy") - F.col("b") * F.col("st")) / F.col("n")).alias("a"), "b")


def fit_periodic(history: DataFrame, trend: DataFrame, keys: list[str], phase: str,
                 t: str = "t", y: str = "y") -> DataFrame:
    """Mean residual of the trend per series and phase (e.g. weekday)."""
    r = history.join(trend, keys).select(*keys, phase, (F.col(y) - F.col("a") - F.col("b") * F.col(t)).alias("r"))
    return r.groupBy(*keys, phase).agg(F.avg("r").alias("effect"))


def predict(future: DataFrame, trend: DataFrame, keys: list[str], t: str = "t",
            periodic: DataFrame | None = None, phase: str | None = None, floor: float | None = 0.0) -> DataFrame:
    """Add ``forecast`` = a + b t (+ phase effect), floored at ``floor``."""
    out = future.join(trend, keys)
    value = F.col("a") + F.col("b") * F.col(t)
    if periodic is not None:
        out = out.join(periodic, keys + [phase], "left")
        value = value + F.coalesce(F.col("effect"), F.lit(0.0))
    if floor is not None:
        value = F.greatest(value, F.lit(floor))
    return out.withColumn("forecast", value)
