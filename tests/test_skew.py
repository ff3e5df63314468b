"""Salted joins return exactly the rows of the plain join."""

from __future__ import annotations


def test_blocked_sequences_match_plain_windows(spark):
    # Made-up events: one key with many blocks, ties broken by id, null values.
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from dockyard.operators.sequences import neighbour, running_sums
    rnd = random.Random(3)
    rows = [(k, i, rnd.randrange(0, 20), None if i % 7 == 0 else float(rnd.randrange(-5, 9)))
            for k in (1, 2, 3) for i in range(60 if k == 1 else 5)]
    df = spark.createDataFrame(rows, "k int, id int, day int, v double")
    w = Window.partitionBy("k").orderBy("day", "id")
    plain = df.select("k", "id", F.lead("v").over(w).alias("next_v"), F.lag("id").over(w).alias("prev_id"),
                      F.sum(F.coalesce("v", F.lit(0.0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"))
    got = neighbour(df, "k", "day", ["day", "id"], ["v"], "next")
    got = neighbour(got, "k", "day", ["day", "id"], ["id"], "prev")
    got = running_sums(got, "k", "day", ["day", "id"], {"s": F.coalesce("v", F.lit(0.0))})
    a = sorted(map(tuple, got.select("k", "id", "next_v", "prev_id", "s").collect()), key=str)
    b = sorted(map(tuple, plain.collect()), key=str)
    assert a == b
