"""Order-dependent values per key without sorting a key's rows in one task.

A window partitioned by key alone puts every row of a key in one task; with
one key holding a third of the data, that task is the job.  These helpers
split each key's ordered rows into blocks (for example days) that follow the
order, work within (key, block) partitions, and bridge the block boundaries
with one summary row per (key, block), windowed per key.  The largest unit
of work is one key's block.

The block column must be monotone in the order: every row of an earlier
block sorts before every row of a later block of the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _order(order: list[str], desc: bool = False) -> list[Column]:
    return [F.col(c).desc() if desc else F.col(c).asc() for c in order]


def neighbour(df: DataFrame, key: str, block: str, order: list[str], cols: list[str],
              step: str = "next", prefix: str | None = None) -> DataFrame:
    """Add ``<prefix><c>`` for each ``c`` in ``cols``: the value in the next
    (``step="next"``) or previous (``"prev"``) row of the same key in
    ``order``; null at the key's end.  Ties in ``order`` should not occur."""
    prefix = prefix or f"{step}_"
    nxt = step == "next"
    w_in = Window.partitionBy(key, block).orderBy(*_order(order))
    shift = (lambda c: F.lead(c).over(w_in)) if nxt else (lambda c: F.lag(c).over(w_in))
    inner = df.select("*", shift(F.lit(1)).alias("_has"), *[shift(c).alias(f"_in_{c}") for c in cols])
    edge = F.min if nxt else F.max
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"_c{i}") for i, c in enumerate(cols)])
    summary = df.groupBy(key, block).agg(edge(packed).alias("_edge"))
    w_blocks = Window.partitionBy(key).orderBy(block)
    bridge = summary.select(key, block, (F.lead("_edge") if nxt else F.lag("_edge")).over(w_blocks).alias("_other"))
    out = inner.join(bridge, [key, block], "left")
    picked = [F.when(F.col("_has").isNotNull(), F.col(f"_in_{c}")).otherwise(F.col(f"_other._c{i}")).alias(prefix + c)
              for i, c in enumerate(cols)]
    return out.select(*df.columns, *picked)


def running_sums(df: DataFrame, key: str, block: str, order: list[str], values: dict[str, Column | str]) -> DataFrame:
    """Add one column per ``values`` entry: the sum of that value over this
    row and all earlier rows of the same key in ``order`` (prefix sums),
    computed in two levels: within (key, block), plus the totals of the
    key's earlier blocks."""
    base = df.select("*", *[(F.col(v) if isinstance(v, str) else v).alias(f"_v_{n}") for n, v in values.items()])
    totals = base.groupBy(key, block).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    before = Window.partitionBy(key).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, block, *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}")
                                          for n in values])
    w_in = Window.partitionBy(key, block).orderBy(*_order(order)).rowsBetween(Window.unboundedPreceding, 0)
    inner = base.select("*", *[F.sum(f"_v_{n}").over(w_in).alias(f"_r_{n}") for n in values])
    out = inner.join(offsets, [key, block])
    return out.select(*df.columns, *[(F.col(f"_o_{n}") + F.col(f"_r_{n}")).alias(n) for n in values])


def running_sum(df: DataFrame, key: str, block: str, order: list[str], value: Column | str,
                name: str) -> DataFrame:
    """One prefix sum; see :func:`running_sums`."""
    return running_sums(df, key, block, order, {name: value})
