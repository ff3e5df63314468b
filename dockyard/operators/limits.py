"""Small, repeatable previews of large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None,
            rank_column: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (ascending, nulls first,
    NaN after all numbers), or any ``n`` rows when no order is given.

    An ordered preview is a top-k: each task keeps only its best ``n`` rows
    (TakeOrderedAndProject), so nothing close to the table's size is sorted
    or moved.  ``rank_column`` adds the 1-based position.
    """
    if not order_by:
        return df.limit(n)
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    top = df.orderBy(*keys).limit(n)
    if rank_column:
        top = top.select(
            F.row_number().over(Window.orderBy(*keys))
            .cast("int").alias(rank_column), *df.columns)
    return top
