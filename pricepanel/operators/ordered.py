"""Operators over rows with a position: fill-down, run labels and the last
match of a run. Each is a window over a key ordered by a position column;
when the input is already hash-partitioned by the key they add no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _running(by: Sequence[str], order: str):
    return Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)


def fill_down(df: DataFrame, col: str, by: Sequence[str], order: str, where: Column | None = None) -> DataFrame:
    """An empty or NULL ``col`` takes the nearest earlier non-empty value of
    its group; it stays NULL when there is none. Rows outside ``where`` keep
    their value."""
    value = F.nullif(F.col(col), F.lit(""))
    filled = F.last(value, ignorenulls=True).over(_running(by, order))
    if where is not None:
        filled = F.when(where, filled).otherwise(F.col(col))
    return df.withColumn(col, filled)


def label_runs(
    df: DataFrame, col: str, by: Sequence[str], order: str, out: str = "run_id", where: Column | None = None
) -> DataFrame:
    """Number consecutive runs of equal ``col`` within a group, from 1.

    A value that reappears after another starts a new run; NULL equals only
    NULL. Rows outside ``where`` get a NULL label.
    """
    w = Window.partitionBy(*by).orderBy(order)
    prev = F.lag(col).over(w)
    first = F.row_number().over(w) == 1
    starts = F.when(first | ~F.col(col).eqNullSafe(prev), 1).otherwise(0)
    labelled = df.withColumn("_starts", starts).withColumn(
        out, F.sum("_starts").over(_running(by, order)).cast("int")
    )
    if where is not None:
        labelled = labelled.withColumn(out, F.when(where, F.col(out)))
    return labelled.drop("_starts")


def drop_last_match(df: DataFrame, match: Column, by: Sequence[str], order: str) -> DataFrame:
    """Drop, per group, only the row with the highest ``order`` where ``match``
    holds; earlier matching rows stay. A group without a match loses nothing."""
    w = Window.partitionBy(*by)
    last = F.max(F.when(match, F.col(order))).over(w)
    keep = last.isNull() | F.col(order).isNull() | (F.col(order) != last)
    return df.withColumn("_keep", keep).where("_keep").drop("_keep")
