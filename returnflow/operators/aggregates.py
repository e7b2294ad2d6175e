"""Ranking building blocks of the reports: a minimum group size, rows above the mean and a top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def min_group_size(grouped: DataFrame, count_column: str, n: int) -> DataFrame:
    """Keep groups with at least ``n`` rows (a HAVING clause)."""
    return grouped.where(F.col(count_column) >= n)


def above_average(df: DataFrame, metric: str, gap: str = "gap") -> DataFrame:
    """Rows whose ``metric`` is strictly above its plain mean, with the difference.

    For per-group results: the mean is a window over all of them, so what
    computed them runs once.
    """
    mean = F.avg(metric).over(Window.partitionBy())
    return df.withColumn(gap, F.col(metric) - mean).where(F.col(gap) > 0)


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The ``k`` first rows in ``order`` (each task keeps its best ``k`` before one merge)."""
    return df.orderBy(*order).limit(k)
