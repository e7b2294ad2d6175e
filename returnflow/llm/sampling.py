"""Bounded samples that repeat from run to run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lowest_hashes(rows: DataFrame, key: Column, about: int) -> DataFrame:
    """About ``about`` rows: those whose ``key`` has the lowest hashes, or all if there are no more.

    Rows are dropped where they are read, so sorting the rest by ``xxhash64(key)``
    and taking the first moves no more than that, however large the table.
    """
    count = rows.count()
    if count <= about:
        return rows
    return rows.where(F.xxhash64(key) < F.lit(int((about / count * 2 - 1) * 2**63)))
