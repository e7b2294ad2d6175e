"""When layoffs in a sector moved to a lastingly higher or lower level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnflow.functions.columns import norm

TIE = 1e-9


def stretches(levels: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """Cut a series so that squared distances to each stretch's mean, plus ``penalty`` a stretch, are least.

    Returns (first, after the last) of each stretch.  Of equally good cuts those
    with the fewest stretches hold, then the earliest.
    """
    count = len(levels)
    total, squares = (np.append(0, np.cumsum(levels**power)) for power in (1, 2))
    best: list[tuple[float, int, int]] = [(0.0, 0, count)] * (count + 1)
    for start in range(count - 1, -1, -1):
        ends = np.arange(start + 1, count + 1)
        spread = squares[ends] - squares[start] - (total[ends] - total[start]) ** 2 / (ends - start)
        costs = np.maximum(spread, 0) + penalty + np.array([best[end][0] for end in ends])
        ties = ends[costs <= costs.min() + TIE]
        end = min(ties.tolist(), key=lambda e: (best[e][1], e))
        best[start] = (float(costs[end - start - 1]), best[end][1] + 1, end)
    cuts, at = [], 0
    while at < count:
        cuts.append((at, best[at][2]))
        at = best[at][2]
    return cuts


def layoff_surges(claims: DataFrame, strictness: float = 3.0) -> DataFrame:
    """Each sector's months in stretches of steady claim inflow, with the change from one to the next.

    Claims are counted per sector and month first, so a sector's task sees one
    number a month.  Square roots of counts vary equally at every level, which
    makes one penalty, ``strictness`` times the logarithm of the months, fit all.
    ``claims`` holds one row per claim.
    """
    counted = claims.where("claim_start_date is not null and industry_sector is not null").groupBy(
        norm(F.col("industry_sector")).alias("sector"), F.trunc("claim_start_date", "month").alias("month")
    ).agg(F.count("*").alias("claims")).checkpoint()
    months = [r.month for r in counted.select("month").distinct().orderBy("month").collect()]

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        claims_of = dict(zip(rows["month"], rows["claims"]))
        counts = np.array([claims_of.get(month, 0) for month in months])
        levels = 2 * np.sqrt(counts)
        out, rate, level = [], None, None
        for first, after in stretches(levels, strictness * math.log(len(months))):
            number, mean = int(counts[first:after].sum()), float(levels[first:after].mean())
            now = number / (after - first)
            change = 100 * (now / rate - 1) if rate else None
            out.append((rows["sector"].iloc[0], months[first], months[after - 1], number, now, change, level is not None and mean > level))
            rate, level = now, mean
        return pd.DataFrame(out, columns=["sector", "first_month", "last_month", "claims", "claims_per_month", "change_pct", "surge"]).astype({"change_pct": object})

    return counted.groupBy("sector").applyInPandas(
        cut, "sector string, first_month date, last_month date, claims long, claims_per_month double, change_pct double, surge boolean"
    )
