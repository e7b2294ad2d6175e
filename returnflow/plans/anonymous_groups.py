"""Claim statistics in groups of similar claimants, none of fewer than k citizens.

A province's claims are cut in two, again and again, at one age, start date or
salary, for as long as both sides keep at least k citizens.  Big groups are cut
by Spark from counts per value; a group that fits one task is finished there.
Both cut at the same places.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnflow.functions.columns import norm
from returnflow.session import discard, stored

# Differences that count as equally large: the range widest by this measure is cut first.
ALIKE = {"age": 10, "start": 365, "salary": 100_000}
ROWS_PER_TASK = 200_000
CELL = ["province", "cell"]


def _cut(values: np.ndarray, citizens: np.ndarray, k: int) -> int | None:
    """The value after which to cut: most citizens on the smaller side, at least ``k``; the lowest of equals."""
    order = np.argsort(values, kind="stable")
    ordered, who = values[order], citizens[order]
    first, last = np.zeros(len(who), int), np.zeros(len(who), int)
    first[np.unique(who, return_index=True)[1]] = 1
    last[len(who) - 1 - np.unique(who[::-1], return_index=True)[1]] = 1
    below, above = np.cumsum(first), last.sum() - np.cumsum(last)
    smaller = np.where(ordered[:-1] < ordered[1:], np.minimum(below, above)[:-1], 0)
    if smaller.max() < k:
        return None
    return int(ordered[np.argmax(smaller)])


def finest_groups(values: np.ndarray, citizens: np.ndarray, k: int) -> list[np.ndarray]:
    """Row numbers of each group; ``values`` has one column per name in ``ALIKE``."""
    scales, done, waiting = np.array(list(ALIKE.values())), [], [np.arange(len(citizens))]
    while waiting:
        rows = waiting.pop()
        here, who = values[rows], citizens[rows]
        spread = (here.max(axis=0) - here.min(axis=0)) / scales
        for column in np.argsort(-spread, kind="stable"):
            at = _cut(here[:, column], who, k) if len(rows) >= 2 * k else None
            if at is not None:
                low = here[:, column] <= at
                waiting += [rows[low], rows[~low]]
                break
        else:
            done.append(rows)
    return done


def _cuts(rows: DataFrame, k: int) -> DataFrame:
    """``column`` and ``at`` for every cell that can be cut, chosen as ``finest_groups`` does.

    A citizen is below a value if its least value is, and above if its greatest is,
    so two counts per value give the distinct citizens on both sides.
    """
    ends = [f(name).alias(f"{f.__name__}_{name}") for name in ALIKE for f in (F.min, F.max)]
    events = [
        F.struct(F.lit(place).alias("column"), F.col(f"{end}_{name}").alias("value"), F.lit(int(end == "min")).alias("first"), F.lit(int(end == "max")).alias("last"))
        for place, name in enumerate(ALIKE) for end in ("min", "max")
    ]
    counted = rows.groupBy(*CELL, "bsn").agg(*ends).select(*CELL, F.inline(F.array(*events))).groupBy(*CELL, "column", "value").agg(
        F.sum("first").alias("first"), F.sum("last").alias("last")
    )
    # Every citizen has both ends in each column, so one total serves all.
    line = "over (partition by province, cell, column order by value"
    whole = "over (partition by province, cell, column)"
    sides = counted.selectExpr(
        *CELL, "column", "value", f"sum(first) {line}) as below", f"sum(last) {whole} - sum(last) {line}) as above",
        f"max(value) {whole} - min(value) {whole} as width",
    )
    scale = F.element_at(F.array(*(F.lit(float(v)) for v in ALIKE.values())), F.col("column") + 1)
    smaller = F.least("below", "above")
    best = F.max(F.struct(F.col("width") / scale, -F.col("column"), smaller, -F.col("value"), "column", "value"))
    return sides.where(smaller >= k).groupBy(*CELL).agg(best.alias("best")).select(*CELL, "best.column", F.col("best.value").alias("at"))


def _value(column: Column) -> Column:
    return F.when(column == 0, F.col("age")).when(column == 1, F.col("start")).otherwise(F.col("salary"))


def _split_big(rows: DataFrame, k: int, rows_per_task: int) -> tuple[DataFrame, DataFrame]:
    """Cut cells until each has at most ``rows_per_task`` rows or cannot be cut; also returns those left big."""
    while True:
        big = stored(rows.groupBy(*CELL).count().where(F.col("count") > rows_per_task).select(*CELL), "big-cells")
        if big.isEmpty():
            return rows, big
        cuts = stored(_cuts(rows.join(big, CELL, "left_semi"), k), "cuts")
        if cuts.isEmpty():
            return rows, big
        above = (_value(F.col("column")) > F.col("at")).cast("long")
        cell = F.when(F.col("at").isNull(), F.col("cell")).otherwise(2 * F.col("cell") + above)
        ahead = stored(rows.join(cuts, CELL, "left").select("province", cell.alias("cell"), "bsn", *ALIKE, "found"), "claims-to-group")
        discard(rows, big, cuts)
        rows = ahead


def anonymous_groups(claims: DataFrame, k: int = 10, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """One row per group: province, ranges of age, start date and salary, and its numbers.

    Groups have at least ``k`` citizens and none could be cut further.  Provinces
    with fewer are left out, as are claims lacking one of the columns used.
    ``claims`` holds one row per claim.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    known = claims.select(
        norm(F.col("province")).alias("province"), F.lit(1).cast("long").alias("cell"), "bsn",
        F.col("age").cast("long").alias("age"), F.unix_date("claim_start_date").cast("long").alias("start"),
        (F.col("salary_before_unemployment") * 100).cast("long").alias("salary"), F.col("job_found_date").isNotNull().alias("found"),
    ).dropna()
    rows, big = _split_big(stored(known, "claims-to-group"), k, rows_per_task)

    def finish(cell: pd.DataFrame) -> pd.DataFrame:
        citizens, values = pd.factorize(cell["bsn"])[0], cell[list(ALIKE)].to_numpy()
        found, out = cell["found"].to_numpy(), []
        for group in finest_groups(values, citizens, k):
            ends = zip(values[group].min(axis=0), values[group].max(axis=0))
            out.append((cell["province"].iloc[0], *(end for pair in ends for end in pair), len(np.unique(citizens[group])), len(group), found[group].sum()))
        return pd.DataFrame(out, columns=names)

    ranges = [f"{name}_{end}" for name in ALIKE for end in ("from", "to")]
    names = ["province", *ranges, "claimants", "claims", "jobs_found"]
    finished = rows.join(big, CELL, "left_anti").groupBy(*CELL).applyInPandas(finish, "province string, " + ", ".join(f"{n} long" for n in names[1:]))
    uncut = rows.join(big, CELL, "left_semi").groupBy(*CELL).agg(
        *(f(name).alias(f"{name}_{end}") for name in ALIKE for f, end in ((F.min, "from"), (F.max, "to"))),
        F.count_distinct("bsn").alias("claimants"), F.count("*").alias("claims"), F.count_if("found").alias("jobs_found"),
    ).select(*names)
    day = lambda name: F.date_from_unix_date(F.col(name).cast("int")).alias(name)
    euros = lambda name: (F.col(name).cast("decimal(12,0)") / 100).cast("decimal(10,2)").alias(name)
    return finished.unionByName(uncut).where(F.col("claimants") >= k).select(
        "province", F.col("age_from").cast("int").alias("age_from"), F.col("age_to").cast("int").alias("age_to"),
        day("start_from"), day("start_to"), euros("salary_from"), euros("salary_to"), "claimants", "claims", "jobs_found",
    )
