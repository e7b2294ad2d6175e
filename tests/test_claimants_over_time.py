"""Career paths, level shifts and claimant sketches, against plain versions.  All claims are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations

import numpy as np

from returnflow.plans.careers import career_paths
from returnflow.plans.claimant_sketches import claimants_by_period, monthly_claimants
from returnflow.plans.surges import layoff_surges, stretches

CLAIMS = "claim_id string, bsn string, industry_sector string, claim_start_date date, province string"
DAY = dt.date(2023, 1, 1)


def test_paths_are_those_counted_one_by_one(spark):
    rng = random.Random(2)
    rows = [(f"C{i}", rng.choice([None, *map(str, range(40))]), rng.choice(["ict", "ICT ", "Zorg", "Bouw", None]),
             rng.choice([None, *(DAY + dt.timedelta(d) for d in range(9))]), None) for i in range(200)]
    careers = {}
    for claim, bsn, sector, start, _ in rows:
        if bsn and sector and start:
            careers.setdefault(bsn, []).append((start, claim, sector.strip().upper()))
    careers = [[s for *_, s in sorted(c)] for c in careers.values() if len(c) > 1]
    follows = Counter(path for c in careers for path in {p for n in range(2, len(c) + 1) for p in combinations(c, n)})
    got = career_paths(spark.createDataFrame(rows, CLAIMS), min_citizens=5).collect()
    assert {tuple(r.path): r.citizens for r in got} == {p: n for p, n in follows.items() if n >= 5}
    assert all(math.isclose(r.share_pct, 100 * r.citizens / len(careers)) for r in got)
    assert career_paths(spark.createDataFrame([], CLAIMS)).count() == 0


def _cheapest(levels, penalty):
    best = None
    for n in range(len(levels)):
        for cuts in combinations(range(1, len(levels)), n):
            parts = list(zip((0, *cuts), (*cuts, len(levels))))
            cost = sum(((levels[a:b] - levels[a:b].mean()) ** 2).sum() + penalty for a, b in parts)
            if best is None or cost < best[0] - 1e-9:
                best = (cost, parts)
    return best[1]


def test_stretches_are_the_cheapest_of_all_cuts():
    rng = np.random.default_rng(3)
    for _ in range(60):
        levels = rng.integers(0, 4, rng.integers(1, 10)).astype(float)
        assert stretches(levels, 1.5) == _cheapest(levels, 1.5)


def test_a_planted_break_is_found_and_a_steady_sector_has_none(spark):
    rows = []
    for month in range(1, 13):
        for sector, count in (("steady", 100), ("shaken", 100 if month < 7 else 200)):
            rows += [(f"{sector}{month}-{i}", None, sector, dt.date(2023, month, 1 + i % 28), None) for i in range(count)]
    got = {(r.sector, r.first_month.month): (r.last_month.month, r.claims, r.change_pct, r.surge)
           for r in layoff_surges(spark.createDataFrame(rows, CLAIMS)).collect()}
    assert got == {("STEADY", 1): (12, 1200, None, False), ("SHAKEN", 1): (6, 600, None, False), ("SHAKEN", 7): (12, 1200, 100.0, True)}


def test_merged_sketches_stay_near_the_exact_counts(spark):
    rng = random.Random(5)
    rows = [(f"C{i}", rng.choice([None, str(rng.randrange(9_000))]), None, dt.date(2023, rng.randrange(1, 7), 3), rng.choice(["a", " A", "b", None]))
            for i in range(20_000)] + [("X", None, None, dt.date(2024, 1, 1), "c"), ("Y", "1", None, None, "d")]
    got = claimants_by_period(monthly_claimants(spark.createDataFrame(rows, CLAIMS))).collect()
    norm = lambda p: p and p.strip().upper()
    assert len(got) == 3 * 21 + 28 + 1
    for r in got:
        exact = len({b for _, b, _, day, p in rows if b and day and r.from_month <= day.replace(day=1) <= r.to_month
                     and (r.scope == "country" or norm(p) == r.province)})
        assert abs(r.approx_claimants - exact) <= 0.05 * exact
