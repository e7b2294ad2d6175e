"""Forecasts, noisy counts and anonymous groups.  All claims, citizens and places are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from returnflow.plans.anonymous_groups import anonymous_groups
from returnflow.plans.inflow_forecast import forecast_errors, inflow_forecast, monthly_inflow, next_year
from returnflow.plans.private_counts import BudgetSpent, noise, publish_counts

GROUPED = "bsn string, province string, age int, claim_start_date date, salary_before_unemployment decimal(10,2), job_found_date date"
DAY = dt.date(2023, 1, 1)


def _claims_to_group(rng, count):
    for _ in range(count):
        row = (f"{rng.randrange(count // 2):09d}", rng.choice(["a", " A", "b", " b"]), rng.randrange(18, 67), DAY + dt.timedelta(rng.randrange(900)),
               Decimal(rng.randrange(150_000, 600_000)) / 100, rng.choice([None, DAY]))
        yield row if rng.random() > 0.05 else tuple(None if rng.random() < 0.3 else v for v in row)
    yield from [(f"few{i}", "C", 30, DAY, Decimal(2000), None) for i in range(4)] * 3
    yield from [(f"same{i % 9}", "D", 30, DAY, Decimal(2000), None) for i in range(90)]


def _can_be_cut(claims, k):
    for column in (2, 3, 4):
        for at in {c[column] for c in claims}:
            if min(len({c[0] for c in claims if c[column] <= at}), len({c[0] for c in claims if c[column] > at})) >= k:
                return True
    return False


def test_groups_cover_each_claim_once_and_cannot_be_cut(spark):
    k, rows = 5, list(_claims_to_group(random.Random(1), 600))
    claims = spark.createDataFrame(rows, GROUPED)
    got = anonymous_groups(claims, k).collect()
    known = [(b, p.strip("  ").upper(), a, s, e, j) for b, p, a, s, e, j in rows if None not in (b, p, a, s, e)]
    covered = Counter()
    for g in got:
        inside = [i for i, c in enumerate(known) if c[1] == g.province and g.age_from <= c[2] <= g.age_to
                  and g.start_from <= c[3] <= g.start_to and g.salary_from <= c[4] <= g.salary_to]
        covered.update(inside)
        group = [known[i] for i in inside]
        assert (g.claimants, g.claims, g.jobs_found) == (len({c[0] for c in group}), len(group), sum(c[5] is not None for c in group))
        assert g.claimants >= k and not _can_be_cut(group, k)
    assert covered == Counter(i for i, c in enumerate(known) if c[1] != "C")
    # Cut by Spark down to a few rows a task, or all in one task: the same groups.
    assert set(anonymous_groups(claims, k, rows_per_task=40).collect()) == set(got)
    assert anonymous_groups(claims.limit(0), k).count() == 0


def test_noise_follows_its_distribution():
    source, epsilon = random.Random(4), Fraction(3, 2)
    drawn = Counter(noise(epsilon, source) for _ in range(40_000))
    whole = sum(math.exp(-1.5 * abs(n)) for n in range(-40, 41))
    for n in range(-3, 4):
        share = math.exp(-1.5 * abs(n)) / whole
        assert abs(drawn[n] / 40_000 - share) < 5 * math.sqrt(share / 40_000)


def test_published_counts_add_up_and_the_budget_holds(spark, tmp_path):
    places = spark.createDataFrame([("p", f"m{i}") for i in range(60)] + [("q", " M1 "), ("q", "m1"), (None, "x"), ("q", None)], "province string, municipality string")
    rows = [(f"c{i}", str(i), DAY, "P", f"M{i % 50}") for i in range(5_000)]
    rows += [(f"d{i}", str(i), DAY + dt.timedelta(1), "q", "m1") for i in range(1_000)]  # moved later
    rows += [(f"e{i}", str(i), None, "P", "M59") for i in range(500)] + [("f", None, DAY, "P", "M0"), ("g", "x", DAY, "nowhere", "M0")]
    claims = spark.createDataFrame(rows, "claim_id string, bsn string, claim_start_date date, province string, municipality string")
    published = publish_counts(claims, places, str(tmp_path), epsilon=0.5, budget=1.0)
    got = {(r.level, r.province, r.municipality): r.claimants for r in published.collect()}
    assert len(got) == 61 + 2 + 1 and {(r.level, r.province, r.municipality): r.claimants for r in published.collect()} == got
    exact = {("P", f"M{i}"): 80 if i < 50 else 0 for i in range(60)} | {("Q", "M1"): 1_000}
    assert all(abs(got["municipality", *place] - n) <= 80 for place, n in exact.items())
    assert any(got["municipality", *place] != n for place, n in exact.items())
    for province in "PQ":
        assert got["province", province, None] == sum(n for (level, p, _), n in got.items() if (level, p) == ("municipality", province))
    assert got["country", None, None] == got["province", "P", None] + got["province", "Q", None]
    publish_counts(claims, places, str(tmp_path), epsilon=0.4, budget=1.0)
    with pytest.raises(BudgetSpent):
        publish_counts(claims, places, str(tmp_path), epsilon=0.2, budget=1.0)
    ledger = spark.read.parquet(f"{tmp_path}/privacy_ledger")
    assert sorted(float(r.epsilon) for r in ledger.collect()) == [0.4, 0.5]
    empty = publish_counts(claims.limit(0), places.limit(0), f"{tmp_path}/empty")
    assert [tuple(r) for r in empty.collect()] in ([], [("country", None, None, 0)])


def test_forecast_follows_growth_and_season():
    rng = np.random.default_rng(6)
    months = np.arange(60)
    expected = (200 + 4 * months) * (1 + 0.3 * np.sin(months * np.pi / 6))
    counts = rng.poisson(expected).astype(float)
    missed = np.abs(next_year(counts[:48]) - counts[48:]).sum()
    assert missed < 0.8 * np.abs(counts[36:48] - counts[48:]).sum()
    assert np.allclose(next_year(np.full(30, 7.0)), 7) and np.allclose(next_year(np.array([3.0])), 3)


def test_later_claims_change_no_forecast_and_errors_are_reported(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["a", "A ", "b", None]), rng.choice([None, *(DAY + dt.timedelta(d) for d in range(0, 850, 7))])) for _ in range(3_000)]
    rows += [("late", dt.date(2025, 5, 1))]
    claims = spark.createDataFrame(rows, "province string, claim_start_date date")
    inflow, last = monthly_inflow(claims), dt.date(2024, 6, 15)
    got = inflow_forecast(inflow, last)
    assert sorted({(r.province, r.month) for r in got.collect()}) == [(p, dt.date(2024 + (m > 12), (m - 1) % 12 + 1, 1)) for p in "AB" for m in range(7, 19)]
    early = inflow_forecast(monthly_inflow(claims.where("claim_start_date < '2024-07-01'")), last)
    assert set(early.collect()) == set(got.collect())
    started = Counter((p.strip().upper(), d.replace(day=1)) for p, d in rows if p and d)
    errors = {r.province: r for r in forecast_errors(inflow, got).collect()}
    known = [r for r in got.collect() if r.month <= dt.date(2025, 5, 1)]
    assert errors[None].months == len(known) == 22
    assert math.isclose(errors[None].forecast_error, sum(abs(r.forecast - started[r.province, r.month]) for r in known))
    assert errors[None].last_year_error == sum(abs(started[r.province, r.month.replace(year=r.month.year - 1)] - started[r.province, r.month]) for r in known)
    assert inflow_forecast(inflow.limit(0), last).count() == 0
