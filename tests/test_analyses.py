"""Analyses without reference SQL: checked against exact or brute-force versions."""

from __future__ import annotations

import math
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from returnflow import jobs
from returnflow.operators.shape import collapse_copies
from returnflow.plans import mobility
from returnflow.sources.tables import read_source


def test_approx_claimants_within_five_percent(spark, sf001):
    approx = {r.province: (r.claims, r.approx_claimants)
              for r in jobs.approx_unique_claimants_by_province(spark, sf001).collect()}
    claims = read_source(spark, sf001, "ww_claims")
    from returnflow.functions.columns import norm

    exact = {r.p: (r.n, r.d) for r in claims.groupBy(norm(F.col("province")).alias("p")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("bsn").alias("d")).collect()}
    assert set(approx) == set(exact)
    for p, (n, d) in exact.items():
        assert approx[p][0] == n
        assert abs(approx[p][1] - d) <= 0.05 * d


def test_weeks_quantiles_within_rank_error(spark, sf001):
    got = {r.province: r for r in jobs.weeks_quantiles_by_province(spark, sf001).collect()}
    pdf = jobs.pseudonymized_claims_extract(spark, sf001, "made-up secret").select(
        "province", "actual_claim_duration_weeks").toPandas().dropna(subset=["actual_claim_duration_weeks"])
    for province, group in pdf.groupby("province", dropna=False):
        values = sorted(group["actual_claim_duration_weeks"])
        n = len(values)
        key = None if (isinstance(province, float) and math.isnan(province)) else province
        row = got[key]
        assert row.n == n
        for q, value in ((0.5, row.p50_weeks), (0.9, row.p90_weeks)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            lo = values.index(value) + 1
            hi = n - values[::-1].index(value)
            assert lo <= target + slack and hi >= target - slack


def test_top_layoff_employers_counts(spark, sf001):
    got = jobs.top_layoff_employers(spark, sf001).collect()
    pdf = read_source(spark, sf001, "ww_claims").select("claim_id", "employer_before").toPandas().drop_duplicates(
        "claim_id")
    counts = pdf.dropna().groupby("employer_before").size().sort_values(ascending=False)
    assert len(got) == 20
    assert [r.claims for r in got] == list(counts.iloc[:20])
    for r in got:
        assert counts[r.employer_before] == r.claims


def test_mobility_clusters_are_consistent(spark, sf001):
    rows = jobs.employer_mobility_clusters(spark, sf001).collect()
    by_cluster = {}
    for r in rows:
        by_cluster.setdefault(r.cluster, []).append(r.employer_name)
    for cluster, names in by_cluster.items():
        assert cluster == min(names)
        assert all(r.cluster_size == len(by_cluster[r.cluster]) for r in rows if r.cluster == cluster)


def test_recommendations_beat_popularity_on_held_out_moves(spark, sf001):
    claims = collapse_copies(read_source(spark, sf001, "ww_claims"), "claim_id")
    employers = read_source(spark, sf001, "employer_data")
    train = claims.where(~F.col("claim_id").endswith("0"))
    test = claims.where(F.col("claim_id").endswith("0") & F.col("employer_after").isNotNull()
                        & (F.col("employer_after") != F.col("employer_before")))
    recs = mobility.employer_recommendations(train, test, employers, k=5)
    hits = recs.join(test.select("claim_id", F.col("employer_after").alias("employer_name")),
                     ["claim_id", "employer_name"]).count()
    popular = [r[0] for r in train.where(F.col("employer_after").isNotNull()).groupBy("employer_after").count()
               .orderBy(F.desc("count"), "employer_after").limit(5).collect()]
    baseline = test.where(F.col("employer_after").isin(popular)).count()
    assert recs.groupBy("claim_id").count().agg(F.max("count")).first()[0] <= 5
    assert hits >= baseline


def test_pseudonyms_are_stable_distinct_and_hide_the_number(spark, sf0001):
    df = jobs.pseudonymized_claims_extract(spark, sf0001, "made-up secret")
    claims = collapse_copies(read_source(spark, sf0001, "ww_claims"), "claim_id").select("claim_id", "bsn")
    pairs = pd.DataFrame(df.join(claims, "claim_id").select("bsn", "claimant_key").collect(),
                         columns=["bsn", "claimant_key"])
    known = pairs.dropna(subset=["bsn"])
    assert known.groupby("bsn")["claimant_key"].nunique().max() == 1
    assert known.groupby("claimant_key")["bsn"].nunique().max() == 1
    assert pairs[pairs["bsn"].isna()]["claimant_key"].isna().all()
    assert not any(b in k for b, k in zip(known["bsn"], known["claimant_key"]))
    assert not {"bsn", "age", "job_title", "municipality", "employer_before", "claim_reason"} & set(df.columns)


def test_monthly_caseload_has_no_gaps(spark, sf0001):
    months = [r.month for r in jobs.monthly_caseload(spark, sf0001).orderBy("month").collect()]
    for a, b in zip(months, months[1:]):
        assert (b.year * 12 + b.month) - (a.year * 12 + a.month) == 1


def test_data_dir_layout(data_dir):
    assert os.path.isdir(os.path.join(data_dir, "sf0.001"))


def test_pseudonyms_need_a_secret(spark, sf0001):
    with pytest.raises(ValueError):
        jobs.pseudonymized_claims_extract(spark, sf0001)


def test_nobody_is_suggested_the_employer_they_left(spark, sf0001):
    claims = spark.read.parquet(f"{sf0001}/ww_claims.parquet").select("claim_id", "employer_before").distinct()
    suggested = jobs.employer_recommendation(spark, sf0001).select("claim_id", "employer_name", "rank").collect()
    left = {r.claim_id: r.employer_before for r in claims.collect()}
    assert suggested and all(left[r.claim_id] != r.employer_name for r in suggested)
    assert {r["rank"] for r in suggested} == {1, 2, 3, 4, 5}


def test_a_second_run_keeps_the_first_result(spark, sf0001):
    first = jobs.claim_change_merge(spark, sf0001)
    rows = first.count()
    jobs.claims_gold_after_changes(spark, sf0001)
    assert first.count() == rows


def test_suggestions_equal_scoring_every_employer(spark):
    # Made-up moves; employer E0 hires most, and some claimants lack an employer or a sector.
    rng = random.Random(5)
    names = [f"E{i}" for i in range(12)]
    pick = lambda: names[min(int(rng.expovariate(0.3)), 11)]
    past = [(f"h{i}", pick(), rng.choice(["care", " Care", "it", None]), pick()) for i in range(300)]
    still = [(f"o{i}", rng.choice([*names, "new", None]), rng.choice(["CARE", "it", "law", None])) for i in range(60)]
    claims = "claim_id string, employer_before string, industry_sector string"
    register = spark.createDataFrame([(f"id{n}", n, "x") for n in names], "employer_id string, employer_name string, industry_sector string")
    got = mobility.employer_recommendations(
        spark.createDataFrame(past, claims + ", employer_after string"), spark.createDataFrame(still, claims), register, k=3, prior_weight=0.5)

    clean = lambda s: (s or "").strip().upper()
    moves = [(b, clean(s), a) for _, b, s, a in past if a != b]
    w, v = (0.5 * len(moves) / len({m[i] for m in moves}) for i in (0, 1))
    expected = {}
    for claim, left, sector in still:
        def score(e):
            of_sector, of_employer = [m[2] for m in moves if m[1] == clean(sector)], [m[2] for m in moves if m[0] == left]
            like = (of_sector.count(e) + v * sum(m[2] == e for m in moves) / len(moves)) / (len(of_sector) + v)
            return (of_employer.count(e) + w * like) / (len(of_employer) + w)
        expected[claim] = sorted((score(e) for e in {m[2] for m in moves} - {left}), reverse=True)[:3]
    found = {}
    for r in got.orderBy("claim_id", "rank").collect():
        found.setdefault(r.claim_id, []).append(r.score)
    assert found.keys() == expected.keys()
    assert all(found[c] == pytest.approx(expected[c]) for c in expected)


def test_suggestions_are_the_same_in_many_small_tasks(spark, monkeypatch):
    moves = [(f"C{i}", f"E{i % 7}", f"E{i * i % 11}", f"S{i % 3}") for i in range(80)]
    claims = spark.createDataFrame(moves, "claim_id string, employer_before string, employer_after string, industry_sector string")
    employers = spark.createDataFrame([("1", "E1", "S1")], "employer_id string, employer_name string, industry_sector string")
    suggested = lambda: mobility.employer_recommendations(claims, claims, employers, k=2)
    rows = lambda df: sorted(map(str, df.collect()))
    whole = rows(suggested())
    monkeypatch.setattr(mobility, "TASK_CANDIDATES", 10)
    split = suggested()
    assert "REPARTITION_BY_NUM" in split._jdf.queryExecution().executedPlan().toString()
    assert rows(split) == whole
