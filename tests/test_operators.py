"""Operators against brute-force versions on small rows built here."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from returnflow.operators.changes import apply_changes, latest_changes
from returnflow.operators.graph import connected_components
from returnflow.operators.history import as_of_join, type2_versions
from returnflow.operators.stacking import grouping_id_of


def test_latest_change_wins_by_time_then_id(spark):
    t = dt.datetime
    changes = spark.createDataFrame(
        [
            (1, "U", t(2024, 1, 1), "a", "v1"),
            (2, "u ", t(2024, 1, 3), "a", "v3"),      # latest upsert
            (3, "D", t(2024, 1, 2), "a", None),      # older delete arrives late
            (4, "delete", t(2024, 2, 1), "b", None),  # deletes a claim
            (5, "UPSERT", t(2024, 1, 1), "b", "old"),  # older upsert cannot revive it
            (6, "X", t(2025, 1, 1), "c", "ignored"),  # unknown operation
            (7, "U", t(2024, 5, 5), "d", "tie-low"),
            (8, "U", t(2024, 5, 5), "d", "tie-high"),  # same time: larger id wins
            (8, "U", t(2024, 5, 5), "d", "tie-high"),  # redelivered copy
            (9, "U", t(2024, 6, 1), "new", "created"),  # a claim the base lacks
            (10, "D", t(2024, 6, 1), "gone", None),     # deleting an unknown claim
        ],
        "change_id long, op string, changed_at timestamp, claim_id string, value string",
    )
    base = spark.createDataFrame([("a", "v0"), ("b", "b0"), ("c", "c0"), ("d", "d0")], "claim_id string, value string")
    latest = latest_changes(changes, "claim_id", ["changed_at", "change_id"], ["claim_id", "value"])
    got = {r["claim_id"]: r["value"] for r in apply_changes(base, latest, "claim_id", ["claim_id", "value"]).collect()}
    assert got == {"a": "v3", "c": "c0", "d": "tie-high", "new": "created"}


def test_type2_versions_and_as_of_join_match_brute_force(spark):
    rng = random.Random(7)
    versions = []
    for client in range(1, 6):
        days = sorted(rng.sample(range(0, 400), rng.randint(1, 5)))
        for d in days:
            versions.append((client, dt.date(2022, 1, 1) + dt.timedelta(days=d), f"r{client}-{d}"))
    facts = []
    for client in range(0, 7):  # clients 0 and 6 have no versions
        for _ in range(4):
            d = rng.choice([None, rng.randint(-30, 450)])
            facts.append((client, None if d is None else dt.date(2022, 1, 1) + dt.timedelta(days=d), rng.random()))
    facts.append(facts[0])  # a repeated fact row stays a separate row
    vdf = spark.createDataFrame(versions, "client_id long, valid_from date, region string")
    fdf = spark.createDataFrame(facts, "client_id long, start_date date, amount double")

    hist = {(r.client_id, r.valid_from): (r.valid_to, r.is_current)
            for r in type2_versions(vdf, "client_id", "valid_from").collect()}
    for client, start, _ in versions:
        later = sorted(v[1] for v in versions if v[0] == client and v[1] > start)
        assert hist[(client, start)] == ((later[0], False) if later else (None, True))

    got = sorted((r.client_id, r.start_date or dt.date.min, r.amount, r.region)
                 for r in as_of_join(fdf, vdf, "client_id", "start_date", "valid_from", ["valid_from", "region"]).collect())
    expected = []
    for client, start, amount in facts:
        region = None
        if start is not None:
            cands = [v for v in versions if v[0] == client and v[1] <= start]
            region = max(cands, key=lambda v: v[1])[2] if cands else None
        expected.append((client, start or dt.date.min, amount, region))
    assert got == sorted(expected)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    names = [f"E{i:03d}" for i in range(120)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(90)]
    edges += [(f"C{i:03d}", f"C{i + 1:03d}") for i in range(40)]  # a long chain
    edges += [("Z1", "Z1"), ("Z2", None)]  # self-loop and missing end are not edges
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    expected = _union_find([(a, b) for a, b in edges if a and b and a != b])
    assert got == expected


def test_grouping_id_bits():
    keys = ["a", "b", "c"]
    assert grouping_id_of(keys, ("a", "b", "c")) == 0
    assert grouping_id_of(keys, ("a",)) == 3
    assert grouping_id_of(keys, ("b",)) == 5
    assert grouping_id_of(keys, ("b", "c")) == 4


def test_stacked_gold_equals_separate_analyses(spark, sf0001):
    from returnflow import jobs
    from returnflow.plans import claims_gold

    silver = jobs.claims_silver(spark, sf0001)
    gold = claims_gold.gold_analytics(silver).cache()
    prov = claims_gold.claims_by_province(silver)
    got = {(r.dimension_1, r.total_count, r.successful_reintegrations, r.success_rate_pct)
           for r in gold.where(F.col("analysis_type") == "provincial").collect()}
    expected = {(r.province, r.total_count, r.successful_reintegrations, float(r.success_rate_pct))
                for r in prov.collect()}
    assert got == expected
    silver_rows = silver.count()
    for analysis in ("provincial", "industry", "demographics", "claim_reasons"):
        total = gold.where(F.col("analysis_type") == analysis).agg(F.sum("total_count")).first()[0]
        assert total == silver_rows
    emp = claims_gold.claims_by_employer(silver)
    assert gold.where(F.col("analysis_type") == "employer_characteristics").count() == emp.count()


def test_sweeps_split_a_hot_entity_and_stay_exact(spark):
    from returnflow.operators.sweep import carry_forward, next_in_order

    rng = random.Random(11)
    rows = [(0, t, f"h{t}" if rng.random() < 0.01 else None) for t in range(3000)]  # one entity holds most rows
    rows += [(e, t, f"s{e}-{t}" if rng.random() < 0.3 else None) for e in range(1, 40) for t in range(20)]
    df = spark.createDataFrame(rows, "e int, t int, v string").repartition(5)  # row order no longer fixed
    carried = {(r.e, r.t): r.c for r in carry_forward(df, "e", [F.col("t")], "v", "c", partitions=6).collect()}
    following = next_in_order(df, "e", [F.col("t")], F.col("t"), "n", partitions=6)
    assert "hashpartitioning(e#" not in following._jdf.queryExecution().executedPlan().toString()  # no row per entity crosses partitions
    nxt = {(r.e, r.t): r.n for r in following.collect()}
    last, by_entity = {}, {}
    for e, t, v in sorted(rows):
        if v is not None:
            last[e] = v
        assert carried[(e, t)] == last.get(e)
        by_entity.setdefault(e, []).append(t)
    for e, ts in by_entity.items():
        for a, b in zip(ts, ts[1:] + [None]):
            assert nxt[(e, a)] == b
    unnamed = spark.createDataFrame([(None, 2), (None, None), (1, 3), (None, 5)], "e int, t int")
    assert sorted(map(tuple, next_in_order(unnamed, "e", [F.col("t")], F.col("t"), "n", partitions=1).collect()), key=str) == [
        (1, 3, None), (None, 2, 5), (None, 5, None), (None, None, 2)]
    assert next_in_order(df.where("e < 0"), "e", [F.col("t")], F.col("t"), "n", partitions=6).count() == 0


def test_union_of_separate_analyses_equals_one_pass_grouping_sets(spark, sf0001):
    from returnflow import jobs
    from returnflow.operators.stacking import union_analyses
    from returnflow.plans import benefit_gold

    silver = jobs.benefit_silver(spark, sf0001)
    dims = {"regional": ["region"], "benefit_type": ["benefit_type"],
            "demographics": ["age_group", "gender", "education_level_standardized"],
            "experience": ["experience_level", "industry"]}
    frames = {
        "regional": benefit_gold.benefits_by_region(silver),
        "benefit_type": benefit_gold.benefits_by_type(silver),
        "demographics": benefit_gold.benefits_by_demographics(silver),
        "experience": benefit_gold.benefits_by_experience(silver),
    }
    renamed = {}
    for label, frame in frames.items():
        cols = [F.col(d).cast("string").alias(f"dimension_{i + 1}") for i, d in enumerate(dims[label])]
        renamed[label] = frame.select(*cols, "total_recipients", "successful_transitions",
                                      F.col("transition_success_rate_pct").cast("double").alias("rate"))
    union = union_analyses(renamed)
    key = ["analysis_type", "dimension_1", "dimension_2", "dimension_3", "total_recipients",
           "successful_transitions", "rate"]
    for i in (2, 3):
        if f"dimension_{i}" not in union.columns:
            union = union.withColumn(f"dimension_{i}", F.lit(None).cast("string"))
    gold = benefit_gold.gold_benefit_analysis(silver).withColumnRenamed("transition_success_rate_pct", "rate")

    def rows(df):
        return sorted(tuple("" if v is None else str(v) for v in r) for r in df.select(key).collect())

    assert rows(union) == rows(gold)
