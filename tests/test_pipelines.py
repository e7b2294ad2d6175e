"""Layer builds, refreshes and declared checks over the smallest tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from returnflow import jobs
from returnflow.plans import pipelines
from returnflow.plans.quality import DECLARED_CHECKS
from returnflow.sources.tables import read_table


def _fresh_out() -> str:
    return tempfile.mkdtemp(prefix="returnflow-out-")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_full_refresh_writes_eight_tables_and_is_repeatable(spark, sf0001):
    out = _fresh_out()
    first = _rows(jobs.full_refresh_run(spark, sf0001, out_root=out))
    gold_first = _rows(read_table(spark, out, "gold_analytics"))
    second = _rows(jobs.full_refresh_run(spark, sf0001, out_root=out))
    assert first == second
    assert gold_first == _rows(read_table(spark, out, "gold_analytics"))
    assert {r[0] for r in first} == set(pipelines.ALL_TABLES)


def test_quality_report_has_every_declared_check(spark, sf0001):
    report = jobs.data_quality_report(spark, sf0001, out_root=_fresh_out())
    rows = report.collect()
    declared = sum(len(u) + len(n) for u, n in DECLARED_CHECKS.values())
    assert declared == 64 and len(rows) == 64
    by_key = {(r.table_name, r.column_name, r.check): r for r in rows}
    # Copies of claim rows are delivered, so the bronze claim key is repeated.
    assert not by_key[("bronze_ww_claims", "claim_id", "unique")].passed
    # A client with several benefit periods repeats in the benefit silver table.
    assert not by_key[("silver_demographics_benefit", "client_id", "unique")].passed
    assert by_key[("bronze_ww_claims", "claim_id", "not_null")].passed
    assert all(r.passed == (r.failures == 0) for r in rows)


def test_layer_by_layer_refresh_equals_the_builds(spark, sf0001):
    out_layers, out_builds = _fresh_out(), _fresh_out()
    for layer in ("bronze", "silver", "gold"):
        counts = {r.table_name: r.row_count for r in jobs.layer_refresh(spark, sf0001, layer, out_root=out_layers).collect()}
        assert set(counts) == set(pipelines.LAYERS[layer])
    jobs.claims_analytics_build(spark, sf0001, out_root=out_builds)
    jobs.benefit_analysis_build(spark, sf0001, out_root=out_builds)
    for name in ("gold_analytics", "gold_benefit_analysis", "silver_claims_analysis"):
        assert _rows(read_table(spark, out_layers, name)) == _rows(read_table(spark, out_builds, name))


def test_refreshing_one_layer_leaves_the_others(spark, sf0001):
    out = _fresh_out()
    jobs.layer_refresh(spark, sf0001, out_root=out)
    before = _rows(read_table(spark, out, "gold_analytics"))
    jobs.layer_refresh(spark, sf0001, "silver", out_root=out).collect()
    assert _rows(read_table(spark, out, "gold_analytics")) == before


def test_gold_reads_silver_once_and_runs_no_python(spark, sf0001):
    out = _fresh_out()
    jobs.claims_analytics_build(spark, sf0001, out_root=out)
    from returnflow.plans import claims_gold

    plan = claims_gold.gold_analytics(read_table(spark, out, "silver_claims_analysis"))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert text.count("FileScan parquet") == 1
    assert "Expand" in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_claims_is_a_top_k(spark, sf0001):
    df = jobs.top_benefit_claims(spark, sf0001)
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().executedPlan().toString()
    totals = [r.total_benefit_euros for r in df.collect()]
    assert len(totals) == 20 and totals == sorted(totals, reverse=True)


def test_repartitioning_changes_nothing(spark, sf0001):
    from returnflow.plans import claims_gold

    silver = jobs.claims_silver(spark, sf0001)
    a = _rows(claims_gold.claims_by_province(silver))
    b = _rows(claims_gold.claims_by_province(silver.repartition(7, F.col("claim_id"))))
    assert a == b


def test_hot_employer_join_is_split_when_not_broadcast(spark, sf001):
    """With the register too large to broadcast, the left join of claims to
    employers runs as a sort-merge join, and adaptive execution splits the
    partition of the employer named by about a tenth of all claims."""
    from returnflow.plans import claims_gold

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = claims_gold.claims_by_employer(jobs.claims_silver(spark, sf001))
        expected = _rows(df)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert "isSkewJoin=true" in plan or "skew=true" in plan
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert _rows(claims_gold.claims_by_employer(jobs.claims_silver(spark, sf001))) == expected


def test_empty_claims_give_empty_gold_and_equal_rates_give_no_above_average(spark, sf0001):
    from returnflow.plans import claims_gold, reports

    silver = jobs.claims_silver(spark, sf0001)
    assert claims_gold.gold_analytics(silver.limit(0)).count() == 0
    # Two provinces with the same rate: none is strictly above the mean.
    same = silver.where(F.col("province").isin("NOORDMARK", "ZUIDERHAVEN")).withColumn(
        "job_found", F.lit(1))
    by_province = claims_gold.claims_by_province(same)
    assert by_province.count() == 2
    assert reports.above_average_provinces(by_province).count() == 0


def test_month_meaning_is_a_parameter(spark, sf0001):
    weeks = {}
    for mode in ("boundary", "elapsed", "days30", "days30_44"):
        row = jobs.claims_by_program(spark, sf0001, month_mode=mode).agg(F.sum("avg_claim_duration_weeks")).first()
        weeks[mode] = row[0]
    # Whole elapsed months never exceed calendar-boundary months, so mean weeks cannot grow.
    assert weeks["elapsed"] <= weeks["boundary"] and weeks["days30_44"] <= weeks["days30"]
    assert len(set(weeks.values())) > 1


def test_layer_tables_answer_sql(spark, sf0001):
    """A dashboard query in plain Spark SQL over the stored gold table gives the report's rows."""
    from returnflow.sources.views import register_views

    out = _fresh_out()
    jobs.full_refresh_run(spark, sf0001, out_root=out).collect()
    names = register_views(spark, sf0001, out)
    assert "gold_analytics" in names and "ww_claims" in names
    sql = spark.sql("""
        SELECT dimension_1 AS province, total_count AS total_ww_claims, successful_reintegrations,
               success_rate_pct AS reintegration_success_rate
        FROM gold_analytics WHERE analysis_type = 'provincial'
    """)
    report = jobs.provincial_success(spark, sf0001).select(
        "province", "total_ww_claims", "successful_reintegrations", "reintegration_success_rate")
    assert _rows(sql) == _rows(report)
    assert spark.sql("SELECT count(*) FROM ww_claims").first()[0] == spark.read.parquet(
        f"{sf0001}/ww_claims.parquet").count()
