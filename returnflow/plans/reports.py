"""Reports: ranked, relabelled and rounded views of the claim analyses.

Reports take the exact (decimal) analysis frames of ``claims_gold`` and round
half up only here, so a 6-place mean rounds to 1 or 0 places without
floating-point error.  Every report ends in one small global sort; the inputs
are per-group results, never claim rows, except for ``top_benefit_claims``,
which is a top-k (each task keeps its k best rows before one merge).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnflow.functions.columns import flag_label, mean2, rate_pct, round_half_up
from returnflow.operators.aggregates import above_average, min_group_size, top_k
from returnflow.operators.shape import decimals_as_double
from returnflow.plans.claims_gold import GOLD_ANALYTICS_TYPES, claim_analyses
from returnflow.sources.tables import table_path


def provincial_success(by_province: DataFrame) -> DataFrame:
    """Provinces by success rate: claims, successes, weeks (1 place), mean total benefit (0 places)."""
    return by_province.select(
        "province",
        F.col("total_count").alias("total_ww_claims"),
        "successful_reintegrations",
        F.col("success_rate_pct").alias("reintegration_success_rate"),
        round_half_up(F.col("avg_claim_duration_weeks"), 1).alias("avg_weeks_on_benefits"),
        round_half_up(F.col("avg_total_benefit"), 0).alias("avg_total_benefit_euros"),
    ).orderBy(F.desc_nulls_last("reintegration_success_rate"), F.asc_nulls_last("province"))


def industry_recovery(by_industry: DataFrame) -> DataFrame:
    """Sectors by claims, then success rate: weeks (1 place) and previous salary (0 places)."""
    return by_industry.select(
        "industry_sector",
        F.col("total_count").alias("total_layoffs"),
        "successful_reintegrations",
        F.col("success_rate_pct").alias("reintegration_rate"),
        round_half_up(F.col("avg_claim_duration_weeks"), 1).alias("avg_benefit_weeks"),
        round_half_up(F.col("avg_salary"), 0).alias("avg_previous_salary_euros"),
    ).orderBy(F.desc("total_layoffs"), F.desc_nulls_last("reintegration_rate"), F.asc_nulls_last("industry_sector"))


def education_impact(by_demographics: DataFrame, min_count: int = 2) -> DataFrame:
    """Success by education within age group and gender, for groups of at least ``min_count``."""
    return min_group_size(by_demographics, "total_count", min_count).select(
        F.col("education_level_standardized").alias("education_level"),
        "age_group",
        "gender",
        F.col("total_count").alias("total_claimants"),
        F.col("success_rate_pct").alias("employment_success_rate"),
        round_half_up(F.col("avg_claim_duration_weeks"), 1).alias("avg_benefit_weeks"),
    ).orderBy(F.asc_nulls_last("education_level"), F.desc_nulls_last("employment_success_rate"),
              F.asc_nulls_last("age_group"), F.asc_nulls_last("gender"))


def employer_impact(by_employer: DataFrame) -> DataFrame:
    """Success by previous-employer size band and sector, with weeks and partnership claims."""
    return by_employer.select(
        F.col("employer_size_category").alias("company_size_category"),
        F.col("industry_sector").alias("industry"),
        "total_layoffs",
        F.col("success_rate_pct").alias("reintegration_success_rate"),
        round_half_up(F.col("avg_claim_duration_weeks"), 1).alias("avg_benefit_weeks"),
        "employers_with_partnerships",
    ).orderBy(F.desc_nulls_last("reintegration_success_rate"), F.asc_nulls_last("company_size_category"),
              F.asc_nulls_last("industry"))


def claim_reason_impact(by_reason: DataFrame) -> DataFrame:
    """Claim reasons by success rate, with weeks and mean total benefit."""
    return by_reason.select(
        F.col("claim_reason").alias("unemployment_reason"),
        F.col("total_count").alias("total_claims"),
        "successful_reintegrations",
        F.col("success_rate_pct").alias("reintegration_success_rate"),
        round_half_up(F.col("avg_claim_duration_weeks"), 1).alias("avg_benefit_weeks"),
        round_half_up(F.col("avg_total_benefit"), 0).alias("avg_total_benefit_euros"),
    ).orderBy(F.desc_nulls_last("reintegration_success_rate"), F.asc_nulls_last("unemployment_reason"))


def program_effectiveness(by_program: DataFrame) -> DataFrame:
    """Program participants against non-participants, by success rate."""
    return by_program.select(
        "program_participation",
        F.col("total_count").alias("total_claimants"),
        F.col("successful_reintegrations").alias("found_employment"),
        F.col("success_rate_pct").alias("employment_success_rate"),
        round_half_up(F.col("avg_claim_duration_weeks"), 1).alias("avg_claim_duration_weeks"),
    ).orderBy(F.desc_nulls_last("employment_success_rate"), F.asc("program_participation"))


def top_benefit_claims(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` silver claim rows with the largest unrounded total benefit.

    Ties at the cut go to the lowest ``claim_id``; NULL totals come last.
    """
    top = top_k(silver, k, F.desc_nulls_last("total_benefit_amount"), F.asc_nulls_last("claim_id"))
    return top.select(
        "claim_id",
        "age",
        "gender",
        "education_level_standardized",
        "province",
        "industry_sector",
        "salary_before_unemployment",
        round_half_up(F.col("total_benefit_amount"), 0).alias("total_benefit_euros"),
        round_half_up(F.col("actual_claim_duration_weeks"), 1).alias("actual_weeks_on_benefit"),
        flag_label(F.col("job_found")).alias("found_new_job"),
        flag_label(F.col("reintegration_success")).alias("successful_reintegration"),
        "employer_size_category",
        flag_label(F.col("employer_has_reintegration")).alias("employer_partnership"),
        F.col("total_benefit_amount").alias("_total"),
    ).orderBy(F.desc_nulls_last("_total"), F.asc_nulls_last("claim_id")).drop("_total")


def above_average_provinces(by_province: DataFrame) -> DataFrame:
    """Provinces whose rounded rate is strictly above the plain mean of all
    provincial rates (each province weighs the same)."""
    return above_average(by_province, "success_rate_pct").select(
        "province",
        F.col("total_count").alias("total_claims"),
        F.col("success_rate_pct").alias("success_rate"),
        round_half_up(F.col("gap"), 1).alias("performance_vs_average"),
        round_half_up(F.col("avg_claim_duration_weeks"), 1).alias("avg_weeks_on_benefits"),
    ).orderBy(F.desc("performance_vs_average"), F.asc_nulls_last("province"))


def province_industry_cross(silver: DataFrame, min_count: int = 2) -> DataFrame:
    """Province x sector groups of at least ``min_count`` claim rows; the rate has one place."""
    total = F.count(F.lit(1))
    successes = F.count_if(F.col("job_found") == 1)
    grouped = silver.groupBy("province", "industry_sector").agg(
        total.alias("total_claims"),
        successes.alias("successful_reintegrations"),
        rate_pct(successes, total, 1).alias("success_rate_pct"),
        round_half_up(mean2(F.col("actual_claim_duration_weeks")), 1).alias("avg_benefit_weeks"),
        round_half_up(mean2(F.col("salary_before_unemployment")), 0).alias("avg_previous_salary"),
    )
    return min_group_size(grouped, "total_claims", min_count).orderBy(
        F.asc_nulls_last("province"), F.desc("success_rate_pct"), F.asc_nulls_last("industry_sector")
    )


def provincial_overview(by_province: DataFrame) -> DataFrame:
    """Provinces by success rate with unrounded mean weeks."""
    return by_province.select(
        "province",
        F.col("total_count").alias("total_claims"),
        "successful_reintegrations",
        "success_rate_pct",
        "avg_claim_duration_weeks",
    ).orderBy(F.desc_nulls_last("success_rate_pct"), F.asc_nulls_last("province"))


def industry_overview(by_industry: DataFrame) -> DataFrame:
    """Sectors by number of claims, with rate and unrounded mean weeks."""
    return by_industry.select(
        F.col("industry_sector").alias("industry"),
        F.col("total_count").alias("layoffs"),
        F.col("success_rate_pct").alias("reintegration_rate"),
        "avg_claim_duration_weeks",
    ).orderBy(F.desc("layoffs"), F.asc_nulls_last("industry"))


def education_overview(by_demographics: DataFrame) -> DataFrame:
    """Success by education, age group and gender for every group, by rate."""
    return by_demographics.select(
        F.col("education_level_standardized").alias("education_level"),
        "age_group",
        "gender",
        "success_rate_pct",
        "total_count",
    ).orderBy(F.desc_nulls_last("success_rate_pct"), F.asc_nulls_last("education_level"),
              F.asc_nulls_last("age_group"), F.asc_nulls_last("gender"))


def employer_overview(by_employer: DataFrame) -> DataFrame:
    """Size band and sector by success rate, with partnership claims."""
    return by_employer.select(
        F.col("employer_size_category").alias("company_size"),
        F.col("industry_sector").alias("industry"),
        "total_layoffs",
        "success_rate_pct",
        "employers_with_partnerships",
    ).orderBy(F.desc_nulls_last("success_rate_pct"), F.asc_nulls_last("company_size"), F.asc_nulls_last("industry"))


def select_analysis(gold: DataFrame, analysis_type: str) -> DataFrame:
    """One analysis of the stored stacked claims table, as its report takes it.

    Dimensions and metrics get their own names back.  Stored rates and means
    have at most six decimal places, so a decimal holds them exactly again.
    """
    analysis = next(a for a in claim_analyses() if a.name == analysis_type)
    dimensions = [F.col(f"dimension_{i + 1}").alias(key) for i, key in enumerate(analysis.keys)]
    metrics = [
        (F.col(stored).cast("decimal(30,6)") if GOLD_ANALYTICS_TYPES[stored] == T.DoubleType() else F.col(stored)).alias(name)
        for stored, name in analysis.metrics.items()
    ]
    return gold.where(F.col("analysis_type") == analysis_type).select(*dimensions, *metrics)


# Per report: its analysis, how it is made, and which of its columns hold the
# three dimensions, the count, the rate and the weeks.
PACK = {
    "provincial_success": ("provincial", provincial_success, [
        "province", None, None, "total_ww_claims", "reintegration_success_rate", "avg_weeks_on_benefits"]),
    "industry_recovery": ("industry", industry_recovery, [
        "industry_sector", None, None, "total_layoffs", "reintegration_rate", "avg_benefit_weeks"]),
    "education_impact": ("demographics", education_impact, [
        "age_group", "gender", "education_level", "total_claimants", "employment_success_rate", "avg_benefit_weeks"]),
    "employer_impact": ("employer_characteristics", employer_impact, [
        "company_size_category", "industry", None, "total_layoffs", "reintegration_success_rate", "avg_benefit_weeks"]),
    "claim_reason_impact": ("claim_reasons", claim_reason_impact, [
        "unemployment_reason", None, None, "total_claims", "reintegration_success_rate", "avg_benefit_weeks"]),
    "program_effectiveness": ("reintegration_programs", program_effectiveness, [
        "program_participation", None, None, "total_claimants", "employment_success_rate", "avg_claim_duration_weeks"]),
    "above_average_provinces": ("provincial", above_average_provinces, [
        "province", None, None, "total_claims", "success_rate", "avg_weeks_on_benefits"]),
}
PACK_COLUMNS = ["dimension_1", "dimension_2", "dimension_3", "total_count", "success_rate_pct", "avg_weeks"]


def published_reports(gold: DataFrame, out_root: str, database: str = "default") -> DataFrame:
    """Store each report of PACK as a named table and return all their rows.

    Reports read ``gold`` alone.  Each table lies under ``out_root`` and takes
    the place of an earlier one of its name in ``database``.
    """
    spark = gold.sparkSession
    parts = []
    for name, (analysis_type, report, columns) in PACK.items():
        analysis = select_analysis(gold, analysis_type)
        if report is employer_impact:
            analysis = analysis.withColumnRenamed("total_count", "total_layoffs")
        table = f"{database}.{name}"
        decimals_as_double(report(analysis)).write.mode("overwrite").format("parquet").option(
            "path", table_path(out_root, name)).saveAsTable(table)
        parts.append(spark.table(table).select(
            F.lit(name).alias("report"),
            *[(F.col(c) if c else F.lit(None).cast("string")).alias(to) for c, to in zip(columns, PACK_COLUMNS)],
        ))
    return reduce(DataFrame.unionByName, parts)
