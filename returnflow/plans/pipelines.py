"""Layer builds: sources -> bronze -> silver -> gold, stored as tables.

Each layer reads the stored layer before it (never an in-memory DataFrame of
an earlier step), so a layer can be rebuilt alone, and each write replaces
the table's previous version.  Writing a layer also cuts the lineage: the
next layer's plan starts at a Parquet scan, and a lost executor re-reads
stored files instead of recomputing earlier layers.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnflow.plans import benefit_gold, bronze, claims_gold, silver
from returnflow.plans.quality import DECLARED_CHECKS, quality_report
from returnflow.sources.tables import read_csv_table, read_source, read_table, write_table

Reader = Callable[[SparkSession, str, str], DataFrame]

BRONZE_TABLES = ["bronze_personal_client", "bronze_benefit_data", "bronze_ww_claims", "bronze_employer_data"]
SILVER_TABLES = ["silver_demographics_benefit", "silver_claims_analysis"]
GOLD_TABLES = ["gold_benefit_analysis", "gold_analytics"]
LAYERS = {"bronze": BRONZE_TABLES, "silver": SILVER_TABLES, "gold": GOLD_TABLES}
ALL_TABLES = BRONZE_TABLES + SILVER_TABLES + GOLD_TABLES

BRONZE_SOURCES = {
    "bronze_personal_client": ("personal_client_data", bronze.bronze_personal_client),
    "bronze_benefit_data": ("benefit_data", bronze.bronze_benefit_data),
    "bronze_ww_claims": ("ww_claims", bronze.bronze_ww_claims),
    "bronze_employer_data": ("employer_data", bronze.bronze_employer_data),
}


# Tables of one layer do not depend on each other; their writes are submitted
# as concurrent Spark jobs from this many driver threads.
BUILD_THREADS = 4


def _run_concurrently(tasks: list[Callable[[], object]], threads: int = BUILD_THREADS) -> None:
    """Run independent table builds as concurrent Spark jobs; the first failure is raised."""
    if len(tasks) <= 1 or threads <= 1:
        for task in tasks:
            task()
        return
    with ThreadPoolExecutor(max_workers=min(threads, len(tasks))) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()


def build_bronze(spark: SparkSession, root: str, out_root: str, as_of: datetime,
                 tables: list[str] | None = None, threads: int = BUILD_THREADS, read: Reader = read_source) -> list[str]:
    """Land the sources under ``root``, read by ``read``, as bronze tables under ``out_root``."""
    names = tables or BRONZE_TABLES

    def build(name: str) -> Callable[[], object]:
        source, builder = BRONZE_SOURCES[name]
        return lambda: write_table(builder(read(spark, root, source), as_of), out_root, name)

    _run_concurrently([build(n) for n in names], threads)
    return names


def build_silver(spark: SparkSession, out_root: str, as_of: datetime, month_mode: str = "boundary",
                 tables: list[str] | None = None, threads: int = BUILD_THREADS) -> list[str]:
    """Build the silver tables from the stored bronze tables."""
    names = tables or SILVER_TABLES

    def benefits() -> None:
        df = silver.silver_demographics_benefit(
            read_table(spark, out_root, "bronze_personal_client"),
            read_table(spark, out_root, "bronze_benefit_data"),
            month_mode, as_of,
        )
        write_table(df, out_root, "silver_demographics_benefit")

    def claims() -> None:
        df = silver.silver_claims_analysis(
            read_table(spark, out_root, "bronze_ww_claims"),
            read_table(spark, out_root, "bronze_employer_data"),
            month_mode, as_of,
        )
        write_table(df, out_root, "silver_claims_analysis")

    tasks = {"silver_demographics_benefit": benefits, "silver_claims_analysis": claims}
    _run_concurrently([tasks[n] for n in names], threads)
    return names


def build_gold(spark: SparkSession, out_root: str, as_of: datetime, tables: list[str] | None = None,
               threads: int = BUILD_THREADS) -> list[str]:
    """Build the stacked gold tables from the stored silver tables."""
    names = tables or GOLD_TABLES

    def benefits() -> None:
        df = benefit_gold.gold_benefit_analysis(read_table(spark, out_root, "silver_demographics_benefit"), as_of)
        write_table(df, out_root, "gold_benefit_analysis")

    def claims() -> None:
        df = claims_gold.gold_analytics(read_table(spark, out_root, "silver_claims_analysis"), as_of)
        write_table(df, out_root, "gold_analytics")

    tasks = {"gold_benefit_analysis": benefits, "gold_analytics": claims}
    _run_concurrently([tasks[n] for n in names], threads)
    return names


def row_counts(spark: SparkSession, out_root: str, names: list[str]) -> DataFrame:
    """``table_name``, ``row_count`` of stored tables (Parquet footers answer the count)."""
    parts = [
        read_table(spark, out_root, n).agg(F.count(F.lit(1)).cast(T.LongType()).alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def refresh_layer(spark: SparkSession, root: str, out_root: str, layer: str, as_of: datetime,
                  month_mode: str = "boundary") -> DataFrame:
    """Rebuild one layer of both subject areas from the stored layer before it."""
    if layer == "bronze":
        names = build_bronze(spark, root, out_root, as_of)
    elif layer == "silver":
        names = build_silver(spark, out_root, as_of, month_mode)
    elif layer == "gold":
        names = build_gold(spark, out_root, as_of)
    else:
        raise ValueError(f"unknown layer {layer!r}; expected one of {sorted(LAYERS)}")
    return row_counts(spark, out_root, names)


def claims_pipeline(spark: SparkSession, root: str, out_root: str, as_of: datetime,
                    month_mode: str = "boundary") -> DataFrame:
    """Claims and employers from source to the stored stacked metrics table."""
    build_bronze(spark, root, out_root, as_of, ["bronze_ww_claims", "bronze_employer_data"])
    build_silver(spark, out_root, as_of, month_mode, ["silver_claims_analysis"])
    build_gold(spark, out_root, as_of, ["gold_analytics"])
    return read_table(spark, out_root, "gold_analytics")


def benefit_pipeline(spark: SparkSession, root: str, out_root: str, as_of: datetime,
                     month_mode: str = "boundary") -> DataFrame:
    """Clients and benefit periods from source to the stored stacked metrics table."""
    build_bronze(spark, root, out_root, as_of, ["bronze_personal_client", "bronze_benefit_data"])
    build_silver(spark, out_root, as_of, month_mode, ["silver_demographics_benefit"])
    build_gold(spark, out_root, as_of, ["gold_benefit_analysis"])
    return read_table(spark, out_root, "gold_benefit_analysis")


def csv_pipeline(spark: SparkSession, root: str, out_root: str, as_of: datetime, month_mode: str = "boundary") -> DataFrame:
    """Both builds from four folders of CSV files to the gold tables, returned as one summary.

    One row per row of either gold table: its analysis, dimensions, rows,
    successes, success rate and mean duration (weeks for claims, months for
    benefits).
    """
    build_bronze(spark, root, out_root, as_of, read=read_csv_table)
    build_silver(spark, out_root, as_of, month_mode)
    build_gold(spark, out_root, as_of)
    measures = {
        "gold_analytics": ["total_count", "successful_reintegrations", "success_rate_pct", "avg_claim_duration_weeks"],
        "gold_benefit_analysis": ["total_recipients", "successful_transitions", "transition_success_rate_pct", "avg_duration_months"],
    }
    names = ["total_count", "successes", "success_rate_pct", "avg_duration"]
    return reduce(DataFrame.unionByName, [
        read_table(spark, out_root, table).select(
            F.lit(table).alias("gold_table"), "analysis_type", "dimension_1", "dimension_2", "dimension_3",
            *(F.col(c).alias(name) for c, name in zip(columns, names)),
        )
        for table, columns in measures.items()
    ])


def stored_quality_report(spark: SparkSession, out_root: str) -> DataFrame:
    """All declared checks over the stored layer tables."""
    return quality_report({name: read_table(spark, out_root, name) for name in DECLARED_CHECKS})


def full_refresh(spark: SparkSession, root: str, out_root: str, as_of: datetime,
                 month_mode: str = "boundary") -> DataFrame:
    """Rebuild every layer in dependency order, then run all checks.

    Returns one row per written table with its row count and the number of
    its declared checks that failed.  A failing check neither stops the run
    nor undoes a write: checks only read the stored tables.
    """
    build_bronze(spark, root, out_root, as_of)
    build_silver(spark, out_root, as_of, month_mode)
    build_gold(spark, out_root, as_of)
    checks = stored_quality_report(spark, out_root)
    failed = checks.groupBy("table_name").agg(
        F.count_if(F.col("failures") > 0).cast(T.LongType()).alias("failed_checks")
    )
    counts = row_counts(spark, out_root, ALL_TABLES)
    return counts.join(failed, "table_name", "left").select(
        "table_name", "row_count", F.coalesce("failed_checks", F.lit(0).cast(T.LongType())).alias("failed_checks")
    )
