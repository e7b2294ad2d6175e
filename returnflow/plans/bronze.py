"""Bronze layer: land each source as a table with lineage columns.

Bronze keeps every delivered row (repeats included) and every value as
delivered; only the claim and employer tables get typed columns and a parsed
yes/no flag.  Each builder is a pure projection, so it never shuffles.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnflow.functions.columns import parse_flag, run_timestamp


def with_lineage(df: DataFrame, source_system: str, as_of: datetime | None = None) -> DataFrame:
    """Append ``_loaded_at`` (the run time, pinned by ``as_of``) and ``_source_system``."""
    return df.withColumns(
        {"_loaded_at": run_timestamp(as_of), "_source_system": F.lit(source_system)}
    )


def bronze_personal_client(raw: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Clients: ``id`` becomes ``client_id``; seven columns pass through."""
    df = raw.select(
        F.col("id").alias("client_id"),
        "age",
        "gender",
        "education_level",
        "region",
        "industry",
        "years_experience",
        "last_employer",
    )
    return with_lineage(df, "personal_client_data_seed", as_of)


def bronze_benefit_data(raw: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Benefit periods: eight columns pass through; the transition flag stays text."""
    df = raw.select(
        "client_id",
        "benefit_type",
        "start_date",
        "end_date",
        "duration_months",
        "transition_to_work",
        "benefit_amount",
        "region",
    )
    return with_lineage(df, "benefit_data_seed", as_of)


def bronze_ww_claims(raw: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Claims: ``bsn`` becomes ``citizen_service_number`` (text, leading zeros
    kept); the program flag is parsed with the bilingual reader."""
    df = raw.select(
        "claim_id",
        F.col("bsn").cast("string").alias("citizen_service_number"),
        F.col("age").cast("int").alias("age"),
        "gender",
        "education_level",
        "municipality",
        "province",
        "industry_sector",
        "job_title",
        F.col("salary_before_unemployment").cast("decimal(10,2)").alias("salary_before_unemployment"),
        "employer_before",
        "employer_after",
        F.col("claim_start_date").cast("date").alias("claim_start_date"),
        F.col("claim_end_date").cast("date").alias("claim_end_date"),
        F.col("benefit_duration_weeks").cast("int").alias("benefit_duration_weeks"),
        F.col("benefit_amount_weekly").cast("decimal(8,2)").alias("benefit_amount_weekly"),
        "claim_reason",
        parse_flag(F.col("reintegration_program"), bilingual=True).alias("reintegration_program"),
        F.col("job_found_date").cast("date").alias("job_found_date"),
    )
    return with_lineage(df, "ww_claims_seed", as_of)


def bronze_employer_data(raw: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Employers: integer counts, the partnership flag parsed bilingually."""
    df = raw.select(
        "employer_id",
        "employer_name",
        F.col("kvk_number").cast("string").alias("kvk_number"),
        "industry_sector",
        "province",
        "municipality",
        F.col("employee_count").cast("int").alias("employee_count"),
        F.col("annual_layoffs_2024").cast("int").alias("annual_layoffs_2024"),
        parse_flag(F.col("reintegration_partnerships"), bilingual=True).alias("reintegration_partnerships"),
    )
    return with_lineage(df, "employer_data_seed", as_of)
