"""Silver layer: clean, standardize, join and flag.

``silver_claims_analysis`` is one row per claim row and matching employer
rows; ``silver_demographics_benefit`` one row per client and benefit period.
Both keep bad rows and mark them with 0/1 quality flags.

The smaller building blocks (categories, outcomes, enrichments) are public
because several reports and checks need exactly one of them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnflow.functions.columns import (
    actual_claim_duration_weeks,
    actual_duration_months,
    age_group,
    differs,
    education_by_code,
    education_by_keyword,
    employer_size_category,
    experience_level,
    invalid_amount,
    job_found,
    last_updated,
    norm,
    parse_flag,
    questionable_age,
    reintegration_success,
    run_timestamp,
    salary_bracket,
    total_benefit_amount,
)
from returnflow.operators.enrich import (
    join_client_benefits,
    join_new_employer,
    join_previous_employer,
)

CLAIM_MAX_AGE = 67
CLIENT_MAX_AGE = 100


# ---------------------------------------------------------------- claims

def claim_category_columns(c=F.col) -> dict:
    """Standardized categorical columns of a claim row."""
    return {
        "gender": norm(c("gender")),
        "municipality": norm(c("municipality")),
        "province": norm(c("province")),
        "industry_sector": norm(c("industry_sector")),
        "claim_reason": norm(c("claim_reason")),
        "education_level_standardized": education_by_code(c("education_level")),
        "age_group": age_group(c("age")),
        "salary_bracket": salary_bracket(c("salary_before_unemployment")),
    }


def claim_outcome_columns(month_mode: str = "boundary", program_col: str = "reintegration_program", program_parsed: bool = False) -> dict:
    """Outcome, cost and quality columns of a claim row."""
    program = F.col(program_col) if program_parsed else parse_flag(F.col(program_col), bilingual=True)
    return {
        "job_found": job_found(F.col("job_found_date")),
        "reintegration_success": reintegration_success(F.col("job_found_date"), F.col("claim_end_date")),
        "actual_claim_duration_weeks": actual_claim_duration_weeks(
            F.col("claim_start_date"), F.col("claim_end_date"), F.col("benefit_duration_weeks"), month_mode
        ),
        "total_benefit_amount": total_benefit_amount(F.col("benefit_duration_weeks"), F.col("benefit_amount_weekly")),
        "reintegration_program": program,
        "invalid_benefit_amount": invalid_amount(F.col("benefit_amount_weekly")),
        "questionable_age": questionable_age(F.col("age"), CLAIM_MAX_AGE),
    }


def claim_categories(claims: DataFrame) -> DataFrame:
    """One row per claim row: normalized text, education label, age group, salary bracket."""
    cats = claim_category_columns()
    return claims.select(F.col("claim_id"), *[v.alias(k) for k, v in cats.items()])


def claim_outcomes(claims: DataFrame, month_mode: str = "boundary") -> DataFrame:
    """One row per claim row: job found, timeliness, weeks, total benefit, flags."""
    outs = claim_outcome_columns(month_mode)
    return claims.select(F.col("claim_id"), *[v.alias(k) for k, v in outs.items()])


def previous_employer_enrichment(claims: DataFrame, employers: DataFrame) -> DataFrame:
    """Claims with their previous employer's attributes, size band and mismatch flags.

    ``employers`` is the raw register: the partnership flag is parsed here.
    """
    e = employers.withColumn(
        "reintegration_partnerships", parse_flag(F.col("reintegration_partnerships"), bilingual=True)
    )
    joined = join_previous_employer(claims.select("claim_id", "employer_before", "municipality", "industry_sector"), e)
    return joined.select(
        "claim_id",
        "employer_before",
        "employer_kvk",
        "employer_industry",
        "employer_province",
        "employer_municipality",
        "employer_size",
        "annual_layoffs_2024",
        "employer_has_reintegration",
        employer_size_category(F.col("employer_size")).alias("employer_size_category"),
        differs(F.col("municipality"), F.col("employer_municipality")).alias("municipality_mismatch"),
        differs(F.col("industry_sector"), F.col("employer_industry")).alias("industry_mismatch"),
    )


def new_employer_enrichment(claims: DataFrame, employers: DataFrame) -> DataFrame:
    """Claims with the new employer's sector, province and size."""
    joined = join_new_employer(claims.select("claim_id", "employer_after"), employers)
    return joined.select(
        "claim_id", "employer_after", "new_employer_industry", "new_employer_province", "new_employer_size"
    )


SILVER_CLAIMS_COLUMNS = [
    "claim_id", "citizen_service_number", "age", "gender", "education_level_standardized",
    "municipality", "province", "industry_sector", "job_title", "salary_before_unemployment",
    "employer_before", "employer_after", "claim_start_date", "claim_end_date",
    "benefit_duration_weeks", "benefit_amount_weekly", "total_benefit_amount", "claim_reason",
    "reintegration_program", "job_found_date", "job_found", "reintegration_success",
    "actual_claim_duration_weeks", "employer_kvk", "employer_industry", "employer_province",
    "employer_size", "annual_layoffs_2024", "employer_has_reintegration",
    "new_employer_industry", "new_employer_province", "new_employer_size", "age_group",
    "salary_bracket", "employer_size_category", "municipality_mismatch", "industry_mismatch",
    "invalid_benefit_amount", "questionable_age", "_last_updated", "_processed_at",
]


def silver_claims_analysis(
    bronze_claims: DataFrame,
    bronze_employers: DataFrame,
    month_mode: str = "boundary",
    as_of: datetime | None = None,
) -> DataFrame:
    """The 41-column claim-level table from the bronze claims and employers.

    Two left joins by exact employer name (previous, then new employer),
    then one projection.  Mismatch flags compare raw values before the
    text columns are normalized.
    """
    claims = bronze_claims.withColumnRenamed("_loaded_at", "_claim_loaded_at").drop("_source_system")
    employers = bronze_employers.drop("_source_system")
    joined = join_new_employer(join_previous_employer(claims, employers), employers)
    cats = claim_category_columns()
    outs = claim_outcome_columns(month_mode, program_parsed=True)
    derived = {
        **{k: cats[k] for k in ("gender", "municipality", "province", "industry_sector", "claim_reason",
                                "education_level_standardized", "age_group", "salary_bracket")},
        **{k: outs[k] for k in ("job_found", "reintegration_success", "actual_claim_duration_weeks",
                                "total_benefit_amount", "invalid_benefit_amount", "questionable_age")},
        "employer_size_category": employer_size_category(F.col("employer_size")),
        "municipality_mismatch": differs(F.col("municipality"), F.col("employer_municipality")),
        "industry_mismatch": differs(F.col("industry_sector"), F.col("employer_industry")),
        "_last_updated": last_updated(F.col("_claim_loaded_at"), F.col("_prev_loaded_at")),
        "_processed_at": run_timestamp(as_of),
    }
    cols = [derived[name].alias(name) if name in derived else F.col(name) for name in SILVER_CLAIMS_COLUMNS]
    return joined.select(cols)


# ---------------------------------------------------------------- clients and benefits

def client_category_columns() -> dict:
    """Standardized demographic columns of a client row."""
    return {
        "gender": norm(F.col("gender")),
        "region": norm(F.col("region")),
        "industry": norm(F.col("industry")),
        "education_level_standardized": education_by_keyword(F.col("education_level")),
        "age_group": age_group(F.col("age")),
        "experience_level": experience_level(F.col("years_experience")),
    }


def client_categories(clients: DataFrame) -> DataFrame:
    """One row per client row (``id`` as ``client_id``) with standardized demographics."""
    cats = client_category_columns()
    key = "client_id" if "client_id" in clients.columns else "id"
    return clients.select(F.col(key).alias("client_id"), *[v.alias(k) for k, v in cats.items()])


def client_benefit_join(clients: DataFrame, benefits: DataFrame, month_mode: str = "boundary") -> DataFrame:
    """Every benefit period paired with its client, with duration and quality flags."""
    c = clients.withColumnRenamed("id", "client_id") if "id" in clients.columns else clients
    joined = join_client_benefits(c.select("client_id", "age", F.col("region")), benefits)
    return joined.select(
        "client_id",
        "benefit_type",
        "start_date",
        "end_date",
        actual_duration_months(F.col("start_date"), F.col("end_date"), F.col("duration_months"), month_mode)
        .alias("actual_duration_months"),
        F.col("duration_months").alias("reported_duration_months"),
        parse_flag(F.col("transition_to_work")).alias("transition_to_work"),
        "benefit_amount",
        differs(F.col("region"), F.col("benefit_region")).alias("region_mismatch"),
        invalid_amount(F.col("benefit_amount")).alias("invalid_benefit_amount"),
        questionable_age(F.col("age"), CLIENT_MAX_AGE).alias("questionable_age"),
    )


SILVER_BENEFIT_COLUMNS = [
    "client_id", "age", "gender", "education_level_standardized", "region", "industry",
    "years_experience", "last_employer", "benefit_type", "start_date", "end_date",
    "actual_duration_months", "reported_duration_months", "transition_to_work", "benefit_amount",
    "region_mismatch", "invalid_benefit_amount", "questionable_age", "age_group",
    "experience_level", "_last_updated", "_processed_at",
]


def silver_demographics_benefit(
    bronze_clients: DataFrame,
    bronze_benefits: DataFrame,
    month_mode: str = "boundary",
    as_of: datetime | None = None,
) -> DataFrame:
    """The 22-column benefit-level table: one inner join, one projection."""
    joined = join_client_benefits(bronze_clients, bronze_benefits)
    cats = client_category_columns()
    derived = {
        **cats,
        "actual_duration_months": actual_duration_months(
            F.col("start_date"), F.col("end_date"), F.col("duration_months"), month_mode
        ),
        "reported_duration_months": F.col("duration_months"),
        "transition_to_work": parse_flag(F.col("transition_to_work")),
        "region_mismatch": differs(F.col("region"), F.col("benefit_region")),
        "invalid_benefit_amount": invalid_amount(F.col("benefit_amount")),
        "questionable_age": questionable_age(F.col("age"), CLIENT_MAX_AGE),
        "_last_updated": last_updated(F.col("_loaded_at"), F.col("_benefit_loaded_at")),
        "_processed_at": run_timestamp(as_of),
    }
    cols = [derived[name].alias(name) if name in derived else F.col(name) for name in SILVER_BENEFIT_COLUMNS]
    return joined.select(cols)
