"""Data-quality checks: declared column constraints and source audits.

Checks report problems; they never drop or fix rows.  Every check is an
aggregation: not-null checks for a table share one scan (one ``count_if`` per
column, unpivoted afterwards), and uniqueness checks are one grouped count
each, so the cost is a handful of scans however many checks there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnflow.functions.columns import (
    EDUCATION_CODES,
    FLAG_FALSE,
    FLAG_FALSE_DUTCH,
    FLAG_TRUE,
    FLAG_TRUE_DUTCH,
    parse_flag,
    strip_pad,
)

# The declared constraints of the layer tables: table -> (unique columns, not-null columns).
DECLARED_CHECKS: dict[str, tuple[list[str], list[str]]] = {
    "bronze_personal_client": (
        ["client_id"],
        ["client_id", "age", "gender", "region", "_loaded_at", "_source_system"],
    ),
    "bronze_benefit_data": (
        [],
        ["client_id", "benefit_type", "start_date", "benefit_amount", "_loaded_at", "_source_system"],
    ),
    "silver_demographics_benefit": (
        ["client_id"],
        ["client_id", "age", "education_level_standardized", "region", "benefit_type", "age_group",
         "experience_level"],
    ),
    "gold_benefit_analysis": (
        [],
        ["analysis_type", "dimension_1", "total_recipients", "successful_transitions", "_calculated_at"],
    ),
    "bronze_ww_claims": (
        ["claim_id"],
        ["claim_id", "citizen_service_number", "age", "gender", "education_level", "municipality", "province",
         "claim_start_date", "benefit_duration_weeks", "benefit_amount_weekly", "_loaded_at", "_source_system"],
    ),
    "bronze_employer_data": (
        ["employer_id"],
        ["employer_id", "employer_name", "kvk_number", "industry_sector", "province", "employee_count",
         "annual_layoffs_2024", "_loaded_at"],
    ),
    "silver_claims_analysis": (
        ["claim_id"],
        ["claim_id", "citizen_service_number", "age", "education_level_standardized", "province", "job_found",
         "age_group", "salary_bracket", "total_benefit_amount"],
    ),
    "gold_analytics": (
        [],
        ["analysis_type", "dimension_1", "total_count", "successful_reintegrations", "success_rate_pct",
         "_calculated_at"],
    ),
}


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Repeated non-NULL values of ``column`` with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .where(F.col("count") > 1)
    )


def _not_null_failures(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns]))
        .alias("r")
    )
    return stacked.select(
        F.lit(table).alias("table_name"), "r.column_name", F.lit("not_null").alias("check"),
        F.col("r.failures").cast(T.LongType()).alias("failures"),
    )


def _unique_failures(table: str, df: DataFrame, column: str) -> DataFrame:
    return check_unique(df, column).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit("unique").alias("check"),
        F.col("failures").cast(T.LongType()).alias("failures"),
    )


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Run every declared check on the given tables: one row per check with
    ``table_name``, ``column_name``, ``check``, ``failures`` and ``passed``."""
    parts = []
    for table, (unique, not_null) in DECLARED_CHECKS.items():
        if table not in tables:
            continue
        df = tables[table]
        if not_null:
            parts.append(_not_null_failures(table, df, not_null))
        for column in unique:
            parts.append(_unique_failures(table, df, column))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("failures") == 0)


# ---------------------------------------------------------------- source audits

def _row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's values: equal rows have equal digests, and others do not.

    Each value is written after its length in bytes, so no two rows make the same text.
    """
    texts = [F.col(c).cast("string") for c in df.columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def rows_per_key(df: DataFrame, key: str) -> DataFrame:
    """Per non-NULL ``key``: ``occurrences``, and whether those rows are identical.

    Identity is tested as ``min == max`` over the digests of the group's rows, which
    a partial aggregation computes without gathering or shuffling whole rows.
    """
    rows = df.where(F.col(key).isNotNull()).select(key, _row_digest(df).alias("_row"))
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("occurrences"), (F.min("_row") == F.max("_row")).alias("identical_rows")
    )


def duplicate_keys(per_key: DataFrame, key: str, check_name: str) -> DataFrame:
    """The keys of ``rows_per_key`` that occur more than once."""
    return per_key.where(F.col("occurrences") > 1).select(
        F.lit(check_name).alias("check_name"),
        F.col(key).cast(T.StringType()).alias("key_value"),
        F.col("occurrences").cast(T.LongType()).alias("occurrences"),
        "identical_rows",
    )


def duplicate_key_report(clients: DataFrame, benefits: DataFrame, claims: DataFrame, employers: DataFrame) -> DataFrame:
    """Repeated values of every declared key, including the client-benefit join's client id.

    That join pairs each of a client's rows with each of its periods, so their
    counts multiply, and the pairs are identical when both sides are.
    """
    per_client, periods = rows_per_key(clients, "id"), rows_per_key(benefits, "client_id")
    joined = per_client.join(periods, per_client["id"] == periods["client_id"], "inner").select(
        "client_id",
        (per_client["occurrences"] * periods["occurrences"]).alias("occurrences"),
        (per_client["identical_rows"] & periods["identical_rows"]).alias("identical_rows"),
    )
    return reduce(DataFrame.unionByName, [
        duplicate_keys(per_client, "id", "personal_client_data.id"),
        duplicate_keys(rows_per_key(claims, "claim_id"), "claim_id", "ww_claims.claim_id"),
        duplicate_keys(rows_per_key(employers, "employer_id"), "employer_id", "employer_data.employer_id"),
        duplicate_keys(joined, "client_id", "client_benefit_join.client_id"),
    ])


# Source columns that must be present: table -> (row key, required columns).
REQUIRED_FIELDS: dict[str, tuple[str, list[str]]] = {
    "personal_client_data": ("id", ["age", "gender", "region"]),
    "benefit_data": ("client_id", ["client_id", "benefit_type", "start_date", "benefit_amount"]),
    "ww_claims": ("claim_id", ["bsn", "age", "gender", "education_level", "municipality", "province",
                               "claim_start_date", "benefit_duration_weeks", "benefit_amount_weekly"]),
    "employer_data": ("employer_id", ["employer_name", "kvk_number", "industry_sector", "province",
                                      "employee_count", "annual_layoffs_2024"]),
}


def required_field_violations(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per source row and required column that is NULL (blank text counts as present)."""
    parts = []
    for table, (key, required) in REQUIRED_FIELDS.items():
        df = sources[table]
        missing = F.filter(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]), lambda x: x.isNotNull()
        )
        parts.append(
            df.select(F.col(key).cast(T.StringType()).alias("row_key"), F.explode(missing).alias("column_name"))
            .select(F.lit(table).alias("table_name"), "row_key", "column_name")
        )
    return reduce(DataFrame.unionByName, parts)


def _reference_check(name: str, refs: DataFrame, ref_col: str, targets: DataFrame, target_col: str) -> DataFrame:
    """Count references that match no target row, or two or more.

    Targets are first reduced to one row per key with its multiplicity, so
    the join never multiplies the referring rows.
    """
    per_key = targets.where(F.col(target_col).isNotNull()).groupBy(
        F.col(target_col).alias("_ref")).agg(F.count(F.lit(1)).alias("_matches"))
    checked = refs.select(F.col(ref_col).alias("_ref")).where(F.col("_ref").isNotNull())
    joined = checked.join(per_key, "_ref", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("_matches").isNull()).alias("orphans"),
        F.count_distinct(F.when(F.col("_matches").isNull(), F.col("_ref"))).alias("orphan_keys"),
        F.count_if(F.col("_matches") >= 2).alias("ambiguous"),
    ).select(F.lit(name).alias("check_name"), *[F.col(c).cast(T.LongType()).alias(c)
                                                 for c in ("checked", "orphans", "orphan_keys", "ambiguous")])


def referential_integrity_report(clients: DataFrame, benefits: DataFrame, claims: DataFrame,
                                 employers: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        _reference_check("benefit_client", benefits, "client_id", clients, "id"),
        _reference_check("claim_previous_employer", claims, "employer_before", employers, "employer_name"),
        _reference_check("claim_new_employer", claims, "employer_after", employers, "employer_name"),
    ])


def _accepted_check(name: str, df: DataFrame, column: str, accepted: Column) -> DataFrame:
    value = F.col(column)
    rejected = value.isNotNull() & ~accepted
    return df.agg(
        F.count(value).alias("checked"),
        F.count_if(rejected).alias("rejected"),
        F.count_distinct(F.when(rejected, value)).alias("rejected_values"),
    ).select(F.lit(name).alias("check_name"), *[F.col(c).cast(T.LongType()).alias(c)
                                                 for c in ("checked", "rejected", "rejected_values")])


def accepted_values_report(claims: DataFrame, employers: DataFrame, benefits: DataFrame) -> DataFrame:
    """Values outside the sets the mappings accept, per checked column."""
    codes = [code for code, _ in EDUCATION_CODES]
    bilingual = FLAG_TRUE + FLAG_TRUE_DUTCH + FLAG_FALSE + FLAG_FALSE_DUTCH
    strict = FLAG_TRUE + FLAG_FALSE

    def flag_ok(c: str, tokens: list[str]) -> Column:
        return F.lower(strip_pad(F.col(c))).isin(tokens)

    return reduce(DataFrame.unionByName, [
        _accepted_check("claim_education_code", claims, "education_level", F.upper(F.col("education_level")).isin(codes)),
        _accepted_check("claim_program_flag", claims, "reintegration_program", flag_ok("reintegration_program", bilingual)),
        _accepted_check("employer_partnership_flag", employers, "reintegration_partnerships",
                        flag_ok("reintegration_partnerships", bilingual)),
        _accepted_check("benefit_transition_flag", benefits, "transition_to_work", flag_ok("transition_to_work", strict)),
    ])


def flag_value_audit(claims: DataFrame, employers: DataFrame, benefits: DataFrame) -> DataFrame:
    """Every raw yes/no value of the three flag columns with its frequency and
    how the strict and bilingual readers parse it."""
    parts = []
    for source, df, column in (
        ("ww_claims.reintegration_program", claims, "reintegration_program"),
        ("employer_data.reintegration_partnerships", employers, "reintegration_partnerships"),
        ("benefit_data.transition_to_work", benefits, "transition_to_work"),
    ):
        counts = df.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).cast(T.LongType()).alias("rows"))
        parts.append(counts.select(
            F.lit(source).alias("source"), "raw_value", "rows",
            parse_flag(F.col("raw_value")).alias("strict_flag"),
            parse_flag(F.col("raw_value"), bilingual=True).alias("bilingual_flag"),
        ))
    return reduce(DataFrame.unionByName, parts)
