"""Client profile history (type 2) and point-in-time profile lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from returnflow.operators.history import as_of_join, latest_per, type2_versions

PROFILE_COLUMNS = ["region", "industry", "education_level", "years_experience", "last_employer"]
HISTORY_COLUMNS = ["client_id", "valid_from", "valid_to", "is_current", "update_id", "recorded_at"] + PROFILE_COLUMNS


def profile_versions(updates: DataFrame) -> DataFrame:
    """One version per client and effective date: the update recorded last
    (ties to the larger update id).  Redeliveries change nothing, since the
    choice is a maximum."""
    latest = latest_per(updates, ["client_id", "effective_date"], ["recorded_at", "update_id"], PROFILE_COLUMNS)
    return latest.withColumnRenamed("effective_date", "valid_from")


def client_profile_history(updates: DataFrame) -> DataFrame:
    """The type-2 history: versions with ``valid_to`` and ``is_current``."""
    return type2_versions(profile_versions(updates), "client_id", "valid_from").select(HISTORY_COLUMNS)


def benefit_profile_as_of(benefits: DataFrame, history: DataFrame) -> DataFrame:
    """Each benefit period with the client's profile valid on its start date."""
    facts = benefits.select("client_id", "benefit_type", "start_date", "end_date", "benefit_amount")
    return as_of_join(
        facts, history, "client_id", "start_date", "valid_from",
        ["valid_from", "region", "industry", "education_level", "years_experience"],
    )
