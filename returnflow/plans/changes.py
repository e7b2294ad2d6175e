"""Claim change feed: merge into the current claims table, audit delays."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnflow.functions.columns import rate_pct, utc_date
from returnflow.operators.changes import apply_changes, latest_changes, op_kind
from returnflow.operators.shape import collapse_copies
from returnflow.sources.tables import CLAIM_COLUMNS

CLAIM_NAMES = [n for n, _ in CLAIM_COLUMNS]
CHANGE_ORDER = ["changed_at", "change_id"]


def current_claims(claims: DataFrame, changes: DataFrame) -> DataFrame:
    """The claims table with the change feed applied (upserts and deletes).

    Repeated claim rows collapse to one; the deciding change per claim is the
    latest by change time, then change id, whatever the arrival order.
    """
    base = collapse_copies(claims.select(CLAIM_NAMES), "claim_id")
    latest = latest_changes(changes, "claim_id", CHANGE_ORDER, CLAIM_NAMES)
    return apply_changes(base, latest, "claim_id", CLAIM_NAMES)


def late_change_audit(changes: DataFrame, allowed_delay: timedelta = timedelta(days=1)) -> DataFrame:
    """Per UTC day of change: changes, those later than ``allowed_delay``,
    their share and the longest delay in whole seconds."""
    allowed_micros = int(allowed_delay.total_seconds() * 1_000_000)
    once = collapse_copies(changes.select("change_id", "changed_at", "received_at"), "change_id")
    delay = F.unix_micros("received_at") - F.unix_micros("changed_at")
    per_day = once.withColumn("_delay", delay).groupBy(utc_date(F.col("changed_at")).alias("change_date")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("_delay") > allowed_micros).alias("late_changes"),
        F.max("_delay").alias("_max_delay"),
    )
    return per_day.select(
        "change_date",
        F.col("changes").cast(T.LongType()),
        F.col("late_changes").cast(T.LongType()),
        rate_pct(F.col("late_changes"), F.col("changes")).cast(T.DoubleType()).alias("late_pct"),
        # Whole seconds, truncated: the remainder is removed first, so the
        # division is exact.
        ((F.col("_max_delay") - F.col("_max_delay") % 1_000_000) / 1_000_000).cast(T.LongType())
        .alias("max_delay_seconds"),
    )


def daily_change_counts(changes: DataFrame) -> DataFrame:
    """Distinct changes and claims per UTC day of change and kind of operation."""
    return changes.groupBy(
        utc_date(F.col("changed_at")).alias("change_date"), op_kind(F.col("op")).alias("op_kind")
    ).agg(
        F.count_distinct("change_id").cast(T.LongType()).alias("changes"),
        F.count_distinct("claim_id").cast(T.LongType()).alias("claims"),
    )
