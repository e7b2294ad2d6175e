"""Claimant counts per place with noise that hides whether any one citizen is included."""

from __future__ import annotations

import random
import uuid
from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnflow.functions.columns import norm
from returnflow.sources.tables import read_table, table_path, write_table

LEDGER = "privacy_ledger"
SPENT = "publication string, epsilon decimal(20,10), published_at timestamp"


class BudgetSpent(RuntimeError):
    """The total privacy budget does not allow another publication."""


def _happens(exponent: Fraction, source: random.Random) -> bool:
    """True with probability exp(-exponent), exactly."""
    while exponent > 1:
        if not _happens(Fraction(1), source):
            return False
        exponent -= 1
    tries = 1
    while source.randrange(exponent.denominator * tries) < exponent.numerator:
        tries += 1
    return tries % 2 == 1


def noise(epsilon: Fraction, source: random.Random) -> int:
    """A whole number n with probability proportional to exp(-epsilon * |n|).

    Drawn from whole random numbers alone: rounding in floating-point noise can
    give the exact count away.
    """
    ups, downs = 0, 0
    while _happens(epsilon, source):
        ups += 1
    while _happens(epsilon, source):
        downs += 1
    return ups - downs


def claimants_per_place(claims: DataFrame, places: DataFrame) -> DataFrame:
    """Exact claimants of every public place, each citizen at the place of the latest claim only."""
    place = [norm(F.col(name)).alias(name) for name in ("province", "municipality")]
    public = places.select(*place).dropna().distinct()
    latest = F.max(F.struct("claim_start_date", "claim_id", *place)).alias("latest")
    living = claims.where("bsn is not null").groupBy("bsn").agg(latest).groupBy("latest.province", "latest.municipality").agg(F.count("*").alias("claimants"))
    return public.join(living, ["province", "municipality"], "left").fillna(0, ["claimants"])


def spend(spark: SparkSession, out_root: str, epsilon: Fraction, budget: Fraction) -> None:
    """Record ``epsilon`` in the ledger under ``out_root``; refuse if the total would exceed ``budget``.

    The entry comes before the check and stays either way, so publications at the
    same moment, or a crash, can never overspend.  A refusal that the ledger
    already shows to be due writes nothing.
    """
    def total() -> Fraction:
        return Fraction(read_table(spark, out_root, LEDGER).agg(F.coalesce(F.sum("epsilon"), F.lit(0))).first()[0])

    ledger = table_path(out_root, LEDGER)
    spark.createDataFrame([], SPENT).write.mode("append").parquet(ledger)
    if total() + epsilon > budget:
        raise BudgetSpent(f"epsilon {float(epsilon)} is more than what is left of the budget of {float(budget)}")
    entry = spark.range(1).select(
        F.lit(uuid.uuid4().hex).alias("publication"), F.lit(Decimal(epsilon.numerator) / epsilon.denominator).cast("decimal(20,10)").alias("epsilon"), F.current_timestamp().alias("published_at")
    )
    entry.write.mode("append").parquet(ledger)
    if total() > budget:
        raise BudgetSpent("another publication spent the rest of the budget at the same moment")


def publish_counts(claims: DataFrame, places: DataFrame, out_root: str, epsilon: float = 1.0, budget: float = 1.0) -> DataFrame:
    """Store and return noisy claimant counts per municipality, province and country.

    A citizen changes one municipality's count by one, so noise there hides each
    citizen; provinces and the country are sums of what is published and add up.
    The noise is drawn once and stored: a second draw would give more away, and is
    a publication of its own, charged to the ledger.
    """
    spark, share = claims.sparkSession, round(Fraction(str(epsilon)), 6)
    if share <= 0:
        raise ValueError("epsilon must be above 0 in its first six decimals")
    spend(spark, out_root, share, Fraction(str(budget)))

    def blur(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source = random.SystemRandom()
        for rows in batches:
            yield rows.assign(claimants=[n + noise(share, source) for n in rows["claimants"]])

    exact = claimants_per_place(claims, places)
    write_table(exact.mapInPandas(blur, exact.schema), out_root, "noisy_municipalities")
    level = F.element_at(F.array(*map(F.lit, ("municipality", "province", "country"))), F.when(F.grouping("province") == 1, 3).otherwise(1 + F.grouping("municipality")))
    published = read_table(spark, out_root, "noisy_municipalities").rollup("province", "municipality").agg(
        level.alias("level"), F.coalesce(F.sum("claimants"), F.lit(0)).alias("claimants")
    )
    write_table(published.select("level", "province", "municipality", "claimants"), out_root, "private_claimant_counts")
    return read_table(spark, out_root, "private_claimant_counts")
