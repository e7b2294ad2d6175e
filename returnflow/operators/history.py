"""Slowly changing (type-2) history and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnflow.operators.sweep import carry_forward, next_in_order


def latest_per(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple, as a
    grouped maximum (partial aggregation, no window)."""
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in order + payload if c not in keys]
    )


def type2_versions(versions: DataFrame, entity: str, valid_from: str, partitions: int | None = None) -> DataFrame:
    """Add ``valid_to`` (the next version's start, NULL for the last) and
    ``is_current`` to one row per entity and start date.

    The next start comes from a range-partitioned sweep, so an entity with
    very many versions is spread over several tasks.
    """
    nxt = next_in_order(versions, entity, [F.col(valid_from)], F.col(valid_from), "valid_to", partitions)
    return nxt.withColumn("is_current", F.col("valid_to").isNull())


def as_of_join(facts: DataFrame, versions: DataFrame, entity: str, fact_date: str, valid_from: str,
               version_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Attach to each fact row the entity's version with the latest
    ``valid_from`` on or before ``fact_date``; NULLs when there is none.

    Facts and versions are stacked and swept once per entity in date order,
    carrying the last version seen forward (a range-partitioned sweep, so a
    very large entity is spread over several tasks).  Unlike a join on
    ``valid_from <= fact_date``, this never pairs a fact with every earlier
    version, so its cost stays linear in the rows.  Each fact row gives
    exactly one output row.
    """
    fact_cols = facts.columns
    version_struct = F.struct(*[F.col(c) for c in version_cols])
    fact_struct = F.struct(*[F.col(c) for c in fact_cols])
    v = versions.select(
        F.col(entity).alias("_entity"), F.col(valid_from).alias("_date"), F.lit(0).alias("_tag"),
        version_struct.alias("_version"), F.lit(None).alias("_fact"),
    )
    f = facts.select(
        F.col(entity).alias("_entity"), F.col(fact_date).alias("_date"), F.lit(1).alias("_tag"),
        F.lit(None).alias("_version"), fact_struct.alias("_fact"),
    )
    v = v.withColumn("_fact", F.col("_fact").cast(f.schema["_fact"].dataType))
    f = f.withColumn("_version", F.col("_version").cast(v.schema["_version"].dataType))
    stacked = v.unionByName(f)
    carried = carry_forward(stacked, "_entity", [F.col("_date"), F.col("_tag")], "_version",
                            "_current", partitions)
    matched = carried.where(F.col("_tag") == 1).withColumn(
        "_current", F.when(F.col("_date").isNotNull(), F.col("_current"))
    )
    return matched.select(
        *[F.col(f"_fact.{c}").alias(c) for c in fact_cols],
        *[F.col(f"_current.{c}").alias(c) for c in version_cols],
    )
