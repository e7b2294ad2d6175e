"""Change-data-capture operators: latest change per key, and applying it.

The deciding change of a key is the one with the latest change time, ties
broken by the larger change id.  Taking a maximum is associative,
commutative and idempotent, so the result does not depend on arrival order,
batch boundaries or redeliveries; the same aggregate serves the batch merge
and the streaming job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnflow.functions.columns import strip_pad

UPSERT = "upsert"
DELETE = "delete"
OTHER = "other"

# Operation spellings, after trimming and upper-casing.
UPSERT_OPS = ["U", "UPDATE", "UPSERT"]
DELETE_OPS = ["D", "DELETE"]


def op_kind(op: Column) -> Column:
    """``upsert``, ``delete`` or ``other`` for a raw operation code."""
    v = F.upper(strip_pad(op))
    return F.when(v.isin(UPSERT_OPS), F.lit(UPSERT)).when(v.isin(DELETE_OPS), F.lit(DELETE)).otherwise(F.lit(OTHER))


def latest_changes(changes: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``key``: the change with the largest ``order`` tuple.

    Returns ``key``, the ``order`` columns, ``kind`` and the ``payload``
    columns.  Changes of kind ``other`` are ignored.
    """
    kinded = changes.withColumn("kind", op_kind(F.col("op"))).where(F.col("kind") != OTHER)
    best = F.max(F.struct(*[F.col(c) for c in order], F.col("kind"), *[F.col(c) for c in payload])).alias("_best")
    return kinded.groupBy(key).agg(best).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in order + ["kind"] + payload if c != key]
    )


def apply_changes(base: DataFrame, latest: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The base rows without a deciding change, plus every deciding upsert.

    ``base`` holds one row per key.  Keys decided by a delete disappear,
    including keys the base never had.
    """
    kept = base.join(latest.select(key), key, "left_anti").select(columns)
    upserts = latest.where(F.col("kind") == UPSERT).select(columns)
    return kept.unionByName(upserts)
