"""Field-level audit trail of the claims table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnflow.operators.changes import OTHER, UPSERT, op_kind
from returnflow.operators.shape import collapse_copies
from returnflow.operators.sweep import next_in_order
from returnflow.sources.tables import CLAIM_COLUMNS

FIELDS = [name for name, _ in CLAIM_COLUMNS if name != "claim_id"]


def claim_audit_trail(claims: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per applied change and column whose value it altered.

    A claim's changes follow each other by change time, then change id, after
    its row in ``claims`` (or nothing).  Values are compared as text, NULL
    equals NULL, and a claim that does not exist has only NULLs.

    Only keys are put in order, by a range-partitioned sweep, so a claim with
    very many changes spans several tasks.  Each state is then sent once to the
    change that follows it.
    """
    state = F.array(*[F.col(c).cast("string") for c in FIELDS])
    kind = op_kind(F.col("op"))
    # A key that is never NULL, so that a change without an id finds its state too.
    keyed = changes.withColumn("key", F.coalesce(F.col("change_id").cast("string"), F.lit("")))
    applied = collapse_copies(keyed, "key").where(kind != OTHER)
    after = applied.select("key", (kind == UPSERT).alias("exists"), F.when(kind == UPSERT, state).alias("state"))
    before = collapse_copies(claims, "claim_id").select("claim_id", F.lit(True).alias("exists"), state.alias("state"))

    following = F.struct("changed_at", "change_id", "key")
    moves = next_in_order(applied.select("claim_id", "changed_at", "change_id", "key"), "claim_id", [F.col("changed_at"), F.col("change_id")], following, "next")
    first = moves.groupBy("claim_id").agg(F.min(following).alias("next")).join(before, "claim_id", "left")
    later = moves.where("next is not null").join(after, "key")
    columns = ["claim_id", "next", "exists", "state"]
    old = first.select(columns).unionByName(later.select(columns))
    pairs = old.select(
        "claim_id", "next.*", F.coalesce("exists", F.lit(False)).alias("existed"), F.col("state").alias("old"),
    ).join(after, "key")

    value = lambda states, i: F.when(states.isNotNull(), F.element_at(states, i + 1))
    fields = F.array(*[
        F.struct(F.lit(name).alias("column_name"), value(F.col("old"), i).alias("old_value"), value(F.col("state"), i).alias("new_value"))
        for i, name in enumerate(FIELDS)
    ])
    altered = F.filter(fields, lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    action = F.when(~F.col("exists"), "delete").when(F.col("existed"), "update").otherwise("insert")
    return pairs.select("change_id", "claim_id", "changed_at", action.alias("action"), F.explode(altered).alias("field")).select(
        "change_id", "field.column_name", "claim_id", "changed_at", "action", "field.old_value", "field.new_value")


_TEXTS = ", ".join(f"{name}::VARCHAR" for name in FIELDS)

CLAIM_AUDIT_TRAIL = f"""
WITH feed AS (
  SELECT DISTINCT *, upper(trim(op, ' ' || chr(160))) AS o FROM ww_claim_changes
),
steps AS (
  SELECT claim_id, 0 AS step, NULL::TIMESTAMPTZ AS changed_at, NULL::BIGINT AS change_id, true AS present, [{_TEXTS}] AS v
  FROM (SELECT DISTINCT * FROM ww_claims)
  UNION ALL
  SELECT claim_id, 1, changed_at, change_id, o IN ('U', 'UPDATE', 'UPSERT'),
    CASE WHEN o IN ('U', 'UPDATE', 'UPSERT') THEN [{_TEXTS}] END
  FROM feed WHERE o IN ('U', 'UPDATE', 'UPSERT', 'D', 'DELETE')
),
pairs AS (
  SELECT *, lag(v) OVER w AS old, coalesce(lag(present) OVER w, false) AS was_present FROM steps
  WINDOW w AS (PARTITION BY claim_id ORDER BY step, changed_at NULLS FIRST, change_id NULLS FIRST)
),
columns_ AS (SELECT unnest({FIELDS}) AS column_name, unnest(range(1, {len(FIELDS) + 1})) AS i)
SELECT change_id, column_name, claim_id, changed_at,
  CASE WHEN NOT present THEN 'delete' WHEN was_present THEN 'update' ELSE 'insert' END AS action,
  old[i] AS old_value, v[i] AS new_value
FROM pairs, columns_ WHERE step = 1 AND old[i] IS DISTINCT FROM v[i]
"""
