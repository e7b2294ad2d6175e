"""Whether reintegration programs help, among comparable claimants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnflow.plans.silver import claim_category_columns, claim_outcome_columns

OUTCOMES = ["job_found", "reintegration_success", "actual_claim_duration_weeks", "total_benefit_amount"]
GROUPS = ["age_group", "gender", "education_level_standardized"]


def program_effect_adjusted(claims: DataFrame) -> DataFrame:
    """Participants against non-participants per outcome, plain and adjusted.

    The adjusted difference compares claimants of equal age group, gender and
    education and weighs each group by its participants; groups with fewer than
    two claims on a side have no variance and are left out.  The standard error
    is that of the weighted sum of independent group differences.

    Claims are aggregated once for all outcomes; what follows works on one row
    per group.
    """
    categories, outcomes = claim_category_columns(), claim_outcome_columns()
    rows = claims.select(
        *[categories[g].alias(g) for g in GROUPS],
        *[outcomes[o].cast(T.DoubleType()).alias(o) for o in OUTCOMES],
        outcomes["reintegration_program"].alias("program"),
    ).where(F.col("program").isNotNull())
    measures = []
    for outcome in OUTCOMES:
        sides = []
        for side, flag in (("p", 1), ("q", 0)):
            value = F.when(F.col("program") == flag, F.col(outcome))
            sides += [F.count(value).alias(side), F.sum(value).alias(f"{side}_sum"), F.var_samp(value).alias(f"{side}_var")]
        measures.append(F.struct(*sides).alias(outcome))
    groups = rows.groupBy(*GROUPS).agg(*measures)

    results = []
    for outcome in OUTCOMES:
        p, q, p_sum, q_sum = (F.col(f"{outcome}.{name}") for name in ("p", "q", "p_sum", "q_sum"))
        both = (p >= 2) & (q >= 2)
        compared = F.sum(F.when(both, p))
        spread = F.col(f"{outcome}.p_var") / p + F.col(f"{outcome}.q_var") / q
        results.append(F.struct(
            F.lit(outcome).alias("outcome"),
            F.coalesce(F.sum(p), F.lit(0)).cast(T.LongType()).alias("participants"),
            F.coalesce(F.sum(q), F.lit(0)).cast(T.LongType()).alias("non_participants"),
            (F.try_divide(F.sum(p_sum), F.sum(p)) - F.try_divide(F.sum(q_sum), F.sum(q))).alias("crude_difference"),
            compared.cast(T.LongType()).alias("compared"),
            (F.sum(F.when(both, p * (p_sum / p - q_sum / q))) / compared).alias("adjusted_difference"),
            (F.sqrt(F.sum(F.when(both, p * p * spread))) / compared).alias("std_error"),
        ))
    return groups.agg(F.array(*results).alias("results")).select(F.inline("results"))
