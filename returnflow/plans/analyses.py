"""Further claim and benefit analyses built on the same column vocabulary.

Most take the claims with repeated rows collapsed (one row per claim id) and
are a single grouped aggregation; none gathers a group's rows in one place
except through Spark's own bounded aggregation buffers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnflow.functions.columns import (
    actual_claim_duration_weeks,
    age_group,
    education_by_code,
    mean2,
    month_diff,
    norm,
    parse_flag,
    rate_pct,
    salary_bracket,
    total_benefit_amount,
)
from returnflow.operators.shape import collapse_copies


def _weeks() -> Column:
    return actual_claim_duration_weeks(
        F.col("claim_start_date"), F.col("claim_end_date"), F.col("benefit_duration_weeks")
    )


def _total() -> Column:
    return total_benefit_amount(F.col("benefit_duration_weeks"), F.col("benefit_amount_weekly"))


def _dbl(c: Column) -> Column:
    return c.cast(T.DoubleType())


# ---------------------------------------------------------------- dates and durations

def month_diff_modes(benefits: DataFrame) -> DataFrame:
    """Whole months between start and end under all four meanings, per distinct pair."""
    pairs = benefits.select("start_date", "end_date").where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    ).distinct()
    s, e = F.col("start_date"), F.col("end_date")
    return pairs.select(
        "start_date", "end_date",
        *[month_diff(s, e, m).cast(T.IntegerType()).alias(m) for m in ("boundary", "elapsed", "days30", "days30_44")],
    )


def benefit_duration_gap(benefits: DataFrame) -> DataFrame:
    """Per raw benefit type: months between the dates against reported months."""
    rows = benefits.where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & F.col("duration_months").isNotNull()
    ).withColumn("_actual", month_diff(F.col("start_date"), F.col("end_date")))
    mismatched = F.count_if(F.col("_actual") != F.col("duration_months"))
    total = F.count(F.lit(1))
    return rows.groupBy("benefit_type").agg(
        total.cast(T.LongType()).alias("periods"),
        _dbl(mean2(F.col("_actual"))).alias("avg_actual_months"),
        _dbl(mean2(F.col("duration_months"))).alias("avg_reported_months"),
        mismatched.cast(T.LongType()).alias("mismatched"),
        _dbl(rate_pct(mismatched, total)).alias("mismatch_pct"),
        F.count_if(F.col("end_date") < F.col("start_date")).cast(T.LongType()).alias("reversed_periods"),
    )


def duration_by_salary_bracket(claims: DataFrame) -> DataFrame:
    """Actual against entitled weeks per salary bracket, and the salary-weeks correlation."""
    rows = claims.select(
        salary_bracket(F.col("salary_before_unemployment")).alias("salary_bracket"),
        _weeks().alias("_weeks"),
        F.col("benefit_duration_weeks").alias("_entitled"),
        F.col("salary_before_unemployment").alias("_salary"),
    )
    gap = F.when(F.col("_weeks").isNotNull() & F.col("_entitled").isNotNull(), F.col("_weeks") - F.col("_entitled"))
    return rows.groupBy("salary_bracket").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("claims"),
        _dbl(mean2(F.col("_weeks"))).alias("avg_actual_weeks"),
        _dbl(mean2(F.col("_entitled"))).alias("avg_entitled_weeks"),
        _dbl(mean2(gap)).alias("avg_gap_weeks"),
        F.corr(_dbl(F.col("_salary")), _dbl(F.col("_weeks"))).alias("salary_weeks_corr"),
    )


def claims_started_by_month(claims: DataFrame) -> DataFrame:
    """Claim inflow per calendar month of the start date."""
    rows = claims.where(F.col("claim_start_date").isNotNull())
    started = F.count(F.lit(1))
    found = F.count_if(F.col("job_found_date").isNotNull())
    return rows.groupBy(F.trunc("claim_start_date", "month").alias("month")).agg(
        started.cast(T.LongType()).alias("claims_started"),
        found.cast(T.LongType()).alias("jobs_found"),
        _dbl(rate_pct(found, started)).alias("success_rate_pct"),
        _dbl(mean2(F.col("benefit_duration_weeks"))).alias("avg_entitled_weeks"),
        F.sum(_total()).cast(T.DecimalType(38, 2)).alias("committed_benefit"),
        F.count_if(F.col("claim_end_date").isNull()).cast(T.LongType()).alias("still_open"),
    )


def monthly_caseload(claims: DataFrame) -> DataFrame:
    """Claims active, started and ended per calendar month, months without claims included.

    A claim is active from the month it starts through the month it ends.
    Rather than testing every claim against every month, each claim adds +1
    at its start month and -1 after its end month; a running sum over the
    (small) month calendar gives the active count.
    """
    rows = claims.where(F.col("claim_start_date").isNotNull()).select(
        F.trunc("claim_start_date", "month").alias("_start_m"),
        F.trunc("claim_end_date", "month").alias("_end_m"),
        (F.col("claim_end_date").isNull() | (F.col("claim_end_date") >= F.col("claim_start_date"))).alias("_valid"),
        F.col("claim_end_date").isNotNull().alias("_has_end"),
    )
    bounds = rows.agg(
        F.min("_start_m").alias("_lo"), F.greatest(F.max("_start_m"), F.max("_end_m")).alias("_hi")
    )
    calendar = bounds.select(
        F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    events = rows.select(
        F.explode(F.array(
            F.struct(F.col("_start_m").alias("month"),
                     F.when(F.col("_valid"), 1).otherwise(0).alias("delta"),
                     F.lit(1).alias("started"), F.lit(0).alias("ended")),
            F.struct(F.add_months(F.col("_end_m"), 1).alias("month"),
                     F.when(F.col("_valid") & F.col("_has_end"), -1).otherwise(0).alias("delta"),
                     F.lit(0).alias("started"), F.lit(0).alias("ended")),
            F.struct(F.col("_end_m").alias("month"), F.lit(0).alias("delta"), F.lit(0).alias("started"),
                     F.when(F.col("_valid") & F.col("_has_end"), 1).otherwise(0).alias("ended")),
        )).alias("e")
    ).where(F.col("e.month").isNotNull())
    per_month = events.groupBy(F.col("e.month").alias("month")).agg(
        F.sum("e.delta").alias("delta"), F.sum("e.started").alias("started"), F.sum("e.ended").alias("ended")
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = calendar.join(per_month, "month", "left").na.fill(0, ["delta", "started", "ended"])
    return joined.select(
        "month",
        F.sum("delta").over(running).cast(T.LongType()).alias("active"),
        F.col("started").cast(T.LongType()).alias("started"),
        F.col("ended").cast(T.LongType()).alias("ended"),
    )


def seasonal_claim_pattern(claims: DataFrame) -> DataFrame:
    """Claims, job finding and days to a job per calendar month of the year, all years pooled."""
    rows = claims.where(F.col("claim_start_date").isNotNull()).withColumn(
        "_days", F.datediff("job_found_date", "claim_start_date")
    )
    n = F.count(F.lit(1))
    found = F.count_if(F.col("job_found_date").isNotNull())
    grouped = rows.groupBy(F.month("claim_start_date").alias("month_of_year")).agg(
        n.cast(T.LongType()).alias("claims"),
        F.count_distinct(F.year("claim_start_date")).cast(T.LongType()).alias("years_seen"),
        _dbl(rate_pct(found, n)).alias("success_rate_pct"),
        _dbl(mean2(F.when(F.col("_days") >= 0, F.col("_days")))).alias("avg_days_to_job"),
    )
    return grouped.select(
        "month_of_year", "claims", "years_seen",
        (F.col("claims") / F.col("years_seen")).alias("avg_claims_per_year"),
        "success_rate_pct", "avg_days_to_job",
    )


def time_to_reemployment(claims: DataFrame) -> DataFrame:
    """Days from claim start to a new job per province: mean, lower median, share within 90 days.

    The lower median is ``percentile_disc(0.5)``, exact; its buffer holds one
    entry per distinct day count, which the calendar bounds.
    """
    rows = claims.where(F.col("job_found_date").isNotNull() & F.col("claim_start_date").isNotNull()).select(
        norm(F.col("province")).alias("province"),
        F.datediff("job_found_date", "claim_start_date").alias("days"),
    )
    ok = F.col("days") >= 0
    reemployed = F.count_if(ok)
    within = F.count_if(ok & (F.col("days") <= 90))
    return rows.groupBy("province").agg(
        reemployed.cast(T.LongType()).alias("reemployed"),
        _dbl(mean2(F.when(ok, F.col("days")))).alias("mean_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY CASE WHEN days >= 0 THEN days END)")
        .cast(T.IntegerType()).alias("median_days"),
        _dbl(rate_pct(within, reemployed)).alias("within_90_pct"),
        F.count_if(F.col("days") < 0).cast(T.LongType()).alias("job_before_start"),
    )


def repeat_claimants(claims: DataFrame) -> DataFrame:
    """Citizens with two or more claims: count, span, sectors, outcomes, cost."""
    rows = claims.where(F.col("bsn").isNotNull())
    grouped = rows.groupBy("bsn").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("claims"),
        F.min("claim_start_date").alias("first_start"),
        F.max("claim_start_date").alias("last_start"),
        F.count_distinct(norm(F.col("industry_sector"))).cast(T.LongType()).alias("distinct_sectors"),
        F.count_if(F.col("job_found_date").isNotNull()).cast(T.LongType()).alias("jobs_found"),
        F.sum(_total()).cast(T.DecimalType(38, 2)).alias("total_benefit"),
    )
    return grouped.where(F.col("claims") >= 2).select(
        "bsn", "claims", "first_start", "last_start",
        F.datediff("last_start", "first_start").alias("span_days"),
        "distinct_sectors", "jobs_found", "total_benefit",
    )


# ---------------------------------------------------------------- geography

def approx_unique_claimants_by_province(claims: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact claim rows and a HyperLogLog++ estimate of distinct citizens per province.

    The sketch is a fixed-size buffer per group merged across tasks, so the
    cost does not grow with the number of distinct citizens; ``relative_sd``
    0.01 keeps estimates well inside 5%.
    """
    return claims.groupBy(norm(F.col("province")).alias("province")).agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("claims"),
        F.approx_count_distinct("bsn", rsd=relative_sd).cast(T.LongType()).alias("approx_claimants"),
    )


def weeks_quantiles_by_province(claims: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of weeks on benefit per province.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank
    error about 1/``accuracy`` of the group size) and returns observed values.
    """
    rows = claims.select(norm(F.col("province")).alias("province"), _weeks().alias("weeks")).where(
        F.col("weeks").isNotNull()
    )
    grouped = rows.groupBy("province").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("n"),
        F.percentile_approx("weeks", [0.5, 0.9], accuracy).alias("_q"),
    )
    return grouped.select(
        "province", "n", _dbl(F.col("_q")[0]).alias("p50_weeks"), _dbl(F.col("_q")[1]).alias("p90_weeks")
    )


def municipality_rollup(claims: DataFrame) -> DataFrame:
    """Claims, success and participation per municipality, province subtotal and grand total."""
    rows = claims.select(
        norm(F.col("province")).alias("province"),
        norm(F.col("municipality")).alias("municipality"),
        F.col("job_found_date").isNotNull().alias("_found"),
        (parse_flag(F.col("reintegration_program"), bilingual=True) == 1).alias("_program"),
    )
    n = F.count(F.lit(1))
    ok = F.count_if(F.col("_found"))
    prog = F.count_if(F.col("_program"))
    grouped = rows.rollup("province", "municipality").agg(
        n.alias("claims"), ok.alias("successful"), rate_pct(ok, n).alias("_rate"), rate_pct(prog, n).alias("_part"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "municipality").when(F.col("_gid") == 1, "province").otherwise("total")
    return grouped.select(
        level.alias("level"), "province", "municipality",
        F.col("claims").cast(T.LongType()), F.col("successful").cast(T.LongType()),
        _dbl(F.col("_rate")).alias("success_rate_pct"), _dbl(F.col("_part")).alias("participation_pct"),
    )


def regional_success_variance(by_province: DataFrame) -> DataFrame:
    """Spread, variance and weighted rate of the provincial success rates (named provinces only)."""
    rows = by_province.where(F.col("province").isNotNull())
    rate = _dbl(F.col("success_rate_pct"))
    return rows.agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("provinces"),
        F.min(rate).alias("min_rate"),
        F.max(rate).alias("max_rate"),
        _dbl(F.max("success_rate_pct") - F.min("success_rate_pct")).alias("spread"),
        _dbl(F.avg("success_rate_pct")).alias("mean_rate"),
        F.var_samp(rate).alias("var_rate"),
        F.stddev_samp(rate).alias("stddev_rate"),
        _dbl(rate_pct(F.sum("successful_reintegrations"), F.sum("total_count"))).alias("weighted_rate"),
    )


def small_cell_suppression(claims: DataFrame, k: int = 10) -> DataFrame:
    """Counts and rates by province, age group and gender; cells under ``k`` claims are suppressed."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    rows = claims.select(
        norm(F.col("province")).alias("province"), age_group(F.col("age")).alias("age_group"),
        norm(F.col("gender")).alias("gender"), F.col("job_found_date").isNotNull().alias("_found"),
    )
    n = F.count(F.lit(1))
    ok = F.count_if(F.col("_found"))
    grouped = rows.groupBy("province", "age_group", "gender").agg(
        n.alias("_n"), ok.alias("_ok"), rate_pct(ok, n).alias("_rate")
    )
    show = F.col("_n") >= k
    return grouped.select(
        "province", "age_group", "gender",
        F.when(show, F.col("_n")).cast(T.LongType()).alias("claims"),
        F.when(show, F.col("_ok")).cast(T.LongType()).alias("successful"),
        F.when(show, _dbl(F.col("_rate"))).alias("success_rate_pct"),
        (~show).alias("suppressed"),
    )


# ---------------------------------------------------------------- employers and moves

def sector_flows(claims: DataFrame, employers: DataFrame) -> DataFrame:
    """Moves from the lost job's sector to the new employer's sector."""
    new = employers.select(F.col("employer_name").alias("_name"), F.col("industry_sector").alias("_to"))
    moves = claims.join(new, claims["employer_after"] == new["_name"], "inner").select(
        norm(F.col("industry_sector")).alias("from_sector"), norm(F.col("_to")).alias("to_sector")
    )
    grouped = moves.groupBy("from_sector", "to_sector").agg(F.count(F.lit(1)).cast(T.LongType()).alias("moves"))
    per_from = Window.partitionBy("from_sector")
    return grouped.select(
        "from_sector", "to_sector", "moves",
        F.coalesce(F.col("from_sector") == F.col("to_sector"), F.lit(False)).alias("same_sector"),
        _dbl(rate_pct(F.col("moves"), F.sum("moves").over(per_from))).alias("share_of_from_pct"),
    )


def top_layoff_employers(claims: DataFrame, employers: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` previous employers named by most claims, with their register match."""
    n = F.count(F.lit(1))
    ok = F.count_if(F.col("job_found_date").isNotNull())
    per_name = claims.where(F.col("employer_before").isNotNull()).groupBy("employer_before").agg(
        n.cast(T.LongType()).alias("claims"), ok.cast(T.LongType()).alias("successful"),
        _dbl(rate_pct(ok, n)).alias("success_rate_pct"),
    )
    top = per_name.orderBy(F.desc("claims"), F.asc("employer_before")).limit(k)
    register = employers.where(F.col("employer_name").isNotNull()).groupBy(
        F.col("employer_name").alias("employer_before")
    ).agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("matched_employers"),
        F.min("kvk_number").alias("_kvk"), F.min("employee_count").alias("_size"),
    )
    joined = top.join(register, "employer_before", "left")
    single = F.col("matched_employers") == 1
    return joined.select(
        "employer_before", "claims", "successful", "success_rate_pct",
        F.coalesce("matched_employers", F.lit(0).cast(T.LongType())).alias("matched_employers"),
        F.when(single, F.col("_kvk")).alias("kvk_number"),
        F.when(single, F.col("_size")).cast(T.IntegerType()).alias("employee_count"),
    ).orderBy(F.desc("claims"), F.asc("employer_before"))


# ---------------------------------------------------------------- publication

def pseudonymized_claims_extract(claims: DataFrame, secret: str) -> DataFrame:
    """A claim extract without direct identifiers.

    ``claimant_key`` is a keyed SHA-256 of the citizen number: stable for
    equal numbers, distinct for different ones, and not reversible without
    ``secret``.  A digest that happens to contain its own 9-digit number is
    hashed once more.
    """
    digest = F.sha2(F.concat(F.lit(secret), F.lit("|"), F.col("bsn")), 256)
    key = F.when(F.instr(digest, F.col("bsn")) > 0, F.sha2(F.concat(digest, F.col("bsn")), 256)).otherwise(digest)
    return claims.select(
        "claim_id",
        F.when(F.col("bsn").isNotNull(), key).alias("claimant_key"),
        age_group(F.col("age")).alias("age_group"),
        norm(F.col("gender")).alias("gender"),
        education_by_code(F.col("education_level")).alias("education_level_standardized"),
        norm(F.col("province")).alias("province"),
        norm(F.col("industry_sector")).alias("industry_sector"),
        F.trunc("claim_start_date", "month").alias("claim_start_month"),
        F.col("job_found_date").isNotNull().cast(T.IntegerType()).alias("job_found"),
        _dbl(_weeks()).alias("actual_claim_duration_weeks"),
        _total().alias("total_benefit_amount"),
    )


def economic_indicator_correlation(claims: DataFrame, figures: DataFrame) -> DataFrame:
    """Correlate provincial job finding with the province's economy that month.

    Claims count in the month they start.  A province's output and vacancies
    are the sums over its districts, its inflation their mean.  One row per
    indicator: the province-months that have both, and the Pearson correlation
    of the share of claims that led to a job with the indicator, overall and
    within provinces (each centred on its own mean, so that differences
    between provinces do not drive the result).
    """
    outcomes = claims.where(F.col("claim_start_date").isNotNull()).groupBy(
        norm(F.col("province")).alias("province"), F.trunc("claim_start_date", "month").alias("month")
    ).agg((F.count("job_found_date") / F.count(F.lit(1))).alias("success_rate"))
    economy = collapse_copies(figures, "figure_id").groupBy(
        norm(F.col("province")).alias("province"), F.trunc("period", "month").alias("month")
    ).agg(
        _dbl(F.sum("regional_output")).alias("regional_output"),
        _dbl(F.avg("inflation_pct")).alias("inflation_pct"),
        _dbl(F.sum("job_vacancies")).alias("job_vacancies"),
    )
    cells = outcomes.join(economy, ["province", "month"]).select(
        "province", "success_rate",
        F.inline(F.array(*[
            F.struct(F.lit(i).alias("indicator"), F.col(i).alias("value"))
            for i in ("regional_output", "inflation_pct", "job_vacancies")
        ])),
    ).where("value is not null")
    own = Window.partitionBy("indicator", "province")
    centred = cells.withColumns({
        f"{c}_c": F.col(c) - F.avg(c).over(own) for c in ("success_rate", "value")
    })
    return centred.groupBy("indicator").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("province_months"),
        F.corr("success_rate", "value").alias("correlation"),
        F.corr("success_rate_c", "value_c").alias("within_province_correlation"),
    )
