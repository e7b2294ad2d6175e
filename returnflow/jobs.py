"""Runnable jobs: each reads the source tables under ``root`` and returns a DataFrame.

Every job has the signature ``job(spark, root, **parameters)``.  ``root`` is
the folder holding the source tables as ``<name>.parquet``.  Jobs that write
tables take an ``out_root``; without one they use a folder under the
session's shared checkpoint folder (see ``returnflow.session``).

Lineage timestamps are pinned by ``as_of``; the default is a fixed instant so
that a rerun gives identical rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnflow.operators.shape import collapse_copies, decimals_as_double
from returnflow.plans import (
    analyses,
    anonymous_groups,
    audit,
    benefit_gold,
    bronze,
    careers,
    changes,
    claimant_sketches,
    claims_gold,
    curves,
    employer_names,
    inflow_forecast,
    labour_market,
    mobility,
    model,
    pipelines,
    private_counts,
    profiles,
    program_effect,
    quality,
    reports,
    silver,
    spells,
    surges,
)
from returnflow.session import work_dir
from returnflow.sources import csv_lines
from returnflow.sources.tables import read_source, read_table, write_table

DEFAULT_AS_OF = datetime(2026, 1, 1, 0, 0, 0, tzinfo=timezone.utc)


def _instant(value: datetime | str) -> datetime:
    """``as_of`` as a datetime; ISO text is accepted and read as UTC when it has no offset."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return value if value.tzinfo is not None else value.replace(tzinfo=timezone.utc)


# ---------------------------------------------------------------- shared inputs

def claims_silver(spark: SparkSession, root: str, month_mode: str = "boundary",
                  as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The claim-level silver table computed from the raw sources (not stored)."""
    as_of = _instant(as_of)
    claims = bronze.bronze_ww_claims(read_source(spark, root, "ww_claims"), as_of)
    employers = bronze.bronze_employer_data(read_source(spark, root, "employer_data"), as_of)
    return silver.silver_claims_analysis(claims, employers, month_mode, as_of)


def benefit_silver(spark: SparkSession, root: str, month_mode: str = "boundary",
                   as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The benefit-level silver table computed from the raw sources (not stored)."""
    as_of = _instant(as_of)
    clients = bronze.bronze_personal_client(read_source(spark, root, "personal_client_data"), as_of)
    benefits = bronze.bronze_benefit_data(read_source(spark, root, "benefit_data"), as_of)
    return silver.silver_demographics_benefit(clients, benefits, month_mode, as_of)


# ---------------------------------------------------------------- claim analyses

def claims_by_province(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Claims, success, timeliness, participation, weeks, cost and salary per province."""
    out = claims_gold.claims_by_province(claims_silver(spark, root, month_mode))
    return decimals_as_double(out, keep=("total_benefit", "min_total_benefit", "max_total_benefit"))


def claims_by_industry(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Claims, success, weeks, mean total benefit and salary per sector."""
    return decimals_as_double(claims_gold.claims_by_industry(claims_silver(spark, root, month_mode)))


def claims_by_demographics(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Claims, success, weeks and salary per age group, gender and education."""
    return decimals_as_double(claims_gold.claims_by_demographics(claims_silver(spark, root, month_mode)))


def claims_by_employer(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Claims, success, weeks, partnership claims and layoffs per employer size band and sector."""
    return decimals_as_double(claims_gold.claims_by_employer(claims_silver(spark, root, month_mode)))


def claims_by_reason(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Claims, success, weeks and mean total benefit per claim reason."""
    return decimals_as_double(claims_gold.claims_by_reason(claims_silver(spark, root, month_mode)))


def claims_by_program(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Success and weeks for program participants against non-participants."""
    return decimals_as_double(claims_gold.claims_by_program(claims_silver(spark, root, month_mode)))


# ---------------------------------------------------------------- benefit analyses

def benefits_by_region(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Recipients, transitions, duration and amounts per client region."""
    out = benefit_gold.benefits_by_region(benefit_silver(spark, root, month_mode))
    return decimals_as_double(out, keep=("total_benefit_amount", "min_benefit_amount", "max_benefit_amount"))


def benefits_by_type(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Recipients, transitions, duration and mean amount per benefit type."""
    return decimals_as_double(benefit_gold.benefits_by_type(benefit_silver(spark, root, month_mode)))


def benefits_by_demographics(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Transitions and duration per client age group, gender and education."""
    return decimals_as_double(benefit_gold.benefits_by_demographics(benefit_silver(spark, root, month_mode)))


def benefits_by_experience(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Transitions and duration per experience level and industry."""
    return decimals_as_double(benefit_gold.benefits_by_experience(benefit_silver(spark, root, month_mode)))


# ---------------------------------------------------------------- reports

def provincial_success(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Provinces ranked by reintegration success rate."""
    s = claims_silver(spark, root, month_mode)
    return decimals_as_double(reports.provincial_success(claims_gold.claims_by_province(s)))


def industry_recovery(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Sectors ranked by laid-off volume, then success rate."""
    s = claims_silver(spark, root, month_mode)
    return decimals_as_double(reports.industry_recovery(claims_gold.claims_by_industry(s)))


def education_impact(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Success by education within age group and gender, groups of two or more."""
    s = claims_silver(spark, root, month_mode)
    return decimals_as_double(reports.education_impact(claims_gold.claims_by_demographics(s)))


def employer_impact(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Success by previous-employer size band and sector."""
    s = claims_silver(spark, root, month_mode)
    return decimals_as_double(reports.employer_impact(claims_gold.claims_by_employer(s)))


def claim_reason_impact(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Claim reasons ranked by success rate."""
    s = claims_silver(spark, root, month_mode)
    return decimals_as_double(reports.claim_reason_impact(claims_gold.claims_by_reason(s)))


def program_effectiveness(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Program participants against non-participants."""
    s = claims_silver(spark, root, month_mode)
    return decimals_as_double(reports.program_effectiveness(claims_gold.claims_by_program(s)))


def top_benefit_claims(spark: SparkSession, root: str, k: int = 20, month_mode: str = "boundary") -> DataFrame:
    """The k claim rows with the largest total benefit."""
    return decimals_as_double(reports.top_benefit_claims(claims_silver(spark, root, month_mode), k),
                              keep=("salary_before_unemployment",))


def above_average_provinces(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Provinces above the unweighted mean provincial success rate."""
    s = claims_silver(spark, root, month_mode)
    return decimals_as_double(reports.above_average_provinces(claims_gold.claims_by_province(s)))


def province_industry_cross(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Province x sector success, weeks and salary for groups of two or more."""
    return decimals_as_double(reports.province_industry_cross(claims_silver(spark, root, month_mode)))


def provincial_overview(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Provinces by success rate with claims and unrounded mean weeks."""
    s = claims_silver(spark, root, month_mode)
    return decimals_as_double(reports.provincial_overview(claims_gold.claims_by_province(s)))


def industry_overview(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Sectors by number of laid-off claimants, with rate and unrounded mean weeks."""
    s = claims_silver(spark, root, month_mode)
    return decimals_as_double(reports.industry_overview(claims_gold.claims_by_industry(s)))


def education_overview(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Success by education, age group and gender for every group."""
    s = claims_silver(spark, root, month_mode)
    return decimals_as_double(reports.education_overview(claims_gold.claims_by_demographics(s)))


def employer_overview(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Success by previous-employer size band and sector, with partnership claims."""
    s = claims_silver(spark, root, month_mode)
    return decimals_as_double(reports.employer_overview(claims_gold.claims_by_employer(s)))


# ---------------------------------------------------------------- row-level building blocks

def claim_categories(spark: SparkSession, root: str) -> DataFrame:
    """One row per claim: standardized categorical fields."""
    claims = collapse_copies(read_source(spark, root, "ww_claims"), "claim_id")
    return silver.claim_categories(claims)


def claim_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One row per claim: outcome, weeks, total benefit and quality flags."""
    claims = collapse_copies(read_source(spark, root, "ww_claims"), "claim_id")
    return decimals_as_double(silver.claim_outcomes(claims), keep=("total_benefit_amount",))


def previous_employer_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Every claim row with its previous employer's attributes and flags."""
    return silver.previous_employer_enrichment(
        read_source(spark, root, "ww_claims"), read_source(spark, root, "employer_data")
    )


def new_employer_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Every claim row with its new employer's sector, province and size."""
    return silver.new_employer_enrichment(
        read_source(spark, root, "ww_claims"), read_source(spark, root, "employer_data")
    )


def client_categories(spark: SparkSession, root: str) -> DataFrame:
    """One row per client: standardized demographics."""
    clients = collapse_copies(read_source(spark, root, "personal_client_data"), "id")
    return silver.client_categories(clients)


def client_benefit_join(spark: SparkSession, root: str) -> DataFrame:
    """Every benefit period with its client, duration and quality flags."""
    return silver.client_benefit_join(
        read_source(spark, root, "personal_client_data"), read_source(spark, root, "benefit_data")
    )


def silver_claims_analysis(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                           month_mode: str = "boundary") -> DataFrame:
    """The 41-column claim-level silver table."""
    as_of = _instant(as_of)
    return claims_silver(spark, root, month_mode, as_of)


def silver_demographics_benefit(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                                month_mode: str = "boundary") -> DataFrame:
    """The 22-column benefit-level silver table."""
    as_of = _instant(as_of)
    return benefit_silver(spark, root, month_mode, as_of)


# ---------------------------------------------------------------- layer builds

def _out(spark: SparkSession, out_root: str | None, job: str) -> str:
    """``out_root`` when given, else a new folder for this run, so no run ever
    replaces the tables that another one returned."""
    return out_root or work_dir(spark, job)


def bronze_client_load(spark: SparkSession, root: str, out_root: str | None = None,
                       as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Land the client file as ``bronze_personal_client`` and return the stored table."""
    as_of = _instant(as_of)
    out = _out(spark, out_root, "bronze_client_load")
    pipelines.build_bronze(spark, root, out, as_of, ["bronze_personal_client"])
    return read_table(spark, out, "bronze_personal_client")


def bronze_benefit_load(spark: SparkSession, root: str, out_root: str | None = None,
                        as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Land the benefit period file as ``bronze_benefit_data`` and return the stored table."""
    as_of = _instant(as_of)
    out = _out(spark, out_root, "bronze_benefit_load")
    pipelines.build_bronze(spark, root, out, as_of, ["bronze_benefit_data"])
    return read_table(spark, out, "bronze_benefit_data")


def bronze_claims_load(spark: SparkSession, root: str, out_root: str | None = None,
                       as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Land the claims file as ``bronze_ww_claims`` and return the stored table."""
    as_of = _instant(as_of)
    out = _out(spark, out_root, "bronze_claims_load")
    pipelines.build_bronze(spark, root, out, as_of, ["bronze_ww_claims"])
    return read_table(spark, out, "bronze_ww_claims")


def bronze_employer_load(spark: SparkSession, root: str, out_root: str | None = None,
                         as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Land the employer file as ``bronze_employer_data`` and return the stored table."""
    as_of = _instant(as_of)
    out = _out(spark, out_root, "bronze_employer_load")
    pipelines.build_bronze(spark, root, out, as_of, ["bronze_employer_data"])
    return read_table(spark, out, "bronze_employer_data")


def claims_analytics_build(spark: SparkSession, root: str, out_root: str | None = None,
                           as_of: datetime = DEFAULT_AS_OF, month_mode: str = "boundary") -> DataFrame:
    """Build bronze, silver and gold for claims; return the stored stacked metrics."""
    as_of = _instant(as_of)
    return pipelines.claims_pipeline(spark, root, _out(spark, out_root, "claims_analytics_build"), as_of, month_mode)


def benefit_analysis_build(spark: SparkSession, root: str, out_root: str | None = None,
                           as_of: datetime = DEFAULT_AS_OF, month_mode: str = "boundary") -> DataFrame:
    """Build bronze, silver and gold for benefits; return the stored stacked metrics."""
    as_of = _instant(as_of)
    return pipelines.benefit_pipeline(spark, root, _out(spark, out_root, "benefit_analysis_build"), as_of, month_mode)


def gold_report_pack(spark: SparkSession, root: str, out_root: str | None = None, as_of: datetime = DEFAULT_AS_OF,
                     database: str = "default") -> DataFrame:
    """Build the stored claim metrics, then publish seven reports from them as named tables in ``database``."""
    out = _out(spark, out_root, "gold_report_pack")
    gold = pipelines.claims_pipeline(spark, root, out, _instant(as_of))
    return reports.published_reports(gold, f"{out}/reports", database)


def layer_refresh(spark: SparkSession, root: str, layer: str | None = None, out_root: str | None = None,
                  as_of: datetime = DEFAULT_AS_OF, month_mode: str = "boundary") -> DataFrame:
    """Rebuild one layer (bronze, silver or gold) from the stored layer before it.

    Without a ``layer`` all three are rebuilt in turn, each from the stored
    tables of the one before; the result lists every rebuilt table.
    """
    as_of = _instant(as_of)
    if layer is not None and out_root is None:
        raise ValueError("out_root must name the stored tables that the layer is rebuilt from")
    out = _out(spark, out_root, "layer_refresh")
    if layer is not None:
        return pipelines.refresh_layer(spark, root, out, layer, as_of, month_mode)
    for name in ("bronze", "silver", "gold"):
        pipelines.refresh_layer(spark, root, out, name, as_of, month_mode)
    return pipelines.row_counts(spark, out, pipelines.ALL_TABLES)


def data_quality_report(spark: SparkSession, root: str, out_root: str | None = None,
                        as_of: datetime = DEFAULT_AS_OF, month_mode: str = "boundary") -> DataFrame:
    """Build every layer, then run all declared checks over the stored tables."""
    as_of = _instant(as_of)
    out = _out(spark, out_root, "data_quality_report")
    pipelines.build_bronze(spark, root, out, as_of)
    pipelines.build_silver(spark, out, as_of, month_mode)
    pipelines.build_gold(spark, out, as_of)
    return pipelines.stored_quality_report(spark, out)


def full_refresh_run(spark: SparkSession, root: str, out_root: str | None = None,
                     as_of: datetime = DEFAULT_AS_OF, month_mode: str = "boundary") -> DataFrame:
    """One scheduled run: rebuild all layers, then check them."""
    as_of = _instant(as_of)
    return pipelines.full_refresh(spark, root, _out(spark, out_root, "full_refresh_run"), as_of, month_mode)


# ---------------------------------------------------------------- source audits

def _sources(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, root, n) for n in names]


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of the keys declared unique."""
    clients, benefits, claims, employers = _sources(
        spark, root, "personal_client_data", "benefit_data", "ww_claims", "employer_data")
    return quality.duplicate_key_report(clients, benefits, claims, employers)


def required_field_violations(spark: SparkSession, root: str) -> DataFrame:
    """Source rows missing a required value, one row per row and column."""
    names = ["personal_client_data", "benefit_data", "ww_claims", "employer_data"]
    return quality.required_field_violations(dict(zip(names, _sources(spark, root, *names))))


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """References to clients and employers that match nothing, or more than one row."""
    clients, benefits, claims, employers = _sources(
        spark, root, "personal_client_data", "benefit_data", "ww_claims", "employer_data")
    return quality.referential_integrity_report(clients, benefits, claims, employers)


def accepted_values_report(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the accepted code and flag sets."""
    claims, employers, benefits = _sources(spark, root, "ww_claims", "employer_data", "benefit_data")
    return quality.accepted_values_report(claims, employers, benefits)


def flag_value_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every raw yes/no spelling with its frequency and parsed values."""
    claims, employers, benefits = _sources(spark, root, "ww_claims", "employer_data", "benefit_data")
    return quality.flag_value_audit(claims, employers, benefits)


# ---------------------------------------------------------------- change feed and history

def _claims_once(spark: SparkSession, root: str, where=None) -> DataFrame:
    """Claims with repeated rows collapsed, keeping those that satisfy ``where``.

    Repeated rows of a claim are identical, so filtering before collapsing
    gives the same rows; done in this order the filter reaches the Parquet
    scan and fewer rows are shuffled to collapse.
    """
    claims = read_source(spark, root, "ww_claims")
    if where is not None:
        claims = claims.where(where)
    return collapse_copies(claims, "claim_id")


def claim_change_merge(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Apply the change feed to the claims and store the current claims table."""
    current = changes.current_claims(read_source(spark, root, "ww_claims"),
                                     read_source(spark, root, "ww_claim_changes"))
    out = f"{_out(spark, out_root, 'claim_change_merge')}/current"
    write_table(current, out, "ww_claims_current")
    return read_table(spark, out, "ww_claims_current")


def claims_gold_after_changes(spark: SparkSession, root: str, out_root: str | None = None,
                              as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The stacked claim metrics recomputed over the claims with the change feed applied."""
    as_of = _instant(as_of)
    current = claim_change_merge(spark, root, out_root)
    out = f"{_out(spark, out_root, 'claims_gold_after_changes')}/current"
    employers = bronze.bronze_employer_data(read_source(spark, root, "employer_data"), as_of)
    s = silver.silver_claims_analysis(bronze.bronze_ww_claims(current, as_of), employers, as_of=as_of)
    write_table(claims_gold.gold_analytics(s, as_of), out, "gold_analytics")
    return read_table(spark, out, "gold_analytics")


def claim_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """Which fields each change altered, from which value to which."""
    return audit.claim_audit_trail(read_source(spark, root, "ww_claims"), read_source(spark, root, "ww_claim_changes"))


def late_change_audit(spark: SparkSession, root: str, allowed_delay: timedelta | int = timedelta(days=1)) -> DataFrame:
    """Per day of change: changes arriving later than ``allowed_delay`` (a duration, or seconds)
    and the longest delay."""
    if not isinstance(allowed_delay, timedelta):
        allowed_delay = timedelta(seconds=allowed_delay)
    return changes.late_change_audit(read_source(spark, root, "ww_claim_changes"), allowed_delay)


def client_profile_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store and return the type-2 client profile history."""
    history = profiles.client_profile_history(read_source(spark, root, "client_profile_updates"))
    out = _out(spark, out_root, "client_profile_history")
    write_table(history, out, "client_profile_history")
    return read_table(spark, out, "client_profile_history")


def benefit_profile_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each benefit period with the client profile valid on its start date."""
    versions = profiles.profile_versions(read_source(spark, root, "client_profile_updates"))
    return profiles.benefit_profile_as_of(read_source(spark, root, "benefit_data"), versions)


# ---------------------------------------------------------------- further analyses

def month_diff_modes(spark: SparkSession, root: str) -> DataFrame:
    """Months between benefit dates under the four month meanings."""
    return analyses.month_diff_modes(read_source(spark, root, "benefit_data"))


def benefit_duration_gap(spark: SparkSession, root: str) -> DataFrame:
    """Reported against date-derived benefit months per benefit type."""
    return analyses.benefit_duration_gap(read_source(spark, root, "benefit_data"))


def client_benefit_spells(spark: SparkSession, root: str) -> DataFrame:
    """Each client's continuous spells on benefit, with the gap before each return."""
    return spells.client_benefit_spells(read_source(spark, root, "benefit_data"))


def program_effect_adjusted(spark: SparkSession, root: str) -> DataFrame:
    """Program participants against comparable non-participants, with standard errors."""
    return program_effect.program_effect_adjusted(_claims_once(spark, root))


def duration_by_salary_bracket(spark: SparkSession, root: str) -> DataFrame:
    """Actual against entitled weeks per salary bracket, with the salary-weeks correlation."""
    return analyses.duration_by_salary_bracket(_claims_once(spark, root))


def claims_started_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Claim inflow per calendar month of the start date."""
    return analyses.claims_started_by_month(_claims_once(spark, root, F.col("claim_start_date").isNotNull()))


def monthly_caseload(spark: SparkSession, root: str) -> DataFrame:
    """Claims active, started and ended in every month of the claim calendar."""
    return analyses.monthly_caseload(_claims_once(spark, root, F.col("claim_start_date").isNotNull()))


def seasonal_claim_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Claims, job finding and days to a job per month of the year."""
    return analyses.seasonal_claim_pattern(_claims_once(spark, root, F.col("claim_start_date").isNotNull()))


def time_to_reemployment(spark: SparkSession, root: str) -> DataFrame:
    """Days from claim start to a new job per province: mean, lower median, share within 90 days."""
    return analyses.time_to_reemployment(
        _claims_once(spark, root, F.col("job_found_date").isNotNull() & F.col("claim_start_date").isNotNull()))


def repeat_claimants(spark: SparkSession, root: str) -> DataFrame:
    """Citizens with two or more claims: span, sectors, outcomes and cost."""
    return analyses.repeat_claimants(_claims_once(spark, root, F.col("bsn").isNotNull()))


def approx_unique_claimants_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows and an estimate of distinct claimants per province."""
    return analyses.approx_unique_claimants_by_province(read_source(spark, root, "ww_claims"))


def weeks_quantiles_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of weeks on benefit per province."""
    return analyses.weeks_quantiles_by_province(_claims_once(spark, root))


def municipality_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Claims, success and participation per municipality, province subtotal and total."""
    return analyses.municipality_rollup(_claims_once(spark, root))


def regional_success_variance(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Spread, variance and weighted rate of the provincial success rates."""
    return analyses.regional_success_variance(claims_gold.claims_by_province(claims_silver(spark, root, month_mode)))


def small_cell_suppression(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Counts and rates by province, age group and gender; cells under k claims suppressed."""
    return analyses.small_cell_suppression(_claims_once(spark, root), k)


def sector_flows(spark: SparkSession, root: str) -> DataFrame:
    """Moves from the lost job's sector to the new employer's sector."""
    return analyses.sector_flows(_claims_once(spark, root, F.col("employer_after").isNotNull()),
                                 read_source(spark, root, "employer_data"))


def top_layoff_employers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k previous employers with most claims, with their register match."""
    return analyses.top_layoff_employers(_claims_once(spark, root, F.col("employer_before").isNotNull()),
                                         read_source(spark, root, "employer_data"), k)


def pseudonymized_claims_extract(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Claims without direct identifiers.  The pseudonym key comes from
    ``secret`` or the session setting ``returnflow.pseudonym.secret``; whoever
    knows it can tell a citizen's number from its pseudonym, so there is no
    default."""
    key = secret or spark.conf.get("returnflow.pseudonym.secret", "")
    if not key:
        raise ValueError("a secret is needed to pseudonymize claims")
    return analyses.pseudonymized_claims_extract(_claims_once(spark, root), key)


# ---------------------------------------------------------------- claim files

def claims_csv_ingest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Parse delivered claim file lines; store typed claims and the quarantine; return the claims."""
    parsed = csv_lines.parse_claim_lines(read_source(spark, root, "ww_claims_csv"))
    out = f"{_out(spark, out_root, 'claims_csv_ingest')}/ingest"
    write_table(parsed, out, "claims_csv_parsed")
    stored = read_table(spark, out, "claims_csv_parsed")
    write_table(csv_lines.quarantine(stored), out, "claims_csv_quarantine")
    write_table(csv_lines.valid_claims(stored), out, "claims_csv_claims")
    return read_table(spark, out, "claims_csv_claims")


def claims_csv_to_gold(spark: SparkSession, root: str, out_root: str | None = None, as_of: datetime = DEFAULT_AS_OF,
                       month_mode: str = "boundary") -> DataFrame:
    """The claims build from delivered claim files: quarantine, bronze, silver and the stacked metrics."""
    as_of = _instant(as_of)
    out = _out(spark, out_root, "claims_csv_to_gold")
    write_table(bronze.bronze_ww_claims(claims_csv_ingest(spark, root, out), as_of), out, "bronze_ww_claims")
    pipelines.build_bronze(spark, root, out, as_of, ["bronze_employer_data"])
    pipelines.build_silver(spark, out, as_of, month_mode, ["silver_claims_analysis"])
    pipelines.build_gold(spark, out, as_of, ["gold_analytics"])
    return read_table(spark, out, "gold_analytics")


def csv_sources_to_gold(spark: SparkSession, root: str, out_root: str | None = None, as_of: datetime = DEFAULT_AS_OF,
                        month_mode: str = "boundary") -> DataFrame:
    """Both builds from four folders of headered CSV files (``<root>/<source>``) to the stored gold tables."""
    return pipelines.csv_pipeline(spark, root, _out(spark, out_root, "csv_sources_to_gold"), _instant(as_of), month_mode)


# ---------------------------------------------------------------- mobility, prediction, indicators

def employer_mobility_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Employers grouped into clusters linked by claimant moves."""
    return mobility.employer_mobility_clusters(read_source(spark, root, "ww_claims"))


def employer_recommendation(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Up to ``k`` suggested employers for every claim whose claimant has not found work."""
    claims = _claims_once(spark, root)
    open_claims = claims.where(F.col("job_found_date").isNull())
    return mobility.employer_recommendations(claims, open_claims, read_source(spark, root, "employer_data"), k)


def reintegration_success_model(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Train on claims whose id does not end in 0, score those that do.

    Stores the fitted pipeline and a one-row holdout metrics table (AUC and
    calibration gap) under ``out_root``; returns the scored claims.
    """
    out = f"{_out(spark, out_root, 'reintegration_success_model')}/success_model"
    scored, metrics = model.train_and_score(
        _claims_once(spark, root), read_source(spark, root, "employer_data"), model_path=f"{out}/pipeline"
    )
    metrics_row = spark.createDataFrame([metrics])
    write_table(metrics_row, out, "holdout_metrics")
    return scored


def economic_indicator_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Provincial job finding against output, inflation and vacancies."""
    return analyses.economic_indicator_correlation(_claims_once(spark, root), read_source(spark, root, "economic_indicators"))


def quality_flags_by_province(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Per province: silver claim rows carrying each quality flag."""
    return claims_gold.quality_flags_by_province(claims_silver(spark, root, month_mode))


def program_effect_by_sector(spark: SparkSession, root: str, month_mode: str = "boundary") -> DataFrame:
    """Per sector: participants against non-participants on success, weeks and cost."""
    return claims_gold.program_effect_by_sector(claims_silver(spark, root, month_mode))


# ---------------------------------------------------------------- claimants over time

def reemployment_curves(spark: SparkSession, root: str, as_of: date | str = date(2025, 12, 31)) -> DataFrame:
    """Share of claimants without a job by day, with a test of each group against the rest."""
    as_of = date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return curves.reemployment_curves(_claims_once(spark, root), as_of)


def employer_name_resolution(spark: SparkSession, root: str, max_distance: int = 2) -> DataFrame:
    """Register entries meant by employer names that the register spells differently."""
    return employer_names.employer_name_resolution(read_source(spark, root, "ww_claims"), read_source(spark, root, "employer_data"), max_distance)


def claim_labour_market(spark: SparkSession, root: str) -> DataFrame:
    """Vacancies and inflation of each claim's municipality during the search for work."""
    return labour_market.claim_labour_market(
        _claims_once(spark, root), collapse_copies(read_source(spark, root, "economic_indicators"), "figure_id")
    )


def career_paths(spark: SparkSession, root: str, min_citizens: int = 10, min_share_pct: float = 0.1) -> DataFrame:
    """Sequences of sectors that many citizens pass through from one claim to the next."""
    return careers.career_paths(_claims_once(spark, root), min_citizens, min_share_pct)


def layoff_surges(spark: SparkSession, root: str) -> DataFrame:
    """When each sector's layoffs moved to a lastingly different level, and by how much."""
    return surges.layoff_surges(_claims_once(spark, root))


def claimants_by_period(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store one summary of claimants per province and month; answer every span of months from them."""
    out = _out(spark, out_root, "claimants_by_period")
    write_table(claimant_sketches.monthly_claimants(read_source(spark, root, "ww_claims")), out, "monthly_claimants")
    return claimant_sketches.claimants_by_period(read_table(spark, out, "monthly_claimants"))


def claim_inflow_forecast(spark: SparkSession, root: str, out_root: str | None = None, last_month: date | str = date(2024, 11, 1)) -> DataFrame:
    """Expected new claims per province in each of the twelve months after ``last_month``.

    Also stores ``forecast_errors``: where those months are known, the claims missed
    by the forecast beside those missed by repeating the year before.
    """
    last_month = date.fromisoformat(f"{last_month[:7]}-01") if isinstance(last_month, str) else last_month
    out = _out(spark, out_root, "claim_inflow_forecast")
    write_table(inflow_forecast.monthly_inflow(_claims_once(spark, root)), out, "monthly_inflow")
    inflow = read_table(spark, out, "monthly_inflow")
    write_table(inflow_forecast.inflow_forecast(inflow, last_month), out, "claim_inflow_forecast")
    forecasts = read_table(spark, out, "claim_inflow_forecast")
    write_table(inflow_forecast.forecast_errors(inflow, forecasts), out, "forecast_errors")
    return forecasts


# ---------------------------------------------------------------- publication without naming anyone

def private_claimant_counts(spark: SparkSession, root: str, out_root: str | None = None, epsilon: float = 1.0, budget: float = 1.0) -> DataFrame:
    """Claimants per municipality, province and country, with noise that hides each citizen.

    Every run is a publication of its own and spends ``epsilon`` of the ``budget``
    kept in the ledger under ``out_root``.  Without an ``out_root`` the ledger is
    new, so the budget covers that run alone: always name one for real publications.
    """
    return private_counts.publish_counts(
        read_source(spark, root, "ww_claims"), read_source(spark, root, "economic_indicators"), _out(spark, out_root, "private_claimant_counts"), float(epsilon), float(budget)
    )


def k_anonymous_claims(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Claims and jobs found in groups of similar claimants, each of at least ``k`` citizens."""
    return anonymous_groups.anonymous_groups(_claims_once(spark, root), int(k))
