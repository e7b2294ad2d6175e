"""Reference SQL for DuckDB, used to cross-check the Spark jobs.

Each constant is the result of one job, written independently as plain SQL
over the source tables (registered as views named after the tables).  DuckDB
divides decimals in floating point, so rates and means are computed from
integer cents with explicit half-up rounding, which matches Spark's exact
decimal arithmetic digit for digit.
"""

from __future__ import annotations

from returnflow.plans.audit import CLAIM_AUDIT_TRAIL
from returnflow.plans.spells import CLIENT_BENEFIT_SPELLS

# ---------------------------------------------------------------- SQL helpers


def _hu(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half up (away from zero on a tie)."""
    return (
        f"(CASE WHEN ({num}) >= 0 THEN (2 * ({num}) + ({den})) // (2 * ({den})) "
        f"ELSE -((2 * (-({num})) + ({den})) // (2 * ({den}))) END)"
    )


def _rate(s: str, n: str, d: int = 2) -> str:
    return f"({_hu(f'({s})::HUGEINT * {100 * 10 ** d}', f'({n})::HUGEINT')} / {10 ** d}.0)::DOUBLE"


def _units6(x: str) -> str:
    """The mean of a 2-place measure in units of 1e-6, rounded half up."""
    return _hu(f"(sum({x}) * 100)::HUGEINT * 10000", f"count({x})::HUGEINT")


def _mean6(x: str) -> str:
    return f"({_units6(x)} / 1000000.0)::DOUBLE"


def _mean_r(x: str, d: int) -> str:
    return f"({_hu(_units6(x), str(10 ** (6 - d)))} / {10 ** d}.0)::DOUBLE"


def _round_from6(expr: str, d: int) -> str:
    """Round a value that has at most 6 places half up to ``d`` places."""
    return f"({_hu(f'round(({expr}) * 1000000)::HUGEINT', str(10 ** (6 - d)))} / {10 ** d}.0)::DOUBLE"


def _norm(x: str) -> str:
    return f"upper(trim({x}, ' ' || chr(160)))"


def _flag(x: str, bilingual: bool) -> str:
    yes = "'yes','y','true','1'" + (",'ja'" if bilingual else "")
    no = "'no','n','false','0'" + (",'nee'" if bilingual else "")
    v = f"lower(trim({x}, ' ' || chr(160)))"
    return f"(CASE WHEN {v} IN ({yes}) THEN 1 WHEN {v} IN ({no}) THEN 0 END)"


def _months(s: str, e: str) -> str:
    return f"((year({e}) - year({s})) * 12 + month({e}) - month({s}))"


def _age_group(a: str) -> str:
    return (
        f"(CASE WHEN {a} BETWEEN 18 AND 25 THEN '18-25' WHEN {a} BETWEEN 26 AND 35 THEN '26-35' "
        f"WHEN {a} BETWEEN 36 AND 45 THEN '36-45' WHEN {a} BETWEEN 46 AND 55 THEN '46-55' "
        f"WHEN {a} BETWEEN 56 AND 65 THEN '56-65' ELSE '65+' END)"
    )


def _edu_code(x: str) -> str:
    return (
        f"(CASE upper({x}) WHEN 'WO' THEN 'University (WO)' WHEN 'HBO' THEN 'Applied Sciences (HBO)' "
        f"WHEN 'MBO' THEN 'Vocational (MBO)' WHEN 'VMBO' THEN 'Pre-vocational (VMBO)' "
        f"WHEN 'HAVO' THEN 'General Secondary (HAVO)' WHEN 'VWO' THEN 'Pre-university (VWO)' "
        f"ELSE coalesce({x}, 'Unknown') END)"
    )


def _edu_keyword(x: str) -> str:
    low = f"lower({x})"
    return (
        f"(CASE WHEN {low} LIKE '%bachelor%' THEN 'Bachelor''s Degree' "
        f"WHEN {low} LIKE '%master%' THEN 'Master''s Degree' "
        f"WHEN {low} LIKE '%phd%' OR {low} LIKE '%doctorate%' THEN 'Doctorate' "
        f"WHEN {low} LIKE '%high school%' OR {low} LIKE '%secondary%' THEN 'High School' "
        f"ELSE coalesce({x}, 'Unknown') END)"
    )


def _experience(y: str) -> str:
    return (
        f"(CASE WHEN {y} >= 15 THEN 'Senior (15+ years)' WHEN {y} >= 5 THEN 'Mid-level (5-14 years)' "
        f"WHEN {y} >= 1 THEN 'Junior (1-4 years)' ELSE 'Entry level (0 years)' END)"
    )


def _salary_bracket(s: str) -> str:
    return (
        f"(CASE WHEN {s} < 2500 THEN 'Low (< €2,500)' WHEN {s} BETWEEN 2500 AND 4000 THEN 'Medium (€2,500-€4,000)' "
        f"WHEN {s} BETWEEN 4001 AND 6000 THEN 'High (€4,001-€6,000)' WHEN {s} > 6000 THEN 'Very High (> €6,000)' "
        f"ELSE 'Unknown' END)"
    )


def _size_category(n: str) -> str:
    return (
        f"(CASE WHEN {n} < 50 THEN 'Small (< 50)' WHEN {n} BETWEEN 50 AND 250 THEN 'Medium (50-250)' "
        f"WHEN {n} BETWEEN 251 AND 1000 THEN 'Large (251-1000)' WHEN {n} > 1000 THEN 'Very Large (> 1000)' "
        f"ELSE 'Unknown' END)"
    )


def _weeks(c: str = "c") -> str:
    return (
        f"(CASE WHEN {c}.claim_end_date IS NOT NULL "
        f"THEN ({_months(f'{c}.claim_start_date', f'{c}.claim_end_date')} * 4.33)::DECIMAL(18,2) "
        f"ELSE {c}.benefit_duration_weeks::DECIMAL(18,2) END)"
    )


# The claim rows of the silver table: one per claim row and pair of matching
# previous and new employer rows.
_CLAIM_ROWS = f"""
claim_rows AS (
  SELECT c.claim_id, c.bsn, c.age, c.salary_before_unemployment AS salary,
    {_norm('c.province')} AS province, {_norm('c.industry_sector')} AS industry_sector,
    {_norm('c.gender')} AS gender, {_norm('c.claim_reason')} AS claim_reason,
    {_edu_code('c.education_level')} AS education_level_standardized,
    {_age_group('c.age')} AS age_group,
    CASE WHEN c.job_found_date IS NOT NULL THEN 1 ELSE 0 END AS job_found,
    CASE WHEN c.job_found_date <= c.claim_end_date THEN 1 WHEN c.job_found_date > c.claim_end_date THEN 0 END
      AS reintegration_success,
    {_weeks('c')} AS weeks,
    (c.benefit_duration_weeks * c.benefit_amount_weekly)::DECIMAL(19,2) AS total,
    {_flag('c.reintegration_program', True)} AS program,
    p.annual_layoffs_2024 AS layoffs,
    {_flag('p.reintegration_partnerships', True)} AS partnership,
    {_size_category('p.employee_count')} AS employer_size_category
  FROM ww_claims c
  LEFT JOIN employer_data p ON c.employer_before = p.employer_name
  LEFT JOIN employer_data n ON c.employer_after = n.employer_name
)"""

_BASE = f"""count(*)::BIGINT AS total_count,
    sum(job_found)::BIGINT AS successful_reintegrations,
    {_rate('sum(job_found)', 'count(*)')} AS success_rate_pct,
    {_mean6('weeks')} AS avg_claim_duration_weeks"""

CLAIMS_BY_PROVINCE = f"""
WITH {_CLAIM_ROWS}
SELECT province, count(*)::BIGINT AS total_count, count(DISTINCT bsn)::BIGINT AS unique_claimants,
    sum(job_found)::BIGINT AS successful_reintegrations,
    count(*) FILTER (WHERE reintegration_success = 1)::BIGINT AS timely_reintegrations,
    count(*) FILTER (WHERE program = 1)::BIGINT AS participated_in_programs,
    {_rate('sum(job_found)', 'count(*)')} AS success_rate_pct,
    {_mean6('weeks')} AS avg_claim_duration_weeks,
    {_mean6('total')} AS avg_total_benefit,
    sum(total)::DECIMAL(38,2) AS total_benefit, min(total) AS min_total_benefit, max(total) AS max_total_benefit,
    {_mean6('salary')} AS avg_salary
FROM claim_rows GROUP BY province
"""

CLAIMS_BY_INDUSTRY = f"""
WITH {_CLAIM_ROWS}
SELECT industry_sector, {_BASE}, {_mean6('total')} AS avg_total_benefit, {_mean6('salary')} AS avg_salary
FROM claim_rows GROUP BY industry_sector
"""

CLAIMS_BY_DEMOGRAPHICS = f"""
WITH {_CLAIM_ROWS}
SELECT age_group, gender, education_level_standardized, {_BASE}, {_mean6('salary')} AS avg_salary
FROM claim_rows GROUP BY age_group, gender, education_level_standardized
"""

CLAIMS_BY_EMPLOYER = f"""
WITH {_CLAIM_ROWS}
SELECT employer_size_category, industry_sector, {_BASE.replace('AS total_count', 'AS total_layoffs')},
    count(*) FILTER (WHERE partnership = 1)::BIGINT AS employers_with_partnerships,
    {_mean6('layoffs')} AS avg_annual_layoffs
FROM claim_rows WHERE employer_size_category <> 'Unknown'
GROUP BY employer_size_category, industry_sector
"""

CLAIMS_BY_REASON = f"""
WITH {_CLAIM_ROWS}
SELECT claim_reason, {_BASE}, {_mean6('total')} AS avg_total_benefit
FROM claim_rows GROUP BY claim_reason
"""

CLAIMS_BY_PROGRAM = f"""
WITH {_CLAIM_ROWS}
SELECT CASE program WHEN 1 THEN 'Participated' ELSE 'Did not participate' END AS program_participation, {_BASE}
FROM claim_rows WHERE program IS NOT NULL GROUP BY 1
"""


def _report(analysis_sql: str, select: str, tail: str = "") -> str:
    return f"WITH a AS ({analysis_sql.strip()})\nSELECT {select} FROM a {tail}"


PROVINCIAL_SUCCESS = _report(
    CLAIMS_BY_PROVINCE,
    f"province, total_count AS total_ww_claims, successful_reintegrations, "
    f"success_rate_pct AS reintegration_success_rate, "
    f"{_round_from6('avg_claim_duration_weeks', 1)} AS avg_weeks_on_benefits, "
    f"{_round_from6('avg_total_benefit', 0)} AS avg_total_benefit_euros",
    "ORDER BY reintegration_success_rate DESC",
)

INDUSTRY_RECOVERY = _report(
    CLAIMS_BY_INDUSTRY,
    f"industry_sector, total_count AS total_layoffs, successful_reintegrations, "
    f"success_rate_pct AS reintegration_rate, {_round_from6('avg_claim_duration_weeks', 1)} AS avg_benefit_weeks, "
    f"{_round_from6('avg_salary', 0)} AS avg_previous_salary_euros",
    "ORDER BY total_layoffs DESC, reintegration_rate DESC",
)

EDUCATION_IMPACT = _report(
    CLAIMS_BY_DEMOGRAPHICS,
    f"education_level_standardized AS education_level, age_group, gender, total_count AS total_claimants, "
    f"success_rate_pct AS employment_success_rate, {_round_from6('avg_claim_duration_weeks', 1)} AS avg_benefit_weeks",
    "WHERE total_count >= 2 ORDER BY education_level, employment_success_rate DESC",
)

EMPLOYER_IMPACT = _report(
    CLAIMS_BY_EMPLOYER,
    f"employer_size_category AS company_size_category, industry_sector AS industry, total_layoffs, "
    f"success_rate_pct AS reintegration_success_rate, {_round_from6('avg_claim_duration_weeks', 1)} AS avg_benefit_weeks, "
    f"employers_with_partnerships",
    "ORDER BY reintegration_success_rate DESC",
)

CLAIM_REASON_IMPACT = _report(
    CLAIMS_BY_REASON,
    f"claim_reason AS unemployment_reason, total_count AS total_claims, successful_reintegrations, "
    f"success_rate_pct AS reintegration_success_rate, {_round_from6('avg_claim_duration_weeks', 1)} AS avg_benefit_weeks, "
    f"{_round_from6('avg_total_benefit', 0)} AS avg_total_benefit_euros",
    "ORDER BY reintegration_success_rate DESC",
)

PROGRAM_EFFECTIVENESS = _report(
    CLAIMS_BY_PROGRAM,
    f"program_participation, total_count AS total_claimants, successful_reintegrations AS found_employment, "
    f"success_rate_pct AS employment_success_rate, "
    f"{_round_from6('avg_claim_duration_weeks', 1)} AS avg_claim_duration_weeks",
    "ORDER BY employment_success_rate DESC",
)

PROVINCIAL_OVERVIEW = _report(
    CLAIMS_BY_PROVINCE,
    "province, total_count AS total_claims, successful_reintegrations, success_rate_pct, avg_claim_duration_weeks",
    "ORDER BY success_rate_pct DESC",
)

INDUSTRY_OVERVIEW = _report(
    CLAIMS_BY_INDUSTRY,
    "industry_sector AS industry, total_count AS layoffs, success_rate_pct AS reintegration_rate, "
    "avg_claim_duration_weeks",
    "ORDER BY layoffs DESC",
)

EDUCATION_OVERVIEW = _report(
    CLAIMS_BY_DEMOGRAPHICS,
    "education_level_standardized AS education_level, age_group, gender, success_rate_pct, total_count",
    "ORDER BY success_rate_pct DESC",
)

EMPLOYER_OVERVIEW = _report(
    CLAIMS_BY_EMPLOYER,
    "employer_size_category AS company_size, industry_sector AS industry, total_layoffs, success_rate_pct, "
    "employers_with_partnerships",
    "ORDER BY success_rate_pct DESC",
)

ABOVE_AVERAGE_PROVINCES = f"""
WITH a AS ({CLAIMS_BY_PROVINCE.strip()}),
r AS (SELECT *, round(success_rate_pct * 100)::HUGEINT AS cents,
             sum(round(success_rate_pct * 100)::HUGEINT) OVER () AS total_cents,
             count(*) OVER () AS n FROM a)
SELECT province, total_count AS total_claims, success_rate_pct AS success_rate,
    ({_hu('n * cents - total_cents', '10 * n')} / 10.0)::DOUBLE AS performance_vs_average,
    {_round_from6('avg_claim_duration_weeks', 1)} AS avg_weeks_on_benefits
FROM r WHERE n * cents > total_cents
ORDER BY performance_vs_average DESC
"""

PROVINCE_INDUSTRY_CROSS = f"""
WITH {_CLAIM_ROWS}
SELECT province, industry_sector, count(*)::BIGINT AS total_claims,
    sum(job_found)::BIGINT AS successful_reintegrations,
    {_rate('sum(job_found)', 'count(*)', 1)} AS success_rate_pct,
    {_mean_r('weeks', 1)} AS avg_benefit_weeks,
    {_mean_r('salary', 0)} AS avg_previous_salary
FROM claim_rows GROUP BY province, industry_sector HAVING count(*) >= 2
ORDER BY province, success_rate_pct DESC
"""

# ---------------------------------------------------------------- benefits

_BENEFIT_ROWS = f"""
benefit_rows AS (
  SELECT b.client_id, b.benefit_type, b.benefit_amount,
    {_norm('c.region')} AS region, {_norm('c.gender')} AS gender, {_norm('c.industry')} AS industry,
    {_edu_keyword('c.education_level')} AS education_level_standardized,
    {_age_group('c.age')} AS age_group, {_experience('c.years_experience')} AS experience_level,
    {_flag('b.transition_to_work', False)} AS transition,
    (CASE WHEN b.end_date IS NOT NULL THEN {_months('b.start_date', 'b.end_date')} ELSE b.duration_months END)
      AS months
  FROM personal_client_data c JOIN benefit_data b ON c.id = b.client_id
)"""

_BBASE = f"""count(*)::BIGINT AS total_recipients,
    count(*) FILTER (WHERE transition = 1)::BIGINT AS successful_transitions,
    {_rate('count(*) FILTER (WHERE transition = 1)', 'count(*)')} AS transition_success_rate_pct,
    {_mean6('months')} AS avg_duration_months"""

BENEFITS_BY_REGION = f"""
WITH {_BENEFIT_ROWS}
SELECT region, count(*)::BIGINT AS total_recipients, count(DISTINCT client_id)::BIGINT AS unique_clients,
    count(*) FILTER (WHERE transition = 1)::BIGINT AS successful_transitions,
    count(*) FILTER (WHERE transition = 0)::BIGINT AS no_transitions,
    count(*) FILTER (WHERE transition IS NULL)::BIGINT AS unknown_transitions,
    {_rate('count(*) FILTER (WHERE transition = 1)', 'count(*)')} AS transition_success_rate_pct,
    {_mean6('months')} AS avg_duration_months,
    {_mean6('benefit_amount')} AS avg_benefit_amount,
    sum(benefit_amount)::DECIMAL(20,2) AS total_benefit_amount,
    min(benefit_amount) AS min_benefit_amount, max(benefit_amount) AS max_benefit_amount
FROM benefit_rows GROUP BY region
"""

BENEFITS_BY_TYPE = f"""
WITH {_BENEFIT_ROWS}
SELECT benefit_type, {_BBASE}, {_mean6('benefit_amount')} AS avg_benefit_amount
FROM benefit_rows GROUP BY benefit_type
"""

BENEFITS_BY_DEMOGRAPHICS = f"""
WITH {_BENEFIT_ROWS}
SELECT age_group, gender, education_level_standardized, {_BBASE}
FROM benefit_rows GROUP BY age_group, gender, education_level_standardized
"""

BENEFITS_BY_EXPERIENCE = f"""
WITH {_BENEFIT_ROWS}
SELECT experience_level, industry, {_BBASE}
FROM benefit_rows GROUP BY experience_level, industry
"""

# ---------------------------------------------------------------- row-level blocks

CLAIM_CATEGORIES = f"""
SELECT DISTINCT claim_id, {_norm('gender')} AS gender, {_norm('municipality')} AS municipality,
    {_norm('province')} AS province, {_norm('industry_sector')} AS industry_sector,
    {_norm('claim_reason')} AS claim_reason, {_edu_code('education_level')} AS education_level_standardized,
    {_age_group('age')} AS age_group, {_salary_bracket('salary_before_unemployment')} AS salary_bracket
FROM ww_claims
"""

CLAIM_OUTCOMES = f"""
SELECT DISTINCT c.claim_id,
    CASE WHEN c.job_found_date IS NOT NULL THEN 1 ELSE 0 END AS job_found,
    CASE WHEN c.job_found_date <= c.claim_end_date THEN 1 WHEN c.job_found_date > c.claim_end_date THEN 0 END
      AS reintegration_success,
    {_weeks('c')}::DOUBLE AS actual_claim_duration_weeks,
    (c.benefit_duration_weeks * c.benefit_amount_weekly)::DECIMAL(19,2) AS total_benefit_amount,
    {_flag('c.reintegration_program', True)} AS reintegration_program,
    CASE WHEN c.benefit_amount_weekly > 0 THEN 0 ELSE 1 END AS invalid_benefit_amount,
    CASE WHEN c.age < 18 OR c.age > 67 THEN 1 ELSE 0 END AS questionable_age
FROM ww_claims c
"""

CLIENT_CATEGORIES = f"""
SELECT DISTINCT id AS client_id, {_norm('gender')} AS gender, {_norm('region')} AS region,
    {_norm('industry')} AS industry, {_edu_keyword('education_level')} AS education_level_standardized,
    {_age_group('age')} AS age_group, {_experience('years_experience')} AS experience_level
FROM personal_client_data
"""

CLIENT_BENEFIT_JOIN = f"""
SELECT b.client_id, b.benefit_type, b.start_date, b.end_date,
    (CASE WHEN b.end_date IS NOT NULL THEN {_months('b.start_date', 'b.end_date')} ELSE b.duration_months END)::INTEGER
      AS actual_duration_months,
    b.duration_months AS reported_duration_months,
    {_flag('b.transition_to_work', False)} AS transition_to_work,
    b.benefit_amount,
    CASE WHEN c.region <> b.region THEN 1 ELSE 0 END AS region_mismatch,
    CASE WHEN b.benefit_amount > 0 THEN 0 ELSE 1 END AS invalid_benefit_amount,
    CASE WHEN c.age < 18 OR c.age > 100 THEN 1 ELSE 0 END AS questionable_age
FROM personal_client_data c JOIN benefit_data b ON c.id = b.client_id
"""

PREVIOUS_EMPLOYER_ENRICHMENT = f"""
SELECT c.claim_id, c.employer_before, e.kvk_number AS employer_kvk, e.industry_sector AS employer_industry,
    e.province AS employer_province, e.municipality AS employer_municipality, e.employee_count AS employer_size,
    e.annual_layoffs_2024, {_flag('e.reintegration_partnerships', True)} AS employer_has_reintegration,
    {_size_category('e.employee_count')} AS employer_size_category,
    CASE WHEN c.municipality <> e.municipality THEN 1 ELSE 0 END AS municipality_mismatch,
    CASE WHEN c.industry_sector <> e.industry_sector THEN 1 ELSE 0 END AS industry_mismatch
FROM ww_claims c LEFT JOIN employer_data e ON c.employer_before = e.employer_name
"""

NEW_EMPLOYER_ENRICHMENT = """
SELECT c.claim_id, c.employer_after, e.industry_sector AS new_employer_industry,
    e.province AS new_employer_province, e.employee_count AS new_employer_size
FROM ww_claims c LEFT JOIN employer_data e ON c.employer_after = e.employer_name
"""


# ---------------------------------------------------------------- audits and history

BRONZE_CLAIMS_LOAD = f"""
SELECT claim_id, bsn AS citizen_service_number, age, gender, education_level, municipality, province,
    industry_sector, job_title, salary_before_unemployment, employer_before, employer_after, claim_start_date,
    claim_end_date, benefit_duration_weeks, benefit_amount_weekly, claim_reason,
    {_flag('reintegration_program', True)} AS reintegration_program, job_found_date,
    TIMESTAMP '2026-01-01 00:00:00' AS _loaded_at, 'ww_claims_seed' AS _source_system
FROM ww_claims
"""

BRONZE_EMPLOYER_LOAD = f"""
SELECT employer_id, employer_name, kvk_number, industry_sector, province, municipality, employee_count,
    annual_layoffs_2024, {_flag('reintegration_partnerships', True)} AS reintegration_partnerships,
    TIMESTAMP '2026-01-01 00:00:00' AS _loaded_at, 'employer_data_seed' AS _source_system
FROM employer_data
"""

BRONZE_CLIENT_LOAD = """
SELECT id AS client_id, age, gender, education_level, region, industry, years_experience, last_employer,
    TIMESTAMP '2026-01-01 00:00:00' AS _loaded_at, 'personal_client_data_seed' AS _source_system
FROM personal_client_data
"""

BRONZE_BENEFIT_LOAD = """
SELECT client_id, benefit_type, start_date, end_date, duration_months, transition_to_work, benefit_amount, region,
    TIMESTAMP '2026-01-01 00:00:00' AS _loaded_at, 'benefit_data_seed' AS _source_system
FROM benefit_data
"""

FLAG_VALUE_AUDIT = f"""
WITH v AS (
  SELECT 'ww_claims.reintegration_program' AS source, reintegration_program AS raw_value FROM ww_claims
  UNION ALL SELECT 'employer_data.reintegration_partnerships', reintegration_partnerships FROM employer_data
  UNION ALL SELECT 'benefit_data.transition_to_work', transition_to_work FROM benefit_data
)
SELECT source, raw_value, count(*)::BIGINT AS rows,
    {_flag('raw_value', False)} AS strict_flag, {_flag('raw_value', True)} AS bilingual_flag
FROM v GROUP BY source, raw_value
"""

ACCEPTED_VALUES_REPORT = """
WITH c AS (
  SELECT 'claim_education_code' AS check_name, education_level AS v,
         upper(education_level) IN ('WO','HBO','MBO','VMBO','HAVO','VWO') AS ok FROM ww_claims
  UNION ALL SELECT 'claim_program_flag', reintegration_program,
         lower(trim(reintegration_program, ' ' || chr(160))) IN ('yes','y','true','1','ja','no','n','false','0','nee')
         FROM ww_claims
  UNION ALL SELECT 'employer_partnership_flag', reintegration_partnerships,
         lower(trim(reintegration_partnerships, ' ' || chr(160))) IN ('yes','y','true','1','ja','no','n','false','0','nee')
         FROM employer_data
  UNION ALL SELECT 'benefit_transition_flag', transition_to_work,
         lower(trim(transition_to_work, ' ' || chr(160))) IN ('yes','y','true','1','no','n','false','0')
         FROM benefit_data
)
SELECT check_name, count(v)::BIGINT AS checked, count(v) FILTER (WHERE NOT ok)::BIGINT AS rejected,
    count(DISTINCT v) FILTER (WHERE NOT ok)::BIGINT AS rejected_values
FROM c GROUP BY check_name
"""

REFERENTIAL_INTEGRITY_REPORT = """
WITH clients AS (SELECT id AS k, count(*) AS n FROM personal_client_data WHERE id IS NOT NULL GROUP BY id),
employers AS (SELECT employer_name AS k, count(*) AS n FROM employer_data WHERE employer_name IS NOT NULL
              GROUP BY employer_name),
refs AS (
  SELECT 'benefit_client' AS check_name, b.client_id::VARCHAR AS r, c.n FROM benefit_data b
    LEFT JOIN clients c ON b.client_id = c.k WHERE b.client_id IS NOT NULL
  UNION ALL SELECT 'claim_previous_employer', w.employer_before, e.n FROM ww_claims w
    LEFT JOIN employers e ON w.employer_before = e.k WHERE w.employer_before IS NOT NULL
  UNION ALL SELECT 'claim_new_employer', w.employer_after, e.n FROM ww_claims w
    LEFT JOIN employers e ON w.employer_after = e.k WHERE w.employer_after IS NOT NULL
)
SELECT check_name, count(*)::BIGINT AS checked, count(*) FILTER (WHERE n IS NULL)::BIGINT AS orphans,
    count(DISTINCT r) FILTER (WHERE n IS NULL)::BIGINT AS orphan_keys,
    count(*) FILTER (WHERE n >= 2)::BIGINT AS ambiguous
FROM refs GROUP BY check_name
"""

REQUIRED_FIELD_VIOLATIONS = """
SELECT 'personal_client_data' AS table_name, id::VARCHAR AS row_key, col AS column_name
FROM (SELECT id, unnest(list_filter([CASE WHEN age IS NULL THEN 'age' END, CASE WHEN gender IS NULL THEN 'gender' END,
      CASE WHEN region IS NULL THEN 'region' END], lambda x: x IS NOT NULL)) AS col FROM personal_client_data)
UNION ALL
SELECT 'benefit_data', client_id::VARCHAR, col
FROM (SELECT client_id, unnest(list_filter([CASE WHEN client_id IS NULL THEN 'client_id' END,
      CASE WHEN benefit_type IS NULL THEN 'benefit_type' END, CASE WHEN start_date IS NULL THEN 'start_date' END,
      CASE WHEN benefit_amount IS NULL THEN 'benefit_amount' END], lambda x: x IS NOT NULL)) AS col FROM benefit_data)
UNION ALL
SELECT 'ww_claims', claim_id, col
FROM (SELECT claim_id, unnest(list_filter([CASE WHEN bsn IS NULL THEN 'bsn' END, CASE WHEN age IS NULL THEN 'age' END,
      CASE WHEN gender IS NULL THEN 'gender' END, CASE WHEN education_level IS NULL THEN 'education_level' END,
      CASE WHEN municipality IS NULL THEN 'municipality' END, CASE WHEN province IS NULL THEN 'province' END,
      CASE WHEN claim_start_date IS NULL THEN 'claim_start_date' END,
      CASE WHEN benefit_duration_weeks IS NULL THEN 'benefit_duration_weeks' END,
      CASE WHEN benefit_amount_weekly IS NULL THEN 'benefit_amount_weekly' END], lambda x: x IS NOT NULL)) AS col
      FROM ww_claims)
UNION ALL
SELECT 'employer_data', employer_id, col
FROM (SELECT employer_id, unnest(list_filter([CASE WHEN employer_name IS NULL THEN 'employer_name' END,
      CASE WHEN kvk_number IS NULL THEN 'kvk_number' END, CASE WHEN industry_sector IS NULL THEN 'industry_sector' END,
      CASE WHEN province IS NULL THEN 'province' END, CASE WHEN employee_count IS NULL THEN 'employee_count' END,
      CASE WHEN annual_layoffs_2024 IS NULL THEN 'annual_layoffs_2024' END], lambda x: x IS NOT NULL)) AS col
      FROM employer_data)
"""

CLAIM_CHANGE_MERGE = """
WITH base AS (SELECT DISTINCT * FROM ww_claims),
ch AS (
  SELECT DISTINCT *, CASE WHEN upper(trim(op, ' ' || chr(160))) IN ('U','UPDATE','UPSERT') THEN 'upsert'
                          WHEN upper(trim(op, ' ' || chr(160))) IN ('D','DELETE') THEN 'delete' END AS kind
  FROM ww_claim_changes
),
latest AS (
  SELECT * FROM ch WHERE kind IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT b.* FROM base b WHERE b.claim_id NOT IN (SELECT claim_id FROM latest)
UNION ALL
SELECT claim_id, bsn, age, gender, education_level, municipality, province, industry_sector, job_title,
    salary_before_unemployment, claim_start_date, claim_end_date, benefit_duration_weeks, benefit_amount_weekly,
    reintegration_program, job_found_date, employer_before, employer_after, claim_reason
FROM latest WHERE kind = 'upsert'
"""

PROVINCE_DASHBOARD = f"""
SELECT {_norm('province')} AS province, count(*)::BIGINT AS claims, count(*) FILTER (claim_end_date IS NULL)::BIGINT AS open_claims,
  count(job_found_date)::BIGINT AS jobs_found, {_rate('count(job_found_date)', 'count(*)')} AS success_rate_pct,
  sum(benefit_duration_weeks::DECIMAL(10,0) * benefit_amount_weekly) FILTER (claim_end_date IS NULL) AS committed_benefit
FROM ({CLAIM_CHANGE_MERGE}) GROUP BY 1
"""

CLIENT_PROFILE_HISTORY = """
WITH u AS (SELECT DISTINCT * FROM client_profile_updates),
v AS (
  SELECT * FROM u
  QUALIFY row_number() OVER (PARTITION BY client_id, effective_date ORDER BY recorded_at DESC, update_id DESC) = 1
)
SELECT client_id, effective_date AS valid_from,
    lead(effective_date) OVER (PARTITION BY client_id ORDER BY effective_date) AS valid_to,
    lead(effective_date) OVER (PARTITION BY client_id ORDER BY effective_date) IS NULL AS is_current,
    update_id, recorded_at::TIMESTAMP AS recorded_at, region, industry, education_level, years_experience,
    last_employer
FROM v
"""

BENEFIT_PROFILE_AS_OF = f"""
WITH h AS ({CLIENT_PROFILE_HISTORY.strip()})
SELECT b.client_id, b.benefit_type, b.start_date, b.end_date, b.benefit_amount,
    h.valid_from, h.region, h.industry, h.education_level, h.years_experience
FROM benefit_data b ASOF LEFT JOIN h ON b.client_id = h.client_id AND b.start_date >= h.valid_from
"""

LATE_CHANGE_AUDIT = f"""
WITH c AS (SELECT DISTINCT change_id, changed_at, received_at FROM ww_claim_changes),
d AS (SELECT (changed_at AT TIME ZONE 'UTC')::DATE AS change_date,
             epoch_us(received_at) - epoch_us(changed_at) AS delay FROM c)
SELECT change_date, count(*)::BIGINT AS changes, count(*) FILTER (WHERE delay > 86400000000)::BIGINT AS late_changes,
    {_rate('count(*) FILTER (WHERE delay > 86400000000)', 'count(*)')} AS late_pct,
    (max(delay) // 1000000)::BIGINT AS max_delay_seconds
FROM d GROUP BY change_date
"""

MONTH_DIFF_MODES = """
SELECT DISTINCT start_date, end_date,
    ((year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date))::INTEGER AS boundary,
    (CASE WHEN (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date) > 0
               AND day(end_date) < day(start_date)
          THEN (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date) - 1
          WHEN (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date) < 0
               AND day(end_date) > day(start_date)
          THEN (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date) + 1
          ELSE (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date) END)::INTEGER AS elapsed,
    trunc((end_date - start_date) / 30)::INTEGER AS days30,
    trunc(((end_date - start_date) * 100) / 3044)::INTEGER AS days30_44
FROM benefit_data WHERE start_date IS NOT NULL AND end_date IS NOT NULL
"""

BENEFIT_DURATION_GAP = f"""
WITH r AS (
  SELECT benefit_type, duration_months, start_date, end_date, {_months('start_date', 'end_date')} AS actual
  FROM benefit_data WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND duration_months IS NOT NULL
)
SELECT benefit_type, count(*)::BIGINT AS periods, {_mean6('actual')} AS avg_actual_months,
    {_mean6('duration_months')} AS avg_reported_months,
    count(*) FILTER (WHERE actual <> duration_months)::BIGINT AS mismatched,
    {_rate('count(*) FILTER (WHERE actual <> duration_months)', 'count(*)')} AS mismatch_pct,
    count(*) FILTER (WHERE end_date < start_date)::BIGINT AS reversed_periods
FROM r GROUP BY benefit_type
"""

_CLAIMS_ONCE = "claims_once AS (SELECT DISTINCT * FROM ww_claims)"

CLAIMS_STARTED_BY_MONTH = f"""
WITH {_CLAIMS_ONCE}
SELECT date_trunc('month', claim_start_date)::DATE AS month, count(*)::BIGINT AS claims_started,
    count(job_found_date)::BIGINT AS jobs_found, {_rate('count(job_found_date)', 'count(*)')} AS success_rate_pct,
    {_mean6('benefit_duration_weeks')} AS avg_entitled_weeks,
    sum(benefit_duration_weeks * benefit_amount_weekly)::DECIMAL(38,2) AS committed_benefit,
    count(*) FILTER (WHERE claim_end_date IS NULL)::BIGINT AS still_open
FROM claims_once WHERE claim_start_date IS NOT NULL GROUP BY 1
"""

SEASONAL_CLAIM_PATTERN = f"""
WITH {_CLAIMS_ONCE},
r AS (SELECT *, job_found_date - claim_start_date AS days FROM claims_once WHERE claim_start_date IS NOT NULL)
SELECT month(claim_start_date)::INTEGER AS month_of_year, count(*)::BIGINT AS claims,
    count(DISTINCT year(claim_start_date))::BIGINT AS years_seen,
    count(*) / count(DISTINCT year(claim_start_date)) AS avg_claims_per_year,
    {_rate('count(job_found_date)', 'count(*)')} AS success_rate_pct,
    {_mean6('CASE WHEN days >= 0 THEN days END')} AS avg_days_to_job
FROM r GROUP BY 1
"""

TIME_TO_REEMPLOYMENT = f"""
WITH {_CLAIMS_ONCE},
r AS (SELECT {_norm('province')} AS province, job_found_date - claim_start_date AS days FROM claims_once
      WHERE job_found_date IS NOT NULL AND claim_start_date IS NOT NULL)
SELECT province, count(*) FILTER (WHERE days >= 0)::BIGINT AS reemployed,
    {_mean6('CASE WHEN days >= 0 THEN days END')} AS mean_days,
    quantile_disc(CASE WHEN days >= 0 THEN days END, 0.5)::INTEGER AS median_days,
    {_rate('count(*) FILTER (WHERE days BETWEEN 0 AND 90)', 'count(*) FILTER (WHERE days >= 0)')} AS within_90_pct,
    count(*) FILTER (WHERE days < 0)::BIGINT AS job_before_start
FROM r GROUP BY province
"""

REPEAT_CLAIMANTS = f"""
WITH {_CLAIMS_ONCE}
SELECT bsn, count(*)::BIGINT AS claims, min(claim_start_date) AS first_start, max(claim_start_date) AS last_start,
    (max(claim_start_date) - min(claim_start_date))::INTEGER AS span_days,
    count(DISTINCT {_norm('industry_sector')})::BIGINT AS distinct_sectors,
    count(job_found_date)::BIGINT AS jobs_found,
    sum(benefit_duration_weeks * benefit_amount_weekly)::DECIMAL(38,2) AS total_benefit
FROM claims_once WHERE bsn IS NOT NULL GROUP BY bsn HAVING count(*) >= 2
"""

MUNICIPALITY_ROLLUP = f"""
WITH {_CLAIMS_ONCE},
r AS (SELECT {_norm('province')} AS province, {_norm('municipality')} AS municipality,
             job_found_date IS NOT NULL AS found, {_flag('reintegration_program', True)} = 1 AS program
      FROM claims_once)
SELECT CASE grouping(province, municipality) WHEN 0 THEN 'municipality' WHEN 1 THEN 'province' ELSE 'total' END
    AS level, province, municipality, count(*)::BIGINT AS claims,
    count(*) FILTER (WHERE found)::BIGINT AS successful,
    {_rate('count(*) FILTER (WHERE found)', 'count(*)')} AS success_rate_pct,
    {_rate('count(*) FILTER (WHERE program)', 'count(*)')} AS participation_pct
FROM r GROUP BY ROLLUP (province, municipality)
"""

SMALL_CELL_SUPPRESSION = f"""
WITH {_CLAIMS_ONCE},
g AS (SELECT {_norm('province')} AS province, {_age_group('age')} AS age_group, {_norm('gender')} AS gender,
             count(*) AS n, count(job_found_date) AS ok
      FROM claims_once GROUP BY 1, 2, 3)
SELECT province, age_group, gender, CASE WHEN n >= 10 THEN n END::BIGINT AS claims,
    CASE WHEN n >= 10 THEN ok END::BIGINT AS successful,
    CASE WHEN n >= 10 THEN {_rate('ok', 'n')} END AS success_rate_pct, n < 10 AS suppressed
FROM g
"""

SECTOR_FLOWS = f"""
WITH {_CLAIMS_ONCE},
m AS (SELECT {_norm('c.industry_sector')} AS from_sector, {_norm('e.industry_sector')} AS to_sector
      FROM claims_once c JOIN employer_data e ON c.employer_after = e.employer_name),
g AS (SELECT from_sector, to_sector, count(*) AS moves FROM m GROUP BY 1, 2)
SELECT from_sector, to_sector, moves::BIGINT AS moves, coalesce(from_sector = to_sector, false) AS same_sector,
    {_rate('moves', 'sum(moves) OVER (PARTITION BY from_sector)')} AS share_of_from_pct
FROM g
"""

DURATION_BY_SALARY_BRACKET = f"""
WITH {_CLAIMS_ONCE},
r AS (SELECT {_salary_bracket('c.salary_before_unemployment')} AS salary_bracket, {_weeks('c')} AS weeks,
             c.benefit_duration_weeks AS entitled, c.salary_before_unemployment AS salary FROM claims_once c)
SELECT salary_bracket, count(*)::BIGINT AS claims, {_mean6('weeks')} AS avg_actual_weeks,
    {_mean6('entitled')} AS avg_entitled_weeks, {_mean6('weeks - entitled')} AS avg_gap_weeks,
    corr(salary::DOUBLE, weeks::DOUBLE) AS salary_weeks_corr
FROM r GROUP BY salary_bracket
"""

MONTHLY_CASELOAD = """
WITH c AS (SELECT DISTINCT claim_id, claim_start_date AS s, claim_end_date AS e FROM ww_claims
           WHERE claim_start_date IS NOT NULL),
b AS (SELECT date_trunc('month', min(s)) AS lo, date_trunc('month', greatest(max(s), max(e))) AS hi FROM c),
m AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month FROM b)
SELECT m.month,
    (SELECT count(*) FROM c WHERE c.s <= last_day(m.month) AND (c.e IS NULL OR c.e >= m.month)
        AND (c.e IS NULL OR c.e >= c.s))::BIGINT AS active,
    (SELECT count(*) FROM c WHERE date_trunc('month', c.s) = m.month)::BIGINT AS started,
    (SELECT count(*) FROM c WHERE date_trunc('month', c.e) = m.month AND c.e >= c.s)::BIGINT AS ended
FROM m
"""

REGIONAL_SUCCESS_VARIANCE = f"""
WITH p AS ({CLAIMS_BY_PROVINCE.strip()}),
q AS (SELECT * FROM p WHERE province IS NOT NULL)
SELECT count(*)::BIGINT AS provinces, min(success_rate_pct) AS min_rate, max(success_rate_pct) AS max_rate,
    max(success_rate_pct) - min(success_rate_pct) AS spread, avg(success_rate_pct) AS mean_rate,
    var_samp(success_rate_pct) AS var_rate, stddev_samp(success_rate_pct) AS stddev_rate,
    {_rate('sum(successful_reintegrations)', 'sum(total_count)')} AS weighted_rate
FROM q
"""

QUALITY_FLAGS_BY_PROVINCE = f"""
WITH r AS (
  SELECT {_norm('c.province')} AS province,
    CASE WHEN c.benefit_amount_weekly > 0 THEN 0 ELSE 1 END AS invalid_benefit_amount,
    CASE WHEN c.age < 18 OR c.age > 67 THEN 1 ELSE 0 END AS questionable_age,
    CASE WHEN c.municipality <> p.municipality THEN 1 ELSE 0 END AS municipality_mismatch,
    CASE WHEN c.industry_sector <> p.industry_sector THEN 1 ELSE 0 END AS industry_mismatch,
    CASE WHEN c.employer_before IS NOT NULL AND p.employer_name IS NULL THEN 1 ELSE 0 END AS unmatched
  FROM ww_claims c
  LEFT JOIN employer_data p ON c.employer_before = p.employer_name
  LEFT JOIN employer_data n ON c.employer_after = n.employer_name
)
SELECT province, count(*)::BIGINT AS claim_rows, sum(invalid_benefit_amount)::BIGINT AS invalid_benefit_amount,
    sum(questionable_age)::BIGINT AS questionable_age, sum(municipality_mismatch)::BIGINT AS municipality_mismatch,
    sum(industry_mismatch)::BIGINT AS industry_mismatch, sum(unmatched)::BIGINT AS unmatched_previous_employer,
    count(*) FILTER (WHERE greatest(invalid_benefit_amount, questionable_age, municipality_mismatch,
                                    industry_mismatch, unmatched) = 1)::BIGINT AS flagged_rows,
    {_rate("count(*) FILTER (WHERE greatest(invalid_benefit_amount, questionable_age, municipality_mismatch, industry_mismatch, unmatched) = 1)", "count(*)")} AS flagged_pct
FROM r GROUP BY province
"""

DUPLICATE_KEY_REPORT = """
SELECT 'personal_client_data.id' AS check_name, id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences,
    count(DISTINCT p) = 1 AS identical_rows
FROM personal_client_data p WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'ww_claims.claim_id', claim_id, count(*)::BIGINT, count(DISTINCT w) = 1
FROM ww_claims w WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1
UNION ALL
SELECT 'employer_data.employer_id', employer_id, count(*)::BIGINT, count(DISTINCT e) = 1
FROM employer_data e WHERE employer_id IS NOT NULL GROUP BY employer_id HAVING count(*) > 1
UNION ALL
SELECT 'client_benefit_join.client_id', c.id::VARCHAR, count(*)::BIGINT, count(DISTINCT (c, b)) = 1
FROM personal_client_data c JOIN benefit_data b ON c.id = b.client_id GROUP BY c.id HAVING count(*) > 1
"""

PROGRAM_EFFECT_BY_SECTOR = f"""
WITH {_CLAIM_ROWS},
g AS (
  SELECT industry_sector,
    count(*) FILTER (WHERE program = 1) AS np, count(*) FILTER (WHERE program = 0) AS nn,
    count(*) FILTER (WHERE program = 1 AND job_found = 1) AS sp, count(*) FILTER (WHERE program = 0 AND job_found = 1) AS sn,
    {_mean6('CASE WHEN program = 1 THEN weeks END')} AS wp, {_mean6('CASE WHEN program = 0 THEN weeks END')} AS wn,
    {_mean6('CASE WHEN program = 1 THEN total END')} AS cp, {_mean6('CASE WHEN program = 0 THEN total END')} AS cn
  FROM claim_rows WHERE program IS NOT NULL GROUP BY industry_sector
)
SELECT industry_sector, np::BIGINT AS participants, nn::BIGINT AS non_participants,
    CASE WHEN np > 0 THEN {_rate('sp', 'np')} END AS participant_success_rate_pct,
    CASE WHEN nn > 0 THEN {_rate('sn', 'nn')} END AS non_participant_success_rate_pct,
    CASE WHEN np > 0 AND nn > 0 THEN {_rate('sp', 'np')} - {_rate('sn', 'nn')} END AS success_rate_difference,
    wp AS participant_avg_weeks, wn AS non_participant_avg_weeks,
    CASE WHEN np > 0 AND nn > 0 THEN wp - wn END AS weeks_difference,
    cp AS participant_avg_total_benefit, cn AS non_participant_avg_total_benefit,
    CASE WHEN np > 0 AND nn > 0 THEN cp - cn END AS total_benefit_difference
FROM g
"""

CLAIM_EVENTS_DAILY = """
SELECT (changed_at AT TIME ZONE 'UTC')::DATE AS change_date,
    CASE WHEN upper(trim(op, ' ' || chr(160))) IN ('U','UPDATE','UPSERT') THEN 'upsert'
         WHEN upper(trim(op, ' ' || chr(160))) IN ('D','DELETE') THEN 'delete' ELSE 'other' END AS op_kind,
    count(DISTINCT change_id)::BIGINT AS changes, count(DISTINCT claim_id)::BIGINT AS claims
FROM ww_claim_changes GROUP BY 1, 2
"""

_ORACLES_MORE = {
    "program_effect_by_sector": PROGRAM_EFFECT_BY_SECTOR,
    "duplicate_key_report": DUPLICATE_KEY_REPORT,
    "quality_flags_by_province": QUALITY_FLAGS_BY_PROVINCE,
    "bronze_claims_load": BRONZE_CLAIMS_LOAD,
    "bronze_employer_load": BRONZE_EMPLOYER_LOAD,
    "bronze_client_load": BRONZE_CLIENT_LOAD,
    "bronze_benefit_load": BRONZE_BENEFIT_LOAD,
    "flag_value_audit": FLAG_VALUE_AUDIT,
    "accepted_values_report": ACCEPTED_VALUES_REPORT,
    "referential_integrity_report": REFERENTIAL_INTEGRITY_REPORT,
    "required_field_violations": REQUIRED_FIELD_VIOLATIONS,
    "claim_change_merge": CLAIM_CHANGE_MERGE,
    "province_dashboard_stream": PROVINCE_DASHBOARD,
    "client_profile_history": CLIENT_PROFILE_HISTORY,
    "benefit_profile_as_of": BENEFIT_PROFILE_AS_OF,
    "late_change_audit": LATE_CHANGE_AUDIT,
    "month_diff_modes": MONTH_DIFF_MODES,
    "benefit_duration_gap": BENEFIT_DURATION_GAP,
    "claims_started_by_month": CLAIMS_STARTED_BY_MONTH,
    "seasonal_claim_pattern": SEASONAL_CLAIM_PATTERN,
    "time_to_reemployment": TIME_TO_REEMPLOYMENT,
    "repeat_claimants": REPEAT_CLAIMANTS,
    "municipality_rollup": MUNICIPALITY_ROLLUP,
    "small_cell_suppression": SMALL_CELL_SUPPRESSION,
    "sector_flows": SECTOR_FLOWS,
    "duration_by_salary_bracket": DURATION_BY_SALARY_BRACKET,
    "monthly_caseload": MONTHLY_CASELOAD,
    "regional_success_variance": REGIONAL_SUCCESS_VARIANCE,
}


REEMPLOYMENT_CURVES = f"""
WITH c AS (
  SELECT *, CASE WHEN claim_start_date <= DATE '2025-12-31' THEN claim_start_date END AS s,
    CASE WHEN job_found_date <= DATE '2025-12-31' THEN job_found_date END AS f,
    CASE WHEN claim_end_date <= DATE '2025-12-31' THEN claim_end_date END AS e
  FROM (SELECT DISTINCT * FROM ww_claims)
),
t AS (
  SELECT coalesce(f, e, DATE '2025-12-31') - s AS day, f IS NOT NULL AS job, unnest([
    {{'d': 'province', 'g': {_norm('province')}}}, {{'d': 'age_group', 'g': {_age_group('age')}}},
    {{'d': 'education_level_standardized', 'g': {_edu_code('education_level')}}},
    {{'d': 'reintegration_program', 'g': ({_flag('reintegration_program', True)})::VARCHAR}}]) AS x
  FROM c WHERE coalesce(f, e, DATE '2025-12-31') >= s
),
n AS (SELECT x.d AS d, x.g AS g, day, count(*) AS n, count(*) FILTER (job) AS j FROM t GROUP BY ALL),
days AS (SELECT d, day, sum(j) AS dj FROM n GROUP BY ALL HAVING sum(j) > 0),
risk AS (SELECT days.d, days.day, dj, sum(n) AS r FROM days JOIN n ON n.d = days.d AND n.day >= days.day GROUP BY ALL),
grid AS (
  SELECT risk.*, n.g, coalesce(sum(n.n) FILTER (n.day >= risk.day), 0) AS rg, coalesce(sum(n.j) FILTER (n.day = risk.day), 0) AS jg
  FROM risk JOIN n ON n.d = risk.d GROUP BY ALL
),
test AS (
  SELECT d, g, sum(jg - dj * rg / r) AS gap,
    sum(CASE WHEN r > 1 THEN dj * (rg / r) * ((r - rg) / r) * (r - dj) / (r - 1) ELSE 0 END) AS v
  FROM grid GROUP BY ALL
)
SELECT grid.d AS dimension, grid.g AS group_value, day::INTEGER AS day, rg::BIGINT AS at_risk, jg::BIGINT AS jobs,
  product(1 - jg / rg) OVER (PARTITION BY grid.d, grid.g ORDER BY day) AS without_job,
  CASE WHEN v > 0 THEN gap * gap / v END AS logrank_chi_square
FROM grid JOIN test ON grid.d = test.d AND grid.g IS NOT DISTINCT FROM test.g WHERE jg > 0
"""

CLAIM_LABOUR_MARKET = f"""
WITH c AS (
  SELECT DISTINCT claim_id, {_norm('province')} AS p, {_norm('municipality')} AS m, date_trunc('month', claim_start_date) AS a,
    date_trunc('month', least(job_found_date, claim_end_date)) AS b
  FROM ww_claims
),
f AS (SELECT {_norm('province')} AS p, {_norm('municipality')} AS m, period, job_vacancies, inflation_pct FROM (SELECT DISTINCT * FROM economic_indicators))
SELECT claim_id, count(f.period)::BIGINT AS figures, count(DISTINCT f.period)::BIGINT AS months,
  avg(job_vacancies) AS avg_job_vacancies, avg(inflation_pct)::DOUBLE AS avg_inflation_pct
FROM c LEFT JOIN f ON f.p = c.p AND f.m = c.m AND f.period >= a AND (b IS NULL OR f.period <= b) GROUP BY claim_id
"""


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {
        "claims_by_province": CLAIMS_BY_PROVINCE,
        "claims_by_industry": CLAIMS_BY_INDUSTRY,
        "claims_by_demographics": CLAIMS_BY_DEMOGRAPHICS,
        "claims_by_employer": CLAIMS_BY_EMPLOYER,
        "claims_by_reason": CLAIMS_BY_REASON,
        "claims_by_program": CLAIMS_BY_PROGRAM,
        "provincial_success": PROVINCIAL_SUCCESS,
        "industry_recovery": INDUSTRY_RECOVERY,
        "education_impact": EDUCATION_IMPACT,
        "employer_impact": EMPLOYER_IMPACT,
        "claim_reason_impact": CLAIM_REASON_IMPACT,
        "program_effectiveness": PROGRAM_EFFECTIVENESS,
        "provincial_overview": PROVINCIAL_OVERVIEW,
        "industry_overview": INDUSTRY_OVERVIEW,
        "education_overview": EDUCATION_OVERVIEW,
        "employer_overview": EMPLOYER_OVERVIEW,
        "above_average_provinces": ABOVE_AVERAGE_PROVINCES,
        "province_industry_cross": PROVINCE_INDUSTRY_CROSS,
        "benefits_by_region": BENEFITS_BY_REGION,
        "benefits_by_type": BENEFITS_BY_TYPE,
        "benefits_by_demographics": BENEFITS_BY_DEMOGRAPHICS,
        "benefits_by_experience": BENEFITS_BY_EXPERIENCE,
        "claim_categories": CLAIM_CATEGORIES,
        "claim_outcomes": CLAIM_OUTCOMES,
        "client_categories": CLIENT_CATEGORIES,
        "client_benefit_join": CLIENT_BENEFIT_JOIN,
        "previous_employer_enrichment": PREVIOUS_EMPLOYER_ENRICHMENT,
        "new_employer_enrichment": NEW_EMPLOYER_ENRICHMENT,
        **_ORACLES_MORE,
        "claims_analytics_build": CLAIMS_ANALYTICS_BUILD,
        "benefit_analysis_build": BENEFIT_ANALYSIS_BUILD,
        "claims_gold_after_changes": CLAIMS_GOLD_AFTER_CHANGES,
        "data_quality_report": DATA_QUALITY_REPORT,
        "layer_refresh": LAYER_REFRESH,
        "silver_claims_analysis": SILVER_CLAIMS_ANALYSIS,
        "silver_demographics_benefit": SILVER_DEMOGRAPHICS_BENEFIT,
        "top_benefit_claims": TOP_BENEFIT_CLAIMS,
        "top_layoff_employers": TOP_LAYOFF_EMPLOYERS,
        "employer_mobility_clusters": EMPLOYER_MOBILITY_CLUSTERS,
        "claims_csv_ingest": CLAIMS_CSV_INGEST,
        "pseudonymized_claims_extract": PSEUDONYMIZED_CLAIMS_EXTRACT,
        "reemployment_curves": REEMPLOYMENT_CURVES,
        "claim_labour_market": CLAIM_LABOUR_MARKET,
        "economic_indicator_correlation": ECONOMIC_INDICATOR_CORRELATION,
        "full_refresh_run": FULL_REFRESH_RUN,
        "client_benefit_spells": CLIENT_BENEFIT_SPELLS,
        "claim_audit_trail": CLAIM_AUDIT_TRAIL,
        "program_effect_adjusted": PROGRAM_EFFECT_ADJUSTED,
        "claims_csv_to_gold": CLAIMS_CSV_TO_GOLD,
        "gold_report_pack": GOLD_REPORT_PACK,
        # The streaming jobs end in the same tables as their batch jobs.
        "claim_change_stream": CLAIM_CHANGE_MERGE,
        "client_profile_history_stream": CLIENT_PROFILE_HISTORY,
        "claim_events_daily_stream": CLAIM_EVENTS_DAILY,
        "claims_csv_stream_ingest": CLAIMS_CSV_INGEST,
    }


# ---------------------------------------------------------------- stacked gold tables

def _stacked_claims_sql(claim_rows_cte: str) -> str:
    as_of = "TIMESTAMP '2026-01-01 00:00:00'"
    base = f"""count(*)::BIGINT AS total_count, sum(job_found)::BIGINT AS successful_reintegrations,
        {_rate('sum(job_found)', 'count(*)')} AS success_rate_pct, {_mean6('weeks')} AS avg_claim_duration_weeks"""

    def part(label: str, dims: list[str], metrics: str, where: str = "") -> str:
        d = dims + ["NULL"] * (3 - len(dims))
        group = ", ".join(dims)
        return (f"SELECT '{label}' AS analysis_type, {d[0]}::VARCHAR AS dimension_1, {d[1]}::VARCHAR AS dimension_2, "
                f"{d[2]}::VARCHAR AS dimension_3, {base}, {metrics}, {as_of} AS _calculated_at "
                f"FROM claim_rows {where} GROUP BY {group}")

    program = "CASE program WHEN 1 THEN 'Participated' WHEN 0 THEN 'Did not participate' END"
    parts = [
        part("provincial", ["province"],
             f"{_mean6('total')} AS avg_metric_1, sum(total)::DOUBLE AS total_metric_1, {_mean6('salary')} AS avg_metric_2,"
             f" count(*) FILTER (WHERE program = 1)::BIGINT AS additional_metric_1"),
        part("industry", ["industry_sector"],
             f"{_mean6('total')} AS avg_metric_1, NULL::DOUBLE AS total_metric_1, {_mean6('salary')} AS avg_metric_2,"
             f" NULL::BIGINT AS additional_metric_1"),
        part("demographics", ["age_group", "gender", "education_level_standardized"],
             f"NULL::DOUBLE AS avg_metric_1, NULL::DOUBLE AS total_metric_1, {_mean6('salary')} AS avg_metric_2,"
             f" NULL::BIGINT AS additional_metric_1"),
        part("employer_characteristics", ["employer_size_category", "industry_sector"],
             f"{_mean6('layoffs')} AS avg_metric_1, NULL::DOUBLE AS total_metric_1, NULL::DOUBLE AS avg_metric_2,"
             f" count(*) FILTER (WHERE partnership = 1)::BIGINT AS additional_metric_1",
             "WHERE employer_size_category <> 'Unknown'"),
        part("claim_reasons", ["claim_reason"],
             f"{_mean6('total')} AS avg_metric_1, NULL::DOUBLE AS total_metric_1, NULL::DOUBLE AS avg_metric_2,"
             f" NULL::BIGINT AS additional_metric_1"),
        part("reintegration_programs", [program],
             "NULL::DOUBLE AS avg_metric_1, NULL::DOUBLE AS total_metric_1, NULL::DOUBLE AS avg_metric_2,"
             " NULL::BIGINT AS additional_metric_1", "WHERE program IS NOT NULL"),
    ]
    return f"WITH {claim_rows_cte}\n" + "\nUNION ALL\n".join(parts)


CLAIMS_ANALYTICS_BUILD = _stacked_claims_sql(_CLAIM_ROWS)

# The same stacked table over the claims with the change feed applied: the
# claim rows read the merged claims instead of the delivered ones.
CLAIMS_GOLD_AFTER_CHANGES = CLAIMS_ANALYTICS_BUILD.replace(
    "WITH \nclaim_rows AS (",
    "WITH current_claims AS (\n" + CLAIM_CHANGE_MERGE.strip() + "\n),\nclaim_rows AS (",
    1,
).replace("FROM ww_claims c\n  LEFT JOIN employer_data p", "FROM current_claims c\n  LEFT JOIN employer_data p", 1)


def _benefit_stacked_sql() -> str:
    as_of = "TIMESTAMP '2026-01-01 00:00:00'"
    base = f"""count(*)::BIGINT AS total_recipients,
        count(*) FILTER (WHERE transition = 1)::BIGINT AS successful_transitions,
        {_rate('count(*) FILTER (WHERE transition = 1)', 'count(*)')} AS transition_success_rate_pct,
        {_mean6('months')} AS avg_duration_months"""

    def part(label: str, dims: list[str], metrics: str) -> str:
        d = dims + ["NULL"] * (3 - len(dims))
        return (f"SELECT '{label}' AS analysis_type, {d[0]}::VARCHAR AS dimension_1, {d[1]}::VARCHAR AS dimension_2, "
                f"{d[2]}::VARCHAR AS dimension_3, {base}, {metrics}, {as_of} AS _calculated_at "
                f"FROM benefit_rows GROUP BY {', '.join(dims)}")

    none = ("NULL::DOUBLE AS avg_benefit_amount, NULL::DOUBLE AS total_benefit_amount, "
            "NULL::DOUBLE AS min_benefit_amount, NULL::DOUBLE AS max_benefit_amount")
    parts = [
        part("regional", ["region"],
             f"{_mean6('benefit_amount')} AS avg_benefit_amount, sum(benefit_amount)::DOUBLE AS total_benefit_amount, "
             f"min(benefit_amount)::DOUBLE AS min_benefit_amount, max(benefit_amount)::DOUBLE AS max_benefit_amount"),
        part("benefit_type", ["benefit_type"],
             f"{_mean6('benefit_amount')} AS avg_benefit_amount, NULL::DOUBLE AS total_benefit_amount, "
             f"NULL::DOUBLE AS min_benefit_amount, NULL::DOUBLE AS max_benefit_amount"),
        part("demographics", ["age_group", "gender", "education_level_standardized"], none),
        part("experience", ["experience_level", "industry"], none),
    ]
    return f"WITH {_BENEFIT_ROWS}\n" + "\nUNION ALL\n".join(parts)


BENEFIT_ANALYSIS_BUILD = _benefit_stacked_sql()


# ---------------------------------------------------------------- declared checks

def _data_quality_sql() -> str:
    """The 64 declared checks, computed from the sources the layers are built from."""
    rows: list[str] = []

    def nn(table: str, column: str, failures: str) -> None:
        rows.append(f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'not_null' AS \"check\", "
                    f"({failures})::BIGINT AS failures")

    def uq(table: str, column: str, source: str, key: str) -> None:
        rows.append(f"SELECT '{table}', '{column}', 'unique', (SELECT count(*) FROM (SELECT {key} FROM {source} "
                    f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1))::BIGINT")

    def nulls(source: str, expr: str) -> str:
        return f"SELECT count(*) FROM {source} WHERE ({expr}) IS NULL"

    def null_group(source: str, expr: str) -> str:
        return f"SELECT count(*) > 0 FROM {source} WHERE ({expr}) IS NULL"

    uq("bronze_personal_client", "client_id", "personal_client_data", "id")
    for col, src in [("client_id", "id"), ("age", "age"), ("gender", "gender"), ("region", "region")]:
        nn("bronze_personal_client", col, nulls("personal_client_data", src))
    for col in ("_loaded_at", "_source_system"):
        nn("bronze_personal_client", col, "0")
    for col in ("client_id", "benefit_type", "start_date", "benefit_amount"):
        nn("bronze_benefit_data", col, nulls("benefit_data", col))
    for col in ("_loaded_at", "_source_system"):
        nn("bronze_benefit_data", col, "0")
    uq("silver_demographics_benefit", "client_id", "client_benefits", "client_id")
    for col, expr in [("client_id", "client_id"), ("age", "age"), ("education_level_standardized", "'x'"),
                      ("region", "region"), ("benefit_type", "benefit_type"), ("age_group", "'x'"),
                      ("experience_level", "'x'")]:
        nn("silver_demographics_benefit", col, nulls("client_benefits", expr))
    nn("gold_benefit_analysis", "dimension_1",
       f"({null_group('client_benefits', 'region')})::INT + ({null_group('client_benefits', 'benefit_type')})::INT")
    for col in ("analysis_type", "total_recipients", "successful_transitions", "_calculated_at"):
        nn("gold_benefit_analysis", col, "0")
    uq("bronze_ww_claims", "claim_id", "ww_claims", "claim_id")
    for col, src in [("claim_id", "claim_id"), ("citizen_service_number", "bsn"), ("age", "age"),
                     ("gender", "gender"), ("education_level", "education_level"), ("municipality", "municipality"),
                     ("province", "province"), ("claim_start_date", "claim_start_date"),
                     ("benefit_duration_weeks", "benefit_duration_weeks"),
                     ("benefit_amount_weekly", "benefit_amount_weekly")]:
        nn("bronze_ww_claims", col, nulls("ww_claims", src))
    for col in ("_loaded_at", "_source_system"):
        nn("bronze_ww_claims", col, "0")
    uq("bronze_employer_data", "employer_id", "employer_data", "employer_id")
    for col in ("employer_id", "employer_name", "kvk_number", "industry_sector", "province", "employee_count",
                "annual_layoffs_2024"):
        nn("bronze_employer_data", col, nulls("employer_data", col))
    nn("bronze_employer_data", "_loaded_at", "0")
    uq("silver_claims_analysis", "claim_id", "claim_rows", "claim_id")
    for col, expr in [("claim_id", "claim_id"), ("citizen_service_number", "bsn"), ("age", "age"),
                      ("education_level_standardized", "education_level_standardized"), ("province", "province"),
                      ("job_found", "job_found"), ("age_group", "age_group"), ("salary_bracket", "'x'"),
                      ("total_benefit_amount", "total")]:
        nn("silver_claims_analysis", col, nulls("claim_rows", expr))
    nn("gold_analytics", "dimension_1",
       " + ".join(f"({null_group('claim_rows', e)})::INT" for e in ("province", "industry_sector", "claim_reason")))
    for col in ("analysis_type", "total_count", "successful_reintegrations", "success_rate_pct", "_calculated_at"):
        nn("gold_analytics", col, "0")
    client_benefits = f"""client_benefits AS (
  SELECT b.client_id, c.age, {_norm('c.region')} AS region, b.benefit_type
  FROM personal_client_data c JOIN benefit_data b ON c.id = b.client_id
)"""
    body = "\nUNION ALL\n".join(rows)
    return (f"WITH {_CLAIM_ROWS.strip()},\n{client_benefits},\nchecks(table_name, column_name, \"check\", failures) AS (\n{body}\n)\n"
            f"SELECT table_name, column_name, \"check\", failures, failures = 0 AS passed FROM checks")


DATA_QUALITY_REPORT = _data_quality_sql()


_TABLE_COUNTS = f"""
counts AS (
  SELECT 'bronze_personal_client' AS table_name, (SELECT count(*) FROM personal_client_data) AS row_count
  UNION ALL SELECT 'bronze_benefit_data', (SELECT count(*) FROM benefit_data)
  UNION ALL SELECT 'bronze_ww_claims', (SELECT count(*) FROM ww_claims)
  UNION ALL SELECT 'bronze_employer_data', (SELECT count(*) FROM employer_data)
  UNION ALL SELECT 'silver_demographics_benefit',
    (SELECT count(*) FROM personal_client_data c JOIN benefit_data b ON c.id = b.client_id)
  UNION ALL SELECT 'silver_claims_analysis',
    (SELECT count(*) FROM ww_claims c LEFT JOIN employer_data p ON c.employer_before = p.employer_name
     LEFT JOIN employer_data n ON c.employer_after = n.employer_name)
  UNION ALL SELECT 'gold_benefit_analysis', (SELECT count(*) FROM ({BENEFIT_ANALYSIS_BUILD}))
  UNION ALL SELECT 'gold_analytics', (SELECT count(*) FROM ({CLAIMS_ANALYTICS_BUILD}))
)"""

LAYER_REFRESH = f"WITH {_TABLE_COUNTS.strip()}\nSELECT table_name, row_count::BIGINT AS row_count FROM counts"

FULL_REFRESH_RUN = f"""
WITH {_TABLE_COUNTS.strip()},
q AS ({DATA_QUALITY_REPORT}),
f AS (SELECT table_name, count(*) FILTER (WHERE failures > 0) AS failed FROM q GROUP BY table_name)
SELECT counts.table_name, counts.row_count::BIGINT AS row_count, coalesce(f.failed, 0)::BIGINT AS failed_checks
FROM counts LEFT JOIN f ON counts.table_name = f.table_name
"""


# ---------------------------------------------------------------- silver tables and top-k reports

_AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"

SILVER_CLAIMS_ANALYSIS = f"""
SELECT c.claim_id, c.bsn AS citizen_service_number, c.age, {_norm('c.gender')} AS gender,
    {_edu_code('c.education_level')} AS education_level_standardized, {_norm('c.municipality')} AS municipality,
    {_norm('c.province')} AS province, {_norm('c.industry_sector')} AS industry_sector, c.job_title,
    c.salary_before_unemployment, c.employer_before, c.employer_after, c.claim_start_date, c.claim_end_date,
    c.benefit_duration_weeks, c.benefit_amount_weekly,
    (c.benefit_duration_weeks * c.benefit_amount_weekly)::DECIMAL(19,2) AS total_benefit_amount,
    {_norm('c.claim_reason')} AS claim_reason, {_flag('c.reintegration_program', True)} AS reintegration_program,
    c.job_found_date, CASE WHEN c.job_found_date IS NOT NULL THEN 1 ELSE 0 END AS job_found,
    CASE WHEN c.job_found_date <= c.claim_end_date THEN 1 WHEN c.job_found_date > c.claim_end_date THEN 0 END
      AS reintegration_success,
    {_weeks('c')} AS actual_claim_duration_weeks,
    p.kvk_number AS employer_kvk, p.industry_sector AS employer_industry, p.province AS employer_province,
    p.employee_count AS employer_size, p.annual_layoffs_2024,
    {_flag('p.reintegration_partnerships', True)} AS employer_has_reintegration,
    n.industry_sector AS new_employer_industry, n.province AS new_employer_province,
    n.employee_count AS new_employer_size, {_age_group('c.age')} AS age_group,
    {_salary_bracket('c.salary_before_unemployment')} AS salary_bracket,
    {_size_category('p.employee_count')} AS employer_size_category,
    CASE WHEN c.municipality <> p.municipality THEN 1 ELSE 0 END AS municipality_mismatch,
    CASE WHEN c.industry_sector <> p.industry_sector THEN 1 ELSE 0 END AS industry_mismatch,
    CASE WHEN c.benefit_amount_weekly > 0 THEN 0 ELSE 1 END AS invalid_benefit_amount,
    CASE WHEN c.age < 18 OR c.age > 67 THEN 1 ELSE 0 END AS questionable_age,
    CASE WHEN p.employer_name IS NOT NULL THEN {_AS_OF} END AS _last_updated,
    {_AS_OF} AS _processed_at
FROM ww_claims c
LEFT JOIN employer_data p ON c.employer_before = p.employer_name
LEFT JOIN employer_data n ON c.employer_after = n.employer_name
"""

SILVER_DEMOGRAPHICS_BENEFIT = f"""
SELECT b.client_id, c.age, {_norm('c.gender')} AS gender,
    {_edu_keyword('c.education_level')} AS education_level_standardized, {_norm('c.region')} AS region,
    {_norm('c.industry')} AS industry, c.years_experience, c.last_employer, b.benefit_type, b.start_date, b.end_date,
    (CASE WHEN b.end_date IS NOT NULL THEN {_months('b.start_date', 'b.end_date')} ELSE b.duration_months END)::INTEGER
      AS actual_duration_months,
    b.duration_months AS reported_duration_months, {_flag('b.transition_to_work', False)} AS transition_to_work,
    b.benefit_amount, CASE WHEN c.region <> b.region THEN 1 ELSE 0 END AS region_mismatch,
    CASE WHEN b.benefit_amount > 0 THEN 0 ELSE 1 END AS invalid_benefit_amount,
    CASE WHEN c.age < 18 OR c.age > 100 THEN 1 ELSE 0 END AS questionable_age,
    {_age_group('c.age')} AS age_group, {_experience('c.years_experience')} AS experience_level,
    {_AS_OF} AS _last_updated, {_AS_OF} AS _processed_at
FROM personal_client_data c JOIN benefit_data b ON c.id = b.client_id
"""

# Ties at the cut go to the lowest claim id, as in the job.
TOP_BENEFIT_CLAIMS = f"""
WITH s AS ({SILVER_CLAIMS_ANALYSIS.strip()}),
t AS (SELECT * FROM s ORDER BY total_benefit_amount DESC NULLS LAST, claim_id LIMIT 20)
SELECT claim_id, age, gender, education_level_standardized, province, industry_sector, salary_before_unemployment,
    {_round_from6('total_benefit_amount', 0)} AS total_benefit_euros,
    {_round_from6('actual_claim_duration_weeks', 1)} AS actual_weeks_on_benefit,
    CASE WHEN job_found = 1 THEN 'Yes' ELSE 'No' END AS found_new_job,
    CASE WHEN reintegration_success = 1 THEN 'Yes' ELSE 'No' END AS successful_reintegration,
    employer_size_category, CASE WHEN employer_has_reintegration = 1 THEN 'Yes' ELSE 'No' END AS employer_partnership
FROM t
"""

# Ties at the cut go to the smallest employer name, as in the job.
TOP_LAYOFF_EMPLOYERS = f"""
WITH {_CLAIMS_ONCE},
g AS (SELECT employer_before, count(*) AS claims, count(job_found_date) AS successful FROM claims_once
      WHERE employer_before IS NOT NULL GROUP BY employer_before ORDER BY claims DESC, employer_before LIMIT 20),
r AS (SELECT employer_name, count(*) AS n, min(kvk_number) AS kvk, min(employee_count) AS size FROM employer_data
      WHERE employer_name IS NOT NULL GROUP BY employer_name)
SELECT g.employer_before, g.claims::BIGINT AS claims, g.successful::BIGINT AS successful,
    {_rate('g.successful', 'g.claims')} AS success_rate_pct, coalesce(r.n, 0)::BIGINT AS matched_employers,
    CASE WHEN r.n = 1 THEN r.kvk END AS kvk_number, CASE WHEN r.n = 1 THEN r.size END AS employee_count
FROM g LEFT JOIN r ON g.employer_before = r.employer_name
"""

# Reachability by a recursive union (every node with every node it reaches),
# fine for test-sized data; the job itself propagates labels instead.
EMPLOYER_MOBILITY_CLUSTERS = """
WITH RECURSIVE moves AS (
  SELECT employer_before AS a, employer_after AS b FROM ww_claims
  WHERE employer_before IS NOT NULL AND employer_after IS NOT NULL AND employer_before <> employer_after
),
edges AS (SELECT DISTINCT a AS src, b AS dst FROM moves UNION SELECT DISTINCT b, a FROM moves),
reach(node, other) AS (
  SELECT DISTINCT src, src FROM edges
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON r.other = e.src
),
comp AS (SELECT node, min(other) AS cluster FROM reach GROUP BY node),
sizes AS (SELECT cluster, count(*) AS cluster_size FROM comp GROUP BY cluster),
per_name AS (SELECT name, count(*) AS moves FROM (SELECT a AS name FROM moves UNION ALL SELECT b FROM moves)
             GROUP BY name)
SELECT comp.node AS employer_name, comp.cluster, sizes.cluster_size::BIGINT AS cluster_size,
    per_name.moves::BIGINT AS moves
FROM comp JOIN sizes USING (cluster) JOIN per_name ON per_name.name = comp.node
"""


def _csv_ingest_sql() -> str:
    """Valid claim records from raw file lines, parsed by field extraction
    (a quoted field or a run without commas after each comma)."""
    def ok_int(x: str) -> str:
        return f"({x} IS NULL OR (regexp_full_match({x}, '-?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL))"

    def ok_dec(x: str, t: str) -> str:
        return (f"({x} IS NULL OR (regexp_full_match({x}, '-?[0-9]+([.][0-9]{{1,2}})?') "
                f"AND TRY_CAST({x} AS {t}) IS NOT NULL))")

    def ok_date(x: str) -> str:
        return (f"({x} IS NULL OR (regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"AND TRY_CAST({x} AS DATE) IS NOT NULL))")

    valid = " AND ".join([
        "len(v) = 19", ok_int("v[3]"), ok_int("v[13]"), ok_dec("v[10]", "DECIMAL(10,2)"),
        ok_dec("v[14]", "DECIMAL(8,2)"), ok_date("v[11]"), ok_date("v[12]"), ok_date("v[16]"),
    ])
    return f"""
WITH l AS (
  SELECT file_name, line_number,
    regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS t
  FROM ww_claims_csv WHERE line_number <> 1
),
f AS (
  SELECT file_name, line_number,
    list_transform(regexp_extract_all(t, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1),
      lambda x: CASE WHEN x = '' THEN NULL
                     WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS v
  FROM l WHERE t <> ''
)
SELECT v[1] AS claim_id, v[2] AS bsn, CAST(v[3] AS INTEGER) AS age, v[4] AS gender, v[5] AS education_level,
    v[6] AS municipality, v[7] AS province, v[8] AS industry_sector, v[9] AS job_title,
    CAST(v[10] AS DECIMAL(10,2)) AS salary_before_unemployment, CAST(v[11] AS DATE) AS claim_start_date,
    CAST(v[12] AS DATE) AS claim_end_date, CAST(v[13] AS INTEGER) AS benefit_duration_weeks,
    CAST(v[14] AS DECIMAL(8,2)) AS benefit_amount_weekly, v[15] AS reintegration_program,
    CAST(v[16] AS DATE) AS job_found_date, v[17] AS employer_before, v[18] AS employer_after,
    v[19] AS claim_reason, file_name, line_number
FROM f WHERE {valid}
"""


CLAIMS_CSV_INGEST = _csv_ingest_sql()


# With the job's default pseudonym key.
PSEUDONYMIZED_CLAIMS_EXTRACT = f"""
WITH {_CLAIMS_ONCE},
k AS (SELECT *, sha256('returnflow-default-pseudonym-key' || '|' || bsn) AS d FROM claims_once c)
SELECT claim_id, CASE WHEN bsn IS NOT NULL THEN (CASE WHEN contains(d, bsn) THEN sha256(d || bsn) ELSE d END) END
      AS claimant_key,
    {_age_group('age')} AS age_group, {_norm('gender')} AS gender,
    {_edu_code('education_level')} AS education_level_standardized, {_norm('province')} AS province,
    {_norm('industry_sector')} AS industry_sector, date_trunc('month', claim_start_date)::DATE AS claim_start_month,
    CASE WHEN job_found_date IS NOT NULL THEN 1 ELSE 0 END AS job_found,
    {_weeks('k')}::DOUBLE AS actual_claim_duration_weeks,
    (benefit_duration_weeks * benefit_amount_weekly)::DECIMAL(19,2) AS total_benefit_amount
FROM k
"""

ECONOMIC_INDICATOR_CORRELATION = f"""
WITH {_CLAIMS_ONCE},
o AS (
  SELECT {_norm('province')} AS province, date_trunc('month', claim_start_date)::DATE AS month,
    count(job_found_date) / count(*) AS success_rate
  FROM claims_once WHERE claim_start_date IS NOT NULL GROUP BY 1, 2
),
e AS (
  SELECT {_norm('province')} AS province, date_trunc('month', period)::DATE AS month,
    sum(regional_output)::DOUBLE AS regional_output, avg(inflation_pct)::DOUBLE AS inflation_pct,
    sum(job_vacancies)::DOUBLE AS job_vacancies
  FROM (SELECT DISTINCT * FROM economic_indicators) GROUP BY 1, 2
),
s AS (
  SELECT province, success_rate, unnest(['regional_output', 'inflation_pct', 'job_vacancies']) AS indicator,
    unnest([regional_output, inflation_pct, job_vacancies]) AS x
  FROM o JOIN e USING (province, month)
),
c AS (
  SELECT *, success_rate - avg(success_rate) OVER w AS sc, x - avg(x) OVER w AS xc FROM s WHERE x IS NOT NULL
  WINDOW w AS (PARTITION BY indicator, province)
)
SELECT indicator, count(*)::BIGINT AS province_months, corr(success_rate, x) AS correlation,
    corr(sc, xc) AS within_province_correlation
FROM c GROUP BY indicator
"""

CLAIMS_CSV_TO_GOLD = CLAIMS_ANALYTICS_BUILD.replace(
    "WITH \nclaim_rows AS (",
    "WITH delivered_claims AS (\n" + CLAIMS_CSV_INGEST.strip() + "\n),\nclaim_rows AS (",
    1,
).replace("FROM ww_claims c\n  LEFT JOIN employer_data p", "FROM delivered_claims c\n  LEFT JOIN employer_data p", 1)


def _effect_sql() -> str:
    values = {
        "job_found": "CASE WHEN job_found_date IS NOT NULL THEN 1 ELSE 0 END",
        "reintegration_success": "CASE WHEN job_found_date <= claim_end_date THEN 1 WHEN job_found_date > claim_end_date THEN 0 END",
        "actual_claim_duration_weeks": _weeks("c"),
        "total_benefit_amount": "c.benefit_duration_weeks * c.benefit_amount_weekly",
    }
    rows = " UNION ALL ".join(
        f"SELECT '{name}' AS outcome, {_age_group('age')} AS a, {_norm('gender')} AS g, {_edu_code('education_level')} AS e, "
        f"{_flag('reintegration_program', True)} AS f, ({value})::DOUBLE AS x FROM claims_once c"
        for name, value in values.items()
    )
    return f"""
WITH {_CLAIMS_ONCE},
r AS (SELECT * FROM ({rows}) WHERE f IS NOT NULL),
whole AS (
  SELECT outcome, count(x) FILTER (WHERE f = 1) AS participants, count(x) FILTER (WHERE f = 0) AS non_participants,
    avg(x) FILTER (WHERE f = 1) - avg(x) FILTER (WHERE f = 0) AS crude_difference
  FROM r GROUP BY outcome
),
cells AS (
  SELECT outcome, count(x) FILTER (WHERE f = 1) AS p, count(x) FILTER (WHERE f = 0) AS q,
    avg(x) FILTER (WHERE f = 1) - avg(x) FILTER (WHERE f = 0) AS d,
    var_samp(x) FILTER (WHERE f = 1) AS v, var_samp(x) FILTER (WHERE f = 0) AS w
  FROM r GROUP BY outcome, a, g, e HAVING p >= 2 AND q >= 2
),
adjusted AS (
  SELECT outcome, sum(p)::BIGINT AS compared, sum(p * d) / sum(p) AS adjusted_difference,
    sqrt(sum(p * p * (v / p + w / q))) / sum(p) AS std_error
  FROM cells GROUP BY outcome
)
SELECT outcome, participants, non_participants, crude_difference, compared, adjusted_difference, std_error
FROM whole LEFT JOIN adjusted USING (outcome)
"""


PROGRAM_EFFECT_ADJUSTED = _effect_sql()


def _pack_sql() -> str:
    reports = {
        "provincial_success": (PROVINCIAL_SUCCESS, "province, NULL, NULL, total_ww_claims, reintegration_success_rate, avg_weeks_on_benefits"),
        "industry_recovery": (INDUSTRY_RECOVERY, "industry_sector, NULL, NULL, total_layoffs, reintegration_rate, avg_benefit_weeks"),
        "education_impact": (EDUCATION_IMPACT, "age_group, gender, education_level, total_claimants, employment_success_rate, avg_benefit_weeks"),
        "employer_impact": (EMPLOYER_IMPACT, "company_size_category, industry, NULL, total_layoffs, reintegration_success_rate, avg_benefit_weeks"),
        "claim_reason_impact": (CLAIM_REASON_IMPACT, "unemployment_reason, NULL, NULL, total_claims, reintegration_success_rate, avg_benefit_weeks"),
        "program_effectiveness": (PROGRAM_EFFECTIVENESS, "program_participation, NULL, NULL, total_claimants, employment_success_rate, avg_claim_duration_weeks"),
        "above_average_provinces": (ABOVE_AVERAGE_PROVINCES, "province, NULL, NULL, total_claims, success_rate, avg_weeks_on_benefits"),
    }
    parts = " UNION ALL ".join(f"SELECT '{name}', {columns} FROM ({sql})" for name, (sql, columns) in reports.items())
    return f"SELECT * FROM ({parts}) AS t(report, dimension_1, dimension_2, dimension_3, total_count, success_rate_pct, avg_weeks)"


GOLD_REPORT_PACK = _pack_sql()
