"""Column expressions shared by every layer.

Each function takes and returns ``Column`` objects, so they compile into the
surrounding projection and stay inside whole-stage code generation; nothing
here runs Python per row.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted spellings of a yes/no flag after trimming and lower-casing.
FLAG_TRUE = ["yes", "y", "true", "1"]
FLAG_FALSE = ["no", "n", "false", "0"]
# The Dutch words the claim and employer sources also use.
FLAG_TRUE_DUTCH = ["ja"]
FLAG_FALSE_DUTCH = ["nee"]

# Claim education codes (compared after upper-casing, without trimming) and
# their labels.
EDUCATION_CODES = [
    ("WO", "University (WO)"),
    ("HBO", "Applied Sciences (HBO)"),
    ("MBO", "Vocational (MBO)"),
    ("VMBO", "Pre-vocational (VMBO)"),
    ("HAVO", "General Secondary (HAVO)"),
    ("VWO", "Pre-university (VWO)"),
]

# Client education keywords, tested in this order as case-insensitive
# substrings; the first hit gives the label.
EDUCATION_KEYWORDS = [
    (["bachelor"], "Bachelor's Degree"),
    (["master"], "Master's Degree"),
    (["phd", "doctorate"], "Doctorate"),
    (["high school", "secondary"], "High School"),
]

# Inclusive age bands; every other age, NULL included, is "65+".
AGE_BANDS = [(18, 25, "18-25"), (26, 35, "26-35"), (36, 45, "36-45"), (46, 55, "46-55"), (56, 65, "56-65")]
AGE_OTHER = "65+"

# Years of experience thresholds, highest first; below 1 (or NULL) is entry level.
EXPERIENCE_LEVELS = [(15, "Senior (15+ years)"), (5, "Mid-level (5-14 years)"), (1, "Junior (1-4 years)")]
EXPERIENCE_OTHER = "Entry level (0 years)"

# Monthly salary brackets in euros.  The middle bands are closed ranges on
# whole-euro bounds, so 4000.01..4000.99 falls in no band and is "Unknown".
SALARY_LOW = "Low (< €2,500)"
SALARY_MEDIUM = "Medium (€2,500-€4,000)"
SALARY_HIGH = "High (€4,001-€6,000)"
SALARY_VERY_HIGH = "Very High (> €6,000)"

# Employer size bands by employee count.
SIZE_SMALL = "Small (< 50)"
SIZE_MEDIUM = "Medium (50-250)"
SIZE_LARGE = "Large (251-1000)"
SIZE_VERY_LARGE = "Very Large (> 1000)"

UNKNOWN = "Unknown"

# Padding characters stripped when normalizing text: the ASCII space and the
# no-break space (U+00A0) that some source systems emit.
PAD_CHARS = " \u00a0"

# Weeks per month used to turn a claim's months into weeks.
WEEKS_PER_MONTH = Decimal("4.33")

MONTH_MODES = ("boundary", "elapsed", "days30", "days30_44")


# ---------------------------------------------------------------- text

def strip_pad(c: Column) -> Column:
    """Strip leading and trailing spaces (ASCII and no-break)."""
    return F.trim(c, F.lit(PAD_CHARS))


def norm(c: Column) -> Column:
    """Upper-case and strip leading and trailing spaces."""
    return F.upper(strip_pad(c))


def default_unknown(c: Column) -> Column:
    return F.coalesce(c, F.lit(UNKNOWN))


# ---------------------------------------------------------------- flags

def parse_flag(c: Column, bilingual: bool = False) -> Column:
    """Read a yes/no text as 1, 0 or NULL.

    ``bilingual`` also accepts ``ja`` and ``nee``.  Anything else, NULL
    included, gives NULL.
    """
    v = F.lower(strip_pad(c))
    yes = FLAG_TRUE + (FLAG_TRUE_DUTCH if bilingual else [])
    no = FLAG_FALSE + (FLAG_FALSE_DUTCH if bilingual else [])
    return F.when(v.isin(yes), F.lit(1)).when(v.isin(no), F.lit(0)).cast(T.IntegerType())


def flag_label(c: Column, yes: str = "Yes", no: str = "No") -> Column:
    """``yes`` for a flag of 1, ``no`` for 0 and for NULL."""
    return F.when(c == 1, F.lit(yes)).otherwise(F.lit(no))


# ---------------------------------------------------------------- categories

def education_by_code(c: Column) -> Column:
    """Label a claim's education code (upper-cased, not trimmed)."""
    up = F.upper(c)
    out = None
    for code, label in EDUCATION_CODES:
        out = (F.when(up == code, F.lit(label)) if out is None
               else out.when(up == code, F.lit(label)))
    return out.otherwise(default_unknown(c))


def education_by_keyword(c: Column) -> Column:
    """Label a client's free-text education by the first matching keyword."""
    low = F.lower(c)
    out = None
    for words, label in EDUCATION_KEYWORDS:
        test = None
        for w in words:
            hit = low.contains(w)
            test = hit if test is None else (test | hit)
        out = F.when(test, F.lit(label)) if out is None else out.when(test, F.lit(label))
    return out.otherwise(default_unknown(c))


def age_group(age: Column) -> Column:
    out = None
    for lo, hi, label in AGE_BANDS:
        test = age.between(lo, hi)
        out = F.when(test, F.lit(label)) if out is None else out.when(test, F.lit(label))
    return out.otherwise(F.lit(AGE_OTHER))


def experience_level(years: Column) -> Column:
    out = None
    for floor, label in EXPERIENCE_LEVELS:
        test = years >= floor
        out = F.when(test, F.lit(label)) if out is None else out.when(test, F.lit(label))
    return out.otherwise(F.lit(EXPERIENCE_OTHER))


def salary_bracket(salary: Column) -> Column:
    return (
        F.when(salary < 2500, F.lit(SALARY_LOW))
        .when(salary.between(2500, 4000), F.lit(SALARY_MEDIUM))
        .when(salary.between(4001, 6000), F.lit(SALARY_HIGH))
        .when(salary > 6000, F.lit(SALARY_VERY_HIGH))
        .otherwise(F.lit(UNKNOWN))
    )


def employer_size_category(n: Column) -> Column:
    return (
        F.when(n < 50, F.lit(SIZE_SMALL))
        .when(n.between(50, 250), F.lit(SIZE_MEDIUM))
        .when(n.between(251, 1000), F.lit(SIZE_LARGE))
        .when(n > 1000, F.lit(SIZE_VERY_LARGE))
        .otherwise(F.lit(UNKNOWN))
    )


# ---------------------------------------------------------------- quality flags

def differs(a: Column, b: Column) -> Column:
    """1 when both raw values are present and differ in any character, else 0."""
    return F.when(a != b, F.lit(1)).otherwise(F.lit(0))


def invalid_amount(c: Column) -> Column:
    """1 when an amount is missing, zero or negative."""
    return F.when(c > 0, F.lit(0)).otherwise(F.lit(1))


def questionable_age(age: Column, max_age: int) -> Column:
    """1 when the age is under 18 or above ``max_age``; NULL gives 0."""
    return F.when((age < 18) | (age > max_age), F.lit(1)).otherwise(F.lit(0))


def job_found(found_date: Column) -> Column:
    return found_date.isNotNull().cast(T.IntegerType())


def reintegration_success(found_date: Column, end_date: Column) -> Column:
    """1 if the job came on or before the claim's end, 0 if later, else NULL."""
    return (found_date <= end_date).cast(T.IntegerType())


def last_updated(a: Column, b: Column) -> Column:
    """``a`` when it is at least ``b``, else ``b``; NULL when ``b`` is NULL
    and ``a`` is not comparable (unlike ``greatest``, which skips NULLs)."""
    return F.when(a >= b, a).otherwise(b)


def run_timestamp(as_of: datetime | None = None) -> Column:
    """The run's lineage timestamp: pinned when ``as_of`` is given."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast(T.TimestampType())


# ---------------------------------------------------------------- dates

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone.

    Whole days since the epoch in microseconds; the remainder is removed
    before dividing, so the division is exact.
    """
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast(T.IntegerType()))


def month_diff(start: Column, end: Column, mode: str = "boundary") -> Column:
    """Whole months from ``start`` to ``end`` under one of four meanings.

    boundary   calendar-month boundaries crossed: 2021-01-31 -> 2021-02-01 is 1
    elapsed    boundary, less one when the day of month is not yet reached
    days30     days / 30, truncated toward zero
    days30_44  days / 30.44, truncated toward zero
    """
    boundary = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    if mode == "boundary":
        return boundary
    if mode == "elapsed":
        return (
            F.when((boundary > 0) & (F.dayofmonth(end) < F.dayofmonth(start)), boundary - 1)
            .when((boundary < 0) & (F.dayofmonth(end) > F.dayofmonth(start)), boundary + 1)
            .otherwise(boundary)
        )
    days = F.datediff(end, start)
    if mode == "days30":
        return _trunc_div(days, Decimal("30"))
    if mode == "days30_44":
        return _trunc_div(days, Decimal("30.44"))
    raise ValueError(f"unknown month mode {mode!r}; expected one of {MONTH_MODES}")


def _trunc_div(days: Column, divisor: Decimal) -> Column:
    # Decimal division, then a cast, which truncates toward zero.
    return (days.cast(T.DecimalType(12, 0)) / F.lit(divisor)).cast(T.IntegerType())


def actual_duration_months(start: Column, end: Column, reported: Column, mode: str = "boundary") -> Column:
    """Months between the dates once a period has ended, else the reported months."""
    return F.when(end.isNotNull(), month_diff(start, end, mode)).otherwise(reported)


def actual_claim_duration_weeks(start: Column, end: Column, entitled: Column, mode: str = "boundary") -> Column:
    """Months x 4.33 once a claim has ended, else the entitled weeks (2-place decimal)."""
    weeks = month_diff(start, end, mode).cast(T.DecimalType(10, 0)) * F.lit(WEEKS_PER_MONTH)
    return F.when(end.isNotNull(), weeks).otherwise(entitled.cast(T.DecimalType(14, 2)))


def total_benefit_amount(weeks: Column, weekly: Column) -> Column:
    """Entitled weeks x weekly amount, a DECIMAL(19,2)."""
    return (weeks.cast(T.DecimalType(10, 0)) * weekly).cast(T.DecimalType(19, 2))


# ---------------------------------------------------------------- metrics

def rate_pct(successes: Column, total: Column, digits: int = 2) -> Column:
    """100 * successes / total, rounded half up to ``digits`` places, exactly.

    Computed in integer arithmetic, so no floating or intermediate decimal
    rounding can move a value across a rounding boundary; 0 for an empty
    group.  Returns a decimal.
    """
    scale = 10 ** digits
    whole = T.DecimalType(38, 0)
    numerator = successes.cast(whole) * F.lit(Decimal(200 * scale)) + total.cast(whole)
    q = _int_div(numerator, total.cast(whole) * F.lit(Decimal(2)))
    value = q / F.lit(Decimal(scale))
    return F.when(total == 0, F.lit(Decimal(0))).otherwise(value).cast(T.DecimalType(20, digits))


def _int_div(a: Column, b: Column) -> Column:
    """Floor of a / b for non-negative whole decimals, exactly: a - a % b is a
    multiple of b, so the quotient has no fraction to round.  NULL when b is 0.
    Whole 38-digit decimals cannot overflow for any count Spark can hold."""
    whole = T.DecimalType(38, 0)
    b_safe = F.when(b != 0, b)
    return ((a - a % b_safe) / b_safe).cast(whole)


def mean2(c: Column) -> Column:
    """Exact mean of a measure with at most two decimal places, as a 6-place decimal.

    Casting to a 2-place decimal first makes Spark average in decimal
    arithmetic, which rounds the exact mean half up to 6 places.
    """
    return F.avg(c.cast(T.DecimalType(30, 2)))


def round_half_up(c: Column, digits: int) -> Column:
    """Round a decimal half up (``round``, not banker's ``bround``)."""
    return F.round(c, digits)


def as_double(c: Column) -> Column:
    return c.cast(T.DoubleType())


# ---------------------------------------------------------------- names by use
# The same expressions under the names the layers use them by.

def parse_flag_bilingual(c: Column) -> Column:
    """The yes/no reader that also accepts ``ja`` and ``nee``."""
    return parse_flag(c, bilingual=True)


normalize_text = norm
region_mismatch = differs
municipality_mismatch = differs
industry_mismatch = differs
invalid_benefit_amount = invalid_amount
success_rate = rate_pct
round_metric = round_half_up
