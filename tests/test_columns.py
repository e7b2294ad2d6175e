"""Edge cases of the shared column expressions, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from returnflow.functions import columns as C


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_flags_strict_and_bilingual(spark):
    values = [" Y ", "TRUE", "0", "maybe", "", None, "ja", "nee", "NEE", " yes"]
    assert _eval(spark, values, C.parse_flag) == [1, 1, 0, None, None, None, None, None, None, 1]
    assert _eval(spark, values, lambda c: C.parse_flag(c, bilingual=True)) == [1, 1, 0, None, None, None, 1, 0, 0, 1]


def test_education_keywords(spark):
    values = ["Bachelor and Master", "Post-secondary", "Ph.D.", None, "MSc Master", "doctorate", "PhD"]
    assert _eval(spark, values, C.education_by_keyword) == [
        "Bachelor's Degree", "High School", "Ph.D.", "Unknown", "Master's Degree", "Doctorate", "Doctorate"]


def test_education_codes_are_not_trimmed(spark):
    assert _eval(spark, ["hbo", " WO", None, "vwo", "Other"], C.education_by_code) == [
        "Applied Sciences (HBO)", " WO", "Unknown", "Pre-university (VWO)", "Other"]


def test_age_groups(spark):
    got = _eval(spark, [18, 25, 26, 65, 17, 66, None], C.age_group, "int")
    assert got == ["18-25", "18-25", "26-35", "56-65", "65+", "65+", "65+"]


def test_experience_levels(spark):
    got = _eval(spark, [None, -1, 0, 1, 4, 5, 14, 15], C.experience_level, "int")
    assert got == ["Entry level (0 years)"] * 3 + ["Junior (1-4 years)"] * 2 + ["Mid-level (5-14 years)"] * 2 + [
        "Senior (15+ years)"]


def test_salary_brackets_leave_a_gap_above_4000(spark):
    values = [Decimal(v) if v is not None else None for v in
              ["2499.99", "2500", "4000", "4000.50", None, "4001", "6000", "6000.01"]]
    got = _eval(spark, values, C.salary_bracket, "decimal(10,2)")
    assert got == [C.SALARY_LOW, C.SALARY_MEDIUM, C.SALARY_MEDIUM, "Unknown", "Unknown", C.SALARY_HIGH,
                   C.SALARY_HIGH, C.SALARY_VERY_HIGH]


def test_employer_size_bands(spark):
    got = _eval(spark, [49, 50, 250, 251, 1000, 1001, None], C.employer_size_category, "int")
    assert got == [C.SIZE_SMALL, C.SIZE_MEDIUM, C.SIZE_MEDIUM, C.SIZE_LARGE, C.SIZE_LARGE, C.SIZE_VERY_LARGE,
                   "Unknown"]


def test_norm_strips_ascii_and_no_break_spaces(spark):
    assert _eval(spark, [" noordmark  ", " Kustrijk", None], C.norm) == ["NOORDMARK", "KUSTRIJK", None]


def test_job_found_and_timely_reintegration(spark):
    d = dt.date
    rows = [(d(2024, 1, 10), d(2024, 1, 10)), (d(2024, 1, 11), d(2024, 1, 10)), (d(2024, 1, 5), None), (None, None)]
    df = spark.createDataFrame(rows, "found date, end date")
    got = df.select(C.job_found(F.col("found")), C.reintegration_success(F.col("found"), F.col("end"))).collect()
    assert [tuple(r) for r in got] == [(1, 1), (1, 0), (1, None), (0, None)]


def test_quality_flags(spark):
    df = spark.createDataFrame([("North", "north", None), (None, "x", Decimal("0.01")), ("a", "a", Decimal("-1"))],
                               "a string, b string, amt decimal(10,2)")
    got = df.select(C.differs(F.col("a"), F.col("b")), C.invalid_amount(F.col("amt"))).collect()
    assert [tuple(r) for r in got] == [(1, 1), (0, 0), (0, 1)]
    ages = _eval(spark, [17, 67, 68, 101, None], lambda c: C.questionable_age(c, 67), "int")
    assert ages == [1, 0, 1, 1, 0]
    ages = _eval(spark, [68, 101], lambda c: C.questionable_age(c, 100), "int")
    assert ages == [0, 1]


@pytest.mark.parametrize(
    "start,end,expected",
    [
        (dt.date(2021, 1, 31), dt.date(2021, 2, 1), (1, 0, 0, 0)),
        (dt.date(2021, 2, 1), dt.date(2021, 3, 1), (1, 1, 0, 0)),
        (dt.date(2021, 1, 1), dt.date(2021, 1, 31), (0, 0, 1, 0)),
        (dt.date(2021, 1, 10), dt.date(2021, 7, 10), (6, 6, 6, 5)),
        (dt.date(2021, 3, 1), dt.date(2021, 1, 31), (-2, -1, 0, 0)),
    ],
)
def test_month_diff_modes(spark, start, end, expected):
    df = spark.createDataFrame([(start, end)], "s date, e date")
    got = df.select(*[C.month_diff(F.col("s"), F.col("e"), m) for m in C.MONTH_MODES]).first()
    assert tuple(got) == expected


def test_durations_branch_on_the_end_date(spark):
    d = dt.date
    df = spark.createDataFrame(
        [(None, None, 5), (None, d(2024, 3, 1), 5), (d(2024, 3, 2), d(2024, 3, 30), 5), (d(2024, 1, 1), d(2024, 7, 1), 5)],
        "s date, e date, n int",
    )
    months = [r[0] for r in df.select(C.actual_duration_months(F.col("s"), F.col("e"), F.col("n"))).collect()]
    weeks = [r[0] for r in df.select(C.actual_claim_duration_weeks(F.col("s"), F.col("e"), F.col("n"))).collect()]
    assert months == [5, None, 0, 6]
    assert weeks == [Decimal("5.00"), None, Decimal("0.00"), Decimal("25.98")]


def test_rate_is_exact_half_up(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (201, 20000), (1, 8), (0, 0), (5, 5)], "s long, n long")
    got = [r[0] for r in df.select(C.rate_pct(F.col("s"), F.col("n"))).collect()]
    assert got == [Decimal("33.33"), Decimal("66.67"), Decimal("1.01"), Decimal("12.50"), Decimal("0.00"),
                   Decimal("100.00")]
    one = [r[0] for r in df.select(C.rate_pct(F.col("s"), F.col("n"), 1)).collect()]
    assert one[:4] == [Decimal("33.3"), Decimal("66.7"), Decimal("1.0"), Decimal("12.5")]


def test_mean_of_two_place_values_rounds_half_up_at_six(spark):
    df = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.01"),), (Decimal("0.02"),)], "x decimal(10,2)")
    assert df.agg(C.mean2(F.col("x"))).first()[0] == Decimal("0.013333")
    df = spark.createDataFrame([(1,), (2,), (2,)], "x int")
    assert df.agg(C.mean2(F.col("x"))).first()[0] == Decimal("1.666667")


def test_aggregate_building_blocks(spark):
    from returnflow.operators import aggregates as A

    df = spark.createDataFrame(
        [("a", 1, Decimal("1.00")), ("a", 0, Decimal("3.00")), ("b", None, None), (None, 1, Decimal("-2.00"))],
        "g string, flag int, amt decimal(10,2)",
    )
    above = A.above_average(df.where(F.col("amt").isNotNull()), "amt").collect()
    assert [r.g for r in above] == ["a", "a"] and float(above[0].gap) > 0
    assert [r.g for r in A.top_k(df, 2, F.desc_nulls_last("amt")).collect()] == ["a", "a"]
    assert A.min_group_size(df.groupBy("g").count(), "count", 2).count() == 1


def test_read_csv_source(spark, tmp_path):
    from returnflow.sources.tables import read_csv_source, source_schema

    path = tmp_path / "employers.csv"
    # Employer rows made up for the test; empty fields are NULL.
    path.write_text(
        "employer_id,employer_name,kvk_number,industry_sector,province,municipality,employee_count,"
        "annual_layoffs_2024,reintegration_partnerships\n"
        'EMP00000001,"Acme, BV",00012345,ICT,Noordmark,Town,12,,yes\n'
    )
    rows = read_csv_source(spark, str(path), source_schema("employer_data")).collect()
    assert rows[0].employer_name == "Acme, BV" and rows[0].kvk_number == "00012345"
    assert rows[0].annual_layoffs_2024 is None and rows[0].employee_count == 12
