"""Claim file line parsing on lines built here (all values made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from returnflow.sources import csv_lines

HEADER = ("claim_id,bsn,age,gender,education_level,municipality,province,industry_sector,job_title,"
          "salary_before_unemployment,claim_start_date,claim_end_date,benefit_duration_weeks,benefit_amount_weekly,"
          "reintegration_program,job_found_date,employer_before,employer_after,claim_reason")
GOOD = ('WW00000000001,012345678,40,Male,HBO,Town,Province,ICT,"Chef, ""head""",3000.50,2024-01-02,,26,'
        '500.25,Yes,,"Acme BV",,Dismissal')


def _parse(spark, lines):
    rows = [("f1.csv", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_number long, line string")
    return csv_lines.parse_claim_lines(df).orderBy("line_number").collect()


def test_valid_record_with_quotes_bom_and_carriage_return(spark):
    out = _parse(spark, ["\ufeff" + HEADER + "\r", GOOD + "\r", "", "\r"])
    assert len(out) == 1
    r = out[0]
    assert r.status == "valid" and r.reason is None
    assert r.bsn == "012345678" and r.job_title == 'Chef, "head"' and r.employer_before == "Acme BV"
    assert r.salary_before_unemployment == Decimal("3000.50") and r.claim_start_date == dt.date(2024, 1, 2)
    assert r.claim_end_date is None and r.employer_after is None and r.claim_reason == "Dismissal"


def test_malformed_records_are_quarantined_with_reasons(spark):
    bad = [
        GOOD.replace("2024-01-02", "14-07-2024"),
        GOOD.replace("2024-01-02", "2024-02-30"),
        GOOD.replace(",40,", ",onbekend,"),
        GOOD.replace(",26,", ",26.5,"),
        GOOD.replace("3000.50", "EUR 3000.50"),
        GOOD.replace("3000.50", '"3000,50"'),
        GOOD.rsplit(",", 2)[0],
        GOOD + ",extra",
    ]
    out = _parse(spark, [HEADER] + bad)
    assert [r.status for r in out] == ["quarantined"] * len(bad)
    reasons = [r.reason for r in out]
    assert reasons[0] == reasons[1] == "bad_claim_start_date"
    assert reasons[2] == "bad_age" and reasons[3] == "bad_benefit_duration_weeks"
    assert reasons[4] == reasons[5] == "bad_salary_before_unemployment"
    assert reasons[6].startswith("field_count:17") and reasons[7].startswith("field_count:20")
    assert all(r.claim_id is None for r in out)


def test_long_quoted_and_unclosed_fields(spark):
    long = GOOD.replace('""head""', '""' * 50_000 + "," * 50_000)
    out = _parse(spark, [HEADER, long, '"' + GOOD, GOOD.replace('"Acme BV"', '"Acme BV')])
    assert [r.status for r in out] == ["valid", "quarantined", "quarantined"]
    assert out[0].job_title == "Chef, " + '"' * 50_000 + "," * 50_000 and "unclosed_quote" in out[1].reason


def test_every_line_is_accounted_for(spark, sf0001):
    from pyspark.sql import functions as F

    from returnflow.sources.tables import read_source

    lines = read_source(spark, sf0001, "ww_claims_csv")
    parsed = csv_lines.parse_claim_lines(lines)
    headers = lines.where(F.col("line_number") == 1).count()
    empty = lines.where(F.regexp_replace(F.regexp_replace("line", "^\ufeff", ""), "\r$", "") == "").where(
        F.col("line_number") != 1).count()
    assert parsed.count() + headers + empty == lines.count()
