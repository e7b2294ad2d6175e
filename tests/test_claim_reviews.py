"""Hand-worked results of spells, audit trail, repeated keys, program effect and published reports.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from returnflow import jobs
from returnflow.operators.sweep import next_in_order
from returnflow.plans import audit
from returnflow.plans.audit import claim_audit_trail
from returnflow.plans.program_effect import program_effect_adjusted
from returnflow.plans.quality import duplicate_key_report
from returnflow.plans.spells import client_benefit_spells
from returnflow.sources.tables import CLAIM_COLUMNS, source_schema


def _rows(spark, table, rows):
    names = source_schema(table).names
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], source_schema(table))


def test_enclosed_and_adjoining_periods_form_one_spell(spark):
    def period(start, end, kind="WW"):
        return {"client_id": 1, "benefit_type": kind, "start_date": start, "end_date": end}

    periods = [
        period(date(2024, 1, 1), date(2024, 6, 30)),
        period(date(2024, 1, 1), date(2024, 6, 30)),  # delivered twice
        period(date(2024, 2, 1), date(2024, 2, 10), " ww"),
        period(date(2024, 7, 1), date(2024, 7, 31), "ZW"),
        period(date(2024, 8, 3), None),
        period(date(2024, 9, 1), date(2024, 8, 1)),
        period(None, date(2024, 8, 1)),
    ]
    found = client_benefit_spells(_rows(spark, "benefit_data", periods)).orderBy("spell_number").collect()
    assert [tuple(r) for r in found] == [
        (1, 1, date(2024, 1, 1), date(2024, 7, 31), 3, 2, None),
        (1, 2, date(2024, 8, 3), None, 1, 1, 2),
    ]


def test_audit_follows_a_claim_through_insert_update_and_delete(spark):
    def change(number, op, day, **values):
        return {"change_id": number, "op": op, "changed_at": datetime(2024, 1, day), "claim_id": "A", **values}

    feed = [
        change(3, "D ", 3), change(1, "u", 1, age=40),
        change(2, "UPSERT", 2, age=41, benefit_amount_weekly=Decimal("10.50")), change(2, "UPSERT", 2, age=41, benefit_amount_weekly=Decimal("10.50")),
        change(4, "what", 4, age=9),
    ]
    trail = claim_audit_trail(_rows(spark, "ww_claims", []), _rows(spark, "ww_claim_changes", feed))
    found = sorted((r.change_id, r.column_name, r.action, r.old_value, r.new_value) for r in trail.collect())
    assert found == [
        (1, "age", "insert", None, "40"),
        (2, "age", "update", "40", "41"), (2, "benefit_amount_weekly", "update", None, "10.50"),
        (3, "age", "delete", "41", None), (3, "benefit_amount_weekly", "delete", "10.50", None),
    ]


def test_audit_orders_keys_alone_and_reads_odd_changes(spark, monkeypatch):
    def change(number, op, day, claim="A", **values):
        return {"change_id": number, "op": op, "changed_at": day and datetime(2024, 1, day), "claim_id": claim, **values}

    ordered = []
    monkeypatch.setattr(audit, "next_in_order", lambda df, *args: ordered.append(df.columns) or next_in_order(df, *args))
    claims = [{"claim_id": "A", "age": 30}] * 2 + [{"claim_id": "C", "age": 50}]
    feed = [
        change(5, "u", None, age=31), change(None, "u", 2, age=32), change(7, "u", 2, age=33), change(7, "u", 2, age=33),
        change(8, None, 3, age=99), change(9, "d", 4), change(10, "d", 5), change(11, "u", 6, gender=""),
        change(12, "d", 1, "B"), change(13, "u", 1, None, age=60),
    ]
    trail = claim_audit_trail(_rows(spark, "ww_claims", claims), _rows(spark, "ww_claim_changes", feed))
    found = [(r.change_id, r.claim_id, r.column_name, r.action, r.old_value, r.new_value) for r in trail.collect()]
    assert sorted(found, key=str) == sorted([
        (5, "A", "age", "update", "30", "31"), (None, "A", "age", "update", "31", "32"), (7, "A", "age", "update", "32", "33"),
        (9, "A", "age", "delete", "33", None), (11, "A", "gender", "insert", None, ""), (13, None, "age", "insert", None, "60"),
    ], key=str)
    assert ordered == [["claim_id", "changed_at", "change_id", "key"]]  # no values of the claims
    assert claim_audit_trail(_rows(spark, "ww_claims", claims), _rows(spark, "ww_claim_changes", [])).count() == 0


def test_repeated_keys_are_found_without_shuffling_whole_rows(spark):
    employer = lambda i, name, number: {"employer_id": i, "employer_name": name, "kvk_number": number}
    employers = [
        employer("1", "ab", "c"), employer("1", "a", "bc"), employer("2", None, "x"), employer("2", "x", None),
        employer("3", "", None), employer("3", None, None), employer("4", "-", None), employer("4", "-", None),
        employer("a", "x", "1"), employer("A", "x", "1"), employer(None, "x", "1"), employer(None, "x", "1"),
    ]
    clients = [{"id": 1, "age": 30}, {"id": 1, "age": 30}, {"id": 2}, {"id": 2, "age": 0}, {"id": 3}, {"id": 4}, {"id": 4}, {"id": None}, {"id": None}]
    periods = [{"client_id": i, "duration_months": m} for i, m in ((1, 5), (1, 5), (1, 5), (2, 1), (3, 1), (3, None), (5, 1), (5, 1), (None, 1), (None, 1))]
    report = duplicate_key_report(
        _rows(spark, "personal_client_data", clients), _rows(spark, "benefit_data", periods),
        _rows(spark, "ww_claims", [{"claim_id": "C"}, {"claim_id": "D"}]), _rows(spark, "employer_data", employers))
    assert sorted(map(tuple, report.collect())) == [
        ("client_benefit_join.client_id", "1", 6, True), ("client_benefit_join.client_id", "2", 2, False), ("client_benefit_join.client_id", "3", 2, False),
        ("employer_data.employer_id", "1", 2, False), ("employer_data.employer_id", "2", 2, False),
        ("employer_data.employer_id", "3", 2, False), ("employer_data.employer_id", "4", 2, True),
        ("personal_client_data.id", "1", 2, True), ("personal_client_data.id", "2", 2, False), ("personal_client_data.id", "4", 2, True),
    ]
    assert "struct(" not in report._jdf.queryExecution().executedPlan().toString()


def test_program_effect_compares_within_groups(spark):
    def claim(i, program, found, age=30):
        return {"claim_id": str(i), "age": age, "reintegration_program": program, "job_found_date": date(2024, 1, 1) if found else None}

    claims = [claim(1, "ja", True), claim(2, "ja", False), claim(3, "nee", False), claim(4, "nee", False),
              claim(5, "ja", True, age=60), claim(6, "junk", True)]
    effect = {r.outcome: r for r in program_effect_adjusted(_rows(spark, "ww_claims", claims)).collect()}
    row = effect["job_found"]
    assert (row.participants, row.non_participants, row.compared) == (3, 2, 2)
    assert (row.crude_difference, row.adjusted_difference, row.std_error) == pytest.approx((2 / 3, 0.5, 0.5))
    assert tuple(effect["total_benefit_amount"])[1:] == (0, 0, None, None, None, None)
    assert len(program_effect_adjusted(_rows(spark, "ww_claims", [])).collect()) == 4


def test_published_reports_can_be_queried_by_name(spark, sf0001):
    jobs.gold_report_pack(spark, sf0001)
    named = spark.sql("SELECT * FROM provincial_success").collect()
    assert sorted(map(str, named)) == sorted(map(str, jobs.provincial_success(spark, sf0001).collect()))


def test_claim_columns_are_all_audited():
    from returnflow.plans.audit import FIELDS

    assert ["claim_id", *FIELDS] == [name for name, _ in CLAIM_COLUMNS]
