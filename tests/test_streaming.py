"""Streaming tables: latest row wins, and an interrupted batch changes nothing."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from returnflow.streaming import batches


def _claim_row(claim_id, weeks, changed=None):
    from decimal import Decimal

    return {
        "claim_id": claim_id, "bsn": "012345678", "age": 40, "gender": "Male", "education_level": "HBO",
        "municipality": "Town", "province": "Province", "industry_sector": "ICT", "job_title": "Clerk",
        "salary_before_unemployment": Decimal("3000.00"), "claim_start_date": dt.date(2024, 1, 1),
        "claim_end_date": None, "benefit_duration_weeks": weeks, "benefit_amount_weekly": Decimal("400.00"),
        "reintegration_program": "yes", "job_found_date": None, "employer_before": "Acme BV",
        "employer_after": None, "claim_reason": "Dismissal",
    }


@pytest.mark.parametrize("written", [0.5, 1.0])
def test_change_stream_survives_a_crash_in_or_after_a_write(spark, monkeypatch, written):
    """The sink fails with part or all of a batch written, before it is committed;
    the restarted job replays it and ends in the same table as the batch merge.
    All claims and changes are made up for the test."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.errors import StreamingQueryException

    from returnflow.plans.changes import current_claims
    from returnflow.sources.tables import source_schema
    from returnflow.streaming import jobs as streams

    run = tempfile.mkdtemp(prefix="returnflow-crash-")
    landing, table, ckpt = f"{run}/landing", f"{run}/claims", f"{run}/checkpoint"
    os.makedirs(landing)
    t = dt.datetime
    base = spark.createDataFrame([_claim_row(f"C{i}", 10) for i in range(6)], source_schema("ww_claims"))
    deliveries = [
        [(1, "U", t(2024, 2, 1), "C0", 11), (2, "D", t(2024, 2, 1), "C1", None)],
        [(3, "U", t(2024, 3, 1), "C2", 12), (4, "U", t(2024, 1, 15), "C0", 99), (5, "U", t(2024, 3, 1), "N1", 5)],
        [(6, "update", t(2024, 4, 1), "C3", 13), (3, "U", t(2024, 3, 1), "C2", 12), (7, "U", t(2024, 1, 1), "C1", 7)],
    ]
    arrow_schema = pa.schema([
        ("change_id", pa.int64()), ("op", pa.string()), ("changed_at", pa.timestamp("us", tz="UTC")),
        ("received_at", pa.timestamp("us", tz="UTC")), ("claim_id", pa.string()), ("bsn", pa.string()),
        ("age", pa.int32()), ("gender", pa.string()), ("education_level", pa.string()),
        ("municipality", pa.string()), ("province", pa.string()), ("industry_sector", pa.string()),
        ("job_title", pa.string()), ("salary_before_unemployment", pa.decimal128(10, 2)),
        ("claim_start_date", pa.date32()), ("claim_end_date", pa.date32()), ("benefit_duration_weeks", pa.int32()),
        ("benefit_amount_weekly", pa.decimal128(8, 2)), ("reintegration_program", pa.string()),
        ("job_found_date", pa.date32()), ("employer_before", pa.string()), ("employer_after", pa.string()),
        ("claim_reason", pa.string()),
    ])
    rows_all = []
    for i, delivery in enumerate(deliveries):
        rows = []
        for change_id, op, changed, claim, weeks in delivery:
            row = _claim_row(claim, weeks) if weeks is not None else {k: None for k in _claim_row(claim, 0)}
            row["claim_id"] = claim
            rows.append({"change_id": change_id, "op": op, "changed_at": changed, "received_at": changed, **row})
        rows_all += rows
        path = os.path.join(landing, f"delivery-{i}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=arrow_schema), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))

    real = streams.write_batch

    def crash_in_second_batch(rows, table_path, batch_id):
        if batch_id != 1:
            return real(rows, table_path, batch_id)
        real(rows.limit(int(rows.count() * written)), table_path, batch_id)
        raise RuntimeError("simulated crash before the commit")

    monkeypatch.setattr(streams, "write_batch", crash_in_second_batch)
    query = streams.claim_change_stream(spark, landing, base, table, ckpt, max_files_per_trigger=1)
    try:
        query.awaitTermination()
        crashed = False
    except StreamingQueryException:
        crashed = True
    assert crashed
    monkeypatch.setattr(streams, "write_batch", real)
    streams.claim_change_stream(spark, landing, base, table, ckpt, max_files_per_trigger=1).awaitTermination()

    changes = spark.createDataFrame(pa.Table.from_pylist(rows_all, schema=arrow_schema).to_pandas(),
                                    source_schema("ww_claim_changes"))
    expected = current_claims(base, changes)
    got = streams.current_claims_table(spark, table)
    def rows(df):
        return sorted(tuple(str(v) for v in r) for r in df.select(expected.columns).collect())

    assert rows(got) == rows(expected)
    assert {r.claim_id for r in got.collect()} == {"C0", "C2", "C3", "C4", "C5", "N1"}


def test_stored_batches_are_sorted_once_when_read(spark, tmp_path):
    for batch, rows in ((batches.BASE, [(1, None, "a"), (1, None, "a"), (2, None, "b")]), (0, [(2, 5, "c")])):
        batches.write_batch(spark.createDataFrame(rows, "id int, at int, text string"), str(tmp_path), batch)
    latest = batches.latest_rows(spark, str(tmp_path), ["id"], ["at"], ["text"])
    assert "Aggregate" not in latest._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")[1]
    assert sorted(map(tuple, latest.collect())) == [(1, None, "a"), (2, 5, "c")]
