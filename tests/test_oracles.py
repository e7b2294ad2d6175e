"""Every job with reference SQL returns the same rows as that SQL in DuckDB.

Run over the regular tables and over the odd ones (NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os

import pytest

from returnflow import jobs
from returnflow.plans.oracle_sql import oracle_queries
from tests.compare import assert_same_rows, duckdb_rows

# Streaming queries need delivered files and are checked beside their replays.
NAMES = sorted(name for name in oracle_queries() if hasattr(jobs, name))

# The made-up secret that the reference SQL hashes with.
PARAMETERS = {"pseudonymized_claims_extract": {"secret": "returnflow-default-pseudonym-key"}}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, dataset, name):
    root = os.path.join(data_dir, dataset)
    df = getattr(jobs, name)(spark, root, **PARAMETERS.get(name, {}))
    rows = df.collect()
    cols, expected = duckdb_rows(root, oracle_queries()[name])
    assert_same_rows(df.columns, rows, cols, expected)
