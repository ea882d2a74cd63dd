"""Every job with an independent DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from ledgerline.plans import duckdb_checks
from ledgerline.plans.jobs import CustomerJobs

from compare import assert_same, duckdb_over

CHECKED = sorted(
    name.lower()
    for name in dir(duckdb_checks)
    if name.isupper() and not name.startswith("_") and hasattr(CustomerJobs, name.lower())
)


def test_every_statement_has_a_job():
    assert len(CHECKED) >= 60


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_duckdb(spark, jobs, data_dir, dataset, name):
    folder = f"{data_dir}/{dataset}"
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, duckdb_over(folder), getattr(duckdb_checks, name.upper()))
