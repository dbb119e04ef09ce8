"""Every report over the raw inputs equals its reference SQL, on clean and on odd rows."""

from __future__ import annotations

import pytest

from adfunnel.plans import reports
from oracle import assert_same_rows

REPORTS = sorted(p.stem for p in reports.SQL_DIR.glob("*.sql") if hasattr(reports, p.stem))


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(reports, name)(spark, sf001), sf001, reports.reference_sql(name))


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(reports, name)(spark, odd_dir), odd_dir, reports.reference_sql(name))
