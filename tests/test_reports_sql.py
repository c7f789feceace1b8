"""Each report that has reference SQL returns exactly what that SQL returns."""

from __future__ import annotations

import pytest

from qa_analytics import jobs
from qa_analytics.sql_checks import oracle_queries

from util import assert_same, duck

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, sf_mid, name):
    con = duck(sf_mid)
    df = getattr(jobs, name)(spark, sf_mid)
    assert_same(df, con, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql_on_small(spark, sf_small, name):
    con = duck(sf_small)
    assert_same(getattr(jobs, name)(spark, sf_small), con, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), SQL[name])
