"""Approximate jobs stay inside their stated error bounds."""

from __future__ import annotations

import math

import pytest

from streamland.plans import profiler, reference_sql
from tests.compare import duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_users_estimate_within_five_percent(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    exact = {r.day: r.users for r in profiler.daily_active_users(spark, folder).collect()}
    est = {r.day: r.users_est for r in profiler.approx_daily_active_users(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lag_quantiles_within_rank_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    sql = "WITH " + reference_sql.ACTIVITY_CTE + """
        SELECT source, (epoch_us(msg_time) // 1000) - rectime AS lag FROM act WHERE rectime IS NOT NULL"""
    _, rows = duckdb_rows(sql, folder)
    lags = {}
    for source, lag in rows:
        lags.setdefault(source, []).append(lag)
    got = {r.source: r for r in profiler.approx_lag_quantiles(spark, folder).collect()}
    assert set(got) == set(lags)
    for source, values in lags.items():
        values.sort()
        n = len(values)
        assert got[source].n == n
        for q, v in ((0.5, got[source].p50), (0.9, got[source].p90), (0.99, got[source].p99)):
            lo = values[max(0, math.floor((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((q + 0.01) * n))]
            assert lo <= v <= hi, (source, q)
