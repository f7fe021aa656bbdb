"""Plan checks: no Python UDFs, filters reach the scan, windows are partitioned."""

import pytest

from panelkit.plans import panel_queries, run_views, statistics


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    run_views.timeseries_view, run_views.data_quality_view, statistics.trend, statistics.compare_countries,
    panel_queries.timeseries_points,
])
def test_no_python_udfs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_run_filter_reaches_parquet_scan(spark, sf001):
    plan = _plan(run_views.timeseries_view(spark, sf001))
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id," in plan


def test_series_windows_are_partitioned(spark, sf001):
    plan = _plan(statistics.growth_volatility(spark, sf001))
    assert "SinglePartition" not in plan
