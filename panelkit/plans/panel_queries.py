"""Panel-query jobs over the active run.

The default request is every non-aggregate country of the run's entity
records and every enabled registry metric with the empty slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.text import strip_ws
from panelkit.operators import panel_queries as A
from panelkit.operators import views
from panelkit.plans.context import RunContext

POINTS_START, POINTS_END = 2000, 2024
COVERAGE_START = 2000
SNAPSHOT_YEAR = 2020
COUNTRY_QUERY = "dor"
INDICATOR_QUERY = "debt"


def _ctx(spark, root) -> RunContext:
    return RunContext(spark, root)


def timeseries_points(spark: SparkSession, root: str, max_rows: int | None = None) -> DataFrame:
    ctx = _ctx(spark, root)
    return A.timeseries_points(ctx.timeseries, ctx.requested_countries, ctx.enabled_metrics, POINTS_START, POINTS_END, max_rows)


def timeseries_warnings(spark: SparkSession, root: str) -> DataFrame:
    ctx = _ctx(spark, root)
    pts = A.timeseries_points(ctx.facts, ctx.requested_countries, ctx.enabled_metrics, POINTS_START, POINTS_END, ordered=False)
    return A.timeseries_warnings(pts, ctx.requested_countries, ctx.enabled_metrics, POINTS_START, POINTS_END)


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    ctx = _ctx(spark, root)
    return A.series_coverage(ctx.facts, ctx.requested_countries, ctx.enabled_metrics, COVERAGE_START, None)


def snapshot_latest(spark: SparkSession, root: str) -> DataFrame:
    ctx = _ctx(spark, root)
    latest = views.latest_value_view(ctx.facts, ctx.countries, ctx.indicators)
    return A.snapshot_latest(latest, ctx.requested_countries, ctx.enabled_metrics)


def latest_common_year(spark: SparkSession, root: str) -> DataFrame:
    ctx = _ctx(spark, root)
    return A.latest_common_year(ctx.facts, ctx.requested_countries, ctx.enabled_metrics)


def snapshot_common_year(spark: SparkSession, root: str) -> DataFrame:
    ctx = _ctx(spark, root)
    return A.snapshot_common_year(ctx.facts, ctx.requested_countries, ctx.enabled_metrics)


def common_year_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Says why the snapshot at the latest common year is empty, if it is."""
    ctx = _ctx(spark, root)
    return A.common_year_warnings(ctx.facts, ctx.requested_countries, ctx.enabled_metrics)


def snapshot_at_year(spark: SparkSession, root: str, year: int = SNAPSHOT_YEAR) -> DataFrame:
    ctx = _ctx(spark, root)
    return A.snapshot_at_year(ctx.facts, ctx.requested_countries, ctx.enabled_metrics, year)


def snapshot_missing_pairs(spark: SparkSession, root: str, year: int = SNAPSHOT_YEAR) -> DataFrame:
    ctx = _ctx(spark, root)
    snap = A.snapshot_at_year(ctx.facts, ctx.requested_countries, ctx.enabled_metrics, year)
    return A.snapshot_missing_pairs(snap, ctx.requested_countries, ctx.enabled_metrics)


def data_quality_scope(spark: SparkSession, root: str) -> DataFrame:
    ctx = _ctx(spark, root)
    dq = views.data_quality_view(ctx.facts, ctx.countries, ctx.indicators)
    return A.data_quality_scope(dq, ctx.requested_countries, ctx.enabled_metrics).select(
        "country_code", "source_id", "indicator_code", "dimensions_json", "row_count", "non_null_count", "null_count",
        "expected_years", "coverage_ratio", "first_available_year", "latest_available_year",
    )


def data_quality_warnings(spark: SparkSession, root: str) -> DataFrame:
    ctx = _ctx(spark, root)
    dq = views.data_quality_view(ctx.facts, ctx.countries, ctx.indicators)
    return A.data_quality_warnings(dq, ctx.requested_countries, ctx.enabled_metrics)


def lookup_countries(spark: SparkSession, root: str) -> DataFrame:
    """Every entity id ever landed, looked up in the active run."""
    ctx = _ctx(spark, root)
    codes = ctx.table("geo_units").select(F.upper(strip_ws("id")).alias("country_code"))
    return A.lookup_countries(ctx.facts, views._country_dim(ctx.countries).select(
        "country_code",
        F.col("_c_country_name").alias("country_name"),
        F.col("_c_region_name").alias("region_name"),
        F.col("_c_income_level_name").alias("income_level_name"),
    ), codes)


def country_candidates(ctx: RunContext) -> DataFrame:
    """One row per country of the run's fact with its dimension attributes."""
    dim = views._country_dim(ctx.countries).select(
        "country_code",
        F.col("_c_country_name").alias("country_name"),
        F.col("_c_region_name").alias("region_name"),
        F.col("_c_income_level_name").alias("income_level_name"),
    )
    return ctx.facts.select("country_code").distinct().join(dim, "country_code", "left")


def search_countries(spark: SparkSession, root: str, query: str = COUNTRY_QUERY, limit: int = 20) -> DataFrame:
    return A.search_countries(country_candidates(_ctx(spark, root)), query, limit=limit)


def search_indicators(spark: SparkSession, root: str, query: str = INDICATOR_QUERY, limit: int = 20) -> DataFrame:
    ctx = _ctx(spark, root)
    return A.search_indicators(A.indicator_candidates(ctx.facts, views.unique_by_key(ctx.indicators.select(
        "source_id", "indicator_code", "alias", "indicator_name", "name_ru", "category"), ["source_id", "indicator_code"])),
        query, limit=limit)
