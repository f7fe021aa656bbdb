"""Jobs over the run-scoped views of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import views
from panelkit.plans.context import RunContext
from panelkit.sources.tables import Catalog


def current_run(spark: SparkSession, root: str) -> DataFrame:
    """The run every query sees."""
    return views.current_run(Catalog(spark, root)("load_runs"))


def timeseries_view(spark: SparkSession, root: str) -> DataFrame:
    """The active run's fact joined to its country and indicator dimensions."""
    return RunContext(spark, root).timeseries


def country_year_view(spark: SparkSession, root: str) -> DataFrame:
    """The active run's long country-year view."""
    return views.country_year_view(RunContext(spark, root).timeseries)


def latest_value_view(spark: SparkSession, root: str) -> DataFrame:
    """Latest non-null value and its year for every series of the active run."""
    ctx = RunContext(spark, root)
    return views.latest_value_view(ctx.facts, ctx.countries, ctx.indicators)


def data_quality_view(spark: SparkSession, root: str) -> DataFrame:
    """Per-series counts and coverage of the active run."""
    ctx = RunContext(spark, root)
    return views.data_quality_view(ctx.facts, ctx.countries, ctx.indicators)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Scope of the active run."""
    ctx = RunContext(spark, root)
    return views.run_summary(ctx.table("load_runs"), ctx.facts, ctx.run_id)
