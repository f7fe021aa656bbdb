"""Run-scoped views: every panel query sees exactly one run, the latest loaded one.

The active run is resolved once to a literal ``run_id``; filtering the fact on
that literal lets the Parquet scan skip other runs (partition pruning when the
fact is partitioned by ``run_id``, row-group statistics otherwise) and pins a
consistent run for the whole query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.schemas import SERIES_KEY


def current_run(load_runs: DataFrame) -> DataFrame:
    """The ``loaded`` run with the greatest ``loaded_at``; ties go to the greater ``run_id``.

    One row, or none when no run is loaded.  Repeated marker rows count once.
    """
    return (
        load_runs.where(F.col("status") == F.lit("loaded"))
        .select("run_id", "loaded_at")
        .orderBy(F.col("loaded_at").desc(), F.col("run_id").desc())
        .limit(1)
    )


def active_run_id(load_runs: DataFrame) -> str | None:
    """The active run's id as a Python value (one small row to the driver)."""
    row = current_run(load_runs).first()
    return None if row is None else row["run_id"]


def run_facts(fact: DataFrame, run_id: str | None) -> DataFrame:
    """The fact rows of one run (no rows when ``run_id`` is None)."""
    if run_id is None:
        return fact.where(F.lit(False))
    return fact.where(F.col("run_id") == F.lit(run_id))


def unique_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct rows, then one row per key (the least row wins), so a
    dimension join can never multiply fact rows."""
    d = df.distinct()
    cols = [c for c in d.columns if c not in keys]
    if not cols:
        return d
    return d.groupBy(*keys).agg(F.min(F.struct(*cols)).alias("_r")).select(*keys, "_r.*")


TIMESERIES_COLUMNS = [
    "run_id", "source_id", "indicator_code", "indicator_alias", "indicator_name", "indicator_name_ru",
    "indicator_category", "unit", "display_unit", "country_code", "country_name", "region_name",
    "income_level_name", "longitude", "latitude", "year", "value", "dimensions_json", "dimension_count",
    "is_missing", "loaded_at",
]


def _country_dim(countries: DataFrame) -> DataFrame:
    return unique_by_key(
        countries.select(
            "country_code",
            F.col("country_name").alias("_c_country_name"),
            F.col("region_name").alias("_c_region_name"),
            F.col("income_level_name").alias("_c_income_level_name"),
            F.col("longitude").alias("_c_longitude"),
            F.col("latitude").alias("_c_latitude"),
        ),
        ["country_code"],
    )


def _indicator_dim(indicators: DataFrame) -> DataFrame:
    return unique_by_key(
        indicators.select(
            "source_id",
            "indicator_code",
            F.col("indicator_name").alias("_i_indicator_name"),
            F.col("name_ru").alias("_i_indicator_name_ru"),
            F.col("category").alias("_i_indicator_category"),
            F.col("unit").alias("_i_unit"),
            F.col("display_unit").alias("_i_display_unit"),
            F.col("alias").alias("_i_alias"),
        ),
        ["source_id", "indicator_code"],
    )


def timeseries_view(facts: DataFrame, countries: DataFrame, indicators: DataFrame) -> DataFrame:
    """Run facts left-joined to both dimensions (21 columns, one row per fact row).

    Names and units come from the dimensions; the alias falls back to the
    fact's own.  Dimensions are reduced to one row per key before the join, so
    fact rows are never multiplied; both are small and AQE broadcasts them
    when their measured size allows.
    """
    f = facts.select(
        "run_id", "source_id", "indicator_code", F.col("indicator_alias").alias("_f_alias"), "country_code",
        "year", "value", "dimensions_json", "dimension_count", "is_missing", "loaded_at",
    )
    joined = f.join(_indicator_dim(indicators), ["source_id", "indicator_code"], "left").join(
        _country_dim(countries), ["country_code"], "left"
    )
    return joined.select(
        "run_id", "source_id", "indicator_code",
        F.coalesce(F.col("_i_alias"), F.col("_f_alias")).alias("indicator_alias"),
        F.col("_i_indicator_name").alias("indicator_name"),
        F.col("_i_indicator_name_ru").alias("indicator_name_ru"),
        F.col("_i_indicator_category").alias("indicator_category"),
        F.col("_i_unit").alias("unit"),
        F.col("_i_display_unit").alias("display_unit"),
        "country_code",
        F.col("_c_country_name").alias("country_name"),
        F.col("_c_region_name").alias("region_name"),
        F.col("_c_income_level_name").alias("income_level_name"),
        F.col("_c_longitude").alias("longitude"),
        F.col("_c_latitude").alias("latitude"),
        "year", "value", "dimensions_json", "dimension_count", "is_missing", "loaded_at",
    )


def country_year_view(timeseries: DataFrame) -> DataFrame:
    """The timeseries view without ``dimension_count`` and ``loaded_at``; still long."""
    return timeseries.drop("dimension_count", "loaded_at")


def latest_value_view(facts: DataFrame, countries: DataFrame, indicators: DataFrame) -> DataFrame:
    """Latest non-null value and its year per series; all-NULL series stay with NULLs.

    Aggregates first (one row per series), then joins the dimensions, so the
    join sees series, not observations.  Several differing values in the latest
    year resolve to the greatest.
    """
    per_series = facts.groupBy("run_id", *SERIES_KEY).agg(
        F.max(F.when(F.col("value").isNotNull(), F.struct(F.col("year"), F.col("value")))).alias("_latest")
    )
    joined = per_series.join(_indicator_dim(indicators), ["source_id", "indicator_code"], "left").join(
        _country_dim(countries), ["country_code"], "left"
    )
    return joined.select(
        "run_id", "source_id", "indicator_code",
        F.col("_i_alias").alias("indicator_alias"),
        F.col("_i_indicator_name").alias("indicator_name"),
        "country_code",
        F.col("_c_country_name").alias("country_name"),
        "dimensions_json",
        F.col("_latest.year").alias("observation_year"),
        F.col("_latest.value").alias("value"),
    )


def run_year_span(facts: DataFrame) -> DataFrame:
    """One row: the run's least and greatest year and ``expected_years``."""
    return facts.agg(
        F.min("year").alias("run_start_year"),
        F.max("year").alias("run_end_year"),
    ).select(
        "run_start_year", "run_end_year",
        (F.col("run_end_year") - F.col("run_start_year") + F.lit(1)).cast("int").alias("expected_years"),
    )


def data_quality_view(facts: DataFrame, countries: DataFrame, indicators: DataFrame) -> DataFrame:
    """Per series: row, non-null and null counts, first and latest available
    year, and coverage of the whole run's year span (rounded half-even to 4 digits)."""
    per_series = facts.groupBy("run_id", *SERIES_KEY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("value").alias("non_null_count"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.min(F.when(F.col("value").isNotNull(), F.col("year"))).alias("first_available_year"),
        F.max(F.when(F.col("value").isNotNull(), F.col("year"))).alias("latest_available_year"),
    )
    span = F.broadcast(run_year_span(facts).select("expected_years"))
    joined = (
        per_series.crossJoin(span)
        .join(_indicator_dim(indicators), ["source_id", "indicator_code"], "left")
        .join(_country_dim(countries), ["country_code"], "left")
    )
    return joined.select(
        "run_id", "source_id", "indicator_code",
        F.col("_i_alias").alias("indicator_alias"),
        F.col("_i_indicator_name").alias("indicator_name"),
        F.col("_i_indicator_category").alias("indicator_category"),
        "country_code",
        F.col("_c_country_name").alias("country_name"),
        "dimensions_json", "row_count", "non_null_count", "null_count", "expected_years",
        F.bround(F.try_divide(F.col("non_null_count").cast("double"), F.col("expected_years")), 4).alias(
            "coverage_ratio"
        ),
        "first_available_year", "latest_available_year",
    )


def run_summary(load_runs: DataFrame, facts: DataFrame, run_id: str | None) -> DataFrame:
    """The active run's marker with its scope: distinct countries and indicators,
    observation count, year range and sorted source ids.  No run gives no row."""
    marker = current_run(load_runs)
    if run_id is not None:
        marker = marker.where(F.col("run_id") == F.lit(run_id))
    stats = facts.agg(
        F.count_distinct("country_code").alias("country_count"),
        F.count_distinct("source_id", "indicator_code").alias("indicator_count"),
        F.count("year").alias("observation_count"),
        F.min("year").alias("start_year"),
        F.max("year").alias("end_year"),
        F.sort_array(F.collect_set("source_id")).alias("source_ids"),
    )
    return marker.crossJoin(F.broadcast(stats)).select(
        "run_id", "loaded_at", "country_count", "indicator_count", "observation_count",
        F.col("start_year").cast("int").alias("start_year"), F.col("end_year").cast("int").alias("end_year"),
        F.col("source_ids").cast("array<int>").alias("source_ids"),
    )


def baseline_run_id(load_runs: DataFrame) -> str | None:
    """The earliest ``loaded`` run (ties to the smaller id): the reference scope
    a new run is checked against."""
    row = (
        load_runs.where(F.col("status") == F.lit("loaded"))
        .select("run_id", "loaded_at")
        .orderBy(F.col("loaded_at").asc(), F.col("run_id").asc())
        .first()
    )
    return None if row is None else row["run_id"]


def latest_failed_run_id(load_runs: DataFrame) -> str | None:
    """The most recent run whose publish failed: the one a retry republishes."""
    row = (
        load_runs.where(F.col("status") == F.lit("failed"))
        .select("run_id", "loaded_at")
        .orderBy(F.col("loaded_at").desc(), F.col("run_id").desc())
        .first()
    )
    return None if row is None else row["run_id"]
