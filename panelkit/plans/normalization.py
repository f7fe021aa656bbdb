"""Normalization jobs over the raw tables of a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import normalize as N
from panelkit.operators.views import run_facts
from panelkit.plans.context import RunContext
from panelkit.sources.tables import Catalog

COUNTRY_COLUMNS = [f for f in N.COUNTRIES.fieldNames() if f != "loaded_at"]


def normalize_countries(spark: SparkSession, root: str) -> DataFrame:
    """Every raw entity record as a country dimension row."""
    return N.normalize_countries(Catalog(spark, root)("geo_units")).select(*COUNTRY_COLUMNS)


def exclude_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Normalized entities that are not roll-ups."""
    countries = N.normalize_countries(Catalog(spark, root)("geo_units"))
    return N.exclude_aggregates(countries).select("country_code", "country_name", "run_id")


def normalize_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Every raw indicator record as an indicator dimension row."""
    return N.normalize_indicators(Catalog(spark, root)("indicator_meta")).select(
        "source_id", "source_name", "indicator_code", "indicator_name", "source_unit", "source_note",
        "source_organization", "topic_ids", "topic_names", "run_id",
    )


def registered_indicators(ctx: RunContext) -> DataFrame:
    """The run's indicator records, normalized and registered (one row per record)."""
    raw = run_facts(ctx.table("indicator_meta"), ctx.run_id)
    return N.apply_registry(N.normalize_indicators(raw), ctx.table("indicator_registry"))


def apply_registry(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Curated semantics for the indicators of a run (the active one by default)."""
    return registered_indicators(RunContext(spark, root, run_id)).select(
        "source_id", "indicator_code", "alias", "name_ru", "category", "category_source", "role", "unit",
        "display_unit", "unit_source", "is_registered",
    )


def normalize_observations(spark: SparkSession, root: str) -> DataFrame:
    """Every flat observation record as a fact row."""
    return N.normalize_observations(Catalog(spark, root)("flat_obs")).select(
        "source_id", "indicator_code", "indicator_name", "country_code", "country_name", "year", "value",
        "dimensions_json", "dimension_count", "source_unit", "observation_status", "decimal_scale", "is_missing",
        "run_id",
    )


def normalize_cube_observations(spark: SparkSession, root: str) -> DataFrame:
    """Every cube observation record as a fact row with its canonical slice."""
    return N.normalize_cube_observations(Catalog(spark, root)("cube_obs")).select(
        "source_id", "indicator_code", "indicator_name", "country_code", "country_name", "year", "value",
        "dimensions_json", "dimension_count", "is_missing", "run_id",
    )


def canonicalize_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Canonical signature of every distinct slice text of the published fact.

    It is NULL for texts that are not JSON objects; :func:`slice_text_errors` reports these.
    """
    slices = Catalog(spark, root)("panel_facts").select("dimensions_json").distinct()
    return N.canonicalize_dimensions(slices)


def slice_text_errors(spark: SparkSession, root: str) -> DataFrame:
    return N.slice_text_errors(Catalog(spark, root)("panel_facts"))


def run_observations(ctx: RunContext) -> DataFrame:
    """The run's flat and cube records, normalized and stacked."""
    flat = N.normalize_observations(run_facts(ctx.table("flat_obs"), ctx.run_id))
    cube = N.normalize_cube_observations(run_facts(ctx.table("cube_obs"), ctx.run_id))
    return N.union_sources([flat, cube])


def enrich_observations(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """A run's flat observations (the active run's by default) with indicator semantics."""
    ctx = RunContext(spark, root, run_id)
    obs = N.normalize_observations(run_facts(ctx.table("flat_obs"), ctx.run_id))
    return N.enrich_observations(obs, registered_indicators(ctx)).select(
        "source_id", "indicator_code", "country_code", "year", "value", "indicator_alias", "indicator_name_ru",
        "indicator_category", "category_source", "indicator_role", "unit", "display_unit", "unit_source",
        "is_registered",
    )


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Flat and cube observations of all runs in one long fact."""
    t = Catalog(spark, root)
    out = N.union_sources([N.normalize_observations(t("flat_obs")), N.normalize_cube_observations(t("cube_obs"))])
    return out.select(
        "source_id", "indicator_code", "country_code", "year", "value", "dimensions_json", "dimension_count",
        "source_unit", "observation_status", "decimal_scale", "is_missing", "run_id",
    )
