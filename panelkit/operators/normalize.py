"""Normalization of raw records into the country and indicator dimensions and
the long observation fact.

All steps are narrow projections (no shuffle), so they run inside one
whole-stage-codegen span right after the scan.  A value or year that cannot be
read becomes NULL and the row stays: missing data is kept visible.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.json_text import canonical_json
from panelkit.functions.numbers import parse_finite_double, parse_whole_int
from panelkit.functions.text import blank_to_null, clean_text, concept_key, slug, strip_ws
from panelkit.schemas import COUNTRIES, INDICATORS, OBSERVATIONS

# Concept keys of the three core axes of a cube source.
CORE_CONCEPTS = ("country", "series", "time")


def conform(df: DataFrame, schema, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``schema``'s columns in order, cast, NULL where absent; then the columns to ``keep``."""
    cols = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ] + list(keep)
    )


def _ts(loaded_at) -> Column:
    if loaded_at is None:
        return F.lit(None).cast("timestamp")
    if isinstance(loaded_at, Column):
        return loaded_at.cast("timestamp")
    return F.lit(loaded_at).cast("timestamp")


def _run(run_id) -> Column:
    if run_id is None:
        return F.col("run_id")
    return run_id if isinstance(run_id, Column) else F.lit(run_id)


def parse_int_text(c: Column | str) -> Column:
    """Stripped text read as an integer (optional sign and digits only), else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


# --------------------------------------------------------------------------- countries
def normalize_countries(raw: DataFrame, run_id=None, loaded_at=None) -> DataFrame:
    """Flatten raw entity records into the country dimension (one row per record).

    Codes are stripped and upper-cased, nested classifications flattened,
    coordinates read as finite numbers, and ``is_aggregate`` set for roll-up
    entities (region id ``NA`` or region name ``aggregate(s)``, case ignored).
    """
    region_code = clean_text("region.id")
    region_name = clean_text("region.value")
    out = raw.select(
        F.upper(clean_text("id")).alias("country_code"),
        F.upper(clean_text("iso2Code")).alias("iso2_code"),
        clean_text("name").alias("country_name"),
        region_code.alias("region_code"),
        region_name.alias("region_name"),
        clean_text("adminregion.id").alias("admin_region_code"),
        clean_text("adminregion.value").alias("admin_region_name"),
        clean_text("incomeLevel.id").alias("income_level_code"),
        clean_text("incomeLevel.value").alias("income_level_name"),
        clean_text("lendingType.id").alias("lending_type_code"),
        clean_text("lendingType.value").alias("lending_type_name"),
        clean_text("capitalCity").alias("capital_city"),
        parse_finite_double("longitude").alias("longitude"),
        parse_finite_double("latitude").alias("latitude"),
        (
            (F.upper(region_code) == F.lit("NA"))
            | F.lower(region_name).isin("aggregate", "aggregates")
        ).alias("is_aggregate"),
        _run(run_id).alias("run_id"),
        _ts(loaded_at).alias("loaded_at"),
    )
    return conform(out, COUNTRIES)


def exclude_aggregates(countries: DataFrame) -> DataFrame:
    """Drop roll-up entities; a NULL flag counts as not an aggregate."""
    return countries.where(~F.coalesce(F.col("is_aggregate"), F.lit(False)))


# --------------------------------------------------------------------------- indicators
def _joined_nonblank(arr: Column, field: str) -> Column:
    values = F.transform(arr, lambda t: clean_text(t[field]))
    return F.coalesce(F.array_join(F.filter(values, lambda v: v != F.lit("")), "|"), F.lit(""))


def normalize_indicators(raw: DataFrame, run_id=None, loaded_at=None) -> DataFrame:
    """Flatten raw indicator records (one row per record).

    The name falls back from ``name`` to ``value``; topic ids and names are
    each pipe-joined from their non-blank entries in input order.
    """
    name = blank_to_null("name")
    fallback = blank_to_null("value")
    out = raw.select(
        parse_int_text("source.id").alias("source_id"),
        clean_text("source.value").alias("source_name"),
        clean_text("id").alias("indicator_code"),
        F.coalesce(name, fallback, F.lit("")).alias("indicator_name"),
        blank_to_null("unit").alias("source_unit"),
        clean_text("sourceNote").alias("source_note"),
        clean_text("sourceOrganization").alias("source_organization"),
        _joined_nonblank(F.col("topics"), "id").alias("topic_ids"),
        _joined_nonblank(F.col("topics"), "value").alias("topic_names"),
        _run(run_id).alias("run_id"),
        _ts(loaded_at).alias("loaded_at"),
        F.lit(False).alias("is_registered"),
    )
    return conform(out, INDICATORS)


def registry_keys(registry: DataFrame, default_source: int = 2) -> DataFrame:
    """Registry entries keyed by (effective source id, upper-cased code)."""
    return registry.select(
        F.coalesce(F.col("source_id"), F.lit(default_source)).cast("int").alias("source_id"),
        F.upper(strip_ws("code")).alias("indicator_code"),
        *[c for c in registry.columns if c not in ("source_id",)],
    ).drop("code")


def apply_registry(indicators: DataFrame, registry: DataFrame, default_source: int = 2) -> DataFrame:
    """Add curated semantics by (source_id, code); unregistered indicators are kept.

    Registered: alias, Russian name, category and role from the registry;
    units from the registry with the source unit as fallback.  Unregistered:
    role ``unassigned``, category from the first topic name, units from the
    source.  Units are never guessed; blank results are NULL.
    """
    reg = registry_keys(registry, default_source).select(
        "source_id",
        "indicator_code",
        F.lit(True).alias("_reg"),
        blank_to_null("alias").alias("_alias"),
        blank_to_null("name_ru").alias("_name_ru"),
        blank_to_null("category").alias("_category"),
        blank_to_null("role").alias("_role"),
        blank_to_null("unit").alias("_unit"),
        blank_to_null("display_unit").alias("_display_unit"),
    )
    base = indicators.drop(
        "alias", "name_ru", "category", "category_source", "role", "unit", "display_unit", "unit_source",
        "is_registered",
    ).withColumn("_code_key", F.upper(F.col("indicator_code")))
    joined = base.join(
        reg.withColumnRenamed("indicator_code", "_code_key"),
        on=["source_id", "_code_key"],
        how="left",
    )
    registered = F.coalesce(F.col("_reg"), F.lit(False))
    src_unit = blank_to_null("source_unit")
    first_topic = F.try_element_at(
        F.filter(F.split(F.col("topic_names"), r"\|"), lambda t: strip_ws(t) != F.lit("")), F.lit(1)
    )
    topic_category = F.when(first_topic.isNotNull(), slug(strip_ws(first_topic), empty="uncategorized")).otherwise(
        F.lit("uncategorized")
    )
    out = joined.select(
        *[c for c in base.columns if c != "_code_key"],
        F.when(registered, F.col("_alias")).alias("alias"),
        F.when(registered, F.col("_name_ru")).alias("name_ru"),
        F.when(registered, F.col("_category")).otherwise(topic_category).alias("category"),
        F.when(registered, F.lit("registry"))
        .when(topic_category == F.lit("uncategorized"), F.lit("missing"))
        .otherwise(F.lit("world_bank_topic"))
        .alias("category_source"),
        F.when(registered, F.col("_role")).otherwise(F.lit("unassigned")).alias("role"),
        F.when(registered, F.coalesce(F.col("_unit"), src_unit)).otherwise(src_unit).alias("unit"),
        F.when(registered, F.coalesce(F.col("_display_unit"), src_unit, F.col("_unit")))
        .otherwise(src_unit)
        .alias("display_unit"),
        F.when(registered & F.col("_unit").isNotNull(), F.lit("registry"))
        .when(src_unit.isNotNull(), F.lit("world_bank"))
        .otherwise(F.lit("missing"))
        .alias("unit_source"),
        registered.alias("is_registered"),
    )
    return conform(out, INDICATORS)


# --------------------------------------------------------------------------- observations
def normalize_observations(raw: DataFrame, source_id: int = 2, run_id=None, loaded_at=None, keep: Sequence[str] = ()) -> DataFrame:
    """Flat observation records to rows of the long fact (one row per record), with the raw columns to ``keep``.

    A year or value that cannot be read becomes NULL and the row stays;
    ``is_missing`` marks NULL values.  Flat sources have no extra axes, so the
    slice is ``{}``.
    """
    value = parse_finite_double("value")
    out = raw.select(
        F.lit(source_id).cast("int").alias("source_id"),
        F.upper(clean_text("indicator.id")).alias("indicator_code"),
        clean_text("indicator.value").alias("indicator_name"),
        F.upper(clean_text("countryiso3code")).alias("country_code"),
        clean_text("country.value").alias("country_name"),
        parse_whole_int("date").alias("year"),
        value.alias("value"),
        F.lit("{}").alias("dimensions_json"),
        F.lit(0).alias("dimension_count"),
        blank_to_null("unit").alias("source_unit"),
        clean_text("obs_status").alias("observation_status"),
        parse_int_text("decimal").alias("decimal_scale"),
        value.isNull().alias("is_missing"),
        _run(run_id).alias("run_id"),
        _ts(loaded_at).alias("loaded_at"),
        *keep,
    )
    return conform(out, OBSERVATIONS, keep)


def _year_from_text(c: Column) -> Column:
    t = F.upper(strip_ws(c))
    return (
        F.when(t.rlike(r"^YR[0-9]+$"), F.substring(t, 3, 1 << 20).try_cast("int"))
        .when(t.rlike(r"^[0-9]{4}$"), t.cast("int"))
    )


def _last_entry(variable: Column, key: str) -> Column:
    return F.try_element_at(F.filter(variable, lambda e: concept_key(e["concept"]) == F.lit(key)), F.lit(-1))


def slice_entries(variable: Column) -> Column:
    """Extra-axis entries of a cube record as a sorted array of
    struct(concept, struct(id, value)), the last entry per concept winning."""
    extra = F.filter(variable, lambda e: ~concept_key(e["concept"]).isin(*CORE_CONCEPTS))
    latest = F.filter(
        extra,
        lambda e, i: ~F.exists(
            F.slice(extra, i + 2, F.greatest(F.size(extra), F.lit(1))),
            lambda x: strip_ws(x["concept"]) == strip_ws(e["concept"]),
        ),
    )
    entries = F.transform(
        latest,
        lambda e: F.struct(
            clean_text(e["concept"]).alias("concept"),
            F.struct(clean_text(e["id"]).alias("id"), clean_text(e["value"]).alias("value")).alias("member"),
        ),
    )
    return F.array_sort(entries)


def normalize_cube_observations(raw: DataFrame, run_id=None, loaded_at=None, keep: Sequence[str] = ()) -> DataFrame:
    """Cube records to rows of the long fact (one row per record, no shuffle), with the raw columns to ``keep``.

    Country, series and time come from their axes (the last entry of each
    wins); every other axis goes into the canonical ``dimensions_json``.
    """
    variable = F.coalesce(F.col("variable"), F.array().cast("array<struct<concept:string,id:string,value:string>>"))
    country = _last_entry(variable, "country")
    series = _last_entry(variable, "series")
    time = _last_entry(variable, "time")
    entries = slice_entries(variable)
    value = parse_finite_double("value")
    out = raw.select(
        F.col("source_id").cast("int").alias("source_id"),
        F.upper(clean_text(series["id"])).alias("indicator_code"),
        clean_text(series["value"]).alias("indicator_name"),
        F.upper(clean_text(country["id"])).alias("country_code"),
        clean_text(country["value"]).alias("country_name"),
        F.coalesce(_year_from_text(time["value"]), _year_from_text(time["id"])).alias("year"),
        value.alias("value"),
        F.to_json(F.map_from_entries(entries)).alias("dimensions_json"),
        F.size(entries).alias("dimension_count"),
        F.lit("").alias("observation_status"),
        value.isNull().alias("is_missing"),
        _run(run_id).alias("run_id"),
        _ts(loaded_at).alias("loaded_at"),
        *keep,
    )
    return conform(out, OBSERVATIONS, keep)


def canonical_signature(c: Column | str) -> Column:
    """Canonical slice text: compact JSON, keys sorted at every level, numerals as written.

    NULL, blank and ``null`` give ``{}``.  Invalid JSON or a non-object gives
    NULL; :func:`slice_text_errors` lists those.
    """
    text = strip_ws(c)
    is_object = text.startswith("{")
    empty = text.isNull() | (text == F.lit("")) | (text == F.lit("null"))
    return F.when(empty, F.lit("{}")).when(is_object, canonical_json(text))


def canonicalize_dimensions(df: DataFrame, column: str = "dimensions_json") -> DataFrame:
    """Add ``dimension_signature``, the canonical form of each slice text."""
    return df.withColumn("dimension_signature", canonical_signature(column))


def slice_text_errors(df: DataFrame, column: str = "dimensions_json") -> DataFrame:
    """Distinct slice texts that are not valid JSON objects."""
    return (
        df.select(column)
        .distinct()
        .where(canonical_signature(column).isNull())
        .withColumn("error", F.lit("invalid_dimensions_json"))
    )


ENRICH_COLUMNS = {
    "indicator_alias": "alias",
    "indicator_name_ru": "name_ru",
    "indicator_category": "category",
    "category_source": "category_source",
    "indicator_role": "role",
    "unit": "unit",
    "display_unit": "display_unit",
    "unit_source": "unit_source",
    "is_registered": "is_registered",
}


class DuplicateKeyError(ValueError):
    """A dimension that must be unique per key holds conflicting rows."""


def indicator_key_conflicts(indicators: DataFrame, keys: Iterable[str] = ("source_id", "indicator_code")) -> DataFrame:
    """Keys with more than one distinct indicator row."""
    keys = list(keys)
    return indicators.distinct().groupBy(*keys).count().where(F.col("count") > 1)


def enrich_observations(obs: DataFrame, indicators: DataFrame, check: bool = True) -> DataFrame:
    """Many-to-one left join adding the indicator's nine semantic columns.

    Identical indicator rows count once; two different rows for one
    (source_id, indicator_code) raise :class:`DuplicateKeyError`.
    """
    keys = ["source_id", "indicator_code"]
    dim = indicators.select(*keys, *[F.col(src).alias(f"_e_{dst}") for dst, src in ENRICH_COLUMNS.items()]).distinct()
    if check:
        bad = indicator_key_conflicts(indicators.drop("loaded_at"), keys).limit(10).collect()
        if bad:
            sample = ", ".join(f"{r['source_id']}:{r['indicator_code']}" for r in bad)
            raise DuplicateKeyError(f"conflicting indicator rows for keys: {sample}")
    joined = obs.drop(*ENRICH_COLUMNS.keys()).join(dim, keys, "left")
    order = list(obs.columns) + [c for c in ENRICH_COLUMNS if c not in obs.columns]
    return joined.select(
        [F.col(f"_e_{c}").alias(c) if c in ENRICH_COLUMNS else F.col(c) for c in order]
    )


def union_sources(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack normalized fact frames by column name without deduplication."""
    frames = [conform(f, OBSERVATIONS) for f in frames]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
