"""Declared schemas.  Raw and normalized tables are always read with these,
never inferred, so a drifted file fails loudly instead of changing types."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()

REF = T.StructType([T.StructField("id", S), T.StructField("value", S)])
CUBE_ENTRY = T.StructType([T.StructField("concept", S), T.StructField("id", S), T.StructField("value", S)])


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# --- raw records as landed ---------------------------------------------------
LOAD_RUNS = _struct(("run_id", S), ("loaded_at", TS), ("source_path", S), ("status", S))

INDICATOR_REGISTRY = _struct(
    ("code", S), ("alias", S), ("name_ru", S), ("category", S), ("role", S), ("enabled", B),
    ("unit", S), ("display_unit", S), ("source_id", I),
)

SOURCE_CONCEPTS = _struct(
    ("source_id", I), ("source_name", S), ("concept_id", S), ("concept_value", S), ("variable", T.ArrayType(REF)),
)

GEO_UNITS = _struct(
    ("id", S), ("iso2Code", S), ("name", S), ("capitalCity", S), ("longitude", S), ("latitude", S),
    ("region", REF), ("adminregion", REF), ("incomeLevel", REF), ("lendingType", REF),
    ("run_id", S), ("fetched_at", TS),
)

INDICATOR_META = _struct(
    ("id", S), ("name", S), ("value", S), ("unit", S), ("sourceNote", S), ("sourceOrganization", S),
    ("source", REF), ("topics", T.ArrayType(REF)), ("run_id", S), ("fetched_at", TS),
)

FLAT_OBS = _struct(
    ("source_id", I), ("indicator", REF), ("country", REF), ("countryiso3code", S), ("date", S), ("value", S),
    ("unit", S), ("obs_status", S), ("decimal", S), ("run_id", S), ("page", I), ("fetched_at", TS),
)

CUBE_OBS = _struct(
    ("source_id", I), ("variable", T.ArrayType(CUBE_ENTRY)), ("value", S), ("run_id", S), ("fetched_at", TS),
)

LANDED_PAGES = _struct(
    ("request_id", S), ("dataset", S), ("source_id", I), ("page_no", I), ("body", S), ("run_id", S),
    ("fetched_at", TS),
)

# --- normalized (silver) tables ---------------------------------------------
COUNTRIES = _struct(
    ("country_code", S), ("iso2_code", S), ("country_name", S), ("region_code", S), ("region_name", S),
    ("admin_region_code", S), ("admin_region_name", S), ("income_level_code", S), ("income_level_name", S),
    ("lending_type_code", S), ("lending_type_name", S), ("capital_city", S), ("longitude", D), ("latitude", D),
    ("is_aggregate", B), ("run_id", S), ("loaded_at", TS),
)

INDICATORS = _struct(
    ("source_id", I), ("source_name", S), ("indicator_code", S), ("indicator_name", S), ("source_unit", S),
    ("alias", S), ("name_ru", S), ("category", S), ("category_source", S), ("role", S), ("unit", S),
    ("display_unit", S), ("unit_source", S), ("is_registered", B), ("source_note", S),
    ("source_organization", S), ("topic_ids", S), ("topic_names", S), ("run_id", S), ("loaded_at", TS),
)

OBSERVATIONS = _struct(
    ("source_id", I), ("indicator_code", S), ("indicator_name", S), ("indicator_alias", S),
    ("indicator_name_ru", S), ("indicator_category", S), ("category_source", S), ("indicator_role", S),
    ("country_code", S), ("country_name", S), ("year", I), ("value", D), ("dimensions_json", S),
    ("dimension_count", I), ("source_unit", S), ("unit", S), ("display_unit", S), ("unit_source", S),
    ("is_registered", B), ("observation_status", S), ("decimal_scale", I), ("is_missing", B), ("run_id", S),
    ("loaded_at", TS),
)

# The published long fact has the observation schema.
PANEL_FACTS = OBSERVATIONS

ETL_RUN = _struct(
    ("run_id", S), ("loaded_at", TS), ("source_path", S), ("countries", L), ("indicators", L),
    ("observations", L), ("wide_rows", L), ("status", S),
)

QUALITY_RESULT = _struct(("name", S), ("status", S), ("affected_rows", L), ("message", S))

# --- transactional tables used to build entity-by-year panels ---------------
ORDERS = _struct(
    ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D),
    ("o_orderdate", T.TimestampNTZType()), ("o_orderpriority", S),
)
CUSTOMER = _struct(("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", D), ("c_mktsegment", S))
NATION = _struct(("n_nationkey", I), ("n_name", S), ("n_regionkey", I))
REGION = _struct(("r_regionkey", I), ("r_name", S))

TABLE_SCHEMAS = {
    "load_runs": LOAD_RUNS,
    "indicator_registry": INDICATOR_REGISTRY,
    "source_concepts": SOURCE_CONCEPTS,
    "geo_units": GEO_UNITS,
    "indicator_meta": INDICATOR_META,
    "flat_obs": FLAT_OBS,
    "cube_obs": CUBE_OBS,
    "landed_pages": LANDED_PAGES,
    "panel_facts": PANEL_FACTS,
    "orders": ORDERS,
    "customer": CUSTOMER,
    "nation": NATION,
    "region": REGION,
}

SERIES_KEY = ["country_code", "source_id", "indicator_code", "dimensions_json"]
METRIC_KEY = ["source_id", "indicator_code", "dimensions_json"]
