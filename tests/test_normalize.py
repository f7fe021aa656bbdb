from pyspark.sql import functions as F

from panelkit.operators import normalize as N
from panelkit.schemas import CUBE_OBS, FLAT_OBS, INDICATOR_META, INDICATOR_REGISTRY


def test_unregistered_indicator_falls_back_to_topics(spark):
    raw = spark.createDataFrame(
        [("SL.UEM.TOTL.ZS", None, "Unemployment", "  ", "n", "o", ("2", "WDI"), [(" ", " "), ("10", "Social Protection & Labor")], "r1", None)],
        INDICATOR_META,
    )
    reg = spark.createDataFrame([("NY.GDP.MKTP.CD", "gdp", None, "economy", "target", True, "usd", None, None)], INDICATOR_REGISTRY)
    r = N.apply_registry(N.normalize_indicators(raw), reg).collect()[0]
    assert r["indicator_name"] == "Unemployment"
    assert r["category"] == "social_protection_labor" and r["category_source"] == "world_bank_topic"
    assert r["unit"] is None and r["unit_source"] == "missing" and r["role"] == "unassigned"
    assert r["topic_ids"] == "10" and r["topic_names"] == "Social Protection & Labor"


def test_registered_units_and_display_fallback(spark):
    raw = spark.createDataFrame([("NY.GDP.MKTP.CD", "GDP", None, "current US$", "", "", ("2", "WDI"), [], "r1", None)], INDICATOR_META)
    reg = spark.createDataFrame([("NY.GDP.MKTP.CD", "gdp", "ВВП", "economy", "target", True, " ", None, None)], INDICATOR_REGISTRY)
    r = N.apply_registry(N.normalize_indicators(raw), reg).collect()[0]
    assert (r["alias"], r["unit"], r["display_unit"], r["unit_source"]) == ("gdp", "current US$", "current US$", "world_bank")


def test_flat_observations_keep_unreadable_rows(spark):
    # Made-up raw records with the landed API's dirty values.
    rows = [
        (2, ("ny.gdp", "GDP"), ("DE", "Germany"), " deu ", "2016.0", " 12.5 ", "", "", "2", "r1", 1, None),
        (2, ("NY.GDP", "GDP"), ("DE", "Germany"), "DEU", "20X5", "NaN", "E", "", "", "r1", 1, None),
        (2, ("NY.GDP", "GDP"), ("DE", "Germany"), "DEU", "", "..", "", "", "x", "r1", 1, None),
    ]
    out = N.normalize_observations(spark.createDataFrame(rows, FLAT_OBS)).collect()
    assert [(r["country_code"], r["indicator_code"], r["year"], r["value"], r["is_missing"]) for r in out] == [
        ("DEU", "NY.GDP", 2016, 12.5, False), ("DEU", "NY.GDP", None, None, True), ("DEU", "NY.GDP", None, None, True)
    ]
    assert out[0]["decimal_scale"] == 2 and out[2]["decimal_scale"] is None and out[0]["dimensions_json"] == "{}"


def test_cube_record_axes(spark):
    var = [
        ("Time", "2015", ""), ("Counterpart-Area", "XBL", "Bilateral"), ("Series", "dt.dod", "Debt"),
        ("Counterpart-Area", "XWD", "World"), ("Maturity", "LT", "Long-term"), ("Country", "qag", "Solmori"),
    ]
    raw = spark.createDataFrame([(6, var, "1.5", "r1", None), (6, [("Time", "YR2001", "2001")], "", "r1", None)], CUBE_OBS)
    out = N.normalize_cube_observations(raw).collect()
    r = out[0]
    assert (r["country_code"], r["indicator_code"], r["year"], r["value"]) == ("QAG", "DT.DOD", 2015, 1.5)
    assert r["dimensions_json"] == '{"Counterpart-Area":{"id":"XWD","value":"World"},"Maturity":{"id":"LT","value":"Long-term"}}'
    assert r["dimension_count"] == 2
    assert out[1]["year"] == 2001 and out[1]["dimensions_json"] == "{}" and out[1]["is_missing"]


def test_canonical_signature(spark):
    df = spark.createDataFrame([('{ "b": 1, "a": {"z": "é", "y": "2"} }',), ('{"a":{"y":"2","z":"é"},"b":1}',), (None,), ("null",), ("[1]",), ("{bad",)], "d string")
    got = [r[0] for r in df.select(N.canonical_signature("d")).collect()]
    assert got[0] == got[1] == '{"a":{"y":"2","z":"é"},"b":1}'
    assert got[2] == got[3] == "{}"
    assert got[4] is None and got[5] is None
    assert N.slice_text_errors(df, "d").count() == 2


def test_enrich_rejects_conflicting_indicators(spark):
    import pytest

    obs = spark.createDataFrame([(2, "X", "DEU")], "source_id int, indicator_code string, country_code string")
    ind = spark.createDataFrame(
        [(2, "X", "a", None, "c", "registry", "feature", "u", "u", "registry", True),
         (2, "X", "b", None, "c", "registry", "feature", "u", "u", "registry", True)],
        "source_id int, indicator_code string, alias string, name_ru string, category string, category_source string, "
        "role string, unit string, display_unit string, unit_source string, is_registered boolean",
    )
    with pytest.raises(N.DuplicateKeyError):
        N.enrich_observations(obs, ind)
    assert N.enrich_observations(obs, ind.limit(1)).collect()[0]["indicator_alias"] in ("a", "b")
