"""A two-country, two-indicator panel run through the views, queries and
statistics, written as tables the way a warehouse folder holds them."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelkit.operators import panel_queries as A
from panelkit.operators import views
from panelkit.plans import panel_queries, run_views, statistics
from panelkit.plans.context import RunContext
from panelkit.schemas import GEO_UNITS, INDICATOR_META, INDICATOR_REGISTRY, LOAD_RUNS, PANEL_FACTS

RUN, OLD = "20250101T000000Z_aaaaaaaa", "20240101T000000Z_bbbbbbbb"
T = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def warehouse(spark):
    root = tempfile.mkdtemp(prefix="panel-")
    # Made-up statistics for two invented countries and two indicators, with gaps.
    series = {
        ("QAA", "WT.SUP.RATE"): {2015: 41.0, 2016: None, 2017: 44.0}, ("QAB", "WT.SUP.RATE"): {2015: 30.0, 2016: 33.0},
        ("QAA", "EL.USE.PC"): {2016: 7.0, 2017: 6.5}, ("QAB", "EL.USE.PC"): {2015: 8.0, 2016: 9.0, 2017: 10.0},
    }
    values = {(c, code, y): v for (c, code), years in series.items() for y, v in years.items()}
    facts = [
        {"source_id": 2, "indicator_code": code, "indicator_name": code, "country_code": c, "country_name": c, "year": y,
         "indicator_alias": "water" if code.startswith("WT") else "power",
         "value": v, "dimensions_json": "{}", "dimension_count": 0, "is_registered": True, "observation_status": "",
         "is_missing": v is None, "run_id": run, "loaded_at": T}
        for run in (RUN, OLD) for (c, code, y), v in values.items()
    ]
    tables = {
        "panel_facts": spark.createDataFrame(facts, PANEL_FACTS),
        "load_runs": spark.createDataFrame(
            [(RUN, T, "p", "loaded"), (OLD, T.replace(year=2024), "p", "loaded"), ("20260101T000000Z_cccccccc", T.replace(year=2026), "p", "loading")],
            LOAD_RUNS,
        ),
        "geo_units": spark.createDataFrame(
            [(c, c[:2], name, "", "1.0", "2.0", ("EU", "Europe"), None, ("HIC", "High income"), None, RUN, T)
             for c, name in (("QAA", "Aland"), ("QAB", "Beland"), ("QAC", "Celand"))],
            GEO_UNITS,
        ),
        "indicator_meta": spark.createDataFrame(
            [(code, name, None, unit, "", "", ("2", "WDI"), [], RUN, T)
             for code, name, unit in (("WT.SUP.RATE", "Water supply", "%"), ("EL.USE.PC", "Power use", "kWh"))],
            INDICATOR_META,
        ),
        "indicator_registry": spark.createDataFrame(
            [("WT.SUP.RATE", "water", None, "supply", "target", True, "%", None, None),
             ("EL.USE.PC", "power", None, "supply", "feature", True, "kWh", None, None)],
            INDICATOR_REGISTRY,
        ),
    }
    for name, df in tables.items():
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_active_run_and_views(spark, warehouse):
    assert run_views.current_run(spark, warehouse).collect()[0]["run_id"] == RUN
    assert run_views.timeseries_view(spark, warehouse).count() == 10
    snap = run_views.latest_value_view(spark, warehouse).collect()
    assert sorted(r["observation_year"] for r in snap) == [2016, 2017, 2017, 2017]
    dq = run_views.data_quality_view(spark, warehouse).collect()
    assert len(dq) == 4 and sum(1 for r in dq if r["coverage_ratio"] < 1) == 3
    s = run_views.run_summary(spark, warehouse).collect()[0]
    assert (s["country_count"], s["indicator_count"], s["start_year"], s["end_year"], s["source_ids"]) == (2, 2, 2015, 2017, [2])


def test_common_year_and_missing_pairs(spark, warehouse):
    ctx = RunContext(spark, warehouse)
    water = spark.createDataFrame([(2, "WT.SUP.RATE", "{}")], "source_id int, indicator_code string, dimensions_json string")
    both, without = (spark.createDataFrame([(c,) for c in codes], "country_code string") for codes in (["QAA", "QAB"], ["QAA", "QAC"]))
    assert A.latest_common_year(ctx.facts, both, water).first()[0] == 2015  # 2016 is NULL for one of them
    assert A.latest_common_year(ctx.facts, without, water).first()[0] is None
    assert A.snapshot_common_year(ctx.facts, without, water).count() == 0
    missing = A.snapshot_missing_pairs(A.snapshot_at_year(ctx.facts, without, water, 2017), without, water).collect()
    assert [r["pair_label"] for r in missing] == ["QAC:2:WT.SUP.RATE:{}"]


def test_coverage_lists_absent_and_null_years(spark):
    pts = spark.createDataFrame([("QAB", 3, "H", "{}", y, v) for y, v in ((2001, 5.0), (2004, 6.0), (2005, None))],
                                "country_code string, source_id int, indicator_code string, dimensions_json string, year int, value double")
    countries = spark.createDataFrame([("QAB",), ("QAC",)], "country_code string")
    metric = spark.createDataFrame([(3, "H", "{}")], "source_id int, indicator_code string, dimensions_json string")
    got = {r["country_code"]: (r["expected_years"], r["row_count"], r["non_null_count"], r["missing_years"])
           for r in A.series_coverage(pts, countries, metric, 2001, 2005).collect()}
    assert got == {"QAB": (5, 3, 2, [2002, 2003, 2005]), "QAC": (5, 0, 0, [2001, 2002, 2003, 2004, 2005])}


def test_statistics_on_the_panel(spark, warehouse):
    change = {(r["country_code"], r["indicator_code"]): r["absolute_change"] for r in statistics.trend(spark, warehouse).collect()}
    assert change == {("QAA", "WT.SUP.RATE"): 3, ("QAB", "WT.SUP.RATE"): 3, ("QAA", "EL.USE.PC"): -0.5, ("QAB", "EL.USE.PC"): 2}
    ranks = {r["country_code"]: r["rank"] for r in statistics.compare_countries(spark, warehouse, year=2015).collect() if r["indicator_code"] == "WT.SUP.RATE"}
    assert (ranks["QAA"], ranks["QAB"]) == (1, 2)
    (found,) = statistics.correlation_report(spark, warehouse).collect()
    assert (found["sample"], found["error"]) == (3, None)


def test_tie_on_marker_time_goes_to_greater_run_id(spark):
    runs = spark.createDataFrame([("b", T, "p", "loaded"), ("a", T, "p", "loaded"), ("c", T, "p", "failed")], LOAD_RUNS)
    assert views.active_run_id(runs) == "b"
    assert views.active_run_id(runs.where("status = 'failed'")) is None


def test_results_ignore_partitioning(spark, warehouse):
    ctx = RunContext(spark, warehouse)
    from panelkit.operators.stats import series_stats

    a = sorted(map(tuple, series_stats(ctx.facts).drop("warnings").collect()))
    b = sorted(map(tuple, series_stats(ctx.facts.repartition(7).orderBy(F.rand(3))).drop("warnings").collect()))
    assert a == b
