"""Jobs whose result plain SQL cannot state, checked against brute-force
Python over the same tables or by an exact round trip."""

import glob
import json
import math
import os
import tempfile

import pytest

from panelkit.operators import compare, stats
from panelkit.plans import marts, normalization, panel_queries, statistics
from panelkit.plans.context import RunContext


def test_approx_median_is_an_input_value_near_the_middle(spark, sf001):
    ctx = RunContext(spark, sf001)
    points = stats.without_conflicts(ctx.facts)
    got = {(r["source_id"], r["indicator_code"], r["dimensions_json"]): r for r in statistics.approx_median_by_metric(spark, sf001).collect()}
    values = {}
    for r in points.where("year = 2020 AND value IS NOT NULL").collect():
        values.setdefault((r["source_id"], r["indicator_code"], r["dimensions_json"]), []).append(r["value"])
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        r = got[key]
        assert r["value_count"] == n
        tol = max(1, math.ceil(0.01 * n))
        middle = math.ceil(n / 2)
        positions = [i + 1 for i, v in enumerate(vals) if v == r["approx_median"]]
        assert positions and min(abs(p - middle) for p in positions) <= tol


def test_canonical_signatures_match_python_json(spark, sf001):
    for r in normalization.canonicalize_dimensions(spark, sf001).collect():
        text = (r["dimensions_json"] or "").strip()
        expected = "{}" if text in ("", "null") else json.dumps(json.loads(text), sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        assert r["dimension_signature"] == expected


def test_wide_mart_keeps_every_cell(spark, sf001):
    build = marts.MartBuild(spark, sf001)
    wide = build.wide(marts.derived_specs(build), on_conflict="mark")
    assert wide.count() == build.grid.count()
    long = build.long
    clash = long.groupBy("country_code", "year", "wide_column").count().where("count > 1")
    clean = long.join(clash, ["country_code", "year", "wide_column"], "left_anti").where("value IS NOT NULL").collect()
    cells = {(r["country_code"], r["year"]): r.asDict() for r in wide.collect()}
    for r in clean:
        assert cells[(r["country_code"], r["year"])][r["wide_column"]] == r["value"]
    filled = sum(1 for row in cells.values() for c in build.catalog_names if row[c] is not None)
    assert filled == len(clean)
    named = {(*key, c) for key, row in cells.items() for c in (row["conflicting_columns"] or "").split(",") if c}
    assert named == {(r["country_code"], r["year"], r["wide_column"]) for r in clash.collect()}
    assert marts.build_marts(spark, sf001).first()["conflict_cells"] == len(named) > 0


def test_timeseries_warnings_brute_force(spark, sf001):
    ctx = RunContext(spark, sf001)
    countries = [r[0] for r in ctx.requested_countries.collect()]
    metrics = [tuple(r) for r in ctx.enabled_metrics.collect()]
    have = {}
    for r in ctx.facts.where("year BETWEEN 2000 AND 2024 AND value IS NOT NULL").collect():
        have.setdefault((r["country_code"], r["source_id"], r["indicator_code"], r["dimensions_json"]), set()).add(r["year"])
    expected = {(c, *m) for c in countries for m in metrics if len(have.get((c, *m), ())) < 25}
    got = {tuple(r)[1:] for r in panel_queries.timeseries_warnings(spark, sf001).collect() if r["warning"] == "incomplete_series"}
    assert got == expected


def test_data_quality_warnings_brute_force(spark, sf001):
    scoped = {tuple(r)[:4]: r["coverage_ratio"] for r in panel_queries.data_quality_scope(spark, sf001).collect()}
    ctx = RunContext(spark, sf001)
    grid = {(c[0], *m) for c in ctx.requested_countries.collect() for m in map(tuple, ctx.enabled_metrics.collect())}
    got = {(r["warning"], *tuple(r)[1:]) for r in panel_queries.data_quality_warnings(spark, sf001).collect()}
    expected = {("series_absent", *k) for k in grid if k not in scoped}
    expected |= {("coverage_below_full", *k) for k, ratio in scoped.items() if ratio < 1}
    assert got == expected


def test_trend_warnings_follow_the_fields(spark, sf001):
    for r in statistics.trend_with_warnings(spark, sf001).collect():
        w = r["warnings"]
        if r["observed_count"] < 2:
            assert w == ["too_few_points"]
            continue
        assert ("zero_start" in w) == (r["first_value"] == 0)
        assert ("cagr_undefined" in w) == (r["cagr_percent"] is None)
        assert ("interior_gaps" in w) == (r["missing_count"] > 0)


def _pages(data_dir):
    import pyarrow.parquet as pq

    return pq.read_table(os.path.join(data_dir, "sf0.1", "landed_pages.parquet")).to_pylist()
