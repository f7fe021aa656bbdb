"""Builds of several tables, seen whole or not at all, and configured names in a mart."""

import os

import pytest

from panelkit.plans import marts


def test_configured_columns(spark, sf0001):
    labels = spark.createDataFrame([("QAG", "Agland")], "country_code string, label string")
    metrics = spark.createDataFrame([(2, "NV.OUT.TOTL.KN"), (2, "NO.SUCH")], "source_id int, indicator_code string")
    build = marts.MartBuild(spark, sf0001, metrics=metrics, dimensions_json="{}", country_labels=labels, start_year=2000, end_year=2001,
                            column_aliases={"2:NV.OUT.TOTL.KN": "output", "2:NO.SUCH": "nothing"})
    wide = build.wide(on_conflict="mark")
    assert {"output", "nothing", "country_label"} <= set(wide.columns)
    found = wide.selectExpr("count(output) as o", "count(nothing) as n", "max(year) as y").first()
    assert found.o > 0 and found.n == 0 and found.y == 2001
    assert build.manifest().first().configured_column_aliases == 2


def test_written_long_mart_is_not_computed_again(spark, sf0001):
    build = marts.MartBuild(spark, sf0001)
    build.write_long()
    assert "Join" not in build.long._jdf.queryExecution().executedPlan().toString()
    assert build.long.count() == build.facts.count()
