"""Peers, common years, overlapping sources and grouped correlations, worked out by hand."""

import pytest
from conftest import rows

from panelkit.operators import compare, peers

POINTS = "source_id int, indicator_code string, dimensions_json string, country_code string, year int, value double"


def points(spark, *values, source=2, code="M", dims="{}"):
    return spark.createDataFrame([(source, code, dims, *v) for v in values], POINTS)


def test_peer_benchmark(spark):
    countries = spark.createDataFrame([
        ("QAA", "NORTH", "LOW"), ("QBB", "NORTH", "HIGH"), ("QCC", "NORTH", " "), ("QDD", "SOUTH", "LOW"), ("QEE", "NORTH", "LOW"), ("QEE", "SOUTH", "LOW"),
    ], "country_code string, region_code string, income_level_code string")
    table = points(spark, ("QAA", 2001, 4.0), ("QBB", 2001, 4.0), ("QCC", 2001, -2.0), ("QDD", 2001, -4.0), ("QEE", 2001, 50.0),
                   ("QAA", 2002, None), ("QBB", 2002, 0.0), ("QAA", None, 1.0), ("QZZ", 2001, 1.0))
    found = peers.peer_benchmark(table, countries).select(
        "group_code", "year", "country_code", "peer_count", "peer_median", "peer_rank", "percent_difference_from_median")
    assert rows(found) == [
        ("HIGH", 2001, "QBB", 1, 4.0, 1, 0.0), ("HIGH", 2002, "QBB", 1, 0.0, 1, None),
        ("LOW", 2001, "QAA", 2, 0.0, 1, None), ("LOW", 2001, "QDD", 2, 0.0, 2, None),
        ("NORTH", 2001, "QAA", 3, 4.0, 1, 0.0), ("NORTH", 2001, "QBB", 3, 4.0, 1, 0.0), ("NORTH", 2001, "QCC", 3, 4.0, 2, -150.0),
        ("NORTH", 2002, "QBB", 1, 0.0, 1, None), ("SOUTH", 2001, "QDD", 1, -4.0, 1, 0.0),
    ]


def test_common_year_ranking(spark):
    table = points(spark, ("QAA", 2001, 3.0), ("QBB", 2001, 9.0), ("QCC", 2001, 3.0), ("QAA", 2002, 1.0), ("QBB", 2002, None), ("QCC", 2002, 1.0)) \
        .union(points(spark, ("QAA", 2001, 1.0), ("QBB", None, 1.0), code="N")).union(points(spark, ("QAA", 2001, 0.0), code="Z"))
    found = compare.common_year_ranking(table).drop("source_id", "dimensions_json")
    assert rows(found) == [
        ("M", "QAA", 2001, 3.0, 2, 5.0, 3.0, 0.0, None), ("M", "QBB", 2001, 9.0, 1, 5.0, 3.0, 200.0, None), ("M", "QCC", 2001, 3.0, 2, 5.0, 3.0, 0.0, None),
        ("N", "QAA", None, None, None, None, None, None, "no_common_year"), ("N", "QBB", None, None, None, None, None, None, "no_common_year"),
        ("Z", "QAA", 2001, 0.0, 1, 0.0, 0.0, None, "zero_median"),
    ]


def test_source_overlap(spark):
    a = points(spark, ("QAA", 2001, 10.0), ("QAA", 2002, 0.0), ("QAA", 2003, -4.0), ("QBB", 2001, 5.0), ("QCC", 2001, None))
    b = points(spark, ("QAA", 2001, 11.0), ("QAA", 2002, 0.0), ("QAA", 2003, -7.0), ("QCC", 2001, 5.0), ("QDD", 2001, 5.0), source=6, dims='{"Sex":"Total"}')
    apart = points(spark, ("QXX", 1999, 1.0), source=3)
    found = peers.source_overlap(a.union(b).union(apart).union(points(spark, ("QAA", 2001, 1.0), code="ALONE")))
    assert rows(found) == [
        ("M", 2, "{}", 3, "{}", 0, 4, 1, 0, None), ("M", 2, "{}", 6, '{"Sex":"Total"}', 3, 1, 2, 1, 42.5), ("M", 3, "{}", 6, '{"Sex":"Total"}', 0, 1, 5, 0, None),
    ]
