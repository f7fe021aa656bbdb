import math
import random

import pytest
from pyspark.sql import functions as F

from panelkit.operators import compare
from panelkit.operators.ranking import distinct_value_ranks, exact_median, global_positions, ranked

SCHEMA = "source_id int, indicator_code string, dimensions_json string, country_code string, year int, value double"


def _points(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_compare_ranks_only_values_of_the_year(spark):
    values = {"Q1": 7.5, "Q2": -2.0, "Q3": 7.5, "Q4": None, "Q5": 20.0}
    pts = _points(spark, [(3, "H", "{}", c, 1999, v) for c, v in values.items()] + [(3, "H", "{}", "Q6", 1998, 99.0)])
    out = compare.compare_countries(pts, 1999).where("rank is not null").orderBy("rank", "country_code").collect()
    assert [(r["country_code"], r["rank"]) for r in out] == [("Q5", 1), ("Q1", 2), ("Q3", 2), ("Q2", 3)]
    assert (out[0]["mean_value"], out[0]["median_value"]) == (8.25, 7.5)


def test_repeated_and_negative_values_of_two_metrics(spark):
    """Six values of one metric, three of them equal, and a metric whose only value is its own median."""
    sixfold = zip(["Q6", "Q5", "Q4", "Q3", "Q2", "Q1"], [12.0, -4.0, 0.5, 12.0, 12.0, -4.0])
    pts = _points(spark, [(6, "DEBT", "{}", c, 1997, v) for c, v in sixfold] + [(6, "OTHER", "{}", "Q1", 1997, -3.0)])
    out = compare.compare_countries(pts, 1997).orderBy("indicator_code", "rank", "country_code").collect()
    assert [(r.country_code, r.rank, r.difference_from_median) for r in out] == [
        ("Q2", 1, 5.75), ("Q3", 1, 5.75), ("Q6", 1, 5.75), ("Q4", 2, -5.75), ("Q1", 3, -10.25), ("Q5", 3, -10.25), ("Q1", 1, 0.0)]


def test_summary_without_comparable_countries(spark):
    pts = _points(spark, [(2, "G", "{}", "DEU", 2023, 1.0), (2, "G", "{}", "NLD", 2024, 2.0)])
    r = compare.comparison_summary(pts, 2022).collect()[0]
    assert r["compared_count"] == 0 and r["missing_countries"] == ["DEU", "NLD"] and r["median_value"] is None


def _pairs(spark, x, y):
    return spark.createDataFrame([(*x, *y)], "x_source_id int, x_indicator_code string, x_dimensions_json string, "
                                 "y_source_id int, y_indicator_code string, y_dimensions_json string")


def _metric(spark, m):
    return spark.createDataFrame([m], "source_id int, indicator_code string, dimensions_json string")


def _corr(spark, rows, fn):
    pts = _points(spark, rows)
    x, y = (2, "X", "{}"), (2, "Y", "{}")
    return fn(_pairs(spark, x, y), pts, _metric(spark, x), _metric(spark, y)).collect()[0]


def _xy(xs, ys, keys):
    rows = []
    for (c, yr), xv, yv in zip(keys, xs, ys):
        rows.append((2, "X", "{}", c, yr, None if xv is None else float(xv)))
        rows.append((2, "Y", "{}", c, yr, None if yv is None else float(yv)))
    return rows


def test_range_split_ranks_match_brute_force(spark):
    rnd = random.Random(7)
    data = [("hot", float(rnd.randint(-400, 400)) / 4) for _ in range(3000)] + [("hot", 0.0)] * 50 + [("hot", -0.0)] * 5
    data += [("cold", float(v)) for v in (3, 1, 3, 2)] + [("cold", None)]
    df = spark.createDataFrame(data, "g string, v double")
    got = ranked(df, ["g"], "v").collect()
    assert len(got) == len(data) - 1
    for r in got:
        vals = [v for g, v in data if g == r["g"] and v is not None]
        less = sum(1 for v in vals if v < r["v"])
        ties = sum(1 for v in vals if v == r["v"])
        assert r["rank"] == less + 1
        assert r["avg_rank"] == pytest.approx(less + (ties + 1) / 2)
        assert r["dense_rank"] == len({v for v in vals if v < r["v"]}) + 1
    med = {r["g"]: r["median_value"] for r in exact_median(df, ["g"], "v").collect()}
    hot = sorted(v for g, v in data if g == "hot")
    assert med["hot"] == (hot[(len(hot) - 1) // 2] + hot[len(hot) // 2]) / 2 and med["cold"] == 2.5


def test_a_group_with_close_values_is_ranked_in_several_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(20_000).select(F.lit("hot").alias("g"), (1000 + F.col("id") / 1e6).alias("v"))
        ranks = distinct_value_ranks(df, ["g"], "v")
        assert ranks.agg(F.min(F.col("_first") == F.col("_dense")), F.max("_first")).first() == (True, 20_000)
        assert ranked(df, ["g"], "v").where(F.col("rank") != F.round((F.col("v") - 1000) * 1e6) + 1).isEmpty()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_global_positions_are_a_total_order(spark):
    labels = [f"k{i:05d}" for i in random.Random(3).sample(range(50000), 2000)]
    df = spark.createDataFrame([(s,) for s in labels], "label string").repartition(7)
    got = {r["label"]: r["position"] for r in global_positions(df, ["label"]).collect()}
    assert got == {s: i + 1 for i, s in enumerate(sorted(labels))}
