import pytest

from panelkit.operators.stats import series_conflicts, series_stats, trend

SCHEMA = "country_code string, source_id int, indicator_code string, dimensions_json string, year int, value double"


def _pts(spark, rows):
    return spark.createDataFrame([("DEU", 2, "X", "{}", y, v) for y, v in rows], SCHEMA)


def _one(spark, rows):
    out = series_stats(_pts(spark, rows)).collect()
    assert len(out) == 1
    return out[0]


def test_changes_over_uneven_steps(spark):
    r = _one(spark, [(2004, 80.0), (2006, 180.0), (2007, 60.0)])
    assert r["absolute_change"] == pytest.approx(-20)
    assert r["percent_change"] == pytest.approx(-25)
    assert r["cagr_percent"] == pytest.approx(100 * (0.75 ** (1 / 3) - 1))
    assert r["average_annual_change"] == pytest.approx(-20 / 3)
    assert r["linear_slope_per_year"] == pytest.approx(10 / 7)
    # The steps are +50 % a year over two years and -66.7 %: half their distance apart from the mean.
    assert r["annualized_change_volatility_percent"] == pytest.approx(175 / 3)


def test_growth_rate_needs_a_positive_start(spark):
    r = _one(spark, [(2011, -4.0), (2012, -7.0), (2013, None), (2014, None), (2015, 9.0)])
    assert (r["observed_count"], r["missing_count"], r["absolute_change"]) == (3, 2, 13)
    assert r["cagr_percent"] is None
    assert r["warnings"] == ["cagr_undefined", "interior_gaps"]


def test_single_point_and_all_null(spark):
    r = _one(spark, [(2020, 5.0)])
    assert r["observed_count"] == 1 and r["absolute_change"] is None and r["warnings"] == ["too_few_points"]
    r = _one(spark, [(2020, None), (2021, None), (2022, None)])
    assert r["observed_count"] == 0 and r["missing_count"] == 3 and r["first_year"] is None


def test_zero_start(spark):
    r = _one(spark, [(2020, 0.0), (2021, 5.0)])
    assert r["absolute_change"] == 5 and r["percent_change"] is None and r["cagr_percent"] is None
    assert r["warnings"][0] == "zero_start"


def test_steps_of_several_years_count_per_year(spark):
    """Growth of 50 % a year over four years, none over one, then a halving each year: the changes spread around 0."""
    r = _one(spark, [(1994, 81.0), (1998, 10.125), (1990, 16.0), (1995, 81.0), (1992, None)])
    assert r["valid_steps"] == 3
    assert r["annualized_change_volatility_percent"] == pytest.approx((5000 / 3) ** 0.5)


def test_skipped_steps_are_not_bridged(spark):
    r = _one(spark, [(2020, 10.0), (2021, -5.0), (2022, 10.0), (2023, 20.0)])
    # 10 -> -5 skipped (cur < 0); -5 -> 10 skipped (prev <= 0); 10 -> 20 kept.
    assert r["valid_steps"] == 1 and r["annualized_change_volatility_percent"] is None


def test_constant_series_slope_zero(spark):
    r = _one(spark, [(2020, 3.0), (2022, 3.0), (2025, 3.0)])
    assert r["linear_slope_per_year"] == 0


def test_conflicting_series_are_left_out(spark):
    pts = _pts(spark, [(2020, 1.0), (2020, 2.0), (2021, 3.0)]).unionByName(
        spark.createDataFrame([("NLD", 2, "X", "{}", 2020, 1.0)], SCHEMA)
    )
    assert [r["country_code"] for r in trend(pts).collect()] == ["NLD"]
    c = series_conflicts(pts).collect()
    assert len(c) == 1 and c[0]["row_count"] == 2 and c[0]["distinct_values"] == 2 and not c[0]["identical"]
