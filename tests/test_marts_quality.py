import pytest
from pyspark.sql import functions as F
from panelkit.operators.panel_queries import common_year_warnings

FACT = "source_id int, indicator_code string, country_code string, year int, value double, dimensions_json string, alias string"


def _facts(spark):
    # Made-up household figures; enrolment is told apart by sex.
    rows = [(3, "HH.INC.AVG", "K1", 2011, 5.5, "{}", "income"), (2, "EN.WAT.USE", "K1", 2013, 7.0, "{}", None),
            (3, "HH.INC.AVG", "K2", 2013, 6.5, "{}", "income")]
    rows += [(3, "ED.ENR.RT", "K1", 2011, v, '{"Sex":{"id":"%s","value":"%s"}}' % (i, i), None) for i, v in (("F", 91.0), ("0M", 88.0))]
    return spark.createDataFrame(rows, FACT)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_warning_when_no_year_is_common(spark):
    countries = spark.createDataFrame([("K1",), ("K2",)], "country_code string")
    metrics = spark.createDataFrame([(3, "HH.INC.AVG", "{}")], "source_id int, indicator_code string, dimensions_json string")
    facts = _facts(spark)
    assert [r[0] for r in common_year_warnings(facts, countries, metrics).collect()] == ["no_common_year"]
    assert common_year_warnings(facts, countries.where("country_code = 'K2'"), metrics).isEmpty()


def _grid_obs(spark, rows):
    return spark.createDataFrame(rows, "source_id int, indicator_code string, country_code string, year int, value double, dimensions_json string")


def test_scoped_build_filters_years_and_selectors(spark, sf001):
    from panelkit.plans.marts import MartBuild

    sel = spark.createDataFrame([("NV.OUT.TOTL.KN",)], "selector string")
    b = MartBuild(spark, sf001, selectors=sel, start_year=2000, end_year=2005)
    years = b.facts_all.agg(F.min("year"), F.max("year"), F.countDistinct("indicator_code")).first()
    assert years[0] >= 2000 and years[1] <= 2005 and years[2] == 1
    with pytest.raises(ValueError):
        MartBuild(spark, sf001, selectors=spark.createDataFrame([("no.such.metric",)], "selector string")).facts_all
