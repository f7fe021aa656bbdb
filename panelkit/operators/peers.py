"""Countries against their peers, and sources against each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import is_blank
from panelkit.operators.ranking import exact_median, medians_from_ranked, ranked
from panelkit.schemas import METRIC_KEY


def country_groups(countries: DataFrame) -> DataFrame:
    """The region and the income level of each country: ``country_code``, ``grouping``, ``group_code``.

    ``countries`` has identical rows once.  A country with several differing
    rows has no group, nor has one with a blank code.
    """
    single = countries.groupBy("country_code").agg(
        F.count("*").alias("rows"), F.first("region_code").alias("region"), F.first("income_level_code").alias("income_level")).where("rows = 1")
    each = F.explode(F.create_map(F.lit("region"), "region", F.lit("income_level"), "income_level")).alias("grouping", "group_code")
    return single.select("country_code", each).where(~is_blank("group_code"))


def percent_from(value: Column, base: Column) -> Column:
    """Difference of a value from a base in percent of the base's size; NULL for a base of 0."""
    return F.when(base != 0, (value - base) / F.abs(base) * 100)


def peer_benchmark(points: DataFrame, countries: DataFrame) -> DataFrame:
    """Rank and median of every value among the countries of the same group, metric and year.

    A value meets each group of its country once.  Ranks and medians come from
    range-split ranking, so a group may be larger than one task.
    """
    group = ["grouping", "group_code", *METRIC_KEY, "year"]
    values = points.where("value is not null and year is not null").select(*METRIC_KEY, "year", "country_code", "value")
    rows = ranked(values.join(country_groups(countries), "country_code"), group, "value")
    median = medians_from_ranked(rows, group, "value").withColumnRenamed("median_value", "peer_median")
    return rows.join(median, group).select(
        *group, "country_code", "value", F.col("group_n").alias("peer_count"), "peer_median", F.col("dense_rank_desc").cast("int").alias("peer_rank"),
        percent_from(F.col("value"), F.col("peer_median")).alias("percent_difference_from_median"))


def source_overlap(points: DataFrame) -> DataFrame:
    """How far two sources of one indicator agree, for each pair of their slices.

    ``matched`` counts countries and years where both have a value, ``only_a``
    and ``only_b`` those that one could fill for the other.
    """
    values = points.where("value is not null and year is not null").select(*METRIC_KEY, "country_code", "year", "value")
    metrics = points.where("year is not null").groupBy(*METRIC_KEY).agg(F.count("value").alias("values"))
    side = lambda df, name: df.select("indicator_code", *[F.col(c).alias(f"{name}_{c}") for c in df.columns if c not in ("indicator_code", "country_code", "year")],
                                      *[c for c in ("country_code", "year") if c in df.columns])
    pair = ["indicator_code", "a_source_id", "a_dimensions_json", "b_source_id", "b_dimensions_json"]
    pairs = side(metrics, "a").join(side(metrics, "b"), "indicator_code").where("a_source_id < b_source_id")
    # Only indicators of several sources take part in the join of values.
    shared = values.join(pairs.select("indicator_code").distinct(), "indicator_code", "left_semi")
    both = side(shared, "a").join(side(shared, "b"), ["indicator_code", "country_code", "year"]).where("a_source_id < b_source_id") \
        .select(*pair, "a_value", "b_value", F.when(F.col("a_value") != 0, F.abs(F.col("b_value") - F.col("a_value")) / F.abs("a_value") * 100).alias("difference"))
    counts = both.groupBy(*pair).agg(F.count("*").alias("matched"), F.count_if(F.col("a_value") == F.col("b_value")).alias("equal_values"))
    median = exact_median(both, pair, "difference").withColumnRenamed("median_value", "median_percent_difference")
    return pairs.join(counts, pair, "left").join(median, pair, "left").fillna(0, ["matched", "equal_values"]).select(
        *pair, "matched", (F.col("a_values") - F.col("matched")).alias("only_a"), (F.col("b_values") - F.col("matched")).alias("only_b"),
        "equal_values", "median_percent_difference")
