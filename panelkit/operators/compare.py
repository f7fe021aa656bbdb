"""Cross-sectional comparison of countries within each metric at one year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.ranking import exact_median, medians_from_ranked, ranked
from panelkit.schemas import METRIC_KEY

ENTITY = "country_code"


def _at_year(points: DataFrame, year: int, metric_cols: Sequence[str]) -> DataFrame:
    return points.where((F.col("year") == F.lit(year)) & F.col("value").isNotNull()).select(
        *metric_cols, ENTITY, F.col("value").cast("double").alias("value")
    )


def compare_countries(
    points: DataFrame, year: int, descending: bool = True, metric_cols: Sequence[str] = METRIC_KEY
) -> DataFrame:
    """Per metric at ``year``: each country's dense rank and its differences
    from the mean and the exact median of that year's non-null values.

    Ranks and medians come from range-split ranking, so a metric with a very
    large cross-section is still spread over many tasks.
    """
    m = list(metric_cols)
    rows = ranked(_at_year(points, year, m), m, "value")
    med = medians_from_ranked(rows, m, "value")
    mean = rows.groupBy(*m).agg(F.avg("value").alias("mean_value"))
    rank = F.col("dense_rank_desc") if descending else F.col("dense_rank")
    out = rows.join(mean, m).join(med, m)
    median = F.col("median_value")
    return out.select(
        *m,
        ENTITY,
        "value",
        rank.cast("int").alias("rank"),
        "mean_value",
        "median_value",
        (F.col("value") - F.col("mean_value")).alias("difference_from_mean"),
        (F.col("value") - median).alias("difference_from_median"),
        F.when(median != F.lit(0.0), F.try_divide(F.col("value") - median, F.abs(median)) * F.lit(100.0)).alias(
            "percent_difference_from_median"
        ),
    )


def comparison_summary(points: DataFrame, year: int, metric_cols: Sequence[str] = METRIC_KEY) -> DataFrame:
    """Per metric: compared count, mean, median at ``year`` and the sorted
    countries of the metric's population (any row, any year) that have no
    value there.  Every metric of the points gets a row."""
    m = list(metric_cols)
    population = points.select(*m, ENTITY).distinct()
    at = _at_year(points, year, m)
    compared = at.select(*m, ENTITY, F.lit(True).alias("_has"))
    pop = population.join(compared, [*m, ENTITY], "left")
    summary = pop.groupBy(*m).agg(
        F.count_if(F.col("_has")).alias("compared_count"),
        F.sort_array(F.collect_list(F.when(F.col("_has").isNull(), F.col(ENTITY)))).alias("missing_countries"),
    )
    stats = at.groupBy(*m).agg(F.avg("value").alias("mean_value"))
    med = exact_median(at, m, "value")
    return (
        summary.join(stats, m, "left")
        .join(med, m, "left")
        .select(
            *m,
            F.lit(year).cast("int").alias("year"),
            F.col("compared_count").cast("long").alias("compared_count"),
            "mean_value",
            "median_value",
            "missing_countries",
        )
    )


def latest_complete_year(points: DataFrame, metric_cols: Sequence[str] = METRIC_KEY) -> DataFrame:
    """Per metric: its population size and the greatest year in which every
    population country has a non-null value (NULL if none)."""
    m = list(metric_cols)
    pop = points.groupBy(*m).agg(F.count_distinct(ENTITY).alias("population"))
    per_year = (
        points.where(F.col("value").isNotNull() & F.col("year").isNotNull())
        .groupBy(*m, "year")
        .agg(F.count_distinct(ENTITY).alias("_n"))
    )
    best = (
        per_year.join(pop, m)
        .where(F.col("_n") == F.col("population"))
        .groupBy(*m)
        .agg(F.max("year").alias("year"))
    )
    return pop.join(best, m, "left")


def comparison_report(points: DataFrame, metric_cols: Sequence[str] = METRIC_KEY) -> DataFrame:
    """Per metric: the latest year every country of its population has a
    value, and at that year the mean, exact median and top country (ties to
    the smallest code)."""
    m = list(metric_cols)
    chosen = latest_complete_year(points, m)
    at = (
        points.join(chosen.where(F.col("year").isNotNull()).select(*m, F.col("year").alias("_y")), m)
        .where((F.col("year") == F.col("_y")) & F.col("value").isNotNull())
        .select(*m, ENTITY, F.col("value").cast("double").alias("value"))
    )
    stats = at.groupBy(*m).agg(
        F.avg("value").alias("mean_value"),
        F.min(F.struct((-F.col("value")).alias("neg"), F.col(ENTITY).alias("c"))).alias("_top"),
    )
    med = exact_median(at, m, "value")
    has_year = F.col("year").isNotNull()
    return (
        chosen.join(stats, m, "left")
        .join(med, m, "left")
        .select(
            *m,
            F.col("year").cast("int").alias("year"),
            F.when(has_year, F.col("population")).otherwise(F.lit(0)).cast("long").alias("compared_count"),
            "mean_value",
            "median_value",
            F.col("_top.c").alias("top_country"),
            F.when(has_year, F.lit(0)).otherwise(F.col("population")).cast("long").alias("missing_count"),
        )
    )


def common_year_ranking(points: DataFrame, metric_cols: Sequence[str] = METRIC_KEY) -> DataFrame:
    """Every country's rank within each metric at the latest year in which all its countries have a value.

    A metric without such a year keeps its countries, with the warning
    ``no_common_year``; ``zero_median`` warns that there is no percentage.
    """
    m = list(metric_cols)
    population = points.select(*m, ENTITY).distinct().join(latest_complete_year(points, m).drop("population"), m)
    at = population.where("year is not null").join(points.select(*m, ENTITY, "year", "value"), [*m, ENTITY, "year"])
    rows = ranked(at, m, "value")
    figures = medians_from_ranked(rows, m, "value").join(rows.groupBy(*m).agg(F.avg("value").alias("mean_value")), m)
    ranks = rows.select(*m, ENTITY, "value", F.col("dense_rank_desc").cast("int").alias("rank"))
    median = F.col("median_value")
    return population.join(ranks, [*m, ENTITY], "left").join(figures, m, "left").select(
        *m, ENTITY, "year", "value", "rank", "mean_value", "median_value",
        F.when(median != 0, (F.col("value") - median) / F.abs(median) * 100).alias("percent_difference_from_median"),
        F.when(F.col("year").isNull(), "no_common_year").when(median == 0, "zero_median").alias("warning"),
    )


def approx_median_by_metric(
    points: DataFrame, year: int, metric_cols: Sequence[str] = METRIC_KEY, accuracy: int = 1000
) -> DataFrame:
    """Per metric at ``year``: exact count and an approximate median (an input
    value within ``value_count / accuracy`` ranks of the middle), computed from
    a bounded quantile sketch merged map-side."""
    m = list(metric_cols)
    return (
        _at_year(points, year, m)
        .groupBy(*m)
        .agg(
            F.count("value").alias("value_count"),
            F.percentile_approx("value", 0.5, accuracy).alias("approx_median"),
        )
    )
