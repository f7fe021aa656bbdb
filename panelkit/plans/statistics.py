"""Statistics jobs over the active run's fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import compare, correlation, stats
from panelkit.operators.correlation import X_KEY, Y_KEY
from panelkit.plans.context import RunContext, enabled_registry_metrics
from panelkit.schemas import METRIC_KEY
from panelkit.session import materialize

# The metric the single-x correlation jobs compare against, and the year the
# cross-sectional jobs look at.
DEFAULT_X_METRIC = (2, "NV.OUT.TOTL.KN", "{}")
DEFAULT_YEAR = 2020


def _points(spark: SparkSession, root: str) -> DataFrame:
    return RunContext(spark, root).facts


POINT_COLUMNS = ["source_id", "indicator_code", "dimensions_json", "country_code", "year", "value"]


def clean_points(spark: SparkSession, root: str) -> DataFrame:
    """Active-run points without conflicting series, narrowed to the columns
    the cross-sectional statistics read and materialized once, since every
    such job reads them several times (per side, for key counts, for the
    metric list)."""
    points = stats.without_conflicts(_points(spark, root).select(*POINT_COLUMNS))
    return materialize(points)


def trend(spark: SparkSession, root: str) -> DataFrame:
    """Trend statistics for every series of the active run."""
    return stats.trend(_points(spark, root)).drop("warnings")


def trend_with_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Trend statistics with their per-series warnings."""
    return stats.trend(_points(spark, root))


def linear_slope(spark: SparkSession, root: str) -> DataFrame:
    return stats.linear_slope(_points(spark, root))


def growth_volatility(spark: SparkSession, root: str) -> DataFrame:
    return stats.growth_volatility(_points(spark, root))


def series_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return stats.series_conflicts(_points(spark, root))


def compare_countries(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return compare.compare_countries(clean_points(spark, root), year)


def comparison_summary(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return compare.comparison_summary(clean_points(spark, root), year)


def approx_median_by_metric(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    points = stats.without_conflicts(_points(spark, root).select(*POINT_COLUMNS))
    return compare.approx_median_by_metric(points, year)


def _metric_frame(spark: SparkSession, key) -> DataFrame:
    return spark.createDataFrame([key], "source_id int, indicator_code string, dimensions_json string")


def _single_x_pairs(points: DataFrame, x) -> tuple[DataFrame, DataFrame]:
    """y metrics: the other flat ('{}') metrics of the x metric's source."""
    src, code, dims = x
    ys = (
        points.where((F.col("source_id") == F.lit(src)) & (F.col("dimensions_json") == F.lit(dims)))
        .select(*METRIC_KEY)
        .distinct()
        .where(~((F.col("indicator_code") == F.lit(code))))
    )
    pairs = ys.select(
        F.lit(src).cast("int").alias("x_source_id"),
        F.lit(code).alias("x_indicator_code"),
        F.lit(dims).alias("x_dimensions_json"),
        *[F.col(c).alias(f"y_{c}") for c in METRIC_KEY],
    )
    return pairs, ys


def align_pairs(spark: SparkSession, root: str, x=DEFAULT_X_METRIC) -> DataFrame:
    points = clean_points(spark, root)
    pairs, ys = _single_x_pairs(points, x)
    out = correlation.pearson(pairs, points, _metric_frame(spark, x), ys)
    return out.select("y_source_id", "y_indicator_code", "sample", "dropped_pairs", "countries_used", "years_used")


def pearson_correlation(spark: SparkSession, root: str, x=DEFAULT_X_METRIC) -> DataFrame:
    points = clean_points(spark, root)
    pairs, ys = _single_x_pairs(points, x)
    out = correlation.pearson(pairs, points, _metric_frame(spark, x), ys)
    return out.select("y_source_id", "y_indicator_code", "sample", "coefficient", "pooled")


def correlation_warnings(spark: SparkSession, root: str, x=DEFAULT_X_METRIC) -> DataFrame:
    """What to bear in mind with each Pearson coefficient, one row per warning."""
    points = clean_points(spark, root)
    pairs, ys = _single_x_pairs(points, x)
    out = correlation.pearson(pairs, points, _metric_frame(spark, x), ys)
    return out.select("y_source_id", "y_indicator_code", F.explode("warnings").alias("warning"))


def spearman_correlation(spark: SparkSession, root: str, x=DEFAULT_X_METRIC) -> DataFrame:
    points = clean_points(spark, root)
    pairs, ys = _single_x_pairs(points, x)
    out = correlation.spearman(pairs, points, _metric_frame(spark, x), ys)
    return out.select("y_source_id", "y_indicator_code", "sample", "coefficient")


def _enabled_with_points(ctx: RunContext, points: DataFrame) -> DataFrame:
    metrics = enabled_registry_metrics(ctx.table("indicator_registry"))
    return metrics.join(points.select(*METRIC_KEY).distinct(), METRIC_KEY, "left_semi")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson and Spearman for every unordered pair of enabled registry metrics.

    The pair list is a self-join of the enabled metrics, bounded by the size
    of the curated registry, never by the data.
    """
    ctx = RunContext(spark, root)
    points = clean_points(spark, root)
    metrics = _enabled_with_points(ctx, points)
    xm = metrics.select(*[F.col(c).alias(f"x_{c}") for c in METRIC_KEY])
    ym = metrics.select(*[F.col(c).alias(f"y_{c}") for c in METRIC_KEY])
    pairs = xm.join(
        F.broadcast(ym), F.struct(*[F.col(c) for c in X_KEY]) < F.struct(*[F.col(c) for c in Y_KEY]), "inner"
    )
    p = correlation.pearson(pairs, points, metrics, metrics, ordered=True)
    s = correlation.spearman(pairs, points, metrics, metrics, ordered=True)
    return p.select(*X_KEY, *Y_KEY, "sample", F.col("coefficient").alias("pearson")).join(
        s.select(*X_KEY, *Y_KEY, F.col("coefficient").alias("spearman")), [*X_KEY, *Y_KEY], "left"
    ).select("x_source_id", "x_indicator_code", "y_source_id", "y_indicator_code", "sample", "pearson", "spearman")


def comparison_report(spark: SparkSession, root: str) -> DataFrame:
    """Latest common year, mean, median and top country of each enabled metric."""
    ctx = RunContext(spark, root)
    points = clean_points(spark, root)
    metrics = enabled_registry_metrics(ctx.table("indicator_registry"))
    scoped = points.join(metrics, METRIC_KEY, "left_semi")
    return compare.comparison_report(scoped).select(
        "source_id", "indicator_code", "year", "compared_count", "mean_value", "median_value", "top_country",
        "missing_count",
    )


def correlation_report(spark: SparkSession, root: str) -> DataFrame:
    """Correlate each target metric of the registry with each other enabled metric,
    each named by its alias and resolved in the active run."""
    from panelkit.operators.scope import resolve_metrics

    ctx = RunContext(spark, root)
    reg = ctx.table("indicator_registry").where(F.col("enabled"))
    x_req = reg.where(F.col("role") == "target").select(F.col("alias").alias("x_request")).distinct()
    y_req = reg.where(F.col("role") != "target").select(F.col("alias").alias("y_request")).distinct()
    resolved = resolve_metrics(
        x_req.select(F.col("x_request").alias("request")).unionByName(y_req.select(F.col("y_request").alias("request"))),
        ctx.facts,
    )
    rx = resolved.select(F.col("request").alias("x_request"), *[F.col(c).alias(f"x_{c}") for c in METRIC_KEY], F.col("error").alias("x_error"))
    ry = resolved.select(F.col("request").alias("y_request"), *[F.col(c).alias(f"y_{c}") for c in METRIC_KEY], F.col("error").alias("y_error"))
    req = y_req.crossJoin(x_req).join(rx, "x_request", "left").join(ry, "y_request", "left")
    same = F.struct(*[F.col(c) for c in X_KEY]) == F.struct(*[F.col(c) for c in Y_KEY])
    error = F.coalesce(F.col("x_error"), F.col("y_error"), F.when(same, F.lit("same_metric")))
    req = req.withColumn("error", error)
    ok = req.where(F.col("error").isNull())
    points = clean_points(spark, root)
    pairs = ok.select(*X_KEY, *Y_KEY).distinct()
    xm = ok.select(*[F.col(f"x_{c}").alias(c) for c in METRIC_KEY]).distinct()
    ym = ok.select(*[F.col(f"y_{c}").alias(c) for c in METRIC_KEY]).distinct()
    p = correlation.pearson(pairs, points, xm, ym)
    out = req.join(p, [*X_KEY, *Y_KEY], "left")
    label = lambda side: F.concat_ws(":", F.col(f"{side}_source_id").cast("string"), F.col(f"{side}_indicator_code"), F.col(f"{side}_dimensions_json"))
    good = F.col("error").isNull()
    return out.select(
        "y_request",
        F.when(good, label("x")).alias("x_metric"),
        F.when(good, label("y")).alias("y_metric"),
        "error",
        F.when(good, F.col("sample")).alias("sample"),
        F.when(good, F.col("dropped_pairs")).alias("dropped_pairs"),
        F.when(good, F.col("coefficient")).alias("coefficient"),
    )
