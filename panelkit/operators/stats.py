"""Per-series statistics for every series at once.

A series is a group of points keyed by ``series_cols`` and ordered by a time
column.  One hash shuffle on the series key feeds a window (previous non-null
point) and the per-series aggregation, which reuses that partitioning, so the
whole family of trend statistics costs a single exchange.  Series are small
(one point per year), so no group is ever large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.numbers import finite
from panelkit.schemas import SERIES_KEY

# Warning codes attached to trend rows, in the order they are reported.
WARN_TOO_FEW_POINTS = "too_few_points"
WARN_ZERO_START = "zero_start"
WARN_CAGR_UNDEFINED = "cagr_undefined"
WARN_INTERIOR_GAPS = "interior_gaps"

_YEAR_NULL_SENTINEL = -(2**31)


def _series_window(series_cols: Sequence[str], time_col: str) -> Window:
    return (
        Window.partitionBy(*series_cols)
        .orderBy(F.col(time_col).asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def series_stats(
    points: DataFrame,
    series_cols: Sequence[str] = SERIES_KEY,
    time_col: str = "year",
    value_col: str = "value",
    drop_conflicts: bool = True,
) -> DataFrame:
    """Trend, slope and volatility fields for every series in one pass.

    Over the ``n`` non-null points of a series, ``(y0, v0)`` is the first and
    ``(y1, v1)`` the last by time.  Fields that need two points are NULL below
    that; a series whose points are all NULL still gets a row.  Rows without
    a time value are not points of the series.  A series with
    two rows for one time value is a conflict: it gets no row when
    ``drop_conflicts`` (the default) and ``has_conflict`` true otherwise.
    """
    series_cols = list(series_cols)
    t = F.col(time_col)
    # A value without a time cannot be placed in the series: it takes no
    # part in the statistics (it still counts for conflict detection).
    v = F.when(t.isNotNull(), F.col(value_col))
    w = _series_window(series_cols, time_col)
    prev_t = F.last(F.when(v.isNotNull(), t), ignorenulls=True).over(w)
    prev_v = F.last(v, ignorenulls=True).over(w)
    stepped = points.select(*series_cols, t.alias("_t"), v.cast("double").alias("_v"), prev_t.alias("_pt"), prev_v.alias("_pv"))
    valid_step = (
        F.col("_v").isNotNull() & F.col("_pv").isNotNull() & (F.col("_pv") > F.lit(0.0)) & (F.col("_v") >= F.lit(0.0))
    )
    step = F.when(
        valid_step,
        finite(
            (F.pow(F.try_divide(F.col("_v"), F.col("_pv")), F.try_divide(F.lit(1.0), (F.col("_t") - F.col("_pt")).cast("double"))) - F.lit(1.0))
            * F.lit(100.0)
        ),
    )
    point = F.when(F.col("_v").isNotNull(), F.struct(F.col("_t").alias("y"), F.col("_v").alias("v")))
    agg = stepped.groupBy(*series_cols).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.size(F.collect_set(F.coalesce(F.col("_t").cast("long"), F.lit(_YEAR_NULL_SENTINEL)))).alias("_distinct_t"),
        F.count("_v").alias("observed_count"),
        F.min(point).alias("_first"),
        F.max(point).alias("_last"),
        F.regr_slope(F.col("_v"), F.col("_t").cast("double")).alias("_slope"),
        F.count(step).alias("valid_steps"),
        F.stddev_pop(step).alias("_vol"),
    )
    n = F.col("observed_count")
    y0, v0, y1, v1 = F.col("_first.y"), F.col("_first.v"), F.col("_last.y"), F.col("_last.v")
    two = n >= F.lit(2)
    span = (y1 - y0).cast("double")
    cagr = F.when(
        two & (v0 > F.lit(0.0)) & (v1 >= F.lit(0.0)),
        finite((F.pow(F.try_divide(v1, v0), F.try_divide(F.lit(1.0), span)) - F.lit(1.0)) * F.lit(100.0)),
    )
    missing = F.when(n == F.lit(0), F.col("row_count")).otherwise((y1 - y0 + F.lit(1)).cast("long") - n)
    warnings = F.when(n < F.lit(2), F.array(F.lit(WARN_TOO_FEW_POINTS))).otherwise(
        F.filter(
            F.array(
                F.when(v0 == F.lit(0.0), F.lit(WARN_ZERO_START)),
                F.when(cagr.isNull(), F.lit(WARN_CAGR_UNDEFINED)),
                F.when(missing > F.lit(0), F.lit(WARN_INTERIOR_GAPS)),
            ),
            lambda x: x.isNotNull(),
        )
    )
    out = agg.select(
        *series_cols,
        y0.alias("first_year"),
        y1.alias("last_year"),
        v0.alias("first_value"),
        v1.alias("last_value"),
        n.cast("long").alias("observed_count"),
        missing.cast("long").alias("missing_count"),
        F.when(two, v1 - v0).alias("absolute_change"),
        F.when(two & (v0 != F.lit(0.0)), F.try_divide(v1 - v0, F.abs(v0)) * F.lit(100.0)).alias("percent_change"),
        F.when(two, F.try_divide(v1 - v0, span)).alias("average_annual_change"),
        cagr.alias("cagr_percent"),
        F.when(two, F.col("_slope")).alias("linear_slope_per_year"),
        F.col("valid_steps").cast("long").alias("valid_steps"),
        F.when(F.col("valid_steps") >= F.lit(2), F.col("_vol")).alias("annualized_change_volatility_percent"),
        warnings.alias("warnings"),
        (F.col("row_count") > F.col("_distinct_t")).alias("has_conflict"),
        "row_count",
    )
    if drop_conflicts:
        out = out.where(~F.col("has_conflict"))
    return out


TREND_COLUMNS = [
    "first_year", "last_year", "first_value", "last_value", "observed_count", "missing_count",
    "absolute_change", "percent_change", "average_annual_change", "cagr_percent",
]


def trend(points: DataFrame, series_cols: Sequence[str] = SERIES_KEY, time_col: str = "year", value_col: str = "value") -> DataFrame:
    """Endpoints, counts, absolute and percent change, CAGR, average annual
    change and warnings per series; conflicting series are left out."""
    s = series_stats(points, series_cols, time_col, value_col)
    return s.select(*series_cols, *TREND_COLUMNS, "warnings")


def linear_slope(points: DataFrame, series_cols: Sequence[str] = SERIES_KEY, time_col: str = "year", value_col: str = "value") -> DataFrame:
    """Least-squares slope of value on time per series (NULL under two points)."""
    s = series_stats(points, series_cols, time_col, value_col)
    return s.select(*series_cols, "observed_count", "linear_slope_per_year")


def growth_volatility(points: DataFrame, series_cols: Sequence[str] = SERIES_KEY, time_col: str = "year", value_col: str = "value") -> DataFrame:
    """Population standard deviation of annualized percent changes between
    neighbouring non-null points; steps from a non-positive or to a negative
    value are skipped, not bridged."""
    s = series_stats(points, series_cols, time_col, value_col)
    return s.select(*series_cols, "valid_steps", "annualized_change_volatility_percent")


def series_conflicts(points: DataFrame, series_cols: Sequence[str] = SERIES_KEY, time_col: str = "year", value_col: str = "value") -> DataFrame:
    """Series-and-time keys that carry more than one row.

    ``identical`` is true when all rows of the key are equal in every column
    (compared as the least and greatest row, so no group is collected);
    ``run_id`` is the single run of the points, NULL when runs are mixed.
    """
    series_cols = list(series_cols)
    whole = F.struct(*[F.col(c) for c in points.columns])
    per_key = (
        points.groupBy(*series_cols, time_col)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.col(value_col)).alias("distinct_values"),
            F.min(whole).alias("_lo"),
            F.max(whole).alias("_hi"),
        )
        .where(F.col("row_count") > F.lit(1))
    )
    out = per_key.select(
        *series_cols, time_col, "row_count", "distinct_values", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )
    if "run_id" in points.columns:
        runs = points.agg(
            F.when(F.count_distinct("run_id") == F.lit(1), F.min("run_id")).alias("run_id"),
        )
        out = out.crossJoin(F.broadcast(runs))
    return out


def conflicting_series(points: DataFrame, series_cols: Sequence[str] = SERIES_KEY, time_col: str = "year") -> DataFrame:
    """Series keys that hold two rows for one time value (NULL counts as a value)."""
    return (
        points.groupBy(*series_cols)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.size(F.collect_set(F.coalesce(F.col(time_col).cast("long"), F.lit(_YEAR_NULL_SENTINEL)))).alias("_d"),
        )
        .where(F.col("_n") > F.col("_d"))
        .select(*series_cols)
    )


def without_conflicts(points: DataFrame, series_cols: Sequence[str] = SERIES_KEY, time_col: str = "year") -> DataFrame:
    """Points of series that have no two rows for one time value.

    One hash exchange on the series key feeds both windows (rows per series
    and time, then their maximum per series), so no join back is needed.
    """
    series_cols = list(series_cols)
    per_key = Window.partitionBy(*series_cols, time_col)
    per_series = Window.partitionBy(*series_cols)
    return (
        points.repartition(*series_cols)
        .withColumn("_key_rows", F.count(F.lit(1)).over(per_key))
        .withColumn("_max_rows", F.max("_key_rows").over(per_series))
        .where(F.col("_max_rows") == F.lit(1))
        .drop("_key_rows", "_max_rows")
    )
