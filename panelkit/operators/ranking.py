"""Exact ranks and medians within groups that may be very large.

A window partitioned by group sends a whole group to one task, and an exact
``median`` aggregate buffers a whole group in one place.  When one metric
holds a third of all rows that single task becomes the job.  Here ranks are
built in three steps that never put a group in one place:

1. Rows are reduced to distinct (group, value) pairs with their counts; the
   aggregation is partial per map task, so a value repeated a billion times
   arrives as one row per task.
2. The pairs are range-partitioned by group and value, so a large group is cut
   into value ranges of even size, however close its values are.  Ranks inside
   a range come from a window; a table with one row per group and range,
   prefix-summed per group, turns them into exact ranks.
3. Rows are joined back to their value's ranks; adaptive execution splits a
   hot join key across tasks.

Medians need no join back: the distinct-value table already holds each
value's first and last position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import materialize


def distinct_value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """One row per (group, distinct non-null value) with ``_count``,
    ``_first`` (1-based position of its first copy in ascending order),
    ``_dense`` (ascending dense rank), ``_group_n`` and ``_group_distinct``."""
    g = list(group_cols)
    v = F.col(value_col).cast("double")
    # Written out, as the ranges have to stay the same for both readers below.
    distinct = materialize(
        df.where(F.col(value_col).isNotNull())
        .groupBy(*g, (v + F.lit(0.0)).alias("_value"))
        .agg(F.count(F.lit(1)).alias("_count"))
        .repartitionByRange(*g, "_value")
        .withColumn("_bucket", F.spark_partition_id())
    )
    local = Window.partitionBy(*g, "_bucket").orderBy("_value")
    before_in_bucket = local.rowsBetween(Window.unboundedPreceding, -1)
    ranked = distinct.select(
        *g, "_value", "_count", "_bucket",
        F.coalesce(F.sum("_count").over(before_in_bucket), F.lit(0)).alias("_lbefore"),
        F.row_number().over(local).alias("_ldense"),
    )
    per_bucket = distinct.groupBy(*g, "_bucket").agg(
        F.sum("_count").alias("_bn"), F.count(F.lit(1)).alias("_bd")
    )
    before = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = per_bucket.select(
        *g, "_bucket",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_bd").over(before), F.lit(0)).alias("_off_d"),
        F.sum("_bn").over(whole).alias("_group_n"),
        F.sum("_bd").over(whole).alias("_group_distinct"),
    )
    return ranked.join(offsets, [*g, "_bucket"]).select(
        *g, "_value", "_count",
        (F.col("_off_n") + F.col("_lbefore") + F.lit(1)).cast("long").alias("_first"),
        (F.col("_off_d") + F.col("_ldense")).cast("long").alias("_dense"),
        F.col("_group_n").cast("long").alias("_group_n"),
        F.col("_group_distinct").cast("long").alias("_group_distinct"),
    )


def ranked(df: DataFrame, group_cols: Sequence[str], value_col: str, prefix: str = "") -> DataFrame:
    """Rows with a non-null value, plus exact rank columns within the group.

    Adds ``<prefix>rank`` (1 + number of smaller values), ``<prefix>dense_rank``
    (ascending), ``<prefix>dense_rank_desc``, ``<prefix>avg_rank`` (ties get
    the average of their positions), ``<prefix>ties``, ``<prefix>group_n`` and
    ``<prefix>group_distinct``.
    """
    g = list(group_cols)
    ranks = distinct_value_ranks(df, g, value_col)
    rows = df.where(F.col(value_col).isNotNull()).withColumn("_value", F.col(value_col).cast("double") + F.lit(0.0))
    out = rows.join(ranks, [*g, "_value"])
    return out.select(
        *df.columns,
        F.col("_first").alias(f"{prefix}rank"),
        F.col("_dense").alias(f"{prefix}dense_rank"),
        (F.col("_group_distinct") - F.col("_dense") + F.lit(1)).cast("long").alias(f"{prefix}dense_rank_desc"),
        (F.col("_first").cast("double") + (F.col("_count") - F.lit(1)) / F.lit(2.0)).alias(f"{prefix}avg_rank"),
        F.col("_count").alias(f"{prefix}ties"),
        F.col("_group_n").alias(f"{prefix}group_n"),
        F.col("_group_distinct").alias(f"{prefix}group_distinct"),
    )


def ranked_pair(
    df: DataFrame, group_cols: Sequence[str], first: str, second: str, prefixes: tuple[str, str] = ("x_", "y_")
) -> DataFrame:
    """Rows where both values are non-null, ranked separately on each value within the group."""
    both = df.where(F.col(first).isNotNull() & F.col(second).isNotNull())
    return ranked(ranked(both, group_cols, first, prefixes[0]), group_cols, second, prefixes[1])


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Exact median of the non-null values per group (mean of the two middle values for an even count)."""
    g = list(group_cols)
    d = distinct_value_ranks(df, g, value_col)
    n = F.col("_group_n")
    lo_pos = F.floor((n + F.lit(1)) / F.lit(2))
    hi_pos = F.floor(n / F.lit(2)) + F.lit(1)
    start, end = F.col("_first"), F.col("_first") + F.col("_count") - F.lit(1)
    return d.groupBy(*g).agg(
        F.max(F.when((start <= lo_pos) & (lo_pos <= end), F.col("_value"))).alias("_lo"),
        F.max(F.when((start <= hi_pos) & (hi_pos <= end), F.col("_value"))).alias("_hi"),
    ).select(*g, ((F.col("_lo") + F.col("_hi")) / F.lit(2.0)).alias("median_value"))


def medians_from_ranked(ranked_rows: DataFrame, group_cols: Sequence[str], value_col: str, prefix: str = "") -> DataFrame:
    """Exact median per group from :func:`ranked` output."""
    n = F.col(f"{prefix}group_n")
    lo_pos = F.floor((n + F.lit(1)) / F.lit(2))
    hi_pos = F.floor(n / F.lit(2)) + F.lit(1)
    start = F.col(f"{prefix}rank")
    end = start + F.col(f"{prefix}ties") - F.lit(1)
    v = F.col(value_col).cast("double")
    return ranked_rows.groupBy(*group_cols).agg(
        F.max(F.when((start <= lo_pos) & (lo_pos <= end), v)).alias("_lo"),
        F.max(F.when((start <= hi_pos) & (hi_pos <= end), v)).alias("_hi"),
    ).select(*group_cols, ((F.col("_lo") + F.col("_hi")) / F.lit(2.0)).alias("median_value"))


def global_positions(df: DataFrame, order_cols: Sequence[str], name: str = "position") -> DataFrame:
    """1-based position of every row in the total order of ``order_cols``.

    Rows are range-partitioned and sorted (the partitioner samples the data,
    so no partition is a hot spot) and numbered within their partition, and the
    result is checkpointed so the layout is fixed.  A row's position is its
    partition's offset (a prefix sum over one row per partition) plus that
    number.  No task ever holds all rows.
    """
    ordered = [F.col(c).asc_nulls_last() for c in order_cols]
    # The id has the partition in its upper bits and the row's number in the lower 33.
    s = materialize(
        df.repartitionByRange(*ordered).sortWithinPartitions(*ordered).withColumn("_id", F.monotonically_increasing_id())
    ).withColumn("_pid", F.shiftright("_id", 33))
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + F.lit(1)
    # One row per partition.
    return s.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_off") + local).cast("long")).drop("_pid", "_id", "_off")
