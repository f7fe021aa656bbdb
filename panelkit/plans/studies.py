"""Studies over all metrics of the active run: links with the target, peers, common years, sources, and delivery of the scope."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import compare, correlation, peers
from panelkit.operators.correlation import X_KEY, Y_KEY
from panelkit.operators.normalize import normalize_cube_observations, normalize_observations, union_sources
from panelkit.operators.scope import delivered_scope
from panelkit.plans.context import RunContext, enabled_registry_metrics
from panelkit.plans.statistics import clean_points
from panelkit.schemas import METRIC_KEY
from panelkit.session import materialize
from panelkit.sources.tables import Catalog


def target_link_study(spark: SparkSession, root: str) -> DataFrame:
    """How each enabled metric moves with each target: overall, by year, by region and by income level.

    The metrics are matched once; each matched pair then counts in every group it belongs to.
    """
    ctx = RunContext(spark, root)
    registry = ctx.table("indicator_registry")
    targets, others = enabled_registry_metrics(registry.where("role = 'target'")), enabled_registry_metrics(registry)
    points = clean_points(spark, root)
    matched = correlation.matched_pairs(points, targets, others).where("x_value is not null and y_value is not null")
    groups = F.map_from_entries(F.collect_list(F.struct("grouping", "group_code")))
    matched = matched.join(peers.country_groups(ctx.countries).groupBy("country_code").agg(groups.alias("groups")), "country_code", "left")
    scopes = F.create_map(F.lit("all"), F.lit(""), F.lit("year"), F.col("year").cast("string"), F.lit("region"), F.try_element_at("groups", F.lit("region")),
                          F.lit("income_level"), F.try_element_at("groups", F.lit("income_level")))
    rows = matched.select(*X_KEY, *Y_KEY, "country_code", "year", "x_value", "y_value", F.explode(scopes).alias("scope", "group_code"))
    found = correlation.grouped_correlations(materialize(rows.where("group_code is not null")), ["scope", "group_code"])

    # The registry is a curated list, so its pairs are few.
    side = lambda metrics, p: metrics.select(*[F.col(c).alias(f"{p}_{c}") for c in METRIC_KEY])
    pairs = side(targets, "x").crossJoin(F.broadcast(side(others, "y"))).where(F.struct(*X_KEY) != F.struct(*Y_KEY))
    unmatched = pairs.join(found, [*X_KEY, *Y_KEY], "left_anti").select(
        *X_KEY, *Y_KEY, F.lit("all").alias("scope"), F.lit("").alias("group_code"), F.lit(0).cast("long").alias("sample"),
        F.lit(None).cast("double").alias("pearson"), F.lit(None).cast("double").alias("spearman"),
        F.array(F.lit("association_only"), F.lit("small_sample")).alias("warnings"))
    return found.unionByName(unmatched).drop("x_dimensions_json", "y_dimensions_json")


def peer_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every value among its country's peers of the same region and of the same income level."""
    return peers.peer_benchmark(clean_points(spark, root), RunContext(spark, root).countries)


def common_year_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All countries of each metric slice, ranked at the latest year that they share."""
    return compare.common_year_ranking(clean_points(spark, root))


def source_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of sources that publish the same indicator."""
    return peers.source_overlap(clean_points(spark, root))


def scope_delivery(spark: SparkSession, root: str) -> DataFrame:
    """What each run delivered of the default scope, which is every enabled registry entry."""
    table = Catalog(spark, root)
    observations = union_sources([normalize_observations(table("flat_obs")), normalize_cube_observations(table("cube_obs"))])
    return delivered_scope(observations, enabled_registry_metrics(table("indicator_registry"), upper=True))
