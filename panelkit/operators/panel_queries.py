"""Panel queries over the active run: points, coverage, snapshots, lookups and search.

Requests (countries, metrics) are tables.  They restrict the fact through
semi-joins, so repeated request rows never multiply results, and Spark picks a
broadcast for them whenever their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.ranking import global_positions
from panelkit.schemas import METRIC_KEY, SERIES_KEY

RESULT_LIMIT_EXCEEDED = "result_limit_exceeded"
COUNTRY_NOT_FOUND = "country_not_found"
NO_COMMON_YEAR = "no_common_year"


class ResultLimitExceeded(RuntimeError):
    """A query would return more rows than the caller's cap."""


def in_request(rows: DataFrame, countries: DataFrame, metrics: DataFrame) -> DataFrame:
    """Rows whose country and (source_id, indicator_code, dimensions_json) are requested."""
    return rows.join(countries.select("country_code").distinct(), "country_code", "left_semi").join(
        metrics.select(*METRIC_KEY).distinct(), METRIC_KEY, "left_semi"
    )


def request_grid(countries: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every requested country × requested metric: as many rows as the answer has."""
    return countries.select("country_code").distinct().crossJoin(metrics.select(*METRIC_KEY).distinct())


def timeseries_points(
    view: DataFrame,
    countries: DataFrame,
    metrics: DataFrame,
    start_year: int | None = None,
    end_year: int | None = None,
    max_rows: int | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Points of the requested series in an inclusive year range, NULL values
    included, ordered by series key and year (``ordered=False`` skips the
    global sort when the order does not matter).  With ``max_rows`` the query
    fails rather than truncate."""
    rows = in_request(view, countries, metrics)
    if start_year is not None:
        rows = rows.where(F.col("year") >= F.lit(start_year))
    if end_year is not None:
        rows = rows.where(F.col("year") <= F.lit(end_year))
    out = rows.select(
        "country_code", "source_id", "indicator_code", "dimensions_json", "year", "value", "is_missing",
        "indicator_alias", "unit",
    )
    if ordered:
        out = out.orderBy("country_code", "source_id", "indicator_code", "dimensions_json", "year")
    if max_rows is not None and out.limit(max_rows + 1).count() > max_rows:
        raise ResultLimitExceeded(f"{RESULT_LIMIT_EXCEEDED}: more than {max_rows} rows")
    return out


def timeseries_warnings(points: DataFrame, countries: DataFrame, metrics: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Warnings for a points result: ``empty_result`` when it has no rows and
    ``incomplete_series`` for each requested series lacking a non-null value
    in some year of the range."""
    grid = request_grid(countries, metrics)
    per = points.where(F.col("value").isNotNull()).select(*SERIES_KEY, "year").distinct().groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("_n")
    )
    need = end_year - start_year + 1
    incomplete = grid.join(per, SERIES_KEY, "left").where(F.coalesce(F.col("_n"), F.lit(0)) < F.lit(need)).select(
        F.lit("incomplete_series").alias("warning"), *SERIES_KEY
    )
    empty = points.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 0).select(
        F.lit("empty_result").alias("warning"),
        *[F.lit(None).cast(t).alias(c) for c, t in zip(SERIES_KEY, ["string", "int", "string", "string"])],
    )
    return empty.unionByName(incomplete)


def series_coverage(
    view: DataFrame, countries: DataFrame, metrics: DataFrame, start_year: int | None = None, end_year: int | None = None
) -> DataFrame:
    """For every requested country × metric: expected years over the span,
    distinct years with a row and with a value, the unrounded ratio and the
    sorted missing years.  An omitted bound is the series' own first or last
    year; no points means no span and ratio 0."""
    rows = in_request(view, countries, metrics)
    if start_year is not None:
        rows = rows.where(F.col("year") >= F.lit(start_year))
    if end_year is not None:
        rows = rows.where(F.col("year") <= F.lit(end_year))
    per = rows.where(F.col("year").isNotNull()).groupBy(*SERIES_KEY).agg(
        F.min("year").alias("_lo"),
        F.max("year").alias("_hi"),
        F.count_distinct("year").alias("row_count"),
        F.collect_set(F.when(F.col("value").isNotNull(), F.col("year"))).alias("_have"),
    )
    g = request_grid(countries, metrics).join(per, SERIES_KEY, "left")
    lo = F.lit(start_year) if start_year is not None else F.col("_lo")
    hi = F.lit(end_year) if end_year is not None else F.col("_hi")
    has_span = F.coalesce(lo <= hi, F.lit(False))
    years = F.when(has_span, F.sequence(lo, hi))
    expected = F.when(has_span, hi - lo + F.lit(1)).otherwise(F.lit(0))
    have = F.coalesce(F.col("_have"), F.array().cast("array<int>"))
    non_null = F.size(have)
    return g.select(
        *SERIES_KEY,
        expected.cast("int").alias("expected_years"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("int").alias("row_count"),
        non_null.cast("int").alias("non_null_count"),
        F.when(expected > F.lit(0), F.try_divide(non_null.cast("double"), expected)).otherwise(F.lit(0.0)).alias("coverage_ratio"),
        F.coalesce(F.array_sort(F.array_except(years, have)), F.array().cast("array<int>")).alias("missing_years"),
    )


def snapshot_latest(latest_view: DataFrame, countries: DataFrame, metrics: DataFrame) -> DataFrame:
    """Latest available value of each requested series; years may differ."""
    return in_request(latest_view, countries, metrics).select(
        "country_code", "source_id", "indicator_code", "dimensions_json", "observation_year", "value"
    )


def latest_common_year(points: DataFrame, countries: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row: the greatest year in which every requested country × metric
    has a non-null value, NULL if there is none."""
    c = countries.select("country_code").distinct()
    m = metrics.select(*METRIC_KEY).distinct()
    need = c.agg(F.count(F.lit(1)).alias("_c")).crossJoin(m.agg(F.count(F.lit(1)).alias("_m")))
    per_year = (
        in_request(points.where(F.col("value").isNotNull()), c, m)
        .select("year", *SERIES_KEY)
        .distinct()
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    best = per_year.crossJoin(F.broadcast(need)).where(F.col("_n") == F.col("_c") * F.col("_m")).agg(
        F.max("year").alias("common_year")
    )
    return best.select(F.col("common_year").cast("int").alias("common_year"))


SNAPSHOT_COLUMNS = ["country_code", "source_id", "indicator_code", "dimensions_json", "year", "value"]


def snapshot_common_year(view: DataFrame, countries: DataFrame, metrics: DataFrame) -> DataFrame:
    """Requested rows at the latest common year; no rows when there is none."""
    year = latest_common_year(view, countries, metrics).where(F.col("common_year").isNotNull())
    rows = in_request(view, countries, metrics)
    return rows.join(F.broadcast(year), rows.year == year.common_year, "left_semi").select(*SNAPSHOT_COLUMNS)


def common_year_warnings(points: DataFrame, countries: DataFrame, metrics: DataFrame) -> DataFrame:
    """``no_common_year`` when no year has a value of every requested series, and no row otherwise."""
    year = latest_common_year(points, countries, metrics)
    return year.where(F.col("common_year").isNull()).select(F.lit(NO_COMMON_YEAR).alias("warning"))


def snapshot_at_year(view: DataFrame, countries: DataFrame, metrics: DataFrame, year: int) -> DataFrame:
    """Requested rows at one given year, NULL rows included."""
    return in_request(view.where(F.col("year") == F.lit(year)), countries, metrics).select(*SNAPSHOT_COLUMNS)


def snapshot_missing_pairs(snapshot: DataFrame, countries: DataFrame, metrics: DataFrame) -> DataFrame:
    """Requested pairs without a non-null value in a snapshot, labelled
    ``country:source:code:slice`` and numbered in label order."""
    have = snapshot.where(F.col("value").isNotNull()).select(*SERIES_KEY).distinct()
    missing = request_grid(countries, metrics).join(have, SERIES_KEY, "left_anti")
    labelled = missing.select(
        F.concat_ws(":", "country_code", F.col("source_id").cast("string"), "indicator_code", "dimensions_json").alias(
            "pair_label"
        ),
        *SERIES_KEY,
    )
    return global_positions(labelled, ["pair_label"]).select("pair_label", *SERIES_KEY, "position")


def data_quality_scope(quality_view: DataFrame, countries: DataFrame, metrics: DataFrame) -> DataFrame:
    """Quality-view rows of the requested series; the run span stays the
    whole run's, because the view is computed before this restriction."""
    return in_request(quality_view, countries, metrics)


def data_quality_warnings(quality_view: DataFrame, countries: DataFrame, metrics: DataFrame) -> DataFrame:
    """``series_absent`` for requested series without rows and
    ``coverage_below_full`` for series with coverage under 1."""
    grid = request_grid(countries, metrics)
    rows = in_request(quality_view, countries, metrics)
    absent = grid.join(rows.select(*SERIES_KEY), SERIES_KEY, "left_anti").select(
        F.lit("series_absent").alias("warning"), *SERIES_KEY
    )
    low = rows.where(F.col("coverage_ratio") < F.lit(1.0)).select(F.lit("coverage_below_full").alias("warning"), *SERIES_KEY)
    return absent.unionByName(low)


def lookup_countries(facts: DataFrame, country_dim: DataFrame, codes: DataFrame) -> DataFrame:
    """Attributes of requested codes that have rows in the run; the others
    are reported as ``country_not_found``."""
    present = facts.select("country_code").distinct().join(
        country_dim.select("country_code", "country_name", "region_name", "income_level_name"), "country_code", "left"
    ).withColumn("_present", F.lit(True))
    out = codes.select("country_code").distinct().join(present, "country_code", "left")
    return out.select(
        "country_code", "country_name", "region_name", "income_level_name",
        F.when(F.col("_present").isNull(), F.lit(COUNTRY_NOT_FOUND)).alias("error"),
    )


def search_countries(
    candidates: DataFrame,
    query: str,
    region: str | None = None,
    income_level: str | None = None,
    labels: DataFrame | None = None,
    limit: int = 20,
) -> DataFrame:
    """Case-insensitive substring search on code, name or label, ranked exact
    code, exact name, name prefix, other; then by name and code.  A blank
    query lists every candidate by name."""
    if not 1 <= limit <= 100:
        raise ValueError("limit must be between 1 and 100")
    q = (query or "").strip().lower()
    c = candidates
    if labels is not None:
        c = c.join(labels.select("country_code", "label"), "country_code", "left")
    else:
        c = c.withColumn("label", F.lit(None).cast("string"))
    if region:
        c = c.where(F.lower("region_name") == F.lit(region.strip().lower()))
    if income_level:
        c = c.where(F.lower("income_level_name") == F.lit(income_level.strip().lower()))
    code_l, name_l, label_l = F.lower("country_code"), F.lower("country_name"), F.lower("label")
    if q:
        c = c.where(
            F.coalesce(code_l.contains(q), F.lit(False))
            | F.coalesce(name_l.contains(q), F.lit(False))
            | F.coalesce(label_l.contains(q), F.lit(False))
        )
        rank = (
            F.when(code_l == F.lit(q), 0).when(name_l == F.lit(q), 1).when(name_l.startswith(q), 2).otherwise(3)
        )
    else:
        rank = F.lit(3)
    order = [F.col("match_rank").asc(), F.col("country_name").asc_nulls_last(), F.col("country_code").asc()]
    top = c.withColumn("match_rank", rank.cast("int")).orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "country_code", "country_name", "region_name", "income_level_name", "match_rank",
    )


def indicator_candidates(facts: DataFrame, indicator_dim: DataFrame) -> DataFrame:
    """One row per (source_id, code) of the run with its names, category and
    sorted distinct slices, reduced from the fact before joining."""
    keys = facts.groupBy("source_id", "indicator_code").agg(
        F.sort_array(F.collect_set("dimensions_json")).alias("slices"),
        F.min("indicator_alias").alias("_f_alias"),
    )
    return keys.join(indicator_dim, ["source_id", "indicator_code"], "left").select(
        "source_id", "indicator_code",
        F.coalesce(F.col("alias"), F.col("_f_alias")).alias("indicator_alias"),
        F.col("indicator_name"), F.col("name_ru").alias("indicator_name_ru"),
        F.col("category").alias("indicator_category"), "slices",
    )


def search_indicators(candidates: DataFrame, query: str, categories: list[str] | None = None, limit: int = 20) -> DataFrame:
    """Case-insensitive substring search on code, alias, name or Russian name,
    ranked exact code, exact alias, other; then by name, source and code."""
    q = (query or "").strip().lower()
    if not q:
        raise ValueError("search query must not be blank")
    if not 1 <= limit <= 100:
        raise ValueError("limit must be between 1 and 100")
    c = candidates
    if categories:
        c = c.where(F.lower("indicator_category").isin([x.strip().lower() for x in categories]))
    fields = [F.lower(F.coalesce(F.col(x), F.lit(""))) for x in ("indicator_code", "indicator_alias", "indicator_name", "indicator_name_ru")]
    cond = fields[0].contains(q)
    for f in fields[1:]:
        cond = cond | f.contains(q)
    rank = F.when(fields[0] == F.lit(q), 0).when(fields[1] == F.lit(q), 1).otherwise(2)
    order = [F.col("match_rank").asc(), F.col("indicator_name").asc_nulls_last(), F.col("source_id").asc(), F.col("indicator_code").asc()]
    top = c.where(cond).withColumn("match_rank", rank.cast("int")).orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        F.concat_ws(":", F.col("source_id").cast("string"), "indicator_code").alias("metric_key"),
        "source_id", "indicator_code", "indicator_alias", "indicator_name", "indicator_category", "slices", "match_rank",
    )
