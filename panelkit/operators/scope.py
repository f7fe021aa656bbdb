"""Scope selection: selector resolution, availability, slice choice and filters.

Selectors, scopes and catalogs are small tables; each resolver is one join of
the requests to the distinct candidate keys, never a query per selector.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.text import concept_key, strip_ws
from panelkit.schemas import METRIC_KEY

QUALIFIED = r"^([0-9]+):(.*)$"
# Characters that make a resolved indicator code unusable in a request path.
INVALID_CODE_CHARS = r"[;/ :]"


# --------------------------------------------------------------------------- F1
def resolve_registry_selectors(selectors: DataFrame, registry: DataFrame, default_source: int = 2) -> DataFrame:
    """Map ingest selectors to (source_id, code) through the registry.

    First match wins: alias ignoring case, ``S:CODE`` with a positive ``S``, a
    code registered for one source (several sources is an error), else the
    default source.  Empty codes or codes with ``; / : space`` are invalid.
    ``duplicate`` marks selectors resolving to the same key as another.
    """
    sel = selectors.select(F.col("selector")).distinct()
    reg = registry.select(
        F.coalesce(F.col("source_id"), F.lit(default_source)).cast("int").alias("src"),
        F.upper(strip_ws("code")).alias("code_u"),
        F.lower(strip_ws("alias")).alias("alias_l"),
    )
    by_alias = reg.where(F.col("alias_l") != "").groupBy("alias_l").agg(
        F.min(F.struct("src", "code_u")).alias("_a")
    )
    by_code = reg.groupBy("code_u").agg(
        F.count_distinct("src").alias("_n_src"), F.min("src").alias("_r_src")
    )
    s = F.col("selector")
    q_src = F.regexp_extract(s, QUALIFIED, 1)
    q_code = F.upper(strip_ws(F.regexp_extract(s, QUALIFIED, 2)))
    is_qualified = s.rlike(QUALIFIED) & (q_src.try_cast("long") > F.lit(0))
    j = sel.join(by_alias, F.lower(s) == F.col("alias_l"), "left").join(by_code, F.upper(s) == F.col("code_u"), "left")
    resolution = (
        F.when(F.col("_a").isNotNull(), F.lit("alias"))
        .when(is_qualified, F.lit("qualified"))
        .when(F.col("_n_src") == F.lit(1), F.lit("registered"))
        .when(F.col("_n_src") > F.lit(1), F.lit("multiple_sources"))
        .otherwise(F.lit("default"))
    )
    src = (
        F.when(F.col("_a").isNotNull(), F.col("_a.src"))
        .when(is_qualified, q_src.try_cast("int"))
        .when(F.col("_n_src") == F.lit(1), F.col("_r_src"))
        .when(F.col("_n_src").isNull(), F.lit(default_source))
    )
    code = (
        F.when(F.col("_a").isNotNull(), F.col("_a.code_u"))
        .when(is_qualified, q_code)
        .when(F.col("_n_src") == F.lit(1), F.upper(s))
        .when(F.col("_n_src").isNull(), F.upper(s))
    )
    r = j.select("selector", resolution.alias("resolution"), src.alias("_src"), code.alias("_code"))
    invalid = (F.col("resolution") != F.lit("multiple_sources")) & (
        F.col("_code").isNull() | (F.col("_code") == F.lit("")) | F.col("_code").rlike(INVALID_CODE_CHARS)
    )
    error = F.when(F.col("resolution") == F.lit("multiple_sources"), F.lit("multiple_sources")).when(
        invalid, F.lit("invalid_code")
    )
    r = r.select(
        "selector",
        F.when(error.isNull(), F.col("_src")).alias("source_id"),
        F.when(error.isNull(), F.col("_code")).alias("indicator_code"),
        F.when(F.col("resolution") == F.lit("multiple_sources"), F.lit(None).cast("string"))
        .otherwise(F.col("resolution"))
        .alias("resolution"),
        error.alias("error"),
    )
    counts = r.where(F.col("error").isNull()).groupBy("source_id", "indicator_code").agg(F.count(F.lit(1)).alias("_k"))
    return r.join(counts, ["source_id", "indicator_code"], "left").select(
        "selector",
        F.col("source_id").cast("int").alias("source_id"),
        "indicator_code",
        "resolution",
        "error",
        F.coalesce(F.col("_k") > F.lit(1), F.lit(False)).alias("duplicate"),
    )


# --------------------------------------------------------------------------- F2
def check_availability(obs: DataFrame, countries: DataFrame, source_catalog: DataFrame, indicators: DataFrame) -> DataFrame:
    """Problems with requested countries and indicators, one row per (kind, source, code)."""
    req_c = obs.select("source_id", F.col("country_code").alias("code")).distinct()
    req_i = obs.select("source_id", F.col("indicator_code").alias("code")).distinct()
    known = countries.groupBy(F.col("country_code").alias("code")).agg(
        F.max(~F.coalesce(F.col("is_aggregate"), F.lit(False))).alias("_any_real")
    )
    cc = req_c.join(known, "code", "left")
    unknown = cc.where(F.col("_any_real").isNull()).select(F.lit("unknown_country").alias("kind"), "source_id", "code")
    aggregate = cc.where(F.col("_any_real") == F.lit(False)).select(
        F.lit("aggregate_country").alias("kind"), "source_id", "code"
    )
    country_axes = source_catalog.where(concept_key("concept_id") == F.lit("country"))
    offered_sources = country_axes.select("source_id").distinct()
    members = country_axes.select("source_id", F.explode_outer("variable").alias("m")).select(
        "source_id", F.col("m.id").alias("code")
    ).where(F.col("code").isNotNull()).distinct()
    not_in_source = (
        req_c.join(offered_sources, "source_id", "left_semi")
        .join(members, ["source_id", "code"], "left_anti")
        .select(F.lit("country_not_in_source").alias("kind"), "source_id", "code")
    )
    ind_keys = indicators.select("source_id", F.col("indicator_code").alias("code")).distinct()
    missing_ind = req_i.join(ind_keys, ["source_id", "code"], "left_anti").select(
        F.lit("indicator_not_in_source").alias("kind"), "source_id", "code"
    )
    return unknown.unionByName(aggregate).unionByName(not_in_source).unionByName(missing_ind)


# --------------------------------------------------------------------------- F3
CORE_AXES = ("country", "series", "time")


def filters_frame(spark: SparkSession, filters: Mapping[str, object]) -> DataFrame:
    """A slice-filter request as a small table: axis, members (NULL for 'all')."""
    rows = []
    for axis, members in filters.items():
        if isinstance(members, str):
            rows.append((axis, None if members == "all" else [members], members == "all"))
        else:
            rows.append((axis, list(members), False))
    return spark.createDataFrame(rows, "axis string, members array<string>, all_members boolean")


def select_dimension_slices(source_catalog: DataFrame, filters: DataFrame, default_counterpart: str = "WLD") -> DataFrame:
    """Members chosen per extra axis of each source, or the reason none can be.

    Explicit members must all exist; ``all`` takes every member; otherwise the
    default counterpart area, else the only member, else ``dimension_required``.
    """
    cat = source_catalog.select(
        "source_id", "concept_id", concept_key("concept_id").alias("ckey"),
        F.transform(F.coalesce(F.col("variable"), F.array()), lambda m: m["id"]).alias("member_list"),
    )
    f = filters.select(F.col("axis"), concept_key("axis").alias("ckey"), "members", "all_members")
    core = cat.groupBy("source_id").agg(
        F.count_distinct(F.when(F.col("ckey").isin(*CORE_AXES), F.col("ckey"))).alias("_core")
    )
    extra = cat.where(~F.col("ckey").isin(*CORE_AXES)).join(f, "ckey", "left")
    members = F.col("member_list")
    requested_ok = F.forall(F.col("members"), lambda m: F.array_contains(members, m))
    default = (
        F.when((F.col("ckey") == F.lit("counterpart-area")) & F.array_contains(members, F.lit(default_counterpart)),
               F.array(F.lit(default_counterpart)))
        .when(F.size(members) == F.lit(1), members)
    )
    error = (
        F.when(F.col("all_members") == F.lit(True), F.lit(None))
        .when(F.col("members").isNotNull() & ~requested_ok, F.lit("unknown_member"))
        .when(F.col("members").isNotNull(), F.lit(None))
        .when(default.isNull(), F.lit("dimension_required"))
    )
    chosen = (
        F.when(F.col("all_members") == F.lit(True), members)
        .when(F.col("members").isNotNull(), F.col("members"))
        .otherwise(default)
    )
    axis_rows = extra.select(
        "source_id", "concept_id", F.when(error.isNull(), F.array_sort(chosen)).alias("member_ids"), error.alias("error")
    )
    sources = cat.select("source_id", "ckey").distinct()
    unknown_axes = (
        sources.select("source_id").distinct()
        .crossJoin(F.broadcast(f))
        .join(sources, ["source_id", "ckey"], "left_anti")
        .select("source_id", F.col("axis").alias("concept_id"), F.lit(None).cast("array<string>").alias("member_ids"),
                F.lit("unknown_axis").alias("error"))
    )
    complete = core.where(F.col("_core") == F.lit(len(CORE_AXES))).select("source_id")
    incomplete = core.where(F.col("_core") < F.lit(len(CORE_AXES))).select(
        "source_id", F.lit(None).cast("string").alias("concept_id"), F.lit(None).cast("array<string>").alias("member_ids"),
        F.lit("missing_core_axes").alias("error"),
    )
    return (
        axis_rows.unionByName(unknown_axes)
        .join(complete, "source_id", "left_semi")
        .unionByName(incomplete)
    )


# --------------------------------------------------------------------------- F4
def filter_scope(
    obs: DataFrame,
    countries: DataFrame | None = None,
    metrics: DataFrame | None = None,
    start_year: int | None = None,
    end_year: int | None = None,
    dimensions_json: str | None = "{}",
) -> DataFrame:
    """Restrict the fact to countries, metrics (source_id, indicator_code), an
    inclusive year range and one slice.  Scopes are semi-joins, so repeated
    scope rows never multiply fact rows; NULL years fall outside any range."""
    out = obs
    if start_year is not None:
        out = out.where(F.col("year") >= F.lit(start_year))
    if end_year is not None:
        out = out.where(F.col("year") <= F.lit(end_year))
    if dimensions_json is not None:
        out = out.where(F.col("dimensions_json") == F.lit(dimensions_json))
    if countries is not None:
        out = out.join(countries.select("country_code"), "country_code", "left_semi")
    if metrics is not None:
        # The wanted metrics go to every task: a join by metric would send all rows of a frequent one to one task.
        out = out.join(F.broadcast(metrics.select("source_id", "indicator_code")), ["source_id", "indicator_code"], "left_semi")
    return out


# --------------------------------------------------------------------------- F5
def resolve_mart_selectors(selectors: DataFrame, facts: DataFrame) -> DataFrame:
    """Map mart selectors to every matching (source_id, code, slice) of the fact.

    Rules in order, case-sensitive: ``S:CODE``, alias, code; the first rule
    matching any fact row wins.  ``unknown`` when nothing matches,
    ``multiple_sources`` when the matches span several sources.
    """
    sel = selectors.select("selector").distinct()
    m = facts.select("source_id", "indicator_code", "indicator_alias", "dimensions_json").distinct()
    s = F.col("selector")
    q_src = F.regexp_extract(s, QUALIFIED, 1).try_cast("int")
    q_code = F.regexp_extract(s, QUALIFIED, 2)
    rule1 = sel.where(s.rlike(QUALIFIED)).join(
        m, (q_src == m.source_id) & (q_code == m.indicator_code), "inner"
    ).select("selector", "source_id", "indicator_code", "dimensions_json", F.lit(1).alias("_rule"))
    rule2 = sel.join(m, s == m.indicator_alias, "inner").select(
        "selector", "source_id", "indicator_code", "dimensions_json", F.lit(2).alias("_rule")
    )
    rule3 = sel.join(m, s == m.indicator_code, "inner").select(
        "selector", "source_id", "indicator_code", "dimensions_json", F.lit(3).alias("_rule")
    )
    hits = rule1.unionByName(rule2).unionByName(rule3)
    best = hits.groupBy("selector").agg(F.min("_rule").alias("_best"))
    kept = hits.join(best, "selector").where(F.col("_rule") == F.col("_best")).select(
        "selector", "source_id", "indicator_code", "dimensions_json"
    ).distinct()
    nsrc = kept.groupBy("selector").agg(F.count_distinct("source_id").alias("_ns"))
    matched = kept.join(nsrc, "selector").select(
        "selector", "source_id", "indicator_code", "dimensions_json",
        F.when(F.col("_ns") > F.lit(1), F.lit("multiple_sources")).alias("error"),
    )
    unknown = sel.join(best, "selector", "left_anti").select(
        "selector", F.lit(None).cast("int").alias("source_id"), F.lit(None).cast("string").alias("indicator_code"),
        F.lit(None).cast("string").alias("dimensions_json"), F.lit("unknown").alias("error"),
    )
    return matched.unionByName(unknown)


# --------------------------------------------------------------------------- F6
METRIC_NOT_FOUND = "metric_not_found"
DIMENSION_REQUIRED = "dimension_required"
AMBIGUOUS_METRIC = "ambiguous_metric"


def resolve_metrics(requests: DataFrame, facts: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Map each request to exactly one metric slice with no axes, or an error.

    ``S:CODE`` names a source and code; any other text matches alias, code (or
    the catalog's wide column) with no precedence.  With no axes requested,
    only ``{}`` slices qualify: none left is ``dimension_required`` when a
    candidate existed and ``metric_not_found`` otherwise; several sources left
    is ``ambiguous_metric``; otherwise the smallest slice text wins.
    """
    req = requests.select("request").distinct()
    m = facts.select("source_id", "indicator_code", "indicator_alias", "dimensions_json").distinct()
    key = ["request", "source_id", "indicator_code", "dimensions_json"]
    qualified = F.col("request").rlike(r"^[0-9]+:.+$")
    by_source = req.where(qualified).select(
        "request", F.regexp_extract("request", QUALIFIED, 1).try_cast("int").alias("source_id"), F.regexp_extract("request", QUALIFIED, 2).alias("indicator_code"))
    # One equality join for each way to name a metric.
    plain_requests = req.where(~qualified)
    cand = by_source.join(m, ["source_id", "indicator_code"]).select(*key)
    for name in ("indicator_alias", "indicator_code"):
        cand = cand.unionByName(plain_requests.join(m.withColumn("request", F.col(name)), "request").select(*key))
    cand = cand.distinct()
    if catalog is not None:
        wide = req.join(catalog.select("source_id", "indicator_code", F.col("dimension_signature").alias("dimensions_json"), "wide_column"),
                        r == F.col("wide_column"), "inner").select("request", "source_id", "indicator_code", "dimensions_json")
        cand = cand.unionByName(wide).distinct()
    plain = F.col("dimensions_json") == F.lit("{}")
    summary = cand.groupBy("request").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct(F.when(plain, F.col("source_id"))).alias("_src"),
        F.min(F.when(plain, F.struct("dimensions_json", "source_id", "indicator_code"))).alias("_best"),
    )
    j = req.join(summary, "request", "left")
    error = (
        F.when(F.col("_n").isNull(), F.lit(METRIC_NOT_FOUND))
        .when(F.col("_best").isNull(), F.lit(DIMENSION_REQUIRED))
        .when(F.col("_src") > F.lit(1), F.lit(AMBIGUOUS_METRIC))
    )
    return j.select(
        "request",
        F.when(error.isNull(), F.col("_best.source_id")).cast("int").alias("source_id"),
        F.when(error.isNull(), F.col("_best.indicator_code")).alias("indicator_code"),
        F.when(error.isNull(), F.col("_best.dimensions_json")).alias("dimensions_json"),
        error.alias("error"),
    )


# --------------------------------------------------------------------------- F7
def match_dimensions(df: DataFrame, requested: Mapping[str, str], column: str = "dimensions_json") -> DataFrame:
    """Rows whose slice has exactly the requested axes, each member matching
    the requested value by id, label or plain scalar (exact comparison)."""
    parsed = F.from_json(F.col(column), "map<string,string>")
    cond = F.size(parsed) == F.lit(len(requested))
    for axis, want in requested.items():
        member = parsed[axis]
        cond = cond & F.coalesce(
            (F.get_json_object(member, "$.id") == F.lit(want))
            | (F.get_json_object(member, "$.value") == F.lit(want))
            | (member == F.lit(want)),
            F.lit(False),
        )
    return df.where(F.coalesce(cond, F.lit(False)))


def _member_texts(member):
    """What a member can be asked for by: its id, its label, or itself if it is plain text."""
    return F.array_distinct(F.array_compact(F.array(F.get_json_object(member, "$.id"), F.get_json_object(member, "$.value"), F.when(~member.startswith("{"), member))))


def answer_slice_requests(requests: DataFrame, named_slices: DataFrame) -> DataFrame:
    """The one metric slice that each request means, or why there is none.

    ``requests``: ``selector`` (any name of a metric), ``members`` (map of axis
    to member) and ``axes``, a label that tells a selector's requests apart.
    ``named_slices``: each ``name`` of each slice (``source_id``,
    ``indicator_code``, ``dimensions_json``).

    A slice fits if it has exactly the requested axes with the requested
    members.  Requests meet slices by equality of selector, number of axes and
    their first member; only those pairs are compared in full.  Several metrics
    that fit are ``ambiguous_metric``; of several slices of one metric the
    smallest text wins.  Without a fit the error is ``dimension_required`` if
    the metric is there but the request names no axis, else ``metric_not_found``.
    """
    held = F.from_json("dimensions_json", "map<string,string>")
    slices = named_slices.select(F.col("name").alias("selector"), *METRIC_KEY).distinct().withColumn("held", held).where("held is not null")
    entry = slices.select("*", F.size("held").alias("n_axes"), F.explode_outer(F.map_entries("held")).alias("entry"))
    index = entry.select("selector", *METRIC_KEY, "held", "n_axes", F.coalesce("entry.key", F.lit("")).alias("axis"),
                         F.explode_outer(_member_texts(F.col("entry.value"))).alias("member")).fillna("", ["member"])
    first = F.get(F.array_sort(F.map_entries("members")), F.lit(0))
    asked = requests.select("selector", "axes", "members", F.size("members").alias("n_axes"),
                            F.coalesce(first["key"], F.lit("")).alias("axis"), F.coalesce(first["value"], F.lit("")).alias("member"))
    fits = F.forall(F.map_entries("members"), lambda e: F.coalesce(F.array_contains(_member_texts(F.try_element_at("held", e["key"])), e["value"]), F.lit(False)))
    best = asked.join(index, ["selector", "n_axes", "axis", "member"]).where(fits).groupBy("selector", "axes").agg(
        F.count_distinct("source_id", "indicator_code").alias("metrics"), F.min(F.struct("dimensions_json", "source_id", "indicator_code")).alias("best"))
    known = slices.select("selector", F.lit(True).alias("known")).distinct()
    error = (
        F.when(F.col("metrics") > 1, AMBIGUOUS_METRIC)
        .when(F.col("best").isNull() & F.col("known") & (F.col("n_axes") == 0), DIMENSION_REQUIRED)
        .when(F.col("best").isNull(), METRIC_NOT_FOUND)
    )
    answer = asked.join(best, ["selector", "axes"], "left").join(known, "selector", "left").withColumn("error", error)
    return answer.select("selector", "axes", "error", *[F.when(F.col("error").isNull(), F.col(f"best.{c}")).alias(c) for c in METRIC_KEY])


def delivered_scope(observations: DataFrame, scope: DataFrame) -> DataFrame:
    """For each run and each metric (``source_id``, ``indicator_code``) of a scope: what its observations hold.

    ``status`` is ``absent`` without observations, ``empty`` without a value,
    else ``delivered``.  The scope is a curated list, so runs times scope stays small.
    """
    key = ["run_id", "source_id", "indicator_code"]
    scope = scope.select("source_id", "indicator_code").distinct()
    has_value = F.col("value").isNotNull()
    held = observations.join(scope, ["source_id", "indicator_code"], "left_semi").groupBy(*key).agg(
        F.count("*").alias("observations"), F.count_if(~has_value).alias("missing_values"),
        F.count_distinct(F.when(has_value & (F.col("country_code") != ""), F.col("country_code"))).alias("countries"),
        F.min(F.when(has_value, F.col("year"))).alias("first_year"), F.max(F.when(has_value, F.col("year"))).alias("last_year"))
    grid = observations.select("run_id").distinct().crossJoin(F.broadcast(scope))
    status = F.when(F.col("observations") == 0, "absent").when(F.col("observations") == F.col("missing_values"), "empty").otherwise("delivered")
    return grid.join(held, key, "left").fillna(0, ["observations", "missing_values", "countries"]).withColumn("status", status)
