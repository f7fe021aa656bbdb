"""Mart-building jobs for the active run."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.text import is_blank
from panelkit.operators import marts as M
from panelkit.operators.formulas import derive_metrics as _derive
from panelkit.plans.context import RunContext
from panelkit.plans.normalization import registered_indicators
from panelkit.operators.normalize import exclude_aggregates, normalize_countries
from panelkit.operators.views import run_facts
from panelkit.session import materialize, scratch_dir
from panelkit.sources import sinks

# The metric the sample derived columns are computed from, and the formulas.
DERIVED_BASE_METRIC = (2, "NV.OUT.TOTL.KN", "{}")
DERIVED_FORMULAS = [
    ("net_output", "x * (1 - 4 / 100)", 0),
    ("mod_neg3", "x % -3", None),
    ("per_zero", "x / (x - x)", None),
    ("net_share", "net_output / x", None),
]


class MartBuild:
    """Every stage of one run's mart build, each a lazy DataFrame.

    Optional scope: ``countries`` (a DataFrame of ``country_code``; a requested
    country without rows is an error), ``selectors`` (a DataFrame of
    ``selector``, resolved to metric keys with all their slices; an unknown or
    multi-source selector is an error), an inclusive year range, and
    ``dimension_mode`` (``'wide'`` pivots slices into their own columns,
    ``'error'`` refuses sliced metrics).  ``metrics`` (``source_id``,
    ``indicator_code``) and ``dimensions_json`` keep only those metrics and that
    slice.

    Optional names: ``column_aliases`` maps metric keys (``'6:CODE'``) to their
    wide columns, and a configured column without facts is all NULL;
    ``country_labels`` (``country_code``, ``label``) adds ``country_label``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run_id: str | None = None,
        countries: DataFrame | None = None,
        selectors: DataFrame | None = None,
        start_year: int | None = None,
        end_year: int | None = None,
        dimension_mode: str = "wide",
        metrics: DataFrame | None = None,
        dimensions_json: str | None = None,
        column_aliases: dict[str, str] | None = None,
        country_labels: DataFrame | None = None,
    ):
        self.spark = spark
        self.ctx = RunContext(spark, root, run_id=run_id)
        self.scope_countries = countries
        self.selectors = selectors
        self.start_year = start_year
        self.end_year = end_year
        self.dimension_mode = dimension_mode
        self.metrics = metrics
        self.dimensions_json = dimensions_json
        self.column_aliases = column_aliases or {}
        self.country_labels = country_labels

    @cached_property
    def facts_all(self) -> DataFrame:
        """The run's fact rows in scope, repeats kept."""
        from panelkit.operators.scope import filter_scope, resolve_mart_selectors

        facts = filter_scope(self.ctx.facts, None, self.metrics, self.start_year, self.end_year, self.dimensions_json)
        if self.scope_countries is not None:
            absent = self.scope_countries.select("country_code").distinct().join(
                facts.select("country_code").distinct(), "country_code", "left_anti"
            ).limit(10).collect()
            if absent:
                raise ValueError(f"requested countries without rows: {[r[0] for r in absent]}")
            facts = facts.join(self.scope_countries.select("country_code").distinct(), "country_code", "left_semi")
        if self.selectors is not None:
            resolved = resolve_mart_selectors(self.selectors, facts)
            bad = resolved.where(F.col("error").isNotNull()).select("selector", "error").distinct().limit(10).collect()
            if bad:
                raise ValueError(f"unresolved mart selectors: {[(r[0], r[1]) for r in bad]}")
            facts = facts.join(resolved.select("source_id", "indicator_code").distinct(), ["source_id", "indicator_code"], "left_semi")
        return facts

    @cached_property
    def facts(self) -> DataFrame:
        """The run's fact rows, identical repeats once."""
        return self.facts_all.distinct()

    @cached_property
    def indicators(self) -> DataFrame:
        return registered_indicators(self.ctx).drop("loaded_at").distinct()

    @cached_property
    def countries(self) -> DataFrame:
        raw = run_facts(self.ctx.table("geo_units"), self.ctx.run_id)
        return exclude_aggregates(normalize_countries(raw)).drop("loaded_at").distinct()

    @cached_property
    def backfilled(self) -> DataFrame:
        return M.backfill_semantics(self.facts, self.indicators)

    @cached_property
    def catalog(self) -> DataFrame:
        """The metric catalog, computed once per build.  It has one row per
        metric slice, so it is checkpointed (small) and every later stage —
        names, pivot columns, derived formulas — reads the same table."""
        from panelkit.session import checkpoint_dir

        checkpoint_dir(self.spark)
        return M.metric_catalog(self.catalog_input, self._alias_table()).checkpoint(eager=True)

    def _alias_table(self) -> DataFrame | None:
        if not self.column_aliases:
            return None
        return self.spark.createDataFrame(list(self.column_aliases.items()), "metric_key string, column_alias string")

    @property
    def catalog_input(self) -> DataFrame:
        """Distinct metric slices of the run with the indicator's alias."""
        keys = self.facts_all.select("source_id", "indicator_code", "dimensions_json").distinct()
        alias = self.indicators.select("source_id", "indicator_code", "alias").distinct()
        return keys.join(alias, ["source_id", "indicator_code"], "left")

    @cached_property
    def catalog_names(self) -> list[str]:
        """Wide column names in catalog order (a small list to the driver)."""
        rows = self.catalog.orderBy("source_id", "indicator_code", "dimension_signature").select("wide_column").collect()
        names = [r[0] for r in rows]
        return names + [a for a in self.column_aliases.values() if a not in names]

    @cached_property
    def conflicts(self) -> DataFrame:
        return M.mart_conflicts(
            M.with_wide_column(self.facts_all, self.catalog), self.countries, self.indicators, self.dimension_mode
        )

    @cached_property
    def long(self) -> DataFrame:
        return M.long_mart(M.with_wide_column(self.facts, self.catalog), self.countries, self.country_labels)

    def write_long(self) -> None:
        """Write the long mart once, for builds that use its rows several times."""
        path = scratch_dir(self.spark, "long-mart")
        self.long.write.parquet(path)
        self.long = self.spark.read.parquet(path)

    @cached_property
    def cells(self) -> DataFrame:
        """Country, year and column with its value, written once for the wide mart and its conflicts."""
        return materialize(M.mart_cells(self.long.repartition("country_code", "year")))

    @cached_property
    def grid(self) -> DataFrame:
        return M.complete_grid(self.facts_all)

    def wide(self, derived=(), on_conflict: str = "error") -> DataFrame:
        """The wide mart, with the choices of :meth:`packed`."""
        return self.packed(derived, on_conflict).unpacked()

    def packed(self, derived=(), on_conflict: str = "error") -> M.PackedMart:
        """The wide mart for a writer.  ``on_conflict='error'`` stops on any conflict;
        ``'mark'`` leaves conflicting cells NULL and names them in
        ``conflicting_columns`` of their row (NULL where there are none)."""
        if on_conflict == "error":
            M.raise_on_conflicts(self.conflicts)
        elif on_conflict != "mark":
            raise ValueError("on_conflict must be 'error' or 'mark'")
        notes = None if on_conflict == "error" else M.conflicting_columns(self.cells)
        if self.country_labels is not None:
            labelled = self.grid.select("country_code", "year").join(
                self.country_labels.select("country_code", F.col("label").alias("country_label")), "country_code", "left")
            notes = labelled if notes is None else labelled.join(notes, ["country_code", "year"], "left")
        return M.packed_mart(self.cells, self.catalog_names, self.grid, self.countries, derived, notes)

    def manifest(self) -> DataFrame:
        labels = 0 if self.country_labels is None else self.country_labels.count()
        return M.mart_manifest(self.long, self.catalog, self.grid, len(self.column_aliases), labels)


def backfill_semantics(spark: SparkSession, root: str) -> DataFrame:
    return MartBuild(spark, root).backfilled.select(
        "source_id", "indicator_code", "country_code", "year", "dimensions_json", "value", "indicator_name",
        "source_unit", "unit", "display_unit", "unit_source", "is_registered", "alias", "category", "role", "source_name",
    )


def metric_catalog(spark: SparkSession, root: str) -> DataFrame:
    return M.metric_catalog(MartBuild(spark, root).catalog_input)


def mart_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return MartBuild(spark, root).conflicts


def long_mart(spark: SparkSession, root: str) -> DataFrame:
    return MartBuild(spark, root).long


def complete_grid(spark: SparkSession, root: str) -> DataFrame:
    return MartBuild(spark, root).grid


def mart_manifest(spark: SparkSession, root: str) -> DataFrame:
    return MartBuild(spark, root).manifest()


def derived_specs(build: MartBuild) -> list:
    """The sample formulas applied to the base metric's wide column."""
    src, code, dims = DERIVED_BASE_METRIC
    row = build.catalog.where(
        (F.col("source_id") == src) & (F.col("indicator_code") == code) & (F.col("dimension_signature") == dims)
    ).select("wide_column").first()
    if row is None:
        return []
    col = row[0]
    return [(name, _substitute(expr, col), digits) for name, expr, digits in DERIVED_FORMULAS]


def wide_mart(spark: SparkSession, root: str) -> DataFrame:
    """The wide mart with the sample derived columns; conflicting cells are NULL and named in their row."""
    build = MartBuild(spark, root)
    return build.wide(derived_specs(build), on_conflict="mark")


def derive_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The sample formulas over the base metric's rows (repeats kept)."""
    ctx = RunContext(spark, root)
    src, code, dims = DERIVED_BASE_METRIC
    rows = ctx.facts.where(
        (F.col("source_id") == src) & (F.col("indicator_code") == code) & (F.col("dimensions_json") == dims)
    ).select("country_code", "year", F.col("value"), F.col("value").alias("x"))
    out = _derive(rows, DERIVED_FORMULAS)
    return out.select("country_code", "year", "value", "net_output", "mod_neg3", "per_zero", "net_share")


BUILD_SUMMARY = [
    "run_id", "long_rows", "catalog_rows", "wide_rows", "countries", "min_year", "max_year", "metric_keys", "wide_columns", "missing_values",
    "value_rows", "missing_ratio", "filled_cells", "conflict_cells",
]


def build_marts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write all marts of the active run as one build and return its summary.

    The build has ``long_mart``, ``metric_catalog``, ``wide_mart``,
    ``conflicts`` and ``manifest``; readers see all of them or none.
    Conflicting cells are left empty in the wide mart, named in their row and
    listed in ``conflicts``.
    """
    build = MartBuild(spark, root)
    out_dir = out_dir or scratch_dir(spark, "marts")
    build.write_long()
    # The wide mart leaves out facts without a year.
    placed = build.cells.where("year is not null and wide_column is not null")
    cells = placed.agg(F.count("value").alias("filled_cells"), F.count_if(F.col("copies") > 1).alias("conflict_cells"))
    summary = build.manifest().crossJoin(cells).withColumn("run_id", F.lit(build.ctx.run_id)).select(*BUILD_SUMMARY)
    build_id = sinks.write_build(spark, out_dir, {
        "long_mart": build.long,
        "metric_catalog": build.catalog,
        "wide_mart": build.packed(derived_specs(build), on_conflict="mark"),
        "conflicts": placed.where("copies > 1").select("country_code", "year", "wide_column", "copies"),
        "manifest": summary,
    })
    return sinks.read_build(spark, out_dir, build_id, "manifest")


# The metrics of the dashboard under their column names.
DASHBOARD_COLUMNS = {"2:NV.OUT.TOTL.KN": "output_total", "6:DX.DOD.TOTL.CD": "debt_total", "6:DX.INT.PAID.CD": "interest_paid"}


def dashboard_mart(spark: SparkSession, root: str, start_year: int = 2000, end_year: int = 2024) -> DataFrame:
    """A small mart for a dashboard: chosen metrics under fixed names, labelled countries, debt in percent of output."""
    keys = [(int(source), code) for source, code in (k.split(":", 1) for k in DASHBOARD_COLUMNS)]
    columns = ["country_name", "region_name", "income_level_name", "latitude", "longitude", "capital_city"]
    # The label comes from the same row as the other attributes of the wide mart.
    labels = RunContext(spark, root).countries.groupBy("country_code").agg(F.min(F.struct(*columns)).alias("c")).select(
        "country_code", F.when(~is_blank("c.capital_city") & F.col("c.country_name").isNotNull(), F.col("c.capital_city")).alias("label"))
    build = MartBuild(
        spark, root, start_year=start_year, end_year=end_year, metrics=spark.createDataFrame(keys, "source_id int, indicator_code string"),
        dimensions_json="{}", column_aliases=DASHBOARD_COLUMNS, country_labels=labels)
    wide = build.wide([("debt_to_output_pct", "debt_total / output_total * 100", None)], on_conflict="mark")
    return wide.select(
        "country_code", "country_label", "country_name", "region_name", "year", *DASHBOARD_COLUMNS.values(), "debt_to_output_pct",
        F.coalesce(F.split("conflicting_columns", ","), F.array().cast("array<string>")).alias("conflicts"))


def _substitute(expr: str, column: str) -> str:
    """Put the base metric's column name in place of the placeholder ``x``."""
    import re

    return re.sub(r"\bx\b", column, expr)
