"""The active run and its dimensions, shared by the panel queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.text import strip_ws
from panelkit.operators.normalize import (
    apply_registry,
    exclude_aggregates,
    normalize_countries,
    normalize_indicators,
)
from panelkit.operators.views import active_run_id, run_facts, timeseries_view
from panelkit.schemas import METRIC_KEY
from panelkit.sources.tables import Catalog


class RunContext:
    """Tables under ``root`` seen through one run (the active one by default)."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None, active: bool = True):
        self.spark = spark
        self.root = root
        self.table = Catalog(spark, root)
        self._run_id = run_id
        self._active = active and run_id is None

    @cached_property
    def run_id(self) -> str | None:
        if self._active:
            return active_run_id(self.table("load_runs"))
        return self._run_id

    @property
    def facts(self) -> DataFrame:
        """The run's published fact rows."""
        return run_facts(self.table("panel_facts"), self.run_id)

    def _run_rows(self, name: str) -> DataFrame:
        return run_facts(self.table(name), self.run_id)

    @property
    def countries_all(self) -> DataFrame:
        """The run's normalized countries, aggregates included, identical rows once."""
        return normalize_countries(self._run_rows("geo_units")).drop("loaded_at").distinct()

    @property
    def countries(self) -> DataFrame:
        """The run's normalized countries without aggregates, identical rows once."""
        return exclude_aggregates(self.countries_all)

    @property
    def indicators(self) -> DataFrame:
        """The run's normalized, registered indicators, identical rows once."""
        ind = normalize_indicators(self._run_rows("indicator_meta")).drop("loaded_at")
        return apply_registry(ind, self.table("indicator_registry")).drop("loaded_at").distinct()

    @property
    def timeseries(self) -> DataFrame:
        return timeseries_view(self.facts, self.countries, self.indicators)

    # --- request scopes -------------------------------------------------
    @property
    def requested_countries(self) -> DataFrame:
        """Non-aggregate country codes of the run's entity records."""
        return self.countries.select("country_code").distinct()

    @property
    def enabled_metrics(self) -> DataFrame:
        """(source_id, code, '{}') of the enabled registry entries."""
        return enabled_registry_metrics(self.table("indicator_registry"))


def enabled_registry_metrics(registry: DataFrame, default_source: int = 2, upper: bool = False) -> DataFrame:
    """Metric keys (source_id, indicator_code, '{}') of enabled registry entries."""
    code = F.col("code")
    if upper:
        code = F.upper(strip_ws(code))
    return (
        registry.where(F.col("enabled"))
        .select(
            F.coalesce(F.col("source_id"), F.lit(default_source)).cast("int").alias("source_id"),
            code.alias("indicator_code"),
            F.lit("{}").alias("dimensions_json"),
        )
        .distinct()
        .select(*METRIC_KEY)
    )
