"""Jobs that compare the published runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import revisions
from panelkit.operators.views import active_run_id
from panelkit.sources.tables import Catalog


def run_revisions(spark: SparkSession, root: str) -> DataFrame:
    """What the active run changed against the run that was active before it."""
    table = Catalog(spark, root)
    new = active_run_id(table("load_runs"))
    old = active_run_id(table("load_runs").where(F.col("run_id") != new)) if new else None
    facts = table("panel_facts")
    return revisions.run_revisions(facts if old else facts.limit(0), old or "", new or "")


def value_history(spark: SparkSession, root: str) -> DataFrame:
    """Every value that loaded runs published, with the runs that held it."""
    table = Catalog(spark, root)
    return revisions.value_history(table("panel_facts"), table("load_runs"))
