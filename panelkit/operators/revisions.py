"""What changed between published runs, and each value kept once for all runs that held it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.schemas import SERIES_KEY

POINT_KEY = [*SERIES_KEY, "year"]
#: Rows that one task groups: its memory then does not grow with the table.
ROWS_PER_TASK = 750_000


def run_revisions(facts: DataFrame, old_run: str, new_run: str) -> DataFrame:
    """Keys (series and year) whose values differ between two runs.

    Grouping treats NULL as a value, so a NULL year or value needs no special
    case, and one grouped pass replaces a full outer join of the runs.  The
    rows are dealt out by key once, for both groupings.  Equal
    rows of a run count once.  A key with several values in a run is a
    ``conflict``; otherwise it was ``added``, ``removed``, ``filled`` (from
    NULL), ``emptied`` or ``revised``.
    """
    rows = facts.where(F.col("run_id").isin(old_run, new_run)).select("run_id", *POINT_KEY, "value")
    rows = rows.repartition(1 + rows.count() // ROWS_PER_TASK, *POINT_KEY)
    old, new = F.max(F.col("run_id") == old_run), F.max(F.col("run_id") == new_run)
    values = rows.groupBy(*POINT_KEY, "value").agg(old.alias("old"), new.alias("new"))
    keys = values.groupBy(*POINT_KEY).agg(
        F.count_if("old").alias("n_old"), F.count_if("new").alias("n_new"), F.max(F.col("old") != F.col("new")).alias("differs"),
        F.max(F.when(F.col("old"), F.col("value"))).alias("old_value"), F.max(F.when(F.col("new"), F.col("value"))).alias("new_value"),
    ).where("differs")
    change = (
        F.when((F.col("n_old") > 1) | (F.col("n_new") > 1), "conflict")
        .when(F.col("n_old") == 0, "added")
        .when(F.col("n_new") == 0, "removed")
        .when(F.col("old_value").isNull(), "filled")
        .when(F.col("new_value").isNull(), "emptied")
        .otherwise("revised")
    )
    single = F.col("change") != "conflict"
    old_value, new_value = F.when(single, F.col("old_value")), F.when(single, F.col("new_value"))
    percent = F.when(F.col("change") == "revised", F.try_divide(F.col("new_value") - F.col("old_value"), F.abs("old_value")) * 100)
    return keys.withColumn("change", change).select(
        *POINT_KEY, "change", old_value.alias("old_value"), new_value.alias("new_value"), percent.alias("percent_change"))


def loaded_runs(load_runs: DataFrame) -> DataFrame:
    """Loaded runs in the order they were loaded: ``run_id``, ``place`` from 1 and ``is_last``."""
    runs = load_runs.where("status = 'loaded'").groupBy("run_id").agg(F.max("loaded_at").alias("loaded_at"))
    # One row per run: the whole registry is a small array.
    ordered = F.array_sort(F.collect_list(F.struct("loaded_at", "run_id")))
    return runs.agg(ordered.alias("runs")).select(F.size("runs").alias("n"), F.posexplode("runs").alias("at", "run")) \
        .select("run.run_id", (F.col("at") + 1).alias("place"), (F.col("at") + 1 == F.col("n")).alias("is_last"))


def value_history(facts: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Each value of a series and year once per unbroken stretch of loaded runs that hold it.

    The rows whose stretch covers a run are exactly that run's distinct values.
    The array that stretches are read from has an entry per run at most.
    """
    held = facts.join(loaded_runs(load_runs), "run_id").groupBy(*POINT_KEY, "value") \
        .agg(F.array_sort(F.collect_set(F.struct("place", "run_id", "is_last"))).alias("runs"))
    runs = F.col("runs")
    beside = lambda i, step: F.coalesce(F.get(runs, i + step)["place"], F.lit(-1))
    firsts = F.filter(runs, lambda r, i: beside(i, -1) != r["place"] - 1)
    lasts = F.filter(runs, lambda r, i: beside(i, 1) != r["place"] + 1)
    return held.select(*POINT_KEY, "value", F.inline(F.arrays_zip(firsts.alias("first"), lasts.alias("last")))).select(
        *POINT_KEY, "value", F.col("first.run_id").alias("first_run_id"), F.col("last.run_id").alias("last_run_id"),
        (F.col("last.place") - F.col("first.place") + 1).cast("int").alias("runs"), F.col("last.is_last").alias("is_current"))
