"""The current value of every country, indicator and year, kept up to date from a stream of records.

Records may arrive in any order, weeks late or again.  The stream keeps one
small entry per key in its state: the record fetched last, and how many records
the key has had.  That state is the table: ``current_values`` reads it from the
checkpoint, so there is no second store to keep in step with it.  Progress and
state are committed together after each micro-batch, so a restart neither loses
nor doubles a record.  State grows with the number of keys, not of records; for
very many keys set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider before the first run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelkit.operators.normalize import normalize_observations
from panelkit.schemas import FLAT_OBS

KEY = ["indicator_code", "country_code", "year"]


def keyed_records(raw: DataFrame) -> DataFrame:
    """Normalized records with ``fetched_at``, and a ``reason`` where the key cannot be used."""
    reason = (
        F.when(F.col("indicator_code") == "", F.lit("blank_indicator"))
        .when(F.col("country_code") == "", F.lit("blank_country"))
        .when(F.col("year").isNull(), F.lit("no_year"))
    )
    return normalize_observations(raw, loaded_at=F.col("fetched_at")).select(
        *KEY, "value", "run_id", F.col("loaded_at").alias("fetched_at"), reason.alias("reason"))


def latest_record() -> Column:
    """The record fetched last; ties go to the greater run, then to a value before NULL, then to the greater value."""
    return F.max(F.struct("fetched_at", "run_id", F.col("value").isNotNull().alias("has_value"), "value"))


def batch_values(raw: DataFrame) -> DataFrame:
    """Current values of a whole table of raw records at once."""
    rows = keyed_records(raw).where("reason is null").groupBy(*KEY).agg(latest_record().alias("latest"), F.count("*").alias("records"))
    return rows.select(*KEY, "latest.value", "latest.run_id", "latest.fetched_at", "records")


def start(spark: SparkSession, landing: str, set_aside: str, checkpoint: str, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Take in all record files landed since the last run, then stop.

    ``landing`` holds Parquet files of raw flat records.  Records without a
    usable key are appended to ``set_aside`` with their ``reason``.
    """
    reader = spark.readStream.schema(FLAT_OBS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = keyed_records(reader.parquet(landing))
    current = records.where("reason is null").groupBy(*KEY).agg(latest_record(), F.count("*")).writeStream.outputMode("update").format("noop")
    refused = records.where("reason is not null").writeStream.format("parquet").option("path", set_aside)
    return [
        query.option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}").trigger(availableNow=True).start()
        for name, query in (("current", current), ("set_aside", refused))
    ]


def current_values(spark: SparkSession, checkpoint: str) -> DataFrame:
    """One row per key as of the last committed micro-batch."""
    state = spark.read.format("statestore").load(f"{checkpoint.rstrip('/')}/current")
    return state.select("key.*", F.col("value.max").alias("latest"), F.col("value.count").alias("records")) \
        .select(*KEY, "latest.value", "latest.run_id", "latest.fetched_at", "records")
