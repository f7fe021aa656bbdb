"""Landed observation pages as a stream, normalized one row per record.

The stream reads page files as they land, parses each body once and writes
one row per page to a file sink: valid pages with their parsed records,
invalid or error pages to a quarantine sink with their request and page.
Progress lives in the checkpoint, and the file sink commits each micro-batch
atomically, so a stop and restart neither loses nor repeats a page.  The
final view keeps, per (request, page), the copy fetched first (ties: the
smaller body), exactly as a batch over the whole table would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelkit.functions.numbers import parse_whole_int
from panelkit.schemas import LANDED_PAGES
from panelkit.sources.pages import OBSERVATION_RECORD, is_error_body, is_record_page, parsed

PAGE_COLUMNS = ["request_id", "page_no", "fetched_at", "body"]


def parse_pages(pages: DataFrame, dataset: str = "observation") -> DataFrame:
    """One row per page of ``dataset`` with ``records`` (NULL list gives an
    empty page) and ``reason`` set for pages that cannot be used."""
    v = parsed("body")
    reason = F.when(v.isNull(), F.lit("invalid_json")).when(is_error_body(v), F.lit("api_error")).when(~is_record_page(v), F.lit("unexpected_form"))
    records = F.try_variant_get(v, "$[1]", OBSERVATION_RECORD)
    return pages.where(F.col("dataset") == F.lit(dataset)).select(
        *PAGE_COLUMNS, reason.alias("reason"), F.when(reason.isNull(), records).alias("records")
    )


def start(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start (or resume) the page stream; returns the good-page and quarantine queries.

    Runs with ``availableNow``: it processes every file landed so far and
    stops, which suits a scheduled job; a restart resumes from the checkpoint.
    """
    reader = spark.readStream.schema(LANDED_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = parse_pages(reader.parquet(landing_dir))
    good = (
        pages.where(F.col("reason").isNull())
        .drop("reason")
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/pages")
        .trigger(availableNow=True)
        .start()
    )
    bad = (
        pages.where(F.col("reason").isNotNull())
        .select("request_id", "page_no", "fetched_at", "reason")
        .writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    return [good, bad]


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def records_from_pages(pages: DataFrame) -> DataFrame:
    """Rows of pages kept once per (request, page) — the earliest fetch,
    ties to the smaller body — exploded to one normalized row per record."""
    first = pages.groupBy("request_id", "page_no").agg(
        F.min(F.struct("fetched_at", "body", "records")).alias("p")
    )
    return first.select("request_id", "page_no", F.explode("p.records").alias("r")).select(
        "request_id",
        "page_no",
        F.col("r.indicator.id").alias("indicator_code"),
        F.col("r.countryiso3code").alias("country_code"),
        parse_whole_int(F.col("r.date")).alias("year"),
        F.col("r.value").alias("value"),
    )


def stream_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The normalized records of everything the stream has committed."""
    return records_from_pages(spark.read.parquet(sink_dir))


def batch_result(pages: DataFrame) -> DataFrame:
    """The same rules over a whole table at once (the stream's reference)."""
    good = parse_pages(pages).where(F.col("reason").isNull()).drop("reason")
    return records_from_pages(good)
