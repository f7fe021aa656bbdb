"""From raw documents to token files: what is unfit, repeated, leaked or unwanted goes on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.llm import decontamination, domain_mixing, jaccard_join, quality_rules, token_files
from panelkit.session import scratch_dir
from panelkit.sources.tables import table_path


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of at least ten words that do not repeat themselves."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id."""
    return jaccard_join.keep_one_of_each_group(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no more than traces of benchmark items."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Clean documents, and as many poor and toxic ones as the target weights leave room for."""
    rates = domain_mixing.mixing_rates(docs.select("doc_id", "text"), domain_mixing.labelled_domains(spark, sf_dir))
    return domain_mixing.apply_rates(docs, rates)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents; returns the place of each in them."""
    return token_files.tokenize(docs)


STAGES = [
    ("quality rules", drop_repetitive),
    ("near copies", drop_near_copies),
    ("decontamination", drop_leaked),
    ("domain mixing", mix_domains),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each reads what the one before it wrote."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
