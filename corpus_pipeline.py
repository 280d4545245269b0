"""The corpus pipeline: from raw documents to a clean, deduplicated training mix.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps, which are written
as Parquet and read again for the next one.  ``root`` holds the tables that stages learn from
or compare with: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.llm import benchmark, jobs, mixing, secrets, simhash, toxicity
from barlake.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    found = toxicity.scored(docs, jobs.toxicity_model(spark, root, docs))
    return found.where(found.found.score < toxicity.THRESHOLD).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that don't repeat passages of the benchmark."""
    return benchmark.decontaminate(docs, jobs.read(spark, root, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a placeholder for each credential."""
    return secrets.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", remove_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order over the table ``documents`` in ``root``."""
    docs = jobs.read(spark, root, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root))
    return docs
