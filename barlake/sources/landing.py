"""Readers for the landing tables, always with explicit schemas.

``root`` is a folder holding one Parquet dataset per table (``<root>/<name>.parquet``);
each reader takes that folder so that the same jobs run on any copy of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlake import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_tickers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tickers", schemas.TICKERS)


def read_priority(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "provider_priority", schemas.PROVIDER_PRIORITY)


def read_attempts(spark: SparkSession, root: str) -> DataFrame:
    """The request log as landed (copies of a request row are folded by the operators)."""
    return read_table(spark, root, "fetch_attempts", schemas.FETCH_ATTEMPTS)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "history_rows", schemas.HISTORY_ROWS)


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "json_payloads", schemas.JSON_PAYLOADS)


def read_lake_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored lake as one flat table with its partition strings as columns."""
    return read_table(spark, root, "lake_bars", schemas.LAKE)


def read_json_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Raw JSON bodies stored one file per response, read as whole texts.

    ``request_id`` is taken from the file name (``<request_id>.json``) so that bodies
    dropped by any transport can be joined back to the request log.
    """
    from pyspark.sql import functions as F

    texts = spark.read.option("wholetext", "true").text(path)
    name = F.regexp_extract(F.input_file_name(), r"([0-9]+)\.json$", 1)
    return texts.select(
        F.when(name != "", name.cast("long")).alias("request_id"),
        F.col("value").alias("body"),
    )
