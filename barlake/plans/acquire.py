"""Request planning and response landing.

``plan_requests`` builds the request table for a new update run: every universe symbol
times every provider a parser knows, in priority order, with the documented default
dates.  ``land_responses`` calls a caller-supplied transport for every request on the
executors and lands what came back (a raw body, or an error text with credentials
redacted) as a table, once: each re-evaluation of a transport would call the provider
again, so the landed table, not the call, is what later stages read.

A transport is any picklable callable ``transport(request: dict, attempt: int) -> str``
returning the raw response body or raising on failure; ``request`` holds the request
row's columns.
"""

from __future__ import annotations

import json
import re
import time as clock
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake import DEFAULT_START, JSON_PROVIDER, KNOWN_PROVIDERS, TABULAR_PROVIDER, schemas
from barlake.functions.text import API_KEY_VALUE
from barlake.operators.selection import priority_list, provider_rows
from barlake.session import path_exists, prepare_parquet_writes

Transport = Callable[[dict, int], str]

# Retry settings of the update command: attempts per request and seconds between them.
DEFAULT_MAX_ATTEMPTS = 3
DEFAULT_RETRY_DELAY = 2.0

LANDED = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("landed_at", T.TimestampType()),
])

# Answers a task holds before it passes them on: so many characters or rows.
PIECE_CHARS = 8_000_000
PIECE_ROWS = 1000


def plan_requests(tickers: DataFrame, priority: DataFrame, run_date: str = "2027-01-04",
                  start: str = DEFAULT_START) -> DataFrame:
    """One request per universe symbol and known provider, in priority order.

    The tabular provider is asked for ``[start, run_date)``; the JSON provider
    takes no dates.  Providers no parser knows get no request.
    """
    known = [(p, r) for p, r in priority_list(priority) if p in KNOWN_PROVIDERS]
    if not known:
        return tickers.sparkSession.createDataFrame(
            [], "symbol string, provider string, rank int, start date, end date")
    rows = tickers.select("symbol", F.explode(provider_rows(known)).alias("p"))
    is_tab = F.col("p.provider") == F.lit(TABULAR_PROVIDER)
    return rows.select(
        "symbol",
        F.col("p.provider").alias("provider"),
        F.col("p.rank").cast("int").alias("rank"),
        F.when(is_tab, F.lit(start).cast("date")).alias("start"),
        F.when(is_tab, F.lit(run_date).cast("date")).alias("end"),
    )


def usable_answer(request: dict, body: str) -> bool:
    """Whether a provider's answer is data: a note or an error in JSON arrives with HTTP status 200 too."""
    if request["provider"] != JSON_PROVIDER:
        return True
    try:
        answer = json.loads(body)
    except ValueError:
        return False
    return isinstance(answer, dict) and isinstance(answer.get(schemas.DAILY_SERIES_KEY), dict)


def land_responses(requests: DataFrame, transport: Transport, path: str, max_attempts: int = 1,
                   delay: float = 0.0, parallel_calls: int | None = None,
                   accept: Callable[[dict, str], bool] = usable_answer) -> DataFrame:
    """Call ``transport`` for every request on the executors and land the answers at ``path``.

    ``requests`` needs ``request_id``, ``symbol`` and ``provider``; every column is passed
    to the transport.  A request is tried up to ``max_attempts`` times with ``delay``
    seconds between tries, until ``accept`` takes its answer.  The last try counts: its
    answer is landed even if refused (``accepted`` is false then), and its failure gives an
    error row (credentials redacted), never a failed job.  Returns the landed table read back.

    At most ``parallel_calls`` requests are open at once (by default one per core of the
    cluster); set it to what the providers allow.

    A folder that already holds a completed landing is read back as it is: providers are
    called once per landing, also when a stopped job is started again.
    """
    spark = requests.sparkSession
    if path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.schema(LANDED).parquet(path)
    key_pattern = API_KEY_VALUE.replace("(?i)", "")
    columns = LANDED.fieldNames()

    def call(request: dict) -> tuple:
        for attempt in range(1, max_attempts + 1):
            body, error, accepted = None, None, False
            try:
                body = transport(request, attempt)
                accepted = accept(request, body)
            except Exception as exc:  # every provider failure becomes an error row
                error = re.sub(key_pattern, r"\1***", f"{type(exc).__name__}: {exc}", flags=re.IGNORECASE)
            if accepted:
                break
            if attempt < max_attempts and delay > 0:
                clock.sleep(delay)
        return (request["request_id"], request["symbol"], request["provider"], attempt, body, error, accepted,
                pd.Timestamp.now(tz="UTC"))

    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        answers, size = [], 0
        for batch in batches:
            for request in batch.to_dict("records"):
                answers.append(call(request))
                size += len(answers[-1][4] or "")
                if size >= PIECE_CHARS or len(answers) >= PIECE_ROWS:
                    yield pd.DataFrame(answers, columns=columns)
                    answers, size = [], 0
        if answers:
            yield pd.DataFrame(answers, columns=columns)

    calls = requests.repartition(parallel_calls or spark.sparkContext.defaultParallelism, "request_id")
    prepare_parquet_writes(spark)
    calls.mapInPandas(call_all, LANDED).write.mode("overwrite").parquet(path)
    return spark.read.schema(LANDED).parquet(path)


def retry_until_ok(requests: DataFrame, transport: Transport, path: str,
                   max_attempts: int = DEFAULT_MAX_ATTEMPTS, delay: float = DEFAULT_RETRY_DELAY) -> DataFrame:
    """Land responses, re-requesting each failed call until it succeeds or attempts run out.

    A throttling note is a failed call too.  Adds ``succeeded`` to the landed table.
    """
    landed = land_responses(requests, transport, path, max_attempts=max_attempts, delay=delay)
    return landed.withColumn("succeeded", F.col("accepted"))


def landed_as_payloads(landed: DataFrame) -> DataFrame:
    """JSON-feed answers of a landing in the ``json_payloads`` shape, for the feed parsers."""
    return landed.where((F.col("provider") == JSON_PROVIDER) & F.col("body").isNotNull()).select(
        "request_id", "symbol", F.col("landed_at").alias("received_at"),
        F.lit(200).alias("http_status"), "body")


# One delivered line of a tabular answer: the landed body is a JSON array of such objects.
TABULAR_LINE = T.ArrayType(T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
]))


def landed_as_history(landed: DataFrame) -> DataFrame:
    """Tabular-feed answers of a landing as ``history_rows`` lines, for the feed parsers.

    Each body is decoded with an explicit schema and its objects become lines; a line
    without ``pos`` takes its place in the array.  Bodies that do not decode give no lines.
    """
    rows = landed.where((F.col("provider") == TABULAR_PROVIDER) & F.col("body").isNotNull()).select(
        "symbol", "request_id", "landed_at", F.posexplode(F.from_json("body", TABULAR_LINE)).alias("i", "line"))
    return rows.select(
        "symbol", "request_id",
        F.coalesce(F.col("line.pos"), F.col("i")).cast("int").alias("pos"),
        *[F.col(f"line.{c}").alias(c) for c in ["date", "open", "high", "low", "close", "volume",
                                                 "dividends", "stock_splits"]],
        "landed_at",
    )
