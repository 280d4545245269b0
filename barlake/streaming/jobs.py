"""Landing-side jobs as Structured Streaming queries.

Landed lines, bodies and request rows arrive as streams in any order, late and twice.
Each job keeps its state durably (a stream checkpoint plus keyed tables or a file sink)
and is written so that the result after the whole input has arrived equals the batch
job's result, and a restart from the checkpoint neither loses nor duplicates rows.

* ``stream_json_bars``: bodies are de-duplicated by request in the stream's state store,
  assessed row by row against the static request log and appended to a Parquet file sink
  (exactly-once through the sink's commit log).
* The other four gather what has landed of each request in Spark's stream state, as a
  streaming aggregate by request.  Nothing marks a response's last line and a late one can
  make the whole response unusable, so each micro-batch judges the requests that it changed
  anew, from all their lines, and appends the results under its own number.  Of each
  request the newest result counts, which replaces or takes back the earlier ones.

A response is bounded by the provider's history, and so is each request's state.

All streams run with ``availableNow`` triggers: each call processes what has landed and
stops, so a scheduler can run them as often as needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake import JSON_PROVIDER, schemas
from barlake.functions import time
from barlake.operators import deliveries, feeds, quality
from barlake.session import cut_lineage, is_file, path_exists, prepare_parquet_writes, short_lived_tables


def table_stream(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing table under ``root`` (``<name>.parquet``, a file or a folder of files) as a stream."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# --------------------------------------------------------------------------------------
# JSON bars: stateful de-duplication, stream-static join, exactly-once file sink
# --------------------------------------------------------------------------------------

def json_request_columns(attempts: DataFrame) -> DataFrame:
    req = feeds.distinct_requests(attempts.where(F.col("provider") == JSON_PROVIDER))
    return req.select("request_id", "run_id", F.col("symbol").alias("req_symbol"), "provider", "error",
                      "requested_at")


def usable_json(parsed: DataFrame, attempts: DataFrame) -> DataFrame:
    """Parsed bodies of usable JSON requests, assessed row by row against the request log."""
    stats = feeds.json_stats_of(parsed, keep=("symbol", "received_at", "entries"))
    joined = stats.join(json_request_columns(attempts), "request_id")
    joined = joined.withColumns({c: F.lit(None).cast("long") for c in feeds.TAB_STAT_COLUMNS})
    return joined.where(feeds.status_column() == "ok")


def stream_json_bars(spark: SparkSession, payloads: DataFrame, attempts: DataFrame,
                     sink: str, checkpoint: str) -> DataFrame:
    """Append the bars of every usable JSON body to the Parquet table at ``sink``.

    ``payloads`` is a stream in ``json_payloads`` shape; ``attempts`` the static request
    log.  Returns the sink read back (only committed files count).
    """
    prepare_parquet_writes(spark)
    parsed = feeds.parsed_bodies(payloads)
    bars = feeds.json_bars(usable_json(parsed, attempts))
    _run(bars.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint)
    return spark.read.parquet(sink).select(*feeds.BAR_OUTPUT)


# --------------------------------------------------------------------------------------
# Results by request, revised as more of its response lands
# --------------------------------------------------------------------------------------

LINE_FIELDS = [name for name in schemas.HISTORY_ROWS.fieldNames() if name != "request_id"]

BARS = "request_id bigint, symbol string, provider string, day date, landed_at timestamp, requested_at timestamp, " \
       "pos int, timestamp timestamp, open double, high double, low double, close double, volume bigint"
ALERTS = "request_id bigint, symbol string, first_failure string"
STATUS = "request_id bigint, run_id bigint, symbol string, provider string, status string, requested_at timestamp"


def gathered_lines(lines: DataFrame) -> DataFrame:
    """Per request, its different lines landed so far; lines without a request belong to no response."""
    return lines.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.collect_set(F.struct(*LINE_FIELDS)).alias("lines"))


def _lines(requests: DataFrame) -> DataFrame:
    """Gathered lines in the shape in which they landed."""
    return requests.select("request_id", F.inline("lines")).select(*schemas.HISTORY_ROWS.fieldNames())


def revised(requests: DataFrame, judge: Callable[[DataFrame], DataFrame], schema: str, folder: str,
            mode: str = "update") -> DataFrame:
    """What ``judge`` makes of each request of a stream, as of the last micro-batch that changed it.

    ``judge`` takes the changed requests and returns rows of ``schema`` for those that have a
    result.  A request without one gets a row of nulls, which takes its earlier result back.
    A micro-batch repeated after a failure appends equal rows under the same number, and
    copies count once.
    """
    spark, results = requests.sparkSession, f"{folder}/results"
    kind = T.StructType.fromDDL(schema)

    def write(batch: DataFrame, number: int) -> None:
        with short_lived_tables(spark):
            changed = cut_lineage(batch)  # reading a micro-batch twice would update the state twice
            found = changed.select("request_id").join(judge(changed), "request_id", "left").select(*kind.fieldNames())
            found.withColumn("revision", F.lit(number).cast("long")).write.mode("append").parquet(results)

    _run(requests.writeStream.outputMode(mode).foreachBatch(write), f"{folder}/checkpoint")
    if not path_exists(spark, results):  # nothing has landed yet
        return spark.createDataFrame([], kind)
    rows = spark.read.schema(T.StructType([*kind.fields, T.StructField("revision", T.LongType())])).parquet(results)
    newest = rows.groupBy("request_id").agg(F.max("revision").alias("revision"))
    return rows.join(newest, ["request_id", "revision"]).select(*kind.fieldNames()).distinct()


def usable_bars(attempts: DataFrame, lines: DataFrame) -> DataFrame:
    """Dated bars of the requests whose lines so far make a usable response."""
    status = feeds.tabular_status(attempts, lines)
    bars = feeds.history_bars(attempts, lines, status=status, keep=("landed_at",), numbered=False)
    bars = bars.where(F.col("timestamp").isNotNull()).join(status.select("request_id", "requested_at"), "request_id")
    return bars.withColumn("day", time.trading_day("timestamp"))


def _last_bar(bars: DataFrame, *keys: str) -> DataFrame:
    """The bar of the greatest day for each value of ``keys``; of one day's bars, the one landed last."""
    others = [name for name in deliveries.ORDERED_DELIVERY[2:] if name not in keys]
    best = bars.groupBy(*keys).agg(F.max(F.struct(*others)).alias("b"))
    return best.select(*keys, "b.*")


def stream_history_upsert(spark: SparkSession, lines: DataFrame, attempts: DataFrame, state_dir: str) -> DataFrame:
    """Per symbol and day, the newest landed bar of a stream of tabular lines."""
    prepare_parquet_writes(spark)
    bars = revised(gathered_lines(lines), lambda changed: usable_bars(attempts, _lines(changed)), BARS, state_dir)
    return deliveries.latest_by_day(bars.where(F.col("day").isNotNull())).select(*deliveries.DELIVERY_COLUMNS)


def stream_validation_alerts(spark: SparkSession, lines: DataFrame, attempts: DataFrame, state_dir: str) -> DataFrame:
    """One alert per usable tabular request that fails validation, kept current as lines land."""
    def failing(changed: DataFrame) -> DataFrame:
        report = quality.validation_report(feeds.history_bars(attempts, _lines(changed), numbered=False))
        return report.where(~F.col("passed"))

    prepare_parquet_writes(spark)
    return revised(gathered_lines(lines), failing, ALERTS, state_dir).where(F.col("first_failure").isNotNull())


def stream_latest_bar(spark: SparkSession, lines: DataFrame, payloads: DataFrame, attempts: DataFrame,
                      state_dir: str) -> DataFrame:
    """Per symbol and provider, the bar of the most recent trading day delivered so far.

    Only each request's own last bar is kept.  A JSON body is a whole response, so its
    stream needs no state.
    """
    def of_lines(changed: DataFrame) -> DataFrame:
        return _last_bar(usable_bars(attempts, _lines(changed)), "request_id", "symbol", "provider")

    def of_bodies(bodies: DataFrame) -> DataFrame:
        bars = feeds.json_bars(usable_json(feeds.parsed_bodies(bodies), attempts), keep=("received_at", "requested_at"))
        dated = bars.where(F.col("timestamp").isNotNull()).withColumnRenamed("received_at", "landed_at")
        return _last_bar(dated.withColumn("day", time.trading_day("timestamp")), "request_id", "symbol", "provider")

    prepare_parquet_writes(spark)
    tabular = revised(gathered_lines(lines), of_lines, BARS, f"{state_dir}/lines")
    daily = revised(payloads, of_bodies, BARS, f"{state_dir}/bodies", mode="append")
    bars = tabular.unionByName(daily).where(F.col("day").isNotNull())
    return _last_bar(bars, "symbol", "provider").select(*deliveries.DELIVERY_COLUMNS)


def stream_status_counts(spark: SparkSession, attempts: DataFrame, lines: DataFrame, payloads: DataFrame,
                         state_dir: str) -> DataFrame:
    """Running request counts per provider, month and status as requests and responses land."""
    bodies = feeds.json_stats_of(feeds.parsed_each(payloads))
    parts = {
        "request": (attempts, [name for name in schemas.FETCH_ATTEMPTS.fieldNames() if name != "request_id"]),
        "line": (lines, LINE_FIELDS),
        "body": (bodies, feeds.JSON_STAT_COLUMNS),
    }
    landed = None
    for part, (stream, fields) in parts.items():
        events = stream.select("request_id", F.struct(*fields).alias(part))
        landed = events if landed is None else landed.unionByName(events, allowMissingColumns=True)
    requests = landed.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.max("request").alias("request"), F.collect_set("line").alias("lines"), F.max("body").alias("body"))

    def statuses(changed: DataFrame) -> DataFrame:
        return feeds.status_from_stats(
            changed.where(F.col("request").isNotNull()).select("request_id", "request.*"),
            feeds.tabular_stats(_lines(changed)),
            changed.where(F.col("body").isNotNull()).select("request_id", "body.*"))

    prepare_parquet_writes(spark)
    return deliveries.status_breakdown(revised(requests, statuses, STATUS, state_dir).where(F.col("status").isNotNull()))
