"""The update job: choose providers, validate, and replace the touched lake months.

For every logged run, in ascending order of the run's earliest request:

1. its bars are ``fetch_bars`` (the winning provider's series after each request's range);
2. each ``(run_id, symbol)`` series is validated; failing series are set aside whole and
   only passing series form the batch, so a null timestamp never reaches the lake;
3. each touched ``(symbol, year, month)`` partition is replaced, but keeps its stored rows
   outside the symbol's new span (by trading day), so a batch starting mid-month keeps the
   month's earlier days; every other partition stays exactly as stored.

What this leaves of all runs is worked out at once: a row stays unless a later run touches its
partition and covers its day.  So the job has no loop over runs, and each partition is written
once however many runs touch it.

The job may be called again and again while requests and answers arrive.  It keeps a digest of
the requests and answers behind each landed series, and lands only what is new or has changed.
Symbols with only newer runs go on from the stored lake.  Those with news for an older run are
worked out again from the rows that the lake had before the job first touched them.  New
partitions are staged, then swapped in by portions of whole symbols, each followed by a commit
record; a restarted job goes on with the staged portions, so a stop never loses rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake import DEFAULT_START, KNOWN_PROVIDERS, schemas
from barlake.functions import time
from barlake.operators import feeds, quality, selection
from barlake.plans import acquire
from barlake.session import cut_lineage, path_exists, prepare_parquet_writes
from barlake.sources import lake as lake_io


class JobStopped(RuntimeError):
    """Raised when a job is stopped on request part-way (used to exercise restarts)."""


#: Symbols whose partitions were replaced for a landing; one with a null symbol ends it.
COMMITS = "landing int, symbol string"
#: What was landed for each run and symbol, and a digest of the requests and answers behind it.
LANDINGS = "run_id bigint, symbol string, started_at timestamp, digest bigint, landing int, folder string"
#: Runs that were taken back and aren't applied again.
UNDONE = "run_id bigint"
#: Fetched series as landed, each row with its series' first failure (null if it passes).
SERIES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("provider", T.StringType()),
    *schemas.LAKE.fields,
    T.StructField("first_failure", T.StringType()),
    T.StructField("landing", T.IntegerType()),
])
#: New partitions; a portion holds all rows of its symbols.  Emptied partitions have a row without timestamp.
STAGED = T.StructType([*schemas.LAKE.fields, T.StructField("portion", T.IntegerType())])


#: Symbols whose partitions are replaced together before they are recorded as committed.
SYMBOLS_PER_COMMIT = 1000


def _started(attempts: DataFrame) -> DataFrame:
    """Each run's earliest request time."""
    return feeds.distinct_requests(attempts).groupBy("run_id").agg(F.min("requested_at").alias("started_at"))


def run_order(attempts: DataFrame) -> DataFrame:
    """Runs with their earliest request time and position in processing order (1-based)."""
    w = Window.orderBy("started_at", "run_id")
    return _started(attempts).withColumn("run_order", F.row_number().over(w))


def ordered_runs(attempts: DataFrame) -> list[int]:
    """Run ids in processing order, read to the driver: one number for each time the command ran."""
    return [r["run_id"] for r in _started(attempts).orderBy("started_at", "run_id").collect()]


def latest_run(attempts: DataFrame) -> int | None:
    """The run with the latest earliest request (ties: larger run_id)."""
    row = _started(attempts).orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(1).collect()
    return row[0]["run_id"] if row else None


def passing_batches(attempts: DataFrame, history: DataFrame, payloads: DataFrame,
                    priority: DataFrame) -> DataFrame:
    """The write batch of every run in ``attempts``: passing fetched series with their partition keys."""
    history, payloads = feeds.responses_to(attempts, history, payloads)
    passing = quality.passing_series(selection.fetch_bars(attempts, history, payloads, priority))
    return lake_io.partition_keys(passing).select("run_id", *schemas.LAKE_COLUMNS)


def touched_partitions(batch: DataFrame) -> DataFrame:
    """The lake partitions a batch writes (only those it has rows for) and their row counts."""
    return batch.groupBy("symbol", "year", "month").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def batch_spans(batch: DataFrame) -> DataFrame:
    """Each batch symbol's first and last trading day."""
    day = time.trading_day("timestamp")
    return batch.groupBy("symbol").agg(F.min(day).alias("lo"), F.max(day).alias("hi"))


def carry_over_months(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rows a month replacement would erase although the batch does not cover their day.

    Rows of every touched partition (compared exactly as stored) whose trading day lies
    before the symbol's first or after its last batch trading day; repeats are kept.
    """
    touched = batch.select("symbol", "year", "month").distinct()
    spans = batch_spans(batch)
    day = time.trading_day("timestamp")
    rows = stored.join(touched, ["symbol", "year", "month"], "left_semi").join(spans, "symbol")
    return rows.where((day < F.col("lo")) | (day > F.col("hi"))).select(*schemas.LAKE_COLUMNS)


def _read_log(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A log kept as a table, empty before its first entry."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _landed(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest landing of each run and symbol."""
    entry = F.max(F.struct("landing", "started_at", "digest", "folder")).alias("e")
    return _read_log(spark, f"{state_dir}/landings", LANDINGS).groupBy("run_id", "symbol").agg(entry).select("run_id", "symbol", "e.*")


def _landed_tables(spark: SparkSession, state_dir: str, name: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A table that every landing has, all of them together."""
    folders = _read_log(spark, f"{state_dir}/landings", LANDINGS).select("folder").distinct().collect()
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*[f"{r['folder']}/{name}" for r in folders])


def read_report(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """A report on all runs that the job with this ``state_dir`` has landed.

    ``attempt_log`` lists each provider tried and its outcome, ``failed_series`` the series
    that weren't stored with their first failure, and ``run_summary`` every requested symbol.
    """
    current = _landed(spark, state_dir).select("run_id", "symbol", "landing")
    return _landed_tables(spark, state_dir, name).join(current, ["run_id", "symbol", "landing"], "left_semi").drop("landing")


def read_calls(spark: SparkSession, state_dir: str) -> DataFrame:
    """Which runs and symbols each call of the job changed; calls without news have no rows."""
    return _read_log(spark, f"{state_dir}/landings", LANDINGS).select(F.col("landing").alias("call"), "run_id", "symbol")


def _digests(attempts: DataFrame, history: DataFrame, payloads: DataFrame) -> DataFrame:
    """For each run and symbol, a digest of its requests and of how much of their answers has landed."""
    requests = feeds.distinct_requests(attempts)
    lines = history.select("request_id", "pos").distinct().groupBy("request_id").agg(F.count("*").alias("lines"))
    bodies = payloads.select("request_id").distinct().withColumn("body", F.lit(True))
    started = requests.groupBy("run_id").agg(F.min("requested_at").alias("started_at"))
    answered = requests.join(lines, "request_id", "left").join(bodies, "request_id", "left").join(started, "run_id")
    parts = F.xxhash64("request_id", "started_at", F.coalesce("lines", F.lit(0)), F.coalesce("body", F.lit(False)))
    return answered.groupBy("run_id", "symbol", "started_at").agg(F.bit_xor(parts).alias("digest"))


def _land_news(spark: SparkSession, state_dir: str, lake_root: str, attempts: DataFrame, history: DataFrame,
               payloads: DataFrame, priority: DataFrame, base: DataFrame | None) -> None:
    """Land the series, with reports, of all runs and symbols with new requests or answers."""
    attempts = attempts.join(_read_log(spark, f"{state_dir}/undone", UNDONE), "run_id", "left_anti")
    known = _landed(spark, state_dir).select("run_id", "symbol", F.col("digest").alias("landed"))
    news = cut_lineage(
        _digests(attempts, history, payloads).join(known, ["run_id", "symbol"], "left")
        .where(~F.col("digest").eqNullSafe(F.col("landed"))).drop("landed")
    )
    if not news.head(1):
        return
    attempts = attempts.join(news, ["run_id", "symbol"], "left_semi")
    history, payloads = feeds.responses_to(attempts, history, payloads)
    status = feeds.materialized_status(attempts, history, payloads)
    fetched = selection.fetch_bars(attempts, history, payloads, priority, status=status)
    _land(spark, state_dir, lake_root, news, quality.series_verdicts(fetched), base,
          attempt_log=lambda series: selection.attempt_log(attempts, history, payloads, priority, status=status),
          run_summary=lambda series: summarize(series, attempts))


def _land(spark: SparkSession, state_dir: str, lake_root: str, news: DataFrame, series: DataFrame, base: DataFrame | None,
          **reports: Callable[[DataFrame], DataFrame]) -> None:
    """Land ``series`` as what is now known of the runs and symbols in ``news``.

    Beside it go the touched partitions, and their rows from before the job first touched them.
    """
    log = f"{state_dir}/landings"
    last = _read_log(spark, log, LANDINGS).agg(F.max("landing")).first()[0] or 0
    landing, folder = F.lit(last + 1).cast("int").alias("landing"), f"{state_dir}/batches/{uuid.uuid4().hex[:12]}"
    lake_io.partition_keys(series).select(*SERIES.fieldNames()[:-1], landing).write.parquet(f"{folder}/series")
    series = spark.read.schema(SERIES).parquet(f"{folder}/series")
    series.where("first_failure IS NULL").select(*lake_io.LAKE_KEYS, landing).distinct().write.parquet(f"{folder}/touched")
    touched = spark.read.parquet(f"{folder}/touched")
    if last:
        touched = touched.join(_landed_tables(spark, state_dir, "touched"), lake_io.LAKE_KEYS, "left_anti")
    current_lake(spark, lake_root, base).join(touched, lake_io.LAKE_KEYS, "left_semi").write.parquet(f"{folder}/originals")
    for name, report in reports.items():
        report(series).withColumn("landing", landing).write.parquet(f"{folder}/{name}")
    if "run_summary" in reports:
        failed = spark.read.parquet(f"{folder}/run_summary").where("first_failure IS NOT NULL")
        failed.select("run_id", "symbol", "provider", "first_failure", "landing").write.parquet(f"{folder}/failed_series")
    news.select("run_id", "symbol", "started_at", "digest", landing, F.lit(folder).alias("folder")).write.mode("append").parquet(log)


def remaining_rows(stored: DataFrame, series: DataFrame) -> DataFrame:
    """What runs leave of ``stored`` rows and of their own ``series``, all taken in the order of ``turn``.

    A row stays unless a later run has rows in its partition and the symbol's span there, by
    trading day, covers the row's day.  Spans that a later one of the same start covers are dropped
    first, so a partition's list stays short however many runs reach back to the same first day.
    """
    keys, day = lake_io.LAKE_KEYS, time.trading_day("timestamp")
    spans = series.groupBy("turn", "symbol").agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    touches = series.select("turn", *keys).distinct().join(spans, ["turn", "symbol"])
    later = Window.partitionBy(*keys, "lo").orderBy(F.col("turn").desc()).rowsBetween(Window.unboundedPreceding, -1)
    lists = (
        touches.withColumn("covered", F.max("hi").over(later)).where("covered IS NULL OR hi > covered")
        .groupBy(*keys).agg(F.collect_list(F.struct("turn", "lo", "hi")).alias("touches"))
    )
    first = F.lit(None).cast(series.schema["turn"].dataType).alias("turn")
    rows = stored.select(*schemas.LAKE_COLUMNS, first).unionByName(series.select(*schemas.LAKE_COLUMNS, "turn"))
    replaced = F.exists("touches", lambda t: (F.col("turn").isNull() | (t.turn > F.col("turn"))) & day.between(t.lo, t.hi))
    return rows.join(lists, keys, "left").where(~F.coalesce(replaced, F.lit(False))).select(*schemas.LAKE_COLUMNS)


def _stage(spark: SparkSession, state_dir: str, lake_root: str, landing: int, stage: str, base: DataFrame | None,
           symbols_per_commit: int) -> None:
    """Write the partitions that a landing changes to ``stage``, in portions of whole symbols."""
    turn = F.struct("started_at", "run_id").alias("turn")
    landed = cut_lineage(_landed(spark, state_dir).select("run_id", "symbol", "landing", turn))
    before = _read_log(spark, f"{state_dir}/landings", LANDINGS).where(F.col("landing") < landing)
    reached = before.groupBy("symbol").agg(F.max(F.struct("started_at", "run_id")).alias("reached"))
    new = landed.where(F.col("landing") == landing).groupBy("symbol").agg(F.min("turn").alias("next"))
    # Symbols with news for a run that isn't later than all landed before are worked out from the start.
    symbols = cut_lineage(new.join(reached, "symbol", "left").select("symbol", F.coalesce(F.col("next") <= F.col("reached"), F.lit(False)).alias("again")))
    number, repeated = symbols.agg(F.count("*"), F.count_if("again")).first()
    again = symbols.where("again").select("symbol")

    touched = _landed_tables(spark, state_dir, "touched")
    own = touched.where(F.col("landing") == landing).select(*lake_io.LAKE_KEYS)
    series = _landed_tables(spark, state_dir, "series", SERIES).where("first_failure IS NULL")
    added, stored = series.where(F.col("landing") == landing), current_lake(spark, lake_root, base)
    if repeated:
        own = own.unionByName(touched.join(again, "symbol", "left_semi").select(*lake_io.LAKE_KEYS))
        added = added.join(again, "symbol", "left_anti").unionByName(series.join(again, "symbol", "left_semi"))
        originals = _landed_tables(spark, state_dir, "originals", schemas.LAKE)
        stored = stored.join(again, "symbol", "left_anti").unionByName(originals.join(again, "symbol", "left_semi"))
    own = own.distinct()
    added = added.join(landed, ["run_id", "symbol", "landing"])
    rows = remaining_rows(stored.join(own, lake_io.LAKE_KEYS, "left_semi"), added)
    if repeated:
        rows = cut_lineage(rows)
        rows = rows.unionByName(lake_io.emptied(own.join(rows, lake_io.LAKE_KEYS, "left_anti")))
    portions = max(1, -(-number // symbols_per_commit))
    rows = rows.withColumn("portion", F.pmod(F.xxhash64("symbol"), F.lit(portions)).cast("int"))
    if portions > 1:  # a writing task then holds few portions
        rows = rows.repartitionByRange("portion", "symbol")
    rows.write.mode("overwrite").partitionBy("portion").parquet(stage)


def current_lake(spark: SparkSession, lake_root: str, base: DataFrame | None = None) -> DataFrame:
    """The lake as it stands: the partitions under ``lake_root`` over an optional read-only base.

    With ``base`` (stored lake rows given as a table), a partition present under the root
    replaces the base's rows of that partition; every other partition is read from the
    base as stored.
    """
    try:
        stored, replaced = lake_io.stored_rows(spark, lake_root)
    except AnalysisException:
        stored = spark.createDataFrame([], schemas.LAKE)
        replaced = stored.select(*lake_io.LAKE_KEYS)
    bars = stored.where("timestamp IS NOT NULL")
    if base is None:
        return bars
    return bars.unionByName(base.select(*schemas.LAKE_COLUMNS).join(replaced, ["symbol", "year", "month"], "left_anti"))


def _together(sizes: list[tuple[int, int]], limit: int) -> list[list[int]]:
    """Portions to commit at once: successive ones, with at most ``limit`` symbols unless one alone has more.

    A job may go on with portions that were staged for smaller commits than its own.
    """
    groups, held = [], limit
    for portion, symbols in sizes:
        if held + symbols > limit:
            groups, held = [*groups, []], 0
        groups[-1].append(portion)
        held += symbols
    return groups


def _apply(spark: SparkSession, lake_root: str, state_dir: str, base: DataFrame | None, symbols_per_commit: int,
           stop_after_commits: int | None) -> None:
    """Bring the latest landing into the lake, or what a stopped job left of it."""
    log = f"{state_dir}/commits"
    landing = _read_log(spark, f"{state_dir}/landings", LANDINGS).agg(F.max("landing")).first()[0]
    committed = _read_log(spark, log, COMMITS).where(F.col("landing") == landing).select("symbol")
    if landing is None or committed.where("symbol IS NULL").head(1):
        return
    # The staged rows are the redo log: once complete they are applied as they are, so a stop
    # while partitions are being swapped never loses rows.
    stage = f"{state_dir}/stage/{landing}"
    if not path_exists(spark, f"{stage}/_SUCCESS"):
        _stage(spark, state_dir, lake_root, landing, stage, base, symbols_per_commit)
    staged = spark.read.schema(STAGED).parquet(stage).join(committed, "symbol", "left_anti")
    sizes = staged.groupBy("portion").agg(F.count_distinct("symbol")).orderBy("portion").collect()
    commits = 0
    for portions in _together(sizes, symbols_per_commit):
        rows = staged.where(F.col("portion").isin(portions))
        lake_io.write_partitions(rows.where("timestamp IS NOT NULL"), lake_root, emptied=rows.where("timestamp IS NULL"))
        done = rows.select(F.lit(landing).alias("landing"), "symbol").distinct()
        done.coalesce(1).write.mode("append").parquet(log)
        commits += 1
        if commits == stop_after_commits:
            raise JobStopped(f"stopped after {commits} commits")
    spark.createDataFrame([(landing, None)], COMMITS).write.mode("append").parquet(log)


def update_lake(spark: SparkSession, lake_root: str, state_dir: str, attempts: DataFrame,
                history: DataFrame, payloads: DataFrame, priority: DataFrame,
                stop_after_commits: int | None = None, base: DataFrame | None = None,
                symbols_per_commit: int = SYMBOLS_PER_COMMIT) -> DataFrame:
    """Apply every logged run to the lake at ``lake_root``; return the final lake.

    ``base`` optionally gives the stored lake as a read-only table: replaced months are
    then written under ``lake_root`` and untouched months stay in the base, so starting
    from a lake delivered as one table needs no copy of it (see ``current_lake``).

    ``state_dir`` keeps the landed series, staged partitions and commits.  After any number of
    calls with the same ``state_dir`` the lake is that of one call with everything seen so far,
    also if requests or answers were added to a run that had been applied.  A call without news
    writes nothing.  ``stop_after_commits`` stops the job (raising ``JobStopped``) after so many
    portions of ``symbols_per_commit`` symbols or so; the next call goes on from there.

    ``read_report`` gives each run's attempt log, failed series and summary, and ``read_calls``
    what each call changed.
    """
    prepare_parquet_writes(spark)
    apply = (lake_root, state_dir, base, symbols_per_commit)
    _apply(spark, *apply, None)
    _land_news(spark, state_dir, lake_root, attempts, history, payloads, priority, base)
    _apply(spark, *apply, stop_after_commits)
    return current_lake(spark, lake_root, base)


def undo_run(spark: SparkSession, lake_root: str, state_dir: str, run_id: int, base: DataFrame | None = None,
             symbols_per_commit: int = SYMBOLS_PER_COMMIT) -> DataFrame:
    """Take a run back out of the lake, as if it had never been made; return the lake.

    Only symbols that the run stored are written again.  The run is remembered, so later calls of
    ``update_lake`` don't apply it.
    """
    apply = (spark, lake_root, state_dir, base, symbols_per_commit, None)
    _apply(*apply)
    undone = f"{state_dir}/undone"
    if not _read_log(spark, undone, UNDONE).where(F.col("run_id") == run_id).head(1):
        landed = _landed(spark, state_dir).where(F.col("run_id") == run_id)
        if landed.head(1):
            stored = read_report(spark, state_dir, "run_summary").where("stored").select("run_id", "symbol")
            taken_back = cut_lineage(landed.join(stored, ["run_id", "symbol"], "left_semi").select("run_id", "symbol", "started_at", F.lit(0).alias("digest")))
            nothing = {n: _landed_tables(spark, state_dir, n).drop("landing").limit(0) for n in ("attempt_log", "run_summary")}
            _land(spark, state_dir, lake_root, taken_back, _landed_tables(spark, state_dir, "series", SERIES).limit(0), base,
                  **{name: lambda _, empty=empty: empty for name, empty in nothing.items()})
        spark.createDataFrame([(run_id,)], UNDONE).write.mode("append").parquet(undone)
    _apply(*apply)
    return current_lake(spark, lake_root, base)


def lake_upsert(stored: DataFrame, batches: DataFrame, attempts: DataFrame) -> DataFrame:
    """One bar per symbol and trading day: the bar from the last source holding that day.

    Sources in order: the stored lake, then each run's passing series in run order.
    Within a source, several bars of one day resolve to the greatest timestamp, then
    close, then volume.  One aggregation over all sources, no per-run loop.
    """
    order = run_order(attempts).select("run_id", "run_order")
    new = batches.join(order, "run_id").select(*schemas.BAR_COLUMNS, F.col("run_order").alias("src"))
    old = stored.select(*schemas.BAR_COLUMNS, F.lit(0).alias("src"))
    best = old.unionByName(new).groupBy("symbol", time.trading_day("timestamp").alias("day")).agg(
        F.max(F.struct("src", "timestamp", "close", "volume", "open", "high", "low")).alias("b"))
    bars = best.select("day", "symbol", *[F.col(f"b.{c}").alias(c) for c in schemas.BAR_COLUMNS[1:]])
    return lake_io.partition_keys(bars)


def run_summary(fetched: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per run and requested symbol: provider, bar count and span, first failure, and whether stored."""
    return summarize(quality.series_verdicts(fetched), attempts)


def summarize(series: DataFrame, attempts: DataFrame) -> DataFrame:
    """As ``run_summary``, from series that carry their verdicts."""
    pairs = feeds.distinct_requests(attempts).select("run_id", "symbol").distinct()
    stats = series.groupBy("run_id", "symbol").agg(
        F.first("provider").alias("provider"),
        F.count(F.lit(1)).alias("bars"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.first("first_failure").alias("first_failure"),
    )
    out = pairs.join(stats, ["run_id", "symbol"], "left")
    return out.select(
        "run_id", "symbol", "provider",
        F.coalesce(F.col("bars"), F.lit(0)).cast("long").alias("bars"),
        "first_ts", "last_ts", "first_failure",
        (F.col("provider").isNotNull() & F.col("first_failure").isNull()).alias("stored"),
    )


def update_report(fetched: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per run: when it started, its requests, its symbols by outcome, and what it delivered.

    ``bars`` and ``partitions`` count the stored symbols' own series, not rows carried over.
    """
    verdicts = quality.series_verdicts(fetched)
    outcome = summarize(verdicts, attempts).groupBy("run_id").agg(
        F.count("*").alias("symbols"), F.count_if("stored").alias("stored"), F.count_if(F.col("provider").isNull()).alias("unresolved"),
        F.count_if(F.col("first_failure").isNotNull()).alias("failed"), F.sum(F.when(F.col("stored"), F.col("bars")).otherwise(0)).alias("bars"),
    )
    written = lake_io.partition_keys(verdicts.where("first_failure IS NULL")).groupBy("run_id", *lake_io.LAKE_KEYS).agg(F.count("*"))
    asked = feeds.distinct_requests(attempts).groupBy("run_id").agg(F.min("requested_at").alias("started_at"), F.count("*").alias("requests"))
    return (
        asked.join(outcome, "run_id").join(written.groupBy("run_id").agg(F.count("*").alias("partitions")), "run_id", "left")
        .select(
            "run_id", "started_at", "requests", "symbols", "stored", "unresolved", "failed", "bars",
            F.coalesce("partitions", F.lit(0)).cast("long").alias("partitions"),
        )
    )


def run_update(spark: SparkSession, tickers: DataFrame, priority: DataFrame, transport, lake_root: str,
               state_dir: str, run_id: int, run_date: str, base: DataFrame | None = None,
               start: str = DEFAULT_START, max_attempts: int = acquire.DEFAULT_MAX_ATTEMPTS,
               delay: float = acquire.DEFAULT_RETRY_DELAY, parallel_calls: int | None = None) -> DataFrame:
    """The update command for a new run over the whole universe; returns the final lake.

    Requests are planned for every symbol and known provider, for trading days from
    ``start`` up to but not including ``run_date``, and providers are called in rounds on the executors: round k asks the k-th provider
    only for the symbols earlier rounds left unresolved, and each round's answers are
    landed before the next round starts.  The landed answers are then parsed, the winning
    series validated, and the run applied to the lake like a logged run.
    """
    planned = acquire.plan_requests(tickers, priority, run_date, start)
    requested_at = F.current_timestamp()
    open_symbols = cut_lineage(tickers.select("symbol").distinct())
    attempts, landed_all = None, None
    for k, (provider, _rank) in enumerate(selection.priority_list(priority), start=1):
        if provider not in KNOWN_PROVIDERS:
            continue
        requests = planned.where(F.col("provider") == provider).join(open_symbols, "symbol", "left_semi").select(
            F.xxhash64(F.lit(run_id), "symbol", "provider").alias("request_id"),
            F.lit(run_id).cast("long").alias("run_id"), "symbol", "provider", "start", "end",
            requested_at.alias("requested_at"))
        requests = cut_lineage(requests)
        landed = acquire.land_responses(requests, transport, f"{state_dir}/landed/run={run_id}/round={k}",
                                        max_attempts=max_attempts, delay=delay, parallel_calls=parallel_calls)
        logged = requests.join(landed.select("request_id", "error"), "request_id", "left")
        status = feeds.response_status(logged, acquire.landed_as_history(landed), acquire.landed_as_payloads(landed))
        resolved = status.where(F.col("status") == "ok").select("symbol")
        open_symbols = cut_lineage(open_symbols.join(resolved, "symbol", "left_anti"))
        attempts = logged if attempts is None else attempts.unionByName(logged)
        landed_all = landed if landed_all is None else landed_all.unionByName(landed)
    if attempts is None:
        return current_lake(spark, lake_root, base)
    history = acquire.landed_as_history(landed_all)
    payloads = acquire.landed_as_payloads(landed_all)
    return update_lake(spark, lake_root, f"{state_dir}/apply", attempts.select(*schemas.FETCH_ATTEMPTS.fieldNames()),
                       history, payloads, priority, base=base)
