"""Provider selection: which provider's series each run and symbol gets.

The per-symbol provider loop of a single-machine fetcher becomes set operations once
symbols are rows: every request's outcome is a ``response_status`` row, the latest request
of each provider per ``(run_id, symbol)`` decides that provider's outcome, and the winner
is the ``ok`` provider of lowest rank.  Bars are never blended across providers or
requests: the output is always the whole series of one request.

The provider priority list is configuration (a handful of rows).  It is read once to
the driver and used as literal values, which keeps every join
an equi-join and lets the driver loop over providers (never over symbols or rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import time
from barlake.operators import feeds
from barlake.session import cut_lineage

BAR_COLUMNS = ["run_id", "symbol", "provider", "request_id", "timestamp",
               "open", "high", "low", "close", "volume", "seq"]


def priority_list(priority: DataFrame) -> list[tuple[str, int]]:
    """The configured providers in ascending rank, read to the driver: the caller's configuration."""
    rows = priority.select("provider", "rank").distinct().collect()
    rows = [r for r in rows if r["provider"] is not None and r["rank"] is not None]
    return sorted(((r["provider"], int(r["rank"])) for r in rows), key=lambda x: (x[1], x[0]))


def rank_column(providers: list[tuple[str, int]], provider_col: str = "provider"):
    """``rank`` of a provider name as a literal CASE expression (null when not configured)."""
    expr = F.lit(None).cast("int")
    for name, rank in reversed(providers):
        expr = F.when(F.col(provider_col) == F.lit(name), F.lit(rank)).otherwise(expr)
    return expr


def provider_rows(providers: list[tuple[str, int]]):
    """An array of ``(provider, rank)`` structs, exploded to give one row per provider."""
    return F.array(*[F.struct(F.lit(p).alias("provider"), F.lit(r).alias("rank")) for p, r in providers])


def latest_outcomes(status: DataFrame) -> DataFrame:
    """Per ``(run_id, symbol, provider)``: the latest request (by requested_at, then request_id)
    and its status, plus the number of distinct requests made."""
    return status.groupBy("run_id", "symbol", "provider").agg(
        F.max(F.struct("requested_at", "request_id", "status")).alias("latest"),
        F.count_distinct("request_id").alias("requests"),
    ).select(
        "run_id", "symbol", "provider",
        F.col("latest.request_id").alias("request_id"),
        F.col("latest.status").alias("status"),
        "requests",
    )


def winners(status: DataFrame, providers: list[tuple[str, int]]) -> DataFrame:
    """Per ``(run_id, symbol)``: the lowest-ranked configured provider whose latest request is ok."""
    latest = latest_outcomes(status).withColumn("rank", rank_column(providers))
    ok = latest.where((F.col("status") == "ok") & F.col("rank").isNotNull())
    return ok.groupBy("run_id", "symbol").agg(
        F.min(F.struct("rank", "provider", "request_id")).alias("w")
    ).select(
        "run_id", "symbol",
        F.col("w.provider").alias("provider"),
        F.col("w.rank").alias("rank"),
        F.col("w.request_id").alias("request_id"),
    )


def request_outcomes(attempts: DataFrame, history: DataFrame, payloads: DataFrame) -> DataFrame:
    """``response_status`` of every request, landed once (see ``feeds.materialized_status``)."""
    return feeds.materialized_status(attempts, history, payloads)


def provider_fallback(attempts: DataFrame, history: DataFrame, payloads: DataFrame,
                      priority: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """The entire series of each run and symbol's winning provider, never mixing providers.

    Quality does not affect the choice: a winner with gaps or negative prices still wins.
    No date range is applied.
    """
    providers = priority_list(priority)
    if status is None:
        status = request_outcomes(attempts, history, payloads)
    win = winners(status, providers).select("run_id", "request_id")
    bars = feeds.delivered_bars(attempts, history, payloads, status=status)
    return bars.join(win, "request_id").select(*BAR_COLUMNS)


def fetch_bars(attempts: DataFrame, history: DataFrame, payloads: DataFrame,
               priority: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """As ``provider_fallback`` but each request's bars are first cut to its date range.

    A provider succeeds for a ``(run_id, symbol)`` when its latest request there is ok and
    keeps at least one bar after the range; the winner is the successful provider of
    lowest rank.  ``seq`` is renumbered from 0 by ascending timestamp (nulls last, ties by
    line position or day).

    Candidate bars of a ``(run_id, symbol)`` (one latest request per provider) are
    bounded by a few responses, so the winner is picked and the series numbered by two
    windows over the same ``(run_id, symbol)`` partitioning: one shuffle, no join back.
    """
    providers = priority_list(priority)
    if status is None:
        status = request_outcomes(attempts, history, payloads)
    latest = latest_outcomes(status).withColumn("rank", rank_column(providers))
    candidates = latest.where((F.col("status") == "ok") & F.col("rank").isNotNull()).select(
        "run_id", "request_id", "rank")
    # Each feed is joined by itself, as tabular lines are clustered by request already.
    delivered = [
        feeds.history_bars(attempts, history, status=status, numbered=False),
        feeds.daily_json_bars(attempts, payloads, status=status),
    ]
    tabular, daily = (feeds.date_range(bars.join(candidates, "request_id"), attempts) for bars in delivered)
    kept = tabular.unionByName(daily)
    series = Window.partitionBy("run_id", "symbol")
    best = F.min(F.struct("rank", "request_id")).over(series)["request_id"]
    chosen = kept.withColumn("_best", best).where(F.col("request_id") == F.col("_best"))
    tie = F.coalesce(F.col("pos").cast("long"), F.unix_date(time.trading_day("timestamp")).cast("long"))
    order = series.orderBy(F.col("timestamp").asc_nulls_last(), tie.asc_nulls_last())
    return chosen.withColumn("seq", (F.row_number().over(order) - 1).cast("long")).select(*BAR_COLUMNS)


def attempt_log(attempts: DataFrame, history: DataFrame, payloads: DataFrame,
                priority: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Each provider attempted per run and symbol, in priority order up to the winner.

    Providers ranked after the winner were not attempted and are not listed; with no
    winner every configured provider is listed.  ``status`` is the latest request's
    outcome or ``not_attempted``; ``requests`` counts that provider's distinct requests.
    """
    providers = priority_list(priority)
    if status is None:
        status = request_outcomes(attempts, history, payloads)
    latest = latest_outcomes(status)
    win = winners(status, providers).select("run_id", "symbol", F.col("rank").alias("win_rank"))
    pairs = feeds.distinct_requests(attempts).select("run_id", "symbol").distinct()
    grid = pairs.select("run_id", "symbol", F.explode(provider_rows(providers)).alias("p")).select(
        "run_id", "symbol", F.col("p.provider").alias("provider"), F.col("p.rank").alias("rank"))
    out = grid.join(win, ["run_id", "symbol"], "left").where(
        F.col("win_rank").isNull() | (F.col("rank") <= F.col("win_rank"))
    ).join(latest, ["run_id", "symbol", "provider"], "left")
    return out.select(
        "run_id", "symbol", "provider", F.col("rank").cast("int").alias("rank"),
        F.coalesce(F.col("status"), F.lit("not_attempted")).alias("status"),
        F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests"),
    )


def unresolved_symbols(attempts: DataFrame, history: DataFrame, payloads: DataFrame,
                       priority: DataFrame) -> DataFrame:
    """Symbols of each run for which every provider failed, with how many were tried."""
    providers = priority_list(priority)
    status = request_outcomes(attempts, history, payloads)
    win = winners(status, providers).select("run_id", "symbol")
    tried = feeds.distinct_requests(attempts).groupBy("run_id", "symbol").agg(
        F.count_distinct("provider").alias("providers_tried"))
    return tried.join(win, ["run_id", "symbol"], "left_anti").select(
        "run_id", "symbol", F.col("providers_tried").cast("long"))


def fallback_rounds(attempts: DataFrame, history: DataFrame, payloads: DataFrame,
                    priority: DataFrame, materialize=None) -> DataFrame:
    """Resolve providers in rounds: round k asks only pairs that rounds before left open.

    The driver loops over providers (a configuration-sized list); each round is a
    set-based job over all open ``(run_id, symbol)`` pairs.  ``materialize`` lands each
    round's open set before the next round starts (default: a reliable checkpoint).
    """
    materialize = materialize or cut_lineage
    providers = priority_list(priority)
    status = request_outcomes(attempts, history, payloads)
    latest = latest_outcomes(status)
    open_pairs = materialize(feeds.distinct_requests(attempts).select("run_id", "symbol").distinct())
    resolved = []
    for k, (name, _rank) in enumerate(providers, start=1):
        ok = latest.where((F.col("provider") == name) & (F.col("status") == "ok")).select("run_id", "symbol")
        hit = open_pairs.join(ok, ["run_id", "symbol"], "left_semi")
        resolved.append(hit.select("run_id", "symbol", F.lit(k).alias("round"),
                                   F.lit(name).alias("provider"), F.lit(k).alias("asked")))
        open_pairs = materialize(open_pairs.join(ok, ["run_id", "symbol"], "left_anti"))
    rest = open_pairs.select("run_id", "symbol", F.lit(None).cast("int").alias("round"),
                             F.lit(None).cast("string").alias("provider"),
                             F.lit(len(providers)).alias("asked"))
    out = rest
    for r in resolved:
        out = out.unionByName(r)
    return out.select("run_id", "symbol", F.col("round").cast("int"), "provider", F.col("asked").cast("int"))
