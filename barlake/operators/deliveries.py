"""Operational views over the landing tables: what was delivered, when, and how often.

These answer questions an update job's operators ask: which bar of each day is the most
recent delivery, how much each feed covered, where the feeds disagree, which requests
failed and why, which deliveries were repeated or landed late, and which requested
symbols match nothing in the universe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake import JSON_PROVIDER, TABULAR_PROVIDER
from barlake.functions import time
from barlake.operators import feeds

DELIVERY_COLUMNS = ["symbol", "provider", "day", "request_id", "timestamp",
                    "open", "high", "low", "close", "volume"]


def landed_bars(attempts: DataFrame, history: DataFrame, payloads: DataFrame,
                status: DataFrame | None = None) -> DataFrame:
    """Bars of both feeds with a timestamp, with trading day, landing time and request time."""
    if status is None:
        status = feeds.materialized_status(attempts, history, payloads)
    tab = feeds.history_bars(attempts, history, status=status, keep=("landed_at",))
    js = feeds.daily_json_bars(attempts, payloads, status=status, keep=("received_at",)) \
        .withColumnRenamed("received_at", "landed_at")
    req = status.select("request_id", "requested_at")
    bars = tab.unionByName(js).where(F.col("timestamp").isNotNull()).join(req, "request_id")
    return bars.withColumn("day", time.trading_day("timestamp"))


def latest_delivery(attempts: DataFrame, history: DataFrame, payloads: DataFrame,
                    status: DataFrame | None = None) -> DataFrame:
    """Per symbol, provider and trading day: the bar landed last across all runs.

    Order: landing time, then later request, then larger request id, then larger line
    position.  A late landing therefore wins over an earlier one even if its request was
    older.  Providers are never mixed.
    """
    return latest_by_day(landed_bars(attempts, history, payloads, status)).select(*DELIVERY_COLUMNS)


ORDERED_DELIVERY = ["symbol", "provider", "day", "landed_at", "requested_at", "request_id", "pos",
                    "timestamp", "open", "high", "low", "close", "volume"]


def latest_by_day(bars: DataFrame) -> DataFrame:
    """Per symbol, provider and day, the bar landed last (then later request, larger id and pos).

    Keeps the ordering columns, so its output can be merged again with newer deliveries.
    """
    best = bars.groupBy("symbol", "provider", "day").agg(
        F.max(F.struct(*ORDERED_DELIVERY[3:])).alias("b"))
    return best.select("symbol", "provider", "day", *[F.col(f"b.{c}").alias(c) for c in ORDERED_DELIVERY[3:]])


def provider_coverage(attempts: DataFrame, history: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per symbol and provider: usable requests, distinct trading days and their span."""
    bars = feeds.delivered_bars(attempts, history, payloads)
    day = time.trading_day("timestamp")
    return bars.groupBy("symbol", "provider").agg(
        F.count_distinct("request_id").alias("requests"),
        F.count_distinct(day).alias("days"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    ).select("symbol", "provider", F.col("requests").cast("long"), F.col("days").cast("long"),
             "first_day", "last_day")


def provider_disagreement(latest: DataFrame) -> DataFrame:
    """Both feeds' closes on days both delivered, and their ratio (exposes split adjustment)."""
    tab = latest.where((F.col("provider") == TABULAR_PROVIDER) & F.col("close").isNotNull()
                       & (F.col("close") != 0)).select("symbol", "day", F.col("close").alias("tab_close"))
    js = latest.where((F.col("provider") == JSON_PROVIDER) & F.col("close").isNotNull()).select(
        "symbol", "day", F.col("close").alias("json_close"))
    return tab.join(js, ["symbol", "day"]).select(
        "symbol", "day", "tab_close", "json_close", (F.col("json_close") / F.col("tab_close")).alias("ratio"))


def restatement_audit(daily: DataFrame, latest: DataFrame, low: float = 0.999, high: float = 1.001) -> DataFrame:
    """Per symbol, the stored closes that the tabular feed now delivers differently.

    ``ratio`` is the delivered close by the stored one; days with a ratio from ``low`` to ``high``
    agree.  A history stored before a 2-for-1 split shows ratios near 0.5 up to the split.
    """
    def closes(bars: DataFrame, name: str) -> DataFrame:
        usable = (F.col("close") > 0) & (F.col("close") < float("inf"))  # NaN is greater than any number
        return bars.where(usable).select("symbol", "day", F.col("close").alias(name))

    both = closes(daily, "stored").join(closes(latest.where(F.col("provider") == TABULAR_PROVIDER), "delivered"), ["symbol", "day"])
    ratio = F.col("delivered") / F.col("stored")
    differing = both.withColumn("ratio", F.when((ratio < low) | (ratio > high), ratio))
    day = F.when(F.col("ratio").isNotNull(), F.col("day"))
    return differing.groupBy("symbol").agg(
        F.count("*").alias("days"), F.count("ratio").alias("differing"), F.min(day).alias("first_day"), F.max(day).alias("last_day"),
        F.min("ratio").alias("min_ratio"), F.max("ratio").alias("max_ratio"),
    )


def corporate_actions(attempts: DataFrame, history: DataFrame) -> DataFrame:
    """Dividends and splits the tabular feed reports, per symbol and trading day."""
    status = feeds.tabular_status(attempts, history)
    ok = feeds.ok_requests(status, TABULAR_PROVIDER).select("request_id", F.col("symbol").alias("req_symbol"))
    lines = feeds.distinct_lines(history).join(ok, "request_id")
    ts = time.parse_utc("date")
    acts = lines.where(ts.isNotNull() & ((F.col("dividends") > 0) | (F.col("stock_splits") > 0)))
    return acts.groupBy(F.col("req_symbol").alias("symbol"), time.trading_day(ts).alias("day")).agg(
        F.coalesce(F.max(F.when(F.col("dividends") > 0, F.col("dividends"))), F.lit(0.0)).alias("dividend"),
        F.coalesce(F.max(F.when(F.col("stock_splits") > 0, F.col("stock_splits"))), F.lit(0.0)).alias("split_ratio"),
    )


def status_breakdown(status: DataFrame) -> DataFrame:
    """Requests per provider, UTC month of the request and outcome."""
    return status.groupBy(
        "provider", time.utc_month_label("requested_at").alias("month"), "status"
    ).agg(F.count_distinct("request_id").cast("long").alias("requests"))


def repeated_deliveries(attempts: DataFrame, history: DataFrame, payloads: DataFrame) -> DataFrame:
    """Landed lines, bodies and request rows stored more than once, with their copy counts."""
    lines = history.groupBy("request_id", "pos").agg(F.count(F.lit(1)).alias("copies")).select(
        F.lit("history_rows").alias("source"), "request_id", "pos", "copies")
    bodies = payloads.groupBy("request_id").agg(F.count(F.lit(1)).alias("copies")).select(
        F.lit("json_payloads").alias("source"), "request_id", F.lit(None).cast("int").alias("pos"), "copies")
    reqs = attempts.groupBy("request_id").agg(F.count(F.lit(1)).alias("copies")).select(
        F.lit("fetch_attempts").alias("source"), "request_id", F.lit(None).cast("int").alias("pos"), "copies")
    return lines.unionByName(bodies).unionByName(reqs).where(F.col("copies") >= 2).select(
        "source", "request_id", F.col("pos").cast("int"), F.col("copies").cast("long"))


def late_rows(attempts: DataFrame, history: DataFrame, payloads: DataFrame) -> DataFrame:
    """Responses that landed after a newer request for the same symbol and provider was made.

    For each landed request A, counts requests B of the same symbol and provider with
    ``A.requested_at < B.requested_at < A.landed_at``.  No pairs are formed: request
    times and landing times are merged into one ordered event list per symbol and
    provider, and a running count of requests gives, at each point, how many requests
    were made before it; the answer is a difference of two such counts.
    """
    req = feeds.distinct_requests(attempts).select("request_id", "symbol", "provider", "requested_at")
    landed = history.groupBy("request_id").agg(F.max("landed_at").alias("landed_at")).unionByName(
        payloads.groupBy("request_id").agg(F.max("received_at").alias("landed_at"))
    ).groupBy("request_id").agg(F.max("landed_at").alias("landed_at"))
    a = req.join(landed, "request_id")
    # kind 0: a landing time (counts requests strictly before it)
    # kind 1: a request (the counted event)
    # kind 2: a request time of A (counts requests at or before it)
    events = req.select("symbol", "provider", F.col("requested_at").alias("t"), F.lit(1).alias("kind"),
                        "request_id").unionByName(
        a.select("symbol", "provider", F.col("landed_at").alias("t"), F.lit(0).alias("kind"), "request_id")
    ).unionByName(
        a.select("symbol", "provider", F.col("requested_at").alias("t"), F.lit(2).alias("kind"), "request_id")
    )
    w = Window.partitionBy("symbol", "provider").orderBy("t", "kind", "request_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = events.withColumn("before", F.sum(F.when(F.col("kind") == 1, 1).otherwise(0)).over(w))
    marks = counted.where(F.col("kind") != 1).groupBy("request_id").agg(
        F.max(F.when(F.col("kind") == 0, F.col("before"))).alias("lt_landing"),
        F.max(F.when(F.col("kind") == 2, F.col("before"))).alias("le_request"),
    )
    out = a.join(marks, "request_id").withColumn(
        "newer_requests", (F.col("lt_landing") - F.col("le_request")).cast("long"))
    return out.where(F.col("newer_requests") > 0).select(
        "request_id", "symbol", "provider", "requested_at", "landed_at", "newer_requests")


ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def unknown_symbols(attempts: DataFrame, tickers: DataFrame) -> DataFrame:
    """Requested symbols matching no universe symbol exactly, with the one they most likely meant.

    The candidate is the universe symbol equal to the text with surrounding white space
    removed and ASCII letters upper-cased.
    """
    req = feeds.distinct_requests(attempts).groupBy("symbol").agg(
        F.count_distinct("request_id").alias("requests"))
    universe = tickers.select("symbol").distinct()
    unknown = req.join(universe, "symbol", "left_anti")
    key = F.translate(F.regexp_replace("symbol", r"^\s+|\s+$", ""), ASCII_LOWER, ASCII_UPPER)
    cands = universe.select(F.col("symbol").alias("candidate"))
    return unknown.withColumn("_key", key).join(
        cands, F.col("_key") == F.col("candidate"), "left"
    ).select("symbol", F.col("requests").cast("long"), "candidate")


def redact_errors(attempts: DataFrame) -> DataFrame:
    """Request failure texts with every ``apikey=`` value replaced by ``***``."""
    from barlake.functions.text import redact_credentials

    return feeds.distinct_requests(attempts).where(F.col("error").isNotNull()).select(
        "request_id", "provider", redact_credentials("error").alias("error"))


def split_adjusted_json_bars(latest: DataFrame, actions: DataFrame) -> DataFrame:
    """The JSON feed's latest bar per symbol and day, restated on the tabular feed's split basis.

    The JSON feed does not adjust for splits, the tabular feed adjusts its whole history.
    A split of ratio r on day s divides every earlier price by r (and multiplies volume by
    r).  Per symbol, split and bar events are merged into one day-ordered list and a
    running sum of log ratios gives, for each bar, the splits on or before its day; the
    bar's factor is the product of the splits after it.  One window per symbol over at
    most one row per trading day plus its splits, so no pairs are formed.
    """
    bars = latest.where(F.col("provider") == JSON_PROVIDER).select(
        "symbol", "day", "request_id", "timestamp", "open", "high", "low", "close", "volume",
        F.lit(1).alias("_kind"), F.lit(0.0).alias("_log"))
    splits = actions.where(F.col("split_ratio") > 0).select(
        "symbol", "day", *[F.lit(None).cast(t).alias(c) for c, t in [
            ("request_id", "long"), ("timestamp", "timestamp"), ("open", "double"), ("high", "double"),
            ("low", "double"), ("close", "double"), ("volume", "long")]],
        F.lit(0).alias("_kind"), F.log(F.col("split_ratio")).alias("_log"))
    events = bars.unionByName(splits)
    upto = Window.partitionBy("symbol").orderBy("day", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("symbol")
    factor = F.exp(F.sum("_log").over(whole) - F.sum("_log").over(upto))
    adjusted = events.withColumn("factor", factor).where(F.col("_kind") == 1)
    return adjusted.select(
        "symbol", "day", "request_id", "timestamp",
        *[(F.col(c) / F.col("factor")).alias(c) for c in ["open", "high", "low", "close"]],
        F.round(F.col("volume") * F.col("factor")).cast("long").alias("volume"),
        "factor",
    )


def provider_latency(attempts: DataFrame, history: DataFrame, payloads: DataFrame,
                     accuracy: int = 10_000) -> DataFrame:
    """Per provider and UTC month of the request: how long landed responses took to land.

    ``delay`` is the request's landing time (last landed line or body) minus its request
    time, in seconds; median and 95th percentile come from a mergeable sketch.
    """
    req = feeds.distinct_requests(attempts).select("request_id", "provider", "requested_at")
    landed = history.groupBy("request_id").agg(F.max("landed_at").alias("landed_at")).unionByName(
        payloads.groupBy("request_id").agg(F.max("received_at").alias("landed_at"))
    ).groupBy("request_id").agg(F.max("landed_at").alias("landed_at"))
    delay = (F.unix_micros("landed_at") - F.unix_micros("requested_at")) / F.lit(1e6)
    return req.join(landed, "request_id").groupBy(
        "provider", time.utc_month_label("requested_at").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("landed"),
        F.percentile_approx(delay, 0.5, accuracy).alias("p50_seconds"),
        F.percentile_approx(delay, 0.95, accuracy).alias("p95_seconds"),
        F.max(delay).alias("max_seconds"),
        F.count_if(delay > F.lit(3600.0)).alias("late_over_an_hour"),
    )
