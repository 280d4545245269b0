"""Validation of delivered series and of the stored lake.

Four checks, in precedence order: null timestamps, duplicate timestamps (two nulls count
as a repeat), out-of-order timestamps in delivered order, and values below zero (the first
offending column in canonical order).  Checks are computed for all series at once as
aggregates with a single exchange on the series key; nothing raises unless the caller
asks for the strict gate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake import MEASURES
from barlake.functions import measures


def _first_negative(flags: dict[str, Column]) -> Column:
    """Name of the first measure (canonical order) whose flag is set, else null."""
    return F.coalesce(*[F.when(flags[c], F.lit(c)) for c in MEASURES])


def _any_negative_row() -> Column:
    out = F.lit(False)
    for c in MEASURES:
        out = out | measures.below_zero(c)
    return out


def _failure(nulls: Column, repeats: Column, disorder: Column, first_negative: Column) -> Column:
    return (
        F.when(nulls > 0, F.lit("null_timestamp"))
        .when(repeats > 0, F.lit("duplicate_timestamp"))
        .when(disorder, F.lit("out_of_order"))
        .when(first_negative.isNotNull(), F.concat(F.lit("negative_"), first_negative))
    )


def series_checks(bars: DataFrame, key: list[str], order: list[Column], position: str,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """All four checks per series ``key``; lines are taken in ``order``.

    Returns, per key: ``nulls``, ``repeats``, ``first_bad_position`` (least ``position``
    of a line out of order, null if none), ``first_negative`` and ``negative_bars``.
    A line is out of order when its timestamp is null, or when it is earlier than the
    line just before it and that one is not null.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    prev = F.lag("timestamp").over(w)
    lined = bars.withColumn(
        "_bad_order",
        F.col("timestamp").isNull() | (prev.isNotNull() & (F.col("timestamp") < prev)),
    )
    per_instant = lined.groupBy(*key, "timestamp").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.first(c).alias(c) for c in carry],
        F.min(F.when(F.col("_bad_order"), F.col(position))).alias("bad_pos"),
        *[F.max(measures.below_zero(c)).alias(f"neg_{c}") for c in MEASURES],
        F.count_if(_any_negative_row()).alias("neg_rows"),
    )
    agg = per_instant.groupBy(*key).agg(
        *[F.first(c).alias(c) for c in carry],
        F.sum(F.when(F.col("timestamp").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("timestamp").isNotNull(), F.col("n") - 1).otherwise(0)).alias("dup_values"),
        F.min("bad_pos").alias("first_bad_position"),
        *[F.max(f"neg_{c}").alias(f"neg_{c}") for c in MEASURES],
        F.sum("neg_rows").alias("negative_bars"),
    )
    nulls = F.col("nulls").cast("long")
    repeats = (F.col("dup_values") + F.when(nulls >= 2, nulls - 1).otherwise(0)).cast("long")
    first_negative = _first_negative({c: F.col(f"neg_{c}") for c in MEASURES})
    return agg.select(
        *key, *carry,
        nulls.alias("nulls"),
        repeats.alias("repeats"),
        F.col("first_bad_position"),
        first_negative.alias("first_negative"),
        F.col("negative_bars").cast("long").alias("negative_bars"),
    )


def request_checks(history_bars: DataFrame) -> DataFrame:
    """Checks per delivered tabular request, lines taken in delivered order (``pos``)."""
    return series_checks(history_bars, ["request_id"], [F.col("pos").asc()], "pos", carry=("symbol",))


def null_timestamps(history_bars: DataFrame) -> DataFrame:
    """Per request: bars whose timestamp is missing.  Missing calendar days are not looked for."""
    c = request_checks(history_bars)
    return c.select("request_id", "symbol", "nulls", (F.col("nulls") == 0).alias("passed"))


def duplicate_timestamps(history_bars: DataFrame) -> DataFrame:
    """Per request: bars whose instant repeats an earlier bar's, whatever the prices."""
    c = request_checks(history_bars)
    return c.select("request_id", "symbol", "repeats", (F.col("repeats") == 0).alias("passed"))


def out_of_order(history_bars: DataFrame) -> DataFrame:
    """Per request: least delivered position of a line out of time order."""
    c = request_checks(history_bars)
    return c.select("request_id", "symbol", F.col("first_bad_position").cast("int").alias("first_bad_pos"),
                    F.col("first_bad_position").isNull().alias("passed"))


def negative_values(history_bars: DataFrame) -> DataFrame:
    """Per request: first column (canonical order) with a value below zero, and bars affected."""
    c = request_checks(history_bars)
    return c.select("request_id", "symbol", "first_negative", "negative_bars")


def validation_report(history_bars: DataFrame) -> DataFrame:
    """All four checks per request and the first failure, as a strict validator would raise it."""
    c = request_checks(history_bars)
    failure = _failure(F.col("nulls"), F.col("repeats"), F.col("first_bad_position").isNotNull(),
                       F.col("first_negative"))
    return c.select(
        "request_id", "symbol", "nulls", "repeats",
        F.col("first_bad_position").cast("int").alias("first_bad_pos"),
        "first_negative",
        failure.alias("first_failure"),
        failure.isNull().alias("passed"),
    )


class ValidationError(Exception):
    """Raised by the strict gate when a delivered series fails validation."""


def strict_gate(history_bars: DataFrame) -> DataFrame:
    """Pass ``history_bars`` through unchanged only when every request validates.

    Runs one aggregate; on failure raises ``ValidationError`` naming the failing request
    with the smallest id and its first failure.  Nothing is written either way.
    """
    report = validation_report(history_bars)
    worst = report.where(~F.col("passed")).agg(
        F.min(F.struct("request_id", "first_failure")).alias("w")).collect()[0]["w"]
    if worst is not None:
        raise ValidationError(
            f"request {worst['request_id']} failed validation: {worst['first_failure']}")
    return history_bars


def series_verdicts(fetched: DataFrame, key=("run_id", "symbol"), order: str = "seq") -> DataFrame:
    """Every fetched row with its series' ``first_failure`` (null when the series passes).

    Series are checked in ``order``.  In time order equal instants are neighbours, so one
    lag over the series gives nulls, repeats and disorder together; series-wide results
    come from unbounded windows on the same partitioning.  A fetched series is one
    response, so a window partition never holds more than one response.
    """
    w = Window.partitionBy(*key).orderBy(order)
    whole = Window.partitionBy(*key)
    ts = F.col("timestamp")
    prev = F.lag("timestamp").over(w)
    lined = fetched.withColumns({
        "_null": ts.isNull().cast("int"),
        "_dup": F.coalesce(ts == prev, F.lit(False)).cast("int"),
        "_disorder": (ts.isNull() | (prev.isNotNull() & (ts < prev))).cast("int"),
    })
    nulls = F.sum("_null").over(whole)
    repeats = F.sum("_dup").over(whole) + F.when(nulls >= 2, nulls - 1).otherwise(0)
    disorder = F.max("_disorder").over(whole) > 0
    first_negative = _first_negative({c: F.max(measures.below_zero(c)).over(whole) for c in MEASURES})
    verdicts = lined.withColumn("first_failure", _failure(nulls, repeats, disorder, first_negative))
    return verdicts.select(*fetched.columns, "first_failure")


def quarantine_failed(fetched: DataFrame) -> DataFrame:
    """Every row of each failing fetched series, whole, with its first failure."""
    return series_verdicts(fetched).where(F.col("first_failure").isNotNull())


def passing_series(fetched: DataFrame) -> DataFrame:
    """The write batch: every row of each fetched series that passes validation."""
    return series_verdicts(fetched).where(F.col("first_failure").isNull()).drop("first_failure")


def validate_lake(lake: DataFrame) -> DataFrame:
    """The four checks per stored symbol, rows taken in ascending timestamp.

    In timestamp order a series can be out of order only through nulls, which the null
    check already reports, so the order check needs no window here: the whole job is
    two partial aggregations (per symbol and instant, then per symbol).
    """
    per_instant = lake.groupBy("symbol", "timestamp").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.max(measures.below_zero(c)).alias(f"neg_{c}") for c in MEASURES],
    )
    agg = per_instant.groupBy("symbol").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("timestamp").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("timestamp").isNotNull(), F.col("n") - 1).otherwise(0)).alias("dup_values"),
        *[F.max(f"neg_{c}").alias(f"neg_{c}") for c in MEASURES],
    )
    nulls = F.col("nulls")
    repeats = F.col("dup_values") + F.when(nulls >= 2, nulls - 1).otherwise(0)
    first_negative = _first_negative({c: F.col(f"neg_{c}") for c in MEASURES})
    failure = _failure(nulls, repeats, nulls > 0, first_negative)
    return agg.select("symbol", F.col("rows").cast("long").alias("rows"),
                      failure.alias("first_failure"), failure.isNull().alias("passed"))


def bar_sanity(lake: DataFrame) -> DataFrame:
    """Stored bars whose prices contradict each other (a check the validator does not make).

    A bar is bad when high < low, open or close lies outside [low, high], or any price is
    NaN or infinite; comparisons with a null price are skipped and signs are not checked.
    """
    o, h, lo, c = (F.col(x) for x in ["open", "high", "low", "close"])

    def outside(x):
        return F.coalesce((x < lo) | (x > h), F.lit(False))

    def non_finite(x):
        return F.coalesce(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(False))

    # NaN compares greater than every number in Spark, so range checks only run on finite prices.
    finite = ~(non_finite(o) | non_finite(h) | non_finite(lo) | non_finite(c))
    bad = (
        non_finite(o) | non_finite(h) | non_finite(lo) | non_finite(c)
        | (finite & (F.coalesce(h < lo, F.lit(False)) | outside(o) | outside(c)))
    )
    return lake.where(bad).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bad_rows"),
        F.min("timestamp").alias("first_bad"),
    ).select("symbol", F.col("bad_rows").cast("long"), "first_bad")
