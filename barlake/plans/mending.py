"""Jobs that rewrite chosen parts of the lake: refill a period, mend histories, move them to another symbol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import MEASURES, TABULAR_PROVIDER, schemas
from barlake.functions import measures, time
from barlake.operators import changes, quality
from barlake.plans.update import current_lake
from barlake.session import cut_lineage
from barlake.sources import lake as lake_io


def swap_rows(spark: SparkSession, lake_root: str, before: DataFrame, after: DataFrame) -> None:
    """Make partitions that hold exactly ``before`` hold ``after``, writing only those that differ."""
    before, after = cut_lineage(before), cut_lineage(after)
    differing = cut_lineage(changes.lake_changes(before, after).select(*lake_io.LAKE_KEYS).distinct())
    rows = after.join(differing, lake_io.LAKE_KEYS, "left_semi")
    gone = differing.join(after, lake_io.LAKE_KEYS, "left_anti")
    lake_io.write_partitions(rows, lake_root, emptied=lake_io.emptied(gone))


def period_bars(latest: DataFrame, priority: DataFrame, start: str, end: str) -> DataFrame:
    """Delivered bars of trading days in ``[start, end)``, for each symbol from one provider.

    It is the first in ``priority`` that has any.  Each row carries ``first_negative``, the first
    column in which one of the symbol's bars is below zero; such symbols shouldn't be stored.
    """
    period = latest.where((F.col("day") >= F.lit(start).cast("date")) & (F.col("day") < F.lit(end).cast("date"))).join(priority, "provider")
    first = period.groupBy("symbol").agg(F.min(F.struct("rank", "provider")).alias("first"))
    bars = period.join(first, "symbol").where(F.col("provider") == F.col("first.provider"))
    negative = F.coalesce(*[F.when(F.max(measures.below_zero(c)), F.lit(c)) for c in MEASURES])
    return bars.join(bars.groupBy("symbol").agg(negative.alias("first_negative")), "symbol").select(*latest.columns, "first_negative")


def backfill_period(spark: SparkSession, lake_root: str, latest: DataFrame, priority: DataFrame, start: str, end: str,
                    base: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Refill trading days in ``[start, end)`` of the lake from ``latest``, the output of ``latest_delivery``.

    Where a symbol has a new bar for a day, it replaces all stored rows of that day, in whatever
    partition they are; all other rows stay as stored.  Returns the lake and the symbols that were
    left out, with their ``first_negative`` column.  Partitions that don't change aren't written, so
    a second backfill with the same answers writes nothing.  ``base`` is as in ``update_lake``.
    """
    bars = cut_lineage(period_bars(latest, priority, start, end))
    skipped = bars.where("first_negative IS NOT NULL").select("symbol", "first_negative").distinct()
    new = lake_io.partition_keys(bars.where("first_negative IS NULL")).select(*schemas.LAKE_COLUMNS)
    day = time.trading_day("timestamp").alias("day")
    lake, days = current_lake(spark, lake_root, base), new.select("symbol", day)
    held = lake.select("*", day).join(days, ["symbol", "day"], "left_semi")
    touched = held.select(*lake_io.LAKE_KEYS).unionByName(new.select(*lake_io.LAKE_KEYS)).distinct()
    before = cut_lineage(lake.join(touched, lake_io.LAKE_KEYS, "left_semi").select(*schemas.LAKE_COLUMNS))
    kept = before.select("*", day).join(days, ["symbol", "day"], "left_anti").drop("day")
    swap_rows(spark, lake_root, before, kept.unionByName(new))
    return current_lake(spark, lake_root, base), skipped


def _sound() -> Column:
    """Whether no measure of a bar is below zero."""
    return ~F.greatest(*[measures.below_zero(c) for c in MEASURES])


def _ranked(column: str, number: bool) -> Column:
    """A value for comparisons in which null comes first, then NaN, then numbers."""
    kind = F.when(F.col(column).isNull(), 0).when(F.isnan(column) if number else F.lit(False), 1).otherwise(2)
    return F.struct(kind.alias("kind"), F.col(column).alias("value")).alias(column)


def repair_lake(spark: SparkSession, lake_root: str, latest: DataFrame, base: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mend every stored history that fails validation, so that the whole lake passes.

    A failing symbol keeps one row for each of its trading days: the last of the stored rows without
    a negative value, else the tabular provider's row in ``latest`` (the output of
    ``latest_delivery``), else none.  Returns the lake, the rows taken out with the reason
    (``negative`` or ``repeated``), and the days left without a row.  Other symbols aren't written,
    and a second repair writes nothing.  ``base`` is as in ``update_lake``.
    """
    lake = current_lake(spark, lake_root, base)
    failing = cut_lineage(quality.validate_lake(lake).where("NOT passed").select("symbol"))
    before = cut_lineage(lake.join(failing, "symbol", "left_semi").select(*schemas.LAKE_COLUMNS))
    day = time.trading_day("timestamp").alias("day")
    order = F.struct("timestamp", *[_ranked(c, c != "volume") for c in ("close", "volume", "open", "high", "low")])
    best = before.groupBy("symbol", day).agg(F.max(F.when(_sound(), order)).alias("best"))
    own = best.select("symbol", "day", "best.timestamp", *[F.col(f"best.{c}.value").alias(c) for c in MEASURES])
    usable = latest.where((F.col("provider") == TABULAR_PROVIDER) & _sound()).select("symbol", "day", *schemas.BAR_COLUMNS[1:])
    delivered = own.where("timestamp IS NULL").select("symbol", "day").join(usable, ["symbol", "day"], "left")
    rows = cut_lineage(own.where("timestamp IS NOT NULL").unionByName(delivered))
    after = lake_io.partition_keys(rows.where("timestamp IS NOT NULL")).select(*schemas.LAKE_COLUMNS)
    swap_rows(spark, lake_root, before, after)
    reason = F.when(_sound(), "repeated").otherwise("negative").alias("reason")
    filed = lake_io.partition_keys(before)
    removed = changes.lake_changes(filed, after).where("change = 'removed'").select(*schemas.LAKE_COLUMNS, reason)
    return current_lake(spark, lake_root, base), removed, rows.where("timestamp IS NULL").select("symbol", "day")


def rename_symbols(spark: SparkSession, lake_root: str, names: DataFrame, base: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Move stored histories from the symbols ``old`` of ``names`` to ``new``, merging them with what is stored there.

    On a trading day for which the new symbol has rows, they stay and the old symbol's are dropped;
    of several old symbols with one new one, the first in code point order counts.  Returns the lake
    and the dropped rows under their old symbols.  Partitions of other symbols aren't written.  Histories
    are emptied only after all their rows stand under the new symbol, so a job that stopped can be
    called again.  ``base`` is as in ``update_lake``.
    """
    names = cut_lineage(names.select("old", "new"))
    twice = names.groupBy("old").count().where("count > 1").select("old")
    if twice.unionByName(names.join(names.select(F.col("new").alias("old")), "old", "left_semi").select("old")).head(1):
        raise ValueError("an old symbol may occur only once, and never as a new one")
    lake, day = current_lake(spark, lake_root, base), time.trading_day("timestamp").alias("day")
    old = cut_lineage(lake.join(names.withColumnRenamed("old", "symbol"), "symbol").select(*schemas.LAKE_COLUMNS, "new", day))
    own = lake.join(old.select(F.col("new").alias("symbol")).distinct(), "symbol", "left_semi").select(*schemas.LAKE_COLUMNS)
    free = old.join(own.select(F.col("symbol").alias("new"), day).distinct(), ["new", "day"], "left_anti")
    chosen = cut_lineage(free.groupBy("new", "day").agg(F.min("symbol").alias("symbol")))
    moved = old.join(chosen, ["new", "day", "symbol"], "left_semi").withColumn("symbol", F.col("new"))
    moved = cut_lineage(lake_io.partition_keys(moved).select(*schemas.LAKE_COLUMNS))
    beside = own.join(moved.select(*lake_io.LAKE_KEYS).distinct(), lake_io.LAKE_KEYS, "left_semi").select(*schemas.LAKE_COLUMNS)
    lake_io.write_partitions(cut_lineage(beside.unionByName(moved)), lake_root)
    lake_io.write_partitions(old.where("false"), lake_root, emptied=lake_io.emptied(old.select(*lake_io.LAKE_KEYS).distinct()))
    dropped = old.join(chosen, ["new", "day", "symbol"], "left_anti").select(*schemas.LAKE_COLUMNS)
    return current_lake(spark, lake_root, base), dropped
