"""What changed: versions of delivered bars, and differences between two states of the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake import MEASURES, schemas

#: Copies of one row that are written out together.
COPY_CHUNK = 100_000


def bar_versions(landed: DataFrame) -> DataFrame:
    """Every version of each bar that a provider has delivered, and when it was current.

    ``landed`` is the output of ``deliveries.landed_bars``.  Per symbol, provider and trading day,
    deliveries are taken in order of landing; one that differs from the one before in a measure
    starts a new version, so a value that returns after a revision is a new version too.
    ``valid_to`` is null for the current version.  Windows hold the deliveries of one day's bar,
    at most one for each request.
    """
    bar = ["symbol", "provider", "day"]
    last = F.max(F.struct("requested_at", "request_id", "pos", *MEASURES)).alias("last")
    delivered = landed.groupBy(*bar, "landed_at").agg(last).select(*bar, "landed_at", F.struct(*[f"last.{m}" for m in MEASURES]).alias("values"))
    by_landing = Window.partitionBy(*bar).orderBy("landed_at")
    revised = ~F.col("values").eqNullSafe(F.lag("values").over(by_landing))
    versions = delivered.withColumn("revised", revised).where("revised")
    return versions.select(
        "symbol", "provider", "day", F.row_number().over(by_landing).alias("version"), "values.*",
        F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(by_landing).alias("valid_to"),
    )


def lake_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row for every occurrence of a lake row that one state has more often than the other.

    ``change`` is ``removed`` or ``added``.  Nulls are equal, and so are NaNs.  Rows are counted in
    both states by one partial aggregation, so copies and unchanged rows cost little, and are
    only multiplied again where the counts differ.
    """
    columns = schemas.LAKE_COLUMNS
    both = before.select(*columns, F.lit(-1).alias("times")).unionByName(after.select(*columns, F.lit(1).alias("times")))
    differing = both.groupBy(*columns).agg(F.sum("times").alias("times")).where("times <> 0")
    change = F.when(F.col("times") < 0, "removed").otherwise("added").alias("change")
    copies = differing.select(change, *columns, F.abs("times").alias("times"))
    chunks = copies.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("times") - 1) / COPY_CHUNK))))
    size = F.least(F.lit(COPY_CHUNK), F.col("times") - F.col("chunk") * COPY_CHUNK).cast("int")
    return chunks.select("change", *columns, F.explode(F.array_repeat(F.lit(0), size)).alias("copy")).drop("copy")
