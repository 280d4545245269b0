"""The bar lake: Parquet partitioned by ``symbol``, ``year`` and ``month``.

Layout: ``<root>/symbol=S/year=YYYY/month=MM/*.parquet``, one time-ordered file per
partition, timestamps stored as microsecond UTC instants.  ``year`` and ``month`` are the
UTC year and zero-padded month of the bar's instant.

Writes to an existing lake use dynamic partition overwrite, so a write replaces exactly the partitions
it has rows for: other symbols and months are untouched on disk and an empty batch
changes nothing.  Reads always use the explicit lake schema, so partition values keep
their stored text (``004217`` stays text, ``01`` keeps its zero) and a partition filter
on the range prunes months outside it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake import schemas
from barlake.functions import time
from barlake.session import cut_lineage, few_listing_tasks, is_local, path_exists, prepare_parquet_writes
from barlake.sources import local_files

LAKE_KEYS = ["symbol", "year", "month"]
#: The table, beside the partitions, of those that hold bars of other months.
MISFILED = "_misfiled"
#: On file systems mounted as local ones, Hadoop writes a checksum file beside each file, which for small
#: files takes longer than the file itself.  Parquet's pages have checksums of their own.
PLAIN_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def partition_keys(bars: DataFrame) -> DataFrame:
    """``bars`` with ``year`` and ``month`` recomputed from the UTC instant."""
    return bars.withColumns({"year": time.utc_year("timestamp"), "month": time.utc_month("timestamp")})


def _refuse_null_keys(bars: DataFrame, keys: list[str]) -> DataFrame:
    """Fail the write job on a row with a null timestamp or partition key (checked in-stream)."""
    bad = F.col("timestamp").isNull()
    for k in keys:
        bad = bad | F.col(k).isNull()
    return bars.withColumn(
        "timestamp",
        F.when(bad, F.raise_error(F.lit("lake rows need a timestamp and partition keys"))
               .cast("timestamp")).otherwise(F.col("timestamp")),
    )


def emptied(partitions: DataFrame) -> DataFrame:
    """A row without timestamp for each of ``partitions``, which stands for a partition without bars.

    Replacing a partition needs a row; readers of the lake leave these out.
    """
    return partitions.select(*[F.col(f.name) if f.name in LAKE_KEYS else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.LAKE.fields])


def write_partitions(bars: DataFrame, root: str, keys: list[str] | None = None,
                     write_tasks: int | None = None, emptied: DataFrame | None = None) -> None:
    """Write ``bars`` (already carrying its partition columns) replacing only the partitions present.

    Rows are dealt to tasks by ranges of the partition keys, so that each partition is written by
    one task as one file, sorted by timestamp, and a symbol's folders are mostly made and moved
    together.  ``emptied`` names partitions that have no bars any more (see the function ``emptied``).
    """
    keys = keys or LAKE_KEYS
    prepare_parquet_writes(bars.sparkSession)
    cols = schemas.BAR_COLUMNS + [k for k in keys if k not in schemas.BAR_COLUMNS]
    out = _refuse_null_keys(bars.select(*cols), keys)
    if emptied is not None:
        out = out.unionByName(emptied.select(*cols))
    _write_ranges(out, root, keys, keys, write_tasks)


def _write_ranges(rows: DataFrame, root: str, keys: list[str], order: list[str], write_tasks: int | None = None) -> None:
    """Write ``rows`` as partitions by ``keys``, dealt to tasks by ranges of ``order`` and sorted by it and timestamp."""
    spark = rows.sparkSession
    # An explicit count keeps adaptive execution from folding the write into a few tasks:
    # every write task opens one file per partition it holds, so writers must stay parallel.
    tasks = write_tasks or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                               spark.sparkContext.defaultParallelism)

    def dealt(some: DataFrame) -> DataFrame:
        return some.repartitionByRange(tasks, *[F.col(k) for k in order]).sortWithinPartitions(*order, "timestamp")

    def replace(some: DataFrame) -> None:
        writer = dealt(some).write.options(**PLAIN_FILES).partitionBy(*keys)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(root)

    exists = path_exists(spark, root)
    if order == keys and is_local(spark, root):
        foreign = cut_lineage(local_files.foreign_partitions(rows.select(*keys).distinct(), root)) if exists else None
        if foreign is None or not foreign.head(1):
            local_files.put_partitions(dealt(rows), root, keys)
        else:
            local_files.put_partitions(dealt(rows.join(foreign, keys, "left_anti").select(*rows.columns)), root, keys,
                                       before=lambda: replace(rows.join(foreign, keys, "left_semi").select(*rows.columns)))
    elif exists:
        replace(rows)
    else:  # nothing to replace, so whole folders can be moved into place instead of one partition after another
        dealt(rows).write.options(**PLAIN_FILES).partitionBy(*keys).mode("append").parquet(root)


def _month_of(timestamp: str):
    return F.year(time.utc_date(timestamp)) * 12 + F.month(time.utc_date(timestamp)) - 1


def record_misfiled(rows: DataFrame, root: str) -> None:
    """Note the partitions of ``rows`` that hold bars of other months, for ``read_lake``.

    To be called before the rows are written, so that a stop between the two can't hide a bar.
    Entries are only added: one that no longer holds costs a look at its partition, nothing else.
    """
    index = f"{root}/{MISFILED}"
    filed = F.coalesce(_month_number("year", "month") == _month_of("timestamp"), F.lit(False))
    spans = rows.where(~filed & F.col("timestamp").isNotNull()).groupBy(*LAKE_KEYS).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    spans.write.mode("append").parquet(index)


def write_lake(bars: DataFrame, root: str) -> None:
    """Write bars to the lake with partition keys from their UTC instants.

    Every column is cast to the lake's type first, timestamps given as text are read as
    dates of the feeds are, and a value that can't be cast fails the write.
    """
    kinds = {f.name: f.dataType for f in schemas.LAKE.fields}
    given = dict(bars.dtypes)
    columns = [
        time.parse_utc(c).alias(c) if c == "timestamp" and given[c] == "string" else F.col(c).cast(kinds[c]).alias(c)
        for c in schemas.BAR_COLUMNS
    ]
    write_partitions(partition_keys(bars.select(*columns)), root)


def store_as_is(lake_rows: DataFrame, root: str, by_month: bool = False) -> None:
    """Write lake rows under the partition strings they already carry (an existing lake's copy).

    ``read_lake`` can then prune by month, whatever the strings say.  With ``by_month`` the copy has
    folders for years and months only, and symbols are sorted within: the number of files then doesn't
    grow with the symbols.  Such a copy is for reading, as a single symbol's month can't be replaced.
    """
    record_misfiled(lake_rows, root)
    rows = lake_rows.select(*schemas.LAKE_COLUMNS)
    if by_month:
        prepare_parquet_writes(rows.sparkSession)
        _write_ranges(_refuse_null_keys(rows, LAKE_KEYS), root, ["year", "month"], ["year", "month", "symbol"])
    else:
        write_partitions(rows, root)


def _month_number(year, month):
    """``year * 12 + month - 1`` from stored strings, tolerating float-formatted text."""
    y = F.col(year).try_cast("double").cast("int")
    m = F.col(month).try_cast("double").cast("int")
    return y * 12 + m - 1


def read_lake(spark: SparkSession, root: str, symbols: list[str] | None = None,
              start: str | None = None, end: str | None = None, margin_months: int | None = None,
              nanosecond_files: bool = False) -> DataFrame:
    """Read the lake (or a flat copy of it) for ``symbols`` and instants in ``[start, end)``.

    The symbol filter prunes partitions before any file is opened, and the timestamp filter is
    pushed to the Parquet reader.  If the lake's writer has kept a table of misfiled bars (see
    ``store_as_is``), only the months of the range are opened, and others that hold bars of it.
    Without that table every month is, so rows are found whatever month they are filed under, unless
    ``margin_months`` says how far from its own month a row may be filed.

    ``nanosecond_files`` reads a lake whose files store ``timestamp`` as nanoseconds since
    the epoch (as pandas writes it): the column is read as an integer and converted to a
    microsecond instant.
    """
    if nanosecond_files:
        fields = [T.StructField("timestamp", T.LongType()) if f.name == "timestamp" else f for f in schemas.LAKE.fields]
        raw = spark.read.schema(T.StructType(fields)).parquet(root)
        df = raw.withColumn("timestamp", F.timestamp_micros(F.floor(F.col("timestamp") / 1000).cast("long")))
        df = df.select(*schemas.LAKE_COLUMNS)
    else:  # Spark's reader, as it prunes partitions
        df = _table(spark, root, schemas.LAKE).select(*schemas.LAKE_COLUMNS).where("timestamp IS NOT NULL")
    if symbols is not None:
        df = df.where(F.col("symbol").isin(list(symbols)))
    low, high = (None if t is None else _utc_instant(t) for t in (start, end))
    if low is not None:
        df = df.where(F.col("timestamp") >= F.lit(low))
    if high is not None:
        df = df.where(F.col("timestamp") < F.lit(high))
    index = f"{root}/{MISFILED}"
    indexed = (low is not None or high is not None) and path_exists(spark, index)
    if not indexed and margin_months is None:
        return df
    margin = 0 if indexed else margin_months
    month, inside = _month_number("year", "month"), F.lit(True)
    if low is not None:
        inside &= month >= low.year * 12 + low.month - 1 - margin
    if high is not None:
        inside &= month <= high.year * 12 + high.month - 1 + margin
    if not indexed:
        return df.where(F.coalesce(inside, F.lit(True)))
    inside = F.coalesce(inside, F.lit(False))
    spans = spark.read.schema("symbol string, year string, month string, first timestamp, last timestamp").parquet(index)
    if low is not None:
        spans = spans.where(F.col("last") >= F.lit(low))
    if high is not None:
        spans = spans.where(F.col("first") < F.lit(high))
    elsewhere = spans.where(~inside).select(*LAKE_KEYS).distinct()
    if not elsewhere.head(1):
        return df.where(inside)
    # The join prunes partitions too, while it runs.
    return df.where(inside).unionByName(df.where(~inside).join(elsewhere, LAKE_KEYS, "left_semi").select(*df.columns))


def _utc_instant(text: str) -> datetime:
    """An ISO instant (naive text is UTC) as an aware UTC datetime."""
    t = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return t.astimezone(timezone.utc)


def replace_partitions(batch: DataFrame, root: str) -> None:
    """Write a batch into an existing lake: each touched month is replaced whole.

    Partitions are compared exactly as stored, so a month stored under another spelling
    (``2024.0``) is a different partition and stays.  Writing the same batch twice gives
    the same lake; an empty batch changes nothing.
    """
    write_lake(batch, root)


def compact_lake(lake_rows: DataFrame, root: str) -> None:
    """Rewrite lake rows with coarser partitions (symbol and UTC year), one file per symbol-year."""
    rows = lake_rows.select(*schemas.BAR_COLUMNS).withColumn("year", time.utc_year("timestamp"))
    write_partitions(rows, root, keys=["symbol", "year"])


def _table(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    with few_listing_tasks(spark):
        return spark.read.schema(schema).parquet(root)


def _whole_table(spark: SparkSession, root: str, schema: T.StructType, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """All rows of a partitioned root, and its partitions."""
    if is_local(spark, root) and local_files.has_partitions(spark, root, keys):
        files = local_files.partition_files(spark, root, keys)
        return local_files.read_partitions(files, schema), files.select(*keys).distinct()
    rows = _table(spark, root, schema)
    return rows, rows.select(*keys).distinct()


def stored_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Every row of a lake root, also those that stand for emptied partitions, and the root's partitions."""
    rows, partitions = _whole_table(spark, root, schemas.LAKE, LAKE_KEYS)
    return rows.select(*schemas.LAKE_COLUMNS), partitions


def read_root(spark: SparkSession, root: str) -> DataFrame:
    """Every bar of a lake root, lake columns in canonical order."""
    return stored_rows(spark, root)[0].where("timestamp IS NOT NULL")


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    """Every row of a symbol-and-year lake root."""
    fields = [f for f in schemas.LAKE.fields if f.name != "month"]
    return _whole_table(spark, root, T.StructType(fields), ["symbol", "year"])[0].select(*[f.name for f in fields])


def lake_inventory(lake: DataFrame) -> DataFrame:
    """Per stored partition: rows, time span, distinct trading days and misfiled rows."""
    misfiled = (time.utc_year("timestamp") != F.col("year")) | (time.utc_month("timestamp") != F.col("month"))
    return lake.groupBy("symbol", "year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_distinct(time.trading_day("timestamp")).alias("days"),
        F.count_if(F.coalesce(misfiled, F.lit(False))).alias("misfiled"),
    ).select("symbol", "year", "month", F.col("rows").cast("long"), "first_ts", "last_ts",
             F.col("days").cast("long"), F.col("misfiled").cast("long"))
