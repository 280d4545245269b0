"""Session-level helpers: where jobs keep durable intermediate output, and write settings.

Jobs that land data, write the lake or checkpoint a stream need a folder every executor
can reach.  That folder is the cluster's ``spark.checkpoint.dir``; on a local master with
no such setting a private temporary folder is created and registered, so tests and
single-machine runs work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set for local masters only)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="barlake-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the checkpoint root, for one job's output.

    Nothing is created here: Spark's writers create the folder on the cluster's file system.
    """
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def prepare_parquet_writes(spark: SparkSession) -> None:
    """Store timestamps as microsecond instants (Spark's default is the legacy INT96).

    Overwrite mode is chosen per write (``partitionOverwriteMode`` option), never for the
    whole session.
    """
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Later stages then read the written table instead of recomputing ``df``, and survive
    lost executors.  Writing once is cheaper than ``checkpoint()``, which evaluates its
    input a second time to save it.  The table goes when the session's process ends, as
    frames built on it may be read until then, or with its ``short_lived_tables`` block.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "table")
    prepare_parquet_writes(spark)
    df.write.mode("overwrite").parquet(path)
    fs, place = _located(spark, path)
    block = _block_tables.get()
    if block is None:
        fs.deleteOnExit(place)
    else:
        block.append(path)
    return spark.read.schema(df.schema).parquet(path)


#: Tables written by ``cut_lineage`` in the current ``short_lived_tables`` block.
_block_tables: ContextVar[list[str] | None] = ContextVar("block_tables", default=None)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``cut_lineage`` writes within the block when it ends.

    For jobs that run for long, as streams do: frames built on the tables end with the block.
    """
    tables: list[str] = []
    token = _block_tables.set(tables)
    try:
        yield
    finally:
        _block_tables.reset(token)
        for path in tables:
            fs, place = _located(spark, path)
            fs.delete(place, True)


def _located(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as it takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List folders that are read within the block in a few tasks for each core.

    By default each folder has a task of its own, up to 10,000, which take longer to start than to run.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def is_local(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is on a file system mounted as a local one."""
    return _located(spark, path)[0].getUri().getScheme() == "file"


def local_path(spark: SparkSession, path: str) -> str:
    """``path``, on a file system mounted as a local one, as the operating system takes it."""
    fs, place = _located(spark, path)
    return fs.makeQualified(place).toUri().getPath()


@contextmanager
def staging_folder(spark: SparkSession, root: str) -> Iterator[str]:
    """A new folder below ``root``, on a file system mounted as a local one, that goes at the end of the block.

    Gives its path as the operating system takes it.
    """
    fs, place = _located(spark, f"{root}/_staged-{uuid.uuid4().hex}")
    fs.mkdirs(place)
    try:
        yield fs.makeQualified(place).toUri().getPath()
    finally:
        fs.delete(place, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster uses for it."""
    fs, place = _located(spark, path)
    return bool(fs.exists(place))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on whatever file system the cluster uses for it."""
    fs, place = _located(spark, path)
    return bool(fs.exists(place)) and bool(fs.getFileStatus(place).isFile())
