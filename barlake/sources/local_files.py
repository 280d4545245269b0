"""Partitions of small Parquet files on file systems mounted as local ones.

There Hadoop starts a process for each file and folder that it makes, to set its rights, and copies
its whole configuration, under a lock, for each file that it reads.  For a lake of many small files
this takes far longer than all else, so the tasks write and read the files themselves.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barlake.session import cut_lineage, local_path, staging_folder

#: Characters that Spark writes as %XX in the names of partition folders.
ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
#: The folder of a partition without a key.
NO_KEY = "__HIVE_DEFAULT_PARTITION__"
#: The file that holds a partition written here.
FILE = "bars.parquet"
KINDS = {"string": pa.string(), "timestamp": pa.timestamp("us", "UTC"), "double": pa.float64(), "bigint": pa.int64()}
#: Rows of small files that are passed on together.
ROWS_TOGETHER = 10_000


def folder_name(key: str, value: str | None) -> str:
    """The name that Spark gives to the folder of a partition."""
    return f"{key}=" + (ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", value) if value else NO_KEY)


def folder_value(name: str) -> str | None:
    """The partition's value that a folder is named by."""
    value = name.split("=", 1)[1]
    return None if value == NO_KEY else re.sub("%([0-9A-Fa-f]{2})", lambda c: chr(int(c[1], 16)), value)


def _data_files(folder: str) -> list[str]:
    """The names of a partition's files, without those that Spark takes for hidden."""
    return [name for name in os.listdir(folder) if name[0] not in "_."]


def _starts(batch: pa.RecordBatch, keys: list[str]) -> list[int]:
    """The rows of a sorted batch with which a partition begins."""
    new = np.arange(len(batch)) == 0
    for key in keys:
        values = pc.fill_null(batch.column(key), "")
        new[1:] |= pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new).tolist()


FILES = pa.schema({"staged": pa.string(), "folder": pa.string()})


def _folder(row: dict[str, str | None]) -> str:
    return "/".join(folder_name(key, value) for key, value in row.items())


def foreign_partitions(partitions: DataFrame, root: str) -> DataFrame:
    """Those of ``partitions`` that have files below ``root`` which ``put_partitions`` hasn't written."""
    lake = local_path(partitions.sparkSession, root)

    def foreign(row: dict[str, str | None]) -> bool:
        folder = f"{lake}/{_folder(row)}"
        return os.path.isdir(folder) and any(name != FILE for name in _data_files(folder))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([foreign(row) for row in batch.to_pylist()], pa.bool_()))

    return partitions.mapInArrow(run, partitions.schema)


def has_partitions(spark: SparkSession, root: str, keys: list[str]) -> bool:
    """Whether the folder ``root`` has folders of partitions by ``keys``."""
    lake = local_path(spark, root)
    return os.path.isdir(lake) and any(entry.name.startswith(f"{keys[0]}=") for entry in os.scandir(lake))


def partition_files(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The files that the partitions below ``root`` have now: their ``keys`` and ``file``."""
    lake, tasks = local_path(spark, root), 4 * spark.sparkContext.defaultParallelism

    def below(folder: str, values: dict[str, str | None], task: int) -> Iterator[dict[str, str | None]]:
        if len(values) == len(keys):
            yield from ({**values, "file": f"{folder}/{name}"} for name in _data_files(folder))
            return
        key = keys[len(values)]
        for name in os.listdir(folder):
            if name.startswith(f"{key}=") and (values or zlib.crc32(os.fsencode(name)) % tasks == task):
                yield from below(f"{folder}/{name}", {**values, key: folder_value(name)}, task)

    kinds = pa.schema([(name, pa.string()) for name in (*keys, "file")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pylist(list(below(lake, {}, task)), kinds)

    return cut_lineage(spark.range(0, tasks, 1, tasks).mapInArrow(run, ", ".join(f"{name} string" for name in kinds.names)))


def files_below(spark: SparkSession, root: str, ending: str) -> DataFrame:
    """The paths of all files below ``root`` whose names end so, however deep they are; hidden ones don't count."""
    top, tasks = local_path(spark, root), 4 * spark.sparkContext.defaultParallelism

    def below(folder: str) -> Iterator[str]:
        for entry in os.scandir(folder):
            if entry.name[0] not in "_.":
                if entry.is_dir():
                    yield from below(entry.path)
                elif entry.name.endswith(ending):
                    yield entry.path

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in batch.column(0).to_pylist():
                for entry in os.scandir(top):
                    if zlib.crc32(os.fsencode(entry.name)) % tasks != task or entry.name[0] in "_.":
                        continue
                    found = list(below(entry.path)) if entry.is_dir() else [entry.path] * entry.name.endswith(ending)
                    yield pa.RecordBatch.from_pydict({"path": pa.array(found, pa.string())})

    return spark.range(0, tasks, 1, tasks).mapInArrow(run, "path string")


def read_partitions(files: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows of ``files``, the output of ``partition_files``, with the columns of ``schema``."""
    kinds, keys = pa.schema([(field.name, KINDS[field.dataType.simpleString()]) for field in schema.fields]), files.columns[:-1]

    def column(batch: pa.RecordBatch, row: dict[str, str | None], field: pa.Field) -> pa.Array:
        if field.name in keys:
            return pa.repeat(pa.scalar(row[field.name], pa.string()), len(batch))
        if field.name not in batch.schema.names:
            return pa.nulls(len(batch), field.type)
        # Old files hold nanoseconds, which are cut to the lake's microseconds.
        return batch.column(field.name).cast(field.type, safe=not pa.types.is_timestamp(field.type))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for listed in batches:
            for row in listed.to_pylist():
                with pq.ParquetFile(row["file"]) as file:
                    for batch in file.iter_batches(use_threads=False):
                        held.append(pa.RecordBatch.from_arrays([column(batch, row, field) for field in kinds], schema=kinds))
                        size += len(batch)
                        if size >= ROWS_TOGETHER:
                            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                            held, size = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return files.repartition(4 * files.sparkSession.sparkContext.defaultParallelism).mapInArrow(run, schema)


def put_partitions(rows: DataFrame, root: str, keys: list[str], before: Callable[[], None] | None = None) -> None:
    """Write ``rows`` below ``root`` as one file for each partition by ``keys``, in place of its file from before.

    All rows of a partition must be in one task, next to each other.  Files are moved into place
    after all are written and ``before`` has been called, so a row that can't be written changes nothing
    and a partition has its old rows until it has the new ones.  See ``foreign_partitions`` for those
    that can't be replaced so.
    """
    with staging_folder(rows.sparkSession, root) as stage:
        lake = os.path.dirname(stage)

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            folder, path, writer = None, None, None
            for batch in batches:
                starts, done = _starts(batch, keys), []
                bars = batch.drop_columns(keys)
                for a, b in zip(starts, [*starts[1:], len(batch)]):
                    here = _folder({key: batch.column(key)[a].as_py() for key in keys})
                    if here != folder:
                        if writer:
                            writer.close()
                            done.append({"staged": path, "folder": folder})
                        folder, path = here, f"{stage}/{uuid.uuid4().hex}"
                        writer = pq.ParquetWriter(path, bars.schema, store_schema=False, use_dictionary=False)
                    writer.write_batch(bars.slice(a, b - a))
                yield pa.RecordBatch.from_pylist(done, FILES)
            if writer:
                writer.close()
                yield pa.RecordBatch.from_pylist([{"staged": path, "folder": folder}], FILES)

        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for file in batch.to_pylist():
                    os.makedirs(f"{lake}/{file['folder']}", exist_ok=True)
                    if os.path.exists(file["staged"]):  # else an earlier attempt of the task has moved it
                        os.replace(file["staged"], f"{lake}/{file['folder']}/{FILE}")
                yield batch.slice(0, 0)

        files = rows.mapInArrow(write, "staged string, folder string").persist(StorageLevel.DISK_ONLY)
        try:
            files.count()
            if before:
                before()
            files.mapInArrow(move, files.schema).count()
        finally:
            files.unpersist()
