"""Take over a lake of single files, as a script on one machine leaves it.

Its folders are named ``symbol=S/year=Y/month=M`` by plain texts, so a symbol with a slash spans two
of them, and each holds one Parquet file.  The files' types differ: timestamps may be in
nanoseconds and volumes floating, and files without rows have no types at all.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake import schemas
from barlake.session import cut_lineage, is_local
from barlake.sources import lake as lake_io
from barlake.sources import local_files

KINDS = {"timestamp": pa.timestamp("us", "UTC"), "open": pa.float64(), "high": pa.float64(), "low": pa.float64(), "close": pa.float64(), "volume": pa.int64()}


def _cast(values: pa.ChunkedArray, kind: pa.DataType) -> pa.ChunkedArray:
    if pa.types.is_integer(kind) and pa.types.is_floating(values.type):
        values = pc.if_else(pc.is_nan(values), None, values)  # how a missing integer is written
    if pa.types.is_timestamp(values.type) and values.type.tz is None:
        values = pc.assume_timezone(values, "UTC")
    return values.cast(kind, safe=False)


def read_single_files(spark: SparkSession, root: str) -> DataFrame:
    """The bars of a lake of single files, with every column in the lake's type.

    Each file is read by itself, as files of different types can't be read as one table.  ``symbol``
    comes from the folders' names, as text.
    """
    local = is_local(spark, root)
    if local:  # the tasks open the files themselves (see ``local_files``)
        files = local_files.files_below(spark, root, ".parquet").repartition(4 * spark.sparkContext.defaultParallelism)
    else:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(root)
    symbol = F.regexp_extract("path", r"/symbol=(.*)/year=[^/]*/month=[^/]*/[^/]*\z", 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for name, file in zip(batch.column(0), batch.column(1)):
                with pq.ParquetFile(file.as_py() if local else io.BytesIO(file.as_buffer())) as opened:
                    table = opened.read(use_threads=False)
                if len(table):
                    bars = {"symbol": pa.array([name.as_py()] * len(table))} | {c: _cast(table[c], kind) for c, kind in KINDS.items()}
                    held.append(pa.table(bars))
                    size += len(table)
                if size >= local_files.ROWS_TOGETHER:
                    yield from pa.concat_tables(held).combine_chunks().to_batches()
                    held, size = [], 0
        if held:
            yield from pa.concat_tables(held).combine_chunks().to_batches()

    fields = [f for f in schemas.LAKE.fields if f.name in schemas.BAR_COLUMNS]
    return files.select(symbol.alias("symbol"), "path" if local else "content").mapInArrow(run, StructType(fields))


def migrate_lake(spark: SparkSession, old_root: str, new_root: str) -> DataFrame:
    """Write the lake of single files at ``old_root`` as a new one at ``new_root``, and read it back.

    Partitions are named by each bar's instant.  Fails if any symbol has another number of rows
    than before.
    """
    bars = cut_lineage(read_single_files(spark, old_root))
    lake_io.write_lake(bars, new_root)
    written = lake_io.read_root(spark, new_root)
    counts = [df.groupBy("symbol").agg(F.count("*").alias(name)) for df, name in ((bars, "old"), (written, "new"))]
    lost = counts[0].join(counts[1], "symbol", "full").where(~F.col("old").eqNullSafe(F.col("new"))).head(1)
    if lost:
        raise RuntimeError(f"{lost[0]['symbol']} had {lost[0]['old']} rows and now has {lost[0]['new']}")
    return written
