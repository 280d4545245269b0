"""Shared pieces of the text operators: folds, row-wise text maps and vectorised word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

#: Text bytes handled at once inside a task; one longer text is handled on its own.
SLICE_BYTES = 4 << 20
#: Bytes hashed at once inside one text.
PIECE_BYTES = 1 << 20

#: White space that separates words: the space and the five control characters from tab on.
SPACES = b"\x20\t\n\x0b\x0c\r"

Found = dict[str, object]


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` equal folds, by the CRC-32 of its id.

    A null id belongs to no fold.
    """
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def text_key(text: str) -> Column:
    """A key of a text's content, for joins that needn't tell copies apart (96 bits of hashes)."""
    return F.struct(F.xxhash64(text).alias("long"), F.hash(text).alias("short"))


def apart(df: DataFrame) -> tuple[Column, Column]:
    """The columns of ``df`` but ``text`` as a struct ``rest``, and ``df``'s whole rows from it and ``text``.

    Rows can then be shuffled without holding their texts twice, whatever their other columns' names.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c != "text"] or [F.lit(None).alias("none")]
    rest = F.struct(*others).alias("rest")
    return rest, F.struct(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in df.columns]).alias("row")


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``SLICE_BYTES`` of text each, every row in one range."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.cumsum(sizes) // SLICE_BYTES
    cuts = np.flatnonzero(np.diff(group)) + 1
    edges = [0, *cuts.tolist(), len(sizes)]
    return ((a, b) for a, b in zip(edges, edges[1:]) if b > a)


def map_texts(
    df: DataFrame,
    setup: Callable[[], Callable[..., Found]],
    found: StructType,
    keep: list[str] | None = None,
    also: list[str] | None = None,
) -> DataFrame:
    """Rows of ``df`` as ``row`` (the columns ``keep``, all by default) and ``found``.

    ``setup()`` runs once per task and returns the function that turns an array of the column
    ``text`` (nulls as empty texts), and those of the columns ``also``, into the columns of
    ``found``.  Both results are structs, so no column of ``df`` can clash with a found one.
    """
    columns = df.columns if keep is None else keep
    packed = df.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
        F.col("text").cast("string").alias("text"),
        *[F.col(f"`{c}`") for c in also or []],
    )
    schema = StructType([packed.schema["row"], StructField("found", found)])
    kinds = [(f.name, to_arrow_type(f.dataType)) for f in found.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = setup()
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                made = find(pc.fill_null(part.column(1), ""), *part.columns[2:])
                arrays = [
                    made[name] if isinstance(made[name], pa.Array) else pa.array(made[name], type=kind) for name, kind in kinds
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.StructArray.from_arrays(arrays, [n for n, _ in kinds])],
                    ["row", "found"],
                )

    return packed.mapInArrow(run, schema)


def byte_strings(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text."""
    return texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()).to_pylist()


def word_table(separators: bytes) -> np.ndarray:
    """For each byte, 0 if it separates words, else 1 plus the byte with A-Z lower-cased."""
    table = np.arange(1, 257, dtype=np.uint16)
    table[ord("A") + 0 : ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, dtype=np.uint64)


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, PIECE_BYTES), _MULTIPLIER, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts`` in order, and where each text's words begin.

    The second array has one entry more than there are texts.  Work is done on pieces cut
    between words, so memory stays near eight bytes a word whatever a text's length.
    """
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    first, last = int(offsets[0]), int(offsets[-1])
    if first == last:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[first:last]
    offsets -= first
    hashes, places = [], []
    at = 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        while end < len(data) and table[data[end - 1]]:
            more = np.flatnonzero(table[data[end : end + PIECE_BYTES]] == 0)
            end = end + int(more[0]) + 1 if len(more) else min(end + PIECE_BYTES, len(data))
        values = table[data[at:end]]
        inside = values > 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cut = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        begins[cut] = inside[cut]
        starts = np.flatnonzero(begins)
        if len(starts):
            lengths = np.diff(starts, append=len(values))
            place = np.arange(starts[0], len(values), dtype=np.int64) - np.repeat(starts, lengths)
            weighed = values[starts[0] :] * _powers_to(int(lengths.max()))[place]
            hashes.append(mix(np.add.reduceat(weighed, starts - starts[0])))
            places.append(starts + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive words, one fewer than words for each further word."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    count = len(words) - n + 1
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * _MULTIPLIER + words[i : i + count]
    return mix(total)


def sliding(values: np.ndarray, width: int, best: np.ufunc = np.minimum) -> np.ndarray:
    """The least (or other best) of every ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = best(values[: max(0, len(values) - step)], values[step:])
        have += step
    return values
