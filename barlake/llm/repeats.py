"""Find stretches of words that repeat with a period, such as loops in generated or broken text.

Periods are handled by octave (1, 2-3, 4-7, ...).  Each text is cut into overlapping tiles whose
width suits the octave, so a tile is solved on its own in bounded memory.  In a tile, boundaries
are set so densely that one lies well inside every sought stretch.  From a boundary, words are
compared with those a period further on: how far both go on alike, forwards and backwards (the
Z-function at the boundary), gives the stretch of that period around it.  Prefix hashes answer
this for all boundaries and periods of a tile at once.  Fragments found in several tiles are then
brought together by text and period and stitched.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barlake.llm.text import SPACES, apart, byte_strings, map_texts, mix, slices, text_key, word_hashes

#: A stretch repeats its period so many times at least, and has so many words at least.
LEAST_TIMES, LEAST_WORDS = 4, 6
#: Octaves below this one (periods up to 255) share their tiles.
WIDE = 8
#: A tile's width, and how much neighbours overlap, in longest periods of its octave.
WIDTH, OVERLAP = 32, 4

#: For each byte, 0 if it separates words, else 1 plus the byte.
WORDS = np.arange(1, 257, dtype=np.uint16)
WORDS[list(SPACES)] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


def tiles(begins: np.ndarray, octave: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tiles of an octave over texts whose words begin at ``begins``: text, first word and end.

    Neighbours share ``OVERLAP`` times the longest period.  A stretch that reaches from one into
    the next thus lies wholly in one of them, or fills all they share.
    """
    longest = 2 << octave
    width, step = WIDTH * longest, (WIDTH - OVERLAP) * longest
    size = np.diff(begins)
    number = np.where(size >= LEAST_TIMES << (octave if octave >= WIDE else 0), 1 + np.maximum(0, -(-(size - width) // step)), 0)
    text = np.repeat(np.arange(len(size)), number)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    first = begins[text] + nth * step
    return text, first, np.minimum(first + width, begins[text + 1])


def stretches(words: np.ndarray, octave: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and period of the repeating stretches in ``words`` with periods of an octave.

    No stretch is longer than ``width``.  Of several periods of one stretch the least is given.
    """
    low = 1 << octave
    step, size = 2 * low, len(words)
    words = np.concatenate([words, mix(np.arange(4 * low, dtype=np.uint64) + np.uint64(1 << 62))])  # agree with none
    ahead = np.lib.stride_tricks.sliding_window_view(words[low : size + 2 * low], low)[:size:step]
    at, more = np.nonzero(ahead == words[:size:step, None])
    at, period = at * step, more + low
    near = low
    while near and len(at):  # so many words after some boundary agree too
        inside = at + period + near < size
        at, period = at[inside], period[inside]
        agree = words[at + near] == words[at + period + near]
        at, period, near = at[agree], period[agree], near // 2
    if not len(at):
        return at, at, at
    powers = np.full(size + 1, _BASE)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words[:size] * powers[:size], dtype=np.uint64)])
    ends = []
    for forwards in (True, False):
        far, block = np.zeros(len(at), np.int64), 1 << int(width).bit_length()
        while block:
            low_end = at + far if forwards else at - far - block
            fits = (low_end + period + block <= size) & (low_end >= 0)
            start = np.where(fits, low_end, 0)
            span = np.where(fits, block, 0)
            own = sums[start + span] - sums[start]
            later = sums[start + period * fits + span] - sums[start + period * fits]
            far += np.where(fits & (own * powers[period] == later), block, 0)
            block //= 2
        ends.append(far)
    start, end = at - ends[1], at + period + ends[0]
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return start[first], end[first], period[first]


def fragments(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, first word, end and period of each stretch in each tile of ``texts``."""
    words, begins = word_hashes(texts, WORDS)
    longest = int(np.diff(begins).max(initial=0))
    octave = 0
    while LEAST_TIMES << octave <= longest:
        if octave == 0 or octave >= WIDE:
            text, first, end = tiles(begins, max(octave, WIDE - 1))
            # Tiles lie one after another, each followed by a word of its own that agrees with none.
            size = end - first + 1
            ends = np.cumsum(size)
            tiled = np.append(words, np.uint64(0))[np.minimum(np.arange(ends[-1]) + np.repeat(first - ends + size, size), len(words))]
            tiled[ends - 1] = mix(np.arange(len(ends), dtype=np.uint64) + np.uint64(1 << 61))
        start, until, period = stretches(tiled, octave, int(size.max()))
        tile = np.searchsorted(ends, start, side="right")
        shift = first[tile] - (ends - size)[tile] - begins[text[tile]]
        yield text[tile], start + shift, until + shift, period
        octave += 1


def repeating_stretches(docs: DataFrame) -> DataFrame:
    """The repeating stretches of every text in ``docs``, once for all copies of a text.

    Each row has the text's ``key`` (see ``text_key``), the stretch's first word ``start`` (from 0),
    its ``length`` in words and its least ``period``.  Words a period apart are equal, no word
    beside the stretch continues it, and it has at least ``LEAST_WORDS`` words and ``LEAST_TIMES``
    periods.  Words end at white space; case counts.  Null and empty texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                for text, *numbers in fragments(part.column(1)):
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(text)), *map(pa.array, numbers)], ["key", "start", "until", "period"]
                    )

    found = (
        docs.where("text IS NOT NULL").select(text_key("text").alias("key"), F.col("text").cast("string"))
        .mapInArrow(run, "key struct<long: bigint, short: int>, start bigint, until bigint, period bigint").distinct()
    )
    by_start = Window.partitionBy("key", "period").orderBy("start", "until")
    reached = F.max("until").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    # Two fragments belong together if they share a whole period.
    begins = F.coalesce(F.col("start") + F.col("period") > reached, F.lit(True)).cast("int")
    return (
        found.withColumn("begins", begins).withColumn("stretch", F.sum("begins").over(by_start))
        .groupBy("key", "period", "stretch").agg(F.min("start").alias("start"), F.max("until").alias("until"))
        # Multiples of a period give the same stretch again.
        .groupBy("key", "start", "until").agg(F.min("period").alias("period"))
        .select("key", "start", (F.col("until") - F.col("start")).alias("length"), "period")
    )


def collapsed(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (``row``) with their ``stretches`` and the text without repetition.

    ``stretches`` is an array of ``start``, ``period`` and ``length``, in that order, empty if there
    are none.  ``kept`` holds the words that aren't in a stretch after its first period, joined by
    one space.
    """
    own = repeating_stretches(docs).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("stretches")
    )
    rest, row = apart(docs)
    rows = docs.select(rest, "text", text_key("text").alias("key"))

    def setup():
        def find(texts: pa.Array, stretches: pa.Array) -> dict:
            kept = []
            for text, found in zip(byte_strings(texts), stretches.to_pylist()):
                words = text.split()
                if found:
                    stay = np.ones(len(words), bool)
                    for s in found:
                        stay[s["start"] + s["period"] : s["start"] + s["length"]] = False
                    words = compress(words, stay)
                kept.append(b" ".join(words).decode())
            return {"kept": kept}

        return find

    joined = rows.join(own, "key", "left")
    found = map_texts(joined, setup, StructType([StructField("kept", StringType())]), ["rest", "text", "stretches"], ["stretches"])
    none = F.array().cast(own.schema["stretches"].dataType)
    return found.select("row.*", "found.kept").select(row, F.coalesce("stretches", none).alias("stretches"), "kept")
