"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

The words of a corpus are thought of as two tries, one of them read backwards.  Every prefix of a
word is a node of the first and every suffix one of the second, and nodes are numbered by a hash
of the path that leads to them.  A word with one letter skipped is a pair of nodes, and so is a
place between two of its letters.  Words that share a pair are exactly the near ones: two words
that skip a letter there differ in that letter, and one that skips none lacks it.  Only integers
are shuffled.  As words are distinct, no pair has more members than the alphabet has letters,
and one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.text import mix
from barlake.session import cut_lineage

#: What words consist of, as a regular expression class.
LETTERS = r"[A-Za-zÀ-ÿ]"
#: The shortest words compared, and how often they occur at least.
LEAST_CHARS, LEAST_TIMES = 7, 2
#: A word is a variant of a near one that occurs so many times as often.
FACTOR = 10

_BASE = np.uint64(0x9E3779B97F4A7C15)


def vocabulary(docs: DataFrame, least_chars: int = LEAST_CHARS, least_times: int = LEAST_TIMES) -> DataFrame:
    """Distinct words of all texts in ``docs``, lower-cased in A-Z, and how often they occur (``n``)."""
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_chars},}}"), 0)).alias("word"))
    small = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # Both ways agree on words in ASCII, where the first is faster.
    folded = F.when(F.octet_length("word") == F.char_length("word"), F.lower("word")).otherwise(small)
    return found.groupBy(folded.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= least_times)


def node_pairs(words: list[str]) -> dict[str, np.ndarray]:
    """The node pairs of ``words``: ``prefix``, ``suffix``, the word's place ``of`` and its ``kind``.

    Kind 0 is a place between letters, where the word lacks one.  The others skip a letter: kind 1
    the first of equal neighbours, kind 2 the later ones.  Taking any of them out gives the same
    shorter word, which is near only once.
    """
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    size = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(size)
    begins = ends - size
    of = np.repeat(np.arange(len(words)), size)
    place = np.arange(len(codes)) - begins[of]
    powers = np.full(int(size.max(initial=0)) + 1, _BASE)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    zero = np.zeros(1, np.uint64)
    forwards = np.concatenate([zero, np.cumsum(codes * powers[place], dtype=np.uint64)])
    backwards = np.concatenate([zero, np.cumsum(codes * powers[size[of] - 1 - place], dtype=np.uint64)])

    def prefix(at: np.ndarray, of: np.ndarray) -> np.ndarray:
        return mix(forwards[at] - forwards[begins[of]])

    def suffix(at: np.ndarray, of: np.ndarray) -> np.ndarray:
        return mix(backwards[ends[of]] - backwards[at])

    letter = np.arange(len(codes))
    same = (place > 0) & (codes == np.concatenate([zero, codes[:-1]])[: len(codes)])
    gap_of = np.repeat(np.arange(len(words)), size + 1)
    gap = np.arange(len(gap_of)) - gap_of
    return {
        "prefix": np.concatenate([prefix(letter, of), prefix(gap, gap_of)]),
        "suffix": np.concatenate([suffix(letter + 1, of), suffix(gap, gap_of)]),
        "of": np.concatenate([of, gap_of]),
        "kind": np.concatenate([1 + same, np.zeros(len(gap), np.int64)]),
    }


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near ones (``id``): their number ``n_near`` and the most frequent, ``best``.

    ``words`` has ``id`` (in the order of words), ``word`` and ``n``.  ``best`` is a struct of the
    negative frequency ``less`` and the ``id``, so the least is the best one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = node_pairs(batch.column(1).to_pylist())
            of = pa.array(found["of"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["prefix"].view(np.int64)), pa.array(found["suffix"].view(np.int64)), batch.column(0).take(of),
                 batch.column(2).take(of), pa.array(found["kind"].astype(np.int32))],
                ["prefix", "suffix", "id", "less", "kind"],
            )

    pairs = words.select("id", "word", (-F.col("n")).alias("less")).mapInArrow(
        run, "prefix bigint, suffix bigint, id bigint, less bigint, kind int"
    )
    groups = (
        pairs.groupBy("prefix", "suffix").agg(F.collect_list(F.struct("less", "id", "kind")).alias("members"))
        .where(F.size("members") > 1).select("members", F.explode("members").alias("own"))
    )
    # Words that skip a letter are near each other, and one that lacks it is near those that skip it first.
    near = F.filter("members", lambda m: (m.id != F.col("own.id")) & (F.abs(m.kind - F.col("own.kind")) < 2))
    found = groups.select("own.id", near.alias("near")).where(F.size("near") > 0)
    return found.groupBy("id").agg(
        F.sum(F.size("near")).alias("n_near"),
        F.min(F.array_min(F.transform("near", lambda m: F.struct(m.less.alias("less"), m.id.alias("id"))))).alias("best"),
    )


def spelling_variants(
    docs: DataFrame, least_chars: int = LEAST_CHARS, least_times: int = LEAST_TIMES, factor: int = FACTOR
) -> DataFrame:
    """Every word of ``docs`` (``word``, ``n``) with the more usual spelling that it is a variant of.

    ``n_near`` counts the near words.  ``form`` is the most frequent of them (the first in code point
    order if several are) if it occurs at least ``factor`` times as often (``form_n``), else null.
    ``root`` is where following forms ends, or the word itself.  Null and empty texts have no words.
    """
    found = vocabulary(docs, least_chars, least_times).orderBy("word")
    words = cut_lineage(found.withColumn("id", F.monotonically_increasing_id()))
    usual = F.when(-F.col("best.less") >= factor * F.col("n"), F.col("best"))
    near = cut_lineage(words.select("id", "n").join(near_words(words), "id").select("id", "n_near", usual.alias("form")))
    links = near.where("form IS NOT NULL").select("id", F.col("form.id").alias("root"))
    # Each form is ``factor`` times as frequent as the word before, so chains are short; every join doubles the steps.
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, max(2, factor)) + 1)))):
        onwards = links.select(F.col("id").alias("root"), F.col("root").alias("further"))
        links = cut_lineage(links.join(onwards, "root", "left").select("id", F.coalesce("further", "root").alias("root")))
    names = words.select("id", "word", "n")
    forms = near.select("id", "n_near", F.col("form.id").alias("form_id")).join(names.toDF("form_id", "form", "form_n"), "form_id", "left")
    roots = links.join(names.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "root_word")
    return (
        words.join(forms, "id", "left").join(roots, "id", "left")
        .select(
            "word", "form", F.coalesce("root_word", "word").alias("root"), "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n",
        )
    )
