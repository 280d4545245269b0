"""Score texts with a language model kept in log-frequency Bloom filters.

A filter holds how often pairs of words stand in the training texts: a pair is stored once for
every power of a base that its count reaches, so asking for it again and again until the answer
is no gives its count up to that base.  One filter of a whole corpus would outgrow any worker.
So documents are dealt into chunks, and each chunk's worker gets a filter of just the pairs that
its texts have, with their counts in the whole corpus, and the exact counts of its words.  Pairs are
counted by their hash, in parts: a part adds up what all chunks have sent it and answers each.
Thus every pair counts, at every size of the corpus, and nothing that a worker holds grows with it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from barlake.llm.text import SPACES, mix, slices, word_hashes, word_table

#: Text bytes of a chunk of documents, and of those whose pairs are counted in one part, in expectation.
CHUNK_BYTES, PART_BYTES = 24 << 20, 24 << 20
#: Bits per stored entry, and how many of them an entry sets.
ENTRY_BITS, PROBES = 10, 4
#: Bytes of a pair's hash: fewer pairs share one than a filter mistakes for others.
PAIR_SIZE = 6
#: Counts are known up to this factor.
BASE = 1.5
#: A part's keys are added up in so many shares, one after another, as sorting them takes several times their memory.
SHARES = 8
#: Words counted at once in a task.
WORDS_AT_ONCE = 4_000_000
#: What a word's own share adds to its count after another, in occurrences.
PRIOR = 200.0
#: Added to every word's count.
EXTRA = 0.1

WORDS = word_table(SPACES)
END = np.uint64(0x5851F42D4C957F2D)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and of its end, and where each text begins."""
    hashes, at = word_hashes(texts, WORDS)
    return np.insert(hashes, at[1:], END), at + np.arange(len(at))


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """A hash of ``PAIR_SIZE`` bytes of each token with the one before it; the first of a text follows an end."""
    former = np.concatenate([[END], tokens[:-1]])
    return mix(former * np.uint64(0x9E3779B97F4A7C15) + tokens) >> np.uint64(64 - 8 * PAIR_SIZE)


def _packed(keys: np.ndarray, size: int) -> bytes:
    """The low ``size`` bytes of each key."""
    return keys.view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def _unpacked(data: bytes, size: int) -> np.ndarray:
    keys = np.zeros((len(data) // size, 8), np.uint8)
    keys[:, :size] = np.frombuffer(data, np.uint8).reshape(-1, size)
    return keys.reshape(-1).view(np.uint64)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word, by its hash, and the end of a text stand in ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.empty(0, np.uint64)], 0

        def counted() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

        for batch in batches:
            for a, b in slices(batch.column(0)):
                held.append(token_hashes(batch.column(0).slice(a, b - a))[0])
                size += len(held[-1])
                if size >= WORDS_AT_ONCE:
                    yield counted()
                    held, size = held[:1], 0
        yield counted()

    return docs.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def levels(counts: np.ndarray) -> np.ndarray:
    """How many entries a pair with each count has."""
    return 1 + np.floor(np.log(counts) / math.log(BASE) + 1e-9).astype(np.int64)


def _bits(pairs: np.ndarray, level: int, size: np.ndarray, probe: int) -> np.ndarray:
    """The bit that a probe of a pair's entry looks at."""
    salt = (level * PROBES + probe) * 0x9E3779B97F4A7C15
    return mix(pairs + np.uint64(salt % 2**64)) % size


def rounded(entries: np.ndarray) -> np.ndarray:
    """The least count of pairs with so many entries; 0 for none."""
    return np.where(entries > 0, np.ceil(BASE ** (entries - 1.0) - 1e-9), 0.0)


def build(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    """The bits of a filter that holds ``pairs`` with their counts; those with 0 are left out."""
    pairs, entries = pairs[counts > 0], levels(counts[counts > 0])
    size = np.uint64(8 * max(1, -(-int(entries.sum()) * ENTRY_BITS // 8)))
    bits = np.zeros(int(size), np.uint8)
    for level in range(int(entries.max(initial=0))):
        own = pairs[entries > level]
        for probe in range(PROBES):
            bits[_bits(own, level, size, probe)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


@dataclass(frozen=True)
class Filter:
    """The parts of the filter one after another; a pair's hash says which part holds it."""

    data: np.ndarray
    starts: np.ndarray

    def counts(self, pairs: np.ndarray) -> np.ndarray:
        """A lower bound of each pair's count, or 0 if it isn't stored."""
        found = np.zeros(len(pairs), np.int64)
        part = (pairs % np.uint64(len(self.starts) - 1)).astype(np.int64)
        start = self.starts[part]
        size = ((self.starts[part + 1] - start) * 8).astype(np.uint64)
        alive, level = np.arange(len(pairs)), 0
        while len(alive):
            for probe in range(PROBES):
                bit = _bits(pairs[alive], level, size[alive], probe).astype(np.int64)
                alive = alive[(self.data[start[alive] + (bit >> 3)] >> (bit & 7).astype(np.uint8)) & 1 == 1]
            level += 1
            found[alive] = level
        return rounded(found)


def log_shares(own: np.ndarray, before: np.ndarray, together: np.ndarray, below: float) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probabilities of tokens by their own counts, and by those of their pairs too.

    ``before`` counts the tokens before them; ``below`` is the logarithm of all counts' sum.
    """
    alone = np.log10(own + EXTRA) - below
    together = np.minimum(together, np.minimum(own, before))
    return alone, np.log10((together + PRIOR * 10.0**alone) / (before + PRIOR))


def _looked_up(keys: np.ndarray, known: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The ``times`` of ``keys`` among the sorted ``known`` ones, 0 for others."""
    if not len(known):
        return np.zeros(len(keys))
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[place] == keys, times[place], 0.0)


def _tokens(texts: pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The tokens of a column of texts, some at a time: number of the first text, tokens, where texts begin."""
    first = 0
    for part in texts.chunks:
        for a, b in slices(part):
            yield first + a, *token_hashes(part.slice(a, b - a))
        first += len(part)


def _by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys`` by their part, and where each part begins in it."""
    part = (keys % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    return order, np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])


def _questions(table: pa.Table, parts: int) -> pa.Table:
    """What a chunk asks each part: its distinct words and pairs, with their counts in its training texts.

    Counts are sent twice as large, plus one if another text than those for training has the key.
    """
    learnt = table["learn"].to_numpy()
    found = {"words": ([], [], []), "pairs": ([], [], [])}
    for first, tokens, at in _tokens(table["text"]):
        own = np.repeat(learnt[first : first + len(at) - 1], np.diff(at))
        for kind, keys in (("words", tokens), ("pairs", pair_hashes(tokens))):
            known, n = np.unique(keys[own], return_counts=True)
            for held, values in zip(found[kind], (known, n.astype(np.uint32), np.unique(keys[~own]))):
                held.append(values)
    rows = []
    for kind in list(found):
        known, n, others = (np.concatenate(x) for x in found.pop(kind))
        order, edges = _by_part(known, parts)
        known, n = known[order], n[order]
        order, ends = _by_part(others, parts)
        others = others[order]
        size = PAIR_SIZE if kind == "pairs" else 8
        for i in range(parts):  # each part's keys are merged by themselves, which needs little memory
            mine, rest = slice(edges[i], edges[i + 1]), others[ends[i] : ends[i + 1]]
            keys = np.unique(np.concatenate([known[mine], rest]))
            if len(keys):
                counts = 2 * np.bincount(np.searchsorted(keys, known[mine]), n[mine], len(keys)).astype(np.uint32)
                counts[np.searchsorted(keys, rest)] += 1
                rows.append((i, kind, _packed(keys, size), _packed(counts.astype(np.uint64), 1 if counts.max() < 256 else 4)))
    part, kind, keys, counts = zip(*rows)
    return pa.table({
        "chunk": pa.array([table["chunk"][0].as_py()] * len(rows), pa.int64()), "part": pa.array(part, pa.int64()), "kind": pa.array(kind),
        "keys": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary()),
    })


def _answers(table: pa.Table) -> pa.Table:
    """What a part tells each chunk: a filter of the pairs it asked for, or its words' counts, over all chunks.

    A pair that training has once is left out for chunks where only the text that has it asks.
    """
    words = table["kind"][0].as_py() == "words"
    keys = [_unpacked(x.as_py(), 8 if words else PAIR_SIZE) for x in table["keys"]]
    counts = np.concatenate([_unpacked(x.as_py(), len(x.as_py()) // len(k)).astype(np.uint32) for x, k in zip(table["counts"], keys)])
    ends = np.cumsum([len(k) for k in keys])[:-1]
    asked = np.concatenate(keys)
    keys = np.split(asked, ends)
    totals = np.empty(len(asked))
    share = ((asked >> np.uint64(24)) % np.uint64(SHARES)).astype(np.uint8)
    for i in range(SHARES):
        own = np.flatnonzero(share == i)
        _, place = np.unique(asked[own], return_inverse=True)
        totals[own] = np.bincount(place, counts[own] // 2)[place]
    if not words:
        totals[(totals == 1) & (counts % 2 == 0)] = 0
    told = np.split(totals, ends)
    return pa.table({
        "chunk": table["chunk"], "part": table["part"], "words": pa.array([k.tobytes() if words else None for k in keys], pa.binary()),
        "told": pa.array([n.tobytes() if words else build(k, n) for k, n in zip(keys, told)], pa.binary()),
    })


def _scores(table: pa.Table, answers: pa.Table, parts: int, below: float) -> pa.Table:
    """A chunk's rows with their scores."""
    words, totals, bits = [], [], [b"\0"] * parts
    for part, keys, told in zip(*(answers[c].to_pylist() for c in ("part", "words", "told"))):
        if keys is None:
            bits[part] = told
        else:
            words.append(np.frombuffer(keys, np.uint64))
            totals.append(np.frombuffer(told, np.float64))
    known, totals = np.concatenate(words), np.concatenate(totals)
    order = np.argsort(known)
    known, totals = known[order], totals[order]
    stored = Filter(np.frombuffer(b"".join(bits), np.uint8), np.cumsum([0, *map(len, bits)]))
    found = {"n_tokens": [], "n_known": [], "base_score": [], "score": []}
    learnt = table["learn"].to_numpy()
    for first, tokens, at in _tokens(table["text"]):
        own = totals[np.searchsorted(known, tokens)]
        before = np.concatenate([totals[np.searchsorted(known, [END])], own[:-1]])
        # A training text has each of its pairs once at least.
        least = np.repeat(learnt[first : first + len(at) - 1], np.diff(at))
        alone, paired = log_shares(own, before, np.maximum(stored.counts(pair_hashes(tokens)), least), below)
        found["n_tokens"].append(np.diff(at))
        for name, values in (("n_known", (own > 0).astype(np.int64)), ("base_score", alone), ("score", paired)):
            found[name].append(np.add.reduceat(values, at[:-1]))
    return pa.table({"row": table["row"]} | {name: np.concatenate(values) for name, values in found.items()})


def scored(docs: DataFrame, learn: Column, keep: list[str] | None = None, chunk_bytes: int = CHUNK_BYTES, part_bytes: int = PART_BYTES) -> tuple[DataFrame, int]:
    """Rows of ``docs`` (``row``) with their scores under a model of those for which ``learn`` holds.

    Adds ``n_tokens``, ``n_known`` (tokens that the training texts have), ``base_score`` (the text's
    log10 probability by word counts alone) and ``score`` (by pairs), and returns the number of
    training tokens beside.  Words end at white space and are lower-cased in A-Z; a text's end
    counts as a token, so empty and null texts have one.  Every row is scored on its own.  Without
    training texts all scores are 0.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    learn = F.coalesce(learn, F.lit(False))
    total, distinct = word_counts(docs.where(learn).select(text.alias("text"))).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    below = math.log10(total + EXTRA * (distinct + 1))
    volume = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunks, parts = 1 + volume // chunk_bytes, 1 + volume // part_bytes
    columns = docs.columns if keep is None else keep
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    # Both uses below share one shuffle of the texts.
    dealt = docs.select(row, text.alias("text"), learn.alias("learn")).withColumn("chunk", F.pmod(F.xxhash64("row", "text"), F.lit(chunks)))
    told = (
        dealt.groupBy("chunk").applyInArrow(lambda table: _questions(table, parts), "chunk bigint, part bigint, kind string, keys binary, counts binary")
        .groupBy("part", "kind").applyInArrow(_answers, "chunk bigint, part bigint, words binary, told binary")
    )
    result = StructType([
        dealt.schema["row"], StructField("n_tokens", LongType()), StructField("n_known", LongType()),
        StructField("base_score", DoubleType()), StructField("score", DoubleType()),
    ])
    found = dealt.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(lambda table, answers: _scores(table, answers, parts, below), result)
    return found, int(total)
