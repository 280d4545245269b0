"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint sums up a text's word shingles in 64 bits; similar texts differ in few bits.
Pairs within a small Hamming distance are found exactly: fingerprints are cut into two
halves, of which a linked pair differs by at most half the distance in one.  For each half a
vantage-point tree deals the fingerprints to shards by their distance from vantage points.
A fingerprint has one home shard, and also visits those that the triangle inequality can't
rule out, so each linked pair meets in a shard, where all homes are compared with everyone.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from barlake.llm.text import byte_strings, map_texts
from barlake.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints at home in one shard, in expectation.
SHARD_ROWS = 2_000
#: Fingerprints read to the driver at most, to place the vantage points.
SAMPLE_ROWS = 200_000

Tree = list[tuple[int, int, int, int]]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's shingles, repeats included; 0 without words.

    Words are lower-cased in A-Z and end at ASCII white space.  Fewer words than a shingle
    holds make one shingle.  A bit is set if more than half the shingles' hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*[words[i:] for i in range(shingle_words)])))
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(shingles), 65_536):
        hashes = np.array([digest(s, 42) for s in shingles[at : at + 65_536]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and each text's ``fingerprint`` as a signed integer; a null text has no words."""

    def setup() -> Callable[[pa.Array], dict]:
        def find(texts: pa.Array) -> dict:
            found = [fingerprint(t, shingle_words) for t in byte_strings(texts)]
            return {"fingerprint": np.array(found, dtype=np.uint64).view(np.int64)}

        return find

    schema = StructType([StructField("fingerprint", LongType())])
    return map_texts(docs, setup, schema, keep=list(keep)).select("row.*", "found.fingerprint")


def plant(sample: np.ndarray, leaves: int, reach: int, seed: int = 0) -> Tree:
    """A vantage-point tree over 32-bit codes: nodes (vantage, radius, inner, outer).

    Children below zero are leaves.  Each node takes, of some vantage points and radii, the
    pair that leaves the fewest comparisons in its two children.
    """
    rng = np.random.default_rng(seed)
    tree: Tree = []
    least = max(16, len(sample) // max(1, leaves))
    next_leaf = 0

    def grow(codes: np.ndarray) -> int:
        nonlocal next_leaf
        best = None
        if len(codes) > 1.5 * least:
            for vantage in rng.choice(codes, 8):
                near = np.cumsum(np.bincount(np.bitwise_count(codes ^ vantage), minlength=33))
                inner = near[:-1]
                visits_in = near[np.minimum(np.arange(32) + reach, 32)]
                visits_out = len(codes) - np.where(np.arange(32) >= reach, near[np.arange(32) - reach], 0)
                cost = inner * visits_in + (len(codes) - inner) * visits_out
                radius = int(np.argmin(cost))
                if 0 < inner[radius] < len(codes) and (best is None or cost[radius] < best[0]):
                    best = (float(cost[radius]), int(vantage), radius)
        if best is None or best[0] >= float(len(codes)) ** 2:
            next_leaf += 1
            return -next_leaf
        _, vantage, radius = best
        inside = np.bitwise_count(codes ^ np.uint32(vantage)) <= radius
        node = len(tree)
        tree.append((vantage, radius, 0, 0))
        tree[node] = (vantage, radius, grow(codes[inside]), grow(codes[~inside]))
        return node

    grow(sample)
    return tree


def route(tree: Tree, codes: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, shards and whether they are at home there, for every shard a code must visit."""
    rows, shards, homes = [], [], []
    todo = [(0 if tree else -1, np.arange(len(codes)), np.ones(len(codes), bool))]
    while todo:
        node, at, home = todo.pop()
        if not len(at):
            continue
        if node < 0:
            rows.append(at)
            shards.append(np.full(len(at), -node, np.int64))
            homes.append(home)
            continue
        vantage, radius, inner, outer = tree[node]
        far = np.bitwise_count(codes[at] ^ np.uint32(vantage)).astype(np.int64)
        near, away = far <= radius + reach, far > radius - reach
        todo.append((inner, at[near], (home & (far <= radius))[near]))
        todo.append((outer, at[away], (home & (far > radius))[away]))
    if not rows:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    return np.concatenate(rows), np.concatenate(shards), np.concatenate(homes)


def linked(codes: np.ndarray, home: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a shard that links connect with another, each with its group's first one.

    Members of the largest group are compared only with fingerprints outside it, so a shard
    full of edited copies of one text takes little more time than it has rows.
    """
    group = np.arange(len(codes))
    largest, size, outside, codes_outside = -1, 1, group, codes
    for i in np.flatnonzero(home):
        member = group[i] == largest
        near = np.flatnonzero(np.bitwise_count((codes_outside if member else codes) ^ codes[i]) <= max_bits)
        if len(near) + member < 2:  # only itself
            continue
        groups = np.unique(np.append(group[outside[near] if member else near], group[i]))
        if len(groups) > 1:
            group[np.isin(group, groups[1:])] = groups[0]
            members = group == groups[0]
            if members.sum() > size:
                largest, size, outside = groups[0], members.sum(), np.flatnonzero(~members)
                codes_outside = codes[outside]
    joined = group != np.arange(len(codes))
    return codes[joined], codes[group[joined]]


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that connect all those within ``max_bits``.

    ``prints`` holds distinct values in ``fingerprint``.  Of the links in a shard only as many
    are returned as connect the same fingerprints, fewer than it holds.
    """
    spark = prints.sparkSession
    reach = max_bits // 2
    leaves = -(-prints.count() // shard_rows)
    sample = (
        prints.orderBy(F.xxhash64("fingerprint")).limit(min(SAMPLE_ROWS, 64 * leaves)).toPandas()
        if leaves > 1 else {"fingerprint": np.empty(0, np.int64)}
    )
    values = np.asarray(sample["fingerprint"], np.int64)
    halves = spark.sparkContext.broadcast(
        [plant(half, leaves, reach) for half in np.ascontiguousarray(values).view(np.uint32).reshape(-1, 2).T]
    )

    def deal(batches):
        for batch in batches:
            codes = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            parts = np.ascontiguousarray(codes).view(np.uint32).reshape(-1, 2).T
            for which, (tree, half) in enumerate(zip(halves.value, parts)):
                rows, shards, homes = route(tree, half, reach)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shards * 2 + which), pa.array(codes[rows]), pa.array(homes)],
                    ["shard", "fingerprint", "home"],
                )

    def compare(table: pa.Table) -> pa.Table:
        codes = table["fingerprint"].to_numpy().view(np.uint64)
        a, b = linked(codes, table["home"].to_numpy(), max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = prints.select("fingerprint").mapInArrow(deal, "shard bigint, fingerprint bigint, home boolean")
    return dealt.groupBy("shard").applyInArrow(compare, "a bigint, b bigint")


def _state(edges: DataFrame) -> tuple:
    """A small summary that differs between different sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(pairs: DataFrame) -> DataFrame:
    """The connected components of ``pairs``: each value ``a`` above its component's smallest, ``b``.

    Every round links the neighbours of a value to the smallest of them, first those above
    it and then those below, until each component is a star around its smallest value.
    """
    edges = cut_lineage(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a")
        edges = cut_lineage(
            small.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(lowest.select("a", F.col("m").alias("b")))
            .distinct()
        )
        before, state = state, _state(edges)
        if state == before:
            return edges


def _rooted(prints: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """Each distinct ``fingerprint`` with its component's ``root`` and the least ``first`` of its rows."""
    firsts = cut_lineage(prints.groupBy("fingerprint").agg(F.min(first).alias("first")))
    stars = components(near_pairs(firsts.select("fingerprint"), max_bits))
    rooted = firsts.join(stars.select(F.col("a").alias("fingerprint"), F.col("b").alias("root")), "fingerprint", "left")
    return rooted.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest id it is linked with.

    Documents link if their fingerprints differ in at most ``max_bits`` bits, directly or
    through others.  Texts without words, null ones too, share fingerprint 0.  Rows with the
    same or a null id each give a row; null ids never name a component unless all are null.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    rooted = _rooted(prints, F.col("doc_id"), max_bits)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of every near-duplicate group, the one with the smallest id, with all its columns.

    Only texts decide what is a duplicate: rows that repeat an id or have none are rows of
    their own, and one without an id stays if no other row of its group has one.
    """
    placed = cut_lineage(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.monotonically_increasing_id().alias("place"),
    ))
    prints = cut_lineage(fingerprints(placed.select("row.doc_id", "row.text", "place"), shingle_words, keep=("doc_id", "place")))
    rooted = _rooted(prints, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place"), max_bits)
    chosen = rooted.groupBy("root").agg(F.min("first").alias("first")).select("first.place")
    return placed.join(chosen, "place", "left_semi").select("row.*")
