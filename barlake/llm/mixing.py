"""Mix documents of several sources so that each source fills its target number of words.

Every document gets a random key from a hash of its id.  Within its source, documents are
taken in key order until the running sum of their sizes reaches the source's budget; a
budget above the source's size takes whole epochs first.  Running sums are distributed:
keys are cut into ranges, the ranges' sums are accumulated over a small table, and rows are
summed only within their range, so no task ever holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.session import cut_lineage

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: A source gives at most this many times its own size.
MAX_EPOCHS = 3
#: Documents summed in one range of random keys, in expectation.
RANGE_ROWS = 20_000

#: What ends and separates words, as a regular expression class.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)).cast("bigint"), F.lit(0).cast("bigint"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = MAX_EPOCHS) -> DataFrame:
    """The target of every source, from one row per source (``source``, ``source_size``).

    The targets share the sum of all sizes by weight.  None exceeds ``epochs`` times its
    source's size: the excess is shared among the others by weight until none is above.
    With sources ordered by how soon they fill up, those that do are the first ones, so
    running sums over that order give the final shares at once.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    room = F.col("source_size") * float(epochs)
    shares = (
        sizes.withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("full_at", room / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("weights", F.sum("weight").over(everything))
        .withColumn("filled", F.coalesce(F.sum(room).over(before), F.lit(0.0)))
        .withColumn("spent", F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        # What one unit of weight gets if exactly the sources before this one are full.
        .withColumn("unit", (F.col("total") - F.col("filled")) / (F.col("weights") - F.col("spent")))
        # The first source that does not fill up fixes the unit for it and all later ones.
        .withColumn("place", F.row_number().over(by_fill))
        .withColumn("final", F.min(F.when(F.col("unit") <= F.col("full_at"), F.struct("place", "unit"))).over(everything))
    )
    target = F.least(room, F.col("weight") * F.coalesce(F.col("final.unit"), F.lit(float("inf"))))
    return shares.select("source", "source_size", target.alias("target"))


def take(
    sizes: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS, epochs: int = MAX_EPOCHS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """How many words the mix takes of each document, from ``doc_id``, ``source``, ``size``.

    Adds ``source_size``, ``target`` and ``taken``.  A document is taken whole once for each
    epoch; the one at the cut gives only the words that still fit, so every source meets its
    target to the word.  The choice depends only on ids, sizes and ``seed``.  Equal rows and
    rows with a null id are documents of their own; among equal keys the smaller size comes
    first.  A document without words gives none.  ``sizes`` is read more than once.  Its columns ``keep``
    are kept, and settle the order of rows that are equal otherwise.
    """
    ranges = max(1, -(-sizes.count() // RANGE_ROWS))
    # A struct is never null itself, so documents without a source are grouped and joined too.
    keyed = sizes.select(
        F.struct("source").alias("of"), "doc_id", "size", F.xxhash64("doc_id", F.lit(seed)).alias("key"), *keep
    ).withColumn("range", F.floor((F.col("key") / F.lit(2.0**64) + 0.5) * ranges))
    per_range = keyed.groupBy("of", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(
        per_range.groupBy("of").agg(F.sum("range_size").alias("source_size")).select("of.source", "source_size"),
        weights, epochs,
    ).select(F.struct("source").alias("of"), "source_size", "target")
    earlier = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.withColumn("offset", F.coalesce(F.sum("range_size").over(earlier), F.lit(0))).join(targets, "of")
    ordered = (
        Window.partitionBy("of", "range").orderBy("key", "doc_id", "size", *keep).rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = (
        keyed.withColumn("within", F.coalesce(F.sum("size").over(ordered), F.lit(0)))
        .join(offsets.drop("range_size"), ["of", "range"])
        .withColumn("budget", F.round("target").cast("bigint"))
        .withColumn("whole", F.floor(F.col("budget") / F.greatest("source_size", F.lit(1))))
        .withColumn("rest", F.col("budget") - F.col("whole") * F.col("source_size"))
    )
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("offset") - F.col("within")))
    return placed.select(
        "doc_id", "of.source", "size", "source_size", "target",
        (F.col("whole") * F.col("size") + part).cast("bigint").alias("taken"), *keep,
    )


def mixed_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``take`` for documents (``doc_id``, ``source``, ``text``), whose texts are read once."""
    return take(cut_lineage(docs.select("doc_id", "source", word_count("text").alias("size"))), seed)


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed documents themselves, each as often as it is taken, with all their columns.

    Texts stay whole: the document at a source's cut is taken or left, whichever lands nearer
    the target.
    """
    placed = cut_lineage(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), word_count("text").alias("size"),
        F.monotonically_increasing_id().alias("place"),
    ))
    sizes = placed.select("row.doc_id", "row.source", "size", "place")
    times = (
        take(sizes, seed, keep=("place",)).where("taken > 0")
        .select("place", F.round(F.col("taken") / F.col("size")).cast("int").alias("times")).where("times > 0")
    )
    return placed.join(times, "place").select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")
