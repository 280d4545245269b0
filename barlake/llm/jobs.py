"""Named jobs over the text tables: each takes ``(spark, root)``, with ``<root>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import benchmark, fluency, language, lines, mixing, passages, quality, repeats, secrets, simhash, tokens, toxicity
from barlake.llm.text import in_fold
from barlake.sources.landing import table_path

#: Tokens that fit a training context.
CONTEXT = 1024


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def joined_hash(parts: Column) -> Column:
    """SHA-256, in lower-case hexadecimal digits, of strings joined by commas."""
    return F.sha2(F.array_join(parts, ",").cast("binary"), 256)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words it shares with benchmark items in spans of 13 or more."""
    found = benchmark.contamination(read(spark, root, "documents"), read(spark, root, "benchmark"), keep=["doc_id"])
    names = F.array_sort(F.transform("found.items", lambda i: i.cast("string")))
    return found.select(
        "row.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("bigint").alias("n_items"),
        joined_hash(names).alias("items_sha256"), "found.contaminated",
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(read(spark, root, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words a mix of the sources by weight takes."""
    found = mixing.mixed_sizes(read(spark, root, "documents"))
    return found.select("doc_id", "size", "source_size", "target", "taken", "source")


def credential_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the credentials found in its text: counts, and where they stand."""
    found = secrets.scan(read(spark, root, "documents"), keep=["doc_id"])

    def place(span: Column) -> Column:
        return F.concat_ws(":", span.kind, span.start, span.end)

    strong = F.filter("found.spans", lambda s: s.kind.isin(*secrets.STRONG))
    kinds = F.transform("found.spans", lambda s: s.kind)
    counts = [
        F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("bigint").alias(f"n_{kind}") for kind in secrets.STRONG
    ]
    return found.select(
        "row.doc_id", *counts, joined_hash(F.transform(strong, place)).alias("base_sha256"),
        F.array_join(F.transform("found.spans", place), ",").alias("spans"),
    )


def toxicity_model(spark: SparkSession, root: str, docs: DataFrame) -> toxicity.Model:
    """A model of the labels of ``docs``, one fold of which stays unseen for testing."""
    labels = read(spark, root, "labels").where(~in_fold("doc_id", 3, 1))
    return toxicity.fit(docs, labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how likely its text is to be toxic, and whether its label was held out."""
    docs = read(spark, root, "documents")
    found = toxicity.scored(docs, toxicity_model(spark, root, docs), keep=["doc_id"])
    return found.select(
        "row.doc_id", in_fold("row.doc_id", 3, 1).alias("held_out"), "found.score",
        (F.col("found.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the language its text is in, learnt from the documents not held out."""
    docs = read(spark, root, "documents")
    held_out = in_fold("doc_id", 4, 2)
    found = language.identified(docs, language.fit(docs.where(~held_out)), keep=["doc_id"])
    return found.select(
        "row.doc_id", in_fold("row.doc_id", 4, 2).alias("held_out"), F.col("found.language").alias("lang_pred"),
        "found.score", "found.ambiguous",
    )


def token_lengths(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per document, its bytes and its tokens by ``byte_bpe_50k.json`` in a folder of tokenizers.

    The folder is the one that the environment variable TOKENIZER_DIR names unless given.
    """
    docs = read(spark, root, "documents").withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"))
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = tokens.token_counts(docs, path, keep=["doc_id", "n_bytes"])
    return found.select("row.doc_id", "row.n_bytes", "found.n_tokens", (F.col("found.n_tokens") > CONTEXT).alias("over_limit"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its text's quality measures and whether the quality rules keep it."""
    return quality.judged(read(spark, root, "documents"), read(spark, root, "labels"))


def fluency_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its text's log10 probability by word counts and by the model of word pairs."""
    docs = read(spark, root, "documents")
    found, tokens_seen = fluency.scored(docs, ~in_fold("doc_id", 10, 0), keep=["doc_id"])
    return found.select(
        "row.doc_id", in_fold("row.doc_id", 10, 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(tokens_seen).cast("bigint").alias("train_tokens"), "base_score", "score",
    )


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with others, small edits included."""
    return passages.repeated_passages(read(spark, root, "documents"))


def lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its lines stand in ten documents or more, and a hash of the others."""
    found = lines.without_common_lines(read(spark, root, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def repetition(docs: DataFrame) -> DataFrame:
    """Per document of ``docs``, its stretches of periodic words, and a hash of its text without repetition.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (length by period, in thousandths) are
    those of the longest stretch.
    """
    found = repeats.collapsed(docs.select("doc_id", "text"))
    places = F.transform("stretches", lambda s: F.concat(s.start, F.lit(","), s.length, F.lit(","), s.period, F.lit("\n")))
    longest = F.array_min(F.transform("stretches", lambda s: F.struct((-s.length).alias("less"), s.start.alias("start"), s.period.alias("period"))))
    length = -F.col("longest.less")
    return found.withColumn("longest", longest).select(
        "row.doc_id", F.size("stretches").cast("bigint").alias("n_runs"), "longest.start", length.alias("length"), "longest.period",
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(places, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("collapsed_sha256"),
    )
