"""Quality rules whose cutoffs are chosen so that they seldom reject good documents.

Each rule compares one measure of a text with a cutoff.  Cutoffs are chosen per stratum on
labelled documents: the strictest one whose rate of rejecting good documents is shown, by an
exact binomial test, to lie below the rule's share of the allowed risk.  The tests of all
strata, rules and cutoffs together are corrected for their number, so with the stated
confidence no stratum loses more good documents than allowed.  Where labels don't suffice to
show that for any cutoff, the rule isn't applied.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.mixing import WORD
from barlake.session import cut_lineage

#: Good documents of a stratum that the rules together may reject, and the chance of exceeding it.
RISK, DOUBT = 0.05, 0.05

SYMBOLS = "#*$%&|<>"
SPACES = "\x20\t\n\x0b\x0c\r"
WINDOW_WORDS = 5

#: Fixed conditions: too few words, or too large a share (in percent) of repeated ones.
LEAST_WORDS, MOST_REPEATED = 10, 20

#: Each rule's measure, and the cutoffs it is tried with; a document above one is rejected.
RULES: dict[str, tuple[str, list[float]]] = {
    "symbols per word": ("n_symbols / n_words", [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0, 2.0]),
    "repeated lines": ("n_dup_lines / n_lines", [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7]),
    "repeated words": ("n_repeat_words / n_words", [0.01, 0.02, 0.05, 0.1, 0.15]),
    "capitals": ("n_capitals / word_chars", [0.1, 0.15, 0.2, 0.3, 0.5, 0.7]),
    "word length": ("word_chars / n_words", [7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0]),
}


def _without(text: Column, characters: str) -> Column:
    """The number of characters of ``text`` besides those given."""
    return F.length(F.translate(text, characters, "")).cast("bigint")


def measured(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the measures of each ``text``; a null text counts as empty.

    ``n_repeat_words`` counts the words in runs of five that stand in the text at least twice.
    Hashes of all runs are sorted with their places, so equal runs become neighbours, and the
    places of those are sorted again to add up what they cover.
    """
    none = F.array().cast("array<bigint>")
    text = F.col("_text")
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD))
    runs = F.transform(
        F.sequence(F.lit(0), F.size("_words") - WINDOW_WORDS),
        lambda i: F.xxhash64(*[F.get("_words", i + j) for j in range(WINDOW_WORDS)]),
    )
    placed = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
    again = F.filter(
        "_placed",
        lambda p, i: F.coalesce(p.run == F.get("_placed", i - 1).run, F.lit(False))
        | F.coalesce(p.run == F.get("_placed", i + 1).run, F.lit(False)),
    )
    covered = F.transform(
        "_again", lambda at, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("_again", i + 1) - at, F.lit(WINDOW_WORDS)))
    )
    kept = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("_kept")
    return (
        docs.select(kept, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("_text"))
        .withColumn("_words", F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)))
        .withColumn("_lines", lines)
        .withColumn("_runs", F.when(F.size("_words") >= WINDOW_WORDS, runs).otherwise(none))
        .withColumn("_placed", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed))
        .withColumn("_again", F.sort_array(F.transform(again, lambda p: p.at)))
        .select(
            "_kept.*",
            F.size("_words").cast("bigint").alias("n_words"),
            _without(text, SPACES).alias("word_chars"),
            (F.length(text) - _without(text, SYMBOLS)).alias("n_symbols"),
            F.size("_lines").cast("bigint").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
            F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("bigint").alias("n_repeat_words"),
            (F.length(text) - _without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).alias("n_capitals"),
        )
    )


def base_failed() -> Column:
    """Whether a text fails the fixed conditions."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def at_most(k: Column, n: Column, rate: float) -> Column:
    """The exact binomial chance of ``k`` or fewer events in ``n`` trials at ``rate``.

    It is 1 where ``k`` is no less than expected, as such counts show nothing.
    """
    start = F.struct((n * math.log1p(-rate)).alias("term"), F.exp(n * math.log1p(-rate)).alias("sum"))
    odds = math.log(rate / (1 - rate))

    def add(state: Column, i: Column) -> Column:
        term = state.term + F.log((n - i + 1) / i) + odds
        return F.struct(term.alias("term"), (state.sum + F.exp(term)).alias("sum"))

    summed = F.when(k > 0, F.aggregate(F.sequence(F.lit(1).cast("bigint"), k), start, add).sum).otherwise(start.sum)
    return F.when(k < n * rate, summed).otherwise(1.0)


def _measures() -> Column:
    """The rules' measures in order; 0 for a text without words."""
    return F.array(*[F.coalesce(F.expr(f"try_divide({a}, {b})"), F.lit(0.0)) for a, b in (m.split(" / ") for m, _ in RULES.values())])


def cutoffs(good: DataFrame, risk: float = RISK, doubt: float = DOUBT) -> DataFrame:
    """Per ``stratum`` the chosen ``cutoffs`` by rule, from the ``measures`` of good documents.

    A rule without a safe cutoff has none in the map.
    """
    grid = F.array(*[F.array(*map(F.lit, values)) for _, values in RULES.values()])
    tests = sum(len(values) for _, values in RULES.values())
    # How many of its rule's cutoffs each document exceeds; few distinct numbers per stratum.
    exceeded = (
        good.select("stratum", F.posexplode("measures").alias("rule", "measure"))
        .withColumn("above", F.size(F.filter(F.get(grid, F.col("rule")), lambda c: F.col("measure") > c)))
        .groupBy("stratum", "rule", "above").count()
    )
    strata = F.size(F.collect_set(F.struct("stratum")))
    count = exceeded.select(strata.alias("strata")).first()["strata"]
    tried = (
        exceeded.select("stratum", "rule", "above", "count", F.posexplode(F.get(grid, F.col("rule"))).alias("place", "cutoff"))
        .groupBy("stratum", "rule", "cutoff")
        .agg(F.sum("count").alias("n"), F.sum(F.when(F.col("above") > F.col("place"), F.col("count")).otherwise(0)).alias("k"))
    )
    safe = at_most(F.col("k"), F.col("n"), risk / len(RULES)) <= doubt / max(1, count * tests)
    return (
        tried.where(safe).groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))
        .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    )


def judged(docs: DataFrame, labels: DataFrame, stratum: str = "lang", keep: list[str] | None = None) -> DataFrame:
    """``keep`` (``doc_id`` by default) with all measures, ``base_failed``, ``kept`` and ``broken``.

    ``labels`` (``doc_id``, ``quality`` 1 or 0) tell good documents; of several labels of one
    document the lowest counts.  Documents without a stratum form one of their own.  ``broken``
    names the rules whose cutoff a document exceeds.  Repeated ids are judged row by row.
    """
    keep = keep or ["doc_id"]
    columns = [F.col(f"`{c}`") for c in keep]
    source = docs.select("text", F.struct(*columns).alias("row"), "doc_id", F.struct(F.col(stratum)).alias("stratum"))
    found = cut_lineage(measured(source, ["row", "doc_id", "stratum"]).withColumn("measures", _measures()))
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    chosen = cutoffs(found.where(~base_failed()).join(good, "doc_id"))
    rules = F.array(*map(F.lit, RULES))
    over = F.filter(
        F.transform("measures", lambda m, i: F.when(m > F.try_element_at("cutoffs", i), F.get(rules, i))), lambda r: r.isNotNull()
    )
    return (
        found.join(chosen, "stratum", "left")
        .withColumn("base_failed", base_failed())
        .withColumn("broken", F.coalesce(over, F.array().cast("array<string>")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
        .select("row.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")
    )
