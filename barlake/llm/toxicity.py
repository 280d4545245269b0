"""Score texts for toxicity by their highest-scoring passages.

A labelled sample gives each word a log-odds: how much likelier it stands in a toxic text.
Counts are smoothed by Dirichlet priors in two steps, a word's towards those of its stem and
a stem's towards the average, so rare words say little.  Other words cost a little each.  One
linear scan then finds all maximal-scoring segments of a text.  Extreme-value theory gives
the score that a clean text of the same length reaches by chance, and the excess over it,
summed over the significant passages, is calibrated to a probability on further labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from barlake.llm.text import map_texts, slices
from barlake.session import cut_lineage

#: Labelled texts that a model is fitted on at most, half for words and half for calibration.
MAX_LABELLED = 40_000
#: Texts' worth of counts that the prior of a word or stem adds.
PRIOR = 10.0
#: Letters of a word that make its stem.
STEM_LETTERS = 5
#: Log-odds from which a word counts towards a passage, and what every other word costs.
LEAST_GAIN, COST = 1.5, 0.05
#: A text is called toxic from this score on.
THRESHOLD = 0.7

WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Model:
    """Log-odds of words and stems, the extreme-value rate, and the calibration's two weights."""

    words: dict[str, float]
    stems: dict[str, float]
    rate: float
    bias: float
    slope: float

    def passages(self, text: str) -> list[tuple[int, int, float]]:
        """Significant passages: first word, last word, and their excess over chance."""
        found = WORD.findall(text.lower())
        words, stems = self.words, self.stems
        hits = [(i, g) for i, w in enumerate(found) if (g := words.get(w) or stems.get(w[:STEM_LETTERS], 0.0)) >= LEAST_GAIN]
        excess = ((a, b, self.rate * s - math.log(len(found))) for a, b, s in best_segments(hits, COST))
        return [x for x in excess if x[2] > 0]

    def evidence(self, text: str) -> float:
        return math.log1p(sum(x for _, _, x in self.passages(text)))

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, self.bias + self.slope * evidence)))


def best_segments(hits: list[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments, given positions that gain and a cost for all others.

    Segments are kept with the running total before and after them, and a link to the nearest
    earlier one that begins lower.  A new segment follows these links, and joins earlier ones
    as long as that raises the total; no segment is looked at often, so the scan is linear.
    """
    kept: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for at, gain in hits:
        total -= cost * (at - last - 1)
        first, low, high = at, total, total + gain
        total, last = high, at
        lower = len(kept) - 1
        while True:
            while lower >= 0 and kept[lower][2] >= low:
                lower = kept[lower][4]
            if lower < 0 or kept[lower][3] >= high:
                break
            first, _, low, _, further = kept[lower]
            del kept[lower:]
            lower = further
        kept.append((first, at, low, high, lower))
    return [(a, b, high - low) for a, b, low, high, _ in kept]


def _counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and clean texts of ``sample`` each word stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                counts = Counter(), Counter()
                for text, toxic in zip(batch.column(0).slice(a, b - a).to_pylist(), batch.column(1).slice(a, b - a).to_pylist()):
                    counts[toxic].update(set(WORD.findall(text.lower())))
                words = list(counts[0].keys() | counts[1].keys())
                yield pa.RecordBatch.from_pydict({
                    "word": words, "toxic": [counts[1][w] for w in words], "clean": [counts[0][w] for w in words]
                })

    return (
        sample.select("text", "toxic").mapInArrow(run, "word string, toxic bigint, clean bigint")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _share(prior: Column) -> Column:
    """The toxic share of a word's or stem's texts, drawn towards ``prior``."""
    return (F.col("toxic") + PRIOR * prior) / (F.col("toxic") + F.col("clean") + PRIOR)


def _gain(share: Column, average: float) -> Column:
    """Log-odds of a share against the average one."""
    return F.log(share / (1 - share)) - math.log(average / (1 - average))


def _rate(gains: np.ndarray, clean: np.ndarray, total: float) -> float:
    """The rate at which chance scores of clean text thin out: where the mean of e^(rate x score) is 1."""
    shares = (clean + 0.5) / (total + 0.5 * len(clean) + 1)
    low, high = 1e-6, 50.0
    for _ in range(60):
        mid = (low + high) / 2
        grown = np.sum(shares * np.exp(np.minimum(mid * gains, 700))) + (1 - shares.sum()) * math.exp(-mid * COST)
        low, high = (mid, high) if grown < 1 else (low, mid)
    return low


def _calibrate(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Bias and slope of a logistic fit, held by a weak prior where labels are one-sided."""
    x = np.stack([np.ones(len(evidence)), evidence], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        slope = x.T @ (p - toxic) + 0.1 * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
        w -= np.clip(step, -2, 2)
    return float(w[0]), max(0.0, float(w[1]))


def fit(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> Model:
    """A model from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs``.

    At most ``most`` labelled texts are used, chosen by a hash of their ids; equal texts count
    once.  Repeated labels of a document or of equal texts count as toxic if one is.  Without labels of both
    kinds no word has log-odds, and every text gets the same score.
    """
    spark = docs.sparkSession
    chosen = (
        labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    sample = cut_lineage(
        docs.select("doc_id", "text").where("text IS NOT NULL")
        .join(F.broadcast(chosen), "doc_id")  # at most ``most`` pairs of numbers
        .withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)))
        .groupBy("text", "half").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    halves = [sample.where(F.col("half") == h) for h in (0, 1)]
    counts = cut_lineage(_counts(halves[0]))
    toxic, clean = (float(x or 0) for x in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    words, stems, rate = {}, {}, 1.0
    if toxic and clean:
        average = toxic / (toxic + clean)
        by_stem = (
            counts.groupBy(F.substring("word", 1, STEM_LETTERS).alias("stem"))
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .withColumn("share", _share(F.lit(average))).withColumn("stem_gain", _gain(F.col("share"), average))
        )
        telling = cut_lineage(
            counts.withColumn("stem", F.substring("word", 1, STEM_LETTERS))
            .join(by_stem.select("stem", "share", "stem_gain"), "stem")
            .withColumn("gain", _gain(_share(F.col("share")), average))
            .where((F.col("gain") >= LEAST_GAIN) | (F.col("stem_gain") >= LEAST_GAIN))
        ).toPandas()
        words = dict(zip(telling["word"], telling["gain"]))
        stems = {s: g for s, g in zip(telling["stem"], telling["stem_gain"]) if g >= LEAST_GAIN}
        rate = _rate(telling["gain"].to_numpy(float), telling["clean"].to_numpy(float), clean)
    model = Model(words, stems, rate, 0.0, 0.0)
    seen = _evidence(halves[1], model, ["toxic"]).select("row.toxic", "found.evidence").toPandas()
    bias, slope = _calibrate(seen["evidence"].to_numpy(float), seen["toxic"].to_numpy(float))
    return Model(words, stems, rate, bias, slope)


def _evidence(docs: DataFrame, model: Model, keep: list[str] | None) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its words come from a bounded sample

    def setup() -> Callable[[pa.Array], dict]:
        own = shared.value

        def find(texts: pa.Array) -> dict:
            evidence = [own.evidence(t) for t in texts.to_pylist()]
            return {"evidence": evidence, "score": [own.score(x) for x in evidence]}

        return find

    return map_texts(docs, setup, StructType([StructField("evidence", DoubleType()), StructField("score", DoubleType())]), keep)


def scored(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """Rows of ``docs`` as ``row``, with ``found``: the toxicity ``score`` from 0 to 1, and ``evidence``.

    Null and empty texts have no toxic passage and get the lowest score.  Each row is scored
    on its own, whether or not its id repeats.
    """
    return _evidence(docs, model, keep)
