"""Identify languages with error-correcting output codes.

Every language has a codeword, and for each of its bits a binary classifier over character
n-grams predicts whether a text's language has that bit set.  Decoding compares the
predictions with all codewords, weighing each bit by how reliable its classifier proved, and
takes the nearest codeword.  A text about as near to a second one is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StringType, StructField, StructType

from barlake.llm.text import map_texts, mix

#: Labelled texts that the classifiers are fitted on at most, as many of each language.
MAX_TEXTS = 2000
#: Hashed n-gram features, of one, two and three bytes.
FEATURES = 4096
NGRAMS = (1, 2, 3)
#: Bytes counted at once.
PIECE = 1 << 20
#: A text is ambiguous if the best language is less than this many times as likely as the next.
MARGIN = 3.0
UNKNOWN = "und"

_OTHERS = bytes(b for b in range(128) if not chr(b).isalpha())
_BLANKED = bytes(32 if b in _OTHERS else b for b in range(256))


def features(text: str) -> np.ndarray:
    """The text's n-gram counts, hashed, damped and scaled to length one."""
    data = text.lower().encode("utf-8", "replace").translate(_BLANKED)
    data = b" " + b" ".join(data.split()) + b" "
    counts = np.zeros(FEATURES)
    for at in range(0, len(data), PIECE):
        codes = np.frombuffer(data[at : at + PIECE + max(NGRAMS) - 1], np.uint8).astype(np.uint64)
        for n in NGRAMS:
            if len(codes) >= n:
                gram = codes[: min(PIECE, len(codes) - n + 1)] + np.uint64(n << 32)
                for i in range(1, n):
                    gram = gram * np.uint64(256) + codes[i : i + len(gram)]
                counts += np.bincount((mix(gram) % np.uint64(FEATURES)).astype(np.int64), minlength=FEATURES)
    counts = np.sqrt(counts)
    return (counts / max(1e-9, float(np.linalg.norm(counts)))).astype(np.float32)


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """A codeword of bits for each language, far apart in number of differing bits.

    Up to seven languages get all the ways to split them in two; more get the random code with
    the largest least distance of several, with some ten bits for each doubling.
    """
    if languages <= 7:
        splits = [
            [int(i in group) for i in range(languages)]
            for size in range(1, languages) for group in combinations(range(1, languages), size)
        ]
        return np.array(splits or [[1] * languages], dtype=np.int8).T
    rng = np.random.default_rng(seed)
    bits = int(np.ceil(10 * np.log2(languages)))
    best, distance = None, -1
    for _ in range(50):
        code = rng.integers(0, 2, (languages, bits), dtype=np.int8)
        signs = 2 * code.astype(np.int32) - 1
        apart = (bits - signs @ signs.T) // 2 + bits * np.eye(languages, dtype=np.int32)
        if apart.min() > distance and 0 < code.sum(axis=0).min() and code.sum(axis=0).max() < languages:
            best, distance = code, apart.min()
    return best


@dataclass(frozen=True)
class Model:
    """Languages, their codewords as signs, each bit's classifier and its reliability."""

    languages: list[str]
    signs: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def decode(self, x: np.ndarray) -> np.ndarray:
        """How likely each language is for each row of features; rows sum to one."""
        margins = x @ self.weights + self.bias
        # The logistic loss of every bit against every codeword, weighed by the bit's reliability.
        loss = np.logaddexp(0, -margins[:, None, :] * self.signs[None]) @ self.trust
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return odds / odds.sum(axis=1, keepdims=True)


def _classifiers(x: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One logistic classifier per column of ``bits``, by accelerated gradient descent."""
    w, b = np.zeros((x.shape[1], bits.shape[1]), np.float32), np.zeros(bits.shape[1], np.float32)
    vw, vb = np.zeros_like(w), np.zeros_like(b)
    rate = 3.0
    for _ in range(120):
        p = 1 / (1 + np.exp(-np.clip(x @ w + b, -50, 50)))
        error = (p - bits).astype(np.float32) / len(x)
        vw = 0.9 * vw - rate * (x.T @ error + np.float32(1e-5) * w)
        vb = 0.9 * vb - rate * error.sum(axis=0)
        w, b = w + vw, b + vb
    return w, b


def fit(docs: DataFrame, most: int = MAX_TEXTS) -> Model:
    """A model from the texts (``text``) of ``docs`` with a language (``lang``).

    At most ``most`` texts are used, as many of each language and chosen by a hash of the text,
    a fifth of them to measure each bit's reliability.  Each language needs some: those beyond
    an eighth of ``most``, the rarest, are not learnt.  Null languages and texts without letters
    teach nothing.  Without any language, every text is unknown.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counted = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max(1, most // 8)).collect()
    per_language = most // max(1, len(counted))
    shares = {r["lang"]: min(1.0, 3 * per_language / r["count"]) for r in counted}
    if not shares:
        return Model([], np.zeros((0, 1)), np.zeros((FEATURES, 1)), np.zeros(1), np.ones(1))
    share = F.create_map(*[F.lit(v) for pair in shares.items() for v in pair])[F.col("lang")]
    # Hashes thin out each language to about three times the bound before texts are compared.
    place = F.xxhash64("text") / F.lit(2.0**64) + 0.5
    order = Window.partitionBy("lang").orderBy("place")
    picked = (
        known.withColumn("place", place).where(F.col("place") <= share)
        .where(F.col("text").rlike(r"\p{L}"))
    )

    def setup() -> Callable[[pa.Array], dict]:
        return lambda texts: {"x": [features(t).tobytes() for t in texts.to_pylist()]}

    rows = (
        map_texts(picked, setup, StructType([StructField("x", BinaryType())]), keep=["lang", "place"])
        .select("row.lang", "row.place", "found.x")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
        .orderBy("lang", "rank").select("lang", "rank", "x").collect()
    )
    languages = sorted({r["lang"] for r in rows})
    x = np.frombuffer(b"".join(r["x"] for r in rows), np.float32).reshape(-1, FEATURES)
    code = codewords(len(languages))
    bits = code[[languages.index(r["lang"]) for r in rows]]
    tested = np.array([r["rank"] % 5 == 0 for r in rows], dtype=bool)
    weights, bias = _classifiers(x[~tested], bits[~tested])
    wrong = (((x[tested] @ weights + bias) > 0) != bits[tested]).sum(axis=0)
    right = 1 - (wrong + 1) / (tested.sum() + 2)
    trust = np.clip(np.log(right / (1 - right)), 0.01, None)
    return Model(languages, 2.0 * code - 1, weights, bias, trust / trust.mean())


def identified(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """Rows of ``docs`` as ``row``, with ``found``: ``language``, ``score`` and ``ambiguous``.

    The score is the likelihood of the nearest codeword against all others.  Null texts and
    texts without a letter are unknown, with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def setup() -> Callable[[pa.Array], dict]:
        own = shared.value

        def find(texts: pa.Array) -> dict:
            values = texts.to_pylist()
            language, score = [UNKNOWN] * len(values), np.zeros(len(values))
            ambiguous = np.zeros(len(values), bool)
            at = [i for i, t in enumerate(values) if own.languages and any(map(str.isalpha, t))]
            for first in range(0, len(at), 256):
                part = at[first : first + 256]
                odds = own.decode(np.stack([features(values[i]) for i in part]))
                ranked = np.sort(odds, axis=1)
                for i, best in zip(part, odds.argmax(axis=1)):
                    language[i] = own.languages[best]
                score[part] = ranked[:, -1]
                if odds.shape[1] > 1:
                    ambiguous[part] = ranked[:, -1] < MARGIN * ranked[:, -2]
            return {"language": language, "score": score, "ambiguous": ambiguous}

        return find

    schema = StructType([
        StructField("language", StringType()), StructField("score", DoubleType()), StructField("ambiguous", BooleanType()),
    ])
    return map_texts(docs, setup, schema, keep)
