"""Find benchmark passages in training documents by winnowing.

Both sides are fingerprinted: of all hashes of k consecutive words in a sliding window, the
smallest is kept.  Two texts that share a span as long as window and k-gram together keep the
same hash there, so a join on fingerprints finds every document with such a span.  Each hit
is then extended word by word to all the spans that the document shares with the item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from barlake.llm.text import byte_strings, gram_hashes, map_texts, slices, sliding, word_hashes, word_table
from barlake.session import cut_lineage

#: Words that a shared span has at least; a shorter item counts as a whole.
SPAN_WORDS = 13
#: A document is contaminated if at least one in so many of its words is in a shared span.
HIT_SHARE = 20

#: Bytes that separate words: all of ASCII but digits and letters.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
WORDS = word_table(SEPARATORS)
_PLAIN = bytes(32 if b in SEPARATORS else b + 32 if 65 <= b <= 90 else b for b in range(256))


def words(text: bytes) -> list[bytes]:
    """The lower-cased words of a text."""
    return text.translate(_PLAIN).split()


def winnow(hashes: np.ndarray, span: int) -> np.ndarray:
    """The smallest k-gram hash of every ``span`` consecutive words, each once."""
    k = (span + 1) // 2
    return np.unique(sliding(gram_hashes(hashes, k), span - k + 1))


def _fingerprints(df: DataFrame, key: str, spans: list[int], whole: bool) -> DataFrame:
    """Rows (``key``, ``span``, ``mark``); with ``whole``, short texts give those of their own length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                hashes, at = word_hashes(part.column(1), WORDS)
                made = []
                for i in range(len(part)):
                    own = hashes[at[i] : at[i + 1]]
                    for span in [min(len(own), spans[0])] if whole else spans:
                        if 0 < span <= len(own):
                            made.append((i, span, winnow(own, span)))
                if made:
                    rows, lengths, marks = zip(*made)
                    times = [len(m) for m in marks]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(np.repeat(rows, times))), pa.array(np.repeat(lengths, times)),
                         pa.array(np.concatenate(marks).view(np.int64))],
                        [key, "span", "mark"],
                    )

    kind = df.schema[key].dataType.simpleString()
    texts = df.select(key, F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"{key} {kind}, span bigint, mark bigint")


def shared_spans(text: bytes, items: list[bytes], span: int = SPAN_WORDS) -> tuple[int, int, list[int]]:
    """A text's words, those inside spans shared with ``items``, and which items have such spans."""
    own = words(text)
    hit = np.zeros(len(own) + 1, np.int64)
    by_length: dict[int, dict[bytes, list[int]]] = {}
    for i, item in enumerate(items):
        theirs = words(item)
        n = min(span, len(theirs))
        for j in range(len(theirs) - n + 1 if n else 0):
            by_length.setdefault(n, {}).setdefault(b" ".join(theirs[j : j + n]), []).append(i)
    found: set[int] = set()
    for n, known in by_length.items():
        for j, window in enumerate(map(b" ".join, zip(*[own[i:] for i in range(n)]))):
            if window in known:
                found.update(known[window])
                hit[j] += 1
                hit[j + n if j + n < len(hit) else -1] -= 1
    return len(own), int((np.cumsum(hit)[: len(own)] > 0).sum()), sorted(found)


def contamination(docs: DataFrame, benchmark: DataFrame, span: int = SPAN_WORDS, keep: list[str] | None = None) -> DataFrame:
    """Rows of ``docs`` as ``row``, with ``found``: ``n_words``, ``n_hit``, ``items``, ``contaminated``.

    A word is hit if ``span`` consecutive words around it stand in a benchmark item too, or a
    whole item that is shorter.  ``items`` lists the distinct ids of the items with such spans.
    A document is contaminated if at least one in ``HIT_SHARE`` of its words is hit.  Null
    texts have no words, and items without words occur nowhere.  Every row is judged on its
    own, also if it repeats an id or has none.
    """
    items = benchmark.select(F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item"), "item_id", "text")
    theirs = cut_lineage(_fingerprints(items, "item", [span], whole=True))
    lengths = sorted(r.span for r in theirs.select("span").distinct().collect())
    # Rows that share this hash only share their suspects, each of which is compared word by word.
    text_key = F.xxhash64("doc_id", "text").alias("text_key")
    ours = _fingerprints(docs.select(text_key, "text"), "text_key", lengths, whole=False)
    pairs = ours.join(theirs, ["span", "mark"]).select("text_key", "item").distinct()
    suspects = cut_lineage(
        pairs.join(items.dropDuplicates(["item"]), "item")
        .groupBy("text_key").agg(F.collect_list(F.struct("item_id", "text")).alias("suspects"))
    )
    columns = docs.columns if keep is None else keep
    joined = (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), text_key, "text")
        .join(suspects, "text_key", "left")
    )

    def setup() -> Callable[[pa.Array, pa.Array], dict]:
        def find(texts: pa.Array, listed: pa.Array) -> dict:
            found: dict[str, list] = {"n_words": [], "n_hit": [], "items": [], "contaminated": []}
            for text, known in zip(byte_strings(texts), listed.to_pylist()):
                n, hit, which = shared_spans(text, [(k["text"] or "").encode() for k in known or []], span)
                found["n_words"].append(n)
                found["n_hit"].append(hit)
                found["items"].append(list(dict.fromkeys(known[i]["item_id"] for i in which)))
                found["contaminated"].append(hit > 0 and HIT_SHARE * hit >= n)
            return found

        return find

    schema = StructType([
        StructField("n_words", LongType()), StructField("n_hit", LongType()),
        StructField("items", ArrayType(benchmark.schema["item_id"].dataType)), StructField("contaminated", BooleanType()),
    ])
    return map_texts(joined, setup, schema, keep=["row"], also=["suspects"]).select("row.row", "found")


def decontaminate(docs: DataFrame, benchmark: DataFrame, span: int = SPAN_WORDS) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    return contamination(docs, benchmark, span).where("NOT found.contaminated").select("row.*")
