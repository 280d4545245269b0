"""Count the tokens that a tokenizer makes of each text, without encoding most of it.

Byte-level BPE first cuts a text into pre-tokens and encodes each on its own, so a text's
count is a sum over its pieces.  A broadcast table holds the lengths of frequent pieces: the
words that the tokenizer's own vocabulary spells out, which its makers chose by frequency.
Its size depends on the tokenizer alone.  What it misses is encoded once per worker and kept
in the worker's own cache.  Texts are read once, and no piece ever moves between machines.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from barlake.llm.text import map_texts

#: Pieces that a worker keeps before it begins its cache anew.
CACHED = 500_000

#: White space that doesn't simply separate two pieces: pairs, and all kinds but space and line end.
IRREGULAR = ["  ", " \n", "\n ", "\n\n", "\u180e"] + [chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n"]
#: A line end between words is a piece of its own, so texts can be cut there.
LINE_END = re.compile(r"(?<=\S)\n(?=\S)")


def irregular(text: str) -> bool:
    """Whether a text has other white space than single spaces and line ends between words."""
    return text[:1].isspace() or text[-1:].isspace() or any(s in text for s in IRREGULAR)


def pieces(text: str) -> list[str]:
    """The words of regular text, each with the single space before it, if any."""
    found = []
    for line in text.split("\n"):
        first, *others = line.split(" ")
        found.append(first)
        found += map(" ".__add__, others)
    return found


class Counter:
    """Counts tokens by piece, with a table of frequent pieces and a bounded cache for others."""

    def __init__(self, definition: str, table: dict[str, int]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.table, self.known = table, dict(table)
        self.line_end = self.encoded(["\n"])[0]

    def encoded(self, texts: list[str]) -> list[int]:
        """Token counts by encoding, without tokens that only mark a text's ends."""
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, text: str) -> int:
        """The number of tokens of a text, as the tokenizer itself gives it."""
        if not text:
            return 0
        odd = irregular(text) or any(s in text for s in self.specials)
        parts = LINE_END.split(text) if odd else [text]
        total = (len(parts) - 1) * self.line_end
        for part in parts:
            if odd and (irregular(part) or any(s in part for s in self.specials)):
                total += self.encoded([part])[0]
            else:
                total += part.count("\n") * self.line_end + self._looked_up(pieces(part))
        return total

    def _looked_up(self, words: list[str]) -> int:
        if len(self.known) > len(self.table) + CACHED:
            self.known = dict(self.table)
        missed = [w for w in set(words) if w not in self.known]
        if missed:
            self.known.update(zip(missed, self.encoded(missed)))
        return sum(map(self.known.__getitem__, words))


def frequent_pieces(counter: Counter) -> dict[str, int]:
    """Token counts of the words that the tokenizer's vocabulary spells out."""
    ids = counter.tokenizer.get_vocab(with_added_tokens=False).values()
    words = counter.tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    whole = sorted({w for w in words if w and not irregular(w[1:]) and not any(s in w for s in counter.specials)})
    return dict(zip(whole, counter.encoded(whole)))


def token_counts(docs: DataFrame, tokenizer: str, keep: list[str] | None = None) -> DataFrame:
    """Rows of ``docs`` as ``row``, with ``found``: ``n_tokens`` by the tokenizer file given.

    The file is a byte-level BPE of the ``tokenizers`` library; its contents travel with the
    job, so only the machine that starts it needs the file.  Strings of special tokens within
    a text count as the library treats them by default.  Null and empty texts have no tokens.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent_pieces(Counter(definition, {}))))

    def setup() -> Callable[[pa.Array], dict]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        own = worker_counter(*shared.value)
        return lambda texts: {"n_tokens": [own.count(t) for t in texts.to_pylist()]}

    return map_texts(docs, setup, StructType([StructField("n_tokens", LongType())]), keep)


@functools.lru_cache(maxsize=1)
def _kept(definition: str) -> list[Counter]:
    return []


def worker_counter(definition: str, table: dict[str, int]) -> Counter:
    """This worker's counter, which keeps its cache from one task to the next."""
    kept = _kept(definition)
    if not kept or kept[0].table != table:
        kept[:] = [Counter(definition, table)]
    return kept[0]
