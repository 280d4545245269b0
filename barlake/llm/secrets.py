"""Find credentials in texts by linking their parts.

Assigned values, cloud access keys and long hexadecimal strings are reported wherever they
stand.  Weaker candidates (account names, random-looking strings, endpoints) look like
ordinary text, so they are reported only where the parts that would complete a credential
stand close by in the same scope, a block of text between blank lines.  Candidates are
joined with the complementary parts by position, in the order of the text.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from barlake.llm.text import map_texts

#: Characters between parts of one credential, at most.
REACH = 300
PLACEHOLDER = "[removed]"

#: Kinds reported wherever they stand.
STRONG = ("assign", "access", "hex")
#: Weak kinds and the roles of which one part each must stand close by.
WEAK = {"user": ("secret",), "key": ("identifier",), "endpoint": ("identifier", "secret")}
KINDS = (*STRONG, *WEAK)
ROLES = {"assign": "secret", "hex": "secret", "key": "secret", "access": "identifier", "user": "identifier"}

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
USER = re.compile(
    r"""(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._+-]{3,}""", re.ASCII | re.IGNORECASE
)
KEY = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,88}={0,2}(?![A-Za-z0-9+/_=-])")
ENDPOINT = re.compile(r"""[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s"'<>]+""")
BLANK_LINE = re.compile(r"\n[ \t\r]*\n")

Span = tuple[int, int, str]


def strong_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) that are reported wherever they stand."""
    found = []
    lower = text.lower()
    if any(name in lower for name in ("passw", "secret", "token", "api")):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return found


def random_looking(value: str) -> bool:
    """Whether a string mixes cases and digits as generated keys do."""
    return len(set(value)) >= 16 and all(any(map(test, value)) for test in (str.isupper, str.islower, str.isdigit))


def weak_spans(text: str, strong: list[Span]) -> list[Span]:
    """Candidates outside ``strong`` spans that would complete a credential."""
    ends, last = [], 0
    strong = sorted(strong)
    for _, end, _ in strong:
        last = max(last, end)
        ends.append(last)
    starts = [s for s, _, _ in strong]

    def free(span: Span) -> bool:
        before = bisect_left(starts, span[1])
        return not before or ends[before - 1] <= span[0]

    lower = text.lower()
    users = []
    if any(name in lower for name in ("user", "login", "client", "account")):
        users = [s for s in ((*m.span(), "user") for m in USER.finditer(text)) if free(s)]
    if not users and not any(kind == "access" for _, _, kind in strong):
        return []  # without an identifier nothing weak is ever completed
    keys = [(*m.span(), "key") for m in KEY.finditer(text) if random_looking(m[0])]
    places = [(*m.span(), "endpoint") for m in ENDPOINT.finditer(text)] if "://" in text else []
    return [*users, *filter(free, keys), *filter(free, places)]


def linked_spans(text: str, reach: int = REACH) -> list[Span]:
    """All reported spans of a text, by start and then by kind."""
    strong = strong_spans(text)
    weak = weak_spans(text, strong)
    if weak:
        breaks = [m.start() for m in BLANK_LINE.finditer(text)]
        parts: dict[tuple[int, str], list[int]] = {}
        for start, _, kind in sorted([*strong, *weak]):
            if kind in ROLES:
                parts.setdefault((bisect_right(breaks, start), ROLES[kind]), []).append(start)

        def completed(span: Span) -> bool:
            scope = bisect_right(breaks, span[0])
            for role in WEAK[span[2]]:
                places = parts.get((scope, role), [])
                at = bisect_left(places, span[0] - reach)
                if at == len(places) or places[at] > span[1] + reach:
                    return False
            return True

        strong += filter(completed, weak)
    return sorted(strong, key=lambda s: (s[0], KINDS.index(s[2])))


def redacted(text: str, spans: list[Span]) -> str:
    """The text with a placeholder for each stretch covered by spans other than endpoints."""
    pieces, at, covered = [], 0, 0
    for start, end, kind in sorted(spans):
        if kind == "endpoint":
            continue
        if start >= covered:
            pieces += [text[at:start], PLACEHOLDER]
        covered = max(covered, end)
        at = covered
    return "".join([*pieces, text[at:]])


SPAN = StructType([StructField("start", LongType()), StructField("end", LongType()), StructField("kind", StringType())])


def scan(docs: DataFrame, keep: list[str] | None = None, reach: int = REACH, redact: bool = False) -> DataFrame:
    """Rows of ``docs`` as ``row``, with ``found``: ``spans`` and, if wanted, ``redacted``.

    Spans count characters from 0, the end excluded.  ``redacted`` is the text without its
    credentials, or null where nothing changes.  Null and empty texts have no spans; every
    row is scanned on its own, whether or not its id repeats.
    """

    def setup() -> Callable[[pa.Array], dict]:
        def find(texts: pa.Array) -> dict:
            values = texts.to_pylist()
            spans = [linked_spans(t, reach) for t in values]
            found = {"spans": [[dict(zip(("start", "end", "kind"), s)) for s in own] for own in spans]}
            if redact:
                found["redacted"] = [redacted(t, own) if own else None for t, own in zip(values, spans)]
            return found

        return find

    schema = StructType([StructField("spans", ArrayType(SPAN))] + [StructField("redacted", StringType())] * redact)
    return map_texts(docs, setup, schema, keep)


def without_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """All documents, with a placeholder for each credential; a column ``n_chars`` follows."""
    found = scan(docs, reach=reach, redact=True)
    text = F.coalesce("found.redacted", "row.text")
    values = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length("found.redacted").cast(docs.schema["n_chars"].dataType)
        values["n_chars"] = F.coalesce(length, "row.n_chars")
    return found.select(*[values.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
