"""Shared lines, periodic words and spelling variants against plain restatements, on made-up texts."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from barlake.llm import lines, repeats, variants


def line_key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\t\n\x0b\x0c\r"))


def without_shared(texts, least_docs):
    found = Counter(k for t in texts for k in {line_key(line) for line in (t or "").split("\n")} if k)
    kept = [[line for line in (t or "").split("\n") if found[line_key(line)] < least_docs or not line_key(line)] for t in texts]
    return sorted((t or "", "\n".join(k), len((t or "").split("\n")), len((t or "").split("\n")) - len(k)) for t, k in zip(texts, kept))


def test_shared_lines_go_everywhere(spark):
    rng = random.Random(3)
    pool = [f"Line {i} é" for i in range(40)] + ["", "  ", "\tline 1 É", " LINE 2 é\r", "line 3 é"]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 9))) for _ in range(60)] + [None, "", "\n\n", "Line 5 é", "Line 5 é"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, kept int")
    found = lines.without_common_lines(docs, least_docs=5).collect()
    assert sorted((r["row"]["text"] or "", r["kept"], r["n_lines"], r["n_dropped"]) for r in found) == without_shared(texts, 5)
    assert any(r["n_dropped"] for r in found) and {r["row"]["kept"] for r in found} == {1}


def test_a_store_merges_runs_and_counts_over_all_batches(spark, tmp_path):
    store = lines.LineStore(spark, str(tmp_path), least_docs=4)
    batches = [[f"always\nbatch {i}\n{'early' if i < 3 else 'late'}"] for i in range(11)]
    for batch in batches:
        store.add(spark.createDataFrame([(t,) for t in batch], "text string"))
    again = lines.LineStore(spark, str(tmp_path), least_docs=4)
    assert sorted(again.runs().values()) == [0, 0, 2]
    wanted = spark.createDataFrame([("always\nlate",)], "text string").select(lines.line_hashes("text").alias("h")).first()["h"]
    assert {r["line"] for r in again.common().collect()} == set(wanted)


def periodic(words):
    """Every maximal stretch of each period, compared word by word."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period - start), period)
            at += 1
    return {(start, length, period) for (start, length), period in found.items()}


def looping(rng, size, letters):
    words = [str(rng.randrange(letters)) for _ in range(size)]
    first = rng.randrange(size)
    period = 1 + rng.randrange((size - first) // 4 + 1)
    return words[:first] + [words[first + i % period] for i in range(size - first)]


def test_repeating_stretches(spark):
    rng = random.Random(4)
    texts = [looping(rng, rng.randrange(1, 150), rng.choice([1, 2, 3, 50])) for _ in range(300)]
    texts += [looping(rng, 20_000, 1000), ["a"] * 9000, ["a", "b"] * 40 + ["c"] + ["a", "b"] * 40]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(-1, None), (-2, ""), (-3, " \n")], "key int, text string")
    for r in repeats.collapsed(docs.repartition(3)).collect():
        words = texts[r["row"]["key"]] if r["row"]["key"] >= 0 else []
        own = {(s["start"], s["length"], s["period"]) for s in r["stretches"]}
        if len(words) < 1000:
            assert own == periodic(words)
        for start, length, period in own:
            part = words[start : start + length]
            assert part[period:] == part[:-period]
        dropped = {i for s, length, p in own for i in range(s + p, s + length)}
        assert r["kept"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("period", [1, 100, 255, 256, 700, 3000])
def test_stretches_over_many_tiles(period):
    rng = random.Random(period)
    lead, tail = [f"x{i}" for i in range(5000)], [f"y{i}" for i in range(5000)]
    root = [f"r{rng.random()}" for _ in range(period)]
    body = root * (60_000 // period)
    ends = [[], []]
    for text, start, until, found in repeats.fragments(pa.array(["short", " ".join(lead + body + tail)])):
        assert (text == 1).all() and (found % period == 0).all()
        own = found == period
        ends[0] += start[own].tolist()
        ends[1] += until[own].tolist()
    pieces = sorted(zip(*ends))
    assert pieces[0][0] == 5000 and max(ends[1]) == 5000 + len(body)
    assert all(later[0] + period <= max(p[1] for p in pieces[: i + 1]) for i, later in enumerate(pieces[1:]))


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("aabé") for _ in range(rng.randrange(4, 8))): rng.choice([1, 2, 3, 30, 400]) for _ in range(300)}
    texts = [" ".join([w.upper() if "é" not in w else w] * n) for w, n in words.items()] + [None, "", "12 ?", "z" * 100_000 + " " + "z" * 100_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = {w: n for w, n in words.items() if n >= 2} | {"z" * 100_000: 2}
    form, links = {}, {}
    for w in counts:
        links[w] = [x for x in counts if near(w, x)] if len(w) < 10 else []
        best = min(links[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    found = variants.spelling_variants(docs, least_chars=4).collect()
    assert {tuple(r) for r in found} == {(w, form[w], root(w), n, len(links[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form[w] and form[form[w]] for w in counts) and len(found) == len(counts)
