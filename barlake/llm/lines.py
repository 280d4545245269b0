"""Drop lines that many documents share, with levelled runs of line hashes.

A store keeps, for every line met so far, in how many documents it stands.  Documents arrive in
batches.  A batch's lines are first anti-joined with the lines already known to be common, which
need no more counting; the rest are counted and added as a new run, sorted by line.  Whenever a
level holds ``FAN`` runs, they are merged into one run of the next level, so a store of any age
has few runs, and each line is rewritten only once a level.  Lines travel as 64-bit hashes.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.text import apart, text_key
from barlake.session import fresh_dir

#: Lines of at least so many characters that stand in so many documents are dropped.
LEAST_CHARS, LEAST_DOCS = 1, 10
#: Runs of one level that are merged into a run of the next.
FAN = 3
#: Batches that a whole table is added in.
BATCHES = 4

BLANKS = "\x20\t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN = "line bigint, docs bigint"
LOG = "run string, level int"


def split_lines(text: str) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), "\n", -1)


def line_hashes(text: str, least_chars: int = LEAST_CHARS) -> Column:
    """A hash of every line without outer blanks and in lower case (A-Z only); null for shorter lines."""
    given = F.coalesce(F.col(text).cast("string"), F.lit(""))
    # Both ways agree on texts in ASCII, where the first is faster.
    folded = F.when(F.octet_length(given) == F.char_length(given), F.lower(given)).otherwise(F.translate(given, UPPER, LOWER))
    bare = F.transform(F.split(folded, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)))
    return F.transform(bare, lambda line: F.when(F.char_length(line) >= max(1, least_chars), F.xxhash64(line)))


class LineStore:
    """How many documents hold each line, as sorted runs in a folder that all executors reach."""

    def __init__(self, spark: SparkSession, folder: str, least_docs: int = LEAST_DOCS, least_chars: int = LEAST_CHARS):
        self.spark, self.folder, self.least_docs, self.least_chars = spark, folder, least_docs, least_chars

    def runs(self) -> dict[str, int]:
        """The runs that count, each with its level.  A merged run's entry has level -1."""
        try:
            log = self.spark.read.schema(LOG).parquet(f"{self.folder}/log")
            rows = log.groupBy("run").agg(F.min("level").alias("level")).where("level >= 0").collect()
        except AnalysisException:  # nothing was added yet
            return {}
        return {r["run"]: r["level"] for r in rows}

    def _counts(self, runs: list[str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], RUN)
        found = self.spark.read.schema(RUN).parquet(*[f"{self.folder}/runs/{run}" for run in runs])
        return found if len(runs) == 1 else found.groupBy("line").agg(F.sum("docs").alias("docs"))

    def common(self) -> DataFrame:
        """Lines (``line``, hashed) that stand in at least ``least_docs`` of the documents added."""
        return self._counts(list(self.runs())).where(F.col("docs") >= self.least_docs).select("line")

    def _add_run(self, counts: DataFrame, level: int, merged: list[str]) -> None:
        run = uuid.uuid4().hex
        counts.sortWithinPartitions("line").write.parquet(f"{self.folder}/runs/{run}")
        # One append makes the new run count and the merged ones not, so a stop leaves the store whole.
        entries = [(run, level), *((old, -1) for old in merged)]
        self.spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")

    def add(self, docs: DataFrame) -> None:
        """Count the lines of a new batch of documents."""
        lines = docs.select(F.explode(F.array_distinct(line_hashes("text", self.least_chars))).alias("line")).where("line IS NOT NULL")
        counts = lines.groupBy("line").agg(F.count("*").alias("docs"))
        if self.runs():
            counts = counts.join(self.common(), "line", "left_anti")
        self._add_run(counts, 0, [])
        level = 0
        while len(full := [run for run, at in self.runs().items() if at == level]) >= FAN:
            self._add_run(self._counts(full), level + 1, full)
            level += 1


def without_lines(docs: DataFrame, common: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Rows of ``docs`` (``row``) with the lines whose hashes ``common`` has dropped.

    Adds ``kept`` (the other lines, joined again), ``n_lines`` and ``n_dropped``.  Null and empty
    texts keep their one empty line.
    """
    rest, row = apart(docs)
    packed = docs.select(rest, "text", text_key("text").alias("key"))
    places = (
        packed.select("key", F.posexplode(line_hashes("text", least_chars)).alias("place", "line"))
        .join(common, "line").groupBy("key").agg(F.array_sort(F.collect_set("place")).alias("places"))
    )
    lines, dropped = split_lines("text"), F.coalesce("places", F.array().cast("array<int>"))
    # The lines between two dropped ones are taken as one slice.
    gaps = F.arrays_zip(
        F.concat(F.array(F.lit(-1)), dropped).alias("after"), F.concat(dropped, F.array(F.size(lines))).alias("before")
    )
    kept = F.flatten(F.transform("gaps", lambda gap: F.slice("lines", gap.after + 2, gap.before - gap.after - 1)))
    return (
        packed.join(places, "key", "left").withColumn("lines", lines).withColumn("gaps", gaps)
        .select(
            row, F.array_join(F.when(F.size("gaps") == 1, F.col("lines")).otherwise(kept), "\n").alias("kept"),
            F.size("lines").cast("bigint").alias("n_lines"), (F.size("gaps") - 1).cast("bigint").alias("n_dropped"),
        )
    )


def without_common_lines(docs: DataFrame, least_docs: int = LEAST_DOCS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``without_lines`` for the lines that at least ``least_docs`` of ``docs`` themselves share.

    Every row counts as a document, whatever its id.  The table is added to a new store in
    batches that hold copies of a text together, so that their lines are soon known to be common.
    """
    store = LineStore(docs.sparkSession, fresh_dir(docs.sparkSession, "lines"), least_docs, least_chars)
    batch = F.pmod(F.hash("text"), F.lit(BATCHES))
    for number in range(BATCHES):
        store.add(docs.where(batch == number))
    return without_lines(docs, store.common(), least_chars)
