"""Every operator on an empty table, and on null, repeated, long and clashing input."""

import pytest

import corpus_pipeline
from barlake.llm import benchmark, jobs, lines, quality

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, found string, row int, size int"
PROSE = "the river runs past the old mill and the quiet town where nobody counts the hours any more"
ROWS = [
    (1, PROSE, "en", "a"), (2, PROSE, "en", "a"), (3, None, None, None), (4, "", "en", "b"), (5, "!!! 123", None, "b"),
    (6, "long " * 40_000 + PROSE, "en", "a"), (7, "der alte Fluss fließt an der Mühle vorbei", "de", "b"),
    (7, "der alte Fluss fließt an der Mühle vorbei", "de", "b"), (None, PROSE, "en", "a"),
]


@pytest.fixture(params=["empty", "odd"])
def docs(spark, request):
    rows = [] if request.param == "empty" else ROWS
    return spark.createDataFrame([(*r, len(r[1] or ""), 0.5, "x", 1, 2) for r in rows], SCHEMA)


@pytest.fixture
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (6, 0, 1), (6, 0, 1), (None, 1, 1)], "doc_id bigint, quality int, toxic int")


@pytest.fixture
def items(spark):
    return spark.createDataFrame([(1, PROSE), (2, None), (3, "old mill"), (3, "")], "item_id bigint, text string")


def test_stages_keep_the_columns(spark, docs, labels, items, tmp_path):
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        assert kept.count() <= 3 * docs.count(), name
    assert jobs.read(spark, str(tmp_path), "labels").count() == 4
