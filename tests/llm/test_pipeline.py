"""The corpus pipeline's stages on odd, repeated and missing rows.  Texts and labels are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from gleaner.llm.common import stage

# Columns that the stages could add themselves are the documents' own here.
COLUMNS = "doc_id long, text string, lang string, source string, domain string, epoch int, score double"


def _texts():
    draw = random.Random(3)
    words = [" ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(80)) for _ in range(12)]
    near = words[0].rsplit(" ", 2)[0] + " other end"
    return [*words, words[1], words[1], near, None, "", " \t\n", "one", "x" * 100_000]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en" if i % 4 else None, f"s{i % 3}", "own", 7, 0.5) for i, t in enumerate(_texts())]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(len(rows))], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.mark.parametrize("name,apply", corpus_pipeline.STAGES[:-1], ids=lambda x: x if isinstance(x, str) else "")
def test_stages_keep_columns_and_take_no_rows(spark, tables, name, apply):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = apply(spark, docs, tables)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert rows and {tuple(r) for r in rows} <= {tuple(r) for r in docs.collect()}
    assert apply(spark, stage(docs.limit(0), "no-rows"), tables).count() == 0


def test_one_of_each_group_of_copies_stays(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, apply in corpus_pipeline.STAGES[:3]:
        docs = stage(apply(spark, docs, tables), name.replace(" ", "-"))
    kept = [r["doc_id"] for r in docs.select("doc_id").collect()]
    # 12 and 13 repeat text 1; 0 and 14 are near copies; a null text equals an empty one.
    copies = [{1, 12, 13}, {0, 14}, {15, 16}]
    assert len(kept) == len(set(kept)) and all(len(group & set(kept)) == 1 for group in copies)
    assert set(kept).union(*copies) == set(range(len(_texts())))
