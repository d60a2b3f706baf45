"""The stages from raw documents to packed sequences, alone and in a row, on made-up documents."""

from __future__ import annotations

import os
import uuid

import pytest

import corpus_pipeline

from .conftest import prose

# Columns of documents, and extra ones named like those that the operators add.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
EXTRA = ["quality", "found", "n_words", "n_removed", "document", "shortened"]
PASSAGE, QUESTION = prose(60, 90), prose(30, 91)


@pytest.fixture(scope="module")
def tables(spark, scratch):
    """A folder with documents 1 to 9, of which 1, 3 and 6 should stay whole."""
    texts = {
        1: prose(300, 1, 10**6),
        2: prose(300, 1, 10**6),  # copy of 1
        3: PASSAGE + " " + prose(200, 3, 10**6),
        4: prose(200, 4, 10**6) + " " + PASSAGE,  # loses the passage
        5: prose(100, 5, 10**6) + " " + QUESTION,  # contaminated
        6: prose(100, 6, 10**6),
        7: "too short",
        8: None,
        9: "",
    }
    folder = os.path.join(scratch, "stages-" + uuid.uuid4().hex[:8])
    rows = [(k, text, "en", None, len(text or ""), *["kept as it is"] * len(EXTRA)) for k, text in texts.items()]
    spark.createDataFrame(rows, COLUMNS + "".join(f", {name} string" for name in EXTRA)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


@pytest.mark.parametrize(
    "stage,stay",
    [
        (corpus_pipeline.keep_good_quality, [1, 2, 3, 4, 5, 6]),
        (corpus_pipeline.drop_near_duplicates, [1, 3, 4, 5, 6, 7, 8]),  # 8 and 9 have no words, so they are alike
        (corpus_pipeline.cut_repeated_passages, [1, 3, 4, 5, 6, 7, 8, 9]),
        (corpus_pipeline.drop_contaminated, [1, 2, 3, 4, 6, 7, 8, 9]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_a_stage_drops_what_it_should_and_keeps_all_columns(spark, tables, stage, stay):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = stage(spark, docs, folder)
    assert found.dtypes == docs.dtypes
    rows = found.orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == stay
    for r in rows:
        assert all(r[name] == "kept as it is" for name in EXTRA)
        cut = stage is corpus_pipeline.cut_repeated_passages and r.doc_id == 4
        assert r.text == (texts[4].removesuffix(" " + PASSAGE) if cut else texts[r.doc_id])
        assert r.n_chars == (None if r.text is None and stage is corpus_pipeline.cut_repeated_passages else len(r.text or ""))
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_all_stages_in_a_row(spark, tables):
    assert {r.doc_id for r in corpus_pipeline.run(spark, tables[0]).select("doc_id").distinct().collect()} == {1, 3, 4, 6}
