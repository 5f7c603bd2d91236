"""Stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline

TEXTS = ["The harbour was quiet when the first boats came in with the morning tide.",
         "Seven bakers in the old town still heat their ovens with beech wood.", None]


def test_repeated_rows_are_kept_once(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] * 2 + [(0, "Another text that has the same number as the first one."), (None, TEXTS[1] * 2)]
    docs = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.near_duplicate_stage(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted(set(rows), key=str)


def test_documents_without_any_language_label_stay(spark):
    docs = spark.createDataFrame([(1, "Some plain words.", None), (2, "Noch ein Satz.", None), (3, "123 --", None), (4, None, None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.language_stage(spark, docs, "").collect()} == {1, 2}
