"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline


def test_texts_stay_if_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "слово", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 4}


def test_one_document_of_each_group_stays(spark):
    text = {k: " ".join(f"{k}{i}" for i in range(60)) for k in "abcd"}
    rows = [(None, text["a"]), (None, text["a"] + " end"), (None, text["b"]), (3, text["b"]), (None, None)]
    rows += [(1, text["c"])] * 5 + [(1, text["d"]), (2, text["d"]), (4, ""), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()), key=str)
    assert len(kept) == 6 and {(3, text["b"]), (1, text["c"]), (1, text["d"]), (4, ""), (None, None)} < set(kept)
