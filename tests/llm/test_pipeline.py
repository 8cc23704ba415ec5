"""Stages of the corpus pipeline over small made-up documents."""

from collections import Counter

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def rows_of(spark, texts, source=lambda k: "a"):
    return spark.createDataFrame([(k, t, None, source(k), len(t or "")) for k, t in enumerate(texts)], COLUMNS)


def test_copies_leave_one_document(spark):
    story = "once there was a cat that sat upon a mat and looked at the rain"
    docs = rows_of(spark, [story, story, "quite another text of more than five words", None, ""])
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {0, 2} and 1 not in {r.doc_id for r in kept.collect()}


def test_the_mix_repeats_whole_documents_up_to_twice(spark):
    docs = rows_of(spark, [f"w{k} " * 30 for k in range(200)], lambda k: "a" if k % 10 == 0 else "b")
    mixed = corpus_pipeline.mix_to_targets(spark, docs, "")
    times = Counter(r.doc_id for r in mixed.collect())
    assert mixed.columns == docs.columns and max(times.values()) <= 2
    assert all(times[k] == 2 for k in range(0, 200, 10))  # the small source is used up to the limit


def test_a_corpus_without_labels_is_an_error(spark):
    with pytest.raises(ValueError, match="language label"):
        corpus_pipeline.keep_known_languages(spark, rows_of(spark, ["some words"]), "")
