"""Stages of the corpus pipeline on small rows made up for the tests."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string"


def test_unlabelled_documents_keep_their_share(spark):
    rows = [(i, f"w{i} " * 10, ["en", "de", None][i % 3], "s") for i in range(300)]
    kept = Counter(r["lang"] for r in corpus_pipeline.mixed(spark, spark.createDataFrame(rows, SCHEMA), "").collect())
    assert kept == {"en": 90, "de": 90, None: 90}


@pytest.mark.parametrize("doc_id", [None, 7])
def test_texts_without_an_id_of_their_own_stay(spark, doc_id):
    letters = {"en": "thinoersa", "de": "üßchwzkeu"}
    texts = [(" ".join("".join(np.random.default_rng(i * 50 + k).choice(list(letters[lang]), 5)) for k in range(30)), lang)
             for i in range(60) for lang in [("en", "de")[i % 2]]]
    rows = [(doc_id, text, lang, "s") for text, lang in [*texts, texts[0]]]
    docs = spark.createDataFrame(rows, SCHEMA)
    for stage in (corpus_pipeline.known_language, corpus_pipeline.without_copies, corpus_pipeline.without_near_copies):
        docs = stage(spark, docs, "")
        assert {r["text"] for r in docs.collect()} == {text for text, _ in texts}
    assert docs.count() == 60 and corpus_pipeline.mixed(spark, docs, "").count() == 54
