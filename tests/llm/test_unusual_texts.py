"""Texts that are made up to be as awkward as possible."""

import time

import numpy as np

from riskframe.llm import personal_data
from riskframe.llm.language_spans import best_path, fit_language_model


def test_long_runs_of_digits_and_many_spans():
    zeros = "0" * 5000 + ".1.1.1"
    assert [s[:3] for s in personal_data.find_spans(zeros)] == [("ip", 0, len(zeros))]
    assert personal_data.find_spans("9" * 5000 + ".1.1.1") == []
    many = " ".join(f"password=Zx{i:012d}Kq9" for i in range(20_000))
    started = time.monotonic()
    found = personal_data.find_spans(many)
    assert time.monotonic() - started < 10 and len(found) == 20_000


def test_more_than_256_languages():
    scores = np.zeros((3, 300), np.float32)
    scores[:, 299] = 5
    assert best_path(scores, np.array([3]), 1.0).tolist() == [299, 299, 299]


def test_sample_is_bounded_without_ids(spark):
    docs = spark.range(4000).selectExpr("cast(null as long) doc_id", "concat('text number ', id) text", "'en' lang")
    sizes = []
    import riskframe.llm.language_spans as module
    original = module.LanguageModel
    module.LanguageModel = lambda texts, langs: sizes.append(len(texts))
    try:
        fit_language_model(docs, 100)
    finally:
        module.LanguageModel = original
    assert 50 < sizes[0] < 200
