"""Quality of texts: fixed rules on repetition and length, then a classifier learned from labelled texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .arrow import add_computed
from .hashed_logistic import SLOTS, HashedLogistic, character_grams

#: Expected number of labelled texts of each quality that the classifier is fitted on.
TRAINING_TEXTS = 1_500
#: A text is kept if it is good with at least this probability.
LEAST_PROBABILITY = 0.5
LEAST_WORDS = 10
#: Most words, in percent, that may lie in repeated runs of ``REPEATED_RUN`` words.
MOST_REPEATED_PERCENT = 20
REPEATED_RUN = 5
_SYMBOLS = b"#*$%&|<>"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    runs = hashes[: len(hashes) - size + 1].copy()
    for i in range(1, size):
        runs = (runs ^ (runs >> np.uint64(29))) * _MIX + hashes[i: len(hashes) - size + 1 + i]
    return runs


def repeated_words(hashes: np.ndarray, size: int = REPEATED_RUN) -> int:
    """Words that lie in a run of ``size`` words found twice or more."""
    if len(hashes) <= size:
        return 0
    runs = _runs(hashes, size)
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    twice = np.zeros(len(hashes) + 1, np.int32)
    again = np.zeros(len(runs), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    starts = np.flatnonzero(again)
    twice[starts] += 1
    np.subtract.at(twice, starts + size, 1)
    return int((np.cumsum(twice[:-1]) > 0).sum())


def features(text: str | None, hashes: np.ndarray | None = None) -> np.ndarray:
    """Slots of single words, pairs of words and runs of four bytes."""
    data = (text or "").encode()
    hashes = _word_hashes(data.split()) if hashes is None else hashes
    slots = [hashes % np.uint64(SLOTS), _runs(hashes, 2) % np.uint64(SLOTS)] if len(hashes) > 1 else [hashes % np.uint64(SLOTS)]
    return np.concatenate([*slots, character_grams(data, (4,))] if len(data) >= 4 else slots)


def text_statistics(text: str | None) -> tuple[int, int, int, int, int, np.ndarray]:
    """Words, their characters, symbols, repeated lines and repeated words of a whole text, and the hashes of its words."""
    data = (text or "").encode()
    words = data.split()
    characters = len(text or "") - sum(map(data.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
    hashes, seen, again = _word_hashes(words), set(), 0
    for line in data.split(b"\n"):
        if line and not line.isspace():
            again += line in seen
            seen.add(line)
    return len(words), characters, sum(data.count(s) for s in _SYMBOLS), again, repeated_words(hashes), hashes


def fit_quality_model(docs: DataFrame, labels: DataFrame, texts_per_class: int = TRAINING_TEXTS) -> HashedLogistic:
    """A classifier from ``docs(doc_id, text)`` and ``labels(doc_id, quality)``, on about so many texts of each quality."""
    labels = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    counts = {r.quality: r["count"] for r in labels.groupBy("quality").count().collect()}
    share = F.when(F.col("quality") == 1, texts_per_class / counts.get(1, 1)).otherwise(texts_per_class / counts.get(0, 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    # Bounded by texts_per_class, so it may go to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    return HashedLogistic([features(r.text) for r in sample], [r.quality == 1 for r in sample])


def judge_quality(docs: DataFrame, model: HashedLogistic, least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """``docs`` without ``text`` but with its statistics, ``base_failed``, ``probability`` and ``kept``.

    NULL and empty texts have no words and fail the rules.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: list[str | None]) -> list:
        rows = []
        for text in texts:
            *counts, hashes = text_statistics(text)
            failed = counts[0] < LEAST_WORDS or 100 * counts[4] > MOST_REPEATED_PERCENT * counts[0]
            good = broadcast.value.probability(features(text, hashes))
            rows.append((*counts, failed, good, not failed and good >= least_probability))
        return list(zip(*rows)) or [[]] * 8

    return add_computed(docs, ["text"], "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                        "base_failed boolean, probability double, kept boolean", judge)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict on every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs, fit_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
