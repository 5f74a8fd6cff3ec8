import random

import numpy as np

from riskframe.llm import phrase_fingerprint as fingerprints


def phrases(text):
    found, start = set(), 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in found:
            found.add(text[start:end])
            start = end
    return found


def _text(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(["data", "über", "model", "日本", "risk", "a", "credit"]) + str(pick.randrange(60)) for _ in range(n))


def test_likeness_is_near_the_shared_part_of_phrases():
    for seed in range(8):
        a, b = _text(seed, 600), _text(seed + 100, 600)
        b = a[:len(a) * seed // 8] + b
        exact = len(phrases(a) & phrases(b)) / len(phrases(a) | phrases(b))
        assert abs(fingerprints.likeness(fingerprints.phrase_hashes(a), fingerprints.phrase_hashes(b)) - exact) < 0.17
    short, other = "abcabcabd", "abcabx"
    exact = len(phrases(short) & phrases(other)) / len(phrases(short) | phrases(other))
    assert fingerprints.likeness(fingerprints.phrase_hashes(short), fingerprints.phrase_hashes(other)) == exact


def test_columns_for_odd_rows(spark):
    """Made-up rows: NULL, empty, repeated and long texts, and a column that has the name of a new one."""
    texts = [None, "", "same text", "same text", "word " * 50_000, "\U0001F600" * 9]
    df = spark.createDataFrame([(i, t, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, copy string, print string")
    found = fingerprints.add_likeness(fingerprints.add_fingerprints(df, {"text": "print", "copy": "other"}), {"near": ("print", "other")})
    assert found.columns == ["doc_id", "text", "copy", "print", "other", "near"]
    rows = found.orderBy("doc_id").collect()
    assert all(r.near == 1 and r.print == r.other for r in rows) and rows[0].print == rows[1].print == "" and rows[2].print == rows[3].print
    assert np.array_equal(fingerprints.from_text(rows[4].print), fingerprints.phrase_hashes(texts[4]))
