import random

from xxhash import xxh64_intdigest

from riskframe.llm import simhash_dedup as simhash
from riskframe.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(keys, linked):
    root = {k: k for k in keys}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in keys:
        for b in keys:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in keys}


def test_fingerprint_equals_its_definition():
    texts = [None, "", " \n", "One", "one two", "ÄÖ İ x a b A B a b A B", "x " * 70_000, "The cat sat. " * 9]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice((1, 2, 40, 200)))) for _ in range(150)]
    texts += [" ".join(w if rng.random() > 0.01 else "other" for w in t.split(" ")) for t in texts for _ in range(2)]
    rows = [(i, t, "x") for i, t in enumerate([*texts, None, "", texts[0], texts[0]], 1)] + [(3, texts[2], "x"), (None, "alone here now", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    found = simhash.near_duplicate_groups(spark, docs).collect()
    prints = {i: plain_fingerprint(t) for i, t, _ in rows if i}
    expected = components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert len(found) == len(rows) and len(set(expected.values())) < len(expected) - 20
    assert {r.doc_id: r.component_id for r in found if r.doc_id} == expected
    kept = simhash.drop_near_duplicates(spark, docs).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id) == sorted(set(expected.values()))
    assert kept[0].__fields__ == docs.columns and len(kept) == len(set(expected.values())) + 1


def test_crowded_buckets_are_divided_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 20)
    rng = random.Random(1)
    prints = {(7 << 50) ^ sum(1 << b for b in rng.sample(range(64), 2)) for _ in range(400)}
    prints |= {rng.getrandbits(64) for _ in range(200)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    frame = spark.createDataFrame([(p,) for p in signed], "fp long")
    found = {r.fp: r.root for r in simhash.fingerprint_groups(spark, frame).collect()}
    assert found == components(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)


def test_thresholds_fulfil_the_pigeonhole_principle():
    import numpy as np
    pairs = np.full((64, 64), 250.0)
    np.fill_diagonal(pairs, 500.0)
    for rows in (1_000, 10 ** 6, 10 ** 9):
        plan = simhash.search_plan(pairs * rows / 1000, rows, 3)
        bits = [b for part, _ in plan for b in part]
        assert len(bits) == len(set(bits)) and sum(t + 1 for _, t in plan) == 4
    assert len(simhash.search_plan(pairs * 10 ** 6, 10 ** 9, 3)) < len(simhash.search_plan(pairs, 1_000, 3)) + 1


def test_components_of_chains_and_empty_tables(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (70, 60), (80, 80), (None, 5)]
    found = {r.node: r.root for r in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50, 70: 50}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(spark, empty).count() == 0
    assert simhash.drop_near_duplicates(spark, empty).count() == 0
