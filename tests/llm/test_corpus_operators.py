"""Operators that relate documents to each other, against brute force on small tables."""
import random
import time
from collections import Counter

import numpy as np
import pytest

from riskframe.llm import nearest_neighbours, packing, source_mixing, suffix_dedup
from riskframe.llm.simhash_dedup import fingerprint


def test_targets_stop_at_three_times_the_source():
    sizes = {"b": 100, None: 10, "a": 1000, "é": 0}
    targets = source_mixing.source_targets(sizes)
    assert sum(targets.values()) == pytest.approx(1110)
    assert targets["é"] == 0 and targets[None] == 30 and targets["b"] == pytest.approx(300) and targets["a"] == pytest.approx(780)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.choice((0, 3, 30, 200, 3000)), rng.choice(("a", "a", "a", "b", "c", None)), "x") for i in range(800)]
    rows += [rows[5], (None, None, "b", "x"), (None, "one two", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(3)
    found = source_mixing.mix_sources(spark, docs).collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, source_mixing.mix_sources(spark, docs.repartition(5)).collect()), key=str)
    assert len(found) == len(rows) and all(0 <= r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0) for r in found)
    source = {(i, len((t or "").split())): s for i, t, s, _ in rows}
    taken, targets = Counter(), {}
    for r in found:
        taken[source[r.doc_id, r.size]] += r.taken
        targets[source[r.doc_id, r.size]] = r.target
    assert all(abs(taken[s] - t) <= 200 for s, t in targets.items())
    mixed = source_mixing.mixed_documents(spark, docs)
    assert mixed.columns == docs.columns and sum(len((r.text or "").split()) for r in mixed.collect()) == sum(r.taken for r in found)
    assert source_mixing.mix_sources(spark, docs.limit(0)).count() == source_mixing.mixed_documents(spark, docs.limit(0)).count() == 0


def plain_best_fit(items, capacity):
    """Every bin looked at for every item; ``items`` are (size, conflicts) in their order."""
    bins, places = [], []
    for size, own in items:
        fitting = [(room, b) for b, (room, held) in enumerate(bins) if room >= size and not held & own]
        if not fitting:
            bins.append((capacity, 0))
        room, b = min(fitting, default=(capacity, len(bins) - 1))
        places.append((b, capacity - room))
        bins[b] = (room - size, bins[b][1] | own)
    return places


def test_best_fit_with_copies_equals_a_plain_search():
    rng = random.Random(4)
    for _ in range(300):
        items = []
        for group in range(rng.randint(1, 6)):
            size, copy = rng.randint(1, 10), rng.choice([0, 1 << group])
            items += [(size, copy | 1 << rng.randint(8, 11), copy) for _ in range(rng.randint(1, 12))]
        items.sort(key=lambda item: -item[0])
        sizes, conflicts, copies = map(list, zip(*items))
        assert packing.best_fit(sizes, conflicts, 20, copies) == plain_best_fit(list(zip(sizes, conflicts)), 20)


def test_many_copies_pack_in_linear_time():
    started = time.process_time()
    places = packing.best_fit([5] * 20_000, [1 | 2 << i % 400 for i in range(20_000)], 2048, [1] * 20_000)
    assert len({b for b, _ in places}) == 20_000 and time.process_time() - started < 2


def test_best_fit_takes_the_tightest_compatible_bin():
    assert packing.best_fit([6, 5, 4, 4], [0, 0, 0, 0], 10) == [(0, 0), (1, 0), (0, 6), (1, 5)]
    assert packing.best_fit([6, 5, 4, 4], [1, 0, 1, 0], 10) == [(0, 0), (1, 0), (1, 5), (0, 6)]


def test_packing_keeps_all_words_and_separates_copies(spark):
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randint(0, 10 ** 6)}" for _ in range(rng.choice((1, 5, 40, 100, 250)))) for _ in range(120)]
    texts += ["\n\t" + "".join(f"é{rng.randint(0, 10 ** 6)}" + rng.choice((" ", "\n\n", "\n    ", "\t", " \r\n")) for _ in range(n)) for n in (3, 130, 100, 420)]
    rows = [(i, t, rng.choice("aab")) for i, t in enumerate([*texts, *texts[:30], texts[0], None, "", " \n"])] + [(None, "x y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packing.pack_documents(docs, capacity=100).collect()
    by_sequence, by_document = {}, {}
    for p in pieces:
        by_sequence.setdefault(p.sequence, []).append(p)
        by_document.setdefault(p.doc_id, []).append(p)
    for own in by_sequence.values():
        end = 0
        for p in sorted(own, key=lambda p: (p.offset, p.n_words)):
            assert p.offset == end and len(p.text.split()) == p.n_words
            end += p.n_words
        assert end <= 100
        held = [" ".join((rows[p.doc_id][1] or "").split()) for p in own if p.doc_id is not None]
        assert len(held) == len(set(held))
    for i, text, _ in rows:
        assert "".join(p.text for p in sorted(by_document[i], key=lambda p: p.first_word)) == (text or "")
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_packing_separates_copies_linked_through_other_groups(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"w{rng.randint(0, 10 ** 6)}" for _ in range(150)]
    chain, last = [" ".join(words)], fingerprint(" ".join(words))
    while len(chain) < 24:
        changed = list(words)
        changed[rng.randrange(150)] = f"w{rng.randint(0, 10 ** 6)}"
        own = fingerprint(" ".join(changed))
        if 1 <= (own ^ last).bit_count() <= 3:
            words, last = changed, own
            chain.append(" ".join(words))
    monkeypatch.setattr(packing, "GROUP_WORDS", 900)
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(chain)], "doc_id long, text string, source string").coalesce(1)
    pieces = packing.pack_documents(docs, sources_apart=False).collect()
    assert len({p.sequence.split("-")[0] for p in pieces}) > 1
    assert len({p.sequence for p in pieces}) == len(pieces) == len(chain)


def test_merged_runs_are_sorted_and_know_their_common_prefixes():
    rng = random.Random(3)
    for runs in (0, 1, 2, 5, 8):
        texts = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 12))) for _ in range(runs)]
        coded = [[(n := suffix_dedup.shared_prefix(a, b, 0), b[n:], b) for a, b in zip([b"", *run], run)] for run in texts]
        merged = list(suffix_dedup.merge_runs(coded))
        assert [m[1] for m in merged] == [m[2] for m in merged] == sorted(t for run in texts for t in run)
        assert [m[0] for m in merged[1:]] == [suffix_dedup.shared_prefix(a[1], b[1], 0) for a, b in zip(merged, merged[1:])]


@pytest.mark.parametrize("crowded", [20_000, 1])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED_REGIONS", crowded)
    rng = random.Random(4)
    write = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passages = [write(n) for n in (190, 200, 230, 500, 900)]
    texts = [None, "", "a" * 199, "a" * 200, "b" * 450, "xyz" * 150, write(400) * 2, passages[4], passages[4]]
    texts += ["".join(rng.choice((write(60), rng.choice(passages), rng.choice(passages)[rng.randint(0, 90):][:320])) for _ in range(6)) for _ in range(60)]
    rows = [*((i, t, "x") for i, t in enumerate(texts)), (None, texts[20], "x"), (30, texts[30], "x")]
    data = [(t or "").encode() for _, t, _ in rows]
    counts = Counter(d[s:s + 200] for d in data for s in range(len(d) - 199))
    expected = []
    for (i, *_), d in zip(rows, data):
        covered = np.zeros(len(d), bool)
        for s in range(len(d) - 199):
            if counts[d[s:s + 200]] > 1:
                covered[s:s + 200] = True
        expected.append((i, np.frombuffer(d, np.uint8)[~covered].tobytes()))
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = [(r.doc_id, suffix_dedup.remaining_bytes(r.text, r.spans)) for r in suffix_dedup.repeated_passage_spans(spark, docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_neighbours_are_found_and_ranked_exactly(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[60] = vectors[40] = vectors[20] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(50, None, "x"), (5000, [0.0] * 16, "x"), (5050, [float("nan")] * 16, "x"), (5100, [None] * 16, "x"), (None, [1.0] * 16, "x"), (5150, [1.0, 2.0], "x"), rows[7]]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, score string")
    found = nearest_neighbours.nearest_vectors(frame, frame.where("vec_id % 50 = 0")).collect()
    exact, hits = vectors.astype(float), 0
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    for query in range(0, 1500, 50):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        assert [r.score for r in own] == pytest.approx([exact[query] @ exact[r.vec_id] for r in own])
        cosines = exact @ exact[query]
        cosines[query] = -2
        hits += len({r.vec_id for r in own} & set(np.argsort(-cosines, kind="stable")[:5].tolist()))
    assert hits >= 0.9 * 150 and len(found) == 150
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0][:3] == [20, 40, 60]
    few = frame.where("vec_id in (0, 1, 2)")
    assert nearest_neighbours.nearest_vectors(few, few).count() == 6 and nearest_neighbours.nearest_vectors(few.limit(0), few).count() == 0
