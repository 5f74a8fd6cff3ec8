"""Removal of passages that occur more than once, found by sorting suffixes.

A passage of ``LENGTH`` bytes is repeated if the same bytes start anywhere else. Comparing all suffixes
would multiply the data, so only suffixes at anchors are considered: in every passage the sequence
of ``GRAM`` bytes with the smallest hash is its anchor, and equal passages have it at the same place. The
passages with one anchor make up its region.

1. Anchors whose sequence occurs once have no repeated passage. Where whole regions agree, all passages are repeated.
2. What is left are the ends of repeated passages. Each task sorts its suffixes at these anchors and
   sends them as front-coded runs (length of the prefix shared with the one before, and the rest). The runs are merged by loser
   trees that start comparing where the known common prefix ends. The common prefixes in the
   merged order, with the bytes before the anchors, tell which passages agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ..plans.output import persist_result

LENGTH = 200
GRAM = 32
#: Regions of one anchor sequence above which its passages are compared one by one, spread over all tasks.
CROWDED_REGIONS = 20_000
#: Expected number of suffixes merged in one task.
MERGED_SUFFIXES = 50_000
#: Slots of the filter that spares most unconcerned texts a shuffle; its size is fixed.
FILTER_SLOTS = 1 << 20

_CHOICES = LENGTH - GRAM + 1
_PIECE = 4 << 20
_POSITION = np.uint64((1 << 24) - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_KEY = ["k1", "k2"]
_ITEM = "struct<k1 bigint, k2 bigint, low int, before int, count int, single boolean>"


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with equal id and text share their key; NULL texts are empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text")).withColumns({"k1": F.xxhash64("doc_id", "text"), "k2": F.xxhash64("text", "doc_id")})


def find_anchors(pieces: list[bytes]) -> tuple[np.ndarray, ...]:
    """Piece, hash of the anchor sequence, hash of the region, first passage, anchor minus first passage and
    number of passages, for each anchor in ``pieces``; all positions are relative to the piece."""
    joined = b"".join(pieces)
    ends = np.cumsum([len(p) for p in pieces])
    grams = np.frombuffer(joined, np.uint8).astype(np.uint64)
    for step in (1, 2, 4, 8, 16):
        grams = (grams[:-step] * (_ODD + np.uint64(2 * step))) + grams[step:]
        grams ^= grams >> np.uint64(31)
    ranks = np.full(-(-len(grams) // _CHOICES) * _CHOICES, np.iinfo(np.uint64).max)
    ranks[:len(grams)] = ((grams * _ODD) & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
    # Smallest rank of each run of _CHOICES positions, from the running minima of fixed blocks.
    blocks = ranks.reshape(-1, _CHOICES)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()[_CHOICES - 1:len(grams)]
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:len(ahead)]
    anchors = (np.minimum(ahead, behind) & _POSITION).astype(np.int64)
    for end in ends[:-1].tolist():  # passages don't cross the ends of pieces
        anchors[end - LENGTH + 1:end] = -1
    low = np.flatnonzero(np.diff(anchors, prepend=-1))
    count = np.diff(low, append=len(anchors))
    low, count = low[anchors[low] >= 0], count[anchors[low] >= 0]
    before = anchors[low] - low
    regions = [xxh3_64_intdigest(joined[a:b], s) for a, b, s in zip(low.tolist(), (low + count + LENGTH - 1).tolist(), before.tolist())]
    piece = np.searchsorted(ends, low, side="right")
    return (piece, grams[anchors[low]].view(np.int64), np.array(regions, np.uint64).view(np.int64),
            low - (ends[piece] - np.array([len(p) for p in pieces])[piece]), before, count)


def _anchors(docs: DataFrame) -> DataFrame:
    def pieces(texts: pa.Array) -> Iterator[list[tuple[int, int, bytes]]]:
        pack, size = [], 0
        for row, text in enumerate(texts):
            data = text.as_py().encode()
            for start in range(0, len(data) - LENGTH + 1, _PIECE):
                pack.append((row, start, data[start:start + _PIECE + LENGTH - 1]))
                size += len(pack[-1][2])
                if size >= _PIECE:
                    yield pack
                    pack, size = [], 0
        if pack:
            yield pack

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack in pieces(batch.column(0)):
                piece, gram, region, low, before, count = find_anchors([p[2] for p in pack])
                rows, starts = np.array([p[0] for p in pack])[piece], np.array([p[1] for p in pack])[piece]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).take(pa.array(rows)), batch.column(2).take(pa.array(rows)), pa.array(gram), pa.array(region),
                     *(pa.array(x.astype(np.int32)) for x in (low + starts, before, count))],
                    names=[*_KEY, "gram", "region", "low", "before", "count"])

    return docs.select("text", *_KEY).mapInArrow(find, "k1 long, k2 long, gram long, region long, low int, before int, count int")


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes at least."""
    end = min(len(a), len(b))
    differing = int.from_bytes(a[known:end], "big") ^ int.from_bytes(b[known:end], "big")
    return end - (differing.bit_length() + 7) // 8


def merge_runs(runs: list[list[tuple[int, bytes, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge sorted, front-coded runs of ``(shared, rest, item)`` into one order of ``(shared, string, item)``.

    A loser tree: each inner node keeps the loser of its match with the prefix it shares with the
    winner. The string that shares more with the last one given out is the smaller one; only
    if both share the same length are bytes compared, from there on.
    """
    iterators, size = [iter(r) for r in runs], max(1, len(runs))
    texts: list[bytes] = [b""] * size
    items: list[object] = [None] * size

    def advance(run: int) -> tuple[int, int] | None:
        if (following := next(iterators[run], None)) is None:
            return None
        texts[run], items[run] = texts[run][:following[0]] + following[1], following[2]
        return run, following[0]

    def match(a: tuple[int, int] | None, b: tuple[int, int] | None) -> tuple:
        """Winner and loser."""
        if a is None or b is None:
            return (b, a) if a is None else (a, b)
        if a[1] != b[1]:
            return (a, b) if a[1] > b[1] else (b, a)
        shared = shared_prefix(texts[a[0]], texts[b[0]], a[1])
        if texts[a[0]][shared:] <= texts[b[0]][shared:]:
            return a, (b[0], shared)
        return b, (a[0], shared)

    losers: list = [None] * size
    leaves = [advance(run) for run in range(len(runs))] or [None]

    def play(node: int) -> tuple[int, int] | None:
        if node >= size:
            return leaves[node - size]
        winner, losers[node] = match(play(2 * node), play(2 * node + 1))
        return winner

    winner = play(1)
    while winner is not None:
        run, shared = winner
        yield shared, texts[run], items[run]
        winner, node = advance(run), (run + size) // 2
        while node:
            winner, losers[node] = match(winner, losers[node])
            node //= 2


def repeated_passages(shared: np.ndarray, lefts: list[bytes], before: np.ndarray, count: np.ndarray) -> np.ndarray:
    """For each suffix in sorted order (rows) which of its passages, by start (columns), occur in another row too.

    A passage that starts ``o`` bytes before the anchor agrees if ``LENGTH - o`` bytes after it and ``o`` bytes before it agree.
    """
    found = np.zeros((len(lefts), _CHOICES), bool)
    bytes_before = np.zeros((len(lefts), _CHOICES), np.uint8)
    for row, left in enumerate(lefts):
        bytes_before[row, :len(left)] = np.frombuffer(left, np.uint8)[::-1]
    code = np.zeros(len(lefts), np.uint64)
    for offset in range(_CHOICES):
        rows = np.flatnonzero((offset <= before) & (offset > before - count))
        if len(rows) > 1:
            keys = code[rows] + np.cumsum(shared < LENGTH - offset).astype(np.uint64)[rows] * _ODD
            order = np.argsort(keys)
            same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
            again = rows[order[np.concatenate([same, same + 1])]]
            found[again, before[again] - offset] = True
        code = (code ^ (bytes_before[:, offset] + np.uint64(1))) * _ODD
        code ^= code >> np.uint64(29)
    return found


def _with_texts(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Join texts to the rows that need them, after most others are filtered out by a small part of their key."""
    slots = rows.select(F.pmod("k1", F.lit(FILTER_SLOTS)).alias("slot")).distinct()
    concerned = docs.join(F.broadcast(slots), F.pmod("k1", F.lit(FILTER_SLOTS)) == F.col("slot"), "left_semi")
    return concerned.select("text", *_KEY).join(rows, _KEY)


def _regions(docs: DataFrame, regions: DataFrame) -> DataFrame:
    items = regions.select(*_KEY, F.struct("gram", "low", "before", "count", "single").alias("item"))
    return _with_texts(docs, items.groupBy(*_KEY).agg(F.collect_set("item").alias("items"))).select("text", *_KEY, "items")


def _compare_sorted(docs: DataFrame, regions: DataFrame, parts: int) -> DataFrame:
    """``k1, k2, start, end`` of repeated bytes, from merged suffixes."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dealt: dict[int, list] = {}
            for row in batch.to_pylist():
                data = row["text"].encode()
                for item in row["items"]:
                    low, at = item["low"], item["low"] + item["before"]
                    own = {"k1": row["k1"], "k2": row["k2"]} | {k: item[k] for k in ("low", "before", "count", "single")}
                    dealt.setdefault(item["gram"] % parts, []).append((data[at:low + item["count"] + LENGTH - 1], data[low:at], own))
            for part, run in dealt.items():
                run.sort(key=lambda r: r[0])
                shared = [0, *(shared_prefix(a[0], b[0], 0) for a, b in zip(run, run[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part]), pa.array([shared], pa.list_(pa.int32())), pa.array([[r[0][s:] for r, s in zip(run, shared)]], pa.list_(pa.binary())),
                     pa.array([[r[1] for r in run]], pa.list_(pa.binary())), pa.array([[r[2] for r in run]], pa.list_(item_type))],
                    names=["part", "shared", "rest", "left", "item"])

    item_type = pa.struct([("k1", pa.int64()), ("k2", pa.int64()), ("low", pa.int32()), ("before", pa.int32()), ("count", pa.int32()), ("single", pa.bool_())])

    def ends(merged: list[tuple]) -> pa.RecordBatch:
        items = [m[2][1] for m in merged]
        before, count, low = (np.array([i[k] for i in items], np.int64) for k in ("before", "count", "low"))
        found = repeated_passages(np.array([m[0] for m in merged]), [m[2][0] for m in merged], before, count)
        found &= np.array([i["single"] for i in items])[:, None]
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (rows, first), (_, last) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        keys = [pa.array(np.array([i[k] for i in items], np.int64)[rows]) for k in _KEY]
        return pa.RecordBatch.from_arrays([*keys, pa.array((low[rows] + first).astype(np.int32)), pa.array((low[rows] + last + LENGTH - 1).astype(np.int32))],
                                          names=[*_KEY, "start", "end"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = [list(zip(r["shared"], r["rest"], zip(r["left"], r["item"]))) for batch in batches for r in batch.to_pylist()]
        merged: list[tuple] = []
        for suffix in merge_runs(runs):
            if suffix[0] < GRAM and len(merged) >= 20_000:
                yield ends(merged)
                merged = []
            merged.append(suffix)
        if merged:
            yield ends(merged)

    runs = _regions(docs, regions).mapInArrow(sort, f"part long, shared array<int>, rest array<binary>, left array<binary>, item array<{_ITEM}>")
    return runs.repartition(parts, "part").mapInArrow(merge, "k1 long, k2 long, start int, end int")


def _compare_singly(spark: SparkSession, docs: DataFrame, regions: DataFrame) -> DataFrame:
    """The same for crowded anchors: counts of each passage's hash, which no single task has to hold together."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = row["text"].encode()
                starts = [s for i in row["items"] for s in range(i["low"], i["low"] + i["count"])]
                single = [i["single"] for i in row["items"] for _ in range(i["count"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["k1"]] * len(starts), pa.int64()), pa.array([row["k2"]] * len(starts), pa.int64()), pa.array(starts, pa.int32()),
                     pa.array([xxh3_128_digest(data[s:s + LENGTH]) for s in starts], pa.binary()), pa.array(single, pa.bool_())],
                    names=[*_KEY, "start", "passage", "single"])

    passages = persist_result(spark, _regions(docs, regions).mapInArrow(
        hashes, "k1 long, k2 long, start int, passage binary, single boolean"), "passages")
    repeated = passages.groupBy("passage").count().where("count > 1").select("passage")
    return passages.where("single").join(repeated, "passage").select(*_KEY, "start", (F.col("start") + LENGTH).alias("end"))


def _united(spans: list[dict]) -> list[tuple[int, int]]:
    united: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if united and start <= united[-1][1]:
            united[-1] = (united[-1][0], max(end, united[-1][1]))
        else:
            united.append((start, end))
    return united


def _repeated_spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``k1, k2, spans, removed`` for keyed texts with repeated passages."""
    anchors = persist_result(spark, _anchors(docs), "anchors")
    often = anchors.groupBy("gram").agg(F.count("*").alias("n"), F.min("region").alias("a"), F.max("region").alias("b")).where("n > 1")
    shared = persist_result(spark, anchors.join(often.select("gram", (F.col("a") == F.col("b")).alias("alike")), "gram"), "shared-anchors")
    whole = [F.col("low").alias("start"), (F.col("low") + F.col("count") + (LENGTH - 1)).alias("end")]
    spans = shared.where("alike").select(*_KEY, *whole)

    # One example stands for all equal regions; it has no open question itself if there are others.
    example = F.min(F.struct(*_KEY, "low", "before", "count")).alias("example")
    regions = shared.where("not alike").groupBy("gram", "region").agg(F.count("*").alias("n"), example)
    regions = persist_result(spark, regions.select("gram", "region", "n", "example.*", (F.col("n") == 1).alias("single")), "regions")
    equal = shared.where("not alike").join(regions.where("n > 1").select("gram", "region"), ["gram", "region"])
    spans = spans.unionByName(equal.select(*_KEY, *whole))

    crowded = persist_result(spark, regions.groupBy("gram").count().where(F.col("count") > CROWDED_REGIONS).select("gram"), "crowded-anchors")
    if not crowded.isEmpty():
        spans = spans.unionByName(_compare_singly(spark, docs, regions.join(crowded, "gram", "left_semi")))
        regions = regions.join(crowded, "gram", "left_anti")
    spans = spans.unionByName(_compare_sorted(docs, regions, max(1, round(regions.count() / MERGED_SUFFIXES))))

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            united = [_united(s) for s in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([[{"start": a, "end": b} for a, b in u] for u in united], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array([sum(b - a for a, b in u) for u in united], pa.int64())], names=[*_KEY, "spans", "removed"])

    collected = spans.groupBy(*_KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return persist_result(spark, collected.mapInArrow(unite, "k1 long, k2 long, spans array<struct<start int, end int>>, removed long"), "repeated-spans")


def repeated_passage_spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, text, spans``: for each row of ``docs(doc_id, text)`` the byte ranges (end exclusive) to remove.

    They cover every run of ``LENGTH`` bytes of UTF-8 that starts at another place too, in the same text or
    another one. Texts count with all their copies, so repeated rows lose all such runs as well. NULL texts are empty; texts
    without repeats, shorter ones among them, have no spans.
    """
    keyed = _keyed(docs)
    return keyed.join(_repeated_spans(spark, keyed), _KEY, "left").select(
        "doc_id", "text", F.coalesce("spans", F.array().cast("array<struct<start int, end int>>")).alias("spans"))


def remaining_bytes(text: str, spans: list[dict]) -> bytes:
    data, parts, end = text.encode(), [], 0
    for span in spans:
        parts.append(data[end:span["start"]])
        end = span["end"]
    return b"".join([*parts, data[end:]])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes and runs of every document are repeated passages, and a digest of what remains."""
    keyed = _keyed(spark.read.parquet(f"{data_dir}/documents.parquet"))
    repeats = _repeated_spans(spark, keyed)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [hashlib.sha256(remaining_bytes(r["text"], r["spans"])).hexdigest() for r in batch.select(["text", "spans"]).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("k1"), batch.column("k2"), pa.array(digests, pa.string())], names=[*_KEY, "kept"])

    sizes = keyed.select("doc_id", *_KEY, F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole"))
    joined = sizes.join(repeats.select(*_KEY, "removed", F.size("spans").alias("n_spans")), _KEY, "left")
    # Only texts that lose a part are read again; nothing remains of others, or all.
    partly = joined.where("removed < n_bytes").select(*_KEY).distinct().join(repeats.select(*_KEY, "spans"), _KEY)
    partly = persist_result(spark, partly, "partly-repeated")
    kept = _with_texts(keyed, partly).select("text", "spans", *_KEY).mapInArrow(digest, "k1 long, k2 long, kept string").dropDuplicates(_KEY)
    nothing = hashlib.sha256(b"").hexdigest()
    return joined.join(kept, _KEY, "left").select(
        "doc_id", "n_bytes", F.coalesce("removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.when(F.col("removed").isNull(), F.col("whole")).otherwise(F.coalesce("kept", F.lit(nothing))).alias("kept_sha256"))
