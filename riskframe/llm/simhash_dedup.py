"""Near-duplicate groups by SimHash fingerprints within a few differing bits.

Fingerprints are searched by the generalised pigeonhole principle. Their 64 bits are divided into
parts that keep correlated bits together; if the parts' thresholds add up to the allowed distance
minus the number of parts plus one, two close fingerprints are within the threshold in at least
one part. A dynamic programme spends the thresholds where the fewest candidates are expected.
Every candidate bucket is then verified on whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..plans.output import persist_result
from .components import connected_components

BITS = 64
#: Larger buckets are divided again by the bits that they do not share yet.
BUCKET_ROWS = 10_000
#: Buckets whose members can differ in so few bits hold at most 2 ** SMALL_BITS fingerprints.
SMALL_BITS = 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a whole text as an unsigned number; 0 for NULL and texts without a word.

    A-Z count as a-z. Words end at ASCII white space; a text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[: len(words) - width]]
    ones, last = np.zeros(BITS, np.int64), ends[width - 1:]
    for i in range(0, len(starts), 50_000):
        hashes = [xxh64_intdigest(joined[a:b - 1], 42) for a, b in zip(starts[i:i + 50_000], last[i:i + 50_000])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, column: str, shingle_words: int = 3) -> DataFrame:
    """``docs`` with the signed 64-bit fingerprint of ``text`` in a new last column."""
    at = docs.columns.index("text")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(at)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values.view(np.int64))],
                                             names=[*batch.schema.names, column])

    return docs.mapInArrow(add, docs.withColumn(column, F.lit(0).cast("long")).schema)


def bit_pair_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both bits set, for each of the 64 x 64 pairs of bits."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], names=["pair", "n"])

    counts = np.zeros(BITS * BITS, np.int64)
    for pair, n in prints.select("fp").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n
    return counts.reshape(BITS, BITS)


def correlated_parts(pairs: np.ndarray, rows: int, parts: int) -> list[list[int]]:
    """The 64 bits in ``parts`` groups of nearly equal width, each filled with the bits most correlated to it."""
    share = np.diag(pairs) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs((pairs / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread))
    free, groups = list(range(BITS)), []
    for part in range(parts):
        group = [free.pop(0)]
        while len(group) < (BITS + part) // parts:
            group.append(free.pop(int(np.argmax(related[np.ix_(group, free)].sum(axis=0)))))
        groups.append(group)
    return groups


def expected_costs(agree: np.ndarray, rows: int, most: int) -> list[float]:
    """Cost of the thresholds -1 (part unused), 0, 1, ... ``most`` in a part whose bits agree with these probabilities."""
    differing = np.array([1.0])
    for p in agree:
        differing = np.convolve(differing, [p, 1 - p])
    costs = [0.0]
    for threshold in range(most + 1):
        keys = sum(comb(len(agree), i) for i in range((threshold + 1) // 2 + 1))
        costs.append(rows * keys + rows * rows / 2 * float(differing[:threshold + 1].sum()))
    return costs


def spend_thresholds(costs: list[list[float]], budget: int) -> tuple[float, list[int]]:
    """The cheapest thresholds, one for each part and -1 or more, that add up to ``budget``."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for threshold, more in enumerate(options, -1):
                total = spent + threshold
                if total not in following or cost + more < following[total][0]:
                    following[total] = (cost + more, [*chosen, threshold])
        best = following
    return best[budget]


def search_plan(pairs: np.ndarray, rows: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts (bit positions) and their thresholds with the least expected work for so many fingerprints."""
    share = np.diag(pairs) / max(rows, 1)
    agree = share ** 2 + (1 - share) ** 2
    plans = []
    for parts in range(2, distance + 3):
        groups = correlated_parts(pairs, rows, parts)
        cost, thresholds = spend_thresholds([expected_costs(agree[g], rows, distance) for g in groups], distance - parts + 1)
        plans.append((cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _mask(bits: list[int]) -> int:
    return int(np.array(sum(1 << b for b in bits), np.uint64).view(np.int64))


def _flips(bits: list[int], radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of ``bits``."""
    masks = {0}
    for _ in range(radius):
        masks |= {m ^ (1 << b) for m in masks for b in bits}
    return [int(np.array(m, np.uint64).view(np.int64)) for m in sorted(masks)]


def _buckets(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """``key, used, fp``: both sides of a pair change half of the part's threshold, so that they meet."""
    keys = [F.struct(F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(_mask(bits))).bitwiseXOR(F.lit(flip))).alias("key"),
                     F.lit(_mask(bits)).alias("used"))
            for i, (bits, threshold) in enumerate(plan) for flip in _flips(bits, (threshold + 1) // 2)]
    return prints.select("fp", F.explode(F.array(*keys)).alias("k")).select("k.key", "k.used", "fp")


def _divide(rows: DataFrame, distance: int) -> DataFrame:
    """Put each row of crowded buckets in ``distance + 1`` smaller ones, by the bits that are not used yet."""
    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, used, fp = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns)
            for mask in np.unique(used):
                own = used == mask
                free = [b for b in range(BITS) if not (int(mask) >> b) & 1]
                for part in np.array_split(free, distance + 1):
                    bits = np.int64(_mask([int(b) for b in part]))
                    mixed = [xxh64_intdigest(x.tobytes(), 7) for x in np.stack([key[own], np.full(own.sum(), bits), fp[own] & bits], 1)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.array(mixed, np.uint64).view(np.int64)), pa.array(np.full(own.sum(), mask | bits)), pa.array(fp[own])],
                        names=["key", "used", "fp"])

    return rows.select("key", "used", "fp").mapInArrow(divide, "key long, used long, fp long")


def linked_to_first(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect what chains of close fingerprints connect, one for each member but the first."""
    left, first, queue = np.unique(prints), 0, []
    while len(left):
        if not queue:
            first, left = int(left[0]), left[1:]
            queue = [first]
        near = np.bitwise_count((left ^ np.int64(queue.pop())).view(np.uint64)) <= distance
        if near.any():
            found = left[near].tolist()
            queue += found
            left = left[~near]
            yield from ((first, x) for x in found)


def _links(rows: DataFrame, distance: int) -> DataFrame:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for members in batch.column(0) for x in linked_to_first(members.values.to_numpy(), distance)]
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    groups = rows.groupBy("key").agg(F.collect_list("fp").alias("members")).where(F.size("members") > 1)
    return groups.select("members").mapInArrow(link, "a long, b long")


def fingerprint_links(spark: SparkSession, prints: DataFrame, distance: int = 3) -> DataFrame:
    """``a, b``: links between distinct fingerprints ``fp`` that connect all pairs within ``distance`` bits.

    Members of one bucket that form a chain are linked to the first of them instead of pair by pair,
    so a dense group gives as many links as members. Crowded buckets are divided by further bits
    (some part of them must be equal too) until they fit a task, so none is cut short.
    """
    rows = prints.count()
    buckets = _buckets(prints, search_plan(bit_pair_counts(prints), max(rows, 1), distance))
    links = []
    while True:
        crowded = buckets.groupBy("key", "used").count().where(
            (F.col("count") > BUCKET_ROWS) & (F.bit_count("used") < BITS - SMALL_BITS)).select("key")
        crowded = persist_result(spark, crowded, "crowded-buckets")
        if crowded.isEmpty():
            break
        links.append(_links(buckets.join(crowded, "key", "left_anti"), distance))
        buckets = persist_result(spark, _divide(buckets.join(crowded, "key", "left_semi"), distance), "buckets")
    result = _links(buckets, distance)
    for more in links:
        result = result.unionByName(more)
    return result


def fingerprint_groups(spark: SparkSession, prints: DataFrame, distance: int = 3) -> DataFrame:
    """``fp, root`` for every distinct value of ``prints.fp``; close fingerprints and chains of them share a root."""
    distinct = persist_result(spark, prints.select("fp").distinct(), "fingerprints")
    roots = connected_components(spark, fingerprint_links(spark, distinct, distance))
    return distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, fp, component_id`` for each row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id that a chain of links reaches. Texts without a word, NULL
    and empty ones included, have fingerprint 0 and are linked like others. Repeated rows give repeated rows; a
    group without any doc_id has component NULL. Columns other than doc_id and text are ignored.
    """
    prints = persist_result(spark, add_fingerprints(docs.select("doc_id", "text"), "fp", shingle_words).drop("text"), "document-fingerprints")
    groups = fingerprint_groups(spark, prints, distance)
    least = prints.groupBy("fp").agg(F.min("doc_id").alias("first")).join(groups, "fp")
    named = least.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(least.join(named, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """One row of each near-duplicate group, that with the smallest doc_id, with all columns of ``docs``.

    Of repeated rows one stays. Rows without a doc_id stay only where their group has no other.
    """
    columns = docs.columns
    numbered = add_fingerprints(docs, "_fp", shingle_words).withColumn("_row", F.monotonically_increasing_id())
    numbered = persist_result(spark, numbered, "fingerprinted-documents")
    prints = numbered.select(F.col("_fp").alias("fp"), F.struct(F.col("doc_id").isNull(), "doc_id", "_row").alias("rank"))
    firsts = prints.groupBy("fp").agg(F.min("rank").alias("rank"))
    kept = firsts.join(fingerprint_groups(spark, prints, distance), "fp").groupBy("root").agg(F.min("rank").alias("rank"))
    return numbered.join(kept.select("rank._row"), "_row", "left_semi").select(*columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, with its fingerprint in hexadecimal."""
    groups = near_duplicate_groups(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
