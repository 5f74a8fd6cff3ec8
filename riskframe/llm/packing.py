"""Packing documents into training sequences of a fixed number of words.

Best fit: each document goes to the bin with the least room that still holds it. Bins remember the
sources and duplicate groups of what they hold as bitmaps; if the tightest bin holds a conflicting
document, the next roomier one is tried, until one is compatible or a new bin is opened.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.output import persist_result
from .simhash_dedup import add_fingerprints, fingerprint_groups
from .source_mixing import word_count

#: Words in one training sequence.
SEQUENCE_WORDS = 2048
#: Expected number of words that one task packs at a time.
GROUP_WORDS = 1_000_000
#: Groups are smaller if they would hold more documents or bytes than this: very short texts, or texts without spaces.
GROUP_ROWS = 20_000
GROUP_BYTES = 64_000_000

_WRITTEN = bytes(b not in b" \t\n\r\v\f" for b in range(256))


def best_fit(sizes: list[int], conflicts: list[int], capacity: int, copies: list[int] | None = None) -> list[tuple[int, int]]:
    """Bin and offset of each item. Items whose ``conflicts`` bitmaps share a bit never share a bin.

    ``copies`` may repeat the bits of each item's duplicate group. Copies of one size come one after the other, and each
    goes on where the search of the last one stopped, since all bins before hold a copy or conflict otherwise.
    """
    copies = copies or [0] * len(sizes)
    places: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    rooms: list[tuple[int, int]] = []  # (room, bin), least room first
    held: list[int] = []
    first: dict[int, int] = {}
    order = [first.setdefault(group, i) if group else i for i, group in enumerate(copies)]
    last: tuple[int, int] = (0, 0)
    start, passed = (0, -1), []  # where the search goes on, and bins before it without a copy
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], order[i], i)):
        size, own, group = sizes[item], conflicts[item], copies[item]
        if not group or last != (size, group):
            start, passed, last = (size, -1), [], (size, group)
        again = next((i for i, (_, number) in enumerate(passed) if not held[number] & own), None)
        if again is not None:
            at = bisect_left(rooms, passed.pop(again))
        else:
            at = bisect_left(rooms, start)
            while at < len(rooms) and held[rooms[at][1]] & own:
                if group and not held[rooms[at][1]] & group:
                    passed.append(rooms[at])
                at += 1
            start = rooms[at] if at < len(rooms) else (capacity + 1, -1)
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity, len(held)
            held.append(0)
        held[number] |= own
        places[item] = (number, capacity - room)
        if room > size:
            insort(rooms, (room - size, number))
    return places


def split_text(text: str | None, capacity: int) -> tuple[int, list[str]]:
    """Number of words of a text, and the text cut before each ``capacity`` words; NULL counts as empty.

    White space stays with the word before it, at the start of the text with the first piece.
    """
    data = (text or "").encode()
    written = np.frombuffer(b"\0" + data.translate(_WRITTEN), np.bool_)
    starts = np.flatnonzero(written[1:] & ~written[:-1])
    cuts = [0, *starts[capacity::capacity].tolist(), len(data)]
    return len(starts), [data[a:b].decode() for a, b in zip(cuts, cuts[1:])]


def _bitmaps(*keys: list) -> list[int]:
    """For each item a bit for each of its keys that other items share."""
    maps, bit = [0] * len(keys[0]), 0
    for column in keys:
        numbers, counts = {}, Counter(column)
        for i, key in enumerate(column):
            if counts[key] > 1:
                maps[i] |= 1 << (bit + numbers.setdefault(key, len(numbers)))
        bit += len(numbers)
    return maps


def _lanes(sources: list, sequences: int) -> list[tuple]:
    """Sources with more items than there are sequences, divided into as few lanes as fit; each counts as a source of its own."""
    counts, seen, lanes = Counter(sources), Counter(), []
    for source in sources:
        lanes.append((source, seen[source] % -(-counts[source] // sequences)))
        seen[source] += 1
    return lanes


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_WORDS, sources_apart: bool = True) -> DataFrame:
    """``sequence, offset, doc_id, first_word, n_words, text``: the pieces that fill each training sequence, all words of
    ``docs(doc_id, text, source)`` included.

    A document longer than ``capacity`` is cut into full sequences and a rest. No sequence holds two near duplicates
    (fingerprints that chains of steps within three bits connect, whichever documents the chain goes through). Unless ``sources_apart`` is off, pieces of one source are kept apart too; a source with more
    documents than sequences gives each of them as few pieces as possible. Pieces keep their white space: those of a document, in the
    order of ``first_word``, concatenate to its exact text. Repeated rows are packed as often as they occur; texts that are NULL
    or have no words give one piece of 0 words at the start of a sequence of their own.

    The documents are dealt at random to groups of about ``GROUP_WORDS`` words (fewer if texts are very short or have no spaces) that are packed independently, so a source or
    a set of copies of any size is spread over all tasks.
    """
    spark = docs.sparkSession
    docs = add_fingerprints(docs.select("doc_id", "text", "source"), "fp")
    docs = persist_result(spark, docs.select("*", word_count().alias("size"), F.monotonically_increasing_id().alias("row")), "documents-to-pack")
    words, rows, size = docs.agg(F.sum("size"), F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    groups = max(1, round((words or 0) / GROUP_WORDS), -(-rows // GROUP_ROWS), -(-(size or 0) // GROUP_BYTES))

    def pack(key: tuple[int], rows: pd.DataFrame, linked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame(columns=["sequence", "offset", "doc_id", "first_word", "n_words", "text"])
        rows = rows.sort_values(["doc_id", "text"], kind="stable").reset_index(drop=True)
        texts = [t if isinstance(t, str) else None for t in rows["text"]]
        sources = [s if isinstance(s, str) else None for s in rows["source"]]
        sizes, split = zip(*(split_text(t, capacity) for t in texts))
        rests = [n - capacity * (len(own) - 1) for n, own in zip(sizes, split)]
        roots = dict(zip(linked["linked_fp"].tolist(), linked["root"].tolist()))
        copies = [roots.get(p, p) for p in rows["fp"].tolist()]
        same = _bitmaps(copies)
        conflicts = _bitmaps(copies, _lanes(sources, max(1, -(-sum(rests) // capacity)))) if sources_apart else same
        some = [i for i, r in enumerate(rests) if r]
        places = dict(zip(some, best_fit([rests[i] for i in some], [conflicts[i] for i in some], capacity, [same[i] for i in some])))
        bins, pieces = 1 + max((p[0] for p in places.values()), default=-1), []
        for i, own in enumerate(split):
            for k, piece in enumerate(own[:-1]):
                pieces.append((bins, 0, i, k * capacity, capacity, piece))
                bins += 1
            if i in places:
                pieces.append((*places[i], i, sizes[i] - rests[i], rests[i], own[-1]))
            else:
                pieces.append((bins, 0, i, 0, 0, own[-1]))
                bins += 1
        number, offset, item, first, held, piece = zip(*pieces)
        return pd.DataFrame({
            "sequence": [f"{key[0]}-{n}" for n in number], "offset": offset, "doc_id": rows["doc_id"].iloc[list(item)].values,
            "first_word": first, "n_words": held, "text": piece})

    part = F.pmod(F.xxhash64("doc_id", "row"), F.lit(groups)).alias("part")
    dealt = docs.select("doc_id", "text", "source", "fp", part)
    # Each group gets the roots of its own fingerprints, so the texts aren't shuffled to find them.
    roots = fingerprint_groups(spark, docs.select("fp")).where("fp != root")
    linked = docs.select("fp", part).distinct().join(roots, "fp").select(F.col("part").alias("linked_part"), F.col("fp").alias("linked_fp"), "root")
    return dealt.groupBy("part").cogroup(linked.groupBy("linked_part")).applyInPandas(
        pack, "sequence string, offset int, doc_id long, first_word int, n_words int, text string")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
