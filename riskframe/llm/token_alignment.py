"""Alignment of two tokenizers: which tokens of one cover the same text as which tokens of the other.

A byte-level BPE (``tokenizers``) and a BPE with byte fallback (``sentencepiece``) encode each text. Places where
tokens of both end cut it into groups. Tokens' spans serve as coarse cuts; where several tokens share a character,
their ends are counted in decoded bytes.

No token of either kind runs from a character into a space that follows it, so a text is aligned word by word, and
each task aligns a word once however often it occurs.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from ..plans.output import persist_result

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: A word with the spaces before it. Spaces after other white space, or at the end of the text, don't start a new one.
WORD = re.compile(r" (?:[^ ]+|(?<=\s) | +\Z)*")
#: A task forgets its words beyond so many characters.
REMEMBERED_CHARACTERS = 1 << 22
#: Counts of so many pairs of tokens at most are sent to all tasks; the others are joined.
SENT_PAIRS = 1 << 20
SPACE = "▁"
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
LINKS = ArrayType(StructType([StructField("a", IntegerType()), StructField("b", IntegerType()), StructField("times", LongType())]))
#: Texts whose links are scored together.
SCORED_TEXTS = 500


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def token_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Byte offsets at which tokens end: those of their spans, or counted in decoded bytes where spans are wider."""
    return np.where(ends - starts == sizes, ends, np.cumsum(sizes))


def _count_equal(*columns: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct rows of ``columns`` in order, and the sum of ``times`` for each."""
    order = np.lexsort(columns[::-1])
    columns = tuple(c[order] for c in columns)
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    first = np.flatnonzero(new)
    return *(c[first] for c in columns), np.add.reduceat(times[order], first)


class WordAligner:
    """Aligned words, kept for the next texts.

    ``number[word]`` counts from 0; the lists hold one entry for each word, ``links`` (a, b, times) one for each
    pair of tokens that shares a group, those of word i from ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, byte_tokenizer: str, piece_tokenizer: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.a = Tokenizer.from_str(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_tokenizer)
        alphabet = byte_level_alphabet()
        # Special tokens have no bytes: texts that hold their names are encoded as plain text.
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(map(alphabet.get, token)) if all(c in alphabet for c in token) else b""
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, b))) for b in (self.bytes_a, self.bytes_b))
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.counts, self.links, self.first, self.characters = array("q"), array("q"), array("q", [0]), 0

    def learn(self, words: list[str]) -> None:
        """Align new words: together, as one text, but for those that end in white space, which would join the next one."""
        apart = [w for w in words if w[-1].isspace()]
        for word in apart:
            self._learn([word])
        together = [w for w in words if not w[-1].isspace()] if apart else words
        if together:
            self._learn(together)

    def _learn(self, words: list[str]) -> None:
        text = "".join(words)
        data = text.encode()
        a = self.a.encode(text, add_special_tokens=False)
        b = self.b.encode_as_offset_mapping(text[1:])  # it adds the space itself
        ids_a, ids_b = a.ids, b["ids"]
        if b"".join(map(self.bytes_a.__getitem__, ids_a)) != data or b"".join(map(self.bytes_b.__getitem__, ids_b)) != data:
            if len(words) > 1:
                self._learn(words[:len(words) // 2])
                self._learn(words[len(words) // 2:])
            else:
                self._keep(words, [None], np.zeros((1, 4), np.int64), np.zeros((0, 3), np.int64), np.zeros(1, np.int64))
            return
        characters = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))
        ids_a, ids_b = np.array(ids_a), np.array(ids_b)
        ends_a = token_ends(*characters[np.array(a.offsets).T], self.sizes_a[ids_a])
        starts_b, ends_b = np.array(b["offsets"]).T + 1
        starts_b[0] = 0
        ends_b = token_ends(characters[starts_b], characters[ends_b], self.sizes_b[ids_b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        groups_a, groups_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        # Word i has the groups from edges[i] to edges[i + 1].
        edges = np.searchsorted(cuts, np.cumsum([0, *(len(w.encode()) for w in words)]), "right")
        word = np.repeat(np.arange(len(words)), np.diff(edges))
        n_a, n_b = np.bincount(groups_a, minlength=len(cuts)), np.bincount(groups_b, minlength=len(cuts))
        counts = np.stack([np.bincount(word, x, len(words)).astype(np.int64) for x in (n_a, n_b, np.ones(len(cuts)), n_a * n_b)], 1)
        self._keep(words, self._texts(ids_a, ids_b, groups_a, groups_b, np.cumsum(counts[:, 0] + counts[:, 1])), counts,
                   *self._linked(ids_a, ids_b, groups_a, groups_b, word, len(words)))

    def _texts(self, ids_a: np.ndarray, ids_b: np.ndarray, groups_a: np.ndarray, groups_b: np.ndarray, ends: np.ndarray) -> list[str]:
        """The groups of each word as text; ``ends`` are its places in the row of all tokens, group by group."""
        side = np.concatenate([2 * groups_a, 2 * groups_b + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        last = np.append(side[1:] != side[:-1], True)
        marks = np.where(last, np.where(side % 2, ";", "|"), ",").tolist()
        tokens = [f"{i}{m}" for i, m in zip(np.concatenate([ids_a, ids_b])[order].tolist(), marks)]
        ends = ends.tolist()
        return ["".join(tokens[i:j])[:-1] for i, j in zip([0, *ends], ends)]

    def _linked(self, ids_a: np.ndarray, ids_b: np.ndarray, groups_a: np.ndarray, groups_b: np.ndarray, word: np.ndarray, n: int):
        """Links (a, b, times) ordered by word, and their number for each word."""
        groups_a, ids_a, times_a = _count_equal(groups_a, ids_a, times=np.ones(len(ids_a), np.int64))
        groups_b, ids_b, times_b = _count_equal(groups_b, ids_b, times=np.ones(len(ids_b), np.int64))
        first, sizes = np.searchsorted(groups_b, groups_a), np.bincount(groups_b)[groups_a]
        i = np.repeat(np.arange(len(ids_a)), sizes)
        j = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        word, a, b, times = _count_equal(word[groups_a[i]], ids_a[i], ids_b[j], times=times_a[i] * times_b[j])
        return np.stack([a, b, times], 1), np.bincount(word, minlength=n)

    def _keep(self, words: list[str], groups: list[str | None], counts: np.ndarray, links: np.ndarray, sizes: np.ndarray) -> None:
        for word in words:
            self.number[word] = len(self.number)
            self.characters += len(word)
        self.groups += groups
        self.counts.frombytes(np.ascontiguousarray(counts, np.int64).tobytes())
        self.links.frombytes(np.ascontiguousarray(links, np.int64).tobytes())
        self.first.frombytes((self.first[-1] + np.cumsum(sizes)).astype(np.int64).tobytes())

    def align(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, str, np.ndarray]]:
        """For each text the four counts, the groups as text and the distinct linked pairs (a, b, times)."""
        if self.characters > REMEMBERED_CHARACTERS:
            self.clear()
        texts = [WORD.findall(" " + t) if t else [] for t in texts]
        new = [w for w in dict.fromkeys(chain.from_iterable(texts)) if w not in self.number]
        for i in range(0, len(new), 10_000):
            self.learn(new[i:i + 10_000])
        counts, first, links = (np.frombuffer(x, np.int64) for x in (self.counts, self.first, self.links))
        for words in texts:
            numbers = [self.number[w] for w in words]
            groups = [self.groups[i] for i in numbers]
            if not words or None in groups:
                yield np.zeros(4, np.int64), "", np.zeros((0, 3), np.int64)
                continue
            used, times = np.unique(np.array(numbers, np.int64), return_counts=True)
            sizes = first[used + 1] - first[used]
            rows = np.repeat(first[used] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            own = links.reshape(-1, 3)[rows]
            pairs, place = np.unique(own[:, 0] << 32 | own[:, 1], return_inverse=True)
            total = np.bincount(place, own[:, 2] * np.repeat(times, sizes), len(pairs)).astype(np.int64)
            yield times @ counts.reshape(-1, 4)[used], ";".join(groups), np.stack([pairs >> 32, pairs & 0xFFFFFFFF, total], 1)


def _parts(batch: pa.RecordBatch, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts have about ``size`` bytes, or a single row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right")))
        yield batch.slice(start, end - start)
        start = end


def _links_array(links: list[np.ndarray]) -> pa.Array:
    a, b, times = (pa.array(c, kind) for c, kind in zip(np.concatenate([*links, np.zeros((0, 3), np.int64)]).T, (pa.int32(), pa.int32(), pa.int64())))
    offsets = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([a, b, times], ["a", "b", "times"]))


def align_tokenizers(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, links`` for each row of ``docs(doc_id, text)``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: the ids of both tokenizers in the order of the text, whole texts included.
    ``links`` lists each pair of ids that shares a group, and how many pairs of their occurrences do. Texts that are
    NULL or empty, or that a tokenizer doesn't give back byte for byte, have no tokens: counts 0 and nothing listed.
    Repeated rows give repeated rows; other columns are ignored. The tokenizers' files are read where the job starts.
    """
    with open(f"{tokenizer_dir}/{BYTE_TOKENIZER}", encoding="utf-8") as file:
        byte_tokenizer = file.read()
    with open(f"{tokenizer_dir}/{PIECE_TOKENIZER}", "rb") as file:
        piece_tokenizer = file.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or WordAligner(byte_tokenizer, piece_tokenizer)
            for part in _parts(batch):
                found = list(aligner.align(part.column(1).to_pylist()))
                counts = np.stack([f[0] for f in found], 1)
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, counts), pa.array([f[1] for f in found], pa.string()),
                                                  _links_array([f[2] for f in found])], names=["doc_id", *COUNTS, "groups", "links"])

    docs = docs.select("doc_id", "text")
    fields = [docs.schema["doc_id"], *[StructField(c, LongType()) for c in COUNTS], StructField("groups", StringType()), StructField("links", LINKS)]
    return docs.mapInArrow(align, StructType(fields))


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, n``: how many texts link each pair of token ids."""
    return aligned.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.count("*").alias("n"))


def frequent_from(counts: DataFrame, most: int) -> int:
    """A power of two that at most ``most`` values of ``counts.n`` reach."""
    sizes = counts.groupBy(F.length(F.bin("n")).alias("digits")).count().collect()
    return min((1 << d for d in range(65) if sum(r["count"] for r in sizes if r.digits > d) <= most))


def score_links(spark: SparkSession, aligned: DataFrame, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """``aligned`` without ``links`` but with ``n_best`` and ``count_sum``; it has to be a written table.

    The count of a pair is the number of texts that link it. ``n_best`` counts a text's links whose pair no other
    pair of the same id ``a`` exceeds, ``count_sum`` adds up the counts of all its links.
    """
    counts = persist_result(spark, link_counts(aligned), "token-links")
    best = counts.groupBy("a").agg(F.max("n").alias("best"))  # not more rows than the vocabulary has
    counts = counts.join(F.broadcast(best), "a").select("a", "b", "n", (F.col("n") == F.col("best")).alias("is_best"))
    least = frequent_from(counts, sent_pairs)
    sent = counts.where(F.col("n") >= least).select((F.col("a") * F.lit(1 << 32) + F.col("b")).alias("pair"), "n", "is_best").toPandas().sort_values("pair")
    table = spark.sparkContext.broadcast((sent["pair"].to_numpy(np.int64), sent["n"].to_numpy(np.int64), sent["is_best"].to_numpy(np.int64)))
    kept = [c for c in aligned.columns if c != "links"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, is_best = table.value
        for batch in (b.slice(i, SCORED_TEXTS) for b in batches for i in range(0, len(b), SCORED_TEXTS)):
            links = batch.column(len(kept))
            a, b, times = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in links.flatten().flatten())
            row = np.repeat(np.arange(len(batch)), links.value_lengths().to_numpy(zero_copy_only=False))
            asked = a << 32 | b
            place = np.minimum(np.searchsorted(pairs, asked), max(len(pairs) - 1, 0))
            known = pairs[place] == asked if len(pairs) else np.zeros(len(asked), bool)
            found, own, weight = place[known], row[known], times[known]
            sums = [np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)]
            np.add.at(sums[0], own, weight * is_best[found])
            np.add.at(sums[1], own, weight * n[found])
            rest = np.stack([a, b, times], 1)[~known]
            cuts = np.cumsum(np.bincount(row[~known], minlength=len(batch)))[:-1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *map(pa.array, sums), _links_array(np.split(rest, cuts)), batch.column(len(kept) + 1)],
                                             names=[*kept, "n_best", "count_sum", "links", "row"])

    numbered = aligned.select(*kept, "links").withColumn("row", F.monotonically_increasing_id())
    schema = StructType([*[aligned.schema[c] for c in kept], StructField("n_best", LongType()), StructField("count_sum", LongType()),
                         StructField("links", LINKS), StructField("row", LongType())])
    scored = persist_result(spark, numbered.mapInArrow(score, schema), "scored-links")
    others = scored.select("row", F.explode("links").alias("l")).select("row", "l.*").join(counts.where(F.col("n") < least), ["a", "b"])
    others = others.groupBy("row").agg(F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("more_best"),
                                       F.sum(F.col("times") * F.col("n")).alias("more_count"))
    return scored.join(others, "row", "left").select(*kept, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                                                     (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"))


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers divide each document, and how usual its pairs of tokens are among all documents.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    aligned = align_tokenizers(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = persist_result(spark, aligned.select("doc_id", *COUNTS, digest, "links"), "token-alignments")
    return score_links(spark, aligned).select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
