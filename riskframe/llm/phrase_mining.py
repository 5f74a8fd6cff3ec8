"""Collocations: frequent phrases whose words occur together far more often than apart.

Phrases are mined by partitioning (SON): a phrase that occurs often enough overall is frequent, at a support lowered
in proportion, in at least one shard. Every shard is mined completely on hashes, first for pairs of words, then for
longer phrases made of frequent pairs. What is frequent in some shard passes a filter of bounded size, and everything
that passes is counted exactly, as text, over all shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..plans.output import persist_result

LONGEST = 4
#: A power of two. More shards need a lower support in each, so that fewer phrases are ruled out.
SHARDS = 4
#: Words whose phrases a task counts together before it hands them on.
BLOCK_WORDS = 1 << 21
#: A filter has 16 to 32 bits a candidate, up to this many in all; a full one lets more through to the exact count.
FILTER_BITS = 1 << 28
#: Frequent single words are spread over so many keys where phrases look up their parts.
SPREAD = 32
#: Splits the selection of a language's best phrases.
RANK_SPLITS = 64
BREAK = b"\xff"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 10)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def piece_words(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case, and a ``BREAK`` after each piece, which ends at a mark or line end."""
    return [*(text or "").encode().translate(_PLAIN).replace(BREAK, b" \xff ").split(), BREAK]


class _Numbers(dict):
    """Numbers words as they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Block:
    """A row of words of one language: their numbers, and hashes of the phrases that start at each place."""

    def __init__(self, lang: str, number: dict[bytes, int], rows: list[np.ndarray]):
        self.words, self.numbers = list(number), np.concatenate(rows)
        codes = np.fromiter(map(xxh64_intdigest, number), np.uint64, len(number))
        self.codes, self.is_word = codes[self.numbers], self.numbers != number.get(BREAK, -1)
        self.seed = np.uint64(xxh64_intdigest(lang.encode()))

    def phrases(self, chosen: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Size, hashes and places of phrases, in order of size, as long as all their parts pass the filters ``chosen``."""
        hashes, fits = self.codes ^ self.seed, self.is_word
        for size in range(1, LONGEST + 1):
            if size > 1:
                hashes = hashes[:-1] * _STEP ^ self.codes[size - 1:]
                hashes ^= hashes >> np.uint64(29)
                fits = fits[:-1] & fits[1:]
            if size in chosen:
                slots = (hashes >> np.uint64(3)).astype(np.int64) & (8 * len(chosen[size]) - 1)
                fits = fits & ((chosen[size][slots >> 3] >> (slots & 7).astype(np.uint8) & 1) == 1)
            yield size, hashes, np.flatnonzero(fits)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Block]]:
    """Many texts of one language at a time, from rows of (language, text)."""
    waiting, total = defaultdict(lambda: (_Numbers(), [])), 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            number, rows = waiting[lang]
            words = piece_words(text.as_py())
            rows.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
            total += len(words)
            if total >= BLOCK_WORDS:
                sizes = {x: sum(map(len, rows)) for x, (_, rows) in waiting.items()}
                fullest = max(sizes, key=sizes.get)
                total -= sizes[fullest]
                yield fullest, Block(fullest, *waiting.pop(fullest))
    while waiting:
        lang, content = waiting.popitem()
        yield lang, Block(lang, *content)


def mine_shards(texts: DataFrame, support: int, sizes: tuple[int, ...], chosen: dict[int, Broadcast]) -> DataFrame:
    """``phrase``: hashes of phrases of these sizes that reach ``support / SHARDS`` in some shard of ``texts(lang, text)``.

    The last three bits of a hash make way for the number of the shard.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, filters = np.uint64(TaskContext.get().partitionId() % SHARDS), {k: b.value for k, b in chosen.items()}
        for _, block in _blocks(batches):
            for size, hashes, places in block.phrases(filters):
                if size in sizes:
                    found, n = np.unique(hashes[places] >> np.uint64(3) << np.uint64(3) | shard, return_counts=True)
                    for i in range(0, len(found), 1 << 17):
                        yield pa.RecordBatch.from_arrays([pa.array(found[i:i + (1 << 17)].view(np.int64)), pa.array(n[i:i + (1 << 17)].astype(np.int32))],
                                                         names=["phrase", "n"])

    counts = texts.select("lang", "text").mapInArrow(count, "phrase long, n int")
    return counts.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") * SHARDS >= support).select("phrase")


def candidate_filter(spark: SparkSession, phrases: DataFrame) -> Broadcast:
    """Bits, packed in bytes, that are set for every hash in ``phrases``; at most ``FILTER_BITS``."""
    phrases = persist_result(spark, phrases, "phrase-candidates")
    bits, wanted = 1 << 15, 16 * phrases.count()
    while bits < min(wanted, FILTER_BITS):
        bits *= 2
    slot = F.shiftright("phrase", 3).bitwiseAND(F.lit(bits - 1))
    maps = phrases.groupBy(F.shiftright(slot, 15).alias("part")).agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits"))
    chosen = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for part, content in maps.toLocalIterator():
        chosen[part] = np.frombuffer(content, np.uint8)
    return spark.sparkContext.broadcast(chosen.ravel())


def count_candidates(texts: DataFrame, chosen: dict[int, Broadcast]) -> DataFrame:
    """``lang, phrase, words, n``: exact counts of all phrases that pass the filters.

    One more row for each language, without a phrase, counts its words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {k: b.value for k, b in chosen.items()}
        for lang, block in _blocks(batches):
            yield _counted(lang, [""], 0, np.array([block.is_word.sum()]))
            group = np.zeros(len(block.numbers), np.int64)
            for size, _, places in block.phrases(filters):
                # Two phrases are equal if they are without their last words, and these are, too.
                keys = group[places] * len(block.words) + block.numbers[places + size - 1]
                _, first, same, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
                group[places] = same
                for i in range(0, len(first), 1 << 16):
                    starts = places[first[i:i + (1 << 16)]]
                    rows = zip(*(block.numbers[starts + k].tolist() for k in range(size)))
                    yield _counted(lang, [b" ".join([block.words[w] for w in row]).decode() for row in rows], size, n[i:i + (1 << 16)])

    counts = texts.select("lang", "text").mapInArrow(count, "lang string, phrase string, words int, n long")
    return counts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def _counted(lang: str, phrases: list[str], words: int, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()),
                                       pa.array(np.full(len(phrases), words, np.int32)), pa.array(n.astype(np.int64))], names=["lang", "phrase", "words", "n"])


def frequent_phrases(spark: SparkSession, docs: DataFrame, support: int = 30) -> DataFrame:
    """``lang, phrase, words, n`` of all phrases of one to four words that occur ``support`` times or more in a language.

    Works on ``docs(lang, text)`` and writes its result. Words are lower-cased (A-Z) and end at spaces and tabs;
    phrases don't run over ``.,;:!?`` or line ends. All occurrences count, overlapping ones and those in repeated rows
    included. Texts without a language count as ``und``, NULL texts as empty. A row with an empty phrase and 0 words
    holds the number of all words of each language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chosen: dict[int, Broadcast] = {}
    for sizes in ((1, 2), (3, 4)):
        found = candidate_filter(spark, mine_shards(texts, support, sizes, dict(chosen)))
        chosen |= dict.fromkeys(sizes, found)
    counts = count_candidates(texts, chosen)
    return persist_result(spark, counts.where((F.col("n") >= support) | (F.col("words") == 0)), "frequent-phrases")


def cohesion(counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the phrases of two or more words in ``counts``.

    A phrase is cut where the score floor(2000000 a / (l + r)) is lowest; a, l and r count the phrase and both its parts.
    """
    phrases = counts.where("words > 1")
    cuts = F.sequence(F.lit(1), F.col("words") - 1)
    part = phrases.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(cuts).alias("cut"))
    part = part.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("left"))
    part = part.withColumn("part", F.expr("if(left, substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - words))"))
    # Usual words are parts of many phrases.
    single = F.when(F.col("left"), F.col("cut") == 1).otherwise(F.col("words") - F.col("cut") == 1)
    part = part.withColumn("spread", F.when(single, F.pmod(F.xxhash64("phrase"), F.lit(SPREAD)).cast("int")).otherwise(0))
    own = counts.where("words > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("size"), F.explode(
        F.sequence(F.lit(0), F.when(F.col("words") == 1, SPREAD - 1).otherwise(0))).alias("spread"))
    sizes = [F.max(F.when((F.col("cut") == k) & (F.col("left") == left), F.col("size"))).alias(f"{'l' if left else 'r'}{k}")
             for k in range(1, LONGEST) for left in (True, False)]
    found = part.join(own, ["lang", "part", "spread"]).groupBy("lang", "phrase", "a").agg(*sizes)
    scores = [F.when(F.col(f"l{k}").isNotNull(), F.struct(
        F.expr(f"(cast(a as decimal(20, 0)) * 2000000) div (cast(l{k} as decimal(20, 0)) + r{k})").alias("score"),
        F.lit(k).alias("cut"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))) for k in range(1, LONGEST)]
    return found.select("lang", "phrase", "a", F.array_min(F.array_compact(F.array(*scores))).alias("best")).select("lang", "phrase", "a", "best.l", "best.r", "best.score")


def without_fragments(counts: DataFrame, share: int = 80) -> DataFrame:
    """Phrases of two or more words in ``counts`` but those of which ``share`` percent occur inside one longer phrase."""
    longer = counts.where("words > 2").select("lang", F.col("n").alias("around"), F.explode(F.expr(
        "array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))")).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    rows = counts.where("words > 1").join(longer, ["lang", "phrase"], "left")
    return rows.where(F.col("around").isNull() | (100 * F.col("around") < share * F.col("n"))).select("lang", "phrase")


def best_phrases(spark: SparkSession, docs: DataFrame, support: int = 30, most: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``most`` firmest phrases of each language; see ``frequent_phrases``.

    Ties go to the more frequent phrase, then to the first in byte order. ``n`` counts the words of the language.
    """
    counts = frequent_phrases(spark, docs, support)
    rows = cohesion(counts).join(without_fragments(counts), ["lang", "phrase"])
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    split = F.pmod(F.xxhash64("phrase"), F.lit(RANK_SPLITS))
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", split).orderBy(*order))).where(F.col("rank") <= most)
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    total = counts.where("words = 0").select("lang", F.col("n").alias("n"))
    return rows.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firmest phrases of each language in the documents."""
    return best_phrases(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
