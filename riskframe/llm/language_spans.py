"""Language of texts, also of texts that mix languages.

Each word gets a score per language from its letter trigrams. The script of its letters narrows the
languages that may have written it. A Viterbi pass then labels the words of a text, where every
change of language costs a penalty, and the language with most letters names the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow import add_computed

#: Expected number of labelled texts for each language that the model is fitted on.
TRAINING_TEXTS = 400
#: What a change of language between two words costs, in units of log probability.
SWITCH_PENALTY = 8.0
#: A language may write words of a script that holds at least this share of its trigrams.
SCRIPT_SHARE = 0.01
#: Texts where every language has a smaller share of the letters are in none of them.
LEAST_SHARE = 0.3
UNKNOWN = "und"

_SLOTS = 1 << 16
#: Characters whose words are labelled, and scored, at a time.
_PATH_CHARACTERS = 12 << 20
_SCORE_CHARACTERS = 1 << 20
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_LETTER = re.compile(r"[^\W\d_]")
#: First UTF-8 bytes at which another range of scripts begins: Latin, Greek, Cyrillic, Hebrew and Armenian, Arabic, Indic and Southeast Asian, kana, Han, Hangul, others.
_SCRIPT_STARTS = (0x00, 0xCD, 0xD0, 0xD5, 0xD8, 0xE0, 0xE3, 0xE4, 0xEA, 0xEE)
_SCRIPT = (np.searchsorted(_SCRIPT_STARTS, np.arange(256), side="right") - 1).astype(np.uint8)


def has_letter(text: str | None) -> bool:
    return any(m[0].isalpha() for m in _LETTER.finditer(text or ""))


def _letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as lower-case bytes with spaces for what isn't a letter, and the end of each text."""
    parts = [(t or "").lower().encode().translate(_LETTERS_ONLY) + b" " for t in texts]
    return np.frombuffer(b" " + b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]) + 1


def _trigrams(letters: np.ndarray) -> np.ndarray:
    """A slot for the trigram that ends at each position; those at the start count as spaces."""
    codes = letters.astype(np.uint32)
    codes[1:] |= letters[:-1].astype(np.uint32) << 8
    codes[2:] |= letters[:-2].astype(np.uint32) << 16
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(16)


class LanguageModel:
    """Trigram scores for each language, fitted on labelled texts."""

    def __init__(self, texts: list[str], languages: list[str]):
        self.languages = sorted(set(languages))
        counts = np.full((len(self.languages), _SLOTS), 0.1)
        scripts = np.zeros((len(self.languages), len(_SCRIPT_STARTS)))
        for i, language in enumerate(self.languages):
            letters, _ = _letters([t for t, own in zip(texts, languages) if own == language])
            written = letters != 32
            counts[i] += np.bincount(_trigrams(letters)[written], minlength=_SLOTS)
            scripts[i] = np.bincount(_SCRIPT[letters[written]], minlength=len(_SCRIPT_STARTS)) / max(written.sum(), 1)
        self.scores = np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)
        # Where no language uses a script, its words tell nothing.
        fits = (scripts >= SCRIPT_SHARE).T
        self.barred = np.where(fits | ~fits.any(axis=1, keepdims=True), 0, -1000).astype(np.float32)

    def _word_scores(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, letters and scores of each word."""
        written = np.concatenate([[False], letters != 32, [False]])
        edges = np.flatnonzero(written[1:] != written[:-1])
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        if not len(starts):
            return starts, sizes, np.zeros((0, len(self.languages)), np.float32)
        grams = _trigrams(letters)
        scores = np.empty((len(starts), len(self.languages)), np.float32)
        for i in range(len(self.languages)):
            sums = np.concatenate([[0.0], np.cumsum(self.scores[:, i][grams], dtype=np.float64)])
            scores[:, i] = sums[starts + sizes] - sums[starts]
        return starts, sizes, scores + self.barred[np.maximum.reduceat(_SCRIPT[letters], starts)]

    def labels(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, letters and language number of each word of ``texts``."""
        owners, sizes, scores = [], [], []
        for first, last in _chunks(texts, _SCORE_CHARACTERS):
            letters, ends = _letters(texts[first:last])
            starts, own, found = self._word_scores(letters)
            owners.append(np.searchsorted(ends, starts, side="right").astype(np.int32) + first)
            sizes.append(own.astype(np.int32))
            scores.append(found)
        text = np.concatenate(owners)
        return text, np.concatenate(sizes), best_path(np.concatenate(scores), np.bincount(text, minlength=len(texts)), SWITCH_PENALTY)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[list[dict]]]:
        """For each text its language, the share of letters in it, and its runs of words in one language."""
        names, shares, spans = [], [], []
        for first, last in _chunks(texts, _PATH_CHARACTERS):
            part = texts[first:last]
            text, sizes, found = self.labels(part)
            letters = np.bincount(text * len(self.languages) + found, sizes, len(part) * len(self.languages)).reshape(len(part), -1)
            edges = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(found, prepend=-1))
            runs: list[list[dict]] = [[] for _ in part]
            for i, n in zip(edges.tolist(), np.diff(edges, append=len(text)).tolist()):
                runs[text[i]].append({"lang": self.languages[found[i]], "words": n})
            for t, row, own in zip(part, letters, runs):
                known = row.sum() > 0 and has_letter(t)
                names.append(self.languages[int(row.argmax())] if known else UNKNOWN)
                shares.append(float(row.max() / row.sum()) if known else 0.0)
                spans.append(own if known else [])
        return names, shares, spans


def _chunks(texts: list[str | None], characters: int) -> list[tuple[int, int]]:
    """Ranges of ``texts`` with about so many characters each."""
    edges, size = [0], 0
    for i, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= characters or i == len(texts):
            edges.append(i)
            size = 0
    return list(zip(edges, edges[1:]))


def best_path(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The state of each row of ``scores`` (rows x states) in the best path of its sequence.

    ``lengths`` divides the rows into sequences. All sequences advance together, longest first.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left").tolist()
    total = np.zeros((len(lengths), scores.shape[1]), np.float32)
    kind = np.min_scalar_type(max(scores.shape[1] - 1, 0))
    states = np.arange(scores.shape[1], dtype=kind)
    before = np.empty(scores.shape, kind)
    for step, n in enumerate(active):
        now, at = total[:n], starts[:n] + step
        most = now.max(axis=1, keepdims=True) - penalty
        before[at] = np.where(now >= most, states, now.argmax(axis=1).astype(kind)[:, None]) if step else states
        # Only differences matter; without the common part single precision suffices for any length.
        total[:n] = np.maximum(now, most) - most + scores[at]
    path = np.empty(len(scores), kind)
    state = total.argmax(axis=1)
    for step in range(steps - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        path[at] = state[:n]
        state[:n] = before[at, state[:n]]
    return path


def fit_language_model(docs: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """A model of the languages in ``docs(doc_id, text, lang)``, from about so many texts of each, chosen by hash."""
    docs = docs.where("lang is not null and text is not null")
    rows = docs.groupBy("lang").count().collect()
    share = F.lit(0.0)
    for row in rows:
        share = F.when(F.col("lang") == row.lang, min(1.0, texts_per_language / row["count"])).otherwise(share)
    number = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    chosen = F.pmod(number, F.lit(1 << 30)) < share * (1 << 30)
    sample = docs.where(chosen).select("text", "lang").collect()
    return LanguageModel([r.text for r in sample], [r.lang for r in sample])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without ``text`` but with ``lang_pred``, ``score`` (share of letters in that language) and ``spans``.

    NULL texts and those without a letter are ``und`` with score 0 and no spans; so is everything if no language was learned.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[str | None]) -> tuple:
        if not broadcast.value.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts), [[] for _ in texts]
        return broadcast.value.predict(texts)

    return add_computed(docs, ["text"], "lang_pred string, score double, spans array<struct<lang string, words int>>", predict)


def keep_identified(docs: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """The rows of ``docs`` whose text is in a language of its labelled rows, with all their columns.

    Texts without a letter go, and those where no language has ``least_share`` of the letters. If no row
    is labelled there is nothing to compare with, and all texts with a letter stay.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_language_model(docs))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            if model.value.languages:
                names, shares, _ = model.value.predict(texts)
                kept = [n != UNKNOWN and s >= least_share for n, s in zip(names, shares)]
            else:
                kept = [has_letter(t) for t in texts]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is never learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(docs.where(~_held_out() & F.col("doc_id").isNotNull()))
    return identify_languages(docs.select("doc_id", _held_out().alias("held_out"), "text"), model)
