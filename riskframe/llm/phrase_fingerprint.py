"""Document fingerprints that tell how much of one text would help to compress another.

A text is parsed as a Lempel-Ziv compressor does: the next phrase is the shortest piece that is not in the dictionary
yet. The smallest hashes of its set of phrases are its fingerprint, and the shared part of two sets, estimated from
the smallest hashes of both, is their likeness.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, DoubleType, StringType, StructField, StructType

#: Hashes in a fingerprint; the error of a likeness is about 0.5 / sqrt(SIGNATURE) at most.
SIGNATURE = 128
#: A very long text starts a new dictionary after so many phrases, as compressors do, which bounds memory.
DICTIONARY_PHRASES = 1 << 18
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


def phrase_ends(text: str) -> list[int]:
    """Where the phrases end that a text is parsed into; a known rest at its end is left out."""
    root: dict = {}
    node, ends, started = root, [], 0
    for end, character in enumerate(text, 1):
        known = node.get(character)
        if known is None:
            node[character] = {}
            ends.append(end)
            if len(ends) - started == DICTIONARY_PHRASES:
                root, started = {}, len(ends)
            node = root
        else:
            node = known
    return ends


@lru_cache(maxsize=4)
def phrase_hashes(text: str) -> np.ndarray:
    """The smallest hashes of the phrases that a text is parsed into, in ascending order."""
    ends = np.array(phrase_ends(text), np.int64)
    if not len(ends):
        return np.zeros(0, np.uint32)
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
    # A phrase's value is the sum of its characters times powers of a factor that count from its start.
    powers = np.cumprod(np.full(len(codes), _FACTOR))
    sums = np.append(np.uint64(0), np.cumsum(codes * powers))
    starts = np.append(0, ends[:-1])
    values = (sums[ends] - sums[starts]) * np.cumprod(np.full(len(codes), _INVERSE))[starts]
    values ^= values >> np.uint64(32)
    values *= np.uint64(0x9E3779B97F4A7C15)
    return np.unique((values >> np.uint64(32)).astype(np.uint32))[:SIGNATURE]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases that two fingerprints have in common: 1 for two empty texts, exact for short ones."""
    both = np.sort(np.concatenate([a, b]))
    repeated = both[1:] == both[:-1]
    union = both[np.append(True, ~repeated)][:SIGNATURE] if len(both) else both
    return float(np.count_nonzero(both[1:][repeated] <= union[-1]) / len(union)) if len(union) else 1.0


def as_text(hashes: np.ndarray) -> str:
    """A fingerprint in hexadecimal, 8 digits a hash; empty for an empty text."""
    return hashes.astype(">u4").tobytes().hex()


def from_text(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint or ""), ">u4").astype(np.uint32)


def _with_columns(df: DataFrame, names: list[str], kind: DataType, compute: Callable[..., list], inputs: list[str]) -> DataFrame:
    """``df`` with new last columns that ``compute`` makes of the values of ``inputs``; they replace columns of their names."""
    places = [df.columns.index(c) for c in inputs]
    kept = [c for c in df.columns if c not in names]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [compute(*(v.as_py() for v in values)) for values in zip(*(batch.column(i) for i in places))]
            new = [pa.array([r[i] for r in rows], to_arrow_type(kind)) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new], names=[*kept, *names])

    return df.mapInArrow(add, StructType([*(df.schema[c] for c in kept), *(StructField(n, kind) for n in names)]))


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with a fingerprint for each text column: ``columns`` maps the text's name to that of the new column.

    NULL counts as an empty text, whose fingerprint is empty. Equal texts have equal fingerprints, so repeated rows
    stay alike. Whole texts are parsed.
    """
    return _with_columns(df, list(columns.values()), StringType(), lambda *texts: [as_text(phrase_hashes(t or "")) for t in texts], list(columns))


def add_likeness(df: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """``df`` with the likeness (0 to 1) of two fingerprint columns in each new column of ``columns``; NULL counts as empty."""
    def compare(*prints: str | None) -> list[float]:
        hashes = list(map(from_text, prints))
        return [likeness(a, b) for a, b in zip(hashes[::2], hashes[1::2])]

    return _with_columns(df, list(columns), DoubleType(), compare, [c for pair in columns.values() for c in pair])
