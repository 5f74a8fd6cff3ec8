"""Text recognition outputs: labels from file names, character vocabularies and CTC decoding.

``ocr_outputs`` holds, per text image and model, the per-frame class scores. Decoding is an
array expression per row: argmax per frame, then runs merged and blanks dropped (greedy CTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .evaluation import HOLDOUT_SEED, key_hash_unit
from .segmentation import resize_images

# Characters of the recognition models' classes 1..19 (class 0 is the blank), in order.
OCR_ALPHABET = "2345678bcdefgmnpwxy"
BLANK_MARK = "*"
# Share of the text images that are held out for validation.
VALIDATION_SHARE = 0.1


def labels_from_paths(outputs: DataFrame) -> DataFrame:
    """Per sample: the file name up to its first dot is the true text; its characters listed."""
    per_sample = outputs.groupBy("sample_id").agg(F.min("path").alias("path"))
    name = F.substring_index(F.col("path"), "/", -1)
    label = F.substring_index(name, ".", 1)
    return per_sample.select("sample_id", "path", label.alias("label"),
                             F.filter(F.split(label, ""), lambda c: F.length(c) > 0).alias("chars"))


def character_vocabulary(labels: DataFrame) -> DataFrame:
    """Distinct characters of all labels in code-point order, numbered from 1 (0 is the blank).

    The numbering window runs over the distinct characters only, a small set.
    """
    chars = labels.select(F.explode("chars").alias("ch")).distinct()
    return chars.select("ch", F.row_number().over(Window.orderBy("ch")).cast("int").alias("id"))


def sequence_encode(labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Label characters to ids and back.

    Ids count up from 1, so the characters in their order make one text in which an id is a position.
    There are about a million characters at most, so any vocabulary fits.
    """
    alphabet = F.lit("".join(r.ch for r in sorted(vocabulary.collect(), key=lambda r: r.id)))
    ids = F.transform("chars", lambda c: F.nullif(F.call_function("instr", alphabet, c), F.lit(0)))
    return labels.select("sample_id", ids.alias("ids")).select(
        "sample_id", "ids", F.array_join(F.transform("ids", lambda i: F.substr(alphabet, i, F.lit(1))), "").alias("decoded"))


def training_rows(images: DataFrame, encoded: DataFrame, size: tuple[int, int] = (50, 200)) -> DataFrame:
    """``sample_id, pixels, ids, in_validation`` for each of ``images(sample_id, height, width, channels, pixels)``.

    Images are resized to ``size`` (rows, columns), channels first; ``encoded`` has the character ids of the true texts.
    """
    held_out = key_hash_unit(F.col("sample_id"), HOLDOUT_SEED) < VALIDATION_SHARE
    return resize_images(images, size).join(encoded.select("sample_id", "ids"), "sample_id").select(
        "sample_id", "pixels", "ids", held_out.alias("in_validation"))


def frame_classes(frames):
    """Per frame, the index of the largest score (lowest on ties)."""
    return F.transform(frames, lambda f: (F.array_position(f, F.array_max(f)) - 1).cast("int"))


def _text(classes, alphabet: str = OCR_ALPHABET, blank: str | None = None):
    """Classes to text: class k is the k-th alphabet character; class 0 is ``blank``."""
    def char(k):
        letter = F.substr(F.lit(alphabet), k, F.lit(1))
        return letter if blank is None else F.when(k == 0, F.lit(blank)).otherwise(letter)
    return F.array_join(F.transform(classes, char), "")


def collapse(classes):
    """Greedy CTC: keep frame 0 and every frame whose class differs from the previous one,
    then drop blanks."""
    runs = F.filter(classes, lambda k, i: (i == 0) | ~k.eqNullSafe(F.get(classes, i - 1)))
    return F.filter(runs, lambda k: k != 0)


def sequence_collapse(outputs: DataFrame, alphabet: str = OCR_ALPHABET) -> DataFrame:
    classes = frame_classes(F.col("frames"))
    return _decoded(outputs.dropDuplicates(["sample_id", "model"]).select("sample_id", "model", classes.alias("_k")), alphabet)


def frame_rows_collapse(frames: DataFrame, alphabet: str = OCR_ALPHABET) -> DataFrame:
    """``sequence_collapse`` for a table with one row per frame: ``sample_id, model, frame, class``.

    Frames count in the order of ``frame``, whatever the order of the rows; repeated rows count once.
    """
    ordered = F.array_sort(F.collect_set(F.struct("frame", "class")))
    return _decoded(frames.groupBy("sample_id", "model").agg(F.transform(ordered, lambda f: f["class"]).alias("_k")), alphabet)


def _decoded(df: DataFrame, alphabet: str) -> DataFrame:
    return df.select(
        "sample_id", "model",
        _text(F.col("_k"), alphabet, BLANK_MARK).alias("raw_text"),
        _text(collapse(F.col("_k")), alphabet).alias("collapsed_text"),
        _text(F.filter(F.col("_k"), lambda k: k != 0), alphabet).alias("dropped_text"))


def text_recognition_scoring(outputs: DataFrame, alphabet: str = OCR_ALPHABET) -> DataFrame:
    """Per model: samples, exact matches of the greedy decoding, accuracy and character error rate."""
    decoded = sequence_collapse(outputs, alphabet).select("sample_id", "model", "collapsed_text")
    truth = labels_from_paths(outputs).select("sample_id", "label")
    joined = decoded.join(truth, "sample_id")
    return joined.groupBy("model").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("collapsed_text") == F.col("label"), 1)).alias("exact_matches"),
        F.sum(F.levenshtein("collapsed_text", "label")).alias("_dist"),
        F.sum(F.length("label")).alias("_len"),
    ).select("model", "samples", "exact_matches", (F.col("exact_matches") / F.col("samples")).alias("accuracy"),
             F.try_divide(F.col("_dist").cast("double"), F.col("_len")).alias("char_error_rate"))


LABELS_FROM_PATHS_SQL = """
WITH s AS (SELECT sample_id, MIN(path) AS path FROM ocr_outputs GROUP BY sample_id)
SELECT sample_id, path, split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS label,
       string_split(split_part(regexp_extract(path, '[^/]*$'), '.', 1), '') AS chars
FROM s
"""

CHARACTER_VOCABULARY_SQL = """
WITH s AS (SELECT sample_id, MIN(path) AS path FROM ocr_outputs GROUP BY sample_id),
c AS (SELECT DISTINCT unnest(string_split(split_part(regexp_extract(path, '[^/]*$'), '.', 1), '')) AS ch FROM s)
SELECT ch, CAST(ROW_NUMBER() OVER (ORDER BY ch) AS INTEGER) AS id FROM c WHERE ch <> ''
"""
