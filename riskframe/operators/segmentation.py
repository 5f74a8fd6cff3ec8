"""Road-scene segmentation tables: images, grey-level masks and model score maps.

``scene_arrays`` holds one row per image, mask or model output with its pixels flattened in
row-major (height, width, channel) order. Pairing is a join on the file stem; per-pixel
computations at the original size (class thresholds, argmax, cross-entropy) are higher-order
array expressions on one row. Pixels are shuffled once at most, by stem, to find copies and
partners. What is resized (images, training pairs) is prepared with numpy on Arrow batches.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType
from pyspark import cloudpickle

# Functions of this module run inside Python workers (Arrow batches, file writers);
# ship them by value so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Grey-level upper bounds and the class each band maps to, from darkest to lightest.
MASK_BANDS = ((0.255, 4), (0.35, 3), (0.443, 2), (0.54, 1), (0.7, 0))
# A fully white mask pixel is class 1; other levels above the last band are class 0.
MASK_WHITE_CLASS = 1
MASK_ABOVE_CLASS = 0
# Per-channel normalisation of RGB images scaled to [0, 1].
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)
TARGET_SIZE = 256
# Resized images are handed back in batches of this many, which bounds a task's memory.
IMAGES_AT_ONCE = 8


def _dedupe(df: DataFrame) -> DataFrame:
    """Rows equal in (kind, model, stem) are copies; keep one of each.

    They are partitioned by stem alone, so that a join by stem needs no further shuffle.
    """
    return df.repartition("stem").dropDuplicates(["stem", "kind", "model"])


def images(scenes: DataFrame) -> DataFrame:
    return scenes.where(F.col("kind") == "image")


def masks(scenes: DataFrame) -> DataFrame:
    return scenes.where(F.col("kind") == "mask")


def scores(scenes: DataFrame) -> DataFrame:
    return scenes.where(F.col("kind") == "score")


def mask_class(g: Column) -> Column:
    expr = None
    for bound, cls in MASK_BANDS:
        expr = F.when(g < bound, F.lit(cls)) if expr is None else expr.when(g < bound, F.lit(cls))
    return expr.when(g == 1.0, F.lit(MASK_WHITE_CLASS)).otherwise(F.lit(MASK_ABOVE_CLASS))


def mask_to_classes(scenes: DataFrame) -> DataFrame:
    return masks(scenes).select("stem", "height", "width",
                                F.transform("pixels", lambda g: mask_class(g)).alias("classes"))


def _pixel_scores(pixels: Column, channels: Column, p: Column) -> Column:
    return F.slice(pixels, p * channels + 1, channels)


def argmax_column(pixels: Column, channels: Column, n_pixels: Column) -> Column:
    """Per pixel, the 0-based index of the largest of its scores (lowest index on ties)."""
    return F.transform(F.sequence(F.lit(0), n_pixels - 1),
                       lambda p: F.array_position(_pixel_scores(pixels, channels, p),
                                                  F.array_max(_pixel_scores(pixels, channels, p))).cast("int") - 1)


def argmax_classes(scenes: DataFrame) -> DataFrame:
    s = scores(scenes)
    n = F.col("height") * F.col("width")
    return s.select("stem", "model", "height", "width",
                    argmax_column(F.col("pixels"), F.col("channels"), n).alias("classes"))


def pair_images_masks(scenes: DataFrame) -> DataFrame:
    """Per stem among images and masks: which exist and whether their sizes agree."""
    rows = scenes.where(F.col("kind").isin("image", "mask"))
    size = F.struct("height", "width")
    per_stem = rows.groupBy("stem").agg(
        F.max((F.col("kind") == "image").cast("int")).alias("_img"),
        F.max((F.col("kind") == "mask").cast("int")).alias("_msk"),
        F.min(F.when(F.col("kind") == "image", size)).alias("_isize"),
        F.min(F.when(F.col("kind") == "mask", size)).alias("_msize"))
    return per_stem.select(
        "stem", (F.col("_img") == 1).alias("has_image"), (F.col("_msk") == 1).alias("has_mask"),
        F.coalesce((F.col("_isize") == F.col("_msize")), F.lit(False)).alias("same_size"))


def paired_scores(scenes: DataFrame) -> DataFrame:
    """Score rows joined with the mask of the same stem and size (true classes attached)."""
    m = _dedupe(masks(scenes)).select(
        "stem", F.col("height").alias("_mh"), F.col("width").alias("_mw"),
        F.transform("pixels", lambda g: mask_class(g)).alias("truth"))
    s = _dedupe(scores(scenes))
    return s.join(m, "stem").where((F.col("height") == F.col("_mh")) & (F.col("width") == F.col("_mw")))


def pixel_losses(pixels: Column, channels: Column, truth: Column) -> Column:
    """Per pixel: ln(sum of exp(scores)) - score of the true class (max subtracted for stability)."""
    def loss(cls, p):
        s = _pixel_scores(pixels, channels, p)
        top = F.array_max(s)
        lse = top + F.log(F.aggregate(s, F.lit(0.0), lambda acc, x: acc + F.exp(x.cast("double") - top)))
        return lse - F.element_at(s, cls + 1).cast("double")
    return F.transform(truth, loss)


def cross_entropy(scenes: DataFrame) -> DataFrame:
    paired = paired_scores(scenes)
    n = F.col("height") * F.col("width")
    losses = pixel_losses(F.col("pixels"), F.col("channels"), F.col("truth"))
    per_image = paired.select("stem", "model", n.cast("bigint").alias("_n"),
                              F.aggregate(losses, F.lit(0.0), lambda a, x: a + x).alias("_loss"))
    return per_image.select("stem", "model", F.col("_n").alias("pixels"),
                            F.try_divide(F.col("_loss"), F.col("_n")).alias("mean_loss"))


def segmentation_scoring(scenes: DataFrame) -> DataFrame:
    """Per model: paired images, pixels, mean pixel cross-entropy and pixel accuracy."""
    paired = paired_scores(scenes)
    n = F.col("height") * F.col("width")
    losses = pixel_losses(F.col("pixels"), F.col("channels"), F.col("truth"))
    predicted = argmax_column(F.col("pixels"), F.col("channels"), n)
    hits = F.aggregate(F.zip_with(predicted, F.col("truth"), lambda p, t: (p == t).cast("int")), F.lit(0), lambda a, x: a + x)
    per_image = paired.select("model", n.cast("bigint").alias("_n"),
                              F.aggregate(losses, F.lit(0.0), lambda a, x: a + x).alias("_loss"), hits.alias("_hits"))
    return per_image.groupBy("model").agg(
        F.count(F.lit(1)).alias("images"), F.sum("_n").alias("pixels"),
        F.try_divide(F.sum("_loss"), F.sum("_n")).alias("cross_entropy"),
        F.try_divide(F.sum("_hits").cast("double"), F.sum("_n")).alias("pixel_accuracy"))


def channel_normalize(scenes: DataFrame, means=CHANNEL_MEANS, stds=CHANNEL_STDS) -> DataFrame:
    """First three channels of each image, scaled to [0, 1] and standardised per channel."""
    img = images(scenes)
    mean_arr = F.array(*[F.lit(float(m)) for m in means])
    std_arr = F.array(*[F.lit(float(s)) for s in stds])
    n = F.col("height") * F.col("width") * 3

    def value(i):
        c = i % 3
        src = F.element_at(F.col("pixels"), (i / 3).cast("int") * F.col("channels") + c + 1)
        return ((src / 255.0 - F.element_at(mean_arr, c + 1)) / F.element_at(std_arr, c + 1)).cast("float")
    return img.select("stem", "height", "width", F.lit(3).alias("channels"),
                      F.transform(F.sequence(F.lit(0), n - 1), value).alias("pixels"))


def undo_channel_normalize(normalized: DataFrame, means=CHANNEL_MEANS, stds=CHANNEL_STDS) -> DataFrame:
    """The inverse of ``channel_normalize`` for viewing: ``pixels`` from 0 to 1 again, all other columns as they are."""
    mean_arr, std_arr = (F.array(*[F.lit(float(x)) for x in values]) for values in (means, stds))
    return normalized.withColumn("pixels", F.transform("pixels", lambda x, i: (
        x * F.get(std_arr, i % 3) + F.get(mean_arr, i % 3)).cast("float")))


def bilinear_resize(pixels: np.ndarray, height: int, width: int, channels: int,
                    size: int | tuple[int, int] = TARGET_SIZE) -> np.ndarray:
    """Resize (height, width, channels) pixels to three channels of ``size`` (rows, columns), channels first, float32.

    Source coordinates are (y + 0.5) * height / rows - 0.5, clamped to the image, and each
    output value blends the four neighbouring source pixels.
    """
    rows, columns = (size, size) if isinstance(size, int) else size
    img = np.asarray(pixels, dtype=np.float64).reshape(height, width, channels)[:, :, :3]

    def axis(n_src, n_out):
        s = (np.arange(n_out) + 0.5) * n_src / n_out - 0.5
        s = np.clip(s, 0, n_src - 1)
        lo = np.floor(s).astype(int)
        hi = np.minimum(lo + 1, n_src - 1)
        return lo, hi, s - lo

    y0, y1, wy = axis(height, rows)
    x0, x1, wx = axis(width, columns)
    top = img[y0][:, x0] * (1 - wx)[None, :, None] + img[y0][:, x1] * wx[None, :, None]
    bottom = img[y1][:, x0] * (1 - wx)[None, :, None] + img[y1][:, x1] * wx[None, :, None]
    out = top * (1 - wy)[:, None, None] + bottom * wy[:, None, None]
    return np.ascontiguousarray(out.transpose(2, 0, 1)).astype(np.float32).ravel()


def _few_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(i, IMAGES_AT_ONCE) for b in batches for i in range(0, len(b), IMAGES_AT_ONCE))


def _floats(pixels: pa.ListScalar) -> np.ndarray:
    return pixels.values.to_numpy(zero_copy_only=False)


def _resized(pixels: pa.Array, height: pa.Array, width: pa.Array, channels: pa.Array, size: int | tuple[int, int]) -> np.ndarray:
    """One row of resized pixels for each image."""
    return np.stack([bilinear_resize(_floats(p), *shape, size) for p, *shape in zip(pixels, *(c.to_pylist() for c in (height, width, channels)))])


def _lists(values: np.ndarray) -> pa.ListArray:
    """A list for each row of ``values``, with NULL for NaN."""
    rows, length = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * length), pa.array(values.ravel(), from_pandas=True))


def resize_images(df: DataFrame, size: int | tuple[int, int] = TARGET_SIZE) -> DataFrame:
    """``df`` without height, width and channels, and with ``pixels`` resized by ``bilinear_resize``."""
    others = [f for f in df.schema.fields if f.name not in ("height", "width", "channels", "pixels")]

    def resize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _few_at_once(batches):
            *kept, pixels, height, width, channels = part.columns
            yield pa.RecordBatch.from_arrays([*kept, _lists(_resized(pixels, height, width, channels, size))], names=[*(f.name for f in others), "pixels"])

    df = df.select(*[f.name for f in others], "pixels", "height", "width", "channels")
    return df.mapInArrow(resize, StructType([*others, StructField("pixels", ArrayType(FloatType()))]))


def image_table_prepare(scenes: DataFrame, size: int | tuple[int, int] = TARGET_SIZE) -> DataFrame:
    """Every image resized to ``size`` by bilinear interpolation, RGB, channels first; the
    dimension columns describe the prepared pixels."""
    rows, columns = (size, size) if isinstance(size, int) else size
    resized = resize_images(images(scenes).select("stem", "height", "width", "channels", "pixels"), size)
    return resized.select("stem", F.lit(rows).alias("height"), F.lit(columns).alias("width"), F.lit(3).alias("channels"), "pixels")


def nearest_classes(grey: np.ndarray, height: int, width: int, size: int) -> np.ndarray:
    """Classes of the ``size`` x ``size`` mask pixels nearest to an even grid, as in ``mask_class``; missing pixels count as class 0."""
    known = np.full(height * width, np.nan)
    known[:len(grey)] = grey[:len(known)]
    y, x = (np.floor((np.arange(size) + 0.5) * n / size).astype(int) for n in (height, width))
    picked = known.reshape(height, width)[y][:, x].ravel()
    bounds, classes = zip(*MASK_BANDS)
    found = np.array([*classes, MASK_ABOVE_CLASS], np.int32)[np.searchsorted(bounds, picked, side="right")]
    return np.where(picked == 1.0, np.int32(MASK_WHITE_CLASS), found)


def prepare_pairs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """``stem, image, classes`` from batches of ``stem, pixels, height, width, channels, grey``, a few pairs at a time."""
    means, stds = (np.repeat(constants, size * size) for constants in (CHANNEL_MEANS, CHANNEL_STDS))
    for part in _few_at_once(batches):
        stem, pixels, height, width, channels, grey = part.columns
        resized = _resized(pixels, height, width, channels, size)
        for image in resized:
            image[:] = (image.astype(np.float64) / 255 - means) / stds
        classes = np.stack([nearest_classes(_floats(g), h, w, size) for g, h, w in zip(grey, height.to_pylist(), width.to_pylist())])
        yield pa.RecordBatch.from_arrays([stem, _lists(resized), _lists(classes)], names=["stem", "image", "classes"])


def training_pairs(scenes: DataFrame, size: int = TARGET_SIZE) -> DataFrame:
    """``stem, image, classes`` for each image with a mask of its size, both as ``size`` x ``size`` pixels.

    Images are resized and normalised, channels first. Masks take the nearest pixel, so that classes are never blended.
    """
    mask = _dedupe(masks(scenes)).select("stem", F.col("height").alias("_h"), F.col("width").alias("_w"), F.col("pixels").alias("grey"))
    pairs = _dedupe(images(scenes)).join(mask, "stem").where((F.col("height") == F.col("_h")) & (F.col("width") == F.col("_w")))
    return pairs.select("stem", "pixels", "height", "width", "channels", "grey").mapInArrow(
        lambda batches: prepare_pairs(batches, size), "stem string, image array<float>, classes array<int>")


PAIR_IMAGES_MASKS_SQL = """
SELECT stem, bool_or(kind = 'image') AS has_image, bool_or(kind = 'mask') AS has_mask,
  COALESCE(MIN(CASE WHEN kind = 'image' THEN height END) = MIN(CASE WHEN kind = 'mask' THEN height END)
       AND MIN(CASE WHEN kind = 'image' THEN width END) = MIN(CASE WHEN kind = 'mask' THEN width END), FALSE) AS same_size
FROM scene_arrays WHERE kind IN ('image', 'mask') GROUP BY stem
"""
