"""Folders of encoded image files: listing them and decoding them into pixel tables.

Listing uses Spark's ``binaryFile`` source without reading file contents; decoding uses the
built-in ``image`` source (which yields dimensions and BGR bytes), and a small Arrow batch
helper turns the bytes into RGB pixel arrays.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType
from pyspark import cloudpickle

# Functions of this module run inside Python workers (Arrow batches, file writers);
# ship them by value so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _stem(path):
    name = F.regexp_extract(path, r"([^/]+)$", 1)
    return F.regexp_replace(name, r"\.[^.]*$", "")


def image_manifest(spark: SparkSession, folder: str, pattern: str = "*.png") -> DataFrame:
    """One row per image file below ``folder``: path, sub-folder, stem, size in bytes, and the
    number of files in its sub-folder."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder)
             .select("path", "length"))
    listed = files.select(
        "path", F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("folder"),
        _stem(F.col("path")).alias("stem"), F.col("length").alias("bytes"))
    counts = listed.groupBy("folder").agg(F.count(F.lit(1)).alias("folder_files"))
    return listed.join(counts, "folder").select("path", "folder", "stem", "bytes", "folder_files")


@F.pandas_udf(ArrayType(FloatType()))
def _bgr_bytes_to_rgb(data: pd.Series, channels: pd.Series) -> pd.Series:
    out = []
    for raw, c in zip(data, channels):
        if c < 1:  # not an image
            out.append(None)
            continue
        px = np.frombuffer(raw, dtype=np.uint8).reshape(-1, c).astype(np.float32)
        if c >= 3:
            px[:, :3] = px[:, [2, 1, 0]]
        out.append(px.ravel())
    return pd.Series(out)


def image_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every image below ``folder``: stem, path, height, width, channels and pixels in
    row-major (height, width, channel) order, RGB for colour images. A file that can't be decoded
    keeps its row, with NULL measures and pixels and a ``reason``."""
    imgs = spark.read.format("image").option("dropInvalid", False).option("recursiveFileLookup", "true").load(folder)
    i = F.col("image")
    measures = [F.when(c > 0, c).alias(n) for c, n in ((i.height, "height"), (i.width, "width"), (i.nChannels, "channels"))]
    return imgs.select(
        _stem(i.origin).alias("stem"), i.origin.alias("path"), *measures, _bgr_bytes_to_rgb(i.data, i.nChannels).alias("pixels"),
        F.when(i.nChannels < 1, F.lit("not a readable image")).alias("reason"))
