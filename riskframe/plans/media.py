"""Jobs over image-segmentation arrays, text-recognition outputs and training loss logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import recognition, segmentation, training_logs
from ..session import fresh_output_dir
from ..sources.tables import read_table


def _scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scene_arrays")


def _ocr(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ocr_outputs")


def pair_images_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file stem: whether an image and a mask exist and whether their sizes agree."""
    return segmentation.pair_images_masks(_scenes(spark, data_dir))


def mask_to_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mask: grey levels turned into class numbers 0 to 4."""
    return segmentation.mask_to_classes(_scenes(spark, data_dir))


def argmax_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model output: the predicted class of every pixel."""
    return segmentation.argmax_classes(_scenes(spark, data_dir))


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model output paired with its mask: mean pixel cross-entropy."""
    return segmentation.cross_entropy(_scenes(spark, data_dir))


def segmentation_scoring(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Score each segmentation model; also write the image/mask pairing report next to it."""
    scenes = _scenes(spark, data_dir)
    target = output or fresh_output_dir(spark, "segmentation_scoring")
    segmentation.pair_images_masks(scenes).write.mode("errorifexists").parquet(f"{target}/pairing")
    return segmentation.segmentation_scoring(scenes)


def channel_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per image: RGB pixels scaled to [0, 1] and standardised per channel."""
    return segmentation.channel_normalize(_scenes(spark, data_dir))


def image_table_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per image: RGB pixels resized to 256 x 256 by bilinear interpolation, channels first."""
    return segmentation.image_table_prepare(_scenes(spark, data_dir))


def segmentation_training_set(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Images and masks as training pairs of one size; stems without a matching partner are written as a report."""
    scenes = _scenes(spark, data_dir)
    left_out = segmentation.pair_images_masks(scenes).where(~F.col("same_size"))
    left_out.write.mode("errorifexists").parquet(output or fresh_output_dir(spark, "segmentation_left_out"))
    return segmentation.training_pairs(scenes)


def labels_from_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text image: the true text from its file name and its characters."""
    return recognition.labels_from_paths(_ocr(spark, data_dir))


def character_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct characters of all true texts, numbered from 1 (0 is the blank)."""
    return recognition.character_vocabulary(recognition.labels_from_paths(_ocr(spark, data_dir)))


def sequence_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text image: the true text as character ids and decoded back."""
    labels = recognition.labels_from_paths(_ocr(spark, data_dir))
    return recognition.sequence_encode(labels, recognition.character_vocabulary(labels))


def sequence_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text image and model: frame classes as raw, greedy-collapsed and blank-free text."""
    return recognition.sequence_collapse(_ocr(spark, data_dir))


def text_recognition_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recognition model: exact matches, accuracy and character error rate."""
    return recognition.text_recognition_scoring(_ocr(spark, data_dir))


def loss_by_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, model, split and epoch: distinct batches with a usable loss and their mean loss."""
    return training_logs.loss_by_epoch(read_table(spark, data_dir, "training_losses"))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and model: epochs that improve validation loss and the best of them."""
    return training_logs.best_epoch(read_table(spark, data_dir, "training_losses"))
