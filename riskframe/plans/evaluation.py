"""Evaluation jobs: splits, folds and the external-score rule's classification quality.

The rule under evaluation scores an application as 1 - ext_source_2 (a low external score
means a high risk) and predicts default when that score exceeds 0.5. Folds for these reports
are sk_id_curr mod 5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation
from ..sources.tables import read_table


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.scored_rows(read_table(spark, data_dir, "applications"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 30% holdout of applications, decided by a hash of the key and a fixed seed."""
    return evaluation.holdout_split(read_table(spark, data_dir, "applications"))


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds of the labelled applications, balanced within each label."""
    labelled = read_table(spark, data_dir, "applications").where(F.col("target").isNotNull())
    return evaluation.balanced_folds(labelled).select("sk_id_curr", "fold")


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and overall: accuracy and AUC of the score rule, with their deviations."""
    return evaluation.fold_metrics(_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the score rule per fold and over all rows."""
    return evaluation.roc_auc(_scored(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the score rule per fold and distinct score."""
    return evaluation.roc_curve(_scored(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the score rule per fold and threshold."""
    return evaluation.precision_recall_curve(_scored(spark, data_dir))


def mean_roc_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ROC curve over folds on a 100-point grid with a one-deviation band and its area."""
    return evaluation.mean_roc_band(_scored(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positives and negatives of the score rule, with their shares."""
    return evaluation.confusion_matrix(_scored(spark, data_dir))


def abstention_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage and error per side when only confident cases of the score rule are decided."""
    return evaluation.abstention_band(_scored(spark, data_dir))
