"""Cleaning, imputation and encoding jobs over the applications table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, encoding, imputation_model
from ..sources.tables import read_table
from .output import persist_result

SENTINEL_OUTPUT = (
    "sk_id_curr", "code_gender", "organization_type", "days_employed", "amt_req_credit_bureau_qrt",
    "obs_30_cnt_social_circle", "obs_60_cnt_social_circle", "amt_income_total",
    "region_population_relative", "own_car_age", "cnt_children", "cnt_fam_members", "flag_credit_bureau_nan",
)


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applications")


def sentinel_outlier_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholders and implausible values to NULL, caps applied, missing-bureau flag added."""
    apps = _apps(spark, data_dir)
    cleaned = cleaning.clean_sentinels_and_outliers(apps, ["code_gender", "organization_type"])
    return cleaned.select(*SENTINEL_OUTPUT)


def occupation_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupation, organisation and employment days filled by income type, then default occupation."""
    return cleaning.occupation_fill(_apps(spark, data_dir)).select(
        "sk_id_curr", "occupation_type", "organization_type", "days_employed")


def mode_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, bureau-request, social-circle and car-age gaps filled with each column's mode."""
    cols = list(cleaning.MODE_FILL_COLUMNS)
    apps = _apps(spark, data_dir).select("sk_id_curr", *cols)
    return cleaning.mode_fill(apps, cols)


def median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """External score 3 and annuity gaps filled with each column's exact median."""
    cols = list(cleaning.MEDIAN_FILL_COLUMNS)
    apps = _apps(spark, data_dir).select("sk_id_curr", *cols)
    return cleaning.median_fill(apps, cols)


def goods_price_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing goods prices predicted by a boosted regression trained on known prices."""
    return imputation_model.regression_fill(_apps(spark, data_dir), "amt_goods_price")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application weekday as 0/1 columns, the first sorted category dropped."""
    return encoding.one_hot_encode(_apps(spark, data_dir), "weekday_appr_process_start", encoding.WEEKDAY_ORDER)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family status and housing type as positions among their sorted values."""
    return encoding.label_encode(_apps(spark, data_dir), ["name_family_status", "name_housing_type"])


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education level and weekday as positions in their natural order."""
    return encoding.ordinal_encode(_apps(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income, credit and annuity standardised after filling gaps with 0."""
    return encoding.standard_scale(_apps(spark, data_dir))


def auto_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every string column encoded by ordinal, label or one-hot encoding chosen per column."""
    return encoding.auto_encode(_apps(spark, data_dir))


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs for every application, prepared with statistics of the labelled rows."""
    apps = _apps(spark, data_dir)
    matrix = encoding.ModelMatrix.fit(apps.where(F.col("target").isNotNull()))
    return matrix.transform(apps)


def prepare_applications(apps: DataFrame, impute_goods_price: bool = True,
                         rounds: int = imputation_model.GOODS_PRICE_ROUNDS) -> DataFrame:
    """The full preparation, in order: placeholders and outliers to NULL, caps, missing-bureau
    flag, fills for pensioners and the unemployed, default occupation, mode fills, model fill
    of goods price, and encoding of every string column."""
    df = cleaning.clean_sentinels_and_outliers(apps)
    df = cleaning.fill_not_working(df)
    df = cleaning.fill_values(df, cleaning.column_modes(df, cleaning.preparation_mode_columns(df)))
    if impute_goods_price:
        df = imputation_model.fill_by_regression(df, "amt_goods_price", rounds=rounds).drop("imputed")
    return encoding.auto_encode(df)


def preprocess_applications(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Model-ready applications (same rows), written as a table and returned from storage."""
    prepared = prepare_applications(_apps(spark, data_dir))
    return persist_result(spark, prepared, "preprocess_applications", output)
