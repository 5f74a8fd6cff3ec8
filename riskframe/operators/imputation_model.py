"""Model-based imputation: fill a missing numeric column with a boosted-tree regression.

The trees learn from rows where the column is known. Known values are never changed: a prediction is
used only where the column is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from .boosting import fill_gaps, fit_all, training_sample

# Boosting settings of the goods-price model.
GOODS_PRICE_ROUNDS = 300
GOODS_PRICE_LEARNING_RATE = 0.5
GOODS_PRICE_DEPTH = 5


def fill_by_regression(df: DataFrame, target: str, key: str = "sk_id_curr", exclude: tuple[str, ...] = ("target",), rounds: int = GOODS_PRICE_ROUNDS,
                       learning_rate: float = GOODS_PRICE_LEARNING_RATE, depth: int = GOODS_PRICE_DEPTH) -> DataFrame:
    """``df`` with gaps in ``target`` predicted (known values kept) and a last column ``imputed``.

    Without any known value nothing can be learned, and the gaps stay.
    """
    columns, sample = training_sample(df, target, key, exclude)
    if not sample.num_rows:
        return df.selectExpr("*", "false AS imputed")
    trees, = fit_all(df.sparkSession, columns, sample, target, [(learning_rate, depth, rounds, None)], classify=False)
    return fill_gaps(df, target, columns, trees)


def regression_fill(df: DataFrame, target: str, key: str = "sk_id_curr", **settings) -> DataFrame:
    """Rows of ``key``, ``target`` and ``imputed`` from ``fill_by_regression``."""
    return fill_by_regression(df, target, key, **settings).select(key, target, "imputed")
