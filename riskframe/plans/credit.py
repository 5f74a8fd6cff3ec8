"""Per-loan and per-client credit feature jobs over a folder of credit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import bureau, cards, delinquency, earlier_loans, history, instalments, relational
from ..sources.tables import read_table
from .output import persist_result


def credit_history_features(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Client bureau-history features, written as a table and returned from storage."""
    loans = read_table(spark, data_dir, "bureau")
    balance = read_table(spark, data_dir, "bureau_balance")
    features = history.credit_history_features(loans, balance)
    return persist_result(spark, features, "credit_history_features", output)


def loan_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bureau loan with monthly history: statuses ever held, opening and closing months."""
    return history.loan_status_flags(read_table(spark, data_dir, "bureau_balance"))


def bureau_overdue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: largest and smallest maximum overdue, and overdue share of active credit."""
    return bureau.overdue_summary(read_table(spark, data_dir, "bureau"))


def bureau_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and credit type: loans, loans now overdue and closed loans."""
    return bureau.type_counts(read_table(spark, data_dir, "bureau"))


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide per-client bureau table: overdue measures and per-type counts, missing as 0."""
    return bureau.bureau_features(read_table(spark, data_dir, "bureau"))


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide per-client card table: 19 measures by 7 aggregates plus last-three-month ratios."""
    return cards.card_features(read_table(spark, data_dir, "credit_card_balance"))


def card_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: earliest and latest non-null card balance and payment in month order."""
    return cards.first_last(read_table(spark, data_dir, "credit_card_balance"))


def card_recent_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: last-three-month mean, max and deviation of balance over their all-time values."""
    return cards.recent_ratio(read_table(spark, data_dir, "credit_card_balance"))


def installment_payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: instalments paid, late, underpaid and unpaid, and amounts due and paid."""
    return instalments.payment_behaviour(read_table(spark, data_dir, "installments_payments"))


def client_feature_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One row per client with any bureau, card or instalment history: the bureau history,
    bureau, card and instalment feature blocks side by side, gaps as 0; written and returned."""
    loans = read_table(spark, data_dir, "bureau")
    blocks = [
        history.credit_history_features(loans, read_table(spark, data_dir, "bureau_balance")),
        bureau.bureau_features(loans),
        cards.card_features(read_table(spark, data_dir, "credit_card_balance")),
        instalments.payment_behaviour(read_table(spark, data_dir, "installments_payments")),
    ]
    return persist_result(spark, relational.join_feature_blocks(blocks), "client_feature_table", output)


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: point-of-sale and cash loans, days past due and instalments still to pay."""
    return earlier_loans.pos_cash_features(read_table(spark, data_dir, "pos_cash_balance"))


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: earlier applications made and approved, and the credit granted against that asked for."""
    return earlier_loans.previous_application_features(read_table(spark, data_dir, "previous_applications"))


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often bureau loans move from each payment status to each other from month to month."""
    return delinquency.roll_rates(read_table(spark, data_dir, "bureau_balance"))


def overdue_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which an earlier loan or card was overdue, how bad it got and whether it ended."""
    return delinquency.overdue_episodes(read_table(spark, data_dir, "pos_cash_balance"), read_table(spark, data_dir, "credit_card_balance"))
