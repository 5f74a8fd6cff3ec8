"""How loans fall behind from month to month: moves between payment statuses, and periods overdue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Payment statuses from the worst to the least telling; of several in a month the first counts.
STATUS_ORDER = ("5", "4", "3", "2", "1", "0", "C", "X")

ROLL_RATES_SQL = """
WITH months AS (
    SELECT sk_id_bureau, months_balance, first(status ORDER BY
        CASE status WHEN '5' THEN 0 WHEN '4' THEN 1 WHEN '3' THEN 2 WHEN '2' THEN 3 WHEN '1' THEN 4 WHEN '0' THEN 5
                    WHEN 'C' THEN 6 WHEN 'X' THEN 7 ELSE 8 END, status) AS status
    FROM bureau_balance GROUP BY ALL),
moves AS (
    SELECT a.status AS from_status, b.status AS to_status, count(*) AS moves
    FROM months a JOIN months b ON a.sk_id_bureau = b.sk_id_bureau AND b.months_balance = a.months_balance + 1
    GROUP BY ALL)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_status) AS rate FROM moves
"""

OVERDUE_EPISODES_SQL = """
WITH months AS (
    SELECT sk_id_prev, months_balance AS month, max(sk_dpd) AS dpd
    FROM (SELECT sk_id_prev, months_balance, sk_dpd FROM pos_cash_balance
          UNION ALL SELECT sk_id_prev, months_balance, sk_dpd FROM credit_card_balance) GROUP BY ALL),
overdue AS (
    SELECT *, month - row_number() OVER (PARTITION BY sk_id_prev ORDER BY month) AS run FROM months WHERE dpd > 0),
episodes AS (
    SELECT sk_id_prev, min(month)::INT AS first_month, max(month)::INT AS last_month, count(*)::INT AS months, max(dpd) AS max_dpd
    FROM overdue GROUP BY sk_id_prev, run)
SELECT e.*, m.month IS NOT NULL AS cured
FROM episodes e LEFT JOIN months m ON m.sk_id_prev = e.sk_id_prev AND m.month = e.last_month + 1
"""


def _followed(column: str | Column, window) -> Column:
    """``column`` of the next month, NULL where the loan has no row for it."""
    return F.when(F.lead("months_balance").over(window) == F.col("months_balance") + 1, F.lead(column).over(window))


def roll_rates(balances: DataFrame) -> DataFrame:
    """``from_status, to_status, moves, rate``: how often loans go from one status to the next month's.

    ``rate`` is the share of all moves from that status. A month without a following one starts no move, and
    repeated rows change nothing. Only one row for each loan and month is kept while loans are put in order.
    """
    place = F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, STATUS_ORDER)), F.col("status")), F.lit(0)), F.lit(len(STATUS_ORDER) + 1))
    months = balances.groupBy("sk_id_bureau", "months_balance").agg(F.min(F.struct(place.alias("place"), "status"))["status"].alias("from_status"))
    loan = Window.partitionBy("sk_id_bureau").orderBy("months_balance")
    moves = months.select("from_status", _followed("from_status", loan).alias("to_status")).where("to_status is not null")
    moves = moves.groupBy("from_status", "to_status").agg(F.count("*").alias("moves"))
    return moves.withColumn("rate", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_status")))


def overdue_episodes(*balances: DataFrame) -> DataFrame:
    """``sk_id_prev, first_month, last_month, months, max_dpd, cured``: each unbroken run of months in which a loan was overdue.

    ``balances`` (sk_id_prev, months_balance, sk_dpd) are taken together; a loan is overdue where its largest
    ``sk_dpd`` of the month is above 0. ``cured`` tells whether a month without delay follows at once.
    """
    rows = None
    for table in balances:
        part = table.select("sk_id_prev", "months_balance", "sk_dpd")
        rows = part if rows is None else rows.unionByName(part)
    loan = Window.partitionBy("sk_id_prev").orderBy("months_balance")
    months = rows.groupBy("sk_id_prev", "months_balance").agg(F.max("sk_dpd").alias("dpd")).withColumn(
        "followed", F.coalesce(F.lead("months_balance").over(loan) == F.col("months_balance") + 1, F.lit(False)))
    overdue = months.where("dpd > 0").withColumn("run", F.col("months_balance") - F.row_number().over(loan))
    return overdue.groupBy("sk_id_prev", "run").agg(
        F.min("months_balance").alias("first_month"), F.max("months_balance").alias("last_month"), F.count("*").cast("int").alias("months"),
        F.max("dpd").alias("max_dpd"), F.max_by("followed", "months_balance").alias("cured")).drop("run")
