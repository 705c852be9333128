"""Accounting reports over posted ledger lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panier.sources.extracts import ref_id, ref_label
from panier.sources.raw import RawTables


def trial_balance(ledger: DataFrame) -> DataFrame:
    """Opening balance, debits, credits and closing balance of every account per month with posted lines.

    Lines are summed per account and month before months are put in order, so a
    busy account is a few rows per task. Balances run on over year ends.
    """
    monthly = ledger.where(F.col("parent_state") == "posted").groupBy(
        ref_id("account_id").alias("account_id"), F.trunc("date", "month").alias("month")).agg(
        F.min(ref_label("account_id")).alias("account"), F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))
    to_date = Window.partitionBy("account_id").orderBy("month")
    closing = F.round(F.sum(F.col("debit") - F.col("credit")).over(to_date), 2)
    return monthly.withColumn("closing", closing).select(
        "account_id", "account", "month", F.lag("closing", 1, 0.0).over(to_date).alias("opening"), "debit", "credit",
        "closing")


def run_trial_balance(spark: SparkSession, root: str) -> DataFrame:
    return trial_balance(RawTables(spark, root).raw("ledger_lines"))


TRIAL_BALANCE_SQL = """
WITH m AS (SELECT account_id.id AS account_id, min(account_id.name) AS account,
    CAST(date_trunc('month', date) AS DATE) AS month, sum(debit) AS debit, sum(credit) AS credit
  FROM ledger_lines WHERE parent_state = 'posted' GROUP BY 1, 3),
c AS (SELECT *, sum(debit - credit) OVER (PARTITION BY account_id ORDER BY month) AS closing FROM m)
SELECT account_id, account, month, round(closing - debit + credit, 2) AS opening, debit, credit,
  round(closing, 2) AS closing FROM c
"""
