"""The base table for fitting a risk model: what was known of a contract when a month closed, and what came of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.months import add_months_yyyymm, month_from_index, month_index, month_start, yyyymm
from tabula.operators.periods import last_months
from tabula.plans.history import own_table, write_months
from tabula.plans.portfolio import LATEST_SQL
from tabula.session import new_sandbox
from tabula.sources.snapshots import latest_snapshot, snapshot_rows
from tabula.sources.tables import read_table, unique_by

# Months of behaviour before and of outcome after a month; its rows are known until this day of the next month.
WINDOW, CLOSING_DAY = 3, 10
MONTHS = last_months("202501", 13)

BUILD_ABT_OUTCOMES_SQL = f"""
WITH rows_ AS (
  SELECT contract_id, CAST(ref_month AS VARCHAR) AS anomes, customer_id, CAST(outstanding AS DOUBLE) AS outstanding, days_past_due, extracted_at, 0 AS l
  FROM contract_layout7
  UNION ALL SELECT contract_id, anomes, client_id, CAST(outstanding_balance AS DOUBLE), days_past_due, extracted_at, 1 FROM contract_layout9
), months AS (
  SELECT strftime(d, '%Y%m') AS m, d AS first_day, d + INTERVAL 1 MONTH + INTERVAL 9 DAY AS closes
  FROM (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS d)
), known AS (
  SELECT * FROM months JOIN rows_ ON extracted_at < closes AND anomes BETWEEN strftime(first_day - INTERVAL 2 MONTH, '%Y%m') AND m
  QUALIFY row_number() OVER (PARTITION BY m, contract_id, anomes ORDER BY extracted_at DESC, l DESC) = 1
), behaviour AS (
  SELECT contract_id, m, max(days_past_due) AS max_dpd_3m, CAST(count(*) FILTER (WHERE days_past_due > 0) AS INT) AS n_overdue_3m FROM known GROUP BY 1, 2
), paid AS (
  SELECT contract_id, m, sum(amount_paid) AS paid_3m FROM months JOIN (SELECT DISTINCT * FROM installment_payments)
    ON paid_at >= first_day - INTERVAL 2 MONTH AND paid_at < first_day + INTERVAL 1 MONTH AND ingested_at < closes GROUP BY 1, 2
), later AS (
  SELECT contract_id, m, max(days_past_due) AS next_max_dpd_3m FROM months JOIN ({LATEST_SQL})
    ON anomes BETWEEN strftime(first_day + INTERVAL 1 MONTH, '%Y%m') AND strftime(first_day + INTERVAL 3 MONTH, '%Y%m') WHERE m <= '202410' GROUP BY 1, 2
)
SELECT contract_id, m AS anomes, customer_id, outstanding, days_past_due, max_dpd_3m, n_overdue_3m, paid_3m, next_max_dpd_3m
FROM known LEFT JOIN behaviour USING (contract_id, m) LEFT JOIN paid USING (contract_id, m) LEFT JOIN later USING (contract_id, m) WHERE anomes = m
"""


def closing(month: Column) -> Column:
    """Instant from which rows for a month come too late."""
    return F.date_add(F.add_months(month_start(month), 1), CLOSING_DAY - 1).cast("timestamp_ntz")


def _months_around(df: DataFrame, month: str, first: int, last: int) -> DataFrame:
    """Each row once for every month ``m`` from ``first`` to ``last`` months after its own."""
    at = month_index(F.col(month))
    return df.withColumn("m", F.explode(F.transform(F.sequence(at + first, at + last), month_from_index)))


def outcomes_frame(rows: DataFrame, payments: DataFrame, months: list[str]) -> DataFrame:
    """One row per contract and month known when the month closed, with its recent behaviour and outcome.

    A row serves the three months whose window it lies in, so the work is a
    fixed multiple of the rows. Only the outcome uses what came after the close.
    """
    wanted = F.col("m").isin(months)
    snaps = rows.select("contract_id", "anomes", "customer_id", "outstanding", "days_past_due", "extracted_at", "source_layout")
    seen = _months_around(snaps, "anomes", 0, WINDOW - 1).where(wanted & (F.col("extracted_at") < closing(F.col("m"))))
    rank = F.struct("extracted_at", (F.col("source_layout") == "layout9").cast("int"))
    known = seen.groupBy("contract_id", "m", "anomes").agg(F.max_by(F.struct("customer_id", "outstanding", "days_past_due"), rank).alias("s"))
    own = F.when(F.col("anomes") == F.col("m"), F.col("s"))
    behaviour = known.groupBy("contract_id", "m").agg(
        F.max(own).alias("s"), F.max("s.days_past_due").alias("max_dpd_3m"),
        F.count_if(F.col("s.days_past_due") > 0).cast("int").alias("n_overdue_3m")).where("s IS NOT NULL")

    paid = (_months_around(unique_by(payments.where("paid_at IS NOT NULL"), "payment_id", "contract_id", "paid_at", "amount_paid", "ingested_at")
                           .withColumn("_month", yyyymm(F.col("paid_at"))), "_month", 0, WINDOW - 1)
            .where(wanted & (F.col("ingested_at") < closing(F.col("m")))).groupBy("contract_id", "m").agg(F.sum("amount_paid").alias("paid_3m")))
    # The last months have no full window of outcome yet.
    complete = F.col("m") <= add_months_yyyymm(F.lit(max(months)), -WINDOW)
    later = (_months_around(latest_snapshot(rows, ("days_past_due",)).select("contract_id", "anomes", "days_past_due"), "anomes", -WINDOW, -1)
             .where(wanted & complete).groupBy("contract_id", "m").agg(F.max("days_past_due").alias("next_max_dpd_3m")))
    return behaviour.join(paid, ["contract_id", "m"], "left").join(later, ["contract_id", "m"], "left").select(
        "contract_id", F.col("m").alias("anomes"), "s.*", "max_dpd_3m", "n_overdue_3m", "paid_3m", "next_max_dpd_3m")


def build_abt_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Behaviour and outcome of every contract-month, written as a table by month and read back."""
    rows = snapshot_rows(read_table(spark, sf_dir, "contract_layout7"), read_table(spark, sf_dir, "contract_layout9"))
    frame = outcomes_frame(rows, read_table(spark, sf_dir, "installment_payments"), MONTHS)
    return write_months(spark, own_table(spark, new_sandbox(spark, "outcomes"), "abt_outcomes", frame), frame)
