"""Installment-payment jobs: monthly behaviour features, snapshot attachment, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.months import int_month_text, month_index, month_start, yyyymm
from tabula.plans.portfolio import LATEST_SQL, latest
from tabula.sources.tables import read_table, unique_by

PAYMENT_MONTHLY_FEATURES_SQL = """
WITH p AS (SELECT DISTINCT * FROM installment_payments)
SELECT contract_id, strftime(due_date, '%Y%m') AS anomes, count(*) AS n_due,
       count(paid_at) AS n_paid,
       count(*) FILTER (WHERE paid_at IS NOT NULL AND CAST(paid_at AS DATE) > due_date) AS n_paid_late,
       CAST(max(CASE WHEN paid_at IS NOT NULL THEN date_diff('day', due_date, CAST(paid_at AS DATE)) END) AS INT)
         AS max_days_late,
       sum(amount_due) AS amount_due_total, sum(amount_paid) AS amount_paid_total
FROM p GROUP BY 1, 2
"""

PAYMENTS_TO_SNAPSHOT_SQL = f"""
WITH p AS (SELECT DISTINCT payment_id, contract_id, strftime(due_date, '%Y%m') AS anomes,
                  paid_at IS NOT NULL AS paid FROM installment_payments),
l AS ({LATEST_SQL})
SELECT p.payment_id, p.contract_id, p.anomes, p.paid, l.days_past_due, l.outstanding
FROM p LEFT JOIN l ON l.contract_id = p.contract_id AND l.anomes = p.anomes
"""

CONTRACT_PAYMENT_RECONCILE_SQL = """
WITH s AS (SELECT DISTINCT contract_id, lpad(CAST(ref_month AS VARCHAR), 6, '0') AS anomes FROM contract_layout7
           UNION SELECT DISTINCT contract_id, anomes FROM contract_layout9),
g AS (SELECT DISTINCT contract_id, strftime(due_date, '%Y%m') AS anomes FROM installment_payments),
j AS (SELECT coalesce(s.anomes, g.anomes) AS anomes, s.contract_id IS NOT NULL AS ins,
             g.contract_id IS NOT NULL AS ing
      FROM s FULL OUTER JOIN g ON s.contract_id = g.contract_id AND s.anomes = g.anomes)
SELECT anomes, count(*) FILTER (WHERE ins AND ing) AS n_both,
       count(*) FILTER (WHERE ins AND NOT ing) AS n_snapshot_only,
       count(*) FILTER (WHERE ing AND NOT ins) AS n_ledger_only
FROM j GROUP BY anomes
"""

MONTHLY_PERIODS_SQL = """
SELECT payment_id, contract_id, due_date, strftime(due_date, '%Y%m') AS anomes
FROM installment_payments WHERE strftime(due_date, '%Y%m') IN ('202411', '202412', '202501')
"""

PAYMENT_DPD_CONSISTENCY_SQL = f"""
WITH s AS (SELECT contract_id, anomes, days_past_due, strptime(anomes, '%Y%m') + INTERVAL 1 MONTH AS month_end FROM ({LATEST_SQL})),
l AS (
  SELECT s.contract_id, s.anomes, count(*) AS n, min(due_date) FILTER (WHERE paid_at IS NULL OR paid_at >= month_end) AS due
  FROM s JOIN installment_payments p ON p.contract_id = s.contract_id AND p.due_date < s.month_end GROUP BY 1, 2
), d AS (
  SELECT s.contract_id, s.anomes, days_past_due AS snapshot_dpd,
         CAST(CASE WHEN n > 0 THEN coalesce(date_diff('day', due, CAST(month_end AS DATE)), 0) END AS INT) AS ledger_dpd
  FROM s LEFT JOIN l USING (contract_id, anomes)
)
SELECT *, snapshot_dpd <> ledger_dpd AS contradicts FROM d
"""


def distinct_payments(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    """Payments with logged-twice rows removed (copies share their ``payment_id``), needed columns only."""
    return unique_by(read_table(spark, sf_dir, "installment_payments"), "payment_id", *columns)


def payment_monthly_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per contract and due month: installments due, paid, paid late, worst lateness and amounts."""
    p = distinct_payments(spark, sf_dir, "contract_id", "due_date", "paid_at", "amount_due", "amount_paid")
    paid_day = F.to_date("paid_at")
    late_days = F.when(F.col("paid_at").isNotNull(), F.datediff(paid_day, F.col("due_date")))
    return p.groupBy("contract_id", yyyymm(F.col("due_date")).alias("anomes")).agg(
        F.count(F.lit(1)).alias("n_due"),
        F.count("paid_at").alias("n_paid"),
        F.count_if(F.col("paid_at").isNotNull() & (paid_day > F.col("due_date"))).alias("n_paid_late"),
        F.max(late_days).cast("int").alias("max_days_late"),
        F.sum("amount_due").alias("amount_due_total"),
        F.sum("amount_paid").alias("amount_paid_total"),
    )


def payments_to_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct payment with the contract's latest snapshot of its due month (null when none)."""
    p = distinct_payments(spark, sf_dir, "contract_id", "due_date", "paid_at").select(
        "payment_id", "contract_id", yyyymm(F.col("due_date")).alias("anomes"),
        F.col("paid_at").isNotNull().alias("paid"),
    )
    snap = latest(spark, sf_dir, "days_past_due", "outstanding").select(
        "contract_id", "anomes", "days_past_due", "outstanding")
    return p.join(snap, ["contract_id", "anomes"], "left").select(
        "payment_id", "contract_id", "anomes", "paid", "days_past_due", "outstanding"
    )


def contract_payment_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per month: contracts in both the snapshots and the ledger, or in only one of them."""
    l7 = read_table(spark, sf_dir, "contract_layout7").select(
        "contract_id", int_month_text(F.col("ref_month")).alias("anomes"))
    l9 = read_table(spark, sf_dir, "contract_layout9").select("contract_id", "anomes")
    snap = l7.unionByName(l9).distinct().withColumn("in_snap", F.lit(True))
    ledger = (
        read_table(spark, sf_dir, "installment_payments")
        .select("contract_id", yyyymm(F.col("due_date")).alias("anomes"))
        .distinct()
        .withColumn("in_ledger", F.lit(True))
    )
    j = snap.join(ledger, ["contract_id", "anomes"], "full")
    s, g = F.coalesce("in_snap", F.lit(False)), F.coalesce("in_ledger", F.lit(False))
    return j.groupBy("anomes").agg(
        F.count_if(s & g).alias("n_both"),
        F.count_if(s & ~g).alias("n_snapshot_only"),
        F.count_if(g & ~s).alias("n_ledger_only"),
    )


def monthly_periods(spark: SparkSession, sf_dir: str, reference: str = "202501", n_months: int = 3) -> DataFrame:
    """Payments due in the reference month and the months before it, tagged with their year-month."""
    from tabula.operators.periods import last_months, restrict_to_months

    p = read_table(spark, sf_dir, "installment_payments")
    return restrict_to_months(p, "due_date", last_months(reference, n_months)).select(
        "payment_id", "contract_id", "due_date", "anomes"
    )


def payment_dpd_consistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days past due per contract and month: the snapshot's against those the payment ledger implies.

    An installment is open at the ends of the months from its due month to the
    one before its payment. Of a contract's installments only the earliest due
    date per pair of such months matters, so what a contract brings to the
    join is bounded by the number of months, not of payments. Copies of a
    payment change no minimum.
    """
    due, paid = month_index(yyyymm(F.col("due_date"))), month_index(yyyymm(F.col("paid_at")))
    spans = (read_table(spark, sf_dir, "installment_payments").select("contract_id", "due_date", due.alias("since"), paid.alias("until"))
             .groupBy("contract_id", "since", "until").agg(F.min("due_date").alias("due")))
    ledger = spans.groupBy("contract_id").agg(F.collect_list(F.struct("since", "until", "due")).alias("spans"))
    month = month_index(F.col("anomes"))
    begun = F.filter("spans", lambda s: s["since"] <= month)
    is_open = F.filter(begun, lambda s: s["until"].isNull() | (s["until"] > month))
    since = F.array_min(F.transform(is_open, lambda s: s["due"]))
    late = F.datediff(F.add_months(month_start(F.col("anomes")), 1), since)
    snap = latest(spark, sf_dir, "days_past_due").select("contract_id", "anomes", F.col("days_past_due").alias("snapshot_dpd"))
    out = snap.join(ledger, "contract_id", "left").withColumn("ledger_dpd", F.when(F.size(begun) > 0, F.coalesce(late, F.lit(0))))
    return out.select("contract_id", "anomes", "snapshot_dpd", "ledger_dpd", (F.col("snapshot_dpd") != F.col("ledger_dpd")).alias("contradicts"))
