"""Payment state per contract from the payment feed.

Every payment is stored once, whenever its copies arrive; the state of a
contract is an aggregate over its stored payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabula.streaming.common import new_rows_writer, read_output, start_batches

PAYMENT_SCHEMA = "payment_id bigint, contract_id bigint, paid_at timestamp_ntz, amount_paid double"


def start(source: DataFrame, payments_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    rows = source.select("payment_id", "contract_id", "paid_at", "amount_paid")
    return start_batches(rows, new_rows_writer(payments_path, PAYMENT_SCHEMA, "payment_id"), checkpoint, available_now)


def read_result(spark: SparkSession, payments_path: str) -> DataFrame:
    """Payments due and unpaid, the last payment and the sum paid, per contract."""
    return read_output(spark, payments_path, PAYMENT_SCHEMA).groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("n_due"),
        F.count_if(F.col("paid_at").isNull()).alias("n_unpaid"),
        F.max("paid_at").alias("last_paid_at"),
        F.sum("amount_paid").alias("amount_paid_total"),
    )
