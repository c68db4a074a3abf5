"""Continuous load of web hits into the month-partitioned web table, exactly once.

The month is the UTC month of ``event_ts``, so a hit ingested days or weeks
later still lands in its own month. A hit delivered again is compared with the
stored hits of its month, so a copy adds nothing however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabula.functions.months import yyyymm
from tabula.streaming.common import new_rows_writer, read_output, start_batches

TABLE_SCHEMA = "hit_id bigint, event_ts timestamp_ntz, user_pseudo_id string, customer_id bigint, event_name string, anomes string"


def start(source: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    rows = source.select("hit_id", "event_ts", "user_pseudo_id", "customer_id", "event_name", yyyymm(F.col("event_ts")).alias("anomes"))
    return start_batches(rows, new_rows_writer(table_path, TABLE_SCHEMA, "hit_id", "anomes"), checkpoint, available_now)


def read_result(spark: SparkSession, table_path: str) -> DataFrame:
    """The loaded table."""
    return read_output(spark, table_path, TABLE_SCHEMA)
