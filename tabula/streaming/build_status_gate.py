"""Gate state per table kept current from the build log as status rows arrive.

The stream keeps, per (table, run), the run's start and whether any of its
rows failed; both fold idempotently, so rows logged twice or out of order
change nothing. The gate per table is the latest run's flag, picked from the
current per-run state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabula.functions.risk import is_fail
from tabula.streaming.common import changelog_writer, latest_versions

RUN_SCHEMA = "table_name string, run_id bigint, run_started_at timestamp_ntz, failed boolean"


def start(source: DataFrame, changelog: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    runs = source.groupBy("table_name", "run_id").agg(
        F.max("run_started_at").alias("run_started_at"),
        F.bool_or(is_fail(F.col("state"))).alias("failed"),
    )
    writer = (runs.writeStream.outputMode("update").foreachBatch(changelog_writer(changelog))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_result(spark: SparkSession, changelog: str) -> DataFrame:
    runs = latest_versions(spark, changelog, RUN_SCHEMA, ["table_name", "run_id"])
    return runs.groupBy("table_name").agg(
        F.max_by(F.struct("run_id", "failed"), F.struct("run_started_at", "run_id")).alias("_r")
    ).select("table_name", F.col("_r.run_id").alias("latest_run_id"), F.col("_r.failed").alias("failed"))
