"""Jobs over the build log (one row per run and period): current state, retries, durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.risk import is_fail, normalized_state
from tabula.sources.tables import read_table

_LATEST = """
WITH b AS (SELECT DISTINCT * FROM build_status),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY table_name, anomes
                                                   ORDER BY run_started_at DESC, run_id DESC, status_id DESC) AS rn
                     FROM b) WHERE rn = 1)
"""

BUILD_HISTORY_LATEST_SQL = _LATEST + """
SELECT table_name, anomes, coalesce(lower(trim(state)), 'stopped') AS state, run_id, n_rows FROM l
"""

FAILED_PERIODS_RETRY_SQL = _LATEST + """
SELECT table_name, anomes, query_id, coalesce(lower(trim(state)), 'stopped') AS state FROM l
WHERE coalesce(lower(trim(state)), 'stopped') NOT IN ('success', 'ok')
"""

BUILD_DURATIONS_SQL = """
WITH b AS (SELECT DISTINCT * FROM build_status)
SELECT run_id, min(table_name) AS table_name, count(*) AS n_periods,
       count(*) FILTER (WHERE lower(trim(state)) = 'fail') AS n_failed,
       count(*) FILTER (WHERE state IS NULL) AS n_stopped,
       CASE WHEN count(*) FILTER (WHERE finished_at IS NULL) > 0 THEN NULL
            ELSE CAST(floor((epoch_us(max(finished_at)) - epoch_us(min(run_started_at))) / 1000000) AS BIGINT) END
         AS duration_s
FROM b GROUP BY run_id
"""


def _log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The build log with rows logged twice removed (a hash distinct: copies are identical rows)."""
    return read_table(spark, sf_dir, "build_status").distinct()


def latest_per_period(log: DataFrame) -> DataFrame:
    """Most recent row per (table_name, anomes): greatest run_started_at, then run_id, then status_id."""
    order = F.struct("run_started_at", "run_id", "status_id")
    picked = log.groupBy("table_name", "anomes").agg(
        F.max_by(F.struct("state", "run_id", "n_rows", "query_id"), order).alias("_r"))
    return picked.select(
        "table_name", "anomes", normalized_state(F.col("_r.state")).alias("state"),
        F.col("_r.run_id").alias("run_id"), F.col("_r.n_rows").alias("n_rows"), F.col("_r.query_id").alias("query_id"))


def build_history_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current build state of every table and period."""
    return latest_per_period(_log(spark, sf_dir)).select("table_name", "anomes", "state", "run_id", "n_rows")


def failed_periods_retry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Table periods whose latest outcome is neither success nor ok: what a restart must rebuild."""
    latest = latest_per_period(_log(spark, sf_dir))
    return latest.where(~F.col("state").isin("success", "ok")).select("table_name", "anomes", "query_id", "state")


def build_durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per run: periods attempted, failures, stopped periods and wall-clock seconds."""
    log = _log(spark, sf_dir)
    return log.groupBy("run_id").agg(
        F.min("table_name").alias("table_name"),
        F.count(F.lit(1)).alias("n_periods"),
        F.count_if(is_fail(F.col("state"))).alias("n_failed"),
        F.count_if(F.col("state").isNull()).alias("n_stopped"),
        F.when(F.count_if(F.col("finished_at").isNull()) == 0,
               F.timestamp_diff("SECOND", F.min("run_started_at"), F.max("finished_at"))).cast("bigint").alias("duration_s"),
    )
