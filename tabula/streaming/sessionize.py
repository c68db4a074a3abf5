"""Visit sessions rebuilt from the hit stream by an inactivity gap per browser.

The stream stores every hit once in its month, in whatever order hits arrive;
a late hit can join, extend or split off sessions long past, so sessions are
derived from the stored hits when they are read, by the batch sessionizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabula.functions.months import yyyymm
from tabula.plans.web import gap_sessions
from tabula.streaming.common import new_rows_writer, read_output, start_batches

HIT_SCHEMA = "hit_id bigint, event_ts timestamp_ntz, user_pseudo_id string, anomes string"


def start(source: DataFrame, hits_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    rows = source.select("hit_id", "event_ts", "user_pseudo_id", yyyymm(F.col("event_ts")).alias("anomes"))
    return start_batches(rows, new_rows_writer(hits_path, HIT_SCHEMA, "hit_id", "anomes"), checkpoint, available_now)


def read_result(spark: SparkSession, hits_path: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions over all hits so far: first and last hit and the number of hits."""
    return gap_sessions(read_output(spark, hits_path, HIT_SCHEMA), gap_seconds)
