"""Shared streaming pieces: event-time columns, idempotent changelog sinks, final-state readers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "_batch_id"


def event_instant(col: Column) -> Column:
    """A ``timestamp`` instant for a UTC wall-clock ``timestamp_ntz`` (watermarks need instants).

    Computed from microseconds since the epoch, so the session time zone does not matter.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, col))


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending each micro-batch's updated rows under ``path``.

    Batch ``n`` is written to ``path/_batch_id=n`` in overwrite mode, so a batch
    replayed after a failure replaces its own earlier attempt: exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")

    return write


def new_rows_writer(path: str, schema: str, key: str, partition: str | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that keeps each ``key`` once, however late a copy arrives.

    A micro-batch adds the rows whose key no earlier batch stored. With
    ``partition``, a column that depends on the row alone, only the stored
    partitions that the batch touches are read for that. A replayed batch is
    compared with the batches before it and replaces its own earlier attempt.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates([key])
        stored = read_output(batch.sparkSession, path, f"{schema}, {BATCH_COL} long").where(F.col(BATCH_COL) < batch_id)
        if partition:
            touched = [r[0] for r in batch.select(partition).distinct().collect()]  # months, not rows
            stored = stored.where(F.col(partition).isin(touched))
        new = rows.join(stored.select(key), key, "left_anti").select(*rows.columns)
        writer = new.write.mode("overwrite")
        (writer.partitionBy(partition) if partition else writer).parquet(f"{path}/{BATCH_COL}={batch_id}")

    return write


def start_batches(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a query that hands every micro-batch to ``write``."""
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows a streaming sink wrote under ``path``; empty (with ``schema``) when it never wrote."""
    from tabula.operators.catalog import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return rows if BATCH_COL in schema else rows.drop(BATCH_COL)


def latest_versions(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """Current row per key of a changelog: the one from the greatest micro-batch."""
    log = read_output(spark, path, f"{schema}, {BATCH_COL} long")
    payload = [c for c in log.columns if c not in (*keys, BATCH_COL)]
    picked = log.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.col(BATCH_COL)).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in payload])


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything available, raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
