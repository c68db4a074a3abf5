"""Automatic partition registration as data files land in storage.

Each arriving listing row is matched to its table by longest location prefix
(the registry is small and fixed, so the match is a projection), kept when it
is a data file under a valid ``anomes=V`` directory of a catalogued table,
and each (table, month) is registered once. Nothing is ever unregistered.

Given ``catalog_tables`` (table name to :class:`tabula.spec.TableSpec`), each
micro-batch also adds its new partitions to those catalog tables with
``ADD IF NOT EXISTS PARTITION``; a micro-batch carries only partitions seen
for the first time, so the statement stays small, and replaying a batch after
a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabula.functions.storage import data_file_partitions, owned_objects
from tabula.operators import catalog
from tabula.spec import TableSpec
from tabula.streaming.common import BATCH_COL, read_output

REGISTRY_SCHEMA = "table_name string, anomes string"


def _catalog_writer(registry_path: str, catalog_tables: Mapping[str, TableSpec]):
    def register(batch: DataFrame, batch_id: int) -> None:
        new = {}
        for r in batch.collect():
            new.setdefault(r["table_name"], []).append({"anomes": r["anomes"]})
        for table, values in sorted(new.items()):
            if table in catalog_tables:
                catalog.add_partitions(batch.sparkSession, catalog_tables[table], sorted(values, key=str))
        batch.write.mode("overwrite").parquet(f"{registry_path}/{BATCH_COL}={batch_id}")

    return register


def start(source: DataFrame, specs: DataFrame, registered: DataFrame, registry_path: str, checkpoint: str,
          available_now: bool = True, catalog_tables: Mapping[str, TableSpec] | None = None) -> StreamingQuery:
    """``registered`` are the partitions already in the catalog; its tables are the ones watched."""
    tables = registered.select("table_name").distinct()
    files = data_file_partitions(owned_objects(source, specs))
    new = (files.join(tables, "table_name", "inner").select("table_name", "anomes")
           .dropDuplicates(["table_name", "anomes"]))
    if catalog_tables is None:
        writer = new.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    else:
        writer = (new.writeStream.outputMode("append").foreachBatch(_catalog_writer(registry_path, catalog_tables))
                  .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start() if catalog_tables is not None else writer.start(registry_path)


def read_result(spark: SparkSession, registered: DataFrame, registry_path: str) -> DataFrame:
    """Partitions registered now: those there at the start plus every one the stream added."""
    added = read_output(spark, registry_path, REGISTRY_SCHEMA).select("table_name", "anomes")
    return registered.select("table_name", "anomes").unionByName(added).distinct()
