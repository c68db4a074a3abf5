"""Merge the small files of a table's partitions without changing rows or disturbing readers."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabula.operators import catalog
from tabula.operators.build import read_table
from tabula.operators.sinks import unload
from tabula.plans.common import in_parallel
from tabula.spec import TableSpec

# Greatest size of a file, size that merging aims at, and size up to which two files of a partition are merged.
MAX_BYTES, TARGET_BYTES, MERGE_BYTES = 256 << 20, 250 << 20, 128 << 20

COMPACTION_SCHEMA = "partition string, n_files_before int, bytes_before bigint, n_files_after int, bytes_after bigint"


def files_wanted(sizes: list[int]) -> int | None:
    """Into how many equal files those of the given sizes should be merged; null if they may stay.

    They stay when none is too large and no two are together small enough to be one.
    """
    if len(sizes) < 2 or sum(sorted(sizes)[:2]) > MERGE_BYTES:
        return None
    return min(len(sizes), ceil(sum(sizes) / TARGET_BYTES))


def compact_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Rewrite every partition that has files to merge, and report files and bytes of all partitions.

    A partition's rows are written to a new folder and counted on the way; only
    when they are complete does the catalog point the partition there. Readers
    see all old or all new files. The old ones stay, for queries that began
    before and because another run may have written them. A failure leaves the
    partition as it was.

    The files of a partition that become one are read by the task that writes
    it, without a shuffle. Large files code their values less tightly; if one
    becomes too large, more are written, and the first try stays unused.
    """
    def sizes(location: str) -> list[int]:
        return [size for _, size in catalog.data_files(spark, location)]

    def compact(values: dict[str, str], location: str, least: int = 1) -> tuple:
        old = sizes(location)
        wanted = files_wanted(old)
        name = "/".join(f"{k}={v}" for k, v in values.items())
        if wanted is None:
            return name, len(old), sum(old), len(old), sum(old)
        rows = read_table(spark, spec)
        for column, value in values.items():
            rows = rows.where(F.col(column) == value)
        wanted = max(wanted, least)
        seen, folder = Observation(), catalog.new_folder(catalog.current_location(spark, spec))
        merged = (rows.coalesce(1) if wanted == 1 else rows.repartition(wanted)).observe(seen, F.count(F.lit(1)).alias("n"))
        unload(merged, folder, spec.file_format, spec.compression, spec.partition_cols, rebalance=False)
        if seen.get["n"] != rows.count():
            raise RuntimeError(f"{spec.table_name}/{name}: rows changed while its files were merged")
        new = sizes(folder)
        if max(new, default=0) > MAX_BYTES and wanted < len(old):
            return compact(values, location, min(len(old), max(wanted + 1, ceil(sum(new) / TARGET_BYTES))))
        catalog.point_partitions(spark, spec, folder)
        return name, len(old), sum(old), len(new), sum(new)

    places = catalog.partition_locations(spark, spec)
    return spark.createDataFrame(in_parallel([lambda p=p: compact(*p) for p in places]), COMPACTION_SCHEMA)
