"""Rows in a global order, cut into ranges, for running figures that no single task could compute.

Within a range a window gives the running figure; what earlier or later ranges
contribute is one small row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.session import new_sandbox


def in_ranges(df: DataFrame, *order: str | Column, name: str = "_range") -> DataFrame:
    """``df`` with the number of the range each row falls in; ranges follow ``order``, rows of equal order share one.

    The ranges are written to the shared folder: their borders come from a
    sample, and every later step must see the same ones.
    """
    path = new_sandbox(df.sparkSession, "ranges").path("rows")
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(parts, *order).withColumn(name, F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)
