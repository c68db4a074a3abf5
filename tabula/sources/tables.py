"""Load source tables stored as one Parquet dataset per table under a folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(base_dir, name))


def register_views(spark: SparkSession, base_dir: str, names: Iterable[str]) -> None:
    """Expose tables under their own names so that stored SQL templates can read them."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)


def named_tables(spark: SparkSession, base_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Tables by name, as a build takes the sources of its template."""
    return {name: read_table(spark, base_dir, name) for name in names}


def unique_by(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row per ``key`` for tables whose rows equal in ``key`` are exact copies.

    Under that guarantee a ``distinct`` of the key and the needed columns is
    the same as keeping one row per key, and it plans as a hash aggregate
    combined map-side, so heavily repeated rows shrink before the shuffle.
    """
    return df.select(key, *[c for c in columns if c != key]).distinct()
