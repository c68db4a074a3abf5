"""Write a DataFrame as Parquet, CSV or JSON files, optionally partitioned, and read it back.

Text formats are configured to round-trip exactly: CSV keeps null apart from
empty text (null is written as ``\\N``), keeps padding, quotes and newlines, and
both text formats keep timestamps to the microsecond.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from tabula.spec import CODECS, FORMATS

CSV_NULL = "\\N"
_TS_NTZ = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON_TEXT = {"timestampNTZFormat": _TS_NTZ, "timestampFormat": _TS}

CSV_OPTIONS = {
    **_COMMON_TEXT,
    "header": "true",
    "nullValue": CSV_NULL,
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Options that differ between writing and reading CSV.
CSV_WRITE_ONLY = {"emptyValue": '""'}
CSV_READ_ONLY = {"emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}
JSON_OPTIONS = {**_COMMON_TEXT}
JSON_READ_ONLY = {"mode": "FAILFAST"}


class LossyTextError(ValueError):
    """Raised after a CSV write whose text values include the null marker (they read back as null)."""


def check_writer_args(file_format: str, compression: str | None) -> None:
    if file_format not in FORMATS:
        raise ValueError(f"unsupported format {file_format!r}; use one of {FORMATS}")
    if compression is not None and compression not in CODECS:
        raise ValueError(f"unsupported compression {compression!r}; use one of {CODECS} or None")
    if file_format == "parquet" and compression == "bzip2":
        raise ValueError("Parquet cannot be written with bzip2")


def write_options(file_format: str, compression: str | None) -> dict[str, str]:
    opts = {"compression": compression or ("uncompressed" if file_format == "parquet" else "none")}
    if file_format == "csv":
        opts.update(CSV_OPTIONS)
        opts.update(CSV_WRITE_ONLY)
    elif file_format == "json":
        opts.update(JSON_OPTIONS)
    return opts


def read_options(file_format: str) -> dict[str, str]:
    if file_format == "csv":
        return {**CSV_OPTIONS, **CSV_READ_ONLY}
    if file_format == "json":
        return {**JSON_OPTIONS, **JSON_READ_ONLY}
    return {}


def table_options(file_format: str, compression: str | None) -> dict[str, str]:
    """Options stored on a catalog table so that reads through it are lossless too."""
    opts = write_options(file_format, compression)
    if file_format == "csv":
        opts.pop("emptyValue", None)
        opts.update(CSV_READ_ONLY)
    elif file_format == "json":
        opts.update(JSON_READ_ONLY)
    return opts


def refuse_nested_for_csv(df: DataFrame) -> None:
    nested = [f.name for f in df.schema.fields if isinstance(f.dataType, (ArrayType, MapType, StructType))]
    if nested:
        raise ValueError(f"CSV cannot hold nested columns: {', '.join(nested)}")


def _in_text(df: DataFrame, pattern: str, replacement: str, leave: Sequence[str] = ()) -> DataFrame:
    return df.withColumns({f.name: F.regexp_replace(f.name, pattern, replacement)
                           for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in leave})


def escape_null_markers(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Make every text differ from the CSV null marker: ``\\N``, also after further backslashes, gets one more."""
    return _in_text(df, r"^(\\+N)\z", r"\\$1", partition_by)


def unescape_null_markers(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Undo :func:`escape_null_markers` after reading."""
    return _in_text(df, r"^\\(\\+N)\z", "$1", partition_by)


def csv_marker_guard(df: DataFrame) -> tuple[DataFrame, Observation | None]:
    """Count text values equal to the CSV null marker while the write runs.

    Such a value would read back as null; the caller raises when the count is
    positive, so a lossy CSV is never reported as a success.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text_cols:
        return df, None
    obs = Observation()
    hits = sum((F.col(c) == CSV_NULL).cast("long") for c in text_cols)
    return df.observe(obs, F.coalesce(F.sum(F.coalesce(hits, F.lit(0))), F.lit(0)).alias("n")), obs


def unload(df: DataFrame, path: str, file_format: str = "parquet", compression: str | None = "snappy",
           partition_by: Sequence[str] = (), mode: str = "append", rebalance: bool = True) -> None:
    """Write ``df`` under ``path`` as ``key=value`` directories of ``partition_by``.

    One job for all rows. With ``rebalance`` the rows are first rebalanced on
    the partition columns, which gives few, full files per partition (instead
    of one file per task and partition value) and lets adaptive execution
    split a large partition across tasks, at the cost of a shuffle.
    """
    check_writer_args(file_format, compression)
    guard = None
    if file_format == "csv":
        refuse_nested_for_csv(df)
        df, guard = csv_marker_guard(df)
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(file_format).mode(mode).options(**write_options(file_format, compression))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    if guard is not None and guard.get.get("n", 0):
        raise LossyTextError(f"{guard.get['n']} text values equal the CSV null marker {CSV_NULL!r}")


def read_back(spark: SparkSession, path: str, file_format: str, schema: StructType | str | None = None,
              partition_types: str | None = None) -> DataFrame:
    """Read files written by :func:`unload` with an explicit schema.

    ``schema`` covers data and partition columns; the partition directories are
    parsed with the schema's types, so ``anomes=202501`` stays text.
    """
    reader = spark.read.format(file_format).options(**read_options(file_format))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
