"""Files written by the sinks read back exactly, in every supported format."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabula.operators.sinks import escape_null_markers, read_back, unescape_null_markers, unload
from tabula.session import new_sandbox

SCHEMA = "id bigint, v string, ts timestamp_ntz, anomes string"


def _awkward(spark):
    # Made-up awkward text for the test: null vs empty, padding, quotes, commas, newlines, accents.
    ts = dt.datetime(2024, 12, 31, 23, 59, 59, 123456)
    rows = [
        (1, None, ts, "202411"), (2, "", ts, "202411"), (3, "  padded  ", ts, "202412"),
        (4, 'he said "hi", ok', ts, "202412"), (5, "line1\nline2\r\nline3", ts, "202501"),
        (6, "ação, vírgula; \"aspas\"", None, "202501"), (7, "null", ts, "202501"), (7, "null", ts, "202501"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("fmt,codec", [("csv", None), ("csv", "gzip"), ("json", None), ("json", "bzip2"),
                                       ("parquet", "snappy"), ("parquet", None)])
def test_round_trip(spark, fmt, codec):
    df = _awkward(spark)
    path = new_sandbox(spark, f"sink-{fmt}").path("out")
    unload(df, path, fmt, codec, ["anomes"])
    back = read_back(spark, path, fmt, SCHEMA)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_csv_refuses_nested_and_marker_values(spark):
    nested = spark.createDataFrame([(1, [1.0, 2.0])], "id bigint, v array<double>")
    with pytest.raises(ValueError):
        unload(nested, new_sandbox(spark, "nested").path("x"), "csv", None)
    marker = spark.createDataFrame([(1, "\\N")], "id bigint, v string")
    with pytest.raises(ValueError):
        unload(marker, new_sandbox(spark, "marker").path("x"), "csv", None)


def test_escaped_null_markers_read_back_exactly(spark):
    # Made-up texts for the test: the null marker itself, longer and near forms of it, empty text and null.
    texts = ["\\N", "\\\\N", "\\\\\\N", "\\N\n", "x\\N", "N", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, v string")
    path = new_sandbox(spark, "escaped").path("x")
    unload(escape_null_markers(df), path, "csv", None)
    back = unescape_null_markers(read_back(spark, path, "csv", df.schema))
    assert [r["v"] for r in back.orderBy("id").collect()] == texts


def test_parquet_bzip2_is_refused_before_writing(spark):
    df = _awkward(spark)
    with pytest.raises(ValueError):
        unload(df, new_sandbox(spark, "bz").path("x"), "parquet", "bzip2")


def test_one_directory_per_month(spark, sf01):
    import os

    from tabula.plans.unloads import unload_parquet

    df = unload_parquet(spark, sf01)
    files = df.inputFiles()
    dirs = {os.path.basename(os.path.dirname(f)) for f in files}
    assert dirs == {"anomes=202411", "anomes=202412", "anomes=202501"}
    assert all(f.endswith(".snappy.parquet") for f in files)
