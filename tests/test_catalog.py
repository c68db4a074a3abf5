"""Catalog operators on real (sandboxed) tables."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabula.functions.months import add_months_yyyymm, in_months, is_valid_yyyymm, month_from_index, month_index
from tabula.operators import catalog
from tabula.operators.periods import last_months
from tabula.operators.sinks import unload
from tabula.session import ensure_database, new_sandbox
from tabula.spec import TableSpec


def _table(spark, label, **kw):
    box = new_sandbox(spark, label)
    db = ensure_database(spark, box, "t")
    base = dict(table_name="events", database=db, location=box.path("events"), columns="id bigint, v string",
                partition_cols=("anomes",), partition_types="anomes string")
    base.update(kw)
    return TableSpec(**base)


def test_add_partitions_without_listing_storage(spark):
    spec = _table(spark, "add")
    catalog.create_table(spark, spec)
    catalog.add_partitions(spark, spec, [{"anomes": "202411"}, {"anomes": "202412"}])
    catalog.add_partitions(spark, spec, [{"anomes": "202412"}, {"anomes": "202501"}])
    assert sorted(p["anomes"] for p in catalog.registered_partitions(spark, spec)) == ["202411", "202412", "202501"]


def test_repair_registers_files_written_by_path(spark):
    spec = _table(spark, "repair")
    catalog.create_table(spark, spec)
    rows = spark.createDataFrame([(1, "a", "202411"), (2, "b", "202412")], "id bigint, v string, anomes string")
    unload(rows, spec.location, "parquet", "snappy", ["anomes"])
    assert spark.table(spec.qualified_name).count() == 0
    catalog.repair_table(spark, spec)
    assert spark.table(spec.qualified_name).count() == 2
    assert dict(spark.table(spec.qualified_name).dtypes)["anomes"] == "string"


def test_inference_merges_columns_and_reports_conflicts(spark):
    spec = _table(spark, "infer", columns=None, partition_types=None)
    a = spark.createDataFrame([(1, "202411")], "id bigint, anomes string")
    b = spark.createDataFrame([(2, "x", "202412")], "id bigint, extra string, anomes string")
    unload(a, spec.location, "parquet", "snappy", ["anomes"])
    unload(b, spec.location, "parquet", "snappy", ["anomes"])
    cols = catalog.infer_table(spark, spec)
    assert [f.name for f in cols] == ["id", "extra"]
    assert spark.table(spec.qualified_name).count() == 2

    bad = _table(spark, "conflict", columns=None, partition_types=None)
    unload(spark.createDataFrame([(1, "202411")], "id int, anomes string"), bad.location, "parquet", None, ["anomes"])
    unload(spark.createDataFrame([("x", "202412")], "id string, anomes string"), bad.location, "parquet", None, ["anomes"])
    with pytest.raises(ValueError):
        catalog.infer_table(spark, bad)


def test_comments_round_trip_exactly(spark):
    # Made-up description text for the test: accents, quotes, commas, backslashes and newlines.
    text = 'Cópia "CSV"; vírgulas, aspas \' e\nquebras \\ fim'
    spec = _table(spark, "comments", description=text, column_comments={"v": text, "id": None})
    catalog.create_table(spark, spec)
    assert catalog.table_comment(spark, spec) == text
    got = {r["column_name"]: r["comment"] for r in catalog.catalog_columns(spark, spec).collect()}
    assert got["v"] == text and got["id"] is None


def test_drop_deletes_files_then_entry(spark):
    spec = _table(spark, "drop")
    catalog.create_table(spark, spec)
    unload(spark.createDataFrame([(1, "a", "202411")], "id bigint, v string, anomes string"),
           spec.location, "parquet", "snappy", ["anomes"])
    catalog.drop_table(spark, spec)
    assert not catalog.path_exists(spark, spec.location)
    assert not spark.catalog.tableExists(f"{spec.database}.{spec.table_name}")


@settings(max_examples=30, deadline=None)
@given(st.integers(min_value=1900 * 12, max_value=2100 * 12))
def test_month_arithmetic(idx):
    month = f"{idx // 12:04d}{idx % 12 + 1:02d}"
    months = last_months(month, 3)
    assert len(months) == 3 and months[-1] == month and months == sorted(months)


def test_month_columns_agree_with_python(spark):
    rows = [(f"{y:04d}{m:02d}",) for y in (1999, 2024, 2025) for m in range(1, 13)]
    df = spark.createDataFrame(rows + [("2024-12",), (" 202411",), ("202413",), (None,)], "m string")
    out = df.select("m", is_valid_yyyymm(F.col("m")).alias("ok"),
                    month_from_index(month_index(F.col("m"))).alias("back"),
                    add_months_yyyymm(F.col("m"), 13).alias("plus")).collect()
    for r in out:
        if r["m"] in {x[0] for x in rows}:
            y, mo = int(r["m"][:4]), int(r["m"][4:])
            i = y * 12 + mo - 1 + 13
            assert r["ok"] and r["back"] == r["m"] and r["plus"] == f"{i // 12:04d}{i % 12 + 1:02d}"
        else:
            assert r["ok"] is False


def test_month_ranges_select_exactly_the_months(spark):
    df = spark.sql("SELECT explode(sequence(DATE'2024-10-25', DATE'2025-02-05', INTERVAL 1 DAY)) AS d")
    got = {r[0] for r in df.where(in_months(F.col("d"), ["202411", "202501"]))
           .select(F.date_format("d", "yyyyMM")).distinct().collect()}
    n = df.where(in_months(F.col("d"), ["202411", "202501"])).count()
    assert got == {"202411", "202501"} and n == 30 + 31


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(min_value=200001, max_value=200012), min_size=1, max_size=6))
def test_repeated_periods_are_refused_and_order_is_kept(values):
    from tabula.operators.periods import normalize_periods

    if len(set(values)) < len(values):
        with pytest.raises(ValueError):
            normalize_periods(values)
    else:
        assert [p["anomes"] for p in normalize_periods(values)] == [str(v) for v in values]
