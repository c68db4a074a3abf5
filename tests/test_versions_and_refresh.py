"""Replacing single months, running a registry, comparing builds, merging files; all rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from tabula.operators import catalog, compact
from tabula.operators.build import read_table, replace_partitions
from tabula.operators.compact import MERGE_BYTES, compact_table, files_wanted
from tabula.plans import abt, history
from tabula.plans.history import own_table, write_months
from tabula.session import new_sandbox

POPULATION = "contract_id long, customer_id long, product string, outstanding double, days_past_due int, anomes string"


def _files(spark, spec):
    return {v["anomes"]: sorted(catalog.data_files(spark, place)) for v, place in catalog.partition_locations(spark, spec)}


def test_only_the_named_months_are_replaced(spark):
    rows = spark.createDataFrame([(1, "202411"), (2, "202412"), (3, "202501")], "v int, anomes string")
    spec = own_table(spark, new_sandbox(spark, "months"), "t", rows)
    write_months(spark, spec, rows)
    before, open_reader = _files(spark, spec), read_table(spark, spec)
    new = spark.createDataFrame([(7, "202411"), (8, "202412"), (8, "202412")], "v int, anomes string")
    report = replace_partitions(spark, spec, new, ["202412", "202501"])
    assert {r["query_id"][-6:]: r["n_rows"] for r in report.collect()} == {"202412": 2, "202501": 0}
    assert sorted(r["v"] for r in read_table(spark, spec).collect()) == [1, 8, 8]
    assert _files(spark, spec)["202411"] == before["202411"]
    assert open_reader.count() == 3  # files that an earlier reader listed are still there


def test_build_differences(spark):
    old = spark.createDataFrame([(1, 1, None, 5.0, 0, "202411")] * 3 + [(2, 1, "a", None, 0, "202411"), (3, 1, "a", 1.0, 0, "202412")], POPULATION)
    new = spark.createDataFrame([(1, 1, None, 5.0, 0, "202411")] * 2 + [(2, 1, "a", 1.0, 0, "202411"), (4, 1, "a", 1.0, 0, "202501")], POPULATION)
    diff = history.diff_builds(spark, old, new)
    assert {tuple(r) for r in diff.months.collect()} == {("202411", 4, 3, 0, 1, 1), ("202412", 1, 0, 0, 1, 0), ("202501", 0, 1, 1, 0, 0)}
    assert diff.rows.count() == 5
    same = history.diff_builds(spark, old, old)
    assert {tuple(r)[3:] for r in same.months.collect()} == {(0, 0, 0)} and same.rows.count() == 0


def test_months_that_lost_contracts_are_held_back(spark):
    def rows(month, n, value):
        return [(i, 1, "a", value, 0, month) for i in range(n)]

    live = spark.createDataFrame(rows("202411", 200, 1.0) + rows("202412", 200, 1.0) + rows("202501", 1, 1.0), POPULATION)
    spec = own_table(spark, new_sandbox(spark, "live"), "live", live)
    write_months(spark, spec, live)
    rebuilt = spark.createDataFrame(rows("202411", 198, 2.0) + rows("202412", 197, 2.0) + rows("202502", 3, 2.0), POPULATION)
    for _ in range(2):
        report = {r["anomes"]: r["state"] for r in history.publish_checked(spark, spec, rebuilt).collect()}
        assert report == {"202411": "success", "202412": "fail", "202501": "fail", "202502": "success"}
        got = {tuple(r) for r in read_table(spark, spec).groupBy("anomes", "outstanding").count().collect()}
        assert got == {("202411", 2.0, 198), ("202412", 1.0, 200), ("202501", 1.0, 1), ("202502", 2.0, 3)}


def test_history_gives_the_population_of_any_instant(spark, sf01):
    from tabula.plans.portfolio import population_asof

    versions = history.build_contract_history(spark, sf01)
    for instant in ("2024-12-31 12:00:00", "2025-01-15 00:00:00"):
        at = F.lit(instant).cast("timestamp_ntz")
        valid = versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        columns = ["contract_id", "anomes", "customer_id", "outstanding", "days_past_due"]
        known = population_asof(spark, sf01, instant).select(*columns)
        assert known.exceptAll(valid.select(*columns)).count() == 0 and valid.count() == known.count()


def test_stale_months_follow_the_log(spark):
    t = [dt.datetime(2025, 1, d) for d in range(1, 9)]
    log = [("risk_v3_abt", "202411", " OK ", t[3]), ("risk_v3_population", "202411", "success", t[2]), ("risk_v3_abt", "202412", "success", t[3]),
           ("risk_v3_borrower_profile", "202412", "fail", t[5]), ("risk_v3_web_monthly", "202412", "success", t[4]),
           ("risk_v3_abt", "202501", "fail", t[6]), ("other", None, "success", t[7])]
    frame = spark.createDataFrame(log, "table_name string, anomes string, state string, finished_at timestamp")
    assert abt.stale_periods(frame, ["202411", "202412", "202501"]) == ["202412", "202501"]
    profile = spark.createDataFrame([("risk_v3_borrower_profile", None, "success", t[7])], frame.schema)
    assert abt.stale_periods(frame.unionByName(profile), ["202411"]) == ["202411"]


def test_drift_of_made_up_months(spark):
    table = spark.createDataFrame([("1", 1.0, 1), ("1", 2.0, None), ("1", 2.0, None), ("2", 2.0, 5), ("2", 3.0, 6)], "anomes string, x double, y int")
    got = {r["column_name"]: (r["n_values"], r["drift"]) for r in abt.feature_drift(table, ["1", "2"], ["x", "y"]).collect()}
    assert got == {"x": (2, 0.5), "y": (2, 1.0)}


def test_files_are_merged_once(spark):
    assert files_wanted([5]) is None and files_wanted([MERGE_BYTES, 1]) is None and files_wanted([3, 4]) == 1
    assert files_wanted([200 << 20, 100 << 20, 20 << 20]) == 2
    rows = spark.createDataFrame([(i, m) for i in range(20) for m in ("202411", "202412")], "v int, anomes string")
    spec = own_table(spark, new_sandbox(spark, "small-files"), "t", rows)
    write_months(spark, spec, rows.where("anomes = '202412'"))
    from tabula.operators.sinks import unload

    for part in range(4):
        unload(rows.where(f"v % 4 = {part} AND anomes = '202411'"), spec.location, partition_by=["anomes"])
    catalog.repair_table(spark, spec)
    files, reader = _files(spark, spec), read_table(spark, spec)
    report = {r["partition"]: (r["n_files_before"], r["n_files_after"]) for r in compact_table(spark, spec).collect()}
    assert report == {"anomes=202411": (4, 1), "anomes=202412": (1, 1)}
    after = _files(spark, spec)
    assert after["202412"] == files["202412"] and reader.count() == read_table(spark, spec).count() == 40
    compact_table(spark, spec)
    assert _files(spark, spec) == after


def test_merged_files_keep_their_greatest_size(spark, monkeypatch):
    rows = spark.range(60_000, numPartitions=4).selectExpr("xxhash64(id) AS v", "'202411' AS anomes")
    spec = own_table(spark, new_sandbox(spark, "sizes"), "t", rows)
    rows.write.partitionBy("anomes").parquet(spec.location)
    catalog.create_table(spark, spec)
    catalog.repair_table(spark, spec)
    size = max(n for _, n in catalog.data_files(spark, spec.location))
    for name, files in (("MERGE_BYTES", 2.2), ("MAX_BYTES", 2.6), ("TARGET_BYTES", 5)):
        monkeypatch.setattr(compact, name, int(files * size))
    (before, after), = [(r["n_files_before"], r["n_files_after"]) for r in compact_table(spark, spec).collect()]
    (_, location), = catalog.partition_locations(spark, spec)
    assert (before, after) == (4, 2) and max(n for _, n in catalog.data_files(spark, location)) <= compact.MAX_BYTES
    assert read_table(spark, spec).exceptAll(rows).count() == 0 and read_table(spark, spec).count() == 60_000
