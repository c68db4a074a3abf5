"""Rules of a table build: what is deleted when, what a failure leaves, what a report says."""

import pytest
from pyspark.sql import functions as F

from tabula.operators import catalog
from tabula.operators.build import build_table, read_table
from tabula.operators.periods import normalize_periods, query_id
from tabula.plans import tables
from tabula.session import new_sandbox
from tabula.spec import TableSpec, check_spec, spec_problems


def test_runtime_failure_is_isolated_to_its_period(spark, sf01):
    report = {r["query_id"]: r for r in tables.load_report(spark, sf01).collect()}
    assert set(report) == {f"risk_v3_payments_failing/anomes={p}" for p in ("202411", "202412", "202501")}
    bad = report["risk_v3_payments_failing/anomes=202412"]
    assert bad["state"] == "fail" and bad["n_rows"] is None and bad["error"]
    for p in ("202411", "202501"):
        ok = report[f"risk_v3_payments_failing/anomes={p}"]
        assert ok["state"] == "success" and ok["n_rows"] == 0 and ok["error"] is None


def test_spec_checks():
    base = TableSpec("t", "db", "/x/t", "SELECT 1", partition_cols=("anomes",), partition_types="anomes string")
    assert spec_problems(base) == []
    assert spec_problems(base.with_(file_format="orc")) == ["bad_format"]
    assert spec_problems(base.with_(file_format="PARQUET")) == ["bad_format"]
    assert spec_problems(base.with_(compression="zstd")) == ["bad_compression"]
    assert spec_problems(base.with_(write_mode="merge")) == ["bad_mode"]
    assert spec_problems(base.with_(partition_types=None)) == ["untyped_partitions"]
    assert spec_problems(base.with_(compression="bzip2")) == ["parquet_bzip2"]
    assert spec_problems(base, ["202412", "202412"]) == ["repeated_period"]
    assert spec_problems(base, ["2024-12", " 202411"]) == ["bad_period"]
    with pytest.raises(ValueError):
        check_spec(base.with_(file_format="orc"))


def test_periods_are_normalized():
    assert normalize_periods([202501, "202412"]) == [{"anomes": "202501"}, {"anomes": "202412"}]
    assert normalize_periods([{"anomes": 202501, "segment": "em_dia"}]) == [{"anomes": "202501", "segment": "em_dia"}]
    with pytest.raises(ValueError):
        normalize_periods(["202412", "202412"])
    with pytest.raises(ValueError):
        normalize_periods([""])
    assert query_id("t", {"anomes": "202501", "segment": "em_dia"}) == "t/anomes=202501/segment=em_dia"
    assert query_id("t", {}) == "t"


def test_drop_guard_refuses_roots_and_parents():
    with pytest.raises(ValueError):
        catalog.guard_location("/")
    with pytest.raises(ValueError):
        catalog.guard_location("s3://bucket")
    with pytest.raises(ValueError):
        catalog.guard_location("/lake/risk/v3", ["/lake/risk/v3/risk_v3_population"])
    with pytest.raises(ValueError):
        catalog.guard_location("/lake/data", [], ["/lake/data/source.parquet"])
    catalog.guard_location("/lake/risk/v3/risk_v3_population", ["/lake/risk/v3/risk_v3_population_em_dia"])


def test_unpartitioned_build_reports_once(spark, sf01):
    from tabula.plans.tables import build_borrower_profile

    spec, result = build_borrower_profile(spark, sf01, new_sandbox(spark, "flat"))
    rows = result.report.collect()
    assert [(r["query_id"], r["state"]) for r in rows] == [("risk_v3_borrower_profile", "success")]
    assert rows[0]["n_rows"] == spark.read.parquet(f"{sf01}/borrowers.parquet").count()


def test_listing_drop_refuses_a_location_holding_other_tables(spark, sf01):
    from tabula.plans import storage

    with pytest.raises(ValueError):
        storage.drop_table(spark, sf01, spec_id=1016)
    keys = [r[0] for r in storage.drop_table(spark, sf01).collect()]
    assert keys and all(k.startswith("/lake/risk/v3/risk_v3_population/") for k in keys)


def test_lossy_csv_is_reported_once_not_rewritten(spark):
    from tabula.session import ensure_database

    box = new_sandbox(spark, "lossy")
    db = ensure_database(spark, box, "t")
    # Made-up rows for the test: one text value equals the CSV null marker.
    spark.createDataFrame([("\\N", "202411"), ("ok", "202412")], "v string, anomes string").createOrReplaceTempView(
        "lossy_rows")
    spec = TableSpec("lossy", db, box.path("lossy"), "SELECT v, anomes FROM lossy_rows WHERE anomes = :anomes",
                     columns="v string", partition_cols=("anomes",), partition_types="anomes string",
                     file_format="csv", compression=None)
    result = build_table(spark, spec, ["202411", "202412"])
    assert result.state == "fail"
    assert {r["state"] for r in result.report.collect()} == {"fail"}
    assert spark.read.schema("v string, anomes string").option("header", "true").csv(spec.location).count() == 2


def test_only_folders_made_in_this_run_are_deleted(spark, tmp_path):
    outside = tmp_path / "kept"
    outside.mkdir()
    (outside / "part-0.parquet").write_bytes(b"x")
    with pytest.raises(PermissionError):
        catalog.delete_location(spark, str(outside))
    assert (outside / "part-0.parquet").exists()
    spec = TableSpec("t", "db", str(outside), "SELECT 1")
    with pytest.raises(PermissionError):
        catalog.drop_table(spark, spec)
    assert (outside / "part-0.parquet").exists()


def test_build_from_frame_keeps_only_the_periods_and_counts_them(spark):
    from tabula.operators.build import build_from_frame
    from tabula.session import ensure_database

    box = new_sandbox(spark, "frame")
    db = ensure_database(spark, box, "t")
    frame = spark.createDataFrame([(1, "202411"), (2, "202411"), (3, "202412"), (4, "209901")],
                                  "id bigint, anomes string")
    spec = TableSpec("f", db, box.path("f"), columns="id bigint", partition_cols=("anomes",),
                     partition_types="anomes string")
    result = build_from_frame(spark, spec, frame, ["202411", "202412", "202501"])
    assert result.state == "success"
    assert {r["query_id"]: r["n_rows"] for r in result.report.collect()} == {
        "f/anomes=202411": 2, "f/anomes=202412": 1, "f/anomes=202501": 0}
    assert sorted(r[0] for r in read_table(spark, spec).select("id").collect()) == [1, 2, 3]
    wrong = spark.createDataFrame([("x", "202411")], "id string, anomes string")
    again = build_from_frame(spark, spec, wrong, ["202411"])
    assert again.state == "fail" and read_table(spark, spec).count() == 3


def test_in_parallel_keeps_order_and_raises():
    from tabula.plans.common import in_parallel

    assert in_parallel([lambda i=i: i * i for i in range(6)]) == [0, 1, 4, 9, 16, 25]

    def boom():
        raise RuntimeError("failed task")

    with pytest.raises(RuntimeError):
        in_parallel([lambda: 1, boom])


def _new_process(monkeypatch):
    """Forget which folders this process made, as a process started later would not know them."""
    from tabula import session

    monkeypatch.setattr(session, "_CREATED_ROOTS", set())


def test_restarts_by_later_processes_load_only_what_is_open(spark, monkeypatch):
    from tabula.session import ensure_database

    box = new_sandbox(spark, "restarts")
    db = ensure_database(spark, box, "t")
    spark.createDataFrame([(1, "202411"), (2, "202412"), (3, "202501")], "v int, anomes string").createOrReplaceTempView("restart_rows")
    spec = TableSpec("t", db, box.path("t"), "SELECT v, anomes FROM restart_rows WHERE anomes = :anomes", columns="v int",
                     partition_cols=("anomes",), partition_types="anomes string")
    months = ["202411", "202412", "202501"]
    build_table(spark, spec, months)
    report = spark.createDataFrame([("t", "t/anomes=202411", "success"), ("t", "t/anomes=202412", None)],
                                   "table_name string, query_id string, state string")
    spark.createDataFrame([(9, "202411"), (8, "202412"), (7, "202501")], "v int, anomes string").createOrReplaceTempView("restart_rows")
    for expected in (["skipped", "success", "success"], ["skipped"] * 3):
        _new_process(monkeypatch)
        result = build_table(spark, spec, months, previous_report=report)
        assert [r["state"] for r in result.report.orderBy("query_id").collect()] == expected
        assert sorted(r["v"] for r in read_table(spark, spec).collect()) == [1, 7, 8]
        report = result.report


def test_narrower_numbers_and_catalog_errors_fail_the_build(spark, monkeypatch):
    from tabula.session import ensure_database

    box = new_sandbox(spark, "failures")
    db = ensure_database(spark, box, "t")
    spec = TableSpec("t", db, box.path("t"), "SELECT 1.9D AS v, :anomes AS anomes", columns="v int",
                     partition_cols=("anomes",), partition_types="anomes string")
    assert build_table(spark, spec, ["202411"]).state == "fail"

    def broken(*_):
        raise RuntimeError("catalog is away")

    monkeypatch.setattr(catalog, "repair_table", broken)
    result = build_table(spark, spec.with_(columns="v double"), ["202411"])
    assert result.state == "fail" and result.report.first()["error"] == "catalog is away"


def test_a_table_that_holds_other_tables_is_not_replaced(spark, sf01):
    """Entry 1016 of the registry lies above the folders of the other tables."""
    from tabula.plans.common import sandboxed_spec

    spec = sandboxed_spec(spark, sf01, 1016, new_sandbox(spark, "parent"), columns="x int", partition_cols=(), partition_types=None)
    result = build_table(spark, spec)
    assert result.state == "fail" and "contains the table location" in result.report.first()["error"]


def test_builds_read_their_own_sources_whatever_the_session_views_hold(spark):
    from tabula.session import ensure_database

    box = new_sandbox(spark, "sources")
    db = ensure_database(spark, box, "t")
    for name, value in (("a", 1), ("b", 2)):
        spec = TableSpec(name, db, box.path(name), "SELECT v FROM own_rows", columns="v int")
        assert build_table(spark, spec, sources={"own_rows": spark.createDataFrame([(value,)], "v int")}).state == "success"
        assert [r["v"] for r in read_table(spark, spec).collect()] == [value]


def _own_table(spark, label, **changes):
    """A table ``t`` of made-up rows, loaded from the frame that each build is given."""
    from tabula.session import ensure_database

    box = new_sandbox(spark, label)
    spec = TableSpec("t", ensure_database(spark, box, "t"), box.path("t"), "SELECT v, anomes FROM own_rows WHERE anomes = :anomes",
                     columns="v int", partition_cols=("anomes",), partition_types="anomes string")
    return box, spec.with_(**changes)


def _rows(spark, *rows):
    return {"own_rows": spark.createDataFrame(rows, "v int, anomes string")}


def _folders(box):
    """Folders of the table beside each other, the catalog's own apart."""
    import os

    return [d for d in os.listdir(box.root.removeprefix("file:")) if d.startswith("t")]


def test_a_rebuild_leaves_only_its_own_files(spark):
    box, spec = _own_table(spark, "one-folder")
    for value in (1, 2, 3):
        assert build_table(spark, spec, ["202411"], sources=_rows(spark, (value, "202411"))).state == "success"
        assert [r["v"] for r in read_table(spark, spec).collect()] == [value]
        assert len(_folders(box)) == 1


def test_a_rebuild_without_any_loaded_period_keeps_the_table(spark):
    box, spec = _own_table(spark, "all-fail")
    build_table(spark, spec, ["202411", "202412"], sources=_rows(spark, (1, "202411"), (2, "202412")))
    broken = spec.with_(select_query="SELECT CAST(raise_error('no source') AS INT) AS v, anomes FROM own_rows WHERE anomes = :anomes")
    result = build_table(spark, broken, ["202411", "202412"], sources=_rows(spark, (3, "202411"), (4, "202412")))
    assert result.state == "fail" and sorted(r["v"] for r in read_table(spark, spec).collect()) == [1, 2]


@pytest.mark.parametrize("way", ["append", "backfill"])
def test_a_commit_that_fails_halfway_doubles_nothing(spark, monkeypatch, way):
    """The first write leaves complete files and then fails, as a lost driver connection during the commit would."""
    from tabula.operators import build

    box, spec = _own_table(spark, f"halfway-{way}")
    build_table(spark, spec, ["202410"], sources=_rows(spark, (0, "202410")))
    write, calls = build.unload, []

    def fails_once(*args, **kwargs):
        write(*args, **kwargs)
        calls.append(args)
        if len(calls) == 1:
            raise OSError("connection lost")

    monkeypatch.setattr(build, "unload", fails_once)
    rows, months = _rows(spark, (1, "202411"), (2, "202412")), ["202411", "202412"]
    if way == "append":
        result = build_table(spark, spec.with_(write_mode="append"), months, sources=rows)
        values = read_table(spark, spec)
    else:
        rows["own_rows"].createOrReplaceTempView("own_rows")
        result = build.backfill(spark, spec, months)
        values = spark.read.parquet(spec.location)
    assert result.state == "success" and len(calls) == 3
    assert sorted(r["v"] for r in values.collect()) == [0, 1, 2]


def test_files_move_all_or_not_at_all(spark, monkeypatch):
    box, _ = _own_table(spark, "moves")
    for name, value in (("from", 1), ("to", 2)):
        spark.createDataFrame([(value, m) for m in "ab"], "v int, k string").write.partitionBy("k").parquet(box.path(name))
    fs, find = catalog._fs(spark, box.path("from"))[0], catalog._fs

    class Failing:
        """A file system whose second move fails."""

        moves = 0

        def __getattr__(self, name):
            return getattr(fs, name)

        def rename(self, a, b):
            self.moves += 1
            return False if self.moves == 2 else fs.rename(a, b)

    failing = Failing()
    monkeypatch.setattr(catalog, "_fs", lambda s, path: (failing, find(s, path)[1]))
    with pytest.raises(OSError):
        catalog.move_files(spark, box.path("from"), box.path("to"))
    assert [spark.read.parquet(box.path(n)).count() for n in ("from", "to")] == [2, 2]
    catalog.move_files(spark, box.path("from"), box.path("to"))
    assert spark.read.parquet(box.path("to")).count() == 4 and not catalog.path_exists(spark, box.path("from"))
