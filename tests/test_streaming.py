"""Streaming jobs on small arriving files: duplicates, late rows, restarts and open state."""

import datetime as dt

from pyspark.sql import functions as F

from tabula.session import new_sandbox
from tabula.streaming import build_status_gate, payments_state, register_partitions, sessionize, web_events_monthly
from tabula.streaming.common import run_to_end

HIT_SCHEMA = ("hit_id bigint, event_ts timestamp_ntz, user_pseudo_id string, customer_id bigint, "
              "event_name string, ingested_at timestamp_ntz")


def _t(day, hour=0, minute=0):
    return dt.datetime(2025, 1, day, hour, minute)


def _land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _stream(spark, path, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)


def test_web_load_dedupes_keeps_late_hits_and_survives_restart(spark):
    box = new_sandbox(spark, "t-web")
    land, out, ckpt = box.path("in"), box.path("out"), box.path("ckpt")
    # Made-up hits for the test: hit 2 is delivered twice; hit 3 happened in December, ingested in January.
    first = [(1, _t(2), "u1", None, "page_view", _t(2, 1)), (2, _t(3), "u2", 7, "login", _t(3, 1)),
             (2, _t(3), "u2", 7, "login", _t(3, 1))]
    second = [(3, dt.datetime(2024, 12, 31, 23), "u1", None, "page_view", _t(4)), (4, _t(5), "u3", 8, "click", _t(5, 1)),
              (2, _t(3), "u2", 7, "login", _t(29))]  # a third copy of hit 2, weeks later
    _land(spark, first, HIT_SCHEMA, land)
    run_to_end(web_events_monthly.start(_stream(spark, land, HIT_SCHEMA), out, ckpt))
    _land(spark, second, HIT_SCHEMA, land)
    run_to_end(web_events_monthly.start(_stream(spark, land, HIT_SCHEMA), out, ckpt))
    assert web_events_monthly.read_result(spark, out).count() == 4
    got = {r["hit_id"]: r["anomes"] for r in web_events_monthly.read_result(spark, out).collect()}
    assert got == {1: "202501", 2: "202501", 3: "202412", 4: "202501"}


def test_payment_state_counts_each_payment_once(spark):
    schema = "payment_id bigint, contract_id bigint, paid_at timestamp_ntz, amount_paid double, ingested_at timestamp_ntz"
    box = new_sandbox(spark, "t-pay")
    land, log, ckpt = box.path("in"), box.path("log"), box.path("ckpt")
    # Made-up payments for the test: payment 1 is logged twice; payment 3 is unpaid.
    _land(spark, [(1, 10, _t(2), 100.0, _t(2)), (1, 10, _t(2), 100.0, _t(2)), (2, 10, None, None, _t(3))], schema, land)
    run_to_end(payments_state.start(_stream(spark, land, schema), log, ckpt))
    _land(spark, [(3, 10, _t(9), 50.0, _t(9)), (4, 11, None, None, _t(9)), (1, 10, _t(2), 100.0, _t(28))], schema, land)
    run_to_end(payments_state.start(_stream(spark, land, schema), log, ckpt))
    got = {r["contract_id"]: tuple(r)[1:] for r in payments_state.read_result(spark, log).collect()}
    assert got == {10: (3, 1, _t(9), 150.0), 11: (1, 1, None, None)}


def test_gate_follows_the_latest_run(spark):
    schema = "table_name string, run_id bigint, run_started_at timestamp_ntz, state string"
    box = new_sandbox(spark, "t-gate")
    land, log, ckpt = box.path("in"), box.path("log"), box.path("ckpt")
    _land(spark, [("a", 1, _t(1), " FAIL "), ("b", 5, _t(1), None)], schema, land)
    _land(spark, [("a", 2, _t(2), "success"), ("a", 1, _t(1), "success"), ("b", 5, _t(1), "fail")], schema, land)
    run_to_end(build_status_gate.start(_stream(spark, land, schema), log, ckpt))
    got = {r["table_name"]: (r["latest_run_id"], r["failed"]) for r in build_status_gate.read_result(spark, log).collect()}
    assert got == {"a": (2, False), "b": (5, True)}


def test_sessions_include_those_still_open(spark):
    box = new_sandbox(spark, "t-sess")
    land, out, ckpt = box.path("in"), box.path("out"), box.path("ckpt")
    # Made-up hits for the test: u1 has hits 30 minutes apart (one session), then a gap; hit 3 is repeated.
    _land(spark, [(1, _t(2, 0, 0), "u1", None, "a", _t(2)), (2, _t(2, 0, 30), "u1", None, "a", _t(2))], HIT_SCHEMA, land)
    _land(spark, [(3, _t(2, 3, 0), "u1", None, "a", _t(2)), (3, _t(2, 3, 0), "u1", None, "a", _t(2)),
                  (4, _t(2, 3, 10), "u2", None, "a", _t(2))], HIT_SCHEMA, land)
    run_to_end(sessionize.start(_stream(spark, land, HIT_SCHEMA), out, ckpt))
    got = sorted(tuple(r) for r in sessionize.read_result(spark, out).collect())
    assert got == [("u1", _t(2, 0, 0), _t(2, 0, 30), 2), ("u1", _t(2, 3, 0), _t(2, 3, 0), 1),
                   ("u2", _t(2, 3, 10), _t(2, 3, 10), 1)]


def test_late_hits_join_earlier_sessions(spark):
    box = new_sandbox(spark, "t-late")
    land, out, ckpt = box.path("in"), box.path("out"), box.path("ckpt")
    # Made-up hits for the test: the one that connects two visits arrives days later.
    for rows in ([(1, _t(2, 10, 0), "u1", None, "a", _t(2)), (2, _t(2, 10, 50), "u1", None, "a", _t(2))],
                 [(3, _t(2, 10, 25), "u1", None, "a", _t(20))]):
        _land(spark, rows, HIT_SCHEMA, land)
        run_to_end(sessionize.start(_stream(spark, land, HIT_SCHEMA), out, ckpt))
    assert [tuple(r) for r in sessionize.read_result(spark, out).collect()] == [("u1", _t(2, 10, 0), _t(2, 10, 50), 3)]


def test_partition_registration_adds_only_valid_data_files(spark):
    box = new_sandbox(spark, "t-reg")
    land, out, ckpt = box.path("in"), box.path("out"), box.path("ckpt")
    schema = "object_key string, size_bytes bigint, last_modified timestamp_ntz, etag string, storage_class string"
    specs = spark.createDataFrame([("t1", "/lake/t1/"), ("t2", "/lake/t2")], "table_name string, location string")
    registered = spark.createDataFrame([("t1", "202411")], "table_name string, anomes string")
    # Made-up object listing for the test: a marker, a bad month, a temporary file, a sibling prefix.
    rows = [("/lake/t1/anomes=202412/part-0.parquet", 1, _t(1), "e", "STANDARD"),
            ("/lake/t1/anomes=202501/_SUCCESS", 1, _t(1), "e", "STANDARD"),
            ("/lake/t1/anomes=2025-01/part-0.parquet", 1, _t(1), "e", "STANDARD"),
            ("/lake/t1/_temporary/0/anomes=202502/part-0.parquet", 1, _t(1), "e", "STANDARD"),
            ("/lake/t1_backup/anomes=202503/part-0.parquet", 1, _t(1), "e", "STANDARD"),
            ("/lake/t2/anomes=202412/part-0.parquet", 1, _t(1), "e", "STANDARD")]
    _land(spark, rows, schema, land)
    run_to_end(register_partitions.start(_stream(spark, land, schema), specs, registered, out, ckpt))
    got = {tuple(r) for r in register_partitions.read_result(spark, registered, out).collect()}
    assert got == {("t1", "202411"), ("t1", "202412")}


def test_readers_of_streams_that_never_ran(spark):
    box = new_sandbox(spark, "t-empty")
    assert web_events_monthly.read_result(spark, box.path("none")).count() == 0
    assert payments_state.read_result(spark, box.path("none")).count() == 0
    assert sessionize.read_result(spark, box.path("none")).count() == 0


def test_partition_registration_adds_partitions_to_a_catalog_table(spark):
    from tabula.operators import catalog
    from tabula.operators.sinks import unload
    from tabula.session import ensure_database
    from tabula.spec import TableSpec

    box = new_sandbox(spark, "t-reg-cat")
    db = ensure_database(spark, box, "t")
    spec = TableSpec("events", db, box.path("events"), columns="id bigint", partition_cols=("anomes",),
                     partition_types="anomes string")
    catalog.create_table(spark, spec)
    rows = spark.createDataFrame([(1, "202411"), (2, "202412"), (3, "202412")], "id bigint, anomes string")
    unload(rows, spec.location, "parquet", "snappy", ["anomes"])
    # The listing stream carries the files just written, as a storage listing would.
    listing = spark.createDataFrame([(f, 1, _t(1), "e", "STANDARD") for f in
                                     spark.read.parquet(spec.location).inputFiles()],
                                    "object_key string, size_bytes bigint, last_modified timestamp_ntz, "
                                    "etag string, storage_class string")
    listing = listing.withColumn("object_key", F.regexp_replace("object_key", "^file:/+", "/"))
    land = box.path("in")
    listing.coalesce(1).write.parquet(land)
    specs = spark.createDataFrame([("events", spec.location)], "table_name string, location string")
    registered = spark.createDataFrame([("events", "202410")], "table_name string, anomes string")
    assert spark.table(spec.qualified_name).count() == 0
    query = register_partitions.start(_stream(spark, land, listing.schema), specs, registered, box.path("out"),
                                      box.path("ckpt"), catalog_tables={"events": spec})
    run_to_end(query)
    assert sorted(p["anomes"] for p in catalog.registered_partitions(spark, spec)) == ["202411", "202412"]
    assert spark.table(spec.qualified_name).count() == 3
    got = {tuple(r) for r in register_partitions.read_result(spark, registered, box.path("out")).collect()}
    assert got == {("events", "202410"), ("events", "202411"), ("events", "202412")}
