"""ABT rules and physical-plan properties (pushdown, pruning, no Python in the hot path)."""

import pytest
from pyspark.sql import functions as F

from tabula.operators.abt import Feature, build_abt_frame, gate, left_join_spreading_null_keys
from tabula.plans import payments, portfolio, quality


def test_abt_refuses_duplicate_feature_keys(spark):
    spine = spark.createDataFrame([(1, "202501")], "contract_id bigint, anomes string")
    dup = spark.createDataFrame([(1, "202501", 3), (1, "202501", 4)], "contract_id bigint, anomes string, n int")
    with pytest.raises(ValueError):
        build_abt_frame(spine, [Feature("f", dup, ("contract_id", "anomes"), ("n",))])


def test_abt_rows_equal_spine_rows_and_prefixes(spark):
    spine = spark.createDataFrame([(1, "202501", 10), (2, "202501", None), (3, "202412", 11)],
                                  "contract_id bigint, anomes string, customer_id bigint")
    feat = spark.createDataFrame([(10, "202501", 5), (11, "202501", 6)], "customer_id bigint, anomes string, n bigint")
    out = build_abt_frame(spine, [Feature("web", feat, ("customer_id", "anomes"), ("n",))])
    rows = {r["contract_id"]: r["web_n"] for r in out.collect()}
    assert rows == {1: 5, 2: None, 3: None}


def test_null_keys_bypass_the_join(spark):
    left = spark.createDataFrame([(None, 1), (None, 2), (5, 3)], "k bigint, v int")
    right = spark.createDataFrame([(5, "x")], "k bigint, f string")
    out = sorted(tuple(r) for r in left_join_spreading_null_keys(left, right, ["k"]).select("v", "f").collect())
    assert out == [(1, None), (2, None), (3, "x")]


def test_gate():
    assert gate({"a": "success", "b": "ok"}) == []
    assert gate({"a": " FAIL ", "b": "success"}) == ["a"]
    assert gate({}) == []


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filters_reach_the_parquet_scan(spark, sf01):
    plan = _plan(payments.monthly_periods(spark, sf01))
    assert "PushedFilters: [IsNotNull(due_date), Or(" in plan or "PushedFilters: [Or(" in plan
    plan = _plan(quality.check_partitions(spark, sf01))
    assert "PushedFilters" in plan and "In(anomes" in plan


def test_month_ranges_reach_both_layouts(spark, sf01):
    for job, first in ((portfolio.roll_rates, "202401"), (portfolio.customers_multi_contract, "202501")):
        plan = _plan(job(spark, sf01))
        assert f"GreaterThanOrEqual(ref_month,{first})" in plan or f"EqualTo(ref_month,{first})" in plan
        assert f"GreaterThanOrEqual(anomes,{first})" in plan or f"EqualTo(anomes,{first})" in plan


def test_scans_read_only_needed_columns(spark, sf01):
    plan = _plan(portfolio.delinquency_buckets(spark, sf01))
    assert "remarks" not in plan and "channel" not in plan


def test_web_build_pushes_the_month_range_to_the_scan(spark, sf01):
    from tabula.operators.build import _bind_all
    from tabula.plans.common import WEB_MONTHLY, sandboxed_spec
    from tabula.session import new_sandbox
    from tabula.sources.tables import register_views

    register_views(spark, sf01, ["web_events"])
    spec = sandboxed_spec(spark, sf01, WEB_MONTHLY, new_sandbox(spark, "range"))
    (ld,) = _bind_all(spark, spec, [{"anomes": "202412"}], None, "event_ts")
    plan = _plan(ld.frame)
    assert "GreaterThanOrEqual(event_ts" in plan and "LessThan(event_ts" in plan


def test_age_in_whole_years_around_the_birthday(spark):
    import datetime as dt

    from tabula.plans.borrowers import whole_years

    # Made-up birth dates for the test, around the reference date 2025-01-31.
    rows = [(dt.date(2000, 1, 31),), (dt.date(2000, 2, 1),), (dt.date(2000, 1, 30),), (dt.date(2004, 2, 29),), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "b date").select(whole_years(F.col("b"), "2025-01-31")).collect()]
    assert got == [25, 24, 25, 20, None]


def test_late_cutoff_is_the_tenth_day_of_the_next_month(spark):
    import datetime as dt

    from tabula.plans.quality import snapshot_cutoff

    cutoff = snapshot_cutoff(F.col("m"))
    # Made-up extraction times for the test: just before, exactly at, and after the cutoff of 202412.
    rows = [("202412", dt.datetime(2025, 1, 9, 23, 59, 59, 999999)), ("202412", dt.datetime(2025, 1, 10)),
            ("202412", dt.datetime(2025, 1, 10, 0, 0, 1))]
    got = [r[0] for r in spark.createDataFrame(rows, "m string, t timestamp_ntz").select(F.col("t") >= cutoff).collect()]
    assert got == [False, True, True]
