"""Approximate, sampled and iterative jobs checked against exact brute-force answers."""

from collections import defaultdict

from pyspark.sql import functions as F

from tabula.plans import portfolio, registry


def test_quantiles_rank_within_one_percent(spark, sf01):
    snap = portfolio.latest(spark, sf01).where(F.col("outstanding").isNotNull())
    values = defaultdict(list)
    for r in snap.select("anomes", "outstanding").collect():
        values[r[0]].append(r[1])
    for r in portfolio.approx_balance_quantiles(spark, sf01).collect():
        vs = sorted(values[r["anomes"]])
        n = len(vs)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert got in vs
            lo = vs.index(got)
            hi = n - 1 - vs[::-1].index(got)
            target = q * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1


def test_build_order_matches_brute_force(spark, sf01):
    specs = spark.read.parquet(f"{sf01}/table_specs.parquet").collect()
    by_tid = defaultdict(list)
    for s in specs:
        by_tid[s["table_id"]].append(s["spec_id"])
    deps = {s["spec_id"]: [b for d in set(s["depends_on"]) for b in by_tid.get(d, [])] for s in specs}
    direct_missing = {s["spec_id"] for s in specs if any(d not in by_tid for d in s["depends_on"])}

    def reach(a):
        seen, todo = set(), list(deps[a])
        while todo:
            x = todo.pop()
            if x not in seen:
                seen.add(x)
                todo.extend(deps[x])
        return seen

    r = {a: reach(a) for a in deps}
    on_cycle = {a for a in deps if a in r[a]}
    status = {}
    for a in deps:
        if a in direct_missing or r[a] & direct_missing:
            status[a] = "missing"
        elif a in on_cycle or r[a] & on_cycle:
            status[a] = "cycle"
        else:
            status[a] = "ok"
    level = {}

    def lv(a):
        if a not in level:
            level[a] = 0 if not deps[a] else 1 + max(lv(b) for b in deps[a])
        return level[a]

    expect = {a: (lv(a) if status[a] == "ok" else None, status[a]) for a in deps}
    got = {r["spec_id"]: (r["level"], r["status"]) for r in registry.spec_build_order(spark, sf01).collect()}
    assert got == expect


def test_column_lint_matches_brute_force(spark, sf01):
    from pyspark.sql.types import _parse_datatype_string

    cols = {(r["spec_id"], r["ordinal"]): r for r in spark.read.parquet(f"{sf01}/column_specs.parquet").collect()}
    specs = spark.read.parquet(f"{sf01}/table_specs.parquet").collect()
    expect = set()
    names = defaultdict(list)
    for r in cols.values():
        names[(r["spec_id"], r["column_name"].strip().lower())].append(r)
        try:
            _parse_datatype_string(r["column_type"])
        except Exception:
            expect.add((r["spec_id"], r["column_name"], "unknown_type"))
    expect |= {(sid, n, "duplicate_name") for (sid, n), rs in names.items() if len(rs) > 1}
    declared = {r["spec_id"] for r in cols.values()}
    parts = {(r["spec_id"], r["column_name"]) for r in cols.values() if r["is_partition"]}
    for s in specs:
        if s["spec_id"] in declared:
            expect |= {(s["spec_id"], p, "undeclared_partition") for p in s["partition_cols"] if (s["spec_id"], p) not in parts}
    got = {tuple(r) for r in registry.column_specs_lint(spark, sf01).collect()}
    assert got == expect


def test_layout_schema_diff(spark, sf01):
    from tabula.plans.quality import layout_schema_diff

    rows = {(r[0], r[2]): (r[1], r[3], r[4]) for r in layout_schema_diff(spark, sf01).collect()}
    assert rows[("contract_id", "contract_id")] == ("bigint", "bigint", "same")
    assert rows[("customer_id", "client_id")] == ("bigint", "bigint", "renamed")
    assert rows[("outstanding", "outstanding_balance")] == ("double", "decimal(16,2)", "retyped")
    assert rows[("ref_month", "anomes")] == ("int", "string", "retyped")
    assert rows[("branch_code", None)][2] == "only7"
    assert rows[(None, "remarks")][2] == "only9"


def test_levels_of_a_chain_with_a_shortcut_a_cycle_and_a_missing_provider(spark):
    # Made-up dependencies for the test: 0 -> 1 -> ... -> 12 and 0 -> 12; 20 and 21 need each other, 22 needs 20; 30 lacks one.
    rows = [(i, i + 1) for i in range(12)] + [(0, 12), (20, 21), (21, 20), (22, 20), (30, None), (31, 30), (31, 12)]
    levels, stuck = registry.build_levels(spark.createDataFrame(rows, "a bigint, b bigint"))
    found = {r["a"]: r["level"] for r in levels.collect()}
    assert {a: n for a, n in found.items() if a < 20} == {i: 12 - i for i in range(12)}
    assert {(r["a"], r["b"]) for r in stuck.collect()} == {(20, 21), (21, 20), (22, 20), (30, None), (31, 30)}
    assert {r["a"] for r in registry._behind_missing(stuck).collect()} == {30, 31}


def _brute_sessions(hits, gap_us):
    by_user = defaultdict(list)
    for u, t in hits:
        by_user[u].append(t)
    out = set()
    for u, ts in by_user.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() * 1_000_000 > gap_us:
                out.add((u, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.add((u, start, prev, n))
    return out
