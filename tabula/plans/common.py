"""Helpers shared by the jobs: registry lookups and the sandboxed table specs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tabula.session import Sandbox, ensure_database
from tabula.sources.tables import read_table
from tabula.spec import TableSpec, spec_from_row

# Registry entries used by the jobs (the ``spec_id`` of each table).
POPULATION = 1001
POPULATION_EM_DIA = 1002
POPULATION_EM_ATRASO = 1003
PAYMENTS_MONTHLY = 1004
WEB_MONTHLY = 1005
BORROWER_PROFILE = 1006
ABT = 1007
POPULATION_CSV = 1008
PAYMENTS_FAILING = 1018

# The three reference months of the standard builds.
STANDARD_PERIODS = ["202411", "202412", "202501"]


def in_parallel(tasks, max_workers: int = 4) -> list:
    """Run independent driver-side tasks (each submitting its own Spark jobs) concurrently.

    Spark schedules jobs from several threads on one session; independent
    table builds (different locations and tables) then overlap their
    per-job overheads instead of queueing. Results keep the task order; the
    first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def registry_row(spark: SparkSession, sf_dir: str, spec_id: int):
    rows = read_table(spark, sf_dir, "table_specs").where(F.col("spec_id") == spec_id).collect()
    if len(rows) != 1:
        raise LookupError(f"table spec {spec_id} not found")
    return rows[0]



def _spec_and_columns(spark: SparkSession, sf_dir: str, spec_id: int):
    """The registry row and its declared columns, read in one job (a spec has a few dozen columns)."""
    cols = (
        read_table(spark, sf_dir, "column_specs").where(F.col("spec_id") == spec_id)
        .dropDuplicates(["spec_id", "ordinal"])
        .groupBy("spec_id")
        .agg(F.array_sort(F.collect_list(F.struct("ordinal", "column_name", "column_type", "description",
                                                  "is_partition"))).alias("_cols"))
    )
    rows = read_table(spark, sf_dir, "table_specs").where(F.col("spec_id") == spec_id).join(
        cols, "spec_id", "left").collect()
    if len(rows) != 1:
        raise LookupError(f"table spec {spec_id} not found")
    row = rows[0]
    declared = row["_cols"] or []
    data = [c for c in declared if not c["is_partition"]]
    comments = {c["column_name"]: c["description"] for c in declared}
    ddl = ", ".join(f"`{c['column_name']}` {c['column_type']}" for c in data) if data else None
    return row, ddl, comments


def sandboxed_spec(spark: SparkSession, sf_dir: str, spec_id: int, sandbox: Sandbox, *,
                   declared: bool = True, **changes) -> TableSpec:
    """The registry spec with its location and database moved into ``sandbox``, as are the locations nested in it."""
    row, ddl, comments = _spec_and_columns(spark, sf_dir, spec_id)
    db = ensure_database(spark, sandbox, row["database_name"])
    inside = F.startswith(F.col("location"), F.lit(row["location"].rstrip("/") + "/"))
    nested = read_table(spark, sf_dir, "table_specs").where(inside & (F.col("spec_id") != spec_id)).select("location").collect()
    spec = spec_from_row(row, database=db, location=sandbox.path(row["location"]),
                         columns=ddl if declared else None, column_comments=comments)
    spec = spec.with_(nested_locations=tuple(sandbox.path(r["location"]) for r in nested))
    return spec.with_(**changes) if changes else spec
