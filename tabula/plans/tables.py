"""Builds of the other registry tables, catalog registration jobs and the load report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.months import in_months
from tabula.operators import catalog
from tabula.operators.build import build_table
from tabula.operators.build import read_table as read_built
from tabula.operators.checks import dated_source_months, missing_months, required_frame
from tabula.plans.common import (
    BORROWER_PROFILE,
    PAYMENTS_FAILING,
    PAYMENTS_MONTHLY,
    POPULATION,
    POPULATION_CSV,
    STANDARD_PERIODS,
    WEB_MONTHLY,
    sandboxed_spec,
)
from tabula.session import Sandbox, new_sandbox
from tabula.sources.tables import named_tables, read_table, table_path

BUILD_WEB_MONTHLY_TABLE_SQL = """
SELECT user_pseudo_id, customer_id, event_name, event_ts, strftime(event_ts, '%Y%m') AS anomes
FROM web_events WHERE strftime(event_ts, '%Y%m') IN ('202411', '202412', '202501')
"""

BUILD_PAYMENTS_MONTHLY_TABLE_SQL = """
SELECT contract_id, count(*) AS n_installments, sum(amount_paid) AS paid, strftime(due_date, '%Y%m') AS anomes
FROM installment_payments WHERE strftime(due_date, '%Y%m') IN ('202411', '202412', '202501')
GROUP BY contract_id, anomes
"""

BUILD_BORROWER_PROFILE_TABLE_SQL = """
SELECT customer_id, home_state, monthly_income, employer_sector FROM borrowers
"""

CREATE_TABLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY is_partition, ordinal) AS INT) AS ordinal, column_name,
       lower(column_type) AS data_type, is_partition, description AS comment
FROM (SELECT DISTINCT * FROM column_specs WHERE spec_id = 1001)
"""

TABLE_COMMENTS_SQL = """
SELECT t.table_name, NULL AS column_name, t.description AS comment FROM table_specs t WHERE spec_id IN (1001, 1008)
UNION ALL
SELECT t.table_name, c.column_name, c.description
FROM (SELECT DISTINCT * FROM column_specs) c JOIN table_specs t USING (spec_id) WHERE spec_id IN (1001, 1008)
"""

LOAD_REPORT_SQL = """
SELECT 'risk_v3_payments_failing' AS table_name, 'risk_v3_payments_failing/anomes=' || p AS query_id,
       CASE WHEN p = '202412' AND EXISTS (SELECT 1 FROM installment_payments WHERE strftime(due_date, '%Y%m') = p)
            THEN 'fail' ELSE 'success' END AS state,
       CASE WHEN p = '202412' AND EXISTS (SELECT 1 FROM installment_payments WHERE strftime(due_date, '%Y%m') = p)
            THEN NULL ELSE 0 END AS n_rows
FROM (SELECT unnest(['202411', '202412', '202501']) AS p)
"""


def _dated_readiness(spark: SparkSession, sf_dir: str, table: str, col: str, periods: list[str]) -> DataFrame:
    present = dated_source_months(read_table(spark, sf_dir, table), col, table, periods)
    return missing_months(required_frame(spark, [table], periods), present)


def _checked(result) -> None:
    if result.state != "success":
        raise RuntimeError(f"{result.table_name} build failed: {result.report.collect()}")


def build_web_monthly(spark: SparkSession, sf_dir: str, sandbox: Sandbox, periods=STANDARD_PERIODS):
    spec = sandboxed_spec(spark, sf_dir, WEB_MONTHLY, sandbox)
    result = build_table(spark, spec, periods,
                         missing_sources=_dated_readiness(spark, sf_dir, "web_events", "event_ts", periods),
                         read_paths=[table_path(sf_dir, "web_events")], period_range_column="event_ts",
                         sources=named_tables(spark, sf_dir, ["web_events"]))
    return spec, result


def build_payments_monthly(spark: SparkSession, sf_dir: str, sandbox: Sandbox, periods=STANDARD_PERIODS):
    spec = sandboxed_spec(spark, sf_dir, PAYMENTS_MONTHLY, sandbox)
    # The template formats each due date as a month, which no scan can use; a range of dates can be.
    due = read_table(spark, sf_dir, "installment_payments").where(in_months(F.col("due_date"), periods))
    result = build_table(spark, spec, periods,
                         missing_sources=_dated_readiness(spark, sf_dir, "installment_payments", "due_date", periods),
                         read_paths=[table_path(sf_dir, "installment_payments")],
                         sources={"installment_payments": due})
    return spec, result


def build_borrower_profile(spark: SparkSession, sf_dir: str, sandbox: Sandbox):
    spec = sandboxed_spec(spark, sf_dir, BORROWER_PROFILE, sandbox)
    result = build_table(spark, spec, (), read_paths=[table_path(sf_dir, "borrowers")],
                         sources=named_tables(spark, sf_dir, ["borrowers"]))
    return spec, result


def build_web_monthly_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly web-analytics table: every hit of each period by its UTC month, read back."""
    spec, result = build_web_monthly(spark, sf_dir, new_sandbox(spark, "web-monthly"))
    _checked(result)
    return read_built(spark, spec).select("user_pseudo_id", "customer_id", "event_name", "event_ts", "anomes")


def build_payments_monthly_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly payments per contract (installments and amount paid), stored as gzip Parquet."""
    spec, result = build_payments_monthly(spark, sf_dir, new_sandbox(spark, "payments-monthly"))
    _checked(result)
    return read_built(spark, spec).select("contract_id", "n_installments", "paid", "anomes")


def build_borrower_profile_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpartitioned borrower profile, loaded once from the whole register."""
    spec, result = build_borrower_profile(spark, sf_dir, new_sandbox(spark, "borrower-profile"))
    _checked(result)
    return read_built(spark, spec).select("customer_id", "home_state", "monthly_income", "employer_sector")


def load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-period outcome of loading a table whose template fails for one month."""
    sandbox = new_sandbox(spark, "load-report")
    spec = sandboxed_spec(spark, sf_dir, PAYMENTS_FAILING, sandbox)
    result = build_table(spark, spec, STANDARD_PERIODS, read_paths=[table_path(sf_dir, "installment_payments")],
                         sources=named_tables(spark, sf_dir, ["installment_payments"]))
    return result.report


def create_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the population table from its declared columns and comments; its catalog schema."""
    sandbox = new_sandbox(spark, "create-table")
    spec = sandboxed_spec(spark, sf_dir, POPULATION, sandbox)
    catalog.drop_table(spark, spec)
    catalog.create_table(spark, spec)
    if read_built(spark, spec).limit(1).count():
        raise RuntimeError("a newly created table must hold no rows")
    return catalog.catalog_columns(spark, spec)


def table_comments(spark: SparkSession, sf_dir: str, spec_ids=(POPULATION, POPULATION_CSV)) -> DataFrame:
    """Table and column descriptions stored in the catalog and read back unchanged."""
    sandbox = new_sandbox(spark, "comments")
    rows = []
    for sid in spec_ids:
        spec = sandboxed_spec(spark, sf_dir, sid, sandbox)
        catalog.create_table(spark, spec)
        rows.append((spec.table_name, None, catalog.table_comment(spark, spec)))
        for c in catalog.catalog_columns(spark, spec).collect():
            rows.append((spec.table_name, c["column_name"], c["comment"]))
    return spark.createDataFrame(rows, "table_name string, column_name string, comment string")


def register_inferred(spark: SparkSession, spec) -> DataFrame:
    """Register ``spec`` over files already under its location; the inferred columns as rows.

    All files are merged (a column present in some partitions only is kept);
    conflicting types raise. Partition columns come back as text unless the
    spec types them, and every partition directory is registered.
    """
    spark.sql(f"DROP TABLE IF EXISTS {spec.qualified_name}")
    catalog.infer_table(spark, spec)
    return catalog.catalog_columns(spark, spec).select("column_name", "data_type", "is_partition")


def resume_build(spark: SparkSession, sf_dir: str, spec, periods, previous_report: DataFrame):
    """Restart an interrupted population build from its load report; periods already loaded are kept."""
    from tabula.plans.population import run_population_build

    return run_population_build(spark, sf_dir, spec, periods, previous_report=previous_report)
