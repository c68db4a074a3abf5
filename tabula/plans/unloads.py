"""Write jobs: unload rows to Parquet, CSV or JSON files and read them back.

Each job writes to a fresh directory of its own sandbox and returns what
reading the files back gives, so a lossy format or option shows as a
difference from the source rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.months import in_month
from tabula.operators.build import backfill
from tabula.operators.sinks import escape_null_markers, read_back, unescape_null_markers, unload
from tabula.plans.common import POPULATION, STANDARD_PERIODS, in_parallel, registry_row
from tabula.plans.population import POPULATION_SQL, SOURCES
from tabula.session import new_sandbox
from tabula.sources.snapshots import population_rows
from tabula.sources.tables import read_table, register_views
from tabula.spec import CODECS, FORMATS, TableSpec

POPULATION_SCHEMA = "contract_id bigint, customer_id bigint, product string, outstanding double, days_past_due int, anomes string"

# The population rows themselves: what reading the Parquet files back must give.
UNLOAD_PARQUET_SQL = POPULATION_SQL

UNLOAD_CSV_SQL = """
SELECT contract_id, client_id, contract_status, remarks, extracted_at, anomes FROM contract_layout9
WHERE anomes IN ('202411', '202412', '202501')
"""

UNLOAD_JSON_SQL = """
SELECT hit_id, event_ts, user_pseudo_id, page_path, event_params, '202501' AS anomes FROM web_events
WHERE event_ts >= TIMESTAMP '2025-01-01' AND event_ts < TIMESTAMP '2025-02-01'
"""

UNLOAD_UNPARTITIONED_SQL = "SELECT * FROM borrowers"

UNLOAD_COMPRESSED_SQL = """
WITH pop AS (
  SELECT days_past_due FROM contract_layout9 WHERE anomes IN ('202411', '202412', '202501')
  UNION ALL SELECT days_past_due FROM contract_layout7 WHERE ref_month IN (202411, 202412, 202501)
), agg AS (SELECT count(*) AS n, sum(days_past_due) AS s FROM pop)
SELECT f.file_format, c.compression, NOT (f.file_format = 'parquet' AND c.compression = 'bzip2') AS accepted,
       CASE WHEN f.file_format = 'parquet' AND c.compression = 'bzip2' THEN NULL ELSE agg.n END AS n_rows,
       CASE WHEN f.file_format = 'parquet' AND c.compression = 'bzip2' THEN NULL ELSE agg.s END::BIGINT AS dpd_sum
FROM (SELECT unnest(['parquet', 'csv', 'json']) AS file_format) f,
     (SELECT unnest(['snappy', 'gzip', 'bzip2', 'none']) AS compression) c, agg
"""

BACKFILL_PERIODS_SQL = """
WITH pop AS (
  SELECT contract_id, client_id AS customer_id, product_code AS product, CAST(outstanding_balance AS DOUBLE) AS outstanding,
         days_past_due, anomes FROM contract_layout9 WHERE anomes IN ('202411', '202412', '202501')
  UNION ALL SELECT contract_id, customer_id, product, outstanding, days_past_due, CAST(ref_month AS VARCHAR)
  FROM contract_layout7 WHERE ref_month IN (202411, 202412, 202501)
)
SELECT *, 'em_dia' AS segment FROM pop WHERE days_past_due = 0
UNION ALL SELECT *, 'em_atraso' AS segment FROM pop WHERE days_past_due > 0
"""


def _population(spark: SparkSession, sf_dir: str) -> DataFrame:
    return population_rows(read_table(spark, sf_dir, "contract_layout7"),
                           read_table(spark, sf_dir, "contract_layout9"), STANDARD_PERIODS)


def unload_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Population of the three standard months as Snappy Parquet, one directory per month."""
    path = new_sandbox(spark, "unload-parquet").path("population")
    unload(_population(spark, sf_dir), path, "parquet", "snappy", ["anomes"])
    return read_back(spark, path, "parquet", POPULATION_SCHEMA)


def unload_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Contract rows with free text as CSV partitioned by month, read back losslessly."""
    cols = "contract_id bigint, client_id bigint, contract_status string, remarks string, extracted_at timestamp_ntz, anomes string"
    rows = read_table(spark, sf_dir, "contract_layout9").where(F.col("anomes").isin(STANDARD_PERIODS)).select(
        "contract_id", "client_id", "contract_status", "remarks", "extracted_at", "anomes")
    path = new_sandbox(spark, "unload-csv").path("contracts")
    unload(escape_null_markers(rows, ["anomes"]), path, "csv", None, ["anomes"])
    return unescape_null_markers(read_back(spark, path, "csv", cols), ["anomes"])


def unload_json(spark: SparkSession, sf_dir: str, month: str = "202501") -> DataFrame:
    """Web hits of one UTC month as JSON lines partitioned by month, read back losslessly."""
    cols = "hit_id bigint, event_ts timestamp_ntz, user_pseudo_id string, page_path string, event_params string, anomes string"
    hits = read_table(spark, sf_dir, "web_events").where(in_month(F.col("event_ts"), month)).select(
        "hit_id", "event_ts", "user_pseudo_id", "page_path", "event_params", F.lit(month).alias("anomes"))
    path = new_sandbox(spark, "unload-json").path("hits")
    unload(hits, path, "json", None, ["anomes"])
    return read_back(spark, path, "json", cols)


def unload_unpartitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole borrower register as Snappy Parquet in one directory without partitions."""
    src = read_table(spark, sf_dir, "borrowers")
    path = new_sandbox(spark, "unload-flat").path("borrowers")
    unload(src, path, "parquet", "snappy")
    return read_back(spark, path, "parquet", src.schema)


def unload_compressed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The population written in every format and codec pair; each accepted pair read back and summed.

    Refused pairs (Parquet with bzip2) are rejected before writing. The read
    backs of all accepted pairs are summarised in one job.
    """
    pop = _population(spark, sf_dir)
    sandbox = new_sandbox(spark, "unload-codecs")
    pairs = [(fmt, codec) for fmt in FORMATS for codec in (*CODECS, None)]

    def write(fmt, codec):
        path = sandbox.path(f"{fmt}-{codec or 'none'}")
        try:
            unload(pop, path, fmt, codec, ["anomes"])
        except ValueError:
            return None
        return path

    paths = in_parallel([lambda f=f, c=c: write(f, c) for f, c in pairs])
    refused, reads = [], []
    for (fmt, codec), path in zip(pairs, paths):
        name = codec or "none"
        if path is None:
            refused.append((fmt, name))
            continue
        reads.append(read_back(spark, path, fmt, POPULATION_SCHEMA).select(
            F.lit(fmt).alias("file_format"), F.lit(name).alias("compression"), "days_past_due"))
    summary = reduce(DataFrame.unionByName, reads).groupBy("file_format", "compression").agg(
        F.lit(True).alias("accepted"), F.count(F.lit(1)).alias("n_rows"),
        F.sum("days_past_due").cast("bigint").alias("dpd_sum"))
    refused_df = spark.createDataFrame(
        [(f, c, False, None, None) for f, c in refused],
        "file_format string, compression string, accepted boolean, n_rows bigint, dpd_sum bigint")
    return summary.unionByName(refused_df)


# Segment predicates selectable by the ``:segment`` parameter of the backfill template.
SEGMENT_TEMPLATE = (
    "SELECT *, :segment AS segment FROM ({population}) "
    "WHERE (:segment = 'em_dia' AND days_past_due = 0) OR (:segment = 'em_atraso' AND days_past_due > 0)"
)


def backfill_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two-key periods (month and segment) bound into one template and written in one job."""
    register_views(spark, sf_dir, SOURCES)
    row = registry_row(spark, sf_dir, POPULATION)
    sandbox = new_sandbox(spark, "backfill")
    spec = TableSpec(
        table_name=row["table_name"], database=row["database_name"], location=sandbox.path("backfill"),
        select_query=SEGMENT_TEMPLATE.format(population=row["select_query"]),
        partition_cols=("anomes", "segment"), partition_types="anomes string, segment string",
    )
    periods = [{"anomes": m, "segment": s} for m in STANDARD_PERIODS for s in ("em_dia", "em_atraso")]
    result = backfill(spark, spec, periods)
    if result.state != "success":
        raise RuntimeError(f"backfill failed: {result.report.collect()}")
    return read_back(spark, spec.location, "parquet", POPULATION_SCHEMA + ", segment string")
