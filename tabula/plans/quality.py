"""Source monitoring: readiness, row counts per month, repeats, late arrivals, layout drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.months import int_month_text, month_start, yyyymm
from tabula.operators.checks import contract_source_months, dated_source_months, missing_months, required_frame
from tabula.sources.tables import read_table

# Months whose presence the readiness check requires.
READINESS_MONTHS = ["202312", "202411", "202412", "202501", "202502"]
READINESS_SOURCES = ["contract_layout7", "contract_layout9", "installment_payments", "web_events"]

CHECK_PARTITIONS_SQL = """
WITH req AS (
  SELECT s.source, m.anomes FROM
    (SELECT unnest(['contract_layout7', 'contract_layout9', 'installment_payments', 'web_events']) AS source) s,
    (SELECT unnest(['202312', '202411', '202412', '202501', '202502']) AS anomes) m
), present AS (
  SELECT DISTINCT 'contract_layout7' AS source, CAST(ref_month AS VARCHAR) AS anomes FROM contract_layout7
  UNION SELECT DISTINCT 'contract_layout9', anomes FROM contract_layout9
  UNION SELECT DISTINCT 'installment_payments', strftime(due_date, '%Y%m') FROM installment_payments
  UNION SELECT DISTINCT 'web_events', strftime(event_ts, '%Y%m') FROM web_events
)
SELECT source, anomes FROM req WHERE NOT EXISTS (
  SELECT 1 FROM present p WHERE p.source = req.source AND p.anomes = req.anomes)
"""

PARTITION_ROW_COUNTS_SQL = """
SELECT 'contract_layout7' AS source, CAST(ref_month AS VARCHAR) AS anomes, count(*) AS n_rows,
       count(DISTINCT contract_id) AS n_keys FROM contract_layout7 GROUP BY 2
UNION ALL SELECT 'contract_layout9', anomes, count(*), count(DISTINCT contract_id) FROM contract_layout9 GROUP BY 2
UNION ALL SELECT 'installment_payments', strftime(due_date, '%Y%m'), count(*), count(DISTINCT payment_id)
  FROM installment_payments GROUP BY 2
UNION ALL SELECT 'web_events', strftime(event_ts, '%Y%m'), count(*), count(DISTINCT hit_id) FROM web_events GROUP BY 2
"""

DUPLICATE_ROWS_REPORT_SQL = """
SELECT t AS table_name, n AS n_rows, d AS n_distinct, n - d AS n_repeated FROM (
  SELECT 'contract_layout7' AS t, (SELECT count(*) FROM contract_layout7) AS n,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM contract_layout7)) AS d
  UNION ALL SELECT 'contract_layout9', (SELECT count(*) FROM contract_layout9),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM contract_layout9))
  UNION ALL SELECT 'installment_payments', (SELECT count(*) FROM installment_payments),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM installment_payments))
  UNION ALL SELECT 'web_events', (SELECT count(*) FROM web_events),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM web_events))
  UNION ALL SELECT 'build_status', (SELECT count(*) FROM build_status),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM build_status))
  UNION ALL SELECT 'storage_objects', (SELECT count(*) FROM storage_objects),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM storage_objects))
)
"""

LATE_ROWS_REPORT_SQL = """
SELECT 'layout7' AS source, CAST(ref_month AS VARCHAR) AS anomes, count(*) AS n_rows,
       count(*) FILTER (WHERE extracted_at >= CAST(strptime(CAST(ref_month AS VARCHAR), '%Y%m') AS DATE)
                                               + INTERVAL 1 MONTH + INTERVAL 9 DAY) AS n_late
FROM contract_layout7 GROUP BY 2
UNION ALL
SELECT 'layout9', anomes, count(*),
       count(*) FILTER (WHERE extracted_at >= CAST(strptime(anomes, '%Y%m') AS DATE)
                                               + INTERVAL 1 MONTH + INTERVAL 9 DAY)
FROM contract_layout9 GROUP BY 2
UNION ALL
SELECT 'web_events', strftime(event_ts, '%Y%m'), count(*),
       count(*) FILTER (WHERE strftime(ingested_at, '%Y%m') > strftime(event_ts, '%Y%m'))
FROM web_events GROUP BY 2
"""

ABT_KEY_CHECK_SQL = """
WITH pop AS (
  SELECT contract_id, anomes FROM contract_layout9 WHERE anomes IN ('202411', '202412', '202501')
  UNION ALL SELECT contract_id, CAST(ref_month AS VARCHAR) FROM contract_layout7 WHERE ref_month IN (202411, 202412, 202501)
), pay AS (
  SELECT contract_id, strftime(due_date, '%Y%m') AS anomes FROM installment_payments
  WHERE strftime(due_date, '%Y%m') IN ('202411', '202412', '202501')
), k AS (
  SELECT 'population' AS dataset, contract_id::VARCHAR || '/' || anomes AS k FROM pop
  UNION ALL SELECT 'payments', contract_id::VARCHAR || '/' || anomes FROM pay
  UNION ALL SELECT 'borrowers', customer_id::VARCHAR FROM borrowers
), g AS (SELECT dataset, k, count(*) AS n FROM k GROUP BY 1, 2)
SELECT dataset, sum(n)::BIGINT AS n_rows, count(*) AS n_keys, count(*) FILTER (WHERE n > 1) AS n_dup_keys,
       count(*) FILTER (WHERE n > 1) > 0 AS refused
FROM g GROUP BY dataset
"""

_SPARK_TYPE = """CASE WHEN column_type = 'BIGINT' THEN 'bigint' WHEN column_type = 'INTEGER' THEN 'int'
  WHEN column_type = 'VARCHAR' THEN 'string' WHEN column_type = 'DOUBLE' THEN 'double'
  WHEN column_type = 'DATE' THEN 'date' WHEN column_type = 'TIMESTAMP' THEN 'timestamp_ntz'
  WHEN column_type = 'BOOLEAN' THEN 'boolean' ELSE lower(column_type) END"""

LAYOUT_SCHEMA_DIFF_SQL = f"""
WITH s7 AS (SELECT column_name AS c7, {_SPARK_TYPE} AS t7,
                   CASE column_name WHEN 'customer_id' THEN 'client_id' WHEN 'product' THEN 'product_code'
                     WHEN 'outstanding' THEN 'outstanding_balance' WHEN 'ref_month' THEN 'anomes'
                     WHEN 'status' THEN 'contract_status' ELSE column_name END AS partner
            FROM (DESCRIBE contract_layout7)),
s9 AS (SELECT column_name AS c9, {_SPARK_TYPE} AS t9 FROM (DESCRIBE contract_layout9))
SELECT s7.c7 AS column7, s7.t7 AS type7, s9.c9 AS column9, s9.t9 AS type9,
       CASE WHEN s7.c7 IS NULL THEN 'only9' WHEN s9.c9 IS NULL THEN 'only7' WHEN s7.t7 <> s9.t9 THEN 'retyped'
            WHEN s7.c7 = s9.c9 THEN 'same' ELSE 'renamed' END AS change
FROM s7 FULL OUTER JOIN s9 ON s9.c9 = s7.partner
"""

# Column pairs that carry the same field under different names in the two layouts.
LAYOUT_RENAMES = {
    "customer_id": "client_id",
    "product": "product_code",
    "outstanding": "outstanding_balance",
    "ref_month": "anomes",
    "status": "contract_status",
}


def check_partitions(spark: SparkSession, sf_dir: str, months: list[str] = READINESS_MONTHS) -> DataFrame:
    """Required (source, month) pairs that hold no rows; empty when every source is ready."""
    l7, l9 = read_table(spark, sf_dir, "contract_layout7"), read_table(spark, sf_dir, "contract_layout9")
    present = reduce(DataFrame.unionByName, [
        contract_source_months(l7, l9, months),
        dated_source_months(read_table(spark, sf_dir, "installment_payments"), "due_date", "installment_payments", months),
        dated_source_months(read_table(spark, sf_dir, "web_events"), "event_ts", "web_events", months),
    ])
    return missing_months(required_frame(spark, READINESS_SOURCES, months), present)


def _monthly(spark: SparkSession, sf_dir: str):
    """(source, month column, key column, frame) for each monitored source."""
    return [
        ("contract_layout7", int_month_text(F.col("ref_month")), "contract_id", read_table(spark, sf_dir, "contract_layout7")),
        ("contract_layout9", F.col("anomes"), "contract_id", read_table(spark, sf_dir, "contract_layout9")),
        ("installment_payments", yyyymm(F.col("due_date")), "payment_id", read_table(spark, sf_dir, "installment_payments")),
        ("web_events", yyyymm(F.col("event_ts")), "hit_id", read_table(spark, sf_dir, "web_events")),
    ]


def partition_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and distinct keys per source table and month."""
    frames = [
        df.groupBy(F.lit(src).alias("source"), month.alias("anomes")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct(key).alias("n_keys"))
        for src, month, key, df in _monthly(spark, sf_dir)
    ]
    return reduce(DataFrame.unionByName, frames)


DUPLICATE_CHECKED = ["contract_layout7", "contract_layout9", "installment_payments", "web_events",
                     "build_status", "storage_objects"]


def duplicate_rows_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact repeated rows per raw table (all columns equal, nulls equal to each other).

    Rows are grouped by every column with their multiplicity (a map-side
    combined aggregate), then folded to totals, all in one job per table.
    """
    frames = []
    for name in DUPLICATE_CHECKED:
        df = read_table(spark, sf_dir, name)
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(groups.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
        ))
    return reduce(DataFrame.unionByName, frames).select(
        "table_name", "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated")
    )


def snapshot_cutoff(month):
    """00:00 of the tenth day of the month after a ``yyyyMM`` snapshot month: later extractions are late."""
    return F.date_add(F.add_months(month_start(month), 1), 9).cast("timestamp_ntz")


def late_rows_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per source and month, and those that arrived after their month had closed.

    A snapshot is late from 00:00 of the tenth day of the following month; a
    web hit is late when it was ingested in a later UTC month than it happened.
    """
    def snapshot_late(month):
        return F.col("extracted_at") >= snapshot_cutoff(month)

    m7 = int_month_text(F.col("ref_month"))
    l7 = read_table(spark, sf_dir, "contract_layout7").select(
        F.lit("layout7").alias("source"), m7.alias("anomes"), snapshot_late(m7).alias("late"))
    l9 = read_table(spark, sf_dir, "contract_layout9").select(
        F.lit("layout9").alias("source"), F.col("anomes"), snapshot_late(F.col("anomes")).alias("late"))
    web = read_table(spark, sf_dir, "web_events").select(
        F.lit("web_events").alias("source"), yyyymm(F.col("event_ts")).alias("anomes"),
        (yyyymm(F.col("ingested_at")) > yyyymm(F.col("event_ts"))).alias("late"))
    return l7.unionByName(l9).unionByName(web).groupBy("source", "anomes").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.coalesce("late", F.lit(False))).alias("n_late"))


def layout_schema_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Column-by-column comparison of the two layouts' declared schemas."""
    s7 = {f.name: f.dataType.simpleString() for f in read_table(spark, sf_dir, "contract_layout7").schema.fields}
    s9 = {f.name: f.dataType.simpleString() for f in read_table(spark, sf_dir, "contract_layout9").schema.fields}
    rows = []
    paired9 = set()
    for c7, t7 in s7.items():
        c9 = LAYOUT_RENAMES.get(c7, c7)
        if c9 in s9:
            paired9.add(c9)
            t9 = s9[c9]
            change = "retyped" if t7 != t9 else ("same" if c7 == c9 else "renamed")
            rows.append((c7, t7, c9, t9, change))
        else:
            rows.append((c7, t7, None, None, "only7"))
    rows += [(None, None, c9, t9, "only9") for c9, t9 in s9.items() if c9 not in paired9]
    return spark.createDataFrame(rows, "column7 string, type7 string, column9 string, type9 string, change string")


def abt_key_check(spark: SparkSession, sf_dir: str, periods: list[str] = ("202411", "202412", "202501")) -> DataFrame:
    """Duplicate keys in each input of the analytical base table, which must refuse them."""
    from tabula.operators.abt import key_profile
    from tabula.sources.snapshots import population_rows

    periods = list(periods)
    pop = population_rows(read_table(spark, sf_dir, "contract_layout7"),
                          read_table(spark, sf_dir, "contract_layout9"), periods)
    from tabula.operators.periods import restrict_to_months

    pay = restrict_to_months(read_table(spark, sf_dir, "installment_payments"), "due_date", periods)
    bor = read_table(spark, sf_dir, "borrowers")
    return reduce(DataFrame.unionByName, [
        key_profile(pop, ["contract_id", "anomes"], "population"),
        key_profile(pay, ["contract_id", "anomes"], "payments"),
        key_profile(bor, ["customer_id"], "borrowers"),
    ])
