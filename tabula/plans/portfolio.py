"""Portfolio jobs over the contract snapshots: latest state, delinquency, flows, vintages.

Most start from the *latest snapshot*: per contract and month the row with the
greatest ``extracted_at`` across both layouts, the layout 9 row on a tie
(:func:`tabula.sources.snapshots.latest_snapshot`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.functions.months import add_months_yyyymm, month_bounds, month_index, yyyymm
from tabula.functions.risk import dpd_bucket
from tabula.sources.snapshots import latest_snapshot, snapshot_rows
from tabula.sources.tables import read_table

# DuckDB statement of both layouts stacked on one schema.
SNAPSHOT_ROWS_SQL = """
SELECT contract_id, lpad(CAST(ref_month AS VARCHAR), 6, '0') AS anomes, customer_id, product,
       CAST(outstanding AS DOUBLE) AS outstanding, days_past_due, status AS contract_status, branch_code,
       CAST(NULL AS VARCHAR) AS risk_rating, extracted_at, opened_on, 'layout7' AS source_layout, 0 AS lrank
FROM contract_layout7
UNION ALL
SELECT contract_id, anomes, client_id AS customer_id, product_code AS product,
       CAST(outstanding_balance AS DOUBLE) AS outstanding, days_past_due, contract_status,
       CAST(NULL AS VARCHAR) AS branch_code, risk_rating, extracted_at, opened_on, 'layout9' AS source_layout, 1 AS lrank
FROM contract_layout9
"""

# Latest snapshot per contract and month.
LATEST_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY contract_id, anomes ORDER BY extracted_at DESC, lrank DESC) AS rn
  FROM ({SNAPSHOT_ROWS_SQL})
) WHERE rn = 1
"""

UNION_LAYOUTS_SQL = f"""
SELECT contract_id, anomes, customer_id, product, outstanding, days_past_due, contract_status,
       branch_code, risk_rating, extracted_at, source_layout
FROM ({SNAPSHOT_ROWS_SQL})
"""

SNAPSHOT_LATEST_SQL = f"""
SELECT contract_id, anomes, customer_id, product, outstanding, days_past_due, extracted_at, source_layout
FROM ({LATEST_SQL})
"""

_BUCKET_SQL = """CASE WHEN days_past_due IS NULL THEN 'unknown' WHEN days_past_due <= 0 THEN '0'
  WHEN days_past_due <= 30 THEN '1-30' WHEN days_past_due <= 60 THEN '31-60'
  WHEN days_past_due <= 90 THEN '61-90' ELSE '90+' END"""

DELINQUENCY_BUCKETS_SQL = f"""
SELECT anomes, {_BUCKET_SQL} AS bucket, count(*) AS n_contracts, sum(outstanding) AS outstanding_total
FROM ({LATEST_SQL}) GROUP BY 1, 2
"""

ROLL_RATES_SQL = f"""
WITH l AS (SELECT contract_id, anomes, {_BUCKET_SQL} AS bucket,
                  strftime(CAST(strptime(anomes, '%Y%m') AS DATE) + INTERVAL 1 MONTH, '%Y%m') AS next_m
           FROM ({LATEST_SQL}))
SELECT a.anomes AS anomes_from, a.bucket AS bucket_from, coalesce(b.bucket, 'exited') AS bucket_to,
       count(*) AS n_contracts
FROM l a LEFT JOIN l b ON a.contract_id = b.contract_id AND b.anomes = a.next_m
WHERE a.anomes BETWEEN '202401' AND '202412'
GROUP BY 1, 2, 3
"""

POPULATION_FLOWS_SQL = f"""
WITH s AS (SELECT DISTINCT contract_id, anomes FROM ({SNAPSHOT_ROWS_SQL})),
months AS (SELECT DISTINCT anomes,
             strftime(CAST(strptime(anomes, '%Y%m') AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS prev
           FROM (SELECT unnest(['202402','202403','202404','202405','202406','202407','202408','202409',
                                '202410','202411','202412','202501']) AS anomes))
SELECT m.anomes,
  (SELECT count(*) FROM s c WHERE c.anomes = m.anomes
     AND NOT EXISTS (SELECT 1 FROM s p WHERE p.anomes = m.prev AND p.contract_id = c.contract_id)) AS n_new,
  (SELECT count(*) FROM s c WHERE c.anomes = m.anomes
     AND EXISTS (SELECT 1 FROM s p WHERE p.anomes = m.prev AND p.contract_id = c.contract_id)) AS n_continuing,
  (SELECT count(*) FROM s p WHERE p.anomes = m.prev
     AND NOT EXISTS (SELECT 1 FROM s c WHERE c.anomes = m.anomes AND p.contract_id = c.contract_id)) AS n_exited
FROM months m
"""

VINTAGE_OVERDUE_SQL = f"""
SELECT strftime(opened_on, '%Y%m') AS opening_month,
       CAST((CAST(substr(anomes, 1, 4) AS INT) * 12 + CAST(substr(anomes, 5, 2) AS INT))
          - (year(opened_on) * 12 + month(opened_on)) AS INT) AS months_on_book,
       count(*) AS n_contracts, count(*) FILTER (WHERE days_past_due > 0) AS n_overdue
FROM ({LATEST_SQL}) GROUP BY 1, 2
"""

POPULATION_ASOF_SQL = f"""
SELECT contract_id, anomes, customer_id, outstanding, days_past_due, extracted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY contract_id, anomes ORDER BY extracted_at DESC, lrank DESC) AS rn
  FROM ({SNAPSHOT_ROWS_SQL}) WHERE extracted_at <= TIMESTAMP '2025-01-15 00:00:00'
) WHERE rn = 1
"""

CUSTOMERS_MULTI_CONTRACT_SQL = f"""
SELECT customer_id, count(DISTINCT contract_id) AS n_contracts, sum(outstanding) AS outstanding_total
FROM ({LATEST_SQL}) WHERE anomes = '202501' AND customer_id IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT contract_id) >= 2
"""

DELINQUENCY_EPISODES_SQL = f"""
WITH o AS (
  SELECT contract_id, anomes, days_past_due,
         CAST(substr(anomes, 1, 4) AS INT) * 12 + CAST(substr(anomes, 5, 2) AS INT) AS mi
  FROM ({LATEST_SQL}) WHERE days_past_due > 0
), g AS (
  SELECT *, mi - row_number() OVER (PARTITION BY contract_id ORDER BY mi) AS island FROM o
)
SELECT contract_id, min(anomes) AS start_anomes, max(anomes) AS end_anomes,
       CAST(count(*) AS INT) AS n_months, max(days_past_due) AS max_dpd
FROM g GROUP BY contract_id, island
"""

LAYOUT_OVERLAP_SQL = """
WITH s AS (
  SELECT DISTINCT contract_id, lpad(CAST(ref_month AS VARCHAR), 6, '0') AS anomes, 7 AS l FROM contract_layout7
  UNION SELECT DISTINCT contract_id, anomes, 9 AS l FROM contract_layout9
), c AS (SELECT anomes, contract_id, bool_or(l = 7) AS in7, bool_or(l = 9) AS in9 FROM s GROUP BY 1, 2)
SELECT anomes, count(*) FILTER (WHERE in7 AND NOT in9) AS n_only7,
       count(*) FILTER (WHERE in9 AND NOT in7) AS n_only9, count(*) FILTER (WHERE in7 AND in9) AS n_both
FROM c GROUP BY anomes
"""


def _snapshots(spark: SparkSession, sf_dir: str, months: tuple[str, str] | None = None) -> DataFrame:
    return snapshot_rows(read_table(spark, sf_dir, "contract_layout7"), read_table(spark, sf_dir, "contract_layout9"), months)


def latest(spark: SparkSession, sf_dir: str, *columns: str, months: tuple[str, str] | None = None) -> DataFrame:
    """Latest snapshot per contract and month, carrying only ``columns`` (all when none are named)."""
    return latest_snapshot(_snapshots(spark, sf_dir, months), columns or None)


def union_layouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both layouts mapped onto one schema and stacked, each row tagged with its source."""
    return _snapshots(spark, sf_dir).select(
        "contract_id", "anomes", "customer_id", "product", "outstanding", "days_past_due",
        "contract_status", "branch_code", "risk_rating", "extracted_at", "source_layout",
    )


def snapshot_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One current row per contract and month across both layouts."""
    cols = ("customer_id", "product", "outstanding", "days_past_due", "extracted_at", "source_layout")
    return latest(spark, sf_dir, *cols).select("contract_id", "anomes", *cols)


def delinquency_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Contracts and outstanding balance per month and days-past-due bucket."""
    return (
        latest(spark, sf_dir, "days_past_due", "outstanding")
        .withColumn("bucket", dpd_bucket(F.col("days_past_due")))
        .groupBy("anomes", "bucket")
        .agg(F.count(F.lit(1)).alias("n_contracts"), F.sum("outstanding").alias("outstanding_total"))
    )


def roll_rates(spark: SparkSession, sf_dir: str, first: str = "202401", last: str = "202412") -> DataFrame:
    """Transitions between delinquency buckets from each month to the next, exits included.

    Each contract's latest snapshots are ordered by month, one row per month,
    and a row's successor counts only when it is the very next month. Rows
    without a contract have no successor.
    """
    after = month_bounds(last)[1].replace("-", "")[:6]
    snap = latest(spark, sf_dir, "days_past_due", months=(first, after)).select(
        "contract_id", "anomes", dpd_bucket(F.col("days_past_due")).alias("bucket"))
    by_month = Window.partitionBy("contract_id").orderBy("anomes")
    follows = F.col("contract_id").isNotNull() & (F.lead("anomes").over(by_month) == add_months_yyyymm(F.col("anomes"), 1))
    moved = snap.withColumn("bucket_to", F.when(follows, F.lead("bucket").over(by_month)).otherwise(F.lit("exited")))
    return (moved.where(F.col("anomes").between(first, last))
            .groupBy(F.col("anomes").alias("anomes_from"), F.col("bucket").alias("bucket_from"), "bucket_to")
            .agg(F.count(F.lit(1)).alias("n_contracts")))


def population_flows(spark: SparkSession, sf_dir: str, first: str = "202402", last: str = "202501") -> DataFrame:
    """Contracts entering, continuing and leaving between consecutive months.

    Presence (distinct contract and month) is full-outer-joined with itself
    shifted one month forward: present on one side only means new or exited.
    """
    present = _snapshots(spark, sf_dir).select("contract_id", "anomes").distinct()
    cur = present.withColumn("in_cur", F.lit(True))
    prev = present.select("contract_id", add_months_yyyymm(F.col("anomes"), 1).alias("anomes"),
                          F.lit(True).alias("in_prev"))
    both = cur.join(prev, ["contract_id", "anomes"], "full").where(F.col("anomes").between(first, last))
    c, p = F.coalesce("in_cur", F.lit(False)), F.coalesce("in_prev", F.lit(False))
    return both.groupBy("anomes").agg(
        F.count_if(c & ~p).alias("n_new"),
        F.count_if(c & p).alias("n_continuing"),
        F.count_if(p & ~c).alias("n_exited"),
    )


def vintage_overdue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overdue share by opening month and months on book."""
    snap = latest(spark, sf_dir, "opened_on", "days_past_due")
    opening = yyyymm(F.col("opened_on"))
    return (
        snap.withColumn("opening_month", opening)
        .withColumn("months_on_book", (month_index(F.col("anomes")) - month_index(F.col("opening_month"))).cast("int"))
        .groupBy("opening_month", "months_on_book")
        .agg(F.count(F.lit(1)).alias("n_contracts"), F.count_if(F.col("days_past_due") > 0).alias("n_overdue"))
    )


def population_asof(spark: SparkSession, sf_dir: str, instant: str = "2025-01-15 00:00:00") -> DataFrame:
    """Each contract-month as known at ``instant``: later extractions and corrections ignored."""
    rows = _snapshots(spark, sf_dir).where(F.col("extracted_at") <= F.lit(instant).cast("timestamp_ntz"))
    cols = ("customer_id", "outstanding", "days_past_due", "extracted_at")
    return latest_snapshot(rows, cols).select("contract_id", "anomes", *cols)


def customers_multi_contract(spark: SparkSession, sf_dir: str, month: str = "202501") -> DataFrame:
    """Customers with at least two contracts in ``month`` and their total outstanding."""
    snap = latest(spark, sf_dir, "customer_id", "outstanding", months=(month, month)).where(F.col("customer_id").isNotNull())
    return (
        snap.groupBy("customer_id")
        .agg(F.count_distinct("contract_id").alias("n_contracts"), F.sum("outstanding").alias("outstanding_total"))
        .where(F.col("n_contracts") >= 2)
    )


def delinquency_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unbroken runs of overdue months per contract (gaps and islands).

    Within a contract, overdue months that are consecutive share
    ``month_index - row_number``. The window holds one row per month of one
    contract, so its partitions stay small whatever the data size.
    """
    overdue = latest(spark, sf_dir, "days_past_due").where(F.col("days_past_due") > 0).select(
        "contract_id", "anomes", "days_past_due", month_index(F.col("anomes")).alias("mi")
    )
    w = Window.partitionBy("contract_id").orderBy("mi")
    islands = overdue.withColumn("island", F.col("mi") - F.row_number().over(w))
    return islands.groupBy("contract_id", "island").agg(
        F.min("anomes").alias("start_anomes"),
        F.max("anomes").alias("end_anomes"),
        F.count(F.lit(1)).cast("int").alias("n_months"),
        F.max("days_past_due").alias("max_dpd"),
    ).drop("island")


def layout_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per month, contracts seen only in layout 7, only in layout 9, or in both."""
    snap = _snapshots(spark, sf_dir).select("contract_id", "anomes", "source_layout")
    per = snap.groupBy("anomes", "contract_id").agg(
        F.bool_or(F.col("source_layout") == "layout7").alias("in7"),
        F.bool_or(F.col("source_layout") == "layout9").alias("in9"),
    )
    return per.groupBy("anomes").agg(
        F.count_if(F.col("in7") & ~F.col("in9")).alias("n_only7"),
        F.count_if(F.col("in9") & ~F.col("in7")).alias("n_only9"),
        F.count_if(F.col("in7") & F.col("in9")).alias("n_both"),
    )


def approx_balance_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of outstanding balance per month.

    ``percentile_approx`` keeps a mergeable quantile summary per partition and
    month, so no month's values are gathered in one place; each result is an
    input value whose rank is within ``n / accuracy`` of the exact rank.
    """
    snap = latest(spark, sf_dir, "outstanding").where(F.col("outstanding").isNotNull())
    q = F.percentile_approx("outstanding", [0.5, 0.9, 0.99], accuracy)
    return snap.groupBy("anomes").agg(q.alias("q")).select(
        "anomes", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


UNIFY_PRODUCT_CODES_SQL = f"""
WITH pairs AS (
  SELECT trim(lower(a.product), ' ') AS form, b.product_code AS code, count(DISTINCT a.contract_id) AS n
  FROM contract_layout7 a JOIN contract_layout9 b USING (contract_id) WHERE trim(a.product, ' ') <> '' GROUP BY 1, 2
), codes AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY form ORDER BY n DESC, code) = 1)
SELECT contract_id, anomes, source_layout, product, CASE WHEN source_layout = 'layout9' THEN product ELSE code END AS product_code,
       CASE WHEN source_layout = 'layout7' THEN n END AS n_contracts
FROM ({LATEST_SQL}) LEFT JOIN codes ON source_layout = 'layout7' AND form = trim(lower(product), ' ')
"""


def product_codes(l7: DataFrame, l9: DataFrame) -> DataFrame:
    """The newer layout's code for each product text of the older one, learned from contracts that have both.

    One row per text (lower case, outer spaces removed): the code that most
    contracts have, the first of equals, and how many contracts that is.
    """
    forms = l7.select("contract_id", F.trim(F.lower("product")).alias("form")).where("form <> ''").distinct()
    codes = l9.select("contract_id", F.col("product_code").alias("code")).distinct()
    pairs = forms.join(codes, "contract_id").groupBy("form", "code").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("form").agg(F.min(F.struct((-F.col("n")).alias("rank"), "code", "n")).alias("_b")).select("form", "_b.code", "_b.n")


def unify_product_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest snapshots with every product given as a code of the newer layout."""
    known = product_codes(read_table(spark, sf_dir, "contract_layout7"), read_table(spark, sf_dir, "contract_layout9"))
    older = F.col("source_layout") == "layout7"
    snap = latest(spark, sf_dir, "product").withColumn("form", F.when(older, F.trim(F.lower("product"))))
    return snap.join(known, "form", "left").select(
        "contract_id", "anomes", "source_layout", "product", F.when(older, F.col("code")).otherwise(F.col("product")).alias("product_code"),
        F.col("n").alias("n_contracts"))
