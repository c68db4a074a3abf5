"""Versions of the population: what was known when, what a rebuild changed, and which months may be published."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.operators.build import build_from_frame, replace_partitions
from tabula.operators.build import read_table as read_built
from tabula.plans.population import POPULATION_COLUMNS, POPULATION_SQL, build_population_table
from tabula.session import Sandbox, ensure_database, new_sandbox
from tabula.sources.snapshots import LAYOUT9, snapshot_rows
from tabula.sources.tables import read_table
from tabula.spec import TableSpec

HISTORY_VALUES = ["customer_id", "product", "outstanding", "days_past_due"]
# A month is held back when more than one live contract in so many is missing from the rebuild.
HELD_BACK_FROM = 100

BUILD_CONTRACT_HISTORY_SQL = """
WITH s AS (
  SELECT contract_id, CAST(ref_month AS VARCHAR) AS anomes, customer_id, product, CAST(outstanding AS DOUBLE) AS outstanding, days_past_due,
         extracted_at, 0 AS l FROM contract_layout7
  UNION ALL
  SELECT contract_id, anomes, client_id, product_code, CAST(outstanding_balance AS DOUBLE), days_past_due, extracted_at, 1 FROM contract_layout9
), states AS (
  SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY contract_id, anomes, extracted_at ORDER BY l DESC) = 1
), changes AS (
  SELECT *, row_number() OVER w = 1 OR (customer_id, product, outstanding, days_past_due) IS DISTINCT FROM
            (lag(customer_id) OVER w, lag(product) OVER w, lag(outstanding) OVER w, lag(days_past_due) OVER w) AS opens
  FROM states WINDOW w AS (PARTITION BY contract_id, anomes ORDER BY extracted_at)
)
SELECT contract_id, anomes, CAST(row_number() OVER w AS INT) AS version, customer_id, product, outstanding, days_past_due,
       extracted_at AS valid_from, lead(extracted_at) OVER w AS valid_to
FROM changes WHERE opens WINDOW w AS (PARTITION BY contract_id, anomes ORDER BY extracted_at)
"""

POPULATION_MONTH_DIFF_SQL = f"""
WITH both_builds AS (
  SELECT contract_id, customer_id, product, outstanding, days_past_due, anomes, 1 AS b, 0 AS a FROM population_published
  UNION ALL SELECT contract_id, customer_id, product, outstanding, days_past_due, anomes, 0, 1 FROM ({POPULATION_SQL})
), rows_left AS (
  SELECT contract_id, anomes, sum(b) AS nb, sum(a) AS na, greatest(sum(b) - sum(a), 0) AS b, greatest(sum(a) - sum(b), 0) AS a
  FROM both_builds GROUP BY contract_id, customer_id, product, outstanding, days_past_due, anomes
), contracts AS (SELECT contract_id, anomes, sum(nb) AS nb, sum(na) AS na, sum(b) AS b, sum(a) AS a FROM rows_left GROUP BY 1, 2)
SELECT anomes, CAST(sum(nb) AS BIGINT) AS n_before, CAST(sum(na) AS BIGINT) AS n_after, CAST(sum(greatest(a - b, 0)) AS BIGINT) AS n_added,
       CAST(sum(greatest(b - a, 0)) AS BIGINT) AS n_removed, CAST(sum(least(a, b)) AS BIGINT) AS n_changed
FROM contracts GROUP BY anomes
"""

PUBLISH_CHECKED_POPULATION_SQL = f"""
WITH live AS (SELECT contract_id, customer_id, product, outstanding, days_past_due, anomes FROM population_published),
rebuilt AS (SELECT contract_id, customer_id, product, outstanding, days_past_due, anomes FROM ({POPULATION_SQL})),
l AS (SELECT DISTINCT anomes, contract_id FROM live), r AS (SELECT DISTINCT anomes, contract_id FROM rebuilt),
months AS (
  SELECT l.anomes, (count(*) - count(r.contract_id)) * 100 > count(*) OR l.anomes NOT IN (SELECT anomes FROM r) AS held
  FROM l LEFT JOIN r USING (anomes, contract_id) GROUP BY l.anomes
)
SELECT live.*, true AS held FROM live JOIN months USING (anomes) WHERE held
UNION ALL SELECT rebuilt.*, false FROM rebuilt LEFT JOIN months USING (anomes) WHERE NOT coalesce(held, false)
"""


def own_table(spark: SparkSession, sandbox: Sandbox, name: str, frame: DataFrame) -> TableSpec:
    """Spec of a month-partitioned table with the columns of ``frame``, in the run's own database."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema.fields if f.name != "anomes")
    return TableSpec(name, ensure_database(spark, sandbox, "risk_v3"), sandbox.path(name), columns=columns, partition_cols=("anomes",),
                     partition_types="anomes string")


def write_months(spark: SparkSession, spec: TableSpec, frame: DataFrame) -> DataFrame:
    """Build the table from all months of ``frame`` and read it back."""
    months = [r[0] for r in frame.select("anomes").distinct().collect()]
    result = build_from_frame(spark, spec, frame, months)
    if result.state != "success":
        raise RuntimeError(f"{spec.table_name} build failed: {result.report.collect()}")
    return read_built(spark, spec).select(*frame.columns)


def contract_versions(rows: DataFrame) -> DataFrame:
    """Versions of every contract-month with the time each was valid, from all extractions of it.

    Extractions that repeat the values before them open no version. Copies
    collapse before the shuffle; what a window orders is one contract-month's
    distinct extractions.
    """
    rank = F.struct((F.col("source_layout") == LAYOUT9).cast("int"))
    states = rows.groupBy("contract_id", "anomes", "extracted_at").agg(F.max_by(F.struct(*HISTORY_VALUES), rank).alias("state"))
    order = Window.partitionBy("contract_id", "anomes").orderBy("extracted_at")
    opened = states.withColumn("_before", F.lag("state").over(order)).where(~F.col("state").eqNullSafe(F.col("_before")))
    return opened.select("contract_id", "anomes", F.row_number().over(order).alias("version"), "state.*",
                         F.col("extracted_at").alias("valid_from"), F.lead("extracted_at").over(order).alias("valid_to"))


def build_contract_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The version history of all contract-months, written as a table by month and read back."""
    rows = snapshot_rows(read_table(spark, sf_dir, "contract_layout7"), read_table(spark, sf_dir, "contract_layout9"))
    versions = contract_versions(rows)
    return write_months(spark, own_table(spark, new_sandbox(spark, "history"), "contract_history", versions), versions)


def refresh_contract_history(spark: SparkSession, spec: TableSpec, rows: DataFrame, months: Sequence[str]) -> DataFrame:
    """Replace the history of the months for which new extractions came in; ``rows`` are all their extractions."""
    return replace_partitions(spark, spec, contract_versions(rows.where(F.col("anomes").isin(list(months)))), months)


@dataclass
class BuildDiff:
    """Counts per month, and the rows that only one of two builds has (``n_before``, ``n_after``: how many of each)."""

    months: DataFrame
    rows: DataFrame


def diff_builds(spark: SparkSession, before: DataFrame, after: DataFrame) -> BuildDiff:
    """Compare two builds of the population as bags of rows.

    Equal rows cancel by signed counts, so neither build is sorted or joined.
    The rows that differ are written for review.
    """
    counts = (before.select(*POPULATION_COLUMNS, F.lit(1).alias("b"), F.lit(0).alias("a"))
              .unionByName(after.select(*POPULATION_COLUMNS, F.lit(0).alias("b"), F.lit(1).alias("a")))
              .groupBy(*POPULATION_COLUMNS).agg(F.sum("b").alias("b"), F.sum("a").alias("a")))
    path = new_sandbox(spark, "build-diff").path("rows")
    extra_b, extra_a = F.greatest(F.col("b") - F.col("a"), F.lit(0)), F.greatest(F.col("a") - F.col("b"), F.lit(0))
    counts.where("a <> b").select(*POPULATION_COLUMNS, extra_b.alias("n_before"), extra_a.alias("n_after")).write.parquet(path)
    rows = spark.read.parquet(path)
    changes = rows.groupBy("contract_id", "anomes").agg(F.sum("n_before").alias("b"), F.sum("n_after").alias("a")).select(
        "anomes", F.greatest(F.col("a") - F.col("b"), F.lit(0)).alias("n_added"), F.greatest(F.col("b") - F.col("a"), F.lit(0)).alias("n_removed"),
        F.least("a", "b").alias("n_changed"), *[F.lit(0).cast("long").alias(c) for c in ("n_before", "n_after")])
    zero = [F.lit(0).cast("long").alias(c) for c in ("n_added", "n_removed", "n_changed")]
    sizes = [df.groupBy("anomes").agg(F.count(F.lit(1)).alias(c)).select("anomes", *zero, *[F.col(c) if x == c else F.lit(0).cast("long").alias(x) for x in ("n_before", "n_after")])
             for df, c in ((before, "n_before"), (after, "n_after"))]
    names = ("n_before", "n_after", "n_added", "n_removed", "n_changed")
    months = changes.unionByName(sizes[0]).unionByName(sizes[1]).groupBy("anomes").agg(*[F.sum(c).alias(c) for c in names])
    return BuildDiff(months, rows)


def population_month_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows added, removed and changed per month between the published population and its rebuild."""
    return diff_builds(spark, read_table(spark, sf_dir, "population_published"), build_population_table(spark, sf_dir)).months


def check_months(live: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Per month: contracts live now, how many of them the rebuild lost, and whether the month is held back."""
    sides = [df.select("anomes", "contract_id").distinct().withColumn(name, F.lit(True)) for df, name in ((live, "_live"), (rebuilt, "_new"))]
    counts = sides[0].join(sides[1], ["anomes", "contract_id"], "full").groupBy("anomes").agg(
        F.count("_live").alias("n_live"), F.count("_new").alias("n_rebuilt"), F.count_if(F.col("_new").isNull()).alias("n_lost"))
    held = (F.col("n_rebuilt") == 0) | (F.col("n_lost") * HELD_BACK_FROM > F.col("n_live"))
    return counts.withColumn("held", held)


def publish_checked(spark: SparkSession, live: TableSpec, rebuilt: DataFrame) -> DataFrame:
    """Replace the months of a live table that pass the check; the report has a row per month.

    Every month is checked before any is replaced, and each is switched as a
    whole. ``rebuilt`` must be stored apart from the live table, where the rows
    of months held back remain for review. State ``fail``: held back.
    """
    checks = check_months(read_built(spark, live), rebuilt).collect()  # a row per month
    replace_partitions(spark, live, rebuilt, sorted(r["anomes"] for r in checks if not r["held"]))
    return spark.createDataFrame([(r["anomes"], "fail" if r["held"] else "success", r["n_live"], r["n_lost"]) for r in checks],
                                 "anomes string, state string, n_live bigint, n_lost bigint")
