"""Build monitoring across the registry, the catalog, storage and the build log.

These jobs answer the questions asked before and after a monthly build: which
declared periods of each table are registered, present in storage and built
successfully; which tables are behind their newest declared period; and how
reliable each table's builds have been.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.months import is_valid_yyyymm
from tabula.functions.risk import is_fail
from tabula.plans.build_log import latest_per_period
from tabula.plans.storage import DATA_FILES_CTE, present_partitions
from tabula.sources.tables import read_table

PERIOD_COVERAGE_SQL = DATA_FILES_CTE + """,
present AS (SELECT DISTINCT table_name, anomes FROM data_files),
reg AS (SELECT DISTINCT table_name, anomes FROM catalog_partitions),
b AS (SELECT DISTINCT * FROM build_status),
last AS (SELECT table_name, anomes, coalesce(lower(trim(state)), 'stopped') AS state FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, anomes ORDER BY run_started_at DESC, run_id DESC, status_id DESC) rn
  FROM b) WHERE rn = 1),
p AS (SELECT DISTINCT spec_id, table_name, unnest(periods) AS anomes FROM table_specs)
SELECT p.spec_id, p.table_name, p.anomes,
       EXISTS (SELECT 1 FROM reg WHERE reg.table_name = p.table_name AND reg.anomes = p.anomes) AS registered,
       EXISTS (SELECT 1 FROM present x WHERE x.table_name = p.table_name AND x.anomes = p.anomes) AS present,
       last.state AS last_state
FROM p LEFT JOIN last ON last.table_name = p.table_name AND last.anomes = p.anomes
WHERE regexp_full_match(p.anomes, '[0-9]{4}(0[1-9]|1[0-2])')
"""

TABLE_FRESHNESS_SQL = DATA_FILES_CTE + """,
present AS (SELECT table_name, max(anomes) AS m FROM data_files GROUP BY 1),
reg AS (SELECT table_name, max(anomes) AS m FROM catalog_partitions GROUP BY 1),
exp AS (SELECT spec_id, table_name, max(p) AS m FROM (SELECT spec_id, table_name, unnest(periods) AS p FROM table_specs
        WHERE len(partition_cols) > 0) WHERE regexp_full_match(p, '[0-9]{4}(0[1-9]|1[0-2])') GROUP BY 1, 2)
SELECT exp.spec_id, exp.table_name, exp.m AS newest_expected, reg.m AS newest_registered, present.m AS newest_present,
       coalesce(present.m < exp.m, true) AS stale
FROM exp LEFT JOIN reg USING (table_name) LEFT JOIN present USING (table_name)
"""

BUILD_SUCCESS_RATE_SQL = """
WITH b AS (SELECT DISTINCT * FROM build_status)
SELECT table_name, count(DISTINCT run_id) AS n_runs, count(*) AS n_periods,
       count(*) FILTER (WHERE lower(trim(state)) = 'success') AS n_success,
       count(*) FILTER (WHERE lower(trim(state)) = 'fail') AS n_failed,
       count(*) FILTER (WHERE state IS NULL) AS n_stopped,
       count(*) FILTER (WHERE lower(trim(state)) = 'success') / count(*) AS success_share
FROM b GROUP BY table_name
"""


def period_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each valid declared period of each spec: registered, present in storage, and its last build state."""
    specs = read_table(spark, sf_dir, "table_specs")
    periods = specs.select("spec_id", "table_name", F.explode(F.array_distinct("periods")).alias("anomes")).where(
        is_valid_yyyymm(F.col("anomes")))
    reg = read_table(spark, sf_dir, "catalog_partitions").select("table_name", "anomes").distinct().withColumn(
        "registered", F.lit(True))
    present = present_partitions(spark, sf_dir).withColumn("present", F.lit(True))
    log = read_table(spark, sf_dir, "build_status").distinct()
    last = latest_per_period(log).select("table_name", "anomes", F.col("state").alias("last_state"))
    out = (periods.join(reg, ["table_name", "anomes"], "left").join(present, ["table_name", "anomes"], "left")
           .join(last, ["table_name", "anomes"], "left"))
    return out.select("spec_id", "table_name", "anomes", F.coalesce("registered", F.lit(False)).alias("registered"),
                      F.coalesce("present", F.lit(False)).alias("present"), "last_state")


def table_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per partitioned spec: newest declared, registered and present month; stale when storage is behind."""
    specs = read_table(spark, sf_dir, "table_specs").where(F.size("partition_cols") > 0)
    expected = specs.select("spec_id", "table_name", F.explode("periods").alias("p")).where(
        is_valid_yyyymm(F.col("p"))).groupBy("spec_id", "table_name").agg(F.max("p").alias("newest_expected"))
    reg = read_table(spark, sf_dir, "catalog_partitions").groupBy("table_name").agg(
        F.max("anomes").alias("newest_registered"))
    present = present_partitions(spark, sf_dir).groupBy("table_name").agg(F.max("anomes").alias("newest_present"))
    out = expected.join(reg, "table_name", "left").join(present, "table_name", "left")
    stale = F.coalesce(F.col("newest_present") < F.col("newest_expected"), F.lit(True))
    return out.select("spec_id", "table_name", "newest_expected", "newest_registered", "newest_present",
                      stale.alias("stale"))


def build_success_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per table: runs, periods attempted, and how many succeeded, failed or were stopped."""
    log = read_table(spark, sf_dir, "build_status").distinct()
    state = F.lower(F.trim("state"))
    return log.groupBy("table_name").agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.count(F.lit(1)).alias("n_periods"),
        F.count_if(state == "success").alias("n_success"),
        F.count_if(is_fail(F.col("state"))).alias("n_failed"),
        F.count_if(F.col("state").isNull()).alias("n_stopped"),
    ).withColumn("success_share", F.col("n_success") / F.col("n_periods"))
