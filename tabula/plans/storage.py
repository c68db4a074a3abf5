"""Storage and catalog reconciliation over an object-store listing.

The listing (``storage_objects``) holds every object under the table
locations; ``catalog_partitions`` holds what the catalog has registered. These
jobs compute what a repair, a sync, an add or a drop would change, which
partitions exist, and where the bytes are, without listing storage again.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.months import is_valid_yyyymm
from tabula.functions.storage import (
    anomes_value,
    data_file_partitions,
    file_name,
    is_data_file_name,
    owned_objects,
    parent_dir,
    partition_segment,
)
from tabula.functions.text import strip_trailing_slashes
from tabula.plans.common import POPULATION
from tabula.sources.tables import read_table

_VALID = "regexp_full_match(anomes, '[0-9]{4}(0[1-9]|1[0-2])')"
OWNED_CTE = """
WITH o AS (SELECT DISTINCT * FROM storage_objects),
s AS (SELECT table_name, rtrim(location, '/') AS loc FROM table_specs WHERE rtrim(location, '/') <> ''),
m AS (
  SELECT o.*, s.table_name, s.loc, row_number() OVER (PARTITION BY o.object_key ORDER BY length(s.loc) DESC) AS rn
  FROM o JOIN s ON starts_with(o.object_key, s.loc || '/')
), owned AS (SELECT * EXCLUDE (rn), substr(object_key, length(loc) + 2) AS rest FROM m WHERE rn = 1)
"""
DATA_FILES_CTE = OWNED_CTE + """,
df AS (
  SELECT *, substr(split_part(rest, '/', 1), 8) AS anomes FROM owned
  WHERE len(string_split(rest, '/')) = 2 AND starts_with(split_part(rest, '/', 1), 'anomes=')
    AND NOT starts_with(split_part(rest, '/', 2), '_') AND NOT starts_with(split_part(rest, '/', 2), '.')
    AND NOT contains(split_part(rest, '/', 2), '$folder$')
), data_files AS (SELECT * FROM df WHERE """ + _VALID + """)
"""

LIST_PARTITIONS_SQL = DATA_FILES_CTE + "SELECT DISTINCT table_name, anomes FROM data_files"

TABLE_STORAGE_USAGE_SQL = DATA_FILES_CTE + """
SELECT table_name, anomes, count(DISTINCT object_key) AS n_files, sum(size_bytes) AS total_bytes,
       count(*) FILTER (WHERE storage_class = 'GLACIER') AS n_cold
FROM (SELECT DISTINCT table_name, anomes, object_key, size_bytes, storage_class FROM data_files) GROUP BY 1, 2
"""

INVALID_PARTITION_DIRS_SQL = OWNED_CTE + """
SELECT table_name, substr(seg, 8) AS anomes_value, count(*) AS n_objects, sum(size_bytes) AS total_bytes
FROM (SELECT DISTINCT table_name, object_key, size_bytes, split_part(rest, '/', 1) AS seg FROM owned
      WHERE NOT contains(regexp_extract(object_key, '[^/]*$'), '$folder$'))
WHERE starts_with(seg, 'anomes=') AND NOT regexp_full_match(substr(seg, 8), '[0-9]{4}(0[1-9]|1[0-2])')
GROUP BY 1, 2
"""

STORAGE_ORPHAN_FILES_SQL = """
SELECT DISTINCT object_key, size_bytes, storage_class FROM storage_objects o
WHERE NOT starts_with(regexp_extract(object_key, '[^/]*$'), '_')
  AND NOT starts_with(regexp_extract(object_key, '[^/]*$'), '.')
  AND NOT contains(regexp_extract(object_key, '[^/]*$'), '$folder$')
  AND NOT EXISTS (SELECT 1 FROM catalog_partitions c
                  WHERE c.partition_location = regexp_extract(o.object_key, '^(.*)/[^/]*$', 1))
"""

REGISTERED_CTE = DATA_FILES_CTE + """,
reg AS (SELECT DISTINCT table_name, anomes FROM catalog_partitions),
present AS (SELECT DISTINCT table_name, anomes FROM data_files WHERE table_name IN (SELECT table_name FROM reg))
"""

REPAIR_TABLE_SQL = REGISTERED_CTE + """
SELECT table_name, anomes, 'kept' AS action FROM reg
UNION ALL
SELECT table_name, anomes, 'added' FROM present p
WHERE NOT EXISTS (SELECT 1 FROM reg r WHERE r.table_name = p.table_name AND r.anomes = p.anomes)
"""

CATALOG_SYNC_PARTITIONS_SQL = REGISTERED_CTE + """
SELECT coalesce(r.table_name, p.table_name) AS table_name, coalesce(r.anomes, p.anomes) AS anomes,
       CASE WHEN r.table_name IS NULL THEN 'added' WHEN p.table_name IS NULL THEN 'dropped' ELSE 'kept' END AS action
FROM reg r FULL OUTER JOIN present p ON r.table_name = p.table_name AND r.anomes = p.anomes
"""

ADD_PARTITIONS_SQL = """
WITH s AS (SELECT table_name, rtrim(location, '/') AS loc, unnest(periods) AS anomes FROM table_specs WHERE spec_id = 1001),
reg AS (SELECT DISTINCT c.anomes, c.partition_location FROM catalog_partitions c JOIN s USING (table_name))
SELECT anomes, partition_location, false AS added FROM reg
UNION ALL
SELECT DISTINCT s.anomes, s.loc || '/anomes=' || s.anomes, true FROM s WHERE s.anomes NOT IN (SELECT anomes FROM reg)
"""

DROP_TABLE_SQL = """
SELECT DISTINCT object_key, size_bytes FROM storage_objects
WHERE starts_with(object_key, (SELECT rtrim(location, '/') || '/' FROM table_specs WHERE spec_id = 1001))
"""


def _objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "storage_objects")


def _specs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "table_specs")


def data_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Data files directly under ``location/anomes=V/`` of their owning table, V valid."""
    owned = owned_objects(_objects(spark, sf_dir), _specs(spark, sf_dir))
    return data_file_partitions(owned)


def present_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return data_files(spark, sf_dir).select("table_name", "anomes").distinct()


def registered_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "catalog_partitions").select("table_name", "anomes").distinct()


def list_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition values present in storage for each table location."""
    return present_partitions(spark, sf_dir)


def table_storage_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Data files, bytes and cold-storage files per table and partition (each key once)."""
    files = data_files(spark, sf_dir).select("table_name", "anomes", "object_key", "size_bytes",
                                             "storage_class").distinct()
    return files.groupBy("table_name", "anomes").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.count_if(F.col("storage_class") == "GLACIER").alias("n_cold"),
    )


def invalid_partition_dirs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition directories whose value is not a valid year-month, per table."""
    objs = _objects(spark, sf_dir).where(~file_name(F.col("object_key")).contains("$folder$"))
    owned = owned_objects(objs, _specs(spark, sf_dir)).select("table_name", "object_key", "size_bytes",
                                                              "rest").distinct()
    value = anomes_value(partition_segment(F.col("rest")))
    bad = owned.withColumn("anomes_value", value).where(
        F.col("anomes_value").isNotNull() & ~is_valid_yyyymm(F.col("anomes_value")))
    return bad.groupBy("table_name", "anomes_value").agg(
        F.count(F.lit(1)).alias("n_objects"), F.sum("size_bytes").alias("total_bytes"))


def storage_orphan_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Data files in directories that no registered partition points at."""
    objs = _objects(spark, sf_dir).where(is_data_file_name(file_name(F.col("object_key"))))
    dirs = read_table(spark, sf_dir, "catalog_partitions").select(F.col("partition_location").alias("_dir"))
    orphans = objs.withColumn("_dir", parent_dir(F.col("object_key"))).join(dirs, "_dir", "left_anti")
    return orphans.select("object_key", "size_bytes", "storage_class").distinct()


def _tables_in_catalog(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    reg = registered_partitions(spark, sf_dir)
    present = present_partitions(spark, sf_dir).join(reg.select("table_name").distinct(), "table_name", "left_semi")
    return reg, present


def repair_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a repair does to each catalogued table: add present partitions, keep registered ones."""
    reg, present = _tables_in_catalog(spark, sf_dir)
    added = present.join(reg, ["table_name", "anomes"], "left_anti").withColumn("action", F.lit("added"))
    return reg.withColumn("action", F.lit("kept")).unionByName(added)


def catalog_sync_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a sync does: registered partitions become exactly the present ones."""
    reg, present = _tables_in_catalog(spark, sf_dir)
    j = reg.withColumn("r", F.lit(True)).join(present.withColumn("p", F.lit(True)), ["table_name", "anomes"], "full")
    action = F.when(F.col("r").isNull(), "added").when(F.col("p").isNull(), "dropped").otherwise("kept")
    return j.select("table_name", "anomes", action.alias("action"))


def add_partitions(spark: SparkSession, sf_dir: str, spec_id: int = POPULATION) -> DataFrame:
    """Register the spec's period values for its table without listing storage; registered ones kept."""
    spec = _specs(spark, sf_dir).where(F.col("spec_id") == spec_id).select(
        "table_name", strip_trailing_slashes(F.col("location")).alias("loc"), F.explode("periods").alias("anomes"))
    reg = read_table(spark, sf_dir, "catalog_partitions").join(spec.select("table_name").distinct(), "table_name", "left_semi")
    kept = reg.select("anomes", "partition_location", F.lit(False).alias("added")).distinct()
    new = spec.join(reg.select("anomes"), "anomes", "left_anti").select(
        "anomes", F.concat(F.col("loc"), F.lit("/anomes="), F.col("anomes")).alias("partition_location"),
        F.lit(True).alias("added")).distinct()
    return kept.unionByName(new)


def drop_table(spark: SparkSession, sf_dir: str, spec_id: int = POPULATION) -> DataFrame:
    """Objects a drop of the spec's table deletes: everything under its location, nothing beside it.

    Refuses a root location and a location that contains another table's.
    The target's location is one registry value, so the listing is filtered
    with a literal prefix, which the Parquet reader receives as a pushed filter.
    """
    from tabula.plans.registry import nesting_specs

    specs = _specs(spark, sf_dir).withColumn("_loc", strip_trailing_slashes(F.col("location")))
    target = specs.where(F.col("spec_id") == spec_id).select("_loc").collect()
    if len(target) != 1:
        raise LookupError(f"table spec {spec_id} not found")
    loc = target[0]["_loc"]
    if not urlparse(loc).path.strip("/"):
        raise ValueError(f"refusing to drop spec {spec_id}: {loc!r} is a file-system root")
    if nesting_specs(specs).where(F.col("spec_id") == spec_id).limit(1).count():
        raise ValueError(f"refusing to drop spec {spec_id}: {loc!r} contains another table's location")
    objs = _objects(spark, sf_dir).where(F.col("object_key").startswith(loc + "/"))
    return objs.select("object_key", "size_bytes").distinct()
