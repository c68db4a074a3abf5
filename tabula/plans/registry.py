"""Checks over the table registry: writer rules, dependencies, build order, declared columns."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.months import YYYYMM_PATTERN
from tabula.functions.text import strip_trailing_slashes
from tabula.session import shared_root
from tabula.sources.tables import read_table

VALIDATE_TABLE_SPECS_SQL = """
WITH s AS (SELECT *, rtrim(location, '/') AS loc FROM table_specs),
r AS (
  SELECT spec_id, table_name, list_sort(list_filter([
    CASE WHEN file_format NOT IN ('parquet', 'csv', 'json') THEN 'bad_format' END,
    CASE WHEN compression IS NOT NULL AND compression NOT IN ('snappy', 'gzip', 'bzip2') THEN 'bad_compression' END,
    CASE WHEN write_mode NOT IN ('overwrite', 'append') THEN 'bad_mode' END,
    CASE WHEN len(partition_cols) > 0 AND (partition_types IS NULL OR trim(partition_types) = '') THEN 'untyped_partitions' END,
    CASE WHEN file_format = 'parquet' AND compression = 'bzip2' THEN 'parquet_bzip2' END,
    CASE WHEN len(periods) <> len(list_distinct(periods)) THEN 'repeated_period' END,
    CASE WHEN len(list_filter(periods, lambda p: p IS NULL OR NOT regexp_full_match(p, '[0-9]{4}(0[1-9]|1[0-2])'))) > 0
         THEN 'bad_period' END,
    CASE WHEN EXISTS (SELECT 1 FROM s o WHERE o.spec_id <> s.spec_id AND starts_with(o.loc, s.loc || '/'))
         THEN 'nested_location' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM s
)
SELECT spec_id, table_name, len(reasons) = 0 AS valid, reasons FROM r
"""

SPEC_DEPENDENCY_CHECK_SQL = """
WITH d AS (SELECT DISTINCT spec_id, unnest(depends_on) AS dependency FROM table_specs),
p AS (SELECT table_id, count(*) AS n FROM table_specs GROUP BY 1)
SELECT d.spec_id, d.dependency, p.n IS NOT NULL AS resolved, coalesce(p.n, 0) AS n_providers
FROM d LEFT JOIN p ON p.table_id = d.dependency
"""

UPSTREAM_GATE_SQL = """
WITH b AS (SELECT DISTINCT * FROM build_status),
runs AS (SELECT table_name, run_id, max(run_started_at) AS started,
                bool_or(coalesce(lower(trim(state)) = 'fail', false)) AS failed FROM b GROUP BY 1, 2),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY started DESC, run_id DESC) rn
                          FROM runs) WHERE rn = 1),
down AS (SELECT DISTINCT spec_id, table_name, unnest(depends_on) AS dep FROM table_specs WHERE len(depends_on) > 0),
fails AS (
  SELECT d.spec_id, list_sort(list_distinct(list(u.table_name))) AS f
  FROM down d JOIN table_specs u ON u.table_id = d.dep JOIN latest l ON l.table_name = u.table_name AND l.failed
  GROUP BY 1
)
SELECT s.spec_id, s.table_name, coalesce(len(f.f), 0) > 0 AS blocked, coalesce(f.f, []::VARCHAR[]) AS failed_upstreams
FROM table_specs s LEFT JOIN fails f USING (spec_id) WHERE len(s.depends_on) > 0
"""


SPEC_BUILD_ORDER_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT spec_id AS a, unnest(depends_on) AS dep FROM table_specs),
e AS (SELECT DISTINCT d.a, t.spec_id AS b FROM d JOIN table_specs t ON t.table_id = d.dep),
dm AS (SELECT DISTINCT a FROM d WHERE dep NOT IN (SELECT table_id FROM table_specs)),
n AS (SELECT count(*) AS n FROM table_specs),
paths(a, b, len) AS (
  SELECT a, b, 1 FROM e
  UNION
  SELECT p.a, e.b, p.len + 1 FROM paths p JOIN e ON e.a = p.b, n WHERE p.len <= n.n
),
missing AS (SELECT a FROM dm UNION SELECT p.a FROM paths p JOIN dm ON dm.a = p.b),
oncycle AS (SELECT DISTINCT a FROM paths WHERE a = b),
cyclic AS (SELECT a FROM oncycle UNION SELECT p.a FROM paths p JOIN oncycle c ON c.a = p.b),
st AS (SELECT spec_id, table_name,
              CASE WHEN spec_id IN (SELECT a FROM missing) THEN 'missing'
                   WHEN spec_id IN (SELECT a FROM cyclic) THEN 'cycle' ELSE 'ok' END AS status FROM table_specs)
SELECT st.spec_id, st.table_name,
       CASE WHEN st.status = 'ok' THEN CAST(coalesce((SELECT max(len) FROM paths p WHERE p.a = st.spec_id), 0) AS INT) END
         AS level,
       st.status
FROM st
"""


def spec_dependency_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each declared dependency of each spec, resolved against the registry's table ids."""
    specs = read_table(spark, sf_dir, "table_specs")
    deps = specs.select("spec_id", F.explode(F.array_distinct("depends_on")).alias("dependency"))
    providers = specs.groupBy(F.col("table_id").alias("dependency")).agg(F.count(F.lit(1)).alias("n"))
    return deps.join(providers, "dependency", "left").select(
        "spec_id", "dependency", F.col("n").isNotNull().alias("resolved"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_providers"))


def _cut(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iterated frame with a reliable checkpoint in the shared folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def build_levels(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Peel a dependency graph level by level.

    ``edges`` has a row (``a``, ``b``) for each provider ``b`` that ``a`` needs,
    with a null ``b`` where nothing provides it. Every round drops the edges
    whose provider waits for nothing any more. Returns the level (``a``,
    ``level``) of everything that has dependencies, and the edges that never
    go: those of specs on or behind a cycle or a missing provider. Work grows
    with the edges left, rounds with the depth of the graph.
    """
    left, rounds = _cut(edges.distinct()), []
    n = left.count()
    while True:
        waiting = left.select("a").distinct()
        rounds.append(waiting)
        left = _cut(left.where("b is null").unionByName(left.join(waiting.withColumnRenamed("a", "b"), "b", "left_semi")))
        m = left.count()
        if m == n:
            # A spec's level is the number of rounds it waited.
            return reduce(DataFrame.unionByName, rounds).groupBy("a").agg(F.count(F.lit(1)).alias("level")), left
        n = m


def _behind_missing(stuck: DataFrame) -> DataFrame:
    """Specs (``a``) among the stuck edges that need a missing provider, directly or through others."""
    found = _cut(stuck.where("b is null").select("a").distinct())
    n = found.count()
    while n:
        more = stuck.join(found.withColumnRenamed("a", "b"), "b", "left_semi").select("a")
        found = _cut(found.unionByName(more).distinct())
        m = found.count()
        if m == n:
            break
        n = m
    return found


def spec_build_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build levels from declared dependencies; specs on or behind a cycle or a missing table flagged.

    Specs whose dependencies are all placed are placed next, so a spec's level
    is one above its highest dependency. What can never be placed needs a
    missing table or else a cycle. Each round is checkpointed in the shared
    folder so that the lineage stays short.
    """
    specs = read_table(spark, sf_dir, "table_specs").select("spec_id", "table_name", "table_id", "depends_on")
    deps = specs.select(F.col("spec_id").alias("a"), F.explode(F.array_distinct("depends_on")).alias("dep"))
    providers = specs.select(F.col("table_id").alias("dep"), F.col("spec_id").alias("b"))
    levels, stuck = build_levels(deps.join(providers, "dep", "left").select("a", "b"))
    missing = _behind_missing(stuck)
    status = F.when(F.col("_m"), "missing").when(F.col("_s"), "cycle").otherwise("ok")
    return (
        specs.withColumnRenamed("spec_id", "a")
        .join(missing.withColumn("_m", F.lit(True)), "a", "left")
        .join(stuck.select("a").distinct().withColumn("_s", F.lit(True)), "a", "left")
        .join(levels, "a", "left")
        .withColumn("status", status)
        .select(F.col("a").alias("spec_id"), "table_name",
                F.when(F.col("status") == "ok", F.coalesce("level", F.lit(0))).cast("int").alias("level"), "status")
    )


def _valid_type(type_text: str | None) -> bool:
    """Whether a cast accepts the text as a type; a column list such as ``a int`` is none."""
    try:
        F.lit(None).cast(type_text or "")
        return True
    except ParseException:
        return False


def column_specs_lint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Problems in declared column lists: repeated names, unknown types, undeclared partition columns.

    Type strings are checked by Spark's own parser: the registry's distinct
    ones are read once and the verdicts joined back to the rows.
    """
    cols = read_table(spark, sf_dir, "column_specs").dropDuplicates(["spec_id", "ordinal"])
    specs = read_table(spark, sf_dir, "table_specs")

    lname = F.lower(F.trim("column_name"))
    dup = cols.groupBy("spec_id", lname.alias("column_name")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "spec_id", "column_name", F.lit("duplicate_name").alias("problem"))

    types = [r[0] for r in cols.select("column_type").distinct().collect()]
    verdict = spark.createDataFrame([(t, _valid_type(t)) for t in types], "column_type string, ok boolean")
    unknown = cols.join(verdict, "column_type").where(~F.col("ok")).select(
        "spec_id", "column_name", F.lit("unknown_type").alias("problem"))

    declared_specs = cols.select("spec_id").distinct()
    parts = specs.join(declared_specs, "spec_id", "left_semi").select(
        "spec_id", F.explode(F.array_distinct("partition_cols")).alias("column_name"))
    declared_parts = cols.where(F.col("is_partition")).select("spec_id", "column_name")
    undeclared = parts.join(declared_parts, ["spec_id", "column_name"], "left_anti").withColumn(
        "problem", F.lit("undeclared_partition"))
    return dup.unionByName(unknown).unionByName(undeclared).distinct()
