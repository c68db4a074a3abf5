"""The analytical base table: population spine with payment, web and borrower features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.functions.months import in_months, yyyymm
from tabula.operators.abt import Feature, build_abt_frame, gate
from tabula.operators.build import build_from_frame, replace_partitions
from tabula.operators.build import read_table as read_built
from tabula.plans.common import ABT, STANDARD_PERIODS, in_parallel, sandboxed_spec
from tabula.plans.population import population_spec, run_population_build
from tabula.plans.tables import build_borrower_profile, build_payments_monthly, build_web_monthly
from tabula.operators.ranges import in_ranges
from tabula.session import new_sandbox
from tabula.sources.snapshots import latest_snapshot, snapshot_rows
from tabula.sources.tables import read_table
from tabula.spec import TableSpec

# Tables whose loads make a month of the ABT stale, and the ABT itself, as the build log names them.
ABT_TABLE = "risk_v3_abt"
ABT_UPSTREAMS = ["risk_v3_population", "risk_v3_payments_monthly", "risk_v3_web_monthly", "risk_v3_borrower_profile"]
NUMERIC_FEATURES = ["outstanding", "days_past_due", "payments_monthly_n_installments", "payments_monthly_paid", "web_monthly_n_events",
                    "borrower_profile_monthly_income"]

ABT_COLUMNS = [
    "contract_id", "anomes", "customer_id", "product", "outstanding", "days_past_due",
    "payments_monthly_n_installments", "payments_monthly_paid", "web_monthly_n_events",
    "borrower_profile_home_state", "borrower_profile_monthly_income", "borrower_profile_employer_sector",
]

BUILD_ABT_SQL = """
WITH snap AS (
  SELECT contract_id, CAST(ref_month AS VARCHAR) AS anomes, customer_id, product, CAST(outstanding AS DOUBLE) AS outstanding,
         days_past_due, extracted_at, 0 AS lrank FROM contract_layout7 WHERE ref_month IN (202411, 202412, 202501)
  UNION ALL
  SELECT contract_id, anomes, client_id, product_code, CAST(outstanding_balance AS DOUBLE), days_past_due, extracted_at, 1
  FROM contract_layout9 WHERE anomes IN ('202411', '202412', '202501')
), spine AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY contract_id, anomes ORDER BY extracted_at DESC, lrank DESC) rn
                 FROM snap) WHERE rn = 1
), pay AS (
  SELECT contract_id, strftime(due_date, '%Y%m') AS anomes, count(*) AS n_installments, sum(amount_paid) AS paid
  FROM installment_payments WHERE strftime(due_date, '%Y%m') IN ('202411', '202412', '202501') GROUP BY 1, 2
), web AS (
  SELECT customer_id, strftime(event_ts, '%Y%m') AS anomes, count(*) AS n FROM web_events
  WHERE customer_id IS NOT NULL AND strftime(event_ts, '%Y%m') IN ('202411', '202412', '202501') GROUP BY 1, 2
)
SELECT s.contract_id, s.anomes, s.customer_id, s.product, s.outstanding, s.days_past_due,
       pay.n_installments AS payments_monthly_n_installments, pay.paid AS payments_monthly_paid,
       web.n AS web_monthly_n_events, b.home_state AS borrower_profile_home_state,
       b.monthly_income AS borrower_profile_monthly_income, b.employer_sector AS borrower_profile_employer_sector
FROM spine s
LEFT JOIN pay ON pay.contract_id = s.contract_id AND pay.anomes = s.anomes
LEFT JOIN web ON web.customer_id = s.customer_id AND web.anomes = s.anomes
LEFT JOIN borrowers b ON b.customer_id = s.customer_id
"""

ABT_FEATURE_NULLS_SQL = f"""
WITH abt AS ({BUILD_ABT_SQL})
SELECT anomes, column_name, count(*) AS n_rows, count(*) FILTER (WHERE is_null) AS n_null FROM (
  SELECT anomes, unnest(['customer_id', 'product', 'outstanding', 'days_past_due', 'payments_monthly_n_installments',
                         'payments_monthly_paid', 'web_monthly_n_events', 'borrower_profile_home_state',
                         'borrower_profile_monthly_income', 'borrower_profile_employer_sector']) AS column_name,
         unnest([customer_id IS NULL, product IS NULL, outstanding IS NULL, days_past_due IS NULL,
                 payments_monthly_n_installments IS NULL, payments_monthly_paid IS NULL, web_monthly_n_events IS NULL,
                 borrower_profile_home_state IS NULL, borrower_profile_monthly_income IS NULL,
                 borrower_profile_employer_sector IS NULL]) AS is_null
  FROM abt
) GROUP BY 1, 2
"""

ABT_FEATURE_DRIFT_SQL = f"""
WITH abt AS ({BUILD_ABT_SQL}), v AS (
  SELECT anomes, column_name, value FROM (
    SELECT anomes, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in NUMERIC_FEATURES)} FROM abt
  ) UNPIVOT (value FOR column_name IN ({', '.join(NUMERIC_FEATURES)}))
), months AS (SELECT unnest(['202412', '202501']) AS anomes, unnest(['202411', '202412']) AS earlier),
pairs AS (SELECT * FROM months, (SELECT unnest({NUMERIC_FEATURES}) AS column_name)),
sizes AS (
  SELECT p.*, (SELECT count(*) FROM v WHERE v.anomes = p.anomes AND v.column_name = p.column_name) AS n,
         (SELECT count(*) FROM v WHERE v.anomes = p.earlier AND v.column_name = p.column_name) AS m FROM pairs p
), steps AS (
  SELECT s.anomes, s.column_name, v.value, count(*) FILTER (WHERE v.anomes = s.anomes) / any_value(s.n) AS f,
         count(*) FILTER (WHERE v.anomes = s.earlier) / any_value(s.m) AS g
  FROM sizes s JOIN v ON v.column_name = s.column_name AND v.anomes IN (s.anomes, s.earlier) WHERE s.n > 0 AND s.m > 0 GROUP BY 1, 2, 3
), running AS (SELECT *, abs(sum(f) OVER w - sum(g) OVER w) AS d FROM steps WINDOW w AS (PARTITION BY anomes, column_name ORDER BY value))
SELECT s.anomes, s.column_name, s.n AS n_values, max(r.d) AS drift
FROM sizes s LEFT JOIN running r ON r.anomes = s.anomes AND r.column_name = s.column_name GROUP BY 1, 2, 3
"""


def build_abt(spark: SparkSession, sf_dir: str, periods=STANDARD_PERIODS) -> DataFrame:
    """Build the upstream tables, gate on their states, then build and write the ABT.

    Returns the ABT read back (empty when an upstream build failed: nothing is
    written then).
    """
    periods = list(periods)
    sandbox = new_sandbox(spark, "abt")
    def population():
        spec = population_spec(spark, sf_dir, sandbox)
        return spec, run_population_build(spark, sf_dir, spec, periods)

    (_, pop), (pay_spec, pay), (web_spec, web), (bor_spec, bor) = in_parallel([
        population,
        lambda: build_payments_monthly(spark, sf_dir, sandbox, periods),
        lambda: build_web_monthly(spark, sf_dir, sandbox, periods),
        lambda: build_borrower_profile(spark, sf_dir, sandbox),
    ])
    blocked = gate({r.table_name: r.state for r in (pop, pay, web, bor)})
    abt_spec = sandboxed_spec(spark, sf_dir, ABT, sandbox, declared=False, column_comments={})
    if blocked:
        return spark.createDataFrame([], ", ".join(
            f"{c} {t}" for c, t in _abt_types().items()))

    rows = snapshot_rows(read_table(spark, sf_dir, "contract_layout7"), read_table(spark, sf_dir, "contract_layout9"),
                         (min(periods), max(periods)))
    attributes = ("customer_id", "product", "outstanding", "days_past_due")
    spine = latest_snapshot(rows.where(F.col("anomes").isin(periods)), attributes).select("contract_id", "anomes", *attributes)
    web_counts = (
        read_built(spark, web_spec).where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "anomes").agg(F.count(F.lit(1)).alias("n_events"))
    )
    features = [
        Feature("payments_monthly", read_built(spark, pay_spec), ("contract_id", "anomes"), ("n_installments", "paid")),
        Feature("web_monthly", web_counts, ("customer_id", "anomes"), ("n_events",)),
        Feature("borrower_profile", read_built(spark, bor_spec), ("customer_id",),
                ("home_state", "monthly_income", "employer_sector")),
    ]
    abt = build_abt_frame(spine, features).select(*ABT_COLUMNS)
    # The columns are declared from the built frame, so the table is created before the load.
    data_cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in abt.schema.fields if f.name != "anomes")
    spec = abt_spec.with_(columns=data_cols)
    result = build_from_frame(spark, spec, abt, periods)
    if result.state != "success":
        raise RuntimeError(f"ABT build failed: {result.report.collect()}")
    return read_built(spark, spec).select(*ABT_COLUMNS)


def _abt_types() -> dict[str, str]:
    return {
        "contract_id": "bigint", "anomes": "string", "customer_id": "bigint", "product": "string",
        "outstanding": "double", "days_past_due": "int", "payments_monthly_n_installments": "bigint",
        "payments_monthly_paid": "double", "web_monthly_n_events": "bigint",
        "borrower_profile_home_state": "string", "borrower_profile_monthly_income": "double",
        "borrower_profile_employer_sector": "string",
    }


def feature_nulls(abt: DataFrame, id_cols=("contract_id", "anomes")) -> DataFrame:
    """Rows and nulls per period and column: one aggregate pass, then a small unpivot."""
    cols = [c for c in abt.columns if c not in id_cols]
    agg = abt.groupBy("anomes").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    stacked = agg.unpivot(["anomes", "_rows"], cols, "column_name", "n_null")
    return stacked.select("anomes", "column_name", F.col("_rows").alias("n_rows"), "n_null")


def abt_feature_nulls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality profile of the ABT: rows and nulls per feature column and period."""
    return feature_nulls(build_abt(spark, sf_dir))


def abt_frame(sources: Mapping[str, DataFrame], periods: Sequence[str] = STANDARD_PERIODS) -> DataFrame:
    """The ABT of some months straight from the source tables, without building its upstream tables."""
    months = sorted(periods)
    rows = snapshot_rows(sources["contract_layout7"], sources["contract_layout9"], (months[0], months[-1])).where(F.col("anomes").isin(months))
    attributes = ("customer_id", "product", "outstanding", "days_past_due")
    spine = latest_snapshot(rows, attributes).select("contract_id", "anomes", *attributes)

    def monthly(table: str, day: str, key: str, *figures) -> DataFrame:
        dated = sources[table].where(in_months(F.col(day), months) & F.col(key).isNotNull())
        return dated.groupBy(key, yyyymm(F.col(day)).alias("anomes")).agg(*figures)

    n = F.count(F.lit(1))
    payments = monthly("installment_payments", "due_date", "contract_id", n.alias("n_installments"), F.sum("amount_paid").alias("paid"))
    return build_abt_frame(spine, [
        Feature("payments_monthly", payments, ("contract_id", "anomes"), ("n_installments", "paid")),
        Feature("web_monthly", monthly("web_events", "event_ts", "customer_id", n.alias("n_events")), ("customer_id", "anomes"), ("n_events",)),
        Feature("borrower_profile", sources["borrowers"], ("customer_id",), ("home_state", "monthly_income", "employer_sector")),
    ]).select(*ABT_COLUMNS)


def stale_periods(build_status: DataFrame, periods: Sequence[str], table: str = ABT_TABLE,
                  upstreams: Sequence[str] = tuple(ABT_UPSTREAMS)) -> list[str]:
    """Months that ``table`` never loaded, or of which an upstream was loaded after it.

    Only successful loads count; one without a month counts for every month.
    """
    loads = build_status.where(F.lower(F.trim("state")).isin("success", "ok") & F.col("finished_at").isNotNull())

    def last(names: Sequence[str], month: str):
        own = F.col("table_name").isin(list(names)) & (F.col("anomes").isNull() | (F.col("anomes") == month))
        return F.max(F.when(own, F.col("finished_at")))

    found = loads.agg(*[last(names, m).alias(f"{kind}{m}") for m in periods for kind, names in (("own", [table]), ("up", upstreams))]).first()
    return [m for m in periods if found[f"own{m}"] is None or (found[f"up{m}"] is not None and found[f"up{m}"] > found[f"own{m}"])]


def refresh_abt(spark: SparkSession, spec: TableSpec, sources: Mapping[str, DataFrame], build_status: DataFrame,
                periods: Sequence[str] = STANDARD_PERIODS) -> DataFrame:
    """Rebuild the stale months of a registered ABT from the current sources; all other files stay as they are.

    The report has a row per month: ``success`` with its rows, or ``skipped``.
    """
    stale = stale_periods(build_status, periods)
    report = replace_partitions(spark, spec, abt_frame(sources, stale), stale) if stale else replace_partitions(spark, spec, None, [])
    skipped = [(spec.table_name, f"{spec.table_name}/anomes={m}", "skipped", None, None) for m in periods if m not in stale]
    return report.unionByName(spark.createDataFrame(skipped, report.schema))


def feature_drift(table: DataFrame, months: Sequence[str], features: Sequence[str] = tuple(NUMERIC_FEATURES)) -> DataFrame:
    """Greatest distance between the distributions of each feature in every month and the one before it.

    Equal values are counted first. The shares below each value then come from
    running counts over ranges of values, to which the totals of the ranges
    before are added, so no month or feature passes through one task.
    """
    counts = [f"n{i}" for i in range(len(months))]
    values = (table.where(F.col("anomes").isin(list(months))).select("anomes", *[F.col(c).cast("double").alias(c) for c in features])
              .unpivot(["anomes"], list(features), "column_name", "value").where("value IS NOT NULL")
              .groupBy("column_name", "value").agg(*[F.count_if(F.col("anomes") == m).alias(n) for n, m in zip(counts, months)]))
    placed = in_ranges(values, "column_name", "value")
    until = (Window.unboundedPreceding, Window.currentRow)
    totals = placed.groupBy("column_name", "_range").agg(*[F.sum(n).alias(n) for n in counts])
    by_feature = Window.partitionBy("column_name")
    before = totals.select("column_name", "_range", *[F.sum(n).over(by_feature).alias(f"all_{n}") for n in counts],
                           *[(F.sum(n).over(by_feature.orderBy("_range").rowsBetween(*until)) - F.col(n)).alias(f"before_{n}") for n in counts])
    inside = Window.partitionBy("column_name", "_range").orderBy("value").rowsBetween(*until)
    shares = placed.select("column_name", "_range", *[F.sum(n).over(inside).alias(n) for n in counts]).join(
        F.broadcast(before), ["column_name", "_range"])  # a row per range and feature

    def share(n: str):
        return F.try_divide(F.col(n) + F.col(f"before_{n}"), F.col(f"all_{n}"))

    found = shares.groupBy("column_name").agg(
        *[F.first(f"all_{n}").alias(n) for n in counts], *[F.max(F.abs(share(b) - share(a))).alias(f"drift_{b}") for a, b in zip(counts, counts[1:])])
    spark = table.sparkSession
    every = spark.createDataFrame([(f,) for f in features], "column_name string").join(found, "column_name", "left")
    return reduce(DataFrame.unionByName, [
        every.select(F.lit(m).alias("anomes"), "column_name", F.coalesce(n, F.lit(0)).alias("n_values"), F.col(f"drift_{n}").alias("drift"))
        for m, n in zip(months[1:], counts[1:])])


def abt_feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drift of every numeric ABT feature from each standard month to the next."""
    return feature_drift(build_abt(spark, sf_dir), sorted(STANDARD_PERIODS))
