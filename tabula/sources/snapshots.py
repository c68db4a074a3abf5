"""Contract snapshots from the two source layouts, mapped onto one schema.

Layout 7 is the older extraction (``ref_month`` as a number, ``customer_id``,
``product``, ``outstanding`` as double, ``status``, ``branch_code``); layout 9 is
the newer one (``anomes`` text, ``client_id``, ``product_code``,
``outstanding_balance`` decimal, ``contract_status``, ``risk_rating``). Rows are
re-sent and corrected, so consumers either keep every row (the population
template) or pick the latest extraction per contract and month.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.functions.months import int_month_text

LAYOUT7 = "layout7"
LAYOUT9 = "layout9"

# Columns of the stacked snapshot rows, in order.
SNAPSHOT_COLUMNS = [
    "contract_id",
    "anomes",
    "customer_id",
    "product",
    "outstanding",
    "days_past_due",
    "contract_status",
    "branch_code",
    "risk_rating",
    "extracted_at",
    "opened_on",
    "source_layout",
]


def layout7_rows(l7: DataFrame) -> DataFrame:
    return l7.select(
        "contract_id",
        int_month_text(F.col("ref_month")).alias("anomes"),
        "customer_id",
        "product",
        F.col("outstanding").cast("double").alias("outstanding"),
        "days_past_due",
        F.col("status").alias("contract_status"),
        "branch_code",
        F.lit(None).cast("string").alias("risk_rating"),
        "extracted_at",
        "opened_on",
        F.lit(LAYOUT7).alias("source_layout"),
    )


def layout9_rows(l9: DataFrame) -> DataFrame:
    return l9.select(
        "contract_id",
        "anomes",
        F.col("client_id").alias("customer_id"),
        F.col("product_code").alias("product"),
        F.col("outstanding_balance").cast("double").alias("outstanding"),
        "days_past_due",
        "contract_status",
        F.lit(None).cast("string").alias("branch_code"),
        "risk_rating",
        "extracted_at",
        "opened_on",
        F.lit(LAYOUT9).alias("source_layout"),
    )


def snapshot_rows(l7: DataFrame, l9: DataFrame, months: tuple[str, str] | None = None) -> DataFrame:
    """Every row of both layouts, once each, tagged with its source layout.

    ``months`` (first and last) limits them to a range, tested on each layout's
    own month column so that both scans can skip the rest.
    """
    if months:
        first, last = months
        l7 = l7.where(F.col("ref_month").between(int(first), int(last)))
        l9 = l9.where(F.col("anomes").between(first, last))
    return layout7_rows(l7).unionByName(layout9_rows(l9))


def latest_snapshot(rows: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per (contract_id, anomes): the greatest ``extracted_at``, layout 9 on a tie.

    An aggregate (``max_by``) rather than a ranking window: it combines map-side,
    so a contract-month re-sent many times never lands whole in one task.
    ``columns`` limits the carried payload to what the caller needs; the
    payload is a struct inside the aggregate, where the optimizer cannot prune
    unused fields, so naming them keeps the scans narrow.
    """
    keep = set(columns) if columns is not None else None
    payload = [c for c in rows.columns if c not in ("contract_id", "anomes")
               and (keep is None or c in keep or c in ("extracted_at", "source_layout"))]
    order = F.struct(
        F.col("extracted_at"),
        (F.col("source_layout") == LAYOUT9).cast("int"),
    )
    picked = rows.groupBy("contract_id", "anomes").agg(
        F.max_by(F.struct(*payload), order).alias("_s")
    )
    return picked.select("contract_id", "anomes", *[F.col(f"_s.{c}").alias(c) for c in payload])


def population_rows(l7: DataFrame, l9: DataFrame, periods: Iterable[str]) -> DataFrame:
    """Population of the given months: every row of both layouts, nothing deduplicated.

    The same rows the stored population template yields, period by period, but
    as one scan per layout with the month filter pushed to the reader.
    """
    months = sorted(set(periods))
    p9 = l9.where(F.col("anomes").isin(months)).select(
        "contract_id",
        F.col("client_id").alias("customer_id"),
        F.col("product_code").alias("product"),
        F.col("outstanding_balance").cast("double").alias("outstanding"),
        "days_past_due",
        "anomes",
    )
    p7 = l7.where(F.col("ref_month").isin([int(m) for m in months])).select(
        "contract_id",
        "customer_id",
        "product",
        F.col("outstanding").cast("double").alias("outstanding"),
        "days_past_due",
        int_month_text(F.col("ref_month")).alias("anomes"),
    )
    return p9.unionByName(p7)
