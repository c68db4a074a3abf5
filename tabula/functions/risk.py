"""Credit-risk vocabulary as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days-past-due buckets, in order.
DPD_BUCKETS = ["0", "1-30", "31-60", "61-90", "90+", "unknown"]


def dpd_bucket(dpd: Column) -> Column:
    """Bucket of days past due: 0, 1-30, 31-60, 61-90, 90+, or unknown for null."""
    return (
        F.when(dpd.isNull(), "unknown")
        .when(dpd <= 0, "0")
        .when(dpd <= 30, "1-30")
        .when(dpd <= 60, "31-60")
        .when(dpd <= 90, "61-90")
        .otherwise("90+")
    )


def normalized_state(col: Column) -> Column:
    """Build-log state trimmed and lower case; a null state means the run was stopped."""
    return F.coalesce(F.lower(F.trim(col)), F.lit("stopped"))


def is_fail(col: Column) -> Column:
    """True only for a ``fail`` state (any case or padding); null is not a failure."""
    return F.coalesce(F.lower(F.trim(col)) == "fail", F.lit(False))
