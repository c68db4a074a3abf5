"""Periods: the unit of loading. A period is a mapping of template parameters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.months import in_months, yyyymm


def normalize_periods(periods: Iterable[Any], key: str = "anomes") -> list[dict[str, str]]:
    """Periods as mappings of text values.

    A scalar ``202501`` means ``{"anomes": "202501"}``. Empty values are refused
    (they would read back as null partitions), and so is a repeated period
    (it would load twice but report once).
    """
    out: list[dict[str, str]] = []
    seen = set()
    for p in periods:
        m = {k: str(v) for k, v in p.items()} if isinstance(p, Mapping) else {key: str(p)}
        if not m or any(v == "" for v in m.values()):
            raise ValueError(f"empty period value in {m!r}")
        ident = tuple(sorted(m.items()))
        if ident in seen:
            raise ValueError(f"repeated period {m!r}")
        seen.add(ident)
        out.append(m)
    return out


def query_id(table_name: str, period: Mapping[str, str]) -> str:
    """``table/k=v[/k=v]``, or the table name for an unpartitioned load."""
    if not period:
        return table_name
    return table_name + "/" + "/".join(f"{k}={v}" for k, v in period.items())


def bind_period(spark: SparkSession, template: str, period: Mapping[str, str],
                params: Mapping[str, Any] | None = None) -> DataFrame:
    """Run a SQL template for one period.

    Values are bound as named parameters (``:anomes``), never spliced into the
    text, so a value with quotes cannot change the query. The returned frame is
    analysed (so a broken template fails here) but not executed.
    """
    args = {**(params or {}), **period}
    return spark.sql(template, args=args)


def last_months(reference: str, n: int) -> list[str]:
    """``n`` months ending at ``reference`` inclusive, oldest first."""
    y, m = int(reference[:4]), int(reference[4:])
    idx = y * 12 + m - 1
    return [f"{(i // 12):04d}{(i % 12) + 1:02d}" for i in range(idx - n + 1, idx + 1)]


def restrict_to_months(df: DataFrame, date_col: str, months: Iterable[str]) -> DataFrame:
    """Rows whose date falls in one of the months, tagged with ``anomes``.

    The month test is a set of date ranges, which the Parquet reader can use
    for row-group skipping; ``anomes`` is then derived from the date.
    """
    months = list(months)
    return df.where(in_months(F.col(date_col), months)).withColumn("anomes", yyyymm(F.col(date_col)))
