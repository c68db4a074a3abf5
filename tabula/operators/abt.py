"""Analytical base table: a spine of entity-months with feature datasets joined on.

Rules: a feature dataset must have unique keys (the build refuses it
otherwise, because a duplicate would multiply spine rows); feature columns are
prefixed with the dataset name; unmatched features stay null; features join on
the same period as the spine, so later months cannot leak in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Feature:
    """A feature dataset, its join keys (as named on the spine) and the columns it contributes."""

    name: str
    frame: DataFrame
    keys: tuple[str, ...]
    columns: tuple[str, ...]


def key_profile(df: DataFrame, keys: Sequence[str], dataset: str) -> DataFrame:
    """One row: rows, distinct keys, keys carried by more than one row, and whether to refuse."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.lit(dataset).alias("dataset"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("_n") > 1).alias("n_dup_keys"),
    ).withColumn("refused", F.col("n_dup_keys") > 0)



def left_join_spreading_null_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join in which rows with a null key are dealt over all partitions.

    A null key never matches, yet in a plain left join all such rows hash to
    one partition; a frequent null (an anonymous customer) would make that one
    task hold a large share of the spine. A further join key, a hash of the
    row where a key is null and 0 elsewhere, spreads them within one join.
    """
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    spread = F.when(has_null, F.xxhash64(*left.columns)).otherwise(F.lit(0))
    return (left.withColumn("_spread", spread).join(right.withColumn("_spread", F.lit(0).cast("bigint")), [*keys, "_spread"], "left")
            .select(*left.columns, *[c for c in right.columns if c not in keys]))


def refuse_any_duplicate_keys(features: Sequence[Feature]) -> None:
    """Raise naming the feature datasets that carry a key on more than one row (one Spark job)."""
    if not features:
        return
    probes = [
        f.frame.groupBy(*f.keys).count().where("count > 1").limit(1).select(F.lit(f.name).alias("dataset"))
        for f in features
    ]
    bad = sorted({r[0] for r in reduce(DataFrame.unionByName, probes).collect()})
    if bad:
        raise ValueError(f"feature datasets with duplicate keys: {', '.join(bad)}")


def build_abt_frame(spine: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Spine with every feature's columns (prefixed) joined on; one output row per spine row."""
    refuse_any_duplicate_keys(features)
    out = spine
    for f in features:
        renamed = f.frame.select(*f.keys, *[F.col(c).alias(f"{f.name}_{c}") for c in f.columns])
        out = left_join_spreading_null_keys(out, renamed, f.keys)
    return out


def gate(statuses: Mapping[str, str]) -> list[str]:
    """Failed upstream tables (sorted); the downstream build proceeds only when empty."""
    return sorted(t for t, s in statuses.items() if (s or "").strip().lower() == "fail")
