"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: columns ``node`` and ``root``.

    ``links`` has columns ``a`` and ``b``. Each round a node takes the smallest
    root among its neighbours and then its root's own root, so chains halve;
    rounds end when no root changes. Every round is written to the shared
    folder. An empty table of links gives an empty result.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("root"))
    roots = stored(roots, "roots")
    while True:
        seen = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        near = roots.join(seen, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        up = roots.select(F.col("node").alias("root"), F.col("root").alias("up"))
        step = stored(near.join(up, "root", "left").select(
            "node", "old", F.least("root", F.coalesce("up", "root")).alias("root")), "roots")
        roots = step.select("node", "root")
        if step.where("root <> old").isEmpty():
            return roots
