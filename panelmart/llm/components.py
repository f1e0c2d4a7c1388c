"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.llm.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of an edge.

    ``edges`` holds two LONG columns ``a`` and ``b``. Alternating steps hook every node's
    neighbours to the smallest node it knows, until only stars are left. A node's neighbours
    are never gathered; only their minimum is.
    """
    current = stored(_tidy(edges))
    state = None
    while True:
        both = current.union(current.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        hooked = _tidy(both.where("b > a").join(lowest, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b")))
        # Edges now run from the larger node ``b`` to the smaller ``a``.
        least = hooked.groupBy("b").agg(F.min("a").alias("m")).withColumnRenamed("b", "u")
        joined = hooked.join(least, F.col("b") == F.col("u"))
        current = stored(_tidy(joined.select("a", F.col("m").alias("b")).union(least.select("u", "m"))))
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return current.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
                current.select("a", "a").distinct()
            )
        state = seen


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
