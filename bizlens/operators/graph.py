"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.session import checkpoint_root


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Every node that the links between ``a`` and ``b`` name, as ``node``,
    with the smallest node that can be reached from it, as ``component``.

    Each turn ties the larger neighbours of a node to its smallest one, then
    the smaller neighbours too, which keeps the components as they are and
    makes them stars after a few turns.  The number of links never grows, and
    a node with very many of them is only aggregated and joined, never
    collected.  Links with a NULL end are ignored; a node that is linked to
    itself alone is a component of its own.
    """
    checkpoint_root(links.sparkSession)
    known = links.dropna(subset=[a, b]).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct().checkpoint()
    nodes = known.select("node").union(known.select("low")).distinct()
    tied, before = known.where("low < node"), None
    while True:
        both = tied.unionByName(tied.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
        larger = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        ends = F.explode(F.array("node", "low")).alias("node")
        tied = larger.join(least, "node").select(ends, F.col("least").alias("low")).where("low < node").distinct().checkpoint()
        now = tied.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first()
        if now == before:
            return nodes.join(tied, "node", "left").select("node", F.coalesce("low", "node").alias("component"))
        before = now
