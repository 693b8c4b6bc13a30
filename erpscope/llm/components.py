"""Connected components of a link table, computed as Spark joins.

Alternates the "large star" and "small star" steps (Kiveris et al., 2014):
each node's neighbours are re-linked to the smallest node known to it, until
every component is a star around its smallest node. The number of steps grows
with the logarithm of the component size; links never reach the driver, not
even to be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpscope.llm.storage import written


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and order-free checksum, to see when the links stop changing."""
    mixed = F.xxhash64("node", "other").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(mixed)).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, component = smallest node reached.

    ``links`` has two long columns, read by position; direction, repeats and
    self-links do not matter, links with a null end are ignored. No links give
    no rows.
    """
    a, b = links.columns
    edges = links.select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")
    ).filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("other")))
    edges = written(edges.distinct(), "links")
    before = _fingerprint(edges)
    while before[0]:
        # Large star: neighbours above a node move to the smallest node it sees.
        both = edges.union(edges.select("other", "node"))
        # Written, so that the join can split the rows of a node with many neighbours.
        least = written(
            both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least")), "least"
        )
        edges = written(
            both.filter("other > node").join(least.hint("merge"), "node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct(),
            "large-star",
        )
        # Small star: a node and its smaller neighbours move to the smallest of them.
        least = edges.groupBy("node").agg(F.min("other").alias("least"))
        moved = edges.join(least.hint("merge"), "node").select(F.col("other").alias("node"), "least")
        edges = written(
            moved.filter("node <> least").union(least).distinct().withColumnRenamed("least", "other"),
            "small-star",
        )
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    stars = edges.select("node", F.col("other").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
