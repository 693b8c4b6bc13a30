"""Totals of all subtrees of a forest, by parallel tree contraction.

Each round first rakes: leaves add what they have gathered to their parents and
leave the tree. It then compresses: in chains of nodes with a single child,
nodes of which no two are neighbours leave the tree, and their child moves up.
So the number of rounds grows with the logarithm of the tree's size, however
deep it is. Finally the compressed nodes return in reverse order; each one's
total is what it had gathered plus the total of its child.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpscope.llm.storage import written


def _added(values: list[str], more: str) -> dict[str, Column]:
    """Each value plus the column of the same name with ``more`` in front, null being nothing."""
    return {v: F.col(v) + F.coalesce(F.col(more + v), F.lit(0)) for v in values}


def _sums(rows: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Sums of ``values`` and the number of rows (``_n``) for each ``key``, as column ``_to``."""
    return rows.groupBy(F.col(key).alias("_to")).agg(
        F.count("*").alias("_n"), *[F.sum(v).alias("_" + v) for v in values]
    )


def _rake(live: DataFrame, values: list[str]) -> tuple[DataFrame, DataFrame]:
    """(leaves, other nodes with what their leaves gathered). Both have ``kids``, the children left."""
    kids = live.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("_of")).agg(F.count("*").alias("kids"))
    known = written(live.join(kids, F.col("node") == F.col("_of"), "left").drop("_of"), "tree-nodes")
    leaves = known.filter("kids IS NULL")
    given = _sums(leaves, "parent", values)
    rest = known.filter("kids IS NOT NULL").join(given, F.col("node") == F.col("_to"), "left")
    left = F.col("kids") - F.coalesce("_n", F.lit(0))
    return leaves, written(rest.withColumns(_added(values, "_") | {"kids": left}).select(*known.columns), "raked-tree")


def _compress(live: DataFrame, values: list[str], turn: int) -> tuple[DataFrame, DataFrame]:
    """(nodes taken out, each with its ``child``; the remaining nodes)."""
    # Chain nodes toss a coin; heads leave, unless the parent shows heads too.
    heads = (F.col("kids") == 1) & F.col("parent").isNotNull() & (F.xxhash64("node", F.lit(turn)) % 2 == 0)
    above = live.filter(heads).select(F.col("node").alias("_above"))
    out = written(
        live.filter(heads).join(above, F.col("parent") == F.col("_above"), "left_anti")
        .select(F.col("node").alias("_out"), F.col("parent").alias("_up"), *[F.col(v).alias("_" + v) for v in values]),
        "chain-nodes",
    )
    gone = live.join(out, F.col("parent") == F.col("_out"))
    taken = written(
        gone.select(F.col("_out").alias("node"), F.col("node").alias("child"), *[F.col("_" + v).alias(v) for v in values]),
        "compressed-nodes",
    )
    given = out.groupBy(F.col("_up").alias("_to")).agg(*[F.sum("_" + v).alias("_" + v) for v in values])
    rest = (
        live.join(out.select("_out"), F.col("node") == F.col("_out"), "left_anti")
        .join(out.select("_out", "_up"), F.col("parent") == F.col("_out"), "left")
        .withColumn("parent", F.coalesce("_up", "parent")).drop("_out", "_up")
        .join(given, F.col("node") == F.col("_to"), "left").withColumns(_added(values, "_"))
    )
    return taken, rest.select("node", "parent", *values)


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """(node, *values): each value summed over the node and all below it.

    ``tree`` has ``node`` (unique, of any type that joins), ``parent`` (null
    for roots, else another node) and the number columns ``values`` without
    nulls. Other columns are ignored; an empty tree gives no rows.
    """
    live = tree.select("node", "parent", *values)
    done: list[DataFrame] = []
    removed: list[DataFrame] = []
    turn = 0
    while True:
        leaves, live = _rake(live, values)
        done.append(leaves.select("node", *values))
        if live.isEmpty():
            break
        taken, live = _compress(live, values, turn)
        if not taken.isEmpty():
            removed.append(taken)
            done.append(None)  # its totals follow below
        turn += 1
    totals = None
    for found in reversed(done):
        if found is None:
            taken = removed.pop()
            below = totals.select(F.col("node").alias("_of"), *[F.col(v).alias("_" + v) for v in values])
            found = taken.join(below, F.col("child") == F.col("_of")).withColumns(_added(values, "_"))
            found = written(found.select("node", *values), "subtree-totals")
        totals = found if totals is None else totals.union(found)
    return totals
