"""The trie of conversation prefixes: what conversations share from their start.

Each distinct sequence of first turns is a node. A prefix is known by its depth
and two running sums of turn digests, so no conversation has to fit into one
task. Sums over subtrees come from parallel tree contraction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpscope.llm.storage import written
from erpscope.llm.tree_contraction import subtree_sums

# Conversation ids that are joined to one string at once.
_IDS = 10_000
# A prefix: its number of turns and the sums of their digests.
_PREFIX = ["depth", "a", "b"]


def _running(rows: DataFrame, order: list[str], values: list[str]) -> DataFrame:
    """Turn ``values`` into running totals within each conversation; ``<value>_all`` is the total.

    ``part`` splits the rows so that each conversation is in ``order`` from part
    to part. Only one row per part and conversation meets in a task.
    """
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(*[F.sum(v).alias(v) for v in values]).select(
        "conv_id", "part",
        *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(v + "_before") for v in values],
        *[F.sum(v).over(whole).alias(v + "_all") for v in values],
    )
    inside = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = {v: F.col(v + "_before") + F.sum(v).over(inside) for v in values}
    return rows.join(parts, ["conv_id", "part"]).withColumns(totals).drop(*[v + "_before" for v in values])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, depth (from 1), n_turns, role, text and part of every turn, from files.

    Turns are ordered by ``turn``, nulls first, ties by role and text. A null
    role or text becomes empty; rows without conv_id are left out.
    """
    empty = F.lit("")
    source = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"),
        F.lit(1).cast("long").alias("depth"),
    )
    order = ["turn", "role", "text"]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = source.repartitionByRange(parts, "conv_id", *order).withColumn("part", F.spark_partition_id())
    placed = _running(written(spread, "ordered-turns"), order, ["depth"])
    return written(
        placed.select("conv_id", "depth", F.col("depth_all").alias("n_turns"), "role", "text", "part"), "numbered-turns"
    )


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn's prefix (depth, a, b), the sums before it, and the words of its text."""
    # The lengths keep role and text apart; the depth makes the order count.
    turn = F.concat_ws(":", "depth", F.length("role"), "role", "text")
    digest = F.md5(turn.cast("binary"))
    number = lambda at: F.conv(F.substring(digest, at, 15), 16, 10).cast("decimal(20,0)")
    trimmed = F.btrim("text", F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")
    marked = turns.select(
        "conv_id", "part", "depth", "n_turns", words.alias("words"),
        number(1).alias("a"), number(17).alias("b"), number(1).alias("own_a"), number(17).alias("own_b"),
    )
    summed = _running(marked, ["depth"], ["a", "b"])
    wide = lambda c: c.cast("decimal(38,0)")
    return written(
        summed.select(
            "conv_id", "depth", "n_turns", "words", wide(F.col("a")).alias("a"), wide(F.col("b")).alias("b"),
            wide(F.col("a") - F.col("own_a")).alias("before_a"), wide(F.col("b") - F.col("own_b")).alias("before_b"),
        ),
        "turn-prefixes",
    )


def _nodes(prefixes: DataFrame, first: int, count: int) -> DataFrame:
    """One row per distinct prefix with its smallest member, and its parent's.

    ``first`` and ``count`` are smallest id and number of all conversations,
    which are the members of the root.
    """
    found = written(
        prefixes.groupBy(*_PREFIX).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
            F.min("before_a").alias("before_a"), F.min("before_b").alias("before_b"),
        ),
        "distinct-prefixes",
    )
    above = found.select(
        F.col("conv_id").alias("above"), (F.col("depth") + 1).alias("depth"),
        F.col("a").alias("before_a"), F.col("b").alias("before_b"),
    )
    joined = found.join(above, ["depth", "before_a", "before_b"], "left").select(
        *_PREFIX, "conv_id", F.when(F.col("depth") == 1, first).otherwise(F.col("above")).alias("parent_conv_id"),
        "n_convs", "words",
    )
    root = prefixes.sparkSession.range(1).selectExpr(
        "0L AS depth", "CAST(0 AS decimal(38,0)) AS a", "CAST(0 AS decimal(38,0)) AS b", f"{first}L AS conv_id",
        "CAST(NULL AS bigint) AS parent_conv_id", f"{count}L AS n_convs", "0L AS words",
    )
    return written(joined.union(root), "trie-nodes")


def _id_digests(ends: DataFrame) -> DataFrame:
    """(depth, a, b, ends_sha256): SHA-256 of the ascending conv_ids of each prefix, joined by commas."""
    start = F.col("conv_id") - F.pmod(F.col("conv_id"), F.lit(_IDS))
    listed = ends.groupBy(*_PREFIX, start.alias("start")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    keys = pa.schema([("depth", pa.int64()), ("a", pa.decimal128(38, 0)), ("b", pa.decimal128(38, 0)),
                      ("ends_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for prefix, own in groupby(rows, key=lambda r: r[:3]):
            total = hashlib.sha256()
            for i, row in enumerate(own):
                total.update((("," if i else "") + row[4]).encode())
            out = [*prefix, total.hexdigest()]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(out, keys)], schema=keys)

    return listed.repartition(*_PREFIX).sortWithinPartitions(*_PREFIX, "start").mapInArrow(
        digest, "depth long, a decimal(38,0), b decimal(38,0), ends_sha256 string"
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations, from the empty one (depth 0) on.

    A node is named by its smallest member (conv_id) and its depth. Columns:
    parent_conv_id (null for the root), n_convs (conversations starting with
    it), n_children, n_leaves (childless nodes in its subtree, itself
    included), saved_tokens (the words that need no second reading: over the
    subtree, n_convs - 1 times the words of a node's last text) and ends_sha256
    (of the conv_ids that end here, ascending, joined by commas).

    ``turns`` has conv_id, turn, role and text, ordered as in
    ``numbered_turns``; repeated rows are turns too. ``conversations`` may name
    further conv_ids, which have no turns. Other columns are ignored. Without
    conversations there are no rows.
    """
    placed = numbered_turns(turns)
    ids = placed.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.filter("conv_id IS NOT NULL").select("conv_id"))
    ids = written(ids.distinct(), "conversation-ids")
    count, first = ids.agg(F.count("*"), F.min("conv_id")).first()
    prefixes = _prefixes(placed)
    if not count:
        first = 0
    nodes = _nodes(prefixes, first, count).filter("n_convs > 0")
    node: Column = F.struct("conv_id", "depth")
    parent = F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")))
    tree = nodes.select(node.alias("node"), parent.alias("parent"), "n_convs", "words")
    kids = tree.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("of")).agg(F.count("*").alias("n_children"))
    tree = written(
        tree.join(kids, F.col("node") == F.col("of"), "left").select(
            "node", "parent", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.when(F.col("of").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        ),
        "trie",
    )
    sums = subtree_sums(tree, ["n_leaves", "saved_tokens"])
    ends = prefixes.filter("depth = n_turns").select(*_PREFIX, "conv_id")
    silent = ids.join(placed.select("conv_id").distinct(), "conv_id", "left_anti")
    zero = F.lit(0).cast("decimal(38,0)")
    ends = ends.union(silent.select(F.lit(0).cast("long"), zero, zero, "conv_id"))
    return (
        nodes.join(_id_digests(ends), _PREFIX, "left").withColumn("node", node)
        .join(tree.select("node", "n_children"), "node").join(sums, "node")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
