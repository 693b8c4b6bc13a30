"""Top-k selections with a full, deterministic order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first k rows in ``order`` (ties must be broken by the caller's keys).

    Planned as TakeOrderedAndProject: each task keeps its own k best rows and
    only those k rows per task reach the final merge.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: list[str], k: int, order: list[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first k rows of every group in ``order`` with their 1-based rank.

    A hot group would land in one window task, so each row first competes
    within a salted sub-group: only the k best rows of every (group, salt)
    survive, then the final ranking sees at most k rows per salt. There are
    as many salts as shuffle partitions, so a group holding a third of all
    rows is still spread over every task.
    """
    salts = max(8, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    salted = df.withColumn("_salt", F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % salts)
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = salted.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (
        pre.drop("_salt", "_r1")
        .withColumn(rank_col, F.row_number().over(w2).cast("int"))
        .filter(F.col(rank_col) <= k)
    )
