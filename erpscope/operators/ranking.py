"""Global ranking with running totals, without a single-task window.

A window with an ORDER BY but no PARTITION BY sends every row to one task.
Here rows are range-partitioned on the ranking order, each partition ranks
and sums its own rows, and a small table of per-partition counts and totals
(one row per partition) supplies the offsets. The partition tag is frozen by
a reliable checkpoint so a recomputed task cannot land rows elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpscope.session import checkpoint_dir


def rank_with_running_sum(
    df: DataFrame,
    value_col: str,
    order: list[Column],
    rank_col: str = "rank_no",
    running_col: str = "running_sum",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based rank in ``order`` and the running sum of ``value_col``.

    ``order`` must be a total order (end it with a unique key); the running
    sum covers rows 1..rank, like a ROWS frame. Also adds ``_n`` (row count)
    and ``_total`` (sum of ``value_col``) for share computations.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n_parts, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    stats = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_pn"), F.sum(value_col).alias("_ps")
    )
    # At most one row per partition: a single-task window is bounded here.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = stats.select(
        "_part",
        F.coalesce(F.sum("_pn").over(before), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_ps").over(before), F.lit(0)).alias("_off_s"),
        F.sum("_pn").over(everything).alias("_n"),
        F.sum("_ps").over(everything).alias("_total"),
    )
    local = Window.partitionBy("_part").orderBy(*order)
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.col("_off_n") + F.row_number().over(local))
        .withColumn(running_col, F.col("_off_s") + F.sum(value_col).over(running))
        .drop("_part", "_off_n", "_off_s")
    )


def rank_rows(
    df: DataFrame, order: list[Column], rank_col: str = "rank_no", partitions: int | None = None
) -> DataFrame:
    """Add a 1-based rank in ``order`` (a total order) without a single-task window."""
    ranked = rank_with_running_sum(
        df.withColumn("_one", F.lit(1)), "_one", order, rank_col, "_cum", partitions
    )
    return ranked.drop("_one", "_cum", "_n", "_total")
