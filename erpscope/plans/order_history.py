"""The history that weekly extracts leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpscope.functions.text import is_null_marker
from erpscope.plans.extract_jobs import good_lines
from erpscope.sources.tables import as_tables


def status_history_of(orders: DataFrame, good: DataFrame) -> DataFrame:
    """See ``order_status_history``; ``good`` are extract lines that passed the quarantine."""
    status = F.when(~is_null_marker(F.col("order_status")), F.trim("order_status")).alias("order_status")
    # The loaded status counts only if all rows of the order agree.
    start = (
        orders.select("order_id", status).groupBy("order_id")
        .agg(F.min("order_status").alias("order_status"), F.max("order_status").alias("other"))
        .filter("order_status = other")
        .select("order_id", F.lit(None).cast("timestamp_ntz").alias("at"), "order_status")
    )
    sent = (
        good.select("order_id", F.col("extracted_at").alias("at"), "landing_seq", status).filter("order_status IS NOT NULL")
        .groupBy("order_id", "at").agg(F.max(F.struct("landing_seq", "order_status")).alias("newest"))
        .select("order_id", "at", "newest.order_status")
    )
    # An order has one observation per extract at most.
    in_time = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("at"))
    changed = ~F.col("order_status").eqNullSafe(F.lag("order_status").over(in_time))
    versions = start.union(sent).filter("order_id IS NOT NULL").withColumn("changed", changed).filter("changed")
    return versions.select(
        "order_id", F.row_number().over(in_time).alias("version"), "order_status",
        F.col("at").alias("valid_from"), F.lead("at").over(in_time).alias("valid_to"),
    )


def order_status_history(spark: SparkSession, source) -> DataFrame:
    """Every status an order has had, and from which extract to which it held."""
    t = as_tables(spark, source)
    return status_history_of(t.sales_orders, good_lines(t.raw_supply_lines))
