"""Streaming reports over order headers and order lines.

Each job keeps its result current as rows arrive, in any order and
batching, and resumes from its checkpoint after a stop. The final DataFrame
(read after all available input is processed) equals the batch report over
the whole table.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erpscope import schemas
from erpscope.functions.dates import month_key
from erpscope.functions.numbers import double_ratio, pct_half_up, ratio_half_up
from erpscope.operators.joins import broadcast_table
from erpscope.sources.tables import Tables, read_table, table_path
from erpscope.streaming.io import (
    SMALL_STATE_PARTITIONS, job_dir, latest_snapshot, read_stream, run_append_files, run_snapshot,
)


def _orders_stream(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    return read_stream(spark, path, schemas.SALES_ORDERS, max_files)


def monthly_order_volume_stream(
    spark: SparkSession, orders_path: str, work: str, max_files: int | None = None
) -> DataFrame:
    """Monthly distinct orders and late share, maintained by two stateful streams.

    Rows and late rows per month are a plain streaming aggregate (state: one
    row per month). Distinct orders per month come from a streaming
    deduplication of (month, order_id) followed by a count; no watermark is
    set, so rows for old months are never dropped.
    """
    src = _orders_stream(spark, orders_path, max_files).select(
        month_key(F.col("order_date")).alias("order_month"), "order_id", "late_delivery_risk"
    )
    rows = src.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("late_delivery_risk") == 1, 1).otherwise(0)).alias("late"),
    )
    distinct = src.dropDuplicates(["order_month", "order_id"]).groupBy("order_month").agg(
        F.count(F.lit(1)).alias("total_orders")
    )
    run_snapshot(rows, os.path.join(work, "rows"), os.path.join(work, "ckpt-rows"), SMALL_STATE_PARTITIONS)
    run_snapshot(distinct, os.path.join(work, "orders"), os.path.join(work, "ckpt-orders"))
    a = latest_snapshot(spark, os.path.join(work, "rows"),
                        T.StructType.fromDDL("order_month string, rows bigint, late bigint"))
    b = latest_snapshot(spark, os.path.join(work, "orders"),
                        T.StructType.fromDDL("order_month string, total_orders bigint"))
    return (
        a.join(b, a["order_month"].eqNullSafe(b["order_month"]), "left")
        .select(
            a["order_month"],
            F.coalesce(b["total_orders"], F.lit(0)).alias("total_orders"),
            pct_half_up(F.col("late"), F.col("rows")).alias("late_delivery_pct"),
        )
        .orderBy(F.asc_nulls_last("order_month"))
    )


def stream_monthly_order_volume(spark: SparkSession, source: str) -> DataFrame:
    """Monthly order counts and late rates kept current from a stream of order headers."""
    path = table_path(source, "sales_orders")
    return monthly_order_volume_stream(spark, path, job_dir(spark, "monthly_order_volume", path))


def late_rate_by_mode_stream(
    spark: SparkSession, orders_path: str, work: str, max_files: int | None = None
) -> DataFrame:
    """Per-mode late rate and delay from one stateful aggregate (one row per mode)."""
    real = F.col("days_for_shipping_real").cast("bigint")
    sched = F.col("days_for_shipment_scheduled").cast("bigint")
    agg = _orders_stream(spark, orders_path, max_files).groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("late_delivery_risk").alias("late_orders"),
        F.sum(real - sched).alias("delay_sum"),
        F.count(real - sched).alias("delay_n"),
    )
    run_snapshot(agg, os.path.join(work, "out"), os.path.join(work, "ckpt"), SMALL_STATE_PARTITIONS)
    snap = latest_snapshot(
        spark, os.path.join(work, "out"),
        T.StructType.fromDDL("shipping_mode string, total_orders bigint, late_orders bigint, "
                             "delay_sum bigint, delay_n bigint"),
    )
    return snap.select(
        "shipping_mode",
        "total_orders",
        "late_orders",
        pct_half_up(F.col("late_orders"), F.col("total_orders")).alias("late_delivery_pct"),
        ratio_half_up(F.col("delay_sum"), F.col("delay_n")).alias("avg_delay_days"),
    ).orderBy(F.desc_nulls_first("late_delivery_pct"), F.asc_nulls_last("shipping_mode"))


def stream_late_rate_by_mode(spark: SparkSession, source: str) -> DataFrame:
    """Per-mode late-delivery rate kept current from a stream of order headers."""
    path = table_path(source, "sales_orders")
    return late_rate_by_mode_stream(spark, path, job_dir(spark, "late_rate_by_mode", path))


def kpi_summary_stream(
    spark: SparkSession, source: str, items_path: str, work: str, max_files: int | None = None
) -> DataFrame:
    """Headline measures of the default scope, kept current as order lines arrive.

    Lines are enriched with their order, customer and product (stream-static
    left joins against the tables in ``source``). Additive measures are kept
    by a stateful aggregate keyed by order day, whether the time is exactly
    midnight and whether market and mode are known (one row per key); the
    distinct orders and customers by a streaming deduplication written to an
    exactly-once file sink. The default date scope ends at midnight of the
    latest order day, which is only known at read time, so the final read
    applies it to these keyed partial results.
    """
    orders = read_table(spark, source, "sales_orders")
    customers = read_table(spark, source, "customers").select(F.col("customer_id").alias("_cid"))
    t = Tables(spark, source)
    products = broadcast_table(t, "products", t.products.select("product_id"))
    # The static side is joined by every micro-batch: keep it computed once
    # (memory and local disk) for the run instead of re-joining per batch.
    order_cust = (
        orders.select("order_id", "customer_id", "order_date", "market", "shipping_mode",
                      "late_delivery_risk", "days_for_shipping_real", "days_for_shipment_scheduled")
        .join(customers, F.col("customer_id") == F.col("_cid"), "left")
        .drop("_cid")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    lines = read_stream(spark, items_path, schemas.ORDER_ITEMS, max_files).select(
        "order_id", "product_id", "sales", "benefit_per_order"
    )
    enriched = (
        lines.join(order_cust, "order_id", "left")
        .join(products, "product_id", "left")
        .withColumn("day", F.to_date("order_date"))
        .withColumn("at_midnight", F.col("order_date") == F.col("day").cast("timestamp_ntz"))
        .withColumn("known", F.col("market").isNotNull() & F.col("shipping_mode").isNotNull())
    )
    keys = ["day", "at_midnight", "known"]
    additive = enriched.groupBy(*keys).agg(
        F.sum("sales").alias("sales"),
        F.sum("benefit_per_order").alias("profit"),
        F.sum(F.col("late_delivery_risk").cast("bigint")).alias("late_sum"),
        F.count("late_delivery_risk").alias("late_n"),
        F.sum(F.col("days_for_shipping_real").cast("bigint")).alias("real_sum"),
        F.count("days_for_shipping_real").alias("real_n"),
        F.sum(F.col("days_for_shipment_scheduled").cast("bigint")).alias("sched_sum"),
        F.count("days_for_shipment_scheduled").alias("sched_n"),
    )
    ids = enriched.filter(F.col("known") & F.col("day").isNotNull()).select(
        "order_id", "customer_id", *keys
    ).dropDuplicates(["order_id", "customer_id", *keys])
    try:
        run_snapshot(additive, os.path.join(work, "additive"), os.path.join(work, "ckpt-additive"),
                     SMALL_STATE_PARTITIONS)
        run_append_files(ids, os.path.join(work, "ids"), os.path.join(work, "ckpt-ids"))
    finally:
        order_cust.unpersist()
    add = latest_snapshot(spark, os.path.join(work, "additive"))
    idt = spark.read.parquet(os.path.join(work, "ids"))
    last_day = add.filter(F.col("day").isNotNull()).agg(F.max("day").alias("_last"))
    keep = (F.col("day") < F.col("_last")) | ((F.col("day") == F.col("_last")) & F.col("at_midnight"))
    sums = (
        add.filter(F.col("known") & F.col("day").isNotNull())
        .crossJoin(F.broadcast(last_day)).filter(keep)
        .agg(*[F.sum(c).alias(c) for c in ["sales", "profit", "late_sum", "late_n", "real_sum",
                                           "real_n", "sched_sum", "sched_n"]])
    )
    counts = idt.crossJoin(F.broadcast(last_day)).filter(keep).agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("customer_id").alias("customers")
    )
    actual = double_ratio(F.col("real_sum"), F.col("real_n"))
    scheduled = double_ratio(F.col("sched_sum"), F.col("sched_n"))
    return sums.crossJoin(counts).select(
        F.coalesce(F.col("sales"), F.lit(0)).cast("double").alias("revenue"),
        "orders",
        "customers",
        F.coalesce(F.col("profit"), F.lit(0)).cast("double").alias("profit"),
        double_ratio(F.col("late_sum").cast("double") * F.lit(100.0), F.col("late_n")).alias("late_pct"),
        actual.alias("avg_actual_days"),
        scheduled.alias("avg_scheduled_days"),
        (actual - scheduled).alias("gap_days"),
    )


def stream_kpi_summary(spark: SparkSession, source: str) -> DataFrame:
    """Headline measures kept current as order lines arrive as a stream."""
    path = table_path(source, "order_items")
    return kpi_summary_stream(spark, source, path, job_dir(spark, "kpi_summary", path, source))
