"""Order-grain business reports over the typed tables.

Semantics follow the declared tables: inner joins, every matching row
combination counted (repeated rows multiply), NULL keys form their own
group, sums exact in decimal, figures rounded half away from zero.

Scale notes. Order lines are the largest table. Where a report needs only
per-order totals, lines are first aggregated per order_id (one shuffle of the
lines, on a key with at most a handful of lines), and only those per-order rows
meet orders and customers. Sums and counts of the per-order rows reproduce the
sums over every joined combination, because each order row combines with all
lines of its order. The fixed product catalogue is broadcast after a size
check; everything else is left to AQE, which converts small sides to
broadcasts and splits skewed join partitions (the walk-in customer) at run
time. Every grouped aggregate is partial before its shuffle, so a hot key
costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from erpscope.functions.bands import band_no
from erpscope.functions.dates import month_key
from erpscope.functions.numbers import (
    double_ratio, mean_double, mean_half_up, pct_half_up, ratio_half_up,
)
from erpscope.functions.text import full_name
from erpscope.operators.joins import broadcast_table
from erpscope.operators.topk import top_k, top_k_per_group
from erpscope.sources.tables import Tables, as_tables

MONEY = DecimalType(22, 2)
# Order statuses that are closed for follow-up.
CLOSED_STATUSES = ["CANCELED", "SUSPECTED_FRAUD"]


def _products(t: Tables, *cols: str) -> DataFrame:
    return broadcast_table(t, "products", t.products.select("product_id", *cols))


def _money(c: Column) -> Column:
    return c.cast(MONEY)


def order_line_totals(items: DataFrame) -> DataFrame:
    """Per order_id (null one group): lines, units, sales, totals, profit.

    Sums are exact decimals and null when every value is null; the
    ``sales_n``/``rate_sum``/``rate_n`` columns let callers form exact means
    after joining.
    """
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("units"),
        F.sum("sales").alias("sales_sum"),
        F.count("sales").alias("sales_n"),
        F.sum("order_item_total").alias("total_sum"),
        F.sum("benefit_per_order").alias("profit_sum"),
        F.sum("discount_rate").alias("rate_sum"),
        F.count("discount_rate").alias("rate_n"),
    )


def _open_late(orders: DataFrame) -> DataFrame:
    """Orders at risk of late delivery that are not cancelled or fraud."""
    return orders.filter(
        (F.col("late_delivery_risk") == 1) & ~F.col("order_status").isin(CLOSED_STATUSES)
    )


def _numbered(items: DataFrame) -> DataFrame:
    """Lines that belong to an order."""
    return items.filter(F.col("order_id").isNotNull())


def mean_order_value(items: DataFrame) -> DataFrame:
    """One row: sum and count of per-order sales sums over all lines.

    Lines without order_id form one group. They are summed apart, so that the
    other lines are filtered and grouped just as in the report that joins
    ``order_line_totals(_numbered(items))``, and Spark reads and shuffles them
    once for both. The mean order value is ``value_sum / value_n``; callers
    compare ``x * value_n > value_sum`` to decide "above the mean" exactly.
    """
    numbered = order_line_totals(_numbered(items)).select("sales_sum")
    rest = items.filter(F.col("order_id").isNull()).agg(F.sum("sales").alias("sales_sum"))
    return numbered.union(rest).agg(
        F.sum("sales_sum").alias("value_sum"),
        F.count("sales_sum").cast("decimal(20,0)").alias("value_n"),
    )


# ---------------------------------------------------------------- reports


def top_categories_by_revenue(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """The n product categories with the highest revenue.

    Categories are grouped by name as stored, so two category ids sharing a
    name merge. Columns: orders (distinct), units, revenue, revenue per line.
    """
    t = as_tables(spark, source)
    lines = t.order_items.select("order_id", "product_id", "quantity", "sales")
    joined = lines.join(_products(t, "category_name"), "product_id")
    g = joined.groupBy("category_name").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").alias("total_units_sold"),
        F.sum("sales").alias("revenue"),
        mean_half_up(F.col("sales"), 2, scale=2).alias("avg_revenue_per_line"),
    )
    ranked = top_k(g, n, [F.desc_nulls_first("revenue"), F.asc_nulls_last("category_name")])
    return ranked.select(
        "category_name",
        "total_orders",
        "total_units_sold",
        _money(F.round("revenue", 2)).alias("total_revenue"),
        "avg_revenue_per_line",
    )


def _delay_days() -> Column:
    real = F.col("days_for_shipping_real").cast("bigint")
    sched = F.col("days_for_shipment_scheduled").cast("bigint")
    return real - sched


def late_rate_by_shipping_mode(spark: SparkSession, source) -> DataFrame:
    """Late-delivery rate and mean delay per shipping mode, one count per order row."""
    t = as_tables(spark, source)
    g = t.sales_orders.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("late_delivery_risk").alias("late_orders"),
        mean_half_up(_delay_days()).alias("avg_delay_days"),
    )
    return g.select(
        "shipping_mode",
        "total_orders",
        "late_orders",
        pct_half_up(F.col("late_orders"), F.col("total_orders")).alias("late_delivery_pct"),
        "avg_delay_days",
    ).orderBy(F.desc_nulls_first("late_delivery_pct"), F.asc_nulls_last("shipping_mode"))


def top_customers_by_spend(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """The n customers with the highest lifetime spend.

    Sales are summed per customer id before customers are read, so an account
    with very many orders is one row when it meets its names. A customer row
    that stands there several times counts its sales as often.
    """
    t = as_tables(spark, source)
    per_order = order_line_totals(t.order_items)
    orders = t.sales_orders.select("order_id", "customer_id")
    spent = orders.join(per_order, "order_id").groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("sales_sum").alias("spend"),
        F.sum("sales_n").alias("lines_n"),
    )
    cust = t.customers.groupBy("customer_id", "fname", "lname", "segment", "country").agg(
        F.count(F.lit(1)).alias("copies")
    )
    g = spent.join(cust, "customer_id").withColumns(
        {"spend": F.col("spend") * F.col("copies"), "lines_n": F.col("lines_n") * F.col("copies")}
    )
    g = g.select(
        "customer_id",
        full_name(F.col("fname"), F.col("lname")).alias("customer_name"),
        "segment",
        "country",
        "total_orders",
        "spend",
        ratio_half_up(F.col("spend"), F.col("lines_n"), 2, 2, 0).alias("avg_order_value"),
    )
    ranked = top_k(
        g,
        n,
        [F.desc_nulls_first("spend"), F.asc_nulls_last("customer_id"),
         F.asc_nulls_last("customer_name"), F.asc_nulls_last("segment"),
         F.asc_nulls_last("country")],
    )
    return ranked.select(
        "customer_id", "customer_name", "segment", "country", "total_orders",
        _money(F.round("spend", 2)).alias("lifetime_spend"), "avg_order_value",
    )


def monthly_order_volume(spark: SparkSession, source) -> DataFrame:
    """Distinct orders and late share per calendar month (yyyy-MM) of the order date.

    Months without orders do not appear; rows without a date form one group.
    """
    t = as_tables(spark, source)
    o = t.sales_orders.select(
        month_key(F.col("order_date")).alias("order_month"), "order_id", "late_delivery_risk"
    )
    g = o.groupBy("order_month").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(F.col("late_delivery_risk") == 1, 1).otherwise(0)).alias("_late"),
    )
    return g.select(
        "order_month",
        "total_orders",
        pct_half_up(F.col("_late"), F.col("_rows")).alias("late_delivery_pct"),
    ).orderBy(F.asc_nulls_last("order_month"))


def profit_by_market(spark: SparkSession, source) -> DataFrame:
    """Revenue, profit and margin per market."""
    t = as_tables(spark, source)
    per_order = order_line_totals(t.order_items)
    joined = t.sales_orders.select("order_id", "market").join(per_order, "order_id")
    g = joined.groupBy("market").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("sales_sum").alias("rev"),
        F.sum("profit_sum").alias("prof"),
    )
    return g.select(
        "market",
        "total_orders",
        _money(F.round("rev", 2)).alias("total_revenue"),
        _money(F.round("prof", 2)).alias("total_profit"),
        F.round(F.col("prof").cast(DecimalType(24, 2)) * F.lit(100)
                / F.col("rev").cast(DecimalType(24, 2)), 2).cast("double")
        .alias("profit_margin_pct"),
    ).orderBy(F.desc_nulls_first("total_profit"), F.asc_nulls_last("market"))


def customer_segment_analysis(spark: SparkSession, source) -> DataFrame:
    """Customers, orders, revenue, revenue per customer and mean discount per segment."""
    t = as_tables(spark, source)
    per_order = order_line_totals(t.order_items)
    joined = (
        t.sales_orders.select("order_id", "customer_id")
        .join(t.customers.select("customer_id", "segment"), "customer_id")
        .join(per_order, "order_id")
    )
    g = joined.groupBy("segment").agg(
        F.count_distinct("customer_id").alias("total_customers"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("sales_sum").alias("rev"),
        F.sum("rate_sum").alias("rate_sum"),
        F.sum("rate_n").alias("rate_n"),
    )
    return g.select(
        "segment",
        "total_customers",
        "total_orders",
        _money(F.round("rev", 2)).alias("total_revenue"),
        ratio_half_up(F.col("rev"), F.col("total_customers"), 2, 2, 0).alias("revenue_per_customer"),
        ratio_half_up(F.col("rate_sum") * F.lit(100), F.col("rate_n"), 2, 4, 0).alias("avg_discount_pct"),
    ).orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_last("segment"))


def best_selling_products(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """The n products (by name, category and department) with the most units sold."""
    t = as_tables(spark, source)
    lines = t.order_items.select("product_id", "quantity", "sales", "discount_rate")
    joined = lines.join(_products(t, "product_name", "category_name", "department_name"), "product_id")
    keys = ["product_name", "category_name", "department_name"]
    g = joined.groupBy(*keys).agg(
        F.sum("quantity").alias("total_units_sold"),
        F.sum("sales").alias("rev"),
        ratio_half_up(F.sum("discount_rate") * F.lit(100), F.count("discount_rate"), 2, 4, 0)
        .alias("avg_discount_pct"),
    )
    ranked = top_k(g, n, [F.desc_nulls_first("total_units_sold")] + [F.asc_nulls_last(k) for k in keys])
    return ranked.select(
        *keys, "total_units_sold", _money(F.round("rev", 2)).alias("total_revenue"), "avg_discount_pct"
    )


def order_status_distribution(spark: SparkSession, source) -> DataFrame:
    """Rows per order status and their share of all rows."""
    t = as_tables(spark, source)
    g = t.sales_orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("total_orders"))
    total = g.agg(F.sum("total_orders").alias("_all"))
    return (
        g.crossJoin(F.broadcast(total))
        .select(
            "order_status",
            "total_orders",
            pct_half_up(F.col("total_orders"), F.col("_all")).alias("pct_of_total"),
        )
        .orderBy(F.desc("total_orders"), F.asc_nulls_last("order_status"))
    )


def delivery_by_region(spark: SparkSession, source, n: int = 15) -> DataFrame:
    """The n order regions with the highest late-delivery rate and their transit days."""
    t = as_tables(spark, source)
    g = t.sales_orders.groupBy("order_region").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("late_delivery_risk").alias("_late"),
        mean_half_up(F.col("days_for_shipping_real")).alias("avg_actual_days"),
        mean_half_up(F.col("days_for_shipment_scheduled")).alias("avg_scheduled_days"),
        mean_half_up(_delay_days()).alias("avg_delay_days"),
    )
    g = g.withColumn("_rate", F.col("_late").cast(DecimalType(18, 0)) / F.col("total_orders").cast(DecimalType(18, 0)))
    ranked = top_k(g, n, [F.desc_nulls_first("_rate"), F.asc_nulls_last("order_region")])
    return ranked.select(
        "order_region",
        "total_orders",
        pct_half_up(F.col("_late"), F.col("total_orders")).alias("late_delivery_pct"),
        "avg_actual_days",
        "avg_scheduled_days",
        "avg_delay_days",
    )


def high_value_late_orders(spark: SparkSession, source, n: int = 20) -> DataFrame:
    """The n most valuable open late-risk orders whose value exceeds the mean order value.

    The mean is over all lines, unfiltered: per order_id sales sums averaged.
    It is kept as an exact (sum, count) pair so the comparison is exact.
    """
    t = as_tables(spark, source)
    per_order = order_line_totals(_numbered(t.order_items))
    orders = _open_late(t.sales_orders).select(
        "order_id", "customer_id", "order_date", "shipping_mode", "order_region",
        "days_for_shipping_real", "days_for_shipment_scheduled", "delivery_status",
    )
    cust = t.customers.select(
        "customer_id", full_name(F.col("fname"), F.col("lname")).alias("customer_name"), "segment"
    )
    keys = ["order_id", "customer_name", "segment", "order_date", "shipping_mode", "order_region",
            "days_for_shipping_real", "days_for_shipment_scheduled", "delivery_status"]
    g = (
        orders.join(cust, "customer_id")
        .join(per_order.select("order_id", "sales_sum"), "order_id")
        .groupBy(*keys)
        .agg(F.round(F.sum("sales_sum"), 2).cast(MONEY).alias("order_value"))
    )
    threshold = F.broadcast(mean_order_value(t.order_items))
    above = g.crossJoin(threshold).filter(
        F.col("order_value").cast(DecimalType(22, 2)) * F.col("value_n").cast(DecimalType(15, 0))
        > F.col("value_sum")
    )
    ranked = top_k(above, n, [F.desc_nulls_first("order_value")] + [F.asc_nulls_last(k) for k in keys])
    return ranked.select(
        "order_id", "customer_name", "segment", "order_date", "shipping_mode", "order_region",
        "order_value", "days_for_shipping_real", "days_for_shipment_scheduled", "delivery_status",
    )


# ------------------------------------------------------ order-level extras


def order_totals(spark: SparkSession, source) -> DataFrame:
    """Value, units, lines and profit of every order (lines without order left out)."""
    t = as_tables(spark, source)
    per_order = order_line_totals(t.order_items).filter(F.col("order_id").isNotNull())
    return per_order.select(
        "order_id",
        "n_lines",
        F.col("units").cast("bigint").alias("units"),
        _money(F.col("sales_sum")).alias("order_value"),
        _money(F.col("total_sum")).alias("order_total"),
        _money(F.col("profit_sum")).alias("profit"),
    )


def monthly_market_revenue(spark: SparkSession, source) -> DataFrame:
    """Orders, revenue and profit per calendar month and market."""
    t = as_tables(spark, source)
    per_order = order_line_totals(t.order_items)
    joined = t.sales_orders.select(
        "order_id", month_key(F.col("order_date")).alias("order_month"), "market"
    ).join(per_order, "order_id")
    g = joined.groupBy("order_month", "market").agg(
        F.count_distinct("order_id").alias("orders"),
        _money(F.sum("sales_sum")).alias("revenue"),
        _money(F.sum("profit_sum")).alias("profit"),
    )
    return g.orderBy(F.asc_nulls_last("order_month"), F.asc_nulls_last("market"))


def monthly_late_rate_by_mode(spark: SparkSession, source) -> DataFrame:
    """Late-delivery rate per calendar month and shipping mode, each order row counted."""
    t = as_tables(spark, source)
    g = (
        t.sales_orders.select(
            month_key(F.col("order_date")).alias("order_month"), "shipping_mode", "late_delivery_risk"
        )
        .groupBy("order_month", "shipping_mode")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count(F.when(F.col("late_delivery_risk") == 1, 1)).alias("late_orders"),
        )
    )
    return g.withColumn(
        "late_delivery_pct", pct_half_up(F.col("late_orders"), F.col("total_orders"))
    ).orderBy(F.asc_nulls_last("order_month"), F.asc_nulls_last("shipping_mode"))


def late_open_orders_worklist(spark: SparkSession, source) -> DataFrame:
    """Every open order at risk of late delivery with its value and line count."""
    t = as_tables(spark, source)
    return _worklist(t, order_line_totals(t.order_items))


def _worklist(t: Tables, per_order: DataFrame) -> DataFrame:
    o = _open_late(t.sales_orders).select(
        "order_id", "order_status", "shipping_mode", "market", "order_date"
    )
    return (
        o.join(per_order, "order_id")
        .groupBy("order_id", "order_status", "shipping_mode", "market")
        .agg(
            F.min("order_date").alias("order_date"),
            F.sum("n_lines").alias("n_lines"),
            _money(F.sum("sales_sum")).alias("order_value"),
        )
    )


def high_value_late_orders_by_market(spark: SparkSession, source, n: int = 20) -> DataFrame:
    """Per market, the n most valuable open late-risk orders above the mean order value."""
    t = as_tables(spark, source)
    per_order = order_line_totals(_numbered(t.order_items))
    work = _worklist(t, per_order)
    threshold = F.broadcast(mean_order_value(t.order_items))
    above = (
        work.withColumn("order_value", F.round("order_value", 2).cast(MONEY))
        .crossJoin(threshold)
        .filter(
            F.col("order_value") * F.col("value_n").cast(DecimalType(15, 0)) > F.col("value_sum")
        )
        .select("market", "order_id", "order_value")
    )
    ranked = top_k_per_group(
        above, ["market"], n, [F.desc_nulls_first("order_value"), F.asc_nulls_last("order_id")],
        rank_col="rank_in_market",
    )
    return ranked.select("market", "order_id", "order_value", "rank_in_market")


def category_revenue_share(spark: SparkSession, source) -> DataFrame:
    """Revenue of every category and its share of all revenue."""
    t = as_tables(spark, source)
    g = (
        t.order_items.select("product_id", "sales")
        .join(_products(t, "category_name"), "product_id")
        .groupBy("category_name")
        .agg(F.sum("sales").alias("revenue"))
    )
    total = g.agg(F.sum("revenue").alias("_all"))
    return g.crossJoin(F.broadcast(total)).select(
        "category_name",
        _money(F.col("revenue")).alias("revenue"),
        ratio_half_up(F.col("revenue") * F.lit(100), F.col("_all"), 2, 2, 2).alias("share_pct"),
    ).orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("category_name"))


def customer_lifetime_summary(spark: SparkSession, source) -> DataFrame:
    """Per ordering customer: orders, lines, revenue, profit, first and last order time."""
    t = as_tables(spark, source)
    per_order = order_line_totals(t.order_items)
    o = t.sales_orders.select("order_id", "customer_id", "order_date").filter(
        F.col("customer_id").isNotNull()
    )
    return (
        o.join(per_order, "order_id")
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("n_lines").alias("n_lines"),
            _money(F.sum("sales_sum")).alias("revenue"),
            _money(F.sum("profit_sum")).alias("profit"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def discount_band_by_category(spark: SparkSession, source) -> DataFrame:
    """Lines, revenue and mean profit ratio per category and discount band."""
    t = as_tables(spark, source)
    lines = t.order_items.select("product_id", "discount_rate", "sales", "profit_ratio")
    banded = (
        lines.join(_products(t, "category_name"), "product_id")
        .withColumn("band_no", band_no(F.col("discount_rate")))
        .filter(F.col("band_no").isNotNull())
    )
    return (
        banded.groupBy("category_name", "band_no")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            _money(F.sum("sales")).alias("revenue"),
            mean_double(F.col("profit_ratio"), 4).alias("avg_profit_ratio"),
        )
        .orderBy(F.asc_nulls_last("category_name"), "band_no")
    )


def region_mode_delivery(spark: SparkSession, source) -> DataFrame:
    """Late rate and mean delay per order region and shipping mode."""
    t = as_tables(spark, source)
    g = t.sales_orders.groupBy("order_region", "shipping_mode").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("late_delivery_risk").alias("_late"),
        mean_half_up(_delay_days()).alias("avg_delay_days"),
    )
    return g.select(
        "order_region",
        "shipping_mode",
        "total_orders",
        pct_half_up(F.col("_late"), F.col("total_orders")).alias("late_delivery_pct"),
        "avg_delay_days",
    ).orderBy(F.asc_nulls_last("order_region"), F.asc_nulls_last("shipping_mode"))


def loss_lines(spark: SparkSession, source) -> DataFrame:
    """Every loss-making line with its product, order status and market.

    The loss filter runs on the line scan before any join; products are
    broadcast, orders joined on order_id (left: unmatched lines kept).
    """
    t = as_tables(spark, source)
    lines = t.order_items.filter(F.col("benefit_per_order") < 0).select(
        "order_item_id", "order_id", "product_id", "sales", "discount_rate",
        "benefit_per_order", "profit_ratio",
    )
    out = lines.join(_products(t, "product_name", "category_name"), "product_id", "left").join(
        t.sales_orders.select("order_id", "market", "order_status"), "order_id", "left"
    )
    return out.select(
        "order_item_id", "order_id", "product_name", "category_name", "market", "order_status",
        "sales", "discount_rate", "benefit_per_order", "profit_ratio",
    )


def approx_distinct_customers_by_market(spark: SparkSession, source, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per market (HyperLogLog++).

    A fixed-size sketch per group replaces the exact per-group distinct set,
    so memory stays flat however many customers a market has.
    """
    t = as_tables(spark, source)
    return (
        t.sales_orders.groupBy("market")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_est"))
        .orderBy(F.asc_nulls_last("market"))
    )


def approx_distinct_orders_by_category(spark: SparkSession, source, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per product category (HyperLogLog++)."""
    t = as_tables(spark, source)
    return (
        t.order_items.select("product_id", "order_id")
        .join(_products(t, "category_name"), "product_id")
        .groupBy("category_name")
        .agg(F.approx_count_distinct("order_id", rsd).cast("double").alias("orders_est"))
        .orderBy(F.asc_nulls_last("category_name"))
    )


def delivery_status_by_mode(spark: SparkSession, source) -> DataFrame:
    """Order rows per shipping mode and delivery status, with the share within the mode.

    Shows how each mode's orders split into late, on-time, advance and
    cancelled shipments. Order grain, NULL keys form groups.
    """
    t = as_tables(spark, source)
    g = t.sales_orders.groupBy("shipping_mode", "delivery_status").agg(
        F.count(F.lit(1)).alias("total_orders")
    )
    # Windows over the grouped rows: one row per (mode, status) pair.
    mode_rows = F.sum("total_orders").over(Window.partitionBy("shipping_mode"))
    return (
        g.withColumn("_mode_rows", mode_rows)
        .select(
            "shipping_mode",
            "delivery_status",
            "total_orders",
            pct_half_up(F.col("total_orders"), F.col("_mode_rows")).alias("pct_of_mode"),
        )
        .orderBy(F.asc_nulls_last("shipping_mode"), F.desc("total_orders"),
                 F.asc_nulls_last("delivery_status"))
    )


def segment_market_revenue(spark: SparkSession, source) -> DataFrame:
    """Orders, revenue, profit and margin per customer segment and market.

    Lines are reduced to per-order totals before meeting orders and
    customers; every matching combination counts, NULL keys form groups.
    """
    t = as_tables(spark, source)
    per_order = order_line_totals(t.order_items)
    joined = (
        t.sales_orders.select("order_id", "customer_id", "market")
        .join(t.customers.select("customer_id", "segment"), "customer_id")
        .join(per_order, "order_id")
    )
    g = joined.groupBy("segment", "market").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("sales_sum").alias("_rev"),
        F.sum("profit_sum").alias("_prof"),
    )
    return g.select(
        "segment",
        "market",
        "orders",
        _money(F.col("_rev")).alias("revenue"),
        _money(F.col("_prof")).alias("profit"),
        ratio_half_up(F.col("_prof") * F.lit(100), F.col("_rev"), 2, 2, 2).alias("margin_pct"),
    ).orderBy(F.asc_nulls_last("segment"), F.asc_nulls_last("market"))


def discount_band_by_market(spark: SparkSession, source) -> DataFrame:
    """Lines, revenue and mean profit ratio per market and discount band.

    Compares discount policy across markets: order lines joined inner to
    their orders, bands closed on the right as in the frame analyses, lines
    without a band left out, NULL market a group.
    """
    t = as_tables(spark, source)
    lines = t.order_items.select("order_id", "discount_rate", "sales", "profit_ratio")
    banded = (
        lines.join(t.sales_orders.select("order_id", "market"), "order_id")
        .withColumn("band_no", band_no(F.col("discount_rate")))
        .filter(F.col("band_no").isNotNull())
    )
    return (
        banded.groupBy("market", "band_no")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            _money(F.sum("sales")).alias("revenue"),
            mean_double(F.col("profit_ratio"), 4).alias("avg_profit_ratio"),
        )
        .orderBy(F.asc_nulls_last("market"), "band_no")
    )


def customer_repeat_interval(spark: SparkSession, source) -> DataFrame:
    """Per customer with two or more dated orders: mean days between consecutive orders.

    The mean of consecutive gaps telescopes to (last - first) / (orders - 1),
    so no per-customer ordering is needed: one aggregate per customer, with
    partial aggregation for the walk-in account. Every dated order row counts
    (repeated rows are gaps of zero).
    """
    t = as_tables(spark, source)
    dated = t.sales_orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    g = dated.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ).filter(F.col("orders") >= 2)
    # Zone-less difference: no session time zone or daylight-saving shift applies.
    span_micros = F.timestamp_diff("MICROSECOND", F.col("first_order_date"), F.col("last_order_date"))
    return g.select(
        "customer_id", "orders", "first_order_date", "last_order_date",
        double_ratio(span_micros.cast("double"), (F.col("orders") - 1) * F.lit(86_400_000_000.0))
        .alias("mean_days_between_orders"),
    )


def delivery_delay_distribution(spark: SparkSession, source) -> DataFrame:
    """Order rows per shipping mode and delay in days, with the share within the mode.

    The delay is real minus scheduled transit days (null when either is
    unknown); it shows how late the late orders are and how early the early
    ones. Order grain, every row counted, NULL keys form groups.
    """
    t = as_tables(spark, source)
    g = t.sales_orders.select("shipping_mode", _delay_days().alias("delay_days")).groupBy(
        "shipping_mode", "delay_days"
    ).agg(F.count(F.lit(1)).alias("total_orders"))
    # Window over grouped rows: one row per (mode, delay) pair.
    mode_rows = F.sum("total_orders").over(Window.partitionBy("shipping_mode"))
    return (
        g.withColumn("_mode_rows", mode_rows)
        .select(
            "shipping_mode", "delay_days", "total_orders",
            pct_half_up(F.col("total_orders"), F.col("_mode_rows")).alias("pct_of_mode"),
        )
        .orderBy(F.asc_nulls_last("shipping_mode"), F.asc_nulls_last("delay_days"))
    )
