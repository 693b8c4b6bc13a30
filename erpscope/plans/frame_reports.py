"""Analyses of the filtered line-grain frame.

Every analysis takes the filtered frame (a lazy DataFrame) and returns a
small result. Rates are per line: an order with three lines counts three
times. Group keys that are null are left out (the frame analyses describe
known markets, modes, categories and customers); a sum over no values is 0;
means ignore nulls. Unrounded figures are exact decimal quotients converted
to double; display figures round half to even.

The public functions with a ``(spark, source, ...)`` signature build the
frame with the default filters (or the given ones) and run one analysis;
the ``*_of`` functions take a frame, so several analyses can share one
persisted scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpscope.functions.bands import band_label, band_no
from erpscope.functions.numbers import double_ratio, exact_ratio, mean_double, pct_mean_double, round_half_even
from erpscope.operators.ranking import rank_with_running_sum
from erpscope.operators.topk import top_k
from erpscope.plans.frame import FrameFilter, scoped_frame
from erpscope.sources.tables import as_tables


def _scope(spark, source, markets=None, modes=None, start=None, end=None) -> DataFrame:
    flt = FrameFilter(
        markets=tuple(markets) if markets is not None else None,
        modes=tuple(modes) if modes is not None else None,
        start=start,
        end=end,
    )
    return scoped_frame(as_tables(spark, source), flt)


def _sum0(col: str) -> Column:
    """Sum as double, 0 when there are no values."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("double")


def _pct_mean(col: str) -> Column:
    """Mean of the non-null values times 100, as double."""
    return pct_mean_double(F.col(col))


def _mean(col: str, scale: int = 0) -> Column:
    return mean_double(F.col(col), scale)


def _nonnull(df: DataFrame, *cols: str) -> DataFrame:
    pred = None
    for c in cols:
        p = F.col(c).isNotNull()
        pred = p if pred is None else pred & p
    return df.filter(pred)


# ------------------------------------------------------------ one-row results


def _kpi_aggs() -> list[Column]:
    return [
        _sum0("sales").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        _sum0("benefit_per_order").alias("profit"),
        _pct_mean("late_delivery_risk").alias("late_pct"),
        _mean("days_for_shipping_real").alias("avg_actual_days"),
        _mean("days_for_shipment_scheduled").alias("avg_scheduled_days"),
    ]


def _loss_aggs() -> list[Column]:
    loss = F.col("benefit_per_order") < 0
    return [
        F.try_divide(F.count_if(F.coalesce(loss, F.lit(False))).cast("double") * 100,
                     F.count(F.lit(1))).alias("loss_share_pct"),
        F.coalesce(F.sum(F.when(loss, F.col("benefit_per_order"))), F.lit(0))
        .cast("double").alias("loss_value"),
        _mean("profit_ratio", 4).alias("avg_profit_ratio"),
    ]


KPI_COLS = ["revenue", "orders", "customers", "profit", "late_pct", "avg_actual_days",
            "avg_scheduled_days", "gap_days"]
SPREAD_COLS = ["spread_actual", "spread_scheduled", "worst_mode", "worst_late_pct",
               "best_mode", "best_late_pct"]
LOSS_COLS = ["loss_share_pct", "loss_value", "avg_profit_ratio"]


def kpi_summary_of(frame: DataFrame) -> DataFrame:
    g = frame.agg(*_kpi_aggs())
    return g.withColumn("gap_days", F.col("avg_actual_days") - F.col("avg_scheduled_days")).select(*KPI_COLS)


def kpi_summary(spark: SparkSession, source, **flt) -> DataFrame:
    """Revenue, orders, customers, profit, late share and transit days of the scope."""
    return kpi_summary_of(_scope(spark, source, **flt))


def loss_summary_of(frame: DataFrame) -> DataFrame:
    return frame.agg(*_loss_aggs())


def loss_summary(spark: SparkSession, source, **flt) -> DataFrame:
    """Share of loss-making lines, the value they lose, and the mean profit ratio."""
    return loss_summary_of(_scope(spark, source, **flt))


def promise_vs_actual_of(frame: DataFrame) -> DataFrame:
    g = _nonnull(frame, "shipping_mode").groupBy("shipping_mode").agg(
        _mean("days_for_shipment_scheduled").alias("scheduled"),
        _mean("days_for_shipping_real").alias("actual"),
        _pct_mean("late_delivery_risk").alias("late_pct"),
        F.count_distinct("order_id").alias("orders"),
    )
    return g.select(
        "shipping_mode", "scheduled", "actual", (F.col("actual") - F.col("scheduled")).alias("gap"),
        "late_pct", "orders",
    ).orderBy(F.asc_nulls_last("scheduled"), "shipping_mode")


def promise_vs_actual(spark: SparkSession, source, **flt) -> DataFrame:
    """Promised against actual transit days per mode, with gap, late share and orders."""
    return promise_vs_actual_of(_scope(spark, source, **flt))


def mode_spread_summary_of(frame: DataFrame) -> DataFrame:
    g = promise_vs_actual_of(frame).agg(*_spread_aggs())
    return g.select(*_spread_columns())


def _spread_aggs() -> list[Column]:
    """Aggregates over one row per mode with its actual and scheduled days and late share."""
    rated = F.col("late_pct").isNotNull()
    worst = F.min(F.when(rated, F.struct((-F.col("late_pct")).alias("k"), F.col("shipping_mode").alias("m"))))
    best = F.min(F.when(rated, F.struct(F.col("late_pct").alias("k"), F.col("shipping_mode").alias("m"))))
    return [
        (F.max("actual") - F.min("actual")).alias("spread_actual"),
        (F.max("scheduled") - F.min("scheduled")).alias("spread_scheduled"),
        worst.alias("_w"),
        best.alias("_b"),
    ]


def _spread_columns() -> list[Column]:
    return [
        F.col("spread_actual"),
        F.col("spread_scheduled"),
        F.col("_w.m").alias("worst_mode"),
        (-F.col("_w.k")).alias("worst_late_pct"),
        F.col("_b.m").alias("best_mode"),
        F.col("_b.k").alias("best_late_pct"),
    ]


def mode_spread_summary(spark: SparkSession, source, **flt) -> DataFrame:
    """Spread of transit time and promise across modes; worst and best mode by late share."""
    return mode_spread_summary_of(_scope(spark, source, **flt))


def findings_of(frame: DataFrame) -> DataFrame:
    """Headline measures, mode spread and loss figures in one row.

    One rollup gives the figures of each shipping mode and of the whole scope,
    so the frame is built once. A scope without rows gives zeros and nulls.
    """
    levels = frame.rollup("shipping_mode").agg(
        *_kpi_aggs(), *_loss_aggs(), F.grouping("shipping_mode").alias("_whole")
    )
    of_mode = (F.col("_whole") == 0) & F.col("shipping_mode").isNotNull()
    figures = [c for c in KPI_COLS if c != "gap_days"] + LOSS_COLS
    g = levels.select(
        "shipping_mode",
        F.when(F.col("_whole") == 1, F.struct(*figures)).alias("_scope"),
        F.when(of_mode, F.col("avg_actual_days")).alias("actual"),
        F.when(of_mode, F.col("avg_scheduled_days")).alias("scheduled"),
        F.when(of_mode, F.col("late_pct")).alias("late_pct"),
    ).agg(F.max("_scope").alias("_scope"), *_spread_aggs())
    # Sums and counts are 0 without rows, where a rollup has no total either.
    totals = {"revenue", "orders", "customers", "profit", "loss_value"}
    scope = {c: F.coalesce(F.col(f"_scope.{c}"), F.lit(0)) if c in totals else F.col(f"_scope.{c}") for c in figures}
    scope["gap_days"] = scope["avg_actual_days"] - scope["avg_scheduled_days"]
    return g.select(
        *[scope[c].alias(c) for c in KPI_COLS], *_spread_columns(), *[scope[c].alias(c) for c in LOSS_COLS]
    )


def findings(spark: SparkSession, source, **flt) -> DataFrame:
    """The numbers behind the written findings, in one row."""
    return findings_of(_scope(spark, source, **flt))


# ------------------------------------------------------------ grouped results


def top_categories_frame_of(frame: DataFrame, n: int = 10) -> DataFrame:
    g = _nonnull(frame, "category_name").groupBy("category_name").agg(_sum0("sales").alias("revenue"))
    return top_k(g, n, [F.desc("revenue"), F.asc("category_name")])


def top_categories_frame(spark: SparkSession, source, n: int = 10, **flt) -> DataFrame:
    """The n categories with the most revenue in the scope."""
    return top_categories_frame_of(_scope(spark, source, **flt), n)


def monthly_orders_filled_of(frame: DataFrame) -> DataFrame:
    """Distinct orders per calendar month; every month between the first and last present."""
    dated = frame.filter(F.col("order_date").isNotNull()).select(
        F.last_day(F.col("order_date")).alias("month_end"), "order_id"
    )
    counts = dated.groupBy("month_end").agg(F.count_distinct("order_id").alias("orders"))
    bounds = counts.agg(F.min("month_end").alias("lo"), F.max("month_end").alias("hi"))
    months = bounds.select(
        F.explode(
            F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("m")
    ).select(F.last_day("m").alias("month_end"))
    return (
        months.join(counts, "month_end", "left")
        .select("month_end", F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"))
        .orderBy("month_end")
    )


def monthly_orders_filled(spark: SparkSession, source, **flt) -> DataFrame:
    """Distinct orders per calendar month with empty months shown as zero."""
    return monthly_orders_filled_of(_scope(spark, source, **flt))


def late_pct_by_mode_of(frame: DataFrame) -> DataFrame:
    return (
        _nonnull(frame, "shipping_mode").groupBy("shipping_mode")
        .agg(_pct_mean("late_delivery_risk").alias("late_pct"))
        .orderBy(F.desc_nulls_last("late_pct"), "shipping_mode")
    )


def late_pct_by_mode(spark: SparkSession, source, **flt) -> DataFrame:
    """Late-delivery share per shipping mode at line grain."""
    return late_pct_by_mode_of(_scope(spark, source, **flt))


def profit_by_market_frame_of(frame: DataFrame) -> DataFrame:
    return (
        _nonnull(frame, "market").groupBy("market").agg(_sum0("benefit_per_order").alias("profit"))
        .orderBy("market")
    )


def profit_by_market_frame(spark: SparkSession, source, **flt) -> DataFrame:
    """Total profit per market in the scope."""
    return profit_by_market_frame_of(_scope(spark, source, **flt))


def orders_by_delivery_status_of(frame: DataFrame) -> DataFrame:
    return (
        _nonnull(frame, "delivery_status").groupBy("delivery_status")
        .agg(F.count_distinct("order_id").alias("orders"))
        .orderBy(F.desc("orders"), "delivery_status")
    )


def orders_by_delivery_status(spark: SparkSession, source, **flt) -> DataFrame:
    """Distinct orders per delivery status in the scope."""
    return orders_by_delivery_status_of(_scope(spark, source, **flt))


def category_profit_vs_risk_of(frame: DataFrame) -> DataFrame:
    return (
        _nonnull(frame, "category_name").groupBy("category_name")
        .agg(
            _sum0("benefit_per_order").alias("profit"),
            F.count_distinct("order_id").alias("orders"),
            _pct_mean("late_delivery_risk").alias("late_pct"),
        )
        .orderBy("category_name")
    )


def category_profit_vs_risk(spark: SparkSession, source, **flt) -> DataFrame:
    """Profit, orders and late share per category."""
    return category_profit_vs_risk_of(_scope(spark, source, **flt))


def product_delivery_detail_of(frame: DataFrame) -> DataFrame:
    g = _nonnull(frame, "category_name", "product_name").groupBy("category_name", "product_name").agg(
        F.count_distinct("order_id").alias("orders"),
        exact_ratio(F.sum(F.col("late_delivery_risk").cast("bigint")) * F.lit(100),
                    F.count("late_delivery_risk")).alias("_late"),
        F.coalesce(F.sum("benefit_per_order"), F.lit(0)).alias("_profit"),
    )
    return g.select(
        "category_name", "product_name", "orders",
        round_half_even(F.col("_late"), 1).alias("late_pct"),
        round_half_even(F.col("_profit"), 2).alias("profit"),
    ).orderBy(F.desc_nulls_last("late_pct"), "category_name", "product_name")


def product_delivery_detail(spark: SparkSession, source, **flt) -> DataFrame:
    """Per product: orders, late share (1 dp) and profit (2 dp), half-even rounding."""
    return product_delivery_detail_of(_scope(spark, source, **flt))


def margin_by_discount_band_of(frame: DataFrame) -> DataFrame:
    banded = frame.withColumn("band_no", band_no(F.col("discount_rate"))).filter(
        F.col("band_no").isNotNull()
    )
    return (
        banded.groupBy("band_no")
        .agg(_mean("profit_ratio", 4).alias("margin"))
        .select("band_no", band_label(F.col("band_no")).alias("band"), "margin")
        .orderBy("band_no")
    )


def margin_by_discount_band(spark: SparkSession, source, **flt) -> DataFrame:
    """Mean profit ratio per discount band (bands closed on the right)."""
    return margin_by_discount_band_of(_scope(spark, source, **flt))


def margin_by_department_of(frame: DataFrame) -> DataFrame:
    g = _nonnull(frame, "department_name").groupBy("department_name").agg(
        F.coalesce(F.sum("benefit_per_order"), F.lit(0)).alias("_p"),
        F.coalesce(F.sum("sales"), F.lit(0)).alias("_r"),
    )
    return g.select(
        "department_name",
        F.col("_p").cast("double").alias("profit"),
        F.col("_r").cast("double").alias("revenue"),
        double_ratio(F.col("_p").cast("double") * F.lit(100.0), F.col("_r")).alias("margin_pct"),
    ).orderBy(F.asc_nulls_last("margin_pct"), "department_name")


def margin_by_department(spark: SparkSession, source, **flt) -> DataFrame:
    """Profit, revenue and net margin per department."""
    return margin_by_department_of(_scope(spark, source, **flt))


def worst_products_of(frame: DataFrame, n: int = 15) -> DataFrame:
    g = _nonnull(frame, "category_name", "product_name").groupBy("category_name", "product_name").agg(
        F.count_distinct("order_id").alias("orders"),
        _sum0("sales").alias("revenue"),
        F.coalesce(F.sum("benefit_per_order"), F.lit(0)).alias("_profit"),
        exact_ratio(F.sum("discount_rate") * F.lit(100), F.count("discount_rate"), 4, 0).alias("_disc"),
    )
    ranked = top_k(g, n, [F.asc("_profit"), F.asc("category_name"), F.asc("product_name")])
    return ranked.select(
        "category_name", "product_name", "orders", "revenue",
        F.col("_profit").cast("double").alias("profit"),
        round_half_even(F.col("_disc"), 1).alias("avg_discount_pct"),
    )


def worst_products(spark: SparkSession, source, n: int = 15, **flt) -> DataFrame:
    """The n products that lose the most money, with orders, revenue and mean discount."""
    return worst_products_of(_scope(spark, source, **flt), n)


def revenue_per_customer_by_segment_of(frame: DataFrame) -> DataFrame:
    g = _nonnull(frame, "segment").groupBy("segment").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).alias("_r"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return g.select(
        "segment",
        F.col("_r").cast("double").alias("revenue"),
        "customers",
        double_ratio(F.col("_r"), F.col("customers")).alias("revenue_per_customer"),
    ).orderBy(F.asc_nulls_last("revenue_per_customer"), "segment")


def revenue_per_customer_by_segment(spark: SparkSession, source, **flt) -> DataFrame:
    """Revenue, customers and revenue per customer for each segment."""
    return revenue_per_customer_by_segment_of(_scope(spark, source, **flt))


def top_customers_frame_of(frame: DataFrame, n: int = 20) -> DataFrame:
    keys = ["customer_id", "segment", "country"]
    g = _nonnull(frame, *keys).groupBy(*keys).agg(
        _sum0("sales").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        _sum0("benefit_per_order").alias("profit"),
    )
    return top_k(g, n, [F.desc("revenue")] + [F.asc(k) for k in keys])


def top_customers_frame(spark: SparkSession, source, n: int = 20, **flt) -> DataFrame:
    """The n (customer, segment, country) groups with the most revenue."""
    return top_customers_frame_of(_scope(spark, source, **flt), n)


# ------------------------------------------------------- customer concentration


def customer_pareto_of(frame: DataFrame) -> DataFrame:
    """Every customer ranked by revenue with cumulative revenue and customer shares.

    Per-customer totals are ranked with the distributed running sum, so no
    single task sees all customers.
    """
    per_cust = frame.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).alias("_rev"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("benefit_per_order"), F.lit(0)).alias("_prof"),
    )
    ranked = rank_with_running_sum(
        per_cust, "_rev", [F.desc("_rev"), F.asc("customer_id")], "rank_no", "_cum"
    )
    return ranked.select(
        "customer_id",
        F.col("_rev").cast("double").alias("revenue"),
        "orders",
        F.col("_prof").cast("double").alias("profit"),
        F.col("rank_no").cast("bigint").alias("rank_no"),
        double_ratio(F.col("_cum").cast("double") * F.lit(100.0), F.col("_total")).alias("cum_revenue_pct"),
        F.try_divide(F.col("rank_no").cast("double") * 100, F.col("_n")).alias("cust_pct"),
        F.col("_n").alias("_n"),
        F.col("_rev").alias("_rev"),
    )


def customer_pareto(spark: SparkSession, source, **flt) -> DataFrame:
    """Every customer ranked by revenue with cumulative revenue share and customer share."""
    return customer_pareto_of(_scope(spark, source, **flt)).drop("_n", "_rev")


def pareto_curve_of(ranked: DataFrame, points: int = 300) -> DataFrame:
    """Points of the curve from the result of ``customer_pareto_of``."""
    k = F.greatest(F.lit(1), F.floor(F.col("_n") / points))
    return ranked.filter((F.col("rank_no") - 1) % k == 0).select(
        "customer_id", "rank_no", "cust_pct", "cum_revenue_pct"
    )


def pareto_curve(spark: SparkSession, source, points: int = 300, **flt) -> DataFrame:
    """About ``points`` evenly spaced points of the customer concentration curve."""
    return pareto_curve_of(customer_pareto_of(_scope(spark, source, **flt)), points)


def concentration_summary_of(ranked: DataFrame) -> DataFrame:
    """Concentration figures from the result of ``customer_pareto_of``."""
    top = F.col("rank_no") * 5 <= F.col("_n")
    return ranked.agg(
        F.coalesce(F.sum(F.when(top, F.col("_rev"))), F.lit(0)).alias("_top"),
        F.sum("_rev").alias("_all"),
        F.count_if(F.col("orders") > 1).alias("_rep"),
        F.count(F.lit(1)).alias("_n"),
        F.avg("orders").alias("avg_orders_per_customer"),
    ).select(
        double_ratio(F.col("_top").cast("double") * F.lit(100.0), F.col("_all")).alias("top20_revenue_pct"),
        F.try_divide(F.col("_rep").cast("double") * 100, F.col("_n")).alias("repeat_customer_pct"),
        "avg_orders_per_customer",
    )


def concentration_summary(spark: SparkSession, source, **flt) -> DataFrame:
    """Revenue share of the top fifth of customers, repeat share, orders per customer."""
    return concentration_summary_of(customer_pareto_of(_scope(spark, source, **flt)))


# ------------------------------------------------------------ display formats


def kpi_display_of(kpi: DataFrame) -> DataFrame:
    """Headline measures as display text next to their numbers.

    Revenue and profit in millions of dollars with two decimals ($6.90M),
    orders and customers in thousands with none (66K), the late share and
    transit days with one decimal. The numeric columns stay numeric.
    """
    return kpi.select(
        "*",
        F.format_string("$%.2fM", F.col("revenue") / 1e6).alias("revenue_text"),
        F.format_string("$%.2fM", F.col("profit") / 1e6).alias("profit_text"),
        F.format_string("%.0fK", F.col("orders") / 1e3).alias("orders_text"),
        F.format_string("%.0fK", F.col("customers") / 1e3).alias("customers_text"),
        F.format_string("%.1f%%", F.col("late_pct")).alias("late_pct_text"),
        F.format_string("%.1f days", F.col("avg_actual_days")).alias("actual_days_text"),
        F.format_string("%.1f days", F.col("avg_scheduled_days")).alias("scheduled_days_text"),
        F.format_string("%+.1f days", F.col("gap_days")).alias("gap_text"),
    )


def kpi_display(spark: SparkSession, source, **flt) -> DataFrame:
    """Headline measures of the scope with display text for report cards."""
    return kpi_display_of(kpi_summary_of(_scope(spark, source, **flt)))
