"""The line-grain analysis frame and its user filters.

``wide_frame`` keeps every order line and left-joins its order, product and
customer (the customer of the order). A key held by several parent rows
yields one row per match, so dirty parents multiply lines exactly as the
joins say; nulls never match.

Plan: orders are left-joined to customers first (order grain, the smaller
side; AQE splits the walk-in customer's skewed partition), then lines are
left-joined to that on order_id, and the product catalogue is broadcast.
This equals lines -> orders -> customers because the customer join depends
on order columns only, and it moves the largest table through one shuffle.
Filters on market, mode and date sit above the joins; Catalyst turns the
left join to orders into an inner join and pushes them into the orders scan.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpscope.functions.dates import ntz_literal
from erpscope.operators.joins import broadcast_table
from erpscope.sources.tables import Tables, as_tables

ITEM_COLS = [
    "order_item_id", "order_id", "product_id", "quantity", "product_price", "discount",
    "discount_rate", "sales", "profit_ratio", "order_item_total", "benefit_per_order",
]
ORDER_COLS = [
    "customer_id", "order_date", "shipping_date", "order_status", "delivery_status",
    "late_delivery_risk", "shipping_mode", "days_for_shipping_real",
    "days_for_shipment_scheduled", "market", "order_region", "order_country", "order_state",
    "order_city",
]
PRODUCT_COLS = ["product_name", "category_id", "category_name", "department_id",
                "department_name", "price"]
CUSTOMER_COLS = ["fname", "lname", "segment", "city", "state", "country", "zipcode"]
WIDE_COLS = ITEM_COLS + ORDER_COLS + PRODUCT_COLS + CUSTOMER_COLS

# How many of the newest orders are probed for lines when looking for the
# latest order date of the frame before falling back to a full join.
_NEWEST_PROBE = 512

# Order lines that one task of a report joins and groups at a time, at most.
LINES_PER_TASK = 500_000


def spread_lines(t: Tables) -> DataFrame:
    """The order lines, in so many partitions by order that no task gets too many.

    Spark sizes partitions by their compressed bytes. Lines compress well, but
    counting the orders of each product keeps an entry per line in memory.
    """
    rows = t.fact("rows:order_items", ["order_items"], lambda: t.order_items.count())
    tasks = math.ceil(rows / LINES_PER_TASK)
    # Spark gives every core a share at least, which is small enough below that.
    few = tasks <= t.order_items.sparkSession.sparkContext.defaultParallelism
    return t.order_items if few else t.order_items.repartition(tasks, "order_id")


def build_wide(t: Tables, lines: DataFrame | None = None, in_place: bool = False) -> DataFrame:
    """The joined frame (see module docstring) with the columns in fixed order.

    ``lines`` may hold the order lines in other partitions. ``in_place`` is for
    loaded tables, where each order and customer has one row: orders stored by
    order_id then stay where they are, and only their ids meet the customers.
    """
    orders = t.sales_orders
    customers = t.customers
    if in_place:
        owners = orders.select("order_id", "customer_id").join(customers, "customer_id").drop("customer_id")
        order_cust = orders.join(owners, "order_id", "left")
    else:
        order_cust = orders.join(
            customers.withColumnRenamed("customer_id", "_cid"),
            orders["customer_id"] == F.col("_cid"),
            "left",
        ).drop("_cid")
    products = broadcast_table(t, "products", t.products)
    wide = (
        (t.order_items if lines is None else lines).join(order_cust, "order_id", "left")
        .join(products, "product_id", "left")
    )
    return wide.select(*WIDE_COLS)


def wide_frame(spark: SparkSession, source) -> DataFrame:
    """One analysis row per order line with its order, product and customer."""
    return build_wide(as_tables(spark, source))


@dataclass(frozen=True)
class FrameFilter:
    """User scope of the frame.

    ``markets``/``modes``: allowed values, default every non-null value.
    ``start``/``end``: inclusive dates; the end is taken at midnight, so
    later times on the end day drop out. The date test applies only when both
    are given; by default they are the earliest and latest order dates.
    Rows with null market, mode or date never pass.
    """

    markets: tuple[str, ...] | None = None
    modes: tuple[str, ...] | None = None
    start: dt.date | str | None = None
    end: dt.date | str | None = None
    default_dates: bool = True


def _as_midnight(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        value = value.date()
    return dt.datetime(value.year, value.month, value.day)


def latest_frame_order_date(t: Tables):
    """Latest order_date among orders that have at least one line.

    Probes the newest orders first with a broadcast join against the line
    scan (no shuffle); only if none of them has a line does it run the full
    join. Returns a Python datetime or None; remembered per session and input
    files.
    """
    return t.fact("latest_frame_order_date", ["sales_orders", "order_items"],
                  lambda: _latest_frame_order_date(t))


def _latest_frame_order_date(t: Tables):
    newest = (
        t.sales_orders.filter(F.col("order_date").isNotNull())
        .select("order_id", "order_date")
        .orderBy(F.desc("order_date"))
        .limit(_NEWEST_PROBE)
    )
    lines = t.order_items.select("order_id")
    hit = lines.join(F.broadcast(newest), "order_id").agg(F.max("order_date")).first()[0]
    if hit is not None:
        return hit
    full = lines.join(t.sales_orders.select("order_id", "order_date"), "order_id")
    return full.agg(F.max("order_date")).first()[0]


def scope_predicate(t: Tables, flt: FrameFilter) -> Column:
    """Boolean column that is true for rows inside the filter scope."""
    if flt.markets is None:
        pred = F.col("market").isNotNull()
    else:
        pred = F.col("market").isin(list(flt.markets))
    if flt.modes is None:
        pred = pred & F.col("shipping_mode").isNotNull()
    else:
        pred = pred & F.col("shipping_mode").isin(list(flt.modes))
    start, end = flt.start, flt.end
    if start is None and end is None and flt.default_dates:
        latest = latest_frame_order_date(t)
        if latest is None:
            return F.lit(False)
        # The earliest date at midnight never excludes a non-null date.
        end = latest
        pred = pred & F.col("order_date").isNotNull()
        return pred & (F.col("order_date") <= ntz_literal(_as_midnight(end)))
    if start is not None and end is not None:
        lo = ntz_literal(_as_midnight(start))
        hi = ntz_literal(_as_midnight(end))
        return pred & (F.col("order_date") >= lo) & (F.col("order_date") <= hi)
    # One date alone sets no range, but rows without a date never pass.
    return pred & F.col("order_date").isNotNull() if start is not None or end is not None else pred


class EmptyScopeError(ValueError):
    """Raised when the filters keep no rows."""


def scope_is_empty(t: Tables, pred: Column) -> bool:
    """True when no frame row passes ``pred`` (a predicate on order columns).

    A frame row exists exactly when some line's order passes. A few passing
    orders are looked up in the line scan first, without a shuffle; only if
    none of them has a line are all passing orders joined.
    """
    passing = t.sales_orders.filter(pred).select("order_id")
    lines = t.order_items.select("order_id")
    if not lines.join(F.broadcast(passing.limit(_NEWEST_PROBE)), "order_id", "left_semi").isEmpty():
        return False
    return passing.join(lines, "order_id", "left_semi").isEmpty()


def scoped_frame(t: Tables, flt: FrameFilter | None = None, check_empty: bool = True) -> DataFrame:
    """The filtered frame; raises EmptyScopeError when nothing matches."""
    flt = flt or FrameFilter()
    pred = scope_predicate(t, flt)
    if check_empty and t.fact(f"empty: {flt}", ["sales_orders", "order_items"], lambda: scope_is_empty(t, pred)):
        raise EmptyScopeError(f"no records match {flt}")
    # The filters need an order, so lines without one do not gather in a partition.
    return build_wide(t, spread_lines(t)).filter(pred)


def filtered_frame(
    spark: SparkSession,
    source,
    markets=None,
    modes=None,
    start=None,
    end=None,
) -> DataFrame:
    """The analysis rows within chosen markets, modes and order-date range."""
    t = as_tables(spark, source)
    flt = FrameFilter(
        markets=tuple(markets) if markets is not None else None,
        modes=tuple(modes) if modes is not None else None,
        start=start,
        end=end,
    )
    return scoped_frame(t, flt)


def filter_domains(spark: SparkSession, source) -> DataFrame:
    """Markets, shipping modes and the order-date range offered to a user.

    Computed from the orders that have lines (a semi join: only the line
    scan's order_id column is shuffled); the sets are small category domains.
    """
    t = as_tables(spark, source)
    have_lines = t.sales_orders.select("order_id", "market", "shipping_mode", "order_date").join(
        t.order_items.select("order_id"), "order_id", "left_semi"
    )
    return have_lines.agg(
        F.array_sort(F.collect_set("market")).alias("markets"),
        F.array_sort(F.collect_set("shipping_mode")).alias("modes"),
        F.min("order_date").alias("min_order_date"),
        F.max("order_date").alias("max_order_date"),
    )


def scope_share(spark: SparkSession, source, markets=None, modes=None, start=None, end=None) -> DataFrame:
    """Rows kept by the filters, all rows, and the share in percent (one pass)."""
    t = as_tables(spark, source)
    flt = FrameFilter(
        markets=tuple(markets) if markets is not None else None,
        modes=tuple(modes) if modes is not None else None,
        start=start,
        end=end,
    )
    pred = scope_predicate(t, flt)
    w = build_wide(t).select(pred.alias("_in"))
    return w.agg(
        F.count_if(F.col("_in")).alias("in_scope"), F.count(F.lit(1)).alias("total_rows")
    ).select(
        "in_scope",
        "total_rows",
        F.try_divide(F.col("in_scope").cast("double") * 100, F.col("total_rows")).alias("share_pct"),
    )


__all__ = [
    "FrameFilter", "EmptyScopeError", "build_wide", "wide_frame", "filtered_frame",
    "filter_domains", "scope_share", "scoped_frame", "scope_predicate", "scope_is_empty",
]
