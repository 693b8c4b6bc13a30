"""What products sell together, how steadily, and how many will be needed."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpscope.functions.dates import months_since_year_0
from erpscope.sources.tables import as_tables

# Products of one order that are paired in one place; larger orders are split.
_PAIRED = 500


def product_pairs_of(items: DataFrame, paired: int = _PAIRED) -> DataFrame:
    """See ``products_bought_together``. Orders of over ``paired`` products are paired block by block."""
    held = items.filter("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    # Only large orders need blocks; with b blocks, each product meets b of them.
    large = held.groupBy("order_id").count().filter(F.col("count") > paired).select(
        "order_id", F.ceil(F.col("count") / paired).cast("int").alias("blocks")
    )
    placed = held.join(large, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    placed = placed.select("order_id", "product_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    a = placed.select("order_id", F.col("product_id").alias("product_a"), F.col("own").alias("of_a"), F.col("other").alias("of_b"))
    b = placed.select("order_id", F.col("product_id").alias("product_b"), F.col("other").alias("of_a"), F.col("own").alias("of_b"))
    pairs = a.join(b, ["order_id", "of_a", "of_b"]).filter("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    holders = held.groupBy("product_id").agg(F.count("*").cast("double").alias("n"))
    for side in ("a", "b"):
        named = holders.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"n_{side}"))
        together = together.join(named, f"product_{side}")
    orders = held.agg(F.count_distinct("order_id").cast("double").alias("n_orders"))
    both = F.col("orders_together")
    return together.crossJoin(F.broadcast(orders)).select(  # one row
        "product_a", "product_b", "orders_together", (both / F.col("n_orders")).alias("support"),
        (both / F.col("n_a")).alias("confidence_a_b"), (both / F.col("n_b")).alias("confidence_b_a"),
        (both * F.col("n_orders") / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )


def products_bought_together(spark: SparkSession, source) -> DataFrame:
    """Every pair of products some order holds: how often, and how much more than by chance."""
    return product_pairs_of(as_tables(spark, source).order_items)


def _dated_lines(t) -> DataFrame:
    """product_id, quantity, sales and month number of all order lines with an order date."""
    orders = t.sales_orders.filter("order_date IS NOT NULL").select("order_id", months_since_year_0(F.col("order_date")).alias("month"))
    return t.order_items.select("order_id", "product_id", "quantity", "sales").join(orders, "order_id")


def _season_and_trend(month: int, first: int) -> list[float]:
    """One month's row of the regression: intercept, running number, and its calendar month but January."""
    return [1.0, float(month - first), *(float(month % 12 == m) for m in range(1, 12))]


def forecast_weights(first: int, last: int, ahead: int) -> np.ndarray | None:
    """Least squares as weights: a row per month from ``first`` to ``last``, a column per month ahead.

    All products share the months and so the regression. A forecast is then the
    sum of a product's monthly units times these weights. None below 13 months,
    which cannot tell trend from season.
    """
    if last - first + 1 < 13:
        return None
    known = np.array([_season_and_trend(m, first) for m in range(first, last + 1)])
    coming = np.array([_season_and_trend(last + 1 + h, first) for h in range(ahead)])
    return np.linalg.pinv(known).T @ coming.T


def product_demand_forecast(spark: SparkSession, source, months: int = 3) -> DataFrame:
    """Units of every product expected in each of the coming months, from its trend and season."""
    lines = _dated_lines(as_tables(spark, source)).filter("product_id IS NOT NULL")
    units = lines.groupBy("product_id", "month").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    first, last = lines.agg(F.min("month"), F.max("month")).first()
    weights = None if first is None else forecast_weights(first, last, months)
    rows = [] if weights is None else [(first + i, *map(float, row)) for i, row in enumerate(weights)]
    names = [f"_w{h}" for h in range(months)]
    table = spark.createDataFrame(rows, ", ".join(["month int", *(f"{n} double" for n in names)]))
    # One row per calendar month of the data.
    expected = units.join(F.broadcast(table), "month", "left").groupBy("product_id").agg(
        *[F.sum(F.col("units") * F.col(n)).alias(n) for n in names]
    )
    each = F.array(*[F.struct(F.lit((last or 0) + 1 + h).alias("m"), F.col(n).alias("u")) for h, n in enumerate(names)])
    month: Column = F.make_date((F.col("p.m") / 12).cast("int"), F.col("p.m") % 12 + 1, F.lit(1))
    return expected.select("product_id", F.explode(each).alias("p")).select(
        "product_id", month.alias("month"),
        F.when(F.col("p.u") > 0, F.round("p.u", 6)).when(F.col("p.u").isNotNull(), 0.0).alias("forecast_units"),
    )
