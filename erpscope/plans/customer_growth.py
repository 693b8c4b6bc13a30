"""Whether customers come back: retention by cohort, and who will order again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpscope.functions.dates import months_since_year_0, ntz_literal
from erpscope.operators import logistic
from erpscope.session import checkpoint_dir
from erpscope.sources.tables import as_tables

_KEY = "_model_key"


def _orders(spark: SparkSession, source) -> DataFrame:
    return as_tables(spark, source).sales_orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")


def customer_cohort_retention(spark: SparkSession, source) -> DataFrame:
    """Per month of first order: how many of its customers order again in each later month.

    Each customer is reduced to the set of months with orders, so orders are
    never joined with each other. Months without any order show 0.
    """
    month = months_since_year_0(F.col("order_date")).alias("month")
    active = _orders(spark, source).select("customer_id", month).distinct()
    customers = active.groupBy("customer_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    counts = customers.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(
        F.count("*").alias("active_customers")
    )
    # From here on there is at most one row per pair of calendar months.
    cohorts = counts.filter("month = cohort").select("cohort", F.col("active_customers").alias("cohort_customers"))
    last = counts.agg(F.max("month").alias("last"))
    grid = cohorts.crossJoin(F.broadcast(last)).withColumn("month", F.explode(F.sequence("cohort", "last")))
    found = F.coalesce("active_customers", F.lit(0))
    return grid.join(counts, ["cohort", "month"], "left").select(
        F.make_date((F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"), "cohort_customers", found.alias("active_customers"),
        (found / F.col("cohort_customers") * 100).alias("retention_pct"),
    )


def customer_reorder_forecast(spark: SparkSession, source, days: int = 90) -> DataFrame:
    """Probability that each customer orders again within ``days``.

    Learned from what all customers did in the last ``days``, given how recent,
    how old and how many their orders were before. Null unless some came back
    then and some did not.
    """
    checkpoint_dir(spark)
    orders = _orders(spark, source)
    latest = orders.agg(F.max("order_date")).first()[0]
    now = F.lit(None).cast("timestamp_ntz") if latest is None else ntz_literal(latest) + F.expr(f"INTERVAL {latest.microsecond} MICROSECOND")
    then = now - F.expr(f"INTERVAL {days} DAY")
    # Repeated rows of an order fall together; its earliest row dates it.
    each = orders.groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last"),
        F.max(F.when(F.col("order_date") <= then, F.col("order_date"))).alias("last_then"),
    )
    known = each.groupBy("customer_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.count("*").alias("n"),
        F.max("last_then").alias("last_then"), F.count("last_then").alias("n_then"), (F.max("last") > then).cast("int").alias("label"),
    ).withColumn(_KEY, F.lit(""))

    def features(at: Column, last: str, n: str) -> dict[str, Column]:
        age = lambda c: F.log1p(F.timestamp_diff("MICROSECOND", F.col(c), at) / 86_400_000_000)
        return {"recency": age(last), "age": age("first"), "orders": F.log1p(n)}

    known = known.checkpoint()
    train = known.filter("n_then > 0").withColumns(features(then, "last_then", "n_then")).select(_KEY, "label", "recency", "age", "orders").checkpoint()
    models = logistic.measure(train, _KEY, ["recency", "age", "orders"], [])
    if train.select("label").distinct().count() < 2:
        return known.select("customer_id", F.lit(None).cast("double").alias("reorder_probability"))
    logistic.fit(train, models, _KEY, "label")
    scored = logistic.score(known.withColumns(features(now, "last", "n")), models, _KEY)
    return scored.select("customer_id", F.col("probability").alias("reorder_probability"))
