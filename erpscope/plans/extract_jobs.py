"""From the landed flat extract to the four typed tables, and merges into them.

A landed line carries one order line with its order, customer and product.
Lines that cannot enter the typed tables are quarantined with every reason
they meet; the rest are normalised per table, one row per key, the newest
line (latest extracted_at, then largest landing_seq) winning. Merges upsert
those rows into the existing tables by key.

Scale: the reasons are plain column expressions evaluated in the scan; each
normalised table is one hash aggregate on its key with partial maxima before
the shuffle (a hot customer or product costs one row per task); merges are a
left-anti join on the key plus a union, with no sort of the existing table.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from erpscope.functions.dates import is_time, parse_time
from erpscope.functions.text import clean_text, is_null_marker
from erpscope.operators.survivor import latest_per_key
from erpscope.operators.upsert import upsert
from erpscope.sources.extract import extract_path, read_extract
from erpscope.sources.tables import Tables, as_tables

VERSION = ["extracted_at", "landing_seq"]

# Quarantine reasons.
BAD_DATE = "bad_date"
QUANTITY_RANGE = "quantity_range"
RATE_RANGE = "rate_range"
AMOUNT_RANGE = "amount_range"

# Money fields and the integer digits their declared decimals allow.
MONEY_DIGITS = {
    "product_price": 8,
    "discount": 8,
    "sales": 10,
    "order_item_total": 10,
    "benefit_per_order": 10,
}
RATE_FIELDS = ["discount_rate", "profit_ratio"]
QUANTITY_LIMIT = 999999


def _raw(spark: SparkSession, source) -> DataFrame:
    if isinstance(source, Tables):
        return source.raw_supply_lines
    if isinstance(source, DataFrame):
        return source
    return read_extract(spark, extract_path(str(source)))


def _bad_date(col: str) -> Column:
    c = F.col(col)
    return (~is_null_marker(c)) & ~is_time(c)


def _rounds_up_to(col: str, places: int, limit: int) -> Column:
    """True if the size of a number, rounded half up to ``places``, reaches ``limit``.

    The number is compared with the smallest one that rounds to the limit:
    rounding every amount would cost more than all other checks of a line.
    """
    return F.abs(F.col(col)) >= float(limit - Decimal(5).scaleb(-places - 1))


def _checks() -> dict[str, Column]:
    """Per quarantine reason, true for the lines that meet it (never null)."""
    bad_date = _bad_date("order_date") | _bad_date("shipping_date")
    quantity = F.abs(F.col("quantity")) > QUANTITY_LIMIT
    rate = None
    for c in RATE_FIELDS:
        p = _rounds_up_to(c, 4, 10)
        rate = p if rate is None else rate | p
    amount = None
    for c, digits in MONEY_DIGITS.items():
        p = _rounds_up_to(c, 2, 10 ** digits)
        amount = p if amount is None else amount | p
    checks = {BAD_DATE: bad_date, QUANTITY_RANGE: quantity, RATE_RANGE: rate, AMOUNT_RANGE: amount}
    return {name: F.coalesce(p, F.lit(False)) for name, p in checks.items()}


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Add ``reasons``: the array of quarantine reasons of every landed line."""
    reasons = F.filter(
        F.array(*[F.when(p, F.lit(name)) for name, p in _checks().items()]),
        lambda x: x.isNotNull(),
    )
    return raw.withColumn("reasons", reasons)


def good_lines(raw: DataFrame) -> DataFrame:
    """Landed lines with no quarantine reason."""
    for p in _checks().values():
        raw = raw.filter(~p)
    return raw


def extract_quarantine_of(raw: DataFrame) -> DataFrame:
    """One row per bad line (distinct landing_seq) and reason."""
    bad = quarantine_reasons(raw).filter(F.size("reasons") > 0)
    return (
        bad.select("landing_seq", "source_file", "order_item_id", F.explode("reasons").alias("reason"))
        .groupBy("landing_seq", "reason")
        .agg(F.min("source_file").alias("source_file"), F.min("order_item_id").alias("order_item_id"))
        .select("landing_seq", "reason", "source_file", "order_item_id")
    )


def extract_quarantine(spark: SparkSession, source) -> DataFrame:
    """Landed lines that cannot enter the typed tables, one row per line and reason."""
    return extract_quarantine_of(_raw(spark, source))


def extract_profile(spark: SparkSession, source) -> DataFrame:
    """Rows of the landed extract, and how many columns its file holds."""
    raw = _raw(spark, source)
    given = isinstance(source, (Tables, DataFrame))
    stored = raw if given else spark.read.parquet(extract_path(str(source)))
    return raw.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(stored.columns)).cast("int").alias("n_columns")
    )


def extract_preview(spark: SparkSession, source, n: int = 5) -> DataFrame:
    """Any ``n`` landed lines, for a first look at the extract."""
    return _raw(spark, source).limit(n)


# ------------------------------------------------------------- normalisation
# ``kept`` names version columns of the winning line that stay in the result.


def _money(c: str, p: int) -> Column:
    return F.round(F.col(c), 2).cast(DecimalType(p, 2))


def _rate(c: str, p: int) -> Column:
    return F.round(F.col(c), 4).cast(DecimalType(p, 4))


def normalise_customers_of(good: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    rows = good.select(
        *VERSION,
        "customer_id",
        clean_text(F.col("customer_fname")).alias("fname"),
        clean_text(F.col("customer_lname")).alias("lname"),
        clean_text(F.col("customer_segment")).alias("segment"),
        clean_text(F.col("customer_city")).alias("city"),
        clean_text(F.col("customer_state")).alias("state"),
        clean_text(F.col("customer_country")).alias("country"),
        clean_text(F.col("customer_zipcode")).alias("zipcode"),
    )
    cols = ["fname", "lname", "segment", "city", "state", "country", "zipcode"]
    return latest_per_key(rows, "customer_id", VERSION, [*cols, *kept])


def normalise_products_of(good: DataFrame) -> DataFrame:
    rows = good.select(
        *VERSION,
        "product_id",
        clean_text(F.col("product_name")).alias("product_name"),
        "category_id",
        clean_text(F.col("category_name")).alias("category_name"),
        "department_id",
        clean_text(F.col("department_name")).alias("department_name"),
        _money("product_price", 10).alias("price"),
    )
    cols = ["product_name", "category_id", "category_name", "department_id", "department_name", "price"]
    return latest_per_key(rows, "product_id", VERSION, cols)


ORDER_TEXT = ["order_status", "delivery_status", "shipping_mode", "market", "order_region",
              "order_country", "order_state", "order_city"]


def normalise_orders_of(good: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    rows = good.select(
        *VERSION,
        "order_id",
        F.col("order_customer_id").alias("customer_id"),
        parse_time(clean_text(F.col("order_date"))).alias("order_date"),
        parse_time(clean_text(F.col("shipping_date"))).alias("shipping_date"),
        *[clean_text(F.col(c)).alias(c) for c in ORDER_TEXT[:3]],
        F.col("late_delivery_risk").cast("int").alias("late_delivery_risk"),
        F.col("days_for_shipping_real").cast("int").alias("days_for_shipping_real"),
        F.col("days_for_shipment_scheduled").cast("int").alias("days_for_shipment_scheduled"),
        *[clean_text(F.col(c)).alias(c) for c in ORDER_TEXT[3:]],
    )
    cols = ["customer_id", "order_date", "shipping_date", "order_status", "delivery_status",
            "late_delivery_risk", "shipping_mode", "days_for_shipping_real",
            "days_for_shipment_scheduled", "market", "order_region", "order_country", "order_state",
            "order_city"]
    return latest_per_key(rows, "order_id", VERSION, [*cols, *kept])


def normalise_order_items_of(good: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    rows = good.select(
        *VERSION,
        "order_item_id",
        "order_id",
        "product_id",
        F.col("quantity").cast("int").alias("quantity"),
        _money("product_price", 10).alias("product_price"),
        _money("discount", 10).alias("discount"),
        _rate("discount_rate", 5).alias("discount_rate"),
        _money("sales", 12).alias("sales"),
        _rate("profit_ratio", 6).alias("profit_ratio"),
        _money("order_item_total", 12).alias("order_item_total"),
        _money("benefit_per_order", 12).alias("benefit_per_order"),
    )
    cols = ["order_id", "product_id", "quantity", "product_price", "discount", "discount_rate",
            "sales", "profit_ratio", "order_item_total", "benefit_per_order"]
    return latest_per_key(rows, "order_item_id", VERSION, [*cols, *kept])


def normalise_customers(spark: SparkSession, source) -> DataFrame:
    """One customer row per customer id from the extract, newest line winning."""
    return normalise_customers_of(good_lines(_raw(spark, source)))


def normalise_products(spark: SparkSession, source) -> DataFrame:
    """One product row per product id from the extract, newest line winning."""
    return normalise_products_of(good_lines(_raw(spark, source)))


def normalise_orders(spark: SparkSession, source) -> DataFrame:
    """One order header per order id from the extract, dates parsed, newest line winning."""
    return normalise_orders_of(good_lines(_raw(spark, source)))


def normalise_order_items(spark: SparkSession, source) -> DataFrame:
    """One order line per order item id from the extract, amounts as declared decimals."""
    return normalise_order_items_of(good_lines(_raw(spark, source)))


# -------------------------------------------------------------------- merges


def merge_customers(spark: SparkSession, source) -> DataFrame:
    """Upsert the extract's customers into the customers table."""
    t = as_tables(spark, source)
    return upsert(t.customers, normalise_customers(spark, t), "customer_id")


def merge_orders(spark: SparkSession, source) -> DataFrame:
    """Upsert the extract's order headers into sales_orders (re-sent orders replaced)."""
    t = as_tables(spark, source)
    return upsert(t.sales_orders, normalise_orders(spark, t), "order_id")


def merge_order_items(spark: SparkSession, source) -> DataFrame:
    """Upsert the extract's order lines into order_items."""
    t = as_tables(spark, source)
    return upsert(t.order_items, normalise_order_items(spark, t), "order_item_id")


def late_delivery_by_payment_type(spark: SparkSession, source) -> DataFrame:
    """Orders and late-delivery share per payment type, from the extract.

    The payment type travels only on extract lines. Each order counts once,
    with the payment type and late flag of its newest good line; null
    markers count as an unknown (null) payment type.
    """
    good = good_lines(_raw(spark, source)).select(
        *VERSION, "order_id", clean_text(F.col("payment_type")).alias("payment_type"),
        "late_delivery_risk",
    )
    orders = latest_per_key(good, "order_id", VERSION, ["payment_type", "late_delivery_risk"])
    g = orders.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("late_delivery_risk") == 1, 1)).alias("late_orders"),
    )
    return g.select(
        "payment_type", "orders", "late_orders",
        F.round(F.col("late_orders").cast(DecimalType(24, 0)) * 100 / F.col("orders"), 2)
        .cast("double").alias("late_pct"),
    ).orderBy(F.asc_nulls_last("payment_type"))


# ------------------------------------------------------------------ table jobs


def _write_all(spark: SparkSession, frames: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each frame to ``<out_dir>/<name>.parquet`` (new folders only) and count it."""
    import os

    counts = []
    for name, df in frames.items():
        path = os.path.join(out_dir, f"{name}.parquet")
        df.write.mode("errorifexists").parquet(path)
        counts.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, path string, n_rows bigint")


def write_normalised_tables(spark: SparkSession, source, out_dir: str) -> DataFrame:
    """Write the extract's quarantine and its four normalised tables to ``out_dir``.

    The quarantine and the good lines are derived from one read of the
    extract; each table is one aggregate on its key.
    """
    raw = _raw(spark, source)
    good = good_lines(raw)
    return _write_all(spark, {
        "quarantine": extract_quarantine_of(raw),
        "customers": normalise_customers_of(good),
        "products": normalise_products_of(good),
        "sales_orders": normalise_orders_of(good),
        "order_items": normalise_order_items_of(good),
    }, out_dir)


def write_merged_tables(spark: SparkSession, source, out_dir: str) -> DataFrame:
    """Write customers, sales_orders and order_items with the extract upserted.

    The merge is idempotent by key: running it again on its own output with
    the same extract writes the same tables, so a restarted run applies the
    extract once.
    """
    t = as_tables(spark, source)
    return _write_all(spark, {
        "customers": merge_customers(spark, t),
        "sales_orders": merge_orders(spark, t),
        "order_items": merge_order_items(spark, t),
    }, out_dir)
