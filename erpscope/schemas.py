"""Declared schemas of the order tables and the landed extract.

Every reader uses these types; nothing is inferred. Text limits and number
ranges are the declared column sizes of the keyed, typed tables (character
counts for text, NUMBER(p, 0) ranges for integers).
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRODUCTS = _struct(
    ("product_id", _L),
    ("product_name", _S),
    ("category_id", _L),
    ("category_name", _S),
    ("department_id", _L),
    ("department_name", _S),
    ("price", T.DecimalType(10, 2)),
)

CUSTOMERS = _struct(
    ("customer_id", _L),
    ("fname", _S),
    ("lname", _S),
    ("segment", _S),
    ("city", _S),
    ("state", _S),
    ("country", _S),
    ("zipcode", _S),
)

SALES_ORDERS = _struct(
    ("order_id", _L),
    ("customer_id", _L),
    ("order_date", _TS),
    ("shipping_date", _TS),
    ("order_status", _S),
    ("delivery_status", _S),
    ("late_delivery_risk", _I),
    ("shipping_mode", _S),
    ("days_for_shipping_real", _I),
    ("days_for_shipment_scheduled", _I),
    ("market", _S),
    ("order_region", _S),
    ("order_country", _S),
    ("order_state", _S),
    ("order_city", _S),
)

ORDER_ITEMS = _struct(
    ("order_item_id", _L),
    ("order_id", _L),
    ("product_id", _L),
    ("quantity", _I),
    ("product_price", T.DecimalType(10, 2)),
    ("discount", T.DecimalType(10, 2)),
    ("discount_rate", T.DecimalType(5, 4)),
    ("sales", T.DecimalType(12, 2)),
    ("profit_ratio", T.DecimalType(6, 4)),
    ("order_item_total", T.DecimalType(12, 2)),
    ("benefit_per_order", T.DecimalType(12, 2)),
)

RAW_SUPPLY_LINES = _struct(
    ("extracted_at", _TS),
    ("landing_seq", _L),
    ("source_file", _S),
    ("order_item_id", _L),
    ("order_id", _L),
    ("order_customer_id", _L),
    ("customer_id", _L),
    ("customer_fname", _S),
    ("customer_lname", _S),
    ("customer_email", _S),
    ("customer_password", _S),
    ("customer_segment", _S),
    ("customer_street", _S),
    ("customer_city", _S),
    ("customer_state", _S),
    ("customer_country", _S),
    ("customer_zipcode", _S),
    ("order_date", _S),
    ("shipping_date", _S),
    ("order_status", _S),
    ("delivery_status", _S),
    ("late_delivery_risk", _I),
    ("shipping_mode", _S),
    ("days_for_shipping_real", _I),
    ("days_for_shipment_scheduled", _I),
    ("market", _S),
    ("order_region", _S),
    ("order_country", _S),
    ("order_state", _S),
    ("order_city", _S),
    ("order_zipcode", _S),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("payment_type", _S),
    ("product_id", _L),
    ("product_name", _S),
    ("product_description", _S),
    ("product_status", _I),
    ("product_image", _S),
    ("category_id", _L),
    ("category_name", _S),
    ("department_id", _L),
    ("department_name", _S),
    ("product_price", T.DoubleType()),
    ("quantity", _L),
    ("discount", T.DoubleType()),
    ("discount_rate", T.DoubleType()),
    ("sales", T.DoubleType()),
    ("order_item_total", T.DoubleType()),
    ("benefit_per_order", T.DoubleType()),
    ("profit_ratio", T.DoubleType()),
    ("sales_per_customer", T.DoubleType()),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "sales_orders": SALES_ORDERS,
    "order_items": ORDER_ITEMS,
    "raw_supply_lines": RAW_SUPPLY_LINES,
}

# Primary key of each typed table.
PRIMARY_KEYS: dict[str, str] = {
    "customers": "customer_id",
    "products": "product_id",
    "sales_orders": "order_id",
    "order_items": "order_item_id",
}

# Columns that may not be null besides the key.
NOT_NULL: dict[str, list[str]] = {
    "sales_orders": ["customer_id"],
    "order_items": ["order_id", "product_id"],
}

# References: (child table, column) -> parent table (keyed by its primary key).
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("sales_orders", "customer_id", "customers"),
    ("order_items", "order_id", "sales_orders"),
    ("order_items", "product_id", "products"),
]

# Declared text sizes in characters, per table and column.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "customers": {
        "fname": 50,
        "lname": 50,
        "segment": 30,
        "city": 50,
        "state": 50,
        "country": 50,
        "zipcode": 20,
    },
    "products": {"product_name": 200, "category_name": 100, "department_name": 100},
    "sales_orders": {
        "order_status": 30,
        "delivery_status": 30,
        "shipping_mode": 30,
        "market": 30,
        "order_region": 50,
        "order_country": 80,
        "order_state": 80,
        "order_city": 80,
    },
}

# Declared integer ranges (inclusive): NUMBER(1), NUMBER(4), NUMBER(6).
NUMERIC_RANGES: dict[str, dict[str, int]] = {
    "sales_orders": {
        "late_delivery_risk": 9,
        "days_for_shipping_real": 9999,
        "days_for_shipment_scheduled": 9999,
    },
    "order_items": {"quantity": 999999},
}
