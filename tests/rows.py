"""Builders of small hand-made tables for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from erpscope import schemas
from erpscope.sources.tables import Tables


def make(spark, schema, rows: list[dict]):
    names = [f.name for f in schema.fields]
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def tables(spark, products=(), customers=(), orders=(), items=(), raw=None) -> Tables:
    frames = {
        "products": make(spark, schemas.PRODUCTS, list(products)),
        "customers": make(spark, schemas.CUSTOMERS, list(customers)),
        "sales_orders": make(spark, schemas.SALES_ORDERS, list(orders)),
        "order_items": make(spark, schemas.ORDER_ITEMS, list(items)),
    }
    if raw is not None:
        frames["raw_supply_lines"] = make(spark, schemas.RAW_SUPPLY_LINES, list(raw))
    return Tables.of(spark, **frames)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(x) -> Decimal:
    return Decimal(str(x))
