"""Small random tables with nulls, repeats, zeros and duplicate keys (made up for tests)."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from erpscope import schemas


def _maybe(rng, v, p=0.15):
    return None if rng.random() < p else v


def _dec(rng, lo, hi, scale):
    q = Decimal(1).scaleb(-scale)
    return Decimal(str(round(rng.uniform(lo, hi), scale))).quantize(q)


def _arrow_schema(struct):
    m = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64(),
         "timestamp_ntz": pa.timestamp("us")}
    fields = []
    for f in struct.fields:
        t = f.dataType.simpleString()
        if t.startswith("decimal"):
            p, s = t[8:-1].split(",")
            fields.append(pa.field(f.name, pa.decimal128(int(p), int(s))))
        else:
            fields.append(pa.field(f.name, m[t]))
    return pa.schema(fields)


def write_random_tables(folder: str, seed: int, n_orders: int = 60) -> str:
    rng = random.Random(seed)
    modes = ["Ground", "ground", "Two Day", None, "Same Day"]
    markets = ["Europe", "Africa", None, "Asia Pacific"]
    statuses = ["COMPLETE", "CANCELED", "SUSPECTED_FRAUD", "PENDING", None]
    cats = ["Electronics", "Camping ", "Two  blanks", None]
    products = [dict(product_id=i, product_name=_maybe(rng, f"P{i % 7}"), category_id=i % 4,
                     category_name=rng.choice(cats), department_id=i % 3,
                     department_name=_maybe(rng, rng.choice(["Tech", "Outdoors "])),
                     price=_dec(rng, 1, 50, 2)) for i in range(1, 13)]
    customers = []
    for i in range(1, 16):
        row = dict(customer_id=_maybe(rng, i, 0.05), fname=_maybe(rng, f"F{i}"), lname=_maybe(rng, f"L{i}"),
                   segment=_maybe(rng, rng.choice(["Household", "Enterprise"])),
                   country=_maybe(rng, rng.choice(["Chile", "FRANCE"])), zipcode=_maybe(rng, "00123"))
        customers.append(row)
        if rng.random() < 0.2:
            customers.append(dict(row) if rng.random() < 0.5 else {**row, "city": "Other"})
    orders = []
    base = dt.datetime(2017, 10, 1)
    for i in range(1, n_orders + 1):
        day = base + dt.timedelta(days=rng.randint(0, 100))
        when = day if rng.random() < 0.3 else day + dt.timedelta(minutes=rng.randint(1, 1439))
        real, sched = _maybe(rng, rng.randint(-1, 6)), _maybe(rng, rng.randint(1, 4))
        row = dict(order_id=i, customer_id=_maybe(rng, rng.randint(1, 17), 0.05), order_date=_maybe(rng, when, 0.05),
                   order_status=rng.choice(statuses), delivery_status=_maybe(rng, rng.choice(["Late delivery", "Shipping on time"])),
                   late_delivery_risk=_maybe(rng, rng.randint(0, 1), 0.1), shipping_mode=rng.choice(modes),
                   days_for_shipping_real=real, days_for_shipment_scheduled=sched, market=rng.choice(markets),
                   order_region=_maybe(rng, rng.choice(["West", "West ", "East"])))
        orders.append(row)
        if rng.random() < 0.1:
            orders.append({**row, "order_status": "CLOSED"} if rng.random() < 0.5 else dict(row))
    items = []
    for i in range(1, 3 * n_orders):
        sales = _maybe(rng, _dec(rng, 0, 300, 2), 0.05)
        rate = _maybe(rng, rng.choice([Decimal("0.0500"), Decimal("0.1000"), _dec(rng, 0, 0.25, 4)]), 0.1)
        row = dict(order_item_id=i, order_id=_maybe(rng, rng.randint(1, n_orders + 3), 0.05),
                   product_id=_maybe(rng, rng.randint(1, 14), 0.05), quantity=_maybe(rng, rng.randint(0, 5)),
                   sales=sales, discount_rate=rate, benefit_per_order=_maybe(rng, _dec(rng, -50, 60, 2)),
                   profit_ratio=_maybe(rng, _dec(rng, -2, 0.99, 4)), order_item_total=sales)
        items.append(row)
        if rng.random() < 0.1:
            items.append(dict(row) if rng.random() < 0.5 else {**row, "quantity": 9})
    raw = []
    for seq in range(1, 40):
        oid = rng.randint(1, n_orders + 10)
        at = dt.datetime(2018, 1, 1 + rng.randint(0, 3) * 7, 6)
        row = {f.name: None for f in schemas.RAW_SUPPLY_LINES.fields}
        row.update(extracted_at=at, landing_seq=seq, source_file=f"x{at.day}.csv", order_item_id=rng.randint(1, 3 * n_orders),
                   order_id=oid, order_customer_id=rng.randint(1, 17), customer_id=_maybe(rng, rng.randint(1, 17)),
                   customer_fname=rng.choice(["Zoë", " NA ", "", "Ann"]), customer_segment=rng.choice(["Household", "null", None]),
                   order_date=rng.choice(["1/5/2018 9:05", "", "31/12/2017 25:61", "None", "12/31/2017 23:59"]),
                   order_status=rng.choice(["COMPLETE", " COMPLETE ", "CANCELED"]), late_delivery_risk=rng.randint(0, 1),
                   shipping_mode=rng.choice(["Ground", "n/a"]), market=rng.choice(["Europe", "NaN"]),
                   product_id=rng.randint(1, 14), product_price=rng.uniform(1, 100), quantity=rng.choice([1, 2, 10_000_000]),
                   discount_rate=rng.choice([0.05, 12.5]), sales=rng.uniform(1, 300), profit_ratio=rng.uniform(-1, 1),
                   benefit_per_order=rng.uniform(-50, 50), order_item_total=rng.uniform(1, 300), discount=rng.uniform(0, 5),
                   payment_type=rng.choice(["DEBIT", "CASH", None]))
        raw.append(row)
        if rng.random() < 0.15:
            raw.append(dict(row))
    data = {"products": products, "customers": customers, "sales_orders": orders, "order_items": items,
            "raw_supply_lines": raw}
    os.makedirs(folder, exist_ok=True)
    for name, rows in data.items():
        struct = schemas.TABLE_SCHEMAS[name]
        cols = {f.name: [r.get(f.name) for r in rows] for f in struct.fields}
        pq.write_table(pa.table(cols, schema=_arrow_schema(struct)), os.path.join(folder, f"{name}.parquet"))
    return folder
