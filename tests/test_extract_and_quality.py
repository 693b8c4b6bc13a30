"""Extract quarantine, normalisation, merges and typed loads on hand-made rows."""

import contextlib
import io
import math

from pyspark.sql import functions as F

from erpscope.plans import extract_jobs as exj
from erpscope.plans import quality as dq
from tests.rows import d, tables, ts

# Made-up extract lines for the tests; names and values are invented.


def _line(seq, oid, iid, at="2018-01-01 06:00", **kw):
    base = dict(extracted_at=ts(at), landing_seq=seq, source_file=f"x_{at[:10]}.csv", order_item_id=iid,
                order_id=oid, order_customer_id=7, customer_id=7, customer_fname="Zoë",
                customer_lname="Ng ", customer_segment="Household", customer_country="Chile",
                customer_zipcode="01234", order_date="1/31/2018 22:56", shipping_date="2/2/2018 9:05",
                order_status="COMPLETE", delivery_status="Late delivery", late_delivery_risk=1,
                shipping_mode="Ground", days_for_shipping_real=3, days_for_shipment_scheduled=2,
                market="Europe", order_region="West", product_id=5, product_name="Tent ",
                category_id=1, category_name="Camping", department_id=2, department_name="Outdoors",
                product_price=27.989999771118164, quantity=2, discount=0.5, discount_rate=0.0125,
                sales=55.97999954223633, order_item_total=55.48, benefit_per_order=-3.005,
                profit_ratio=-0.05416)
    base.update(kw)
    return base


def test_quarantine_reasons_and_null_markers(spark):
    raw = [
        _line(1, 10, 100),
        _line(1, 10, 100),  # landed twice
        _line(2, 11, 101, order_date="31/12/2017 25:61"),
        _line(3, 12, 102, quantity=10_000_000, discount_rate=12.5),
        _line(4, 13, 103, sales=1e11),
        _line(5, 14, 104, order_date=" NA ", shipping_date="", market="n/a", customer_segment="  "),
    ]
    t = tables(spark, raw=raw)
    q = sorted((r.landing_seq, r.reason) for r in exj.extract_quarantine(spark, t).collect())
    assert q == [(2, "bad_date"), (3, "quantity_range"), (3, "rate_range"), (4, "amount_range")]
    orders = {r.order_id: r for r in exj.normalise_orders(spark, t).collect()}
    assert set(orders) == {10, 14}
    assert orders[14].order_date is None and orders[14].market is None
    assert orders[10].order_date == ts("2018-01-31 22:56")
    cust = exj.normalise_customers(spark, t).collect()[0]
    assert (cust.lname, cust.zipcode) == ("Ng ", "01234")
    items = {r.order_item_id: r for r in exj.normalise_order_items(spark, t).collect()}
    assert items[100].product_price == d("27.99") and items[100].benefit_per_order == d("-3.01")
    assert items[100].discount_rate == d("0.0125")


def test_amounts_and_rates_are_judged_as_if_rounded(spark):
    lines, bad = [_line(0, 1, 1, sales=None, profit_ratio=None)], set()
    limits = [(c, 4, 10) for c in exj.RATE_FIELDS] + [(c, 2, 10**n) for c, n in exj.MONEY_DIGITS.items()]
    for c, places, limit in limits:
        edge = limit - 0.5 * 10**-places
        for x in (edge, math.nextafter(edge, 0), math.nextafter(edge, math.inf), math.inf, math.nan, 0.0):
            for value in (x, -x):
                rounded = spark.range(1).select(F.abs(F.round(F.lit(value), places)) >= float(limit)).first()[0]
                lines.append(_line(len(lines), 1, 1, **{c: value}))
                bad |= {lines[-1]["landing_seq"]} if rounded else set()
    raw = tables(spark, raw=lines).raw_supply_lines
    found = {r.landing_seq for r in exj.extract_quarantine_of(raw).collect()}
    assert found == bad and 0 < len(bad) < len(lines)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        exj.good_lines(raw).explain()
    assert "round(" not in plan.getvalue()  # rounding all amounts of all lines is slow


def test_newest_version_wins_regardless_of_arrival(spark):
    raw = [
        _line(20, 30, 300, at="2018-01-08 06:00", order_status="CANCELED"),
        _line(10, 30, 300, at="2018-01-01 06:00", order_status="PENDING"),
        _line(11, 30, 300, at="2018-01-08 06:00", order_status="CLOSED"),
    ]
    t = tables(spark, raw=raw)
    assert exj.normalise_orders(spark, t).collect()[0].order_status == "CANCELED"


def test_merge_replaces_keys_keeps_repeats_and_is_idempotent(spark):
    existing = [dict(order_id=30, order_status="PENDING"), dict(order_id=31, order_status="X"),
                dict(order_id=31, order_status="X"), dict(order_id=None, order_status="Y")]
    t = tables(spark, orders=existing, raw=[_line(1, 30, 300, order_status="COMPLETE"),
                                             _line(2, 40, 400)])
    merged = exj.merge_orders(spark, t)
    got = sorted((r.order_id or 0, r.order_status) for r in merged.collect())
    assert got == [(0, "Y"), (30, "COMPLETE"), (31, "X"), (31, "X"), (40, "COMPLETE")]
    t2 = tables(spark, orders=[r.asDict() for r in merged.collect()], raw=t.raw_supply_lines.collect()
                and [r.asDict() for r in t.raw_supply_lines.collect()])
    again = sorted((r.order_id or 0, r.order_status) for r in exj.merge_orders(spark, t2).collect())
    assert again == got


def test_loads_reject_each_rule_once(spark):
    customers = [dict(customer_id=1, fname="A"), dict(customer_id=1, fname="A"),  # exact repeat: kept
                 dict(customer_id=2, fname="B"), dict(customer_id=2, fname="C"),  # conflict
                 dict(customer_id=None, fname="D"),  # null key
                 dict(customer_id=3, lname="x" * 51)]  # too long
    products = [dict(product_id=5, product_name="P")]
    orders = [dict(order_id=10, customer_id=1), dict(order_id=11, customer_id=2),  # orphan: 2 rejected
              dict(order_id=12, customer_id=None), dict(order_id=13, customer_id=1, days_for_shipping_real=10000)]
    items = [dict(order_item_id=100, order_id=10, product_id=5, quantity=1),
             dict(order_item_id=101, order_id=11, product_id=5), dict(order_item_id=102, order_id=10, product_id=6)]
    t = tables(spark, products, customers, orders, items)
    assert [r.customer_id for r in dq.load_customers(spark, t).collect()] == [1]
    assert [r.order_id for r in dq.load_orders(spark, t).collect()] == [10]
    assert [r.order_item_id for r in dq.load_order_items(spark, t).collect()] == [100]
    rejects = {(r.table_name, r.key_value, r.rule): r.n_rows for r in dq.quality_rejects(spark, t).collect()}
    assert rejects == {
        ("customers", 2, "pk_conflict"): 2,
        ("customers", None, "pk_null"): 1,
        ("customers", 3, "max_length"): 1,
        ("sales_orders", 11, "fk_orphan"): 1,
        ("sales_orders", 12, "not_null"): 1,
        ("sales_orders", 13, "numeric_range"): 1,
        ("order_items", 101, "fk_orphan"): 1,
        ("order_items", 102, "fk_orphan"): 1,
    }
    report = {(r.table_name, r.rule, r.column_name): r.violations for r in dq.quality_report(spark, t).collect()}
    assert len(report) == 36
    assert report[("customers", "pk_duplicate", "customer_id")] == 2
    assert report[("order_items", "fk_orphan", "product_id")] == 1
    assert report[("sales_orders", "fk_orphan", "customer_id")] == 0


def test_table_jobs_write_new_folders(spark, scratch):
    import os

    import pytest

    from tests.conftest import sf_dir

    base = sf_dir("sf0.001")
    n = {r.table_name: r.n_rows for r in exj.write_normalised_tables(spark, base, os.path.join(scratch, "n")).collect()}
    assert n["sales_orders"] == exj.normalise_orders(spark, base).count()
    m = {r.table_name: r.n_rows for r in exj.write_merged_tables(spark, base, os.path.join(scratch, "m")).collect()}
    assert m["order_items"] == exj.merge_order_items(spark, base).count()
    q = {r.table_name: r.n_rows for r in dq.write_typed_tables(spark, base, os.path.join(scratch, "q")).collect()}
    assert q["customers"] == dq.load_customers(spark, base).count()
    with pytest.raises(Exception):
        exj.write_normalised_tables(spark, base, os.path.join(scratch, "n"))  # never overwrites


def test_nan_amounts_are_quarantined_not_cast(spark):
    raw = [_line(1, 10, 100, sales=float("nan")), _line(2, 11, 101, profit_ratio=float("inf"))]
    t = tables(spark, raw=raw)
    q = sorted((r.landing_seq, r.reason) for r in exj.extract_quarantine(spark, t).collect())
    assert q == [(1, "amount_range"), (2, "rate_range")]
    assert exj.normalise_order_items(spark, t).count() == 0


def test_profile_counts_the_columns_of_the_file(spark, scratch):
    from erpscope.plans.extract_jobs import extract_profile
    from erpscope.schemas import RAW_SUPPLY_LINES

    # One column more than the jobs read.
    rows = spark.createDataFrame([], RAW_SUPPLY_LINES).selectExpr("*", "1 AS note")
    rows.write.parquet(f"{scratch}/raw_supply_lines.parquet")
    found = extract_profile(spark, scratch).first()
    assert (found.n_rows, found.n_columns) == (0, len(RAW_SUPPLY_LINES.fields) + 1)


def test_rows_with_two_missing_parents_or_no_key_count_once(spark):
    items = [dict(order_item_id=1, order_id=9, product_id=9), dict(order_item_id=1, order_id=9, product_id=9),
             dict(order_item_id=2, order_id=10, product_id=None), dict(order_item_id=2, order_id=9),
             dict(order_item_id=None, order_id=10, product_id=9), dict(order_item_id=None, quantity=1_000_000),
             dict(order_item_id=3, order_id=10, product_id=5)]
    orders = [dict(order_id=10, customer_id=4), dict(order_id=None, customer_id=5)]
    t = tables(spark, [dict(product_id=5)], [dict(customer_id=4)], orders, items)
    rejects = {(r.table_name, r.key_value, r.rule): r.n_rows for r in dq.quality_rejects(spark, t).collect()}
    assert {k[1:]: n for k, n in rejects.items() if k[0] == "sales_orders"} == {
        (None, "pk_null"): 1, (None, "fk_orphan"): 1}
    found = {k[1:]: n for k, n in rejects.items() if k[0] == "order_items" and k[2] not in ("not_null", "numeric_range")}
    assert found == {(1, "fk_orphan"): 2, (2, "fk_orphan"): 1, (2, "pk_conflict"): 2,
                     (None, "pk_null"): 2, (None, "fk_orphan"): 1}
    assert [r.order_item_id for r in dq.load_order_items(spark, t).collect()] == [3]
