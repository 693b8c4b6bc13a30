"""Semantics of the reports on small hand-made tables."""

import datetime as dt

import pytest

from erpscope.plans import frame as frm
from erpscope.plans import frame_reports as frr
from erpscope.plans import order_reports as orq
from tests.rows import d, tables, ts


def _order(oid, **kw):
    base = dict(order_id=oid, customer_id=1, order_date=ts("2018-01-10 00:00"), order_status="COMPLETE",
                delivery_status="Late delivery", late_delivery_risk=1, shipping_mode="Ground",
                days_for_shipping_real=5, days_for_shipment_scheduled=4, market="Europe",
                order_region="West")
    base.update(kw)
    return base


def _item(iid, oid, pid=1, sales="10.00", **kw):
    base = dict(order_item_id=iid, order_id=oid, product_id=pid, quantity=1, sales=d(sales),
                discount_rate=d("0.05"), benefit_per_order=d("1.00"), profit_ratio=d("0.1"))
    base.update(kw)
    return base


# Products, customers and orders below are made up for the tests.
PRODUCTS = [dict(product_id=1, product_name="Desk lantern ", category_id=13, category_name="Electronics",
                 department_id=1, department_name="Tech", price=d("10.00")),
            dict(product_id=2, product_name="Tent", category_id=37, category_name="Electronics",
                 department_id=2, department_name="Outdoors ", price=d("20.00")),
            dict(product_id=3, product_name="Ball", category_id=5, category_name=None,
                 department_id=2, department_name="Outdoors ", price=d("5.00"))]
CUSTOMERS = [dict(customer_id=1, fname=None, lname="Smith", segment="Household", country="France"),
             dict(customer_id=2, fname="Ana", lname="Peña", segment=None, country="Spain")]


def test_null_name_part_is_empty_and_category_names_merge(spark):
    t = tables(spark, PRODUCTS, CUSTOMERS, [_order(1), _order(2, customer_id=2)],
               [_item(1, 1, 1), _item(2, 1, 2), _item(3, 2, 3, "7.00")])
    top = {r.customer_id: r for r in orq.top_customers_by_spend(spark, t).collect()}
    assert top[1].customer_name == " Smith"
    cats = {r.category_name: r for r in orq.top_categories_by_revenue(spark, t).collect()}
    assert cats["Electronics"].total_revenue == d("20.00")
    assert None in cats  # a null category is a group on the order surface
    frame_cats = {r.category_name for r in frr.top_categories_frame(spark, t).collect()}
    assert frame_cats == {"Electronics"}  # the frame surface drops it


def test_rates_round_half_up_on_exact_values(spark):
    # 29 late of 200 orders: 14.5 % exactly; 1 of 8 orders: 12.5 %.
    orders = [_order(i, late_delivery_risk=1 if i <= 29 else 0) for i in range(1, 201)]
    orders += [_order(1000 + i, shipping_mode="Air", late_delivery_risk=1 if i == 0 else 0,
                      days_for_shipping_real=4 + (1 if i < 3 else 0)) for i in range(8)]
    t = tables(spark, PRODUCTS, CUSTOMERS, orders, [])
    got = {r.shipping_mode: r for r in orq.late_rate_by_shipping_mode(spark, t).collect()}
    assert got["Ground"].late_delivery_pct == 14.5
    assert got["Air"].late_delivery_pct == 12.5
    assert got["Air"].avg_delay_days == 0.38  # 3/8 = 0.375 rounds up


def test_frame_display_rounds_half_to_even(spark):
    # 1 late line of 400 is 0.25 %: half-even gives 0.2, half-up would give 0.3.
    orders = [_order(i, late_delivery_risk=1 if i == 1 else 0) for i in range(1, 401)]
    items = [_item(i, i, 1) for i in range(1, 401)]
    t = tables(spark, PRODUCTS, CUSTOMERS, orders, items)
    row = frr.product_delivery_detail(spark, t).collect()[0]
    assert row.late_pct == 0.2


def test_end_date_is_taken_at_midnight(spark):
    orders = [_order(1, order_date=ts("2018-01-31 00:00")), _order(2, order_date=ts("2018-01-31 10:00")),
              _order(3, order_date=ts("2018-01-02 08:00"))]
    items = [_item(1, 1), _item(2, 2), _item(3, 3)]
    t = tables(spark, PRODUCTS, CUSTOMERS, orders, items)
    kept = {r.order_id for r in frm.filtered_frame(spark, t, start="2018-01-01", end="2018-01-31").collect()}
    assert kept == {1, 3}
    kept_default = {r.order_id for r in frm.filtered_frame(spark, t).collect()}
    assert kept_default == {1, 3}  # defaults end at midnight of the latest day too
    share = frm.scope_share(spark, t).collect()[0]
    assert (share.in_scope, share.total_rows) == (2, 3)


def test_null_market_mode_or_date_never_pass(spark):
    orders = [_order(1), _order(2, market=None), _order(3, shipping_mode=None), _order(4, order_date=None)]
    t = tables(spark, PRODUCTS, CUSTOMERS, orders, [_item(i, i) for i in range(1, 5)])
    assert {r.order_id for r in frm.filtered_frame(spark, t).collect()} == {1}


def test_empty_scope_is_an_error(spark):
    t = tables(spark, PRODUCTS, CUSTOMERS, [_order(1)], [_item(1, 1)])
    with pytest.raises(frm.EmptyScopeError, match="no records match"):
        frm.filtered_frame(spark, t, markets=["Mars"])


def test_month_gaps_are_filled_with_zero(spark):
    orders = [_order(1, order_date=ts("2018-01-05 00:00")), _order(2, order_date=ts("2018-03-07 00:00"))]
    t = tables(spark, PRODUCTS, CUSTOMERS, orders, [_item(1, 1), _item(2, 2)])
    got = [(r.month_end, r.orders) for r in frr.monthly_orders_filled(spark, t).collect()]
    assert got == [(dt.date(2018, 1, 31), 1), (dt.date(2018, 2, 28), 0), (dt.date(2018, 3, 31), 1)]
    months = [r.order_month for r in orq.monthly_order_volume(spark, t).collect()]
    assert months == ["2018-01", "2018-03"]  # the order surface omits empty months


@pytest.mark.parametrize(
    "rate,band",
    [("-0.0100", None), ("0.0000", 1), ("0.0500", 1), ("0.1000", 2), ("0.1500", 3),
     ("0.2000", 4), ("1.0000", 5), (None, None)],
)
def test_discount_bands_are_closed_on_the_right(spark, rate, band):
    items = [_item(1, 1, discount_rate=None if rate is None else d(rate))]
    t = tables(spark, PRODUCTS, CUSTOMERS, [_order(1)], items)
    got = [r.band_no for r in frr.margin_by_discount_band(spark, t).collect()]
    assert got == ([] if band is None else [band])


def test_all_null_measure_is_zero_on_frame_and_null_on_orders(spark):
    items = [_item(1, 1, benefit_per_order=None)]
    t = tables(spark, PRODUCTS, CUSTOMERS, [_order(1)], items)
    assert frr.profit_by_market_frame(spark, t).collect()[0].profit == 0.0
    assert orq.profit_by_market(spark, t).collect()[0].total_profit is None


def test_top_k_ties_break_on_the_key(spark):
    orders = [_order(i, customer_id=i) for i in range(1, 13)]
    customers = [dict(customer_id=i, fname="A", lname=str(i), segment="S", country="C") for i in range(1, 13)]
    items = [_item(i, i, sales="5.00") for i in range(1, 13)]
    t = tables(spark, PRODUCTS, customers, orders, items)
    ids = [r.customer_id for r in orq.top_customers_by_spend(spark, t).collect()]
    assert ids == list(range(1, 11))


def test_mean_order_value_covers_all_lines(spark):
    # Order 2 is cancelled but still counts in the mean (10 + 30 + 2) / 3 = 14.
    orders = [_order(1), _order(2, order_status="CANCELED"), _order(3), _order(4, late_delivery_risk=0)]
    items = [_item(1, 1, sales="10.00"), _item(2, 2, sales="30.00"), _item(3, 3, sales="2.00"),
             _item(4, 4, sales="50.00")]
    # order 4 is not late; its 50 still raises the mean to (10+30+2+50)/4 = 23.
    t = tables(spark, PRODUCTS, CUSTOMERS, orders, items)
    assert orq.high_value_late_orders(spark, t).collect() == []
    t2 = tables(spark, PRODUCTS, CUSTOMERS, orders[:3], items[:3])
    assert [r.order_id for r in orq.high_value_late_orders(spark, t2).collect()] == []
    items3 = items[:3] + [_item(5, 1, sales="20.00")]
    t3 = tables(spark, PRODUCTS, CUSTOMERS, orders[:3], items3)
    assert [r.order_id for r in orq.high_value_late_orders(spark, t3).collect()] == [1]


def test_orders_without_lines_count_on_order_grain_only(spark):
    t = tables(spark, PRODUCTS, CUSTOMERS, [_order(1), _order(2)], [_item(1, 1)])
    assert orq.late_rate_by_shipping_mode(spark, t).collect()[0].total_orders == 2
    assert orq.profit_by_market(spark, t).collect()[0].total_orders == 1


def test_repeated_parent_rows_multiply_lines(spark):
    t = tables(spark, PRODUCTS, CUSTOMERS + CUSTOMERS[:1], [_order(1), _order(1)], [_item(1, 1)])
    assert frm.wide_frame(spark, t).count() == 4
    spend = orq.top_customers_by_spend(spark, t).collect()[0]
    assert spend.lifetime_spend == d("40.00")


def test_kpi_display_text(spark):
    items = [_item(i, i, sales="1500000.00") for i in range(1, 5)]
    t = tables(spark, PRODUCTS, CUSTOMERS, [_order(i) for i in range(1, 5)], items)
    row = frr.kpi_display(spark, t).collect()[0]
    assert row.revenue_text == "$6.00M" and row.late_pct_text == "100.0%" and row.gap_text == "+1.0 days"


def test_repeat_interval_equals_mean_of_consecutive_gaps(spark):
    import random

    import pandas as pd

    rng = random.Random(5)
    orders = []
    for i in range(1, 200):
        cust = 1 if i % 3 == 0 else rng.randint(2, 12)  # customer 1 holds a third of the orders
        when = ts("2017-01-01 00:00") + dt.timedelta(minutes=rng.randint(0, 500_000))
        orders.append(_order(i, customer_id=cust, order_date=when))
    orders.append(_order(500, customer_id=2, order_date=orders[1]["order_date"]))  # same time twice
    t = tables(spark, PRODUCTS, CUSTOMERS, orders, [])
    got = {r.customer_id: r.mean_days_between_orders for r in orq.customer_repeat_interval(spark, t).collect()}
    pdf = pd.DataFrame([(o["customer_id"], o["order_date"]) for o in orders], columns=["c", "d"]).sort_values(["c", "d"])
    want = {}
    for c, grp in pdf.groupby("c"):
        if len(grp) >= 2:
            want[c] = grp["d"].diff().dropna().dt.total_seconds().mean() / 86400
    assert got.keys() == want.keys()
    assert all(abs(got[c] - want[c]) < 1e-9 for c in want)


def test_order_grain_and_line_grain_late_rates_differ(spark):
    # Order 1 is late with three lines, order 2 on time with one line.
    orders = [_order(1, late_delivery_risk=1), _order(2, late_delivery_risk=0)]
    items = [_item(1, 1), _item(2, 1), _item(3, 1), _item(4, 2)]
    t = tables(spark, PRODUCTS, CUSTOMERS, orders, items)
    assert orq.late_rate_by_shipping_mode(spark, t).collect()[0].late_delivery_pct == 50.0
    assert frr.late_pct_by_mode(spark, t).collect()[0].late_pct == 75.0


def test_zero_revenue_gives_a_null_margin_not_an_error(spark):
    items = [_item(1, 1, sales="0.00", benefit_per_order=d("-2.00"))]
    t = tables(spark, PRODUCTS, CUSTOMERS, [_order(1)], items)
    row = frr.margin_by_department(spark, t).collect()[0]
    assert row.revenue == 0.0 and row.margin_pct is None
