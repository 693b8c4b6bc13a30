"""Planning reports on small made-up tables, against literal rows or plain calculations."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from erpscope.plans import assortment, customer_growth, downloads, order_history
from erpscope.plans.frame import EmptyScopeError
from erpscope.sources.tables import Tables
from tests.rows import d, tables, ts


def newton(x, y):
    """Optimum of half the squared weights plus the log-loss, by a plain solve."""
    z = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)
    z = np.hstack([z, np.ones((len(z), 1))])
    pen = np.diag([1.0] * x.shape[1] + [0.0])
    w = np.zeros(z.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + pen, z.T @ (p - y) + pen @ w)
    return w


def test_pairs_of_large_orders_are_complete(spark):
    rng = random.Random(1)
    held = [(o, p) for o in range(6) for p in rng.sample(range(40), 3 + 7 * o)]
    items = [{"order_item_id": i, "order_id": o, "product_id": p} for i, (o, p) in enumerate(held + held[:5])]
    items += [{"order_item_id": 999, "order_id": None, "product_id": 1}, {"order_item_id": 998, "order_id": 1, "product_id": None}]
    orders = defaultdict(set)
    for o, p in held:
        orders[o].add(p)
    want = defaultdict(int)
    for own in orders.values():
        for pair in combinations(sorted(own), 2):
            want[pair] += 1
    n = {p: sum(p in own for own in orders.values()) for p in range(40)}
    rows = assortment.product_pairs_of(tables(spark, items=items).order_items, paired=4).collect()
    assert {(r.product_a, r.product_b): r.orders_together for r in rows} == want and len(rows) == len(want)
    for r in rows:
        assert r.lift == pytest.approx(r.orders_together * 6 / (n[r.product_a] * n[r.product_b]))


def _sold(spark, months, rng):
    """Tables with one order per month and random units of three products."""
    orders, items, units = [], [], defaultdict(lambda: np.zeros(months))
    for m in range(months):
        at = dt.datetime(2015 + (m + 4) // 12, (m + 4) % 12 + 1, 9)
        orders.append({"order_id": m, "order_date": at})
        for p in (1, 2, 3):
            if p != 3 or m == 5:
                q = rng.randrange(1, 6) + (m if p == 2 else 0)
                items.append({"order_item_id": len(items), "order_id": m, "product_id": p, "quantity": q})
                units[p][m] += q
    items.append({"order_item_id": 10_000, "order_id": 0, "product_id": 4})
    units[4] += 0
    return tables(spark, orders=orders, items=items), units


def test_forecast_equals_a_fit_per_product(spark):
    t, units = _sold(spark, 30, random.Random(2))
    x = np.array([[1, i, *((i + 4) % 12 == m for m in range(1, 12))] for i in range(33)], float)
    found = {(r.product_id, r.month): r.forecast_units for r in assortment.product_demand_forecast(spark, t).collect()}
    assert len(found) == 12
    for p, own in units.items():
        fit = x @ np.linalg.lstsq(x[:30], own, rcond=None)[0]
        for h, month in enumerate([dt.date(2017, 11, 1), dt.date(2017, 12, 1), dt.date(2018, 1, 1)]):
            assert found[p, month] == pytest.approx(max(fit[30 + h], 0), abs=2e-6)
    short = assortment.product_demand_forecast(spark, _sold(spark, 12, random.Random(2))[0]).collect()
    assert len(short) == 12 and {r.forecast_units for r in short} == {None}


def test_reorder_probability_equals_a_plain_fit(spark):
    rng = random.Random(3)
    start, orders = dt.datetime(2017, 1, 1), []
    for c in range(80):
        for _ in range(rng.randrange(1, 6)):
            at = start + dt.timedelta(minutes=rng.randrange(400 * 1440))
            orders.append({"order_id": len(orders), "customer_id": c, "order_date": at})
    latest = max(o["order_date"] for o in orders)
    then = latest - dt.timedelta(days=90)
    days = lambda a, b: (b - a).total_seconds() / 86400

    def features(c, at):
        own = [o["order_date"] for o in orders if o["customer_id"] == c and o["order_date"] <= at]
        return own and [np.log1p(v) for v in (days(max(own), at), days(min(own), at), len(own))]

    known = [c for c in range(80) if features(c, then)]
    x = np.array([features(c, then) for c in known])
    y = np.array([any(o["customer_id"] == c and o["order_date"] > then for o in orders) for c in known], float)
    w = newton(x, y)
    more = [*orders, orders[0], {"order_id": 9999, "customer_id": None, "order_date": latest}, {"order_id": 9998, "customer_id": 500}]
    found = {r.customer_id: r.reorder_probability for r in customer_growth.customer_reorder_forecast(spark, tables(spark, orders=more)).collect()}
    assert set(found) == {o["customer_id"] for o in orders}
    for c in found:
        z = (np.array(features(c, latest)) - x.mean(0)) / x.std(0)
        assert found[c] == pytest.approx(1 / (1 + np.exp(-(z @ w[:3] + w[3]))), rel=1e-6)
    once = tables(spark, orders=[{"order_id": 1, "customer_id": 1, "order_date": latest}])
    assert [tuple(r) for r in customer_growth.customer_reorder_forecast(spark, once).collect()] == [(1, None)]


def test_status_versions_join_equal_neighbours(spark):
    week = [ts(f"2018-01-0{i}") for i in range(1, 7)]
    line = lambda seq, order, at, status: {"landing_seq": seq, "order_id": order, "extracted_at": week[at], "order_status": status}
    raw = [line(1, 1, 0, " PENDING"), line(2, 1, 1, "PENDING"), line(3, 1, 2, "COMPLETE"), line(4, 1, 2, "NA"), line(5, 1, 3, "PENDING"),
           line(6, 2, 4, "CLOSED"), line(7, 3, 1, "n/a"), line(8, 4, 5, "CLOSED"), line(9, 4, 5, "ON_HOLD"), line(9, 4, 5, "ON_HOLD")]
    orders = [{"order_id": 1, "order_status": "PENDING"}, {"order_id": 1, "order_status": "PENDING "}, {"order_id": 2, "order_status": "CLOSED"},
              {"order_id": 2, "order_status": "PENDING"}, {"order_id": 3, "order_status": "COMPLETE"}, {"order_id": 5}]
    t = tables(spark, orders=orders, raw=list(reversed(raw)))
    assert {tuple(r) for r in order_history.order_status_history(spark, t).collect()} == {
        (1, 1, "PENDING", None, week[2]), (1, 2, "COMPLETE", week[2], week[3]), (1, 3, "PENDING", week[3], None),
        (2, 1, "CLOSED", week[4], None), (3, 1, "COMPLETE", None, None), (4, 1, "ON_HOLD", week[5], None),
    }


def test_downloads_are_published_together(spark, scratch):
    order = {"order_id": 1, "customer_id": 1, "order_date": ts("2017-05-01 10:00:00"), "market": "Europe", "shipping_mode": "Ground", "late_delivery_risk": 1}
    t = tables(
        spark, products=[{"product_id": i, "product_name": f'odd "{i}", name ', "category_name": "c"} for i in (1, 2)],
        customers=[{"customer_id": 1, "segment": "Household", "country": "Malta"}], orders=[order],
        items=[{"order_item_id": i, "order_id": 1, "product_id": i, "sales": d(9), "benefit_per_order": d(-i)} for i in (1, 2)],
    )
    dates = {"start": "2017-01-01", "end": "2018-01-01"}
    rows = {tuple(r) for r in downloads.report_downloads(spark, t, scratch, **dates).collect()}
    assert rows == {("product_delivery_detail.csv", 2, -3.0), ("loss_making_products.csv", 2, -3.0), ("top_customers.csv", 1, -3.0)}
    first = downloads.latest_downloads(spark, scratch)
    with open(f"{first.removeprefix('file:')}/loss_making_products.csv", encoding="utf-8") as file:
        assert file.read().split("\n")[:2] == [
            "category_name,product_name,orders,revenue,profit,avg_discount_pct", 'c,"odd ""2"", name ",1,9.0,-2.0,']
    with pytest.raises(EmptyScopeError):
        downloads.report_downloads(spark, t, scratch, markets=["Africa"], **dates)
    assert downloads.latest_downloads(spark, scratch) == first
    downloads.report_downloads(spark, t, scratch, markets=["Europe"], **dates)
    assert downloads.latest_downloads(spark, scratch) > first
