"""Every query with a stated result equals its reference SQL run in DuckDB."""

import os

import pytest
from erpscope.plans import  outcome_drivers
from erpscope.plans import order_reports as orq
from erpscope.plans import order_reports_sql as orq_sql
from tests.compare import assert_same, duck
from tests.conftest import data_root

DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def cons():
    out = {}
    for ds in DATASETS:
        base = os.path.join(data_root(), ds)
        if os.path.isdir(base):
            out[ds] = (base, duck(base))
    return out


@pytest.mark.parametrize(
    "fn,sql",
    [(orq.top_categories_by_revenue, orq_sql.TOP_CATEGORIES_BY_REVENUE),
     (orq.high_value_late_orders, orq_sql.HIGH_VALUE_LATE_ORDERS),
     (orq.late_rate_by_shipping_mode, orq_sql.LATE_RATE_BY_SHIPPING_MODE)],
    ids=["top_categories", "high_value_late", "late_rate_by_mode"],
)
def test_ordered_reports_keep_order(spark, cons, fn, sql):
    base, con = cons["sf0.01"]
    assert_same(fn(spark, base), con, sql, ordered=True)
