"""Physical plan shapes that matter at scale, read from explain()."""

import contextlib
import io
import re

import pytest

from erpscope.plans import extract_jobs as ex
from erpscope.plans import frame as frm
from erpscope.plans import frame_reports as frr
from erpscope.plans import order_reports as orq
from erpscope.plans import quality as dq
from erpscope.plans import refresh as rfr
from erpscope.operators.survivor import latest_per_key
from erpscope.sources.tables import Tables
from tests.conftest import sf_dir


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_frame_filters_reach_the_orders_scan(spark):
    t = frm.as_tables(spark, sf_dir("sf0.01"))
    plan = _plan(frm.scoped_frame(t, check_empty=False))
    pushed = [ln for ln in plan.splitlines() if "PushedFilters" in ln and "market" in ln]
    assert pushed, plan
    assert "IsNotNull(shipping_mode)" in pushed[0] and "LessThanOrEqual(order_date" in pushed[0]


def test_reports_read_only_their_columns_and_broadcast_the_catalogue(spark):
    plan = _plan(orq.top_categories_by_revenue(spark, sf_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert "struct<order_id:bigint,product_id:bigint,quantity:int,sales:decimal(12,2)>" in schemas
    assert "struct<product_id:bigint,category_name:string>" in schemas
    assert "BroadcastHashJoin" in plan


def _final_plan(df) -> str:
    """The adaptive plan after a run, in which repeated exchanges are reused."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[plan.index("Final Plan") : plan.index("Initial Plan")]


def test_mean_order_value_reuses_the_grouped_lines(spark):
    for report in (orq.high_value_late_orders, orq.high_value_late_orders_by_market):
        plan = _final_plan(report(spark, sf_dir("sf0.01")))
        assert "ReusedExchange" in plan
        lines = [ln for ln in plan.splitlines() if "FileScan" in ln and "sales#" in ln]
        # the second scan only fetches lines without an order
        assert sorted("isnull(order_id" in ln for ln in lines) == [False, True]


def test_findings_build_the_frame_once(spark):
    plan = _final_plan(frr.findings(spark, sf_dir("sf0.01")))
    assert len([ln for ln in plan.splitlines() if "FileScan" in ln and "benefit_per_order#" in ln]) == 1


def test_findings_of_no_rows(spark):
    t = frm.as_tables(spark, sf_dir("sf0.001"))
    row = frr.findings_of(frm.scoped_frame(t, check_empty=False).limit(0)).first()
    assert (row.revenue, row.orders, row.customers, row.profit, row.loss_value) == (0, 0, 0, 0, 0)
    assert row.late_pct is None and row.worst_mode is None and row.loss_share_pct is None


def test_typed_loads_group_rows_once_per_key(spark):
    plan = _final_plan(dq.load_order_items(spark, sf_dir("sf0.01")))
    assert len(re.findall(r"\bExchange hashpartitioning", plan)) <= 6


def test_rejects_move_the_rows_of_each_table_once(spark):
    plan = _final_plan(dq.quality_rejects(spark, sf_dir("sf0.01")))
    assert len(re.findall(r"partial_max\(struct", plan)) == len(dq.REPORT_TABLES)
    assert "ReusedExchange" in plan


def test_newest_row_per_key_aggregates_before_the_shuffle(spark):
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, 1, id) AS k", "id AS v", "id % 7 AS ver")
    plan = _plan(latest_per_key(df, "k", ["ver"], ["v"]))
    # a partial maximum is taken in every task before rows are exchanged by key
    assert "partial_max" in plan and "Exchange" in plan
    got = {r.k: r.v for r in latest_per_key(df, "k", ["ver", "v"], ["v"]).collect()}
    hot = [i for i in range(3000) if i % 3 == 0]
    assert got[1] == max(hot, key=lambda i: (i % 7, i))  # the hot key (a third of rows)


def test_change_rows_are_grouped_once(spark):
    lines = ex.good_lines(frm.as_tables(spark, sf_dir("sf0.001")).raw_supply_lines)
    for normalise in (ex.normalise_customers_of, ex.normalise_orders_of, ex.normalise_order_items_of):
        rows = normalise(lines, kept=ex.VERSION)
        assert rows.columns[-2:] == ex.VERSION
        plan = _plan(rows)
        assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1 and "Join" not in plan
        assert rows.drop(*ex.VERSION).exceptAll(normalise(lines)).isEmpty()


def test_views_are_registered_and_queryable(spark):
    views = rfr.bi_view_refresh(spark, sf_dir("sf0.001"))
    names = {r.view_name for r in views.collect()}
    assert {"order_items", "kpi_summary", "high_value_late_orders", "customer_pareto"} <= names
    n = spark.sql("SELECT count(*) FROM top_categories_by_revenue").first()[0]
    assert 0 < n <= 10


def test_refresh_stores_orders_so_that_reports_move_no_lines(spark, scratch, monkeypatch):
    plans = {}

    def planned(name, result):
        plans[name] = _final_plan(result)
        return result

    by_order = {"order_totals": orq.order_totals, "profit_by_market": orq.profit_by_market}
    monkeypatch.setattr(rfr, "ORDER_REPORTS", {n: lambda s, t, n=n, f=f: planned(n, f(s, t)) for n, f in by_order.items()})
    monkeypatch.setattr(rfr, "FRAME_REPORTS", {"worst_products": lambda frame: planned("worst_products", frr.worst_products_of(frame))})
    monkeypatch.setattr(rfr, "RANKED_REPORTS", {})
    tables = {r.name for r in spark.catalog.listTables() if not r.isTemporary}
    rfr.scheduled_refresh(spark, sf_dir("sf0.001"), out_dir=scratch)
    assert set(plans) == {*by_order, "worst_products"}
    assert not any("hashpartitioning(order_id" in plan for plan in plans.values())
    assert {r.name for r in spark.catalog.listTables() if not r.isTemporary} == tables
    stored = Tables.of(spark, **{name: spark.table(name) for name in rfr.TABLES})
    expected, frame = frm.scoped_frame(stored, check_empty=False), spark.table("analysis_frame")
    assert frame.count() == expected.count() > 0 and expected.exceptAll(frame).isEmpty()


@pytest.mark.parametrize("report", [frr.product_delivery_detail, frr.worst_products, frr.category_profit_vs_risk])
def test_reports_spread_many_lines_over_more_tasks(spark, monkeypatch, report):
    whole = report(spark, sf_dir("sf0.001"))
    assert "REPARTITION_BY_NUM" not in _plan(whole)
    monkeypatch.setattr(frm, "LINES_PER_TASK", 20)
    spread = report(spark, sf_dir("sf0.001"))
    assert "REPARTITION_BY_NUM" in _plan(spread)
    assert spread.collect() == whole.collect()
