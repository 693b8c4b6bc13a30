"""Scheduled refresh, reporting views and result export.

``scheduled_refresh`` is the one-run entry point of the weekly cycle: it
lands the extract, writes the quarantine, normalises the extract once, merges
it into the tables, loads the typed tables (writing the rejects), rebuilds
every report from them, fits the late-delivery model and registers all outputs as views. Every step
writes to folders under the run folder with overwrite, and the merges are
idempotent by key, so a run that restarts after a stop applies the extract
once.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpscope import schemas
from erpscope.operators.joins import fits
from erpscope.operators.upsert import upsert
from erpscope.plans import assortment, customer_growth, late_model, order_history
from erpscope.plans import extract_jobs as ex
from erpscope.plans import frame as frm
from erpscope.plans import frame_reports as fr
from erpscope.plans import order_reports as orq
from erpscope.plans import quality as dq
from erpscope.plans.outcome_drivers import outcome_drivers_of
from erpscope.session import checkpoint_dir
from erpscope.sources.csv_io import read_csv, write_csv
from erpscope.sources.tables import Tables, as_tables

# Reports rebuilt by a refresh and offered as views: name -> (spark, tables).
ORDER_REPORTS = {
    "top_categories_by_revenue": orq.top_categories_by_revenue,
    "late_rate_by_shipping_mode": orq.late_rate_by_shipping_mode,
    "top_customers_by_spend": orq.top_customers_by_spend,
    "monthly_order_volume": orq.monthly_order_volume,
    "profit_by_market": orq.profit_by_market,
    "customer_segment_analysis": orq.customer_segment_analysis,
    "best_selling_products": orq.best_selling_products,
    "order_status_distribution": orq.order_status_distribution,
    "delivery_by_region": orq.delivery_by_region,
    "high_value_late_orders": orq.high_value_late_orders,
    "order_totals": orq.order_totals,
    "monthly_market_revenue": orq.monthly_market_revenue,
    "monthly_late_rate_by_mode": orq.monthly_late_rate_by_mode,
    "late_open_orders_worklist": orq.late_open_orders_worklist,
    "high_value_late_orders_by_market": orq.high_value_late_orders_by_market,
    "category_revenue_share": orq.category_revenue_share,
    "customer_lifetime_summary": orq.customer_lifetime_summary,
    "discount_band_by_category": orq.discount_band_by_category,
    "region_mode_delivery": orq.region_mode_delivery,
    "loss_lines": orq.loss_lines,
    "approx_distinct_customers_by_market": orq.approx_distinct_customers_by_market,
    "approx_distinct_orders_by_category": orq.approx_distinct_orders_by_category,
    "delivery_status_by_mode": orq.delivery_status_by_mode,
    "segment_market_revenue": orq.segment_market_revenue,
    "discount_band_by_market": orq.discount_band_by_market,
    "customer_repeat_interval": orq.customer_repeat_interval,
    "delivery_delay_distribution": orq.delivery_delay_distribution,
    "late_delivery_by_payment_type": ex.late_delivery_by_payment_type,
    "filter_domains": frm.filter_domains,
    "scope_share": frm.scope_share,
    "quality_report": dq.quality_report,
    "products_bought_together": assortment.products_bought_together,
    "product_demand_forecast": assortment.product_demand_forecast,
    "customer_cohort_retention": customer_growth.customer_cohort_retention,
    "order_status_history": order_history.order_status_history,
}

FRAME_REPORTS = {
    "kpi_summary": fr.kpi_summary_of,
    "top_categories_frame": fr.top_categories_frame_of,
    "monthly_orders_filled": fr.monthly_orders_filled_of,
    "late_pct_by_mode": fr.late_pct_by_mode_of,
    "profit_by_market_frame": fr.profit_by_market_frame_of,
    "orders_by_delivery_status": fr.orders_by_delivery_status_of,
    "category_profit_vs_risk": fr.category_profit_vs_risk_of,
    "product_delivery_detail": fr.product_delivery_detail_of,
    "promise_vs_actual": fr.promise_vs_actual_of,
    "mode_spread_summary": fr.mode_spread_summary_of,
    "loss_summary": fr.loss_summary_of,
    "margin_by_discount_band": fr.margin_by_discount_band_of,
    "margin_by_department": fr.margin_by_department_of,
    "worst_products": fr.worst_products_of,
    "findings": fr.findings_of,
    "revenue_per_customer_by_segment": fr.revenue_per_customer_by_segment_of,
    "top_customers_frame": fr.top_customers_frame_of,
    "outcome_drivers": outcome_drivers_of,
}

# Reports on the ranked customers, which are computed once for all of them.
RANKED_REPORTS = {
    "customer_pareto": lambda ranked: ranked.drop("_n", "_rev"),
    "pareto_curve": fr.pareto_curve_of,
    "concentration_summary": fr.concentration_summary_of,
}

TABLES = ["customers", "products", "sales_orders", "order_items"]

# Reports written at the same time: most are short jobs that leave cores idle.
WRITERS = 4


def _frame_reports(scope: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """(name, result) of every report on the analysis frame."""
    for name, report in FRAME_REPORTS.items():
        yield name, report(scope)
    ranked = fr.customer_pareto_of(scope)
    for name, report in RANKED_REPORTS.items():
        yield name, report(ranked)


def register_views(spark: SparkSession, t: Tables, prefix: str = "") -> DataFrame:
    """Register the four tables and every report as temporary views.

    Views are lazy plans: a reporting tool that reads one runs its plan. Only
    the customer ranking is computed while registering. The frame reports
    share one default-scope plan; nothing frame-sized is cached in the
    session. Returns one row per view with its column count.
    """
    rows = []
    for name in TABLES:
        t.get(name).createOrReplaceTempView(prefix + name)
        rows.append((prefix + name, "table", len(t.get(name).columns)))
    for name, fn in ORDER_REPORTS.items():
        df = fn(spark, t)
        df.createOrReplaceTempView(prefix + name)
        rows.append((prefix + name, "report", len(df.columns)))
    scope = fr.scoped_frame(t, check_empty=False)
    for name, df in _frame_reports(scope):
        df.createOrReplaceTempView(prefix + name)
        rows.append((prefix + name, "report", len(df.columns)))
    return spark.createDataFrame(rows, "view_name string, kind string, n_columns int")


def bi_view_refresh(spark: SparkSession, source) -> DataFrame:
    """Register the tables and every report as named views for a reporting tool."""
    return register_views(spark, as_tables(spark, source))


def export_csv(spark: SparkSession, df: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    """Write ``df`` as CSV and return the file read back with the same schema."""
    write_csv(df, path, single_file)
    return read_csv(spark, path, df.schema)


def _run_dir(spark: SparkSession, kind: str) -> str:
    root = checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, kind, uuid.uuid4().hex)


def result_csv_export(spark: SparkSession, source) -> DataFrame:
    """Export the products table as CSV and read it back (values must round-trip)."""
    t = as_tables(spark, source)
    return export_csv(spark, t.products, os.path.join(_run_dir(spark, "exports"), "products"))


def loss_lines_export(spark: SparkSession, source, path: str) -> DataFrame:
    """Export every loss-making line as CSV part files (one per partition)."""
    return export_csv(spark, orq.loss_lines(spark, source), path, single_file=False)


def scheduled_refresh(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Land the extract, quarantine, merge, load, rebuild reports, fit the model and register views.

    Everything is written into a new run folder (under ``out_dir`` when
    given, else under the checkpoint folder); existing data is never replaced.
    The late-delivery model in its folder ``model`` serves ``late_model.score_rows``;
    it is left out when all lines of the analysis frame are late, or none. Returns one row per written output with its row count.
    """
    bucketed: list[str] = []
    try:
        return _refresh(spark, as_tables(spark, source), out_dir, bucketed)
    finally:
        for name in bucketed:
            spark.sql(f"DROP TABLE IF EXISTS {name}")  # the catalogue's entry of this run; the files stay


def _refresh(spark: SparkSession, t: Tables, out_dir: str | None, bucketed: list[str]) -> DataFrame:
    """See ``scheduled_refresh``; ``bucketed`` gets the names of the tables entered in the catalogue."""
    out = os.path.join(out_dir, uuid.uuid4().hex) if out_dir else _run_dir(spark, "refresh")
    written: list[tuple[str, str, int]] = []
    views: dict[str, DataFrame] = {}

    def save(step: str, name: str, df: DataFrame, buckets: int = 0) -> DataFrame:
        """Write and count ``df``; with ``buckets``, into so many by order, which Spark then joins and groups in place."""
        path = os.path.join(out, step, f"{name}.parquet")
        files = df.write.mode("errorifexists").option("compression", "zstd")
        if buckets:
            bucketed.append(f"refresh_{uuid.uuid4().hex}")
            files.bucketBy(buckets, "order_id").sortBy("order_id").saveAsTable(bucketed[-1], format="parquet", path=path)
        else:
            files.parquet(path)
        stored = spark.read.schema(df.schema).parquet(path)
        written.append((step, name, stored.count()))
        views[name if step in ("reports", "tables") else f"{step}_{name}"] = stored
        return spark.table(bucketed[-1]) if buckets else stored

    raw = save("landed", "extract", t.raw_supply_lines)
    save("landed", "quarantine", ex.extract_quarantine_of(raw))
    good = ex.good_lines(raw)
    merged = {"products": save("merged", "products", t.products)}
    for name, normalise in {
        "customers": ex.normalise_customers_of,
        "sales_orders": ex.normalise_orders_of,
        "order_items": ex.normalise_order_items_of,
    }.items():
        new = save("normalised", name, normalise(good))
        merged[name] = save("merged", name, upsert(t.get(name), new, schemas.PRIMARY_KEYS[name]))
    loads = dq._loads(Tables.of(spark, **merged), persist=True)
    loaded = {name: save("tables", name, loads[name].accepted()) for name in ("customers", "products")}
    # Orders, their lines and the frame lie in the same buckets, so reports by order move none of them.
    shuffled = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(shuffled, math.ceil(merged["order_items"].count() / frm.LINES_PER_TASK))
    orders = loads["sales_orders"].accepted()  # grouped by order, in as many partitions as Spark shuffles into
    loaded["sales_orders"] = save("tables", "sales_orders", orders if buckets == shuffled else orders.repartition(buckets, "order_id"), buckets)
    loaded["order_items"] = save("tables", "order_items", loads["order_items"].accepted().repartition(buckets, "order_id"), buckets)
    rejects = None
    for name in TABLES:
        r = loads[name].rejects()
        rejects = r if rejects is None else rejects.unionByName(r)
    save("tables", "quality_rejects", rejects)
    for load in loads.values():
        load.unpersist()
    tables = Tables.of(spark, raw_supply_lines=raw, **loaded)
    scope = frm.build_wide(tables, in_place=True).filter(frm.scope_predicate(tables, frm.FrameFilter()))
    few_products = fits(loaded["products"])  # else lines are moved to their products
    frame = save("tables", "analysis_frame", scope if few_products else scope.repartition(buckets, "order_id"), buckets)

    def rebuild(name: str, report: Callable[..., DataFrame], *given) -> None:
        save("reports", name, report(*given))

    # Each report is planned when its turn comes, so that few plans are in memory at a time.
    with ThreadPoolExecutor(WRITERS) as pool:
        runs = [pool.submit(rebuild, name, fn, spark, tables) for name, fn in ORDER_REPORTS.items()]
        runs += [pool.submit(rebuild, name, fn, frame) for name, fn in FRAME_REPORTS.items()]
        for run in runs:
            run.result()
    ranked = fr.customer_pareto_of(frame)
    for name, fn in RANKED_REPORTS.items():
        rebuild(name, fn, ranked)
    try:
        model = late_model.save_model(late_model.fit_model(late_model.model_input_of(frame)), os.path.join(out, "model"))
        coefficients = spark.read.parquet(os.path.join(model, "coefficients"))
        written.append(("model", "coefficients", coefficients.count()))
        views["model_coefficients"] = coefficients
    except late_model.OneClassError:
        pass  # all lines late, or none: there is nothing to learn
    for name, stored in views.items():
        stored.createOrReplaceTempView(name)
    return spark.createDataFrame(written, "step string, name string, n_rows bigint").withColumn(
        "run_dir", F.lit(out)
    )
