"""Streaming jobs equal their batch reports under any batching and restarts."""

import os

from pyspark.sql import functions as F

from erpscope.plans import extract_jobs as exj
from erpscope.plans import frame_reports as frr
from erpscope.plans import order_reports as orq
from erpscope.sources.tables import Tables, read_table
from erpscope.streaming import extract_streams as exs
from erpscope.streaming import order_streams as ors
from tests.compare import rows_equal, spark_rows, _key
from tests.conftest import sf_dir


def _same(a, b):
    ra, rb = sorted(spark_rows(a), key=_key), sorted(spark_rows(b), key=_key)
    ok, msg = rows_equal(ra, rb, rel=1e-9)
    assert ok, msg


def _split_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files, newest rows first (out of time order)."""
    tagged = df.withColumn("_p", F.abs(F.xxhash64(*df.columns)) % parts)
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part{p:02d}")
        tagged.filter(F.col("_p") == p).drop("_p").orderBy(F.desc_nulls_last(order_col)) \
            .write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _land(paths, landing):
    """Move written part folders' files into one landing folder, in the given order."""
    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(paths):
        for f in sorted(os.listdir(p)):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{i:03d}-{f}"))


def test_order_streams_equal_batch_with_restart(spark, scratch):
    base = sf_dir("sf0.01")
    orders = read_table(spark, base, "sales_orders")
    paths = _split_files(orders, os.path.join(scratch, "parts"), 6, "order_date")
    landing = os.path.join(scratch, "landing")
    work_m, work_r = os.path.join(scratch, "m"), os.path.join(scratch, "r")
    _land(paths[:3], landing)
    ors.monthly_order_volume_stream(spark, landing, work_m, max_files=1)
    ors.late_rate_by_mode_stream(spark, landing, work_r, max_files=1)
    _land(paths[3:], landing + "-rest")
    for f in os.listdir(landing + "-rest"):
        os.link(os.path.join(landing + "-rest", f), os.path.join(landing, "z" + f))
    got_m = ors.monthly_order_volume_stream(spark, landing, work_m, max_files=2)
    got_r = ors.late_rate_by_mode_stream(spark, landing, work_r, max_files=2)
    _same(got_m, orq.monthly_order_volume(spark, base))
    _same(got_r, orq.late_rate_by_shipping_mode(spark, base))
    again = ors.monthly_order_volume_stream(spark, landing, work_m)
    _same(again, got_m)  # a rerun over processed input changes nothing


def test_kpi_stream_equals_batch(spark, scratch):
    base = sf_dir("sf0.01")
    items = read_table(spark, base, "order_items")
    paths = _split_files(items, os.path.join(scratch, "parts"), 4, "order_id")
    landing = os.path.join(scratch, "landing")
    _land(paths, landing)
    got = ors.kpi_summary_stream(spark, base, landing, os.path.join(scratch, "w"), max_files=1)
    _same(got, frr.kpi_summary(spark, base))


def test_extract_merge_stream_follows_versions_not_arrival(spark, scratch):
    base = sf_dir("sf0.01")
    raw = Tables(spark, base).raw_supply_lines
    paths = _split_files(raw, os.path.join(scratch, "parts"), 5, "extracted_at")
    landing = os.path.join(scratch, "landing")
    _land(list(reversed(paths)), landing)
    work = os.path.join(scratch, "w")
    exs.run_extract_changes(spark, landing, work, max_files=1)
    exs.run_extract_changes(spark, landing, work, max_files=1)  # restart: nothing new
    t = Tables(spark, base)
    before = sorted(spark_rows(exs.current_rows(spark, work, "sales_orders")), key=_key)
    assert exs.compact_changes(spark, work, "sales_orders") >= 0
    assert exs.compact_changes(spark, work, "sales_orders") >= 0  # again: nothing new to fold
    after = sorted(spark_rows(exs.current_rows(spark, work, "sales_orders")), key=_key)
    assert before == after
    _same(exs.merged_table(spark, base, work, "sales_orders"), exj.merge_orders(spark, t))
    _same(exs.merged_table(spark, base, work, "customers"), exj.merge_customers(spark, t))
    _same(exs.merged_table(spark, base, work, "order_items"), exj.merge_order_items(spark, t))
    alerts = exs.late_order_alerts(spark, work)
    norm = exj.normalise_orders(spark, t).filter(
        (F.col("late_delivery_risk") == 1) & ~F.col("order_status").isin("CANCELED", "SUSPECTED_FRAUD"))
    assert sorted(r.order_id for r in alerts.collect()) == sorted(r.order_id for r in norm.collect())
    mon = exs.quality_monitor_stream(spark, landing, os.path.join(scratch, "q"), max_files=2)
    q = exj.extract_quarantine(spark, t).groupBy("source_file", "reason").agg(
        F.count_distinct("landing_seq").alias("bad_lines"))
    _same(mon, q)


def test_continuous_trigger_keeps_running_until_stopped(spark, scratch):
    base = sf_dir("sf0.001")
    orders = read_table(spark, base, "sales_orders")
    landing = os.path.join(scratch, "landing")
    _land(_split_files(orders, os.path.join(scratch, "parts"), 2, "order_date"), landing)
    from erpscope.streaming.io import latest_snapshot, run_snapshot

    src = ors.read_stream(spark, landing, ors.schemas.SALES_ORDERS).groupBy("shipping_mode").count()
    q = run_snapshot(src, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"), 2, every="1 second")
    try:
        assert q.isActive
        q.processAllAvailable()
    finally:
        q.stop()
    got = {r.shipping_mode: r["count"] for r in latest_snapshot(spark, os.path.join(scratch, "out")).collect()}
    want = {r.shipping_mode: r["count"] for r in orders.groupBy("shipping_mode").count().collect()}
    assert got == want


def test_compaction_between_runs_keeps_the_merge(spark, scratch):
    base = sf_dir("sf0.001")
    raw = Tables(spark, base).raw_supply_lines
    paths = _split_files(raw, os.path.join(scratch, "parts"), 4, "extracted_at")
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "w")
    _land(list(reversed(paths[2:])), landing)
    exs.run_extract_changes(spark, landing, work, max_files=1)
    assert exs.compact_changes(spark, work, "order_items") >= 0
    rest = landing + "-rest"
    _land(paths[:2], rest)
    for f in os.listdir(rest):
        os.link(os.path.join(rest, f), os.path.join(landing, "z" + f))
    exs.run_extract_changes(spark, landing, work, max_files=1)
    t = Tables(spark, base)
    _same(exs.merged_table(spark, base, work, "order_items"), exj.merge_order_items(spark, t))


def test_only_several_batches_are_grouped_by_key(spark, scratch):
    raw = Tables(spark, sf_dir("sf0.001")).raw_supply_lines
    paths = _split_files(raw, os.path.join(scratch, "parts"), 2, "extracted_at")
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "w")

    def orders():
        rows = exs.current_rows(spark, work, "sales_orders")
        plan = rows._jdf.queryExecution().executedPlan().toString()
        landed = spark.read.schema(raw.schema).parquet(landing)
        _same(rows, exj.normalise_orders_of(exj.good_lines(landed)))
        return "Exchange" in plan

    _land(paths[:1], landing)
    exs.run_extract_changes(spark, landing, work)
    assert not orders()  # one batch holds each order once
    _land(paths[1:], landing + "-rest")
    for f in os.listdir(landing + "-rest"):
        os.link(os.path.join(landing + "-rest", f), os.path.join(landing, "z" + f))
    exs.run_extract_changes(spark, landing, work)
    assert orders()
    exs.compact_changes(spark, work, "sales_orders")
    assert not orders()


def test_job_folder_does_not_depend_on_the_working_directory(spark, scratch, monkeypatch):
    from erpscope.streaming.io import job_dir

    before = job_dir(spark, "job", "file:/tables/orders")
    monkeypatch.chdir(scratch)
    assert job_dir(spark, "job", "file:/tables/orders/") == before


def test_streams_read_single_files_named_by_uri(spark):
    by_path = ors.stream_late_rate_by_mode(spark, sf_dir("sf0.001")).collect()
    by_uri = ors.stream_late_rate_by_mode(spark, f"file:{sf_dir('sf0.001')}").collect()
    assert by_path and sorted(map(repr, by_uri)) == sorted(map(repr, by_path))
