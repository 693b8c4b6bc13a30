"""Streaming jobs over the landed extract.

Lines may arrive in any order and batching, a line may land twice, and an
older version of an order may arrive after a newer one. The merge therefore
never trusts arrival order: every change row carries its version
(extracted_at, landing_seq) and readers keep the greatest version per key.
Bad lines (see ``extract_quarantine``) go to a quarantine log and never
reach a change log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erpscope import schemas
from erpscope.operators.survivor import latest_per_key
from erpscope.operators.upsert import upsert
from erpscope.plans import extract_jobs as ex
from erpscope.sources.extract import extract_path
from erpscope.sources.tables import read_table
from erpscope.streaming.io import (
    finished_batch_ids, job_dir, latest_compaction, latest_snapshot, read_changes, read_stream,
    run_changes, run_snapshot, write_compaction,
)

_VERSION_FIELDS = "extracted_at timestamp_ntz, landing_seq bigint"

# Per target table: (key, normaliser of good lines, output schema).
_TARGETS = {
    "customers": ("customer_id", ex.normalise_customers_of, schemas.CUSTOMERS),
    "sales_orders": ("order_id", ex.normalise_orders_of, schemas.SALES_ORDERS),
    "order_items": ("order_item_id", ex.normalise_order_items_of, schemas.ORDER_ITEMS),
}


def _change_schema(table_schema: T.StructType) -> T.StructType:
    return T.StructType(table_schema.fields + T.StructType.fromDDL(_VERSION_FIELDS).fields)


def run_extract_changes(
    spark: SparkSession, extract: str, work: str, max_files: int | None = None, every: str | None = None
) -> list:
    """Process extract lines into quarantine and per-table change logs.

    Without ``every`` all available lines are processed and the call returns
    when done; with ``every`` (e.g. "5 minutes") the four queries keep
    running on that trigger and are returned.
    """
    raw = read_stream(spark, extract, schemas.RAW_SUPPLY_LINES, max_files)

    def to_rows_for(table):
        _, normalise, _ = _TARGETS[table]

        def to_rows(batch: DataFrame) -> DataFrame:
            """Newest row per key within a batch, with its version."""
            return normalise(ex.good_lines(batch), kept=ex.VERSION)

        return to_rows

    queries = [
        run_changes(raw, to_rows_for(table), os.path.join(work, table),
                    os.path.join(work, f"ckpt-{table}"), every)
        for table in _TARGETS
    ]
    queries.append(run_changes(raw, ex.extract_quarantine_of, os.path.join(work, "quarantine"),
                               os.path.join(work, "ckpt-quarantine"), every))
    return queries


def current_rows(spark: SparkSession, work: str, table: str, columns: list[str] | None = None) -> DataFrame:
    """Newest version per key over all change batches of ``table``: last compaction plus later batches.

    ``columns`` limits the result to the key and these columns. A compaction and
    each batch hold a key once, so one of them alone is read without grouping.
    """
    key, _, table_schema = _TARGETS[table]
    schema = _change_schema(table_schema)
    out = os.path.join(work, table)
    upto, folder = latest_compaction(out)
    later = [b for b in finished_batch_ids(out) if b > upto]
    changes = read_changes(spark, out, schema, after=upto, upto=max(later, default=upto))
    if folder is not None:
        changes = spark.read.schema(schema).parquet(folder).unionByName(changes)
    names = [c for c in table_schema.fieldNames() if columns is None or c == key or c in columns]
    if len(later) + (folder is not None) <= 1:
        return changes.select(*names)
    return latest_per_key(changes, key, ex.VERSION, names).select(*names)


def compact_changes(spark: SparkSession, work: str, table: str) -> int:
    """Fold every finished change batch of ``table`` into one newest-per-key snapshot.

    Readers then read the snapshot plus only the batches after it, so the
    cost of reading the merged table stops growing with the extract history.
    Newest-version-wins is associative and idempotent, so compacting again,
    or while new batches arrive, never changes the result. Nothing is
    deleted. Returns the last batch id folded in (-1 when there is none).
    """
    out = os.path.join(work, table)
    ids = finished_batch_ids(out)
    prior_upto, prior = latest_compaction(out)
    if not ids or ids[-1] <= prior_upto:
        return prior_upto
    last = ids[-1]
    key, _, table_schema = _TARGETS[table]
    schema = _change_schema(table_schema)
    rows = read_changes(spark, out, schema, after=prior_upto, upto=last)
    if prior is not None:
        rows = spark.read.schema(schema).parquet(prior).unionByName(rows)
    cols = [f.name for f in schema.fields if f.name != key]
    snapshot = latest_per_key(rows, key, ex.VERSION, cols).select(*[f.name for f in schema.fields])
    write_compaction(snapshot, out, last)
    return last


def merged_table(spark: SparkSession, source: str, work: str, table: str) -> DataFrame:
    """The table in ``source`` with every extract change applied by key."""
    key = _TARGETS[table][0]
    return upsert(read_table(spark, source, table), current_rows(spark, work, table), key)


def _extract_work(spark: SparkSession, source: str) -> tuple[str, str]:
    path = extract_path(source)
    return path, job_dir(spark, "extract_merge", path)


def stream_extract_merge(spark: SparkSession, source: str) -> DataFrame:
    """sales_orders kept merged with the extract as its lines stream in.

    Customers and order lines are merged the same way (see
    ``merged_table``); bad lines land in the quarantine log.
    """
    path, work = _extract_work(spark, source)
    run_extract_changes(spark, path, work)
    return merged_table(spark, source, work, "sales_orders")


def late_order_alerts(spark: SparkSession, work: str) -> DataFrame:
    """Open late-risk orders of the extract, valued by their extract lines."""
    shown = ["order_status", "shipping_mode", "market"]
    orders = current_rows(spark, work, "sales_orders", [*shown, "late_delivery_risk"])
    open_late = orders.filter(
        (F.col("late_delivery_risk") == 1) & ~F.col("order_status").isin(["CANCELED", "SUSPECTED_FRAUD"])
    )
    values = (
        current_rows(spark, work, "order_items", ["order_id", "sales"])
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("sales").cast(T.DecimalType(22, 2)).alias("order_value"))
    )
    return open_late.join(values, "order_id", "left").select(
        "order_id", *shown, "order_value"
    )


def stream_late_order_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Open orders at risk of late delivery, following each order's latest extract version."""
    path, work = _extract_work(spark, source)
    run_extract_changes(spark, path, work)
    return late_order_alerts(spark, work)


def quality_monitor_stream(spark: SparkSession, extract: str, work: str, max_files: int | None = None) -> DataFrame:
    """Bad lines per extract file and reason, from a deduplicating stateful stream."""
    raw = read_stream(spark, extract, schemas.RAW_SUPPLY_LINES, max_files)
    bad = ex.quarantine_reasons(raw).filter(F.size("reasons") > 0).select(
        "source_file", "landing_seq", F.explode("reasons").alias("reason")
    )
    counts = (
        bad.dropDuplicates(["source_file", "reason", "landing_seq"])
        .groupBy("source_file", "reason")
        .agg(F.count(F.lit(1)).alias("bad_lines"))
    )
    run_snapshot(counts, os.path.join(work, "out"), os.path.join(work, "ckpt"))
    return latest_snapshot(
        spark, os.path.join(work, "out"),
        T.StructType.fromDDL("source_file string, reason string, bad_lines bigint"),
    ).orderBy("source_file", "reason")


def stream_quality_monitor(spark: SparkSession, source: str) -> DataFrame:
    """Count bad lines per extract file and reason as the extract streams in."""
    path = extract_path(source)
    return quality_monitor_stream(spark, path, job_dir(spark, "quality_monitor", path))


__all__ = [
    "run_extract_changes", "current_rows", "compact_changes", "merged_table", "stream_extract_merge",
    "late_order_alerts", "stream_late_order_alerts", "quality_monitor_stream",
    "stream_quality_monitor",
]
