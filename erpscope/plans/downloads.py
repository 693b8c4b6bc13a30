"""The three report files offered for download, published together.

A run writes its files to a hidden folder first and then gives that folder its
name in one move. Readers take the newest run, so they see either all new files
or all old ones, whatever fails in between. Nothing is overwritten.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpscope.plans import frame_reports as fr
from erpscope.plans.frame import FrameFilter, scoped_frame
from erpscope.session import checkpoint_dir
from erpscope.sources.csv_io import read_csv, write_csv
from erpscope.sources.tables import as_tables

# Name of each file, its report over the filtered frame, and what its rows are ordered by.
DOWNLOADS = {
    "product_delivery_detail": (fr.product_delivery_detail_of, [F.desc_nulls_last, "late_pct"]),
    "loss_making_products": (fr.worst_products_of, [F.asc, "profit"]),
    "top_customers": (fr.top_customers_frame_of, [F.desc, "revenue"]),
}


def _storage(spark: SparkSession, path: str):
    """(the Hadoop file system of a path, the class of its paths)."""
    kind = spark._jvm.org.apache.hadoop.fs.Path
    return kind(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), kind


def latest_downloads(spark: SparkSession, folder: str) -> str | None:
    """Folder of the newest published run; None before the first."""
    store, path = _storage(spark, folder)
    runs = [s.getPath().toString() for s in store.globStatus(path(f"{folder}/run-*")) or []]
    return max(runs, key=os.path.basename, default=None)


def publish_downloads(spark: SparkSession, frame: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the three files below ``folder`` and publish them; return them read back, by file name.

    ``latest_downloads`` names the new run's folder from then on.
    """
    name = f"run-{time.time_ns():020}-{uuid.uuid4().hex[:8]}"
    store, path = _storage(spark, folder)
    schemas = {}
    for file, (report, (direction, column)) in DOWNLOADS.items():
        rows = report(frame)
        schemas[file] = rows.schema
        # A report has at most one row per product or customer shown, so it fits one file.
        ordered = rows.repartition(1).sortWithinPartitions(direction(column), *[c for c in rows.columns if c != column])
        parts = write_csv(ordered, f"{folder}/_{name}/parts/{file}")
        (part,) = store.globStatus(path(f"{parts}/part-*"))
        store.rename(part.getPath(), path(f"{folder}/_{name}/{file}.csv"))
    store.delete(path(f"{folder}/_{name}/parts"), True)
    if not store.rename(path(f"{folder}/_{name}"), path(f"{folder}/{name}")):
        raise OSError(f"the files in {folder}/_{name} could not be published")
    return {f"{file}.csv": read_csv(spark, f"{folder}/{name}/{file}.csv", schema) for file, schema in schemas.items()}


def report_downloads(
    spark: SparkSession, source, folder: str | None = None, markets=None, modes=None, start=None, end=None
) -> DataFrame:
    """Publish the download files for one filtered scope; rows and profit of each file, read back.

    Without ``folder`` the files go below the checkpoint folder. A scope without
    lines raises an error and publishes nothing.
    """
    flt = FrameFilter(*(tuple(v) if v is not None else None for v in (markets, modes)), start, end)
    frame = scoped_frame(as_tables(spark, source), flt)
    files = publish_downloads(spark, frame, folder or f"{checkpoint_dir(spark)}/downloads")
    found = [
        rows.agg(F.count("*").alias("n_rows"), F.sum("profit").alias("profit")).select(F.lit(name).alias("file_name"), "n_rows", "profit")
        for name, rows in files.items()
    ]
    return found[0].union(found[1]).union(found[2])
