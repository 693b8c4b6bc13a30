"""Stream sources and restart-safe sinks.

Sources are Parquet file streams: a folder of landed files, or one file.
Sinks are written so that a micro-batch replayed after a failure rewrites
exactly its own output:

* ``snapshot`` sinks hold the full result of a complete-mode aggregate; batch
  ``b`` writes ``<out>/batch=<b>-<attempt>`` and readers take the newest finished one.
* ``changes`` sinks hold, per batch, rows stamped with a version; readers keep
  the greatest version per key, which does not depend on batch order and
  ignores a batch applied twice.

Progress (offsets, committed batches, operator state) lives in the query's
checkpoint folder under the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from erpscope.session import checkpoint_dir

# State partitions of aggregates whose keys are a small fixed domain
# (shipping modes, calendar months, order days).
SMALL_STATE_PARTITIONS = 8


def stream_path(path: str) -> str:
    """A path a file stream can read: a folder, or a one-file glob for a single file."""
    store, there = _storage(path)
    if store.exists(there) and store.getFileStatus(there).isFile():
        head, name = os.path.split(path)
        return os.path.join(head, f"{name[:-1]}[{name[-1]}]")
    return path


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder of one streaming job over given inputs (checkpoint and outputs)."""
    digest = hashlib.sha1("|".join(p.rstrip("/") for p in inputs).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_dir(spark), "streams", f"{job}-{digest}")


def _storage(path: str):
    """(Hadoop file system of a path, the path as its object), for any storage."""
    session = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    there = session._jvm.org.apache.hadoop.fs.Path(path)
    return there.getFileSystem(session.sparkContext._jsc.hadoopConfiguration()), there


def _complete(pattern: str) -> list[str]:
    """Sorted folders matching ``pattern``, on any storage, whose write has finished."""
    store, marks = _storage(f"{pattern}/_SUCCESS")
    return sorted(m.getPath().getParent().toString() for m in store.globStatus(marks) or [])


def _finished(out: str) -> dict[int, str]:
    """One finished attempt folder per batch id (attempts of a batch are identical)."""
    found: dict[int, str] = {}
    for d in _complete(f"{out}/batch=*"):
        m = re.search(r"batch=(\d+)-", os.path.basename(d))
        if m:
            found.setdefault(int(m.group(1)), d)
    return found


def _write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Write a batch once: a replay after a stop finds it finished and skips it.

    A replayed micro-batch reads the same offsets and so holds the same rows;
    an unfinished earlier attempt is left in place and ignored by readers.
    """
    if batch_id in _finished(out):
        return
    df.write.mode("errorifexists").parquet(
        os.path.join(out, f"batch={batch_id:012d}-{uuid.uuid4().hex[:12]}")
    )


def growing_state_partitions(spark: SparkSession) -> int:
    """State partitions for state that grows with the data: one per core of the cluster."""
    return max(SMALL_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)


def _start(writer, spark: SparkSession, state_partitions: int | None) -> StreamingQuery:
    """Start a query with its own number of state partitions.

    A stateful query fixes its shuffle partition count at its first start
    (restarts reuse the count stored in the checkpoint). Aggregates with a
    handful of keys need only a few state partitions; deduplication state
    that grows with the data gets one partition per core of the cluster
    unless the caller passes a count.
    """
    if state_partitions is None:
        state_partitions = growing_state_partitions(spark)
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def _trigger(writer, every: str | None):
    return writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)


def _finish(q: StreamingQuery, every: str | None) -> StreamingQuery:
    """Wait for a catch-up run; leave a continuously triggered query running."""
    if every is None:
        q.awaitTermination()
    return q


def run_snapshot(
    stream_df: DataFrame, out: str, checkpoint: str, state_partitions: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Run a complete-mode aggregate.

    Without ``every`` all available input is processed and the call returns
    when done; with ``every`` (e.g. "1 minute") the query keeps running on
    that trigger and is returned to the caller.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out, batch_id)

    writer = _trigger(
        stream_df.writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", checkpoint),
        every,
    )
    return _finish(_start(writer, stream_df.sparkSession, state_partitions), every)


def latest_snapshot(spark: SparkSession, out: str, schema: StructType | None = None) -> DataFrame:
    """The newest finished snapshot (empty with ``schema`` when none exists)."""
    done = _finished(out)
    if not done:
        if schema is None:
            raise FileNotFoundError(f"no finished snapshot under {out}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(done[max(done)])


def run_changes(
    stream_df: DataFrame, to_rows, out: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Run an append stream whose batches ``to_rows(batch)`` are written per batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(to_rows(batch), out, batch_id)

    writer = _trigger(
        stream_df.writeStream.outputMode("append").foreachBatch(write)
        .option("checkpointLocation", checkpoint),
        every,
    )
    return _finish(writer.start(), every)


def read_changes(
    spark: SparkSession, out: str, schema: StructType, after: int = -1, upto: int | None = None
) -> DataFrame:
    """Finished change batches with after < id <= upto (empty with ``schema`` when none)."""
    done = {b: d for b, d in _finished(out).items() if b > after and (upto is None or b <= upto)}
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[done[b] for b in sorted(done)])


def _compactions(out: str) -> dict[int, str]:
    found: dict[int, str] = {}
    for d in _complete(f"{out}-compact/upto=*"):
        m = re.search(r"upto=(\d+)-", os.path.basename(d))
        if m:
            found.setdefault(int(m.group(1)), d)
    return found


def latest_compaction(out: str) -> tuple[int, str | None]:
    """(last batch id folded in, folder) of the newest finished compaction, or (-1, None)."""
    done = _compactions(out)
    if not done:
        return -1, None
    upto = max(done)
    return upto, done[upto]


def write_compaction(rows: DataFrame, out: str, upto: int) -> str:
    """Write a compacted snapshot covering change batches up to ``upto`` (new folder)."""
    path = os.path.join(out + "-compact", f"upto={upto:012d}-{uuid.uuid4().hex[:12]}")
    rows.write.mode("errorifexists").parquet(path)
    return path


def finished_batch_ids(out: str) -> list[int]:
    return sorted(_finished(out))


def run_append_files(
    stream_df: DataFrame, out: str, checkpoint: str, state_partitions: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append rows to a Parquet file sink (exactly-once through its metadata log)."""
    writer = _trigger(
        stream_df.writeStream.outputMode("append").format("parquet").option("path", out)
        .option("checkpointLocation", checkpoint),
        every,
    )
    return _finish(_start(writer, stream_df.sparkSession, state_partitions), every)
