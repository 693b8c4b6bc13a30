"""Token ids as Arrow files of equal-length sequences.

Each file holds two fixed-size-list columns: ``ids``, and ``mask``, which is
false only for the padding after the last document. Readers map a file into
memory and reach any sequence without parsing. An index of the documents says
in which file and at which position of its token stream each one starts.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpscope.llm.encoding import library_encoder, text_slices, tokenizer_path
from erpscope.llm.storage import new_folder, open_store, written
from erpscope.sources.tables import table_path

# Sequences of one record batch.
_BATCH = 4096


class SequenceWriter:
    """Writes a stream of ids to one Arrow file, cut into sequences of ``length``."""

    def __init__(self, uri: str, length: int, kind: pa.DataType) -> None:
        store, path = open_store(uri)
        self.length, self.kind = length, kind
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self._sink = store.open_output_stream(path)
        self._file = pa.ipc.new_file(self._sink, self.schema)
        self._waiting: list[np.ndarray] = []
        self._count = 0

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._count += len(ids)
        if self._count >= _BATCH * self.length:
            self._flush(self._count - self._count % (_BATCH * self.length))

    def _flush(self, upto: int) -> None:
        ids = np.concatenate(self._waiting) if self._waiting else np.zeros(0, np.uint32)
        self._waiting, self._count = [ids[upto:]], len(ids[upto:])
        for i in range(0, upto, _BATCH * self.length):
            some = ids[i : min(i + _BATCH * self.length, upto)]
            padding = -len(some) % self.length
            flat = np.concatenate([some, np.zeros(padding, some.dtype)]).astype(self.kind.to_pandas_dtype())
            mask = np.arange(len(flat)) < len(some)
            self._file.write_batch(pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(a), self.length) for a in (flat, mask)],
                schema=self.schema,
            ))

    def close(self) -> None:
        self._flush(self._count)
        self._file.close()
        self._sink.close()


def largest_id(tokenizer: str) -> int:
    """The largest id in a file of the ``tokenizers`` library."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_file(tokenizer).get_vocab().values(), default=0)


def write_sequences(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048, wide: bool = False
) -> DataFrame:
    """Write the ids of all texts in ascending doc_id order; return the index.

    The index has doc_id, file, part (the files' order), start (ids in the file
    before the document) and n_tokens. Every document ends with ``end_id``; a
    null text counts as empty; an empty table writes no files. Ids are stored
    in 16 bits, or 32 if ``wide`` or if the tokenizer has larger ids. A repeated task writes new files; only files
    that the index names belong to the result.
    """
    kind = pa.uint32() if wide or max(end_id, largest_id(tokenizer)) > 0xFFFF else pa.uint16()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = pa.schema([("doc_id", pa.int64()), ("file", pa.string()), ("start", pa.int64()), ("n_tokens", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, writer, at = f"{folder}/{uuid.uuid4().hex}.arrow", None, 0
        encode = library_encoder(tokenizer)
        for part in (p for b in batches for p in text_slices(b)):
            if writer is None:
                open_store(folder)[0].create_dir(open_store(folder)[1], recursive=True)
                writer = SequenceWriter(uri, length, kind)
            ids, bounds = encode(part.column("text"))
            # The end id goes behind each document.
            writer.add(np.insert(ids, bounds[1:], np.uint32(end_id)))
            sizes = np.diff(bounds) + 1
            starts = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array([uri] * len(sizes)), pa.array(starts),
                 pa.array(sizes)], schema=schema,
            )
        if writer is not None:
            writer.close()

    placed = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    index = placed.mapInArrow(write, "doc_id long, file string, start long, n_tokens long")
    return written(index.withColumn("part", F.spark_partition_id()), "token-index")


def read_documents(index: DataFrame) -> DataFrame:
    """(doc_id, file, start, ids_crc32, n_tokens) of every indexed document, from the files.

    ids_crc32 covers the ids as little-endian unsigned 32-bit numbers. Only the
    sequences that hold wanted documents are touched.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("file", pa.string()), ("start", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader, source = None, None, None
        at, batch = -1, None
        for rows in batches:
            out = []
            for doc, uri, start, size in zip(*(c.to_pylist() for c in rows.columns)):
                if uri != name:
                    store, path = open_store(uri)
                    local = type(store).__name__ == "LocalFileSystem"
                    source = pa.memory_map(path) if local else store.open_input_file(path)
                    name, reader, at = uri, pa.ipc.open_file(source), -1
                    length = reader.schema.field("ids").type.list_size
                crc, n, position = 0, 0, start
                while position < start + size:
                    k, inside = divmod(position, _BATCH * length)
                    if k != at:
                        at, batch = k, reader.get_batch(k)
                        ids = batch.column("ids").flatten().to_numpy()
                        mask = batch.column("mask").flatten()
                    take = min(start + size - position, len(ids) - inside)
                    crc = zlib.crc32(ids[inside : inside + take].astype("<u4"), crc)
                    n += mask.slice(inside, take).true_count
                    position += take
                out.append((doc, uri, start, n, crc))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = index.select("doc_id", "file", "start", "n_tokens")
    return wanted.repartitionByRange(parts, "file", "start").sortWithinPartitions("file", "start").mapInArrow(
        read, "doc_id long, file string, start long, n_tokens long, ids_crc32 long"
    )


def document_tokens(
    docs: DataFrame, end_id: int = 2, tokenizer: str | None = None, length: int = 2048
) -> DataFrame:
    """Write all texts as token files and read every document back.

    doc_id, start (ids of all documents before it), n_tokens (with the end id)
    and ids_crc32. Other columns are ignored.
    """
    path = tokenizer or tokenizer_path("word_bpe_49k.json")
    index = write_sequences(docs, new_folder(docs.sparkSession, "token-files"), path, end_id, length)
    # One row per file.
    files = index.groupBy("file").agg(F.min("part").alias("part"), F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return read_documents(index).join(F.broadcast(offsets), "file").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def stored_document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as token files of equal-length sequences, read back per document."""
    return document_tokens(spark.read.parquet(table_path(tables, "documents")))
