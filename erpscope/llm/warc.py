"""Web pages in WARC archives, read back through an index.

Each record is a gzip member of its own. Writing returns the index: file,
offset, length, URL and payload digest of every record. Reading sorts the
wanted index rows by place and fetches neighbouring records with one read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpscope.llm.encoding import text_slices
from erpscope.llm.storage import new_folder, open_store, written
from erpscope.sources.tables import table_path

# Payloads below this size are always stored, never referred to.
LEAST_SHARED = 100
# One read spans at most this many bytes, and skips at most this gap.
_READ, _GAP = 8 << 20, 64 << 10
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "2000-01-01T00:00:00Z"


def _record(page: int | None, url: str | None, html: str, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit carries no payload."""
    body = b""
    if refers_to is None:
        payload = html.encode()
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        body = head.encode() + payload
    # White space in a URL would break the header.
    target = "".join(c if c.isprintable() and c != " " else "%20" for c in url or "") or f"urn:page:{page}"
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {_DATE}", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """(header fields, payload) of one uncompressed record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _page(field: str) -> int | None:
    """The page that a record ID names; None for a page without page_id."""
    name = field.rpartition(":")[2].rstrip(">")
    return None if name == "None" else int(name)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page below ``folder``; return the index.

    The index has page_id, url, digest, refers_to, file, offset and length. Of
    pages with equal payloads of LEAST_SHARED bytes or more, the one with the
    smallest page_id is stored and the others refer to it. A null html is an
    empty payload. A repeated task writes new files; only files that the index
    names belong to the result.
    """
    html = F.coalesce("html", F.lit(""))
    source = pages.select("page_id", "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    first = written(
        source.filter(F.octet_length("html") >= LEAST_SHARED).groupBy(F.col("digest").alias("of"))
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"),
        "shared-payloads",
    )
    marked = source.join(first, F.col("digest") == F.col("of"), "left").select(
        "page_id", "url", "html", "digest",
        F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"),
    )
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()),
                        ("refers_to", pa.int64()), ("file", pa.string()), ("offset", pa.int64()),
                        ("length", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, sink, at = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        for part in (p for b in batches for p in text_slices(b, "html")):
            if sink is None:
                store, path = open_store(uri)
                store.create_dir(path.rpartition("/")[0], recursive=True)
                sink = store.open_output_stream(path, compression=None)
            rows = []
            for page, url, text, digest, refers_to in zip(*(c.to_pylist() for c in part.columns)):
                member = gzip.compress(_record(page, url, text, digest, refers_to), 6, mtime=0)
                sink.write(member)
                rows.append((page, url, digest, refers_to, uri, at, len(member)))
                at += len(member)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        if sink is not None:
            sink.close()

    return written(marked.mapInArrow(
        write, "page_id long, url string, digest string, refers_to long, file string, offset long, length long"
    ), "warc-index")


def _ranges(rows: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Sorted (file, offset, length) rows in groups that one read covers."""
    group: list[tuple[str, int, int]] = []
    for row in rows:
        if group:
            file, start, _ = group[0]
            end = group[-1][1] + group[-1][2]
            if row[0] != file or row[1] - end > _GAP or row[1] + row[2] - start > _READ:
                yield group
                group = []
        group.append(row)
    if group:
        yield group


def read_archives(index: DataFrame) -> DataFrame:
    """The records of the given index rows, as found in the archives.

    page_id, record_type, refers_to, payload_bytes and payload_digest. Revisits
    have no payload_bytes; their payload is that of ``refers_to``.
    """
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for group in _ranges(list(zip(*(c.to_pylist() for c in batch.columns)))):
                store, path = open_store(group[0][0])
                start, end = group[0][1], group[-1][1] + group[-1][2]
                with store.open_input_file(path) as file:
                    data = memoryview(file.read_at(end - start, start))
                for _, offset, length in group:
                    member = data[offset - start : offset - start + length]
                    fields, payload = parse_record(zlib.decompress(member, wbits=31))
                    stored = fields["WARC-Type"] == "response"
                    out.append((
                        _page(fields["WARC-Record-ID"]), fields["WARC-Type"],
                        None if stored else _page(fields["WARC-Refers-To"]),
                        len(payload) if stored else None,
                        hashlib.sha256(payload).hexdigest() if stored else fields["WARC-Payload-Digest"][7:],
                    ))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        index.select("file", "offset", "length").repartitionByRange(parts, "file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read, "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string")
    )


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all pages to archives, read them back, and resolve the revisits.

    One row per row of ``pages``: page_id, payload_bytes, payload_digest (bare
    SHA-256), record_type, refers_to. If the row to refer to is repeated, each is
    stored. Pages without page_id are stored, too, and never referred to. Other
    columns are ignored; an empty table writes nothing and gives no rows.
    """
    index = write_archives(pages, new_folder(pages.sparkSession, "warc"))
    records = written(read_archives(index), "warc-records")
    stored = records.filter("record_type = 'response'")
    shared = stored.select(F.col("page_id").alias("of"), F.col("payload_bytes").alias("size"), F.col("payload_digest").alias("digest"))
    same = (F.col("refers_to") == F.col("of")) & (F.col("payload_digest") == F.col("digest"))
    revisits = records.filter("record_type = 'revisit'").join(shared.distinct(), same)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return stored.select(columns).union(revisits.select("page_id", "size", "digest", "record_type", "refers_to"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All web pages written to WARC archives and read back."""
    return archive_round_trip(spark.read.parquet(table_path(tables, "pages")))
