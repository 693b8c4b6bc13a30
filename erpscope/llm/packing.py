"""Pack token pieces into as few fixed-length sequences as possible.

Only the lengths matter for packing, and there are at most ``capacity``
different ones. So the corpus is reduced to a histogram of lengths, the plan is
made for the histogram, and every piece then finds its place by its rank among
the pieces of its length. The plan's size depends on the capacity alone.

The plan first applies Martello and Toth's dominance rule: a piece and its
partners are fixed together when no other choice of partners for that piece can
lead to fewer sequences. Best-fit decreasing places what is left.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpscope.llm.encoding import library_encoder, text_slices, tokenizer_path
from erpscope.llm.storage import written
from erpscope.sources.tables import table_path

# Sub-groups in which the pieces of one length are ranked: at least so many, and
# more if they would hold over a million pieces.
_SALTS, _RANKED = 256, 1_000_000

# (length, first rank, number of pieces, first sequence, offset): pieces of this
# length with consecutive ranks go to consecutive sequences at the same offset.
Placement = tuple[int, int, int, int, int]


def _dominant_partner(length: int, sizes: list[int], left: dict[int, int], capacity: int) -> int | None:
    """The size to fix with ``length``: 0 for no partner at all, None if undecided.

    ``sizes`` are the remaining sizes in ascending order, ``left`` their counts
    without the piece to be placed.
    """
    room = capacity - length
    usable = [s for s in sizes[: bisect_right(sizes, room)] if left[s] > 0]
    if not usable:
        return 0
    best = usable[-1]
    if best == room:
        return best  # fills the sequence, so it dominates every other choice
    smallest = [s for s in usable[:3] for _ in range(min(left[s], 3))][:3]
    if len(smallest) < 2 or smallest[0] + smallest[1] > room:
        return best  # one partner at most: the largest that fits
    if len(smallest) == 3 and sum(smallest) <= room:
        return None
    # Two partners at most: one piece dominates if no pair holds more than it.
    for s in usable:
        i = bisect_right(usable, room - s) - 1
        if i >= 0 and usable[i] == s and left[s] < 2:
            i -= 1
        if i >= 0 and s + usable[i] > best:
            return None
    return best


def plan_packing(histogram: dict[int, int], capacity: int) -> list[Placement]:
    """Places for all pieces, given how many there are of each length.

    Lengths lie between 1 and ``capacity``. Pieces of a length are numbered
    from 0; sequences too. An empty histogram gives an empty plan.
    """
    left = {s: n for s, n in histogram.items() if n > 0}
    rank: dict[int, int] = defaultdict(int)
    plan: list[Placement] = []
    sequences = 0

    def put(size: int, count: int, first: int, offset: int) -> None:
        plan.append((size, rank[size], count, first, offset))
        rank[size] += count
        left[size] -= count

    changed = True
    while changed:  # each fixed set shrinks the instance, which may allow more
        changed = False
        sizes = sorted(s for s, n in left.items() if n > 0)
        for size in reversed(sizes):
            while left[size] > 0:
                others = left | {size: left[size] - 1}
                partner = _dominant_partner(size, sizes, others, capacity)
                if partner is None:
                    break
                # The same decision holds while both sizes last.
                count = left[size] if not partner else (
                    left[size] // 2 if partner == size else min(left[size], left[partner])
                )
                put(size, count, sequences, 0)
                if partner:
                    put(partner, count, sequences, size)
                sequences += count
                changed = True

    # Open sequences by free room: runs (first sequence, count) of equal room.
    rooms: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def reopen(room: int, first: int, count: int) -> None:
        if room:
            if not runs[room]:
                insort(rooms, room)
            runs[room].append((first, count))

    for size in sorted((s for s, n in left.items() if n > 0), reverse=True):
        while left[size] > 0:
            i = bisect_left(rooms, size)
            if i < len(rooms):
                room = rooms[i]
                first, open_ones = runs[room].pop()
                if not runs[room]:
                    rooms.pop(i)
                count = min(open_ones, left[size])
                if count < open_ones:
                    reopen(room, first + count, open_ones - count)
            else:
                room, first = capacity, sequences
                # As many full sequences of this size as it takes, filled in turn.
                count = -(-left[size] // (capacity // size))
                sequences += count
            put(size, count, first, capacity - room)
            reopen(room - size, first, count)
    return plan


def pack_pieces(pieces: DataFrame, key: list[str], capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    ``pieces`` is read several times, so it should come from files. ``key``
    names columns that order pieces of equal length; rows equal in them may
    change places with each other. Lengths must lie between 1 and ``capacity``;
    pieces with another or no length get null in both columns. All columns are
    kept. The pieces of a sequence fill it from offset 0 without gaps. A piece of
    full length is a sequence of its own, which gets a negative number.
    """
    spark = pieces.sparkSession
    full = pieces.filter(F.col(length) == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    pieces = pieces.filter(F.coalesce(F.col(length) != capacity, F.lit(True)))
    fits = F.col(length).between(1, capacity)
    histogram = {r[0]: r[1] for r in pieces.filter(fits).groupBy(length).count().collect()}
    salts = max(_SALTS, max(histogram.values(), default=0) // _RANKED)
    salt = F.pmod(F.xxhash64(*key), F.lit(salts))
    tagged = pieces.withColumn("_salt", F.when(fits, salt).otherwise(-1 - salt))
    # At most capacity x salts rows.
    cells = tagged.filter(fits).groupBy(F.col(length).alias("_length"), "_salt").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    plan = spark.createDataFrame(
        plan_packing(histogram, capacity),
        "_length long, _first long, _count long, _sequence long, _offset long",
    )
    within = Window.partitionBy(length, "_salt").orderBy(*key)
    ranked = (
        tagged.withColumn("_row", F.row_number().over(within) - 1)
        .join(
            F.broadcast(cells.withColumnRenamed("_salt", "_cell")),
            (F.col(length) == F.col("_length")) & (F.col("_salt") == F.col("_cell")),
            "left",
        )
        .withColumn("_rank", F.col("_row") + F.col("_before"))
        .drop("_length", "_cell", "_salt", "_row", "_before")
    )
    at = F.col("_rank") - F.col("_first")
    placed = ranked.join(
        F.broadcast(plan), (F.col(length) == F.col("_length")) & (at >= 0) & (at < F.col("_count")), "left"
    )
    return placed.select(
        *[F.col(f"`{c}`") for c in pieces.columns],
        (F.col("_sequence") + at).alias("sequence_id"),
        F.col("_offset").alias("offset"),
    ).union(full)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Token counts and checksums of all texts, cut to pieces of ``capacity`` ids.

    One row per piece: doc_id, piece (from 0), start (ids of the document before
    it), length and ids_crc32. Every text ends with ``end_id``; a null text
    counts as empty. A repeated row is a text of its own; doc_id may be null. Of a longer document the first piece takes what full
    pieces leave over. Other columns of ``docs`` are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(tokenizer)
        for part in (p for b in batches for p in text_slices(b)):
            ids, bounds = encode(part.column("text"))
            rows = []
            for doc, a, b in zip(part.column("doc_id").to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                edges = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                for i, (x, y) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc, i, x, y - x, zlib.crc32(own[x:y])))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def pack_documents(
    docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer: str | None = None
) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    path = tokenizer or tokenizer_path("byte_bpe_50k.json")
    pieces = written(token_pieces(docs, path, capacity, end_id), "token-pieces")
    return pack_pieces(pieces, ["doc_id", "piece"], capacity)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens."""
    return pack_documents(spark.read.parquet(table_path(tables, "documents")))
