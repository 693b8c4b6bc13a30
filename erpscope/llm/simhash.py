"""Near-duplicate texts by SimHash fingerprints.

A 64-bit fingerprint is embedded as the bit counts of its 16 segments of four
bits. The Manhattan distance of two such vectors never exceeds the number of
differing bits, so close fingerprints are close on this grid. Each fingerprint
registers at its own grid cell and at the cells within half the distance
around it; two fingerprints within the distance then meet in a cell, and the
join compares their bits exactly. With one more block of segments than bits may
differ, two such fingerprints also have a block in common. The cells are kept
apart by the bits of that block, so that they stay small in very large tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpscope.llm.components import components
from erpscope.llm.encoding import text_slices
from erpscope.llm.storage import written
from erpscope.sources.tables import table_path

_SEGMENTS = 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text as an unsigned 64-bit number.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. Each run of ``shingle_words`` words counts as often as it
    occurs; a shorter text is one shingle; without words the result is 0. A
    bit is set if it is set in over half of the shingles' XXH64 values.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 100_000):  # bounds the memory for very long texts
        bits = np.unpackbits(hashes[i : i + 100_000].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, bits): the fingerprint of every text as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in text_slices(b)):
            found = [fingerprint(t.as_py(), shingle_words) for t in part.column("text")]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), bits], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def _cell(bits: Column) -> Column:
    """The bit counts of the 16 segments, four bits each in one long."""
    ones = F.lit(0x1111111111111111)
    return sum(
        (F.shiftrightunsigned(bits, i).bitwiseAND(ones) for i in range(1, 4)), bits.bitwiseAND(ones)
    )


def _around(cell: Column, segments: list[int]) -> Column:
    """The cell and all cells one step away in one of the segments."""
    steps = [cell]
    for i in segments:
        count = F.shiftrightunsigned(cell, 4 * i).bitwiseAND(F.lit(15))
        steps += [F.when(count < 4, cell + F.lit(1 << 4 * i)), F.when(count > 0, cell - F.lit(1 << 4 * i))]
    return F.array_compact(F.array(*steps))


def _keys(max_bits: int) -> Column:
    """Keys of which two fingerprints share one if at most ``max_bits`` bits differ."""
    blocks = max_bits + 1 if max_bits < _SEGMENTS else 1
    keys = []
    for block in range(blocks):
        own = [i for i in range(_SEGMENTS) if i * blocks // _SEGMENTS == block] if max_bits < _SEGMENTS else []
        same = F.array(*(F.shiftrightunsigned("bits", 4 * i).bitwiseAND(F.lit(15)) for i in own), F.lit(block))
        others = [i for i in range(_SEGMENTS) if i not in own]
        cells = F.array("cell")
        for _ in range((max_bits + 1) // 2):
            cells = F.array_distinct(F.flatten(F.transform(cells, lambda c: _around(c, others))))
        keys.append(F.transform(cells, lambda c: F.xxhash64(same, c)))
    return F.flatten(F.array(*keys))


def close_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of the ``id`` values of fingerprints that differ in at most ``max_bits`` bits.

    ``distinct`` has columns id and bits, with no value of bits twice.
    """
    # Different cells under one hash only cost a comparison.
    spread = distinct.withColumn("cell", _cell(F.col("bits"))).select("id", "bits", F.explode(_keys(max_bits)).alias("key"))
    # The rows are many times those of ``distinct``, which Spark does not foresee: never broadcast.
    a, b = spread.alias("a"), spread.alias("b").hint("merge")
    differing = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits")))
    near = (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id")) & (differing <= max_bits)
    return a.join(b, near).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id that can be reached over fingerprints
    differing in at most ``max_bits`` bits, the document's own included. Texts
    without words have fingerprint zero and are linked like any other. Other
    columns are ignored; an empty table gives no rows.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    # Copies meet here, after a partial minimum in every task.
    distinct = written(prints.groupBy("bits").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = components(close_fingerprints(distinct, max_bits))
    # Fingerprints and groups grow with the texts, so neither is broadcast.
    of = written(
        distinct.join(groups.hint("merge"), F.col("id") == F.col("node"), "left")
        .select("bits", F.coalesce("component", "id").alias("component_id")),
        "fingerprint-groups",
    )
    return prints.join(of.hint("merge"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash, one row per document."""
    return simhash_groups(spark.read.parquet(table_path(tables, "documents")))
