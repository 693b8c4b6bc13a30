"""Find passages of benchmark items in documents.

Items and texts are reduced to words: runs of digits, letters and non-ASCII
characters, with A-Z in lower case. Every run of ten consecutive item words is
a window. One Aho-Corasick automaton over all windows reads the words of a
text once; the words it hits are then mapped back to places in the original.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpscope.llm.encoding import text_slices
from erpscope.llm.plain_words import plain_words, words_column
from erpscope.llm.storage import written
from erpscope.sources.tables import table_path

# Consecutive item words that count as leaked.
WINDOW = 10
# Windows of one automaton, which takes about 0.7 KB each. More windows take
# several passes over the texts.
_WINDOWS_AT_ONCE = 200_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_FOUND = "doc_id long, n_words long, n_hit long, passages array<struct<start: bigint, end: bigint>>, items array<string>"
_PENDING = "doc_id long, text string, hits array<array<bigint>>, items array<string>"


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(words, item_id): each distinct window of the items, words joined by blanks.

    An item with fewer words is one window as a whole; one without words, or
    with a null text, has none.
    """
    starts: Column = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        items.select(F.col("item_id").cast("string").alias("item_id"), words_column(F.col("text")).alias("words"))
        .filter("words[0] <> ''")
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select(F.array_join(F.slice("words", F.col("start"), window), " ").alias("words"), "item_id").distinct()
    )


class WindowMatcher:
    """An automaton over windows, given as (words joined by blanks, item)."""

    def __init__(self, windows: list[tuple[str, str | None]]) -> None:
        self.vocabulary: dict[bytes, int] = {}
        items: dict[tuple[int, ...], list[str]] = {}
        for words, item in windows:
            ids = tuple(self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words.encode().split())
            items.setdefault(ids, []).extend([] if item is None else [item])
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for ids, own in items.items():
            self.automaton.add_word(ids, (len(ids), own))
        self.automaton.make_automaton()

    def find(self, text: bytes, spans: list[list[int]], items: set[str]) -> int:
        """Add what a text holds to ``spans`` and ``items``; return its number of words.

        ``spans`` are [first word, word after the last], ascending and apart.
        """
        words = plain_words(text)
        if self.vocabulary:
            found = []
            for last, (size, own) in self.automaton.iter(tuple(map(self.vocabulary.get, words, repeat(0)))):
                found.append([last + 1 - size, last + 1])
                items.update(own)
            if found:
                spans[:] = _united(spans + found)
        return len(words)


def _united(spans: list[list[int]]) -> list[list[int]]:
    """Spans with those that touch or overlap made one, in ascending order."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _places(text: str, spans: list[list[int]]) -> list[dict[str, int]]:
    """Spans of words as spans of characters."""
    if not spans:
        return []
    words = [m.span() for m in _WORD.finditer(text)]
    return [{"start": words[a][0], "end": words[b - 1][1]} for a, b in spans]


def _scan(docs: DataFrame, matcher: Broadcast, last: bool) -> DataFrame:
    """Add the hits of one automaton to ``docs``; the last pass returns the result."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = matcher.value.find
        for part in (p for b in batches for p in text_slices(b)):
            rows = []
            encoded = part.column("text").cast(pa.binary())
            earlier = zip(*(part.column(c).to_pylist() for c in ("doc_id", "hits", "items")))
            for text, (doc, hits, items) in zip(encoded, earlier):
                text, items = text.as_py() or b"", set(items)
                n = find(text, hits, items)
                if last:
                    rows.append((doc, n, sum(b - a for a, b in hits), _places(text.decode() if hits else "", hits), sorted(items)))
                else:
                    rows.append((doc, text.decode(), hits, sorted(items)))
            fields = _RESULT if last else _CARRIED
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)

    return docs.mapInArrow(run, _FOUND if last else _PENDING)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()),
                     ("passages", _SPANS), ("items", pa.list_(pa.string()))])
_CARRIED = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("hits", pa.list_(pa.list_(pa.int64()))),
                      ("items", pa.list_(pa.string()))])


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, passages, items.

    n_hit counts the document's words inside any occurrence of a window,
    ``passages`` are the spans of characters (code points, end excluded) that
    they cover, and ``items`` the items whose windows occur, as sorted strings.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns
    are ignored. A null text has no words. A repeated row of ``docs`` gives one
    row for each. Items sharing an item_id are listed once; words of an item
    without item_id are hit, but nothing is listed. Without items nothing is
    hit, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    windows = written(item_windows(items, window), "item-windows")
    # Equal windows fall into one group, so the groups are even and bounded.
    groups = max(1, -(-windows.count() // _WINDOWS_AT_ONCE))
    windows = windows.withColumn("part", F.pmod(F.xxhash64("words"), F.lit(groups)))
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text",
        F.array().cast("array<array<bigint>>").alias("hits"), F.array().cast("array<string>").alias("items"),
    )
    for k in range(groups):
        own = [tuple(r) for r in windows.filter(F.col("part") == k).select("words", "item_id").collect()]
        found = _scan(found, spark.sparkContext.broadcast(WindowMatcher(own)), last=k == groups - 1)
        if k < groups - 1:
            found = written(found, "texts-with-hits")
    return found


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which items."""
    docs, items = (spark.read.parquet(table_path(tables, t)) for t in ("documents", "benchmark"))
    return find_leaks(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "passages",
    )
