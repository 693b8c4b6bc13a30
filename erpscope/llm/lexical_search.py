"""Rank all documents for each of many short queries, by the terms they share.

A first pass stores, for every document, its length and how often it holds each
query term. The search then takes these rows in blocks. For a block, posting
lists are laid out once, and for pairs of terms that queries hold together, the
intersection of their lists and its highest joint impact. A query bounds its
scores in the block by these pairs: two terms never add more than their joint
maximum, or the higher one alone. That is less than the sum of their maxima, so
more lists and blocks are skipped against the best scores found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpscope.llm.encoding import text_slices
from erpscope.llm.plain_words import plain_words, words_column
from erpscope.llm.storage import written
from erpscope.operators.topk import top_k_per_group
from erpscope.sources.tables import table_path

# Query terms held in memory at once. More take several passes over the texts.
_TERMS_AT_ONCE = 200_000

_INDEX = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (words of the text), and terms and counts: the vocabulary's words in it.

    The vocabulary numbers its words from 0. Texts without words are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        size = max(len(shared.value), 1)
        for part in (p for b in batches for p in text_slices(b)):
            n, found = np.zeros(len(part), np.int64), [np.zeros(0, np.int64)]
            for i, text in enumerate(part.column("text").cast(pa.binary())):
                words = plain_words(text.as_py() or b"")
                n[i] = len(words)
                own = np.fromiter(map(number, words, repeat(-1)), np.int64, len(words))
                found.append(own[own >= 0] + i * size)
            places, counts = np.unique(np.concatenate(found), return_counts=True)
            ends = np.searchsorted(places, np.arange(len(part) + 1) * size).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, a.astype(np.int32)) for a in (places % size, counts)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(n), *lists], schema=_INDEX)

    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    return texts.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>").filter("n > 0")


class Block:
    """Posting lists of some documents, and joint maxima of pairs of terms."""

    def __init__(self, batch: pa.RecordBatch, searcher: Searcher) -> None:
        self.docs = batch.column("doc_id").to_numpy()
        terms = batch.column("terms")
        sizes = np.diff(terms.offsets.to_numpy())
        term, count = terms.flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
        length = 100 - 50 + (50 * batch.column("n").to_numpy() * searcher.n_docs) // searcher.n_words
        doc = np.repeat(np.arange(len(sizes)), sizes)
        impact = searcher.weights[term] * ((1_000_000_000 * count) // (1000 * count + 20 * length[doc]))
        order = np.argsort(term, kind="stable")
        self._doc, self._impact = doc[order], impact[order]
        self._ends = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(searcher.weights)))])
        self.most = np.zeros(len(searcher.weights), np.int64)
        np.maximum.at(self.most, term, impact)
        # The intersection of each pair's lists; its joint maximum bounds the pair.
        self.pair_most = np.zeros(len(searcher.pairs), np.int64)
        mark = np.zeros(len(self.docs), np.int64)
        for i, (a, b) in enumerate(searcher.pairs):
            best = max(self.most[a], self.most[b])
            if a != b and self.most[a] and self.most[b]:
                (docs_a, impact_a), (docs_b, impact_b) = self.postings(a), self.postings(b)
                mark[docs_a] = impact_a
                joint = mark[docs_b]
                best = max(best, ((joint + impact_b) * (joint > 0)).max())
                mark[docs_a] = 0
            self.pair_most[i] = best

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """(places of the documents that hold a term, its impact in each)."""
        a, b = self._ends[term], self._ends[term + 1]
        return self._doc[a:b], self._impact[a:b]


class Searcher:
    """Queries with the weights of their terms; keeps the best documents of each.

    ``queries`` lists the terms of each query; ``holders`` says how many
    documents hold each term.
    """

    def __init__(self, queries: list[list[int]], holders: np.ndarray, n_docs: int, n_words: int, k: int) -> None:
        self.n_docs, self.n_words, self.k = n_docs, n_words, k
        self.weights = np.array(
            [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(h) + 1))) for h in holders], np.int64
        )
        number: dict[tuple[int, int], int] = {}
        self.queries = []
        for terms in queries:
            # Rare terms are paired: they seldom meet, so their bound is half the sum.
            rare_first = sorted(terms, key=lambda t: (holders[t], t))
            pairs = zip(rare_first[::2], rare_first[1::2] + rare_first[-1:])
            self.queries.append(np.array([number.setdefault(p, len(number)) for p in pairs], np.int64))
        self.pairs = list(number)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

    def add(self, batch: pa.RecordBatch) -> None:
        """Search a block of indexed documents."""
        block = Block(batch, self)
        for q, pairs in enumerate(self.queries):
            docs, scores = self.best[q]
            least = int(scores[-1]) if len(scores) == self.k else 1  # what a document needs at least
            bounds = block.pair_most[pairs]
            if bounds.sum() < least:
                continue
            order = np.argsort(bounds)
            optional = int(np.searchsorted(np.cumsum(bounds[order]), least))
            rest = int(bounds[order[:optional]].sum())
            total = np.zeros(len(block.docs), np.int64)
            self._sum(block, pairs[order[optional:]], total)
            found = np.flatnonzero(total >= max(least - rest, 1))
            if len(found):
                self._sum(block, pairs[order[:optional]], total)
                found = found[total[found] >= least]
                docs, scores = np.append(docs, block.docs[found]), np.append(scores, total[found])
                first = np.lexsort([docs, -scores])[: self.k]
                self.best[q] = docs[first], scores[first]

    def _sum(self, block: Block, pairs: np.ndarray, total: np.ndarray) -> None:
        """Add the impacts of the terms of ``pairs`` to the documents' scores."""
        for i in pairs:
            for term in set(self.pairs[i]):
                docs, impact = block.postings(term)
                total[docs] += impact


def _best_of(index: DataFrame, queries: list[list[int]], holders: np.ndarray, n_docs: int, n_words: int, k: int) -> DataFrame:
    """(query, doc_id, score): at least the k best documents of each query, by its place in the list."""
    shared = index.sparkSession.sparkContext.broadcast((queries, holders, n_docs, n_words, k))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(*shared.value)
        for batch in batches:
            if len(batch):
                searcher.add(batch)
        sizes = [len(docs) for docs, _ in searcher.best]
        docs, scores = (np.concatenate([np.zeros(0, np.int64), *[b[i] for b in searcher.best]]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(sizes)), sizes)), pa.array(docs), pa.array(scores)], ["query", "doc_id", "score"]
        )

    return index.mapInArrow(run, "query long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """item_id, rank (from 1), doc_id, score: the k best documents for each item.

    A document scores the sum, over the distinct terms it shares with the item,
    of the term's weight (by how few documents hold it) times a share that grows
    with the term's count and falls with the document's length, all in whole
    numbers. Only documents with a score above 0 are listed; equal scores rank by
    ascending doc_id.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns
    are ignored. Null and empty texts have no terms. Rows of ``docs`` without
    doc_id are left out; repeated ones are documents of their own. Rows of
    ``items`` that share an item_id, null included, form one item. Empty tables
    give no rows.
    """
    spark = docs.sparkSession
    words = items.select("item_id", F.explode(words_column(F.col("text"))).alias("word")).filter("word <> ''")
    words = written(words.distinct(), "query-terms")
    groups = max(1, -(-words.count() // _TERMS_AT_ONCE))
    results = []
    for part in range(groups):
        own = words.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == part)
        listed = own.groupBy("item_id").agg(F.array_sort(F.collect_list("word")).alias("words")).collect()
        listed.sort(key=lambda r: (r.item_id is not None, r.item_id))
        vocabulary: dict[bytes, int] = {}
        queries = [[vocabulary.setdefault(w.encode(), len(vocabulary)) for w in r.words] for r in listed]
        index = written(index_documents(docs, vocabulary), "term-counts")
        n_docs, n_words = index.agg(F.count("*"), F.sum("n")).first()
        holders = np.zeros(len(vocabulary), np.int64)
        for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = n
        best = _best_of(index, queries, holders, n_docs, n_words or 1, k)
        names = spark.createDataFrame(
            [(i, r.item_id) for i, r in enumerate(listed)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}"
        )
        top = top_k_per_group(best, ["query"], k, [F.desc("score"), F.asc("doc_id")])
        results.append(top.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(*(spark.read.parquet(table_path(tables, t)) for t in ("documents", "benchmark")))
