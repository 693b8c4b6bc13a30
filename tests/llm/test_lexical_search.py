"""Ranked search against scores computed for every document."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from erpscope.llm import lexical_search
from erpscope.llm.lexical_search import search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_ranking(docs, items, k):
    texts = [(d, Counter(terms(t))) for d, t in docs if d is not None and terms(t)]
    n_docs, n_words = len(texts), sum(c.total() for _, c in texts)
    own = defaultdict(set)
    for item, text in items:
        own[item].update(terms(text))
    rows = set()
    for item, words in own.items():
        scores = []
        for doc, count in texts:
            m = 50 + 50 * count.total() * n_docs // n_words
            score = 0
            for w in words & count.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(w in c for _, c in texts) + 1)))
                score += weight * (1_000_000_000 * count[w] // (1000 * count[w] + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        rows |= {(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:k])}
    return rows


def made_up_tables():
    """Random words, some frequent, with copies, ties and odd texts."""
    rng = random.Random(3)
    words = ["the", "and", "Über"] * 10 + [f"w{i}" for i in range(60)]
    text = lambda most: " ".join(rng.choices(words, k=rng.randrange(most)))
    docs = [(i, text(rng.choice([5, 40, 300]))) for i in range(400)]
    docs += [(400 + i, docs[7][1]) for i in range(30)] + [(500, None), (501, ""), (502, "?!"), (5, "w1 W1 w1"), (None, "w1")]
    items = [(i, text(12)) for i in range(25)] + [(3, "w1 w2"), (None, "w5 w6"), (90, None), (91, "unheard"), (92, "w1")]
    return docs, items


@pytest.mark.parametrize("at_once", [100_000, 60])
def test_equals_plain_ranking(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "_TERMS_AT_ONCE", at_once)
    docs, items = made_up_tables()
    # Small blocks, so that later ones are skipped against earlier ones.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        found = search(
            spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").coalesce(2),
            spark.createDataFrame(items, "item_id long, text string"), k=10,
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = {tuple(r) for r in found}
    assert len(got) == len(found) and got == plain_ranking(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
