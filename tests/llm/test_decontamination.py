"""Leaked benchmark passages against a plain search over every window."""

import re

import pytest

from erpscope.llm import decontamination
from erpscope.llm.decontamination import find_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Made-up benchmark items and documents.
ITEMS = [
    (1, "What is the name of the river that flows through Paris, and how long is it?"),
    (2, "Über 3 Brücken"),
    (3, "name of the river that flows through Paris and how"),
    (4, None), (5, " .. "), (6, "ba " * 14), (None, "an item that nobody has given any number at all yet"),
]
ITEMS += [(7, ITEMS[0][1]), (7, "Ça va"), (7, "Ça va")]
DOCS = [
    (1, "Q: what IS the name--of the river that\nflows through paris and how long is it? A: the Seine"),
    (2, "name of the river that flows through paris and who"),
    (3, "wir gehen über 3 brücken, Über 3 Brücken ÜBER 3 BRÜCKEN über_3_brücken"),
    (4, None), (5, ""), (6, " \n"), (7, "ba " * 25 + "x " + "ba " * 9),
    (8, "x an item that nobody has given any number at all yet"),
    (9, "ça va? Ça va! 😀 ça  va"), (9, "ça va? Ça va! 😀 ça  va"), (None, "name of the river that flows through Paris and how"),
    (10, "the name of the river that flows through paris and how long is it the name of the river"),
]


def plain(text, items, window=10):
    """(n_words, hit words, items): every window is looked for at every word."""
    words = WORD.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for item, own in items:
        own = WORD.findall((own or "").translate(LOWER))
        for i in range(max(len(own) - window + 1, 1) if own else 0):
            some = own[i : i + window]
            for k in range(len(words) - len(some) + 1):
                if words[k : k + len(some)] == some:
                    hit.update(range(k, k + len(some)))
                    found.add(item)
    return len(words), hit, sorted(str(i) for i in found if i is not None)


def tables(spark, docs=DOCS, items=ITEMS):
    more = [(d, t, "x") for d, t in docs]  # the extra column has a name that the result has too
    return (spark.createDataFrame(more, "doc_id long, text string, items string"),
            spark.createDataFrame(items, "item_id long, text string"))


@pytest.mark.parametrize("at_once", [1000, 5])
def test_equals_plain_search(spark, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "_WINDOWS_AT_ONCE", at_once)
    rows = find_leaks(*tables(spark)).collect()
    assert len(rows) == len(DOCS)
    texts = dict(DOCS)
    for r in rows:
        n, hit, items = plain(texts[r.doc_id], ITEMS)
        assert (r.n_words, r.n_hit, r["items"]) == (n, len(hit), items), r
        # The passages hold just the words hit, in the original text.
        inside = [w for p in r.passages for w in WORD.findall(texts[r.doc_id][p.start : p.end])]
        assert inside == [w for i, w in enumerate(WORD.findall(texts[r.doc_id] or "")) if i in hit]


def test_empty_tables(spark):
    docs, items = tables(spark)
    assert find_leaks(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in find_leaks(docs, items.limit(0)).collect()} == {0}
