"""Embeddings, web archives and connected components on small made-up rows."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from erpscope.llm import components as links
from erpscope.llm import embedding_dedup
from erpscope.llm.components import components
from erpscope.llm.embedding_dedup import similar_vectors
from erpscope.llm.storage import written
from erpscope.llm.warc import archive_round_trip


def groups_of(n, links):
    """Smallest node reached from every node, by repeated merging."""
    low = list(range(n))
    for _ in range(n):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(30, i) for i in range(31, 40)] + [(45, 45), (50, 49), (49, 50)]
    frame = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    want = groups_of(60, links)
    found = {r.node: r.component for r in components(frame).collect()}
    assert found == {i: want[i] for i in {x for l in links for x in l} - {45}}
    assert components(frame.limit(0)).count() == 0


def test_links_are_never_broadcast(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        links, "written", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or written(df, name)
    )
    found = components(spark.createDataFrame([(1, 2), (2, 3)], "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {1: 1, 2: 1, 3: 1}
    assert len(plans) > 3 and not any("Broadcast" in p for p in plans)


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 16))
    near = np.repeat(base[:20], 10, axis=0) + rng.normal(size=(200, 16)) * 0.15
    x = np.concatenate([base, near, base[5:6], base[5:6], 3 * base[6:7]])
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0]]
    data = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>").withColumn("unit", F.lit(1))
    found = {r.vec_id: r for r in similar_vectors(frame).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    want = groups_of(len(x), np.argwhere(linked).tolist())
    assert [found[i].n_links for i in range(len(x))] == linked.sum(1).tolist()
    assert [found[i].component_id for i in range(len(x))] == want
    assert all(found[i].n_links == 0 and found[i].kept for i in range(1000, 1005))
    assert len(found) == len(data) and similar_vectors(frame.limit(0)).count() == 0


def test_a_large_group_is_compared_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_BLOCK", 25)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(500, 16))
    x[100:300] = x[0] + rng.normal(size=(200, 16)) * 0.2
    x[300:330] = x[100]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in similar_vectors(frame).collect()}
    unit = x.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    assert [found[i].n_links for i in range(len(x))] == linked.sum(1).tolist()
    assert [found[i].component_id for i in range(len(x))] == groups_of(len(x), np.argwhere(linked).tolist())


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(4)
    data = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(30, 16)))]
    short = rng.normal(size=8).tolist()
    data += [(None, short), (None, data[1][1]), (100, short), (101, short), (102, [-x for x in short]), (103, data[0][1]), (104, [1.0])]
    rows = similar_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()
    found = {r.vec_id: r for r in rows}
    assert len(rows) == len(data) and found[None].kept and not found[None].n_links
    assert {i: found[i].component_id for i in range(100, 105)} == {100: 100, 101: 100, 102: 102, 103: 0, 104: 104}
    assert {i for i in found if found[i].n_links} == {0, 100, 101, 103}


def test_archives_give_back_every_page(spark):
    long = "<p>ü</p>" * 30
    pages = [(3, "http://a b\r\nc", long), (1, None, long), (2, "http://x", None), (4, "u", "short"), (5, "u", "short"), (6, "u", "\r\n\r\n" * 40)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    found = {r.page_id: r for r in archive_round_trip(frame).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {p: r.refers_to for p, r in found.items()} == {1: None, 2: None, 3: 1, 4: None, 5: None, 6: None}
    # Repeated pages and pages without an id: one row for each, and no more.
    more = spark.createDataFrame([(1, "a", long), (1, "a", long), (2, "b", long), (None, "c", long), (7, "d", "")], frame.drop("digest").schema)
    again = archive_round_trip(more).collect()
    assert sorted((r.page_id or 0, r.refers_to or 0, r.payload_bytes) for r in again) == [
        (0, 0, 270), (1, 0, 270), (1, 0, 270), (2, 1, 270), (7, 0, 0)]
    assert found[3].record_type == "revisit" and archive_round_trip(frame.limit(0)).count() == 0
