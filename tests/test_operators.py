"""Distributed ranking, top-k per group and sampling against brute force."""

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from erpscope.operators.ranking import rank_with_running_sum
from erpscope.operators.topk import top_k_per_group


@settings(max_examples=8, deadline=None)
@given(
    values=st.lists(st.integers(min_value=0, max_value=5), min_size=1, max_size=60),
    parts=st.integers(min_value=1, max_value=7),
)
def test_running_sum_equals_single_window(spark, values, parts):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = rank_with_running_sum(df, "v", [F.desc("v"), F.asc("id")], "rank_no", "cum", partitions=parts)
    got = sorted((r.id, r.rank_no, r.cum) for r in got.collect())
    pdf = pd.DataFrame(rows, columns=["id", "v"]).sort_values(["v", "id"], ascending=[False, True])
    pdf["rank_no"] = range(1, len(pdf) + 1)
    pdf["cum"] = pdf["v"].cumsum()
    want = sorted((int(a), int(b), int(c)) for a, b, c in pdf[["id", "rank_no", "cum"]].itertuples(index=False))
    assert got == want


def test_top_k_per_group_matches_brute_force(spark):
    rows = [("hot" if i % 3 else f"g{i % 7}", i, (i * 37) % 11) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    got = top_k_per_group(df, ["g"], 5, [F.desc("v"), F.asc("id")], "rk")
    got = sorted((r.g, r.rk, r.id) for r in got.collect())
    pdf = pd.DataFrame(rows, columns=["g", "id", "v"]).sort_values(["g", "v", "id"], ascending=[True, False, True])
    pdf["rk"] = pdf.groupby("g").cumcount() + 1
    want = sorted((a, int(b), int(c)) for a, b, c in pdf[pdf.rk <= 5][["g", "rk", "id"]].itertuples(index=False))
    assert got == want


@pytest.mark.parametrize("ds", ["sf0.01", "odd"])
def test_approximate_distinct_counts_are_within_five_percent(spark, ds):
    import os

    from erpscope.plans import order_reports as orq
    from erpscope.plans import order_reports_sql as orq_sql
    from tests.compare import duck
    from tests.conftest import data_root

    base = os.path.join(data_root(), ds)
    con = duck(base)
    for fn, sql in [(orq.approx_distinct_customers_by_market, orq_sql.APPROX_DISTINCT_CUSTOMERS_BY_MARKET),
                    (orq.approx_distinct_orders_by_category, orq_sql.APPROX_DISTINCT_ORDERS_BY_CATEGORY)]:
        est = {r[0]: r[1] for r in fn(spark, base).collect()}
        exact = {r[0]: r[1] for r in con.execute(sql).fetchall()}
        assert set(est) == set(exact)
        assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@settings(max_examples=8, deadline=None)
@given(
    rows=st.lists(
        st.tuples(st.integers(0, 4), st.integers(0, 3), st.integers(0, 50), st.text(max_size=3)),
        min_size=1, max_size=80,
    ),
    parts=st.integers(1, 6),
)
def test_newest_row_per_key_matches_brute_force(spark, rows, parts):
    from erpscope.operators.survivor import latest_per_key

    # Rows tied on the whole version carry equal values, as repeated landings do.
    by_version = {}
    fixed = []
    for k, ver, seq, txt in rows:
        txt = by_version.setdefault((k, ver, seq), txt)
        fixed.append((k, ver, seq, txt))
    df = spark.createDataFrame(fixed, "k long, ver long, seq long, txt string").repartition(parts)
    got = {r.k: (r.ver, r.seq, r.txt) for r in latest_per_key(df, "k", ["ver", "seq"], ["ver", "seq", "txt"]).collect()}
    want = {}
    for k, ver, seq, txt in fixed:
        if k not in want or (ver, seq) > want[k][:2]:
            want[k] = (ver, seq, txt)
    assert got == want
