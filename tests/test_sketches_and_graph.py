"""Approximate measures within their bounds, and components against a
brute-force union-find."""

from __future__ import annotations

import collections
import datetime as dt
import random


from sift.operators.graph import stitch_visitors
from sift.operators.sketches import approx_distinct_per_day, approx_quantiles_per_day, heavy_hitters

DAY = dt.date(2024, 1, 1)


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(3)
    rows = []
    for day in (DAY, DAY + dt.timedelta(days=1)):
        for _ in range(6000):
            x = rnd.random()
            w = "hot" if x < 0.2 else "warm" if x < 0.25 else "near" if x < 0.294 else f"w{rnd.randint(0, 400)}"
            rows.append((day, w))
        rows.append((day, None))
    df = spark.createDataFrame(rows, "date date, keyword string").repartition(7)
    got = {(r["date"], r["keyword"]): r["est_pairs"] for r in heavy_hitters(df).collect()}
    exact = collections.Counter(rows)
    totals = collections.Counter(d for d, _ in rows)
    for (d, w), c in exact.items():
        if w is None:
            continue
        n = totals[d]
        if c >= 0.05 * n:
            assert (d, w) in got
        if c < 0.04 * n:
            assert (d, w) not in got
        if (d, w) in got:
            assert abs(got[(d, w)] - c) <= 0.01 * n


def test_distinct_and_quantiles_within_bounds(spark):
    rnd = random.Random(5)
    rows = [(DAY, f"v{rnd.randint(0, 20000)}", rnd.randint(1, 10000)) for _ in range(50000)]
    df = spark.createDataFrame(rows, "date date, visitid string, ms bigint")
    (est,) = approx_distinct_per_day(df, "visitid", "n").collect()
    exact = len({v for _, v, _ in rows})
    assert abs(est["n"] - exact) <= 0.05 * exact
    (q,) = approx_quantiles_per_day(df, "ms", {"p50": 0.5, "p95": 0.95}).collect()
    values = sorted(m for _, _, m in rows)
    n = len(values)
    for name, p in (("p50", 0.5), ("p95", 0.95)):
        lo = values[max(0, int(-(-p * n // 1)) - 1 - int(0.01 * n))]
        hi = values[min(n - 1, int(-(-p * n // 1)) - 1 + int(0.01 * n))]
        assert lo <= q[name] <= hi


def _brute_components(pairs, visitors):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for v, u in pairs:
        parent[find(("v", v))] = find(("u", u))
    groups = collections.defaultdict(list)
    for node in set(parent) | {("v", v) for v in visitors}:
        groups[find(node)].append(node)
    out = {}
    for members in groups.values():
        vs = sorted(x[1] for x in members if x[0] == "v")
        us = {x[1] for x in members if x[0] == "u"}
        for v in vs:
            out[v] = (vs[0], len(vs), len(us))
    return out


def test_stitching_matches_union_find(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        v = f"vis{rnd.randint(0, 120):03d}" if rnd.random() > 0.05 else None
        u = f"usr{rnd.randint(0, 80):03d}" if rnd.random() > 0.3 else None
        rows.append((v, u))
    # A chain that needs several rounds to settle.
    rows += [(f"chain{i:02d}", f"link{i}") for i in range(12)] + [(f"chain{i + 1:02d}", f"link{i}") for i in range(11)]
    # The same text as visitor and as user stays two nodes.
    rows += [("same", "same")]
    df = spark.createDataFrame(rows, "visitorid string, userid string")
    got = {r["visitorid"]: (r["person_id"], r["component_visitors"], r["component_users"]) for r in stitch_visitors(df).collect()}
    pairs = {(v, u) for v, u in rows if v is not None and u is not None}
    visitors = {v for v, _ in rows if v is not None}
    assert got == _brute_components(pairs, visitors)
    assert got["chain11"][0] == "chain00"


def test_long_chain_settles_in_few_rounds(spark):
    from sift.operators.graph import visitor_components

    # chain: vis000 - u0 - vis001 - u1 - ... - vis300
    n = 300
    edges = [(f"vis{i:03d}", f"u{i}") for i in range(n)] + [(f"vis{i + 1:03d}", f"u{i}") for i in range(n)]
    e = spark.createDataFrame(edges, "visitor string, user string")
    v = spark.createDataFrame([(f"vis{i:03d}",) for i in range(n + 1)], "visitor string")
    labels, _ = visitor_components(e, v, max_rounds=20)
    assert {r["label"] for r in labels.collect()} == {"vis000"}
