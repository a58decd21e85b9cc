"""Distributed operators against plain-Python versions of the same definitions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations
from emporia.operators.identity import customer_identity_clusters
from emporia.operators.ranking import count_strictly_below
from emporia.operators.sales import repeat_purchase_gaps, rfm_scores


def test_count_strictly_below_matches_sorting(spark):
    rng = random.Random(7)
    values = [rng.choice([None] + list(range(40))) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = {r.v: r.below for r in count_strictly_below(df, "v", partitions=5).collect()}
    present = [v for v in values if v is not None]
    assert got == {v: sum(1 for w in present if w < v) for v in set(present)}


def test_rfm_scores_match_definition(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        cust = rng.randrange(60)
        when = dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(300), hours=rng.randrange(24))
        rows.append((i, cust, when, Decimal(rng.randrange(0, 5000)) / 100))
    rows.append((999, 5, None, Decimal("1.00")))
    rows.append((1000, None, dt.datetime(2024, 2, 1), Decimal("1.00")))
    orders = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, ordered_at timestamp, "
                                         "amount_after_discount_usd decimal(10,2)")
    got = {r.customer_id: r for r in rfm_scores(orders, "2025-01-01").collect()}
    per = defaultdict(list)
    for oid, c, t, v in rows:
        if c is not None and t is not None:
            per[c].append((oid, t, v))
    metrics = {c: ((dt.date(2025, 1, 1) - max(t for _, t, _ in xs).date()).days, len({o for o, _, _ in xs}),
                   sum(v for _, _, v in xs)) for c, xs in per.items()}
    n = len(metrics)
    for c, (rec, freq, mon) in metrics.items():
        r = 1 + sum(1 for m in metrics.values() if m[0] > rec)
        f = 1 + sum(1 for m in metrics.values() if m[1] < freq)
        m_ = 1 + sum(1 for m in metrics.values() if m[2] < mon)
        scores = tuple(1 + (5 * (x - 1)) // n for x in (r, f, m_))
        assert (got[c].r_score, got[c].f_score, got[c].m_score) == scores
        assert got[c].rfm_segment == "".join(map(str, scores)) and got[c].monetary_usd == mon
    assert set(got) == set(metrics)


def test_purchase_gaps_match_sorted_timelines(spark):
    rng = random.Random(11)
    base = dt.datetime(2024, 3, 1)
    rows = [(rng.choice([1, 1, 1, 2, 3]), base + dt.timedelta(minutes=rng.randrange(60 * 24 * 5))) for _ in range(400)]
    rows += [(4, base), (4, base), (5, None)]
    orders = spark.createDataFrame(rows, "customer_id bigint, ordered_at timestamp")
    got = {r.customer_id: r for r in repeat_purchase_gaps(orders).collect()}
    timelines = defaultdict(set)
    for c, t in rows:
        if t is not None:
            timelines[c].add(t)
    expected = {}
    for c, ts in timelines.items():
        ts = sorted(ts)
        if len(ts) >= 2:
            gaps = [(b - a).total_seconds() / 86400 for a, b in zip(ts, ts[1:])]
            expected[c] = (len(ts), (ts[-1] - ts[0]).total_seconds() / 86400 / (len(ts) - 1), max(gaps))
    assert set(got) == set(expected)
    for c, (k, mean, longest) in expected.items():
        assert got[c].order_times == k
        assert abs(got[c].mean_gap_days - mean) < 1e-9 and abs(got[c].max_gap_days - longest) < 1e-9


def test_identity_clusters_follow_long_chains(spark):
    # Made-up accounts: a chain 1-2-...-40 linked by consecutive shared emails, plus singletons.
    rows = [(i, f"m{i}@x.test") for i in range(1, 41)] + [(i + 1, f"m{i}@x.test") for i in range(1, 40)]
    rows += [(100, None), (101, ""), (102, "solo@x.test"), (None, "m1@x.test"), (103, ""), (104, None)]
    df = spark.createDataFrame(rows, "customer_id bigint, email string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in customer_identity_clusters(df).collect()}
    assert all(got[i] == (1, 40) for i in range(1, 41))
    assert all(got[i] == (i, 1) for i in (100, 101, 102, 103, 104))
    assert None not in got


def _brute_pairs(lines, least):
    baskets = defaultdict(set)
    for o, p in lines:
        if p is not None:
            baskets[o].add(p)
    n = len(baskets)
    together, per = defaultdict(int), defaultdict(int)
    for items in baskets.values():
        for p in items:
            per[p] += 1
        for a, b in combinations(sorted(items), 2):
            together[(a, b)] += 1
    return {(a, b): (t, t / per[a], t / per[b], t * n / (per[a] * per[b])) for (a, b), t in together.items()
            if t >= least}
