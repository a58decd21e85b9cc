"""Accounts with similar names and emails, against all pairs. All people here are made up for the test."""

from __future__ import annotations

import random
from itertools import combinations

from emporia.operators.identity import customer_duplicate_candidates, customer_identity_clusters

SCHEMA = "customer_id bigint, full_name string, email string, age int"


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left = [i]
        for j, y in enumerate(b, 1):
            left.append(min(row[j] + 1, left[-1] + 1, row[j - 1] + (x != y)))
        row = left
    return row[-1]


def edited(text: str, rng: random.Random) -> str:
    at, letter = rng.randrange(len(text)), rng.choice("aéz1@")
    return text[:at] + rng.choice([letter, letter + text[at], ""]) + text[at + 1:]


def test_similar_accounts_equal_all_pairs(spark):
    """Edits anywhere, one shared name or email, long texts, missing values and repeated rows."""
    rng = random.Random(5)
    people = [("Ana Lund", f"ana.lund{i}@post.test") for i in (7, 12, 345, 6789)] + [
        (name, "shared@post.test") for name in ("Bo", "Bob", "Zoë Wex", "Zoe Wex", "Émile Sorel")] + [
        ("Long " * 30 + "Name", "long" * 20 + "@post.test")]
    rows = []
    for name, email in people * 6:
        for _ in range(rng.randrange(4)):
            name, email = (edited(name, rng), email) if rng.random() < 0.5 else (name, edited(email, rng))
        rows.append((rng.randrange(50), name, email.lower(), rng.choice([30, 31])))
    rows += rows[:5] + [(None, "Bo", "shared@post.test", 30), (90, None, "shared@post.test", 30), (91, "Bo", "", 30), (92, "Bo", "b@c.de", None)]
    want: dict[tuple[int, int], int] = {}
    whole = [r for r in rows if r[0] is not None and r[1] and r[2] and r[3]]
    for a, b in combinations(whole, 2):
        edits = edit_distance(a[1].lower(), b[1].lower()) + edit_distance(a[2], b[2])
        if a[0] != b[0] and a[3] == b[3] and edits <= 2:
            pair = min(a[0], b[0]), max(a[0], b[0])
            want[pair] = min(edits, want.get(pair, edits))
    assert len(want) > 20
    # With blocks of at most two people, nearly all count as having a common name or email.
    for prefix, block in ((12, 1000), (32, 1000), (12, 2), (32, 10)):
        got = customer_duplicate_candidates(spark.createDataFrame(rows, SCHEMA), prefix, block).collect()
        assert {(r[0], r[1]): r[2] for r in got} == want and len(got) == len(want)
    assert customer_duplicate_candidates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_clusters_are_joined_without_gathering_them_on_the_driver(spark):
    accounts = spark.createDataFrame([(1, "a@b.test"), (2, "a@b.test"), (2, "c@b.test"), (3, "c@b.test"), (4, None), (5, "")],
                                     "customer_id bigint, email string")
    clusters = customer_identity_clusters(accounts)
    assert sorted(map(tuple, clusters.collect())) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
    assert "Broadcast" not in clusters._jdf.queryExecution().executedPlan().toString()
