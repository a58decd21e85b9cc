"""Vector operators against brute force, with copies, ties and unusable vectors."""

from __future__ import annotations

import numpy as np
import pytest

from emporia.llm import near_vectors
from emporia.llm.inner_products import top_inner_products
from emporia.llm.near_vectors import near_vector_groups

BAD = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0]), (905, [float("inf")] * 8), (906, [])]


@pytest.mark.parametrize("cell_rows", [near_vectors.CELL_ROWS, 7])
def test_near_vector_groups(spark, monkeypatch, cell_rows):
    """The second run cuts every cell into parts, which must not change the result."""
    monkeypatch.setattr(near_vectors, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 8))
    x = np.concatenate([base, base[:20] + rng.normal(size=(20, 8)) * 0.2, base[:5], 3 * base[:5], np.repeat(base[7:8], 30, 0)])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    group = np.arange(len(x))
    for _ in x:
        group = np.array([group[row].min() for row in close])
    want = {i: (int(close[i].sum()) - 1, int(group[i]), bool(group[i] == i)) for i in range(len(x))}
    want |= {i: (0, i, True) for i, _ in BAD}
    df = spark.createDataFrame([(*r, 1, 2) for r in rows + BAD], "vec_id bigint, embedding array<double>, node int, links int")
    assert {r[0]: tuple(r[1:]) for r in near_vector_groups(df).collect()} == want
    assert near_vector_groups(df.limit(0)).count() == 0


def test_top_inner_products(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.integers(-9, 9, (80, 6)), np.tile([9, 9, 9, 0, 0, 0], (20, 1))])
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)] + [(900, None, 1), (901, [None] * 6, 1), (None, [99] * 6, 1)],
                               "id bigint, vector array<bigint>, score int")
    want = set()
    for q in range(0, 100, 10):
        order = sorted((-int(x[q] @ x[i]), i) for i in range(100) if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(order, 1)}
    assert set(map(tuple, top_inner_products(df.where("id % 10 = 0"), df, 5).collect())) == want
    assert top_inner_products(df.limit(0), df.limit(0), 5).count() == 0
