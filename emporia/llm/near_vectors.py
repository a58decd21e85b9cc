"""Groups of near-duplicate vectors by a subspace pigeonhole join.

Unit vectors with a cosine of at least ``least`` have a squared distance of at most
2 - 2 * least. Rotated vectors are split into blocks of a few dimensions, and each block gets
a share of that budget in proportion to its variance: a close pair must keep within the budget
in one block at least. In each block, cells along its two strongest dimensions bring together
what can be in range; pairs within the block's budget are then compared exactly. A pair counts
only in the first block that finds it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.components import connected_components, star_labels
from emporia.llm.frames import stored
from emporia.llm.vectors import common_size, finite, matrix, rotation

CELL_ROWS = 32768
TILE = 512


class Subspaces:
    """Blocks of rotated dimensions with their distance budgets and cells."""

    def __init__(self, turn: np.ndarray, share: np.ndarray, least: float, blocks: int):
        blocks = min(blocks, len(share), 64)
        self.turn, self.least = turn, least
        self.dims = [np.arange(j, len(share), blocks) for j in range(blocks)]
        part = np.array([share[d].sum() for d in self.dims]) + 1e-9
        # A little more than the budget, so that rounding loses no pair.
        self.budget = (2 - 2 * least) * part / part.sum() * (1 + 1e-6) + 1e-9
        self.reach = np.sqrt(self.budget)

    def rotated(self, x: np.ndarray) -> np.ndarray:
        return np.round(x / np.linalg.norm(x, axis=1)[:, None] @ self.turn, 9)

    def cells(self, y: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Each row's own cell, and (row, cell) for the later cells that its partners can lie in.

        Cells are ordered by the first dimension, then the second. Only the row in the earlier
        cell visits the other's, so a pair from two cells meets once."""
        dims, reach = self.dims[block], self.reach[block]
        a, b = y[:, dims[0]], y[:, dims[1 % len(dims)]]
        at = lambda v: np.floor(v / (2 * reach)).astype(np.int64)
        name = lambda i, j: (i + (1 << 20)) << 22 | (j + (1 << 20))
        a0, a1, b0 = at(a), at(a + reach), at(b)
        below, above = at(b - reach) < b0, at(b + reach) > b0
        visits = [np.stack([np.flatnonzero(ok), name(i, j)[ok]]) for i, j, ok in (
            (a0, b0 + 1, above), (a1, b0 - 1, (a1 > a0) & below), (a1, b0, a1 > a0), (a1, b0 + 1, (a1 > a0) & above))]
        return name(a0, b0), np.concatenate(visits, axis=1)


def in_range(guests: np.ndarray, homes: np.ndarray, budget: float, same: bool):
    """Row pairs (guest, home) of two sets of points with a squared distance of about ``budget`` or less.

    One matrix product in single precision gives a tile of negative distances; the margin covers
    its rounding. ``same`` says that both sets are one: then each pair comes once."""
    square = lambda x: (x * x).sum(1, keepdims=True)
    one = lambda x: np.ones((len(x), 1))
    left = np.hstack([2 * guests, -square(guests), -one(guests)]).astype(np.float32)
    right = np.hstack([homes, one(homes), square(homes)]).astype(np.float32).T.copy()
    least = np.float32(-budget - 1e-4)
    for p in range(0, len(guests), TILE):
        for q in range(p if same else 0, len(homes), TILE):
            close = left[p:p + TILE] @ right[:, q:q + TILE] >= least
            rows = np.flatnonzero(close.any(1))
            i, j = np.nonzero(close[rows])
            i, j = rows[i] + p, j + q
            if same:
                i, j = i[i < j], j[i < j]
            if len(i):
                yield i, j


def close_pairs(space: Subspaces, block: int, home: tuple, guest: tuple | None):
    """Pairs (guest row, home row) that this block is the first to find, compared exactly.

    home, guest: original vectors and rotated ones. Without guests, the homes meet each other."""
    dims, budget = space.dims[block], space.budget[block]
    (hx, hy), (gx, gy) = home, guest or home
    length = lambda x: np.linalg.norm(x, axis=1)
    for i, j in in_range(gy[:, dims], hy[:, dims], budget, guest is None):
        for q in range(0, len(i), 1 << 16):
            g, h = i[q:q + (1 << 16)], j[q:q + (1 << 16)]
            apart = (gy[g] - hy[h]) ** 2
            ok = apart[:, dims].sum(1) <= budget
            for earlier in range(block):
                ok &= apart[:, space.dims[earlier]].sum(1) > space.budget[earlier]
            g, h = g[ok], h[ok]
            x, y = gx[g], hx[h]
            ok = np.einsum("ij,ij->i", x / length(x)[:, None], y / length(y)[:, None]) >= space.least
            yield g[ok], h[ok]


def near_vector_groups(vectors: DataFrame, *, least: float = 0.9, blocks: int = 4, vector: str = "embedding",
                       id_column: str = "vec_id") -> DataFrame:
    """(id, n_links, component_id, kept) of every row.

    Vectors with a cosine of at least ``least`` are linked: ``n_links`` counts a vector's direct
    links, ``component_id`` is the smallest id that links reach, and ``kept`` marks its row.
    Equal vectors are compared once and count as links of each other. Vectors that are NULL,
    zero, not finite or of another length than most link with nothing."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector).alias("v"))
    usable = rows.where(finite("v") & F.exists("v", lambda x: x != 0))
    size = common_size(usable, "v")
    members = stored(rows.withColumn("node", F.when(
        finite("v") & F.exists("v", lambda x: x != 0) & (F.size("v") == size), F.xxhash64("v"))), "vectors")
    nodes = stored(members.where("node IS NOT NULL").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("id").alias("first"), F.any_value("v").alias("v")), "nodes")
    turn = rotation(nodes, "v", size) if size else np.eye(1)
    sample = np.array([r.v for r in nodes.limit(1000).select("v").collect()], dtype=float).reshape(-1, max(1, size))
    share = ((sample / np.linalg.norm(sample, axis=1)[:, None] @ turn) ** 2).mean(0) if len(sample) else np.ones(1)
    space = Subspaces(turn, share, least, blocks)
    kinds = nodes.select("node", "copies", "v").schema

    def count_rows(batches):
        for batch in batches:
            y = space.rotated(matrix(batch.column("v"), size))
            for block in range(len(space.dims)):
                own, visits = space.cells(y, block)
                for guest, cells in ((False, own), (True, visits[1])):
                    cell, n = np.unique(cells * 64 + block, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cell), pa.array(n * (not guest)), pa.array(n * guest)], ["cell", "homes", "guests"])

    # The number of cells depends on ``least`` alone, as unit vectors fill a fixed space.
    counts = nodes.mapInArrow(count_rows, "cell bigint, homes bigint, guests bigint").groupBy("cell").agg(
        F.sum("homes").alias("homes"), F.sum("guests").alias("guests")).where("homes > 0")
    parts = {r.cell: (-(-r.homes // CELL_ROWS), -(-r.guests // CELL_ROWS)) for r in counts.collect()}

    def route(batches):
        """Cut the homes and the guests of a cell into parts, and let every two parts meet once.

        Part ``h`` of the homes meets part ``g`` of the guests, and part ``-1 - g`` of the homes."""
        for batch in batches:
            y = space.rotated(matrix(batch.column("v"), size))
            node = batch.column("node").to_numpy() >> 7
            for block in range(len(space.dims)):
                own, visits = space.cells(y, block)
                for visitor, (row, cell) in ((False, np.stack([np.arange(len(own)), own])), (True, visits)):
                    cell = cell * 64 + block
                    name, which = np.unique(cell, return_inverse=True)
                    homes, guests = np.array([parts.get(c, (0, 0)) for c in name.tolist()], np.int64).reshape(-1, 2)[which].T
                    n = homes if visitor else homes + guests
                    at = np.repeat(np.arange(len(row)), n)
                    other = np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)
                    mine = node[row[at]] % np.maximum(guests if visitor else homes, 1)[at]
                    if visitor:
                        h, g, guest = other, mine, np.full(len(at), True)
                    else:
                        inner = other < homes[at]
                        guest = inner & (other < mine)
                        h = np.where(guest, other, mine)
                        g = np.where(inner, -1 - np.maximum(other, mine), other - homes[at])
                    for a in range(0, len(at), 1 << 14):
                        some = slice(a, a + (1 << 14))
                        picked = batch.take(pa.array(row[at[some]]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(picked.num_rows, block, np.int32)), pa.array(cell[at[some]]),
                             pa.array(h[some]), pa.array(g[some]), pa.array(guest[some]),
                             *picked.columns], ["block", "cell", "h", "g", "guest", *kinds.names])

    def meet(group: pa.Table) -> pa.Table:
        guest = group["guest"].to_numpy()
        copies = group["copies"].to_numpy()
        x = matrix(group["v"], size)
        y = space.rotated(x)
        label, which = np.unique(group["node"].to_numpy(), return_inverse=True)
        links, roots = np.zeros(len(label), np.int64), np.arange(len(label))
        home_at, guest_at = np.flatnonzero(~guest), np.flatnonzero(guest)
        h, g = group["h"][0].as_py(), group["g"][0].as_py()
        alone = g == -1 - h
        sides = (x[home_at], y[home_at]), None if alone else (x[guest_at], y[guest_at])
        for g, h in close_pairs(space, group["block"][0].as_py(), *sides):
            a, b = (home_at if alone else guest_at)[g], home_at[h]
            np.add.at(links, which[a], copies[b])
            np.add.at(links, which[b], copies[a])
            new = roots[which[a]] != roots[which[b]]
            if new.any():
                tied = np.flatnonzero(roots != np.arange(len(label)))
                roots = star_labels(len(label), np.append(which[a[new]], tied), np.append(which[b[new]], roots[tied]))
        some = links > 0
        return pa.table({"node": label[some], "links": links[some], "root": label[roots[some]]})

    found = stored(nodes.select(kinds.names).mapInArrow(route, (
        "block int, cell bigint, h bigint, g bigint, guest boolean, node bigint, copies bigint, v "
        + kinds["v"].dataType.simpleString())).groupBy("block", "cell", "h", "g")
        .applyInArrow(meet, "node bigint, links bigint, root bigint"), "pairs") if size else spark.createDataFrame(
            [], "node bigint, links bigint, root bigint")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    rooted = (nodes.select("node", "copies", "first").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    names = rooted.groupBy("root").agg(F.min("first").alias("smallest"))
    of_node = rooted.join(names, "root").select("node", "smallest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return members.join(of_node, "node", "left").select(
        F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("smallest", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("smallest", "id"), F.lit(False)).alias("kept"))
