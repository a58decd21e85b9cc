"""Merkle manifests of a dataset: one root digest for all rows, and a proof for each of them.

A row's digest is a leaf. In every group of rows (a source, for example) three neighbouring
nodes at a time are hashed into their parent until one node is left, and the groups' nodes are
hashed into one root in the same way. A parent hashes its children's digests as hexadecimal
text, which fills exactly one block of SHA-256 for each child. So a parent can keep the state of
the hash before each child: eight words. Folding a changed leaf up to the root takes up
the state before its own place and hashes only the new digest and the siblings to its right.

Subtrees of ``SPAN`` leaves are built where their rows meet, so no task holds a whole group. Each
subtree is stored with its hash states; its top is a leaf of the next layer of subtrees.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.frames import binary_slices, shuffle_partitions, stored

ARITY = 3
DEPTH = 8
SPAN = ARITY ** DEPTH

#: Start state and round constants of SHA-256: fractional parts of the square and cube roots of primes.
PRIMES = [p for p in range(2, 312) if all(p % d for d in range(2, int(p ** 0.5) + 1))]
START = np.array([int.from_bytes((int(p ** 0.5 % 1 * 2 ** 32)).to_bytes(4, "big"), "big") for p in PRIMES[:8]], np.uint32)


def cube_root_fraction(p: int) -> int:
    """The first 32 bits of the fraction of the cube root of ``p``, in whole numbers."""
    low, high = 0, 1 << 40
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if middle ** 3 <= p << 96 else (low, middle)
    return low & 0xFFFFFFFF


ROUNDS = np.array([cube_root_fraction(p) for p in PRIMES], np.uint32)
HEX = np.frombuffer(b"0123456789abcdef", np.uint8).astype(np.uint32)

#: One step of a path to the root: the place among its siblings, their number, the hash state before it, and
#: the digests of the siblings to its left and right, in order.
STEP = np.dtype([("place", "u1"), ("children", "u1"), ("state", "<u4", 8), ("siblings", "<u4", (ARITY - 1, 8))])


def turn(x: np.ndarray, bits: int) -> np.ndarray:
    return x >> np.uint32(bits) | x << np.uint32(32 - bits)


def absorb(state: np.ndarray, block: np.ndarray) -> np.ndarray:
    """SHA-256 states (8, n) after one more block of 16 words each (16, n)."""
    words = list(block)
    a, b, c, d, e, f, g, h = state
    for i in range(64):
        if i >= 16:
            x, y = words[i - 15], words[i - 2]
            words.append(words[i - 16] + (turn(x, 7) ^ turn(x, 18) ^ x >> np.uint32(3)) + words[i - 7]
                         + (turn(y, 17) ^ turn(y, 19) ^ y >> np.uint32(10)))
        t = h + (turn(e, 6) ^ turn(e, 11) ^ turn(e, 25)) + (g ^ e & (f ^ g)) + ROUNDS[i] + words[i]
        s = (turn(a, 2) ^ turn(a, 13) ^ turn(a, 22)) + (a & b | c & (a | b))
        a, b, c, d, e, f, g, h = t + s, a, b, c, d + t, e, f, g
    return state + np.stack([a, b, c, d, e, f, g, h])


def hex_block(digests: np.ndarray) -> np.ndarray:
    """The 16 words of every digest (n, 8) written as hexadecimal text, as (16, n)."""
    out = np.empty((16, len(digests)), np.uint32)
    for k in range(16):
        half = digests[:, k // 2] >> np.uint32(16 * (1 - k % 2))
        out[k] = sum(HEX[half >> np.uint32(4 * (3 - j)) & np.uint32(15)] << np.uint32(8 * (3 - j)) for j in range(4))
    return out


def finish(state: np.ndarray, children: np.ndarray) -> np.ndarray:
    """Digests (n, 8) from the states (8, n) after ``children`` blocks."""
    last = np.zeros((16, state.shape[1]), np.uint32)
    last[0], last[15] = 1 << 31, children * 512
    return absorb(state, last).T


def grow(leaves: np.ndarray, levels: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The nodes (n, 8) of every level over ``leaves``, and the hash state before each node but the top."""
    nodes, before = [leaves], []
    for _ in range(levels):
        below = nodes[-1]
        parents = -(-len(below) // ARITY)
        state, kept = np.repeat(START[:, None], parents, axis=1), np.empty_like(below)
        for place in range(ARITY):
            children = below[place::ARITY]
            kept[place::ARITY] = state[:, :len(children)].T
            if len(children):
                state[:, :len(children)] = absorb(state[:, :len(children)], hex_block(children))
        before.append(kept)
        nodes.append(finish(state, np.minimum(ARITY, len(below) - ARITY * np.arange(parents))))
    return nodes, before


def paths(nodes: list[np.ndarray], before: list[np.ndarray]) -> np.ndarray:
    """The way of every leaf up to the top: steps (leaves, levels)."""
    count = len(nodes[0])
    out = np.zeros((count, len(before)), STEP)
    at = np.arange(count)
    for level, kept in enumerate(before):
        below, step = nodes[level], out[:, level]
        step["place"], first = at % ARITY, at - at % ARITY
        step["children"] = np.minimum(ARITY, len(below) - first)
        step["state"] = kept[at]
        for k in range(ARITY - 1):
            sibling = first + k + (k >= at % ARITY)
            there = sibling < len(below)
            step["siblings"][there, k] = below[sibling[there]]
        at = at // ARITY
    return out


def fold(digests: np.ndarray, way: np.ndarray) -> np.ndarray:
    """The top that each of ``digests`` (n, 8) leads to along its own way (n, levels).

    Every parent's hash resumes before the child's place; siblings to its left are not hashed again."""
    for level in range(way.shape[1]):
        step = way[:, level]
        state = absorb(step["state"].T, hex_block(digests))
        for k in range(ARITY - 1):
            right = np.flatnonzero((k >= step["place"]) & (k + 1 < step["children"]))
            if len(right):
                state[:, right] = absorb(state[:, right], hex_block(step["siblings"][right, k]))
        digests = finish(state, step["children"].astype(np.uint32))
    return digests


def proof_digests(way: np.ndarray) -> list[str]:
    """SHA-256 of the siblings' hexadecimal digests of each way, level by level and from left to right."""
    there = np.arange(ARITY - 1)[None, None] + 1 < way["children"][..., None]
    text = hex_block(way["siblings"][there]).T.astype(">u4").tobytes()
    ends = np.cumsum(there.sum(axis=(1, 2))) * 64
    return [hashlib.sha256(text[a:b]).hexdigest() for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


def to_words(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), ">u4").reshape(-1, 8).astype(np.uint32)


def to_bytes(words: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(words.astype(">u4")).view(np.uint8).reshape(-1)


def levels_over(count: int) -> int:
    levels = 0
    while count > 1:
        count, levels = -(-count // ARITY), levels + 1
    return levels


def row_digest(*columns: str | Column) -> Column:
    """Digest (binary) of a row: ``-`` for a NULL, else the value's length in bytes, a colon and the value."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in text]), 256))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (with a ``tree`` column) plus ``at``, each row's place in its tree by ``order``, and ``size``, the tree's rows.

    Rows are sorted by ranges and counted per range, so a tree may be far larger than a task."""
    ranged = rows.repartitionByRange(shuffle_partitions(rows), "tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(ranged.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33)), "merkle-leaves")
    ranges = placed.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("tree")
    offsets = ranges.select("tree", "_part", (F.sum("_rows").over(tree.orderBy("_part")) - F.col("_rows") - F.col("_first")).alias("_shift"),
                            F.sum("_rows").over(tree).alias("size"))
    return placed.join(offsets, ["tree", "_part"]).withColumn("at", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def subtrees(leaves: DataFrame, kind: str) -> DataFrame:
    """One row per ``SPAN`` leaves (tree, at, size, leaf, item): their items, all nodes and hash states, and the top."""
    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        levels = min(DEPTH, levels_over(group["size"][0].as_py()))
        nodes, before = grow(to_words(group["leaf"]), levels)
        items = pa.ListArray.from_arrays(pa.array([0, group.num_rows], pa.int32()), group["item"].combine_chunks())
        packed = lambda parts: pa.array([b"".join(p.tobytes() for p in parts)], pa.binary())
        return pa.table({"tree": group["tree"][:1], "at": group["block"][:1], "levels": pa.array([levels], pa.int32()), "items": items,
                         "leaf": binary_slices(to_bytes(nodes[-1]), np.array([32])), "nodes": packed(nodes), "before": packed(before),
                         "size": pa.array([-(-group["size"][0].as_py() // SPAN)], pa.int64())})

    blocks = leaves.select("tree", "at", "size", "leaf", "item", F.floor(F.col("at") / SPAN).alias("block"))
    return stored(blocks.groupBy("tree", "block").applyInArrow(
        build, f"tree string, at bigint, levels int, items array<{kind}>, leaf binary, nodes binary, before binary, size bigint"), "merkle-trees")


def unpacked(row: dict) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The nodes and hash states of a stored subtree, level by level."""
    sizes = [len(row["items"])]
    for _ in range(row["levels"]):
        sizes.append(-(-sizes[-1] // ARITY))
    cut = lambda data, n: np.split(np.frombuffer(data, "<u4").reshape(-1, 8), np.cumsum(n)[:-1]) if n else []
    return cut(row["nodes"], sizes), cut(row["before"], sizes[:-1])


def ways_up(trees: DataFrame, above: DataFrame | None) -> DataFrame:
    """(tree, at, way, top) of every leaf of ``trees``: its steps to the top of the topmost layer, as bytes."""
    def spread(batches):
        for batch in batches:
            for row in batch.to_pylist():
                own = paths(*unpacked(row))
                way = [w.tobytes() + (row["way"] or b"") for w in own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tree"]] * len(way), pa.string()), pa.array([i["at"] for i in row["items"]], pa.int64()),
                     pa.array(way, pa.binary()), pa.array([row["top"] or row["leaf"]] * len(way), pa.binary())], ["tree", "at", "way", "top"])

    return stored(with_ways(trees, above).mapInArrow(spread, "tree string, at bigint, way binary, top binary"), "merkle-ways")


def with_ways(trees: DataFrame, above: DataFrame | None) -> DataFrame:
    if above is None:
        return trees.withColumns({"way": F.lit(None).cast("binary"), "top": F.lit(None).cast("binary")})
    return trees.join(above, ["tree", "at"], "left")


def layers(leaves: DataFrame, kind: str) -> list[DataFrame]:
    """Subtrees over ``leaves``, over their tops and so on, until every tree has one top."""
    out = [subtrees(leaves, kind)]
    while out[-1].where("size > 1").limit(1).count():
        below = out[-1].where("size > 1")
        out.append(subtrees(below.withColumn("item", F.struct("at")), "struct<at: bigint>"))
    return out


def ways_through(upper: list[DataFrame], above: DataFrame | None = None) -> DataFrame | None:
    for trees in reversed(upper):
        above = ways_up(trees, above)
    return above


def merkle_proofs(rows: DataFrame, *, leaf: str = "leaf", now: str = "now", group: str = "source", id_column: str = "doc_id") -> DataFrame:
    """Builds the tree over ``leaf`` and folds the digest ``now`` of every row up to the root.

    Both are binary digests, such as :func:`row_digest` gives: ``leaf`` of the row as it was recorded,
    ``now`` of the row as it is found. Leaves stand in order of ``id_column`` within their group, groups
    in order of their names' bytes; NULLs come first, equal ids stand in order of their digests. Returns
    for every row: its id, ``leaf``, ``subroot`` (its group's node), ``root``, ``proof_sha256`` (digest of all
    siblings on its way), ``folded_root`` and ``verified``, whether that is the root. A lone row is its
    group's node, and a lone group's node is the root. An empty table gives an empty result."""
    # A name that puts a missing group before all others, the empty name included.
    named = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    own = rows.select(named.alias("tree"), F.col(id_column).cast("bigint").alias("id"), F.col(leaf).alias("leaf"), F.col(now).alias("now"))
    leaves = numbered(own, ["id", "leaf"]).withColumn("item", F.struct("id", "now"))
    trees = layers(leaves, "struct<id: bigint, now: binary>")
    tops = trees[0].where("size = 1").select("tree", "leaf")
    for layer in trees[1:]:
        tops = tops.unionByName(layer.where("size = 1").select("tree", "leaf"))
    # The groups' nodes are the leaves of one more tree.
    groups = tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "leaf")
    of_groups = numbered(groups, ["name"]).withColumn("item", F.struct("at"))
    names = of_groups.select(F.col("name").alias("tree"), F.col("at").alias("group_at"), F.col("leaf").alias("subroot"))
    to_root = ways_through(layers(of_groups, "struct<at: bigint>")).select(F.col("at").alias("group_at"), F.col("way").alias("last_way"), F.col("top").alias("root"))
    over = with_ways(trees[0], ways_through(trees[1:])).drop("top").join(names.join(to_root, "group_at"), "tree")

    def prove(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                nodes, before = unpacked(row)
                rest = np.frombuffer((row["way"] or b"") + row["last_way"], STEP)
                n, items = len(nodes[0]), row["items"]
                way = np.concatenate([paths(nodes, before), np.repeat(rest[None], n, axis=0)], axis=1)
                found = np.frombuffer(b"".join(i["now"] for i in items), ">u4").reshape(-1, 8).astype(np.uint32)
                folded = to_bytes(fold(found, way))
                same = (folded.reshape(-1, 32) == np.frombuffer(row["root"], np.uint8)).all(axis=1)
                text = lambda digests: pa.array([digests[i:i + 32].tobytes().hex() for i in range(0, 32 * n, 32)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i["id"] for i in items], pa.int64()), text(to_bytes(nodes[0])), pa.array([row["subroot"].hex()] * n),
                     pa.array([row["root"].hex()] * n), pa.array(proof_digests(way)), text(folded), pa.array(same)],
                    ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return over.mapInArrow(prove, "id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
                                  "verified boolean").withColumnRenamed("id", id_column)
