"""Groups of near-duplicate documents by SimHash fingerprints, found with vantage-point trees.

Distinct fingerprints are split by their Hamming distance from a vantage point, again and
again. By the triangle inequality, two fingerprints within ``bits`` of each other lie on one
side, or else the inner one lies within ``bits`` of the boundary; only such inner ones also
visit the outer side. The upper levels of the tree deal fingerprints to tasks, the lower ones
run inside each task. Every close pair meets exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.components import connected_components, star_labels
from emporia.llm.frames import stored

SEED = 42
LEAF = 2048
BLOCK = 256
LAYOUT_SAMPLE = 20_000


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash over all word shingles of a text, A-Z lower-cased."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(size + 1) - 1
    k = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip((end - size)[:len(words) - k + 1].tolist(), end[k - 1:].tolist(), strict=True)], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, *, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """(id, fp) of every row; fp holds the 64 bits as a signed long."""
    def of(batches):
        for batch in batches:
            fps = np.array([fingerprint(t or b"", shingle) for t in batch.column("body").to_pylist()], dtype="<u8")
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(fps.view("<i8"))], ["id", "fp"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).cast("string").cast("binary").alias("body"))
    return rows.mapInArrow(of, "id bigint, fp bigint")


def distance(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def split_rule(points: np.ndarray, bits: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that halve ``points`` roughly with few of them near the boundary."""
    best = None
    for vantage in points[rng.integers(0, len(points), 12)]:
        inside = np.cumsum(np.bincount(distance(points, vantage), minlength=65))
        share = inside / len(points)
        near = inside - np.concatenate([np.zeros(bits, np.int64), inside])[:65]
        for radius in np.flatnonzero((share >= 0.25) & (share <= 0.75)):
            cost = near[radius] / len(points) + abs(share[radius] - 0.5)
            if best is None or cost < best[0]:
                best = cost, vantage, int(radius)
    return best and best[1:]


def deal(home: np.ndarray, guest: np.ndarray, rule: tuple[np.uint64, int], bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(home, guest) of the inner and the outer side."""
    h, g = distance(home, rule[0]), distance(guest, rule[0])
    r = rule[1]
    return [(home[h <= r], guest[g <= r + bits]),
            (home[h > r], np.concatenate([guest[g.astype(int) > r - bits], home[(h <= r) & (h.astype(int) > r - bits)]]))]


def layout(points: np.ndarray, leaves: int, bits: int, rng: np.random.Generator) -> tuple | None:
    """Nested (rule, inner, outer) with None for a leaf."""
    rule = split_rule(points, bits, rng) if leaves > 1 and len(points) > 16 else None
    if rule is None:
        return None
    inner = distance(points, rule[0]) <= rule[1]
    return rule, layout(points[inner], leaves // 2, bits, rng), layout(points[~inner], leaves // 2, bits, rng)


def leaves_of(tree: tuple | None, home: np.ndarray, guest: np.ndarray, bits: int, at: int = 1) -> Iterator[tuple]:
    if not len(home) and not len(guest):
        return
    if tree is None:
        yield at, home, guest
        return
    for k, (side, (h, g)) in enumerate(zip(tree[1:], deal(home, guest, tree[0], bits), strict=True)):
        yield from leaves_of(side, h, g, bits, 2 * at + k)


def close_pairs(home: np.ndarray, guest: np.ndarray, bits: int, rng: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs within ``bits``, of two homes or of a guest and a home."""
    if not len(home):
        return
    rule = split_rule(home, bits, rng) if len(home) > BLOCK else None
    if rule:
        for h, g in deal(home, guest, rule, bits):
            yield from close_pairs(h, g, bits, rng)
        return
    for a in range(0, len(home), BLOCK):
        rows = home[a:a + BLOCK]
        i, j = np.nonzero(np.bitwise_count(rows[:, None] ^ home[None, a:]) <= bits)
        yield rows[i[i < j]], home[a:][j[i < j]]
        for b in range(0, len(guest), 1 << 14):
            some = guest[b:b + (1 << 14)]
            i, j = np.nonzero(np.bitwise_count(rows[:, None] ^ some[None, :]) <= bits)
            yield rows[i], some[j]


def close_links(distinct: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints a chain of close pairs connects.

    ``distinct`` has each ``fp`` once. A sample of at most about LAYOUT_SAMPLE fingerprints
    shapes the tree; it decides where pairs meet, never which ones."""
    n = distinct.count()
    share = min(1.0, LAYOUT_SAMPLE / max(1, n))
    sample = np.array([r.fp for r in distinct.select("fp").sample(share, 7).collect()], dtype="<i8").view("<u8")
    tree = layout(sample, max(1, n // LEAF), bits, np.random.default_rng(7))

    def route(batches):
        for batch in batches:
            points = batch.column("fp").to_numpy().view("<u8")
            for leaf, home, guest in leaves_of(tree, points, points[:0], bits):
                both = np.concatenate([home, guest])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(both), leaf)), pa.array(both.view("<i8")),
                                                  pa.array(np.arange(len(both)) >= len(home))], ["leaf", "fp", "guest"])

    def meet(group: pa.Table) -> pa.Table:
        fp, guest = group["fp"].to_numpy().view("<u8"), group["guest"].to_numpy()
        nodes = np.unique(fp)
        a = b = np.zeros(0, np.int64)
        for x, y in close_pairs(fp[~guest], fp[guest], bits, np.random.default_rng(7)):
            a, b = np.append(a, np.searchsorted(nodes, x)), np.append(b, np.searchsorted(nodes, y))
            if len(a) > 1 << 20:
                b = star_labels(len(nodes), a, b)
                a = np.flatnonzero(b != np.arange(len(nodes)))
                b = b[a]
        root = star_labels(len(nodes), a, b)
        a = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.table({"a": nodes[a].view("<i8"), "b": nodes[root[a]].view("<i8")})

    return (distinct.select("fp").mapInArrow(route, "leaf bigint, fp bigint, guest boolean")
            .groupBy("leaf").applyInArrow(meet, "a bigint, b bigint"))


def simhash_groups(docs: DataFrame, *, shingle: int = 3, bits: int = 2, text: str = "text",
                   id_column: str = "doc_id") -> DataFrame:
    """(id, fingerprint, component_id) of every row.

    Documents are linked when their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the smallest id reachable over links. Texts without words have
    fingerprint zero and are linked like others. Rows without an id get a group too, but never
    name one: a group of such rows alone has a NULL ``component_id``."""
    fps = stored(fingerprints(docs, shingle, text=text, id_column=id_column), "fingerprints")
    distinct = stored(fps.groupBy("fp").agg(F.min("id").alias("first")), "distinct")
    roots = connected_components(close_links(distinct, bits)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return (fps.join(rooted.join(names, "root").select("fp", "component_id"), "fp")
            .select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))
