"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.frames import stored


def star_labels(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest reachable node for nodes 0 to size - 1 that the pairs (a, b) link; for one task's links."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is the smallest node it is linked to.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours. Each round is stored, which cuts the lineage.
    A node's neighbours are never gathered in one place, so a node may have any number."""
    def to_smallest(pairs: DataFrame) -> DataFrame:
        """Pairs (u, v): link each v, and u itself, with the smallest of u and its neighbours v."""
        least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return pairs.join(least, "u").select("u", "v", "m")

    now = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    now, before = stored(now, "links"), None
    while True:
        count = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if count == before or not count[0]:
            break
        before = count
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = to_smallest(large.where("u > v").distinct())
        now = stored(small.select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("u").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*").where("u > v").distinct(), "links")
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
