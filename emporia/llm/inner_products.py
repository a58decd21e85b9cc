"""Exact search for the largest inner products over vectors sorted by length.

Candidates stream past each block of queries from the longest to the shortest. By the
Cauchy-Schwarz inequality, a candidate can't exceed the product of the lengths; once that falls
below a query's k-th score, all later ones are skipped. For the others, a partial sum over the
strongest rotated dimensions plus the product of what is left of both lengths bounds the score
more tightly. Only survivors get their exact product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.frames import shuffle_partitions, stored
from emporia.llm.vectors import common_size, finite, matrix, rotation

QUERY_ROWS = 512
CHUNK_ROWS = 4096
STRIPES = 8


class Best:
    """The k best candidates so far of every query in a block; ties go to smaller ids."""

    def __init__(self, queries: int, k: int):
        self.k, self.queries = k, queries
        self.q = self.id = self.score = np.zeros(0, np.int64)
        self.least = np.full(queries, -np.inf)

    def add(self, q: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        q, ids, score = np.append(self.q, q), np.append(self.id, ids), np.append(self.score, score)
        order = np.lexsort((ids, -score, q))
        q, ids, score = q[order], ids[order], score[order]
        first = np.searchsorted(q, np.arange(self.queries))
        keep = np.arange(len(q)) - first[q] < self.k
        self.q, self.id, self.score = q[keep], ids[keep], score[keep]
        full = np.bincount(self.q, minlength=self.queries) == self.k
        last = np.searchsorted(self.q, np.arange(self.queries), "right") - 1
        self.least[full] = self.score[last[full]]


def scan(best: Best, q: np.ndarray, q_ids: np.ndarray, c: np.ndarray, c_ids: np.ndarray, turn: np.ndarray, head: int) -> None:
    """Offer one chunk of candidates to a block of queries."""
    q_len, c_len = np.linalg.norm(q, axis=1), np.linalg.norm(c, axis=1)
    slack = 1e-9 * (q_len[:, None] * c_len.max(initial=0) + 1)
    alive = np.flatnonzero(q_len * c_len.max(initial=0) + slack[:, 0] >= best.least)
    if not len(alive):
        return
    part_q, part_c = q[alive] @ turn[:, :head], c @ turn[:, :head]
    rest = lambda length, part: np.sqrt(np.maximum(length ** 2 - (part ** 2).sum(1), 0))
    bound = part_q @ part_c.T + np.outer(rest(q_len[alive], part_q), rest(c_len, part_c))
    i, j = np.nonzero(bound + slack[alive] >= best.least[alive, None])
    i = alive[i]
    for a in range(0, len(i), 1 << 18):
        qi, cj = i[a:a + (1 << 18)], j[a:a + (1 << 18)]
        other = q_ids[qi] != c_ids[cj]
        qi, cj = qi[other], cj[other]
        score = np.einsum("ij,ij->i", q[qi].astype(np.int64), c[cj].astype(np.int64))
        enough = score >= best.least[qi]
        best.add(qi[enough], c_ids[cj[enough]], score[enough])


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int, *, head: int = 16, vector: str = "vector",
                       id_column: str = "id") -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` candidates with the highest inner product.

    Vectors hold whole numbers whose products fit into 64 bits. A candidate with the query's own
    id is left out; ties go to the smaller id. A query with fewer candidates gets them all. NULL
    vectors, vectors with NULL or non-finite components and rows without an id take no part, nor
    do vectors of another length than most. Repeated candidates can each take a rank."""
    both = [d.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector).alias("v")).where(finite("v") & F.col("id").isNotNull())
            for d in (queries, candidates)]
    size = common_size(both[1], "v")
    asked, offered = [d.where(F.size("v") == size) for d in both]
    # Of equal vectors, only those with the k + 1 smallest ids can be among the best.
    same = Window.partitionBy(F.xxhash64("v"), "v").orderBy("id")
    offered = offered.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).drop("n")
    offered = stored(offered.withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))), "candidates")
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    turn = rotation(offered, "v", size) if size else np.eye(1)

    def chunks(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, CHUNK_ROWS):
                some = batch.slice(a, CHUNK_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([float(some.column("length")[0].as_py())]), pa.array([some.column("id").to_numpy().tobytes()]),
                     pa.array([matrix(some.column("v"), size).astype("<i8").tobytes()])], ["longest", "ids", "vectors"])

    packed = (offered.repartitionByRange(shuffle_partitions(candidates), F.desc("length"), "id")
              .sortWithinPartitions(F.desc("length"), "id").mapInArrow(chunks, "longest double, ids binary, vectors binary"))
    # Every query block meets all candidates, in stripes that run side by side.
    tiles = (packed.withColumn("stripe", F.pmod(F.xxhash64("ids"), F.lit(STRIPES)))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    grouped = asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")).agg(
        F.collect_list(F.struct("id", "v")).alias("queries"))

    def search(batches):
        now, best = None, None
        q = q_ids = np.zeros(0)

        def done():
            return pa.RecordBatch.from_arrays([pa.array(q_ids[best.q]), pa.array(best.id), pa.array(best.score)], ["query_id", "id", "score"])

        for batch in batches:
            for r in range(batch.num_rows):
                row = batch.slice(r, 1)
                key = row.column("block")[0].as_py(), row.column("stripe")[0].as_py()
                if key != now:
                    if best:
                        yield done()
                    asked_rows = row.column("queries")[0].values
                    q_ids, q = asked_rows.field("id").to_numpy(), matrix(asked_rows.field("v"), size)
                    now, best = key, Best(len(q), k)
                c = np.frombuffer(row.column("vectors")[0].as_py(), "<i8").reshape(-1, size).astype(np.float64)
                scan(best, q, q_ids, c, np.frombuffer(row.column("ids")[0].as_py(), "<i8"), turn, min(head, size))
        if best:
            yield done()

    found = (tiles.join(grouped, "block").repartition(shuffle_partitions(candidates), "block", "stripe")
             .sortWithinPartitions("block", "stripe", F.desc("longest"))
             .mapInArrow(search, "query_id bigint, id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
