"""Runs of words that repeat with a fixed period, such as looping output or pasted lists.

For every power of two ``size``, the text is cut into blocks of that many words. A run with a
period from ``size`` up to twice that, repeated often enough, holds two whole neighbouring blocks
that both occur again one period later. So each block is compared with the window that follows
it, at all of these distances at once: the sum of squared differences of word numbers comes from
a convolution, computed by a number-theoretic transform in whole numbers. Where it is zero, the
block may occur. Such distances are seeds: the words themselves are then compared, and the match
is extended to both sides as far as it goes.

A block is transformed only if each of its words comes again soon enough, and not if a run of a
shorter period covers it with its window; neither can hide a run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.frames import by_bytes
from emporia.llm.words import BATCH_BYTES, Words

#: A prime with roots of unity for every power of two up to 2^23, and a primitive root of it.
MODULUS, ROOT = 998_244_353, 3
P = np.uint64(MODULUS)
#: Most numbers to transform at once.
ROOM = 1 << 19
_factors: dict[tuple[int, bool], np.ndarray] = {}


def factors(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    if (half, inverse) not in _factors:
        base = pow(ROOT, (MODULUS - 1) // (2 * half), MODULUS)
        base = pow(base, -1, MODULUS) if inverse else base
        out = np.ones(half, np.uint64)
        done = 1
        while done < half:
            out[done:2 * done] = out[:done] * np.uint64(pow(base, done, MODULUS)) % P
            done *= 2
        _factors[half, inverse] = out
    return _factors[half, inverse]


def transform(x: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row, in bit-reversed order."""
    rows, n = x.shape
    half = n // 2
    while half:
        pairs = x.reshape(rows, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        x = np.stack([(a + b) % P, (a + P - b) * factors(half, False) % P], axis=2).reshape(rows, n)
        half //= 2
    return x


def transform_back(x: np.ndarray) -> np.ndarray:
    """The inverse of :func:`transform`."""
    rows, n = x.shape
    half = 1
    while half < n:
        pairs = x.reshape(rows, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * factors(half, True) % P
        x = np.stack([(a + b) % P, (a + P - b) % P], axis=2).reshape(rows, n)
        half *= 2
    return x * np.uint64(pow(n, -1, MODULUS)) % P


def recurrences(words: np.ndarray, values: np.ndarray, blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks (by start) and distances from ``size`` to ``2 * size - 1`` at which all their words come again.

    ``values`` are the words as numbers below the modulus. A zero that only the modulus or equal values
    bring about is found out by comparing the words."""
    starts, distances = [], []
    for some in np.array_split(blocks, -(-len(blocks) * 2 * size // ROOM)):
        own = values[some[:, None] + np.arange(size)]
        after = values[np.minimum(some[:, None] + size + np.arange(2 * size), len(words) - 1)]
        # Reversed at the front, so that the product holds the correlation at each shift.
        turned = np.zeros_like(after)
        turned[:, (-np.arange(size)) % (2 * size)] = own
        shared = transform_back(transform(turned) * transform(after) % P)[:, :size]
        squares = np.cumsum(np.pad(after * after % P, ((0, 0), (1, 0))), axis=1)
        apart = (own * own % P).sum(axis=1)[:, None] + squares[:, size:2 * size] - squares[:, :size] + (P - shared) * np.uint64(2)
        block, shift = np.nonzero(apart % P == 0)
        start, distance = some[block], shift + size
        inside = start + distance + size <= len(words)
        start, distance = start[inside], distance[inside]
        place = start[:, None] + np.arange(size)
        equal = (words[place] == words[place + distance[:, None]]).all(axis=1)
        starts.append(start[equal])
        distances.append(distance[equal])
    return np.concatenate(starts), np.concatenate(distances)


def extended(words: np.ndarray, start: int, end: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``start:end`` whose words all equal those one period later."""
    step = 32
    while start:
        a = max(0, start - step)
        differ = np.flatnonzero(words[a:start] != words[a + period:start + period])
        if len(differ):
            start = a + int(differ[-1]) + 1
            break
        start, step = a, 2 * step
    step = 32
    while end + period < len(words):
        b = min(len(words) - period, end + step)
        differ = np.flatnonzero(words[end:b] != words[end + period:b + period])
        if len(differ):
            return start, end + int(differ[0])
        end, step = b, 2 * step
    return start, end


def find_runs(words: np.ndarray, longest: int, least: int = 6) -> np.ndarray:
    """All runs (start, length, period) in an array of word numbers, by start and period.

    A run is a stretch with that smallest period, at least four periods and ``least`` words long, which
    no neighbour extends. ``longest`` is the length of the longest text in ``words``."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(n, n, np.int64)
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    # Random numbers in place of the words make false zeros rare.
    values = np.random.default_rng(7).integers(0, MODULUS, int(words.max(initial=0)) + 1).astype(np.uint64)[words]
    covered = np.zeros(n, np.int64)
    runs: dict[tuple[int, int], int] = {}
    size = 1
    while 4 * size <= longest:
        blocks = n // size
        near = again[:blocks * size].reshape(blocks, size).max(axis=1) < 2 * size
        beside = np.concatenate([[False], near, [False]])
        starts = np.flatnonzero(near & (beside[:-2] | beside[2:])) * size
        starts = starts[covered[starts] < np.minimum(starts + 3 * size - 1, n)]
        if len(starts):
            start, period = recurrences(words, values, starts, size)
            fresh = covered[start] < start + period + size
            start, period = start[fresh], period[fresh]
            order = np.lexsort((start, period))
            start, period = start[order], period[order]
            first = np.flatnonzero(np.concatenate([[True], (np.diff(start) != size) | (np.diff(period) != 0)])[:len(start)])
            blocks_in = np.diff(np.append(first, len(start)))
            found = []
            for a, q in zip(start[first][blocks_in > 1].tolist(), period[first][blocks_in > 1].tolist(), strict=True):
                if not (found and found[-1][2] == q and found[-1][0] <= a < found[-1][1]):
                    found.append((*extended(words, a, a + size, q), q))
            for a, b, q in found:
                if b + q - a >= max(least, 4 * q) and (a, b + q) not in runs:
                    runs[a, b + q] = q
            for a, b, q in found:
                if runs.get((a, b + q)) == q:
                    covered[a:b + q] = np.maximum(covered[a:b + q], b + q)
        size *= 2
    out = np.array([(a, b - a, q) for (a, b), q in runs.items()], np.int64).reshape(-1, 3)
    return out[np.lexsort((out[:, 2], out[:, 0]))]


def word_numbers(words: Words) -> np.ndarray:
    """A number for every distinct word, with a number of its own after each text, so that no run crosses texts."""
    edges = pa.py_buffer(np.append(words.starts[:len(words.ends)], len(words.tidy)).astype(np.int64))
    # A word is taken with the space behind it, so that no bytes are moved.
    names = pa.Array.from_buffers(pa.large_binary(), len(words.ends), [None, edges, pa.py_buffer(words.tidy)])
    numbers = names.dictionary_encode().indices.to_numpy().astype(np.int64)
    texts = len(words.at) - 1
    return np.insert(numbers, words.at[1:], len(numbers) + np.arange(texts))


def periodic_runs(docs: DataFrame, *, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """(id, runs, kept) of every row: its periodic runs of words and the text without their repetitions.

    Words are separated by ASCII white space. ``runs`` holds (start, length, period) in words from 0, by
    start and period: stretches with that smallest period, at least six words and four periods long,
    that no neighbouring word extends. ``kept`` has the words, joined by one space, less those that a
    run holds behind its first period. NULL and empty texts have no runs and keep an empty text;
    repeated rows are searched each; an empty table gives an empty result."""
    def search(batches):
        for batch in by_bytes(batches, "body", BATCH_BYTES):
            words = Words(batch.column("body").to_pylist())
            size = np.diff(words.at)
            runs = find_runs(word_numbers(words), int(size.max(initial=0)))
            of = np.searchsorted(words.at[1:] + np.arange(len(size)), runs[:, 0])
            place = runs[:, 0] - of
            edge = np.zeros(words.at[-1] + 1, np.int64)
            np.add.at(edge, place + runs[:, 2], 1)
            np.add.at(edge, place + runs[:, 1], -1)
            kept = words.without(np.cumsum(edge)[:-1] > 0, tidy=True)
            fields = [pa.array(x) for x in (place - words.at[of], runs[:, 1], runs[:, 2])]
            listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(size) + 1)).astype(np.int32)),
                                              pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), listed, kept], ["id", "runs", "kept"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).cast("string").cast("binary").alias("body"))
    found = rows.mapInArrow(search, "id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, kept binary")
    return found.withColumn("kept", F.col("kept").cast("string")).withColumnRenamed("id", id_column)
