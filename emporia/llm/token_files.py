"""Token files compressed by a grammar, readable document by document.

Documents are encoded in ascending id order and written in shards. In each shard, frequent
pairs of neighbouring ids are replaced by new symbols, again and again (Re-Pair). A shard
stores its rules, the expanded length of every symbol and where each document's symbols
start, so one document can be expanded without the others. No pair crosses two documents.

The container is Parquet, one row per shard, so Spark's committer makes writes safe to retry.
Integers are little-endian; symbols below the vocabulary size are token ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.encoding import TextEncoder
from emporia.llm.frames import binary_slices, by_bytes, runs, shuffle_partitions

SHARD_BYTES = 4 << 20
SLOTS = 1 << 18
SHARD = ("part int, shard int, start_in_part bigint, n_tokens bigint, vocabulary int, doc_ids binary, "
         "doc_tokens binary, doc_symbols binary, rules binary, lengths binary, symbols binary")


def compress(ids: np.ndarray, lengths: np.ndarray, vocabulary: int, *, rounds: int = 5,
             least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace pairs seen at least ``least`` times: (symbols, symbols per document, rules).

    A round counts every pair and replaces all frequent ones at once, from left to right."""
    # With a vocabulary of 16 bits, symbols are kept to 16 bits and pairs to 32: half the work.
    half, kind = (16, np.uint32) if vocabulary < 1 << 16 else (32, np.uint64)
    room = (1 << 16) - vocabulary if half == 16 else 1 << 20
    symbols = ids.astype(kind)
    last = np.zeros(len(ids), bool)
    last[np.cumsum(lengths) - 1] = True
    rules: list[np.ndarray] = []
    following = vocabulary
    for _ in range(rounds):
        pair = symbols[:-1] << kind(half) | symbols[1:]
        inner = ~last[:-1]
        ordered = np.sort(pair[inner])
        edge = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
        count = np.diff(np.append(edge, len(ordered)))
        often = np.flatnonzero(count >= least)
        often = often[np.argsort(-count[often], kind="stable")][:vocabulary + room - following]
        if not len(often):
            break
        chosen = ordered[edge[often]]
        # A small hashed table finds a pair's rule; of two rules in one slot the rarer waits for the next round.
        slot = lambda x: ((x >> kind(half)) * kind(40503) + x) & kind(SLOTS - 1)
        _, first = np.unique(slot(chosen), return_index=True)
        chosen = chosen[np.sort(first)]
        table = np.full(SLOTS, -1, np.int32)
        table[slot(chosen)] = np.arange(len(chosen))
        rule = table[slot(pair)]
        at = np.flatnonzero((rule >= 0) & inner)
        at = at[chosen[rule[at]] == pair[at]]
        # Overlapping hits: take every second one of a run.
        new_run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        nth = np.arange(len(at)) - np.repeat(new_run, np.diff(np.append(new_run, len(at))))
        at = at[nth % 2 == 0]
        symbols[at] = following + rule[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        last[at] = last[at + 1]
        symbols, last = symbols[keep], last[keep]
        rules.append(np.stack([chosen >> kind(half), chosen & kind((1 << half) - 1)], axis=1))
        following += len(chosen)
    ends = np.flatnonzero(last) + 1
    return symbols, np.diff(ends, prepend=0), np.concatenate([np.zeros((0, 2), kind), *rules])


def expansion_lengths(rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """Number of token ids that each rule's symbol stands for."""
    out: list[int] = []
    for left, right in rules.tolist():
        out.append((1 if left < vocabulary else out[left - vocabulary]) + (1 if right < vocabulary else out[right - vocabulary]))
    return np.array(out, dtype=np.int64)


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, vocabulary: int) -> np.ndarray:
    """The token ids behind ``symbols``: any slice of a shard, such as one document's."""
    parts: list[bytes] = []
    word = lambda s: s.to_bytes(4, "little") if s < vocabulary else parts[s - vocabulary]
    for left, right in rules.tolist():
        parts.append(word(left) + word(right))
    flat = np.concatenate([np.arange(vocabulary, dtype="<u4"), np.frombuffer(b"".join(parts), dtype="<u4")])
    size = np.concatenate([np.ones(vocabulary, np.int64), lengths])
    return runs(flat, (np.cumsum(size) - size)[symbols], size[symbols])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, *, end_id: int, text: str = "text",
                      id_column: str = "doc_id") -> None:
    """Write all documents' ids, each followed by ``end_id``, in ascending id order to ``path``.

    A NULL or empty text is that id alone; rows without an id come first; repeated rows are
    written each. An empty table gives files without shards."""
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = TextEncoder.of(tokenizer), TaskContext.get().partitionId()
        vocabulary = encoder.tokenizer.get_vocab_size(with_added_tokens=True)
        start = shard = 0
        for wide in by_bytes(batches, "body", 2 * SHARD_BYTES):
            all_ids, all_lengths = encoder.ids(wide.column("body"), end_id)
            done = np.concatenate([[0], np.cumsum(all_lengths)])
            row = 0
            for batch in by_bytes(iter([wide]), "body", SHARD_BYTES):
                lengths = all_lengths[row:row + batch.num_rows]
                ids = all_ids[done[row]:done[row + batch.num_rows]]
                row += batch.num_rows
                symbols, per_doc, rules = compress(ids, lengths, vocabulary)
                narrow = "<u2" if symbols.max(initial=0) < 1 << 16 else "<u4"
                # Missing ids are kept by a mask in front of the ids.
                numbers = batch.column("id")
                known = np.array(numbers.is_valid())
                values = [part, shard, start, len(ids), vocabulary,
                          known.astype("u1").tobytes() + numbers.fill_null(0).to_numpy().astype("<i8").tobytes(),
                          lengths.astype("<u4").tobytes(), per_doc.astype("<u4").tobytes(), rules.astype("<u4").tobytes(),
                          expansion_lengths(rules, vocabulary).astype("<u4").tobytes(), symbols.astype(narrow).tobytes()]
                types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32()] + [pa.binary()] * 6
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)],
                                                 [c.split()[0] for c in SHARD.split(", ")])
                start, shard = start + len(ids), shard + 1

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).cast("string").alias("body"))
    (rows.repartitionByRange(shuffle_partitions(docs), "id").sortWithinPartitions("id")
     .mapInArrow(shards, SHARD).write.parquet(path))


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids) of every document: ``start`` counts the ids of all documents
    before it, ``ids`` holds its ids as little-endian 32-bit integers."""
    shards = spark.read.schema(SHARD).parquet(path)
    # One row for each written partition, never for each shard or document.
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def documents(batches):
        for batch in batches:
            for s in batch.to_pylist():
                tokens = np.frombuffer(s["doc_tokens"], "<u4").astype(np.int64)
                n = len(tokens)
                lengths = np.frombuffer(s["lengths"], "<u4").astype(np.int64)
                rules = np.frombuffer(s["rules"], "<u4").reshape(-1, 2)
                wide = len(s["symbols"]) // max(1, int(np.frombuffer(s["doc_symbols"], "<u4").sum()))
                ids = expand(np.frombuffer(s["symbols"], f"<u{wide or 2}"), rules, lengths, s["vocabulary"])
                known = np.frombuffer(s["doc_ids"][:n], "u1").astype(bool)
                starts = s["before"] + s["start_in_part"] + np.cumsum(tokens) - tokens
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(s["doc_ids"][n:], "<i8"), mask=~known), pa.array(starts),
                     pa.array(tokens), binary_slices(ids, tokens)], ["id", "start", "n_tokens", "ids"])

    return (shards.join(F.broadcast(before), "part")
            .mapInArrow(documents, "id bigint, start bigint, n_tokens bigint, ids binary")
            .withColumnRenamed("id", id_column))
