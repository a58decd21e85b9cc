"""Packing of documents into training sequences of several context sizes.

A document goes to the smallest context size that holds it; what exceeds the largest size is
cut into full windows first. The longer rest pieces each open a window of their size, and the
shorter ones fill the gaps of these windows, cut where a window ends. What remains open at
the end is laid out again without gaps, so a batch of documents pads one sequence at most.
Tokens are packed where they are encoded: no row is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.encoding import TextEncoder
from emporia.llm.frames import binary_slices, by_bytes, runs

CONTEXTS = (2048, 1024, 512, 256)
#: Bytes of text to encode together, each distinct piece once. They are packed in smaller parts.
BATCH_BYTES = 12 << 20
PIECES = ("{id} bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, context int, step bigint")


def lay(items: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, ...]:
    """Lay a stream of items over consecutive slots; both are lengths.

    Returns for every piece: item, offset in the item, slot, offset in the slot, length."""
    item_end, slot_end = np.cumsum(items), np.cumsum(slots)
    total = min(item_end[-1] if len(items) else 0, slot_end[-1] if len(slots) else 0)
    cuts = np.unique(np.concatenate([[0, total], item_end, slot_end]))
    cuts = cuts[cuts <= total]
    at, length = cuts[:-1], np.diff(cuts)
    item = np.searchsorted(item_end, at, "right")
    slot = np.searchsorted(slot_end, at, "right")
    return item, at - (item_end - items)[item], slot, at - (slot_end - slots)[slot], length


def plan_sequences(lengths: np.ndarray, contexts: tuple[int, ...] = CONTEXTS) -> dict[str, np.ndarray]:
    """Pieces of documents of the given token lengths: doc, start, length, sequence, offset, context.

    ``contexts`` holds the sizes in falling order. Sequences are full but for the last one."""
    sizes = np.array(contexts, dtype=np.int64)
    full = lengths // sizes[0]
    doc = np.repeat(np.arange(len(lengths)), full)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)
    done = [np.stack([doc, nth * sizes[0], np.full(len(doc), sizes[0]), np.arange(len(doc)),
                      np.zeros(len(doc), np.int64), np.full(len(doc), sizes[0])])]
    used = len(doc)
    rest = lengths % sizes[0]
    order = np.argsort(-rest, kind="stable")
    order = order[rest[order] > 0]
    size = rest[order]
    tier = sizes[::-1][np.searchsorted(sizes[::-1], size)] if len(size) else size
    # The longest pieces open windows, as many as it takes for the others to fit into the gaps.
    gaps, fill = np.cumsum(tier - size), size.sum() - np.cumsum(size)
    hosts = int(np.argmax(gaps >= fill)) + 1 if len(size) else 0
    item, skip, slot, offset, length = lay(size[hosts:], (tier - size)[:hosts])
    filler = order[hosts:][item]
    pieces = np.concatenate([
        np.stack([order[:hosts], full[order[:hosts]] * sizes[0], size[:hosts], np.arange(hosts), np.zeros(hosts, np.int64)]),
        np.stack([filler, full[filler] * sizes[0] + skip, length, slot, size[:hosts][slot] + offset])], axis=1)
    filled = np.bincount(pieces[3], pieces[2], minlength=hosts).astype(np.int64)
    closed = filled == tier[:hosts]
    keep = closed[pieces[3]]
    number = np.cumsum(closed) - 1 + used
    whole = pieces[:, keep]
    done.append(np.concatenate([whole[:3], number[whole[3]][None], whole[4:], tier[:hosts][whole[3]][None]]))
    used += int(closed.sum())
    loose = pieces[:, ~keep]
    if loose.shape[1]:
        left, windows = int(loose[2].sum()), []
        for s in contexts:
            windows += [s] * (left // s)
            left %= s
        windows = np.array(windows + [contexts[-1]] * (left > 0), dtype=np.int64)
        item, skip, slot, offset, length = lay(loose[2], windows)
        done.append(np.stack([loose[0][item], loose[1][item] + skip, length, slot + used, offset, windows[slot]]))
    out = np.concatenate(done, axis=1)
    out = out[:, np.lexsort((out[4], out[3]))]
    return dict(zip(("doc", "start", "length", "sequence", "offset", "context"), out, strict=True))


def step_groups(context: np.ndarray, step_tokens: int) -> np.ndarray:
    """Deal sequences over training steps of about ``step_tokens`` tokens, each size evenly."""
    steps = max(1, round(int(context.sum()) / step_tokens))
    out = np.zeros(len(context), np.int64)
    for size in np.unique(context):
        of_size = np.flatnonzero(context == size)
        out[of_size] = np.arange(len(of_size)) % steps
    return out


def pack_documents(docs: DataFrame, tokenizer: str, *, end_id: int, text: str = "text", id_column: str = "doc_id",
                   contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = 1 << 17) -> DataFrame:
    """Pieces of all documents in gapless sequences: where each piece starts in its document and
    in its sequence, its ids (little-endian 32-bit), the sequence's context size and training step.

    Every text is encoded whole and followed by ``end_id``; a NULL or empty text is that id
    alone. Repeated rows are packed each. Sequence and step numbers are unique in the result."""
    def pack(batches):
        encoder, task = TextEncoder.of(tokenizer), TaskContext.get().partitionId() << 36
        sequences = steps = 0
        parts = ((batch.column("id"), *part) for batch in by_bytes(batches, "body", BATCH_BYTES)
                 for part in encoder.ids_in_parts(batch.column("body"), end_id))
        for names, row, ids, lengths in parts:
            p = plan_sequences(lengths, contexts)
            first = np.flatnonzero(np.diff(p["sequence"], prepend=-1))
            step = step_groups(p["context"][first], step_tokens)
            at = (np.cumsum(lengths) - lengths)[p["doc"]] + p["start"]
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(p["doc"] + row)), pa.array(p["start"]), pa.array(p["length"]),
                 binary_slices(runs(ids, at, p["length"]), p["length"]), pa.array(lengths[p["doc"]]),
                 pa.array(p["sequence"] + task + sequences), pa.array(p["offset"]),
                 pa.array(p["context"].astype(np.int32)), pa.array(step[p["sequence"]] + task + steps)],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "step"])
            sequences += len(first)
            steps += int(step.max()) + 1

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).cast("string").alias("body"))
    return rows.mapInArrow(pack, PIECES.format(id="id")).withColumnRenamed("id", id_column)
