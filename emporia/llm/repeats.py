"""Removal of word passages that occur more than once in a corpus.

Every document is cut into blocks of words that do not overlap: the anchors. A window of
``window`` words always holds one whole anchor, so a repeated window holds an anchor that some
rolling window elsewhere repeats. First, the hashes of all rolling windows of anchor length
meet the anchors' hashes. Then the anchors found are extended: all full windows around them
are compared by 64-bit hashes. Hashes travel packed, a few bytes for each word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.frames import binary_slices, by_bytes, shuffle_partitions
from emporia.llm.words import BATCH_BYTES, Words

# Bytes of text whose windows meet in one group; each group is held in memory as a whole.
GROUP_BYTES = 32 << 20
PACKED = "bucket int, wide boolean, docs binary, counts binary, places binary, hashes binary"


def hash_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(32)) % np.uint64(buckets)


def pack(keys: np.ndarray, text: np.ndarray, place: np.ndarray, bucket: np.ndarray, hashes: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per bucket with its windows, which keep their order by text; ``keys`` are the texts' keys."""
    order = np.argsort(bucket, kind="stable")
    bucket, text, place = bucket[order].astype(np.int64), text[order], place[order]
    per = np.flatnonzero(np.diff(bucket, prepend=-1))
    new = np.diff(text, prepend=-1) != 0
    new[per] = True
    doc = np.flatnonzero(new)
    rows = np.diff(np.append(per, len(text)))
    docs = np.diff(np.append(np.searchsorted(doc, per), len(doc)))
    counts = np.diff(np.append(doc, len(text)))
    wide = bool(max(place.max(initial=0), counts.max(initial=0)) >= 1 << 16)
    small = "<u4" if wide else "<u2"
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[per].astype(np.int32)), pa.array([wide] * len(per), pa.bool_()), binary_slices(keys[text[doc]], docs),
         binary_slices(counts.astype(small), docs), binary_slices(place.astype(small), rows),
         pa.nulls(len(per), pa.binary()) if hashes is None else binary_slices(hashes[order], rows)],
        ["bucket", "wide", "docs", "counts", "places", "hashes"])


def unpack(group: pa.Table) -> tuple[np.ndarray, ...]:
    """Document keys, the number of windows after each, and the windows' places."""
    docs, counts, places = [], [], []
    for row in group.select(["wide", "docs", "counts", "places"]).to_pylist():
        small = "<u4" if row["wide"] else "<u2"
        docs.append(np.frombuffer(row["docs"], "<i8"))
        counts.append(np.frombuffer(row["counts"], small).astype(np.int64))
        places.append(np.frombuffer(row["places"], small).astype(np.uint32))
    return np.concatenate(docs), np.concatenate(counts), np.concatenate(places)


def by_owner(group: pa.Table, chosen: np.ndarray, buckets: int, hashes: np.ndarray | None = None) -> pa.Table:
    """The chosen windows, packed anew by their documents' keys.

    With ``hashes``, places are doubled, and one more for the first window of each hash."""
    docs, counts, places = unpack(group)
    text, places = np.repeat(np.arange(len(docs)), counts)[chosen], places[chosen]
    if hashes is not None:
        places = 2 * places + first_of_each(hashes[chosen], docs[text], places)
    return pa.Table.from_batches([pack(docs, text, places, docs[text].view(np.uint64) % np.uint64(buckets))])


def first_of_each(hashes: np.ndarray, key: np.ndarray, place: np.ndarray) -> np.ndarray:
    """1 for the window of each hash that comes first by its document's key and its place, else 0."""
    order = np.lexsort((place, key, hashes))
    ordered = hashes[order]
    first = np.zeros(len(hashes), np.uint32)
    first[order[np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(order)]]] = 1
    return first


def runs_by_document(unit: int):
    """Per document, runs of places that are ``unit`` apart: first place and number, 32 bits each."""
    def merged(group: pa.Table) -> pa.Table:
        docs, counts, places = unpack(group)
        key, place = np.repeat(docs, counts), places.astype(np.int64)
        order = np.lexsort((place, key))
        key, place = key[order], place[order]
        new_key = np.concatenate([[True], key[1:] != key[:-1]])
        step = np.diff(place, prepend=-1)
        once = new_key | (step != 0)
        key, place, new_key, step = key[once], place[once], new_key[once], step[once]
        first = np.flatnonzero(new_key | (step != unit))
        pairs = np.stack([place[first], np.diff(np.append(first, len(place)))], axis=1).astype("<u4")
        per = np.diff(np.append(np.flatnonzero(new_key[first]), len(first)))
        return pa.table({"key": key[new_key], "found": binary_slices(pairs.ravel(), 2 * per)})

    return merged


def run_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first place and number of places of every run in a batch."""
    found = [np.frombuffer(x or b"", "<u4").reshape(-1, 2) for x in batch.column("found").to_pylist()]
    pairs = np.concatenate(found).astype(np.int64)
    return np.repeat(np.arange(len(found)), [len(f) for f in found]), pairs[:, 0], pairs[:, 1]


def remove_repeats(docs: DataFrame, *, window: int = 35, text: str = "text", id_column: str = "doc_id", tidy: bool = False,
                   keep_first: bool = False) -> DataFrame:
    """Remove every word inside a run of ``window`` words that also starts anywhere else.

    With ``keep_first``, one occurrence of each repeated run stays whole: the first one in the
    document that comes first by a hash of its id and text. Ids must then tell all rows apart.

    Words are separated by ASCII white space and compared unchanged; windows are judged on the
    input. Returns for every row: ``row`` (a struct of all its columns but the text), ``kept``
    (the text that is left), ``n_words`` and ``n_removed``. Kept words keep the white space that
    follows them; with ``tidy``, all texts have their words joined by one space instead. A NULL
    text has no words. Rows that repeat another are copies and lose their common passages."""
    anchor = (window + 1) // 2
    tasks = shuffle_partitions(docs)
    size = docs.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    buckets = max(tasks, -(-size // GROUP_BYTES))
    # Places of repeated windows are doubled when first ones are marked, by odd numbers.
    unit = 2 if keep_first else 1
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text]
    # Both later passes read one and the same exchange of the texts.
    base = docs.select(F.xxhash64(F.col(id_column), F.col(text)).alias("key"), F.struct(*rest).alias("row"),
                       F.col(text).cast("string").cast("binary").alias("body")).repartition(buckets, "key")

    def probes(batches):
        for batch in by_bytes(batches, "body", BATCH_BYTES):
            words = Words(batch.column("body").to_pylist())
            n = np.maximum(np.diff(words.at) - anchor + 1, 0)
            of = np.repeat(np.arange(len(n)), n)
            place = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
            hashes = words.hashes(words.at[of] + place, anchor)
            yield pack(batch.column("key").to_numpy(), of, place, hash_bucket(hashes, buckets), hashes.astype("<u4"))

    def probed_anchors(group: pa.Table) -> pa.Table:
        own = unpack(group)[2] % anchor == 0
        hashes = np.frombuffer(b"".join(group["hashes"].to_pylist()), "<u4")
        index = np.unique(hashes[own])
        if len(index):
            at = np.minimum(np.searchsorted(index, hashes), len(index) - 1)
            seen = np.bincount(at[index[at] == hashes], minlength=len(index))
            own[own] = seen[at[own]] > 1
        return by_owner(group, own, buckets)

    def full_windows(batches):
        for batch in by_bytes(batches, "body", BATCH_BYTES):
            words = Words(batch.column("body").to_pylist())
            of, first, number = run_pairs(batch)
            # Starts of all windows that hold one of the anchors: no two anchors share any.
            of, reach = np.repeat(of, number * anchor), number * anchor
            place = np.repeat(first - anchor + 1, reach) + np.arange(len(of)) - np.repeat(np.cumsum(reach) - reach, reach)
            fits = (place >= 0) & (place + window <= np.diff(words.at)[of])
            of, place = of[fits], place[fits]
            hashes = words.hashes(words.at[of] + place, window)
            yield pack(batch.column("key").to_numpy(), of, place, hash_bucket(hashes, buckets), hashes)

    def repeated(group: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(group["hashes"].to_pylist()), "<u8")
        _, which, n = np.unique(hashes, return_inverse=True, return_counts=True)
        return by_owner(group, n[which] > 1, buckets, hashes if keep_first else None)

    def covered(begin: np.ndarray, number: np.ndarray, size: int) -> np.ndarray:
        """Which of ``size`` words lie in any of the windows, given as runs of neighbouring ones."""
        edge = np.zeros(size + window + 1, np.int64)
        np.add.at(edge, begin, 1)
        np.add.at(edge, begin + number - 1 + window, -1)
        return np.cumsum(edge)[:size] > 0

    def cut(batches):
        for batch in by_bytes(batches, "body", BATCH_BYTES):
            words = Words(batch.column("body").to_pylist())
            of, first, number = run_pairs(batch)
            begin, stays = words.at[of] + first // unit, first % unit == 1
            dropped = covered(begin[~stays], number[~stays], words.at[-1]) & ~covered(begin[stays], number[stays], words.at[-1])
            removed = np.diff(np.concatenate([[0], np.cumsum(dropped)])[words.at])
            yield pa.RecordBatch.from_arrays([batch.column("row"), words.without(dropped, tidy), pa.array(np.diff(words.at)), pa.array(removed)],
                                             ["row", "kept", "n_words", "n_removed"])

    def spread(windows: DataFrame) -> DataFrame:
        """A large corpus has more groups than the session has shuffle partitions, and then more tasks as well."""
        return windows.repartition(buckets, "bucket") if buckets > tasks else windows

    def meet(windows: DataFrame, choose, unit: int) -> DataFrame:
        """Windows meet by hash; those chosen return to their documents, one row for each."""
        chosen = spread(windows).groupBy("bucket").applyInArrow(choose, PACKED)
        return (spread(chosen).groupBy("bucket")
                .applyInArrow(runs_by_document(unit), "key bigint, found binary").hint("shuffle_hash"))

    anchors = meet(base.mapInArrow(probes, PACKED), probed_anchors, anchor)
    again = meet(base.join(anchors, "key").mapInArrow(full_windows, PACKED), repeated, unit)
    kind = base.schema["row"].dataType.simpleString()
    return (base.join(again, "key", "left")
            .mapInArrow(cut, f"row {kind}, kept binary, n_words bigint, n_removed bigint")
            .withColumn("kept", F.col("kept").cast("string")))
