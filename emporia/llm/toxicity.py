"""Toxic spans and document scores by a linear-chain conditional random field.

The tokens are words; their features are the word itself and its first four to six bytes,
which carry over to inflected forms. Labelled documents give labelled tokens: in a toxic
document, a token is toxic when one of its features is far more common in toxic documents than
in others, beyond chance. The field learns a weight for each such feature and for each
transition between clean and toxic tokens. Forward and backward sums give every token's
marginal probability; a document's score is that of its most toxic token.

Most tokens have no learned feature. A run of these multiplies the sums by a power of one 2 x 2
matrix, so a text costs little more than a look at its words.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.frames import by_bytes
from emporia.llm.quality import labelled_texts
from emporia.llm.words import BATCH_BYTES, Words

PREFIXES = (4, 5, 6)
WINDOW = 24
TABLE = 1 << 20
#: Least log-likelihood ratio of a toxic feature: chance alone reaches it about once in twenty thousand features.
SIGNIFICANT = 10.0
RESULT = "id bigint, score double, spans array<struct<start: int, end: int, score: double>>"


def token_features(words: Words) -> np.ndarray:
    """Hashes of each word without outer punctuation and of its prefixes; 0 where there is none."""
    start, end = words.starts.copy(), words.ends.copy()
    plain = np.ones(256, bool)
    plain[:128] = [chr(c).isalnum() for c in range(128)]
    for _ in range(2):
        end -= (end > start) & ~plain[words.tidy[np.maximum(end - 1, 0)]]
        start += (end > start) & ~plain[words.tidy[start]]
    out = np.zeros((1 + len(PREFIXES), len(start)), np.uint64)
    out[0] = np.where(end > start, words.span_hashes(start, end), 0)
    for k, n in enumerate(PREFIXES, 1):
        long = np.flatnonzero(end - start > n)
        out[k, long] = words.span_hashes(start[long], start[long] + n) ^ np.uint64(k)
    return out


@dataclass
class ToxicityModel:
    """Learned features, sorted by hash, with weights; ``step[i, j]`` is the potential of going from state i to j."""

    hashes: np.ndarray
    weights: np.ndarray
    step: np.ndarray
    table: np.ndarray = field(init=False)

    def __post_init__(self):
        self.table = np.zeros(TABLE, bool)
        self.table[self.hashes & np.uint64(TABLE - 1)] = True
        value, vector = np.linalg.eig(self.step)
        order = np.argsort(-np.abs(value))
        vector, back = vector[:, order].real, np.linalg.inv(vector[:, order]).real
        #: step ** n, scaled, is ``steady`` + ``fading`` * ``ratio`` ** n.
        self.steady, self.fading = np.outer(vector[:, 0], back[0]), np.outer(vector[:, 1], back[1])
        self.ratio = float((value[order][1] / value[order][0]).real)
        self.scale = float(value[order][0].real)

    def evidence(self, words: Words) -> np.ndarray:
        """(4, tokens): the number of each token's learned features, or -1."""
        hashes = token_features(words)
        out = np.full(hashes.shape, -1)
        if len(self.hashes):
            maybe = np.nonzero(self.table[hashes & np.uint64(TABLE - 1)])
            at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
            out[maybe] = np.where(self.hashes[at] == hashes[maybe], at, -1)
        return out

    def power(self, n: int) -> list[list[float]]:
        return (self.steady + self.fading * self.ratio ** n).tolist()

    def marginals(self, places: np.ndarray, lift: np.ndarray, length: int) -> np.ndarray:
        """Probability of being toxic of the tokens at ``places``, whose toxic state gains ``lift``; all others gain nothing."""
        gaps = [self.power(int(n)) for n in np.diff(places, prepend=-1)]
        gain = np.exp(lift).tolist()
        a, b, ahead = 1.0, 0.0, []
        for m, g in zip(gaps, gain, strict=True):
            a, b = a * m[0][0] + b * m[1][0], (a * m[0][1] + b * m[1][1]) * g
            a, b = a / (a + b), b / (a + b)
            ahead.append((a, b))
        last = self.power(length - 1 - int(places[-1]))
        x, y = sum(last[0]), sum(last[1])
        out = []
        for (a, b), m, g in zip(reversed(ahead), reversed(gaps), reversed(gain), strict=True):
            out.append(b * y / (a * x + b * y))
            x, y = m[0][0] * x + m[0][1] * g * y, m[1][0] * x + m[1][1] * g * y
            x, y = x / (x + y), y / (x + y)
        return np.array(out[::-1])

    def background(self) -> float:
        """The probability of a token without learned features in a long run of these."""
        return float(self.steady[1, 1])


def toxic_features(of_docs: list[np.ndarray], label: np.ndarray) -> np.ndarray:
    """Hashes that occur in far more toxic documents than their share, beyond chance."""
    n = np.bincount(label, minlength=2).astype(float)
    names, which = np.unique(np.concatenate(of_docs), return_inverse=True)
    toxic = np.bincount(which, np.repeat(label, [len(x) for x in of_docs]))
    seen = np.bincount(which).astype(float)
    share, clean = n[1] / n.sum(), seen - toxic
    part = lambda k, expected: k * np.log(np.maximum(k, 1e-9) / expected)
    ratio = part(toxic, seen * share) + part(clean, seen * (1 - share))
    return names[(names > 0) & (ratio >= SIGNIFICANT) & ((toxic + 0.1) / n[1] >= 20 * clean / n[0])]


def first_of_copies(texts: list[bytes | None]) -> list[int]:
    """Numbers of the texts that are no near copy of an earlier one.

    Copies would make all their words look toxic or clean. Two texts count as copies when a
    smallest hash of their five-word runs agrees, under any of four orders of the hashes."""
    seen, out = set(), []
    for i, text in enumerate(texts):
        words = Words([text])
        h = words.hashes(np.arange(max(0, len(words.starts) - 4)), 5)
        marks = {(k, int((h * np.uint64(m)).min())) for k, m in enumerate((1, 3, 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93))} if len(h) else set()
        if not marks & seen:
            out.append(i)
        seen |= marks
    return out


def train(emission: np.ndarray, truth: np.ndarray, features: int, rounds: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and step potentials of highest penalised likelihood, by Adam steps.

    emission: (windows, tokens, kinds) feature numbers or -1; truth: (windows, tokens) 0 or 1."""
    windows, tokens, _ = emission.shape
    value = np.concatenate([np.zeros(features), [0.0, -3.0, 0.0, 0.0]])
    mean, square = np.zeros_like(value), np.zeros_like(value)
    known = emission >= 0
    before = np.concatenate([np.zeros((windows, 1), np.int64), truth[:, :-1]], axis=1)
    wanted = np.zeros((2, 2))
    np.add.at(wanted, (before, truth), 1)
    for t in range(1, rounds + 1):
        step = np.exp(value[features:].reshape(2, 2))
        gain = np.exp(np.clip((np.append(value[:features], 0.0)[emission] * known).sum(2), -20, 20))
        forward, backward = np.zeros((tokens + 1, windows, 2)), np.ones((tokens + 1, windows, 2))
        forward[0, :, 0] = 1
        for k in range(tokens):
            now = forward[k] @ step
            now[:, 1] *= gain[:, k]
            forward[k + 1] = now / now.sum(1, keepdims=True)
        for k in range(tokens, 0, -1):
            now = backward[k].copy()
            now[:, 1] *= gain[:, k - 1]
            now = now @ step.T
            backward[k - 1] = now / now.sum(1, keepdims=True)
        right = backward[1:].copy()
        right[:, :, 1] *= gain.T
        pair = forward[:-1, :, :, None] * step * right[:, :, None, :]
        pair /= pair.sum((2, 3), keepdims=True)
        toxic = pair[..., 1].sum(2).T
        gap = np.repeat((truth - toxic)[:, :, None], emission.shape[2], 2)
        slope = np.concatenate([np.bincount(emission[known], gap[known], minlength=features), (wanted - pair.sum((0, 1))).ravel()])
        slope = slope - 0.05 * value
        slope[features] = 0.0
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        value += 0.15 * mean / (1 - 0.9 ** t) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    return value[:features], np.exp(value[features:].reshape(2, 2))


def window_starts(marked: np.ndarray, size: int) -> set[int]:
    """Starts of windows that together hold every marked token of a text of ``size`` tokens."""
    out, end = set(), 0
    for place in marked.tolist():
        if place >= end:
            at = min(max(place - WINDOW // 2, 0), size - WINDOW)
            out.add(at)
            end = at + WINDOW
    return out


def fit(texts: list[bytes | None], labels: list[int]) -> ToxicityModel:
    """Learn from whole labelled documents; without toxic features, every text is clean."""
    label, clean_step = np.array(labels, dtype=np.int64), np.array([[1.0, 0.01], [1.0, 0.01]])
    none = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), clean_step)
    alone = first_of_copies(texts)
    texts, labels, label = [texts[i] for i in alone], [labels[i] for i in alone], label[alone]
    if len(set(labels)) < 2:
        return none
    hashes = toxic_features([np.unique(token_features(Words([t], lower=True))) for t in texts], label)
    if not len(hashes):
        return none
    model = ToxicityModel(hashes, np.zeros(len(hashes)), clean_step)
    emission, truth, rng = [], [], np.random.default_rng(3)
    for text, y in zip(texts, labels, strict=True):
        found = model.evidence(Words([text], lower=True)).T
        toxic = ((found >= 0).any(1) & (y == 1)).astype(np.int64)
        if len(found) < WINDOW:
            found = np.concatenate([found, np.full((WINDOW - len(found), found.shape[1]), -1)])
            toxic = np.append(toxic, np.zeros(WINDOW - len(toxic), np.int64))
        marked = np.flatnonzero((found >= 0).any(1))
        for at in window_starts(marked, len(found)) | {min(int(rng.integers(0, len(found))), len(found) - WINDOW)}:
            emission.append(found[at:at + WINDOW])
            truth.append(toxic[at:at + WINDOW])
    return ToxicityModel(hashes, *train(np.array(emission), np.array(truth), len(hashes)))


def tag(model: ToxicityModel, texts: list[bytes | None], threshold: float) -> tuple[list[float], list[list[dict]]]:
    """Scores and toxic spans, in characters, of several texts."""
    words = Words(texts, lower=True)
    found = model.evidence(words)
    scores, spans = [model.background()] * len(texts), [[] for _ in texts]
    marked = np.flatnonzero((found >= 0).any(0))
    lift = (np.append(model.weights, 0.0)[found[:, marked]]).sum(0)
    owner = np.searchsorted(words.at, marked, "right") - 1
    for doc in np.unique(owner):
        own = owner == doc
        first, places = int(words.at[doc]), marked[own]
        p = model.marginals(places - first, lift[own], int(words.at[doc + 1]) - first)
        scores[doc] = float(p.max())
        text_start = int(words.text_ends[doc - 1]) + 1 if doc else 0
        for word, q in zip(places[p >= threshold].tolist(), p[p >= threshold].tolist(), strict=True):
            end = int(words.closing[word]) - text_start
            begin = end - int(words.ends[word] - words.starts[word])
            chars = lambda n: len(texts[doc][:n].decode("utf-8", "replace"))
            spans[doc].append({"start": chars(begin), "end": chars(end), "score": q})
    return scores, spans


def tag_toxicity(docs: DataFrame, labels: DataFrame, *, source: DataFrame | None = None, label: str = "toxic", training_rows: int = 2000,
                 threshold: float = 0.5, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """(id, score, spans) of every row: the document's toxicity and its toxic words, as character offsets.

    The field learns from at most ``training_rows`` labelled documents of each class, whose texts
    are in ``source`` or else in ``docs``. NULL and
    empty texts get the score of a clean token and no span; repeated rows are tagged each; an
    empty table gives an empty result."""
    model = docs.sparkSession.sparkContext.broadcast(
        fit(*labelled_texts(docs if source is None else source, labels, label, training_rows, text=text, id_column=id_column)))

    def tagged(batches):
        for batch in by_bytes(batches, "body", BATCH_BYTES):
            scores, spans = tag(model.value, batch.column("body").to_pylist(), threshold)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64()), pa.array(spans, kind)],
                                             ["id", "score", "spans"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).cast("string").cast("binary").alias("body"))
    return rows.mapInArrow(tagged, RESULT).withColumnRenamed("id", id_column)
