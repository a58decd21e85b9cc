"""A text-quality classifier: a support vector machine on naive Bayes features.

A document's features say which n-grams it contains: its words, and runs of one to three word
shapes (capitals, small letters, digits and punctuation, or "same word again"). Each indicator
is scaled by the log ratio of its counts in the two classes; a linear model with hinge loss is
then fitted by dual coordinate descent, and its margins are turned into probabilities.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[ord("A"):ord("Z") + 1] = ord("A")
SHAPE[ord("a"):ord("z") + 1] = SHAPE[128:] = ord("a")
SHAPE[ord("0"):ord("9") + 1] = ord("0")
SHAPE[9:14] = ord(" ")


def features(text: bytes | None) -> set:
    """The n-grams that a text contains."""
    words = (text or b"").split()
    if not words:
        return set()
    shape = SHAPE[np.frombuffer(text, np.uint8)]
    shapes = shape[np.concatenate([[True], shape[1:] != shape[:-1]])].tobytes().split()
    shapes = [b"=" if a == b else s for a, b, s in zip(words, [None, *words], shapes, strict=False)]
    found = set(words)
    found.update(zip(shapes))
    found.update(zip(shapes, shapes[1:], strict=False))
    found.update(zip(shapes, shapes[1:], shapes[2:], strict=False))
    return found


@dataclass
class QualityModel:
    """``weights`` maps an n-gram to (log-count ratio, ratio times its weight)."""

    weights: dict
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, text: bytes | None) -> float:
        known = [w for w in map(self.weights.get, features(text)) if w]
        length = sum(r * r for r, _ in known) ** 0.5
        return self.bias + (sum(v for _, v in known) / length if length else 0.0)

    def score(self, text: bytes | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(text) + self.offset, -30, 30))))


def descend(rows: list[np.ndarray], values: list[np.ndarray], sign: np.ndarray, cost: np.ndarray, size: int,
            epochs: int = 12) -> np.ndarray:
    """Weights, the last one being the bias, of a linear hinge-loss model (dual coordinate descent)."""
    w, dual = np.zeros(size + 1), np.zeros(len(rows))
    rng = np.random.default_rng(5)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            f, x = rows[i], values[i]
            slope = sign[i] * (w[f] @ x + w[size]) - 1
            new = min(max(dual[i] - slope / (x @ x + 1), 0.0), cost[i])
            step = (new - dual[i]) * sign[i]
            if step:
                w[f] += step * x
                w[size] += step
                dual[i] = new
    return w


def calibrate(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (margin, label), with softened labels."""
    target = np.where(label == 1, (label.sum() + 1) / (label.sum() + 2), 1 / ((1 - label).sum() + 2))
    x = np.stack([margin, np.ones(len(margin))], axis=1)
    b = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * b)
    return float(b[0]), float(b[1])


def fit(texts: list[bytes | None], labels: list[int], *, least: int = 3, cost: float = 1.0) -> QualityModel:
    """Fit on four fifths of the rows and calibrate on the others.

    With rows of one class alone, the model gives every text that class's share."""
    label = np.array(labels, dtype=np.int64)
    if len(set(labels)) < 2:
        share = (label.sum() + 1) / (len(label) + 2)
        return QualityModel({}, 0.0, 1.0, float(np.log(share / (1 - share))))
    found = [features(t) for t in texts]
    held = np.arange(len(found)) % 5 == 4
    if len(set(label[~held])) < 2:
        held[:] = False
    per_class = [Counter(), Counter()]
    for f, y, out in zip(found, labels, held, strict=True):
        if not out:
            per_class[y].update(f)
    total = per_class[0] + per_class[1]
    names = sorted((f for f, n in total.items() if n >= least), key=repr)
    number = {f: i for i, f in enumerate(names)}
    count = np.array([[c[f] + 1.0 for f in names] for c in per_class]).reshape(2, -1)
    ratio = np.log(count[1] / count[1].sum()) - np.log(count[0] / count[0].sum())
    rows, values = [], []
    for f, out in zip(found, held, strict=True):
        at = np.array([] if out else sorted(number[x] for x in f if x in number), dtype=np.int64)
        rows.append(at)
        values.append(ratio[at] / max(np.linalg.norm(ratio[at]), 1e-12))
    use = np.flatnonzero(~held)
    share = np.bincount(label[use], minlength=2) / len(use)
    w = descend([rows[i] for i in use], [values[i] for i in use], 2 * label[use] - 1, cost * 0.5 / share[label[use]], len(names))
    model = QualityModel({f: (float(r), float(r * v)) for f, r, v in zip(names, ratio, w, strict=False) if r * v}, float(w[-1]))
    check = np.flatnonzero(held) if held.any() else use
    model.slope, model.offset = calibrate(np.array([model.margin(texts[i]) for i in check]), label[check])
    return model


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, *, text: str = "text",
                   id_column: str = "doc_id") -> tuple[list[bytes | None], list[int]]:
    """Texts and 0/1 labels of at most ``rows`` labelled documents of each class, chosen by a hash of the id."""
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("y"))
    picked = [known.where(F.col("y") == y).orderBy(F.xxhash64("id"), "id").limit(rows) for y in (0, 1)]
    found = docs.select(F.col(id_column).alias("id"), F.col(text).cast("string").cast("binary").alias("body")).join(
        F.broadcast(picked[0].unionByName(picked[1])), "id").orderBy(F.xxhash64("id"), "id").collect()
    return [r.body and bytes(r.body) for r in found], [r.y for r in found]


def score_quality(docs: DataFrame, labels: DataFrame, *, label: str = "quality", training_rows: int = 2500,
                  text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """(id, score) of every row: how likely its whole text has label 1.

    The model learns from at most ``training_rows`` labelled documents of each class. Labels
    other than 0 and 1 are ignored. NULL and empty texts get the score of a text without any
    known n-gram; repeated rows are scored each; an empty table gives an empty result."""
    model = docs.sparkSession.sparkContext.broadcast(
        fit(*labelled_texts(docs, labels, label, training_rows, text=text, id_column=id_column)))

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([model.value.score(t) for t in batch.column("body").to_pylist()], pa.float64())],
                ["id", "score"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).cast("string").cast("binary").alias("body"))
    return rows.mapInArrow(score, "id bigint, score double").withColumnRenamed("id", id_column)
