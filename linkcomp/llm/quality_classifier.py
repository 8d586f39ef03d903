"""A quality classifier that reads whole documents as bags of passages.

Labels are known for documents, not for passages. Every passage is described by
counts of its characters and words and encoded by a small layer; gated attention,
learned from the documents' labels, weighs the passages; and the weighted sum is
scored. A few bad passages can thus decide about a long document, or be outweighed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkcomp.llm.texts import map_texts

#: Words of a passage.
PASSAGE_WORDS = 64
#: Bytes of text described at once; a longer text is taken in such parts, cut between words.
PART_BYTES = 4 << 20
#: Documents that the classifier is fitted to at most.
TRAINING_ROWS = 2000

_SPACE, _UPPER, _LOWER, _DIGIT, _STOP, _SHOUT, _BAR, _SYMBOL, _HIGH, _NEWLINE, _OTHER = range(11)
_CLASSES = np.full(256, _OTHER, np.uint8)
for _class, _chars in ((_SPACE, b" \t\x0b\x0c\r"), (_NEWLINE, b"\n"), (_STOP, b".,;:?'\"()-"), (_SHOUT, b"!"), (_BAR, b"|"),
                       (_SYMBOL, b"#*$%&<>"), (_UPPER, range(65, 91)), (_LOWER, range(97, 123)), (_DIGIT, range(48, 58)),
                       (_HIGH, range(128, 256))):
    _CLASSES[list(_chars)] = _class
N_FEATURES = 11 + 6


def _parts(data: bytes) -> Iterator[bytes]:
    at = 0
    while len(data) - at > PART_BYTES:
        cut = max(data.rfind(b" ", at, at + PART_BYTES), data.rfind(b"\n", at, at + PART_BYTES)) + 1
        cut = cut or at + PART_BYTES
        yield data[at:cut]
        at = cut
    yield data[at:]


def describe(text: str | None) -> np.ndarray:
    """One row of features for each passage of a text; a text without words has one passage too."""
    data = (text or "").encode("utf-8", "surrogatepass")
    rows, total = [], 0
    for part in _parts(data):
        classes = _CLASSES[np.frombuffer(part, np.uint8)]
        space = np.concatenate([[True], (classes == _SPACE) | (classes == _NEWLINE)])
        starts = np.flatnonzero(space[:-1] & ~space[1:])[::PASSAGE_WORDS]
        if not len(starts):
            continue
        words = part.split()
        total += len(words)
        taken = [words[k:k + PASSAGE_WORDS] for k in range(0, len(words), PASSAGE_WORDS)]
        counts = np.stack([np.add.reduceat(classes == c, starts, dtype=np.int64) for c in range(11)], axis=1)
        n_words = np.array([len(t) for t in taken])
        distinct = np.array([len(set(t)) for t in taken])
        again = np.array([sum(map(eq, t, t[1:])) for t in taken])
        size = np.maximum(1, counts.sum(axis=1))
        rows.append(np.column_stack([
            np.sqrt(counts / size[:, None]), distinct / n_words, again / n_words, size / n_words / 10, np.log(n_words) / 4]))
    if not rows:
        return np.zeros((1, N_FEATURES), np.float32)
    table = np.concatenate(rows)
    length = np.full((len(table), 1), np.log1p(total) / 8)
    return np.concatenate([table, length, np.full((len(table), 1), total < 50)], axis=1).astype(np.float32)


class Classifier:
    """Gated attention over encoded passages. Bags lie one after another; ``starts`` says where."""

    def __init__(self, width: int = 16, gate: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(N_FEATURES), np.ones(N_FEATURES)
        self.weights = [draw.normal(0, 0.3, s) for s in ((N_FEATURES, width), (width, gate), (width, gate), (gate, 1), (width, 1))]
        self.weights += [np.zeros(width), np.zeros(1)]

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> tuple:
        encode, signal, gate, attend, score, shift, prior = self.weights
        rows = (rows - self.mean) / self.scale
        coded = np.tanh(rows @ encode + shift)
        a, b = np.tanh(coded @ signal), 1 / (1 + np.exp(-coded @ gate))
        energy = (a * b @ attend)[:, 0]
        sizes = np.diff(np.append(starts, len(rows)))
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        weight = energy / np.repeat(np.add.reduceat(energy, starts), sizes)
        pooled = np.add.reduceat(weight[:, None] * coded, starts)
        return rows, sizes, coded, a, b, weight, pooled, 1 / (1 + np.exp(-(pooled @ score)[:, 0] - prior[0]))

    def scores(self, bags: Sequence[np.ndarray]) -> np.ndarray:
        """The probability of a good document for each bag of passages."""
        if not bags:
            return np.zeros(0)
        starts = np.cumsum([0, *map(len, bags[:-1])])
        return self.forward(np.concatenate(bags), starts)[-1]

    def slopes(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """The gradient of the mean log-loss by each of the weights."""
        _, signal, gate, attend, score, _, _ = self.weights
        rows, sizes, coded, a, b, weight, pooled, p = self.forward(rows, starts)
        off = ((p - labels) / len(labels))[:, None]
        by_pooled = np.repeat(off * score[:, 0], sizes, axis=0)
        by_weight = (by_pooled * coded).sum(axis=1)
        mean = np.repeat(np.add.reduceat(weight * by_weight, starts), sizes)
        by_energy = (weight * (by_weight - mean))[:, None]
        by_a, by_b = by_energy * attend[:, 0] * b * (1 - a * a), by_energy * attend[:, 0] * a * b * (1 - b)
        by_coded = (weight[:, None] * by_pooled + by_a @ signal.T + by_b @ gate.T) * (1 - coded * coded)
        return [rows.T @ by_coded, coded.T @ by_a, coded.T @ by_b, (a * b).T @ by_energy, pooled.T @ off,
                by_coded.sum(axis=0), off.sum(axis=0)]


def fit(bags: Sequence[np.ndarray], labels: Sequence[int], rounds: int = 250, rate: float = 0.03,
        shrink: float = 1e-4) -> Classifier:
    """A classifier fitted to bags of passages and their documents' labels (0 or 1)."""
    model = Classifier()
    if not bags:
        return model
    rows, y = np.concatenate(bags).astype(np.float64), np.asarray(labels, np.float64)
    starts = np.cumsum([0, *map(len, bags[:-1])])
    model.mean, model.scale = rows.mean(axis=0), rows.std(axis=0) + 0.05
    first, second = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    for step in range(1, rounds + 1):
        for k, slope in enumerate(model.slopes(rows, starts, y)):
            slope = slope + shrink * model.weights[k]
            first[k] += 0.1 * (slope - first[k])
            second[k] += 0.001 * (slope * slope - second[k])
            model.weights[k] = model.weights[k] - rate * (first[k] / (1 - 0.9 ** step)) / (
                np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
          max_rows: int = TRAINING_ROWS) -> Classifier:
    """A classifier fitted to a sample of the labelled rows of ``docs``.

    The sample has at most ``max_rows`` documents, chosen by a hash of their id, with
    all of their passages. Rows whose label or id is NULL are left out. Without any
    labels every score is about the same.
    """
    chosen = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")) \
        .where(F.col("id").isNotNull()).orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(chosen, "id")

    def start():
        return lambda texts: [[describe(t).tobytes() for t in texts]]

    described = map_texts(rows, ["id", "label"], "text", "bag binary", start)
    # An id may stand on any number of rows, so the sample is bounded once more.
    sample = described.orderBy(F.xxhash64("id"), "id", "label", "bag").limit(max_rows).collect()
    return fit([np.frombuffer(r.bag, np.float32).reshape(-1, N_FEATURES) for r in sample], [r.label for r in sample])


def quality_scores(docs: DataFrame, model: Classifier, *, keep: Sequence[str | Column] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keep..., score`` for every row of ``docs``: how likely the whole text is good, from 0 to 1.

    Only the text is read. NULL and empty texts are scored as one empty passage.
    Repeated rows each give a row.
    """
    def start():
        return lambda texts: [model.scores(list(map(describe, texts))).astype(float)]

    return map_texts(docs, keep, text, "score double", start)
