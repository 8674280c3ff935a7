"""Text quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own features and those of the lines
next to it; what neighbouring lines are labelled counts too. Forward-backward
gives each line's marginal probability of being good. Their mean over a document,
weighted by length, is then set against the labels, so that a document's quality
is the chance that it is labelled good.

The model is fitted to documents with a known label, which all their lines
take on. A few thousand are enough for its few dozen weights, so it learns from
a sample of bounded size and then scores everything.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import slices, text_bytes

GOOD = 0.3  # documents that score less are taken for bad
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
SYMBOLS = b"#*$%&|<>{}[]=_~^\\/@"
MARKS = b"!?"
FEATURES = 11


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features and lengths of a text's lines with a word."""
    rows, sizes, before = [], [], set()
    for line in text.split(b"\n"):
        words = line.split()
        if not words:
            continue
        size, n = len(line), len(words)
        distinct = set(words)
        letters = size - n + 1
        rows.append(
            (
                1.0,
                min(n, 50) / 50,
                (size - len(line.translate(None, UPPER))) / letters,
                (size - len(line.translate(None, DIGITS))) / letters,
                min(1.0, 4 * (size - len(line.translate(None, SYMBOLS))) / letters),
                min(1.0, 4 * (size - len(line.translate(None, MARKS))) / letters),
                1 - len(distinct) / n,
                len(distinct & before) / len(distinct),
                min(letters / n, 20) / 20,
                float(max(map(len, words)) > 40),
                float(n < 4),
            )
        )
        sizes.append(size)
        before |= distinct
    return np.array(rows, np.float32).reshape(-1, FEATURES), np.array(sizes, np.float64)


def with_neighbours(features: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the line before and after; zeros at the ends."""
    none = np.zeros((1, features.shape[1]), features.dtype)
    return np.hstack([features, np.vstack([none, features[:-1]]), np.vstack([features[1:], none])])


def marginals(scores: np.ndarray, mask: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward for rows of lines padded to one length.

    ``scores`` holds each line's log odds of being good, ``moves`` the weights of
    a label after another. Returns the probability of good for each line and the
    expected number of each move.
    """
    docs, lines = scores.shape
    emit = np.stack([np.zeros_like(scores), scores], -1)
    emit = np.exp(emit - emit.max(-1, keepdims=True))
    step = np.exp(moves - moves.max())
    ahead = np.empty((lines, docs, 2))
    back = np.ones((lines, docs, 2))
    ahead[0] = emit[:, 0] / emit[:, 0].sum(-1, keepdims=True)
    for i in range(1, lines):
        now = ahead[i - 1] @ step * emit[:, i]
        now /= now.sum(-1, keepdims=True)
        ahead[i] = np.where(mask[:, i, None], now, ahead[i - 1])
    expected = np.zeros((2, 2))
    for i in range(lines - 2, -1, -1):
        onward = emit[:, i + 1] * back[i + 1]
        both = ahead[i][:, :, None] * step * onward[:, None, :]
        both /= both.sum((1, 2), keepdims=True)
        expected += both[mask[:, i + 1]].sum(0)
        now = onward @ step.T
        back[i] = np.where(mask[:, i + 1, None], now / now.sum(-1, keepdims=True), back[i + 1])
    both = ahead * back
    return (both[..., 1] / both.sum(-1)).T, expected


def _padded(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Documents' line features in one array, and which places hold a line."""
    lines = max(map(len, documents))
    out = np.zeros((len(documents), lines, documents[0].shape[1]), np.float32)
    mask = np.zeros((len(documents), lines), bool)
    for i, d in enumerate(documents):
        out[i, : len(d)] = d
        mask[i, : len(d)] = True
    return out, mask


def _groups(lengths: list[int], most: int = 20_000) -> list[list[int]]:
    """Documents with lines, by number of lines, in groups of a bounded padded size."""
    groups: list[list[int]] = []
    for i in sorted((i for i, n in enumerate(lengths) if n), key=lengths.__getitem__):
        if groups and (len(groups[-1]) + 1) * lengths[i] <= most:
            groups[-1].append(i)
        else:
            groups.append([i])
    return groups


@dataclass(frozen=True)
class LineModel:
    """Weights of a line's features and of the moves between labels.

    ``slope`` and ``shift`` turn the log odds of a document's mean into those of
    its label; ``empty`` is the score of a text without words.
    """

    weights: np.ndarray
    moves: np.ndarray
    empty: float
    slope: float = 1.0
    shift: float = 0.0

    def means(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The mean marginal of each document's lines by length; NaN without lines."""
        out = np.full(len(documents), np.nan)
        for group in _groups([len(f) for f, _ in documents]):
            features, mask = _padded([with_neighbours(documents[i][0]) for i in group])
            good, _ = marginals(features @ self.weights, mask, self.moves)
            for row, i in zip(good, group):
                sizes = documents[i][1]
                out[i] = row[: len(sizes)] @ sizes / sizes.sum()
        return out

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The quality of each text, from 0 to 1."""
        means = self.means([line_features(t) for t in texts])
        return np.where(np.isnan(means), self.empty, _logistic(self.slope * _log_odds(means) + self.shift))


def _log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _calibrated(x: np.ndarray, labels: np.ndarray, steps: int = 50, ridge: float = 1.0) -> tuple[float, float]:
    """Slope and shift of a logistic regression of labels on ``x`` (Newton's method)."""
    rows, weights = np.stack([x, np.ones_like(x)], 1), np.array([1.0, 0.0])
    for _ in range(steps):
        p = _logistic(rows @ weights)
        gradient = rows.T @ (labels - p) - ridge * (weights - (1, 0))
        weights = weights + np.linalg.solve(rows.T @ (rows * (p * (1 - p))[:, None]) + ridge * np.eye(2), gradient)
    return float(max(weights[0], 0.01)), float(weights[1])


def fit(
    texts: list[tuple[np.ndarray, np.ndarray, int]], steps: int = 120, rate: float = 0.1, decay: float = 1e-3
) -> LineModel:
    """Fit to documents' line features, line lengths and labels by gradient ascent (Adam)."""
    labels = np.array([label for _, _, label in texts])
    weights, moves = np.zeros(3 * FEATURES), np.zeros((2, 2))
    prior = float(labels.mean()) if len(labels) else 0.5
    groups = []
    for group in _groups([len(f) for f, _, _ in texts], 200_000):
        features, mask = _padded([with_neighbours(texts[i][0]) for i in group])
        features = features.astype(np.float64)
        known = np.where(mask, labels[group][:, None], 0)
        stays = (mask[:, 1:].sum(1) * (labels[group] == 1)).sum(), (mask[:, 1:].sum(1) * (labels[group] == 0)).sum()
        groups.append((features, mask, known, np.diag([stays[1], stays[0]]).astype(float)))
    total = sum(mask.sum() for _, mask, _, _ in groups)
    first = second = np.zeros(weights.size + 4)
    for step in range(1, steps + 1 if total else 1):
        slope, turn = np.zeros_like(weights), np.zeros((2, 2))
        for features, mask, known, seen in groups:
            good, expected = marginals(features @ weights, mask, moves)
            slope += np.where(mask, known - good, 0).ravel() @ features.reshape(-1, weights.size)
            turn += seen - expected
        gradient = np.concatenate([slope, turn.ravel()]) / total - decay * np.concatenate([weights, moves.ravel()])
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        change = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, moves = weights + change[:-4], moves + change[-4:].reshape(2, 2)
    if not total:
        return LineModel(weights, moves, prior)
    means = LineModel(weights, moves, prior).means([(f, sizes) for f, sizes, _ in texts])
    return LineModel(weights, moves, prior, *_calibrated(_log_odds(means), labels))


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> LineModel:
    """Fit to at most ``sample`` documents of ``doc_id, text`` with a ``quality`` in ``labels``.

    The sample is the same for the same labels. Null labels and texts without words teach nothing.
    """
    chosen = (
        labels.where("quality is not null").select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )

    def features(batches):
        for batch in batches:
            own = [line_features(t) for t in text_bytes(batch.column(1))]
            columns = [pa.array([x[i].tobytes() for x in own], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["quality", "features", "sizes"])

    rows = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
        .select(F.col("quality").cast("int"), "text")
        .mapInArrow(features, "quality int, features binary, sizes binary")
        .where("length(features) > 0")
        .collect()
    )
    found = sorted((r.features, r.sizes, r.quality) for r in rows)  # the order of rows must not change the model
    return fit([(np.frombuffer(f, np.float32).reshape(-1, FEATURES), np.frombuffer(n), q) for f, n, q in found])


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """``docs`` with the ``score`` of each ``text`` in place of any such column.

    A null text, or one without words, has the share of good documents that the
    model learned from.
    """
    docs = docs.drop("score")
    at = docs.columns.index("text")

    def score(batches):
        for batch in batches:
            texts = text_bytes(batch.column(at).cast(pa.large_binary()))
            scores = [model.score(texts[a:b]) for a, b in slices(texts)]
            column = pa.array(np.concatenate([np.empty(0), *scores]))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)
