"""Quality classifier learned from good texts and unlabelled ones.

Only texts known to be good are trusted. The loss of the bad ones is what the
unlabelled texts lose as bad ones, less the part that good texts among them
account for at the given class prior; that estimate is kept from going below
zero (non-negative positive-unlabelled learning). The model is a logistic
regression on how a text is written, not on what it says.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.small import bounded_sample
from marketframe.llm.words import hashes, short_batches, slices, text_of, words_of

TRAIN_ROWS = 20_000
STEPS, RATE, SHRINK = 600, 0.05, 1e-4

# Byte classes: lower case, upper case, digits, beyond ASCII, blanks but line ends, and each other ASCII byte by itself.
_CLASS = np.zeros(256, np.int64)
_CLASS[65:91], _CLASS[48:58], _CLASS[128:], _CLASS[[9, 11, 12, 13, 32]] = 1, 2, 3, 4
_alone = [b for b in range(128) if not (chr(b).isalnum() or b in (9, 11, 12, 13, 32))]
_CLASS[_alone] = 5 + np.arange(len(_alone))
_CLASSES = 5 + len(_alone)


def features(column: pa.Array) -> np.ndarray:
    """One row per text: shares of byte classes, word lengths, and how often words repeat or are all upper case."""
    text = text_of(column)
    words = words_of(text)
    rows = len(column)
    row = np.repeat(np.arange(rows), np.diff(text.offsets))
    seen = np.bincount(row * _CLASSES + _CLASS[text.data], minlength=rows * _CLASSES).reshape(rows, _CLASSES)
    count = np.maximum(words.counts(), 1)
    owner = np.repeat(np.arange(rows), words.counts())
    key = hashes(text.running(), words.start, words.end)
    order = np.lexsort((key, owner))
    new = np.ones(len(key), bool)
    new[1:] = (key[order][1:] != key[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    distinct = np.bincount(owner[order][new], minlength=rows)
    upper = np.concatenate([[0], np.cumsum(_CLASS[text.data] == 1)])
    shouted = (upper[words.end] - upper[words.start]) * 2 > words.end - words.start
    more = [np.log1p(words.counts()), np.diff(text.offsets) / count / 10, distinct / count,
            np.bincount(owner, shouted, minlength=rows) / count]
    return np.column_stack([np.log1p(20 * seen / count[:, None]), *more])


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that a text is good."""
        z = np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk by gradient steps with momentum on both moments."""
    both = np.vstack([good, unlabelled])
    model = QualityModel(both.mean(axis=0), both.std(axis=0) + 1e-3, np.zeros(both.shape[1]), 0.0)
    scaled = [np.column_stack([np.clip((x - model.mean) / model.scale, -8, 8), np.ones(len(x))]) for x in (good, unlabelled)]
    at = np.zeros(both.shape[1] + 1)
    first, second = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, STEPS + 1):
        p, u = (1 / (1 + np.exp(-np.clip(x @ at, -40, 40))) for x in scaled)
        bad_risk = -np.log(1 - u + 1e-12).mean() + prior * np.log(1 - p + 1e-12).mean()
        bad = scaled[1].T @ u / len(u) - prior * (scaled[0].T @ p) / len(p)
        slope = prior * (scaled[0].T @ (p - 1)) / len(p) + bad if bad_risk >= 0 else -bad
        slope[:-1] += SHRINK * at[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        at = at - RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    model.weights, model.bias = at[:-1], float(at[-1])
    return model


def train(docs: DataFrame, text_col: str = "text", label_col: str = "quality", id_col: str = "doc_id",
          prior: float | None = None, train_rows: int = TRAIN_ROWS) -> QualityModel:
    """Fit the model on about ``train_rows`` documents.

    Rows with label 1 are the trusted good ones, all rows serve as unlabelled
    text. Without ``prior`` the share of good texts is estimated from the
    labelled rows. With no good text at all every text scores the prior.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([x.tobytes() for x in features(batch.column("text"))], pa.binary())], ["label", "x"])

    rows = bounded_sample(docs, id_col, train_rows).select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    rows = rows.mapInArrow(describe, "label int, x binary").toArrow()
    label = rows["label"].to_pandas()
    if prior is None:
        prior = float(((label == 1).sum() + 1) / (label.notna().sum() + 2))
    good = (label == 1).to_numpy()
    if not good.any():
        wide = features(pa.array([""])).shape[1]
        return QualityModel(np.zeros(wide), np.ones(wide), np.zeros(wide), float(np.log(prior / (1 - prior))))
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float64).reshape(len(rows), -1)
    return fit(x[good], x, prior)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """Add the probability that the text is good to every row; null texts count as empty and are scored too.

    A column that is named like the new one is replaced; all others pass through.
    """
    short_batches(docs.sparkSession)
    others = [c for c in docs.columns if c != score_col]
    schema = docs.select(others).schema.add(score_col, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(features(batch.column(text_col))))], schema.names)

    return docs.select(others).mapInArrow(run, schema)
