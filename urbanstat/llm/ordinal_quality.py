"""Ordinal quality classifier: a cumulative-link model on hashed words.

Ratings are ordered grades 0, 1, ... One weight for each hashed feature gives a document a score, and
ordered thresholds cut the scores into grades: P(grade > k) = sigmoid(score - threshold k). All
thresholds share the weights. The expected grade and the probability of the top grade select
documents.

The model is fitted on a sample of rated documents whose greatest size is a parameter, so the
fit takes the same memory on the driver at any scale. Every document is scored whole.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanstat.operators.joins import join_small

FEATURES = 1 << 18
# Squared gradients that a feature starts with. The weight of one that only a few documents have stays small.
DAMPING = 1e-2
EPOCHS = 40
BATCH = 256
RATE = 0.1
REMEMBERED = 200_000


class WordFeatures(dict):
    """Feature numbers of a word: what it says, and which signs it ends with."""

    def __missing__(self, word: str) -> tuple[int, int]:
        if len(self) >= REMEMBERED:
            self.clear()
        core = word.rstrip("!?.,;:$%&*#|@~^=+-_/\\<>()[]{}\"'").lower()
        ending = word[len(core) :]
        found = crc32(core.encode("utf-8")) % FEATURES, crc32(f" {ending}".encode()) % FEATURES
        self[word] = found
        return found


def features(text: str | None, known: WordFeatures) -> np.ndarray:
    """Distinct features of a text: its words, their endings, and how much of it is repetition."""
    words = (text or "").split()
    distinct = set(words)
    found = set(chain.from_iterable(map(known.__getitem__, distinct)))
    # One of eight steps for the share of repeated words, which grows with a text's length.
    expected = len(words) ** 0.85
    found.add(crc32(b"  %d" % min(7, int(4 * len(distinct) / max(1.0, expected)))) % FEATURES)
    return np.fromiter(found, np.int64, len(found))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (rows) and threshold k (columns)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -60, 60)))


def fit(rows: list[np.ndarray], grades: np.ndarray, levels: int) -> OrdinalModel:
    """Fit weights and ordered thresholds by stochastic gradient steps on the likelihood of P(grade > k)."""
    model = OrdinalModel(np.zeros(FEATURES), np.linspace(-1.0, 1.0, levels - 1))
    squares, threshold_squares = np.full(FEATURES, DAMPING), np.full(levels - 1, 1e-6)
    above = grades[:, None] > np.arange(levels - 1)[None, :]
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), BATCH):
            batch = order[at : at + BATCH]
            flat, owner = np.concatenate([rows[i] for i in batch]), np.repeat(np.arange(len(batch)), [len(rows[i]) for i in batch])
            score = np.bincount(owner, model.weights[flat], len(batch))
            error = above[batch] - model.tails(score)
            touched, place = np.unique(flat, return_inverse=True)
            step = np.bincount(place, error.sum(1)[owner], len(touched)) / len(batch)
            squares[touched] += step**2
            model.weights[touched] += RATE * step / np.sqrt(squares[touched])
            step = -error.mean(0)
            threshold_squares += step**2
            model.thresholds = np.sort(model.thresholds + RATE * step / np.sqrt(threshold_squares))
    return model


def train_on_ratings(docs: DataFrame, ratings: DataFrame, levels: int, sample: int = 20_000) -> OrdinalModel:
    """Fit a model on up to ``sample`` rated documents, chosen by a hash of ``doc_id``.

    ``docs`` has ``doc_id, text``, ``ratings`` has ``doc_id, grade``.

    Rows with a null grade are left out. Without any rated row, all documents get equal scores.
    """
    chosen = ratings.where("grade is not null").select("doc_id", "grade").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordFeatures()
        for batch in batches:
            found = [features(t, known).astype("<i4").tobytes() for t in batch["text"]]
            yield pd.DataFrame({"grade": batch["grade"], "features": found})

    rated = join_small(docs.select("doc_id", "text"), chosen, "doc_id")
    rows = rated.select("text", F.col("grade").cast("int")).mapInPandas(run, "grade int, features binary").toPandas()
    if rows.empty:
        return OrdinalModel(np.zeros(FEATURES), np.linspace(-1.0, 1.0, levels - 1))
    return fit([np.frombuffer(x, "<i4").astype(np.int64) for x in rows["features"]], rows["grade"].to_numpy(), levels)


def score_documents(docs: DataFrame, model: OrdinalModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``<key>, expected_grade, top_probability`` for each document; a null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, model = WordFeatures(), sent.value
        for batch in batches:
            scores = np.array([model.weights[features(t, known)].sum() for t in batch["text"]], float)
            tails = model.tails(scores)
            yield pd.DataFrame({key: batch[key], "expected_grade": tails.sum(1), "top_probability": tails[:, -1]})

    return docs.select(F.col(key).cast("long").alias(key), F.col(text).alias("text")).mapInPandas(
        run, f"`{key}` long, expected_grade double, top_probability double"
    )
