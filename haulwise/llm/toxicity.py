"""A toxicity classifier that doesn't react to who is mentioned.

A linear model scores the words of a text and the beginnings of its words.
Models of this kind learn that the names of often attacked groups are toxic
themselves. Here every labelled text that names a group is paired with a copy
that names another group of the same kind, and training penalises the
difference between both scores, so neutral mentions stop raising the score.

The model is fitted on the driver from a bounded sample of labelled rows, of
which only hashed features travel; all texts are scored where they are read.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.llm.shingles import letter_values, mix, span_hashes, text_slices, word_spans

# Names of groups, by kind; a term is only swapped with another one of its kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("african", "european", "american", "chinese", "indian", "mexican", "turkish", "polish"),
    ("deaf", "blind", "disabled"),
    ("old", "young", "elderly"),
    ("immigrants", "refugees", "foreigners", "natives"),
)
FEATURES = 1 << 20
# Standard errors between the shares of toxic and other rows from which on a feature is used.
CERTAINTY = 5.0
# Words are runs of letters and digits; any other ASCII character ends them.
_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
PREFIX_BYTES = (5, 7)
# Labelled rows that the model is fitted on at most; they are chosen by a hash of their id.
TRAINING_ROWS = 12_000


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct feature numbers of each text: its words and their first bytes, hashed."""
    for _, _, data, offsets in text_slices(texts):
        starts, ends, first = word_spans(data, offsets, _GAP)
        letters = letter_values(data)
        cut = [span_hashes(letters, starts, np.minimum(ends, starts + n)) + np.uint64(n) for n in PREFIX_BYTES]
        hashed = np.stack([span_hashes(letters, starts, ends), *cut], axis=1)
        numbers = (mix(hashed) % np.uint64(FEATURES)).astype(np.int32)
        for row in range(len(offsets) - 1):
            yield np.unique(numbers[first[row]:first[row + 1]])


def swapped(text: str) -> str | None:
    """The text with each identity term replaced by the next one of its kind; None if it names no group."""
    following = {a: kind[(k + 1) % len(kind)] for kind in IDENTITY_TERMS for k, a in enumerate(kind)}
    pattern = r"\b(" + "|".join(following) + r")\b"
    changed, count = re.subn(pattern, lambda m: following[m[0].lower()], text, flags=re.IGNORECASE)
    return changed if count else None


def telling(rows: list[np.ndarray], labels: np.ndarray, least: float = CERTAINTY) -> np.ndarray:
    """True for features whose share of toxic rows differs from that of other rows by `least` standard errors."""
    toxic, clean = max(1, labels.sum()), max(1, len(labels) - labels.sum())
    sizes = [len(r) for r in rows]
    seen = np.concatenate(rows) if rows else np.zeros(0, np.int32)
    with_toxic = np.bincount(seen, np.repeat(labels, sizes), FEATURES)
    with_clean = np.bincount(seen, minlength=FEATURES) - with_toxic
    share = (with_toxic + with_clean + 1) / (toxic + clean + 2)
    error = np.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    return (np.abs(with_toxic / toxic - with_clean / clean) > least * error) & (with_toxic + with_clean >= 3)


def fit(rows: list[np.ndarray], twins: list[np.ndarray | None], labels: np.ndarray, penalty: float = 1.0,
        decay: float = 1e-4, steps: int = 400, rate: float = 0.1) -> Model:
    """Logistic regression on telling features; `twins` holds the features of the swapped text where there is one.

    The loss adds `penalty` times the squared difference between the scores of a text and of its twin.
    """
    known = telling(rows, labels)
    places = np.cumsum(known) - 1
    weights, bias = np.zeros(int(known.sum())), np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))

    def table(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        own = [places[s[known[s]]] for s in sets]
        return (np.repeat(np.arange(len(own)), [len(s) for s in own]),
                np.concatenate([*own, np.zeros(0, int)]).astype(int))

    def total(at: tuple[np.ndarray, np.ndarray], values: np.ndarray, count: int) -> np.ndarray:
        return np.bincount(at[0], values[at[1]], count)

    paired = [i for i, twin in enumerate(twins) if twin is not None]
    texts, here, there = table(rows), table([rows[i] for i in paired]), table([twins[i] for i in paired])
    mean, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):  # Adam on all rows at once: only telling features are left
        error = (1 / (1 + np.exp(-total(texts, weights, len(rows)) - bias)) - labels) / max(1, len(rows))
        slope = np.bincount(texts[1], error[texts[0]], len(weights)) + decay * weights
        if paired:
            gap = penalty * (total(here, weights, len(paired)) - total(there, weights, len(paired))) / len(paired)
            slope += np.bincount(here[1], gap[here[0]], len(weights)) - np.bincount(there[1], gap[there[0]], len(weights))
        slope = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    full = np.zeros(FEATURES, np.float32)
    full[known] = weights
    return Model(full, float(bias))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, at_most: int = TRAINING_ROWS) -> Model:
    """Fit a model on at most `at_most` labelled documents (doc_id, toxic), none of them held out.

    Rows without a label or a doc_id are left out. Without any labelled
    document the model gives every text the score 0.5.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(at_most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            twins = [swapped(t or "") for t in batch.column(2).to_pylist()]
            own = [f.tobytes() for f in features(batch.column(2))]
            other = [None if t is None else f.tobytes()
                     for t, f in zip(twins, features(pa.array([t or "" for t in twins], pa.string())), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(own, pa.binary()),
                                              pa.array(other, pa.binary())], names=["doc_id", "toxic", "own", "twin"])

    found = texts.mapInArrow(run, "doc_id long, toxic int, own binary, twin binary").toArrow().sort_by("doc_id")
    rows = [np.frombuffer(x, np.int32) for x in found["own"].to_pylist()]
    twins = [None if x is None else np.frombuffer(x, np.int32) for x in found["twin"].to_pylist()]
    return fit(rows, twins, np.array(found["toxic"].to_pylist(), float))


def _scorer(model: Model) -> Callable[[pa.Array], np.ndarray]:
    """A function from texts to scores that travels with only the weights in use."""
    used, bias = np.flatnonzero(model.weights), model.bias
    values = model.weights[used]

    def score(texts: pa.Array) -> np.ndarray:
        weights = np.zeros(FEATURES, np.float32)
        weights[used] = values
        totals = np.array([weights[f].sum(dtype=float) for f in features(texts)], float) + bias
        return 1 / (1 + np.exp(-np.clip(totals, -500, 500)))

    return score


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """One row per input row: doc_id, held_out, score (0 to 1), predicted (1 from a score of 0.5 on).

    A null text counts as empty and gets the score of a text without words.
    """
    score = _scorer(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(batch.column(1)))],
                                             names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of `docs` that score below 0.5, with all their columns."""
    score, at = _scorer(model), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score(batch.column(at)) < 0.5))

    return docs.mapInArrow(run, docs.schema)


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labelled documents that aren't held out and score all documents."""
    return score_documents(docs, train(docs, labels))
