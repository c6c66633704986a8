"""Toxicity by maximum-scoring segments of words.

Each word has a log-odds score: how much more often texts labelled toxic hold it.
Its Dirichlet prior is what its first letters suggest, so rare forms of a
telling stem count too. A linear-time scan finds every passage whose score can't
be raised by taking in or leaving out words. Passages are judged against the best
one that a clean text of the same length holds by chance, an extreme value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import LOWER_CODES, texts, words
from .tables import saved

#: Everything but ASCII letters, digits and bytes of other characters ends a word.
GAP = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
#: Bytes of the stems that give a word its prior, from the shortest, then the whole word.
STEMS = (4, 5, 6, 1 << 30)
TABLE = 1 << 20
#: Weight of a prior, in texts.
PRIOR = 4.0
#: Taken from each word's score, so that ordinary text scores below zero.
DRIFT = 2.0
#: Labelled texts to learn from, at most. This also bounds the list of them that is sent to all executors.
TRAINING_TEXTS = 20_000


@dataclass
class Model:
    """Counts of toxic and other texts by hashed stem, and what turns passages into a probability."""

    toxic: np.ndarray
    other: np.ndarray
    share: float
    scale: float = 1.0
    spread: float = 1.0
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)


def stems(text: np.ndarray) -> np.ndarray:
    """Table places of each word's stems, a row for each word."""
    hashes = words(text, LOWER_CODES, GAP, STEMS)[2]
    return ((hashes + np.arange(len(STEMS), dtype=np.uint64)) % np.uint64(TABLE)).astype(np.int64)


def word_scores(places: np.ndarray, model: Model) -> np.ndarray:
    share = np.full(len(places), model.share)
    for own in places.T:
        toxic = model.toxic[own]
        share = (toxic + PRIOR * share) / (toxic + model.other[own] + PRIOR)
    return np.log(share / (1 - share)) - np.log(model.share / (1 - model.share)) - DRIFT


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score), by the scan of Ruzzo and Tompa.

    Each candidate keeps the sum before it and up to its end. A new one joins
    the last candidate that began lower, if that raises its end. Candidates also
    know the last one that began lower than they did, so the search passes over
    each of them once and the scan takes linear time.
    """
    found: list[tuple[int, int, float, float, int]] = []
    sums = np.concatenate(([0.0], np.cumsum(scores))).tolist()
    for i in np.flatnonzero(scores > 0).tolist():
        start, before, upto, k = i, sums[i], sums[i + 1], len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= upto:
                found.append((start, i + 1, before, upto, k))
                break
            start, _, before, _, lower = found[k]
            del found[k:]
            k = lower
    return [(a, b, high - low) for a, b, low, high, _ in found]


def evidence(segments: list[tuple[int, int, float]], length: int, model: Model) -> tuple[float, float]:
    """How far the best passage, and all passages together, exceed what chance gives in a text of this length."""
    chance = np.log(max(length, 1)) * model.spread
    over = [max(score * model.scale - chance, 0.0) for _, _, score in segments]
    return (min(max(over, default=0.0), 30.0), min(sum(over), 60.0))


def probability(found: np.ndarray, model: Model) -> np.ndarray:
    return 1 / (1 + np.exp(-(found @ np.array(model.weights[1:]) + model.weights[0])))


def decay(scores: np.ndarray, counts: np.ndarray) -> float:
    """The rate at which the chance of a high segment falls in clean text: the positive root of E[exp(rate * score)] = 1."""
    low, high = 1e-3, 8.0
    if not counts[scores > 0].any():
        return 1.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if np.average(np.exp(np.minimum(middle * scores, 50)), weights=counts) < 1 else (low, middle)
    return low


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of a lightly penalised logistic regression, by Newton's method."""
    x = np.concatenate((np.ones((len(x), 1)), x), axis=1)
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 1e-2 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(x.shape[1])
        weights += np.clip(np.linalg.solve(curve, slope), -5, 5)
    return tuple(weights.tolist())


SLICE = 1 << 14
#: Limits and number of the bins that word scores are counted in.
BINS = (-12.0, 12.0, 480)


def count_stems(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """In how many toxic and other texts of (text, toxic) each table place occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, TABLE), np.float32)
        for batch in batches:
            for text, toxic in zip(texts(batch.column("text")), batch.column("toxic").to_pylist(), strict=True):
                counts[toxic, np.unique(stems(text))] += 1
        slices = counts.reshape(-1, SLICE)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(slices)), pa.int32()), pa.array([x.tobytes() for x in slices])], ["slice", "counts"])

    def add(own: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.float32) for x in own["counts"])
        return pd.DataFrame({"slice": own["slice"].iloc[:1], "counts": [total.tobytes()]})

    kind = "slice int, counts binary"
    slices = dict(labelled.repartition(16).mapInArrow(count, kind).groupBy("slice").applyInPandas(add, kind).collect())
    counts = np.zeros((2 * TABLE // SLICE, SLICE), np.float32)
    for i, own in slices.items():
        counts[i] = np.frombuffer(own, np.float32)
    other, toxic = counts.reshape(2, TABLE)
    return toxic, other


def train(labelled: DataFrame) -> Model:
    """Learn from (text, toxic), at most some ten thousand rows; toxic is 0 or 1.

    Word counts of two thirds of the texts are calibrated on the rest, then all are counted.
    Without texts of both labels, every text gets the share of toxic ones.
    """
    part = F.pmod(F.xxhash64("text"), F.lit(3))
    labelled = saved(labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int")).where("toxic in (0, 1)"), "labelled")
    shares = {x["part"]: (x["n"], x["toxic"]) for x in labelled.groupBy((part > 0).alias("part")).agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).collect()}
    total, toxic = (sum(x) for x in zip(*shares.values(), strict=True)) if shares else (0, 0)
    empty = np.zeros(TABLE, np.float32)
    if not all(0 < shares.get(x, (0, 0))[1] < shares[x][0] for x in (True, False) if x in shares) or len(shares) < 2:
        share = min(max(toxic / max(total, 1), 1e-6), 1 - 1e-6)
        return Model(empty, empty, share, weights=(float(np.log(share / (1 - share))), 0.0, 0.0))
    model = Model(*count_stems(labelled.where(part > 0)), shares[True][1] / shares[True][0])
    rest = labelled.where(part == 0).repartition(16)

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BINS[2], np.int64)
        for batch in batches:
            for text in texts(batch.column("text")):
                counts += np.histogram(word_scores(stems(text), model), BINS[2], BINS[:2])[0]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BINS[2])), pa.array(counts)], ["bin", "n"])

    counted = dict(rest.where("toxic = 0").mapInArrow(bins, "bin long, n long").groupBy("bin").agg(F.sum("n")).collect())
    edges = np.linspace(*BINS[:2], BINS[2] + 1)
    model.scale = decay((edges[1:] + edges[:-1]) / 2, np.array([counted.get(i, 0) for i in range(BINS[2])]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [evidence(*passages(text, model), model) for text in texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *(pa.array([x[i] for x in found], pa.float64()) for i in (0, 1))], ["toxic", "best", "all"])

    found = np.array([tuple(x) for x in rest.mapInArrow(judge, "toxic int, best double, all double").collect()])
    found = found[np.lexsort(found.T)]
    model.weights = logistic(found[:, 1:], found[:, 0])
    # Calibrated on texts it had not seen, the model now takes in their words too.
    model.toxic, model.other = count_stems(labelled)
    return model


def passages(text: np.ndarray, model: Model) -> tuple[list[tuple[int, int, float]], int]:
    """The maximal segments of a text and its number of words."""
    scores = word_scores(stems(text), model)
    return maximal_segments(scores), len(scores)


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text: a row for each row of the input with its id, ``score`` (0 to 1) and ``passages``.

    Passages are the significant toxic segments as (start, stop, score), counted
    in words (runs of letters and digits). A null, empty or wordless text has
    none and gets the score of a text without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found, kept = [], []
            for text in texts(batch.column("text")):
                segments, length = passages(text, model)
                found.append(evidence(segments, length, model))
                chance = np.log(max(length, 1)) * model.spread
                kept.append([{"start": a, "stop": b, "score": x} for a, b, x in segments if x * model.scale > chance])
            scores = probability(np.array(found).reshape(-1, 2), model)
            spans = pa.array(kept, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())])))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64()), spans], ["id", "score", "passages"])

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    scored = own.mapInArrow(score, f"id {kind}, score double, passages array<struct<start:int,stop:int,score:double>>")
    return scored.withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: Model, limit: float, text_col: str = "text") -> DataFrame:
    """The rows whose text scores below ``limit``, as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [evidence(*passages(text, shared.value), shared.value) for text in texts(batch.column(place))]
            yield batch.filter(pa.array(probability(np.array(found).reshape(-1, 2), shared.value) < limit))

    return docs.mapInArrow(keep, docs.schema)


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> DataFrame:
    """Texts and labels (text, toxic) of at most ``limit`` labelled documents, chosen by a hash of their id."""
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
