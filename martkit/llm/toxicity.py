"""Score texts for toxicity by non-negative positive-unlabelled learning.

A linear classifier over word presence is trained from texts confirmed as toxic and from
unlabelled ones. The risk on clean texts is what the unlabelled risk leaves after the toxic
share (the class prior) is taken off; where it would fall below zero, training has begun to fit
the sample and steps back. Last, its scale and offset are set so that scores are probabilities on
texts with labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.shingles import LETTERS, distinct, text_slices, word_hashes
from martkit.llm.storage import stored, table

# The training sample goes to the driver: at most so many texts of either kind.
SAMPLE = 5_000
FEATURES = 2_000
# A word must differ between toxic and unlabelled texts by so many standard errors.
LEAST_CONTRAST = 4.0
STEPS, RATE, SHRINK = 600, 0.1, 1e-4


class Model(NamedTuple):
    """Sorted word hashes, their weights, and the weight of every text."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = []
        for _, data, edges in text_slices(batch.column("text")):
            words, at, _ = word_hashes(data, edges, LETTERS)
            sets += [distinct(words[a:b]).tobytes() for a, b in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(sets, pa.binary())], ["toxic", "words"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _calibrated(toxic: np.ndarray, clean: np.ndarray, prior: float) -> tuple[float, float]:
    """Scale and offset that turn values into log odds, by Newton's method with a small ridge."""
    values = np.column_stack((np.concatenate((toxic, clean)), np.ones(len(toxic) + len(clean))))
    labels = np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    share = np.where(labels == 1, prior / len(toxic), (1 - prior) / len(clean))
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(values @ line)
        slope = values.T @ (share * (p - labels)) + 1e-4 * (line - [1, 0])
        bend = (values * (share * p * (1 - p))[:, None]).T @ values + 1e-4 * np.eye(2)
        line = line - np.clip(np.linalg.solve(bend, slope), -1, 1)
    return (float(line[0]), float(line[1])) if line[0] > 0 else (1.0, 0.0)


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, clean: list[np.ndarray] = ()) -> Model:
    """Train on the distinct word hashes of toxic and of unlabelled texts; texts labelled as clean
    serve only to set the scale of the result."""
    if not toxic or not unlabelled or not 0 < prior < 1:
        return Model(np.empty(0, np.uint64), np.empty(0), -50.0)
    n, m = len(toxic), len(unlabelled)
    words, counts = np.unique(np.concatenate(toxic), return_counts=True)
    other, other_counts = np.unique(np.concatenate(unlabelled), return_counts=True)
    place = np.minimum(np.searchsorted(other, words), max(len(other) - 1, 0))
    seen = np.where(other[place] == words, other_counts[place], 0) if len(other) else np.zeros(len(words))
    both = (counts + seen + 1) / (n + m + 2)
    contrast = np.abs(counts / n - seen / m) / np.sqrt(both * (1 - both) * (1 / n + 1 / m) + 1e-12)
    chosen = np.argsort(-contrast, kind="stable")[:FEATURES]
    words = np.sort(words[chosen[contrast[chosen] >= LEAST_CONTRAST]])

    def matrix(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.flatnonzero(np.isin(words, t)) for t in texts]
        return np.repeat(np.arange(len(texts)), [len(f) for f in found]), np.concatenate(found).astype(np.int64)

    samples = [matrix(toxic), matrix(unlabelled)]
    weights = np.zeros(len(words) + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        values = [np.bincount(r, weights[c], k) + weights[-1] for (r, c), k in zip(samples, (n, m))]
        on_toxic, on_all = (_sigmoid(v) for v in values)
        clean_risk = np.logaddexp(0, values[1]).mean() - prior * np.logaddexp(0, values[0]).mean()
        # Slopes of the risk by text: of calling toxic texts clean, and clean texts toxic.
        slopes = (prior * (on_toxic - 1) / n, np.zeros(m)) if clean_risk >= 0 else (np.zeros(n), np.zeros(m))
        sign = 1 if clean_risk >= 0 else -1
        slopes = (slopes[0] - sign * prior * on_toxic / n, slopes[1] + sign * on_all / m)
        slope = np.append(
            sum(np.bincount(c, s[r], len(words)) for (r, c), s in zip(samples, slopes)), sum(s.sum() for s in slopes)
        )
        slope[:-1] += SHRINK * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    scale, offset = 1.0, 0.0
    if len(clean):
        rows, columns = matrix(clean)
        values = np.bincount(rows, weights[columns], len(clean)) + weights[-1]
        rows, columns = samples[0]
        scale, offset = _calibrated(np.bincount(rows, weights[columns], n) + weights[-1], values, prior)
    return Model(words, scale * weights[:-1], scale * float(weights[-1]) + offset)


def scores(model: Model, texts: pa.Array) -> np.ndarray:
    """The probability that each text is toxic."""
    out = np.full(len(texts), model.bias)
    if len(model.words):
        for row, data, edges in text_slices(texts):
            hashes, at, _ = word_hashes(data, edges, LETTERS)
            place = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
            hit = np.flatnonzero(model.words[place] == hashes)
            text = np.searchsorted(at, hit, "right") - 1
            found = np.unique(text * len(model.words) + place[hit])
            out[row : row + len(edges) - 1] += np.bincount(
                found // len(model.words), model.weights[found % len(model.words)], len(edges) - 1
            )
    return _sigmoid(out)


def held_out():
    """Whether a document's labels are kept for measuring: a fifth, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the classifier to at most 5,000 toxic, 5,000 clean and 5,000 unlabelled texts, none held out.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or NULL). The class prior is the toxic share of
    the labelled documents. Without toxic examples, nothing is toxic."""
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    order = F.xxhash64(F.lit("toxicity-sample"), "doc_id")
    labelled = [known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(SAMPLE) for k in (1, 0)]
    others = docs.where(~held_out() & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    others = others.orderBy(order, "doc_id").limit(SAMPLE).select("doc_id", F.lit(-1).alias("toxic"))
    chosen = stored(labelled[0].unionByName(labelled[1]).unionByName(others.withColumn("toxic", F.col("toxic").cast(known.schema["toxic"].dataType))), "toxicity-sample")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int"), "text")
    rows = texts.mapInArrow(_word_sets, "toxic int, words binary").distinct().collect()
    sets = sorted((r["toxic"], bytes(r["words"])) for r in rows)
    by_kind = [[np.frombuffer(w, np.uint64) for toxic, w in sets if toxic == kind] for kind in (1, -1, 0)]
    return fit(by_kind[0], by_kind[1], share, by_kind[2])


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Return ``docs`` with ``toxicity`` (0 to 1), replacing a column of that name. NULL and empty
    texts score as texts without telling words."""

    @F.arrow_udf("double")
    def toxicity(text: pa.Array) -> pa.Array:
        return pa.array(scores(model, text))

    return docs.withColumn("toxicity", toxicity("text"))


def toxic_documents(spark, folder: str) -> DataFrame:
    """Toxicity of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = score_documents(docs, train(docs, table(spark, folder, "labels")))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
