"""Quality classifier with learned subword embeddings.

A text's features are its words' character n-grams, whole words and word pairs,
hashed into a fixed table of learned vectors.  The vectors of a text are
averaged and a softmax over the average gives the probability of each label.
Training is plain stochastic gradient descent in numpy on a bounded sample.

Average and softmax layer are linear up to the last step, so for scoring each
vector shrinks to one number, its share of the difference between the two
labels' outputs, and a text's score is the mean of those numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sampling import lowest_hashes
from .shingles import mixed, slices, text_bytes, word_hashes
from ..session import small_batches

BUCKETS_LOG2 = 17
DIM = 8
GRAMS = (3, 5)
SAMPLE = 6_000
EPOCHS = 8
RATE = 2.0


Found = tuple[np.ndarray, np.ndarray, np.ndarray]


def features(texts: pa.Array) -> Iterator[Found]:
    """Feature buckets of a run of texts, as (buckets, first, end) by text.

    Character n-grams run over the bytes, so they see case, signs and word
    ends.  A pair of equal words is one feature, whatever the word, which is
    how repeated words look alike in any language.
    """
    data, ends = text_bytes(texts)
    signs = data.astype(np.uint32)
    total = np.zeros(len(signs), np.uint32)
    for j in range(max(GRAMS)):
        total = total[: len(signs) - j] * np.uint32(16777619) + signs[j:] + np.uint32(1)
        if j + 1 in GRAMS:
            yield (total * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS_LOG2), ends[:-1], np.maximum(ends[1:] - j, ends[:-1])
    words, bounds = word_hashes(texts)
    shift = np.uint64(64 - BUCKETS_LOG2)
    yield words >> shift, bounds[:-1], bounds[1:]
    pairs = np.where(words[1:] == words[:-1], np.uint64(0), words[1:] * np.uint64(3) + words[:-1])
    yield mixed(pairs, 9) >> shift, bounds[:-1], np.maximum(bounds[1:] - 1, bounds[:-1])


def train(samples: list[tuple[np.ndarray, np.ndarray]], labels: list[int], seed: int = 0) -> tuple[np.ndarray, float]:
    """Learn the vectors and the softmax layer from (buckets, shares) samples.

    Returns each bucket's share in the difference of the labels' outputs, and
    the difference of their biases.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIM, 1 / DIM, (1 << BUCKETS_LOG2, DIM))
    layer, bias = np.zeros((DIM, 2)), np.zeros(2)
    steps, done = max(EPOCHS * len(samples), 1), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(samples)):
            rate = RATE * (1 - done / steps)
            done += 1
            buckets, shares = samples[i]
            average = shares @ vectors[buckets]
            out = average @ layer + bias
            out = np.exp(out - out.max())
            error = -out / out.sum()
            error[labels[i]] += 1
            vectors[buckets] += (rate * shares)[:, None] * (layer @ error)
            layer += rate * np.outer(average, error)
            bias += 0.1 * rate * error
    return (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def fitted(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Train on at most ``sample`` labelled documents, drawn by a hash of their id.

    ``labels`` has ``doc_id`` and ``label``, 0 or 1; other labels and nulls are
    left out.  Many tasks count features, one trains on the drawn documents'
    counts; the model has a fixed size.
    Without any labelled document every score is 0.5.
    """
    drawn = labels.where("label in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    drawn = lowest_hashes(drawn, F.col("doc_id"), 2 * sample).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(0)):
                parts = list(features(texts))
                rows = []
                for i in range(len(texts)):
                    own = np.concatenate([b[first[i] : end[i]].astype(np.int32) for b, first, end in parts])
                    found, times = np.unique(own, return_counts=True)
                    rows.append((found, (times / max(len(own), 1)).astype(np.float32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.list_(pa.int32())), pa.array([r[1] for r in rows], pa.list_(pa.float32())),
                     batch.column(1).slice(at, len(texts)), batch.column(2).slice(at, len(texts))],
                    ["buckets", "shares", "label", "place"],
                )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(r[3].as_py(), r[0].values.to_numpy(), r[1].values.to_numpy(), r[2].as_py()) for b in batches for r in zip(*b.columns)]
        rows.sort(key=lambda r: r[0])
        if not rows:
            return
        weights, bias = train([(b, s) for _, b, s, _ in rows], [r[3] for r in rows])
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "bias": [bias]})

    counted = docs.select("doc_id", "text").join(drawn, "doc_id").select("text", "label", F.xxhash64("doc_id", "text").alias("place")).mapInArrow(
        count, "buckets array<int>, shares array<float>, label int, place long"
    )
    with small_batches(docs.sparkSession):
        model = counted.repartition(1).mapInArrow(learn, "weights binary, bias double").first()
    if model is None:
        return np.zeros(1 << BUCKETS_LOG2, np.float32), 0.0
    return np.frombuffer(model["weights"], np.float32), model["bias"]


def _scores(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """The probability of label 1 for each text."""
    out = []
    for _, some in slices(texts, 1 << 20):
        total, n = np.zeros(len(some)), np.zeros(len(some))
        for buckets, first, end in features(some):
            upto = np.append(0, np.cumsum(weights[buckets], dtype=np.float64))
            full = end > first
            total[full] += upto[end[full]] - upto[first[full]]
            n += end - first
        out.append(1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1) + bias, -50, 50))))
    return np.concatenate(out) if out else np.zeros(0)


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every row.

    Only the text decides a score.  Null and empty texts have no features and
    get the score of the labels' bias alone.  Rows that repeat are scored each.
    """
    weights, bias = fitted(docs, labels, sample)
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(batch.column(1), model.value, bias))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, docs.select("doc_id").schema.add("score", "double"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, all columns unchanged.

    Each row is judged by its own text, whatever its ``doc_id``.
    """
    weights, bias = fitted(docs, labels, sample)
    model = docs.sparkSession.sparkContext.broadcast(weights)
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = pa.array(_scores(batch.column(text), model.value, bias) >= least)
            for at, texts in slices(batch.column(text)):
                yield batch.slice(at, len(texts)).filter(good.slice(at, len(texts)))

    return docs.mapInArrow(keep, docs.schema)
