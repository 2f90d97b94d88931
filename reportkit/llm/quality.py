"""Score the quality of texts with a classifier of learned subword embeddings.

Words, pairs of neighbouring words and runs of three bytes are hashed to rows of
an embedding matrix.  A document is the average of all its rows; a softmax layer
turns that into the chance that it is of good quality.  Both are learned by
stochastic gradient descent on a bounded sample of labelled documents.  A pair
of words is hashed by the difference of its words, so that a repeated word is one
feature whatever the word.

The sample is dealt to a few tasks.  In each pass a task learns from its share,
one document at a time, and then one task averages the tasks' models; only that average
reaches the driver, whatever the length of the texts.

Since the output is linear in the average, a trained model folds into one weight
per row, which tasks look up while they read whole texts.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.stored import release_unused, stored
from reportkit.llm.words import Words, mix, read_words
from reportkit.session import read_table

ROWS = 1 << 16
WIDTH = 8
TRAINING_DOCUMENTS = 6000
LEARNERS = 8
EPOCHS = 6
LEARNING_RATE = 1.2
CUT_OFF = 0.3
HOLD_OUT = 5              # one in so many documents is never learned from


def _features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows of all words, neighbouring words and byte runs, one per start."""
    hashes = words.hashes()
    data = words.data.astype(np.uint32)
    runs = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    spread = runs * np.uint32(0x9E3779B1)
    return ((hashes % np.uint64(ROWS)).astype(np.int32),
            (mix(hashes[1:] - hashes[:-1] + np.uint64(1)) % np.uint64(ROWS)).astype(np.int32),
            ((spread ^ spread >> np.uint32(15)) % np.uint32(ROWS)).astype(np.int32))


def _spans(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Where each text's features of each kind begin and end."""
    begin, end = words.first[:-1], words.first[1:]
    low, high = words.offsets[:-1], words.offsets[1:]
    return [(begin, end), (begin, np.maximum(end - 1, begin)), (low, np.maximum(high - 2, low))]


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The embedding rows of each text, and the share of its features that each row has."""
    for batch in batches:
        at = 0
        for words in read_words(batch["text"]):
            kinds, spans = _features(words), _spans(words)
            for t in range(len(words.first) - 1):
                own = np.concatenate([f[b[t]:e[t]] for f, (b, e) in zip(kinds, spans)])
                rows, counts = np.unique(own, return_counts=True)
                if len(rows):
                    yield pa.record_batch([batch["doc_id"][at:at + 1], batch["quality"][at:at + 1],
                                           pa.array([rows], pa.list_(pa.int32())),
                                           pa.array([(counts / counts.sum()).astype(np.float32)], pa.list_(pa.float32()))],
                                          ["doc_id", "quality", "rows", "shares"])
                at += 1


@dataclass
class Model:
    """Embeddings, softmax layer and bias, each with the squared gradients it has seen."""

    embedding: np.ndarray
    seen: np.ndarray
    output: np.ndarray
    seen_output: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls) -> Model:
        random = np.random.default_rng(11)
        return cls((random.uniform(-1, 1, (ROWS, WIDTH)) / WIDTH).astype(np.float32), np.full(ROWS, 1e-6, np.float32),
                   np.zeros((2, WIDTH)), np.full((2, WIDTH), 1e-6), np.zeros(2))

    def learn(self, label: int, rows: np.ndarray, share: np.ndarray, rate: float) -> None:
        """One step of gradient descent on one document."""
        hidden = share @ self.embedding[rows]
        scores = self.output @ hidden + self.bias
        error = np.exp(scores - scores.max())
        error /= error.sum()
        error[label] -= 1
        back = error @ self.output
        gradient = np.outer(error, hidden)
        self.seen_output += gradient ** 2
        self.output -= rate * gradient / np.sqrt(self.seen_output)
        self.bias -= 0.1 * rate * error
        self.seen[rows] += share ** 2 * (back @ back)
        self.embedding[rows] -= (rate * share / np.sqrt(self.seen[rows]))[:, None] * back

    def weights(self) -> np.ndarray:
        """A weight per embedding row, and the bias last."""
        return np.append(self.embedding @ (self.output[1] - self.output[0]), self.bias[1] - self.bias[0])


def _learn(model: Broadcast[Model], rate: float):
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = deepcopy(model.value), 0
        for batch in batches:
            seen += batch.num_rows
            for i, label in enumerate(batch["quality"].to_pylist()):
                own.learn(label, batch["rows"][i].values.to_numpy(), batch["shares"][i].values.to_numpy(), rate)
        if seen:
            yield pa.record_batch([[pickle.dumps(own)]], ["model"])
    return learn


def _average(before: Model, models: list[Model]) -> Model:
    """The mean of several models; an embedding row counts only where it was learned."""
    changed = [m.seen != before.seen for m in models]
    times = np.maximum(sum(c.astype(np.float32) for c in changed), 1)
    return Model(before.embedding + sum((m.embedding - before.embedding) for m in models) / times[:, None],
                 before.seen + sum(m.seen - before.seen for m in models) / times,
                 *(np.mean([getattr(m, f) for m in models], axis=0) for f in ("output", "seen_output", "bias")))


def _join_models(before: Broadcast[Model]):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = [pickle.loads(m) for batch in batches for m in batch["model"].to_pylist()]
        if models:
            yield pa.record_batch([[pickle.dumps(_average(before.value, models))]], ["model"])
    return join


def train(examples: DataFrame) -> np.ndarray:
    """Learn from ``doc_id``, ``quality`` and embedding ``rows`` with their ``shares`` of the text.

    Returns a weight per embedding row, and the bias last.
    """
    model = Model.new()
    for epoch in range(EPOCHS):
        # Tasks read their share in another order each time, without holding it.
        order = F.xxhash64("doc_id", F.lit(epoch))
        dealt = (examples.withColumn("learner", F.pmod(F.xxhash64("doc_id"), F.lit(LEARNERS))).repartition(LEARNERS, "learner")
                 .sortWithinPartitions(order, "doc_id").select("quality", "rows", "shares"))
        before = examples.sparkSession.sparkContext.broadcast(model)
        learned = (dealt.mapInArrow(_learn(before, LEARNING_RATE * (1 - epoch / EPOCHS)), "model binary")
                   .withColumn("learner", F.spark_partition_id()))
        # One model per learner, in a fixed order, so that reruns give the same average.
        joined = learned.repartition(1).sortWithinPartitions("learner").mapInArrow(_join_models(before), "model binary")
        for row in joined.collect():
            model = pickle.loads(row["model"])
        before.destroy()
    return model.weights()


def score_texts(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The chance of good quality of each text; one without features gets the bias alone."""
    out = []
    for words in read_words(texts):
        total, count = 0.0, 0
        for rows, (begin, end) in zip(_features(words), _spans(words)):
            sums = np.concatenate([[0.0], np.cumsum(weights[rows])])
            last = len(sums) - 1
            total = total + sums[np.minimum(end, last)] - sums[np.minimum(begin, last)]
            count = count + end - begin
        out.append(1 / (1 + np.exp(-(total / np.maximum(count, 1) + weights[-1]))))
    return np.concatenate(out) if out else np.empty(0)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HOLD_OUT == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Train on at most ``documents`` labelled documents, those of the smallest id hashes.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Documents that
    are held out, and labels that are missing, are not used.
    """
    # The sample has at most ``documents`` ids, so it can go to every task.
    sample = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
    examples = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                .join(F.broadcast(sample), "doc_id").select("doc_id", "quality", "text")
                .mapInArrow(_training_rows, "doc_id long, quality int, rows array<int>, shares array<float>"))
    weights = train(stored(examples, "training-rows"))
    release_unused(docs.sparkSession)
    return weights


def quality_score(weights: np.ndarray, text: str = "text") -> Column:
    """A column expression with the score of a text column."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, weights))
    return score(F.col(text))


def score_quality(docs: DataFrame, labels: DataFrame, cut_off: float = CUT_OFF) -> DataFrame:
    """Train on ``labels`` and score every document.

    Returns a row per input row: ``doc_id``, ``held_out`` (whether its label was
    kept from training), ``score`` from 0 to 1 and ``predicted``, 1 from
    ``cut_off`` on.  Only the text decides a score; a missing one counts as
    empty.  Without labels every score is one half.
    """
    weights = fit_quality(docs, labels)
    return (docs.select("doc_id", held_out().alias("held_out"), quality_score(weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= cut_off).cast("int")))


def run_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
