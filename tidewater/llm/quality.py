"""Quality scores from word vectors pooled per document.

Word vectors come from random indexing: every word has a fixed sparse random
index vector, and a word's own vector adds up the index vectors met around it.
A document is the mean of its words' vectors; a two-layer network scores it,
and one temperature fitted on rows unseen in training calibrates the result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import LETTERS_AND_SYMBOLS, Block, blocks, words
from tidewater.llm.toxicity import _sampled, held_out
from tidewater.workspace import shared_root

WORD_BITS = 15
SIZE = 32  # of a word vector
NEAR = 2  # words on either side that make a context
ADDED_TABLES = 16  # of sums, added at once
AGAIN = 0  # the word that stands for a repetition of one of the two words before


@dataclass
class Model:
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        z = _forward(self.layers, (pooled - self.centre) / self.scale)[1] / self.temperature
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _word_ids(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of the block, symbols apart from letters, and the bounds of each row."""
    found = words(block, LETTERS_AND_SYMBOLS)
    ids = (found.hash >> np.uint64(64 - WORD_BITS)).astype(np.int32)
    again = np.zeros(len(ids), bool)
    again[1:] = found.hash[1:] == found.hash[:-1]
    again[2:] |= found.hash[2:] == found.hash[:-2]
    ids[again] = AGAIN
    return ids, found.first


def _pool(ids: np.ndarray, first: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector per row; the zero vector for a row without words."""
    sums = np.zeros((len(first) - 1, vectors.shape[1]))
    some = first[1:] > first[:-1]
    if some.any():
        sums[some] = np.add.reduceat(vectors[ids], first[:-1][some], axis=0)
    return sums / np.maximum(np.diff(first), 1)[:, None]


def _index_vectors() -> np.ndarray:
    """The sparse random index vector of every hashed word, and a zero vector that stands between texts."""
    index = np.random.default_rng(5).choice([-1, 0, 1], (1 << WORD_BITS, SIZE), p=[0.1, 0.8, 0.1]).astype(np.int8)
    return np.concatenate((index, np.zeros((1, SIZE), np.int8)))


def _add_contexts(ids: np.ndarray, first: np.ndarray, index: np.ndarray, sums: np.ndarray) -> None:
    """Add the index vectors around every word, within its text, to the word's row of ``sums``."""
    if not len(ids):
        return
    texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.arange(len(ids)) + NEAR * (texts + 1)
    spaced = np.full(at[-1] + NEAR + 1, 1 << WORD_BITS)
    spaced[at] = ids
    around = index[spaced]
    context = sum(around[at + step] for step in range(-NEAR, NEAR + 1) if step)
    order = np.argsort(ids.astype(np.uint16), kind="stable")
    begins = np.flatnonzero(np.diff(ids[order], prepend=-1))
    sums[ids[order][begins]] += np.add.reduceat(context[order], begins, axis=0, dtype=np.int64)


def _packed(sums: np.ndarray) -> pa.Array:
    """A table of sums in one cell; most are small, so that it compresses well."""
    return pa.array([zlib.compress(np.ascontiguousarray(sums.view(np.uint8).reshape(-1, 8).T), 1)], pa.binary())


def _added(tables: list[bytes]) -> np.ndarray:
    sums = np.zeros((1 << WORD_BITS, SIZE), np.int64)
    for table in tables:
        sums += np.frombuffer(zlib.decompress(table), np.uint8).reshape(8, -1).T.copy().view(np.int64).reshape(sums.shape)
    return sums


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of length one for all hashed words, from their contexts in every whole text of ``docs(text)``.

    Each task adds up a table of fixed size, and a few tables at a time are
    added until one is left. The sums are integers, so equal corpora give equal
    vectors however they are split.
    """
    index = _index_vectors()

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((1 << WORD_BITS, SIZE), np.int64)
        for batch in batches:
            for block in blocks(batch["text"]):
                _add_contexts(*_word_ids(block), index, sums)
        if sums.any():
            yield pa.record_batch([_packed(sums)], ["sums"])

    def added(key: tuple, tables: pa.Table) -> pa.Table:
        return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "sums": _packed(_added(tables["sums"].to_pylist()))})

    shared_root(docs.sparkSession)
    tables = docs.select("text").mapInArrow(summed, "sums binary").select(F.spark_partition_id().cast("long").alias("part"), "sums").checkpoint()
    while tables.count() > ADDED_TABLES:
        part = F.floor(F.col("part") / ADDED_TABLES)
        tables = tables.select(part.alias("part"), "sums").groupBy("part").applyInArrow(added, "part long, sums binary").checkpoint()
    sums = _added([bytes(r.sums) for r in tables.collect()])
    vectors = 0.5 * index[:-1] + sums  # a word without known context keeps its own index vector
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)).astype(np.float32)


def _forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.tanh(x @ w1 + b1)
    return hidden, hidden @ w2 + b2[0]


def _train_network(x: np.ndarray, y: np.ndarray, hidden: int, rounds: int) -> list[np.ndarray]:
    rng = np.random.default_rng(7)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    moments, speeds = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, rounds + 1):
        at = rng.integers(0, len(x), min(len(x), 1024))
        h, z = _forward(layers, x[at])
        slope = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[at]) / len(at)
        back = np.outer(slope, layers[2]) * (1 - h**2)
        for k, g in enumerate((x[at].T @ back, back.sum(0), h.T @ slope, np.array([slope.sum()]))):
            g = g + 1e-5 * layers[k]
            moments[k] = 0.9 * moments[k] + 0.1 * g
            speeds[k] = 0.999 * speeds[k] + 0.001 * g**2
            layers[k] = layers[k] - 0.01 * (moments[k] / (1 - 0.9**step)) / (np.sqrt(speeds[k] / (1 - 0.999**step)) + 1e-8)
    return layers


def _temperature(z: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the network's output under which the labels are likeliest."""
    tried = np.geomspace(0.25, 8, 61)
    loss = [np.mean(np.logaddexp(0, z / t) - y * z / t) for t in tried]
    return float(tried[int(np.argmin(loss))]) if len(y) else 1.0


def _labelled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            ids, first = _word_ids(block)
            raw = ids.tobytes()
            yield pa.record_batch({
                "label": batch["label"].slice(block.first, block.rows),
                "words": pa.array([raw[4 * a : 4 * b] for a, b in zip(first[:-1], first[1:])], pa.binary()),
            })


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 4_000, hidden: int = 24, rounds: int = 2_000) -> Model:
    """Fit vectors, network and temperature on ``docs(doc_id, text)`` and ``labels(doc_id, label)``.

    The vectors come from all texts. The network learns from a repeatable sample
    of about ``most_rows`` labelled rows at most, whatever the corpus holds; only
    their hashed words and the table of vectors reach the driver. Rows with a
    NULL label are not used; without labels every text scores one half.
    """
    labels = labels.select(F.col("doc_id").alias("_id"), F.col("label").cast("double").alias("label")).dropna()
    chosen = labels.where(_sampled("_id", labels.count(), most_rows)).dropDuplicates(["_id"])
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "label")
    rows = sample.mapInArrow(_labelled_words, "label double, words binary").collect()
    if not rows:
        index = np.zeros((1 << WORD_BITS, SIZE), np.float32)
        return Model(index, np.zeros(SIZE), np.ones(SIZE), [np.zeros((SIZE, 1)), np.zeros(1), np.zeros(1), np.zeros(1)], 1.0)
    rows.sort(key=lambda r: (bytes(r.words), r.label))  # equal runs give equal models
    order = np.random.default_rng(3).permutation(len(rows))
    texts, y = [np.frombuffer(rows[i].words, np.int32) for i in order], np.array([rows[i].label for i in order])
    vectors = word_vectors(docs)
    pooled = np.concatenate([_pool(t, np.array([0, len(t)]), vectors) for t in texts])
    centre, scale = pooled.mean(0), pooled.std(0) + 1e-6
    x, cut = (pooled - centre) / scale, len(texts) * 5 // 6 or 1
    layers = _train_network(x[:cut], y[:cut], hidden, rounds)
    return Model(vectors, centre, scale, layers, _temperature(_forward(layers, x[cut:])[1], y[cut:]))


def score(docs: DataFrame, model: Model, columns: tuple[str, ...] = ("doc_id",), text_in: str | None = None) -> DataFrame:
    """The given ``columns`` and the quality ``score`` (0 to 1, calibrated) of every row, by its whole ``text``.

    NULL and empty texts pool to the zero vector and are scored as such;
    repeated rows are scored each. ``text_in`` names a struct among the columns
    that holds ``text``: whole rows then pass through with one copy of their text.
    """
    docs = docs.select(*columns) if text_in else docs.select(*columns, F.col("text").alias("_scored"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch[text_in].field("text") if text_in else batch["_scored"]):
                pooled = _pool(*_word_ids(block), model.vectors)
                rows = [batch[c].slice(block.first, block.rows) for c in range(len(columns))]
                yield pa.record_batch([*rows, pa.array(model.probability(pooled))], [*columns, "score"])

    return docs.mapInArrow(scored, docs.select(*columns, F.lit(0.0).alias("score")).schema)


def fitted_on_tables(spark: SparkSession, docs: DataFrame, tables: str) -> Model:
    """The model for the tables' documents: it learns from the labels that are not held out."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out(5, 0))
    return fit(docs, labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for quality; one document in five is held out of training.

    ``predicted`` is 1 from a score of 0.3: only texts that are clearly poor count as such.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return score(docs, fitted_on_tables(spark, docs, tables)).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
