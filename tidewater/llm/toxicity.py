"""Toxicity scores from confirmed toxic examples and unlabelled text.

Moderation gives reliable toxic examples but hardly any reliable clean ones, so
the classifier learns from positives and unlabelled text: its loss corrects the
unlabelled part for the toxic share it hides (the class prior), and the
corrected part is held at zero or above (non-negative risk estimator).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import LETTERS, Block, blocks, words

FEATURE_BITS = 20
STEM_BYTES = (4, 5, 6)
SAMPLE_BUCKETS = 1_000_000


@dataclass
class Model:
    """``slot`` maps a hashed feature to its weight; slot 0 is for features of no weight."""

    slot: np.ndarray
    weights: np.ndarray
    bias: float


def _features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed feature of every word (lower case) and of its stems."""
    found = words(block, LETTERS, lower=True)
    doc, hashes = [found.doc], [found.hash]
    for size in STEM_BYTES:
        long = found.end - found.start > size
        start = found.start[long]
        doc.append(found.doc[long])
        hashes.append(found.prefixes.stretch(start, start + size) + np.uint64(size))
    shift = np.uint64(64 - FEATURE_BITS)
    return np.concatenate(doc), ((np.concatenate(hashes) * np.uint64(0x9E3779B97F4A7C15)) >> shift).astype(np.int64)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            doc, feature = _features(block)
            pairs = np.unique((doc << FEATURE_BITS) | feature)
            bounds = np.searchsorted(pairs >> FEATURE_BITS, np.arange(block.rows + 1))
            ids = (pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32).tobytes()
            yield pa.record_batch({
                "positive": batch["positive"].slice(block.first, block.rows),
                "unlabelled": batch["unlabelled"].slice(block.first, block.rows),
                "features": pa.array([ids[4 * a : 4 * b] for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
            })


def _train(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, features: int, rounds: int) -> Model:
    """Logistic weights by the non-negative positive-unlabelled risk."""
    slot = np.zeros(1 << FEATURE_BITS, np.uint16)
    if not positive or not unlabelled:
        return Model(slot, np.zeros(1, np.float32), float(np.log(prior / (1 - prior))))
    count = lambda rows: np.bincount(np.concatenate(rows), minlength=1 << FEATURE_BITS)
    in_p, in_u = count(positive), count(unlabelled)
    rate_p, rate_u = in_p / len(positive), (in_u + 1) / (len(unlabelled) + 1)
    # Only features that toxic texts have clearly more often than text at large can speak for toxicity.
    telling = np.flatnonzero((in_p >= max(5, len(positive) // 100)) & (rate_p > 3 * rate_u))
    telling = telling[np.argsort(-rate_p[telling], kind="stable")][:features]
    slot[telling] = np.arange(1, len(telling) + 1)

    def matrix(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
        row, at = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), slot[np.concatenate(rows)]
        return row[at > 0], at[at > 0], len(rows)

    sides = [matrix(positive), matrix(unlabelled)]
    weights, bias = np.zeros(len(telling) + 1), float(np.log(prior / (1 - prior)))
    moment, speed = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)

    def score(side: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
        return np.clip(np.bincount(side[0], weights[side[1]], side[2]) + bias, -30, 30)

    def gradient(side: tuple[np.ndarray, np.ndarray, int], slope: np.ndarray) -> np.ndarray:
        slope = slope / side[2]
        return np.append(np.bincount(side[1], slope[side[0]], len(weights)), slope.sum())

    for step in range(1, rounds + 1):
        z_p, z_u = score(sides[0]), score(sides[1])
        p_p, p_u = 1 / (1 + np.exp(-z_p)), 1 / (1 + np.exp(-z_u))
        negative = np.logaddexp(0, z_u).mean() - prior * np.logaddexp(0, z_p).mean()
        slope = gradient(sides[1], p_u) - prior * gradient(sides[0], p_p)
        # Below zero the unlabelled part is overfitted: step back on it alone.
        total = prior * gradient(sides[0], p_p - 1) + slope if negative >= 0 else -slope
        total[:-1] += 1e-5 * weights
        moment, speed = 0.9 * moment + 0.1 * total, 0.999 * speed + 0.001 * total**2
        change = 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.999**step)) + 1e-8)
        weights -= change[:-1]
        bias -= change[-1]
    weights[0] = 0
    return Model(slot, weights.astype(np.float32), float(bias))


def _sampled(column: str, rows: int, wanted: int) -> Column:
    """A repeatable choice of about ``wanted`` of ``rows`` rows, by a hash of the column."""
    share = min(SAMPLE_BUCKETS, wanted * SAMPLE_BUCKETS // max(rows, 1) + 1)
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(column)), F.lit(SAMPLE_BUCKETS)) < share


def fit(
    docs: DataFrame, toxic_ids: DataFrame, prior: float,
    most_toxic: int = 5_000, most_unlabelled: int = 15_000, features: int = 4_096, rounds: int = 400,
) -> Model:
    """Train on texts of ``docs(doc_id, text)`` with the confirmed toxic ones in ``toxic_ids(doc_id)``.

    ``prior`` is the toxic share of text at large. Training uses a repeatable
    sample of about ``most_toxic`` confirmed and ``most_unlabelled`` other
    texts at most, whatever the corpus holds; only their hashed features reach
    the driver. Without toxic examples every text scores the prior.
    """
    toxic_ids = toxic_ids.select(F.col("doc_id").alias("_toxic_id")).where("_toxic_id IS NOT NULL").distinct()
    chosen = toxic_ids.where(_sampled("_toxic_id", toxic_ids.count(), most_toxic))
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("_toxic_id"), "left")
        .select(
            "text",
            F.col("_toxic_id").isNotNull().alias("positive"),
            F.coalesce(_sampled("doc_id", docs.count(), most_unlabelled), F.lit(False)).alias("unlabelled"),
        )
        .where("positive OR unlabelled")
    )
    schema = "positive boolean, unlabelled boolean, features binary"
    rows = sample.mapInArrow(_feature_rows, schema).collect()
    # Tasks end in any order; a fixed order of the rows makes equal runs give equal weights.
    rows.sort(key=lambda r: bytes(r.features))
    texts = [(r.positive, r.unlabelled, np.frombuffer(r.features, np.int32)) for r in rows]
    prior = min(max(prior, 1e-4), 0.9)
    return _train([f for p, _, f in texts if p], [f for _, u, f in texts if u], prior, features, rounds)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and toxicity ``score`` (0 to 1) of every whole text.

    NULL and empty texts have no words and score the model's base rate;
    repeated rows are scored each, and other columns are ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                doc, feature = _features(block)
                at = model.slot[feature]
                hits = np.unique((doc[at > 0] << 16) | at[at > 0])
                z = np.bincount(hits >> 16, model.weights[hits & 0xFFFF], block.rows) + model.bias
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(block.first, block.rows),
                    "score": pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30)))),
                })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept out of training, by the checksum of its id."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % folds == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for toxicity; one document in three is held out of training.

    Learns from the confirmed toxic rows of ``labels`` and unlabelled texts of
    ``documents``, both from the training part alone. ``predicted`` is 1 from a
    score of 0.7.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out(3, 1))
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    model = fit(docs.where(~held_out(3, 1)), labels.where("toxic = 1"), prior or 0.0)
    return score(docs, model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
