"""Document fingerprints by consistent weighted sampling.

A document is a set of weighted terms: its pairs of neighbouring words, each
weighing its number of occurrences. For every sample each term draws a value
from gamma and uniform variates that depend on the term alone, so that the
least value names the same term in two documents with a probability equal to
their generalised Jaccard similarity (shared weight over joint weight).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import blocks, mix, sequences, words

SAMPLES = 64
TERM_WORDS = 2
_TERMS_AT_ONCE = 1 << 14
_LOW = np.uint64(0xFFFFFFFF)

_FACTORS = np.random.default_rng(17).integers(1, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _uniform(bits: np.ndarray, size: int, kind: type = np.float32) -> np.ndarray:
    """Integers of ``size`` bits as numbers between 0 and 1."""
    return (bits.astype(kind) + kind(0.5)) * kind(0.5**size)


def _draws(terms: np.ndarray, often: np.ndarray, log_weight: np.ndarray, factor: np.uint64) -> np.ndarray:
    """The value of each term for one sample (upper half, in order) and its name (lower half).

    A sample needs r and c from gamma(2, 1) and b from the uniform distribution.
    With u, v, w, x uniform by the term's hash, r is -log(u v), b is log(v) / log(u v)
    and c is -log(w x); a term that occurs once then has the value c u.
    """
    drawn = terms * factor
    drawn ^= drawn >> np.uint64(32)
    drawn *= np.uint64(0xD6E8FEB86659FD93)
    drawn ^= drawn >> np.uint64(32)
    low, high = (drawn & _LOW).astype(np.uint32), (drawn >> np.uint64(32)).astype(np.uint32)
    value = -_uniform(high, 32) * np.log(_uniform(low >> np.uint32(16), 16) * _uniform(low & np.uint32(0xFFFF), 16))
    if len(often):
        log_u, log_v = (np.log(_uniform(bits, 32, np.float64)) for bits in (high[often], mix(drawn[often]) >> np.uint64(32)))
        r = -log_u - log_v
        t = np.floor((log_weight - log_v) / r)
        value[often] *= np.exp(-t * r)
        low[often] += (t.astype(np.int64) * 0x9E3779B1).astype(np.uint32)
    return value.view(np.uint32).astype(np.uint64) << np.uint64(32) | low


def signatures(texts: pa.Array) -> np.ndarray:
    """``SAMPLES`` 16-bit samples per text; all zero for a text without words."""
    parts = []
    for block in blocks(texts):
        terms, bounds = sequences(words(block), TERM_WORDS, whole_if_short=True)
        distinct, weights, sizes = [], [], np.zeros(block.rows, np.int64)
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            if a < b:
                s = np.sort(terms[a:b])
                at = np.flatnonzero(np.concatenate(([True], s[1:] != s[:-1])))
                distinct.append(s[at])
                weights.append(np.diff(np.append(at, len(s))))
                sizes[i] = len(at)
        part = np.zeros((block.rows, SAMPLES), np.uint16)
        some = np.flatnonzero(sizes)
        if len(some):
            terms, weight = np.concatenate(distinct), np.concatenate(weights)
            starts, often = (np.cumsum(sizes) - sizes)[some], np.flatnonzero(weight > 1)
            log_weight, value = np.log(weight[often]), np.empty(len(terms), np.uint64)
            cuts = [*range(0, len(terms), _TERMS_AT_ONCE), len(terms)]
            places = np.searchsorted(often, cuts)
            for k, factor in enumerate(_FACTORS):
                for low, high, a, b in zip(cuts[:-1], cuts[1:], places[:-1], places[1:]):
                    value[low:high] = _draws(terms[low:high], often[a:b] - low, log_weight[a:b], factor)
                least = (np.minimum.reduceat(value, starts) & _LOW) * np.uint64(0x9E3779B97F4A7C15)
                part[some, k] = least >> np.uint64(48)
        parts.append(part)
    return np.concatenate(parts) if parts else np.zeros((0, SAMPLES), np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of samples in which two signatures agree: an estimate of the generalised Jaccard similarity."""
    return (a == b).mean(axis=1)


def printed(signature: np.ndarray) -> list[str]:
    raw = signature.astype(">u2").tobytes().hex()
    return [raw[4 * SAMPLES * i : 4 * SAMPLES * (i + 1)] for i in range(len(signature))]


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row of ``docs(doc_id, text)``.

    Equal texts have equal fingerprints. NULL, empty and blank texts all have
    the fingerprint of zeros; repeated rows are kept, other columns ignored.
    """

    def printed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                rows = batch.slice(low, 1024)
                yield pa.record_batch({"doc_id": rows["doc_id"], "fingerprint": pa.array(printed(signatures(rows["text"])), pa.string())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(printed_rows, "doc_id long, fingerprint string")


def with_next(docs: DataFrame) -> DataFrame:
    """Rows dealt out so that each is followed, in its task, by the next one in descending ``doc_id``.

    The ids are cut into ranges; each range is sorted by one task and ends with
    a copy (``extra``) of the first row of the next range, the last range with
    the very first row. Rows without ``doc_id`` come last; rows of equal id are
    ordered by their text. Only one id per range reaches the driver.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.25 / n)))
    dealer = Bucketizer(splits=[-math.inf, *(bounds or [0.0]), math.inf], inputCol="place", outputCol="range")
    id_ = F.coalesce("doc_id", F.lit(-(1 << 63)))
    ranged = dealer.transform(docs.withColumns({"id": id_, "place": id_.cast("double")})).withColumn("range", F.col("range").cast("int"))
    firsts = sorted((r.range, r.id) for r in ranged.groupBy("range").agg(F.max("id").alias("id")).collect())
    copies = [(upper[0], lower[1]) for lower, upper in zip(firsts, firsts[1:] + firsts[:1])]
    spark = docs.sparkSession
    copies = F.broadcast(spark.createDataFrame(copies, "extra_range int, id long"))  # a row per range
    both = F.explode(F.array(
        F.struct(F.col("range"), F.lit(False).alias("extra")), F.struct(F.col("extra_range").alias("range"), F.lit(True).alias("extra"))
    ))
    return (
        ranged.join(copies, "id", "left").select("id", "doc_id", "text", both.alias("to")).where("to.range IS NOT NULL")
        .select("to.range", "to.extra", "id", "doc_id", "text")
        .repartition("range").sortWithinPartitions("range", "extra", F.desc("id"), F.xxhash64("text"))
        .select("range", "extra", "doc_id", "text")
    )


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """How fingerprints tell an edited text from another one, for every row of ``docs(doc_id, text)``.

    The edited text has its last ``floor(n_chars / 2)`` characters replaced by
    the first as many (or all) of the next document in descending ``doc_id``;
    after the last comes the first. ``near_edited`` and ``near_next`` are the
    likeness of the document's fingerprint to those of its edited text and of
    the next document. NULL texts count as empty; a table of one row is
    followed by itself.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                rows = batch.slice(low, 512)
                own = signatures(rows["text"])
                texts = [t or "" for t in rows["text"].to_pylist()]
                ids, extra, ranges_ = rows["doc_id"].to_pylist(), rows["extra"].to_pylist(), rows["range"].to_pylist()
                if last:
                    ids, texts, extra, ranges_ = [last[0], *ids], [last[1], *texts], [last[2], *extra], [last[3], *ranges_]
                    own = np.concatenate((last[4], own))
                last = (ids[-1], texts[-1], extra[-1], ranges_[-1], own[-1:])
                at = [i for i in range(len(ids) - 1) if not extra[i]]
                if not at:
                    continue
                edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in at]
                changed, at = signatures(pa.array(edited, pa.string())), np.array(at)
                yield pa.record_batch({
                    "doc_id": pa.array([ids[i] for i in at], pa.int64()),
                    "n_chars": pa.array([len(texts[i]) for i in at], pa.int64()),
                    "edited": pa.array(edited, pa.string()),
                    "fingerprint": pa.array(printed(own[at]), pa.string()),
                    "edited_fingerprint": pa.array(printed(changed), pa.string()),
                    "near_edited": pa.array(likeness(own[at], changed)),
                    "near_next": pa.array(likeness(own[at], own[at + 1])),
                })

    schema = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs).mapInArrow(compared, schema)


def edited_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and of their half-replaced texts, with both likenesses."""
    found = compare_with_edited(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256)).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )
