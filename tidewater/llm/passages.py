"""Removal of passages that stand in the corpus more than once, by difference-cover anchors.

Comparing a hash of every run of words would move as many hashes as words. A
difference cover is a small set of residues such that any two positions,
shifted alike by less than the period, both fall on it. So short runs are hashed
at cover positions only, and two equal long windows always share an aligned
anchor. Around repeated anchors the match is extended: the whole windows that
hold one are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.exchange import PACKED, Met, bucket_count, distinct_texts, marked, marks_of, packed, told
from tidewater.llm.text import Prefixes, blocks, covered, mix, sequences, words

#: Difference covers by their period: every residue is a difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (1, 5, 11, 24, 25, 27)}


def _again(ids: np.ndarray, places: np.ndarray, keys: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of keys that occur more than once."""
    order = np.lexsort((checks, keys))
    same = (keys[order[1:]] == keys[order[:-1]]) & (checks[order[1:]] == checks[order[:-1]])
    hit = np.zeros(len(keys), bool)
    hit[order[1:][same]] = True
    hit[order[:-1][same]] = True
    return np.flatnonzero(hit), places[hit]


class _Sender:
    """Sends the runs of one task: those that it met before are marked at once, and others hear of each run once."""

    def __init__(self, buckets: int):
        self.buckets, self.met, self.count = buckets, Met(), 0

    def rows(self, ids: np.ndarray, docs: np.ndarray, places: np.ndarray, keys: np.ndarray, checks: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        order = np.arange(self.count, self.count + len(keys))
        self.count += len(keys)
        later, again = self.met.meet(order, keys, np.zeros_like(keys) if checks is None else checks)
        yield told(ids, docs[again], places[again], self.buckets)
        yield packed(ids, docs[~later], places[~later], keys[~later], self.buckets, None if checks is None else checks[~later])


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the kept ``text`` of ``docs(doc_id, text)``.

    A word goes if a run of ``window`` words that covers it also starts
    anywhere else, in the same text or another; runs are judged on the input.
    Kept words are joined by single spaces. NULL and empty texts have no words;
    rows that repeat a ``doc_id`` count once, rows without one are left out.
    """
    period = max(p for p in COVERS if p == 1 or window - p + 1 >= 0.4 * window)
    on_cover = np.isin(np.arange(period), COVERS[period])
    anchor = window - period + 1
    texts, buckets = distinct_texts(docs), bucket_count(docs)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = _Sender(buckets)
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for block in blocks(batch["text"]):
                keys, bounds = sequences(words(block), anchor)
                doc = np.repeat(np.arange(block.rows), np.diff(bounds))
                place = np.arange(len(keys)) - bounds[doc]
                at = np.flatnonzero(on_cover[place % period])
                yield from sender.rows(ids[block.first :], doc[at], place[at], keys[at])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = _Sender(buckets)
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for block in blocks(batch["text"]):
                found = words(block)
                keys, bounds = sequences(found, window)
                some = []
                for i in range(block.rows):
                    places, n = marks_of(batch["anchors"], block.first + i), int(bounds[i + 1] - bounds[i])
                    first = np.maximum(places - (window - anchor), 0)
                    last = np.minimum(places + 1, n)
                    some.append(covered(first[first < last], last[first < last], n))
                at = np.flatnonzero(np.concatenate(some))
                doc = np.repeat(np.arange(block.rows), np.diff(bounds))[at]
                # Words go by these keys, so they get 64 bits more.
                start = found.first[doc] + at - bounds[doc]
                checks = Prefixes(mix(found.hash)).stretch(start, start + window)
                yield from sender.rows(ids[block.first :], doc, at - bounds[doc], keys[at], checks)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies = batch["copies"].to_numpy()
            for block in blocks(batch["text"]):
                found, data = words(block), block.data.tobytes()
                counts, removed, left = np.diff(found.first), [], []
                for i, n in enumerate(counts.tolist()):
                    start = marks_of(batch["windows"], block.first + i)
                    if copies[block.first + i] > 1 and n >= window:
                        start = np.arange(n - window + 1)  # each of its runs stands in the other copy too
                    gone = covered(start, start + window, n)
                    at = np.flatnonzero(~gone) + found.first[i]
                    removed.append(int(gone.sum()))
                    left.append(b" ".join([data[a:b] for a, b in zip(found.start[at].tolist(), found.end[at].tolist())]).decode("utf-8", "replace"))
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(block.first, block.rows), "n_words": pa.array(counts, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()), "text": pa.array(left, pa.string()),
                })

    # A fixed order of rows lets a task that is run again send the same rows to the same buckets.
    first = texts.where("NOT copy").select("doc_id", "text").sortWithinPartitions("doc_id")
    repeated = marked(first.mapInArrow(anchors, PACKED), _again, buckets, "anchors")
    extended = first.join(repeated, "doc_id").sortWithinPartitions("doc_id").mapInArrow(windows, PACKED)
    return texts.join(marked(extended, _again, buckets, "windows"), "doc_id", "left").mapInArrow(
        kept, "doc_id long, n_words long, n_removed long, text string"
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove every run of 35 words that stands elsewhere too from all documents."""
    found = without_repeats(spark.read.parquet(f"{tables}/documents.parquet"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
