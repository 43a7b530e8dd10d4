"""Meeting of equal hashes from all documents, in packed rows.

An operator that compares short stretches of all texts has many hashes per
document. They travel as packed arrays: each task sends one row per bucket and
block of texts, so that Spark moves a few large values, not billions of rows.
Whole copies of a text are set apart before (``distinct_texts``), so a text
that fills a third of the corpus takes part once. A passage that fills a third
of it is settled where its copies meet first, in the task that reads them
(``Met``), and every task sends it on about once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import mix

BUCKET_BYTES = 32 << 20  # of text whose hashes meet in one bucket
FREQUENT_TEXTS = 1_000  # the texts with most copies, which are looked up apart from the others
PACKED = "bucket int, docs binary, counts binary, places binary, keys binary, checks binary"


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, whether an equal text has a smaller id (``copy``), and the number of equal texts (``copies``).

    Rows that repeat a ``doc_id`` count once, rows without one are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    digests = docs.select("doc_id", F.md5(F.col("text").cast("binary")).alias("digest"))
    groups = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count_distinct("doc_id").alias("copies")).where("copies > 1")
    # Copies of a frequent text would all be joined by one task: these few texts are broadcast, and their copies spread by id.
    frequent = groups.orderBy(F.desc("copies"), "digest").limit(FREQUENT_TEXTS).toDF("digest", "frequent_id", "frequent_copies")
    apart = digests.join(F.broadcast(frequent), "digest", "left").withColumn(
        "digest", F.when(F.col("frequent_id").isNull(), F.col("digest")).otherwise(F.col("doc_id").cast("string"))
    )
    known = apart.join(groups, "digest", "left").groupBy("doc_id").agg(
        F.max(F.col("doc_id") != F.coalesce("frequent_id", "first_id", "doc_id")).alias("copy"),
        F.max(F.coalesce("frequent_copies", "copies", F.lit(1))).alias("copies"),
    )
    return docs.dropDuplicates(["doc_id"]).join(known, "doc_id")


def bucket_count(docs: DataFrame) -> int:
    """Buckets for the hashes of these texts; they grow in number, not in size, with the corpus."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)


def _planes(values: np.ndarray) -> bytes:
    """The values with all their first bytes first, and so on: small integers then compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(cell, np.uint8).reshape(size, -1).T for cell in column.to_pylist()]
    return np.ascontiguousarray(np.concatenate(parts)).view(kind).ravel() if parts else np.zeros(0, kind)


def _rows(buckets: list[int], parts: list[np.ndarray], ids: np.ndarray, docs: np.ndarray, places: np.ndarray, *keys: np.ndarray) -> pa.RecordBatch:
    cells: list[list] = [buckets, [], [], [], [], []]
    for at in parts:
        begins = np.flatnonzero(np.diff(docs[at], prepend=-1))
        cells[1].append(_planes(ids[docs[at[begins]]].astype(np.int64)))
        cells[2].append(_planes(np.diff(np.append(begins, len(at))).astype(np.int32)))
        cells[3].append(_planes(places[at].astype(np.int32)))
        for cell, half in zip(cells[4:], (*keys, None, None)):
            cell.append(b"" if half is None else half[at].tobytes())
    names = ["bucket", "docs", "counts", "places", "keys", "checks"]
    return pa.record_batch([pa.array(c, t) for c, t in zip(cells, [pa.int32(), *[pa.binary()] * 5])], names)


def packed(ids: np.ndarray, docs: np.ndarray, places: np.ndarray, keys: np.ndarray, buckets: int, checks: np.ndarray | None = None) -> pa.RecordBatch:
    """Rows for ``PACKED``: key and place of entries whose rows ``docs`` (ascending) have the given ``ids``.

    ``checks`` are 64 further bits of each key, for keys that decide what goes.
    """
    bucket = (keys >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    bounds = np.flatnonzero(np.diff(bucket[order], prepend=np.uint64(buckets), append=np.uint64(buckets)))
    parts = [order[low:high] for low, high in zip(bounds[:-1], bounds[1:])]
    return _rows([int(bucket[at[0]]) for at in parts], parts, ids, docs, places, keys, checks)


def told(ids: np.ndarray, docs: np.ndarray, marks: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A row for ``PACKED`` with marks that are settled already: it has no keys and goes to any bucket."""
    some = [np.arange(len(docs))] if len(docs) else []
    return _rows([int(b) for b in mix(ids[docs[:1]].astype(np.uint64)) % np.uint64(buckets)], some, ids, docs, marks)


class Met:
    """Keys that one task has met more than once, with the least id of each.

    What it forgets beyond ``most`` keys is sent on again and changes no result.
    """

    def __init__(self, most: int = 1 << 18):
        self.most, self.keys, self.checks, self.least = most, np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def meet(self, ids: np.ndarray, keys: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each entry, whether its key was met with a smaller id, and whether it was met more than once."""
        later, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
        if not len(keys):
            return later, again
        order = np.lexsort((ids, checks, keys))
        ids_, keys_, checks_ = ids[order], keys[order], checks[order]
        new = np.concatenate(([True], (keys_[1:] != keys_[:-1]) | (checks_[1:] != checks_[:-1])))
        starts, group = np.flatnonzero(new), np.cumsum(new) - 1
        several, least = np.diff(np.append(starts, len(order))) > 1, ids_[starts].astype(np.int64)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys_[starts]), len(self.keys) - 1)
            old = (self.keys[at] == keys_[starts]) & (self.checks[at] == checks_[starts])
            several, least = several | old, np.where(old, np.minimum(least, self.least[at]), least)
        later[order], again[order] = ids_ > least[group], several[group]
        heard = [np.concatenate(x) for x in ((keys_[starts][several], self.keys), (checks_[starts][several], self.checks), (least[several], self.least))]
        kept = np.unique(heard[0], return_index=True)[1][: self.most]
        self.keys, self.checks, self.least = (x[kept] for x in heard)
        return later, again


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def by_document(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Distinct document ids, and the 32-bit values of each."""
    order = np.argsort(ids, kind="stable")
    ids, values = ids[order], values[order].astype(np.int32)
    begins = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
    return ids[begins], [values[a:b].tobytes() for a, b in zip(begins, np.append(begins[1:], len(ids)))]


def dealt_by_document(ids: np.ndarray, values: np.ndarray, parts: int) -> pa.Table:
    """Marks on their way to their documents: a row for each of ``parts`` ranges of hashed ids that has any."""
    part = (mix(ids.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    begins = np.flatnonzero(np.diff(part[order], prepend=-1))
    bounds = list(zip(begins, np.append(begins[1:], len(order))))
    return pa.table({
        "part": pa.array(part[order][begins], pa.int32()),
        "docs": pa.array([ids[order[a:b]].astype(np.int64).tobytes() for a, b in bounds], pa.binary()),
        "marks": pa.array([values[order[a:b]].astype(np.int32).tobytes() for a, b in bounds], pa.binary()),
    })


MARKS = "part int, docs binary, marks binary"


def gathered(marks: DataFrame, name: str) -> DataFrame:
    """One row per document with all its marks, packed in the column ``name``."""

    def gather(table: pa.Table) -> pa.Table:
        ids, values = by_document(_joined(table["docs"], np.int64), _joined(table["marks"], np.int32))
        return pa.table({"doc_id": pa.array(ids), name: pa.array(values, pa.binary())})

    return marks.groupBy("part").applyInArrow(gather, f"doc_id long, {name} binary")


def marked(entries: DataFrame, choose: Callable[..., tuple[np.ndarray, np.ndarray]], parts: int, name: str) -> DataFrame:
    """``doc_id`` and packed marks ``name``, from what ``choose`` says about each bucket of ``entries``.

    ``choose`` gets the document ids, places, keys and checks of all entries of
    a bucket and returns the entries to mark with their marks. Marks that were
    settled before pass through.
    """

    def decide(table: pa.Table) -> pa.Table:
        is_open = pc.greater(pc.binary_length(table["keys"]), 0)
        (ids, places), (told_ids, told_marks) = (
            (np.repeat(_from_planes(t["docs"], np.int64), _from_planes(t["counts"], np.int32)), _from_planes(t["places"], np.int32))
            for t in (table.filter(is_open), table.filter(pc.invert(is_open)))
        )
        keys, checks = _joined(table["keys"], np.uint64), _joined(table["checks"], np.uint64)
        at, marks = choose(ids, places, keys, checks if len(checks) else np.zeros_like(keys))
        return dealt_by_document(np.concatenate((ids[at], told_ids)), np.concatenate((marks, told_marks)), parts)

    return gathered(entries.groupBy("bucket").applyInArrow(decide, MARKS), name)


def marks_of(column: pa.Array, i: int) -> np.ndarray:
    """The marks of row ``i`` of a column made by ``gathered``."""
    return np.frombuffer(column[i].as_py() or b"", np.int32).astype(np.int64)
