"""Exact top-k search by BM25 over an inverted index with block maxima.

Each task indexes its documents block by block. The terms that many queries
share are left for last: the greatest weight each has in the block bounds what
they can add, and queries whose bound stays below their k-th best score skip
the block. Term weights use document frequencies and the mean length of the
whole corpus, so the best rows of all tasks merge into the exact answer. The
frequencies are counted once, whatever the number of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import LETTERS, Block, blocks, ranges, words
from tidewater.workspace import shared_root

K1, B = 1.2, 0.75
QUERIES_AT_ONCE = 16_384
COMMON = 0.1  # share of the queries from which a product of matrices is faster than single postings
PAIRS = 1 << 18  # of queries and documents scored at once
COUNTED_TERMS = 1 << 20  # entries that a task adds up at once


@dataclass
class Queries:
    """Queries by term: ``rows[bounds[t]:bounds[t + 1]]`` are those that hold ``terms[t]``."""

    ids: np.ndarray
    terms: np.ndarray
    rows: np.ndarray
    bounds: np.ndarray


def _postings(block: Block, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and count of the wanted terms in the block, and the documents' lengths."""
    found = words(block, LETTERS, lower=True)
    at = np.minimum(np.searchsorted(terms, found.hash), len(terms) - 1)
    hit = terms[at] == found.hash
    pairs, counts = np.unique(found.doc[hit] * len(terms) + at[hit], return_counts=True)
    return pairs // len(terms), pairs % len(terms), counts, np.diff(found.first)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            found = words(block, LETTERS, lower=True)
            sets = [np.unique(found.hash[a:b]).tobytes() for a, b in zip(found.first[:-1], found.first[1:])]
            yield pa.record_batch({"id": batch["doc_id"].slice(block.first, block.rows), "terms": pa.array(sets, pa.binary())})


def _gathered(queries: DataFrame) -> Queries | None:
    rows = sorted(queries.mapInArrow(_query_terms, "id long, terms binary").collect())
    sets = [np.frombuffer(r.terms, np.uint64) for r in rows]
    if not sum(map(len, sets)):
        return None
    owner, flat = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    terms, begins = np.unique(flat[order], return_index=True)
    return Queries(np.array([r.id for r in rows]), terms, owner[order], np.append(begins, len(flat)))


def _added(terms: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(terms), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts), len(distinct)).astype(np.int64)


def _counted_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every term of the task's documents, with the number of documents that hold it; NULL stands for all words."""
    terms, counts, n_words = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for batch in batches:
        for block in blocks(batch["text"]):
            found = words(block, LETTERS, lower=True)
            distinct, at = np.unique(found.hash, return_inverse=True)
            pairs = np.unique(found.doc * len(distinct) + at)
            n_words += len(found.hash)
            terms.append(distinct)
            counts.append(np.bincount(pairs % max(len(distinct), 1), minlength=len(distinct)))
            if sum(map(len, terms[1:])) > max(COUNTED_TERMS, len(terms[0])):
                terms, counts = ([x] for x in _added(terms, counts))
    distinct, n = _added(terms, counts)
    yield pa.record_batch({"term": pa.array([None], pa.int64()), "n": pa.array([n_words])})
    yield pa.record_batch({"term": pa.array(distinct.view(np.int64)), "n": pa.array(n)})


def _document_frequencies(counts: DataFrame, terms: np.ndarray) -> np.ndarray:
    """The frequencies of the given ``terms``, looked up in ``counts(term, n)``."""

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term = batch["term"].to_numpy().view(np.uint64)
            at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
            hit = terms[at] == term
            yield pa.record_batch({"at": pa.array(at[hit]), "n": batch["n"].filter(pa.array(hit))})

    found = counts.where("term IS NOT NULL").mapInArrow(wanted, "at long, n long").toPandas()
    frequencies = np.zeros(len(terms), np.int64)
    frequencies[found["at"]] = found["n"]
    return frequencies


def _best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """The rows of the k best documents of each query; equal scores go by id."""
    order = np.lexsort((doc, -score, query))
    first = np.flatnonzero(np.concatenate(([True], query[order][1:] != query[order][:-1]))) if len(order) else order
    place = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[place < k]


def _merged(best: tuple, found: list[tuple], k: int) -> tuple:
    """The k best rows of each query among the former best and those found since; a score of zero is no match."""
    query, doc, score = (np.concatenate(x) for x in zip(best, *found))
    at = _best(query, doc, score, k)
    at = at[score[at] > 0]
    return query[at], doc[at], score[at]


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents for each query.

    Both tables have ``doc_id`` and ``text``; a query is the set of all words
    of its text (A-Z in lower case), and every document is considered. Scores
    are rounded to six digits; equal ones rank by ``doc_id``. Queries without
    words, and rows without ``doc_id``, find nothing. Documents with none of the
    words are not listed, so a query can have fewer than ``k`` rows. Queries
    run in blocks of bounded size, each against all documents.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    queries = queries.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    n_docs, n_blocks = docs.count(), -(-queries.count() // QUERIES_AT_ONCE)
    shared_root(docs.sparkSession)
    counts = docs.select("text").mapInArrow(_counted_terms, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).checkpoint()
    length = (counts.where("term IS NULL").agg(F.sum("n")).first()[0] or 0) / max(n_docs, 1) or 1.0
    answer = None
    for part in range(n_blocks):
        block = _gathered(queries.where(F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)) == part))
        if block:
            frequencies = _document_frequencies(counts, block.terms)
            weights = np.log(1 + (n_docs - frequencies + 0.5) / (frequencies + 0.5))
            found = docs.mapInArrow(_searcher(block, weights, length, k), "query_id long, doc_id long, score double")
            answer = found if answer is None else answer.union(found)
    if answer is None:
        answer = docs.sparkSession.createDataFrame([], "query_id long, doc_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return answer.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _searcher(queries: Queries, weights: np.ndarray, length: float, k: int):
    holders = np.diff(queries.bounds)
    common = np.flatnonzero(holders > max(8, COMMON * len(queries.ids)))
    slot = np.full(len(queries.terms), -1)
    slot[common] = np.arange(len(common))

    def postings(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """A few documents at a time: the first and their number, then document, term and weight of each posting."""
        few = max(1, PAIRS // len(queries.ids))
        for block in blocks(batch["text"]):
            doc, term, count, sizes = _postings(block, queries.terms)
            impact = weights[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * sizes[doc] / length))
            for low in range(0, block.rows, few):
                high = min(low + few, block.rows)
                at = slice(*np.searchsorted(doc, (low, high)))
                yield block.first + low, high - low, doc[at] - low, term[at], impact[at]

    def best_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(queries.ids)
        holds = np.zeros((len(common), n))
        holds[np.repeat(np.arange(len(common)), holders[common]), queries.rows[ranges(queries.bounds[common], holders[common])]] = 1
        bar = np.zeros(n)  # the k-th best score of each query so far
        best, found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)), []
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, rows, doc, term, impact in postings(batch):
                rare = slot[term] < 0
                each = holders[term[rare]]
                query = queries.rows[ranges(queries.bounds[term[rare]], each)]
                score = np.bincount(np.repeat(doc[rare] * n, each) + query, np.repeat(impact[rare], each), rows * n).reshape(rows, n)
                index = np.zeros((rows, len(common)))
                index[doc[~rare], slot[term[~rare]]] = impact[~rare]
                # What the common terms can add at most to these documents decides which queries read on; the bar may have been rounded up.
                alive = np.flatnonzero(score.max(0) + index.max(0) @ holds >= bar - 0.000001)
                score = score + index @ holds if len(alive) == n else score[:, alive] + index @ holds[:, alive]
                d, q = np.nonzero(score >= np.maximum(bar[alive] - 0.000001, 0.0000001))
                found.append((alive[q], ids[first + d], np.round(score[d, q], 6)))
                if sum(len(f[0]) for f in found) >= n:
                    best, found = _merged(best, found, k), []
                    full = np.bincount(best[0], minlength=n) >= k
                    lowest = np.full(n, np.inf)
                    np.minimum.at(lowest, best[0], best[2])
                    bar[full] = lowest[full]
        best = _merged(best, found, k)
        yield pa.record_batch({"query_id": pa.array(queries.ids[best[0]]), "doc_id": pa.array(best[1]), "score": pa.array(best[2])})

    return best_of_task


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match best the words of every hundredth document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return search(docs, docs.where("doc_id % 100 = 0"))
