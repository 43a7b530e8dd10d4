"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors of a small angle lie close together in almost every random direction,
others only in some. So the vectors are sorted along many directions, each one
collides with those in a window around it, and the pairs that collide often
enough are verified by their cosine. How often is enough follows from the
recall that is asked for.

So that not all vectors have to meet, each of several rounds deals them into
cells by a few coarse projections; the number of rounds makes up for the pairs
that a cell's border parts. Inside a cell a window is a row of bits, and the
collisions of all pairs are counted 64 at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.text import mix
from tidewater.workspace import shared_root

PROJECTIONS = 16  # whose collisions are counted
WINDOW = 2.0  # half its width, in standard deviations of the distance of a pair at the limit
CELL_STEP = 8.0  # width of a cell, in the same measure
CELL_ROWS = 2_048  # vectors that a cell should hold; cells of more than twice as many are split
VERIFIED = 1 << 15  # pairs verified at once


@dataclass(frozen=True)
class Search:
    """All that follows from the number of vectors, the least cosine and the recall."""

    cosine: float
    spread: float  # standard deviation of the distance of a pair at the limit, in any direction
    directions: int  # that make a cell
    rounds: int
    collisions: int

    @classmethod
    def planned(cls, rows: int, cosine: float, recall: float) -> Search:
        spread, normal = math.sqrt(2 - 2 * cosine), NormalDist()
        # A step parts two points by chance: their mean distance over its width.
        apart = lambda deviation: min(1.0, deviation * math.sqrt(2 / math.pi) / (CELL_STEP * spread))
        directions = max(0, math.ceil(math.log(max(rows, 1) / CELL_ROWS) / -math.log(max(0.5, 1 - apart(math.sqrt(2))))))
        together = (1 - apart(spread)) ** directions
        missed = (1 - recall) / 2
        rounds = 1 if together == 1 else math.ceil(math.log(missed) / math.log(1 - together))
        inside = 2 * normal.cdf(WINDOW) - 1
        chance = lambda k: math.comb(PROJECTIONS, k) * inside**k * (1 - inside) ** (PROJECTIONS - k)
        collisions = max(k for k in range(PROJECTIONS + 1) if sum(map(chance, range(k))) <= missed)
        return cls(cosine, spread, directions, rounds, collisions)

    def directions_of(self, size: int, seed: int, number: int) -> np.ndarray:
        return np.random.default_rng((seed, size)).standard_normal((size, number))

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """The cell of each vector in each round."""
        size, total = unit.shape[1], self.rounds * self.directions
        shift = np.random.default_rng(3).random(total)
        steps = np.floor(unit @ self.directions_of(size, 1, total) / (CELL_STEP * self.spread) + shift).astype(np.int64)
        cells = np.full((len(unit), self.rounds), size, np.uint64)
        for k in range(self.directions):
            cells = mix(cells * np.uint64(31) + steps[:, k :: self.directions].astype(np.uint64)) if self.directions else cells
        return cells.view(np.int64)


def _units(raw: list[bytes], kind: str) -> np.ndarray:
    vectors = np.frombuffer(b"".join(raw), kind).reshape(len(raw), -1).astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # no square leaves the range of a double
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def frequent_pairs(places: np.ndarray, width: float, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that lie within ``width`` of each other in at least ``least`` columns of ``places``, the smaller row first."""
    rows, columns = places.shape
    words, bits = -(-rows // 64), columns.bit_length()
    # Counters of all pairs, one bit of each counter per plane. They start so that the last plane is set by the collision number ``least``.
    start = (1 << bits) - least
    planes = [np.full((rows, words), -1 if start >> k & 1 else 0, np.int64).view(np.uint64) for k in range(bits + 1)]
    for column in places.T:
        order = np.argsort(column, kind="stable")
        before = np.zeros((rows + 1, words), np.uint64)  # bit j of row i: whether j is among the first i
        before[np.arange(1, rows + 1), order >> 6] = np.uint64(1) << (order & 63).astype(np.uint64)
        np.bitwise_or.accumulate(before, axis=0, out=before)
        ordered = column[order]
        carry = before[np.searchsorted(ordered, column + width, "right")] ^ before[np.searchsorted(ordered, column - width, "left")]
        for plane in planes:
            plane ^= carry
            carry &= ~plane
    row, word = np.nonzero(planes[-1])
    for low in range(0, len(row), VERIFIED // 64):
        of, at = row[low : low + VERIFIED // 64], word[low : low + VERIFIED // 64]
        found, bit = np.nonzero(np.unpackbits(planes[-1][of, at].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        a, b = of[found], at[found] * 64 + bit
        yield a[a < b], b[a < b]


def _smallest(rows: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row the smallest one it reaches by the links."""
    label = np.arange(rows)
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            return label


def _links_of_cells(search: Search, kind: str):
    """Per vector of each cell, how many others it is linked with for the first time, and the smallest one it reaches."""

    def linked(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids, copies, part = (table[c].to_numpy() for c in ("vec_id", "copies", "part"))
        unit, round_ = _units(table["vector"].to_pylist(), kind), table["round"][0].as_py()
        cells = np.frombuffer(b"".join(table["cells"].to_pylist()), np.int64).reshape(len(ids), -1)[:, :round_]
        places, number, links = unit @ search.directions_of(unit.shape[1], 2, PROJECTIONS), np.zeros(len(ids), np.int64), []
        across = part.min() != part.max()  # two parts of a split cell meet; each by itself is another group
        for a, b in frequent_pairs(places, WINDOW * search.spread, search.collisions):
            if across:
                a, b = a[part[a] != part[b]], b[part[a] != part[b]]
            near = np.einsum("ij,ij->i", unit[a], unit[b]) >= search.cosine
            a, b = a[near], b[near]
            links.append((a, b))
            new = ~(cells[a] == cells[b]).any(1)
            np.add.at(number, a[new], copies[b[new]])
            np.add.at(number, b[new], copies[a[new]])
        first = _smallest(len(ids), *map(np.concatenate, zip(*links))) if links else np.arange(len(ids))
        some = np.flatnonzero((number > 0) | (first != np.arange(len(ids))))
        return pa.table({"vec_id": pa.array(ids[some]), "n": pa.array(number[some]), "first": pa.array(ids[first[some]])})

    return linked


def _usable(kind: str):
    """The packed vector of each row, NULL where it has no direction."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = []
            for v in batch["embedding"]:
                values = v.values
                vector = values.to_numpy(zero_copy_only=False).astype(kind) if values is not None and not values.null_count else np.zeros(0)
                vectors.append((vector + 0.0).astype(kind).tobytes() if vector.any() and np.isfinite(vector).all() else None)  # -0 becomes 0
            yield pa.record_batch({"vec_id": batch["vec_id"], "vector": pa.array(vectors, pa.binary())})

    return packed


def _with_cells(search: Search, kind: str):
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, sizes = batch["vector"].to_pylist(), np.array([len(v) for v in batch["vector"].to_pylist()])
            cells: list[bytes] = [b""] * len(raw)
            for size in np.unique(sizes):  # vectors of another length never meet
                at = np.flatnonzero(sizes == size)
                for k, own in zip(at, search.cells(_units([raw[k] for k in at], kind))):
                    cells[k] = own.tobytes()
            rounds = [np.frombuffer(c, np.int64) for c in cells]
            yield pa.record_batch([*batch.columns, pa.array(cells, pa.binary()), pa.array(rounds, pa.list_(pa.int64()))], [*batch.schema.names, "cells", "cell_of"])

    return dealt


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors(vec_id, embedding)``.

    Vectors are linked when their cosine, in double precision, is ``cosine`` or
    more; no other pair is. A pair exactly at the limit is found with a chance
    of ``recall`` at least, a closer one almost surely. ``n_links`` counts the
    vectors linked directly; a component takes the smallest ``vec_id`` it
    reaches, and that vector is kept.

    Vectors that are NULL, zero or empty, or hold a NULL or a value that is not
    finite, are linked with nothing, nor are vectors of different lengths. A
    row without ``vec_id`` stands alone and is kept. Rows that repeat a
    ``vec_id`` count as one vector and get the same answer. Other columns are
    ignored.

    Equal vectors are compared once. A cell with too many different ones is
    split into parts, and every two parts meet in a task of their own; no pair
    leaves its task.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    kind = "<f4" if dict(vectors.dtypes)["embedding"] == "array<float>" else "<f8"
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(_usable(kind), "vec_id long, vector binary").checkpoint()
    usable = rows.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector")).where("vector IS NOT NULL")
    distinct = usable.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).checkpoint()
    search = Search.planned(distinct.count(), cosine, recall)

    columns = "vector binary, vec_id long, copies long, cells binary, cell_of array<long>"
    dealt = distinct.mapInArrow(_with_cells(search, kind), columns).select("*", F.posexplode("cell_of").alias("round", "cell")).drop("cell_of")
    sizes = dealt.groupBy("round", "cell").agg(F.count("*").alias("rows")).where("rows > 1")
    parts = F.when(F.col("rows") > 2 * CELL_ROWS, F.ceil(F.col("rows") / CELL_ROWS)).otherwise(1).cast("int")
    dealt = dealt.join(sizes.select("round", "cell", parts.alias("parts")), ["round", "cell"])
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    # Parts i and j meet in group (i, j); a part meets itself in group (i, i).
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    groups = dealt.withColumn("other", other).withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    group = ["round", "cell", "low", "high"]
    # Dealt by all four, so that the parts of one cell are compared by different tasks.
    links = groups.select(*group, "part", "vec_id", "copies", "vector", "cells").repartition(*group).groupBy(*group).applyInArrow(
        _links_of_cells(search, kind), "vec_id long, n long, first long"
    ).checkpoint()

    numbers = links.groupBy("vec_id").agg(F.sum("n").alias("n"))
    labels = components(links.select(F.col("vec_id").alias("a"), F.col("first").alias("b"))).withColumnRenamed("node", "vec_id")
    answers = distinct.join(numbers, "vec_id", "left").join(labels, "vec_id", "left").select(
        F.md5("vector").alias("digest"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
    known = usable.select("vec_id", F.md5("vector").alias("digest")).join(answers, "digest").drop("digest")
    return rows.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group all embeddings of cosine 0.95 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
