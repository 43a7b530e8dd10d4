"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every document gets several short MinHash keys. For each of them all documents
are sorted by key, so that similar ones stand next to each other, and runs with
a common prefix become candidates. Links are confirmed on whole shingle sets.

A region of the order in which very many documents share a prefix, such as the
pages of one template, is searched one level deeper: by what sets each document
apart from the text that most of them share. These differences are short, and
they give the similarity of two documents exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.text import blocks, mix, ranges, sequences, words
from tidewater.workspace import shared_root

ORDERS = 10  # sorted orders, each with hash functions of its own
DEPTH = 2  # hash values in a key, which candidates share
WINDOW_DOCS = 1_024  # documents compared by their texts at once
WINDOW_SHINGLES = 2_000_000
PART_DOCS = 16_384  # documents compared by their differences at once
PART_SHINGLES = 4_000_000
SAMPLED = 7  # documents that tell what a crowded region has in common
BROADCAST_BYTES = 32 << 20

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, ORDERS * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingle_sets(block, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each row of the block."""
    hashes, bounds = sequences(words(block, lower=True), size, whole_if_short=True)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        s = np.sort(hashes[a:b])
        sets.append(s[np.concatenate(([True], s[1:] != s[:-1]))] if len(s) else s)
    return sets


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """Per document ``n_shingles``, a ``digest`` of its shingle set and the ``keys`` of all orders."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                sets = _shingle_sets(block, shingle)
                sizes = np.array([len(s) for s in sets])
                some = np.flatnonzero(sizes)
                keys, digests = [None] * len(sets), [None] * len(sets)
                if len(some):
                    members = np.concatenate(sets)
                    starts = (np.cumsum(sizes) - sizes)[some]
                    least = np.stack([np.minimum.reduceat(members * f, starts) for f in _FACTORS], axis=1)
                    raw = (least >> np.uint64(32)).astype(">u4").tobytes()
                    sums = np.stack([np.add.reduceat(mix(members ^ np.uint64(k)), starts) for k in (1, 2)], axis=1).tobytes()
                    for i, at in enumerate(some):
                        keys[at] = raw[4 * len(_FACTORS) * i : 4 * len(_FACTORS) * (i + 1)]
                        digests[at] = sums[16 * i : 16 * (i + 1)]
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(block.first, block.rows),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "keys": pa.array(keys, pa.binary()),
                })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        signed, "doc_id long, n_shingles long, digest binary, keys binary"
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate groups from rows sorted by region; a region has a bounded number of rows."""
    regions, ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in _with_end(batches):
        if batch is not None:
            regions, ids = np.concatenate((regions, batch["region"].to_numpy())), np.concatenate((ids, batch["doc_id"].to_numpy()))
        if not len(ids):
            continue
        bounds = np.append(np.flatnonzero(np.concatenate(([True], regions[1:] != regions[:-1]))), len(ids))
        bounds = bounds if batch is None else bounds[:-1]  # the last region may go on
        groups, done = [np.sort(ids[low:high]) for low, high in zip(bounds[:-1], bounds[1:])], int(bounds[-1])
        regions, ids = regions[done:], ids[done:]
        if groups:
            # A group is named by its members: orders that find the same group name it alike.
            names = [int(mix(g.astype(np.uint64)).sum(dtype=np.uint64).view(np.int64)) for g in groups]
            yield pa.record_batch({
                "group": pa.array(np.repeat(np.array(names, np.int64), [len(g) for g in groups])),
                "doc_id": pa.array(np.concatenate(groups)),
            })


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest index it is linked with, over any number of links."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    values, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    column = np.cumsum(counts > 1) - 1  # only shingles in two sets or more matter
    shared = counts[at] > 1
    owner, column = owner[shared], column[at[shared]]
    common, width = np.zeros((n, n), np.float32), 4_096
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (low, low + width))
        part = np.zeros((n, width), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    near = 100 * common >= percent * union
    label = np.arange(n)
    while True:
        least = np.where(near, label[None, :], n).min(1)
        least = np.minimum(label, least)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _confirmed(percent: int, shingle: int):
    """Links of each candidate group, from its members to their smallest fellow."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, ids, sets = np.zeros(0, np.int64), np.zeros(0, np.int64), []
        for batch in _with_end(batches):
            if batch is not None:
                for block in blocks(batch["text"]):
                    sets += _shingle_sets(block, shingle)
                groups = np.concatenate((groups, batch["group"].to_numpy()))
                ids = np.concatenate((ids, batch["doc_id"].to_numpy()))
            if not len(groups):
                continue
            bounds = np.append(np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1]))), len(groups))
            bounds = bounds if batch is None else bounds[:-1]
            a, b = [], []
            for low, high in zip(bounds[:-1], bounds[1:]):
                label = _linked(sets[low:high], percent)
                moved = np.flatnonzero(label != np.arange(high - low))
                a.append(ids[low:high][moved])
                b.append(ids[low:high][label[moved]])
            done = int(bounds[-1])
            groups, ids, sets = groups[done:], ids[done:], sets[done:]
            if a and sum(map(len, a)):
                yield pa.record_batch({"a": pa.array(np.concatenate(a)), "b": pa.array(np.concatenate(b))})

    return links


def _packed_sets(shingle: int):
    """The text's shingle set, packed; other columns stay."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for block in blocks(batch["text"]):
                rows = batch.slice(block.first, block.rows)
                yield rows.set_column(at, "shingles", pa.array([s.tobytes() for s in _shingle_sets(block, shingle)], pa.binary()))

    return packed


def _common_text(table: pa.Table) -> pa.Table:
    """What most of a region's sampled documents hold, and the one of them that is closest to it."""
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    common = values[2 * counts > len(sets)]
    centre = min(range(len(sets)), key=lambda i: (len(np.setxor1d(sets[i], common, assume_unique=True)), table["doc_id"][i].as_py()))
    return pa.table({
        "region": table["region"].slice(0, 1), "common": pa.array([common.tobytes()], pa.binary()),
        "centre": pa.array([table["doc_id"][centre].as_py()], pa.int64()), "centre_set": pa.array([sets[centre].tobytes()], pa.binary()),
    })


def _near(size: np.ndarray, other: np.ndarray, apart: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes are linked if so many shingles are in only one of them."""
    return 100 * (size + other - apart) >= percent * (size + other + apart)


APART = "region long, doc_id long, size long, apart binary, centre long, central boolean"


def _differences(percent: int, shingle: int):
    """How each document differs from its region's common text, and whether it is linked with the region's centre."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A document has a row for each of its regions, mostly side by side: equal neighbours are one text here.
            text = batch["text"]
            new = pc.fill_null(pc.not_equal(text[1:], text[:-1]), True).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.concatenate((np.ones(min(len(text), 1), bool), new, [True])))
            for block in blocks(text.take(pa.array(starts[:-1]))):
                bounds = starts[block.first : block.first + block.rows + 1]
                rows, sets = batch.slice(bounds[0], bounds[-1] - bounds[0]), _shingle_sets(block, shingle)
                sizes, apart, central = [], [], []
                for i, common, centre in zip(np.repeat(np.arange(block.rows), np.diff(bounds)), rows["common"], rows["centre_set"]):
                    own, common, centre = sets[i], *(np.frombuffer(x.as_buffer(), np.uint64) for x in (common, centre))
                    sizes.append(len(own))
                    apart.append(np.setxor1d(own, common, assume_unique=True).tobytes())
                    central.append(bool(_near(len(own), len(centre), len(np.setxor1d(own, centre, assume_unique=True)), percent)))
                yield pa.record_batch({
                    "region": rows["region"], "doc_id": rows["doc_id"], "size": pa.array(sizes, pa.int64()), "apart": pa.array(apart, pa.binary()),
                    "centre": rows["centre"], "central": pa.array(central, pa.bool_()),
                })

    return compared


def _set_apart(texts: DataFrame, regions: DataFrame, common: DataFrame, percent: int, shingle: int) -> DataFrame:
    """``APART`` for every document and each of its ``regions``.

    One Python step does it all: each further one would hold a worker of its own in every task.
    """
    return (
        texts.join(regions, "doc_id").select("doc_id", "text", F.explode("regions").alias("region")).join(common, "region")
        .select("region", "doc_id", "text", "common", "centre", "centre_set").mapInArrow(_differences(percent, shingle), APART)
    )


def _compared_parts(percent: int):
    """Links of the asking documents of one part of a region with all documents of another one.

    Differences of a region are all against the same text. So what two
    documents do not share is what their differences do not share.
    """

    def linked(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        asks = table["asks"].to_numpy()
        ids, sizes, central = (table[c].to_numpy() for c in ("doc_id", "size", "central"))
        apart = [np.frombuffer(x, np.uint64) for x in table["apart"].to_pylist()]
        lengths = np.array([len(x) for x in apart])
        nodes, node = np.unique(ids, return_inverse=True)
        label = np.arange(len(nodes))
        if central.any():
            label[node[central]] = node[central].min()  # these belong together already
        questions, others = np.flatnonzero(asks), np.flatnonzero(~asks)
        if len(questions) and len(others):
            held = np.concatenate([apart[i] for i in others])
            owner = np.repeat(np.arange(len(others)), lengths[others])
            order = np.argsort(held, kind="stable")
            held, owner = held[order], owner[order]
            for i in questions:
                low, high = np.searchsorted(held, apart[i], "left"), np.searchsorted(held, apart[i], "right")
                shared = np.bincount(owner[ranges(low, high - low)], minlength=len(others))
                near = _near(sizes[i], sizes[others], lengths[i] + lengths[others] - 2 * shared, percent)
                met = np.unique(np.append(label[node[others[near]]], label[node[i]]))
                if len(met) > 1:
                    label[np.isin(label, met)] = met[0]
        moved = np.flatnonzero(label != np.arange(len(nodes)))
        return pa.table({"a": pa.array(nodes[moved]), "b": pa.array(nodes[label[moved]])})

    return linked


def _crowded_links(members: DataFrame, texts: DataFrame, percent: int, shingle: int) -> DataFrame:
    """All links inside the regions of ``members(region, doc_id)``, as links that join the same documents.

    Most documents of a region are often linked with its centre. Only the
    others ask, part by part, which documents they are linked with. Texts are
    read where they lie while the lists of documents are small enough to go
    to them; ``texts`` may repeat a document.
    """
    def bounded(df: DataFrame, row_bytes: int) -> DataFrame:
        """A table with a row per region, broadcast only if it is small."""
        return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df

    sampled = members.groupBy("region").agg(*[F.min(F.struct(F.xxhash64(F.lit(k), "doc_id").alias("h"), "doc_id")).alias(f"s{k}") for k in range(SAMPLED)])
    sampled = sampled.select("region", F.explode(F.array_distinct(F.array(*[f"s{k}.doc_id" for k in range(SAMPLED)]))).alias("doc_id")).checkpoint()
    common = (
        texts.join(bounded(sampled, 16), "doc_id").select("region", "doc_id", "text")
        .mapInArrow(_packed_sets(shingle), "region long, doc_id long, shingles binary")
        .groupBy("region").applyInArrow(_common_text, "region long, common binary, centre long, centre_set binary").checkpoint()
    )
    set_bytes = common.agg(F.max(F.octet_length("common") + F.octet_length("centre_set"))).first()[0] or 0
    regions = members.groupBy("doc_id").agg(F.collect_list("region").alias("regions")).checkpoint()  # one for each order at most
    apart = _set_apart(texts, bounded(regions, 40 + 8 * ORDERS), bounded(common, set_bytes), percent, shingle).checkpoint()
    asking = apart.groupBy("region").agg(
        F.count_if(~F.col("central")).alias("asking"), F.count("*").alias("docs"), F.sum(F.octet_length("apart") / 8).alias("shingles")
    ).where("asking > 0")
    parts = F.ceil(F.greatest(F.col("docs") / PART_DOCS, F.col("shingles") / PART_SHINGLES)).cast("int")
    asking = asking.select("region", F.greatest(parts, F.lit(1)).alias("parts"), F.greatest(F.ceil(parts * F.col("asking") / F.col("docs")).cast("int"), F.lit(1)).alias("asking_parts"))
    rows = apart.join(bounded(asking.checkpoint(), 16), "region")
    part = lambda of: F.pmod(F.xxhash64("doc_id"), of).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    columns = ["region", "doc_id", "size", "apart", "central"]
    questions = rows.where(~F.col("central")).select(*columns, F.lit(True).alias("asks"), part("asking_parts").alias("from"), every("parts").alias("to"))
    answers = rows.select(*columns, F.lit(False).alias("asks"), part("parts").alias("to"), every("asking_parts").alias("from"))
    links = questions.unionByName(answers).groupBy("region", "from", "to").applyInArrow(_compared_parts(percent), "a long, b long")
    return apart.where("central").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).union(links)


def _links(groups: DataFrame, texts: DataFrame, percent: int, shingle: int) -> DataFrame:
    return (
        groups.join(texts, "doc_id").select("group", "doc_id", "text")
        .repartition("group").sortWithinPartitions("group", "doc_id")
        .mapInArrow(_confirmed(percent, shingle), "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs(doc_id, text)``.

    Documents are linked when the Jaccard similarity of their sets of
    ``shingle``-word runs (A-Z in lower case) is ``percent`` percent or more;
    a component takes the smallest ``doc_id`` it reaches, and that document is
    kept. Texts with fewer words count as one run. NULL texts, and texts
    without words, have no runs and stand alone. A row without ``doc_id``
    stands alone and is kept; repeated rows get the same answer. Other columns
    are ignored.

    Equal sets are joined by digest before the search. Two different sets meet
    if any of the orders puts them side by side, which for pairs exactly at the
    limit fails about once in 300,000 (at 85 percent) or 27,000 (at 80); more
    similar pairs fail less often. All that meet are compared, however many
    documents are alike.
    """
    shared_root(docs.sparkSession)
    signed = signatures(docs, shingle).checkpoint()
    known = signed.where("doc_id IS NOT NULL AND digest IS NOT NULL")
    first = known.groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "keys")).alias("of"))
    orders = F.expr(f"transform(sequence(0, {ORDERS - 1}), i -> xxhash64(i, substring(of.keys, i * {4 * DEPTH} + 1, {4 * DEPTH})))")
    keyed = first.select(F.explode(orders).alias("region"), "of.doc_id", "of.n_shingles")
    sizes = keyed.groupBy("region").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles")).where("docs > 1")
    crowded = (F.col("docs") > WINDOW_DOCS) | (F.col("shingles") > WINDOW_SHINGLES)
    members = keyed.join(sizes.select("region", crowded.alias("crowded")), "region").select("region", "doc_id", "crowded").checkpoint()
    runs = (
        members.where("NOT crowded").repartition("region").sortWithinPartitions("region")
        .mapInArrow(_runs, "group long, doc_id long").distinct()
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    links, members = _links(runs, texts.dropDuplicates(["doc_id"]), percent, shingle), members.where("crowded").select("region", "doc_id")
    if not members.isEmpty():
        links = links.union(_crowded_links(members, texts, percent, shingle))
    labels = components(links).withColumnRenamed("node", "first_id")
    ids = first.select("digest", F.col("of.doc_id").alias("first_id"))
    return (
        signed.select("doc_id", "n_shingles", "digest").join(ids, "digest", "left").join(labels, "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group all documents that share 85 percent of their three-word runs."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), shingle=3, percent=85)
