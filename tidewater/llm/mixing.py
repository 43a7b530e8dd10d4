"""Mixing the sources of a corpus to target weights.

The documents of a source fall into blocks. A source's target says how many of
its blocks the mix draws, several passes over the source included. A splitting
tree deals these quotas to the output shards: each node halves its blocks at
the middle of a random order, so the blocks per source on either side follow
the multivariate hypergeometric law and add up exactly. Half of a random order
is in random order again, so one order serves all levels, and a block finds its
way down the tree by its place. Every shard then gets blocks of its own,
shuffled inside it. All steps are DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.relational import number_within
from tidewater.workspace import shared_root

WORD = r"[^\x20\x09-\x0D]+"
SHARD_WORDS = 10_000_000
BLOCKS_PER_SHARD = 64
RANGE_BITS = 12  # leading bits of a random hash that name its range; ranges are added up before their rows


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, passes: float = 2
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` (both in words) from ``sizes(source, size)``.

    Sources in order of their names, NULL last, take the ``weights`` in turn
    and share ``share`` times all words by weight. No target exceeds ``passes``
    times its source; the excess is shared by weight among the others.
    """
    shared_root(sizes.sparkSession)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("_all", F.lit(0))
    numbered = number_within(sources, "_all", F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    numbered = numbered.select("source", "source_size", turn.alias("_weight"), (F.col("source_size") * passes).alias("_most")).checkpoint()
    total = (numbered.agg(F.sum("source_size")).first()[0] or 0) * min(share, passes)
    level = 0.0  # words per unit of weight; it rises as sources reach their bound
    while True:
        full = F.col("_most") <= F.lit(level) * F.col("_weight")
        at_most, open_ = numbered.agg(F.sum(F.when(full, F.col("_most"))), F.sum(F.when(~full, F.col("_weight")))).first()
        higher = (total - (at_most or 0)) / open_ if open_ else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return numbered.select("source", "source_size", F.least("_most", F.lit(level) * F.col("_weight")).alias("target"))


def _with_total_before(rows: DataFrame, keys: list[str], order: Column, size: str, name: str) -> DataFrame:
    """``rows`` with the total of ``size`` over those of equal ``keys`` that come earlier by ``order``, a random hash.

    Ranges of hashes are added up first, and then the rows inside each, so no
    task sorts all rows of a key.
    """
    earlier = lambda column, *of: F.coalesce(F.sum(column).over(Window.partitionBy(*of[:-1]).orderBy(*of[-1]).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumn("_order", order).withColumn("_range", F.struct(*keys, F.shiftright("_order", 64 - RANGE_BITS).alias("_of")))
    totals = rows.groupBy("_range").agg(F.sum(size).alias("_total"))
    totals = totals.select(F.col("_range").alias("_known"), earlier("_total", *[F.col("_range")[k] for k in keys], [F.col("_range._of")]).alias("_ahead"))
    inside = rows.withColumn("_inside", earlier(size, "_range", ["_order", "_block"]))
    return inside.join(totals, F.col("_range") == F.col("_known")).select(*rows.drop("_order", "_range").columns, (F.col("_ahead") + F.col("_inside")).alias(name))


def _leaf(place: Column, n: int, levels: int) -> Column:
    """The leaf that a block reaches in a tree of ``levels`` splits, by its place in the random order of ``n`` blocks."""

    def split(node: Column, _: Column) -> Column:
        half = F.shiftright(node["n"] + 1, 1)
        right = node["place"] >= half
        return F.struct(
            F.when(right, node["place"] - half).otherwise(node["place"]).alias("place"), F.when(right, node["n"] - half).otherwise(half).alias("n"),
            (2 * node["leaf"] + right.cast("long")).alias("leaf"),
        )

    root = F.struct(place.cast("long").alias("place"), F.lit(n).cast("long").alias("n"), F.lit(0).cast("long").alias("leaf"))
    return F.aggregate(F.array_repeat(F.lit(0), levels), root, split)["leaf"].cast("int")


def draw(sizes: DataFrame, targets: DataFrame, seed: int = 0, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Rows of ``sizes(doc_id, source, size)`` with ``source_size``, ``target`` and their ``draws``.

    ``draws`` lists for each time the mix takes the document its ``pass`` over
    the source, the output ``shard`` and the ``words`` taken. Where a source's
    target ends inside a document, only its first words are taken, so every
    source meets its target to the word. The same seed gives the same mix.
    """
    words = targets.agg(F.sum("target")).first()[0] or 0.0
    levels = max(0, math.ceil(math.log2(max(1.0, words / shard_words))))
    block_words = max(1.0, words / (BLOCKS_PER_SHARD << levels))
    hashed = lambda *of: F.xxhash64(F.lit(seed), *of)

    n_blocks = F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words))
    known = targets.select(F.col("source").alias("_source"), "source_size", "target")
    docs = sizes.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    docs = docs.withColumn("_block", F.pmod(hashed(F.lit("block"), F.col("doc_id")), n_blocks))
    in_block = Window.partitionBy("source", "_block").orderBy(hashed(F.lit("doc"), F.col("doc_id")), "doc_id")
    docs = docs.withColumn("_before", F.sum("size").over(in_block.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))

    blocks = docs.groupBy("source", "_block").agg(
        F.sum("size").alias("_size"), F.first("source_size").alias("source_size"), F.first("target").alias("target")
    ).where("_size > 0")
    passes = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("target") / F.col("source_size")) - 1).cast("int"))
    quotas = blocks.withColumn("_pass", F.explode(passes)).checkpoint()
    quotas = _with_total_before(quotas, ["source", "_pass"], hashed(F.lit("order"), F.col("_pass"), F.col("_block")), "_size", "_start")
    start = F.col("_pass") * F.col("source_size") + F.col("_start")
    quotas = quotas.withColumn("_words", F.least(F.col("_size"), F.round("target").cast("long") - start)).where("_words > 0")
    quotas = quotas.select("source", "_block", "_pass", "_words", F.lit(1).alias("_one")).checkpoint()
    quotas = _with_total_before(quotas, [], hashed(F.lit("tree"), F.col("source"), F.col("_pass"), F.col("_block")), "_one", "_place")
    quotas = quotas.withColumn("_shard", _leaf(F.col("_place"), quotas.count(), levels))
    drawn = quotas.groupBy(F.col("source").alias("_source"), F.col("_block").alias("_of")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_pass").alias("pass"), F.col("_shard").alias("shard"), F.col("_words").alias("words")))).alias("draws")
    )
    left = lambda d: F.least(F.col("size"), d["words"] - F.col("_before"))
    own = F.transform("draws", lambda d: F.struct(d["pass"].alias("pass"), d["shard"].alias("shard"), left(d).alias("words")))
    return (
        docs.join(drawn, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_of")), "left")
        .withColumn("draws", F.coalesce(F.filter(own, lambda d: d["words"] > 0), F.array().cast("array<struct<pass:int,shard:int,words:bigint>>")))
        .select("doc_id", "source", "size", "source_size", "target", "draws")
    )


def mixture(docs: DataFrame, seed: int = 0) -> DataFrame:
    """What the mix takes of each document of ``docs(doc_id, text, source)``; see ``draw``.

    NULL and empty texts have size 0 and are never drawn; rows of a NULL source
    form a source of their own. Rows that repeat a ``doc_id`` count as one
    document, rows without one are left out, other columns are ignored.
    """
    shared_root(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).where("doc_id IS NOT NULL")
    sizes = sizes.groupBy("doc_id").agg(F.max(F.struct("size", "source")).alias("of")).select("doc_id", "of.source", "of.size").checkpoint()
    return draw(sizes, source_targets(sizes), seed)


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: a row of ``docs`` for each time it is drawn, dealt to shards and shuffled inside them.

    A document of which only some words are taken is cut behind them. All
    columns stay, whatever their names.
    """
    taken = mixture(docs, seed).select("doc_id", "size", F.explode("draws").alias("draw"))
    unique = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).select("doc_id", F.struct("*").alias("row"))
    cut = F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("draw.words").cast("int")), " ")
    text = F.when(F.col("draw.words") < F.col("size"), cut).otherwise(F.col("row.text"))
    return (
        unique.join(taken, "doc_id").select("doc_id", "draw", F.col("row").withField("text", text).alias("row"))
        .repartition("draw.shard").sortWithinPartitions("draw.shard", F.xxhash64(F.lit(seed), "draw.pass", "doc_id"))
        .select("row.*")
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix by source weights 3, 1, 2 takes."""
    mix = mixture(spark.read.parquet(f"{tables}/documents.parquet"))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda s, d: s + d["words"])
    return mix.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
