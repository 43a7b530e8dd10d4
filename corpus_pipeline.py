"""From raw documents to training tokens: filter, deduplicate, mix, encode.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before
kept, and the folder of tables. All but the last return the columns of
``documents``. ``run`` writes what each stage keeps under the session's
checkpoint folder and hands it on, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import mixing, near_duplicates, quality, suffixes, tokens
from tidewater.workspace import run_dir

LEAST_QUALITY = 0.3
LEAST_STRING = 100  # bytes of a string that only its first document keeps
TASK_BYTES = 4 << 20  # of text that a task encodes, until there are as many as MOST_TASKS
MOST_TASKS = 20_000


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject. NULL and empty texts, and repeated rows, are scored like all others."""
    model = quality.fitted_on_tables(spark, docs, sf_dir)
    scored = quality.score(docs.select(F.struct("*").alias("row")), model, ("row",), text_in="row")
    return scored.where(F.col("score") >= LEAST_QUALITY).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word runs, similarity of 0.8 or more.

    Texts without words are no duplicates of each other. Rows that repeat a
    ``doc_id`` are one document, and those without one all stay.
    """
    extra = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def drop_earlier_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings that an earlier one holds; those with nothing left go.

    Untouched documents stay as they are, NULL and empty texts included; so do
    rows without ``doc_id``. ``n_chars`` counts what is left.
    """
    found = suffixes.without_earlier(docs, LEAST_STRING, as_text=True).where("n_removed > 0").select("doc_id", F.col("kept").alias("rest"))
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(found, "doc_id", "left").where("rest IS NULL OR trim(rest) <> ''")
    return rows.select(with_text(F.col("row"), F.coalesce("rest", "row.text")).alias("row")).select("row.*")


def with_text(row: Column, text: Column) -> Column:
    """A row of ``documents`` with another text and the number of its characters."""
    return row.withField("text", text).withField("n_chars", F.length(text).cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix by source weights: a row for each time a document is drawn.

    Texts without words and rows without ``doc_id`` are never drawn; rows that repeat one are one document.
    """
    mixed = mixing.mixed_documents(docs).select(F.struct("*").alias("row"))
    return mixed.select(with_text(F.col("row"), F.col("row.text")).alias("row")).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with digests of the ids and of the text they decode to; NULL counts as empty.

    Encoding takes far longer than reading, so the texts are dealt out to more tasks than their files make.
    """
    vocabulary = tokens.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return tokens.encode_with_digests(docs.select("doc_id", "text").repartition(min(MOST_TASKS, 1 + size // TASK_BYTES)), vocabulary)


STAGES = [
    ("quality", drop_poor_texts),
    ("near_duplicates", drop_near_duplicates),
    ("earlier_strings", drop_earlier_strings),
    ("mixing", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
