"""Every stage of the corpus pipeline on small tables with odd rows. All texts here are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidewater.llm import mixing, quality

# Columns beside those of the documents table, with names that the stages use themselves.
EXTRA = "size long, _id long, kept boolean, score double, row string, draw int, left string"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}"


@pytest.fixture(scope="module")
def prose():
    pick = random.Random(8)
    vocabulary = ["".join(pick.choice("abdeéiklnoßrstu") for _ in range(pick.randint(3, 9))) for _ in range(700)]
    return lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))


@pytest.fixture(scope="module")
def table(spark):
    return lambda texts: spark.createDataFrame(
        [(i, t, "xx", f"s{(i or 0) % 4}" if i != 3 else None, len(t or ""), 7, 8, True, 0.5, "r", 9, "l") for i, t in texts], SCHEMA)


def rows_of(df):
    return sorted(((r.doc_id, r.text, r.n_chars) for r in df.collect()), key=str)


def test_all_stages_keep_any_columns_and_accept_an_empty_table(spark, table, prose, sf001):
    for texts in ([], [(1, prose(80)), (1, prose(80)), (2, None), (3, ""), (None, "no id"), (4, prose(30_000))]):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, table(texts), sf001)
            assert found.schema.simpleString() == table([]).schema.simpleString(), name
            assert all(tuple(r)[5:] == (7, 8, True, 0.5, "r", 9, "l") for r in found.collect())


def test_poor_texts_go_and_good_ones_stay(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    left = corpus_pipeline.drop_poor_texts(spark, docs, sf01).select("doc_id", F.lit(1).alias("stays"))
    judged = spark.read.parquet(f"{sf01}/labels.parquet").join(left, "doc_id", "left").collect()
    assert sum((r.quality == 1) == (r.stays == 1) for r in judged) / len(judged) > 0.95


def test_rows_pass_with_one_copy_of_their_text(spark, table, prose, sf001):
    docs = table([(1, prose(80)), (2, None), (3, "")])
    model = quality.fitted_on_tables(spark, docs, sf001)
    plain = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    whole = quality.score(docs.select(F.struct("*").alias("row")), model, ("row",), text_in="row")
    assert {r.row.doc_id: r.score for r in whole.collect()} == plain
    # Each Python step of a task holds a worker of its own, whose memory stays taken.
    plan = corpus_pipeline.drop_earlier_strings(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "EvalPython" not in plan


def test_one_of_each_group_of_near_duplicates_stays(spark, table, prose):
    first, other = prose(200), prose(50)
    texts = [(5, first), (2, first + " end"), (9, re.sub("[a-z]", lambda m: m[0].upper(), first)), (4, other), (7, other), (1, None), (3, ""), (6, ""), (None, other)]
    left = corpus_pipeline.drop_near_duplicates(spark, table(texts), "")
    assert rows_of(left) == rows_of(table([(2, first + " end"), (4, other), (1, None), (3, ""), (6, ""), (None, other)]))


def test_earlier_strings_go_and_no_other_character_does(spark, table):
    shared = "ß" * 80  # 160 bytes
    texts = [(1, f"a {shared} b"), (2, f"own \ufffd text {shared}é"), (3, f"a {shared} b"), (4, "\ufffd"), (5, None), (6, ""), (None, shared)]
    found = rows_of(corpus_pipeline.drop_earlier_strings(spark, table(texts), ""))
    # The space before the run belongs to a string of the first document too, and so does the first byte of é, whose rest goes with it.
    assert found == sorted([(1, f"a {shared} b", 84), (2, "own \ufffd text", 10), (4, "\ufffd", 1), (5, None, None), (6, "", 0), (None, shared, 80)], key=str)


def test_the_mix_draws_documents_whole_or_cut(spark, table, prose):
    texts = [(i, prose(20 + i)) for i in range(1, 40)] + [(50, None), (51, " "), (None, "no id"), (1, prose(21))]
    docs = table(texts)
    known = {}
    for i, text in texts:
        known.setdefault(i, []).append(text)
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert all(any(" ".join(t.split()).startswith(" ".join(r.text.split())) for t in known[r.doc_id]) and r.n_chars == len(r.text) for r in mixed)
    assert not {50, 51, None} & {r.doc_id for r in mixed}
    words = sum(len(r.text.split()) for r in mixed)
    assert words == sum(d["words"] for r in mixing.mixture(docs).collect() for d in r.draws)


def test_sources_take_their_weights_in_turn_and_share_what_others_cannot_use(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 30), ("a", 0)], "source string, size long")
    targets = {r.source: (r.source_size, r.target) for r in mixing.source_targets(sizes).collect()}
    # 360 words by weights 3, 1, 2, 3: a ends at 20 and NULL at 60, which leaves 280 for b and c.
    assert targets == {"a": (10, 20.0), None: (30, 60.0), "b": (100, pytest.approx(280 / 3)), "c": (100, pytest.approx(560 / 3))}


def test_tokens_are_those_of_each_text(spark, table, prose):
    texts = [(1, prose(50)), (2, None), (3, ""), (1, "again"), (None, "x y"), (4, prose(20_000))]
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = corpus_pipeline.encode_texts(spark, table(texts), "").collect()
    assert sorted((str(r.doc_id), r.token_ids) for r in found) == sorted((str(i), exact.encode(t or "", add_special_tokens=False).ids) for i, t in texts)
