"""Corpus operators against plain computations on small tables, odd rows included.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm import exchange, fingerprints, licences, mixing, near_duplicates, passages, quality, search, suffixes, tokens, toxicity
from tidewater.llm.text import LETTERS, blocks, words

WORD = re.compile(r"[^ \t-\r]+")
SCHEMA = "doc_id long, text string, source string, score double, copy boolean"


@pytest.fixture(scope="module")
def rows():
    """Prose of a few hundred words with copies, edits, shared passages, empty, blank, NULL and very long texts."""
    pick = random.Random(4)
    vocabulary = ["".join(pick.choice("abdeéiklnoßrstu") for _ in range(pick.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
    texts, passage = [prose(pick.randint(40, 160)) for _ in range(30)], prose(60)
    texts += [texts[0], texts[0], texts[1].replace(" ", "  ", 3), " ".join([*texts[2].split()[:-2], "new", "end"])]
    texts += [f"{texts[3]} {passage}", f"{passage}\n{texts[4]}", f"{passage} {passage}", prose(9_000)]
    texts += [None, "", " \n ", "one", "one two", "a" * 300, "x" * 120 + "é" * 90]
    return [(i * 7 % 1009, t, f"s{i % 3}" if i % 5 else None, 1.0, True) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_are_the_components_of_all_linked_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").lower().replace("É", "é"))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    smallest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    smallest[a] = min(smallest[a], smallest[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    assert found == {i: (len(sets[i]), c, c == i) for i, c in smallest.items()}


def test_near_duplicates_are_found_among_many_pages_of_one_template(spark):
    template, pages, pairs = " ".join(f"t{k}" for k in range(180)), 20_000, 2_000
    own = [[f"p{i}w{k}" for k in range(20)] for i in range(pages)]
    for i in range(pairs):
        own[pages - 1 - i][:10] = own[i][:10]  # 190 of 210 words in common; other pages share 180 of 220
    docs = spark.createDataFrame([(i, f"{template} {' '.join(w)}") for i, w in enumerate(own)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, 1, 85).collect()}
    assert found == {i: pages - 1 - i if i >= pages - pairs else i for i in range(pages)}


def test_texts_are_set_apart_from_their_regions_by_one_python_step(spark):
    """Each Python step of a task holds a worker of its own, whose memory stays taken."""
    texts = spark.createDataFrame([(1, "a b c d"), (2, "a b c x"), (1, "y"), (3, "y"), (2, None), (9, "in no region")], "doc_id long, text string").coalesce(1)
    regions = spark.createDataFrame([(1, [7, 8]), (2, [7]), (3, [7, 8])], "doc_id long, regions array<long>")
    sets = {t: near_duplicates._shingle_sets(next(blocks(pa.array([t]))), 1)[0] for t in ("a b c d", "a b c x", "a b c", "y", "")}
    common = spark.createDataFrame([(7, sets["a b c"].tobytes(), 1, sets["a b c d"].tobytes()), (8, sets["y"].tobytes(), 3, sets["y"].tobytes())], "region long, common binary, centre long, centre_set binary")
    found = near_duplicates._set_apart(texts, F.broadcast(regions), F.broadcast(common), 60, 1)
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    apart = lambda text, other: np.setxor1d(sets[text], sets[other]).tobytes()
    wanted = [(7, 1, 4, apart("a b c d", "a b c"), 1, True), (8, 1, 4, apart("a b c d", "y"), 3, False), (7, 2, 4, apart("a b c x", "a b c"), 1, True)]
    wanted += [(7, i, 1, apart("y", "a b c"), 1, False) for i in (1, 3)] + [(8, i, 1, b"", 3, True) for i in (1, 3)] + [(7, 2, 0, apart("", "a b c"), 1, False)]
    assert sorted((r.region, r.doc_id, r["size"], bytes(r.apart), r.centre, r.central) for r in found.collect()) == sorted(wanted)


@pytest.mark.parametrize("pages", [3_000, 20_000])
def test_near_duplicates_are_found_among_pages_that_differ_in_common_words_only(spark, pages):
    """Every word that sets pages apart is held by hundreds of them, so no rare word brings a pair together."""
    template, pick, pairs = " ".join(f"t{k}" for k in range(180)), random.Random(5), pages // 10
    own = [pick.sample(range(500), 20) for _ in range(pages)]
    for i in range(pairs):
        kept = own[i][:12]
        own[pages - 1 - i] = kept + pick.sample(sorted(set(range(500)) - set(own[i])), 8)  # 192 of 208 words in common
    docs = spark.createDataFrame([(i, f"{template} {' '.join(f'w{k}' for k in w)}") for i, w in enumerate(own)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, 1, 90).collect()}
    sets, label = np.zeros((pages, 500), np.float32), np.arange(pages)
    for i, w in enumerate(own):
        sets[i, w] = 1
    for low in range(0, pages, 500):  # all pairs; 40 words less what they share, twice, set them apart
        shared = sets[low : low + 500] @ sets.T
        for a, b in zip(*np.nonzero(100 * (180 + shared) >= 90 * (220 - shared))):
            if label[low + a] != label[b]:
                label[label == max(label[low + a], label[b])] = min(label[low + a], label[b])
    assert found == {i: int(c) for i, c in enumerate(label)} and len(set(found.values())) <= pages - pairs


def test_repeated_passages_go_everywhere(docs, rows):
    words = {i: WORD.findall(t or "") for i, t, *_ in rows}
    runs = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    for r in passages.without_repeats(docs, 35).collect():
        own = words[r.doc_id]
        gone = {k + j for k in range(len(own) - 34) if runs[tuple(own[k : k + 35])] > 1 for j in range(35)}
        assert (r.n_words, r.n_removed, r.text) == (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))


@pytest.mark.parametrize("sorted_bytes", [suffixes.SORTED_BYTES, 50])
def test_earlier_strings_go_from_later_documents(docs, rows, sorted_bytes):
    found, seen = {r.doc_id: r for r in suffixes.without_earlier(docs, 50, sorted_bytes).collect()}, set()
    for i, raw in sorted((i, (t or "").encode()) for i, t, *_ in rows):
        gone = bytearray(len(raw))
        for k in range(len(raw) - 49):
            if raw[k : k + 50] in seen:
                gone[k : k + 50] = b"\1" * 50
        seen |= {raw[k : k + 50] for k in range(len(raw) - 49)}
        r = found.pop(i)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(raw), sum(gone), len(re.findall(b"\1+", gone)))
        assert bytes(r.kept) == bytes(b for b, g in zip(raw, gone) if not g)
    assert not found


def test_neighbourhoods_of_a_common_line_are_not_sorted_by_one_task():
    ids, hashes = np.arange(3_000), np.repeat(np.array([7, 8], np.uint64), [2_990, 10]) << np.uint64(32)
    at, marks = suffixes._settled(ids, np.zeros(3_000, np.int32), hashes | ids.astype(np.uint64), hashes, 100)
    fates = dict(zip(at.tolist(), (marks % 3).tolist()))
    assert fates == {i: suffixes.DEALT if i < 2_990 else suffixes.SORTED for i in range(3_000)}


def test_a_passage_of_many_documents_leaves_each_task_about_once():
    sender, keys, sent = passages._Sender(7), np.arange(20, dtype=np.uint64) << np.uint64(40), 0
    marked = Counter()
    for block in range(30):  # each of 100 documents holds the same 20 runs and one of its own
        docs, places = np.repeat(np.arange(100), 21), np.tile(np.arange(21), 100)
        own = (np.arange(100, dtype=np.uint64) + np.uint64(100 * block + 1_000)) << np.uint64(40)
        runs = np.column_stack((np.tile(keys, (100, 1)), own)).ravel()
        told, packed = sender.rows(np.arange(100) + 100 * block, docs, places, runs)
        sent += sum(len(k) // 8 for k in packed["keys"].to_pylist())
        marked.update(len(p) // 4 for p in told["places"].to_pylist())
    assert sent == 20 + 30 * 100 and marked == {2_000: 30}


def test_a_task_remembers_the_least_document_of_common_keys():
    pick, met, least = np.random.default_rng(6), exchange.Met(), {}
    for _ in range(20):
        ids, keys, checks = pick.integers(0, 1_000, 300), pick.integers(0, 40, 300).astype(np.uint64), pick.integers(0, 2, 300).astype(np.uint64)
        later, again = met.meet(ids, keys, checks)
        counts = Counter(zip(keys.tolist(), checks.tolist()))
        for i, key in zip(ids.tolist(), zip(keys.tolist(), checks.tolist())):
            least[key] = min(i, least.get(key, i))
        own = list(zip(keys.tolist(), checks.tolist()))
        assert all(i > least[key] for i, key, x in zip(ids.tolist(), own, later) if x)  # never without a smaller one
        assert all(x for key, x in zip(own, again) if counts[key] > 1)


def test_strings_common_to_many_documents_stay_in_the_first(spark):
    """Half of the texts hold one line, between words of their own; a third are copies of one text."""
    line = "this line of made up words stands in every second document of the table and is longer than fifty bytes"
    texts = [f"copy {line}" if i % 3 == 0 else f"own{i} before {line} after own{i}" if i % 2 else f"only own{i}" for i in range(1_500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        starts = {text[k : k + 50] for k in range(len(text) - 49)}
        expected[i] = len({k + j for k in range(len(text) - 49) if text[k : k + 50] in seen for j in range(50)})
        seen |= starts
    for sorted_bytes in (suffixes.SORTED_BYTES, 5_000):
        assert {r.doc_id: r.n_removed for r in suffixes.without_earlier(docs, 50, sorted_bytes).collect()} == expected


def test_suffixes_are_sorted_to_any_depth():
    pick = random.Random(3)
    for _ in range(200):
        text, depth = [pick.randint(1, pick.choice([1, 2, 5])) for _ in range(pick.randint(0, 60))], pick.randint(1, 70)
        order = suffixes.suffix_order(np.array(text, np.int64), depth).tolist()
        prefixes = [text[i : i + depth] for i in order]
        assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)


def test_tokens_are_those_of_the_tokenizers_library(spark):
    library = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference, vocabulary, pick = library.Tokenizer.from_file(path), tokens.load(path), random.Random(1)
    odd = "aaab cde thein  \n\t'sré ñ漢１½ß\x1c\x85😀👩‍👧́%$#12"
    texts = ["".join(pick.choice(odd) for _ in range(pick.randint(0, 90))) for _ in range(600)]
    texts += ["a" * 5_000, " " * 900, "<|endoftext|>x <|endoftext|>", "", None, "I'll don't WE'RE"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    digests = {r.doc_id: r for r in tokens.encode_with_digests(docs, vocabulary).collect()}
    for r in tokens.decode(tokens.encode(docs, vocabulary), vocabulary).collect():
        ids = reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.decoded == (texts[r.doc_id] or "")
        found, sha = digests[r.doc_id], lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert (found.token_ids, found.n_tokens) == (ids, len(ids))
        assert (found.ids_sha256, found.decoded_sha256) == (sha(",".join(map(str, ids))), sha(r.decoded))


def test_sources_meet_their_targets_to_the_word(docs, rows):
    mix = mixing.mixture(docs).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    assert {r.doc_id: r["size"] for r in mix} == sizes
    by_source: dict = {}
    for r in mix:
        taken = sum(d["words"] for d in r.draws)
        assert taken <= 2 * r["size"]
        by_source.setdefault(r.source, [r.target, 0])[1] += taken
    assert all(abs(target - taken) <= 1 for target, taken in by_source.values())
    assert sum(t for t, _ in by_source.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert sorted(mixing.mixture(docs).collect()) == sorted(mix)
    drawn = mixing.mixed_documents(docs)
    assert drawn.columns == docs.columns and drawn.count() == sum(len(r.draws) for r in mix)


def test_targets_follow_the_weights_and_excess_goes_to_the_others(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 500), ("b", 500), ("c", 900), (None, 100), ("d", 0)], "source string, size long")
    # Weights in order of names: a 3, b 1, c 2, d 3, NULL 1. 3,150 words are shared; all but b stop at twice their size.
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 200, "b": 950, "c": 1800, "d": 0, None: 200})


def test_every_shard_gets_its_share_of_blocks_from_all_sources(spark):
    sizes = spark.range(6_000).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'a' WHEN id % 3 = 1 THEN 'b' END AS source", "10L AS size").checkpoint()
    drawn = mixing.draw(sizes, mixing.source_targets(sizes), shard_words=12_000).collect()  # 90,000 words in 8 shards
    words, targets = Counter(), {r.source: r.target for r in drawn}
    for r in drawn:
        assert sum(d.words for d in r.draws) <= 20 and len({d["pass"] for d in r.draws}) == len(r.draws)
        for d in r.draws:
            words[d.shard, r.source] += d.words
    assert {s for s, _ in words} == set(range(8))
    for shard in range(8):
        for source, target in targets.items():
            assert words[shard, source] == pytest.approx(target / 8, rel=0.35)
        assert sum(words[shard, source] for source in targets) == pytest.approx(90_000 / 8, rel=0.15)


def test_fingerprints_estimate_the_weighted_overlap(docs, rows):
    texts = sorted(((i, t or "") for i, t, *_ in rows), reverse=True)
    pairs = lambda t: Counter(zip(w, w[1:])) if len(w := t.split()) > 1 else Counter(w)
    found = {r.doc_id: r for r in fingerprints.compare_with_edited(docs).collect()}
    assert len(found) == len(rows)
    for (i, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (found[i].n_chars, found[i].edited) == (len(text), edited)
        a, b = pairs(text), pairs(edited)
        if a and b:
            assert abs(found[i].near_edited - sum((a & b).values()) / sum((a | b).values())) < 0.3
        c = pairs(following)
        if a and c:
            assert abs(found[i].near_next - sum((a & c).values()) / sum((a | c).values())) < 0.3
    prints = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(docs).collect()}
    assert prints == {i: r.fingerprint for i, r in found.items()}


def test_fingerprints_of_long_texts_estimate_the_weighted_overlap():
    near, true = [], []
    for seed in range(2):
        pick = np.random.default_rng(seed)
        common = ["often so"] * 40_000  # two pairs that occur 40,000 times
        texts = [" ".join([*common, *map(str, pick.integers(0, 1 << 40, 300_000))]) for _ in range(2)]
        a, b = (Counter(zip(w, w[1:])) for w in map(str.split, texts))
        near.append(fingerprints.likeness(*(fingerprints.signatures(pa.array([t])) for t in texts))[0])
        true.append(sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(near) - np.mean(true)) < 0.08


def test_search_ranks_by_bm25_over_all_documents(docs, rows):
    terms = {i: Counter(re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", (t or "").lower())) for i, t, *_ in rows}
    mean, frequency = sum(sum(c.values()) for c in terms.values()) / len(terms), Counter(w for c in terms.values() for w in c)
    found = search.search(docs, docs.where("doc_id % 14 = 0"), 5).collect()
    for q in {r.query_id for r in found}:
        scores = []
        for i, c in terms.items():
            weight = lambda w: np.log(1 + (len(terms) - frequency[w] + 0.5) / (frequency[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean))
            scores.append((-round(sum(weight(w) for w in terms[q] if w in c), 4), i))
        best = [(i, -s) for s, i in sorted(scores)[:5] if s]
        assert [(r.doc_id, round(r.score, 4)) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == best


def test_search_counts_terms_once_for_all_queries(spark, docs, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def rows_read(queries_at_once):
        monkeypatch.setattr(search, "QUERIES_AT_ONCE", queries_at_once)
        before = read.value
        found = search.search(docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, text string"), docs.where("doc_id % 14 = 0"), 5)
        return read.value - before, sorted(found.collect())

    (few, best), (many, same) = rows_read(100), rows_read(2)
    assert few == many and best == same


def test_licences_match_in_their_canonical_form(spark):
    text = licences.TEXTS["MIT"]
    docs = spark.createDataFrame(
        [(1, "Copyright (c) 2020 A. Person\n\n" + text.replace("free of", "FREE  of")), (2, text + " x"), (3, None), (4, ""), (5, "hi\n licensed under the MIT Licence!\nx")],
        "doc_id long, text string",
    )
    found = {r.doc_id: (r.licence, r.notices) for r in licences.find_licences(docs, licences.known_licences(spark)).collect()}
    assert found == {1: ("MIT", ["MIT"]), 2: (None, []), 3: (None, []), 4: (None, []), 5: (None, ["MIT"])}


def test_headers_and_identifiers_name_their_licence(spark):
    apache = """# Copyright 2020 A. Person
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
import os"""
    gpl = """/*
 * This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful
 */"""
    mpl = """// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this
// file, You can obtain one at https://mozilla.org/MPL/2.0/.

let x"""
    texts = {
        apache: ["Apache-2.0"], gpl: ["GPL-2.0"], mpl: ["MPL-2.0"], apache.replace("may not", "may"): [], "a\n\n\n": [], "\n\na\nb\n": [],
        "// SPDX-License-Identifier: GPL-3.0-or-later\nx": ["GPL-3.0"], "# SPDX-License-Identifier: LGPL-2.1-only\nx": ["LGPL-2.1"],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.licence, r.notices) for r in licences.find_licences(docs, licences.known_licences(spark)).collect()}
    assert [found[i] for i in range(len(texts))] == [(None, notices) for notices in texts.values()]


def test_search_ranks_ties_by_id_in_any_order_of_the_table():
    text = "one two three"
    terms = np.unique(words(next(blocks(pa.array([text]))), LETTERS, lower=True).hash)
    queries = search.Queries(np.array([0]), terms, np.zeros(3, np.int64), np.arange(4))
    batch = lambda ids: pa.record_batch({"doc_id": pa.array(ids), "text": pa.array([text] * len(ids))})
    for length in range(1, 30):
        best = search._searcher(queries, np.array([0.1, 0.2, 0.3]), length, 2)
        found = [i for b in best(iter([batch([8, 9]), batch([1, 2])])) for i in b["doc_id"].to_pylist()]
        assert sorted(found) == [1, 2]


def test_complete_licence_files_are_found(spark):
    texts, holder = licences.TEXTS, "Copyright (c) 2021 A. Person. All rights reserved.\n\n"
    wrapped = lambda text: "\n\n".join(textwrap.fill(p, 60) for p in text.split("\n\n"))
    files = {
        "MIT": f"MIT License\n\n{holder}{wrapped(texts['MIT'])}", "ISC": f"The ISC License (ISC)\n\n{holder}{texts['ISC']}",
        "BSD-2-Clause": f"BSD 2-Clause License\n\n{holder}" + re.sub(r"(?m)^\d\.", "*", texts["BSD-2-Clause"].split("\n\n", 1)[1]),
        "BSD-3-Clause": f"{holder}" + texts["BSD-3-Clause"].split("\n\n", 1)[1].replace("the University", "Example Inc.").replace("REGENTS", "COPYRIGHT HOLDERS"),
        "Apache-2.0": texts["Apache-2.0"].split("   APPENDIX")[0], "GPL-2.0": texts["GPL-2.0"], "GPL-3.0": texts["GPL-3.0"].replace("https:", "http:"),
        "MPL-2.0": texts["MPL-2.0"], "LGPL-2.1": texts["LGPL-2.1"], "Unlicense": texts["Unlicense"],
    }
    docs = spark.createDataFrame(list(enumerate(files.values())), "doc_id long, text string")
    found = {r.doc_id: r.licence for r in licences.find_licences(docs, licences.known_licences(spark)).collect()}
    assert [found[i] for i in range(len(files))] == list(files)


@pytest.mark.parametrize(("job", "label", "least"), [(toxicity.toxicity_scores, "toxic", 0.9), (quality.quality_scores, "quality", 0.95)])
def test_classifiers_are_right_on_held_out_rows(spark, sf01, job, label, least):
    scored = job(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("held_out").collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert sum(r.predicted == r[label] for r in scored) / len(scored) >= least


def test_word_vectors_add_up_the_contexts_of_all_texts(spark, docs, rows):
    index, sums = quality._index_vectors().astype(int), np.zeros((1 << quality.WORD_BITS, quality.SIZE))
    for _, text, *_ in rows:
        ids = quality._word_ids(next(blocks(pa.array([text]))))[0].tolist()
        for k, word in enumerate(ids):
            for near in ids[max(k - 2, 0) : k] + ids[k + 1 : k + 3]:
                sums[word] += index[near]
    expected = 0.5 * index[:-1] + sums
    expected /= np.maximum(np.linalg.norm(expected, axis=1, keepdims=True), 1e-6)
    assert np.allclose(quality.word_vectors(docs.repartition(40)), expected, atol=1e-6)


def test_empty_tables_give_empty_results(spark, no_docs):
    none = spark.createDataFrame([], "doc_id long, label int")
    for found in (
        near_duplicates.near_duplicates(no_docs), passages.without_repeats(no_docs), suffixes.without_earlier(no_docs),
        mixing.mixture(no_docs), fingerprints.compare_with_edited(no_docs), search.search(no_docs, no_docs),
        licences.find_licences(no_docs, licences.known_licences(spark)),
        toxicity.score(no_docs, toxicity.fit(no_docs, none, 0.1)), quality.score(no_docs, quality.fit(no_docs, none)),
    ):
        assert found.count() == 0
