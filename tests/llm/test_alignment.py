"""Token alignment against a byte-by-byte computation. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidewater.llm import alignment

TEXTS = [
    "Plain words, and some more of them.", " two  spaces \n\n and lines ", "Überraschung: naïve café — 東京 ﬁn", "a", " ", "", None,
    "ends <|endoftext|> here </s> <unk>", "low ▁ line", "\x00 zero", "x" * 3_000, "long " * 9_000, "Plain words, and some more of them.", "1234567 89 !!!???",
]


@pytest.fixture(scope="module")
def vocabularies():
    return alignment.Vocabularies.in_folder(os.environ["TOKENIZER_DIR"])


def plain(texts, vocabularies):
    """Per text its token ids and byte ranges in A and in B; both empty where bytes differ."""
    a_model = Tokenizer.from_file(vocabularies.byte_level)
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=vocabularies.pieces)
    for text in texts:
        raw, at, a, b = (" " + (text or "")).encode(), 0, [], []
        if text:
            encoded = a_model.encode(" " + text, add_special_tokens=False)
            sizes = [len(token_bytes(a_model.id_to_token(i))) for i in encoded.ids]
            for i, size in zip(encoded.ids, sizes):
                a.append((i, at, at + size))
                at += size
            at, joined = 0, b""
            for i in b_model.encode(text):
                piece = b_model.id_to_piece(i)
                token = bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()
                b.append((i, at, at + len(token)))
                at, joined = at + len(token), joined + token
            if joined != raw:
                a, b = [], []
        yield a, b


def token_bytes(token):
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(x for x in range(256) if x not in printable)}
    return bytes(letters[c] for c in token)


def test_links_groups_and_counts_equal_a_plain_computation(spark, vocabularies):
    docs = spark.createDataFrame([(k, t, "x", 7) for k, t in enumerate(TEXTS)], "doc_id long, text string, segment string, pairs int").repartition(3)
    tokens = list(plain(TEXTS, vocabularies))
    links = [[(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e] if len(a) < 2_000 else None for a, b in tokens]
    for k, (a, b) in enumerate(tokens):
        if links[k] is None:  # walk the long text, all pairs would be too many
            links[k], j = [], 0
            for i, s, e in a:
                while b[j][2] <= s:
                    j += 1
                links[k] += [(i, x) for x, s2, e2 in b[j : j + 40] if s < e2 and s2 < e]
    counts = Counter(pair for own in links for pair in own)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    found = {r.doc_id: r for r in alignment.aligned_tokens(docs, vocabularies).collect()}
    assert len(found) == len(TEXTS)
    for k, (a, b) in enumerate(tokens):
        borders = sorted({e for *_, e in a} & {e for *_, e in b})
        ids = lambda side, low, high: ",".join(str(i) for i, _, e in side if low < e <= high)
        groups = ";".join(f"{ids(a, x, y)}|{ids(b, x, y)}" for x, y in zip([0, *borders], borders)) if k != 11 else None
        r = found[k]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(borders), len(links[k])), k
        assert r.count_sum == sum(counts[p] for p in links[k])
        assert r.n_best == sum(counts[p] == highest[p[1]] for p in links[k])
        if groups is not None:
            assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if a else ""), k


def test_pieces_of_any_length_give_the_same_overlaps():
    pick = np.random.default_rng(1)
    for size in (1, 2, 50, 700):
        a, b = (np.append(np.flatnonzero(pick.random(size) < 0.5) + 1, size + 1) for _ in range(2))
        expected = [(i, j) for i in range(len(a)) for j in range(len(b)) if max(a[i - 1] if i else 0, b[j - 1] if j else 0) < min(a[i], b[j])]
        for steps in (1, 2, 3, 64, 5_000):
            at_a, at_b, last_a, last_b = alignment.overlaps(a, b, steps)
            assert list(zip(at_a, at_b)) == expected
            assert (a[last_a] == b[last_b]).all() and len(last_a) == len(np.intersect1d(a, b))


def test_documents_of_many_segments_and_an_empty_table(spark, vocabularies, monkeypatch):
    docs = spark.createDataFrame([(k % 50, f"word{k % 7} and more text") for k in range(300)], "doc_id long, text string").coalesce(1)
    whole = sorted(alignment.aligned_tokens(docs, vocabularies).collect())
    monkeypatch.setattr(alignment, "SEGMENT_CHARS", 100)
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 50)
    spread = alignment.aligned_tokens(docs.repartition(5), vocabularies)
    assert sorted(spread.collect()) == whole and len(whole) == 300
    assert alignment.aligned_tokens(docs.limit(0), vocabularies).count() == 0
    assert alignment.token_groups(docs.limit(1), vocabularies).first().groups.count("|") > 3
