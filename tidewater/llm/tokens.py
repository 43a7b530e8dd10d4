"""Byte-pair encoding and decoding of whole texts.

A word is encoded by speculation: the longest vocabulary entry is taken again
and again, for all new words of a block at once. A token sequence is what the
merge rules give exactly if every two neighbours are (no merge across their
border would have come first), so one vectorised check of all neighbours tells
which proposals stand. Only the words that fail are merged rule by rule.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import _BYTE_CODES, Prefixes, blocks, ranges

#: How byte-level vocabularies split a text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
KNOWN_WORDS = 200_000  # encoded words kept in memory; beyond it they are gathered anew
FEW = 64  # so few words are matched one by one
SHORT = 64  # bytes of a word whose pairs are simply searched for the lowest rank
NO_RANK = 1 << 60
DECODED_TOKENS = 1 << 18  # decoded at once, unless one document has more

Batches = Iterator[pa.RecordBatch]

#: Encoded words per vocabulary; a worker process keeps them from task to task.
_known_words: dict[str, dict[str, bytes]] = {}


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens and merge rules of a byte-level BPE file of the tokenizers library."""

    def __init__(self, definition: dict):
        model, letters = definition["model"], _byte_letters()
        self.name = hashlib.sha256(json.dumps(definition, sort_keys=True).encode()).hexdigest()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        ids = {to_bytes(t): i for t, i in model["vocab"].items() if t not in self.special}
        size = 1 + max([*ids.values(), *self.special.values()])
        self.tokens = [b""] * size
        for token, i in [*ids.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.tokens[i] = token
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = {}
        self.rank, self.left, self.right = np.full(size, -1), np.arange(size), np.arange(size)
        for rank, (a, b) in enumerate(pairs):
            a, b = ids[to_bytes(a)], ids[to_bytes(b)]
            made = ids[self.tokens[a] + self.tokens[b]]
            self.merges.setdefault((a, b), (rank, made))
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = rank, a, b
        self.ranks = {p: rank for p, (rank, _) in self.merges.items()}
        self.made = {rank: made for rank, made in self.merges.values()}
        # A token that its own bytes do not merge to can never be the answer for them.
        self.ids = {t: i for t, i in ids.items() if len(t) == 1 or self.merged(t) == [i]}
        keys = np.array([(a << 32) | b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([r for r, _ in self.merges.values()], np.int64)[order]
        self.lengths = sorted({len(t) for t in self.ids}, reverse=True)
        entries = sorted(self.ids.items(), key=lambda x: x[1])
        flat = _BYTE_CODES[np.frombuffer(b"".join(t for t, _ in entries), np.uint8)]
        ends = np.cumsum([len(t) for t, _ in entries])
        hashes = Prefixes(flat).stretch(np.concatenate(([0], ends[:-1])), ends)
        order = np.argsort(hashes)
        self.hashes, self.hash_ids = hashes[order], np.array([i for _, i in entries])[order]
        self.perhaps = np.zeros(1 << 20, bool)
        self.perhaps[hashes >> np.uint64(44)] = True

    def merged(self, word: bytes) -> list[int]:
        """The tokens of a word by the merge rules: the lowest rank first, then the leftmost."""
        ids = [self.byte_ids[b] for b in word]
        if len(ids) <= SHORT:
            ranks = [self.ranks.get(p, NO_RANK) for p in zip(ids, ids[1:])]
            while ranks and (rank := min(ranks)) < NO_RANK:
                i = ranks.index(rank)
                ids[i : i + 2] = [self.made[rank]]
                del ranks[i]
                if i:
                    ranks[i - 1] = self.ranks.get((ids[i - 1], ids[i]), NO_RANK)
                if i < len(ranks):
                    ranks[i] = self.ranks.get((ids[i], ids[i + 1]), NO_RANK)
            return ids
        after, before, merges = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1)), self.merges
        heap = [(*merges[p], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in merges]
        heap = [(rank, i, made, a, b) for rank, made, i, a, b in heap]
        heapq.heapify(heap)
        while heap:
            _, i, made, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(ids) and (found := merges.get((ids[k], ids[after[k]]))):
                    heapq.heappush(heap, (found[0], k, found[1], ids[k], ids[after[k]]))
        return [i for i in ids if i >= 0]

    def _proposed(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word and token of the longest matches from left to right, word after word."""
        data, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words])
        at, codes = ends - [len(w) for w in words], Prefixes(_BYTE_CODES[data])
        owner, steps = np.flatnonzero(at < ends), []
        while len(owner) > FEW:
            open_, token = np.arange(len(owner)), np.zeros(len(owner), np.int64)
            for length in self.lengths:
                fits = open_[at[owner[open_]] + length <= ends[owner[open_]]]
                if not len(fits):
                    continue
                begin = at[owner[fits]]
                hashes = codes.stretch(begin, begin + length)
                likely = self.perhaps[hashes >> np.uint64(44)]
                fits, hashes = fits[likely], hashes[likely]
                slot = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
                hit = self.hashes[slot] == hashes
                token[fits[hit]] = self.hash_ids[slot[hit]]
                at[owner[fits[hit]]] += length
                done = np.zeros(len(owner), bool)
                done[fits[hit]] = True
                open_ = open_[~done[open_]]
            steps.append((owner, token))
            owner = owner[at[owner] < ends[owner]]
        for k in owner.tolist():
            word, i, found = words[k], len(words[k]) - int(ends[k] - at[k]), []
            while i < len(word):
                length = next(n for n in self.lengths if word[i : i + n] in self.ids and i + n <= len(word))
                found.append(self.ids[word[i : i + length]])
                i += length
            steps.append((np.full(len(found), k), np.array(found)))
        owner, token = (np.concatenate([s[x] for s in steps]) for x in (0, 1))
        order = np.argsort(owner, kind="stable")
        return owner[order], token[order]

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the merge rules leave each pair of neighbouring tokens apart.

        Merges are undone from the latest back. Before each one the two pieces
        at the border stood side by side; a rule for them that comes before the
        merge undone last would have joined them. Equal ranks go left to right.
        """
        valid, open_, limit = np.ones(len(a), bool), np.arange(len(a)), np.full(len(a), NO_RANK)
        while len(open_):
            keys = (a << 32) | b
            slot = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            rank = np.where(self.pair_keys[slot] == keys, self.pair_ranks[slot], NO_RANK)
            joined = 2 * rank < limit
            valid[open_[joined]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            undo_a = rank_a > rank_b
            limit = np.where(undo_a, 2 * rank_a, 2 * rank_b + 1)
            on = ~joined & ((rank_a >= 0) | (rank_b >= 0))
            a, b = np.where(undo_a, self.right[a], a)[on], np.where(undo_a, b, self.left[b])[on]
            open_, limit = open_[on], limit[on]
        return valid

    def encoded_words(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, as 32-bit integers in one string of bytes."""
        if not words:
            return []
        owner, token = self._proposed(words)
        together = owner[1:] == owner[:-1]
        wrong = np.zeros(len(words), bool)
        wrong[owner[1:][together][~self._apart(token[:-1][together], token[1:][together])]] = True
        bounds = 4 * np.searchsorted(owner, np.arange(len(words) + 1))
        raw = token.astype(np.int32).tobytes()
        return [
            np.array(self.merged(w), np.int32).tobytes() if bad else raw[a:b]
            for w, bad, a, b in zip(words, wrong.tolist(), bounds[:-1].tolist(), bounds[1:].tolist())
        ]


def load(path: str) -> Vocabulary:
    """A vocabulary from a tokenizers file; it is read once, on the driver."""
    with open(path, encoding="utf-8") as file:
        return Vocabulary(json.load(file))


def _encoder(vocabulary: Vocabulary) -> Callable[[Batches], Batches]:
    """Adds ``token_ids`` to batches with a ``text``, in smaller batches."""
    special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None

    def encoded(batches: Batches) -> Batches:
        first = {s: np.array([i], np.int32).tobytes() for s, i in vocabulary.special.items()}
        known = _known_words.setdefault(vocabulary.name, dict(first))
        for batch in batches:
            for block in blocks(batch["text"]):
                data, split = block.data.tobytes(), []
                for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
                    text = data[a:b].decode("utf-8", "replace")
                    if special and special.search(text):
                        split.append([w for part in special.split(text) for w in ([part] if part in first else WORD.findall(part))])
                    else:
                        split.append(WORD.findall(text))
                new = list(set().union(*split) - known.keys())
                if len(known) + len(new) > KNOWN_WORDS:
                    known.clear()
                    known.update(first)
                    new = list(set().union(*split) - known.keys())
                known.update(zip(new, vocabulary.encoded_words([w.encode() for w in new])))
                ids = [b"".join(map(known.__getitem__, words)) for words in split]
                ends = np.concatenate(([0], np.cumsum([len(i) // 4 for i in ids])))
                rows = batch.slice(block.first, block.rows)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.record_batch([*rows.columns, lists], [*rows.schema.names, "token_ids"])

    return encoded


def _decoder(vocabulary: Vocabulary) -> Callable[[Batches], Batches]:
    """Adds ``decoded`` to batches with ``token_ids``, in smaller batches."""
    flat = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
    lengths = np.array([len(t) for t in vocabulary.tokens])
    starts = np.cumsum(lengths) - lengths

    def decoded(batches: Batches) -> Batches:
        for batch in batches:
            sizes = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            bounds = np.append(np.flatnonzero(np.diff(np.cumsum(sizes) // DECODED_TOKENS, prepend=-1)), batch.num_rows).tolist()
            for low, high in zip(bounds[:-1], bounds[1:]):
                rows = batch.slice(low, high - low)
                lists = rows["token_ids"]
                counts = lists.value_lengths().fill_null(0).to_numpy()
                ids = lists.flatten().to_numpy()
                ends = np.concatenate(([0], np.cumsum(lengths[ids])))[np.concatenate(([0], np.cumsum(counts)))]
                raw = flat[ranges(starts[ids], lengths[ids])].tobytes()
                texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.record_batch([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, "decoded"])

    return decoded


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with the column ``token_ids``: the tokens of its whole ``text``.

    The text of a special token becomes that token. NULL counts as empty, an
    empty text has no tokens; a column of that name is replaced, others stay.
    """
    kept = docs.drop("token_ids")
    return kept.mapInArrow(_encoder(vocabulary), kept.select("*", F.lit(None).cast("array<int>").alias("token_ids")).schema)


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``tokens`` with the column ``decoded``: the text of its ``token_ids``, special tokens included.

    NULL and empty lists give the empty text; bytes that are no valid text
    become replacement characters. A column of that name is replaced.
    """
    kept = tokens.drop("decoded")
    return kept.mapInArrow(_decoder(vocabulary), kept.select("*", F.lit(None).cast("string").alias("decoded")).schema)


def encode_with_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``token_ids``, their number, and digests of the ids (decimal, joined by commas) and of the text they decode to.

    Texts are encoded and decoded in one pass, so a task has one Python worker and one vocabulary.
    """
    encoded, decoded = _encoder(vocabulary), _decoder(vocabulary)

    def both(batches: Batches) -> Batches:
        for batch in decoded(encoded(batches)):
            yield batch.select(["doc_id", "token_ids", "decoded"])

    docs = docs.select("doc_id", "text")
    columns = docs.select("doc_id", F.lit(None).cast("array<int>").alias("token_ids"), F.lit(None).cast("string").alias("decoded"))
    return docs.mapInArrow(both, columns.schema).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_round_trip(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode the tokens again, and give digests of both.

    ``vocabulary`` is a byte-level BPE file; by default ``byte_bpe_50k.json``
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    loaded = load(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encode_with_digests(spark.read.parquet(f"{tables}/documents.parquet"), loaded).drop("token_ids")
