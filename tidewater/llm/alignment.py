"""Alignment of two tokenizers over the same texts, by merge-path partitioning.

Both token sequences cover the same bytes, so aligning them means merging two
ascending lists of token ends. Binary searches along the diagonals of the merge
cut it into pieces of equal work that do not depend on each other; numpy walks
all pieces at once. Each piece gives the overlaps it sees, and the borders that
the pieces count are added up to stitch the groups that cross from one piece to
the next. A very long text is thus as well divided as many short ones.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.tokens import WORD, _byte_letters
from tidewater.workspace import run_dir

PIECE_STEPS = 128  # merge steps of a piece
BLOCK_CHARS = 1 << 20  # of text merged at once; a longer text makes a block of its own
SEGMENT_CHARS = 16 << 20  # of text that shares one list of linked pairs

_EMPTY = np.zeros(0, np.int64)


@dataclass(frozen=True)
class Vocabularies:
    """Paths of a byte-level BPE file of the tokenizers library (A) and of a sentencepiece model (B)."""

    byte_level: str
    pieces: str

    @classmethod
    def in_folder(cls, folder: str) -> Vocabularies:
        return cls(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


class Encoders:
    """Both tokenizers, with the bytes that each of their tokens stands for."""

    def __init__(self, byte_level: str, pieces: bytes):
        self._exact = Tokenizer.from_str(byte_level)
        self._exact.encode_special_tokens = True
        self._exact.no_truncation()
        self._exact.no_padding()
        definition, letters = json.loads(byte_level), _byte_letters()
        special = {t["id"] for t in definition["added_tokens"]}
        known = {i: bytes(letters[c] for c in t) for t, i in definition["model"]["vocab"].items() if i not in special}
        self.a_bytes = np.full(1 + max([*known, *special]), b"", object)
        self.a_bytes[list(known)] = list(known.values())
        # Where tokens are numbered as their merges rank, the faster library gives the same ids.
        merges = [m.split(" ") if isinstance(m, str) else m for m in definition["model"]["merges"]]
        made = [definition["model"]["vocab"][a + b] for a, b in merges]
        ranked = made == sorted(made) and (not made or min(made) >= 256)
        self._fast = tiktoken.Encoding("a", pat_str=WORD.pattern, mergeable_ranks={t: i for i, t in known.items()}, special_tokens={}) if ranked else None
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        p = self._pieces
        self.b_bytes = np.empty(p.vocab_size(), object)
        self.b_bytes[:] = [bytes([int(p.id_to_piece(i)[1:-1], 16)]) if p.is_byte(i) else p.id_to_piece(i).replace("▁", " ").encode() for i in range(p.vocab_size())]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in of], np.int64) for of in (self.a_bytes, self.b_bytes))
        # A token as text: followed by a comma, by the end of its side of the group, or (B only) by nothing.
        text = lambda n, ends: np.array([f"{i}{e}" for i in range(n) for e in ends], object)
        self.a_text, self.b_text = text(len(self.a_bytes), (",", "|")), text(len(self.b_bytes), (",", ";", ""))

    def a(self, text: str) -> np.ndarray:
        if self._fast is not None:
            try:
                return self._fast.encode_to_numpy(text).astype(np.int64)
            except ValueError:  # it gives up on a million spaces in a row
                pass
        return np.array(self._exact.encode(text, add_special_tokens=False).ids, np.int64)

    def b(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self._pieces.encode(texts, num_threads=1)]


def merge_pieces(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Where each piece of the merge of two ascending lists starts, in either list.

    An element of ``a`` goes before an equal one of ``b``. A piece has
    ``steps`` elements, the last one the rest.
    """
    diagonal = np.arange(0, len(a) + len(b), steps)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        goes_on = np.zeros(len(diagonal), bool)
        goes_on[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low, high = np.where(open_ & goes_on, middle + 1, low), np.where(open_ & ~goes_on, middle, high)
    return low, diagonal - low


def overlaps(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping tokens of two segmentations, given by their ends, of the same bytes.

    Returns the places of the overlapping tokens in ``a`` and in ``b``, in
    order, and of either list the tokens that end where one of the other does.
    """
    if not len(a):
        return _EMPTY, _EMPTY, _EMPTY, _EMPTY
    i, j = merge_pieces(a, b, steps)
    before = np.where(i > 0, a[i - 1], 0)  # where the current token of a starts
    beyond = a[-1] + 1
    a_, b_ = np.append(a, beyond), np.append(b, beyond)
    seen = np.zeros((4, steps, len(i)), np.int32)  # token of a, token of b, whether they overlap, whether a border ends
    for step in range(steps):
        end_a, end_b = a_[i], b_[j]
        takes_a = end_a <= end_b
        seen[0, step], seen[1, step] = i, j
        seen[2, step] = (before < end_b) & (np.minimum(end_a, end_b) < beyond)
        seen[3, step] = ~takes_a & (before == end_b)
        before = np.where(takes_a, end_a, before)
        i = np.minimum(i + takes_a, len(a))
        j = np.minimum(j + ~takes_a, len(b))
    # Piece after piece again; a border that a piece starts with closes the group of the piece before.
    at_a, at_b, linked, border = seen.transpose(0, 2, 1).reshape(4, -1)
    linked, border = linked.astype(bool), border.astype(bool)
    return at_a[linked], at_b[linked], at_a[border] - 1, at_b[border]


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str]]]:
    """The texts of a batch in blocks, each with its first row; NULL counts as empty."""
    texts, first, size = [], 0, 0
    for text in batch["text"].to_pylist():
        texts.append(text or "")
        size += len(texts[-1])
        if size >= BLOCK_CHARS:
            yield first, texts
            first, texts, size = first + len(texts), [], 0
    if texts:
        yield first, texts


def _groups_as_text(use: Encoders, ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, ends: np.ndarray) -> list[str]:
    """The groups of each text, whose last groups are ``ends``: ``a1,a2|b1;a3|b2,b3``."""
    kind_a, kind_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    kind_a[last_a], kind_b[last_b], kind_b[last_b[ends]] = 1, 1, 2
    group_a = np.cumsum(kind_a > 0) - (kind_a > 0)
    group_b = np.cumsum(kind_b > 0) - (kind_b > 0)
    written = np.empty(len(ids_a) + len(ids_b), object)
    written[np.arange(len(ids_a)) + np.append(0, last_b + 1)[group_a]] = use.a_text[2 * ids_a + kind_a]
    written[np.arange(len(ids_b)) + last_a[group_b] + 1] = use.b_text[3 * ids_b + kind_b]
    written = written.tolist()
    bounds = np.append(0, last_a[ends] + last_b[ends] + 2).tolist()
    return ["".join(written[low:high]) for low, high in zip(bounds[:-1], bounds[1:])]


FOUND = "segment long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, counts binary"


def _aligned_block(use: Encoders, texts: list[str]) -> tuple[dict[str, list], list[np.ndarray]]:
    """For each text the numbers of tokens, groups and links and the written groups, and the linked id pairs."""
    a, b = [use.a(f" {t}") if t else _EMPTY for t in texts], use.b(texts)
    same = lambda ids, of, text: b"".join(of[ids].tolist()) == text
    for k, text in enumerate(texts):
        whole = b" " + text.encode()
        if not text or not same(a[k], use.a_bytes, whole) or not same(b[k], use.b_bytes, whole):
            a[k] = b[k] = _EMPTY
    n_a, n_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    out = {"n_a": n_a, "n_b": n_b, "n_groups": np.zeros(len(texts), np.int64), "n_links": np.zeros(len(texts), np.int64)}
    groups, pairs = [""] * len(texts), [_EMPTY] * len(texts)
    some = np.flatnonzero(n_a)
    if len(some):
        ids_a, ids_b = np.concatenate(a), np.concatenate(b)
        at_a, at_b, last_a, last_b = overlaps(np.cumsum(use.a_sizes[ids_a]), np.cumsum(use.b_sizes[ids_b]))
        ends = np.searchsorted(last_a, np.cumsum(n_a)[some] - 1)
        out["n_groups"][some] = np.diff(ends, prepend=-1)
        bounds = np.append(0, np.searchsorted(at_a, np.cumsum(n_a)[some]))
        out["n_links"][some] = np.diff(bounds)
        keys = (ids_b[at_b] << 32) | ids_a[at_a]
        for k, text, low, high in zip(some.tolist(), _groups_as_text(use, ids_a, ids_b, last_a, last_b, ends), bounds[:-1], bounds[1:]):
            groups[k], pairs[k] = text, keys[low:high]
    return out | {"groups": groups}, pairs


_loaded: dict[Vocabularies, Encoders] = {}


def _aligner(vocabularies: Vocabularies, byte_level: str, pieces: bytes):
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabularies not in _loaded:
            _loaded[vocabularies] = Encoders(byte_level, pieces)
        segment, held, keys, size = TaskContext.get().partitionId() << 32, [], [], 0

        def finished() -> Iterator[pa.RecordBatch]:
            """The documents of a segment with their pairs as places in its list, and the list itself."""
            links = np.concatenate([x for k in keys for x in k] or [_EMPTY])
            known, counts = np.unique(links, return_counts=True)
            for columns, own in zip(held, keys):
                sizes = [len(x) for x in own]
                doc = np.repeat(np.arange(len(own)), sizes)
                places = np.searchsorted(known, np.concatenate(own))
                # In ascending order within a document the steps are small, which saves most of their space.
                ordered = np.sort((doc << 32) | places) & 0xFFFFFFFF
                bounds = np.cumsum([0, *sizes])
                packed = [np.diff(ordered[x:y], prepend=0).astype("<u4").tobytes() for x, y in zip(bounds[:-1], bounds[1:])]
                yield _found(columns | {"pairs": packed}, segment)
            yield _found({"pairs": [known.tobytes()], "counts": [counts.astype(np.int64).tobytes()]}, segment)

        for batch in batches:
            for first, texts in _chunks(batch):
                columns, pairs = _aligned_block(_loaded[vocabularies], texts)
                held.append(columns | {"doc_id": batch["doc_id"].slice(first, len(texts))})
                keys.append(pairs)
                size += sum(map(len, texts))
                if size >= SEGMENT_CHARS:
                    yield from finished()
                    segment, held, keys, size = segment + 1, [], [], 0
        if held:
            yield from finished()

    return aligned


def _found(columns: dict, segment: int) -> pa.RecordBatch:
    rows = len(columns["pairs"])
    kinds = [pa.int64()] * 6 + [pa.string(), pa.binary(), pa.binary()]
    names = [c.split()[0] for c in FOUND.split(", ")]
    columns = {"segment": [segment] * rows} | columns
    return pa.record_batch([pa.array(columns[n], k) if n in columns else pa.nulls(rows, k) for n, k in zip(names, kinds)], names)


def _found_in(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    with open(vocabularies.byte_level, encoding="utf-8") as a, open(vocabularies.pieces, "rb") as b:
        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_aligner(vocabularies, a.read(), b.read()), FOUND)


def token_groups(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups`` of every row of ``docs(doc_id, text)``.

    A encodes a space and the text, B the text, to which it adds the space;
    the strings of special tokens are plain text. Byte offsets at which tokens
    of both end cut them into ``groups``, written ``a1,a2|b1;a3|b2,b3``. Links
    are the pairs of tokens whose bytes overlap. NULL and empty texts, and
    those that one of the tokenizers does not keep byte by byte, have no
    tokens. Repeated rows get the same answer, other columns are ignored.
    """
    return _found_in(docs, vocabularies).where("counts IS NULL").drop("segment", "pairs", "counts")


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of each segment's list as rows."""
    for batch in batches:
        for segment, pairs, counts in zip(batch["segment"].to_pylist(), batch["pairs"].to_pylist(), batch["counts"].to_pylist()):
            pairs, counts = np.frombuffer(pairs, np.int64), np.frombuffer(counts, np.int64)
            for low in range(0, len(pairs), 1 << 16):
                part = pairs[low : low + (1 << 16)]
                yield pa.record_batch({"segment": pa.array(np.full(len(part), segment)), "pair": pa.array(part), "n": pa.array(counts[low : low + (1 << 16)])})


SCORES = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _scored(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Each document of a segment with what its linked pairs count in the whole corpus."""
    order = np.argsort(pairs["pair"].to_numpy())
    total, best = pairs["total"].to_numpy()[order], pairs["best"].to_numpy()[order].astype(np.int64)
    n_best, count_sum = [], []
    for cell in docs["pairs"].to_pylist():
        at = np.cumsum(np.frombuffer(cell, "<u4"), dtype=np.int64)
        n_best.append(int(best[at].sum()))
        count_sum.append(int(total[at].sum()))
    return docs.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64())).select([c.split()[0] for c in SCORES.split(", ")])


def aligned_tokens(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """``token_groups`` of every row with a digest of the groups, and how usual its links are in all of ``docs``.

    The count of a pair of ids is the number of links that hold it, over all
    documents. ``count_sum`` adds up the counts of a document's links;
    ``n_best`` says how many of them have the highest count that their id of B
    has with any id of A. Without tokens both are 0 and the digest is empty.

    Pairs are counted per segment of some documents first, so a pair that is
    everywhere is one row per segment. The counts come back the same way.
    """
    path = run_dir(docs.sparkSession, "aligned_tokens")
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    _found_in(docs, vocabularies).withColumn("groups_sha256", digest).drop("groups").write.option("compression", "zstd").parquet(path)
    found = docs.sparkSession.read.parquet(path)

    listed = found.where("counts IS NOT NULL").select("segment", "pairs", "counts").mapInArrow(_listed, "segment long, pair long, n long")
    totals = listed.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.shiftright("pair", 32))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    known = totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    back = listed.join(known, "pair").select("segment", "pair", "total", "best")
    documents = found.where("counts IS NULL").drop("counts")
    return documents.groupBy("segment").cogroup(back.groupBy("segment")).applyInArrow(_scored, SCORES)


def token_alignment(spark: SparkSession, tables: str, vocabularies: Vocabularies | None = None) -> DataFrame:
    """Align the tokens of both tokenizers over every document.

    The vocabularies are by default those in the folder that the environment variable TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return aligned_tokens(docs, vocabularies or Vocabularies.in_folder(os.environ["TOKENIZER_DIR"]))
