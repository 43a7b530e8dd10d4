"""Removal of byte strings that an earlier document holds, by suffix arrays.

The texts are cut into neighbourhoods: each string of the minimal length belongs
to the least hash of the short runs inside it, so equal strings always belong to
equal hashes. A neighbourhood that an earlier document holds in the same form is
settled by its digest; one whose hash stands nowhere else cannot match. All
others go to the task of their hash, which sorts their suffixes by the
difference-cover algorithm: sort the triples at two of three positions, recurse
on their names, merge the remaining suffixes in, and compare neighbours. Where
too many neighbourhoods share a hash to be sorted by one task, their strings are
dealt out by digests of their own, so that equal strings still meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.exchange import MARKS, PACKED, Met, bucket_count, dealt_by_document, distinct_texts, gathered, marked, marks_of, packed, told
from tidewater.llm.text import _BYTE_CODES, Block, Prefixes, blocks, covered, mix, ranges
from tidewater.workspace import run_dir

SORTED_BYTES = 1 << 20  # suffixes sorted together; a hash with more neighbourhoods than fit is dealt out by string
#: What becomes of a neighbourhood: an earlier document holds it alike, its suffixes are sorted, or its strings are dealt out.
HELD, SORTED, DEALT = range(3)
_CHECK_CODES = mix(_BYTE_CODES)  # a second code for each byte: strings go by 64 bits more than their keys have


def _order(keys: np.ndarray) -> np.ndarray:
    """The stable order of non-negative integers; key and place share one value where they fit, which sorts faster."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> (63 - bits):
        return np.argsort(keys, kind="stable")
    return np.sort((keys << bits) | np.arange(len(keys))) & ((1 << bits) - 1)


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Numbers from 1 that are equal and ordered as the keys."""
    order, ranks = _order(keys), np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) > 0)
    return ranks


def _combined(*symbols: np.ndarray) -> np.ndarray:
    """Integers that order rows of symbols as the rows themselves."""
    keys, most = symbols[0], 1 << (62 - len(symbols[0]).bit_length())
    for more in symbols[1:]:
        size = int(more.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * size > most:
            keys = _ranks(keys)
        keys = keys * size + more
    return keys


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``text`` (integers from 1) in order of their first ``depth`` symbols.

    Suffixes that agree in so many symbols stand next to each other.
    """
    n = len(text)
    size = n + (n % 3 == 1)  # so that the last triple of the first class holds an end sign
    symbols = np.concatenate((text.astype(np.int64), np.zeros(size - n + 3, np.int64)))
    if n < 3:
        return np.lexsort((symbols[1 : n + 1], symbols[:n]))
    sample = np.concatenate((np.arange(1, size, 3), np.arange(2, size, 3)))
    names = _ranks(_combined(symbols[sample], symbols[sample + 1], symbols[sample + 2]))
    order = suffix_order(names, -(-depth // 3)) if depth > 3 and names.max() < len(sample) else _order(names)
    rank = np.zeros(size + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)

    rest, first, second = np.arange(0, size, 3), np.arange(1, size, 3), np.arange(2, size, 3)
    by_one = lambda at: symbols[at] * (size + 1) + rank[at + 1]
    rest = rest[_order(by_one(rest))]
    both = np.concatenate((rest, second))
    pairs = _combined(symbols[both], symbols[both + 1], rank[both + 2])
    # How many sampled suffixes come before each of the others: those of either class, by a key both share.
    ahead = np.searchsorted(np.sort(by_one(first)), by_one(rest)) + np.searchsorted(np.sort(pairs[len(rest) :]), pairs[: len(rest)])
    slots = np.concatenate((2 * ahead, 2 * np.arange(len(sample)) + 1))
    merged = np.concatenate((rest, sample[order]))[_order(slots)]
    return merged[merged < n]


@dataclass
class Neighbourhoods:
    """Strings of the minimal length that start at ``low .. high`` (in the block) share their least hash."""

    doc: np.ndarray
    low: np.ndarray
    high: np.ndarray
    keys: np.ndarray  # upper half: the least hash; lower half: digest of the whole neighbourhood
    checks: np.ndarray  # 64 further bits of that digest
    first: np.ndarray  # bounds of each row's neighbourhoods


def neighbourhoods(block: Block, length: int) -> Neighbourhoods:
    gram = max(1, 2 * length // 5)
    codes = Prefixes(_BYTE_CODES[block.data])
    least, width, wanted = codes.rolling(gram), 1, length - gram + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    counts = np.maximum(np.diff(block.offsets) - length + 1, 0)
    starts, doc = ranges(block.offsets[:-1], counts), np.repeat(np.arange(block.rows), counts)
    value = least[starts]
    new = np.flatnonzero(np.concatenate(([True], (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])))) if len(value) else np.zeros(0, int)
    low, high = starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(new) else starts[new]
    digest = codes.stretch(low, high + length)
    keys = ((value[new] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32) << np.uint64(32)) | (digest >> np.uint64(32))
    checks = Prefixes(_CHECK_CODES[block.data]).stretch(low, high + length)
    return Neighbourhoods(doc[new], low, high, keys, checks, np.searchsorted(doc[new], np.arange(block.rows + 1)))


def _settled(ids: np.ndarray, places: np.ndarray, keys: np.ndarray, checks: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Three times the place of every neighbourhood that may go, plus what becomes of it; up to ``most`` of a hash are sorted."""
    if not len(keys):
        return np.zeros(0, int), np.zeros(0, int)
    order = np.lexsort((ids, checks, keys))
    ids_, keys_, checks_ = ids[order], keys[order], checks[order]
    new = np.concatenate(([True], (keys_[1:] != keys_[:-1]) | (checks_[1:] != checks_[:-1])))
    earlier = ids_ > ids_[np.flatnonzero(new)][np.cumsum(new) - 1]
    hashes = keys_ >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(ids_))))
    forms = np.add.reduceat(new.astype(np.int64), starts)
    several = (forms > 1) & (np.minimum.reduceat(ids_, starts) < np.maximum.reduceat(ids_, starts))
    at = np.flatnonzero(earlier | several[group])
    fate = np.where(earlier, HELD, np.where(forms > most, DEALT, SORTED)[group])
    return order[at], 3 * places[order[at]].astype(np.int64) + fate[at]


def _repeated_starts(text: np.ndarray, sizes: np.ndarray, docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece and offset of every string of ``length`` bytes that a piece of an earlier document holds."""
    piece = np.repeat(np.arange(len(sizes)), sizes + 1)  # an end sign follows each piece
    begins = np.cumsum(sizes + 1) - sizes - 1
    symbols = np.full(len(piece), 257, np.int64)
    symbols[ranges(begins, sizes)] = text.astype(np.int64) + 1
    order = suffix_order(symbols, length)
    order = order[order + length <= (begins + sizes)[piece[order]]]
    if not len(order):
        return order, order
    prefixes = Prefixes(_BYTE_CODES[(symbols - 1) & 255]).stretch(order, order + length)
    starts = np.flatnonzero(np.concatenate(([True], prefixes[1:] != prefixes[:-1])))
    earliest = np.repeat(np.minimum.reduceat(docs[piece[order]], starts), np.diff(np.append(starts, len(order))))
    hit = order[docs[piece[order]] > earliest]
    return piece[hit], hit - begins[piece[hit]]


def without_earlier(docs: DataFrame, length: int = 50, sorted_bytes: int = SORTED_BYTES, as_text: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of ``docs(doc_id, text)``.

    A byte of the UTF-8 text goes if a string of ``length`` bytes that covers
    it also starts in a document of a smaller ``doc_id``; strings are judged on
    the input and never cross documents. ``n_spans`` counts the unbroken runs
    of removed bytes. NULL texts count as empty; rows that repeat a ``doc_id``
    count once, rows without one are left out. Other columns are ignored.
    ``sorted_bytes`` bounds what is sorted together and does not change the result.
    With ``as_text``, ``kept`` is a text: what a removed string has left of a
    character that it ended in goes too.
    """
    texts, buckets = distinct_texts(docs), bucket_count(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = Met()
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for block in blocks(batch["text"]):
                found, own = neighbourhoods(block, length), ids[block.first :]
                places = np.arange(len(found.doc)) - found.first[found.doc]
                held, _ = met.meet(own[found.doc], found.keys, found.checks)
                yield told(own, found.doc[held], 3 * places[held] + HELD, buckets)
                yield packed(own, found.doc[~held], places[~held], found.keys[~held], buckets, found.checks[~held])

    def single_strings(ids: np.ndarray, block: Block, found: Neighbourhoods, at: np.ndarray, met: Met) -> pa.RecordBatch:
        """Rows like those of ``open_pieces``, with a digest for each string and no sizes; without digests where an earlier text is known."""
        counts = found.high[at] - found.low[at] + 1
        starts, doc = ranges(found.low[at], counts), np.repeat(found.doc[at], counts)
        keys, checks = (Prefixes(codes[block.data]).stretch(starts, starts + length) for codes in (_BYTE_CODES, _CHECK_CODES))
        known, _ = met.meet(ids[doc], keys, checks)
        bucket = np.where(known, buckets + int(ids[0]) % buckets, (keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        begins = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        parts = [order[a:b] for a, b in zip(begins, np.append(begins[1:], len(order)))]
        cells = lambda values: pa.array([values[part].tobytes() for part in parts], pa.binary())
        digests = lambda values: pa.array([b"" if known[part[0]] else values[part].tobytes() for part in parts], pa.binary())
        return pa.record_batch({
            "bucket": pa.array(bucket[order][begins] % buckets, pa.int32()), "docs": cells(ids[doc].astype(np.int64)), "hashes": digests(checks),
            "starts": cells((starts - block.offsets[doc]).astype(np.int32)), "sizes": pa.array([b""] * len(parts), pa.binary()), "pieces": digests(keys),
        })

    def open_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = Met()
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for block in blocks(batch["text"]):
                marks = [marks_of(batch["settled"], block.first + i) for i in range(block.rows)]
                found = neighbourhoods(block, length)
                at, apart = (np.concatenate([m[m % 3 == fate] // 3 + found.first[i] for i, m in enumerate(marks)]) for fate in (SORTED, DEALT))
                if len(apart):
                    yield single_strings(ids[block.first :], block, found, apart, met)
                hashes = found.keys[at] >> np.uint64(32)
                order = np.argsort(hashes % np.uint64(buckets), kind="stable")
                at, hashes = at[order], hashes[order]
                bucket = (hashes % np.uint64(buckets)).astype(np.int64)
                bounds = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(at))
                sizes = found.high[at] + length - found.low[at]
                cells: list[list] = [[] for _ in range(6)]
                for a, b in zip(bounds[:-1], bounds[1:]):
                    own = at[a:b]
                    values = (
                        int(bucket[a]), ids[block.first + found.doc[own]].astype(np.int64), hashes[a:b].astype(np.uint32),
                        (found.low[own] - block.offsets[found.doc[own]]).astype(np.int32), sizes[a:b].astype(np.int32),
                        block.data[ranges(found.low[own], sizes[a:b])],
                    )
                    for cell, value in zip(cells, values):
                        cell.append(value if isinstance(value, int) else value.tobytes())
                names = ["bucket", "docs", "hashes", "starts", "sizes", "pieces"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(cells, [pa.int32(), *[pa.binary()] * 5])], names)

    def compare(table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        whole, is_open = (pc.greater(pc.binary_length(table[name]), 0) for name in ("sizes", "pieces"))
        everything, table = table, table.filter(pc.invert(is_open))
        ids, places = [read("docs", np.int64)], [read("starts", np.int32)]
        table = everything.filter(pc.and_(is_open, pc.invert(whole)))
        docs_, starts = read("docs", np.int64), read("starts", np.int32)
        later, _ = Met().meet(docs_, read("pieces", np.uint64), read("hashes", np.uint64))
        ids.append(docs_[later])
        places.append(starts[later])
        table = everything.filter(whole)
        docs_, hashes, sizes = read("docs", np.int64), read("hashes", np.uint32), read("sizes", np.int32).astype(np.int64)
        starts, pieces = read("starts", np.int32), read("pieces", np.uint8)
        begins, order = np.cumsum(sizes) - sizes, np.argsort(hashes, kind="stable")
        # Whole hashes are sorted together up to a size that bounds the memory.
        new = np.diff(hashes[order].astype(np.int64), prepend=-1) > 0
        total = np.cumsum(sizes[order]) - sizes[order]
        share = (total[np.flatnonzero(new)] // sorted_bytes)[np.cumsum(new) - 1]
        bounds = np.append(np.flatnonzero(np.diff(share, prepend=-1)), len(order))
        for a, b in zip(bounds[:-1], bounds[1:]):
            own = order[a:b]
            piece, offset = _repeated_starts(pieces[ranges(begins[own], sizes[own])], sizes[own], docs_[own], length)
            ids.append(docs_[own][piece])
            places.append(starts[own][piece] + offset)
        return dealt_by_document(np.concatenate(ids), np.concatenate(places), buckets)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copy = batch["copy"].to_pylist()
            for block in blocks(batch["text"]):
                found = neighbourhoods(block, length)
                low, high = [], []
                for i in range(block.rows):
                    begin, end = block.offsets[i : i + 2]
                    if copy[block.first + i] and end - begin >= length:
                        low.append([begin])
                        high.append([end])
                        continue
                    marks = marks_of(batch["settled"], block.first + i)
                    at = marks[marks % 3 == HELD] // 3 + found.first[i]
                    starts = marks_of(batch["starts"], block.first + i) + begin
                    low += [found.low[at], starts]
                    high += [found.high[at] + length, starts + length]
                gone = covered(np.concatenate(low).astype(np.int64), np.concatenate(high).astype(np.int64), len(block.data)) if low else np.zeros(0, bool)
                rows: list[list] = [[], [], []]
                for begin, end in zip(block.offsets[:-1], block.offsets[1:]):
                    own = gone[begin:end]
                    rows[0].append(int(own.sum()))
                    rows[1].append(int(np.count_nonzero(own[1:] & ~own[:-1])) + int(own[:1].sum()))
                    left = block.data[begin:end][~own].tobytes()
                    rows[2].append(left.decode("utf-8", "ignore") if as_text else left)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(block.first, block.rows), "n_bytes": pa.array(np.diff(block.offsets)),
                    "n_removed": pa.array(rows[0], pa.int64()), "n_spans": pa.array(rows[1], pa.int64()), "kept": pa.array(rows[2], pa.string() if as_text else pa.binary()),
                })

    # A fixed order of rows lets a task that is run again send the same rows to the same buckets.
    first = texts.where("NOT copy").select("doc_id", "text").sortWithinPartitions("doc_id")
    # Two joins need these marks; as a table, they are exchanged once.
    folder = run_dir(docs.sparkSession, "earlier_strings")
    settle = partial(_settled, most=sorted_bytes // length)
    marked(first.mapInArrow(cut, PACKED), settle, buckets, "settled").write.parquet(folder)
    settled = docs.sparkSession.read.parquet(folder)
    pieces = "bucket int, docs binary, hashes binary, starts binary, sizes binary, pieces binary"
    sorted_ = first.join(settled, "doc_id").sortWithinPartitions("doc_id").mapInArrow(open_pieces, pieces).groupBy("bucket").applyInArrow(compare, MARKS)
    starts = gathered(sorted_, "starts")
    return (
        texts.join(settled, "doc_id", "left").join(starts, "doc_id", "left")
        .select("doc_id", "text", "copy", "settled", "starts")
        .mapInArrow(kept, f"doc_id long, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}")
    )


def earlier_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Remove every string of 50 bytes that a document of a smaller id holds from all documents."""
    found = without_earlier(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
