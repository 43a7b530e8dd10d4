"""Repair of conversation structure by aligning turns to the form that a chat must have.

A well-formed conversation is an optional system turn and then pairs of a user
and an assistant turn. Its roles, written by their initials, are one of the
strings ``''``, ``ua``, ``sua``, ``uaua`` ... The cheapest repair is the cheapest
alignment (Wagner and Fischer) of the turns to any of these targets. Targets of
all lengths are ends of one alternating string, so they share a table, of which
only the band is filled that can still beat a simple repair (Ukkonen). Targets
that cost the same are compared by their backtraced audits.

Long conversations are aligned in stretches, for each way of entering and
leaving a stretch, and the stretches are put together; the work grows with the
number of turns, not with its square.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRETCH = 64  # turns aligned together
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5  # costs; the last one is for keeping a truncated turn
SPACES = " \t\n\x0b\x0c\r"

# A turn's code: the place of its initial in INITIALS, times 4, plus its fault.
INITIALS = "sua"
BLANK, DUPLICATE, CUT = 1, 2, 3

# What may come next: anything, the first user turn after a system turn, an assistant turn, a user turn or the end.
START, SYSTEM, ASSISTANT, USER = range(4)
_NEVER = 1 << 40

Best = dict[tuple[int, int], tuple[int, str]]


def _match(code: int, letter: str) -> int:
    """What it costs that a turn becomes the target's ``letter``."""
    initial, fault = divmod(code, 4)
    if fault in (BLANK, DUPLICATE):
        return _NEVER
    same = INITIALS[initial : initial + 1] == letter
    return (0 if same else REROLE if letter != "s" else _NEVER) + (TRUNCATED if fault == CUT else 0)


def _table(codes: bytes, last: str, most: int) -> tuple[list[dict[int, int]], Callable[[int], str]]:
    """``table[i][r]``: the cost of aligning the turns from ``i`` on to the last ``r`` letters of the alternating string that ends in ``last``."""
    n, other = len(codes), "a" if last == "u" else "u"
    letter = lambda r: last if r % 2 else other
    table: list[dict[int, int]] = [{} for _ in range(n + 1)]
    for i in range(n, -1, -1):
        row, below, left = table[i], table[i + 1] if i < n else {}, n - i
        cost = {x: _match(codes[i], x) for x in "ua"} if i < n else {}
        for r in range(max(0, left - most // DELETE), left + most // INSERT + 1):
            best = 0 if i == n and r == 0 else _NEVER
            if i < n:
                best = DELETE + below.get(r, _NEVER)
                if r:
                    best = min(best, cost[letter(r)] + below.get(r - 1, _NEVER))
            if r:
                best = min(best, INSERT + row.get(r - 1, _NEVER))
            row[r] = best
    return table, letter


def _backtrace(codes: bytes, table: list[dict[int, int]], letter: Callable[[int], str], i: int, r: int) -> str:
    """The least audit, as text, among the cheapest ones from a cell of the table."""
    audit = []
    while i < len(codes) or r:
        cost = table[i][r]
        if i < len(codes) and cost == DELETE + table[i + 1].get(r, _NEVER):
            audit.append("D")
            i += 1
        elif r and cost == INSERT + table[i].get(r - 1, _NEVER):
            audit.append("I")
            r -= 1
        else:
            audit.append("K" if INITIALS[codes[i] // 4 : codes[i] // 4 + 1] == letter(r) else "R")
            i, r = i + 1, r - 1
    return "".join(audit)


@lru_cache(maxsize=100_000)
def _stretch(codes: bytes, first: bool, last: bool) -> Best:
    """The cheapest repair, with its least audit, for each way of entering and leaving these turns."""
    n, found = len(codes), {}
    enter = (START,) if first else (START, SYSTEM, ASSISTANT, USER)
    for state in enter:  # all turns go
        found[state, state] = [(DELETE * n, "D" * n)]
    # A simple repair deletes what has a fault and gives the others the roles in turn; for any way in or out it needs two more turns at most.
    simple = kept = 0
    for code in codes:
        simple += DELETE if code % 4 else _match(code, "ua"[kept % 2])
        kept += code % 4 == 0
    most = min(simple, DELETE * n) + 2 * INSERT
    for leave, ending in ((ASSISTANT, "u"), (USER, "a")):
        if last and leave == ASSISTANT:
            continue
        table, letter = _table(codes, ending, most)
        starts = {s: "a" if s == ASSISTANT else "u" for s in enter}
        for state, begins in starts.items():
            options = found.setdefault((state, leave), [])
            costs = {r: c for r, c in table[0].items() if r and letter(r) == begins}
            least = min(costs.values(), default=_NEVER)
            options += [(c, _backtrace(codes, table, letter, 0, r)) for r, c in costs.items() if c == least < _NEVER]
        # A kept system turn comes first; before it everything goes.
        system = [
            (DELETE * k + _match(code, "s") + c, k, r) for k, code in enumerate(codes) if _match(code, "s") < _NEVER
            for r, c in table[k + 1].items() if r and letter(r) == "u"
        ]
        least = min(system, default=(_NEVER,))[0]
        found[START, leave] += [(c, "D" * k + "K" + _backtrace(codes, table, letter, k + 1, r)) for c, k, r in system if c == least < _NEVER]
    if not last:
        found[START, SYSTEM] = [(DELETE * (n - 1) + _match(c, "s"), "D" * k + "K" + "D" * (n - 1 - k)) for k, c in enumerate(codes) if _match(c, "s") < _NEVER]
    return {ways: min(options) for ways, options in found.items() if options}


def cheapest_repair(codes: bytes) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of turns given by their codes; of equally cheap ones the least audit."""
    best = {START: (0, ""), USER: (0, "")}
    for low in reversed(range(0, len(codes), STRETCH)):
        ways = _stretch(codes[low : low + STRETCH], low == 0, low + STRETCH >= len(codes))
        joined: dict[int, tuple[int, str]] = {}
        for (enter, leave), (cost, audit) in ways.items():
            if leave in best:
                option = (cost + best[leave][0], audit + best[leave][1])
                joined[enter] = min(joined.get(enter, option), option)
        best = joined
    return best[START]


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_REPORT = [c.split()[0] for c in REPORT.split(", ")]


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One report per conversation from the turns' numbers and codes, in order. Of a conversation that goes on, ten bytes a turn are kept."""
    rest = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.uint8))

    def done(ids, turns, known, codes, starts) -> pa.RecordBatch:
        columns = {"conv_id": ids[starts[:-1]], **{n: [] for n in _REPORT}}
        for low, high in zip(starts[:-1], starts[1:]):
            own, numbers = codes[low:high], turns[low:high][known[low:high]]
            roles, faults = own // 4, own % 4
            legal = ((roles[:-1] == 0) & (roles[1:] == 1)) | ((roles[:-1] == 1) & (roles[1:] == 2)) | ((roles[:-1] == 2) & (roles[1:] == 1))
            distinct = 1 + np.count_nonzero(numbers[1:] != numbers[:-1])
            columns["gaps"].append(int(numbers[-1]) - int(numbers[0]) + 1 - distinct if len(numbers) else 0)
            for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", CUT)):
                columns[name].append(np.count_nonzero(faults == fault))
            columns["illegal"].append(np.count_nonzero(~legal))
            cost, audit = cheapest_repair(own.tobytes())
            columns["cost"].append(cost)
            columns["audit"].append(audit)
        return pa.record_batch({n: pa.array(v, pa.string() if n == "audit" else pa.int64()) for n, v in columns.items()})

    for batch in batches:
        turns = batch["turn"]
        now = (batch["conv_id"].to_numpy(), turns.fill_null(0).to_numpy(), turns.is_valid().to_numpy(zero_copy_only=False), batch["code"].to_numpy().astype(np.uint8))
        rest = tuple(np.concatenate(x) for x in zip(rest, now))
        starts = np.flatnonzero(np.diff(rest[0], prepend=rest[0][:1] - 1))
        if len(starts) > 1:
            yield done(*rest, starts)
            rest = tuple(x[starts[-1] :] for x in rest)
    if len(rest[0]):
        yield done(*rest, np.array([0, len(rest[0])]))


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns in the order of their numbers, NULL first; equal numbers by role and text."""
    return turns.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")


def _known(turns: DataFrame) -> DataFrame:
    text = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text")).where("conv_id IS NOT NULL")


def structure_reports(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns(conv_id, turn, role, text)``, and its cheapest repair.

    Turns count in the order of ``turn``, NULL first, and where it is equal by
    role and text. NULL roles and texts count as one space. A turn's first
    fault counts: ``blank`` (only white space), ``duplicate`` (role and text of
    an earlier turn) or ``truncated`` (its last character that is no white
    space is none of ``.!?``). ``gaps`` are missing numbers, ``illegal`` the
    neighbours whose roles must not follow each other.

    ``audit`` has a letter for each edit in order: Delete (2), Insert an empty
    turn (5), Keep (0) and Rerole to user or assistant (1); truncated turns
    that stay cost 5 more, blank and duplicate ones must go. Of audits that
    cost the same the first in ASCII order is given. Rows without ``conv_id``
    belong to no conversation and are left out, other columns are ignored.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    body, initial = F.rtrim("text", F.lit(SPACES)), F.substring("role", 1, 1)
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = (
        F.when(body == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~F.substring(body, -1, 1).isin(".", "!", "?"), CUT).otherwise(0)
    )
    coded = _known(turns).repartition("conv_id").withColumn("code", (4 * place + fault).cast("short"))
    return _in_order(coded).select("conv_id", "turn", "code").mapInArrow(_reports, f"conv_id long, {REPORT}")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[tuple[str, str, str]]]]:
    """Each report with the ``(edit, role, text)`` of its conversation's repaired turns, one after the other."""
    rows = (row for batch in batches for row in batch.to_pylist())
    upcoming = next(rows, None)

    def repaired(audit: str) -> Iterator[tuple[str, str, str]]:
        nonlocal upcoming
        before = ""
        for edit in audit:
            own = upcoming
            if edit != "I":
                upcoming = next(rows, None)
            if edit != "D":
                role = own["role"] if edit == "K" else "assistant" if before == "u" else "user"
                before = role[:1]
                yield edit, role, "" if edit == "I" else own["text"]

    while upcoming is not None:
        report, upcoming = upcoming, next(rows, None)
        yield report, repaired(report["audit"])


def _with_reports(turns: DataFrame) -> DataFrame:
    """All turns in order, those of a conversation behind its report."""
    reports = structure_reports(turns).withColumn("is_turn", F.lit(False))
    both = reports.unionByName(_known(turns).withColumn("is_turn", F.lit(True)), allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", F.col("turn").asc_nulls_first(), "role", "text")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after their cheapest repair (see ``structure_reports``).

    ``turn`` numbers them anew from 0; ``edit`` says whether a turn was kept
    (K), got another role (R) or was inserted (I). Conversations of which
    nothing is left have no rows.
    """

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for report, repaired in _edited(batches):
            for turn, (edit, role, text) in enumerate(repaired):
                rows.append((report["conv_id"], turn, role, text, edit))
                if len(rows) == 1_000:
                    yield packed(rows)
                    rows = []
        if rows:
            yield packed(rows)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["conv_id", "turn", "role", "text", "edit"])

    return _with_reports(turns).mapInArrow(edited, "conv_id long, turn long, role string, text string, edit string")


def repair_reports(turns: DataFrame) -> DataFrame:
    """``structure_reports`` with ``repaired_sha256``: a digest of the repaired conversation, one line ``role:text`` for each turn."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        for report, repaired in _edited(batches):
            digest = hashlib.sha256()
            for k, (_, role, text) in enumerate(repaired):
                digest.update(f"{chr(10) if k else ''}{role}:{text}".encode())
            done.append({n: report[n] for n in ("conv_id", *_REPORT)} | {"repaired_sha256": digest.hexdigest()})
            if len(done) == 1_000:
                yield pa.RecordBatch.from_pylist(done)
                done.clear()
        if done:
            yield pa.RecordBatch.from_pylist(done)

    return _with_reports(turns).mapInArrow(digested, f"conv_id long, {REPORT}, repaired_sha256 string")
