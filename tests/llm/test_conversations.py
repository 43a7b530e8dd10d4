"""Conversation repair against a search over all edits. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache
from itertools import groupby

import pytest

from tidewater.llm import conversations

SPACE = " \t\n\v\f\r"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain(rows):
    """The report of one conversation, by trying every edit at every turn."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.rstrip(SPACE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, before, inserted=0):
        options = [(0, "")] if i == len(rows) and before in ("", "a") else []
        for letter, role in (("u", "user"), ("a", "assistant")):
            if (before, letter) in NEXT and inserted < 2:
                cost, audit = best(i, letter, inserted + 1)
                options.append((cost + 5, "I" + audit))
        if i < len(rows):
            cost, audit = best(i + 1, before)
            options.append((cost + 2, "D" + audit))
            if faults[i] not in ("blank", "duplicate"):
                extra, initial = 5 if faults[i] else 0, rows[i][1][:1]
                for letter in "sua":
                    if (before, letter) in NEXT and (letter == initial or letter != "s"):
                        cost, audit = best(i + 1, letter)
                        options.append((cost + extra + (letter != initial), ("K" if letter == initial else "R") + audit))
        return min(options, default=(10**9, ""))

    cost, audit = best(0, "")
    left, lines, before = iter(rows), [], ""
    for edit in audit:
        row = next(left) if edit != "I" else None
        if edit != "D":
            role = row[1] if edit == "K" else "assistant" if before == "u" else "user"
            before = role[:1]
            lines.append(f"{role}:{row[2] if row else ''}")
    turns = [t for t, *_ in rows if t is not None]
    initials = [r[:1] for _, r, _ in rows]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def rows():
    """Chats of up to 60 turns with every kind of damage."""
    pick, found = random.Random(7), []
    for conv in range(400):
        for turn in range(pick.choice((1, 2, 3, 5, 8, 8, 8, 60 if conv < 20 else 4))):
            role = pick.choice(("user", "assistant")[turn % 2 :: 2] * 6 + ("system", "user", "assistant", "tool", "", None))
            text = pick.choice(["Yes.", f"Turn {turn} ends well!", f"Turn {turn} ends well!", f"Turn {turn}?\n", f"Cut {turn}", " \n", None, ""][: pick.choice((4, 8))])
            found.append((conv, pick.choice((turn, turn, turn, turn + 2, None)) if conv % 3 else turn, role, text))
    return found


def test_reports_equal_a_search_over_all_edits(spark, rows):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, audit string, is_turn int").repartition(5)
    expected = {c: plain([r[1:] for r in own]) for c, own in groupby(rows, key=lambda r: r[0])}
    assert {r[0]: tuple(r[1:]) for r in conversations.repair_reports(turns).collect()} == expected


@pytest.mark.parametrize("stretch", [1, 2, 3, 7])
def test_stretches_of_any_length_give_the_same_repair(stretch, monkeypatch):
    pick = random.Random(stretch)
    chats = [bytes(pick.choice((0, 4, 4, 8, 8, 12, 5, 10, 7, 11, 3)) for _ in range(pick.randint(1, 14))) for _ in range(300)]
    whole = [conversations.cheapest_repair(c) for c in chats]
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    assert [conversations.cheapest_repair(c) for c in chats] == whole


def test_repaired_turns_alternate_and_keep_their_texts(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = conversations.repaired_turns(turns).orderBy("conv_id", "turn").collect()
    for _, own in groupby(found, key=lambda r: r.conv_id):
        own = list(own)
        roles = "".join(r.role[0] for r in own)
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2) and [r.turn for r in own] == list(range(len(own)))
    assert {r.text for r in found if r.edit != "I"} <= {t for *_, t in rows}


def test_a_very_long_conversation_and_an_empty_table(spark):
    long = spark.range(50_000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, if(id % 10 = 3, '', '.')) text")
    report = conversations.repair_reports(long).first()
    # A cut answer goes with the question before or after it: 4 for each, where keeping it would cost 5.
    assert (report.truncated, len(report.audit), report.cost) == (5_000, 50_000, 20_000)
    assert conversations.repair_reports(long.limit(0)).count() == 0
