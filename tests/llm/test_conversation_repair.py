"""Conversation repair against a plain search over all edits.  All turns are made up for the tests."""

import random
import re
from hashlib import sha256

import pytest

from histovault.llm import conversation_repair
from histovault.llm.conversation_repair import cheapest_edits, repair_conversations, repair_report

SPACE = " \t\n\v\f\r"
TURNS = "conv_id long, turn long, role string, text string, first long, number string, edit string"


def brute_edits(initials, faults):
    """Least (cost, audit) by trying every edit from every state, turn by turn."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    states = {"": (0, "")}

    def better(found, last, way):
        if last not in found or way < found[last]:
            found[last] = way

    def with_inserts(states):
        found = dict(states)
        for _ in range(3):
            for last, (cost, audit) in list(found.items()):
                better(found, follows[last], (cost + 2, audit + "I"))
        return found

    for initial, fault in zip(initials, faults):
        found = {}
        for last, (cost, audit) in with_inserts(states).items():
            better(found, last, (cost + 3, audit + "D"))
            if fault in "t-":
                extra = fault == "t"
                better(found, follows[last], (cost + 2 + extra, audit + "R"))
                if initial == follows[last] or (initial == "s" and last == ""):
                    better(found, initial, (cost + extra, audit + "K"))
        states = found
    return min(way for last, way in with_inserts(states).items() if last in ("", "a"))


def brute_report(turns):
    """The report on one conversation's (turn, role, text) in order."""
    seen, faults = set(), ""
    for _, role, text in turns:
        text = text or ""
        key = (role or "", text)
        faults += "b" if not text.strip(SPACE) else "d" if key in seen else "-" if text.rstrip(SPACE)[-1] in ".!?" else "t"
        seen.add(key)
    initials = [(role or "-")[0] for _, role, _ in turns]
    numbers = [t for t, _, _ in turns if t is not None]
    cost, audit = brute_edits(initials, faults)
    lines, last, rows = [], "", iter(turns)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = {"": "user", "s": "user", "u": "assistant", "a": "user"}[last]
        last = role[0]
        lines.append(f"{role}:{text or ''}")
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest())


def test_search_finds_the_cheapest_edits():
    rng = random.Random(1)
    for _ in range(4000):
        n = rng.randrange(12)
        initials, faults = "".join(rng.choices("suax", [1, 4, 4, 1], k=n)), "".join(rng.choices("bdt-", [1, 1, 2, 6], k=n))
        assert cheapest_edits(initials, faults) == brute_edits(initials, faults), (initials, faults)


def some_turns(rng, n):
    texts = ["Yes.", "No!", "Why", "", " \t", "Is it so? ", "Well.\n", None]
    rows = [(rng.choice([None, i, i, i, i + 1]), rng.choice(["user", "assistant", "assistant", "user", "system", "tool", None, ""]), rng.choice(texts)) for i in range(n)]
    return [rows[i] if rng.random() < 0.3 else (rows[i][0], rows[i][1], f"Text {rng.randrange(n)}{rng.choice('.?x')}") for i in range(n)]


@pytest.mark.parametrize("segment", [1024, 4])
def test_report_matches_a_plain_search(spark, monkeypatch, segment):
    monkeypatch.setattr(conversation_repair, "SEGMENT_TURNS", segment)
    rng = random.Random(2)
    talks = {i: some_turns(rng, rng.randrange(1, 30)) for i in range(120)} | {None: some_turns(rng, 9), 1000: some_turns(rng, 700)}
    rows = [(c, *t, 1, "x", "y") for c, turns in talks.items() for t in turns]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*talks, *talks, 5000]], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, TURNS), ids).collect()}

    def place(turn):
        return (turn[0] is not None, turn[0] or 0, turn[1] or "", turn[2] or "")

    expected = {c: brute_report(sorted(turns, key=place)) for c, turns in talks.items()}
    expected[5000] = (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert found == expected


def test_repaired_turns(spark):
    long = "word " * 300_000 + "end."
    rows = [(1, 0, "system", "Be brief."), (1, 1, "assistant", "Hello."), (1, 2, "user", long), (1, 2, "user", long), (1, 3, "assistant", "Bye."), (2, 0, "user", " ")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = [tuple(r) for r in repair_conversations(turns).orderBy("conv_id", "turn").collect()]
    assert found == [(1, 0, "system", "Be brief.", "K"), (1, 1, "user", "", "I"), (1, 2, "assistant", "Hello.", "K"), (1, 3, "user", long, "K"), (1, 4, "assistant", "Bye.", "K")]
    assert all(re.fullmatch("(s?(ua)+)?", "".join(r[2][0] for r in found if r[0] == c)) for c in (1, 2))
    assert repair_conversations(turns.limit(0)).count() == 0
    assert repair_report(turns.limit(0), turns.limit(0)).count() == 0
