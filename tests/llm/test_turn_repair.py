"""Conversation repair against an exhaustive search, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from trialspark.llm.turn_repair import cheapest_edits, repair_report, repair_turns

WHITE = " \t\n\v\f\r"
SOUND = re.compile("(s?(ua)+)?")


def searched(turns: list[tuple[str, str]]) -> tuple[list[int], int, str, str]:
    """(blank, duplicate, truncated), cost, edits and result, cheapest and then first in ASCII order."""
    faults, seen = [], set()
    for role, text in turns:
        body = text.strip(WHITE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    waiting = [(0, "", 0, ())]
    while True:
        cost, edits, i, out = heapq.heappop(waiting)
        initials = "".join(r[:1] or "-" for r, _ in out)
        if i == len(turns) and SOUND.fullmatch(initials):
            return [faults.count(f) for f in ("blank", "duplicate", "truncated")], cost, edits, "\n".join(f"{r}:{t}" for r, t in out)
        if not any(SOUND.fullmatch(initials + end) for end in ("", "a", "ua")):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(waiting, (cost + 3, edits + "I", i, (*out, (role, ""))))
        if i == len(turns):
            continue
        role, text = turns[i]
        heapq.heappush(waiting, (cost + 4, edits + "D", i + 1, out))
        if faults[i] not in ("blank", "duplicate"):
            more = 3 * (faults[i] == "truncated")
            heapq.heappush(waiting, (cost + more, edits + "K", i + 1, (*out, (role, text))))
            for new in ("user", "assistant"):
                heapq.heappush(waiting, (cost + more + 3, edits + "R", i + 1, (*out, (new, text))))


def test_repairs_equal_an_exhaustive_search(spark):
    rng = random.Random(3)
    talks = {
        c: [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rng.choice(["", " \n", "Yes.", "No!", "so", "É.\t", "a ", f"{t}?"]))
            for t in range(rng.randrange(0, 8))]
        for c in range(150)
    }
    rows = [(c, t, role, text, 0) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, code int")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = {r.conv_id: r for r in repair_report(turns, ids).collect()}
    made: dict[int, list] = {}
    for r in repair_turns(turns).orderBy("conv_id", "place").collect():
        made.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert len(got) == len(talks)
    for c, own in talks.items():
        counts, cost, edits, text = searched(own)
        r = got[c]
        assert ([r.blank, r.duplicate, r.truncated], r.cost, r.audit) == (counts, cost, edits)
        assert r.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert "\n".join(made.get(c, [])) == text
        pairs = zip(own, own[1:])
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairs)


def test_long_conversation_costs_as_much_as_its_parts():
    one = bytes([1, 2, 1, 2, 2, 1, 12 + 1, 2])
    cost, edits = cheapest_edits(one)
    many = cheapest_edits(one * 500)
    assert many == (500 * cost, edits * 500)


def test_gaps_nulls_repeats_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, "user", "a."), (1, 3, "assistant", "b."), (1, 3, "assistant", "b."), (1, 7, None, None), (None, None, "user", "x" * 100_000), (None, None, None, None)]
    got = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, schema)).collect()}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].illegal, got[1].audit) == (3, 1, 1, 2, "KKDD")
    assert (got[None].gaps, got[None].truncated, got[None].cost, got[None].audit) == (0, 1, 8, "DD")
    assert repair_report(spark.createDataFrame([], schema)).count() == 0
    assert repair_turns(spark.createDataFrame([], schema)).count() == 0
