"""Repair conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. The cheapest edits that lead there are found by
dynamic programming over the turns, from the last to the first: for each of four
states (nothing yet, after system, after user, after assistant) the least cost of
all that follows. Of those cost vectors only every square root of n-th is kept.
The walk forward computes the block between two of them again and takes, among
the edits that keep the cost least, the one whose letter comes first.

One shuffle brings a conversation together, sorted: first a byte for each turn,
which is all that the search needs, then the turns themselves, which stream past
the edits found. A task therefore holds a byte per turn, never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import isqrt
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialspark.llm.common import stream_rows

DELETE, INSERT, KEEP, REROLE = b"DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: Faults of a turn, and the first letters of roles that can be kept.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
ROLES = "sua"
#: State after a turn with each of ROLES, by the state before it; -1 where it can't stand.
NEXT = ((1, 2, -1), (-1, 2, -1), (-1, -1, 3), (-1, 2, -1))
#: State after a new or relabelled turn, and the role such a turn gets.
FORCED = (2, 2, 3, 2)
NAMES = ("", "", "user", "assistant")
#: Costs once no turn is left, by state.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)


def costs_before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost by state in front of a turn, from those behind it. ``code`` is fault * 4 + role."""
    fault, role = divmod(code, 4)
    found = [DELETE_COST + c for c in after]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for state in range(4):
            found[state] = min(found[state], REROLE_COST + extra + after[FORCED[state]])
            if role < 3 and NEXT[state][role] >= 0:
                found[state] = min(found[state], extra + after[NEXT[state][role]])
    # Up to two turns may be new here; a third would only repeat the first.
    once = [INSERT_COST + found[FORCED[s]] for s in range(4)]
    twice = [INSERT_COST + once[FORCED[s]] for s in range(4)]
    return tuple(map(min, found, once, twice))


def cheapest_edits(codes: bytes | bytearray) -> tuple[int, bytes]:
    """Least cost of repairing turns with these codes, and the edits: among the cheapest, the first in ASCII order."""
    n = len(codes)
    block = isqrt(n) + 1
    kept, costs = {n: AT_END}, AT_END
    for i in range(n - 1, -1, -1):
        costs = costs_before(codes[i], costs)
        if i % block == 0:
            kept[i] = costs
    total, state, edits = kept[0][0], 0, bytearray()
    for start in range(0, n, block):
        end = min(start + block, n)
        ahead = [kept[end]]
        for i in range(end - 1, start - 1, -1):
            ahead.append(costs_before(codes[i], ahead[-1]))
        ahead.reverse()
        for i in range(start, end):
            here, after = ahead[i - start], ahead[i - start + 1]
            fault, role = divmod(codes[i], 4)
            while True:
                if here[state] == DELETE_COST + after[state]:
                    edits.append(DELETE)
                elif here[state] == INSERT_COST + here[FORCED[state]]:
                    edits.append(INSERT)
                    state = FORCED[state]
                    continue
                else:
                    extra = TRUNCATED_COST if fault == TRUNCATED else 0
                    stays = role < 3 and NEXT[state][role] >= 0 and here[state] == extra + after[NEXT[state][role]]
                    edits.append(KEEP if stays else REROLE)
                    state = NEXT[state][role] if stays else FORCED[state]
                break
    while AT_END[state]:
        edits.append(INSERT)
        state = FORCED[state]
    return total, bytes(edits)


def repaired(edits: bytes, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn that ``edits`` leave of ``turns``, and of the new ones."""
    left, state = iter(edits), 0

    def new_turns() -> Iterator[tuple[str, str]]:
        nonlocal edit, state
        while (edit := next(left, None)) == INSERT:
            state = FORCED[state]
            yield NAMES[state], ""

    edit = None
    for role, text in turns:
        yield from new_turns()
        if edit == KEEP:
            state = NEXT[state][ROLES.index(role[0])]
            yield role, text
        elif edit == REROLE:
            state = FORCED[state]
            yield NAMES[state], text
    yield from new_turns()


def figures(rows: Iterable[tuple]) -> tuple[dict[str, int], bytearray]:
    """Faults, wrong neighbours and missing turn numbers of one conversation, and its codes."""
    counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
    codes, first, last, distinct, before = bytearray(), None, None, 0, None
    for _, _, turn, code, *_ in rows:
        fault, role = divmod(code, 4)
        if fault:
            counts[("", "blank", "duplicate", "truncated")[fault]] += 1
        if codes and (before, role) not in ((0, 1), (1, 2), (2, 1)):
            counts["illegal"] += 1
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        before = role
        codes.append(code)
    if distinct:
        counts["gaps"] = last - first + 1 - distinct
    return counts, codes


def _conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(conv_id, figures, cost, edits, turns) of each conversation in sorted rows; read ``turns`` before going on."""
    for conv_id, own in groupby(rows, itemgetter(0)):
        parts = groupby(own, itemgetter(1))
        _, codes = next(parts)  # part 0: the codes, headed by a row without one
        counts, found = figures(r for r in codes if r[3] is not None)
        cost, edits = cheapest_edits(found)
        yield conv_id, counts, cost, edits, ((r[4], r[5]) for _, part in parts for r in part)


def in_order(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, part, turn, code, role, text), sorted within partitions for ``_conversations``."""
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    heads = (turns if conversations is None else conversations.unionByName(turns.select("conv_id"))).select("conv_id").distinct()
    none = [F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"))]
    together = rows.withColumn("head", F.lit(False)).unionByName(heads.select("conv_id", *none, F.lit(True).alias("head"))).repartition("conv_id")
    ended = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = (
        F.when(ended == "", BLANK).when(F.row_number().over(seen) > 1, DUPLICATE).when(~ended.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    )
    role = F.position(F.substring("role", 1, 1), F.lit(ROLES)) - 1
    code = fault * 4 + F.when((F.col("role") == "") | (role < 0), 3).otherwise(role)
    coded = together.withColumn("code", F.when(~F.col("head"), code))
    parts = F.when(F.col("head"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))
    with_text = lambda c: F.when(F.col("part") == 1, F.col(c))
    split = coded.select("conv_id", F.explode(parts).alias("part"), "turn", "code", "role", "text")
    order = [F.col("conv_id"), F.col("part"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("code")]
    return split.sortWithinPartitions(*order).select("conv_id", "part", "turn", "code", with_text("role").alias("role"), with_text("text").alias("text"))


def repair_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the sound conversations made of ``turns`` (conv_id, turn, role, text).

    ``place`` counts the turns of a conversation from 0. Conversations of which
    nothing is left have no rows. See ``repair_report`` for the odd cases.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, _, _, edits, own in _conversations(rows):
            for place, (role, text) in enumerate(repaired(edits, own)):
                yield conv_id, place, role, text

    return stream_rows(in_order(turns), run, "conv_id long, place long, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation in ``turns`` (conv_id, turn, role, text): its faults and its repair.

    gaps: turn numbers missing between the first and the last. blank, duplicate,
    truncated: turns without a character other than white space, with role and
    text of an earlier turn, and not ending in a full stop, exclamation or question
    mark; the first that holds counts. illegal: neighbours whose roles can't follow
    each other. cost, audit: the cheapest edits (Delete, Insert, Keep, Rerole).
    repaired_sha256: of the result, ``role:text`` per turn, joined by line feeds.

    Turns go by number, nulls first, equal numbers by role and text. A null role
    or text counts as a space; a null conv_id is one conversation. Ids in
    ``conversations`` (conv_id) without turns are reported as empty. Other columns
    are ignored.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, counts, cost, edits, own in _conversations(rows):
            digest, joint = hashlib.sha256(), ""
            for role, text in repaired(edits, own):
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
            yield conv_id, *counts.values(), cost, edits.decode(), digest.hexdigest()

    return stream_rows(
        in_order(turns, conversations), run,
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string",
    )
