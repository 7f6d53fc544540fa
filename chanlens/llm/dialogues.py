"""Repair the turns of conversations at the least cost.

A repaired conversation is empty, or an optional system turn and then user and
assistant in turn, ending with the assistant. Turns may be kept, deleted, given
another role, or inserted. The cheapest edits are a shortest path through the
states *nothing yet*, *after system*, *after user* and *after assistant*.

Conversations may have any length, so each is cut into chunks that run in
parallel. A chunk computes the costs of all states at its left edge from those at
its right edge. It starts from a guess, as if the conversation ended there, and
runs again where the chunk behind it has found costs that differ by more than a
constant; in most conversations one or two such passes are enough. Costs that a
chunk passes on unchanged can need a pass for every chunk. With the costs known,
a walk from the left, settled in the same way, reads off the edits.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from .store import saved
from .streams import map_stream

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or assistant turn put where it is due.
NEXT = (USER, USER, ASSISTANT, USER)
#: States in which a turn of this role may be kept, and the state behind it.
KEEPS = {"s": ((NOTHING,), SYSTEM), "u": ((NOTHING, SYSTEM, ASSISTANT), USER), "a": ((USER,), ASSISTANT)}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Costs of the states behind the last turn: what must still be inserted.
END = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 20
#: Turns per chunk.
CHUNK_TURNS = 1 << 14
LEGAL = ("su", "ua", "au")

# A turn is a letter: b blank, d duplicate, else the initial of its role, or o for any other role, in upper case if
# the text is truncated.


def _ways(state: int, after: tuple[int, ...], turn: str) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn from a state, in ASCII order: letter, state behind it, and cost to the end."""
    yield "D", state, DELETE + after[state]
    if turn in "bd":
        return
    extra = TRUNCATED if turn.isupper() else 0
    states, behind = KEEPS.get(turn.lower(), ((), 0))
    if state in states:
        yield "K", behind, extra + after[behind]
    yield "R", NEXT[state], extra + REROLE + after[NEXT[state]]


@lru_cache(maxsize=None)
def costs_before(after: tuple[int, ...], turn: str) -> tuple[int, ...]:
    """Costs of the states before a turn, from those behind it."""
    costs = [min(cost for _, _, cost in _ways(state, after, turn)) for state in range(4)]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def _level(costs: tuple[int, ...]) -> tuple[int, ...]:
    """The same for all costs that differ only by a constant."""
    least = min(costs)
    return tuple(cost - least for cost in costs)


@lru_cache(maxsize=None)
def least_edits(state: int, after: tuple[int, ...], turn: str) -> tuple[str, int]:
    """The ASCII-least letters among the cheapest edits up to a turn, and the state behind it."""
    letters, costs = "", costs_before(after, turn)
    while True:
        ways = {letter: (behind, cost) for letter, behind, cost in _ways(state, after, turn)}
        ways["I"] = NEXT[state], INSERT + costs[NEXT[state]]
        letter = min(letter for letter, (_, cost) in ways.items() if cost == costs[state])
        letters, state = letters + letter, ways[letter][0]
        if letter != "I":
            return letters, state


def _costs_at_left(turns: str, right: list[int]) -> list[int]:
    costs = tuple(right)
    for turn in reversed(turns):
        costs = _level(costs_before(costs, turn))
    return list(costs)


def _walk(turns: str, right: list[int], state: int) -> tuple[str, int]:
    """The edits of a chunk, and the state behind it."""
    after = [tuple(right)]
    for turn in reversed(turns[1:]):
        after.append(_level(costs_before(after[-1], turn)))
    edits = []
    for turn, costs in zip(turns, reversed(after)):
        letters, state = least_edits(state, costs, turn)
        edits.append(letters)
    return "".join(edits), state


INTS = ArrayType(IntegerType())
costs_at_left = F.udf(_costs_at_left, INTS, useArrow=True)
state_at_right = F.udf(lambda turns, right, left: [_walk(turns, right, left[0])[1]], INTS, useArrow=True)
edits_of = F.udf(lambda turns, right, left: _walk(turns, right, left[0])[0], StringType(), useArrow=True)


def _ints(values: tuple[int, ...]) -> Column:
    return F.array(*map(F.lit, values))


def _settled(chunks: DataFrame, edge: str, guess: Column, sweep: Column, from_right: bool) -> DataFrame:
    """Add ``edge``, what the chunk beside each chunk passes on to it; ``sweep`` computes that from the edge.

    Every chunk starts from ``guess``, and passes rerun until no edge changes.
    """
    order = F.col("chunk").desc() if from_right else F.col("chunk").asc()
    beside = Window.partitionBy("conv_id").orderBy(order)
    chunks = chunks.withColumn(edge, guess)
    while True:
        swept = saved(chunks.withColumn("_passed", sweep), "dialogues")
        found = saved(swept.withColumn("_found", F.coalesce(F.lag("_passed").over(beside), guess)), "dialogues")
        if found.filter(F.col("_found") != F.col(edge)).isEmpty():
            return found.drop("_passed", "_found")
        chunks = found.withColumn(edge, F.col("_found")).drop("_passed", "_found")


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns without nulls in role and text, and with the columns that order those of one number."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.xxhash64("conv_id", role, text).alias("hash"),
        F.xxhash64(F.lit(1), text, role, "conv_id").alias("hash2"),
        text.alias("text"),
    )


def _letter() -> Column:
    text = F.rtrim("text", F.lit(" \t\n\v\f\r"))
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(text == "", "b").when(F.substring(text, -1, 1).isin(*".!?"), letter).otherwise(F.upper(letter))


def _edited_chunks(turns: DataFrame, chunk_turns: int) -> DataFrame:
    """Chunks of all conversations: ``chunk``, its first turn's order, its ``letters`` and its ``edits``."""
    by = ["conv_id", "turn", "role", "hash", "hash2"]
    marked = _keyed(turns).select(*by, _letter().alias("letter"))
    placed = saved(marked.orderBy(*by).withColumn("place", F.monotonically_increasing_id()), "dialogues")
    first = placed.groupBy("hash", "hash2").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1")
    repeated = (F.col("place") > F.col("first")) & (F.col("letter") != "b")
    letters = placed.join(first, ["hash", "hash2"], "left").withColumn(
        "letter", F.when(repeated, "d").otherwise(F.col("letter"))
    )
    in_order = F.array_sort(F.collect_list(F.struct("place", "letter")))
    chunks = saved(
        letters.groupBy("conv_id", (F.col("place") - F.col("place") % chunk_turns).alias("chunk"))
        .agg(F.array_join(in_order.getField("letter"), "").alias("letters"), F.min(F.struct("place", *by[1:])).alias("at"))
        .withColumn("n_chunks", F.count("*").over(Window.partitionBy("conv_id"))),
        "dialogues",
    )
    end, start = _ints(END), _ints((NOTHING,))
    cut = chunks.filter("n_chunks > 1")
    cut = _settled(cut, "right", end, costs_at_left("letters", "right"), from_right=True)
    cut = _settled(cut, "left", start, state_at_right("letters", "right", "left"), from_right=False)
    whole = chunks.filter("n_chunks = 1").withColumns({"right": end, "left": start})
    return whole.unionByName(cut).select(
        "conv_id", *[F.col(f"at.{c}").alias(c) for c in by[1:]], "chunk", "letters",
        edits_of("letters", "right", "left").alias("edits"),
    )


REPAIRED = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
    "fault": "string",
    "edit": "string",
    "new_role": "string",
}
COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
FAULTS = {"b": "blank", "d": "duplicate"}


def repaired(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Every turn with its ``fault`` and ``edit``, and the inserted ones, in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; it is read twice,
    so it must give the same rows each time. Rows come in the order of ``turn``,
    nulls first; those of one turn by role and a hash, so equal rows are
    neighbours. ``fault`` is the first of *blank* (no text but white space),
    *duplicate* (role and text stand earlier) and *truncated* (no ``.``, ``!`` or
    ``?`` at the end). ``edit`` is K, D, R or I for keep, delete, rerole and
    insert; ``new_role`` is null for deleted turns. Of several cheapest repairs,
    the one with the ASCII-least letters is taken.

    Null roles and texts count as empty, a null ``conv_id`` is a conversation of
    its own, other columns are not read, and an empty table gives no rows. The
    rows of a conversation are neighbours in one partition, which are passed on
    one by one, so memory doesn't depend on their number.
    """
    rows = _edited_chunks(turns, chunk_turns).unionByName(_keyed(turns), allowMissingColumns=True)
    rows = rows.repartition("conv_id")
    in_order = rows.sortWithinPartitions("conv_id", "turn", "role", "hash", "hash2", F.col("chunk").asc_nulls_last())
    return map_stream(in_order.select("conv_id", "turn", "role", "text", "letters", "edits"), _apply, REPAIRED)


def _apply(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply edits to turns; the edits of a chunk come before its first turn."""
    for conv_id, of_conversation in groupby(rows, itemgetter(0)):
        letters, edits, last = deque(), deque(), ""
        for _, turn, role, text, more_letters, more_edits in of_conversation:
            if more_edits is not None:
                letters.extend(more_letters)
                edits.extend(more_edits)
                continue
            while (edit := edits.popleft()) == "I":
                last = _due(last)
                yield conv_id, None, None, "", None, "I", last
            letter = letters.popleft()
            fault = FAULTS.get(letter) or ("truncated" if letter.isupper() else None)
            new_role = None if edit == "D" else role if edit == "K" else _due(last)
            last = last if new_role is None else new_role
            yield conv_id, turn, role, text, fault, edit, new_role
        while last and last[0] != "a":
            last = _due(last)
            yield conv_id, None, None, "", None, "I", last


def _due(last: str) -> str:
    """The role that follows another."""
    return "assistant" if last[:1] == "u" else "user"


SUMMARY = {
    "conv_id": "bigint",
    **dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), "bigint"),
    "audit": "string",
    "repaired_sha256": "string",
}


def summarized(repaired_turns: DataFrame) -> DataFrame:
    """One row per conversation of ``repaired``: counts of faults, cost and letters of the edits, digest of the result.

    ``gaps`` counts the turn numbers missing between the least and the greatest,
    and ``illegal`` the neighbours whose roles can't follow each other. The digest
    runs over all remaining turns as ``role:text``, joined by line ends.
    """
    return map_stream(repaired_turns, _summaries, SUMMARY)


def _summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, of_conversation in groupby(rows, itemgetter(0)):
        counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        audit, digest, joint = bytearray(), hashlib.sha256(), ""
        first = latest = before = None
        n_turns = 0
        for _, turn, role, text, fault, edit, new_role in of_conversation:
            audit += edit.encode()
            counts["cost"] += COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            if edit != "D":
                digest.update(f"{joint}{new_role}:{text}".encode())
                joint = "\n"
            if edit == "I":
                continue
            if fault:
                counts[fault] += 1
            counts["illegal"] += before is not None and before + role[:1] not in LEGAL
            before = role[:1]
            if turn is not None and turn != latest:
                first, latest, n_turns = turn if first is None else first, turn, n_turns + 1
        gaps = latest - first + 1 - n_turns if n_turns else 0
        yield conv_id, gaps, *counts.values(), audit.decode(), digest.hexdigest()
