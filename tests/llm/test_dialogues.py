"""Conversation repair against a plain shortest-path search. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from chanlens.llm import dialogues

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit int"


def by_search(turns: list[tuple]) -> tuple:
    """Counts, cost, letters and digest of a conversation whose turns are given in order."""
    seen, faults = set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        faults.append(
            "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        )
        seen.add((role, text))
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(waiting)
        if i == len(turns) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        due = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 5, audit + "I", i, due))
        if i == len(turns):
            continue
        heapq.heappush(waiting, (cost + 2, audit + "D", i + 1, last))
        if faults[i] not in ("blank", "duplicate"):
            extra, initial = 5 * (faults[i] == "truncated"), turns[i][1][:1]
            heapq.heappush(waiting, (cost + extra + 1, audit + "R", i + 1, due))
            if initial == due or (initial == "s" and not last):
                heapq.heappush(waiting, (cost + extra, audit + "K", i + 1, initial))
    left, rest, last = iter(turns), [], ""
    for letter in audit:
        _, role, text = ("", "", "") if letter == "I" else next(left)
        if letter != "D":
            last = role if letter == "K" else "assistant" if last[:1] == "u" else "user"
            rest.append(f"{last}:{text}")
    numbers = {turn for turn, _, _ in turns if turn is not None}
    initials = [role[:1] for _, role, _ in turns]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        hashlib.sha256("\n".join(rest).encode()).hexdigest(),
    )


def random_conversations(n: int) -> dict[int, list[tuple]]:
    pick = random.Random(11)
    found = {}
    for conv in range(n):
        turn, turns = 0, []
        for _ in range(pick.choice([1, 2, 3, 5, 9, 40])):
            turn += pick.choice([1, 1, 1, 3])
            role = pick.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            text = pick.choice(["", " \n", "Same.", "Cut of", f"Turn {turn}.", f"Turn {turn}!", f"Number {turn}?"])
            turns += [(turn, role, text)] * pick.choice([1, 1, 1, 2])
        found[conv] = turns
    return found


@pytest.mark.parametrize("chunk_turns", [2, 8, dialogues.CHUNK_TURNS])
def test_repair_equals_search(spark, chunk_turns):
    conversations = random_conversations(120)
    rows = [(conv, *turn, 0) for conv, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = {r[0]: tuple(r[1:]) for r in dialogues.summarized(dialogues.repaired(turns, chunk_turns)).collect()}
    assert found == {conv: by_search(turns) for conv, turns in conversations.items()}


def test_nulls_and_empty_tables(spark):
    rows = [
        (None, 1, "user", "Hello.", 0),
        (1, None, "user", "No number.", 0),
        (1, 5, None, "No role.", 0),
        (2, 1, "user", None, 0),
    ]
    found = {r["conv_id"]: r for r in dialogues.summarized(dialogues.repaired(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert (found[None]["audit"], found[None]["cost"]) == ("D", 2)
    assert (found[1]["audit"], found[1]["gaps"], found[1]["illegal"]) == ("KR", 0, 1)
    assert (found[2]["blank"], found[2]["audit"]) == (1, "D")
    assert dialogues.summarized(dialogues.repaired(spark.createDataFrame([], SCHEMA))).count() == 0


def test_repaired_turns_alternate(spark):
    turns = spark.createDataFrame([(1, i, "user", f"Turn {i}.", 0) for i in range(5)], SCHEMA)
    kept = [r["new_role"] for r in dialogues.repaired(turns).collect() if r["new_role"]]
    assert kept == ["user", "assistant"] * (len(kept) // 2) and kept
