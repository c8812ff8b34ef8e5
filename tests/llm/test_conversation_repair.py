"""Conversation repair against a search through all edits. All turns here are made up."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict
from hashlib import sha256

from assay.llm.conversation_repair import audit_conversations, mark_turns, repair, repaired_digests

TURNS = "conv_id string, turn int, role string, text string, at string, sign string"


def _fault(turn: tuple, seen: set) -> str | None:
    said = turn[1].strip(" \t\n\v\f\r")
    return "blank" if not said else "duplicate" if turn in seen else None if said[-1] in ".!?" else "truncated"


def _cheapest(turns: list[tuple], faults: list[str | None]) -> tuple[int, str, list[tuple]]:
    """Cost, audit and turns of the best repair, by visiting partial ones in the order of cost and audit."""
    heap, done = [(0, "", 0, "^", [])], set()
    while True:
        cost, audit, at, last, kept = heapq.heappop(heap)
        if at == len(turns) and last in "^a":
            return cost, audit, kept
        if (at, last) in done:
            continue
        done.add((at, last))
        after = {"^": "su", "s": "u", "u": "a", "a": "u"}[last]
        new = "user" if "u" in after else "assistant"
        heapq.heappush(heap, (cost + 5, audit + "I", at, new[0], [*kept, (new, "")]))
        if at == len(turns):
            continue
        heapq.heappush(heap, (cost + 2, audit + "D", at + 1, last, kept))
        if faults[at] in (None, "truncated"):
            more, (role, text) = 5 * (faults[at] is not None), turns[at]
            heapq.heappush(heap, (cost + more + 1, audit + "R", at + 1, new[0], [*kept, (new, text)]))
            if role and role[0] in after:
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, role[0], [*kept, (role, text)]))


def _expected(rows: list[tuple]) -> dict[str, tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv_id, turns in conversations.items():
        turns.sort()
        said, seen, faults = [turn[2:] for turn in turns], set(), []
        for turn in said:
            faults.append(_fault(turn, seen))
            seen.add(turn)
        numbers = [turn for known, turn, _, _ in turns if known]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
        cost, audit, kept = _cheapest(said, faults)
        out[conv_id] = (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, kept)
    return out


def _found(spark, rows: list[tuple]) -> dict[str, tuple]:
    marked = mark_turns(spark.createDataFrame([(*row, "mine", "mine") for row in rows], TURNS))
    audited = audit_conversations(marked)
    kept = defaultdict(list)
    for turn in sorted(repair(marked, audited).collect(), key=lambda r: r.at):
        kept[turn.conv_id].append((turn.role, turn.text))
    digests = {r.conv_id: r.sha256 for r in repaired_digests(marked, audited).collect()}
    assert digests == {c: sha256("\n".join(f"{role}:{text}" for role, text in turns).encode()).hexdigest() for c, turns in kept.items()}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    return {r.conv_id: (*[r[name] for name in names], kept[r.conv_id]) for r in audited.collect()}


def test_repairs_are_the_cheapest_and_first_of_their_cost(spark):
    rng = random.Random(11)
    rows = []
    for k in range(700):
        order = ["system", *["user", "assistant"] * 3]
        for turn in range(rng.choice([1, 2, 4, 7])):
            role = order[turn] if rng.random() < 0.7 else rng.choice(["user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Hello.", f"Part {turn}.", f"Part {turn}!\n", f"cut off {turn}", "", " \t", None, "¿Qué?", " "])
            rows.append((f"c{k}", None if rng.random() < 0.1 else turn + rng.choice([0, 0, 0, 2]), role, text))
    assert _found(spark, rows) == _expected(rows)


def test_very_long_and_repeated_turns(spark):
    rows = [("long", k, "user" if k % 2 else "assistant", f"Turn {k}.") for k in range(3000)]
    rows += [("same", 1, "user", "Again.")] * 500 + [(None, 1, "user", "x" * 200_000), (None, 2, "assistant", "Yes.")]
    found = _found(spark, rows)
    assert found == _expected(rows) and found["same"][2] == 499


def test_no_turns_give_no_conversations(spark):
    marked = mark_turns(spark.createDataFrame([], TURNS))
    audited = audit_conversations(marked)
    assert audited.count() == repair(marked, audited).count() == repaired_digests(marked, audited).count() == 0
