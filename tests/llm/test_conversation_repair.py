"""Conversation repair against a search over all edits, on made-up conversations."""

import heapq
import random
import re

import pytest

from invoicelens.llm.conversation_repair import repair_conversations, repair_plan

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(messages):
    """Cost, audit and turns of the best repair of (role, text, fault) messages, by uniform-cost search."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, role, turns = heapq.heappop(heap)
        if (i, role) in done:
            continue
        done.add((i, role))
        if i == len(messages) and role in ("", "a"):
            return cost, audit, list(turns)
        new = NEXT[role]
        heapq.heappush(heap, (cost + 3, audit + "I", i, new, turns + ((NAMES[new], ""),)))
        if i == len(messages):
            continue
        name, text, fault = messages[i]
        heapq.heappush(heap, (cost + 4, audit + "D", i + 1, role, turns))
        if fault in ("blank", "duplicate"):
            continue
        extra = 3 if fault == "truncated" else 0
        heapq.heappush(heap, (cost + 3 + extra, audit + "R", i + 1, new, turns + ((NAMES[new], text),)))
        if name[:1] == new or (name[:1] == "s" and not role):
            heapq.heappush(heap, (cost + extra, audit + "K", i + 1, name[:1], turns + ((name, text),)))


def expected(rows):
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    messages, seen = [], set()
    for _, _, role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = ("blank" if not words else "duplicate" if (role, text) in seen
                 else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
        messages.append((role, text, fault))
    turns = [t for known, t, _, _ in rows if known]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    count = lambda name: sum(m[2] == name for m in messages)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
    return (gaps, count("blank"), count("duplicate"), count("truncated"), illegal, *cheapest(messages))


def test_equals_search_over_all_edits(spark):
    rng = random.Random(5)
    texts = ["Hello there.", "Why?", "It is", "  ", "", None, "Fine!\n", "Überall.", "x" * 3000 + ".", "-\x0b."]
    roles = ["user", "assistant", "system", "user", "assistant", None, "tool", ""]
    made = {i: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 9))]
            for i in range(200)}
    made[200] = [(i, rng.choice(roles), f"{rng.randint(0, 300)}.") for i in range(400)]
    made[None] = [(1, "user", "One."), (1, "user", "One."), (4, "assistant", "Two.")]
    rows = [(i, *row, "extra") for i, row_list in made.items() for row in row_list]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: (*r[1:-1], [tuple(t) for t in r.turns]) for r in repair_conversations(df).collect()}
    assert got == {i: expected(row_list) for i, row_list in made.items()}


@pytest.mark.parametrize("marks, cost, audit", [
    ("", 0, ""), ("sua", 0, "KKK"), ("u", 3, "KI"), ("s", 4, "D"), ("uu", 3, "KR"), ("ua-", 4, "KKD"), ("UA", 6, "KK")])
def test_small_repairs(marks, cost, audit):
    plan = repair_plan(marks)
    assert (plan["cost"], plan["audit"]) == (cost, audit)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(empty).count() == 0
