"""Repairing the structure of conversations with the fewest, cheapest edits.

A sound conversation is empty, or an optional system message followed by pairs of user and
assistant messages. Blank and repeated messages must go. The cheapest way there is found for each
conversation by depth-first branch and bound: a stack holds open prefixes of edits, lower bounds
for the messages left cut off prefixes that can't beat the best repair known, and a table of the
best prefix for each point reached cuts off the rest, until the best repair is proved.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE = r"\x20\x09-\x0D"
RULES = {"delete": 4, "rerole": 3, "insert": 3, "truncated": 3}
# After a message of the first role (or at the start) comes one of the second; s opens a conversation.
EXPECTED = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
SOUND_ENDS = ("", "a")
# Longer conversations are solved in stretches of this many messages, for each role a stretch may end with.
STRETCH = 12

PLAN_TYPE = "cost long, audit string, turns array<struct<at int, role string>>"
PLAN = pa.struct([("cost", pa.int64()), ("audit", pa.string()),
                  ("turns", pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())])))])


def least_costs(marks: str) -> list[int]:
    """For each place a cost that the messages from there on can't avoid.

    A message has its own least cost. Two neighbours whose roles can't follow each other cost an
    edit more; such pairs are counted where they don't overlap.
    """
    own = [RULES["delete"] if m == "-" else RULES["truncated"] if m in "SUA" else 0 if m in "sua"
           else RULES["rerole"] if m == "x" else RULES["delete"] for m in marks]
    costs = [0] * (len(marks) + 1)
    follower = None  # the next message that may stay
    for i in range(len(marks) - 1, -1, -1):
        costs[i] = own[i] + costs[i + 1]
        if marks[i] == "-":
            continue
        if follower is not None and marks[i] in "suaSUA" and marks[follower] in "suaSUA":
            if marks[i].lower() + marks[follower].lower() not in ("su", "ua", "au"):
                edit = min(RULES["rerole"], RULES["insert"], *(RULES["delete"] - own[k] for k in (i, follower)))
                costs[i] = max(costs[i], sum(own[i:follower + 1]) + edit + costs[follower + 1])
        follower = i
    return costs


def best_repair(marks: str, starts: list[tuple[str, int, str]], ends: tuple[str, ...]) -> tuple[int, str, str] | None:
    """The cheapest edits of ``marks`` that end with a role of ``ends``: (cost, audit, last role).

    ``starts`` are the points to begin at: the role before, and the cost and edits so far. Of equal
    costs the audit first in ASCII order wins. None if no edits lead to such an end.
    """
    bounds, best = least_costs(marks), None
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, role, cost, audit) for role, cost, audit in starts]
    while stack:
        i, role, cost, audit = stack.pop()
        if best and (cost + bounds[i], audit) > (best[0], best[1][:len(audit)]):
            continue
        if (i, role) in reached and reached[i, role] <= (cost, audit):
            continue
        reached[i, role] = cost, audit
        if i == len(marks) and role in ends and (best is None or (cost, audit) < best[:2]):
            best = cost, audit, role
        following = EXPECTED[role]
        stack.append((i, following, cost + RULES["insert"], audit + "I"))
        if i == len(marks):
            continue
        stack.append((i + 1, role, cost + RULES["delete"], audit + "D"))
        if marks[i] != "-":
            extra = RULES["truncated"] if marks[i].isupper() else 0
            stack.append((i + 1, following, cost + RULES["rerole"] + extra, audit + "R"))
            own = marks[i].lower()
            if own == following or (own == "s" and role == ""):
                stack.append((i + 1, own, cost + extra, audit + "K"))
    return best


@lru_cache(maxsize=100_000)
def repair_plan(marks: str) -> dict:
    """Cost, audit and resulting turns of the cheapest repair.

    ``marks`` has a letter for each message: s, u, a or x for its role, in upper case if the text
    is truncated, or ``-`` if it must go. A turn names the message it comes from (none if it is
    inserted) and its role if that is new.
    """
    points, first = [("", 0, "")], 0
    while len(marks) - first > STRETCH:
        stretch = marks[first:first + STRETCH]
        found = [best_repair(stretch, points, (role,)) for role in EXPECTED]
        points, first = [(role, cost, audit) for cost, audit, role in filter(None, found)], first + STRETCH
    cost, audit, _ = best_repair(marks[first:], points, SOUND_ENDS)
    turns, role, at = [], "", 0
    for edit in audit:
        if edit != "D":
            role = marks[at].lower() if edit == "K" else EXPECTED[role]
            turns.append({"at": None if edit == "I" else at, "role": None if edit == "K" else ROLES[role]})
        at += edit != "I"
    return {"cost": cost, "audit": audit, "turns": turns}


def plans(marks: pa.Array) -> pa.Array:
    return pa.array([repair_plan(m) for m in marks.to_pylist()], PLAN)


def mark_of(role: Column, fault: Column) -> Column:
    """The letter that ``repair_plan`` takes for a message."""
    initial = F.substring(role, 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise(F.lit("x"))
    return (F.when(fault.isin("blank", "duplicate"), F.lit("-")).when(fault == "truncated", F.upper(letter))
            .otherwise(letter))


def repair_conversations(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    Messages are taken by turn, missing turns first, then by role and text. A message is ``blank``
    (no text but white space), else ``duplicate`` (role and text occurred before), else
    ``truncated`` (its text doesn't end with . ! or ?). ``gaps`` counts turn numbers that are
    missing in between, ``illegal`` neighbours whose roles can't follow each other.

    Edits: keep a message (K), give it the role user or assistant (R, 3), delete it (D, 4) or
    insert an empty one (I, 3); blank and duplicate messages must go and a truncated one that
    stays costs 3. ``audit`` lists the edits of the cheapest repair in order, ``turns`` the result.

    A missing role or text counts as empty, rows without an id form one conversation, and an empty
    table gives no rows. Other columns are ignored. A conversation is one row of the result.
    """
    messages = rows.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
                           F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Dealt by conversation once; the windows and the grouping below sort within that.
    messages = messages.repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(~F.col("text").rlike(f"[^{WHITE}]"), F.lit("blank")).when(F.col("again"), F.lit("duplicate"))
             .when(~F.col("text").rlike(rf"[.!?][{WHITE}]*\z"), F.lit("truncated")))
    marked = messages.withColumn("again", again).withColumn("fault", fault)
    message = F.struct("turn", "role", "text", "again", mark_of(F.col("role"), F.col("fault")).alias("mark"))
    found = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.sort_array(F.collect_list(message)).alias("messages"))
    initials = F.transform("messages", lambda m: F.substring(m["role"], 1, 1))
    pairs = F.zip_with(F.slice(initials, 1, F.size("messages") - 1), F.slice(initials, 2, F.size("messages")), lambda a, b: F.concat(a, b))
    illegal = F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long")
    marks = F.array_join(F.transform("messages", lambda m: m["mark"]), "")
    source = lambda t: F.get(F.col("messages"), t["at"])
    turns = F.transform("plan.turns", lambda t: F.struct(
        F.coalesce(t["role"], source(t)["role"]).alias("role"), F.coalesce(source(t)["text"], F.lit("")).alias("text")))
    return found.withColumn("plan", F.arrow_udf(plans, PLAN_TYPE)(marks)).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", illegal.alias("illegal"), "plan.cost", "plan.audit",
        turns.alias("turns"))
