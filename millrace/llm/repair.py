"""Conversations with broken turns, repaired at the least cost.

A conversation is whole if its roles are an optional system turn, then user and
assistant in turns. Turns may be kept, given another role or deleted, and empty
ones inserted. Which edits do it most cheaply is a lightest derivation (Knuth,
1977): items are repaired beginnings of the conversation, a rule concludes a
longer one from an item and an edit, and the agenda finalises items by growing
(cost, audit) until one covers the whole conversation.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: The further cost of a truncated turn that stays.
TRUNCATED = 1
ROLES = {"u": "user", "a": "assistant"}
#: The roles, by their initials, that may follow one another; none begins a conversation.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
#: What a whole conversation may end with.
FINAL = ("", "a")
SPACES = " \t\n\v\f\r"

#: An audit is a linked list of edits, so that a long one costs no copies: (audit before, edit, length).
Audit = tuple


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn: blank, duplicate (of any turn before), truncated, or none."""
    seen: set[tuple[str, str]] = set()
    found = []
    for turn in turns:
        last = turn[1].rstrip(SPACES)[-1:]
        found.append("blank" if not last else "duplicate" if turn in seen else "" if last in ".!?" else "truncated")
        seen.add(turn)
    return found


def edits_of(initial: str, fault: str) -> list[tuple[str, str, int]]:
    """What can be done to a turn: the edit, the role's initial after it (none: deleted) and the cost."""
    if fault in ("blank", "duplicate"):
        return [(DELETE, "", COSTS[DELETE])]
    more = TRUNCATED * (fault == "truncated")
    return [(DELETE, "", COSTS[DELETE]), (KEEP, initial, COSTS[KEEP] + more), *[(REROLE, r, COSTS[REROLE] + more) for r in ROLES]]


def is_less(a: Audit | None, b: Audit | None) -> bool:
    """Whether one audit's text is less than another's. Both are followed back to where they part."""
    left, right = [], []
    while a is not b:
        size_a, size_b = a[2] if a else 0, b[2] if b else 0
        if size_a >= size_b:
            left.append(a[1])
            a = a[0]
        if size_b >= size_a:
            right.append(b[1])
            b = b[0]
    return left[::-1] < right[::-1]


def lightest_repair(initials: list[str], found: list[str]) -> tuple[int, str]:
    """The least cost of making a conversation whole, and the edits in order that do it
    (of several, the least as text).

    An item is (turns consumed, last role's initial). Of equal costs, the item with
    fewer turns goes first: a rule that costs nothing consumes a turn, so an item is
    final when it is popped.
    """
    best: dict[tuple[int, str], tuple[int, Audit | None]] = {(0, ""): (0, None)}
    order = count()
    agenda = [(0, 0, next(order), "")]
    final = set()
    goal = None
    while agenda:
        cost, consumed, _, last = heapq.heappop(agenda)
        item = (consumed, last)
        if goal and cost > goal[0]:
            break
        if item in final or best[item][0] != cost:
            continue
        final.add(item)
        audit = best[item][1]
        if consumed == len(initials) and last in FINAL and (not goal or is_less(audit, goal[1])):
            goal = (cost, audit)
        rules = [(INSERT, r, COSTS[INSERT], 0) for r in ROLES]
        if consumed < len(initials):
            rules += [(*edit, 1) for edit in edits_of(initials[consumed], found[consumed])]
        for edit, role, price, step in rules:
            if role and role not in FOLLOWING[last] or edit == KEEP and not role:
                continue
            new = (consumed + step, role or last)
            derived = (cost + price, (audit, edit, (audit[2] if audit else 0) + 1))
            known = best.get(new)
            if not known or derived[0] < known[0] or derived[0] == known[0] and is_less(derived[1], known[1]):
                best[new] = derived
                heapq.heappush(agenda, (derived[0], new[0], next(order), new[1]))
    text = []
    at = goal[1]
    while at:
        text.append(at[1])
        at = at[0]
    return goal[0], "".join(reversed(text))


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of an audit."""
    rest, whole, last = iter(turns), [], ""
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ROLES["a" if last == "u" else "u"]
        whole.append((role, text))
        last = role[:1]
    return whole


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: ``gaps`` (turn numbers missing between
    the first and last), how many turns are ``blank``, ``duplicate`` and ``truncated``,
    ``illegal`` (neighbours whose roles may not follow one another), the least ``cost``
    of repair, the ``audit`` of its edits and the ``repaired`` turns.

    ``turns`` has ``conv_id, turn, role, text``, taken by turn, nulls first, then role and
    text. Null roles and texts count as one space, so they are blank or need another role.
    Repeated rows are duplicates. A conversation without turns has zeros and no edits; so
    has a null ``conv_id``, which is one like any other. One task reads a conversation's turns
    one after another and holds one conversation at a time.
    """
    def filled(name: str):
        return F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)

    id_type = conversations.schema["conv_id"].dataType.simpleString()
    rows = turns.select(F.col("conv_id").cast(id_type).alias("conv_id"), F.col("turn").cast("long").alias("turn"), filled("role"), filled("text"), F.lit(True).alias("given"))
    # A row without a turn stands for each conversation, so that those without any are there.
    marks = conversations.select("conv_id").distinct().selectExpr("conv_id", "cast(null as bigint) turn", "'' role", "'' text", "false given")

    def report(conv_id: object, numbers: list[int | None], own: list[tuple[str, str]]) -> dict:
        initials, found = [role[:1] for role, _ in own], faults(own)
        known = {n for n in numbers if n is not None}
        cost, audit = lightest_repair(initials, found)
        return {
            "conv_id": conv_id, "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "repaired": [{"role": r, "text": t} for r, t in apply_edits(own, audit)],
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, numbers, own, done, size = None, [], [], [], 0
        started = False
        for batch in batches:
            for conv_id, turn, role, text, given in zip(*[batch.column(i).to_pylist() for i in range(5)]):
                if started and conv_id != open_id:
                    done.append(report(open_id, numbers, own))
                    numbers, own = [], []
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(done, schema)
                        done, size = [], 0
                open_id, started = conv_id, True
                if given:
                    numbers.append(turn)
                    own.append((role, text))
                    size += len(text)
        if started:
            yield pa.RecordBatch.from_pylist([*done, report(open_id, numbers, own)], schema)

    longs = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([("conv_id", arrow_type(id_type)), *[(n, pa.int64()) for n in longs], ("audit", pa.string()), ("repaired", pa.list_(turn_type))])
    ordered = rows.union(marks).repartition("conv_id").sortWithinPartitions("conv_id", "given", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.mapInArrow(run, f"conv_id {id_type}, " + ", ".join(f"{n} bigint" for n in longs) + ", audit string, repaired array<struct<role:string,text:string>>")


def arrow_type(name: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[name]
