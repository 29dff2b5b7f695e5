"""Repair the turn structure of conversations at the least cost.

A repaired conversation is empty, or an optional system turn and then user and assistant turns in strict
alternation. Each turn can be kept, given another role or deleted, and empty turns can be inserted. The
cheapest edits are found by a depth-first branch-and-bound search over (turns done, last role).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK_CHARS = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # of a truncated turn that stays

# What may follow the last role's initial; "" stands for the start. A conversation may end after "" or "a".
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
FINAL = ("", "a")
NAMES = {"u": "user", "a": "assistant"}  # roles that an edit can give
LEGAL_PAIRS = {"su", "ua", "au"}


class Turn(NamedTuple):
    """What the search needs to know of a turn."""

    initial: str
    doomed: bool  # blank or repeated: it must be deleted
    truncated: bool


def find_faults(roles: list[str], texts: list[str]) -> tuple[list[Turn], dict[str, int]]:
    """The turns and how many are blank, repeat an earlier turn, or end in mid-sentence; each counts for its first fault."""
    turns, counts, seen = [], {"blank": 0, "duplicate": 0, "truncated": 0}, set()
    for role, text in zip(roles, texts, strict=True):
        said = text.rstrip(BLANK_CHARS)
        fault = ("blank" if not said else "duplicate" if (role, text) in seen
                 else "truncated" if said[-1] not in SENTENCE_ENDS else None)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append(Turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    return turns, counts


def edits(turn: Turn | None, last: str) -> Iterator[tuple[str, int, str]]:
    """(edit, cost, last role afterwards) for everything that can be done next; None stands for the end of the turns."""
    allowed = FOLLOWING[last]
    if turn:
        yield DELETE, COST[DELETE], last
    for initial in allowed:
        if initial in NAMES:
            yield INSERT, COST[INSERT], initial
    if turn and not turn.doomed:
        extra = TRUNCATED_COST * turn.truncated
        if turn.initial and turn.initial in allowed:
            yield KEEP, COST[KEEP] + extra, turn.initial
        for initial in allowed:
            if initial in NAMES:
                yield REROLE, COST[REROLE] + extra, initial


def suffix_bounds(turns: list[Turn]) -> list[dict[str, int]]:
    """For each number of turns done and each last role, the cost that no completion can undercut."""
    following = {last: 0 if last in FINAL else math.inf for last in FOLLOWING}
    bounds = []
    for turn in [None, *reversed(turns)]:
        bound = dict(following) if turn is None else {
            last: min(cost + following[after] for edit, cost, after in edits(turn, last) if edit != INSERT) for last in FOLLOWING}
        for _ in FOLLOWING:  # insertions stay before the same turn
            for last in FOLLOWING:
                for edit, cost, after in edits(None, last):
                    bound[last] = min(bound[last], cost + bound[after])
        bounds.append(bound)
        following = bound
    return bounds[::-1]


def cheapest_edits(turns: list[Turn]) -> tuple[int, str, str]:
    """(cost, edits, roles after them); of equally cheap edits, those whose letters come first in ASCII order.

    The most promising edit is tried first, so the first complete conversation is mostly the best; the rest of
    the stack then only proves it. A prefix is dropped if its bound reaches the incumbent's cost, or if another
    one came to the same place as cheaply before.
    """
    bounds = suffix_bounds(turns)
    best_cost, best = math.inf, ("", "")
    reached: list[dict[str, float]] = [dict.fromkeys(FOLLOWING, math.inf) for _ in bounds]
    path: list[tuple[str, str]] = []
    stack = [(0, 0, "", 0, "")]  # edits before, turns done, last role, cost, edit
    while stack:
        depth, done, last, cost, edit = stack.pop()
        if cost + bounds[done][last] >= best_cost or cost >= reached[done][last]:
            continue
        reached[done][last] = cost
        if edit:
            del path[depth - 1:]
            path.append((edit, last))
        turn = turns[done] if done < len(turns) else None
        if turn is None and last in FINAL:
            best_cost = cost
            best = "".join(edit for edit, _ in path), "".join(role for edit, role in path if edit != DELETE)
            continue
        following = [(cost + more + bounds[done + (edit != INSERT)][after], edit, more, after) for edit, more, after in edits(turn, last)]
        for _, edit, more, after in sorted(following, reverse=True):
            stack.append((depth + 1, done + (edit != INSERT), after, cost + more, edit))
    return int(best_cost), *best


def apply_edits(roles: list[str], texts: list[str], audit: str, initials: str) -> list[dict[str, str]]:
    """The repaired turns that the edits make."""
    turns, given, repaired = iter(zip(roles, texts, strict=True)), iter(initials), []
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit != DELETE:
            initial = next(given)
            repaired.append({"role": role if edit == KEEP else NAMES[initial], "text": text})
    return repaired


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, the cheapest edits, and the repaired turns.

    Columns: conv_id; gaps, the turn numbers missing between the first and the last; blank, duplicate and
    truncated turns; illegal, neighbouring roles that may not follow each other; cost and audit, one letter for
    each edit in order; repaired, an array of (role, text).

    Turns are ordered by turn, nulls first, then role and text. A null role or text counts as empty, and rows
    with a null conv_id form one conversation. Other input columns are ignored. The edits of a turn depend on
    all turns of its conversation, so these meet in one task.
    """
    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                  "repaired array<struct<role:string,text:string>>")
    def repair(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for role, text in zip(roles, texts, strict=True):
            found, counts = find_faults(role, text)
            illegal = sum(a.initial + b.initial not in LEGAL_PAIRS for a, b in zip(found, found[1:]))
            cost, audit, initials = cheapest_edits(found)
            rows.append({**counts, "illegal": illegal, "cost": cost, "audit": audit, "repaired": apply_edits(role, text, audit, initials)})
        return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"])

    turn = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    numbers = F.array_distinct(F.filter("turns.turn", lambda number: number.isNotNull()))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    return grouped.select("conv_id", gaps.alias("gaps"), repair("turns.role", "turns.text").alias("found")).select("conv_id", "gaps", "found.*")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conv_id of ``conversations``, with a digest of its repaired turns; one without turns has nothing to repair."""
    said = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    repaired = repair_conversations(turns).withColumn("text", F.array_join(said, "\n")).drop("repaired").withColumnRenamed("conv_id", "of")
    ids = conversations.select("conv_id").distinct()
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return ids.join(repaired, ids["conv_id"].eqNullSafe(F.col("of")), "left").select(
        "conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("repaired_sha256"))
