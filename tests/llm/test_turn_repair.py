"""Conversation repair against all possible edits, and by hand."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from cartwheel.llm import turn_repair
from cartwheel.llm.turn_repair import Turn

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(turns: list[Turn]) -> tuple[int, str, str]:
    """The best of all edit sequences with at most two insertions in a row; more never pay."""
    @cache
    def ways(done: int, inserted: int) -> list[tuple[int, str, str]]:
        found = [(0, "", "")] if done == len(turns) else []
        if inserted < 2:
            found += [(3 + c, "I" + e, new + r) for c, e, r in ways(done, inserted + 1) for new in "ua"]
        if done < len(turns):
            turn = turns[done]
            for c, e, r in ways(done + 1, 0):
                found.append((4 + c, "D" + e, r))
                if not turn.doomed:
                    extra = 3 * turn.truncated
                    found.append((extra + c, "K" + e, turn.initial + r))
                    found += [(3 + extra + c, "R" + e, new + r) for new in "ua"]
        return found
    return min(way for way in ways(0, 0) if re.fullmatch("(s?(ua)+)?", way[2]))


def test_repairs_equal_the_best_of_all():
    rng = random.Random(6)
    for _ in range(60):
        turns = [Turn(rng.choice("suax"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randrange(4))]
        assert turn_repair.cheapest_edits(turns) == plain_repair(turns)


def test_long_conversations_are_repaired():
    turns = [Turn("uuas"[i % 4], i % 7 == 0, i % 5 == 0) for i in range(20_000)]
    cost, audit, roles = turn_repair.cheapest_edits(turns)
    assert re.fullmatch("s?(ua)+", roles) and len(audit.replace("I", "")) == len(turns)
    assert cost == turn_repair.suffix_bounds(turns)[0][""]


def test_faults_and_repaired_turns(spark):
    """Made-up turns with one fault of each kind, and ids that a double can't hold."""
    large = 2**53 + 1
    rows = [(large, 0, "user", "Hello."), (large, 1, "user", "Are you there?"), (large, 2, "assistant", "Yes, I"), (large, 5, "user", " \t"),
            (large, 6, "user", "Hello."), (None, None, None, None), (None, 3, "system", "Be brief.")]
    got = {r.conv_id: r for r in turn_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    one = got[large]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 2)
    assert (one.cost, one.audit) == (4 + 3 + 4 + 4 - 1, "KIKKDD")
    assert [tuple(turn) for turn in one.repaired] == [("user", "Hello."), ("assistant", ""), ("user", "Are you there?"), ("assistant", "Yes, I")]
    assert (got[None].gaps, got[None].blank, got[None].cost, got[None].audit, got[None].repaired) == (0, 1, 8, "DD", [])


def test_conversations_without_turns_are_reported(spark):
    """Made-up rows; extra columns don't matter."""
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "assistant", "Hi.")], SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (None,), (2,)], "conv_id long")
    got = {r.conv_id: r for r in turn_repair.repair_report(turns.selectExpr("*", "turn as cost", "role as audit"), ids).collect()}
    assert got[1].audit == "KK" and got[1].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Hi.").hexdigest()
    for empty in (got[2], got[None]):
        assert (empty.gaps, empty.cost, empty.audit, empty.repaired_sha256) == (0, 0, "", hashlib.sha256(b"").hexdigest())
    assert turn_repair.repair_report(turns.where("false"), ids.where("false")).count() == 0
