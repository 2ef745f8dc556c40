"""Conversation repair against a search over all edits, and its outputs on odd rows."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from postpulse.llm import conversation_repair as repair


def brute_force(turns: str) -> tuple[int, str]:
    """The cheapest edits by uniform-cost search over whole edit strings, first in ASCII order."""
    heap = [(0, "", 0, "")]
    seen = set()
    while heap:
        cost, edits, i, roles = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if (edits, roles) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((edits, roles))
        for new in "ua":
            heapq.heappush(heap, (cost + 3, edits + "I", i, roles + new))
        if i == len(turns):
            continue
        turn = turns[i]
        heapq.heappush(heap, (cost + 4, edits + "D", i + 1, roles))
        if turn != "-":
            more = 3 if turn.isupper() else 0
            heapq.heappush(heap, (cost + more, edits + "K", i + 1, roles + turn.lower()))
            for new in "ua":
                heapq.heappush(heap, (cost + 3 + more, edits + "R", i + 1, roles + new))


@pytest.mark.parametrize("seed", range(150))
def test_first_of_the_cheapest_repairs(seed):
    rng = random.Random(seed)
    turns = "".join(rng.choice("uuaasxUAS-") for _ in range(rng.randint(0, 7)))
    assert repair.cheapest_repair(turns) == brute_force(turns)


def test_long_conversations_are_repaired():
    rng = random.Random(1)
    turns = "".join(rng.choice("-UAx") if rng.random() < 0.05 else "ua"[i % 2] for i in range(1500))
    cost, edits = repair.cheapest_repair(turns)
    assert sum(e != "I" for e in edits) == len(turns)
    assert cost == sum(repair.COSTS[e] for e in edits) + 3 * sum(
        t.isupper() for t, e in zip(turns, edits.replace("I", "")) if e != "D"
    )


@pytest.fixture(scope="module")
def chats(spark):
    # Made-up chat turns with every fault.
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 2, "assistant", "Hello."),
        (2, 5, "user", "One."),
        (2, 5, "user", "One."),
        (2, 8, "user", "and then"),
        (3, None, None, None),
        (3, 1, "user", " \n\t"),
        (4, None, "assistant", "Late."),
        (None, 3, "assistant", "No id."),
        (5, 0, "user", "x" * 100_000 + "."),
        (5, 1, "assistant", "Été!\x0b "),
    ]
    return spark.createDataFrame([(*r, 7) for r in rows], "conv_id int, turn bigint, role string, text string, key int")


def test_audit(chats):
    got = {r.conv_id: r for r in repair.audit_conversations(chats).collect()}
    kept = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()}
    assert kept == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 2, 10, "KDR"),
        3: (0, 2, 0, 0, 1, 8, "DD"),
        4: (0, 0, 0, 0, 0, 3, "IK"),
        None: (0, 0, 0, 0, 0, 3, "IK"),
        5: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert got[2].repaired_sha256 == hashlib.sha256(b"user:One.\nassistant:and then").hexdigest()
    assert got[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[4].repaired_sha256 == hashlib.sha256(b"user:\nassistant:Late.").hexdigest()
    assert repair.audit_conversations(chats.limit(0)).count() == 0


def test_repaired_turns(chats):
    rows = repair.repair_conversations(chats.where("conv_id < 5")).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in rows] == [
        (1, 0, "K", 0, "system", "Be brief."),
        (1, 1, "K", 1, "user", "Hello?"),
        (1, 2, "K", 2, "assistant", "Hello."),
        (2, 0, "K", 5, "user", "One."),
        (2, 1, "R", 8, "assistant", "and then"),
        (4, 0, "I", None, "user", ""),
        (4, 1, "K", None, "assistant", "Late."),
    ]
