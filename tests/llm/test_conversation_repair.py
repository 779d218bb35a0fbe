"""Conversation repair on made-up chat turns, compared with a search over all edits."""

import heapq
import itertools
import random

from pubsheets.llm.conversation_repair import Conversations, cheapest_edits


def all_edits(turns):
    """Cost and letters by uniform-cost search without bounds."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        then = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", i, then))
        if i < len(turns):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last))
            if turns[i] != "-":
                role, stays = turns[i].lower(), cost + turns[i].isupper()
                heapq.heappush(heap, (stays + 2, audit + "R", i + 1, then))
                if role == then or (role == "s" and last == ""):
                    heapq.heappush(heap, (stays, audit + "K", i + 1, role))


def test_edits_are_the_cheapest_and_first_in_order():
    r = random.Random(3)
    short = ["".join(x) for n in range(4) for x in itertools.product("suaUAS?X-", repeat=n)]
    for turns in short + ["".join(r.choices("suaUAS?X-", k=r.randrange(5, 30))) for _ in range(500)]:
        assert cheapest_edits(turns) == all_edits(turns), turns


def test_very_long_conversations_take_time_in_proportion():
    assert cheapest_edits("usa" * 20_000)[0] == 60_000
    assert cheapest_edits("ua" * 30_000) == (0, "K" * 60_000)


def test_repaired_turns(spark):
    rows = [(1, 2, "assistant", "Fine."), (1, 0, "user", "Hi?"), (1, 5, "user", "And."), (1, 0, "user", "Hi?"), (1, 1, "assistant", " \n"),
            (2, None, None, None), (None, 1, "user", "x."), (None, 2, "bot", "y!"), (3, 0, "system", "Be kind."), (3, 0, "", "z" * 100_000)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").selectExpr("*", "1 as conv", "2 as edits")
    c = Conversations(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in c.found().collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, edits
    assert found == {1: (2, 1, 1, 0, 2, 8, "KDDKKI"), 2: (0, 1, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 1, 2, "KR"),
                     3: (0, 0, 0, 1, 1, 5, "RR")}
    got = {}
    for r in sorted(c.repaired().collect(), key=lambda r: r["position"]):
        got.setdefault(r["conv_id"], []).append((r["role"], r["text"], r["edit"]))
    assert got[1] == [("user", "Hi?", "K"), ("assistant", "Fine.", "K"), ("user", "And.", "K"), ("assistant", "", "I")]
    assert got[None] == [("user", "x.", "K"), ("assistant", "y!", "R")]
    assert 2 not in got
    empty = Conversations(turns.limit(0))
    assert empty.found().count() == empty.repaired().count() == empty.digests().count() == 0
