import heapq
import random
import re

import pytest

from equimeans.llm.turn_repair import cheapest_edits, describe, edited, repaired


def brute_force(turns):
    """The cheapest edits by trying all of them in order of cost, then of initials."""
    queue = [(0, "", 0, "")]
    while True:
        cost, path, place, roles = heapq.heappop(queue)
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, path
        for role in "ua":
            heapq.heappush(queue, (cost + 5, path + "I", place, roles + role))
        if place < len(turns):
            role, wrong = turns[place]
            heapq.heappush(queue, (cost + 2, path + "D", place + 1, roles))
            if wrong not in ("blank", "duplicate"):
                extra = 5 * (wrong == "truncated")
                heapq.heappush(queue, (cost + extra, path + "K", place + 1, roles + (role or " ")))
                for other in "ua":
                    heapq.heappush(queue, (cost + extra + 1, path + "R", place + 1, roles + other))


def made_up(rng, length):
    return [(rng.choice("ssuuuaaat") if rng.random() < 0.95 else "", rng.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(length)]


def test_edits_match_brute_force():
    rng = random.Random(3)
    for _case in range(250):
        turns = made_up(rng, rng.randrange(6))
        assert cheapest_edits(turns) == brute_force(turns), turns


@pytest.mark.parametrize("stretch", [1, 2, 5])
def test_stretches_give_the_same_edits(stretch):
    rng = random.Random(stretch)
    for _case in range(150):
        turns = made_up(rng, rng.randrange(12))
        assert cheapest_edits(turns, stretch) == cheapest_edits(turns, 100), turns


def test_a_very_long_conversation():
    roles = ["user", "assistant"] * 10_000
    roles[5000] = "assistant"
    found = describe(tuple(range(20_000)), tuple(roles), tuple(f"Turn {k}." for k in range(20_000)))
    assert (found["cost"], found["audit"].count("R"), found["illegal"], len(found["turns"])) == (1, 1, 2, 20_000)
    assert [t["role"] for t in found["turns"][4999:5002]] == ["assistant", "user", "assistant"]


def test_edits_are_applied():
    turns = [("system", "Be kind."), ("assistant", "Hi."), ("user", "So?")]
    assert edited(turns, "KRRIDI"[:3]) == [("system", "Be kind."), ("user", "Hi."), ("assistant", "So?")]
    assert edited(turns, "DDKI") == [("user", "So?"), ("assistant", "")]


def test_conversations_of_odd_rows(spark):
    # Made up for the test: missing, repeated and broken-off turns.
    rows = [
        (1, 0, "user", "What?", "x"), (1, 2, "assistant", "That.", "x"), (1, 2, "assistant", "That.", "x"),
        (2, None, "user", None, "x"), (2, None, None, " \t", "x"),
        (3, 5, "user", "What? ", "x"), (3, 7, "assistant", "It is", "x"), (3, 9, "assistant", "It is so.", "x"),
        (None, 1, "user", "long " * 50_000 + ".", "x"), (None, 2, "assistant", "Yes!", "x"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: tuple(r)[1:8] for r in repaired(table).collect()}
    assert found == {
        1: (1, 0, 1, 0, 1, 2, "KKD"),
        2: (0, 2, 0, 0, 1, 4, "DD"),
        3: (2, 0, 0, 1, 1, 2, "KDK"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert repaired(table.limit(0)).count() == 0
