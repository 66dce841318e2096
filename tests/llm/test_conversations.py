"""Conversation repair against a search over all edits. All turns are made up."""

import hashlib
import heapq
import random

import pytest

from pillbox.llm import conversations

NAMES = {"u": "user", "a": "assistant", "s": "system", " ": " "}


def cheapest(roles, faults):
    """Dijkstra's search over (turns used, state of the grammar), by cost and then by audit."""
    # States: 0 nothing yet, 1 after a system turn, 2 after a user's turn, 3 after an assistant's turn.
    queue, seen = [(0, "", 0, 0)], set()
    done = []
    while queue:
        cost, audit, i, state = heapq.heappop(queue)
        if done and cost > done[0][0]:
            break
        if i == len(roles) and state in (0, 3):
            done.append((cost, audit))
        if (i, state, audit) in seen or len(audit) > 3 * len(roles) + 4:
            continue
        seen.add((i, state, audit))
        due, after = ("a", 3) if state == 2 else ("u", 2)
        heapq.heappush(queue, (cost + 3, audit + "I", i, after))
        if i < len(roles):
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, state))
            if faults[i] not in "bd":
                more = 3 * (faults[i] == "t")
                if state == 0 and roles[i] == "s":
                    heapq.heappush(queue, (cost + more, audit + "K", i + 1, 1))
                heapq.heappush(queue, (cost + more + 3 * (roles[i] != due), audit + ("K" if roles[i] == due else "R"), i + 1, after))
    return min(done)


def test_alignment_is_the_cheapest_and_least():
    rng = random.Random(1)
    for _ in range(1500):
        n = rng.randint(0, 7)
        roles, faults = "".join(rng.choice("uuuaaas ") for _ in range(n)), "".join(rng.choice("     bdtt") for _ in range(n))
        assert conversations.align(roles, faults) == cheapest(roles, faults)[1], (roles, faults)


def test_pieces_give_the_same_edits_as_the_whole(monkeypatch):
    rng = random.Random(2)
    for _ in range(300):
        rows = []
        for i in range(120):
            role = "ua"[i % 2] if rng.random() < 0.9 else rng.choice("uas ")
            rows.append((i, NAMES[role], f"text {i}", rng.choice([None] * 12 + ["blank", "duplicate", "truncated"])))
        monkeypatch.setattr(conversations, "PIECE", 10)
        cut = list(conversations.repaired_turns(iter(rows)))
        monkeypatch.setattr(conversations, "PIECE", 1000)
        assert cut == list(conversations.repaired_turns(iter(rows)))


@pytest.fixture(scope="module")
def report(spark):
    rows = [
        (1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hello?", 0), (1, 4, "user", "Still there?", 0), (1, 5, "assistant", "Yes. ", 0),
        (2, None, "user", "Why?", 0), (2, 3, "user", "Why?", 0), (2, 3, "user", "Why?", 0), (2, 7, "assistant", "So", 0),
        (3, None, None, None, 0), (4, 1, "tool", "Done.", 0), (5, 0, "assistant", "A." * 200_000, 0), (None, 1, "user", "Lost.", 0),
    ]
    # A column named like one of the result's must not matter.
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int")
    known = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5, 6, None)], "conv_id long")
    return {r.conv_id: r for r in conversations.repair_report(turns, known).collect()}


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_of_odd_conversations(report):
    assert tuple(report[1])[1:] == (2, 0, 0, 0, 1, 3, "KKIKK", digest("system:Be kind.", "user:Hello?", "assistant:", "user:Still there?", "assistant:Yes. "))
    assert tuple(report[2])[1:] == (3, 0, 2, 1, 2, 11, "KDDK", digest("user:Why?", "assistant:So"))
    assert tuple(report[3])[1:] == (0, 1, 0, 0, 0, 4, "D", digest())
    assert tuple(report[4])[1:] == (0, 0, 0, 0, 0, 4, "D", digest())
    assert tuple(report[5])[1:] == (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:" + "A." * 200_000))
    assert tuple(report[6])[1:] == (0, 0, 0, 0, 0, 0, "", digest())
    assert tuple(report[None])[1:] == (0, 0, 0, 0, 0, 3, "KI", digest("user:Lost.", "assistant:"))


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(none, none).count() == 0
    assert conversations.repair(none).count() == 0
