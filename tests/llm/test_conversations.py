"""Repair of conversations against brute force on small made-up chats."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from keelson.llm import conversations as chats

TURNS = "conv_id long, turn long, role string, text string, edit string"


def _cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """(cost, audit) by visiting whole audits in the order of their cost and letters."""
    queue = [(0, "", 0, "")]
    while True:
        cost, audit, read, roles = heapq.heappop(queue)
        if read == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 3, audit + "I", read, roles + role))
        if read < len(turns):
            role, fault = turns[read]
            heapq.heappush(queue, (cost + 4, audit + "D", read + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + extra, audit + "K", read + 1, roles + (role[:1] or "?")))
                for new in "ua":
                    heapq.heappush(queue, (cost + extra + 3, audit + "R", read + 1, roles + new))


def test_audits_equal_those_of_a_search_over_all_edits():
    rng = random.Random(5)
    for _ in range(400):
        turns = [(rng.choice(["user", "assistant", "system", "tool", ""]),
                  rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 6))]
        repair = chats.Repair(lambda *turn: None)
        for role, fault in turns:
            repair.add(role, "text", fault)
        assert repair.finish() == _cheapest(turns), turns


def test_settling_early_changes_nothing(monkeypatch):
    rng = random.Random(6)
    turns = [(rng.choice(["user", "assistant", "system"]), rng.choice([None, None, "truncated", "blank"])) for _ in range(700)]

    def run(every):
        monkeypatch.setattr(chats, "_SETTLE_EVERY", every)
        out = []
        repair = chats.Repair(lambda *turn: out.append(turn))
        for i, (role, fault) in enumerate(turns):
            repair.add(role, str(i), fault)
        return *repair.finish(), out
    assert run(7) == run(10_000)


def test_colliding_hashes_do_not_change_the_order():
    rng = random.Random(7)
    nodes = [chats.Audit()]
    texts = {""}
    for _ in range(300):
        before, edit = rng.choice(nodes), rng.choice("DIKR")
        if before.text() + edit not in texts:
            texts.add(before.text() + edit)
            nodes.append(chats.Audit(before, edit, modulus=3))
    for _ in range(3000):
        a, b = rng.choice(nodes), rng.choice(nodes)
        assert chats.comes_first(a, b) == (a.text() < b.text())


# Made-up chats for the test: each line is one turn.
CHATS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
    (2, 5, "user", "One?"), (2, 7, "user", "One?"), (2, 9, "assistant", "cut of"), (2, None, "tool", None),
    (3, 1, "assistant", "Well."), (3, 1, "assistant", "Well."), (None, 1, "user", "Lost."), (5, None, None, ""),
]


def test_report_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*row, "x") for row in CHATS], TURNS)
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    got = {r.conv_id: r for r in chats.audit_conversations(turns, ids).collect()}
    assert {i: r[1:8] for i, r in got.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 2, 11, "DKDK"), 3: (0, 0, 1, 0, 1, 7, "IKD"),
        None: (0, 0, 0, 0, 0, 3, "KI"), 5: (0, 1, 0, 0, 0, 4, "D"), 9: (0, 0, 0, 0, 0, 0, "")}
    assert got[9].repaired_sha256 == got[5].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    repaired = chats.repaired_conversations(turns).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in repaired if r.conv_id == 3] == [(3, 1, "user", "", "I"), (3, 2, "assistant", "Well.", "K")]
    for i, row in got.items():
        lines = "\n".join(f"{r.role}:{r.text}" for r in repaired if r.conv_id == i)
        assert row.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()


def test_no_turns_give_no_rows(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert chats.audit_conversations(nothing).isEmpty() and chats.repaired_conversations(nothing).isEmpty()
