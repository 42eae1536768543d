"""The cheapest repair against a plain search, and faults and texts of small conversations."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache
from itertools import product

import pytest

from refaudit.llm.conversations import cheapest_edits, conversation_audits, repaired_digests, repaired_turns


def roles_after(turns: str, edits: str) -> tuple[int, list[str]]:
    """Cost of the edits, and every string of role initials that they can give."""
    cost, at, options = 0, 0, []
    for edit in edits:
        if edit == "I":
            cost, options = cost + 3, [*options, "ua"]
            continue
        if at == len(turns):
            return 99, []
        turn, at = turns[at], at + 1
        if edit == "D":
            cost += 4
        elif turn == "-":
            return 99, []
        else:
            cost += 3 * turn.isupper() + 3 * (edit == "R")
            options.append("ua" if edit == "R" else turn.lower())
    return (cost, ["".join(x) for x in product(*options)]) if at == len(turns) else (99, [])


@pytest.mark.parametrize("n", range(4))
def test_against_all_edits(n):
    every = ["".join(x) for k in range(2 * n + 1) for x in product("DIKR", repeat=k)]
    for turns in product("suaxUA-" if n < 3 else "suA-", repeat=n):
        turns = "".join(turns)
        costs = ((roles_after(turns, e), e) for e in every)
        assert cheapest_edits(turns) == min((cost, e) for (cost, roles), e in costs if any(re.fullmatch("(s?(ua)+)?", r) for r in roles))


def test_long_conversations_against_a_table_of_costs():
    next_state = [2, 2, 3, 2]

    def plain(turns: str) -> tuple[int, str]:
        best = [(0, ""), (6, "II"), (3, "I"), (0, "")]
        for turn in reversed(turns):
            more = 3 * turn.isupper()

            @cache
            def least(state: int, inserted: int = 0, turn=turn, more=more, best=tuple(best)) -> tuple[int, str]:
                to = next_state[state]
                ways = [(4, "D", *best[state])]
                if inserted < 3:
                    ways.append((3, "I", *least(to, inserted + 1)))
                if turn != "-":
                    ways.append((3 + more, "R", *best[to]))
                    if turn.lower() == "uuau"[state]:
                        ways.append((more, "K", *best[to]))
                    if turn.lower() == "s" and state == 0:
                        ways.append((more, "K", *best[1]))
                return min((a + b, x + y) for a, x, b, y in ways)

            best = [least(state) for state in range(4)]
        return best[0]

    draw = random.Random(5)
    for n in (5, 31, 32, 33, 64, 400, 3000):
        for turns in ("".join(draw.choices("suaxUAS-", [1, 9, 9, 1, 1, 1, 1, 2], k=n)), "u" * n, "-" * n, "ua" * (n // 2), "A" * n):
            assert cheapest_edits(turns) == plain(turns)


def test_faults_and_repairs(spark):
    # Made-up chats with every kind of fault.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"), (1, 2, "assistant", "Hello. \n"), (1, 5, "user", "Why?"), (1, 7, "tool", "Because"),
        (2, None, "user", "  "), (2, None, None, None), (None, 3, "user", "No id."), (3, 4, "assistant", "Late."), (3, 3, "user", "Early."),
    ]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, audit int")
    audits = conversation_audits(turns)
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found == {1: (3, 0, 1, 1, 2, 10, "KKKDKR"), 2: (0, 2, 0, 0, 1, 8, "DD"), None: (0, 0, 0, 0, 0, 3, "KI"), 3: (0, 0, 0, 0, 0, 0, "KK")}
    texts = {}
    for r in sorted(repaired_turns(turns, audits).collect(), key=lambda r: r.turn):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts == {1: ["system:Be kind.", "user:Hi!", "assistant:Hello. \n", "user:Why?", "assistant:Because"], None: ["user:No id.", "assistant:"], 3: ["user:Early.", "assistant:Late."]}
    digests = {r.conv_id: r.repaired_sha256 for r in repaired_digests(turns, audits).collect()}
    assert digests == {c: hashlib.sha256("\n".join(texts.get(c, [])).encode()).hexdigest() for c in found}
    assert conversation_audits(turns.limit(0)).count() == 0
