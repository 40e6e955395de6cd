"""Conversation repair against plain enumeration of all edits. All conversations are made up for the test."""

import random
from collections import defaultdict
from functools import cache
from hashlib import sha256

from furlong.llm.conversations import NEXT, ROLES, Repair, repair_conversations, summarise_repairs


def cheapest(turns: str) -> tuple[int, str]:
    """Cost and letters of the best repair, trying every edit at every place."""
    @cache
    def after(at: int, state: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if at == len(turns) and state in ("", "a") else []

        def way(cost, letter, *rest):
            below, letters = after(*rest)
            ways.append((cost + below, letter + letters))

        if inserted < 3:
            way(3, "I", at, NEXT[state], inserted + 1)
        if at < len(turns):
            way(4, "D", at + 1, state, 0)
            role, cut = turns[at].lower(), 3 * turns[at].isupper()
            if role != "-":
                way(3 + cut, "R", at + 1, NEXT[state], 0)
                if role == NEXT[state] or (role == "s" and not state):
                    way(cut, "K", at + 1, role, 0)
        return min(ways, default=(10 ** 9, ""))

    return after(0, "", 0)


def test_agenda_finds_the_cheapest_edits_in_any_sections():
    rng = random.Random(1)
    for n in range(1500):
        turns = "".join(rng.choices("suaxSUAX-uauaua", k=rng.randint(0, 12)))
        repair, edits, size = Repair(), "", rng.randint(1, 13)
        for at in range(0, len(turns), size):
            repair.read(turns[at:at + size])
            edits += repair.settled() if n % 2 else ""
        repair.read("", last=True)
        assert edits + repair.settled() == cheapest(turns)[1], turns


def plain(rows):
    """The summary of one conversation, from its rows in order."""
    codes, faults, seen = "", [], set()
    for _, role, text in rows:
        role, text = role or "", text or ""
        body = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        codes += "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
    cost, audit = cheapest(codes)
    lines, state, at = [], "", 0
    for e in audit:
        if e != "D":
            state = codes[at].lower() if e == "K" else NEXT[state]
            lines.append(f"{rows[at][1] if e == 'K' else ROLES[state]}:{'' if e == 'I' else rows[at][2]}")
        at += e != "I"
    turns = {t for t, _, _ in rows if t is not None}
    initials = [(r or "")[:1] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)), cost, audit,
            sha256("\n".join(lines).encode()).hexdigest())


def test_conversations_match_plain_enumeration(spark):
    rng = random.Random(2)
    rows = []
    for conv in range(300):
        for turn in range(rng.choice([1, 2, 4, 6, 9, 90])):
            if rng.random() < .9:
                role = ("user", "assistant")[turn % 2] if rng.random() < .7 else rng.choice(["system", "user", "tool", "", None, "assistant"])
                text = rng.choice([f"Line {turn}.", f"Line {turn}.", "Yes!", "Cut off", "Quite?\n ", "", " \t", None, "é "])
                rows += [(conv, turn if rng.random() < .97 else None, role, text)] * rng.choice([1] * 15 + [2])
    rows += [(1000, t, "user", f"All mine {t}.") for t in range(1500)]
    rows += [(None, 1, "user", "Nobody's."), (1001, None, None, None)]
    by_id = defaultdict(list)
    for conv, *row in rows:
        by_id[conv].append(row)
    want = {c: plain(sorted(r, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "", x[2] or "")))
            for c, r in by_id.items() if c not in (None, 1000)}
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' AS edit", "1 AS fault")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    try:
        repaired = repair_conversations(table.repartition(7)).cache()
        got = {r[0]: tuple(r[1:]) for r in summarise_repairs(repaired).collect()}
        edits = repaired.collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    lone = got.pop(1000)
    assert lone[4:6] == (1499, 2250) and lone[6].count("K") + lone[6].count("R") == 1500
    assert got == want
    assert sum(e.edit != "I" for e in edits) == len(rows) - 1
    assert all((e.text is None) == (e.edit == "D") and (e.turn is None or e.edit != "I") for e in edits)
    assert summarise_repairs(repair_conversations(table.limit(0))).count() == 0
