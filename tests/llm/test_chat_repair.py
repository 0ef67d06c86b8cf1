"""Repairs of transcripts, against the cheapest path over all edits."""

import hashlib
import heapq
import random
import re
from itertools import groupby

from marketlens.llm.chat_repair import digest_turns, plan_repairs, repair_report, repaired_turns

AFTER = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """Dijkstra over (cost, edits): the least cost, then the least string."""
    queue, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, role, kept = heapq.heappop(queue)
        if at == len(rows) and role in ("", "a"):
            return cost, edits, kept
        if (at, role) in seen:
            continue
        seen.add((at, role))
        other = "a" if role == "u" else "u"
        heapq.heappush(queue, (cost + 2, edits + "I", at, other, (*kept, (NAMES[other], ""))))
        if at < len(rows):
            name, text, fault = rows[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, role, kept))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                if name[:1] in AFTER[role]:
                    heapq.heappush(queue, (cost + more, edits + "K", at + 1, name[:1], (*kept, (name, text))))
                heapq.heappush(queue, (cost + 2 + more, edits + "R", at + 1, other, (*kept, (NAMES[other], text))))


def plain(turns):
    found = {}
    order = lambda r: (r[0] is not None, r[0], r[1] is not None, r[1] or -1, r[2] or "", r[3] or "")
    for key, rows in groupby(sorted(turns, key=order), lambda r: r[0]):
        seen, marked, numbers, counts = set(), [], set(), dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        for _, turn, role, text in rows:
            role, text = role or "", text or ""
            said = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = ("blank" if not said else "duplicate" if (role, text) in seen
                     else "truncated" if said[-1] not in ".!?" else "")
            if fault:
                counts[fault] += 1
            seen.add((role, text))
            marked.append((role, text, fault))
            numbers |= {turn} - {None}
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        cost, edits, kept = cheapest(marked)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        found[key] = (gaps, *counts.values(), illegal, cost, edits, digest)
    return found


def test_repairs_equal_the_cheapest_path(spark):
    """Made-up transcripts with every kind of fault, some of them long."""
    rng = random.Random(5)
    turns = []
    for key in [None, *range(150)]:
        for i in range(rng.choice([1, 2, 3, 5, 8, 13, 23, 24, 25, 49, 150])):
            turn = None if rng.random() < 0.03 else rng.choice([i, i, i, i + 1])
            role = ("user", "assistant")[i % 2] if rng.random() < 0.7 else rng.choice(
                ["system", "user", "assistant", "tool", "", None])
            text = rng.choice(["", None, " \n", "Yes.", "No? ", "é…", "so"]) if rng.random() < 0.3 else f"text {i}{rng.choice('.!?x')}"
            turns.append((key, turn, role, text))
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(6)
    got = {r[0]: tuple(r)[1:] for r in repair_report(df).collect()}
    assert got == plain(turns)


def test_repaired_turns_and_odd_tables(spark):
    rows = [(1, 0, "assistant", "Hello.", "x"), (1, 2, "user", "Me?", "x"), (1, 3, "assistant", "Bye.", "x"), (2, 0, "tool", "", "y")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, kind string")
    plans = plan_repairs(df)
    assert {r.conv_id: (r.gaps, r.cost, r.audit) for r in plans.collect()} == {1: (1, 2, "IKKK"), 2: (0, 3, "D")}
    fixed = repaired_turns(df, plans)
    assert [tuple(r) for r in fixed.collect()] == [(1, "user", ""), (1, "assistant", "Hello."), (1, "user", "Me?"),
                                                   (1, "assistant", "Bye.")]
    assert digest_turns(fixed).count() == 1
    assert repair_report(df.limit(0)).count() == 0
