"""Repairs of made-up broken conversations against a search over all edits."""

import hashlib
import heapq
import random

import pytest

from logweave.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, name string, run int"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows, found):
    """The first way to the end that a queue ordered by cost and letters gives."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, letters, i, state, turns = heapq.heappop(queue)
        if i == len(rows) and state in ("", "a"):
            return cost, letters, "\n".join(turns)
        if (i, state) in done:
            continue
        done.add((i, state))
        new = FOLLOWS[state][-1]
        heapq.heappush(queue, (cost + 2, letters + "I", i, new, (*turns, NAMES[new] + ":")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(queue, (cost + 3, letters + "D", i + 1, state, turns))
            if found[i] in (None, "truncated"):
                more = cost + (found[i] == "truncated")
                heapq.heappush(queue, (more + 2, letters + "R", i + 1, new, (*turns, f"{NAMES[new]}:{text}")))
                if role and role[0] in FOLLOWS[state]:
                    heapq.heappush(queue, (more, letters + "K", i + 1, role[0], (*turns, f"{role}:{text}")))


def model(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    found, turns = faults(rows), {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:], strict=False)]
    cost, letters, text = cheapest(rows, found)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(found.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, letters, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("run_bits", [8, 1])
def test_repairs_equal_the_search(spark, monkeypatch, run_bits):
    monkeypatch.setattr(repair, "RUN_BITS", run_bits)
    rng, rows = random.Random(3), []
    for conversation in range(400):
        for turn in range(rng.choice([0, 1, 2, 5, 9, 30])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["", " \n", None, "Yes.", "No", "é!"]) if rng.random() < 0.3 else f"text {rng.random()}" + rng.choice(["", ".", "? "])
            rows += [(conversation, rng.choice([turn, turn, turn, None]), role, text, "own", 1)] * rng.choice([1, 1, 1, 2])
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r[0]: tuple(r[1:]) for r in repair.repair_report(turns, spark.range(400).withColumnRenamed("id", "conv_id")).collect()}
    conversations = {i: [] for i in range(400)}
    for conversation, *row in rows:
        conversations[conversation].append(row[:3])
    assert found == {i: model(c) for i, c in conversations.items()}


def test_empty_tables_and_null_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair.repair_report(none, none).count() == 0
    turns = spark.createDataFrame([(None, 1, "user", "Hello.", "", 0), (None, 2, "assistant", "Hi.", "", 0)], SCHEMA)
    row = repair.repair_report(turns, turns).first()
    assert row.conv_id is None and row.audit == "KK" and row.cost == 0
    assert repair.repair(turns)[1].first().turns[1].text == "Hi."
