"""Conversation repair against a search over all edits. The chat turns are made up for the test."""

import hashlib
import heapq
import random

import numpy as np

from filmlake.llm import conversation_repair as repair

STEPS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}


def _faults(rows):
    faults = []
    for i, (role, text) in enumerate(rows):
        bare = text.strip(" \t\n\x0b\x0c\r")
        if not bare:
            faults.append("blank")
        elif (role, text) in rows[:i]:
            faults.append("duplicate")
        else:
            faults.append("none" if bare[-1] in ".!?" else "truncated")
    return faults


def _search(rows):
    """(cost, audit, repaired turns): the first finished way of a search by cost, then by edits."""
    faults = _faults(rows)
    ways = [(0, "", 0, "", ())]
    seen = set()
    while ways:
        cost, audit, at, last, out = heapq.heappop(ways)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, list(out)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        for role in ("user", "assistant"):
            if role[0] in STEPS[last]:
                heapq.heappush(ways, (cost + 3, audit + "I", at, role[0], (*out, (role, ""))))
        if at < len(rows):
            heapq.heappush(ways, (cost + 4, audit + "D", at + 1, last, out))
            if faults[at] in ("none", "truncated"):
                extra = 3 * (faults[at] == "truncated")
                for edit, role in (("K", rows[at][0]), ("R", "user"), ("R", "assistant")):
                    if role[:1] in STEPS[last]:
                        heapq.heappush(ways, (cost + extra + COSTS[edit], audit + edit, at + 1, role[:1], (*out, (role, rows[at][1]))))


def _conversation(rng):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No!", "cut off", " \n", "", "Why? ", "Fine.\t"]
    turn, rows = rng.randrange(3), []
    for _ in range(rng.randrange(9)):
        turn += rng.choice([1, 1, 1, 2, 4])
        rows.append((turn, rng.choice(roles), rng.choice(texts)))
    return rows


def _expected(turns):
    rows = [(role, text) for _, role, text in turns]
    cost, audit, repaired = _search(rows)
    faults = _faults(rows)
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest), repaired


def test_repairs_match_a_search(spark):
    rng = random.Random(4)
    conversations = {i: _conversation(rng) for i in range(500)}
    rows = [(i, *turn, "kept out") for i, turns in conversations.items() for turn in turns]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    expected = {i: _expected(turns) for i, turns in conversations.items() if turns}
    report = repair.repair_report(frame)
    assert {r[0]: tuple(r[1:]) for r in report.collect()} == {i: e[0] for i, e in expected.items()}
    repaired = {}
    for r in repair.repair(frame, report).orderBy("conv_id", "turn").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert repaired == {i: e[1] for i, e in expected.items() if e[1]}


def test_missing_values_repeated_rows_and_empty_tables(spark):
    rows = [("a", None, "user", "Hi."), ("a", None, "user", "Hi."), ("a", 3, None, "Well."), ("a", 5, "assistant", None), (None, 1, "user", "Lost.")]
    frame = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    report = {r.conv_id: r for r in repair.repair_report(frame).collect()}
    assert tuple(report["a"])[1:8] == (1, 1, 1, 0, 3, 11, "KDRD")
    assert tuple(report[None])[1:8] == (0, 0, 0, 0, 0, 3, "KI")
    assert repair.repair_report(frame.limit(0)).count() == 0


def test_a_long_conversation_streams_over_many_batches(spark):
    turns = spark.range(150_001).selectExpr("7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    row = repair.repair_report(turns.where("turn != 40000")).first()
    text = [f"{('user', 'assistant')[i % 2]}:{i}." for i in range(150_001)]
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 6) and len(row.audit) == 150_002
    assert row.audit.count("K") == 150_000 and row.audit.index("I") == 40_000
    text[40_000] = "user:"
    assert row.repaired_sha256 == hashlib.sha256("\n".join([*text, "assistant:"]).encode()).hexdigest()


def test_rules_are_shared_and_change_no_result():
    rng = np.random.default_rng(2)
    sequences = [rng.integers(0, 16, rng.integers(0, 40)) for _ in range(200)]
    shared = repair.Grammar()
    together = shared.cheapest(sequences)
    n_rules = len(shared.rules)
    assert together == [repair.Grammar().cheapest([s])[0] for s in sequences]
    assert shared.cheapest(sequences) == together and len(shared.rules) == n_rules
