"""Conversation repair against a shortest-path search; all chat turns are made up for the test."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from lineagewave.llm.conversations import apply_repairs, find_repairs

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string, cost int"


def plain(messages):
    """Faults, cost, edits and messages of the first of the cheapest repairs."""
    faults, seen = "", set()
    for role, text in messages:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults += "b" if not end else "d" if (role, text) in seen else "." if end in ".!?" else "t"
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, at, last, out = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(messages) and last in ("", "a"):
            return faults, cost, edits, list(out)
        new = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 3, edits + "I", at, new[0], (*out, (new, ""))))
        if at < len(messages):
            role, text = messages[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, last, out))
            if faults[at] in ".t":
                late = 3 * (faults[at] == "t")
                heapq.heappush(queue, (cost + late + 3, edits + "R", at + 1, new[0], (*out, (new, text))))
                if role and last + role[0] in ("s", "u", "su", "au", "ua"):
                    heapq.heappush(queue, (cost + late, edits + "K", at + 1, role[0], (*out, (role, text))))


def conversations(seed):
    """Short and long ones with gaps, repeats, blanks, open ends and unknown roles."""
    r = random.Random(seed)
    for conv in range(60):
        turn = 0
        for i in range(r.choice([1, 2, 5, 9, 60])):
            turn += r.choice([1, 1, 1, 2])
            role = r.choice(["system" if i == 0 else "user", "user", "assistant", "assistant", None if r.random() < 0.3 else "user"])
            text = r.choice(["Yes.", "No!", f"Turn {i}.", f"Say {i}?\n", f"open {i}", " \t", None])
            for _ in range(r.choice([1, 1, 1, 1, 3])):
                yield conv, turn if r.random() < 0.97 or i else None, role, text, "mine", 0


@pytest.mark.parametrize("piece_rows", [3, 50_000])
def test_repairs_equal_a_shortest_path_search(spark, piece_rows):
    rows = list(conversations(piece_rows))
    table = spark.createDataFrame(rows, SCHEMA)
    by_conv = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        text = text or ""
        by_conv[conv].append(((turn or -1, role or "", hashlib.md5(text.encode()).digest()), text))
    repairs = find_repairs(table, piece_rows=piece_rows)
    got = {r.conv_id: r for r in repairs.collect()}
    edited = defaultdict(list)
    for r in apply_repairs(table, repairs).collect():
        edited[r.conv_id].append(r)
    assert got.keys() == by_conv.keys()
    for conv, messages in by_conv.items():
        messages.sort()
        faults, cost, edits, out = plain([(key[1], text) for key, text in messages])
        r = got[conv]
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, "bdt"))
        assert (r.cost, r.audit) == (cost, edits)
        assert [(e.role, e.text) for e in edited[conv] if e.edit != "D"] == out
        assert "".join(e.edit for e in edited[conv]) == edits
        turns = {key[0] for key, _ in messages} - {-1}
        assert r.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        initials = [key[1][:1] for key, _ in messages]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_empty_table_and_missing_conversation(spark):
    assert find_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
    table = spark.createDataFrame([(None, 1, "user", "Hello.", "", 0), (None, None, "system", "Be kind.", "", 0)], SCHEMA)
    repairs = find_repairs(table)
    assert [(r.conv_id, r.audit, r.cost) for r in repairs.collect()] == [(None, "KKI", 3)]
    assert [(r.role, r.text) for r in apply_repairs(table, repairs).collect()] == [("system", "Be kind."), ("user", "Hello."), ("assistant", "")]
