"""The repair of conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
from itertools import pairwise

import pytest

from tillroll.llm import conversation_repair
from tillroll.scratch import ScratchTables

PATTERN = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest_edits(rows):
    """Cost, edits and turns of the best repair, by a search in order of cost and edits; ``rows``: role, text, fault."""
    waiting = [(0, "", 0, ())]
    while waiting:
        cost, audit, at, turns = heapq.heappop(waiting)
        last = turns[-1][0][0] if turns else ""
        if at == len(rows) and last in ("", "a"):
            return cost, audit, turns
        options = [(2, "I", 0, (role, "")) for role in ("user", "assistant")]
        if at < len(rows):
            role, text, fault = rows[at]
            options.append((3, "D", 1, None))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                options += [(extra, "K", 1, (role, text)), *((2 + extra, "R", 1, (other, text)) for other in ("user", "assistant"))]
        for more, edit, step, turn in options:
            if turn is None or turn[0][:1] and turn[0][0] in PATTERN[last]:
                heapq.heappush(waiting, (cost + more, audit + edit, at + step, turns + ((turn,) if turn else ())))


def expected(rows):
    rows, seen = sorted(rows, key=lambda row: (row[0] is not None, row[0])), set()
    marked = []
    for _, role, text in rows:
        ending = (text or "").rstrip(" \t\n\x0b\f\r")[-1:]
        fault = "blank" if not ending else "duplicate" if (role, text) in seen else None if ending in ".!?" else "truncated"
        seen.add((role, text))
        marked.append((role or "", text, fault))
    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    faults = [fault for _, _, fault in marked]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(marked))
    cost, audit, kept = cheapest_edits(marked)
    lines = "\n".join(f"{role}:{text or ''}" for role, text in kept)
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest())


@pytest.mark.parametrize("piece_rows", [2, 1024])
def test_repairs_equal_a_full_search(spark, monkeypatch, piece_rows):
    monkeypatch.setattr(conversation_repair, "PIECE_ROWS", piece_rows)
    # Made-up turns with every fault, unknown and missing roles, and missing and repeated turn numbers.
    draw = random.Random(5)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", "", None], ["Yes.", "No!", "Why", "é? \n", " ", "", None]
    conversations = {
        conversation: [(draw.choice([None, 1, 2, 3, 4, 9]), draw.choice(roles), draw.choice(texts) if draw.random() < 0.4 else f"Line {i}.") for i in range(draw.randint(1, 7))]
        for conversation in [None, *range(80)]
    }
    rows = [(conversation, turn, role, text, "extra") for conversation, turns in conversations.items() for turn, role, text in turns]
    table = spark.createDataFrame(rows, "conv_id int, turn long, role string, text string, position string").coalesce(1)
    audits, turns = conversation_repair.repair_conversations(table, ScratchTables(spark))
    digests = {row["conv_id"]: row["sha256"] for row in conversation_repair.conversation_digests(turns).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    found = {row["conv_id"]: (*row[1:], digests.get(row["conv_id"], empty)) for row in audits.collect()}
    assert found == {conversation: expected(turns) for conversation, turns in conversations.items()}


def test_a_long_conversation_is_repaired_in_pieces(spark):
    # Made-up turns: every third row lacks its answer.
    rows = [(7, i, "assistant" if i % 3 == 1 else "user", f"Line {i}.") for i in range(6000)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    audits, turns = conversation_repair.repair_conversations(table, ScratchTables(spark))
    audit = audits.first()
    assert (audit["cost"], audit["audit"], audit["illegal"]) == (4000, "KKKI" * 2000, 1999)
    assert turns.count() == 8000 and turns.where("edit = 'insert'").count() == 2000


def test_no_rows_give_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    audits, turns = conversation_repair.repair_conversations(table, ScratchTables(spark))
    assert audits.count() == turns.count() == conversation_repair.conversation_digests(turns).count() == 0
