"""Conversation repair against a search over all edits.  All turns are made up for the test."""

import hashlib
import heapq
import random
from collections import defaultdict

import numpy as np
import pytest

from reportkit.llm import conversation_repair
from reportkit.llm.conversation_repair import (audit_conversations, cheapest_edits, compress, repair_conversations,
                                               repaired_digests)

FOLLOWING = {0: (2, "user"), 1: (2, "user"), 2: (3, "assistant"), 3: (2, "user")}


def search(turns, faults):
    """Cheapest edits, their text and the turns left, by trying all in order of cost."""
    heap, seen = [(0, "", 0, 0, ())], set()
    while True:
        cost, edits, i, state, left = heapq.heappop(heap)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(turns) and state in (0, 3):
            return cost, edits, left
        after, speaker = FOLLOWING[state]
        heapq.heappush(heap, (cost + 5, edits + "I", i, after, (*left, (speaker, ""))))
        if i == len(turns):
            continue
        role, text = turns[i]
        heapq.heappush(heap, (cost + 2, edits + "D", i + 1, state, left))
        if faults[i] in ("blank", "duplicate"):
            continue
        extra = 5 if faults[i] else 0
        heapq.heappush(heap, (cost + extra + 1, edits + "R", i + 1, after, (*left, (speaker, text))))
        if role[:1] == speaker[0]:
            heapq.heappush(heap, (cost + extra, edits + "K", i + 1, after, (*left, (role, text))))
        if role[:1] == "s" and state == 0:
            heapq.heappush(heap, (cost + extra, edits + "K", i + 1, 1, (*left, (role, text))))


def expected(rows):
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        conversations[conv].append((turn, role or "", text or ""))
    out = {}
    for conv, turns in conversations.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0))
        said, faults = set(), []
        for _, role, text in turns:
            end = text.rstrip(" \t\n\v\f\r")[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in said
                          else "" if end in ".!?" else "truncated")
            said.add((role, text))
        numbers = {t[0] for t in turns} - {None}
        initials = [t[1][:1] for t in turns]
        cost, edits, left = search([t[1:] for t in turns], faults)
        out[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                     *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                     sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits, left)
    return out


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    out = []
    for conv in range(120):
        for turn in range(pick.choice([1, 2, 5, 9, 14])):
            if pick.random() < 0.9:
                role = pick.choice(["system", "user", "user", "assistant", "assistant", "tool", ""])
                text = pick.choice(["", " \n", "Yes.", "no", f"Number {turn}!", f"Number {turn}? ", "Längere Zeile."])
                out.append((conv, turn, role, text))
    out += [(None, 1, "user", "Hi."), (None, 3, "assistant", "Hello."), (500, None, "user", "Hi."), (500, 2, None, None),
            (501, 1, "user", "Twice."), (501, 1, "user", "Twice."), (502, 0, "user", "x " * 100_000)]
    return out


@pytest.fixture(scope="module")
def turns(spark, rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, audit string")


@pytest.mark.parametrize("batch", [1, 100_000])
def test_edits_are_the_cheapest(turns, rows, batch, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BATCH_TURNS", batch)
    want = expected(rows)
    assert {r.conv_id: tuple(r)[1:] for r in audit_conversations(turns).collect()} == {
        conv: found[:-1] for conv, found in want.items()}


def test_repaired_turns_and_digests(turns, rows):
    audits, want = audit_conversations(turns), expected(rows)
    left = defaultdict(list)
    for r in sorted(repair_conversations(turns, audits).collect(), key=lambda r: r.place):
        assert r.place == len(left[r.conv_id])
        left[r.conv_id].append((r.role, r.text))
    assert left == {conv: list(found[-1]) for conv, found in want.items() if found[-1]}
    digests = {conv: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in said).encode()).hexdigest() for conv, said in left.items()}
    assert {r.conv_id: r.sha256 for r in repaired_digests(turns, audits).collect()} == digests


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    audits = audit_conversations(none)
    assert audits.collect() == repair_conversations(none, audits).collect() == []


def test_compressed_text_expands_to_itself():
    pick = np.random.default_rng(1)
    text = np.concatenate([[*pick.choice([4, 8, 8, 0], n), -1] for n in pick.integers(0, 40, 300)])
    short, rules = compress(text)

    def expand(symbol):
        return expand(rules[symbol - 16][0]) + expand(rules[symbol - 16][1]) if symbol >= 16 else [symbol]

    assert [x for s in short for x in expand(int(s))] == text.tolist()
    assert len(short) < len(text) / 2


def test_a_very_long_conversation():
    turns = np.tile(np.array([4, 8], np.int8), 150_000)      # user, assistant
    assert cheapest_edits([turns, turns[1:]]) == [(0, "K" * 300_000), (2, "D" + "K" * 299_998)]
