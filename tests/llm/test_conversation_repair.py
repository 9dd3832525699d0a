"""Conversation repair against a search through all edits, over made-up chat turns."""

import hashlib
import heapq
import random
import re

import pytest

from hostgauge.llm import conversation_repair
from hostgauge.llm.conversation_repair import repair_conversations, with_digest

SCHEMA = "conv_id long, turn long, role string, text string, note string"
SOUND = re.compile(r"(s?(ua)+)?")
FULL = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """Uniform-cost search over (cost, edits, messages read, roles so far); rows are (role, text, fault)."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, roles, lines = heapq.heappop(heap)
        if i == len(rows) and SOUND.fullmatch(roles):
            return cost, audit, "\n".join(lines)
        state = (i, roles[:1] == "s", len(roles) % 2, len(roles) > 1, roles[-1:])
        if state in seen:
            continue
        seen.add(state)

        def go(price, edit, step, role, line):
            # Only beginnings of sound orders are worth going on.
            if SOUND.fullmatch(roles + role) or SOUND.fullmatch(roles + role + "a") or roles + role == "s":
                heapq.heappush(heap, (cost + price, audit + edit, i + step, roles + role, lines + line))

        for r in "ua":
            go(5, "I", 0, r, (f"{FULL[r]}:",))
        if i < len(rows):
            role, text, fault = rows[i]
            go(2, "D", 1, "", ())
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                if role and role[0] in "sua":
                    go(extra, "K", 1, role[0], (f"{role}:{text}",))
                for r in "ua":
                    go(1 + extra, "R", 1, r, (f"{FULL[r]}:{text}",))
    raise AssertionError


def plain(rows):
    rows = sorted(rows, key=lambda r: tuple((x is not None, x or type(x)()) for x in r))
    seen, judged, counts = set(), [], dict(blank=0, duplicate=0, truncated=0)
    for _, role, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]", text or "")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        judged.append((role, text, fault))
        if fault:
            counts[fault] += 1
    turns = {t for t, _, _ in rows if t is not None}
    initials = [(r or "")[:1] for r, _, _ in judged]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, lines = cheapest(judged)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *counts.values(), illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest())


@pytest.fixture(scope="module")
def chats():
    """Made-up conversations with every kind of fault, repeated turns, nulls and odd roles."""
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t", None, "Ü. ", "a\nb."]
    roles = ["user", "assistant"] * 5 + ["system", None, "", "tool", "User"]
    chats = {i: [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts) and f"{rng.choice(texts)}{rng.randrange(9)}{rng.choice(texts)}") for _ in range(rng.randrange(1, 14))] for i in range(250)}
    chats[900] = [(t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(700) if t % 50]
    chats[901] = [(0, "system", "Be kind.")]
    chats[902] = [(None, "user", None)] * 3
    return chats


def test_repairs_match_a_search(spark, chats):
    rows = [(i, *r, "x") for i, chat in chats.items() for r in chat]
    random.Random(1).shuffle(rows)
    found = with_digest(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == {i: plain(chat) for i, chat in chats.items()}
    assert len(found) == len(chats)


def test_settling_early_changes_nothing(monkeypatch):
    rng = random.Random(4)
    # Made-up chat turns.
    rows = [(t, rng.choice(["user", "assistant"]), f"{t}{rng.choice(['.', ''])}", False) for t in range(300)]

    def repaired():
        chat = conversation_repair.Conversation(1)
        return [m for row in rows for m in chat.read(*row)] + list(chat.close())

    late = repaired()
    monkeypatch.setattr(conversation_repair, "SETTLE_EVERY", 1)
    assert repaired() == late


def test_messages_and_empty_tables(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "Hi.", ""), (1, 1, "user", "There?", ""), (None, 0, "assistant", "Hm.", "")]
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    messages = sorted((r.conv_id or 0, r.place, r.role, r.text, r.edit) for r in repaired.filter("place IS NOT NULL").collect())
    assert messages == [(1, 0, "user", "Hi.", "K"), (1, 1, "assistant", "There?", "R")]
    assert with_digest(repair_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
    plan = repaired._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
