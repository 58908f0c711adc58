"""Conversation repair against trying every script of edits, on small made-up conversations."""

import hashlib
import random

import pytest

from tallyrank.llm import conversations
from tallyrank.llm.conversations import audit_conversations, conversation_digests, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, audit string, place long"


def _all_ways(rows):
    """The cheapest ``(cost, audit, turns)`` by following every edit; rows are ``(role, text, fault)``."""
    best = {"": (0, "", ())}

    def with_inserts(ways):
        for _ in range(3):
            for last, (cost, audit, done) in list(ways.items()):
                role = "assistant" if last == "u" else "user"
                way = (cost + 5, audit + "I", (*done, (role, "")))
                ways[role[0]] = min(way, ways.get(role[0], way))
        return ways

    best = with_inserts(best)
    for role, text, fault in rows:
        after = {}
        for last, (cost, audit, done) in best.items():
            options = [(last, (cost + 2, audit + "D", done))]
            if fault not in ("blank", "duplicate"):
                more = cost + 5 * (fault == "truncated")
                wanted = "assistant" if last == "u" else "user"
                if role[:1] == wanted[0] or (role[:1] == "s" and last == ""):
                    options.append((role[:1], (more, audit + "K", (*done, (role, text)))))
                if role[:1] != wanted[0]:
                    options.append((wanted[0], (more + 1, audit + "R", (*done, (wanted, text)))))
            for end, way in options:
                after[end] = min(way, after.get(end, way))
        best = with_inserts(after)
    return min(best[end] for end in ("", "a") if end in best)


def _expected(turns):
    rows, seen = [], set()
    for role, text in turns:
        body = text.rstrip(" \t\n\v\f\r")
        fault = ("blank" if not body else "duplicate" if (role, text) in seen else
                 "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
        rows.append((role, text, fault))
    cost, audit, done = _all_ways(rows)
    initials = [(role or " ")[0] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    counts = tuple(sum(f == fault for _, _, f in rows) for fault in ("blank", "duplicate", "truncated"))
    return counts + (illegal, cost, audit), done


@pytest.mark.parametrize("block", [1, 3, 16])
def test_repairs_are_the_cheapest_of_all(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    dice = random.Random(block)
    texts = ["Yes.", "No!", "Why?", "Because", " \n", "", "Well. ", "So", "Fine."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    given = {c: [(dice.choice(roles), f"{dice.choice('abcdefgh')} {t}" if (t := dice.choice(texts)).strip() else t)
                 for _ in range(dice.choice([1, 2, 5, 9, 40]))] for c in range(60)}
    rows = [(c, i, role, text, "x", 3) for c, turns in given.items() for i, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(dice.sample(rows, len(rows)), TURNS)
    audits = audit_conversations(df).persist()
    found = {r.conv.conv_id: (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in audits.collect()}
    repaired = repair_conversations(df, audits)
    turns = {c: [] for c in given}
    for r in repaired.orderBy("conv", "place").collect():
        turns[r.conv.conv_id].append((r.role, r.text))
    digests = {r.conv.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    for c, own in given.items():
        expected, done = _expected(own)
        assert found[c] == expected
        assert turns[c] == list(done)
        assert digests.get(c) == (hashlib.sha256("\n".join(f"{r}:{t}" for r, t in done).encode()).hexdigest()
                                  if done else None)


def test_order_gaps_and_nulls(spark):
    rows = [(1, 7, "assistant", "B.", "", 0), (1, None, "user", "A.", "", 0), (1, 4, "user", None, "", 0),
            (2, None, None, None, "", 0), (None, 1, "user", "Hi.", "", 0), (None, 3, "assistant", "Ho.", "", 0)]
    found = {r.conv.conv_id: (r.gaps, r.blank, r.cost, r.audit)
             for r in audit_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == {1: (2, 1, 2, "KDK"), 2: (0, 1, 2, "D"), None: (1, 0, 0, "KK")}


def test_no_turns(spark):
    empty = spark.createDataFrame([], TURNS)
    audits = audit_conversations(empty)
    assert audits.count() == 0
    assert conversation_digests(repair_conversations(empty, audits)).count() == 0
