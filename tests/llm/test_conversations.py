"""Conversation repair against a search of all edits. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from sevlane.llm.conversations import audit_conversations, repair_conversations, repaired_digests

SPACE = " \t\n\v\f\r"
SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        body = text.strip(SPACE)
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def brute_force(rows):
    """Cheapest edits of a short conversation, tried one by one; deleting all messages bounds the cost."""
    kinds, best = faults(rows), []

    def go(i, cost, audit, out):
        if cost > 2 * len(rows):
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in out)):
            best.append((cost, audit, "\n".join(f"{r}:{t}" for r, t in out)))
        for role in ("user", "assistant"):
            go(i, cost + 5, audit + "I", [*out, (role, "")])
        if i < len(rows):
            role, text = rows[i]
            go(i + 1, cost + 2, audit + "D", out)
            if kinds[i] not in ("blank", "duplicate"):
                cost += 5 * (kinds[i] == "truncated")
                go(i + 1, cost, audit + "K", [*out, (role, text)])
                for other in ("user", "assistant"):
                    go(i + 1, cost + 1, audit + "R", [*out, (other, text)])

    go(0, 0, "", [])
    return min(best)


def test_repair_equals_brute_force(spark):
    rng = random.Random(4)
    made = {}
    for conv in range(260):
        made[conv] = [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), rng.choice(["Hi.", "Yes!", "Why?", "so", "and ", " ", "Ok.\n"])) for _ in range(rng.randrange(1, 6))]
    df = spark.createDataFrame([(c, t, *row, "x") for c, rows in made.items() for t, row in enumerate(rows)], SCHEMA)
    audits = audit_conversations(df).cache()
    digests = {r.conv_id: r.repaired_sha256 for r in repaired_digests(df, audits).collect()}
    messages = {}
    for r in repair_conversations(df, audits).orderBy("conv_id", "position").collect():
        messages.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    found = audits.collect()
    assert len(found) == len(made)
    for r in found:
        rows = made[r.conv_id]
        cost, audit, text = brute_force(rows)
        assert (r.cost, r.audit) == (cost, audit), rows
        assert digests[r.conv_id] == hashlib.sha256(text.encode()).hexdigest()
        assert "\n".join(messages.get(r.conv_id, [])) == text
        kinds = faults(rows)
        assert (r.blank, r.duplicate, r.truncated) == tuple(kinds.count(k) for k in ("blank", "duplicate", "truncated"))
        pairs = [a[0][0] + b[0][0] for a, b in zip(rows, rows[1:], strict=False)]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_long_and_odd_conversations(spark, empty):
    long = [(1, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.", "x") for t in range(60_001)]
    odd = [
        (2, None, None, None, "x"),
        (2, 5, "user", "A?", "x"),
        (2, 5, "user", "A?", "x"),
        (2, 9, "assistant", "B. " * 100_000, "x"),
        (None, 3, "user", "C?", "x"),
        (None, None, "system", "D.", "x"),
        (None, 7, "assistant", "E.", "x"),
        (3, None, None, "F.", "x"),
    ]
    df = spark.createDataFrame(long + odd, SCHEMA)
    audits = audit_conversations(df)
    found = {r.conv_id: r for r in audits.collect()}
    assert (found[1].cost, found[1].audit) == (2, "K" * 60_000 + "D")
    assert tuple(found[2])[1:] == (3, 1, 1, 0, 2, 4, "DKDK")
    assert tuple(found[None])[1:] == (3, 0, 0, 0, 0, 0, "KKK")
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 2, "D")
    assert repair_conversations(df, audits).where("conv_id is null").count() == 3
    nothing = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(nothing).count() == 0
    assert repaired_digests(nothing, audit_conversations(nothing)).count() == 0
    assert repair_conversations(nothing, audit_conversations(nothing)).count() == 0
