"""Repair of made-up conversations, against a search over all edits."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from plantline.llm.chat_repair import repair_conversations, summarise_repairs

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAME = {"u": "user", "a": "assistant"}
NOTHING = (10**9, "", ())


def plain_repair(rows):
    """Faults of messages (turn, role, text) in order, and their cheapest repair."""
    seen, faults = set(), []
    for _, role, text in rows:
        body = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, before, inserted):
        ways = [(0, "", ())] if i == len(rows) and before in ("", "a") else []
        add = lambda price, letter, rest, *own: ways.append((price + rest[0], letter + rest[1], own + rest[2]))
        role = NEXT[before]
        if inserted < 2:
            add(3, "I", best(i, role, inserted + 1), (NAME[role], ""))
        if i < len(rows):
            _, old, text = rows[i]
            add(4, "D", best(i + 1, before, 0))
            if faults[i] in ("", "truncated"):
                extra = 3 * (faults[i] == "truncated")
                if old[:1] == role or before == "" and old[:1] == "s":
                    add(extra, "K", best(i + 1, old[:1], 0), (old, text))
                add(3 + extra, "R", best(i + 1, role, 0), (NAME[role], text))
        return min(ways, key=lambda w: w[:2], default=NOTHING)

    for i in range(len(rows), -1, -1):  # from the end, so that long conversations don't nest
        for before in NEXT:
            best(i, before, 0)
    cost, audit, left = best(0, "", 0)
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in left).encode()).hexdigest()
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


@pytest.fixture
def many_chunks(spark):
    """Small tables keep all their partitions, so that conversations are cut."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def check(spark, conversations):
    rows = [(c, t, role, text, "x", 0) for c, turns in conversations.items() for t, role, text in turns]
    random.Random(1).shuffle(rows)
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string, chunk int")
    got = {r.conv_id: tuple(r)[1:] for r in summarise_repairs(repair_conversations(messages)).collect()}
    assert got == {c: plain_repair(turns) for c, turns in conversations.items()}


def messages(rng, n, roles, missing=0.1):
    """Messages in turn order, with gaps, blanks, repeated texts and cut sentences."""
    turns = sorted(rng.sample(range(2 * n), n))
    return [(t, rng.choice(roles) if isinstance(roles, list) else roles(i), rng.choice(["", " \n", "Yes."]) if rng.random() < missing else f"Message {t}{rng.choice('....,')}")
            for i, t in enumerate(turns)]


def test_short_conversations(spark):
    rng = random.Random(4)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", ""]
    check(spark, {c: messages(rng, rng.randint(1, 7), roles) for c in range(300)} | {900: [(None, "user", "Hi."), (0, "user", "Hi.")], 901: [(3, "system", "Be kind.")]})


@pytest.mark.parametrize("roles", [
    ["user", "assistant"], lambda i: ("user", "assistant")[i % 2], ["tool"], ["user"], ["system", "assistant"]])
def test_long_conversation_over_many_chunks(spark, many_chunks, roles):
    rng = random.Random(5)
    check(spark, {1: messages(rng, 5, roles), 2: messages(rng, 3000, roles), 3: messages(rng, 5, roles)})


def test_copies_of_one_message(spark, many_chunks):
    check(spark, {1: [(1, "user", "Same.")] * 500, 2: [(t, "user", "Same.") for t in range(500)]})


def test_missing_values_and_empty_table(spark):
    schema = "conv_id string, turn int, role string, text string"
    rows = spark.createDataFrame([("a", None, None, None), ("a", 1, "user", "Hi."), (None, 1, "user", "Hi.")], schema)
    edits = [(r.conv_id, r.fault, r.edit, r.role, r.text) for r in repair_conversations(rows).collect()]
    assert edits == [("a", "blank", "D", "", ""), ("a", "", "K", "user", "Hi."), ("a", "", "I", "assistant", "")]
    assert summarise_repairs(repair_conversations(rows.limit(0))).count() == 0
