"""Conversation repair against trying every edit, on made-up turns."""

import hashlib
import random
import re

import pytest

from lawtrail.llm import conversation_repair
from lawtrail.llm.conversation_repair import repair_conversations
from lawtrail.llm.edit_paths import Path, comes_first


def repaired(rows):
    """Cheapest (cost, letters, turns) of all edits of a few rows (role, text, delete, truncated)."""
    found = []

    def walk(i, cost, letters, turns, inserted):
        initials = "".join(r[:1] or "?" for r, _ in turns)
        if not re.fullmatch("s?(ua)*u?", initials):
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            found.append((cost, letters, turns))
        if inserted < 2:
            for role in ("user", "assistant"):
                walk(i, cost + 5, letters + "I", [*turns, (role, "")], inserted + 1)
        if i < len(rows):
            role, text, delete, truncated = rows[i]
            walk(i + 1, cost + 2, letters + "D", turns, 0)
            if not delete:
                walk(i + 1, cost + 5 * truncated, letters + "K", [*turns, (role, text)], 0)
                for new in ("user", "assistant"):
                    walk(i + 1, cost + 1 + 5 * truncated, letters + "R", [*turns, (new, text)], 0)

    walk(0, 0, "", [], 0)
    return min(found, key=lambda f: f[:2])


def expected(conversation):
    seen, faults, previous = set(), [0, 0, 0, 0], None
    rows = []
    for turn, role, text in sorted(conversation, key=lambda r: (r[0] is not None, r[0] or 0, *(" " if v is None else v for v in r[1:]))):
        role, text = " " if role is None else role, " " if text is None else text
        kind = 0 if not text.strip(" \t\n\v\f\r") else 1 if (role, text) in seen else 2 if text.strip(" \t\n\v\f\r")[-1] not in ".!?" else None
        seen.add((role, text))
        if kind is not None:
            faults[kind] += 1
        faults[3] += previous is not None and previous + role[:1] not in ("su", "ua", "au")
        previous = role[:1]
        rows.append((role, text, kind in (0, 1), kind == 2))
    turns = {t for t, *_ in conversation if t is not None}
    cost, letters, kept = repaired(rows)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *faults, cost, letters, digest)


@pytest.mark.parametrize("settle", [1, 64])
def test_repairs_are_the_cheapest_of_all(spark, monkeypatch, settle):
    monkeypatch.setattr(conversation_repair, "SETTLE", settle)
    chance = random.Random(5)
    roles, texts = ["user", "user", "assistant", "assistant", "system", "tool", None, ""], ["Yes.", "No!", "Then", "Why?\n", " \t", "", None, "And so"]
    rows = [(c if c else None, chance.choice([None, 1, 2, 3, 5, 6]), chance.choice(roles), chance.choice(texts), "x")
            for c in range(150) for _ in range(chance.randrange(1, 5))]
    found = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, last string").repartition(4)).collect()
    by_id = {}
    for conv_id, *row, _ in rows:
        by_id.setdefault(conv_id, []).append(row)
    assert {r[0]: tuple(r)[1:] for r in found} == {c: expected(v) for c, v in by_id.items()} and len(found) == len(by_id)


def test_long_conversations_are_settled_on_the_way():
    repair, chance, most = conversation_repair.Repair(), random.Random(3), 0
    for i in range(20_000):
        repair.add(chance.choice(["user", "assistant"]), str(i), False, i % 50 == 0)
        most = max(most, len(repair.waiting))
    cost, audit, _ = repair.finish()
    assert len(audit.replace("I", "")) == 20_000 and cost > 0 and most < 1000


def test_paths_sort_like_their_letters_even_if_all_digests_collide(monkeypatch):
    chance = random.Random(1)
    for prime in (None, 1):
        if prime:
            monkeypatch.setattr("lawtrail.llm.edit_paths._PRIME", prime)
        paths = [Path()]
        paths += [paths.append(Path(chance.choice(paths[-9:]), chance.choice("DK"))) or paths[-1] for _ in range(300)]
        for _ in range(2000):
            a, b = chance.choice(paths), chance.choice(paths)
            assert comes_first(a, b) == (a.letters() < b.letters())


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
