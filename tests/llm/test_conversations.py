"""Repairs of small made-up conversations against all possible edits."""

import re
from hashlib import sha256
from itertools import product

import numpy as np

from cardlake.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """(cost, audit, repaired turns) of the best of all edits."""
    options, seen = [], set()
    for role, text in turns:
        blank, repeated = not text.strip(), (role, text) in seen
        seen.add((role, text))
        extra = int(not blank and text.strip()[-1] not in ".!?")
        edits = [(3, "D", [])]
        if not blank and not repeated:
            edits += [(extra, "K", [(role, text)]), *((2 + extra, "R", [(r, text)]) for r in NAMES.values())]
        options += [[(2 * len(i), "I" * len(i), [(NAMES[r], "") for r in i]) for i in ("", "u", "a", "ua", "au")], edits]
    options.append([(2 * len(i), "I" * len(i), [(NAMES[r], "") for r in i]) for i in ("", "u", "a", "ua", "au")])
    best = None
    for way in product(*options):
        out = [t for _, _, rows in way for t in rows]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
            new = (sum(w[0] for w in way), "".join(w[1] for w in way), out)
            best = new if best is None else min(best, new)
    return best


def test_repairs_are_the_cheapest(spark, monkeypatch):
    monkeypatch.setattr(conversations, "TURNS", 2)
    random, made_up = np.random.default_rng(2), {}
    for conv in range(60):
        made_up[conv] = [(("system", "user", "assistant", "user", "assistant", "tool")[random.integers(6)],
                          ("Yes.", "No!", "and then", " ", "")[random.integers(5)]) for _ in range(random.integers(1, 4))]
    rows = [(conv, i, *turn, "x") for conv, turns in made_up.items() for i, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    repaired = {}
    for r in sorted(conversations.repair_turns(turns).collect(), key=lambda r: (r["conv_id"], r["place"])):
        repaired.setdefault(r["conv_id"], []).append((r["edit"], r["role"], r["text"]))
    report = {r["conv_id"]: r for r in conversations.repair_report(turns).collect()}
    for conv, own in made_up.items():
        cost, audit, out = cheapest(own)
        assert (report[conv]["cost"], report[conv]["audit"]) == (cost, audit)
        assert [(r, t) for e, r, t in repaired[conv] if e != "D"] == out
        assert "".join(e for e, *_ in repaired[conv]) == audit
        assert report[conv]["repaired_sha256"] == sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_a_long_conversation_goes_to_disk(spark, monkeypatch):
    size = 30_000  # several batches of turns
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.", None) for i in range(size) if i != 9]
    monkeypatch.setattr(conversations, "HELD", 1000)
    found = conversations.Conversation(7, conversations.Costs())
    for _, turn, role, text, _ in rows:
        found.add(turn, role, text, False)
    direct = found.report()
    assert direct["audit"] == "K" * 9 + "I" + "K" * (size - 10) and direct["cost"] == 2 and direct["gaps"] == 1
    [row] = conversations.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert row.asDict() == direct


def test_odd_turns(spark):
    rows = [(None, 3, "user", "Hi.", None), (None, 4, "assistant", "Hi.", None), (1, None, None, None, None), (1, None, "user", "Hi.", None),
            (2, 5, "user", "Hi.", None), (2, 5, "user", "Hi.", None), (2, 9, "assistant", "No", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {r["conv_id"]: r[1:8] for r in conversations.repair_report(turns).collect()}
    #                   gaps, blank, duplicate, truncated, illegal, cost, edits
    assert got == {None: (0, 0, 0, 0, 0, 0, "KK"), 1: (0, 1, 0, 0, 1, 5, "DKI"), 2: (3, 0, 1, 1, 1, 4, "KDK")}
    assert conversations.repair_report(turns.limit(0)).count() == conversations.repair_turns(turns.limit(0)).count() == 0
