"""Repaired conversations against a search over all edits."""

import collections
import hashlib
import itertools
import random
import re

import pytest

from labelbench.llm import conversations
from labelbench.llm.conversations import repair_turns, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string, key string, place int"


def by_hand(rows):
    """All ways to edit a few turns, cheapest first and then by letters."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, faults = set(), []
    for _, role, text in rows:
        last = re.sub(r"[\x20\x09-\x0D]+\Z", "", text or "")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    best = None
    choices = [["D"] if f in ("blank", "duplicate") else ["K", "Ru", "Ra", "D"] for f in faults]
    inserts = [["", "u", "a"]] * len(rows) + [["", "u", "a", "ua", "au"]]
    for edits in itertools.product(*choices):
        for extra in itertools.product(*inserts):
            cost, audit, out = 0, "", []
            for i in range(len(rows) + 1):
                for x in extra[i]:
                    cost, audit = cost + 2, audit + "I"
                    out.append({"u": "user:", "a": "assistant:"}[x])
                if i < len(rows):
                    e = edits[i]
                    cost += {"K": 0, "R": 2, "D": 3}[e[0]] + (faults[i] == "truncated" and e != "D")
                    audit += e[0]
                    if e != "D":
                        out.append({"K": rows[i][1], "Ru": "user", "Ra": "assistant"}[e] + ":" + rows[i][2] if e != "K" or rows[i][1] else "?")
            if re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in out)):
                best = min(best or (cost, audit, out), (cost, audit, out))
    turns = [r[0] for r in rows if r[0] is not None]
    initials = [(r[1] or "")[:1] for r in rows]
    count = collections.Counter(faults)
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, count["blank"], count["duplicate"], count["truncated"],
            sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)), best[0], best[1],
            hashlib.sha256("\n".join(best[2]).encode()).hexdigest())


@pytest.fixture(scope="module")
def made_up():
    """Short conversations made up for the test, with every fault, odd roles and nulls."""
    chance = random.Random(5)
    found = {}
    for conv in range(120):
        rows = []
        for turn in range(chance.randint(1, 4)):
            role = chance.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            rows.append((None if chance.random() < 0.1 and not turn else 2 * turn if chance.random() < 0.2 else turn + 9, role, chance.choice(["Yes.", "No?\t", "and then", " \n", "", None, f"Turn {turn}!"])))
        if len({r[0] for r in rows}) == len(rows):
            found[conv if conv else None] = rows
    return found


@pytest.mark.parametrize("span", [512, 2])
def test_repairs_equal_a_full_search(spark, made_up, monkeypatch, span):
    monkeypatch.setattr(conversations, "SPAN", span)
    rows = [(c, *r, "k", 1) for c, turns in made_up.items() for r in turns]
    got = {r[0]: tuple(r[1:]) for r in report_repairs(repair_turns(spark.createDataFrame(rows, SCHEMA).repartition(5))).collect()}
    assert got == {c: by_hand(turns) for c, turns in made_up.items()}


def test_long_way_equals_short_ways(monkeypatch):
    chance = random.Random(7)
    steps = [conversations.turn_edges(chance.choice("suat"), chance.choice([None, None, "truncated", "duplicate"])) for _ in range(300)] + [conversations.ENDS]
    whole = conversations.cheapest(steps, 0, 0)
    monkeypatch.setattr(conversations, "SPAN", 4)
    assert conversations.cheapest(steps, 0, 0) == whole


def test_no_turns(spark):
    edits = repair_turns(spark.createDataFrame([], SCHEMA))
    assert edits.columns == ["conv_id", "place", "turn", "edit", "fault", "given_role", "role", "text"]
    assert report_repairs(edits).count() == 0
