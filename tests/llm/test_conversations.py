"""Conversation repair against a search that compares costs and letters as such."""

from __future__ import annotations

import itertools
import random
import re
from functools import cache
from hashlib import md5, sha256

from ordermill.llm.conversations import FAULTS, cheapest_edits, repair_reports, repaired_messages

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def searched(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the best repair, found by trying all edits of each row."""
    @cache
    def best(i: int, state: str, inserted: int) -> tuple[int, str]:
        options = [(0, "")] if i == len(roles) and state in ("", "a") else []
        if inserted < 3:
            options += [(c + 2, "I" + a) for r in "ua" if r in FOLLOWS[state] for c, a in [best(i, r, inserted + 1)]]
        if i < len(roles):
            fault = FAULTS[int(faults[i])]
            options += [(c + 3, "D" + a) for c, a in [best(i + 1, state, 0)]]
            if fault in ("", "truncated"):
                extra = fault == "truncated"
                if roles[i] in FOLLOWS[state]:
                    options += [(c + extra, "K" + a) for c, a in [best(i + 1, roles[i], 0)]]
                options += [(c + 2 + extra, "R" + a) for r in "ua" if r in FOLLOWS[state] for c, a in [best(i + 1, r, 0)]]
        return min(options, default=(10 ** 9, ""))

    return best(0, "", 0)


def test_cheapest_edits_of_all_short_conversations():
    for n in range(5):
        for roles in itertools.product("sua?", repeat=n):
            for faults in itertools.product("013", repeat=n) if n < 4 else [("0",) * n, ("3",) * n]:
                pattern = "".join(roles), "".join(faults)
                assert cheapest_edits(*pattern) == searched(*pattern), pattern


def test_cheapest_edits_of_long_conversations():
    rng = random.Random(11)
    for n in (30, 90):
        for _ in range(40):
            pattern = "".join(rng.choices("suuaaa?", k=n)), "".join(rng.choices("0000123", k=n))
            assert cheapest_edits(*pattern) == searched(*pattern), pattern


# Made-up chat turns for the test, many of them faulty.
TEXTS = ["Hello.", "How?", "cut off", "", "  \n", None, "Yes! ", "ends with a quote.\"", "é."]


def made_up(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(rng.choice([*range(40), None]), rng.choice([None, *range(6)]), rng.choice(["user", "assistant", "system", None]),
             rng.choice(TEXTS), "clash") for _ in range(400)]


def test_reports_and_messages(spark):
    rows = made_up(3)
    frame = spark.createDataFrame(rows + rows[:50], "conv_id long, turn long, role string, text string, key string")
    reports = {r.conv_id: r for r in repair_reports(frame).collect()}
    messages = {}
    for m in repaired_messages(frame).collect():
        messages.setdefault(m.conv_id, []).append(m)
    assert set(reports) == {r[0] for r in rows}
    for conv_id, report in reports.items():
        own = [(t, r or " ", " " if x is None else x) for c, t, r, x, _ in rows + rows[:50] if c == conv_id]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], md5(r[2].encode()).hexdigest()))
        faults = ["blank" if not x.strip() else "duplicate" if (r, x) in [o[1:] for o in own[:i]]
                  else "truncated" if x.strip()[-1] not in ".!?" else "" for i, (_, r, x) in enumerate(own)]
        roles = "".join(r[0] if r[0] in "sua" else "?" for _, r, _ in own)
        cost, audit = searched(roles, "".join(str(FAULTS.index(f)) for f in faults))
        turns = {t for t, _, _ in own if t is not None}
        assert (report.cost, report.audit) == (cost, audit)
        assert (report.blank, report.duplicate, report.truncated) == tuple(faults.count(f) for f in FAULTS[1:])
        assert report.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert report.illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles))
        repaired = sorted(messages.get(conv_id, []), key=lambda m: m.place)
        assert re.fullmatch("(s?(ua)+)?", "".join(m.role[0] for m in repaired))
        assert [m.edit for m in repaired] == [e for e in audit if e != "D"]
        kept = [x for (_, _, x), e in zip(own, audit.replace("I", ""), strict=True) if e != "D"]
        assert [m.text for m in repaired if m.edit != "I"] == kept
        assert report.repaired_sha256 == sha256("\n".join(f"{m.role}:{m.text}" for m in repaired).encode()).hexdigest()


def test_no_conversations(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_reports(frame).count() == repaired_messages(frame).count() == 0
