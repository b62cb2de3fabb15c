"""Repairs the turn structure of conversations at the least cost.

A repaired conversation is empty or has an optional system message and then
user and assistant messages in turn. Its rows are kept, deleted or given another
role, and empty messages are inserted. The cheapest edits are a shortest path
whose weights are single integers: the high digits hold the cost, the low ones,
as many as there can be edits, the edits' letters from the first on, with zeros
behind the last. The smallest integer is thus the cheapest path and, among
equally cheap ones, that whose letters come first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: What each edit costs, and what a truncated message costs that is not deleted.
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
#: A letter's digit, in alphabetical order; zero follows the last letter.
DIGITS = {letter: number for number, letter in enumerate(sorted(COSTS), 1)}
DIGIT_BITS = 3

FAULTS = ("", "blank", "duplicate", "truncated")
#: What a conversation's messages so far end with: nothing, a system, a user or an assistant message.
STATES = ("", "s", "u", "a")
#: The state after each role in each state, where the role may follow.
NEXT = {(state, role): role for state, roles in {"": "su", "s": "u", "u": "a", "a": "u"}.items() for role in roles}
COMPLETE = ("", "a")
ROLE_NAMES = {"u": "user", "a": "assistant"}
#: Conversations of up to so many rows are remembered by their pattern of roles and faults.
SHORT = 40


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """The least cost of a repair, and its edits' letters in order.

    ``roles`` holds each row's role initial, ``faults`` the index of its fault
    in ``FAULTS``. Works from the last row to the first, so that the letters of
    a path's rest only move down by one digit when an edit is put before it.
    """
    # No cheapest path inserts two messages in a row and then a third.
    width = DIGIT_BITS * (3 * len(roles) + 2)
    letters = (1 << width) - 1

    def before(edit: str, extra: int, rest: int | None) -> int | None:
        if rest is None:
            return None
        cost = (rest >> width) + COSTS[edit] + extra
        return cost << width | DIGITS[edit] << width - DIGIT_BITS | (rest & letters) >> DIGIT_BITS

    def least(*weights: int | None) -> int | None:
        return min((w for w in weights if w is not None), default=None)

    def with_inserted(rest: dict[str, int | None]) -> dict[str, int | None]:
        for _ in range(2):
            rest = {state: least(rest[state], *(before(INSERT, 0, rest[NEXT[state, role]])
                                                for role in ROLE_NAMES if (state, role) in NEXT)) for state in STATES}
        return rest

    best = with_inserted({state: 0 if state in COMPLETE else None for state in STATES})
    for role, fault in zip(reversed(roles), reversed(faults), strict=True):
        fault = FAULTS[int(fault)]
        extra = TRUNCATED_COST if fault == "truncated" else 0
        now = {}
        for state in STATES:
            choices = [before(DELETE, 0, best[state])]
            if fault not in ("blank", "duplicate"):
                if (state, role) in NEXT:
                    choices.append(before(KEEP, extra, best[role]))
                choices += [before(REROLE, extra, best[other]) for other in ROLE_NAMES if (state, other) in NEXT]
            now[state] = least(*choices)
        best = with_inserted(now)
    path = best[""]
    digits = {number: letter for letter, number in DIGITS.items()}
    audit = f"{path & letters:0{width // DIGIT_BITS}o}".rstrip("0")
    return path >> width, "".join([digits[int(d)] for d in audit])


class _Conversation:
    """One conversation: first its rows' roles and faults are told, then its messages pass by once more."""

    def __init__(self):
        self.roles, self.faults, self.turns, self.seen = [], [], set(), set()
        self.audit = None

    def tell(self, turn: int | None, role: str, key: str, blank: bool, truncated: bool) -> None:
        fault = "blank" if blank else "duplicate" if (role, key) in self.seen else "truncated" if truncated else ""
        self.seen.add((role, key))
        self.roles.append(role[:1] if role[:1] in ("s", "u", "a") else "?")
        self.faults.append(str(FAULTS.index(fault)))
        if turn is not None:
            self.turns.add(turn)

    def decide(self, remembered: Callable[[str, str], tuple[int, str]]) -> None:
        roles, faults = "".join(self.roles), "".join(self.faults)
        self.cost, self.audit = (remembered if len(roles) <= SHORT else cheapest_edits)(roles, faults)
        self.gaps = max(self.turns) - min(self.turns) + 1 - len(self.turns) if self.turns else 0
        self.counts = [faults.count(str(FAULTS.index(f))) for f in FAULTS[1:]]
        self.illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
        self.roles = self.faults = self.turns = self.seen = None
        self.at, self.place, self.state, self.hash = 0, 0, "", sha256()

    def _put(self, edit: str, role: str, text: str) -> tuple[int, str, str, str]:
        self.hash.update(f"{chr(10) * (self.place > 0)}{role}:{text}".encode())
        self.place, self.state = self.place + 1, role[:1]
        return self.place - 1, role, text, edit

    def inserted(self) -> Iterator[tuple[int, str, str, str]]:
        """The messages that are inserted before the next row."""
        while self.audit[self.at:self.at + 1] == INSERT:
            self.at += 1
            yield self._put(INSERT, ROLE_NAMES["a" if self.state == "u" else "u"], "")

    def repair(self, role: str, text: str) -> Iterator[tuple[int, str, str, str]]:
        """The repaired messages up to the next row's."""
        yield from self.inserted()
        edit, self.at = self.audit[self.at], self.at + 1
        if edit != DELETE:
            yield self._put(edit, role if edit == KEEP else ROLE_NAMES["a" if self.state == "u" else "u"], text)


MESSAGES = "conv_id long, place long, role string, text string, edit string"
REPORTS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def _repair(reports: bool):
    """Function for ``mapInArrow`` over sorted rows: the repaired messages, or one report per conversation."""
    schema = pa.schema([("conv_id", pa.int64()), *[(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated",
                                                                             "illegal", "cost")],
                        ("audit", pa.string()), ("repaired_sha256", pa.string())]) if reports else \
        pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                   ("edit", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, open_one, out = None, None, []
        remembered = lru_cache(maxsize=100_000)(cheapest_edits)

        def close() -> None:
            rest = [(conv_id, *m) for m in open_one.inserted()]
            out.extend([(conv_id, open_one.gaps, *open_one.counts, open_one.illegal, open_one.cost, open_one.audit,
                         open_one.hash.hexdigest())] if reports else rest)

        for batch in batches:
            for own, again, turn, role, key, blank, truncated, text in zip(*(c.to_pylist() for c in batch.columns),
                                                                           strict=True):
                if open_one is None or own != conv_id:
                    if open_one is not None:
                        close()
                    conv_id, open_one = own, _Conversation()
                if not again:
                    open_one.tell(turn, role, key, blank, truncated)
                    continue
                if open_one.audit is None:
                    open_one.decide(remembered)
                for message in open_one.repair(role, text):
                    if not reports:
                        out.append((conv_id, *message))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in out], schema)
            out.clear()
        if open_one is not None:
            close()
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in out], schema)

    return run


def _told_twice(conversations: DataFrame) -> DataFrame:
    """All rows by conversation and turn: first without texts, then with them.

    A conversation's edits are thus known before its texts pass by, and no task
    holds more of it than a few bytes a row.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"),
                                text.alias("text")) \
        .select("conv_id", "turn", "role", F.md5(F.col("text").cast("binary")).alias("key"), (last == "").alias("blank"),
                (~last.isin(".", "!", "?")).alias("truncated"), "text")
    twice = rows.withColumn("told", F.explode(F.array(F.lit(False), F.lit(True))))
    return twice.select("conv_id", "told", "turn", "role", "key", "blank", "truncated", F.when(F.col("told"), F.col("text"))
                        .alias("text")) \
        .repartition("conv_id").sortWithinPartitions("conv_id", "told", F.asc_nulls_first("turn"), "role", "key")


def repaired_messages(conversations: DataFrame) -> DataFrame:
    """The messages of all repaired conversations.

    Takes what ``repair_reports`` takes. Returns ``conv_id``, ``place`` (from
    0), ``role``, ``text`` and ``edit``: K for a kept message, R for one with a
    new role, I for an inserted one.
    """
    return _told_twice(conversations).mapInArrow(_repair(reports=False), MESSAGES)


def repair_reports(conversations: DataFrame) -> DataFrame:
    """What is wrong in each conversation and how it is repaired.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. Rows are taken by turn, those without one first and
    those of the same turn by role and a hash of their text. A NULL role or text
    counts as one space; rows without ``conv_id`` form a conversation of their
    own. A row is blank, or else duplicate if its role and text stood earlier,
    or else truncated if its text does not end with a full stop, exclamation
    mark or question mark. Blank and duplicate rows must be deleted.

    Returns one row per conversation: ``conv_id``, ``gaps`` (turns missing
    between the first and the last), the number of ``blank``, ``duplicate`` and
    ``truncated`` rows, ``illegal`` (neighbours whose roles may not follow each
    other), ``cost`` and ``audit`` of the cheapest repair (the first letters of
    keep, rerole, delete and insert), and ``repaired_sha256``, of the repaired
    ``role:text`` joined by newlines. An empty table gives no rows.
    """
    return _told_twice(conversations).mapInArrow(_repair(reports=True), REPORTS)
