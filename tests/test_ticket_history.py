"""Ticket status periods and the daily backlog against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from conftest import data_root

from ordermill.plans import ticket_history
from ordermill.sources import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_and_backlog(spark, folder):
    data = os.path.join(data_root(), folder)
    of = defaultdict(set)
    for r in read_table(spark, data, "tickets").collect():
        if r.ticket_id:
            of[r.ticket_id].add((r.ingested_at, None if r.status is None else r.status.strip().upper()))
    expected = set()
    for ticket, states in of.items():
        ordered = sorted(states, key=lambda s: (s[0], s[1] is not None, s[1] or ""))
        starts = [next(g) for _, g in groupby(ordered, key=lambda s: s[1])]
        for k, (since, status) in enumerate(starts):
            expected.add((ticket, k + 1, status, since, starts[k + 1][0] if k + 1 < len(starts) else None))
    found = [tuple(r) for r in ticket_history.ticket_status_history(spark, data).collect()]
    assert len(found) == len(expected) and set(found) == expected

    days = [since.date() for *_, since, _ in expected]
    counts = Counter()
    for _, _, status, since, until in expected:
        day, end = since.date(), until.date() if until else max(days) + dt.timedelta(1)
        while day < end:
            counts[day, status] += 1
            day += dt.timedelta(1)
    backlog = ticket_history.ticket_status_backlog(spark, data).collect()
    assert {(r.day, r.status): r.tickets for r in backlog} == counts and len(backlog) == len(counts)
