"""Concurrency and suspension of warehouses against a second-by-second simulation of made-up executions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from creditshare.operators.occupancy import auto_suspend_what_if, daily_executions, peak_concurrency
from creditshare.sources import SCHEMAS
from tests.worked_example import UTC, history_row

MIDNIGHT = dt.datetime(2024, 1, 2, tzinfo=UTC)
DAY = 86_400


def _history(spark, runs, waits=0):
    rows = []
    for k, (start, end) in enumerate(runs):
        at = lambda s: MIDNIGHT + dt.timedelta(seconds=s)
        rows.append(history_row(f"q{k}", at(start - waits), waits * 1000, at(end), True, 0.0))
    rows += rows[:2]  # delivered twice
    rows.append(history_row("none", MIDNIGHT, 0, MIDNIGHT + dt.timedelta(hours=5), False, 0.0))
    return spark.createDataFrame(rows, SCHEMAS["query_history"])


def _simulate(runs, timeout):
    """Resumes, seconds on and seconds busy of one warehouse, and its peak, first peak and peak seconds per day."""
    first, last = min(a for a, _ in runs), max(b for _, b in runs)
    level = {s: sum(a <= s < b for a, b in runs) for s in range(first, last)}
    on, resumes, running, idle_since = False, 0, 0, None
    for s in range(first, last + timeout + 1):
        busy = level.get(s, 0) > 0
        if busy:
            resumes, on, idle_since = resumes + (not on), True, None
        elif on:
            idle_since = s if idle_since is None else idle_since
            on = s - idle_since < timeout
        running += on
    peaks = {}
    for s, n in level.items():
        peaks.setdefault(s // DAY, {}).setdefault(n, []).append(s)
    tops = {day: (max(of), of[max(of)][0], len(of[max(of)])) for day, of in peaks.items() if max(of)}
    return (resumes, running, sum(n > 0 for n in level.values())), tops


CASES = {
    "starts at the suspension": [(0, 10), (70, 80), (141, 150)],
    "follow each other without a gap": [(0, 100), (100, 200), (100, 150), (150, 300)],
    "across two midnights": [(-50, DAY + 40), (-10, 20), (DAY - 5, DAY + 5)],
    "nested and touching": [(5, 500), (10, 20), (20, 30), (600, 601), (560, 700)],
    "random": [(a, a + random.Random(a).randrange(1, 400)) for a in random.Random(3).sample(range(-3000, 9000), 60)],
}


@pytest.mark.parametrize("case", CASES)
def test_matches_the_simulation(spark, case):
    runs = CASES[case]
    executions = daily_executions(_history(spark, runs, waits=7))
    timeouts = (60, 300, 61)
    found = {r.idle_timeout_s: r for r in auto_suspend_what_if(executions, timeouts).collect()}
    assert set(found) == set(timeouts)
    for timeout, r in found.items():
        (resumes, running, busy), tops = _simulate(runs, timeout)
        assert (r.resumes, r.running_s, r.executing_s, r.idle_s) == (resumes, running, busy, running - busy), timeout
    got = {(r.date - MIDNIGHT.date()).days: (r.peak_queries, r.peak_start, r.peak_s) for r in peak_concurrency(executions).collect()}
    naive = MIDNIGHT.replace(tzinfo=None)
    assert got == {day: (n, naive + dt.timedelta(seconds=at), s) for day, (n, at, s) in tops.items()}


def test_statements_that_never_executed_have_no_rows(spark):
    nothing = daily_executions(_history(spark, [(10, 10), (20, 15)]))
    assert peak_concurrency(nothing).count() == auto_suspend_what_if(nothing).count() == 0
