"""Predicting who stops calling, on made-up calls."""

import datetime as dt
import random

from weft.plans.churn import CUTOFF, churn_chances
from weft.storage import Scratch


def made_up_calls():
    """Regular callers go on for good; occasional ones often stop."""
    rng = random.Random(3)
    calls = []
    for caller in range(300):
        regular = caller % 2
        for day in range(-40, 15):
            if rng.random() < (0.9 if regular else 0.04):
                calls.append((caller, CUTOFF + dt.timedelta(days=day, minutes=rng.randrange(1440))))
    return calls


def scores(spark, calls):
    found = churn_chances(spark.createDataFrame(calls, "caller long, started_at timestamp"), Scratch(spark, "t")).collect()
    return {r.caller: r for r in found}


def test_chances_tell_who_falls_silent(spark):
    calls = made_up_calls()
    found = scores(spark, calls)
    recent = [c for c, at in calls if CUTOFF - dt.timedelta(days=20) <= at < CUTOFF]
    later = {c for c, at in calls if at >= CUTOFF}
    assert {c: (r.calls, r.went_silent) for c, r in found.items()} == {c: (recent.count(c), c not in later) for c in set(recent)}
    chance = lambda silent: [r.probability for r in found.values() if r.went_silent == silent]
    assert sum(chance(True)) / len(chance(True)) > 0.3 + sum(chance(False)) / len(chance(False))


def test_later_calls_change_no_chance(spark):
    calls = made_up_calls()
    before, after = scores(spark, calls), scores(spark, [c for c in calls if c[1] < CUTOFF])
    assert all(abs(r.probability - after[c].probability) < 1e-9 for c, r in before.items())
    assert all(r.went_silent for r in after.values())


def test_the_cutoff_belongs_to_what_follows(spark):
    span = dt.timedelta(days=20)
    calls = [(1, CUTOFF), (2, CUTOFF - span), (2, CUTOFF), (3, CUTOFF - span - dt.timedelta(microseconds=1)), (4, CUTOFF - dt.timedelta(microseconds=1))]
    assert {c: r.went_silent for c, r in scores(spark, calls).items()} == {2: False, 4: True}


def test_without_earlier_calls_nothing_is_known(spark):
    assert {r.probability for r in scores(spark, [(1, CUTOFF - dt.timedelta(days=1))]).values()} == {0.5}
    assert scores(spark, []) == {}
