"""Journey credit, frequent creative sets and rate intervals against brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from adtally.functions.envelope import epoch_millis_ts, header
from adtally.operators import ads, creative_sets, intervals, journeys, redelivery
from adtally.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def decoded(spark, request):
    from conftest import data_dir
    table = redelivery.fingerprint(read_table(spark, data_dir(request.param), "ad_envelopes")) \
        .withColumn("event_ts", epoch_millis_ts(header("headers", "timestamp")))
    rows = ads.decode_envelopes(table, "fp1", "fp2", "delivery_id", "event_ts").persist()
    yield rows, ads.accepted(rows).collect()
    rows.unpersist()


def single_events(events):
    """One event for all copies of an envelope, under their smallest id."""
    first = {}
    for e in sorted(events, key=lambda e: e.delivery_id):
        first.setdefault((e.fp1, e.fp2), e)
    return list(first.values())


def converted_share(steps, states, removed=None):
    """Probability of getting from the start to a conversion, by solving the dense system."""
    index = {s: i for i, s in enumerate(states)}
    matrix, target = np.eye(len(states)), np.zeros(len(states))
    for source in states:
        total = sum(n for (s, _), n in steps.items() if s == source)
        for (s, t), n in steps.items():
            if s == source and source != removed:
                if t == "converted":
                    target[index[source]] += n / total
                elif t != "lost":
                    matrix[index[source], index[t]] -= n / total
    return np.linalg.solve(matrix, target)[index["start"]]


def test_journey_credit_equals_dense_solution(decoded):
    rows, events = decoded
    users = defaultdict(list)
    for e in single_events(events):
        if e.uuid is not None and e.event_ts is not None:
            users[e.uuid].append(e)
    steps, journeys_converted = Counter(), 0
    for own in users.values():
        at = "start"
        for e in sorted(own, key=lambda e: (e.event_ts, e.delivery_id)):
            if e.type == "CONVERSION":
                if at != "start":
                    steps[at, "converted"] += 1
                    journeys_converted += 1
                at = "start"
            elif e.type in ("IMPRESSION", "CLICK") and e.campaign_id is not None:
                steps[at, ("campaign", e.campaign_id)] += 1
                at = ("campaign", e.campaign_id)
        if at != "start":
            steps[at, "lost"] += 1
    states = ["start", *sorted({s for s, _ in steps if s != "start"})]
    everyone = converted_share(steps, states)
    effects = {s[1]: 1 - converted_share(steps, states, s) / everyone for s in states[1:]}
    found = {r.campaign_id: r for r in journeys.journey_credit(rows).collect()}
    assert found.keys() == effects.keys()
    for campaign, effect in effects.items():
        assert found[campaign].removal_effect == pytest.approx(effect, abs=1e-9)
        assert found[campaign].credit == pytest.approx(effect / sum(effects.values()) * journeys_converted, abs=1e-7)


def test_journeys_without_conversions_or_events(decoded):
    rows, _ = decoded
    credit = journeys.journey_credit(rows.where("type != 'CONVERSION'")).collect()
    assert credit and all(r.removal_effect == r.credit == 0 for r in credit)
    assert journeys.journey_credit(rows.limit(0)).count() == 0


def test_frequent_sets_equal_full_enumeration(decoded):
    rows, events = decoded
    seen = defaultdict(set)
    for e in events:
        if e.type == "IMPRESSION" and e.ccrid is not None and e.uuid is not None:
            seen[e.uuid].add(e.ccrid)
    share = Fraction(5, 100)
    often = {c for c, n in Counter(c for s in seen.values() for c in s).items() if n >= share * len(seen)}
    expected, size = {}, 1
    while True:
        counts = {s: sum(own.issuperset(s) for own in seen.values()) for s in combinations(sorted(often), size)}
        level = {s: n for s, n in counts.items() if n >= share * len(seen)}
        if not level:
            break
        expected |= level
        size += 1
    found = {tuple(r.creatives): r for r in creative_sets.frequent_creative_sets(rows, 0.05).collect()}
    assert {s: r.users for s, r in found.items()} == expected
    assert all(r.size == len(s) and r.share == r.users / len(seen) for s, r in found.items())
    assert creative_sets.frequent_creative_sets(rows.limit(0)).count() == 0


def poisson(mean, most):
    return np.array([math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else float(k == 0) for k in range(most)])


def test_rate_intervals_fit_the_exact_distribution(spark):
    counters = [("few", 1, 3, 0, 2, 1), ("none", 0, 40, 0, 0, 0), ("more", 30, 90, 12, 80, 2), (None, 5, 5, 3, 3, 5)]
    metrics = spark.createDataFrame(counters, "ccrid STRING, click BIGINT, impression BIGINT, win BIGINT, bid BIGINT, conversion BIGINT")
    found = {(r.ccrid, r.rate): r for r in intervals.rate_intervals(metrics).collect()}
    names = metrics.columns
    expected = {(row[0], rate): (row[names.index(a)], row[names.index(b)]) for row in counters
                for rate, (a, b) in intervals.RATES.items() if row[names.index(b)]}
    assert found.keys() == expected.keys()
    for key, (above, below) in expected.items():
        row = found[key]
        assert row.value == above / below
        if not above:
            assert row.low == row.high == 0
        chance = np.outer(poisson(above, 250), poisson(below, 250)[1:])
        chance /= chance.sum()
        rate = np.arange(250)[:, None] / np.arange(1, 250)[None, :]
        assert chance[rate < row.low].sum() <= 0.06 and chance[rate <= row.low].sum() >= 0.005
        assert chance[rate > row.high].sum() <= 0.06 and chance[rate >= row.high].sum() >= 0.005
    again = intervals.rate_intervals(metrics.repartition(3, "impression")).collect()
    assert {(r.ccrid, r.rate): r for r in again} == found
