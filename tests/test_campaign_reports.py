"""Campaign overlap, the spend rollup and retention against plain counting."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from adtally.operators import ads, overlap, rollups
from adtally.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def decoded(spark, request):
    from conftest import data_dir
    table = read_table(spark, data_dir(request.param), "ad_envelopes").withColumn("host", F.try_element_at("headers", F.lit("host")))
    rows = ads.decode_envelopes(table, "arrival_ts", "host").persist()
    events = [(r, (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r.at)).date())
              for r in ads.accepted(rows).withColumn("at", F.unix_micros("arrival_ts")).collect()]
    yield rows, events
    rows.unpersist()


@pytest.mark.parametrize("first,last", [(None, None), ("2024-01-05", "2024-01-09")])
def test_overlap_is_close_to_exact_sets(decoded, first, last):
    rows, events = decoded
    reached = defaultdict(set)
    for r, day in events:
        if r.uuid is not None and r.campaign_id is not None and (first or "") <= str(day) <= (last or "9"):
            reached[r.campaign_id].add(r.uuid)
    bounds = [None if day is None else F.lit(day).cast("date") for day in (first, last)]
    found = {(r.campaign_a, r.campaign_b): r for r in overlap.campaign_overlap(overlap.daily_audiences(rows), *bounds).collect()}
    assert set(found) == set(combinations(sorted(reached), 2))
    for (a, b), row in found.items():
        assert abs(row.users_a - len(reached[a])) <= 0.05 * len(reached[a])
        assert abs(row.users_b - len(reached[b])) <= 0.05 * len(reached[b])
        assert abs(row.shared_users - len(reached[a] & reached[b])) <= 0.05 * len(reached[a] | reached[b])


def test_spend_levels(decoded):
    rows, events = decoded
    expected = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    for r, day in events:
        for key in (("total", None, None, None, None), ("host", r.host, None, None, None), ("campaign", None, r.campaign_id, None, None),
                    ("creative", None, r.campaign_id, r.ccrid, None), ("day", None, r.campaign_id, r.ccrid, day)):
            sums = expected[key]
            sums[0] += r.type == "WIN"
            sums[1] += r.type == "CONVERSION"
            sums[2] += r.amount if r.type == "WIN" else 0
            sums[3] += r.amount if r.type == "CONVERSION" else 0
    found = [tuple(r) for r in rollups.spend_rollup(rows).collect()]
    assert sorted(found, key=str) == sorted(((*key, w, c, float(cost), float(revenue), float(revenue - cost))
                                             for key, (w, c, cost, revenue) in expected.items()), key=str)
    assert rollups.spend_rollup(rows.limit(0)).count() == 0
