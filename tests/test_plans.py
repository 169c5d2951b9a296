"""Plan shape: one JSON parse per decoder, pruned scans, no Python in batch
queries, one shuffle per aggregate."""

from __future__ import annotations

import re

import pytest

from adtally.plans import ads, landing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


BATCH_QUERIES = [
    ads.ad_metrics, ads.ad_events, ads.ad_rejects, ads.creative_daily_deltas,
    ads.sliding_ad_metrics, ads.user_sessions, ads.creative_funnel, ads.campaign_metrics,
    ads.redelivered_envelopes, ads.ad_metrics_dedup, ads.creative_daily_upsert,
    landing.json_field_counts, landing.word_counts, landing.nested_campaign_counts,
    landing.relanded_files, landing.uncommitted_files,
]


@pytest.mark.parametrize("fn", BATCH_QUERIES, ids=lambda f: f.__name__)
def test_no_python_in_batch_plans(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_envelope_body_parsed_once_and_not_in_filters(spark, sf001):
    plan = _optimized(ads.ad_metrics(spark, sf001))
    generates = [ln for ln in plan.splitlines() if "Generate" in ln]
    assert sum("from_json" in ln for ln in generates) == 1
    for line in plan.splitlines():
        if line.strip().startswith(("Filter", "+- Filter", ":- Filter")):
            assert "from_json" not in line


def test_flagship_has_one_shuffle_and_pruned_scan(spark, sf001):
    # Checked before execution: an executed adaptive plan prints both its initial
    # and final forms.
    plan = _plan(ads.ad_metrics(spark, sf001))
    assert len(re.findall(r"Exchange", plan)) == 1
    assert "ReadSchema: struct<headers:map<string,string>,body:binary>" in plan


def test_sliding_windows_are_not_grouped_one_by_one(spark, sf001):
    # A row for each window may only be made above the last shuffle, sort and aggregate.
    plan = _plan(ads.sliding_ad_metrics(spark, sf001)).splitlines()
    heavy = [i for i, ln in enumerate(plan) if re.search(r"Exchange|Sort |Window |HashAggregate", ln)]
    assert any("explode(sequence(" in ln for ln in plan[:heavy[0]])
    assert not any("Expand" in ln or "sequence(" in ln for ln in plan[heavy[0]:])


def test_record_lines_parsed_once(spark, sf001):
    plan = _optimized(landing.json_field_counts(spark, sf001))
    generates = [ln for ln in plan.splitlines() if "Generate" in ln]
    assert sum("from_json(StructField(age" in ln for ln in generates) == 1
