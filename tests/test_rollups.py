"""Roll-ups, audience measures, redelivery and totals, checked against laws and
brute-force versions over the whole sf0.01 envelope table."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import brute
import pytest
from pyspark.sql import functions as F

from adtally.operators import ads, monitor, redelivery, rollups
from adtally.schemas import COUNTERS
from adtally.sources.tables import read_table

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def env(spark, sf001):
    return read_table(spark, sf001, "ad_envelopes")


@pytest.fixture(scope="module")
def rows(env):
    """Brute-force decode of every envelope: list of dicts."""
    out = []
    for r in env.collect():
        headers = dict(r.headers)
        t, ccrid, camp, uuid, amount, reason = brute.decode_envelope(headers, bytes(r.body))
        out.append(dict(delivery_id=r.delivery_id, arrival=r.arrival_ts.astimezone(UTC),
                        headers=headers, body=bytes(r.body), type=t, ccrid=ccrid,
                        campaign_id=camp, uuid=uuid, amount=amount, reason=reason))
    return out


@pytest.fixture(scope="module")
def decoded(env):
    return ads.decode_envelopes(env, "delivery_id", "arrival_ts")


def _accepted(rows):
    return [r for r in rows if r["reason"] is None]


def test_intervals_sum_to_metrics(spark, decoded, env):
    whole = {r.ccrid: r for r in ads.ad_metrics(env).collect()}
    for seconds in (5, 3600):
        sums = defaultdict(lambda: [0] * 5 + [Decimal(0)] * 2)
        for r in rollups.interval_metrics(decoded, seconds, exact=True).collect():
            s = sums[r.ccrid]
            for i, c in enumerate(("click", "impression", "win", "bid", "conversion")):
                s[i] += r[c]
            s[5] += r.cost
            s[6] += r.revenue
        for k, s in sums.items():
            assert s[:5] == [whole[k].click, whole[k].impression, whole[k].win, whole[k].bid,
                             whole[k].conversion]
            assert float(s[5]) == whole[k].cost and float(s[6]) == whole[k].revenue


def test_interval_alignment(spark, decoded, rows):
    got = {(r.interval_start.astimezone(UTC), r.ccrid): r.click + r.impression + r.win + r.bid
           + r.conversion for r in rollups.interval_metrics(decoded, 5).collect()}
    exp = defaultdict(int)
    for r in _accepted(rows):
        epoch = int(r["arrival"].timestamp() * 1_000_000)
        start = dt.datetime.fromtimestamp((epoch // 5_000_000) * 5, UTC)
        exp[(start, r["ccrid"])] += 1
    assert got == dict(exp)


def test_sliding_windows_brute(spark, decoded, rows):
    got = {(r.window_start.astimezone(UTC), r.ccrid): r.win for r in
           rollups.sliding_metrics(decoded, 60, 5).collect()}
    exp = defaultdict(int)
    for r in _accepted(rows):
        epoch = r["arrival"].timestamp()
        last = math.floor(epoch / 5) * 5
        for k in range(12):
            start = last - 5 * k
            exp[(dt.datetime.fromtimestamp(start, UTC), r["ccrid"])] += r["type"] == "WIN"
    assert got == dict(exp)


@pytest.mark.parametrize("length, slide", [(60, 5), (5, 5), (12, 5)])
def test_sliding_windows_add_up_every_measure(spark, length, slide):
    held, span = -(-length // slide), -(-length // slide) * rollups.SPAN_LENGTHS * slide
    # Around the start of a span, before 1970, in the far future, and close enough to share windows.
    seconds = [0, 1, 4, 5, 54, 59, 60, 119, 300, span - 1, span, span + 7, -1, -span, -span - 1, 250_000_000_000]
    events = [(at, ccrid, kind, Decimal(f"{k}.000000001")) for k, at in enumerate(seconds)
              for ccrid in ("a", None) for kind in (("WIN", "CONVERSION", "CLICK", "BID", "IMPRESSION")[k % 5], "WIN")]
    rows = spark.createDataFrame(events, "at BIGINT, ccrid STRING, type STRING, amount DECIMAL(28,9)") \
        .select(F.timestamp_seconds("at").alias("arrival_ts"), "ccrid", "type", "amount",
                F.lit(None).cast("string").alias("reject_reason"))
    exp = defaultdict(lambda: [0, 0, 0, 0, 0, Decimal(0), Decimal(0)])
    for at, ccrid, kind, amount in events:
        for k in range(held):
            sums = exp[(at // slide - k) * slide, ccrid]
            sums[["CLICK", "IMPRESSION", "WIN", "BID", "CONVERSION"].index(kind)] += 1
            if kind in ("WIN", "CONVERSION"):
                sums[5 if kind == "WIN" else 6] += amount
    got = rollups.sliding_metrics(rows, length, slide).withColumn("window_start", F.unix_seconds("window_start")).collect()
    assert len(got) == len(exp)
    assert {tuple(r[:2]): list(r[2:]) for r in got} == {k: [*v[:5], *map(float, v[5:])] for k, v in exp.items()}


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(rk - target) <= tol for rk in ranks)


def test_redelivered_brute(spark, env, rows):
    got = sorted(tuple(r) for r in redelivery.redelivered_envelopes(env).collect())
    groups = defaultdict(list)
    for r in rows:
        groups[(tuple(sorted(r["headers"].items())), r["body"])].append(r)
    exp = sorted((min(x["delivery_id"] for x in g), len(g),
                  min(x["arrival"] for x in g), max(x["arrival"] for x in g))
                 for g in groups.values() if len(g) > 1)
    assert [(a, b, c.astimezone(UTC), d.astimezone(UTC)) for a, b, c, d in got] == exp


def test_dedup_metrics_counts_each_once(spark, env, rows):
    seen = set()
    n = 0
    for r in sorted(rows, key=lambda r: (r["arrival"], r["delivery_id"])):
        key = (tuple(sorted(r["headers"].items())), r["body"])
        if key in seen:
            continue
        seen.add(key)
        n += brute.decode_envelope(r["headers"], r["body"])[-1] is None
    counted = redelivery.metrics_without_copies(env).agg(F.sum(sum(map(F.col, COUNTERS), F.lit(0)))).first()[0]
    assert counted == n


def test_running_totals_end_at_metrics(spark, decoded, env):
    intervals = rollups.interval_metrics(decoded, 5)
    run = rollups.running_totals(intervals)
    last = run.groupBy("ccrid").agg(F.max_by(F.struct(*run.columns[2:]), "interval_start").alias("m"))
    got = {r.ccrid: r.m for r in last.collect()}
    for m in ads.ad_metrics(env).collect():
        assert got[m.ccrid].click == m.click and got[m.ccrid].cost == pytest.approx(m.cost)
    assert run.count() == intervals.count()


def test_batch_audit_law(spark, decoded):
    for r in monitor.batch_audit(decoded, 5).collect():
        assert r.accepted + r.bad_type + r.bad_json + r.missing_params + r.bad_amount == r.envelopes


def test_top_by_day(spark, decoded):
    deltas = rollups.daily_deltas(decoded)
    top = rollups.top_by_day(deltas, "revenue", 10).collect()
    per_day = defaultdict(list)
    for r in deltas.where(F.col("ccrid").isNotNull()).collect():
        per_day[r.day].append((-r.revenue, r.ccrid))
    exp = {(d, i + 1, c) for d, v in per_day.items() for i, (_, c) in enumerate(sorted(v)[:10])}
    assert {(r.day, r.rank, r.ccrid) for r in top} == exp


def test_collector_reject_reasons_brute(spark, env, rows):
    from adtally.functions.envelope import header
    dec = ads.decode_envelopes(env.select("*", header("headers", "host").alias("host")),
                               "delivery_id", "host")
    got = {(r.host, r.reject_reason): r.n for r in monitor.collector_reject_reasons(dec).collect()}
    exp = defaultdict(int)
    for r in rows:
        exp[(r["headers"].get("host"), r["reason"])] += 1
    assert got == dict(exp)


def _sums(rows, key):
    out = defaultdict(lambda: [0, 0, 0, 0, 0, Decimal(0), Decimal(0)])
    idx = {"CLICK": 0, "IMPRESSION": 1, "WIN": 2, "BID": 3, "CONVERSION": 4}
    for r in _accepted(rows):
        s = out[key(r)]
        s[idx[r["type"]]] += 1
        if r["type"] == "WIN":
            s[5] += r["amount"]
        if r["type"] == "CONVERSION":
            s[6] += r["amount"]
    return {k: tuple(v[:5]) + (float(v[5]), float(v[6])) for k, v in out.items()}


def _measures(r):
    return (r.click, r.impression, r.win, r.bid, r.conversion, r.cost, r.revenue)


def test_campaign_metrics_brute(spark, decoded, rows):
    got = {r.campaign_id: _measures(r) for r in rollups.campaign_metrics(decoded).collect()}
    assert got == _sums(rows, lambda r: r["campaign_id"])


def test_campaign_daily_spend_brute(spark, decoded, rows):
    got = {(r.campaign_id, r.day): (r.win, r.conversion, r.cost, r.revenue, r.margin)
           for r in rollups.campaign_daily_spend(decoded).collect()}
    exp = _sums(rows, lambda r: (r["campaign_id"], r["arrival"].date()))
    assert got == {k: (v[2], v[4], v[5], v[6], float(Decimal(str(v[6])) - Decimal(str(v[5]))))
                   for k, v in exp.items()}


def test_event_time_hourly_brute(spark, env, rows):
    from adtally.functions.envelope import epoch_millis_ts, header
    dec = ads.decode_envelopes(env.select("*", epoch_millis_ts(header("headers", "timestamp"))
                                          .alias("event_ts")), "event_ts")
    got = {(r.event_hour.astimezone(UTC), r.ccrid): _measures(r)
           for r in rollups.event_time_hourly(dec).collect()}

    def hour(r):
        ms = r["headers"].get("timestamp")
        if ms is None or not ms.lstrip("+-").isdigit():
            return None
        t = dt.datetime.fromtimestamp(int(ms) // 1000, UTC)
        return t.replace(minute=0, second=0)
    timed = [r for r in rows if hour(r) is not None]
    assert got == _sums(timed, lambda r: (hour(r), r["ccrid"]))


def test_creative_rates(spark, env):
    metrics = {r.ccrid: r for r in ads.ad_metrics(env).collect()}
    for r in rollups.creative_rates(ads.ad_metrics(env)).collect():
        m = metrics[r.ccrid]
        assert r.ctr == (m.click / m.impression if m.impression else None)
        assert r.win_rate == (m.win / m.bid if m.bid else None)
        assert r.conversion_rate == (m.conversion / m.click if m.click else None)
        assert r.margin == pytest.approx(m.revenue - m.cost)


def test_collector_and_validation_counts(spark, env, rows):
    from adtally.functions.envelope import header
    dec = ads.decode_envelopes(env.select("*", header("headers", "host").alias("host")),
                               "delivery_id", "arrival_ts", "host")
    got = {(r.host, r.hour_start.astimezone(UTC)): (r.envelopes, r.rejected)
           for r in monitor.collector_hourly_counts(dec).collect()}
    exp = defaultdict(lambda: [0, 0])
    for r in rows:
        k = (r["headers"].get("host"), r["arrival"].replace(minute=0, second=0, microsecond=0))
        exp[k][0] += 1
        exp[k][1] += r["reason"] is not None
    assert got == {k: tuple(v) for k, v in exp.items()}
    summary = {(r.day, r.reject_reason): r.n for r in monitor.validation_summary(dec).collect()}
    exp2 = defaultdict(int)
    for r in rows:
        exp2[(r["arrival"].date(), r["reason"])] += 1
    assert summary == dict(exp2)


def test_lag_quantile_ranks(spark, env, rows):
    from adtally.functions.envelope import epoch_millis_ts, header
    dec = ads.decode_envelopes(env.select("*", epoch_millis_ts(header("headers", "timestamp"))
                                          .alias("event_ts")), "arrival_ts", "event_ts")
    got = {r.type: r for r in monitor.lag_quantiles(dec).collect()}
    lags = defaultdict(list)
    for r in _accepted(rows):
        ms = r["headers"].get("timestamp")
        if ms is not None and ms.lstrip("+-").isdigit():
            event = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=int(ms))
            lags[r["type"]].append((r["arrival"] - event).total_seconds())
    assert set(got) == set(lags)
    for t, vals in lags.items():
        assert got[t].n == len(vals)
        for q, col in ((0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")):
            assert _rank_ok([round(v, 6) for v in vals], round(got[t][col], 6), q), (t, col)


def test_type_counts_match_metrics(spark, env):
    counts = defaultdict(dict)
    for r in ads.ad_type_counts(env).collect():
        counts[r.ccrid][r.type] = r.n
    for m in ads.ad_metrics(env).collect():
        c = counts[m.ccrid]
        assert (c.get("CLICK", 0), c.get("IMPRESSION", 0), c.get("WIN", 0), c.get("BID", 0),
                c.get("CONVERSION", 0)) == (m.click, m.impression, m.win, m.bid, m.conversion)


def test_buckets_ignore_session_time_zone(spark, decoded):
    utc = {tuple(r) for r in rollups.daily_deltas(decoded).collect()}
    hourly_utc = {tuple(r) for r in monitor.validation_summary(decoded).collect()}
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = {tuple(r) for r in rollups.daily_deltas(decoded).collect()}
        hourly = {tuple(r) for r in monitor.validation_summary(decoded).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert shifted == utc and hourly == hourly_utc


def test_anomalies_flag_a_peak_and_a_stop(spark):
    from adtally.operators.anomalies import creative_anomalies
    # Made-up traffic: "a" has 20 clicks an hour, 200 in hour 20, and none after hour 40; "b" goes on.
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(start + dt.timedelta(hours=h, seconds=k), c, "CLICK", Decimal(0), None)
            for c, end in (("a", 41), ("b", 60)) for h in range(end) for k in range(200 if (c, h) == ("a", 20) else 20)]
    decoded = spark.createDataFrame(rows, "arrival_ts timestamp, ccrid string, type string, amount decimal(28,9), reject_reason string")
    found = {(r.ccrid, int((r.hour_start.astimezone(UTC) - start).total_seconds() // 3600), r.metric): r.value
             for r in creative_anomalies(decoded, 12, 3.0).collect()}
    assert found[("a", 20, "clicks")] == 200
    assert found[("a", 41, "clicks")] == 0
    assert not any(key[0] == "b" for key in found)


def test_audit_counts_each_reason(spark, env, rows, decoded):
    audit = monitor.batch_audit(decoded, 5)
    total = audit.agg(*(F.sum(c).alias(c) for c in audit.columns[1:])).first()
    reasons = defaultdict(int)
    for r in rows:
        reasons[r["reason"]] += 1
    for reason in ("bad_type", "bad_json", "missing_params", "bad_amount"):
        assert total[reason] == reasons[reason]
