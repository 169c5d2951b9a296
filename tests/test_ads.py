"""Envelope decoding, routing, measures and per-creative metrics."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import brute
import pytest
from conftest import envelopes_df

from adtally.operators import ads
from adtally.sources.tables import read_table

T0 = dt.datetime(2024, 1, 1, 0, 0, 1, tzinfo=dt.timezone.utc)

# Made-up envelopes covering each event type and the unusual shapes.
VALID = [
    ("IMPRESSION", b'{"params":{"ccrid":"c1","campaign_id":"7","uuid":"u1"}}'),
    ("IMPRESSION", b'{"params":{"ccrid":"c1","campaign_id":"7","uuid":"u1"}}'),
    ("CLICK", b'{"params":{"ccrid":"c1","price":"oops"}}'),
    ("BID", b'{"ccrid":"c1","price":"9.99"}'),
    ("WIN", b'{"params":{"ccrid":"c1","price":"0.25","payout":"50"}}'),
    ("WIN", b'{"params":{"ccrid":"c1","price":0.5}}'),
    ("CONVERSION", b'{"params":{"ccrid":"c1","payout":"3.5","price":"50"}}'),
    ("CONVERSION", b'{"params":{"ccrid":42,"payout":"-1"}}'),
    ("CLICK", b'{"params":{}}'),
    ("BID", b'{"params":{"ccrid":"c1"}}'),
    ("CLICK", b'{"params":{"ccrid":""}}'),
]

# Made-up bad or unusual envelopes and the reason each must get (None: accepted).
UNUSUAL = [
    ("click", b'{"params":{"ccrid":"c1"}}', "bad_type"),
    (None, b'{"params":{"ccrid":"c1"}}', "bad_type"),
    ("CLICK", b'{"params":', "bad_json"),
    ("CLICK", b"", "bad_json"),
    ("CLICK", b"\xc3\x28", "bad_json"),
    ("CLICK", b'{"ccrid":"c1"}', "missing_params"),
    ("CLICK", b'{"params":"c1"}', "missing_params"),
    ("CLICK", b'{"params":{"ccrid":"a"},"params":5}', "missing_params"),
    ("WIN", b'{"params":{"ccrid":"c1"}}', "bad_amount"),
    ("WIN", b'{"params":{"ccrid":"c1","price":""}}', "bad_amount"),
    ("CONVERSION", b'{"params":{"ccrid":"c1","payout":"abc"}}', "bad_amount"),
    ("WIN", b'{"params":{"ccrid":"c1","price":"NaN"}}', "bad_amount"),
    ("WIN", b'{"params":{"ccrid":"c1","price":"Infinity"}}', "bad_amount"),
    ("WIN", b'{"params":{"ccrid":"c1","price":"1e30"}}', "bad_amount"),
    ("WIN", b'{"params":{"ccrid":"c1","price":"1:2"}}', "bad_amount"),
    ("WIN", b'{"params":{"ccrid":"c1","price":"1.5d"}}', None),
    ("CLICK", b'{"params":{"ccrid":"a:b"}}', None),
    ("IMPRESSION", b'{"params":{"ccrid":"a:CLICK"}}', None),
    ("BID", b"{'ccrid':'sq'} trailing", None),
    ("BID", b'  {"ccrid":"x","ccrid":"y"}', None),
]


def _rows(items):
    out = []
    for i, item in enumerate(items):
        t, body = item[0], item[1]
        headers = {"host": "h1"} if t is None else {"type": t, "host": "h1"}
        out.append((i + 1, T0, headers, body))
    return out


def test_valid_events_metrics(spark):
    env = envelopes_df(spark, _rows(VALID))
    got = {r.ccrid: r.asDict() for r in ads.ad_metrics(env).collect()}
    assert set(got) == {"c1", "42", None, ""}
    c1 = got["c1"]
    assert (c1["click"], c1["impression"], c1["win"], c1["bid"], c1["conversion"]) == (1, 2, 2, 1, 1)
    assert c1["cost"] == 0.75 and c1["revenue"] == 3.5
    assert got["42"]["conversion"] == 1 and got["42"]["revenue"] == -1.0
    assert got[None]["click"] == 1 and got[None]["bid"] == 1
    assert got[""]["click"] == 1


def test_reject_reasons(spark):
    env = envelopes_df(spark, _rows(UNUSUAL))
    got = {r.delivery_id: r for r in ads.ad_events(env).collect()}
    for i, (_, _, reason) in enumerate(UNUSUAL):
        assert got[i + 1].reject_reason == reason, UNUSUAL[i]
    assert got[16].amount == 1.5
    assert got[17].ccrid == "a:b" and got[18].ccrid == "a:CLICK"
    assert got[19].ccrid == "sq" and got[20].ccrid == "y"
    for r in got.values():
        if r.reject_reason is not None:
            assert r.ccrid is None and r.amount is None


def test_rejects_plus_measures_is_input(spark):
    env = envelopes_df(spark, _rows(VALID + [u[:2] for u in UNUSUAL]))
    measured = {r.delivery_id for r in ads.ad_measures(env).collect()}
    rejected = {r.delivery_id for r in ads.ad_rejects(env).collect()}
    assert not measured & rejected
    assert measured | rejected == set(range(1, len(VALID) + len(UNUSUAL) + 1))


def test_strict_mode_fails(spark):
    import pytest
    env = envelopes_df(spark, _rows(UNUSUAL[:1]))
    with pytest.raises(Exception, match="rejected envelope"):
        ads.fail_on_reject(ads.decode_envelopes(env)).collect()


def test_report_line(spark):
    env = envelopes_df(spark, _rows(VALID))
    lines = {r.ccrid: r.line for r in ads.ad_report_lines(env).collect()}
    assert lines["c1"] == ("c1 - CloudObject{click=1, impression=2, win=2, bid=1, "
                           "conversion=1, cost=0.75, revenue=3.5}")
    assert lines[None].startswith("null - CloudObject{click=1,")


def test_java_double_text(spark):
    from pyspark.sql import functions as F
    from adtally.functions.javafmt import java_double_text
    values = [0.0, 3.5, 1e7, 1e-4, 0.001, 12345678.9, 102881.13, 9999999.0, 0.1 + 0.2, -2.5e-7]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(java_double_text(F.col("x"))).collect()]
    assert got == [brute.java_double(v) for v in values]


def _compare_with_brute(spark, folder):
    env = read_table(spark, folder, "ad_envelopes")
    raw = {r.delivery_id: (dict(r.headers), bytes(r.body)) for r in env.collect()}
    got = {r.delivery_id: r for r in ads.decode_envelopes(env, "delivery_id").collect()}
    assert set(raw) == set(got)
    for key, (headers, body) in raw.items():
        t, ccrid, campaign, uuid, amount, reason = brute.decode_envelope(headers, body)
        g = got[key]
        assert g.reject_reason == reason, (headers, body)
        if reason is None:
            assert (g.type, g.ccrid, g.campaign_id, g.uuid) == (t, ccrid, campaign, uuid)
            assert g.amount == amount


def test_decoder_matches_brute_force_whole_table(spark, sf001):
    _compare_with_brute(spark, sf001)


def test_decoder_matches_brute_force_odd_rows(spark, odd):
    _compare_with_brute(spark, odd)


def test_metrics_laws(spark, sf001):
    env = read_table(spark, sf001, "ad_envelopes")
    metrics = ads.ad_metrics(env).collect()
    accepted = ads.ad_measures(env).count()
    assert sum(r.click + r.impression + r.win + r.bid + r.conversion for r in metrics) == accepted
    # Summing per-envelope measures by creative gives the metrics (exactly).
    from pyspark.sql import functions as F
    m = ads.ad_measures(env).groupBy("ccrid").agg(
        *[F.sum(c).alias(c) for c in ("click", "impression", "win", "bid", "conversion")],
        F.sum(F.col("cost").cast("decimal(38,9)")).cast("double").alias("cost"))
    by = {r.ccrid: r for r in m.collect()}
    for r in metrics:
        assert by[r.ccrid].click == r.click and by[r.ccrid].cost == r.cost


def test_metrics_independent_of_partitioning(spark, sf001):
    env = read_table(spark, sf001, "ad_envelopes")
    a = sorted(map(tuple, ads.ad_metrics(env).collect()), key=repr)
    b = sorted(map(tuple, ads.ad_metrics(env.repartition(13)).collect()), key=repr)
    assert a == b


def test_amount_is_exact_nine_decimals(spark):
    rows = _rows([("WIN", b'{"params":{"ccrid":"c","price":"0.1234567895"}}'),
                  ("WIN", b'{"params":{"ccrid":"c","price":" 2.5D "}}'),
                  ("CONVERSION", b'{"params":{"ccrid":"c","payout":"1e-12"}}')])
    got = {r.delivery_id: r.amount for r in ads.decode_envelopes(envelopes_df(spark, rows)).collect()}
    assert got == {1: Decimal("0.123456790"), 2: Decimal("2.500000000"), 3: Decimal("0E-9")}


@pytest.mark.parametrize("millis", ["-9223372036854775808", "-9223372036854775", "9223372036854775807"])
def test_extreme_event_times_are_no_event_times(spark, millis):
    from adtally.operators import monitor
    # A made-up envelope with a corrupted time header.
    row = (1, dt.datetime(2024, 1, 5), {"type": "BID", "timestamp": millis}, b'{"ccrid":"c"}')
    fields = ads.envelope_fields(envelopes_df(spark, [row]))
    assert fields.first().event_ts is None
    assert monitor.late_envelopes(fields, 3600).count() == 0


@pytest.mark.parametrize("kind,body,expected", [
    ("BID", '{"ccrid":"1.5","params":{"ccrid":1.50}}', ("1.5", None)),
    ("BID", '{"ccrid":-0}', ("-0", None)),
    ("BID", '{"ccrid":1e2} {"ccrid":3}', ("1e2", None)),
    ("CLICK", '{"params":"x","params":{"ccrid":"a"}}', ("a", None)),
    ("CLICK", '{"params":{"ccrid":"a"},"params":"x"}', (None, "missing_params")),
    ("CLICK", '{"params":"{\\"ccrid\\":1}"}', (None, "missing_params")),
    ("WIN", '{"params":[],"params":{"ccrid":2.0,"price":0.10}}', ("2.0", None)),
])
def test_ids_keep_what_was_written(spark, kind, body, expected):
    import datetime as dt
    from adtally.operators.ads import ad_events
    arrival = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    row = ad_events(envelopes_df(spark, [(1, arrival, {"type": kind}, bytearray(body.encode()))])).first()
    assert (row.ccrid, row.reject_reason) == expected
