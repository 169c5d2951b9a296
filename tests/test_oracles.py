"""Queries compared with the DuckDB SQL kept beside them (ads and stream plans)."""

from __future__ import annotations

import pytest
from test_landing import _duck, _norm

from adtally.plans import ads, streams

ORACLES = {
    "stream_batch_counts": (streams.stream_batch_counts, ads.STREAM_BATCH_COUNTS_SQL),
    "hourly_type_counts": (ads.hourly_type_counts, ads.HOURLY_TYPE_COUNTS_SQL),
    "redelivered_envelopes": (ads.redelivered_envelopes, ads.REDELIVERED_ENVELOPES_SQL),
    "envelope_fields": (ads.envelope_fields, ads.ENVELOPE_FIELDS_SQL),
    "late_envelopes": (ads.late_envelopes, ads.LATE_ENVELOPES_SQL),
    "json_field_count_stream": (streams.json_field_count_stream,
                                streams.JSON_FIELD_COUNT_STREAM_SQL),
    "word_count_stream": (streams.word_count_stream, streams.WORD_COUNT_STREAM_SQL),
    "record_table_ingest": (streams.record_table_ingest, streams.RECORD_TABLE_INGEST_SQL),
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_oracle(spark, sf001, name):
    fn, sql = ORACLES[name]
    assert _norm(fn(spark, sf001).collect()) == _norm(_duck(sf001).execute(sql).fetchall())


@pytest.mark.parametrize("name", ["envelope_fields", "late_envelopes", "hourly_type_counts"])
def test_oracle_odd_rows(spark, odd, name):
    fn, sql = ORACLES[name]
    assert _norm(fn(spark, odd).collect()) == _norm(_duck(odd).execute(sql).fetchall())


@pytest.mark.parametrize("name", ["stream_batch_counts", "hourly_type_counts", "envelope_fields",
                                  "json_field_count_stream", "record_table_ingest"])
def test_oracle_independent_of_duckdb_zone(spark, sf001, name):
    fn, sql = ORACLES[name]
    got = _norm(fn(spark, sf001).collect())
    assert got == _norm(_duck(sf001, "America/New_York").execute(sql).fetchall())
