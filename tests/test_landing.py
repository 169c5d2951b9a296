"""JSON records, text tokens, nested lines and landed files."""

from __future__ import annotations

import datetime as dt

import brute
import duckdb
import pytest
from conftest import lines_df

from adtally.operators import files, nested, text
from adtally.plans import landing
from adtally.sources.tables import read_table

# Made-up record lines; the last nine are malformed on purpose.
RECORD_LINES = [
    '{"age":"41","name":"kim","messages":["hi"],"error":"true","extra":"1"}',
    '{"error":true}',
    '{"error":"false"}',
    '{}',
    '{"Error":"true"}',
    '{"error":null}',
    '{"error":"x","messages":"hi"}',
    'age":"41","error":"true"}',
    '',
    '{"error":"x","messages":["a",[1]]}',
    '{"error":{"code":5}}',
    '{"error":"a"} {"error":"b"}',
    '{"error":"a"}}',
    '{"error":"a"} junk}',
    '{"error":"a"},{"error":"b"}',
]


# Made-up text lines with the spacing cases that matter.
TEXT_LINES = ["a b a", "a  b", " a", "a b  ", "", "   ", "a\tb", "A a,"]


def test_tokens(spark):
    got = {}
    for r in text.tokens(lines_df(spark, TEXT_LINES)).collect():
        got.setdefault(r.line_no, []).append((r.pos, r.word))
    for i, line in enumerate(TEXT_LINES):
        assert [w for _, w in sorted(got.get(i + 1, []))] == brute.split_tokens(line)
    counts = {r.word: r.n for r in text.word_counts(lines_df(spark, TEXT_LINES)).collect()}
    assert counts == {"a": 5, "b": 3, "": 3, "a\tb": 1, "A": 1, "a,": 1}


def test_top_words_ties_by_code_point(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("é", 2), ("z", 5)], "word string, n bigint")
    got = [(r.rank, r.word) for r in text.top_words(counts, 3).collect()]
    assert got == [(1, "z"), (2, "a"), (3, "b")]


def test_vocabulary_within_tolerance(spark, sf001):
    lines = read_table(spark, sf001, "text_lines")
    got = {r.day: r for r in text.vocabulary_by_day(lines).collect()}
    by_day = {}
    n_lines = {}
    for r in lines.collect():
        d = r.landed_ts.astimezone(dt.timezone.utc).date()
        by_day.setdefault(d, set()).update(brute.split_tokens(r.value))
        n_lines[d] = n_lines.get(d, 0) + 1
    for d, words in by_day.items():
        assert got[d].lines == n_lines[d]
        assert abs(got[d].distinct_words - len(words)) <= 0.05 * len(words)


# Made-up nested envelope lines.
NESTED = [
    ('{"body":{"bytes":{"campaign_id":"7"}}}', "7", None),
    ('{"body":{"bytes":{}}}', "", None),
    ('{"body":{"bytes":{"campaign_id":null}}}', None, None),
    ('{"body":{}}', None, None),
    ('{"body":"text"}', None, None),
    ('{"Body":{"bytes":{"campaign_id":"7"}}}', None, None),
    ('{"body":{"bytes":{"campaign_id":16988}}}', "16988", None),
    ('{"body":"{\\"bytes\\":{}}"}', None, None),
    ('{"body":{"bytes":"{}"}}', None, None),
    ('{"body":{"bytes":[1]},"ccrid":"x"}', None, None),
    ('{"body":{"bytes":{"campaign_id":"1"', None, "bad_json"),
    ('', None, "bad_json"),
]


def test_nested_campaign_ids(spark):
    df = nested.nested_campaign_ids(lines_df(spark, [n[0] for n in NESTED]))
    got = [(r.campaign_id, r.reject_reason) for r in df.orderBy("line_no").collect()]
    assert got == [(n[1], n[2]) for n in NESTED]


def test_nested_matches_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        lines = read_table(spark, folder, "nested_lines")
        got = {(r.file_name, r.line_no): r for r in nested.nested_campaign_ids(lines).collect()}
        for r in lines.collect():
            g = got[(r.file_name, r.line_no)]
            assert brute.decode_nested(r.value) == (g.campaign_id, g.reject_reason), r.value


def test_relanded_files_small(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    a = lines_df(spark, ["x", "y"], "a", t0)
    b = lines_df(spark, ["x", "y"], "b", t0 + dt.timedelta(hours=1))
    c = lines_df(spark, ["y", "x"], "c", t0 + dt.timedelta(hours=2))
    d = lines_df(spark, ["x"], "d", t0 + dt.timedelta(hours=3))
    landed = files.landed_lines({"records": a.unionByName(b).unionByName(c).unionByName(d)})
    got = [(r.file_name, r.original_file) for r in files.relanded_files(landed).collect()]
    assert got == [("b", "a")]


def _duck(folder, zone: str = "UTC"):
    """DuckDB over the tables; the oracle SQL must not depend on the session zone."""
    con = duckdb.connect()
    for name in ("ad_envelopes", "record_lines", "text_lines", "nested_lines",
                 "committed_files", "creative_daily_totals"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    con.execute(f"SET TimeZone = '{zone}'")
    return con


def _norm(rows):
    out = []
    for row in rows:
        vals = []
        for v in row:
            if isinstance(v, dt.datetime):
                v = v.replace(tzinfo=None) if v.tzinfo is None else \
                    v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            if isinstance(v, list):
                v = tuple(v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


ORACLES = {
    "tokens": (landing.tokens, landing.TOKENS_SQL),
    "word_counts": (landing.word_counts, landing.WORD_COUNTS_SQL),
    "top_words": (landing.top_words, landing.TOP_WORDS_SQL),
    "word_counts_by_day": (landing.word_counts_by_day, landing.WORD_COUNTS_BY_DAY_SQL),
    "uncommitted_files": (landing.uncommitted_files, landing.UNCOMMITTED_FILES_SQL),
    "word_count_restart": (landing.word_count_restart, landing.WORD_COUNT_RESTART_SQL),
    "relanded_files": (landing.relanded_files, landing.RELANDED_FILES_SQL),
    "json_defaults": (landing.json_defaults, landing.JSON_DEFAULTS_SQL),
    "json_rejects": (landing.json_rejects, landing.JSON_REJECTS_SQL),
    "json_field_counts": (landing.json_field_counts, landing.JSON_FIELD_COUNTS_SQL),
    "json_value_counts": (landing.json_value_counts, landing.JSON_VALUE_COUNTS_SQL),
    "json_field_counts_by_day": (landing.json_field_counts_by_day,
                                 landing.JSON_FIELD_COUNTS_BY_DAY_SQL),
    "json_key_inventory": (landing.json_key_inventory, landing.JSON_KEY_INVENTORY_SQL),
    "json_field_count_restart": (landing.json_field_count_restart,
                                 landing.JSON_FIELD_COUNT_RESTART_SQL),
    "json_field_counts_without_copies": (landing.json_field_counts_without_copies,
                                         landing.JSON_FIELD_COUNTS_WITHOUT_COPIES_SQL),
    "nested_campaign_ids": (landing.nested_campaign_ids, landing.NESTED_CAMPAIGN_IDS_SQL),
    "nested_campaign_counts": (landing.nested_campaign_counts,
                               landing.NESTED_CAMPAIGN_COUNTS_SQL),
}


@pytest.mark.parametrize("name", ["json_defaults", "json_field_counts", "nested_campaign_ids"])
def test_landing_oracles_odd_rows(spark, odd, name):
    fn, sql = ORACLES[name]
    assert _norm(fn(spark, odd).collect()) == _norm(_duck(odd).execute(sql).fetchall())


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_landing_oracles(spark, sf001, name):
    fn, sql = ORACLES[name]
    got = fn(spark, sf001)
    exp = _duck(sf001).execute(sql).fetchall()
    assert _norm(got.collect()) == _norm(exp)


@pytest.mark.parametrize("line,expected", [
    ('{"body":{"bytes":{"campaign_id":"1.5"}},"x":{"campaign_id":1.50}}', ("1.5", None)),
    ('{"body":{"bytes":{"campaign_id":1.50}}}', ("1.50", None)),
    ('{"body":"x","body":{"bytes":{"campaign_id":7.0}}}', ("7.0", None)),
    ('{"body":"x","body":{"bytes":{}}}', ("", None)),
    ('{"body":"x","body":{"bytes":{"campaign_id":null}}}', (None, None)),
    ('{"body":{"bytes":{}}},"{}', (None, "bad_json")),
])
def test_nested_ids_keep_what_was_written(spark, line, expected):
    from adtally.operators.nested import nested_campaign_ids
    row = nested_campaign_ids(lines_df(spark, [line])).first()
    assert (row.campaign_id, row.reject_reason) == expected
