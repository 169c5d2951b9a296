"""Named batch queries over landed record, text and nested lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import files, nested, records, text
from adtally.session import work_dir
from adtally.streaming.commit_log import resume
from adtally.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def json_defaults(spark, data_dir):
    """Each landed record line decoded into age, name, messages and error, defaults for absent keys only."""
    return records.json_defaults(_lines(spark, data_dir, "record_lines"))


def json_rejects(spark, data_dir):
    """Record lines that cannot be decoded, unchanged, with their reject reason (the quarantine view)."""
    return records.json_rejects(_lines(spark, data_dir, "record_lines"))


def json_field_counts(spark, data_dir):
    """Accepted records per value of their error field (missing and null are separate groups)."""
    return records.json_field_counts(_lines(spark, data_dir, "record_lines"), "error")


def json_value_counts(spark, data_dir, field: str = "age"):
    """Accepted records per value of a chosen top-level field (age by default)."""
    return records.json_value_counts(_lines(spark, data_dir, "record_lines"), field)


def json_field_counts_by_day(spark, data_dir):
    """Accepted records per landing day and error value."""
    return records.json_field_counts_by_day(_lines(spark, data_dir, "record_lines"))


def json_key_inventory(spark, data_dir):
    """Schema drift check: accepted records holding each top-level key, as spelled."""
    return records.json_key_inventory(_lines(spark, data_dir, "record_lines"))


def record_files_strict(spark, data_dir):
    """Per landed record file: whether all its lines can be decoded, and the first that can't."""
    return records.file_acceptance(_lines(spark, data_dir, "record_lines"))


def error_message_terms(spark, data_dir):
    """Words of record messages with how often records that hold them report an error."""
    return records.error_message_terms(_lines(spark, data_dir, "record_lines"))


def tokens(spark, data_dir):
    """Every landed text line split into space-separated tokens, with positions."""
    return text.tokens(_lines(spark, data_dir, "text_lines"))


def word_counts(spark, data_dir):
    """Occurrences of each space-separated token over all landed text."""
    return text.word_counts(_lines(spark, data_dir, "text_lines"))


def word_counts_by_day(spark, data_dir):
    """Token occurrences per landing day."""
    return text.word_counts_by_day(_lines(spark, data_dir, "text_lines"))


def top_words(spark, data_dir):
    """The hundred most frequent tokens, ties by token."""
    return text.top_words(word_counts(spark, data_dir), 100)


def approx_vocabulary_by_day(spark, data_dir):
    """Per landing day: lines and approximate distinct tokens."""
    return text.vocabulary_by_day(_lines(spark, data_dir, "text_lines"))


def nested_campaign_ids(spark, data_dir):
    """Campaign id of each nested envelope line, default only where bytes lacks the key."""
    return nested.nested_campaign_ids(_lines(spark, data_dir, "nested_lines"))


def nested_campaign_counts(spark, data_dir):
    """Accepted nested envelope lines per campaign id."""
    return nested.nested_campaign_counts(_lines(spark, data_dir, "nested_lines"))


def _all_landed(spark, data_dir, names=("records", "text", "nested")):
    # File summaries only hash lines, so the raw scans are used.
    tables = {"records": "record_lines", "text": "text_lines", "nested": "nested_lines"}
    return files.landed_lines({n: read_table(spark, data_dir, tables[n]) for n in names})


def relanded_files(spark, data_dir):
    """Landed files that copy a file landed earlier in the same source, with the original."""
    return files.relanded_files(_all_landed(spark, data_dir))


def json_field_counts_without_copies(spark, data_dir):
    """Record counts by error value, leaving out re-landed copies of files."""
    record_lines = _lines(spark, data_dir, "record_lines")
    relanded = files.relanded_files(_all_landed(spark, data_dir, ("records",)))
    kept = files.without_relanded(record_lines, relanded, "records")
    return records.json_field_counts(kept, "error")


def uncommitted_files(spark, data_dir):
    """Record and text files the stopped stream never committed, which a restart must process."""
    committed = read_table(spark, data_dir, "committed_files")
    return files.uncommitted_files(_all_landed(spark, data_dir, ("records", "text")), committed)


def _resume(spark, data_dir, table, source, process, name):
    run = work_dir(spark, name)
    stopped = read_table(spark, data_dir, "committed_files")
    return resume(spark, _lines(spark, data_dir, table), source, stopped,
                  f"{run}/commits", f"{run}/out", "resume-1", process)


def json_field_count_restart(spark, data_dir):
    """Counts by error over only the record files the stopped run never committed.

    Runs the resume job: reads the stopped run's commit log, counts the uncommitted
    files once and appends them to the log.
    """
    return _resume(spark, data_dir, "record_lines", "records",
                   lambda lines: records.json_field_counts(lines, "error"),
                   "json_field_count_restart")


def word_count_restart(spark, data_dir):
    """Token counts over only the text files the stopped run never committed."""
    return _resume(spark, data_dir, "text_lines", "text", text.word_counts, "word_count_restart")


# Oracle SQL for DuckDB over the tables registered as views.
TOKENS_SQL = """
WITH l AS (
  SELECT file_name, line_no, value, rtrim(value, ' ') AS t FROM text_lines
), parts AS (
  SELECT file_name, line_no,
         CASE WHEN value = '' THEN [''] WHEN t = '' THEN []::VARCHAR[]
              ELSE string_split(t, ' ') END AS words
  FROM l
)
SELECT file_name, line_no, CAST(generate_subscripts(words, 1) AS INTEGER) AS pos,
       unnest(words) AS word
FROM parts
"""

WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({WORD_COUNTS_SQL})
QUALIFY rank <= 100
"""

WORD_COUNTS_BY_DAY_SQL = """
WITH parts AS (
  SELECT CAST(timezone('UTC', landed_ts) AS DATE) AS day,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS words
  FROM text_lines
)
SELECT day, word, count(*) AS n FROM (SELECT day, unnest(words) AS word FROM parts)
GROUP BY day, word
"""

UNCOMMITTED_FILES_SQL = """
WITH landed AS (
  SELECT 'records' AS source, file_name, landed_ts FROM record_lines
  UNION ALL
  SELECT 'text' AS source, file_name, landed_ts FROM text_lines
), files AS (
  SELECT source, file_name, min(landed_ts) AS landed_ts, count(*) AS lines
  FROM landed GROUP BY source, file_name
)
SELECT f.* FROM files f
WHERE NOT EXISTS (SELECT 1 FROM committed_files c
                  WHERE c.source = f.source AND c.file_name = f.file_name)
"""

WORD_COUNT_RESTART_SQL = """
WITH todo AS (
  SELECT DISTINCT file_name FROM text_lines t
  WHERE NOT EXISTS (SELECT 1 FROM committed_files c
                    WHERE c.source = 'text' AND c.file_name = t.file_name)
), parts AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS words
  FROM text_lines WHERE file_name IN (SELECT file_name FROM todo)
)
SELECT word, count(*) AS n FROM (SELECT unnest(words) AS word FROM parts) GROUP BY word
"""

RELANDED_FILES_SQL = """
WITH landed AS (
  SELECT 'records' AS source, * FROM record_lines
  UNION ALL SELECT 'text' AS source, * FROM text_lines
  UNION ALL SELECT 'nested' AS source, * FROM nested_lines
), files AS (
  SELECT source, file_name, min(landed_ts) AS landed_ts,
         string_agg(CAST(line_no AS VARCHAR) || chr(1) || value, chr(2) ORDER BY line_no)
           AS content
  FROM landed GROUP BY source, file_name
), ranked AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY source, content
                                         ORDER BY landed_ts, file_name) AS original_file
  FROM files
)
SELECT source, file_name, landed_ts, original_file FROM ranked
WHERE file_name <> original_file
"""


# A record line is accepted when it is one JSON object without objects or arrays in its text
# fields, whose messages, if present, is null or an array without any.
RECORD_ACCEPTED_SQL = """
coalesce(CASE WHEN json_valid(value) THEN
  json_type(value) = 'OBJECT'
  AND coalesce(json_type(value, '$.age') NOT IN ('OBJECT', 'ARRAY'), true)
  AND coalesce(json_type(value, '$.name') NOT IN ('OBJECT', 'ARRAY'), true)
  AND coalesce(json_type(value, '$.error') NOT IN ('OBJECT', 'ARRAY'), true)
  AND (NOT json_exists(value, '$.messages') OR json_type(value, '$.messages') = 'NULL'
       OR (json_type(value, '$.messages') = 'ARRAY'
           AND coalesce(list_bool_and(list_transform(json_extract(value, '$.messages[*]'),
                                                     lambda x: json_type(x) NOT IN ('OBJECT', 'ARRAY'))),
                        true)))
END, false)
"""


def _record_text_sql(field: str, default: str) -> str:
    """A record text field: string as is, other JSON as its text, default if absent."""
    path = f"'$.{field}'"
    return f"""CASE WHEN NOT json_exists(value, {path}) THEN {default}
            WHEN json_type(value, {path}) = 'VARCHAR' THEN json_extract_string(value, {path})
            WHEN json_type(value, {path}) = 'NULL' THEN NULL
            ELSE CAST(json_extract(value, {path}) AS VARCHAR) END"""


JSON_DEFAULTS_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN ok THEN {_record_text_sql('age', "'29'")} END AS age,
       CASE WHEN ok THEN {_record_text_sql('name', "'mkyong'")} END AS name,
       CASE WHEN ok THEN
         CASE WHEN NOT json_exists(value, '$.messages') THEN ['msg 1', 'msg 2', 'msg 3']
              WHEN json_type(value, '$.messages') = 'NULL' THEN NULL
              ELSE json_extract_string(value, '$.messages[*]') END END AS messages,
       CASE WHEN ok THEN {_record_text_sql('error', "''")} END AS error,
       CASE WHEN NOT ok THEN 'bad_json' END AS reject_reason
FROM (SELECT *, {RECORD_ACCEPTED_SQL} AS ok FROM record_lines)
"""

JSON_REJECTS_SQL = f"""
SELECT file_name, line_no, landed_ts, value, 'bad_json' AS reject_reason
FROM record_lines WHERE NOT {RECORD_ACCEPTED_SQL}
"""

JSON_FIELD_COUNTS_SQL = f"""
SELECT {_record_text_sql('error', "''")} AS error, count(*) AS n
FROM record_lines WHERE {RECORD_ACCEPTED_SQL}
GROUP BY 1
"""

JSON_VALUE_COUNTS_SQL = f"""
SELECT {_record_text_sql('age', "'29'")} AS value, count(*) AS n
FROM record_lines WHERE {RECORD_ACCEPTED_SQL}
GROUP BY 1
"""

JSON_FIELD_COUNTS_BY_DAY_SQL = f"""
SELECT CAST(timezone('UTC', landed_ts) AS DATE) AS day, {_record_text_sql('error', "''")} AS error,
       count(*) AS n
FROM record_lines WHERE {RECORD_ACCEPTED_SQL}
GROUP BY 1, 2
"""

JSON_KEY_INVENTORY_SQL = f"""
SELECT k AS key_name, count(*) AS n
FROM (SELECT DISTINCT file_name, line_no, unnest(json_keys(value)) AS k
      FROM record_lines WHERE {RECORD_ACCEPTED_SQL})
GROUP BY k
"""

JSON_FIELD_COUNT_RESTART_SQL = f"""
SELECT {_record_text_sql('error', "''")} AS error, count(*) AS n
FROM record_lines r
WHERE {RECORD_ACCEPTED_SQL}
  AND NOT EXISTS (SELECT 1 FROM committed_files c
                  WHERE c.source = 'records' AND c.file_name = r.file_name)
GROUP BY 1
"""

JSON_FIELD_COUNTS_WITHOUT_COPIES_SQL = f"""
WITH copies AS (
  SELECT file_name FROM ({RELANDED_FILES_SQL}) WHERE source = 'records'
)
SELECT {_record_text_sql('error', "''")} AS error, count(*) AS n
FROM record_lines
WHERE {RECORD_ACCEPTED_SQL} AND file_name NOT IN (SELECT file_name FROM copies)
GROUP BY 1
"""

NESTED_CAMPAIGN_IDS_SQL = """
WITH l AS (
  SELECT file_name, line_no, value,
         coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS ok
  FROM nested_lines
), b AS (
  SELECT *, CASE WHEN ok THEN
              CASE WHEN json_type(value, '$.body') = 'OBJECT'
                        AND json_type(value, '$.body.bytes') = 'OBJECT'
                   THEN json_extract(value, '$.body.bytes') END END AS bytes
  FROM l
)
SELECT file_name, line_no,
       CASE WHEN NOT ok OR bytes IS NULL THEN NULL
            WHEN NOT json_exists(bytes, '$.campaign_id') THEN ''
            WHEN json_type(bytes, '$.campaign_id') = 'VARCHAR'
              THEN json_extract_string(bytes, '$.campaign_id')
            WHEN json_type(bytes, '$.campaign_id') = 'NULL' THEN NULL
            ELSE CAST(json_extract(bytes, '$.campaign_id') AS VARCHAR) END AS campaign_id,
       CASE WHEN NOT ok THEN 'bad_json' END AS reject_reason
FROM b
"""

NESTED_CAMPAIGN_COUNTS_SQL = f"""
SELECT campaign_id, count(*) AS n FROM ({NESTED_CAMPAIGN_IDS_SQL})
WHERE reject_reason IS NULL GROUP BY campaign_id
"""
