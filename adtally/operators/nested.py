"""Nested envelope lines shaped ``{"body":{"bytes":{"campaign_id":..}}}``.

``campaign_id`` is the value under ``body.bytes`` when ``bytes`` is an object
holding the key (a string as is, a number as its JSON text, null if explicitly
null); the empty text when ``bytes`` is an object without it; null when ``body`` or
``bytes`` is absent, null or not an object.  A line that is not one complete JSON
object is rejected as ``bad_json``.  Keys match case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.json_text import CORRUPT, barrier, has_key, is_one_object, numbers_as_text, parse


def nested_campaign_ids(lines: DataFrame, default: str = "") -> DataFrame:
    """One row per line: campaign_id and ``reject_reason``."""
    keep = ("file_name", "line_no")
    parsed = barrier(lines, F.struct(
        F.col("value").alias("v"),
        parse(numbers_as_text(F.col("value")), "body STRUCT<bytes: STRUCT<campaign_id: STRING>>").alias("j")),
        "_p", *keep)
    j, v = F.col("_p.j"), F.col("_p.v")
    # A body or bytes of another type (a string, a number, an array) makes Spark flag the record, even
    # if the key is repeated with an object.  Such lines are read again with their types.
    flagged = F.coalesce(j[CORRUPT].isNotNull(), F.lit(False))
    typed = F.try_variant_get(F.when(flagged, parse(numbers_as_text(v), "body VARIANT")["body"]), F.lit("$.bytes"), "variant")
    typed_obj = F.coalesce(F.schema_of_variant(typed).startswith("OBJECT"), F.lit(False))
    bytes_obj = F.when(flagged, typed_obj).otherwise(j["body"]["bytes"].isNotNull())
    value = F.when(flagged, F.try_variant_get(typed, F.lit("$.campaign_id"), "string")).otherwise(j["body"]["bytes"]["campaign_id"])
    # Absent and explicit null both read as null; the key is looked up only then.
    present = F.when(flagged, F.try_variant_get(typed, F.lit("$.campaign_id"), "variant").isNotNull()) \
        .otherwise(has_key(F.get_json_object(v, "$.body.bytes"), "campaign_id"))
    campaign = (F.when(~bytes_obj, F.lit(None).cast("string"))
                .when(value.isNotNull(), value)
                .when(present, F.lit(None).cast("string"))
                .otherwise(F.lit(default)))
    ok = is_one_object(v)
    return parsed.select(*keep, F.when(ok, campaign).alias("campaign_id"),
                         F.when(~ok, F.lit("bad_json")).alias("reject_reason"))


def nested_campaign_counts(lines: DataFrame) -> DataFrame:
    ids = nested_campaign_ids(lines)
    return (ids.where(F.col("reject_reason").isNull())
            .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n")))
