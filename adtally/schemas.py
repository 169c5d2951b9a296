"""Fixed schemas of the landed inputs and of the JSON payloads.

Streams read with these schemas, never with inference, so a malformed file cannot
change the shape of a micro-batch.
"""

from pyspark.sql.types import (ArrayType, BinaryType, DateType, DoubleType, LongType,
                               MapType, StringType, StructField, StructType,
                               TimestampType)

# How each event type is read and counted: the payload object holding its fields
# ("params" for the wrapped object, None for the flat top level), the counter it
# sets, and the money measure it feeds with which payload field.
ROUTES = {
    "IMPRESSION": {"payload": "params", "counter": "impression", "money": None},
    "CLICK": {"payload": "params", "counter": "click", "money": None},
    "CONVERSION": {"payload": "params", "counter": "conversion", "money": ("revenue", "payout")},
    "WIN": {"payload": "params", "counter": "win", "money": ("cost", "price")},
    "BID": {"payload": None, "counter": "bid", "money": None},
}

# Event types an envelope may carry in its `type` header, exactly as spelled.
EVENT_TYPES = tuple(ROUTES)

# Reasons an envelope is set aside, in the order they are tested.
REJECT_REASONS = ("bad_type", "bad_json", "missing_params", "bad_amount")

# The seven measures of a creative, in report order.
COUNTERS = ("click", "impression", "win", "bid", "conversion")
MONEY = ("cost", "revenue")
MEASURES = COUNTERS + MONEY

# Landed envelope: collector headers plus the raw JSON body.
ENVELOPE = StructType([
    StructField("delivery_id", LongType(), False),
    StructField("arrival_ts", TimestampType(), False),
    StructField("headers", MapType(StringType(), StringType()), False),
    StructField("body", BinaryType(), False),
])

# One landed line of a record, text or nested-envelope file.
LANDED_LINE = StructType([
    StructField("file_name", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("landed_ts", TimestampType(), False),
    StructField("value", StringType(), False),
])

# Fields shared by the flat (BID) payload and the wrapped `params` object.  All are
# read as text: a JSON number or boolean becomes its JSON text.
PAYLOAD_FIELDS = ("ccrid", "campaign_id", "uuid", "price", "payout")

# Stored per-creative daily totals.
CREATIVE_DAILY_TOTALS = StructType(
    [StructField("ccrid", StringType()), StructField("day", DateType())]
    + [StructField(c, LongType()) for c in COUNTERS]
    + [StructField(m, DoubleType()) for m in MONEY]
    + [StructField("updated_ts", TimestampType())])

# Decoded JSON record (the `User` shape).
RECORD = StructType([
    StructField("age", StringType()),
    StructField("name", StringType()),
    StructField("messages", ArrayType(StringType())),
    StructField("error", StringType()),
])

# Defaults for absent keys of a record.  `name` has no fixed default: callers pass
# one; this is the value the original job used.
RECORD_DEFAULTS = {
    "age": "29",
    "name": "mkyong",
    "messages": ["msg 1", "msg 2", "msg 3"],
    "error": "",
}
