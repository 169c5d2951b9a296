"""Credit conversions to clicks while both still stream in, in any order.

An envelope may land up to ``allowed_delay`` after its event; later ones take no part.  So once arrivals have
passed a conversion by that delay, no click can change its credit: it is settled, written once, and
never looked at again.  Conversions settle in steps of some hours of event time, because each step reads the
clicks of the look-back once.

Clicks and conversions wait in an additive table.  Its compaction drops what can no longer match:
settled conversions, and clicks older than the look-back before the oldest open conversion.  Each batch
notes how far conversions are settled; a retried batch starts from the notes of those before it
and so writes the same again.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from adtally.functions.envelope import epoch_millis_ts, header
from adtally.operators import ads
from adtally.operators.attribution import conversion_attribution
from adtally.operators.redelivery import fingerprint
from adtally.sinks import additive_table
from adtally.sinks.batch_output import current_run, read_batches, write_batch

EVENT = StructType([StructField(name, kind) for name, kind in {
    "fp1": LongType(), "fp2": LongType(), "type": StringType(), "ccrid": StringType(), "uuid": StringType(),
    "event_ts": TimestampType(), "amount": DecimalType(28, 9), "delivery_id": LongType()}.items()])
CREDIT = StructType([StructField(name, kind) for name, kind in {
    "delivery_id": LongType(), "ccrid": StringType(), "conversion_ts": TimestampType(), "revenue": DoubleType(),
    "click_delivery_id": LongType(), "click_ts": TimestampType(), "seconds_to_convert": DoubleType()}.items()])
#: Microseconds since 1970: the latest arrival, and the event time up to which conversions are settled.
PROGRESS = StructType([StructField("arrived", LongType()), StructField("settled", LongType())])
NOTHING_YET = -2**62


def _micros(**span: int) -> int:
    return timedelta(**span) // timedelta(microseconds=1)


def _at(micros: int) -> Column:
    """A time that may lie before any timestamp."""
    return F.timestamp_micros(F.lit(max(micros, _micros(days=-700_000))))


def _open(settled: int) -> Column:
    return (F.col("type") == "CONVERSION") & (F.col("event_ts").isNull() | (F.col("event_ts") > _at(settled)))


def _known(prior: DataFrame | None, todo: DataFrame, settled: int, look_back_days: int) -> DataFrame:
    """One row an event, under the smallest id of its copies, without those that can no longer matter."""
    rows = todo if prior is None else prior.unionByName(todo)
    click = (F.col("type") == "CLICK") & (F.col("event_ts") >= _at(settled - _micros(days=look_back_days)))
    return rows.where(_open(settled) | click).groupBy(*(c for c in EVENT.names if c != "delivery_id")) \
        .agg(F.min("delivery_id").alias("delivery_id")).select(*EVENT.names)


def _credits(events: DataFrame, settled: int, look_back_days: int) -> DataFrame:
    """Credits of the conversions that ``settled`` leaves open."""
    out = conversion_attribution(events.withColumn("reject_reason", F.lit(None).cast("string")), look_back_days)
    return out.where(F.col("conversion_ts").isNull() | (F.col("conversion_ts") > _at(settled)))


def _progress(spark: SparkSession, output_dir: str, before: int | None = None) -> tuple[int, int]:
    """How far all batches have come, or those before batch ``before`` of the running query."""
    notes = read_batches(spark, f"{output_dir}/progress", PROGRESS)
    if before is not None:
        notes = notes.where((F.col("run") != current_run(spark)) | (F.col("batch_id") < before))
    row = notes.agg(F.max("arrived").alias("arrived"), F.max("settled").alias("settled")).first()
    return tuple(NOTHING_YET if value is None else value for value in row)


def start_live_attribution(stream: DataFrame, output_dir: str, checkpoint_dir: str, look_back_days: int = 7,
                           allowed_delay_days: int = 3, landing_minutes: int = 10, step_hours: int = 6,
                           interval_seconds: int = 5, available_now: bool = False, compact_every: int = 100) -> StreamingQuery:
    """Start crediting the conversions of a stream of envelopes; read them with ``credited``.

    ``landing_minutes`` is how much later than newer ones an envelope may land.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived, settled = _progress(spark, output_dir, batch_id)
        timed = fingerprint(batch).withColumn("event_ts", epoch_millis_ts(header("headers", "timestamp")))
        decoded = ads.accepted(ads.decode_envelopes(timed, "fp1", "fp2", "event_ts", "arrival_ts", "delivery_id"))
        late = F.unix_micros("arrival_ts") - F.unix_micros("event_ts") > _micros(days=allowed_delay_days)
        events = decoded.where(F.col("type").isin("CLICK", "CONVERSION") & ~F.coalesce(late, F.lit(False)))
        additive_table.write_delta(events.select(*EVENT.names), f"{output_dir}/events", batch_id)

        arrived = max(arrived, batch.agg(F.max(F.unix_micros("arrival_ts"))).first()[0] or arrived)
        step = _micros(hours=step_hours)
        passed = (arrived - _micros(days=allowed_delay_days, minutes=landing_minutes)) // step * step
        if arrived > NOTHING_YET and passed > settled:
            events = additive_table.current(spark, f"{output_dir}/events", EVENT,
                                            partial(_known, settled=settled, look_back_days=look_back_days))
            done = _credits(events, settled, look_back_days).where(F.col("conversion_ts") <= _at(passed))
            write_batch(done, f"{output_dir}/settled", batch_id)
            settled = passed
        write_batch(spark.createDataFrame([(arrived, settled)], PROGRESS), f"{output_dir}/progress", batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            additive_table.compact(spark, f"{output_dir}/events", partial(_known, settled=settled, look_back_days=look_back_days))

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(handle)
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime=f"{interval_seconds} seconds")).start()


def credited(spark: SparkSession, output_dir: str, look_back_days: int = 7, settled_only: bool = False) -> DataFrame:
    """The settled conversions and, unless ``settled_only``, the open ones with the credit they have so far.

    Conversions without an event time match no click.  They stay with the open ones, where later
    copies of them are recognised.
    """
    done = read_batches(spark, f"{output_dir}/settled", CREDIT).select(*CREDIT.names)
    if settled_only:
        return done
    _, settled = _progress(spark, output_dir)
    events = additive_table.current(spark, f"{output_dir}/events", EVENT,
                                    partial(_known, settled=settled, look_back_days=look_back_days))
    return done.unionByName(_credits(events, settled, look_back_days))
