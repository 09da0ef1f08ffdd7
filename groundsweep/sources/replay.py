"""Turn landed readings back into transport messages so a stream can be replayed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reading_struct() -> F.Column:
    """A landed reading as the nested struct the device sends, device field names kept."""
    c = F.col
    data = F.struct(
        c("payload.data.latitude").alias("latitude"),
        c("payload.data.longitude").alias("longitude"),
        c("payload.data.depth").alias("depth"),
        c("payload.data.length").alias("length"),
        c("payload.data.height").alias("height"),
        c("payload.data.nitrogenLevel").alias("nitrogenLevel"),
        c("payload.data.metal").alias("metal"),
        c("payload.data.confidence").alias("confidence"),
    )
    payload = F.when(
        c("payload").isNotNull(),
        F.struct(c("payload.format").alias("format"),
                 F.when(c("payload.data").isNotNull(), data).alias("data")),
    )
    soil = F.when(
        c("soil").isNotNull(),
        F.struct(c("soil.type").alias("type"), c("soil.moisture").alias("moisture")),
    )
    return F.struct(
        c("EMI_frequency"),
        c("GPR_bandwidth"),
        c("cover"),
        c("destination"),
        c("eventTime"),
        c("guid"),
        payload.alias("payload"),
        soil.alias("soil"),
        c("weather"),
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """(key, value) messages: the probe id as UTF-8 key, the reading as one JSON object.

    NULL fields are left out of the JSON; parsing ``value`` with the reading
    schema gives the reading back.
    """
    return readings.select(
        F.encode(F.col("guid"), "UTF-8").alias("key"),
        F.to_json(reading_struct()).alias("value"),
    )


def write_replay_feed(messages: DataFrame, path: str, topic: str = "probe-telemetry", earlier: DataFrame | None = None) -> None:
    """Write messages as transport-shaped Parquet records that a file stream can replay.

    Each write is a new folder of files; a stream over the parent folder
    picks them up in order. Every task fills a topic partition of its own, so
    offsets are unique and ascending without a sort. Pass the records of
    ``earlier`` feeds of the topic that the same stream reads: their partitions
    are not used again, so no message looks like a copy of an earlier one.
    """
    number = F.monotonically_increasing_id()
    used = earlier.where(F.col("topic") == topic).agg(F.max("partition")).first()[0] if earlier is not None else None
    first = 0 if used is None else used + 1
    messages.select(
        F.lit(topic).alias("topic"),
        (F.shiftright(number, 33) + first).cast("int").alias("partition"),
        number.bitwiseAND(F.lit(2**33 - 1)).alias("offset"),
        F.col("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.current_timestamp().alias("timestamp"),
    ).write.mode("errorifexists").parquet(path)
