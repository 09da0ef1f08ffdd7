"""Declared schemas: the nested reading, transport records and stored history.

Field names keep the device's spelling and case, because JSON keys are
matched exactly.
"""

from __future__ import annotations

from pyspark.sql import types as T

READING_DATA = T.StructType(
    [
        T.StructField("confidence", T.LongType()),
        T.StructField("depth", T.DoubleType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("metal", T.LongType()),
        T.StructField("nitrogenLevel", T.StringType()),
    ]
)

READING_PAYLOAD = T.StructType(
    [T.StructField("data", READING_DATA), T.StructField("format", T.StringType())]
)

READING_SOIL = T.StructType(
    [T.StructField("moisture", T.StringType()), T.StructField("type", T.StringType())]
)

# One reading as the device sends it.
READING_SCHEMA = T.StructType(
    [
        T.StructField("EMI_frequency", T.StringType()),
        T.StructField("GPR_bandwidth", T.StringType()),
        T.StructField("cover", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("eventTime", T.StringType()),
        T.StructField("guid", T.StringType()),
        T.StructField("payload", READING_PAYLOAD),
        T.StructField("soil", READING_SOIL),
        T.StructField("weather", T.StringType()),
    ]
)

# Landed readings carry the broker arrival time as well.
LANDED_READING_SCHEMA = T.StructType(
    READING_SCHEMA.fields + [T.StructField("received_at", T.TimestampType())]
)

# A transport record, the columns of a Kafka source row that the job uses.
TRANSPORT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The eight detection columns of the history table, in insert order.
DETECTION_COLUMNS = [
    "latitude",
    "longitude",
    "height",
    "length",
    "type_of_material",
    "depth",
    "alarm",
    "mine_status",
]

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("height", T.FloatType()),
        T.StructField("length", T.FloatType()),
        T.StructField("type_of_material", T.StringType()),
        T.StructField("depth", T.StringType()),
        T.StructField("alarm", T.StringType()),
        T.StructField("mine_status", T.StringType()),
        T.StructField("stream_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

# Flat reading columns, in report order.
FLAT_COLUMNS = [
    "emi_frequency",
    "gpr_bandwidth",
    "cover",
    "destination",
    "guid",
    "weather",
    "soil_moisture",
    "soil_type",
    "payload_format",
    "event_time",
    "latitude",
    "longitude",
    "depth_cm",
    "length",
    "height",
    "nitrogen_level",
    "metal",
    "confidence",
    "received_at",
]

ENVIRONMENT_COLUMNS = [
    "emi_frequency",
    "gpr_bandwidth",
    "cover",
    "soil_moisture",
    "soil_type",
    "weather",
    "destination",
]
