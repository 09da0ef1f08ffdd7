"""Flatten nested readings into report columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundsweep.functions.time import parse_event_time
from groundsweep.schema import FLAT_COLUMNS


def flat_columns(keep_received_at: bool = True) -> list:
    """The flat projection of a nested reading, as a list of columns.

    A field is NULL when it or any enclosing struct is NULL; text is copied
    unchanged. ``event_time`` is the parsed device time.
    """
    cols = [
        F.col("EMI_frequency").alias("emi_frequency"),
        F.col("GPR_bandwidth").alias("gpr_bandwidth"),
        F.col("cover"),
        F.col("destination"),
        F.col("guid"),
        F.col("weather"),
        F.col("soil.moisture").alias("soil_moisture"),
        F.col("soil.type").alias("soil_type"),
        F.col("payload.format").alias("payload_format"),
        parse_event_time("eventTime").alias("event_time"),
        F.col("payload.data.latitude").alias("latitude"),
        F.col("payload.data.longitude").alias("longitude"),
        F.col("payload.data.depth").alias("depth_cm"),
        F.col("payload.data.length").alias("length"),
        F.col("payload.data.height").alias("height"),
        F.col("payload.data.nitrogenLevel").alias("nitrogen_level"),
        F.col("payload.data.metal").alias("metal"),
        F.col("payload.data.confidence").alias("confidence"),
    ]
    if keep_received_at:
        cols.append(F.col("received_at"))
    return cols


def flatten_readings(readings: DataFrame, *carry: str) -> DataFrame:
    """One flat row per nested reading, with ``carry`` columns kept in front.

    Works on any frame with the reading schema; ``received_at`` is kept when
    present. Catalyst prunes the nested fields a later step does not use, so
    a report that needs four fields reads only those from Parquet.
    """
    has_received = "received_at" in readings.columns
    cols = [F.col(c) for c in carry] + flat_columns(has_received)
    return readings.select(*cols)


__all__ = ["FLAT_COLUMNS", "flat_columns", "flatten_readings"]
