"""When and where probes have searched: survey passes and coverage of the field."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundsweep.functions.rules import is_detection, is_false_alarm

# The survey field in millionths of a degree, bounds included.
FIELD_LATITUDE = (13_820_000, 13_842_828)
FIELD_LONGITUDE = (109_000_000, 109_136_699)
#: Side of a coverage cell, in millionths of a degree.
CELL = 1_000


def survey_passes(flat: DataFrame, pause: timedelta = timedelta(minutes=10)) -> DataFrame:
    """One row per pass: a probe's readings with no more than ``pause`` between one and the next.

    Readings of a probe within one stretch of time as long as the pause always
    belong to the same pass, so they are first summed per stretch, before any
    shuffle. Only the stretches are put in order, and their number depends on
    how long a probe has been in use, not on how much it sends.
    """
    length = max(pause // timedelta(microseconds=1), 1)
    at = F.unix_micros("received_at")
    stretches = flat.groupBy("guid", F.floor((at - F.pmod(at, F.lit(length))) / length).alias("stretch")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"),
        F.count(F.lit(1)).alias("readings"), F.count_if(is_detection("confidence")).alias("detections"),
        F.count_if(is_false_alarm("confidence")).alias("false_alarms"))
    by_time = Window.partitionBy("guid").orderBy("stretch")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    begins = F.coalesce(silence > pause // timedelta(microseconds=1), F.lit(True))
    numbered = stretches.withColumn("begins", begins.cast("int")).withColumn("number", F.sum("begins").over(by_time))
    return numbered.groupBy("guid", "number").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
        *[F.sum(c).alias(c) for c in ("readings", "detections", "false_alarms")]).drop("number")


def survey_coverage(flat: DataFrame) -> DataFrame:
    """One row per cell of the field, a thousandth of a degree wide, also where nobody has searched.

    Positions are rounded to six decimals; those outside the field count nowhere.
    """
    def micro(column: str) -> Column:
        # Far-off values are left out first, so that none exceeds a whole number.
        return F.when(F.col(column).between(-360, 360), F.round(F.round(column, 6) * 1_000_000).cast("long"))

    inside = flat.select(micro("latitude").alias("lat"), micro("longitude").alias("lon"), "guid", "confidence", "received_at").where(
        F.col("lat").between(*FIELD_LATITUDE) & F.col("lon").between(*FIELD_LONGITUDE))
    seen = inside.groupBy(F.expr(f"lat div {CELL}").alias("lat_cell"), F.expr(f"lon div {CELL}").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(is_detection("confidence")).alias("detections"),
        F.count_distinct("guid").alias("probes"), F.max("received_at").alias("last_surveyed"))

    def steps(bounds: tuple[int, int]) -> Column:
        return F.explode(F.sequence(*[F.lit(b // CELL).cast("long") for b in bounds]))

    field = flat.sparkSession.range(1).select(steps(FIELD_LATITUDE).alias("lat_cell")).select(
        "lat_cell", steps(FIELD_LONGITUDE).alias("lon_cell"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("readings", "detections", "probes")]
    return field.join(seen, ["lat_cell", "lon_cell"], "left").select("lat_cell", "lon_cell", *counts, "last_surveyed")
