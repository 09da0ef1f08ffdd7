"""Map markers from stored detections, and their export as a GeoJSON layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundsweep.functions.text import marker_popup

_FEATURE_SCHEMA = (
    "type STRING, geometry STRUCT<type: STRING, coordinates: ARRAY<FLOAT>>, "
    "properties STRUCT<popup: STRING>"
)


def map_markers(history: DataFrame, *carry: str) -> DataFrame:
    """One marker per history row: stored position and a popup with action and position."""
    return history.select(
        *carry,
        F.col("latitude"),
        F.col("longitude"),
        marker_popup("mine_status", "latitude", "longitude").alias("popup"),
    )


def marker_features(markers: DataFrame) -> DataFrame:
    """GeoJSON Feature text, one per marker with a position: Point at [longitude, latitude]."""
    located = markers.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(
            F.lit("Point").alias("type"),
            F.array(F.col("longitude"), F.col("latitude")).alias("coordinates"),
        ).alias("geometry"),
        F.struct(F.col("popup")).alias("properties"),
    )
    return located.select(F.to_json(feature).alias("value"))


def publish_marker_layer(markers: DataFrame, layer_path: str) -> None:
    """Replace the published layer folder with one GeoJSON Feature per line."""
    marker_features(markers).write.mode("overwrite").text(layer_path)


def read_marker_layer(spark: SparkSession, layer_path: str) -> DataFrame:
    """The published features read back as (longitude, latitude, popup)."""
    features = spark.read.text(layer_path).select(
        F.from_json("value", _FEATURE_SCHEMA).alias("f")
    )
    return features.select(
        F.col("f.geometry.coordinates")[0].alias("longitude"),
        F.col("f.geometry.coordinates")[1].alias("latitude"),
        F.col("f.properties.popup").alias("popup"),
    )
