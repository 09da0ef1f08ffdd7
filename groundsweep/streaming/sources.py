"""Streaming sources: a Kafka topic, or landed files replayed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundsweep.schema import LANDED_READING_SCHEMA, TRANSPORT_SCHEMA


def kafka_records(spark: SparkSession, brokers: str, topic: str,
                  starting_offsets: str = "earliest") -> DataFrame:
    """Transport records of one Kafka topic (needs Spark's Kafka connector on the classpath)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .select(*TRANSPORT_SCHEMA.fieldNames())
    )


def file_stream(spark: SparkSession, path: str, schema, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream with a declared schema, oldest files first.

    ``glob`` keeps only matching file names, so one table of a folder of
    tables can be streamed on its own.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def transport_stream(spark: SparkSession, path: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed transport records (the Kafka row layout) replayed as a stream."""
    return file_stream(spark, path, TRANSPORT_SCHEMA, glob, max_files_per_trigger)


def readings_stream(spark: SparkSession, path: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed nested readings replayed as a stream."""
    return file_stream(spark, path, LANDED_READING_SCHEMA, glob, max_files_per_trigger)
