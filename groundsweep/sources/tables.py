"""Reading the landed tables of a folder, and the job's working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from groundsweep.schema import HISTORY_SCHEMA, LANDED_READING_SCHEMA, TRANSPORT_SCHEMA

READINGS = "readings"
SENSOR_LINES = "sensor_lines"
SENSOR_MESSAGES = "sensor_messages"
DETECTION_HISTORY = "detection_history"
TABLE_LOCATIONS = "table_locations"
STORED_FILES = "stored_files"

DECLARED = {
    READINGS: LANDED_READING_SCHEMA,
    SENSOR_LINES: TRANSPORT_SCHEMA,
    SENSOR_MESSAGES: TRANSPORT_SCHEMA,
    DETECTION_HISTORY: HISTORY_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table, ``<folder>/<name>.parquet``, with its declared schema."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(folder, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name a folder every executor can reach.
    Only a local session without the setting gets a fresh folder of its
    own, which is then registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="groundsweep-")
    sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/groundsweep/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table in a new shared folder and read it back.

    What follows does not recompute ``df``, also when executors are lost. The
    folder stays for whoever empties the checkpoint folder.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
