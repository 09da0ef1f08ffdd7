"""Folders that compaction left behind: files no table points to any more."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _folders_above(path: str) -> Column:
    """Every folder that holds ``path``, at any depth: what stands before each '/'."""
    return F.expr(f"transform(sequence(1, size(split({path}, '/')) - 1), "
                  f"n -> array_join(slice(split({path}, '/'), 1, n), '/'))")


def unused_folders(locations: DataFrame, files: DataFrame) -> DataFrame:
    """Folders that tables once pointed to and that still hold files, with what they hold and since when they are unused.

    A location holds until the next row of its table; null means dropped. A
    folder is left out if it equals, contains or lies inside the location any
    table points to now. Containment is matched on whole folder names by
    joining on parent paths, so ``/x/v1`` does not contain ``/x/v10``.
    """
    in_time = Window.partitionBy("table_name").orderBy("set_at")
    spans = (
        locations.dropDuplicates(["table_name", "set_at"])
        .select("table_name", "set_at", F.rtrim("location", F.lit("/")).alias("folder"))
        .select("folder", F.lead(F.struct("set_at", "folder")).over(in_time).alias("next"))
        .where("folder IS NOT NULL")
    )
    current = spans.where("next IS NULL").select("folder").distinct()
    # Setting a table to the same folder again does not release it.
    released = spans.where("next IS NOT NULL AND NOT folder <=> next.folder").groupBy("folder").agg(
        F.max("next.set_at").alias("released_at"))
    around = current.select(F.explode(_folders_above("folder")).alias("folder")).union(current).distinct()
    inside = released.select("folder", F.explode(_folders_above("folder")).alias("above")).join(
        current.withColumnRenamed("folder", "above"), "above", "left_semi").select("folder").distinct()
    unused = released.join(around, "folder", "left_anti").join(inside, "folder", "left_anti")
    held = files.dropDuplicates(["path"]).select(F.explode(_folders_above("path")).alias("folder"), "bytes", "modified_at")
    return held.join(unused, "folder").groupBy("folder", "released_at").agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"), F.max("modified_at").alias("last_modified"))
