"""Stored detections that lie close together: pairs within a distance, and sites joined by chains of links.

Positions are placed in a grid of cubes through the earth, not in a grid of
degrees, so the date line and the poles need no rule of their own: two places
no further apart than a cube's edge lie in the same cube or in touching ones.
Each detection is compared only with those cubes. A crowded cube, such as one
position sensed thousands of times, is cut into blocks that are compared block
by block, so no task has to hold all of it.

A detection is a distinct row of history; rows without a valid position take
no part.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundsweep.functions.rules import ACTION_BY_ALARM, DEFAULT_ACTION
from groundsweep.operators.components import connected_components

EARTH_RADIUS_M = 6_371_000.0
#: Detections of one cube that are compared at once with as many others.
BLOCK = 2048
#: Columns that put the two sides of a pair in order; the rest of a row breaks ties.
PAIR_COLUMNS = ["latitude", "longitude", "stream_id", "batch_id", "alarm", "mine_status"]
#: Actions, the most urgent first.
URGENCY = [*ACTION_BY_ALARM.values(), DEFAULT_ACTION]

# A cube itself and one of each two opposite neighbours: every touching pair of cubes is met once.
_STEPS = [s for s in itertools.product((-1, 0, 1), repeat=3) if s >= (0, 0, 0)]


def distance_m(latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column) -> Column:
    """Great-circle distance in metres between two positions in degrees."""
    lat_a, lon_a, lat_b, lon_b = (c.cast("double") for c in (latitude_a, longitude_a, latitude_b, longitude_b))
    # Degrees are subtracted before they are converted: the difference of two stored positions is exact.
    north, east = F.radians(lat_b - lat_a) / 2, F.radians(lon_b - lon_a) / 2
    half = F.pow(F.sin(north), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(east), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _chord(arc_m: float) -> float:
    """Straight distance between two places ``arc_m`` apart along the surface."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def _cube(edge: float) -> Column:
    """The cube of the given edge that holds a position."""
    lat, lon = F.radians(F.col("latitude").cast("double")), F.radians(F.col("longitude").cast("double"))
    sides = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return F.struct(*[F.floor(v * (EARTH_RADIUS_M / edge)).alias(name) for name, v in sides.items()])


def located_detections(history: DataFrame) -> DataFrame:
    """The distinct rows of history that have a valid position."""
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return history.where(valid).distinct()


def _close_pairs(items: DataFrame, max_m: float, block: int) -> DataFrame:
    """Pairs ``a``, ``b`` of rows with a position, at most ``max_m`` apart, with ``distance_m``; each pair once.

    Rows must be distinct. ``a`` and ``b`` are structs of all columns.
    """
    edge = max(_chord(max_m), 1.0) * (1 + 1e-9) + 1e-6
    row = F.struct(*items.columns).alias("row")
    placed = items.select(row, _cube(edge).alias("cube"))
    steps = F.array(*[F.struct(*[F.lit(v).cast("long").alias(n) for n, v in zip("xyz", s)]) for s in _STEPS])

    def neighbours(rows: DataFrame, *keep: str) -> DataFrame:
        return rows.select(*keep, "cube", F.explode(steps).alias("step")).select(
            *keep, F.struct(*[(F.col(f"cube.{n}") + F.col(f"step.{n}")).alias(n) for n in "xyz"]).alias("cube"),
            F.expr("step.x = 0 AND step.y = 0 AND step.z = 0").alias("same"))

    # How many rows are compared with those of a cube; only crowded cubes are cut.
    met = neighbours(placed.groupBy("cube").count(), "count").groupBy("cube").agg(F.sum("count").alias("met"))
    crowded = met.where(F.col("met") > block).select("cube", F.ceil(F.col("met") / block).alias("parts"))

    def in_blocks(rows: DataFrame, mine: str, other: str) -> DataFrame:
        parts = F.coalesce("parts", F.lit(1))
        cut = rows.join(crowded, "cube", "left").withColumn(mine, F.pmod(F.xxhash64("row"), parts))
        return cut.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts")

    a = in_blocks(placed, "i", "j").withColumnRenamed("row", "a")
    b = in_blocks(neighbours(placed, "row"), "j", "i").withColumnRenamed("row", "b")
    # Spark's estimate leaves out that rows were multiplied, so it would broadcast a side many times too large.
    pairs = a.join(b.hint("merge"), ["cube", "i", "j"]).where(~F.col("same") | (F.col("a") < F.col("b")))
    apart = distance_m(*[F.col(c) for c in ("a.latitude", "a.longitude", "b.latitude", "b.longitude")])
    return pairs.select("a", "b", apart.alias("distance_m")).where(F.col("distance_m") <= max_m)


def detections_near(history: DataFrame, max_distance_m: float = 3.0, block: int = BLOCK) -> DataFrame:
    """Every pair of different detections at most ``max_distance_m`` apart, southern side first."""
    found = located_detections(history)
    found = found.select(*PAIR_COLUMNS, *[c for c in found.columns if c not in PAIR_COLUMNS])
    pairs = _close_pairs(found, max_distance_m, block)
    first, second = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return pairs.select(first, second, "distance_m").select(
        *[F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in "ab" for c in PAIR_COLUMNS], "distance_m")


def hazard_sites(history: DataFrame, link_m: float = 3.0, block: int = BLOCK) -> DataFrame:
    """Detections joined by chains of links of at most ``link_m``, one row a site.

    Positions are taken once, however many detections they have. Those in one
    small cube, whose diagonal is ``link_m``, belong together without a test,
    so only links between such cubes are kept and no list of all pairs arises.
    A site is named by its southernmost detection, of several the westernmost.
    """
    small = _cube(max(_chord(link_m), 1e-3) / math.sqrt(3) * (1 - 1e-6)) if link_m > 0 else F.struct("latitude", "longitude")
    found = located_detections(history).withColumn("part", small)
    urgency = F.coalesce(F.array_position(F.array(*map(F.lit, URGENCY)), F.col("mine_status")), F.lit(0))
    parts = found.groupBy("part", "stream_id", "batch_id").agg(
        F.min(F.struct("latitude", "longitude")).alias("place"), F.count(F.lit(1)).alias("detections"),
        F.min(F.when(urgency > 0, urgency).otherwise(len(URGENCY))).alias("urgency"))
    places = found.select("latitude", "longitude", "part").distinct()
    links = _close_pairs(places, link_m, block).select(F.col("a.part").alias("a"), F.col("b.part").alias("b"))
    sites = connected_components(links.where("a <> b").distinct())
    return (
        parts.join(sites, parts.part == sites.node, "left").groupBy(F.coalesce("component", "part").alias("site")).agg(
            F.min("place").alias("place"), F.sum("detections").alias("detections"),
            F.count_distinct("stream_id", "batch_id").alias("batches"), F.min("urgency").alias("urgency"))
        .select("place.latitude", "place.longitude", "detections", "batches",
                F.element_at(F.array(*map(F.lit, URGENCY)), F.col("urgency").cast("int")).alias("mine_status"))
    )
