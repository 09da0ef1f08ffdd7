"""Jobs on where stored detections lie: close pairs and hazard sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundsweep.operators import proximity
from groundsweep.sources.tables import DETECTION_HISTORY, read_table

# Distinct detections with a valid position, numbered, and every pair of them at most three metres apart.
_CLOSE_PAIRS_SQL = """
WITH RECURSIVE found AS (
  SELECT *, row_number() OVER (ORDER BY latitude, longitude, stream_id, batch_id, alarm, mine_status) AS id
  FROM (SELECT DISTINCT * FROM detection_history
        WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
), pairs AS (
  SELECT a.id AS a, b.id AS b, 2 * 6371000 * asin(sqrt(least(1,
    pow(sin(radians(b.latitude::DOUBLE - a.latitude::DOUBLE) / 2), 2) + cos(radians(a.latitude::DOUBLE))
    * cos(radians(b.latitude::DOUBLE)) * pow(sin(radians(b.longitude::DOUBLE - a.longitude::DOUBLE) / 2), 2)))) AS distance_m
  FROM found a JOIN found b ON a.id < b.id AND abs(a.latitude - b.latitude) < 0.0001
), near AS (SELECT * FROM pairs WHERE distance_m <= 3)
"""


def detections_near(spark: SparkSession, tables: str, max_distance_m: float = 3.0) -> DataFrame:
    """Pairs of stored detections within a distance of each other, to plan clearing lanes."""
    return proximity.detections_near(read_table(spark, tables, DETECTION_HISTORY), max_distance_m)


DETECTIONS_NEAR_SQL = _CLOSE_PAIRS_SQL + """
SELECT a.latitude, a.longitude, a.stream_id, a.batch_id, a.alarm, a.mine_status,
  b.latitude, b.longitude, b.stream_id, b.batch_id, b.alarm, b.mine_status, distance_m
FROM near JOIN found a ON near.a = a.id JOIN found b ON near.b = b.id
"""


def hazard_sites(spark: SparkSession, tables: str, link_m: float = 3.0) -> DataFrame:
    """Stored detections merged into hazard sites, with the most urgent action at each."""
    return proximity.hazard_sites(read_table(spark, tables, DETECTION_HISTORY), link_m)


HAZARD_SITES_SQL = _CLOSE_PAIRS_SQL + """, links AS (
  SELECT a, b FROM near UNION ALL SELECT b, a FROM near
), reach AS (
  SELECT id AS node, id AS root FROM found UNION SELECT l.b, r.root FROM reach r JOIN links l ON l.a = r.node
), sites AS (SELECT node, min(root) AS site FROM reach GROUP BY node)
SELECT first(latitude ORDER BY latitude, longitude), first(longitude ORDER BY latitude, longitude),
  CAST(count(*) AS BIGINT), CAST(count(DISTINCT (stream_id, batch_id)) AS BIGINT),
  CASE WHEN bool_or(mine_status = 'ALERT:Start Detonation') THEN 'ALERT:Start Detonation'
       WHEN bool_or(mine_status = 'Start Detonation after High Alarm') THEN 'Start Detonation after High Alarm'
       ELSE 'More data needed' END
FROM found JOIN sites ON id = node GROUP BY site
"""
