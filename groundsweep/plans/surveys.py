"""Jobs on survey work: when each probe worked and which parts of the field it covered."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from groundsweep.operators import surveys
from groundsweep.plans.common import flat_readings, with_flat


def survey_passes(spark: SparkSession, tables: str, pause: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Each probe's readings split into survey passes at its pauses."""
    return surveys.survey_passes(flat_readings(spark, tables), pause)


SURVEY_PASSES_SQL = with_flat("""
SELECT guid, min(received_at), max(received_at), CAST(count(*) AS BIGINT),
  CAST(count_if(coalesce(confidence > 2, false)) AS BIGINT), CAST(count_if(coalesce(confidence <= 2, false)) AS BIGINT)
FROM (SELECT *, sum(starts) OVER (PARTITION BY guid ORDER BY received_at) AS pass FROM (
  SELECT *, CASE WHEN received_at - lag(received_at) OVER (PARTITION BY guid ORDER BY received_at) <= INTERVAL 10 MINUTE
                 THEN 0 ELSE 1 END AS starts FROM flat))
GROUP BY guid, pass
""")


def survey_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """How densely and how recently each cell of the field has been searched."""
    return surveys.survey_coverage(flat_readings(spark, tables))


SURVEY_COVERAGE_SQL = with_flat("""
, inside AS (
  SELECT *, CAST(round(latitude * 1000000) AS BIGINT) // 1000 AS y, CAST(round(longitude * 1000000) AS BIGINT) // 1000 AS x
  FROM flat WHERE round(latitude, 6) BETWEEN 13.82 AND 13.842828 AND round(longitude, 6) BETWEEN 109.0 AND 109.136699
)
SELECT lat_cell, lon_cell, CAST(count(y) AS BIGINT), CAST(count_if(coalesce(confidence > 2, false)) AS BIGINT),
  CAST(count(DISTINCT guid) AS BIGINT), max(received_at)
FROM range(13820, 13843) a(lat_cell) CROSS JOIN range(109000, 109137) b(lon_cell)
LEFT JOIN inside ON y = lat_cell AND x = lon_cell
GROUP BY lat_cell, lon_cell
""")
