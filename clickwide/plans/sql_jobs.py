"""The geo dimension build written in Spark SQL over temporary views.

Teams that keep their jobs as SQL text can run this form; it computes exactly what
``plans.geo.build_geo_dimension`` computes, with the same SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwide.functions.sql import register_functions, register_views
from clickwide.sources.tables import read_table

#: Names above each district are looked up once, so that the many streets join one table.
CELL_NAMES = """
WITH district AS (
  SELECT d.id, named_struct('province', p.areaname, 'city', c.areaname, 'region', d.areaname) AS names
  FROM areas AS d, areas AS c, areas AS p
  WHERE c.id = d.parentid AND p.id = c.parentid
), cell AS (
  SELECT geo_rowkey5(street.bd09_lat, street.bd09_lng) AS geohash, min(district.names) AS names
  FROM areas AS street INNER JOIN district ON district.id = street.parentid
  WHERE street.level = 4
  GROUP BY ALL
)
SELECT geohash, names.province, names.city, ifnull(names.region, '') AS region
FROM cell
WHERE geohash IS NOT NULL AND length(trim(names.province)) > 0 AND length(trim(names.city)) > 0
"""


def geo_dimension_sql(spark: SparkSession, areas: DataFrame) -> DataFrame:
    """Run the SQL form of the geo build over ``areas``."""
    register_functions(spark)
    register_views(spark, {"areas": areas})
    return spark.sql(CELL_NAMES)


def geo_dimension_build_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo_dimension_sql(spark, read_table(spark, data_dir, "areas"))
