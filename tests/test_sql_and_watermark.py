import os
import tempfile

from pyspark.sql import functions as F

from clickwide.functions import geohash, map_to_json, url_prefix, utc_date
from clickwide.functions.sql import register_functions
from clickwide.plans.geo import build_geo_dimension
from clickwide.plans.sql_jobs import geo_dimension_build_sql
from clickwide.sources.tables import read_table
from tests.support import normalise


def test_sql_functions_equal_column_functions(spark, data_dir):
    register_functions(spark)
    ev = read_table(spark, data_dir, "mall_events")
    ev.createOrReplaceTempView("ev_for_sql")
    via_sql = spark.sql("SELECT geohash5(lat, lng), geo_rowkey5(lat, lng), url_prefix(properties['url']), "
                        "map_to_json(properties), utc_date(eventTime) FROM ev_for_sql")
    via_cols = ev.select(geohash("lat", "lng"), F.reverse(geohash("lat", "lng")),
                         url_prefix(F.col("properties")["url"]), map_to_json("properties"), utc_date("eventTime"))
    assert normalise(via_sql.collect()) == normalise(via_cols.collect())


def test_sql_geo_build_equals_dataframe_build(spark, data_dir):
    sql_rows = geo_dimension_build_sql(spark, data_dir).collect()
    df_rows = build_geo_dimension(read_table(spark, data_dir, "areas")).collect()
    assert normalise(sql_rows) == normalise(df_rows)
