"""SQL names for the column functions, so that jobs can also be written in Spark SQL.

``register_functions`` creates session-scoped SQL functions whose bodies are plain SQL
expressions; Spark inlines them into the plan like any built-in expression. The geohash body
is generated from the same character table as the column function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwide.functions.geo import _CHAR_TABLE, _char_layout


def _geohash_sql(precision: int = 5) -> str:
    bits = 5 * precision
    lng_bits, lat_bits = (bits + 1) // 2, bits // 2
    lat_cells, lng_cells = 1 << lat_bits, 1 << lng_bits
    y = f"least(floor(lat / {180.0 / lat_cells!r}) + {lat_cells // 2}, {lat_cells - 1})"
    x = f"least(floor(lng / {360.0 / lng_cells!r}) + {lng_cells // 2}, {lng_cells - 1})"
    axes = (x, y)
    chars = []
    for (a_axis, a_low), (b_axis, b_low) in _char_layout(precision):
        idx = f"((shiftright({axes[a_axis]}, {a_low}) & 7) * 4 + (shiftright({axes[b_axis]}, {b_low}) & 3) + 1)"
        chars.append(f"substring('{_CHAR_TABLE}', CAST({idx} AS INT), 1)")
    valid = ("lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng) "
             "AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180")
    return f"CASE WHEN {valid} THEN concat({', '.join(chars)}) END"


SQL_FUNCTIONS = {
    "geohash5": ("lat DOUBLE, lng DOUBLE", "STRING", _geohash_sql(5)),
    "geo_rowkey5": ("lat DOUBLE, lng DOUBLE", "STRING", f"reverse({_geohash_sql(5)})"),
    "url_prefix": ("url STRING", "STRING",
                   "CASE WHEN instr(reverse(url), '/') > 0 "
                   "THEN substr(url, 1, length(url) - instr(reverse(url), '/') + 1) END"),
    "map_to_json": ("m MAP<STRING, STRING>", "STRING",
                    "coalesce(to_json(map_from_entries(sort_array(map_entries("
                    "map_filter(m, (k, v) -> v IS NOT NULL))))), 'null')"),
    "utc_date": ("ms BIGINT", "DATE", "date_from_unix_date(CAST(floor(ms / 86400000) AS INT))"),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Create the SQL functions in the session; returns their names."""
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(SQL_FUNCTIONS)


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Name each relation as a temporary view for SQL queries."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
