"""Column functions: geohash encoding, URL prefixes, JSON text of maps, dates from epoch values.

Every function returns a native Spark ``Column`` expression, so it runs inside whole-stage
code generation with no Python worker.
"""

from clickwide.functions.geo import geohash, geo_rowkey, valid_position
from clickwide.functions.text import (url_prefix, map_to_json, is_blank, trim_spaces,
                                      normalise_keyword, utf8_bytes)
from clickwide.functions.time import utc_date, zoned_date, epoch_ms_to_timestamp, utc_hour, ts_to_epoch_ms
