"""Explicit schemas of every input, dimension and output table."""

from pyspark.sql import types as T

MEMBER_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("create_time", T.TimestampNTZType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("birthday", T.DateType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("source_type", T.IntegerType()),
]
MEMBER = T.StructType(MEMBER_FIELDS)
MEMBER_COLUMNS = [f.name for f in MEMBER_FIELDS]
# The ten profile fields the user dimension keeps besides its key.
PROFILE_COLUMNS = [c for c in MEMBER_COLUMNS if c != "username"]

AREAS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("parentid", T.LongType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("areaname", T.StringType()),
    T.StructField("bd09_lat", T.DoubleType()),
    T.StructField("bd09_lng", T.DoubleType()),
])

GEO_F = T.StructType([
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
])
GEO_DIM = T.StructType([T.StructField("geohash", T.StringType()), T.StructField("f", GEO_F)])

PAGE_F = T.StructType([T.StructField("pt", T.StringType()), T.StructField("sv", T.StringType())])
PAGE_DIM = T.StructType([T.StructField("url_prefix", T.StringType()), T.StructField("f", PAGE_F)])

USER_F = T.StructType([f for f in MEMBER_FIELDS if f.name != "username"])
USER_DIM = T.StructType([T.StructField("username", T.StringType()), T.StructField("f", USER_F)])

MEMBER_CHANGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("before", MEMBER),
    T.StructField("after", MEMBER),
])

PROPERTIES = T.MapType(T.StringType(), T.StringType())

EVENT_FIELDS = [
    T.StructField("username", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("eventId", T.StringType()),
    T.StructField("eventTime", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("release_channel", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("properties", PROPERTIES),
]
MALL_EVENTS = T.StructType(EVENT_FIELDS + [T.StructField("ingest_ts", T.TimestampType())])
EVENT_COLUMNS = [f.name for f in MALL_EVENTS.fields]

EVENT_JSON = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

_MESSAGE_KEY = [T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType())]
KEYED_EVENTS = T.StructType([*_MESSAGE_KEY, *MALL_EVENTS.fields])
MEMBER_TX_CHANGES = T.StructType([*MEMBER_CHANGES.fields, T.StructField("tx_id", T.LongType()),
                                  T.StructField("tx_changes", T.IntegerType())])

DECODED_EVENTS = T.StructType(
    [T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType())]
    + EVENT_FIELDS + [T.StructField("ingest_ts", T.TimestampType())])

WIDE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("release_channel", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("properties", PROPERTIES),
    T.StructField("register_phone", T.StringType()),
    T.StructField("user_status", T.IntegerType()),
    T.StructField("register_time", T.TimestampNTZType()),
    T.StructField("register_gender", T.IntegerType()),
    T.StructField("register_birthday", T.DateType()),
    T.StructField("register_province", T.StringType()),
    T.StructField("register_city", T.StringType()),
    T.StructField("register_job", T.StringType()),
    T.StructField("register_source_type", T.IntegerType()),
    T.StructField("gps_province", T.StringType()),
    T.StructField("gps_city", T.StringType()),
    T.StructField("gps_region", T.StringType()),
    T.StructField("page_type", T.StringType()),
    T.StructField("page_service", T.StringType()),
])
WIDE_COLUMNS = [f.name for f in WIDE.fields]

# Warehouse row: the area columns first, then the event day, then the other wide
# columns in wide order, with properties as JSON text.
WAREHOUSE_COLUMNS = (["gps_province", "gps_city", "gps_region", "dt"]
                     + [c for c in WIDE_COLUMNS if c not in ("gps_province", "gps_city", "gps_region")])

# Declared widths of the warehouse string columns, in UTF-8 bytes.
WAREHOUSE_WIDTHS = {
    "gps_province": 16, "gps_city": 16, "gps_region": 16,
    "event_id": 10, "properties": 40,
    "username": 20, "session_id": 20, "release_channel": 20, "device_type": 20,
    "register_phone": 20, "register_province": 20, "register_city": 20, "register_job": 20,
    "page_type": 20, "page_service": 20,
}

TABLE_SCHEMAS = {
    "areas": AREAS,
    "page_catalog": PAGE_DIM,
    "geo_area_dim": GEO_DIM,
    "member_changes": MEMBER_CHANGES,
    "mall_events": MALL_EVENTS,
    "event_json": EVENT_JSON,
    "keyed_events": KEYED_EVENTS,
    "member_tx_changes": MEMBER_TX_CHANGES,
}
