"""Where events happened: the nearest street area, and cells looked up in the areas' own datum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from clickwide.functions.datum import EARTH_RADIUS_M, great_circle_m, wgs84_to_bd09
from clickwide.functions.geo import geo_rowkey, valid_position
from clickwide.functions.time import MS_PER_HOUR
from clickwide.operators.hierarchy import flatten_leaves
from clickwide.operators.lookup import bounded_broadcast
from clickwide.operators.sequence import with_neighbour
from clickwide.plans.geo import current_geo_dimension
from clickwide.session import checkpoint_root
from clickwide.sources.tables import read_table

AREA_COLUMNS = ["leaf_id", "province", "city", "region"]


def _cube(lat: Column, lng: Column, side: float) -> list[Column]:
    """The cube of ``side`` metres that a position on the globe is in."""
    lat, lng = F.radians(lat), F.radians(lng)
    return [F.floor(part * (EARTH_RADIUS_M / side)) for part in (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))]


def nearest_areas(positions: DataFrame, areas: DataFrame, max_distance_m: float = 50_000.0) -> DataFrame:
    """The nearest of ``areas`` (leaf_id, province, city, region, area_lat, area_lng) to each
    different position (lat, lng), with distance_m; none for positions that have none within reach.

    Space is cut into cubes, so there are no seams at the poles or at longitude 180. What lies
    within a cube's side of a position is in its cube or one of the 26 around it: if the nearest
    area found there is that near, no other is nearer. Otherwise the search goes on with larger
    cubes. Of areas at the same distance the smallest leaf_id wins.
    """
    checkpoint_root(positions.sparkSession)
    steps = F.array(*(F.lit(k) for k in (-1, 0, 1)))
    todo = positions.select("lat", "lng").distinct().checkpoint()
    found = None
    for side in (max_distance_m / 50, max_distance_m / 7, max_distance_m):
        around = areas.select("*", *(cube.alias(f"_{k}") for k, cube in enumerate(_cube(F.col("area_lat"), F.col("area_lng"), side))))
        for k in range(3):  # the few areas are copied to the cubes around them, not the positions
            around = around.withColumn("_step", F.explode(steps)).withColumn(f"_{k}", F.col(f"_{k}") + F.col("_step")).drop("_step")
        keyed = todo.select("*", *(cube.alias(f"_{k}") for k, cube in enumerate(_cube(F.col("lat"), F.col("lng"), side))))
        distance = great_circle_m(F.col("lat"), F.col("lng"), F.col("area_lat"), F.col("area_lng"))
        best = (keyed.join(around, ["_0", "_1", "_2"]).groupBy("lat", "lng")
                .agg(F.min(F.struct(distance.alias("distance_m"), *AREA_COLUMNS)).alias("best"))
                .where(F.col("best.distance_m") <= side).checkpoint())
        found = best if found is None else found.unionByName(best)
        todo = todo.join(best, ["lat", "lng"], "left_anti").checkpoint()
        if todo.isEmpty():
            break
    return found.select("lat", "lng", "best.*")


def event_nearest_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with the street area nearest to it, up to 50 km away."""
    areas = read_table(spark, data_dir, "areas")
    places = areas.select(F.col("id").alias("leaf_id"), F.col("bd09_lat").alias("area_lat"), F.col("bd09_lng").alias("area_lng"))
    streets = flatten_leaves(areas).where("geohash IS NOT NULL").select(*AREA_COLUMNS).join(places, "leaf_id")
    events = read_table(spark, data_dir, "keyed_events").select("kafka_partition", "kafka_offset", "lat", "lng")
    nearest = nearest_areas(events.where(valid_position("lat", "lng")), streets)
    return events.join(nearest, ["lat", "lng"], "left").select("kafka_partition", "kafka_offset", *AREA_COLUMNS, "distance_m")


def event_datum_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event's area by its position in the areas' datum, and whether that changes its cell.

    Returns the message key, the position as sent and in BD-09, the row key of the cell by each
    (NULL for an invalid position), ``moved``, and the area of the corrected cell.
    """
    events = read_table(spark, data_dir, "keyed_events").select("kafka_partition", "kafka_offset", "lat", "lng")
    there = F.when(valid_position("lat", "lng"), wgs84_to_bd09(F.col("lat"), F.col("lng")))
    placed = (events.withColumn("there", there).select(
        "kafka_partition", "kafka_offset", "lat", "lng", F.col("there.lat").alias("bd09_lat"), F.col("there.lng").alias("bd09_lng"))
        .withColumn("sent_cell", geo_rowkey("lat", "lng")).withColumn("geohash", geo_rowkey("bd09_lat", "bd09_lng")))
    areas = bounded_broadcast(current_geo_dimension(spark, data_dir))
    return placed.join(areas, "geohash", "left").select(
        "kafka_partition", "kafka_offset", "lat", "lng", "bd09_lat", "bd09_lng", "sent_cell", F.col("geohash").alias("corrected_cell"),
        (~F.col("sent_cell").eqNullSafe(F.col("geohash"))).alias("moved"), "province", "city", "region")


def impossible_trips(events: DataFrame, min_distance_m: float, max_speed: float) -> DataFrame:
    """Events further from the event before them, of the same username, than ``max_speed`` (metres a
    second) allows, and at least ``min_distance_m``; only events with a time and a position count.

    An account's events are ordered hour by hour, so a busy one is spread over many tasks.
    """
    placed = events.where(F.col("username").isNotNull() & F.col("eventTime").isNotNull() & valid_position("lat", "lng")
                          & ~((F.col("lat") == 0) & (F.col("lng") == 0)))
    placed = placed.select("username", "eventTime", "kafka_partition", "kafka_offset", "lat", "lng")
    pairs = with_neighbour(placed, "username", "eventTime", ["kafka_partition", "kafka_offset", "lat", "lng"], "prev", "p",
                           MS_PER_HOUR, ties=2).where("p IS NOT NULL")
    trips = pairs.select("kafka_partition", "kafka_offset", "username", F.col("p.kafka_partition").alias("prev_partition"),
                         F.col("p.kafka_offset").alias("prev_offset"),
                         great_circle_m(F.col("p.lat"), F.col("p.lng"), F.col("lat"), F.col("lng")).alias("distance_m"),
                         (F.col("eventTime") - F.col("p.eventTime")).alias("elapsed_ms"))
    return trips.where((F.col("distance_m") >= min_distance_m) & (F.col("distance_m") > F.col("elapsed_ms") / 1000 * max_speed))


def impossible_travel_report(spark: SparkSession, data_dir: str, min_distance_m: float = 100_000.0,
                             max_speed: float = 250.0) -> DataFrame:
    """Successive events of one account that lie further apart than anyone can travel in the time
    between them, a sign of stolen or shared accounts."""
    return impossible_trips(read_table(spark, data_dir, "keyed_events"), min_distance_m, max_speed)
