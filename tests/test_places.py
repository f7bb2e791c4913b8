import math
import random

from pyspark.sql import functions as F

from clickwide.functions.datum import bd09_to_wgs84, great_circle_m, wgs84_to_bd09
from clickwide.plans.places import event_datum_correction, nearest_areas


def metres(a, b):
    (p, x), (q, y) = (tuple(map(math.radians, point)) for point in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_area_equals_a_search_of_all(spark):
    rng = random.Random(4)
    centres = [(31.2, 121.5), (0.0, 180.0), (0.0, -180.0), (89.99, 0.0), (-89.9, 77.0), (45.0, 0.0)]

    def near(spread):
        lat, lng = rng.choice(centres)
        return max(-89.999, min(89.999, lat + rng.gauss(0, spread))), (lng + rng.gauss(0, spread * 5) + 180) % 360 - 180

    places = {k: near(0.2) for k in range(1, 150)}
    places |= {k + 1000: places[k] for k in range(1, 20)}  # areas at the same place
    areas = spark.createDataFrame([(k, "p", None, " ", *place) for k, place in places.items()],
                                  "leaf_id long, province string, city string, region string, area_lat double, area_lng double")
    spots = [near(0.3) for _ in range(300)] + list(places.values())[:30] + [(10.0, 10.0)]
    found = {(r.lat, r.lng): (r.leaf_id, r.distance_m)
             for r in nearest_areas(spark.createDataFrame(spots, "lat double, lng double"), areas).collect()}
    for spot in spots:
        distance, leaf = min((round(metres(spot, place), 6), k) for k, place in places.items())
        if distance > 50_000:
            assert spot not in found
        else:
            assert found[spot][0] == leaf and abs(found[spot][1] - distance) < 1e-3


def test_datum_there_and_back_is_exact_to_a_centimetre(spark):
    rng = random.Random(5)
    spots = spark.createDataFrame([(rng.uniform(18, 53), rng.uniform(74, 135)) for _ in range(500)], "lat double, lng double")
    there = spots.withColumn("b", wgs84_to_bd09(F.col("lat"), F.col("lng")))
    back = there.withColumn("w", bd09_to_wgs84(F.col("b.lat"), F.col("b.lng"))).select(
        great_circle_m(F.col("lat"), F.col("lng"), F.col("w.lat"), F.col("w.lng")).alias("off"),
        great_circle_m(F.col("lat"), F.col("lng"), F.col("b.lat"), F.col("b.lng")).alias("shift"))
    worst = back.agg(F.max("off"), F.min("shift"), F.max("shift")).first()
    assert worst[0] < 0.01 and 100 < worst[1] < worst[2] < 2500


def test_some_events_change_their_cell(spark, data_dir):
    found = event_datum_correction(spark, data_dir)
    moved = found.groupBy("moved").count().collect()
    assert {row.moved for row in moved} == {True, False}
    assert found.where("corrected_cell IS NULL AND moved AND sent_cell IS NULL").isEmpty()
