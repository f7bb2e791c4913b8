import math
import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from clickwide.functions import geo_rowkey, geohash, map_to_json, url_prefix, utc_date, zoned_date
from clickwide.functions.geo import GEOHASH_ALPHABET
from clickwide.functions.udfs import normalise_keyword, normalise_keyword_text


def bisection_geohash(lat, lng, precision=5):
    """Textbook geohash by halving intervals, longitude first; edges go to the upper half."""
    lat_lo, lat_hi, lng_lo, lng_hi = -90.0, 90.0, -180.0, 180.0
    bits, even, out, ch = 0, True, [], 0
    while len(out) < precision:
        if even:
            mid = (lng_lo + lng_hi) / 2
            bit = lng >= mid
            lng_lo, lng_hi = (mid, lng_hi) if bit else (lng_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bit = lat >= mid
            lat_lo, lat_hi = (mid, lat_hi) if bit else (lat_lo, mid)
        ch = (ch << 1) | int(bit)
        bits += 1
        even = not even
        if bits == 5:
            out.append(GEOHASH_ALPHABET[ch])
            bits, ch = 0, 0
    return "".join(out)


KNOWN = [
    (57.64911, 10.40744, "u4pru"), (42.6, -5.6, "ezs42"), (39.9042, 116.4074, "wx4g0"),
    (0.0, 0.0, "s0000"), (-1e-20, -1e-20, "7zzzz"), (90.0, 180.0, "zzzzz"), (-90.0, -180.0, "00000"),
]


def test_known_geohashes(spark):
    rows = spark.createDataFrame([(a, b) for a, b, _ in KNOWN], "lat double, lng double").select(
        geohash("lat", "lng").alias("g"), geo_rowkey("lat", "lng").alias("rk")).collect()
    assert [r.g for r in rows] == [g for _, _, g in KNOWN]
    assert [r.rk for r in rows] == [g[::-1] for _, _, g in KNOWN]


def test_invalid_positions_give_null(spark):
    pts = [(None, 1.0), (1.0, None), (float("nan"), 1.0), (1.0, float("nan")), (91.0, 0.0), (0.0, 180.5),
           (-90.1, 0.0)]
    rows = spark.createDataFrame(pts, "lat double, lng double").select(geohash("lat", "lng").alias("g")).collect()
    assert all(r.g is None for r in rows)


def _edge_points(n_random=3000, seed=3):
    rnd = random.Random(seed)
    w = 180.0 / 4096
    pts = []
    for _ in range(400):
        k = rnd.randrange(4097)
        lat = -90.0 + k * w
        j = rnd.randrange(8193)
        lng = -180.0 + j * w
        for dl in (0.0, 1.0, -1.0):
            for dg in (0.0, 1.0, -1.0):
                a = lat if dl == 0 else math.nextafter(lat, dl * math.inf)
                b = lng if dg == 0 else math.nextafter(lng, dg * math.inf)
                if -90 <= a <= 90 and -180 <= b <= 180:
                    pts.append((a, b))
    pts += [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(n_random)]
    return pts


def test_geohash_matches_bisection_on_cell_edges(spark):
    pts = _edge_points()
    got = spark.createDataFrame(pts, "lat double, lng double").select(
        "lat", "lng", geohash("lat", "lng").alias("g")).collect()
    bad = [(r.lat, r.lng, r.g) for r in got if r.g != bisection_geohash(r.lat, r.lng)]
    assert not bad, bad[:5]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.floats(-90, 90, allow_nan=False), st.floats(-180, 180, allow_nan=False)),
                min_size=1, max_size=200))
def test_geohash_property(spark, pts):
    got = spark.createDataFrame(pts, "lat double, lng double").select("lat", "lng", geohash("lat", "lng").alias("g"))
    for r in got.collect():
        assert r.g == bisection_geohash(r.lat, r.lng)


def test_url_prefix(spark):
    cases = [("/a/b/c.html", "/a/b/"), ("/a/b?x=/c/d", "/a/b?x=/c/"), ("http://h.example", "http://"),
             ("abc", None), (None, None), ("", None), ("/", "/"), ("中/文/x", "中/文/")]
    rows = spark.createDataFrame([(c,) for c, _ in cases], "u string").select(url_prefix("u").alias("p")).collect()
    assert [r.p for r in rows] == [e for _, e in cases]


def test_map_to_json(spark):
    df = spark.sql("select map('b','1','c',cast(null as string),'a','2') m union all "
                   "select cast(null as map<string,string>) union all select map('é','中 \"q\"')")
    assert [r[0] for r in df.select(map_to_json("m")).collect()] == [
        '{"a":"2","b":"1"}', "null", '{"é":"中 \\"q\\""}']


def test_dates_follow_the_zone_parameter(spark):
    df = spark.createDataFrame([(1704124800000,), (1704124799999,), (None,)], "ms bigint")
    rows = df.select(utc_date("ms").alias("u"), zoned_date("ms", "Asia/Shanghai").alias("l")).collect()
    assert [(str(r.u), str(r.l)) for r in rows] == [("2024-01-01", "2024-01-02"), ("2024-01-01", "2024-01-01"),
                                                   ("None", "None")]


def test_keyword_normalisation(spark):
    vals = ["ＵＳＢ cable", " usb  CABLE", "　usb\tcable\n", "   ", None]
    rows = spark.createDataFrame([(v,) for v in vals], "k string").select(normalise_keyword("k").alias("n")).collect()
    assert [r.n for r in rows] == ["usb cable", "usb cable", "usb cable", None, None]
    assert normalise_keyword_text("Ａ  b") == "a b"
