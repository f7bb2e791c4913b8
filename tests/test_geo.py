import os
import tempfile

from clickwide.plans.geo import build_geo_dimension, bulk_put, from_keyed_geo, load_geo_dimension
from clickwide.schemas import AREAS, GEO_DIM

BEIJING = (39.9042, 116.4074)   # cell wx4g0, row key 0g4xw
MADRID = (42.6, -5.6)           # cell ezs42, row key 24sze
AALBORG = (57.64911, 10.40744)  # cell u4pru, row key urp4u


def _areas(spark, rows):
    return spark.createDataFrame(rows, AREAS)


def test_rank_first_then_filter(spark):
    rows = [
        (1, 0, 1, "Pro", None, None), (10, 1, 2, "City", None, None), (100, 10, 3, None, None, None),
        (1000, 100, 4, "leaf a", *BEIJING),
        (2, 0, 1, " ", None, None), (20, 2, 2, "City2", None, None), (200, 20, 3, "D2", None, None),
        (2000, 200, 4, "leaf b", *BEIJING),
        (3, 0, 1, "Qing", None, None), (30, 3, 2, "Zed", None, None), (31, 3, 2, "Abc", None, None),
        (300, 30, 3, "R1", None, None), (310, 31, 3, "R2", None, None),
        (3000, 300, 4, "leaf c", *MADRID), (3100, 310, 4, "leaf d", *MADRID),
        (4, 0, 1, "平河省", None, None), (40, 4, 2, "兴川市\t", None, None), (400, 40, 3, "云区", None, None),
        (4000, 400, 4, "leaf e", *AALBORG),
        (5000, 999, 4, "orphan", *AALBORG),
        (6000, 400, 4, "no lat", None, 1.0),
    ]
    got = {r.geohash: (r.province, r.city, r.region) for r in build_geo_dimension(_areas(spark, rows)).collect()}
    # The blank province sorts first and wins its cell, so the whole cell is dropped.
    assert "0g4xw" not in got
    assert got["24sze"] == ("Qing", "Abc", "R2")
    assert got["urp4u"] == ("平河省", "兴川市\t", "云区")
    assert len(got) == 2


def test_null_region_becomes_empty(spark):
    rows = [(1, 0, 1, "P", None, None), (10, 1, 2, "C", None, None), (100, 10, 3, None, None, None),
            (1000, 100, 4, "x", *BEIJING)]
    got = build_geo_dimension(_areas(spark, rows)).collect()
    assert [(r.geohash, r.region) for r in got] == [("0g4xw", "")]


def test_bulk_put_keeps_absent_keys_and_is_idempotent(spark):
    old = spark.createDataFrame([("kkkkk", ("OldP", "OldC", "OldR")), ("0g4xw", ("X", "Y", "Z"))], GEO_DIM)
    fresh = spark.createDataFrame([("0g4xw", "P", "C", ""), ("24sze", "Q", "A", "R")],
                                  "geohash string, province string, city string, region string")
    once = bulk_put(old, fresh)
    twice = bulk_put(once, fresh)
    expect = {("kkkkk", "OldP", "OldC", "OldR"), ("0g4xw", "P", "C", ""), ("24sze", "Q", "A", "R")}
    assert {tuple(r) for r in from_keyed_geo(once).collect()} == expect
    assert {tuple(r) for r in from_keyed_geo(twice).collect()} == expect
    assert from_keyed_geo(twice).count() == 3


def test_new_load_leaves_readers_of_the_old_one_alone(spark):
    root = tempfile.mkdtemp(prefix="geo-loads-")
    leaf = [(1, 0, 1, "P", None, None), (10, 1, 2, "C", None, None), (100, 10, 3, "R", None, None), (1000, 100, 4, "x", *BEIJING)]
    first = load_geo_dimension(_areas(spark, leaf), os.path.join(root, "1"))
    moved = [*leaf[:3], (1000, 100, 4, "x", *MADRID)]
    second = load_geo_dimension(_areas(spark, moved), os.path.join(root, "2"), existing=first)
    assert [r.geohash for r in first.collect()] == ["0g4xw"]
    assert sorted(r.geohash for r in second.collect()) == ["0g4xw", "24sze"]


def test_tree_validation_reports_null_links_and_unknown_levels(spark, tmp_path):
    from clickwide.plans.geo import area_tree_validation
    rows = [(1, 0, 1, "P", None, None), (10, 1, None, "C", None, None), (100, 10, 3, " ", None, None),
            (1000, None, 4, "leaf", 1.0, None), (2000, 777, 4, "orphan", 1.0, 2.0)]
    spark.createDataFrame(rows, AREAS).write.parquet(str(tmp_path / "areas.parquet"))
    got = sorted((r.id, r.problem) for r in area_tree_validation(spark, str(tmp_path)).collect())
    assert got == [(10, "level_gap"), (100, "blank_name"), (100, "level_gap"), (1000, "missing_coordinates"),
                   (1000, "orphan"), (2000, "orphan")]
