import datetime as dt
import os
import tempfile

from clickwide.operators.lookup import enrich, enrich_with_retry
from clickwide.plans.enrichment import json_to_wide, warehouse_rows, wide_to_json, width_report
from clickwide.schemas import MALL_EVENTS, WIDE, WIDE_COLUMNS
from clickwide.sources.tables import read_table
from tests.support import normalise

TS = dt.datetime(2024, 3, 4, 1, 0, 0, tzinfo=dt.timezone.utc)


def _events(spark, names):
    rows = [(n, "s1", "pageView", 1709514000000 + i, 39.9042, 116.4074, "ch", "ios",
             {"url": "https://m.example/cart/x.html"}, TS) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, MALL_EVENTS)


def _users(spark, names):
    rows = [(n, 100 + i, "p", 1, dt.datetime(2023, 1, 1), 0, dt.date(1990, 1, 1), "P", "C", "job", 1)
            for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "username string, id bigint, phone string, status int, "
                                       "create_time timestamp_ntz, gender int, birthday date, province string, "
                                       "city string, job string, source_type int")


def _geo(spark):
    return spark.createDataFrame([("0g4xw", "P", "C", "R")], "geohash string, province string, city string, region string")


def _pages(spark):
    return spark.createDataFrame([("https://m.example/cart/", "cart", "secure")], "url_prefix string, pt string, sv string")


def test_one_wide_row_per_event_including_repeats(spark):
    ev = _events(spark, ["a", "a", None, "guest"])
    wide = enrich(ev, _users(spark, ["a"]), _geo(spark), _pages(spark))
    rows = wide.collect()
    assert wide.columns == WIDE_COLUMNS and len(rows) == 4
    assert sorted((r.username or "", r.user_id or 0) for r in rows) == [("", 0), ("a", 100), ("a", 100), ("guest", 0)]
    assert {(r.gps_city, r.page_type) for r in rows} == {("C", "cart")}


def test_retry_finds_late_users_and_gives_up_on_others(spark):
    dims = [["early"], ["early"], ["early", "late"], ["early", "late"]]
    calls, waits = [], []

    def load():
        calls.append(1)
        return _users(spark, dims[min(len(calls) - 1, 3)])

    ev = _events(spark, ["early", "late", "never", None])
    wide = enrich_with_retry(ev, load, _geo(spark), _pages(spark), retries=3, delay_s=5.0, wait=waits.append)
    got = {r.username: r.user_id for r in wide.collect()}
    assert got == {"early": 100, "late": 101, "never": None, None: None}
    assert waits == [5.0, 5.0, 5.0] and len(calls) == 4


def test_retry_stops_when_nothing_misses(spark):
    waits = []
    wide = enrich_with_retry(_events(spark, ["early", None]), lambda: _users(spark, ["early"]), _geo(spark),
                             _pages(spark), wait=waits.append)
    assert wide.count() == 2 and waits == []


def test_json_round_trip_is_exact(spark):
    rows = [
        (1, "ü名", None, "pageView", 1709514000000, float("nan"), -0.5, None, "ios", {"a": None, "b": "x\"y"},
         "p", 1, dt.datetime(2023, 1, 1, 2, 3, 4, 567000), 0, dt.date(1990, 1, 2), None, "C", "j", 2,
         "省", None, "", "cart", None),
        (None,) * 24,
    ]
    wide = spark.createDataFrame(rows, WIDE)
    messages = wide_to_json(wide)
    values = [r.value for r in messages.collect()]
    assert all('"event_id"' in v for v in values) and any('"user_id":null' in v for v in values)
    back = json_to_wide(messages)
    assert normalise(back.collect()) == normalise(wide.collect())


def test_width_report_has_every_declared_column(spark, data_dir):
    wide = spark.createDataFrame([(1, "x" * 21, "s") + (None,) * 21], WIDE)
    rep = {r.column_name: (r.width, r.over_rows, r.max_bytes) for r in width_report(warehouse_rows(wide)).collect()}
    assert len(rep) == 15 and rep["username"] == (20, 1, 21) and rep["properties"] == (40, 0, 4)
    assert rep["gps_city"] == (16, 0, None)


def test_enrichment_row_count_equals_events(spark, data_dir):
    from clickwide.plans.enrichment import event_enrichment
    assert event_enrichment(spark, data_dir).count() == read_table(spark, data_dir, "mall_events").count()
