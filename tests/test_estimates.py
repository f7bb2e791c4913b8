"""Estimates stay within their stated error of the exact answer; samples and open-ended
analyses meet their stated laws."""

import math
import os

import pytest
from pyspark.sql import functions as F

from clickwide.functions.time import utc_date
from clickwide.plans import traffic


def test_approx_daily_active_users_within_5_percent(spark, data_dir):
    approx = {(r.dt, r.gps_province): (r.events, r.approx_users)
              for r in traffic.approx_daily_active_users(spark, data_dir).collect()}
    exact = {(r.dt, r.gps_province): (r.events, r.active_users)
             for r in traffic.daily_active_users_by_province(spark, data_dir).collect()}
    assert approx.keys() == exact.keys()
    for k, (events, est) in approx.items():
        n = exact[k][1]
        assert events == exact[k][0]
        assert (est == 0) if n == 0 else abs(est - n) <= 0.05 * n, (k, est, n)


def test_approx_cell_visitors_within_5_percent(spark, data_dir):
    approx = traffic.approx_cell_visitors(spark, data_dir)
    exact = (traffic.events(spark, data_dir).withColumn("g", traffic.geohash("lat", "lng")).where(F.col("g").isNotNull())
             .groupBy(F.col("g").alias("geohash")).agg(F.countDistinct("username").alias("n")))
    rows = approx.join(exact, "geohash", "full").collect()
    assert all(r.n is not None and r.approx_visitors is not None for r in rows)
    assert all((r.approx_visitors == 0) if r.n == 0 else abs(r.approx_visitors - r.n) <= 0.05 * r.n for r in rows)


def test_session_quantiles_within_rank_error(spark, data_dir):
    sessions = traffic.activity_sessions(spark, data_dir).select(
        utc_date("session_start").alias("dt"), (F.col("session_end") - F.col("session_start")).alias("d"))
    by_day = {}
    for r in sessions.collect():
        by_day.setdefault(r.dt, []).append(r.d)
    for r in traffic.approx_session_duration_quantiles(spark, data_dir).collect():
        ds = sorted(by_day[r.dt])
        n = len(ds)
        assert r.sessions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ds) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (r.dt, q, v)


def test_approx_top_prefixes_bounds(spark, data_dir):
    got = {r.url_prefix: r.approx_events for r in traffic.approx_top_url_prefixes(spark, data_dir).collect()}
    ev = traffic.events(spark, data_dir).select(traffic.url_prefix(F.col("properties")["url"]).alias("p"))
    exact = {r.p: r.n for r in ev.where(F.col("p").isNotNull()).groupBy("p").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    assert len(got) <= 20
    for p, est in got.items():
        assert exact[p] <= est <= exact[p] + 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[19]
    assert all(p in got for p, n in exact.items() if n > twentieth + 0.001 * total)


def test_stratified_sample_counts_per_stratum(spark, data_dir):
    ev = traffic.events(spark, data_dir)
    sample = traffic.stratified_event_sample(spark, data_dir)
    sizes = {r.eventId: r.n for r in ev.groupBy("eventId").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = {r.eventId: r.n for r in sample.groupBy("eventId").agg(F.count(F.lit(1)).alias("n")).collect()}
    for k, n in sizes.items():
        assert abs(kept.get(k, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1, (k, kept.get(k, 0), n)
    assert sample.count() == traffic.stratified_event_sample(spark, data_dir).count()
