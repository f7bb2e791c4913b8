"""Operators built to keep hot keys out of single tasks still give exact results when one
key holds a third of all rows."""

import random

from pyspark.sql import functions as F

from clickwide.operators.ranking import first_per_key
from clickwide.operators.sessions import gap_sessions

GAP = 1_800_000


def _events(n=6000, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = "hot" if i % 3 == 0 else f"u{rnd.randrange(200)}"
        # Bursts with pauses of random length, some exactly at the gap.
        t = 1709510400000 + rnd.randrange(7 * 24) * 3_600_000 + rnd.choice([0, GAP - 1, GAP, GAP + 1, rnd.randrange(GAP)])
        rows.append((user, t))
    rows.append(("hot", None))
    rows.append((None, 1709510400000))
    return rows


def brute_sessions(rows):
    by_user = {}
    for u, t in rows:
        if u is not None and t is not None:
            by_user.setdefault(u, []).append(t)
    out = []
    for u, ts in by_user.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev >= GAP:
                out.append((u, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((u, start, prev, n))
    return sorted(out)


def test_gap_sessions_with_a_hot_user(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "username string, eventTime bigint")
    got = sorted(tuple(r) for r in gap_sessions(df, "username", "eventTime", GAP).select(
        "username", "session_start", "session_end", "events").collect())
    assert got == brute_sessions(rows)


def test_first_per_key_with_a_hot_key(spark):
    rnd = random.Random(9)
    rows = [("hot" if i % 3 == 0 else f"k{i % 50}", rnd.choice([None, "a", "b", "c"]), rnd.randrange(100), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, o1 string, o2 int, payload int")
    got = {r.k: (r.o1, r.o2, r.payload) for r in first_per_key(df, ["k"], ["o1", "o2"], ["payload"]).collect()}

    def order(r):
        return (r[1] is not None, r[1] or "", r[2], r[3])

    expect = {}
    for r in rows:
        if r[0] not in expect or order(r) < order(expect[r[0]]):
            expect[r[0]] = r
    assert got == {k: (v[1], v[2], v[3]) for k, v in expect.items()}


def test_session_plan_orders_only_bucket_rows(spark):
    df = spark.createDataFrame(_events(100), "username string, eventTime bigint")
    plan = gap_sessions(df, "username", "eventTime", GAP)._jdf.queryExecution().executedPlan().toString()
    window_at = plan.index("Window [")
    assert "HashAggregate" in plan[window_at:], plan


def test_neighbours_across_buckets_match_a_plain_window(spark):
    from clickwide.operators.sequence import with_neighbour
    rnd = random.Random(2)
    seqs = rnd.sample(range(10_000), 2000)
    rows = [("hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{i % 40}"), s, f"v{s}")
            for i, s in enumerate(seqs)]
    df = spark.createDataFrame(rows, "k string, seq bigint, v string")
    expect_prev, expect_next = {}, {}
    by_key = {}
    for k, s, v in rows:
        by_key.setdefault(k, []).append((s, v))
    for k, items in by_key.items():
        items.sort()
        for i, (s, v) in enumerate(items):
            expect_prev[(k, s)] = items[i - 1][1] if i > 0 else None
            expect_next[(k, s)] = items[i + 1][1] if i + 1 < len(items) else None
    for width in (1, 7, 250, 1_000_000):
        got_p = {(r.k, r.seq): (r._nb.v if r._nb else None)
                 for r in with_neighbour(df, "k", "seq", ["v"], "prev", bucket_width=width).collect()}
        got_n = {(r.k, r.seq): (r._nb.v if r._nb else None)
                 for r in with_neighbour(df, "k", "seq", ["v"], "next", bucket_width=width).collect()}
        assert got_p == expect_prev and got_n == expect_next, width


def test_running_max_across_buckets(spark):
    from clickwide.operators.sequence import with_running_max
    rnd = random.Random(4)
    rows = [("hot" if i % 3 == 0 else f"k{i % 30}", rnd.randrange(500), rnd.randrange(10_000)) for i in range(1500)]
    df = spark.createDataFrame(rows, "k string, t bigint, v bigint")
    expect = {}
    for k, t, v in rows:
        expect[(k, t)] = max(v2 for k2, t2, v2 in rows if k2 == k and t2 <= t)
    for width in (1, 13, 1_000_000):
        got = {(r.k, r.t): r._running for r in with_running_max(df, "k", "t", "v", bucket_width=width).collect()}
        assert got == expect, width
