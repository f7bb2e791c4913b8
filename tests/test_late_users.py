"""Events whose member record arrives after them."""

import os
import random
import tempfile

from pyspark.sql import functions as F
from clickwide.schemas import KEYED_EVENTS, MEMBER_CHANGES
from clickwide.streaming.late_users import LateUserJoin

WAIT = 50


def _changes(spark, log):
    """(seq, op, ts_ms, id, username) as change rows."""
    image = F.struct(*[F.col(f.name) if f.name in ("id", "username") else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in MEMBER_CHANGES["after"].dataType.fields])
    rows = spark.createDataFrame(log, "seq long, op string, ts_ms long, id long, username string")
    return rows.select("seq", "op", "ts_ms", F.when(F.col("op") == "d", image).alias("before"),
                       F.when(F.col("op") != "d", image).alias("after"))


def _events(spark, events):
    """(offset, username, received) as event rows."""
    rows = spark.createDataFrame(events, "kafka_offset long, username string, ms long").select(
        F.lit(0).alias("kafka_partition"), "kafka_offset", "username", F.timestamp_millis("ms").alias("ingest_ts"))
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in KEYED_EVENTS.fields])


def _holder(log, username, at):
    """The member that holds a username at an instant, by folding the log up to it."""
    latest = {}
    for seq, op, ts, member, name in sorted(log):
        if ts <= at:
            latest[member] = (seq, member, op, name)
    held = [(seq, member) for seq, member, op, name in latest.values() if op != "d" and name == username]
    return max(held)[1] if held else None


def _expected(log, events):
    out = []
    for offset, username, received in events:
        instants = [received] + sorted(c[2] for c in log if received < c[2] <= received + WAIT)
        found = next(((_holder(log, username, t), t - received) for t in instants
                      if username is not None and _holder(log, username, t) is not None), (None, None))
        out.append((0, offset, username, *found))
    return out


def _random_case(seed):
    rng = random.Random(seed)
    names = ["ann", "Ann", "bo ", "cy", "", None]
    log, alive = [], set()
    for seq in range(60):
        member = rng.randrange(8)
        op = "d" if member in alive and rng.random() < 0.4 else ("u" if member in alive else "c")
        (alive.discard if op == "d" else alive.add)(member)
        # Some changes commit in another order than they are logged in.
        log.append((seq, op, 1000 + 10 * seq + rng.choice([0, 0, 35]), member, rng.choice(names)))
    events = [(k, rng.choice(names + ["guest"]), 950 + rng.randrange(700)) for k in range(120)]
    return log, events


def test_only_unknown_users_wait(spark):
    work = tempfile.mkdtemp(prefix="late-users-")
    job = LateUserJoin(spark, work, WAIT)

    def batch(events, log):
        rows = _events(spark, events).select(F.struct("kafka_partition", "kafka_offset", "username",
                                                      F.unix_millis("ingest_ts").alias("received")).alias("event"))
        return rows.unionByName(_changes(spark, log).select(F.struct("*").alias("change")), allowMissingColumns=True)

    first = batch([(1, "ann", 100), (2, "bo", 100), (3, "guest", 100), (4, None, 100)], [(1, "c", 90, 1, "ann")])
    job.process(first, 0)
    known = {(0, 1, "ann", 1, 0), (0, 4, None, None, None)}
    assert set(map(tuple, job.released(110).collect())) == known
    second = batch([], [(2, "c", 150, 2, "bo")])
    for _ in range(2):  # a batch that is run again changes nothing
        job.process(second, 1)
        assert set(map(tuple, job.released(150).collect())) == known | {(0, 2, "bo", 2, 50)}
    assert job.released(151).count() == 4
