import datetime as dt
import os
import tempfile

from hypothesis import given, settings, strategies as st
from clickwide.operators.changelog import current_state, from_keyed_users, user_dimension
from clickwide.schemas import MEMBER_CHANGES
from clickwide.streaming.user_sync import UserDimensionSync, start_user_dimension_sync


def member(i, name, job="dev"):
    return (i, name, f"1300000{i:04d}", 1, dt.datetime(2023, 1, 1, 0, 0, 0, 123000), 0, dt.date(1990, 1, 1),
            "P", "C", job, 1)


def change(seq, op, before, after, ts=None):
    return (seq, op, ts if ts is not None else 1709251200000 + seq * 1000, before, after)


LOG = [
    change(1, "r", None, member(1, "a")),
    change(2, "r", None, member(2, "x")),
    change(3, "u", member(2, "x"), member(2, "x", "ops")),
    change(4, "r", None, member(3, "p")),
    change(5, "r", None, member(4, "q")),
    change(6, "u", member(1, "a"), member(1, "b")),       # rename a -> b
    change(7, "d", member(2, "x", "ops"), None),           # delete x
    change(8, "u", member(3, "p"), member(3, "q")),        # 3 and 4 swap names
    change(9, "u", member(4, "q"), member(4, "p")),
    change(10, "r", None, member(5, "z")),
    change(11, "c", None, member(6, "z")),                 # two live ids share z: the later wins
    change(12, "c", None, member(7, None)),                # NULL username is left out
]
# The update with seq 3 arrives again after the delete: it must not revive id 2.
LOG_WITH_REPLAYS = LOG + [LOG[2], LOG[5]]
EXPECTED = {"b": 1, "p": 4, "q": 3, "z": 6}


def _df(spark, rows):
    return spark.createDataFrame(rows, MEMBER_CHANGES)


def test_renames_deletes_swaps_and_replays(spark):
    got = {r.username: r.id for r in user_dimension(_df(spark, LOG_WITH_REPLAYS)).collect()}
    assert got == EXPECTED


def test_current_state_keeps_tombstones(spark):
    state = {r.id: r.last_op for r in current_state(_df(spark, LOG_WITH_REPLAYS)).collect()}
    assert 2 not in state and state[1] == "u" and state[7] == "c"


@settings(max_examples=3, deadline=None)
@given(st.randoms(use_true_random=False), st.integers(1, 4))
def test_fold_does_not_depend_on_order_or_split(spark, rnd, parts):
    rows = list(LOG_WITH_REPLAYS)
    rnd.shuffle(rows)
    cuts = sorted(rnd.sample(range(1, len(rows)), parts - 1)) if parts > 1 else []
    batches = [rows[a:b] for a, b in zip([0] + cuts, cuts + [len(rows)])]
    sync = UserDimensionSync(spark, tempfile.mkdtemp(prefix="sync-"))
    for i, batch in enumerate(batches):
        sync.apply(_df(spark, batch), i)
    sync.apply(_df(spark, batches[0]), 0)  # a replayed batch id is skipped
    assert {r.username: r.id for r in from_keyed_users(sync.current()).collect()} == EXPECTED


def test_stream_restart_loses_and_repeats_nothing(spark):
    work = tempfile.mkdtemp(prefix="sync-stream-")
    src = os.path.join(work, "changes")
    root = os.path.join(work, "state")
    thirds = [LOG_WITH_REPLAYS[:5], LOG_WITH_REPLAYS[5:10], LOG_WITH_REPLAYS[10:]]
    for part in thirds[:2]:
        _df(spark, part).coalesce(1).write.mode("append").parquet(src)
    q, _ = start_user_dimension_sync(spark, src, root, trigger=None, max_files_per_trigger=1)
    q.awaitTermination()
    _df(spark, thirds[2]).coalesce(1).write.mode("append").parquet(src)
    q, sync = start_user_dimension_sync(spark, src, root, trigger=None, max_files_per_trigger=1)
    q.awaitTermination()
    assert {r.username: r.id for r in from_keyed_users(sync.current()).collect()} == EXPECTED


def test_small_batch_leaves_other_buckets_as_they_are(spark):
    root = tempfile.mkdtemp(prefix="sync-buckets-")
    sync = UserDimensionSync(spark, root, buckets=16)
    sync.apply(_df(spark, [change(i, "r", None, member(i, f"user{i}")) for i in range(1, 60)]), 0)

    def files():
        return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names
                if name.endswith(".parquet") and "_staged" not in folder}

    before = files()
    sync.apply(_df(spark, [change(100, "u", member(7, "user7"), member(7, "renamed")), change(101, "d", member(8, "user8"), None)]), 1)
    changed = {os.path.dirname(path) for path in before ^ files()}
    assert 2 <= len(changed) <= 5  # of two members, and of three names
    users = {r.username: r.id for r in from_keyed_users(sync.current()).collect()}
    assert users == {f"user{i}": i for i in range(1, 60) if i not in (7, 8)} | {"renamed": 7}
