"""The user dimension as it stood at any instant, as validity segments per username.

The dimension at instant t is what folding only the changes committed at or before t
gives. Per member id, the state after each commit time is the change with the highest seq
among those committed so far (a running maximum in commit-time order, so a change that
commits late with an older seq does not win; computed per member and day, so one member with a
huge history is spread over many tasks). Live states with a username become intervals
[from, to) per username; the username's holder at t is the live interval with the highest
(seq, id) covering t. Cutting each username's timeline at every interval boundary gives
disjoint segments with one holder each, so an event finds its profile with one range
lookup and at most one match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickwide.operators.changelog import distinct_changes, member_id
from clickwide.operators.sequence import with_neighbour, with_running_max
from clickwide.schemas import PROFILE_COLUMNS

# Commit times are cut into days for the per-member ordering steps.
COMMIT_BUCKET_MS = 86_400_000


def id_states(changes: DataFrame) -> DataFrame:
    """Per member id and commit time: the state from that time until the id's next commit."""
    log = distinct_changes(changes).withColumn("mid", member_id()).where(F.col("mid").isNotNull())
    log = log.withColumn("_v", F.struct("seq", "op", "after"))
    states = with_running_max(log, "mid", "ts_ms", "_v", "_s", COMMIT_BUCKET_MS)
    states = states.groupBy("mid", "ts_ms").agg(F.max("_s").alias("_s"))
    states = with_neighbour(states, "mid", "ts_ms", [], "next", "_next", COMMIT_BUCKET_MS)
    return states.select("mid", F.col("ts_ms").alias("valid_from"), F.col("_next.ts_ms").alias("valid_to"),
                         F.col("_s.seq").alias("seq"), F.col("_s.op").alias("op"), F.col("_s.after").alias("after"))


def username_segments(changes: DataFrame) -> DataFrame:
    """Disjoint [seg_from, seg_to) segments per username with the profile holding it then.

    seg_to NULL means open-ended. Columns: username, seg_from, seg_to, id, the profile fields.
    """
    live = (id_states(changes).where((F.col("op") != "d") & F.col("after.username").isNotNull())
            .select(F.col("after.username").alias("username"), "valid_from", "valid_to", "seq",
                    *[F.col(f"after.{c}").alias(c) for c in PROFILE_COLUMNS]))
    cuts = (live.select("username", F.col("valid_from").alias("t"))
            .unionByName(live.where(F.col("valid_to").isNotNull()).select("username", F.col("valid_to").alias("t")))
            .distinct())
    segments = with_neighbour(cuts, "username", "t", [], "next", "_next", COMMIT_BUCKET_MS).select(
        "username", F.col("t").alias("seg_from"), F.col("_next.t").alias("seg_to"))
    covering = segments.join(live.withColumnRenamed("username", "_u"),
                             (segments["username"] == F.col("_u")) & (F.col("valid_from") <= F.col("seg_from"))
                             & (F.col("valid_to").isNull() | (F.col("seg_to").isNotNull()
                                                              & (F.col("valid_to") >= F.col("seg_to")))))
    best = covering.groupBy("username", "seg_from", "seg_to").agg(
        F.max(F.struct("seq", "id", *PROFILE_COLUMNS[1:])).alias("_b"))
    return best.select("username", "seg_from", "seg_to", *[F.col(f"_b.{c}").alias(c) for c in PROFILE_COLUMNS])


def lookup_as_of(facts: DataFrame, segments: DataFrame, username: str, instant_ms, prefix: str = "") -> DataFrame:
    """Left range lookup: each fact row gets the profile holding ``username`` at ``instant_ms``."""
    seg = segments.select(*[F.col(c).alias(f"_seg_{c}") for c in segments.columns])
    t = F.col(instant_ms) if isinstance(instant_ms, str) else instant_ms
    cond = ((facts[username] == F.col("_seg_username")) & (F.col("_seg_seg_from") <= t)
            & (F.col("_seg_seg_to").isNull() | (t < F.col("_seg_seg_to"))))
    joined = facts.join(seg, cond, "left")
    return joined.select(*facts.columns, *[F.col(f"_seg_{c}").alias(f"{prefix}{c}") for c in PROFILE_COLUMNS])


def first_holder(facts: DataFrame, segments: DataFrame, instant_ms: str, max_wait_ms: int) -> DataFrame:
    """Each different fact with the member that holds its ``username`` first, looked for from
    ``instant_ms`` until ``max_wait_ms`` later, both included.

    Adds ``user_id`` and ``waited_ms``, 0 if the name was held all along. Both are NULL if nobody
    holds it in that time, and for a fact without a username or an instant.
    """
    seg = segments.select(F.col("username").alias("_name"), "seg_from", "seg_to", "id")
    t = F.col(instant_ms)
    reached = ((F.col("username") == F.col("_name")) & (F.col("seg_from") <= t + F.lit(max_wait_ms))
               & (F.col("seg_to").isNull() | (F.col("seg_to") > t)))
    found = F.when(F.col("_name").isNotNull(), F.struct(F.greatest("seg_from", t).alias("at"), "id"))
    held = facts.join(seg, reached, "left").groupBy(*facts.columns).agg(F.min(found).alias("_first"))
    return held.select(*facts.columns, F.col("_first.id").alias("user_id"), (F.col("_first.at") - t).alias("waited_ms"))


def found_on_retry(facts: DataFrame, segments: DataFrame, instant_ms: str, retries: int, delay_ms: int) -> DataFrame:
    """Each different fact whose ``username`` is held when it is looked up at ``instant_ms`` or at one
    of ``retries`` later attempts, ``delay_ms`` apart: the first such ``attempt`` and the profile
    found by it. A name that is held only between two attempts is not found.
    """
    seg = segments.select(F.col("username").alias("_name"), "seg_from", "seg_to", F.struct(*PROFILE_COLUMNS).alias("_profile"))
    t = F.col(instant_ms)
    attempt = F.ceil(F.greatest(F.col("seg_from") - t, F.lit(0)) / F.lit(delay_ms)).cast("int")
    reached = ((F.col("username") == F.col("_name")) & (F.col("seg_from") <= t + F.lit(retries * delay_ms))
               & (F.col("seg_to").isNull() | (F.col("seg_to") > t + attempt * F.lit(delay_ms))))
    first = facts.join(seg, reached).groupBy(*facts.columns).agg(F.min(F.struct(attempt.alias("attempt"), "_profile")).alias("_f"))
    return first.select(*facts.columns, "_f.attempt", "_f._profile.*")
