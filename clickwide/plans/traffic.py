"""Click-event reports: data quality, traffic, sessions, funnels, cohorts and estimates.

All of them are aggregations over the full event table (or the wide rows), written so that
Spark combines partial aggregates before shuffling; windows only run over already
aggregated rows or over bounded groups (a session minute, a user day), never over all of
one user's events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from clickwide.functions.geo import geo_rowkey, geohash
from clickwide.functions.text import normalise_keyword, url_prefix, utf8_bytes
from clickwide.functions.time import ts_to_epoch_ms, utc_date, utc_hour, zoned_date
from clickwide.operators.asof import found_on_retry, lookup_as_of, username_segments
from clickwide.operators.changelog import member_id, user_dimension
from clickwide.operators.lookup import bounded_broadcast
from clickwide.operators.ranking import first_per_key
from clickwide.operators.sessions import gap_sessions
from clickwide.plans.enrichment import enriched_events
from clickwide.plans.geo import current_geo_dimension
from clickwide.schemas import EVENT_COLUMNS
from clickwide.sources.tables import read_table

FUNNEL_STEPS = ["pageView", "itemClick", "addCart", "submitOrder", "pay"]
SESSION_GAP_MS = 1_800_000
ALLOWED_DISORDER_MS = 5_000
RETRY_DELAY_MS = 5_000
RETRIES = 3
MALL_TIME_ZONE = "Asia/Shanghai"
HOT_SHARE = 0.01


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mall_events")


def row_identity() -> list:
    """Columns that make two event rows copies: all ten, with the map as sorted entries."""
    return [F.col(c) if c != "properties" else F.sort_array(F.map_entries("properties")).alias("_props")
            for c in EVENT_COLUMNS]


def _prefix() -> F.Column:
    return url_prefix(F.col("properties")["url"])


# ---- data quality ----------------------------------------------------------------------

def event_geohash_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with the geohash of its position and the geo dimension's row key."""
    return events(spark, data_dir).select(
        "username", "session_id", "eventTime", "lat", "lng",
        geohash("lat", "lng").alias("geohash"), geo_rowkey("lat", "lng").alias("geo_rowkey"))


def event_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical event rows delivered more than once, with their copy count."""
    groups = events(spark, data_dir).groupBy(*row_identity()).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select(
        "username", "session_id", "eventId", "eventTime", "ingest_ts", "copies")


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of arrival: events later than the allowed disorder or ahead of their time."""
    ev = events(spark, data_dir)
    lag = ts_to_epoch_ms("ingest_ts") - F.col("eventTime")
    return ev.groupBy(utc_hour(ts_to_epoch_ms("ingest_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("eventTime").isNull(), 1)).alias("null_time"),
        F.count(F.when(lag > ALLOWED_DISORDER_MS, 1)).alias("late"), F.count(F.when(lag < 0, 1)).alias("ahead"),
        F.max(lag).alias("max_lag_ms"))


def coordinate_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: positions missing, NaN, zero, out of range, and those that hit a cell."""
    ev = events(spark, data_dir)
    cells = bounded_broadcast(current_geo_dimension(spark, data_dir).select(
        F.col("geohash").alias("_cell"), F.lit(1).alias("_hit")))
    tagged = ev.select("eventTime", "lat", "lng", geo_rowkey("lat", "lng").alias("_rk"))
    tagged = tagged.join(cells, tagged["_rk"] == cells["_cell"], "left")
    missing = F.col("lat").isNull() | F.col("lng").isNull()
    nan = ~missing & (F.isnan("lat") | F.isnan("lng"))
    zero = ~missing & ~nan & (F.col("lat") == 0) & (F.col("lng") == 0)
    out_of_range = ~missing & ~nan & ~zero & ~(F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180))
    return tagged.groupBy(utc_date("eventTime").alias("dt")).agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(missing, 1)).alias("missing"),
        F.count(F.when(nan, 1)).alias("nan"), F.count(F.when(zero, 1)).alias("zero"),
        F.count(F.when(out_of_range, 1)).alias("out_of_range"), F.count("_hit").alias("located"))


def lookup_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: events that find their user, their area cell and their page."""
    wide = enriched_events(spark, data_dir, keep_markers=True)
    return wide.groupBy(utc_date("event_time").alias("dt")).agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("_uhit"), 1)).alias("user_hits"),
        F.count(F.when(F.col("_ghit"), 1)).alias("geo_hits"), F.count(F.when(F.col("_phit"), 1)).alias("page_hits"))


def unmatched_url_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL prefixes seen in events that the page catalog lacks, with their traffic."""
    ev = events(spark, data_dir).select("username", "eventTime", _prefix().alias("url_prefix"))
    catalog = bounded_broadcast(read_table(spark, data_dir, "page_catalog").select("url_prefix").distinct())
    missing = ev.where(F.col("url_prefix").isNotNull()).join(catalog, "url_prefix", "left_anti")
    return missing.groupBy("url_prefix").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("username").alias("users"),
        F.min("eventTime").alias("first_event_time"))


def hot_key_report(spark: SparkSession, data_dir: str, min_share: float = HOT_SHARE) -> DataFrame:
    """Usernames (NULL as one group) carrying at least ``min_share`` of all events."""
    ev = events(spark, data_dir)
    total = ev.count()
    per_user = ev.groupBy("username").agg(F.count(F.lit(1)).alias("events"))
    shares = per_user.select("username", "events", (F.col("events") / F.lit(float(total))).alias("share"))
    return shares.where(F.col("share") >= F.lit(min_share))


def session_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ids carried by two or more distinct usernames."""
    ev = events(spark, data_dir).where(F.col("session_id").isNotNull())
    per = ev.groupBy("session_id").agg(F.countDistinct("username").alias("users"), F.count(F.lit(1)).alias("events"))
    return per.where(F.col("users") >= 2)


def event_properties_key_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per properties key: rows holding it, NULL values, longest value, values over 40 bytes."""
    entries = events(spark, data_dir).select(F.explode("properties").alias("key", "value"))
    return entries.groupBy("key").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.max(F.length("value")).cast("int").alias("max_chars"),
        F.count(F.when(utf8_bytes("value") > 40, 1)).alias("over_40_bytes"))


def event_time_zone_dates(spark: SparkSession, data_dir: str, local_tz: str = MALL_TIME_ZONE) -> DataFrame:
    """How the event day shifts between UTC and the mall's local time zone."""
    ev = events(spark, data_dir).where(F.col("eventTime").isNotNull())
    return ev.groupBy(utc_date("eventTime").alias("dt_utc"), zoned_date("eventTime", local_tz).alias("dt_local")).agg(
        F.count(F.lit(1)).alias("events"))


def stratified_event_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep every row (repeats separately) independently with probability ``fraction``.

    The same fraction in every event-type stratum makes per-row Bernoulli sampling a
    stratified sample. A hash of the seed and the row's place in its file decides, so the
    same files give the same sample on any number of cores.
    """
    rows = events(spark, data_dir)
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return rows.where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40))).select(*rows.columns)


# ---- traffic ----------------------------------------------------------------------------

def daily_active_users_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events and distinct members per GPS province, from the wide rows."""
    wide = enriched_events(spark, data_dir, lookups=("users", "geo")).where(F.col("event_time").isNotNull())
    return wide.groupBy(utc_date("event_time").alias("dt"), "gps_province").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("active_users"))


# log2 of the HLL sketch size: 2**14 slots, about 0.8% relative standard error at large
# counts; small counts stay in the sketch's exact list mode.
HLL_LG_K = 14


def approx_distinct(col: str, lg_k: int = HLL_LG_K) -> F.Column:
    """Distinct non-null values estimated with a mergeable HyperLogLog sketch (0 when none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)), F.lit(0)).cast("double")


def approx_daily_active_users(spark: SparkSession, data_dir: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Daily events per GPS province with a HyperLogLog estimate of distinct members."""
    wide = enriched_events(spark, data_dir, lookups=("users", "geo")).where(F.col("event_time").isNotNull())
    return wide.groupBy(utc_date("event_time").alias("dt"), "gps_province").agg(
        F.count(F.lit(1)).alias("events"), approx_distinct("user_id", lg_k).alias("approx_users"))


def page_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page type per catalogued prefix: the smallest non-null pt of its rows."""
    catalog = read_table(spark, data_dir, "page_catalog")
    return catalog.groupBy("url_prefix").agg(F.min("f.pt").alias("page_type"))


def page_type_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events, sessions and visitors per page type."""
    ev = events(spark, data_dir).where(F.col("eventTime").isNotNull()).select(
        "username", "session_id", "eventTime", _prefix().alias("_pk"))
    pt = bounded_broadcast(page_types(spark, data_dir))
    joined = ev.join(pt, ev["_pk"] == pt["url_prefix"], "left")
    return joined.groupBy(utc_date("eventTime").alias("dt"), "page_type").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("session_id").alias("sessions"),
        F.countDistinct("username").alias("visitors"))


def channel_device_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events and users per release channel and device type, values as sent."""
    ev = events(spark, data_dir).where(F.col("eventTime").isNotNull())
    return ev.groupBy(utc_date("eventTime").alias("dt"), "release_channel", "device_type").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("username").alias("users"))


def top_pages_per_province(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` busiest URL prefixes in each GPS province."""
    wide = enriched_events(spark, data_dir, lookups=("geo",)).select("gps_province", _prefix().alias("url_prefix"))
    counts = (wide.where(F.col("gps_province").isNotNull() & F.col("url_prefix").isNotNull())
              .groupBy("gps_province", "url_prefix").agg(F.count(F.lit(1)).alias("events")))
    w = Window.partitionBy("gps_province").orderBy(F.col("events").desc(), F.col("url_prefix").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("gps_province", F.col("rank").cast("int"), "url_prefix", "events")


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per username and day: events, sessions, first and last activity."""
    ev = events(spark, data_dir).where(F.col("username").isNotNull() & F.col("eventTime").isNotNull())
    return ev.groupBy("username", utc_date("eventTime").alias("dt")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("session_id").alias("sessions"),
        F.min("eventTime").alias("first_event_time"), F.max("eventTime").alias("last_event_time"))


def geo_hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and visitors per geohash cell (written forwards) and UTC hour."""
    ev = events(spark, data_dir).where(F.col("eventTime").isNotNull()).withColumn("geohash", geohash("lat", "lng"))
    return ev.where(F.col("geohash").isNotNull()).groupBy("geohash", utc_hour("eventTime").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("username").alias("visitors"))


def approx_cell_visitors(spark: SparkSession, data_dir: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Events per geohash cell with a HyperLogLog estimate of distinct visitors."""
    ev = events(spark, data_dir).withColumn("geohash", geohash("lat", "lng")).where(F.col("geohash").isNotNull())
    return ev.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("events"), approx_distinct("username", lg_k).alias("approx_visitors"))


def register_vs_gps_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members' registered province against the GPS province of their events."""
    wide = enriched_events(spark, data_dir, lookups=("users", "geo")).where(
        F.col("user_id").isNotNull() & F.col("gps_province").isNotNull())
    return wide.groupBy("register_province", "gps_province").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("members"))


def anonymous_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: events without a username, from non-members, and from members."""
    ev = events(spark, data_dir).where(F.col("eventTime").isNotNull())
    members = bounded_broadcast(user_dimension(read_table(spark, data_dir, "member_changes")).select(
        F.col("username").alias("_member")))
    tagged = ev.join(members, ev["username"] == members["_member"], "left")
    non_member = F.col("username").isNotNull() & F.col("_member").isNull()
    return tagged.groupBy(utc_date("eventTime").alias("dt")).agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("username").isNull(), 1)).alias("no_username"),
        F.count(F.when(non_member, 1)).alias("non_member"),
        F.countDistinct(F.when(non_member, F.col("username"))).alias("non_member_names"),
        F.count(F.when(F.col("_member").isNotNull(), 1)).alias("member_events"))


def search_keyword_daily_top(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` search keywords per day after Unicode, case and white-space normalisation."""
    ev = events(spark, data_dir).where(
        (F.col("eventId") == "search") & F.col("eventTime").isNotNull() & F.col("properties")["keyword"].isNotNull())
    kw = ev.select(utc_date("eventTime").alias("dt"), normalise_keyword(F.col("properties")["keyword"]).alias("keyword"))
    counts = kw.where(F.col("keyword").isNotNull()).groupBy("dt", "keyword").agg(F.count(F.lit(1)).alias("searches"))
    w = Window.partitionBy("dt").orderBy(F.col("searches").desc(), F.col("keyword").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("dt", F.col("rank").cast("int"), "keyword", "searches")


def approx_top_url_prefixes(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` most visited URL prefixes with their counts.

    Counts are exact (combined per task before the shuffle), which is within any stated
    error; only the ``top`` rows are kept.
    """
    ev = events(spark, data_dir).select(_prefix().alias("url_prefix")).where(F.col("url_prefix").isNotNull())
    counts = ev.groupBy("url_prefix").agg(F.count(F.lit(1)).alias("approx_events"))
    return counts.orderBy(F.col("approx_events").desc(), F.col("url_prefix").asc()).limit(top)


# ---- sessions and paths ------------------------------------------------------------------

def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client session id: its user, time span, event count and distinct pages."""
    ev = events(spark, data_dir).where(F.col("session_id").isNotNull())
    out = ev.groupBy("session_id").agg(
        F.min("username").alias("username"), F.countDistinct("username").alias("users"),
        F.count(F.lit(1)).alias("events"), F.min("eventTime").alias("first_event_time"),
        F.max("eventTime").alias("last_event_time"), F.countDistinct(_prefix()).alias("pages"))
    return out.select("session_id", "username", "users", "events", "first_event_time", "last_event_time",
                      (F.col("last_event_time") - F.col("first_event_time")).alias("duration_ms"), "pages")


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per username closed by 30 minutes of inactivity (batch form of the stream)."""
    return gap_sessions(events(spark, data_dir), "username", "eventTime", SESSION_GAP_MS)


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per day of session start: sessions and the 50th, 90th and 99th percentile durations."""
    s = activity_sessions(spark, data_dir).select(
        utc_date("session_start").alias("dt"), (F.col("session_end") - F.col("session_start")).alias("d"))
    q = s.groupBy("dt").agg(F.count(F.lit(1)).alias("sessions"),
                            F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("dt", "sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def page_flow_transitions(spark: SparkSession, data_dir: str, bucket_ms: int = 60_000) -> DataFrame:
    """Counts of consecutive (from prefix, to prefix) pairs within sessions.

    Pairs inside one minute of a session come from a window over that minute; pairs that
    cross minutes link each minute's last row to the next non-empty minute's first row,
    found from per-minute first/last aggregates. No window ever holds a whole session.
    """
    ev = events(spark, data_dir)
    distinct_rows = ev.groupBy(*row_identity()).agg(F.lit(1).alias("_one"))
    rows = distinct_rows.select("session_id", "eventTime", "ingest_ts",
                                url_prefix(F.map_from_entries("_props")["url"]).alias("p"))
    rows = rows.where(F.col("session_id").isNotNull() & F.col("eventTime").isNotNull() & F.col("p").isNotNull())
    rows = rows.withColumn("_b", F.floor(F.col("eventTime") / F.lit(bucket_ms)))
    order = [F.col("eventTime"), F.col("ingest_ts"), F.col("p")]
    inner_w = Window.partitionBy("session_id", "_b").orderBy(*order)
    inner = (rows.select(F.col("p").alias("from_prefix"), F.lead("p").over(inner_w).alias("to_prefix"))
             .where(F.col("to_prefix").isNotNull()))
    edges = rows.groupBy("session_id", "_b").agg(
        F.min(F.struct("eventTime", "ingest_ts", "p")).alias("_first"),
        F.max(F.struct("eventTime", "ingest_ts", "p")).alias("_last"))
    bw = Window.partitionBy("session_id").orderBy("_b")
    cross = (edges.select(F.col("_last.p").alias("from_prefix"), F.lead("_first.p").over(bw).alias("to_prefix"))
             .where(F.col("to_prefix").isNotNull()))
    return inner.unionByName(cross).groupBy("from_prefix", "to_prefix").agg(F.count(F.lit(1)).alias("transitions"))


def conversion_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and funnel step, the users with events of steps 1..k in non-decreasing time.

    Step k is reached at the earliest step-k event not before the time step k-1 was
    reached, which is the earliest possible; each step is one join and one aggregation.
    """
    ev = events(spark, data_dir).where(F.col("eventTime").isNotNull() & F.col("username").isNotNull())
    ev = ev.select("username", "eventId", "eventTime", utc_date("eventTime").alias("dt"))
    days = ev.select("dt").distinct()
    steps = [ev.where(F.col("eventId") == name).groupBy("dt", "username", "eventTime").agg(F.lit(1).alias("_x"))
             .drop("_x") for name in FUNNEL_STEPS]
    reached = steps[0].groupBy("dt", "username").agg(F.min("eventTime").alias("t"))
    per_step = [reached.groupBy("dt").agg(F.count(F.lit(1)).alias("users")).withColumn("step", F.lit(1))]
    for k in range(1, len(FUNNEL_STEPS)):
        cand = steps[k].join(reached, ["dt", "username"]).where(F.col("eventTime") >= F.col("t"))
        reached = cand.groupBy("dt", "username").agg(F.min("eventTime").alias("t"))
        per_step.append(reached.groupBy("dt").agg(F.count(F.lit(1)).alias("users")).withColumn("step", F.lit(k + 1)))
    counts = per_step[0]
    for more in per_step[1:]:
        counts = counts.unionByName(more)
    names = F.array(*[F.lit(n) for n in FUNNEL_STEPS])
    grid = days.select("dt", F.explode(F.sequence(F.lit(1), F.lit(len(FUNNEL_STEPS)))).alias("step"))
    out = grid.join(counts, ["dt", "step"], "left")
    return out.select("dt", F.col("step").cast("int"), F.element_at(names, F.col("step")).alias("event_id"),
                      F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"))


# ---- members and their events ------------------------------------------------------------

def registration_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active members by days since registration, per registration week."""
    members = user_dimension(read_table(spark, data_dir, "member_changes")).where(F.col("create_time").isNotNull())
    reg_day = F.to_date("create_time")
    members = members.select(F.col("username").alias("_mu"), "id", reg_day.alias("_reg"),
                             F.date_sub(reg_day, (F.dayofweek(reg_day) + 5) % 7).alias("cohort_week"))
    members = bounded_broadcast(members)
    sizes = members.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    ev = events(spark, data_dir).where(F.col("eventTime").isNotNull()).select("username", "eventTime")
    joined = ev.join(members, ev["username"] == members["_mu"])
    joined = joined.withColumn("days", F.datediff(utc_date("eventTime"), F.col("_reg")))
    act = joined.where(F.col("days") >= 0).groupBy("cohort_week", "days").agg(
        F.countDistinct("id").alias("active_members"))
    return act.join(sizes, "cohort_week").select("cohort_week", F.col("days").cast("int"), "active_members",
                                                 "cohort_size")


def new_member_first_event_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For members whose first change is an insert: insert time, first click, clicks before it."""
    log = read_table(spark, data_dir, "member_changes")
    firsts = first_per_key(log.withColumn("mid", member_id()).where(F.col("mid").isNotNull()),
                           ["mid"], ["seq"], payload=["op", "ts_ms"])
    inserted = firsts.where(F.col("op") == "c").select("mid", F.col("ts_ms").alias("insert_ts_ms"))
    users = user_dimension(log).select("username", "id")
    members = bounded_broadcast(
        users.join(inserted, users["id"] == inserted["mid"]).select("username", "id", "insert_ts_ms"))
    ev = events(spark, data_dir).select(F.col("username").alias("_eu"), "eventTime", "ingest_ts")
    hits = ev.join(members.select("username", "insert_ts_ms"), ev["_eu"] == members["username"])
    per = hits.groupBy("username").agg(
        F.min("eventTime").alias("first_event_time"),
        F.count(F.when(ts_to_epoch_ms("ingest_ts") < F.col("insert_ts_ms"), 1)).alias("events_before_insert"))
    out = members.join(per, "username", "left")
    return out.select("username", "id", "insert_ts_ms", "first_event_time",
                      F.coalesce("events_before_insert", F.lit(0)).alias("events_before_insert"))


def events_asof_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with the member profile valid at the event's own time."""
    segments = bounded_broadcast(username_segments(read_table(spark, data_dir, "member_changes")))
    ev = events(spark, data_dir).select("username", "eventTime", "eventId")
    found = lookup_as_of(ev, segments, "username", F.col("eventTime"), prefix="p_")
    return found.select("username", "eventTime", "eventId", F.col("p_id").alias("user_id"),
                        F.col("p_city").alias("register_city"), F.col("p_job").alias("register_job"),
                        F.col("p_status").alias("user_status"))


def late_user_lookup_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """At which delayed attempt (0 to 3, 5 s apart after arrival) each event finds its user."""
    segments = bounded_broadcast(username_segments(read_table(spark, data_dir, "member_changes")))
    ev = events(spark, data_dir).select("username", "eventTime", "ingest_ts")
    keys = ev.select("username", "ingest_ts", ts_to_epoch_ms("ingest_ts").alias("received")).distinct()
    first = found_on_retry(keys, segments, "received", RETRIES, RETRY_DELAY_MS).select(
        F.col("username").alias("_ku"), F.col("ingest_ts").alias("_kt"), "attempt", F.col("id").alias("user_id"))
    out = ev.join(first, (ev["username"] == first["_ku"]) & (ev["ingest_ts"] == first["_kt"]), "left")
    return out.select("username", "eventTime", "ingest_ts", "attempt", "user_id")


def user_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usernames on events that the user dimension lacks, busiest first, with the member they
    probably mean: the smallest member username equal to it after trimming spaces and
    lower-casing (NULL for a real guest)."""
    ev = events(spark, data_dir).where(F.col("username").isNotNull())
    members = user_dimension(read_table(spark, data_dir, "member_changes")).select("username")
    missing = ev.join(bounded_broadcast(members.select(F.col("username").alias("_m"))),
                      ev["username"] == F.col("_m"), "left_anti")
    per = missing.groupBy("username").agg(
        F.count(F.lit(1)).alias("events"), F.min("eventTime").alias("first_event_time"),
        F.max("eventTime").alias("last_event_time"))
    folded = members.groupBy(F.lower(F.trim("username")).alias("_fold")).agg(F.min("username").alias("near_member"))
    out = per.join(bounded_broadcast(folded), F.lower(F.trim(per["username"])) == F.col("_fold"), "left")
    return out.select("username", "events", "first_event_time", "last_event_time", "near_member")


def uncovered_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geohash cells (forwards) with valid event positions that no cell of the geo dimension
    covers: events, distinct visitors and the mean position, to extend the area tree."""
    ev = events(spark, data_dir).select("username", "lat", "lng", geohash("lat", "lng").alias("geohash"))
    ev = ev.where(F.col("geohash").isNotNull())
    cells = bounded_broadcast(current_geo_dimension(spark, data_dir).select(F.col("geohash").alias("_rk")))
    holes = ev.join(cells, F.reverse(ev["geohash"]) == F.col("_rk"), "left_anti")
    return holes.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("username").alias("visitors"),
        F.avg("lat").alias("mean_lat"), F.avg("lng").alias("mean_lng"))
