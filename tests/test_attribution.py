from collections import defaultdict

from clickwide.plans.attribution import attribute_guests, credit_payments, guest_to_member_attribution
from clickwide.plans.members import username_resolution
from clickwide.sources.tables import read_table

EVENT = "kafka_partition int, kafka_offset long, username string, eventId string, eventTime long, release_channel string"


def test_last_click_counts_with_ties_and_across_hours(spark):
    hour = 3_600_000
    rows = [(0, 1, "a", "adClick", 5, "x"), (1, 0, "a", "adClick", 5, "y"), (0, 2, "a", "pay", 5, None), (0, 3, "a", "pay", 90 * hour, None),
            (0, 4, "a", "pay", 4, None), (0, 5, "b", "pay", 9, None), (0, 6, "A", "adClick", 8, "z"), (0, 7, None, "pay", 9, None),
            (0, 8, "a", "adClick", 91 * hour, "w"), (0, 9, "a", "adclick", 6, "v"), (0, 10, "a", "pay", None, None)]
    got = {row.kafka_offset: tuple(row)[3:] for row in credit_payments(spark.createDataFrame(rows, EVENT)).collect()}
    last = (1, 0, 5, "y")
    assert got == {2: (5, *last), 3: (90 * hour, *last), 4: (4, None, None, None, None), 5: (9, None, None, None, None)}


def test_guests_belong_to_the_only_member_of_their_sessions(spark):
    names = spark.createDataFrame([("ann", 1, "ann", False), ("old ann", 1, "ann", True), ("bob", 2, "bob", False), ("gone", 3, None, True)],
                                  "username string, id long, current_username string, renamed boolean")
    events = [("ann", "s1"), ("guest1", "s1"), ("guest1", None), ("guest1", "s9"), ("old ann", "s2"), ("guest2", "s2"), ("guest2", "s3"),
              ("bob", "s3"), ("guest3", "s4"), (None, "s1"), ("guest4", "s5"), ("gone", "s5")]
    rows = spark.createDataFrame([(0, k, *event) for k, event in enumerate(events)],
                                 "kafka_partition int, kafka_offset long, username string, session_id string")
    got = defaultdict(set)
    for row in attribute_guests(rows, names).collect():
        got[row.username].add(tuple(row)[3:])
    nobody = (None, None, None)
    assert got == {"ann": {(1, "ann", "member")}, "guest1": {(1, "ann", "guest")}, "old ann": {(1, "ann", "old_name")}, "guest2": {nobody},
                   "bob": {(2, "bob", "member")}, "guest3": {nobody}, None: {nobody}, "guest4": {(3, None, "guest")}, "gone": {(3, None, "old_name")}}


def test_every_event_keeps_one_row(spark, data_dir):
    found = guest_to_member_attribution(spark, data_dir)
    assert found.count() == read_table(spark, data_dir, "keyed_events").count()
    assert {row.source for row in found.select("source").distinct().collect()} == {None, "member", "old_name", "guest"}
    assert username_resolution(spark, data_dir).groupBy("username").count().where("count > 1").isEmpty()
