"""Balances, retention, restated days and conflicting sources on small rows made up for these tests."""

from datetime import datetime, timedelta
from decimal import Decimal

from ledgerlake.operators import restatements
from ledgerlake.plans import history

FIELDS = "event_id string, feed string, tx_hash string, log_index long, block_number long, block_timestamp timestamp, " \
         "from_address string, to_address string, amount_raw decimal(38,0)"
NOON = datetime(2025, 3, 2, 12)


def observation(event, feed, **changed):
    row = dict(event_id=event, feed=feed, tx_hash="0x1", log_index=1, block_number=5, block_timestamp=NOON,
               from_address="0xa", to_address="0xb", amount_raw=Decimal(7)) | changed
    return tuple(row.values())


def test_conflicts_list_every_value_and_its_feeds(spark):
    rows = [observation("e", "live"), observation("e", "live"), observation("e", "indexer", from_address="0xA"),
            observation("e", "raw_transfers", amount_raw=Decimal(10)), observation("alone", "live"),
            observation("same feed", "live"), observation("same feed", "live", block_timestamp=NOON + timedelta(seconds=2))]
    found = restatements.conflicts(restatements.distinct_observations(spark.createDataFrame(rows, FIELDS)))
    at = 1740916800000000
    assert sorted(map(tuple, found.collect())) == [
        ("e", "amount_raw", "10", ["raw_transfers"]), ("e", "amount_raw", "7", ["indexer", "live"]),
        ("same feed", "block_timestamp", str(at), ["live"]), ("same feed", "block_timestamp", str(at + 2_000_000), ["live"])]


def test_recorded_conflicts_have_several_values(spark, data_root):
    rows = history.event_conflicts(spark, f"{data_root}/sf0.001").collect()
    fields = [(row["event_id"], row["field"]) for row in rows]
    assert all(fields.count(field) > 1 for field in fields)


def test_an_event_that_changes_its_day_is_dropped_there_and_added_here(spark):
    day = timedelta(days=1)
    end = datetime(2025, 3, 3, 1)       # the report of March 2 is made one hour after its end
    rows = [("moved", NOON, Decimal(5), NOON), ("moved", NOON + day, Decimal(5), end + 2 * day),
            ("in time", NOON, Decimal(1), end), ("late", NOON, Decimal(2), end + timedelta(microseconds=1)),
            ("changed", NOON, Decimal(3), NOON), ("changed", NOON, Decimal(4), end + day)]
    raw = spark.createDataFrame(rows, "event_id string, block_timestamp timestamp, amount_raw decimal(38,0), ingested_at timestamp")
    found = {r["day"].day: tuple(r)[1:] for r in restatements.daily_restatements(raw.unionByName(raw)).collect()}
    token = Decimal("0.000001")
    assert found == {2: (3, 9 * token, 3, 7 * token, 1, 1), 3: (0, 0, 1, 5 * token, 1, 0)}
