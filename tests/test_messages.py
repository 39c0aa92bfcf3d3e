"""Message validation, conversion, per-batch dedup and encoding."""

import datetime as dt
import json
from decimal import Decimal

from ledgerlake.operators import decode, dedup, messages
from helpers import CONTRACT, amount_hex, log_row, logs_df, messages_df

# A made-up message in the topic's format.
VALID = {
    "event_id": "sample-7", "tx_hash": "0x70ad", "log_index": 14, "block_number": 26812345,
    "block_timestamp": 1740901234, "from_address": "0x51de", "to_address": "0x0b0e",
    "amount_raw": 2750000, "ingested_at": "2025-03-02T08:30:00",
}


def _msg(**changes):
    d = dict(VALID)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


def _reasons(spark, values):
    df = messages_df(spark, [("0xabc", v, 0, i) for i, v in enumerate(values)])
    got = {r.offset: r.reason for r in messages.with_conversion(df).select("offset", "reason").collect()}
    return [got[i] for i in range(len(values))]


def test_valid_message_parses_unchanged(spark):
    df = messages_df(spark, [("0xabc", json.dumps(VALID), 0, 0)])
    [p] = messages.parse_messages(df).collect()
    assert p.event_id == "sample-7" and p.log_index == "14" and p.amount_raw == "2750000"
    [r] = messages.to_raw_rows(df).collect()
    assert r.block_timestamp == dt.datetime(2025, 3, 2, 7, 40, 34)
    assert r.ingested_at == dt.datetime(2025, 3, 2, 8, 30)
    assert r.amount_raw == Decimal(2750000) and r.from_address == "0x51de"


def test_numbers_keep_their_digits(spark):
    value = '{"other": {"log_index": 2.5}, ' + json.dumps(VALID)[1:].replace(
        '"log_index": 14', '"log_index" : 1.50').replace('2750000', '-1E+05').replace('26812345', '"1.50"')
    quoted = _msg(tx_hash='"log_index": 7.50', log_index=7.5)
    first, second = messages.parse_messages(messages_df(spark, [("k", value, 0, 0), ("k", quoted, 0, 1)])).orderBy("offset").collect()
    assert (first.log_index, first.amount_raw, first.block_number, first.block_timestamp) == ("1.50", "-1E+05", "1.50", "1740901234")
    assert second.log_index == "7.5"


def test_a_time_ends_where_the_text_does(spark):
    assert _reasons(spark, [_msg(ingested_at="2025-03-02T08:30:00"), _msg(ingested_at="2025-03-02T08:30:00\n")]) == [None, "bad_value"]


def test_rejection_reasons(spark):
    values = [
        "{not-json",
        "[1, 2]",
        "null",
        _msg(log_index=...),
        _msg(extra="kept"),
        _msg(amount_raw=None),
        _msg(amount_raw="12e3x"),
        _msg(ingested_at="2024"),
        json.dumps(VALID) + " trailing",
        json.dumps(VALID).replace('"', "'"),
        _msg(amount_raw=10**38),
        _msg(amount_raw=str(10**38 - 1)),
        _msg(block_timestamp=-5),
        _msg(Event_ID="x", event_id=...),
    ]
    assert _reasons(spark, values) == [
        "invalid_json", "not_object", "not_object", "missing_key", None, "bad_value", "bad_value",
        "bad_value", "invalid_json", "invalid_json", "bad_value", None, "bad_value", "missing_key",
    ]


def test_time_zones_in_ingested_at(spark):
    values = [_msg(ingested_at="2024-05-06T14:00:00+02:00"), _msg(ingested_at="2024-05-06T12:00:00Z"),
              _msg(ingested_at="2024-05-06T12:00:00.123456")]
    df = messages_df(spark, [("k", v, 0, i) for i, v in enumerate(values)])
    got = {r.offset: r.ingested_at for r in messages.to_raw_rows(df).collect()}
    assert got[0] == got[1] == dt.datetime(2024, 5, 6, 12, 0, 0)
    assert got[2] == dt.datetime(2024, 5, 6, 12, 0, 0, 123456)


def test_ten_distinct_ids_give_ten_rows(spark):
    df = messages_df(spark, [("k", _msg(event_id=f"e{i}"), 0, i) for i in range(10)])
    assert messages.to_raw_rows(df).count() == 10


def test_duplicates_collapse_to_last_arrival(spark):
    base = dt.datetime(2024, 5, 6, 12, 0, 0)
    df = messages_df(spark, [
        ("k", _msg(event_id="duplicate", amount_raw=1), 0, 1, base),
        ("k", _msg(event_id="duplicate", amount_raw=2), 1, 5, base),
        ("k", _msg(event_id="duplicate", amount_raw=3), 0, 9, base - dt.timedelta(hours=1)),
        ("k", _msg(event_id="unique"), 0, 2, base),
    ])
    converted = messages.with_conversion(df).where("reason is null")
    kept = dedup.keep_greatest(converted.select("event_id", "amount_raw", "timestamp", "partition", "offset"),
                               ["event_id"], dedup.ARRIVAL_ORDER).collect()
    got = {r.event_id: (r.partition, r.offset, r.amount_raw) for r in kept}
    assert got == {"duplicate": (1, 5, Decimal(2)), "unique": (0, 2, Decimal(2750000))}


def test_dedup_is_idempotent_and_order_free(spark):
    df = messages_df(spark, [("k", _msg(event_id=f"e{i % 3}"), i % 2, i) for i in range(12)])
    valid = messages.with_conversion(df).where("reason is null").select("event_id", *dedup.ARRIVAL_ORDER)
    once = dedup.dedup_batch(valid)
    twice = dedup.dedup_batch(once)
    shuffled = dedup.dedup_batch(valid.orderBy("offset", ascending=False))
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(shuffled.collect())


def test_encode_then_parse_round_trip(spark):
    rows = [log_row(1, tx="0x1", data=amount_hex(10**38 - 1)), log_row(2, tx="0x2", log_index="0x7")]
    decoded = decode.decode_transfers(logs_df(spark, rows), contract=CONTRACT)
    encoded = messages.encode_messages(decoded, "2024-05-06T12:00:00")
    for r in encoded.collect():
        assert set(json.loads(r.value)) == set(messages.REQUIRED_KEYS)
        assert '"amount_raw":' in r.value and "E" not in r.value.split('"amount_raw":')[1][:40]
    as_topic = encoded.selectExpr("key", "value", "'t' as topic", "0 as partition",
                                  "cast(row_number() over (order by event_id) as bigint) as offset",
                                  "timestamp'2024-05-06 12:00:00' as timestamp")
    back = messages.to_raw_rows(as_topic).drop("partition", "offset", "ingested_at")
    assert sorted(back.collect()) == sorted(decoded.collect())


def test_only_one_json_object_is_accepted(spark):
    """Deliberately malformed values, made up for this test."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    good = _msg()
    values = [good, good + "]", good + "] junk", good + "], [1", good[:-1] + ', "x": 1, "x": 2}', _msg(log_index="5\n"),
              _msg(block_timestamp=300000000000)]
    assert _reasons(spark, values) == [None, "invalid_json", "invalid_json", "invalid_json", None, "bad_value", None]
