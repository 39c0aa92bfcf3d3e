"""Decoding of recorded Transfer logs, classification and rejects."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions import hexcodec
from ledgerlake.operators import decode
from helpers import CONTRACT, RECEIVER, SENDER, TRANSFER, amount_hex, log_row, logs_df, pad_topic


def _decode(spark, rows):
    return decode.decode_transfers(logs_df(spark, rows), contract=CONTRACT).collect()


def test_known_vector_decodes(spark):
    [r] = _decode(spark, [log_row()])
    assert r.tx_hash == "0x70ad"
    assert r.log_index == 14
    assert r.block_number == 26812345
    assert r.block_timestamp == dt.datetime(2025, 3, 2, 7, 40, 34)
    assert r.from_address == SENDER and r.to_address == RECEIVER
    assert r.amount_raw == Decimal(1000000)
    assert r.event_id == "769b556f0c912326c9332a13e041fef5932c3647065f16a5bec6d38159c707e0"


def test_foreign_topic_is_skipped_not_rejected(spark):
    zero = [("0x" + "0" * 64), pad_topic(SENDER), pad_topic(RECEIVER)]
    logs = logs_df(spark, [log_row(topics=zero)])
    assert decode.decode_transfers(logs, contract=CONTRACT).count() == 0
    assert decode.rejected_logs(logs, contract=CONTRACT).count() == 0
    assert [r.verdict for r in decode.classify_logs(logs).collect()] == ["skip"]


def test_topic_counts_and_case(spark):
    two = [TRANSFER, pad_topic(SENDER)]
    four = [TRANSFER, pad_topic(SENDER), pad_topic(RECEIVER), pad_topic(SENDER)]
    upper = [TRANSFER.upper().replace("0X", "0x"), pad_topic(SENDER), pad_topic(RECEIVER)]
    logs = logs_df(spark, [log_row(1, topics=two), log_row(2, topics=four), log_row(3, topics=upper)])
    verdicts = {r.range_id: r.verdict for r in decode.classify_logs(logs).collect()}
    assert verdicts == {1: "malformed", 2: "keep", 3: "keep"}
    assert decode.decode_transfers(logs, contract=CONTRACT).count() == 2


def test_amount_edges(spark):
    cases = {1: 0, 2: 2**64, 3: 10**38 - 1, 4: 10**38, 5: 2**256 - 1}
    rows = [log_row(k, tx=f"0x{k}", data=amount_hex(v)) for k, v in cases.items()]
    logs = logs_df(spark, rows)
    got = {r.tx_hash: r.amount_raw for r in decode.decode_transfers(logs, contract=CONTRACT).collect()}
    assert got == {"0x1": Decimal(0), "0x2": Decimal(2**64), "0x3": Decimal(10**38 - 1)}
    reasons = {r.record.split(":")[0]: r.reason for r in decode.rejected_logs(logs, contract=CONTRACT).collect()}
    assert reasons == {"0x4": "amount_overflow", "0x5": "amount_overflow"}


def test_bad_hex_and_timestamps(spark):
    rows = [
        log_row(1, tx="0xa", data="0x"),
        log_row(2, tx="0xb", data="0x1g"),
        log_row(3, tx="0xc", ts=None),
        log_row(4, tx="0xd", ts=""),
        log_row(5, tx="0xe", ts="0x0"),
        log_row(6, tx="0xf", log_index="12"),
        log_row(7, tx="0x10", block="0xZZ"),
    ]
    logs = logs_df(spark, rows)
    got = {r.tx_hash: r.block_timestamp for r in decode.decode_transfers(logs, contract=CONTRACT).collect()}
    assert got == {"0xc": dt.datetime(1970, 1, 1), "0xe": dt.datetime(1970, 1, 1)}
    reasons = {r.record.split(":")[0]: r.reason for r in decode.rejected_logs(logs, contract=CONTRACT).collect()}
    assert reasons == {"0xa": "bad_hex", "0xb": "bad_hex", "0xd": "empty_timestamp",
                       "0xf": "bad_hex", "0x10": "bad_hex"}


def test_other_contracts_are_ignored(spark):
    rows = [log_row(1, tx="0x1"), log_row(2, tx="0x2", address=CONTRACT.lower()),
            log_row(3, tx="0x3", address="0x0000000000000000000000000000000000000001")]
    got = sorted(r.tx_hash for r in _decode(spark, rows))
    assert got == ["0x1", "0x2"]


def test_contract_defaults_to_busiest_address(spark):
    other = "0x0000000000000000000000000000000000000001"
    rows = [log_row(1, tx="0x1"), log_row(2, tx="0x2", address=CONTRACT.lower()), log_row(3, tx="0x3", address=other)]
    got = sorted(r.tx_hash for r in decode.decode_transfers(logs_df(spark, rows)).collect())
    assert got == ["0x1", "0x2"]


def test_short_addresses_keep_all_characters(spark):
    rows = [log_row(topics=[TRANSFER, "0xABC", "0xdef"])]
    [r] = _decode(spark, rows)
    assert (r.from_address, r.to_address) == ("0x0xabc", "0x0xdef")


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**256 - 1), min_size=1, max_size=40),
       st.integers(min_value=0, max_value=10))
def test_hex_decoding_equals_python(spark, values, zeros):
    texts = ["0x" + "0" * zeros + format(v, "x") for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "h string")
    got = df.select(hexcodec.hex_to_decimal(F.col("h")).alias("d"),
                    hexcodec.hex_to_long(F.col("h")).alias("n")).collect()
    for v, r in zip(values, got):
        assert r.d == (Decimal(v) if v < 10**38 else None)
        assert r.n == (v if v < 2**63 else None)


def test_transfers_to_logs_and_back(spark):
    import hashlib

    transfers = [  # made-up transfers, some odd: zero, 38-digit and 2^64 amounts, mixed-case addresses
        ("0x" + "ab" * 32, 0, 27000000, 1741000000, "0x" + "1" * 40, "0x" + "2" * 40, 0),
        ("0x" + "cd" * 32, 511, 27000001, 1741000002, "0x" + "A" * 40, "0x" + "b" * 40, 10**38 - 1),
        ("0x" + "ef" * 32, 7, 2**40, 0, "0x" + "3" * 40, "0x" + "4" * 40, 2**64),
    ]
    rows = [log_row(i, tx=tx, log_index=hex(li), block=hex(bn), ts=hex(ts),
                    topics=[TRANSFER, pad_topic(f), pad_topic(t)], data=amount_hex(a))
            for i, (tx, li, bn, ts, f, t, a) in enumerate(transfers)]
    got = sorted(tuple(r) for r in _decode(spark, rows))
    expected = sorted(
        (hashlib.sha256(f"{tx}:{li}".encode()).hexdigest(), tx, li, bn,
         dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ts), f.lower(), t.lower(), Decimal(a))
        for tx, li, bn, ts, f, t, a in transfers)
    assert got == expected
