"""Event identity: SHA-256 of tx_hash ':' log_index, lower-case hex."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.identity import event_id

KNOWN = [
    ("0xdeadbeef", 1, "038dda1b5700edc44c63e1f2b52f7411145f9489d4191aa785f76060c2b5965d"),
    ("0xabc123", 7, "7b299a3c42f749c6335ab93716dd18178cfd8e5192b8c2f9e0d3f24820922991"),
    ("0xabc123", 8, "d6a1183f174e035a2210c5fc2a98d5386919363d50d96317a5ef5416ce072785"),
    ("0xdef456", 7, "711ff3228b2f61bb02cb631777b39853ff512eedf4f628bbbb90fb2fbc18d548"),
    ("0xABCDEF", 99, "f94719674220e1f2013b59e745bf1755f748ce93fcaab76e397282a76cc40177"),
]


@pytest.fixture(scope="module")
def ids(spark):
    df = spark.createDataFrame([(t, i) for t, i, _ in KNOWN] + [("0xabcdef", 99), (None, 1)],
                               "tx_hash string, log_index bigint")
    return {(r.tx_hash, r.log_index): r.eid for r in
            df.select("tx_hash", "log_index", event_id(F.col("tx_hash"), F.col("log_index")).alias("eid")).collect()}


def test_known_digests(ids):
    for tx, idx, expected in KNOWN:
        assert ids[(tx, idx)] == expected


def test_changes_with_index_and_hash(ids):
    assert ids[("0xabc123", 7)] != ids[("0xabc123", 8)]
    assert ids[("0xabc123", 7)] != ids[("0xdef456", 7)]


def test_case_of_hash_matters(ids):
    assert ids[("0xABCDEF", 99)] != ids[("0xabcdef", 99)]


def test_shape_is_64_lower_hex(ids):
    for (tx, _), v in ids.items():
        if tx is not None:
            assert re.fullmatch(r"[0-9a-f]{64}", v)


def test_null_hash_gives_null(ids):
    assert ids[(None, 1)] is None
