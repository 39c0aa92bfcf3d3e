"""Block headers, block-time repair, unresolved blocks and block ranges."""

import datetime as dt

import pytest

from ledgerlake.operators import blocks
from helpers import log_row, logs_df


@pytest.fixture(scope="module")
def headers(spark):
    rows = [("0x1A", "0x10", "h1"), ("0x1a", "0x0F", "h1"),   # same block, two times: least wins
            ("0x2", None, "h2"),                              # incomplete lookup
            ("0x3", "0x20", "h3"), ("0x3", "0x20", "h3"),     # repeated row
            ("zz", "0x1", "bad")]
    return blocks.block_header_scan(spark.createDataFrame(rows, "number string, timestamp string, hash string"))


def test_header_scan(headers):
    got = {r.block_number: (r.block_timestamp, r.complete) for r in headers.collect()}
    assert got == {26: (dt.datetime(1970, 1, 1, 0, 0, 15), True), 2: (None, False),
                   3: (dt.datetime(1970, 1, 1, 0, 0, 32), True)}


def test_fill_and_unresolved(spark, headers):
    logs = logs_df(spark, [
        log_row(1, tx="0xa", block="0x1a", ts=None),     # filled from the header
        log_row(2, tx="0xb", block="0x1A", ts=""),       # empty is filled too
        log_row(3, tx="0xc", block="0x1a", ts="0x0"),    # present value kept
        log_row(4, tx="0xd", block="0x2", ts=None),      # incomplete header: unchanged
        log_row(5, tx="0xe", block="0x9", ts=None),      # no header at all
        log_row(6, tx="0xf", block="0x9", ts=None),
        log_row(6, tx="0xf", block="0x9", ts=None),      # repeat of a needing log
    ])
    filled = {r.transactionHash: r.blockTimestamp for r in blocks.fill_block_timestamps(logs, headers).collect()}
    assert filled == {"0xa": "0xf", "0xb": "0xf", "0xc": "0x0", "0xd": None, "0xe": None, "0xf": None}
    assert blocks.fill_block_timestamps(logs, headers).count() == 7
    unresolved = {r.block_number: r.ranges for r in blocks.unresolved_blocks(logs, headers).collect()}
    assert unresolved == {2: 1, 9: 2}
