"""Paging rules of the recorded indexer and mapping of its items."""

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from ledgerlake import schemas
from ledgerlake.sources import indexer
from helpers import TRANSFER, pad_topic, SENDER, RECEIVER


def item(i, when="2024-05-06T12:00:00Z", topics=None):
    # A made-up indexer item.
    return {"tx_hash": f"0x{i}", "log_offset": i, "block_height": 100 + i, "block_signed_at": when,
            "raw_log_topics": topics or [TRANSFER, pad_topic(SENDER), pad_topic(RECEIVER)],
            "raw_log_data": "0x" + format(i, "064x"), "extra": "ignored"}


def page(items, has_more, nested=True):
    body = {"items": items, "pagination": {"has_more": has_more}}
    return json.dumps({"data": body, "error": False} if nested else body)


def pages_df(spark, rows):
    t0 = dt.datetime(2024, 5, 6)
    full = [(c, c + 99, p, 100, "2024-05-01", t0 + dt.timedelta(seconds=s), body)
            for c, p, s, body in rows]
    return spark.createDataFrame(full, schemas.INDEXER_PAGES)


def test_null_has_more_continues_and_empty_page_stops(spark):
    df = pages_df(spark, [
        (0, 0, 0, page([item(1)], None)),
        (0, 1, 1, page([item(2)], None, nested=False)),
        (0, 2, 2, page([], True)),
        (0, 3, 3, page([item(4)], True)),           # after the empty page: not read
        (500, 0, 0, page([item(5)], False)),          # has_more false: stop after it
        (500, 1, 1, page([item(6)], False)),
        (900, 0, 0, page([item(7)], True)),           # page 1 missing: stop
        (900, 2, 2, page([item(8)], True)),
        (700, 1, 0, page([item(9)], True)),           # no page 0: nothing read
    ])
    got = sorted((r.chunk_start, r.page_number, r.tx_hash) for r in indexer.indexer_page_scan(df).collect())
    assert got == [(0, 0, "0x1"), (0, 1, "0x2"), (500, 0, "0x5"), (900, 0, "0x7")]


def test_latest_fetch_of_a_page_wins(spark):
    df = pages_df(spark, [(0, 0, 0, page([item(1)], False)), (0, 0, 5, page([item(2)], False)),
                          (0, 0, 5, page([item(2)], False))])
    assert [r.tx_hash for r in indexer.indexer_page_scan(df).collect()] == ["0x2"]


def test_error_page_fails_the_job(spark):
    bad = json.dumps({"error": True, "error_message": "rate limited", "data": None})
    df = pages_df(spark, [(0, 0, 0, page([item(1)], True)), (0, 1, 1, bad)])
    with pytest.raises((Py4JJavaError, PySparkException)):
        indexer.indexer_page_scan(df).collect()


def test_times_and_topics_normalise(spark):
    items = [item(1, "2024-05-06T12:00:00Z"), item(2, "2024-05-06T14:00:00+02:00"),
             item(3, "2024-05-06T12:00:00"), item(4, "not a time", topics=[TRANSFER, "", pad_topic(SENDER), "", pad_topic(RECEIVER)])]
    df = pages_df(spark, [(0, 0, 0, page(items, False))])
    got = {r.transactionHash: r for r in indexer.normalize_indexer_events(indexer.indexer_page_scan(df)).collect()}
    assert got["0x1"].blockTimestamp == got["0x2"].blockTimestamp == got["0x3"].blockTimestamp == hex(1714996800)
    assert got["0x4"].blockTimestamp is None
    assert got["0x4"].topics == [TRANSFER, pad_topic(SENDER), pad_topic(RECEIVER)]
    assert got["0x2"].logIndex == "0x2" and got["0x2"].blockNumber == "0x66"
