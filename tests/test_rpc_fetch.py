"""Live fetch source against recorded responses (no network)."""

import datetime as dt
import json
import tempfile

from ledgerlake.operators import blocks
from ledgerlake.sources import rpc, rpc_fetch
from ledgerlake.sources.transport import record
from helpers import CONTRACT, TRANSFER, amount_hex, pad_topic, SENDER, RECEIVER


def _log(block, i):
    # A made-up log in the node's response format.
    return {"address": CONTRACT, "transactionHash": f"0x{block:x}{i}", "logIndex": hex(i),
            "blockNumber": hex(block), "topics": [TRANSFER, pad_topic(SENDER), pad_topic(RECEIVER)],
            "data": amount_hex(5), "removed": False}


def test_fetch_ranges_with_retries(spark):
    folder = tempfile.mkdtemp(prefix="recorded-")
    ok = lambda lo, hi, logs: json.dumps({"jsonrpc": "2.0", "id": 1, "result": logs})
    record(folder, rpc_fetch.logs_request(CONTRACT, TRANSFER, 10, 14), 200, ok(10, 14, [_log(11, 0), _log(12, 1)]))
    record(folder, rpc_fetch.logs_request(CONTRACT, TRANSFER, 15, 19), 200,
           json.dumps({"jsonrpc": "2.0", "id": 1, "error": {"code": 429, "message": "slow down"}}))
    record(folder, rpc_fetch.logs_request(CONTRACT, TRANSFER, 20, 21), 200, ok(20, 21, []))
    rpc_fetch.register(spark)
    fetched = (spark.read.format("rpc_logs").option("recorded", folder).option("contract", CONTRACT)
               .option("start_block", "10").option("end_block", "21").option("range_size", "5")
               .option("attempts", "3").option("backoff_base", "0").option("ranges_per_partition", "1")
               .option("feed", "rpc_backfill").load())
    attempts, logs = rpc_fetch.split_fetch(fetched)
    outcomes = {(r.start_block, r.end_block): (r.ok, r.attempts) for r in rpc.range_outcomes(attempts).collect()}
    assert outcomes == {(10, 14): (True, 1), (15, 19): (False, 3), (20, 21): (True, 1)}
    assert sorted(r.transactionHash for r in logs.collect()) == ["0xb0", "0xc1"]
    failed = rpc.failed_ranges(attempts).collect()
    assert [(r.start_block, json.loads(r.error)["error"]["code"]) for r in failed] == [(15, 429)]


def test_block_header_lookup(spark):
    folder = tempfile.mkdtemp(prefix="recorded-")
    reply = [{"jsonrpc": "2.0", "id": 11, "result": {"number": "0xb", "timestamp": "0x10", "hash": "0xh"}},
             {"jsonrpc": "2.0", "id": 12, "result": None}]
    record(folder, rpc_fetch.headers_request([11, 12]), 200, json.dumps(reply))
    needed = spark.createDataFrame([(11,), (12,), (11,)], "block_number bigint").coalesce(1)
    headers = rpc_fetch.fetch_block_headers(needed.orderBy("block_number"), {"recorded": folder})
    scanned = {r.block_number: r.complete for r in blocks.block_header_scan(headers).collect()}
    assert scanned == {11: True, 12: False}


def test_indexer_pages_are_read_until_the_stop_rule(spark):
    from ledgerlake.sources import indexer, indexer_fetch

    folder = tempfile.mkdtemp(prefix="recorded-")
    template = "https://indexer.invalid/logs?page={page}&from={from_date}&start={start}&end={end}&size={page_size}"

    def body(items, has_more):
        # A made-up page in the indexer's response format.
        return json.dumps({"data": {"items": items, "pagination": {"has_more": has_more}}, "error": False})

    def item(i):
        return {"tx_hash": f"0x{i}", "log_offset": i, "block_height": 100 + i,
                "block_signed_at": "2024-05-06T12:00:00Z", "raw_log_topics": [TRANSFER],
                "raw_log_data": amount_hex(i)}

    for chunk, pages in ((0, [([item(1)], None), ([item(2)], True), ([], True)]), (10, [([item(3)], False)])):
        for p, (items, more) in enumerate(pages):
            record(folder, indexer_fetch.page_url(template, p, "2024-05-01", chunk, min(chunk + 9, 14), 2),
                   200, body(items, more))
    indexer_fetch.register(spark)
    pages = (spark.read.format("indexer_pages").option("recorded", folder).option("url_template", template)
             .option("from_date", "2024-05-01").option("start_block", "0").option("end_block", "14")
             .option("chunk_size", "10").option("page_size", "2").load())
    assert sorted((r.chunk_start, r.page_number) for r in pages.collect()) == [(0, 0), (0, 1), (0, 2), (10, 0)]
    got = sorted(r.tx_hash for r in indexer.indexer_page_scan(pages).collect())
    assert got == ["0x1", "0x2", "0x3"]


def test_streaming_fetch_resumes_at_the_next_block(spark):
    folder = tempfile.mkdtemp(prefix="recorded-")
    work = tempfile.mkdtemp(prefix="rpc-stream-")
    for lo in range(10, 40, 5):
        hi = lo + 4
        record(folder, rpc_fetch.logs_request(CONTRACT, TRANSFER, lo, hi), 200,
               json.dumps({"jsonrpc": "2.0", "id": 1, "result": [_log(lo, 0)]}))
    rpc_fetch.register(spark)

    def run(head):
        stream = (spark.readStream.format("rpc_logs").option("recorded", folder).option("contract", CONTRACT)
                  .option("start_block", "10").option("head_block", str(head)).option("range_size", "5")
                  .option("attempts", "1").option("backoff_base", "0").load())
        q = (stream.writeStream.format("parquet").option("path", f"{work}/out")
             .option("checkpointLocation", f"{work}/ckpt").trigger(availableNow=True).start())
        q.awaitTermination()

    run(19)
    first = sorted((r.start_block, r.end_block) for r in spark.read.parquet(f"{work}/out").collect())
    assert first == [(10, 14), (15, 19)]
    run(29)
    got = sorted((r.start_block, r.end_block) for r in spark.read.parquet(f"{work}/out").collect())
    assert got == [(10, 14), (15, 19), (20, 24), (25, 29)]


def test_live_producer_publishes_decoded_transfers(spark):
    from ledgerlake.operators import messages
    from ledgerlake.streaming import producer

    folder = tempfile.mkdtemp(prefix="recorded-")
    work = tempfile.mkdtemp(prefix="producer-")
    with_time = dict(_log(11, 0), blockTimestamp="0x10")
    without_time = _log(12, 1)   # its time comes from the header lookup
    record(folder, rpc_fetch.logs_request(CONTRACT, TRANSFER, 10, 14), 200,
           json.dumps({"jsonrpc": "2.0", "id": 1, "result": [with_time, without_time]}))
    record(folder, rpc_fetch.headers_request([12]), 200, json.dumps(
        [{"jsonrpc": "2.0", "id": 12, "result": {"number": "0xc", "timestamp": "0x20", "hash": "0xh"}}]))
    options = {"recorded": folder, "contract": CONTRACT, "start_block": "10", "head_block": "14",
               "range_size": "5", "attempts": "1", "backoff_base": "0"}
    out = producer.ProducerTables(f"{work}/attempts", f"{work}/rejects", f"{work}/topic")
    q = producer.start_producer(spark, options, out, f"{work}/ckpt", available_now=True)
    q.awaitTermination()
    topic = spark.read.parquet(out.topic)
    parsed = messages.to_raw_rows(topic.selectExpr("key", "value", "'t' as topic", "partition",
                                                   "cast(0 as bigint) as offset", "current_timestamp() as timestamp"))
    got = sorted((r.tx_hash, r.block_timestamp) for r in parsed.collect())
    assert got == [("0xb0", dt.datetime(1970, 1, 1, 0, 0, 16)), ("0xc1", dt.datetime(1970, 1, 1, 0, 0, 32))]
    assert spark.read.parquet(out.attempts).count() == 1
