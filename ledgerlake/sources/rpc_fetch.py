"""Live fetch of Transfer logs and block headers from a JSON-RPC node.

``rpc_logs`` is a Spark Python Data Source.  The block interval is split into
ranges of ``range_size`` blocks; consecutive ranges are grouped into input
partitions, so fetching is spread over executors and the partition count
bounds the concurrency against the node.  Within a task each range is tried
up to ``attempts`` times with exponential backoff; an error inside a 200
response (a JSON-RPC ``error`` or a non-list ``result``) counts as a failed
attempt.  Every attempt is emitted as rows in the shape of the recorded
tables: one row per returned log, or one row with no log for an attempt that
failed or returned nothing, so ``fetch_ranges`` and ``chain_logs`` can be
written from one read.

``fetch_block_headers`` looks up block times for the distinct blocks that
need one, 100 blocks per batched request, inside ``mapInPandas`` tasks.
"""

from __future__ import annotations

import json
import sys
import time

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from ledgerlake.operators.decode import TRANSFER_TOPIC
from ledgerlake.sources.transport import make_transport

# Code of this module runs in Python workers; ship it with the job so the
# package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = (
    "run_id bigint, feed string, start_block bigint, end_block bigint, attempt int, "
    "requested_at timestamp, status_code int, error string, "
    "address string, transactionHash string, logIndex string, blockNumber string, "
    "blockTimestamp string, topics array<string>, data string, removed boolean"
)


class BlockSpan(InputPartition):
    """Inclusive block interval fetched by one task, range by range."""

    def __init__(self, first: int, last: int):
        self.first = first
        self.last = last


def logs_request(contract: str, topic0: str, start: int, end: int, request_id: int = 1) -> dict:
    return {"jsonrpc": "2.0", "id": request_id, "method": "eth_getLogs",
            "params": [{"address": contract, "topics": [topic0],
                        "fromBlock": hex(start), "toBlock": hex(end)}]}


HEAD_REQUEST = {"jsonrpc": "2.0", "id": 1, "method": "eth_blockNumber", "params": []}


def check_logs_response(status: int | None, body: str) -> tuple[list | None, str | None]:
    """(logs, None) on success, else (None, error text)."""
    if status is None:
        return None, body
    if status != 200:
        return None, body
    try:
        doc = json.loads(body)
    except ValueError:
        return None, body
    if not isinstance(doc, dict) or "error" in doc or not isinstance(doc.get("result"), list):
        return None, body
    return doc["result"], None


def spans(first: int, last: int, size: int, per_task: int) -> list[BlockSpan]:
    """Input partitions over ``[first, last]``: ``per_task`` ranges of
    ``size`` blocks each (range boundaries are aligned to ``first``)."""
    if first > last:
        return []
    step = size * per_task
    return [BlockSpan(lo, min(lo + step - 1, last)) for lo in range(first, last + 1, step)]


def fetch_span(options: dict, span: BlockSpan):
    """Fetch every range of ``span`` under the retry policy; yield rows of
    ``FETCH_SCHEMA``."""
    o = options
    transport = make_transport(o)
    contract, topic0 = o["contract"], o.get("topic0", TRANSFER_TOPIC)
    size = int(o.get("range_size", "2000"))
    attempts = int(o.get("attempts", "4"))
    backoff = float(o.get("backoff_base", "2"))
    run_id, feed = int(o.get("run_id", "0")), o.get("feed", "live")
    for lo in range(span.first, span.last + 1, size):
        hi = min(lo + size - 1, span.last)
        for attempt in range(1, attempts + 1):
            requested = pd.Timestamp.utcnow().tz_localize(None).to_pydatetime()
            status, body = transport.post(logs_request(contract, topic0, lo, hi))
            logs, error = check_logs_response(status, body)
            head = (run_id, feed, lo, hi, attempt, requested, status)
            if logs is None:
                yield head + (error,) + (None,) * 8
                if attempt < attempts and backoff > 0:
                    time.sleep(backoff ** attempt)
                continue
            if not logs:
                yield head + (None,) + (None,) * 8
            for log in logs:
                topics = log.get("topics")
                yield head + (None, log.get("address"), log.get("transactionHash"), log.get("logIndex"),
                              log.get("blockNumber"), log.get("blockTimestamp"),
                              list(topics) if isinstance(topics, list) else None,
                              log.get("data"), log.get("removed"))
            break


class RpcLogsReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.start = int(options["start_block"])
        self.end = int(options["end_block"])
        if self.start > self.end:
            raise ValueError(f"start block {self.start} is after end block {self.end}")

    def partitions(self):
        return spans(self.start, self.end, int(self.options.get("range_size", "2000")),
                     int(self.options.get("ranges_per_partition", "16")))

    def read(self, partition: BlockSpan):
        yield from fetch_span(self.options, partition)


class RpcLogsStreamReader(DataSourceStreamReader):
    """Offsets are ``{"block": n}``, the next block to fetch.  Each
    micro-batch fetches from the committed offset up to the head minus
    ``confirmations`` (or a fixed ``head_block``), so a restart resumes at
    the first block not yet committed."""

    def __init__(self, options: dict):
        self.options = options

    def initialOffset(self) -> dict:
        return {"block": int(self.options["start_block"])}

    def latestOffset(self) -> dict:
        o = self.options
        if o.get("head_block"):
            head = int(o["head_block"])
        else:
            status, body = make_transport(o).post(HEAD_REQUEST)
            if status != 200:
                raise RuntimeError(f"chain head request failed: {status} {body}")
            head = int(json.loads(body)["result"], 16) - int(o.get("confirmations", "0"))
        return {"block": max(head + 1, int(o["start_block"]))}

    def partitions(self, start: dict, end: dict):
        return spans(start["block"], end["block"] - 1, int(self.options.get("range_size", "2000")),
                     int(self.options.get("ranges_per_partition", "16")))

    def read(self, partition: BlockSpan):
        yield from fetch_span(self.options, partition)

    def commit(self, end: dict) -> None:
        pass


class RpcLogsDataSource(DataSource):
    """``spark.read.format("rpc_logs")`` with options url or recorded,
    contract, start_block, end_block, range_size, attempts, backoff_base,
    ranges_per_partition, run_id and feed.  ``spark.readStream`` takes the
    same options without end_block, plus confirmations or head_block."""

    @classmethod
    def name(cls):
        return "rpc_logs"

    def schema(self):
        return FETCH_SCHEMA

    def reader(self, schema):
        return RpcLogsReader(self.options)

    def streamReader(self, schema):
        return RpcLogsStreamReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(RpcLogsDataSource)


def split_fetch(fetched: DataFrame, first_range_id: int = 0) -> tuple[DataFrame, DataFrame]:
    """Split a fetch read into (fetch attempts, returned logs) in the recorded
    tables' shapes; ``range_id`` numbers the attempts."""
    attempt_key = ["run_id", "feed", "start_block", "end_block", "attempt"]
    attempts = fetched.groupBy(*attempt_key).agg(
        F.min("requested_at").alias("requested_at"), F.first("status_code").alias("status_code"),
        F.first("error", ignorenulls=True).alias("error"))
    attempts = attempts.withColumn(
        "range_id", F.lit(first_range_id) + F.xxhash64(*attempt_key).bitwiseAND(F.lit(2**62 - 1)))
    logs = fetched.where(F.col("transactionHash").isNotNull()).join(
        attempts.select(*attempt_key, "range_id"), attempt_key)
    return (attempts.select("range_id", "run_id", "feed", "start_block", "end_block", "attempt",
                            "requested_at", "status_code", "error"),
            logs.select("range_id", "address", "transactionHash", "logIndex", "blockNumber",
                        "blockTimestamp", "topics", "data", "removed"))


HEADER_BATCH = 100


def headers_request(blocks: list[int]) -> list[dict]:
    return [{"jsonrpc": "2.0", "id": int(b), "method": "eth_getBlockByNumber", "params": [hex(int(b)), False]}
            for b in blocks]


def fetch_block_headers(needed_blocks: DataFrame, options: dict, tasks: int | None = None) -> DataFrame:
    """Block headers for the distinct ``block_number`` values of
    ``needed_blocks``, in the recorded ``block_headers`` shape (number,
    timestamp, hash; timestamp null for an incomplete item).  A failed batch
    yields its blocks with null times, which ``unresolved_blocks`` reports."""
    distinct = needed_blocks.select("block_number").distinct()
    if tasks:
        distinct = distinct.repartition(tasks)

    def fetch(batches):
        transport = make_transport(options)
        for pdf in batches:
            blocks = [int(b) for b in pdf["block_number"].tolist()]
            out = []
            for i in range(0, len(blocks), HEADER_BATCH):
                chunk = blocks[i:i + HEADER_BATCH]
                status, body = transport.post(headers_request(chunk))
                found = {}
                if status == 200:
                    try:
                        items = json.loads(body)
                    except ValueError:
                        items = []
                    for item in items if isinstance(items, list) else []:
                        res = item.get("result") if isinstance(item, dict) else None
                        if isinstance(res, dict) and res.get("number"):
                            found[int(res["number"], 16)] = (res["number"], res.get("timestamp"), res.get("hash"))
                for b in chunk:
                    out.append(found.get(b, (hex(b), None, None)))
            yield pd.DataFrame(out, columns=["number", "timestamp", "hash"])

    return distinct.mapInPandas(fetch, "number string, timestamp string, hash string")
