"""Live producer: fetched node logs to keyed transfer messages.

Reads the ``rpc_logs`` stream (block-number offsets), and for each
micro-batch records the fetch attempts, repairs missing block times by a
batched header lookup for just the blocks that need one, decodes the Transfer
logs, records rejects, and publishes one keyed message per transfer.  All
writes name the batch, so a replayed batch replaces its own output; offsets
are committed after the batch's writes.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ledgerlake.functions import hexcodec
from ledgerlake.operators import blocks, decode, messages
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.session import path_exists
from ledgerlake.sinks import landing, publish
from ledgerlake.sinks.landing import write_batch_partitions
from ledgerlake.sources import rpc, rpc_fetch


@dataclass
class ProducerTables:
    attempts: str        # fetch attempts (fetch_ranges shape)
    rejects: str         # undecodable logs with reasons
    topic: str | None    # message files when no Kafka options are given
    kafka_options: dict | None = None


def process_fetch_batch(spark: SparkSession, fetched: DataFrame, batch_id: str, out: ProducerTables,
                        fetch_options: dict, contract: str) -> int:
    """Handle one micro-batch of fetched rows; returns messages published.

    Raises before publishing when a range failed all its attempts or a needed
    block has no header: offsets stay, and a restart fetches the range again."""
    fetched = fetched.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        attempts, logs = rpc_fetch.split_fetch(fetched)
        write_batch_partitions(attempts.withColumn("ingest_id", F.lit(batch_id)), out.attempts, ["ingest_id"])
        lost = rpc.range_outcomes(attempts, ["live"]).where("not ok").first()
        if lost is not None:
            raise RuntimeError(f"blocks {lost.start_block} to {lost.end_block} failed: {lost.error}")
        needing = logs.where(blocks.needs_block_time(F.col("blockTimestamp"))).select(
            hexcodec.hex_to_long(F.col("blockNumber")).alias("block_number")).where("block_number is not null")
        headers = blocks.block_header_scan(rpc_fetch.fetch_block_headers(needing, fetch_options))
        filled = blocks.fill_block_timestamps(logs, headers)
        untimed = filled.where(blocks.needs_block_time(F.col("blockTimestamp"))).first()
        if untimed is not None:
            raise RuntimeError(f"block {untimed.blockNumber} has no header")
        timed = filled.where(~blocks.needs_block_time(F.col("blockTimestamp")))
        rejects = decode.rejected_logs(filled, contract=contract)
        landing.write_rejects(rejects, out.rejects, batch_id)
        decoded = decode.decode_transfers(timed, contract=contract)
        now = datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
        encoded = messages.encode_messages(decoded, now)
        if out.kafka_options is not None:
            return publish.publish_messages(encoded, kafka_options=out.kafka_options)
        keyed = encoded.select("key", "value", messages.topic_partition(F.col("key")).alias("partition"))
        write_batch_partitions(keyed.withColumn("ingest_id", F.lit(batch_id)), out.topic,
                               ["ingest_id", "partition"])
        return spark.read.parquet(out.topic).where(F.col("ingest_id") == batch_id).count()
    finally:
        fetched.unpersist()


PUBLISHED_RUNS = "run_id bigint, messages bigint"
TOPIC = "key string, value string, run_id bigint, partition int"


def publish_runs(spark: SparkSession, attempts: DataFrame, logs: DataFrame, contract, work: str, call: str) -> None:
    """Publish the transfers of every whole fetch run that is not published yet.

    A run is whole when each of its ranges was fetched within the allowed attempts.  Only then
    are its messages written, and only when all of them are found in the topic is it entered
    in ``published_runs``.  A run that is not whole publishes nothing: its lost ranges and
    their last errors go to ``failed_ranges``, and all its ranges to ``refetch``.  All tables are
    partitioned by run, so a run that is started again replaces what it left.  ``call`` names
    this call's own scratch tables."""
    ranges = rpc.live_run_ranges(attempts)
    if path_exists(spark, f"{work}/published_runs"):
        published = spark.read.schema(PUBLISHED_RUNS).parquet(f"{work}/published_runs")
        ranges = ranges.join(published, "run_id", "left_anti")
    ranges = _fixed(ranges, f"{work}/_ranges/{call}")
    lost = ranges.where(~F.col("run_ok"))
    write_batch_partitions(lost.where("range_id is null").select("run_id", "failed_at", "start_block", "end_block", "error"),
                           f"{work}/failed_ranges", ["run_id"])
    write_batch_partitions(lost.select("run_id", "start_block", "end_block"), f"{work}/refetch", ["run_id"])

    whole = ranges.where("run_ok").select("run_id", "range_id")
    fetched = logs.join(broadcast_if_small(whole, known_max_rows=ranges.count()), "range_id")
    write_batch_partitions(decode.rejected_logs(fetched, contract, keep=["run_id"]), f"{work}/rejected_records", ["run_id"])
    timed = fetched.where(~blocks.needs_block_time(F.col("blockTimestamp")))
    decoded = _fixed(decode.decode_transfers(timed, contract, keep=["run_id"]), f"{work}/_decoded/{call}")
    now = datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
    encoded = messages.encode_messages(decoded, now, keep=["run_id"])
    keyed = encoded.select("key", "value", "run_id", messages.topic_partition(F.col("key")).alias("partition"))
    write_batch_partitions(keyed, f"{work}/topic", ["run_id", "partition"])

    done = whole.select("run_id").distinct()
    for name, rows in (("made", decoded), ("messages", read_topic(spark, work))):
        done = done.join(rows.groupBy("run_id").agg(F.count("*").alias(name)), "run_id", "left").fillna(0, [name])
    short = done.where("made != messages").first()
    if short is not None:
        raise RuntimeError(f"run {short.run_id}: {short.messages} of {short.made} messages delivered")
    write_batch_partitions(done.select("run_id", "messages"), f"{work}/published_runs", ["run_id"])


def _fixed(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written and read back, so that all later steps see the same ones."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_topic(spark: SparkSession, work: str) -> DataFrame:
    """Published messages with the run that they came from."""
    if not path_exists(spark, f"{work}/topic"):
        return spark.createDataFrame([], TOPIC)
    return spark.read.schema(TOPIC).parquet(f"{work}/topic")


def start_producer(spark: SparkSession, fetch_options: dict, out: ProducerTables, checkpoint: str,
                   name: str = "producer", available_now: bool = False,
                   processing_time: str = "60 seconds"):
    """Start the live producer query over the ``rpc_logs`` stream."""
    rpc_fetch.register(spark)
    stream = spark.readStream.format("rpc_logs").options(**fetch_options).load()
    contract = fetch_options["contract"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_fetch_batch(spark, batch, f"{name}-{batch_id:012d}", out, fetch_options, contract)

    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
