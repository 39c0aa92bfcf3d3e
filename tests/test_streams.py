"""Streaming ingest: resume from checkpoint, replays, late rows, reruns."""

import pytest
import datetime as dt
import json
import tempfile


from ledgerlake.operators import rollups
from helpers import messages_df

HOUR0 = 1741910400  # 2025-03-14 00:00:00 UTC


def msg(eid, seconds=HOUR0, sender="0xS1", amount=5, ingested="2025-03-14T00:00:01"):
    # A made-up message in the topic's format.
    return json.dumps({"event_id": eid, "tx_hash": "0x" + eid, "log_index": 1, "block_number": 10,
                       "block_timestamp": seconds, "from_address": sender, "to_address": "0xR",
                       "amount_raw": amount, "ingested_at": ingested})


def _work():
    return tempfile.mkdtemp(prefix="ingest-test-")


def _add_file(spark, topic_dir, rows):
    messages_df(spark, rows).coalesce(1).write.mode("append").parquet(topic_dir)


def test_rerun_of_a_dedup_batch_keeps_its_rows(spark):
    from ledgerlake.streaming import canonical

    table = _work() + "/canonical"
    batch = messages_df(spark, [("k", msg("a"), 0, 0), ("k", msg("b"), 0, 1)])
    assert canonical.process_batch(spark, batch, "d-1", table) == 2
    assert canonical.process_batch(spark, batch, "d-1", table) == 2
    assert canonical.process_batch(spark, batch, "d-2", table) == 0
    assert sorted(r.event_id for r in canonical.read_canonical(spark, table).collect()) == ["a", "b"]


def test_refused_messages_of_the_canonical_stream_are_kept(spark):
    from ledgerlake.streaming import canonical

    work = _work()
    batch = messages_df(spark, [("k", msg("a"), 0, 0), ("k", "{bad", 0, 1), ("k", msg("b", amount=None), 0, 2)])
    for _ in range(2):                                      # a rerun replaces its own rejects
        assert canonical.process_batch(spark, batch, "d-1", f"{work}/canonical", rejects=f"{work}/rejects") == 1
    assert sorted((r.record, r.reason) for r in spark.read.parquet(f"{work}/rejects").collect()) == [
        ("0:1", "invalid_json"), ("0:2", "bad_value")]


def test_canonical_table_keeps_its_prefix_length(spark, tmp_path):
    from ledgerlake.streaming import canonical

    table = f"file://{tmp_path}/canonical"
    spark.createDataFrame([("a1", "a")], "event_id string, key_prefix string").write.partitionBy("key_prefix").parquet(table)
    canonical.check_prefix(spark, table, 1)
    with pytest.raises(ValueError):
        canonical.check_prefix(spark, table, 4)


def test_batch_partials_sketch_without_grouping_by_sender(spark):
    from ledgerlake.operators import rollups

    rows = spark.createDataFrame([], "block_timestamp timestamp, amount_raw decimal(38,0), from_address string")
    plan = rollups.partial_rollup(rows, "hour")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and "distinct" not in plan.lower()
