"""Publishing keyed messages to the transfer topic.

With Kafka options the records go to the broker through Spark's Kafka sink;
otherwise they are written as files in a folder per topic partition, which is
what the offline message source reads.  Equal keys always map to the same
partition.  A failed write fails the job, so no record is silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerlake.operators.messages import topic_partition

TOPIC = "token.transfers"
PARTITIONS = 6


def publish_messages(messages: DataFrame, target: str | None = None,
                     kafka_options: dict | None = None, topic: str = TOPIC,
                     partitions: int = PARTITIONS, replace: bool = False) -> int:
    """Publish (key, value) records; returns the number of records written.

    ``replace`` overwrites ``target`` instead of appending to it, for a
    folder that belongs to one run, so that rerunning the run publishes its
    records once."""
    obs = Observation("published")
    keyed = messages.select("key", "value", topic_partition(F.col("key"), partitions).alias("partition"))
    counted = keyed.observe(obs, F.count(F.lit(1)).alias("records"))
    if kafka_options is not None:
        (counted.select(F.col("key").cast("binary"), F.col("value").cast("binary"), "partition",
                        F.lit(topic).alias("topic"))
         .write.format("kafka").options(**kafka_options).save())
    else:
        if target is None:
            raise ValueError("a target folder or Kafka options are required")
        counted.write.mode("overwrite" if replace else "append").partitionBy("partition").parquet(target)
    return int(obs.get["records"])
