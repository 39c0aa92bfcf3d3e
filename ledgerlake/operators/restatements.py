"""How reported figures changed, and where sources contradict each other."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import token_amount

COMPARED_FIELDS = ("tx_hash", "log_index", "block_number", "block_timestamp", "from_address", "to_address", "amount_raw")


def daily_restatements(raw: DataFrame, delay: timedelta = timedelta(hours=1)) -> DataFrame:
    """Events and volume of each day, as first reported ``delay`` after its end and as known now.

    A landed row is known from the report of some day on.  Only an event's newest row
    per such day matters, so the window sees an event at most once a day; each of these
    rows holds for the reports up to the event's next one."""
    known_from = F.to_date(F.timestamp_micros(F.unix_micros("ingested_at") - F.lit(delay // timedelta(microseconds=1) + 1)))
    newest = raw.groupBy("event_id", known_from.alias("known_from")).agg(
        F.max(F.struct("ingested_at", "block_timestamp", "amount_raw")).alias("row"))
    replaced = F.lead("known_from").over(Window.partitionBy("event_id").orderBy("known_from"))
    day, none = F.to_date("row.block_timestamp"), F.lit(0).cast("decimal(38,6)")
    states = newest.select("event_id", "known_from", day.alias("day"), token_amount(F.col("row.amount_raw")).alias("amount"),
                           replaced.alias("replaced")).select(
        "event_id", "day", "amount", F.col("replaced").isNull().alias("current"),
        ((F.col("day") >= F.col("known_from")) & F.coalesce(F.col("day") < F.col("replaced"), F.lit(True))).alias("first"))
    events = states.where("first or current").groupBy("event_id", "day").agg(*[x for name in ("first", "current") for x in (
        F.bool_or(name).alias(name), F.sum(F.when(F.col(name), F.col("amount"))).alias(f"{name}_amount"))])
    return events.groupBy("day").agg(
        *[x for name in ("first", "current") for x in (
            F.count_if(name).alias(f"{name}_count"),
            F.coalesce(F.sum(f"{name}_amount"), none).cast("decimal(38,6)").alias(f"{name}_volume"))],
        F.count_if(~F.col("first")).alias("added"), F.count_if(~F.col("current")).alias("dropped"))


def distinct_observations(rows: DataFrame) -> DataFrame:
    """Each different content of an event per ``feed``, once, with its fields as text."""
    ascii_lower = lambda c: F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    as_text = {"block_timestamp": F.unix_micros("block_timestamp"), "from_address": ascii_lower("from_address"),
               "to_address": ascii_lower("to_address")}
    return (rows.where(F.col("event_id").isNotNull())
            .select("event_id", "feed", *[as_text.get(c, F.col(c)).cast("string").alias(c) for c in COMPARED_FIELDS]).distinct())


def conflicts(observed: DataFrame) -> DataFrame:
    """Per event and field with several values: each value and the feeds that hold it.

    ``observed`` (see ``distinct_observations``) is read twice: once to find the events
    in conflict by each field's least and greatest value, once for their values.  A
    missing value is no value."""
    differing = F.array_compact(F.array(*[F.when(F.min(c) < F.max(c), F.lit(c)) for c in COMPARED_FIELDS]))
    apart = observed.groupBy("event_id").agg(differing.alias("fields")).where(F.size("fields") > 0)
    values = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in COMPARED_FIELDS])
    return (observed.join(apart, "event_id")
            .select("event_id", "feed", F.inline(F.filter(values, lambda x: F.array_contains("fields", x["field"]))))
            .where(F.col("value").isNotNull())
            .groupBy("event_id", "field", "value").agg(F.array_sort(F.collect_set("feed")).alias("feeds")))
