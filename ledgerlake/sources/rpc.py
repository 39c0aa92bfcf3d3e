"""Recorded RPC fetches: attempt outcomes and per-range retry policies.

A fetch run splits its block interval into ranges and tries each range up to
a feed-specific number of times.  The recorded attempts (``fetch_ranges``)
and the logs each attempt returned (``chain_logs``, keyed by ``range_id``)
are replayed here as aggregations: the outcome of a range is a
``groupBy`` over its attempts, never a loop on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.jsontext import strict_json

# Attempts allowed per range before the range is given up, by feed.
ATTEMPTS_ALLOWED = {"rpc_backfill": 3, "live": 4}
DEFAULT_ATTEMPTS = 3

RANGE_KEY = ["run_id", "feed", "start_block", "end_block"]


def allowance(feed: Column) -> Column:
    expr = None
    for name, n in ATTEMPTS_ALLOWED.items():
        expr = F.when(feed == name, n) if expr is None else expr.when(feed == name, n)
    return expr.otherwise(DEFAULT_ATTEMPTS)


def response_outcome(status_code: Column, error: Column) -> Column:
    """ok, transport (no HTTP status), rpc_error (JSON object with an 'error'
    key), bad_result (another JSON object, e.g. a null result) or
    invalid_json (HTML or other text)."""
    keys = F.json_object_keys(error)
    is_object = strict_json(error) & keys.isNotNull()
    return (F.when(status_code.isNull(), "transport")
            .when(error.isNull(), "ok")
            .when(is_object & F.array_contains(keys, "error"), "rpc_error")
            .when(is_object, "bad_result")
            .otherwise("invalid_json"))


def logs_per_attempt(logs: DataFrame, contract: Column | None = None) -> DataFrame:
    """Number of returned logs per attempt (``range_id``), optionally only
    those of ``contract``.  A partial aggregation: one small row per attempt."""
    if contract is not None:
        logs = logs.where(F.lower("address") == contract)
    return logs.groupBy("range_id").agg(F.count(F.lit(1)).alias("logs"))


def unpack_rpc_responses(attempts: DataFrame, logs: DataFrame) -> DataFrame:
    """Per attempt: outcome, and the logs it returned when ok (else 0)."""
    outcome = attempts.select("range_id", response_outcome(F.col("status_code"), F.col("error")).alias("outcome"))
    counted = outcome.join(logs_per_attempt(logs), "range_id", "left")
    return counted.select("range_id", "outcome",
                          F.when(F.col("outcome") == "ok", F.coalesce("logs", F.lit(0)))
                          .otherwise(F.lit(0)).cast("bigint").alias("logs"))


def range_outcomes(attempts: DataFrame, feeds: list[str] | None = None) -> DataFrame:
    """Outcome of each range under its feed's retry policy.

    Columns: the range key, ``ok``, ``attempts`` (used), ``ok_range_id`` (the
    successful attempt), ``error`` and ``failed_at`` of the last attempt used
    when the range was given up.
    """
    if feeds is not None:
        attempts = attempts.where(F.col("feed").isin(*feeds))
    allowed = attempts.where(F.col("attempt") <= allowance(F.col("feed")))
    success = F.when(F.col("error").isNull(), F.struct("attempt", "range_id"))
    grouped = allowed.groupBy(*RANGE_KEY).agg(
        F.min(success).alias("_first_ok"),
        F.max(F.struct("attempt", "requested_at", "error")).alias("_last"),
        F.count(F.lit(1)).alias("_tried"),
    )
    ok = F.col("_first_ok").isNotNull()
    return grouped.select(
        *RANGE_KEY,
        ok.alias("ok"),
        F.when(ok, F.col("_first_ok.attempt")).otherwise(F.col("_tried")).cast("int").alias("attempts"),
        F.col("_first_ok.range_id").alias("ok_range_id"),
        F.when(~ok, F.col("_last.error")).alias("error"),
        F.when(~ok, F.col("_last.requested_at")).alias("failed_at"),
    )


def live_run_ranges(attempts: DataFrame, allowed: int = ATTEMPTS_ALLOWED["live"]) -> DataFrame:
    """Each range of the live runs: ``range_id`` of the first successful attempt among the
    first ``allowed``, or null with the last of their errors, and whether its run is whole.

    Ranking keeps only the first attempts before the shuffle, however many a range has."""
    key = ["run_id", "start_block", "end_block"]
    order = Window.partitionBy(*key).orderBy("attempt", "range_id")
    first = attempts.where(F.col("feed") == "live").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= allowed)
    ranges = first.groupBy(*key).agg(
        F.min(F.when(F.col("error").isNull(), F.struct("_n", "range_id"))).getField("range_id").alias("range_id"),
        F.max(F.struct("_n", "requested_at", "error")).alias("_last"))
    failed = F.col("range_id").isNull()
    whole = ranges.groupBy("run_id").agg(F.bool_and(~failed).alias("run_ok"))
    return ranges.join(whole, "run_id").select(
        *key, "range_id", "run_ok", F.when(failed, F.col("_last.requested_at")).alias("failed_at"),
        F.when(failed, F.col("_last.error")).alias("error"))


def rpc_log_scan(attempts: DataFrame, logs: DataFrame, contract: Column) -> DataFrame:
    """Per range: attempts used, ok, last error, and token-contract logs of
    the successful attempt."""
    outcomes = range_outcomes(attempts)
    counts = logs_per_attempt(logs, contract).withColumnRenamed("range_id", "ok_range_id")
    joined = outcomes.join(counts, "ok_range_id", "left")
    return joined.select(*RANGE_KEY, "attempts", "ok", "error",
                         F.when(F.col("ok"), F.coalesce("logs", F.lit(0))).otherwise(F.lit(0))
                         .cast("bigint").alias("logs"))


def failed_ranges(attempts: DataFrame, feed: str = "rpc_backfill") -> DataFrame:
    """Ranges of ``feed`` given up after their allowed attempts."""
    outcomes = range_outcomes(attempts, [feed])
    return outcomes.where(~F.col("ok")).select("run_id", "failed_at", "start_block", "end_block", "error")
