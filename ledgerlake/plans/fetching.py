"""Jobs replaying recorded RPC fetches and backfilling from them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import backfill, decode
from ledgerlake.session import new_work_dir, use_utc
from ledgerlake.sinks import landing
from ledgerlake.sources import ranges, rpc, tables


def run_time_literal() -> F.Column:
    """The job's run time as a literal, fixed when the plan is built, so a
    retried task writes the same value."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def unpack_rpc_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every recorded fetch attempt, with its returned logs."""
    use_utc(spark)
    return rpc.unpack_rpc_responses(tables.fetch_ranges(spark, tables_dir),
                                    tables.chain_logs(spark, tables_dir))


def rpc_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per range: attempts used under the feed's policy, outcome, logs."""
    use_utc(spark)
    logs = tables.chain_logs(spark, tables_dir)
    return rpc.rpc_log_scan(tables.fetch_ranges(spark, tables_dir), logs, decode.token_contract(logs))


def failed_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill ranges given up after their attempts, with the last error, as
    appended to a failed-ranges table."""
    use_utc(spark)
    path = new_work_dir(spark, "failed_ranges")
    failed = rpc.failed_ranges(tables.fetch_ranges(spark, tables_dir))
    landing.write_failed_ranges(failed, path, "run")
    return spark.read.schema(failed.schema).parquet(path).select(failed.columns)


def _backfill_plan(spark: SparkSession, tables_dir: str, ingested_at=None) -> backfill.BackfillPlan:
    use_utc(spark)
    return backfill.rpc_backfill(
        tables.fetch_ranges(spark, tables_dir), tables.chain_logs(spark, tables_dir),
        tables.block_headers(spark, tables_dir),
        run_time_literal() if ingested_at is None else ingested_at)


def rpc_backfill_rows(spark: SparkSession, tables_dir: str, ingested_at=None) -> DataFrame:
    """The nine-column rows an RPC backfill appends (without writing them)."""
    from ledgerlake.schemas import RAW_COLUMNS

    return _backfill_plan(spark, tables_dir, ingested_at).rows.select(*RAW_COLUMNS)


def ingest_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per backfill run: ranges, blocks, logs fetched, rows inserted, skips."""
    plan = _backfill_plan(spark, tables_dir)
    return backfill.run_summary(tables.fetch_ranges(spark, tables_dir),
                                tables.chain_logs(spark, tables_dir), plan)


def range_retry_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and attempt number: attempts made, how many succeeded, and
    the success share, to tune each feed's retry allowance."""
    use_utc(spark)
    attempts = tables.fetch_ranges(spark, tables_dir)
    return attempts.groupBy("feed", "attempt").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("error").isNull()).alias("succeeded"),
    ).withColumn("success_share", F.col("succeeded") / F.col("attempts"))


def live_range_gaps(spark: SparkSession, tables_dir: str, back: int = 7200) -> DataFrame:
    """Block intervals of the refresh window that no successful live attempt
    covered, to re-fetch them in the next run.  Without a chain head there is
    no window and no gap."""
    use_utc(spark)
    attempts = tables.fetch_ranges(spark, tables_dir)
    head = ranges.chain_head_value(tables.chain_logs(spark, tables_dir))
    if head is None:
        return attempts.select("start_block", "end_block").where("false")
    return ranges.uncovered_ranges(attempts, max(0, head - back), head)
