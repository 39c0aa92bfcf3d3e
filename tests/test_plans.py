"""Plan shape: no Python in the hot path, pushdown and pruning reach the scan."""

from ledgerlake.plans import checks, marts, reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_freshness_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(checks.check_freshness(spark, sf0001))
    assert "PushedFilters: [IsNotNull(block_timestamp), GreaterThanOrEqual(block_timestamp" in plan


def test_reports_read_only_needed_columns(spark, sf0001):
    plan = _plan(reports.kpi_total_volume(spark, sf0001))
    assert "ReadSchema: struct<amount_raw:decimal(38,0)>" in plan


def test_dedup_is_an_aggregation_not_a_window(spark, sf0001):
    plan = _plan(marts.latest_transfers(spark, sf0001))
    assert "Window" not in plan and "partial_max" in plan


def test_reports_prune_columns_before_dedup(spark, sf0001):
    plan = _plan(reports.top_senders(spark, sf0001))
    schema = plan.split("ReadSchema: ")[1].split(">")[0]
    assert "to_address" not in schema and "tx_hash" not in schema and "log_index" not in schema


def test_cluster_settings_scale_partitions_with_input():
    from ledgerlake.session import cluster_conf

    small = cluster_conf(1 << 30, executor_cores=64)
    large = cluster_conf(100 << 40, executor_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128          # at least two waves
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
