"""Building and publishing the marts.

A rebuild writes the fact, hourly and daily marts whole into a staging
folder.  Callers may check the staged marts before :func:`publish_marts`
swaps each one in by folder renames; the previous version is moved aside
under ``_replaced/`` rather than deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import models, rollups
from ledgerlake.session import path_exists, rename, run_concurrently

MARTS = ("fct_transfers", "fct_hourly_activity", "fct_daily_summary")


def build_marts(raw: DataFrame, staging: str) -> dict[str, str]:
    """Write the three marts of ``raw`` under ``staging``; returns their paths.

    The canonical rows are computed once and checkpointed to the staging
    folder, so the three marts share one deduplication instead of three."""
    spark = raw.sparkSession
    canonical_path = f"{staging}/_canonical"
    models.canonical_transfers(raw).write.mode("overwrite").parquet(canonical_path)
    canonical = spark.read.parquet(canonical_path)
    facts = models.with_size_bucket(canonical).where("amount_raw != 0")
    paths = {name: f"{staging}/{name}" for name in MARTS}
    run_concurrently(
        lambda: facts.write.mode("overwrite").parquet(paths["fct_transfers"]),
        lambda: rollups.hourly_activity(canonical).orderBy("hour").write.mode("overwrite").parquet(
            paths["fct_hourly_activity"]),
        lambda: rollups.daily_summary(canonical).orderBy("day").write.mode("overwrite").parquet(
            paths["fct_daily_summary"]),
    )
    return paths


def publish_marts(spark: SparkSession, staged: dict[str, str], marts_root: str) -> dict[str, str]:
    """Swap staged marts into ``marts_root``, each replaced whole."""
    run = uuid.uuid4().hex[:12]
    live = {}
    for name, path in staged.items():
        target = f"{marts_root}/{name}"
        if path_exists(spark, target):
            rename(spark, target, f"{marts_root}/_replaced/{run}/{name}")
        rename(spark, path, target)
        live[name] = target
    return live
