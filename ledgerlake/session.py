"""Session-level helpers: UTC time, working folders and file-system access."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Hours and days of block time are UTC calendar units; timestamp truncation
    and date conversion are resolved against the session zone when a plan is
    analysed, so every job sets it before building its plan.  Repeated keys in
    JSON objects are valid, as they are to most producers.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def cluster_conf(input_bytes: int, executor_cores: int, target_partition_bytes: int = 256 << 20) -> dict:
    """Suggested session settings for a cluster reading ``input_bytes``.

    Shuffle partitions are sized so a post-shuffle partition holds about
    ``target_partition_bytes`` (at least two waves of tasks); AQE coalesces
    small partitions, splits skewed ones and re-plans joins from runtime
    sizes; broadcast stays at a fixed, small threshold so only sides proven
    small by statistics are broadcast."""
    partitions = max(2 * executor_cores, input_bytes // target_partition_bytes)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job-owned tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a private folder; a cluster
    session must name a shared folder, because executors can be lost and
    their local disks with them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and job tables"
        )
    root = tempfile.mkdtemp(prefix="ledgerlake-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file or folder; creates the parent of ``dst``. Atomic on HDFS."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"rename failed: {src} -> {dst}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def run_concurrently(*actions) -> list:
    """Run independent Spark actions from separate threads.

    Spark schedules jobs submitted from different threads side by side, so
    independent writes of one job (marts, partials, rejects) share the
    executors instead of waiting for each other.  Each thread inherits the
    caller's Spark local properties (job group, scheduler pool).  The first
    failure is raised after all actions have finished."""
    from concurrent.futures import ThreadPoolExecutor

    from pyspark import inheritable_thread_target

    if len(actions) <= 1:
        return [a() for a in actions]
    active = SparkSession.getActiveSession() or SparkSession.active()
    wrap = inheritable_thread_target(active)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(wrap(a)) for a in actions]
        results, error = [], None
        for f in futures:
            try:
                results.append(f.result())
            except Exception as e:
                error = error or e
                results.append(None)
    if error is not None:
        raise error
    return results
