"""Batch readers for the feed's Parquet tables.

A table named ``name`` lives at ``{tables_dir}/{name}.parquet`` (a file or a
folder of files).  Readers always pass the declared schema, so a reader never
pays for schema inference and a drifting file fails loudly instead of
silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.sources import live_files


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the feed's tables with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def raw_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_transfers")


def chain_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chain_logs")


def fetch_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_ranges")


def block_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "block_headers")


def indexer_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "indexer_pages")


def transfer_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transfer_messages")


def scan_raw_table(spark: SparkSession, path: str, start=None, end=None,
                   view_name: str | None = "raw_transfers") -> DataFrame:
    """Read a landing table with its nine declared columns.

    ``path`` is a Parquet file or a folder, possibly partitioned by
    ``block_month`` (and ``ingest_id``); partition columns are not returned.
    ``start``/``end`` bound block time to ``[start, end)``.  When the table is
    partitioned by month the bound is also applied to ``block_month`` so that
    whole months are pruned before any file is opened.  The result is
    registered as a temporary view for models written in SQL.
    """
    if _is_partitioned(spark, path):
        df = live_files.read_live(spark, path, schemas.RAW_PARTITIONED)
    else:
        df = spark.read.schema(schemas.RAW_TRANSFERS).parquet(path)
    has_month = "block_month" in df.columns
    ts = F.col("block_timestamp")
    if start is not None:
        df = df.where(ts >= F.lit(start).cast("timestamp"))
        if has_month:
            t0 = F.lit(start).cast("timestamp")
            df = df.where(F.col("block_month") >= F.year(t0) * 100 + F.month(t0))
    if end is not None:
        df = df.where(ts < F.lit(end).cast("timestamp"))
        if has_month:
            t1 = F.lit(end).cast("timestamp")
            df = df.where(F.col("block_month") <= F.year(t1) * 100 + F.month(t1))
    out = df.select(*[F.col(c).cast(t) for c, t in _raw_fields()])
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def _raw_fields():
    from pyspark.sql.types import _parse_datatype_string

    st = _parse_datatype_string(schemas.RAW_TRANSFERS)
    return [(f.name, f.dataType) for f in st.fields]


def _is_partitioned(spark: SparkSession, path: str) -> bool:
    from ledgerlake.session import list_dirs

    return any(d.startswith("block_month=") for d in list_dirs(spark, path))
