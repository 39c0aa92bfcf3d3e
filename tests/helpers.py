"""Small DataFrames built inside tests."""

from ledgerlake import schemas

TRANSFER = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
# Addresses, hashes and amounts below are made up for the tests.
CONTRACT = "0x00000000000000000000000000000000C0FfEe01"
SENDER = "0x5e0d3a5e0d3a5e0d3a5e0d3a5e0d3a5e0d3a5e0d"
RECEIVER = "0x7ec1e77ec1e77ec1e77ec1e77ec1e77ec1e77ec1"


def pad_topic(address: str) -> str:
    return "0x" + address[2:].rjust(64, "0")


def amount_hex(n: int) -> str:
    return "0x" + format(n, "x").rjust(64, "0")


def log_row(range_id=1, tx="0x70ad", log_index="0xe", block="0x1991fb9", ts="0x67c40b72",
            topics=None, data=None, address=CONTRACT, removed=False):
    if topics is None:
        topics = [TRANSFER, pad_topic(SENDER), pad_topic(RECEIVER)]
    if data is None:
        data = amount_hex(1_000_000)
    return (range_id, address, tx, log_index, block, ts, topics, data, removed)


def logs_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CHAIN_LOGS)


def messages_df(spark, rows):
    """rows: (key, value, partition, offset[, timestamp])."""
    import datetime as dt

    full = []
    for r in rows:
        key, value, partition, offset = r[:4]
        ts = r[4] if len(r) > 4 else dt.datetime(2024, 5, 6, 12, 0, 0) + dt.timedelta(seconds=offset)
        full.append((key, value, "token.transfers", partition, offset, ts))
    return spark.createDataFrame(full, schemas.TRANSFER_MESSAGES)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_TRANSFERS)
