"""Declared schemas of the feed's tables; no reader ever infers one."""

# The append-only landing table: one observation of a transfer per row.
RAW_TRANSFERS = (
    "event_id string, tx_hash string, log_index bigint, block_number bigint, "
    "block_timestamp timestamp, from_address string, to_address string, "
    "amount_raw decimal(38,0), ingested_at timestamp"
)
RAW_COLUMNS = [
    "event_id", "tx_hash", "log_index", "block_number", "block_timestamp",
    "from_address", "to_address", "amount_raw", "ingested_at",
]

# The landing table as stored: partitioned by event month and by the batch
# (ingest) that wrote the rows, so a rerun batch can replace exactly its own rows.
RAW_PARTITIONED = RAW_TRANSFERS + ", block_month int, ingest_id string"

# Recorded eth_getLogs results, one row per returned log.
CHAIN_LOGS = (
    "range_id bigint, address string, transactionHash string, logIndex string, "
    "blockNumber string, blockTimestamp string, topics array<string>, data string, "
    "removed boolean"
)
CHAIN_LOG_COLUMNS = [
    "range_id", "address", "transactionHash", "logIndex", "blockNumber",
    "blockTimestamp", "topics", "data", "removed",
]

# One row per fetch attempt of an inclusive block range.
FETCH_RANGES = (
    "range_id bigint, run_id bigint, feed string, start_block bigint, end_block bigint, "
    "attempt int, requested_at timestamp, status_code int, error string"
)

# Recorded block lookups.
BLOCK_HEADERS = "number string, timestamp string, hash string"

# Recorded pages of the paged indexer API.
INDEXER_PAGES = (
    "chunk_start bigint, chunk_end bigint, page_number int, page_size int, "
    "from_date string, fetched_at timestamp, body string"
)

# The keyed message topic, as records.
TRANSFER_MESSAGES = (
    "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
)

# Decoded transfer rows (the landing table without ingested_at).
DECODED_COLUMNS = RAW_COLUMNS[:-1]

TABLE_SCHEMAS = {
    "raw_transfers": RAW_TRANSFERS,
    "chain_logs": CHAIN_LOGS,
    "fetch_ranges": FETCH_RANGES,
    "block_headers": BLOCK_HEADERS,
    "indexer_pages": INDEXER_PAGES,
    "transfer_messages": TRANSFER_MESSAGES,
}
