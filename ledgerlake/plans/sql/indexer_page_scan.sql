-- Items of the pages a sequential reader fetches under the paging stop rules.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY chunk_start, chunk_end, page_number ORDER BY fetched_at DESC, body DESC) AS rn
    FROM indexer_pages) WHERE rn = 1
), parsed AS (
  SELECT chunk_start, chunk_end, page_number,
         CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT' THEN CAST(body AS JSON) END AS j
  FROM latest
), pages AS (
  SELECT chunk_start, chunk_end, page_number, j IS NULL AS not_object,
         coalesce(json_extract(j, '$.error') = 'true'::JSON, false) AS err,
         CASE WHEN json_type(j, '$.data') IS NOT NULL AND json_type(j, '$.data') <> 'NULL'
              THEN json_extract(j, '$.data.items') ELSE json_extract(j, '$.items') END AS items,
         CASE WHEN json_type(j, '$.data') IS NOT NULL AND json_type(j, '$.data') <> 'NULL'
              THEN json_extract(j, '$.data.pagination.has_more') ELSE json_extract(j, '$.pagination.has_more') END AS has_more
  FROM parsed
), flagged AS (
  SELECT *,
         (coalesce(json_array_length(items), 0) = 0 OR coalesce(has_more = 'false'::JSON, false)) AS stop,
         row_number() OVER (PARTITION BY chunk_start, chunk_end ORDER BY page_number) - 1 AS pos
  FROM pages
), reading AS (
  SELECT *, coalesce(sum(CASE WHEN stop THEN 1 ELSE 0 END) OVER (
             PARTITION BY chunk_start, chunk_end ORDER BY page_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stops_before
  FROM flagged
), read_pages AS (
  SELECT * FROM reading WHERE stops_before = 0 AND page_number = pos
), items AS (
  SELECT chunk_start, page_number,
         unnest(from_json(items, '[{"tx_hash": "VARCHAR", "log_offset": "BIGINT", "block_height": "BIGINT",
                                    "block_signed_at": "VARCHAR", "raw_log_topics": ["VARCHAR"], "raw_log_data": "VARCHAR"}]')) AS it
  FROM read_pages
)
SELECT chunk_start, page_number, it.tx_hash, it.log_offset, it.block_height, it.block_signed_at,
       it.raw_log_topics, it.raw_log_data
FROM items
