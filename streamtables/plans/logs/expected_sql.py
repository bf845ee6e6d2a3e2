"""DuckDB SQL that computes the expected results of the log queries."""

_DUMP_WITH_SETTINGS = """
SELECT *, coalesce(cleanup_policy = 'compact', false) AS compacted
FROM (SELECT DISTINCT * FROM wire_records) LEFT JOIN topic_settings USING (topic)
"""

_ALL_LOGS = """
SELECT 'text_lines' AS log_name, * FROM text_lines
UNION ALL SELECT 'colour_lines', * FROM colour_lines
UNION ALL SELECT 'transaction_log', * FROM transaction_log
UNION ALL SELECT 'profile_log', * FROM profile_log
UNION ALL SELECT 'purchase_log', * FROM purchase_log
"""

DECODED_RECORDS = f"""
WITH decoded AS (
    SELECT *, try(decode(key_bytes)) AS rec_key, try(decode(value_bytes)) AS text FROM ({_DUMP_WITH_SETTINGS})
),
classified AS (
    SELECT *,
           CASE WHEN coalesce(value_format, '') NOT IN ('string', 'long', 'json')
                    THEN 'unknown_format'
                WHEN key_bytes IS NOT NULL AND rec_key IS NULL THEN 'bad_key'
                WHEN value_bytes IS NULL THEN 'tombstone'
                WHEN value_format = 'long' AND octet_length(value_bytes) = 8 THEN 'ok'
                WHEN value_format = 'string' AND text IS NOT NULL THEN 'ok'
                WHEN value_format = 'json' AND try(json_type(text)) = 'OBJECT' THEN 'ok'
                ELSE 'bad_value' END AS status
    FROM decoded
)
SELECT topic, shard, log_offset, status, rec_key,
       CASE WHEN status = 'ok' AND value_format <> 'long' THEN text END AS text_value,
       CASE WHEN status = 'ok' AND value_format = 'long' THEN value_bytes::BIT::BIGINT END
           AS long_value
FROM classified
"""

COMPACTED_TOPICS = f"""
SELECT topic, shard, log_offset, timezone('UTC', ts) AS ts, hex(key_bytes) AS key_hex,
       hex(value_bytes) AS value_hex
FROM ({_DUMP_WITH_SETTINGS})
QUALIFY NOT compacted OR (
    key_bytes IS NOT NULL AND value_bytes IS NOT NULL
    AND log_offset = max(log_offset) OVER (PARTITION BY topic, shard, key_bytes)
)
"""

GLOBAL_ORDER = f"""
SELECT *, row_number() OVER (ORDER BY stream_time, topic, shard, log_offset) AS seq
FROM (
    SELECT topic, shard, log_offset,
           timezone('UTC', max(ts) OVER (PARTITION BY topic, shard ORDER BY log_offset))
               AS stream_time
    FROM ({_DUMP_WITH_SETTINGS})
)
"""

TOPIC_LOGS = f"""
SELECT topic, seq, timezone('UTC', ts) AS ts, rec_key,
       coalesce(text_value, long_value::VARCHAR) AS rec_value
FROM ({DECODED_RECORDS})
JOIN ({GLOBAL_ORDER}) USING (topic, shard, log_offset)
JOIN ({_DUMP_WITH_SETTINGS}) USING (topic, shard, log_offset)
WHERE status IN ('ok', 'tombstone')
"""

MULTI_SHARD_KEYS = f"""
SELECT topic, hex(key_bytes) AS key_hex, count(DISTINCT shard) AS shard_count,
       last(shard ORDER BY ts, shard) AS newest_shard, compacted
FROM ({_DUMP_WITH_SETTINGS}) WHERE key_bytes IS NOT NULL GROUP BY ALL HAVING shard_count > 1
"""

OFFSET_GAPS = f"""
SELECT topic, shard, log_offset + 1 AS first_missing,
       lead(log_offset) OVER (PARTITION BY topic, shard ORDER BY log_offset) - 1 AS last_missing,
       last_missing - log_offset AS missing_count, compacted
FROM ({_DUMP_WITH_SETTINGS}) QUALIFY missing_count > 0
"""

ARCHIVE_CONTENTS = """
SELECT topic, timezone('UTC', ts)::DATE AS utc_day, count(*) AS row_count,
       count(*) - count(key_bytes) AS null_keys, count(*) - count(value_bytes) AS null_values,
       sum(coalesce(octet_length(key_bytes), 0) + coalesce(octet_length(value_bytes), 0))::BIGINT
           AS total_bytes
FROM wire_records GROUP BY ALL
"""

DEDUPLICATED_RECORDS = """
SELECT DISTINCT seq, timezone('UTC', ts) AS ts, rec_key, rec_value FROM transaction_log
"""

LOG_HEALTH = f"""
WITH logs AS ({_ALL_LOGS}),
hottest AS (
    SELECT log_name, rec_key AS top_key, count(DISTINCT seq) AS records
    FROM logs WHERE rec_key IS NOT NULL GROUP BY log_name, rec_key
    QUALIFY row_number() OVER (PARTITION BY log_name ORDER BY records DESC, rec_key) = 1
)
SELECT log_name, count(seq) AS row_count, count(DISTINCT seq) AS record_count,
       count(DISTINCT seq) FILTER (rec_key IS NULL) AS null_keys,
       count(DISTINCT seq) FILTER (rec_value IS NULL) AS null_values,
       count(DISTINCT rec_key) AS distinct_keys, top_key, coalesce(records, 0) AS top_key_records,
       max(strlen(rec_value)) AS max_value_bytes
FROM unnest(['text_lines', 'colour_lines', 'transaction_log', 'profile_log', 'purchase_log'])
    AS names (log_name)
LEFT JOIN logs USING (log_name) LEFT JOIN hottest USING (log_name) GROUP BY ALL
"""

LOG_LATENESS = f"""
WITH records AS (
    SELECT log_name,
           max(epoch_us(ts)) OVER (PARTITION BY log_name ORDER BY seq) - epoch_us(ts) AS micros
    FROM (SELECT DISTINCT log_name, seq, ts FROM ({_ALL_LOGS}))
)
SELECT log_name,
       CASE WHEN micros = 0 THEN 'on_time' WHEN micros <= 60e6 THEN 'minute'
            WHEN micros <= 3600e6 THEN 'hour' WHEN micros <= 86400e6 THEN 'day'
            ELSE 'longer' END AS band,
       count(*) AS record_count, max(micros) // 1000 AS max_lateness_ms
FROM records GROUP BY ALL
"""
