"""Explicit input schemas. Schema inference is never used."""

# A keyed log. `seq` uniquely identifies a record and gives its arrival order; `ts` is its send time.
# When the log is read as a table, a null value is a tombstone that deletes the key.
RECORD_SCHEMA = "seq bigint, ts timestamp, rec_key string, rec_value string"

# A dump of topics as raw bytes. A record is identified by topic, partition (`shard`) and offset.
WIRE_RECORD_SCHEMA = "log_offset bigint, topic string, shard int, ts timestamp, key_bytes binary, value_bytes binary"

# Each topic's value format (string, long or json) and cleanup policy (compact or delete).
TOPIC_SETTINGS_SCHEMA = "topic string, value_format string, cleanup_policy string"

# Typed transactions pending publication to a transaction log.
TELLER_ENTRY_SCHEMA = (
    "entry_id bigint, account_name string, amount int, made_at timestamp"
)
