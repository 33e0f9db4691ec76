"""Explicit schemas for the input tables. Schema inference is never used."""

SCHEMAS = {
    "task_lists": "list_id string, account_id bigint, title string, list_position int",
    "tasks": (
        "task_id string, list_id string, title string, notes string, status string, hidden boolean,"
        " updated_at timestamp, ingest_ts timestamp"
    ),
    "task_polls": "poll_id bigint, list_id string, fetched_at timestamp, body string",
    "topics": "topic string, partition_count int, cleanup_policy string, retention_ms bigint, retention_bytes bigint",
    "topic_log": (
        "topic string, partition_no int, record_offset bigint, record_ts timestamp, msg_key binary, msg_value binary"
    ),
    "log_deliveries": (
        "delivery_id bigint, delivered_at timestamp, topic string, partition_no int, record_offset bigint"
    ),
    "receipts": (
        "receipt_id bigint, producer_id bigint, topic string, partition_no int, record_offset bigint,"
        " msg_key binary, acks string, err string, sent_at timestamp, reported_at timestamp"
    ),
    "consumer_groups": "group_id string, topic string, offset_reset string, auto_commit boolean, joined_at timestamp",
    "attempts": (
        "attempt_id bigint, group_id string, session_id bigint, topic string, partition_no int,"
        " record_offset bigint, attempted_at timestamp, was_written boolean, was_committed boolean, err string"
    ),
    "commits": "group_id string, topic string, partition_no int, committed_offset bigint, seen_at timestamp",
    "routes": "category string, destination string",
    "notebook_entries": "entry_id bigint, destination string, note_id string, written_at timestamp, entry_text string",
    "notebook_files": "file_id bigint, destination string, part_no int, file_text string",
}
