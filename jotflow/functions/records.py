"""Keys and size expressions for log records and the notes they contain."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, octet_length

PARTITION_KEY = ["topic", "partition_no"]
RECORD_KEY = [*PARTITION_KEY, "record_offset"]
LOG_COLUMNS = [*RECORD_KEY, "record_ts", "msg_key", "msg_value"]
GROUP_PARTITION_KEY = ["group_id", *PARTITION_KEY]
GROUP_RECORD_KEY = ["group_id", *RECORD_KEY]

# Sort order that determines which record arrived first.
ARRIVAL_ORDER = ["record_ts", *RECORD_KEY]

# Category for untagged notes, and the name of the fallback route.
DEFAULT_CATEGORY = "_default"

# Sentinel that Kafka clients report for a consumer group with no committed offset.
NO_OFFSET = -1001


def byte_length(value: Column | str) -> Column:
    """Return the length in bytes, or 0 for null."""
    return coalesce(octet_length(value).cast("bigint"), lit(0))


def record_size() -> Column:
    """Return the combined size of msg_key and msg_value in bytes, excluding protocol overhead."""
    return byte_length("msg_key") + byte_length("msg_value")


def note_key() -> Column:
    """Return a note's deduplication key: its note_id, falling back to its topic, partition and offset."""
    position_key = concat(lit("at:"), concat_ws("/", *RECORD_KEY))
    return coalesce(concat(lit("id:"), col("note_id")), position_key)
