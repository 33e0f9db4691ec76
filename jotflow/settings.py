"""Configuration shared across jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

PRODUCER_POLL_SECONDS = 300


@dataclass(frozen=True)
class Settings:
    """Per-run configuration. Each job reads only the settings it needs.

    Attributes:
        output: Folder for the job's tables and checkpoints. Rerunning with the same folder resumes
            the job. If unset, the job uses a scratch folder that is deleted on application exit.
        list_name: Exact title of the task list that serves as an account's inbox.
        topic: Topic that the producer publishes to and single-topic consumers read from.
        max_message_bytes: Maximum combined size of a message's key and value.
        run_time: Timezone-aware timestamp used as the current time. Defaults to the system clock.
        watch: Whether a stream keeps running instead of processing the available input and exiting.
        poll_seconds: Polling interval in watch mode. Defaults to 300 seconds for the producer
            and one second for all other streams.
        batch_bytes: Input size at which a stream ends a micro-batch and checkpoints its progress.
        retries: Maximum number of consecutive restarts of a failed stream from its checkpoint.
        brokers: Kafka bootstrap servers, for jobs that connect to a live topic.
        acks: Broker acknowledgements required for each send: "all", "1" or "0".
        offset_reset: Starting position for a subscriber without a checkpoint: "earliest" or "latest".
        group: Single consumer group to subscribe to the topic. Defaults to all of the topic's groups.
        start_offsets: Starting offsets for a new subscriber to a live topic, indexed by partition number.
        markdown: Whether a consumer also appends its entries to Markdown files.
        notebooks: Folder of Markdown files to read instead of the notebook_files table.
        drop_superseded: Whether the log cleaner deletes log versions that it wrote and later superseded.
        theme_features: Number of feature hashing buckets for words in theme discovery.
    """

    output: str | None = None
    list_name: str = "Kafka Inbox"
    topic: str = "notes.inbound"
    max_message_bytes: int = 1_000_000
    run_time: datetime | None = None
    watch: bool = False
    poll_seconds: int | None = None
    batch_bytes: int | None = 256 << 30
    retries: int = 2
    brokers: str | None = None
    acks: str = "all"
    offset_reset: str = "earliest"
    group: str | None = None
    start_offsets: Sequence[int] = ()
    markdown: bool = False
    notebooks: str | None = None
    drop_superseded: bool = False
    theme_features: int = 1 << 14

    def __post_init__(self) -> None:
        if self.run_time is not None and self.run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone")
        if self.acks not in ("all", "1", "0"):
            raise ValueError(f"acks must be 'all', '1' or '0', not {self.acks!r}")
        if self.offset_reset not in ("earliest", "latest"):
            raise ValueError(
                f"offset_reset must be 'earliest' or 'latest', not {self.offset_reset!r}"
            )

    def now(self) -> datetime:
        return self.run_time or datetime.now(timezone.utc)
