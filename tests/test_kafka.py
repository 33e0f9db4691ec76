"""Kafka job tests that run without a broker. The broker address is a placeholder."""

from dataclasses import replace

import pytest

from jotflow import Settings
from jotflow.jobs.producer import BrokerProducer
from jotflow.sources import kafka
from tests.helpers import (
    SimulatedCrash,
    timestamp_at,
    make_df,
    collect_sorted_rows,
    stop,
    make_task,
)

BROKER_SETTINGS = Settings(brokers="broker.invalid:9092", topic="jots")
CONNECTOR_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def test_connector_options():
    assert (
        kafka.build_reader_options(replace(BROKER_SETTINGS, offset_reset="latest"))[
            "startingOffsets"
        ]
        == "latest"
    )
    options = kafka.build_reader_options(
        replace(BROKER_SETTINGS, start_offsets=[5, 0], batch_bytes=3_000_000)
    )
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        '{"jots": {"0": 5, "1": 0}}',
        "3",
    )
    assert kafka.build_writer_options(replace(BROKER_SETTINGS, acks="0")) == {
        "kafka.bootstrap.servers": BROKER_SETTINGS.brokers,
        "kafka.acks": "0",
        "kafka.enable.idempotence": "false",
    }
    with pytest.raises(ValueError, match="brokers"):
        kafka.build_writer_options(Settings())


def test_rerun_after_failed_send_publishes_tasks_and_reports_delivered_offsets(
    spark, settings, monkeypatch
):
    task_lists_df = make_df(spark, "task_lists", [("inbox", 1, settings.list_name, 0)])
    tasks_df = make_df(
        spark, "tasks", [make_task("a", "Doubled #a"), make_task("b", "Lost #b")]
    )
    monkeypatch.setattr(kafka, "send", stop)
    with pytest.raises(SimulatedCrash):
        BrokerProducer(spark, settings).run(task_lists_df, tasks_df)

    sent_messages = []
    monkeypatch.setattr(
        kafka,
        "send",
        lambda messages_df, _: sent_messages.extend(
            collect_sorted_rows(messages_df, "msg_key", "msg_value", "topic")
        ),
    )
    producer = BrokerProducer(spark, settings).run(task_lists_df, tasks_df)
    broker_df = make_df(
        spark,
        CONNECTOR_SCHEMA,
        [(*sent_messages[0], 2, offset, timestamp_at(offset)) for offset in (7, 8)],
    )
    monkeypatch.setattr(kafka, "snapshot", lambda *_: kafka.to_topic_log(broker_df))
    assert collect_sorted_rows(
        producer.landings(), "msg_key", "partition_no", "record_offset", "copies"
    ) == [
        (b"a", 2, 7, 2),
        (b"b", None, None, 0),
    ]
