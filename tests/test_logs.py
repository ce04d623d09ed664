"""Tests for file-based logs and Kafka topics. No broker is needed; the addresses are placeholders."""

from pathlib import Path

import pytest

from tests.builders import make_log_rows, micros, to_dataframe
from tests.compare import to_sorted_tuples
from tickloom.schemas import (
    BINARY,
    CANDLE_MESSAGES_SCHEMA,
    FEED_FRAMES_SCHEMA,
    INT,
    LONG,
    TIMESTAMP,
    build_schema,
)
from tickloom.sources.logs import ParquetLog, TextLog, Topic, open_log

TOPIC = Topic("one.invalid:9092,two.invalid:9092", "frames")


def test_open_log_infers_log_type_from_location():
    assert open_log("kafka://one.invalid:9092,two.invalid:9092/frames") == TOPIC
    assert open_log("text:hdfs:///logs/frames") == TextLog("hdfs:///logs/frames")
    assert open_log("hdfs:///logs/frames") == ParquetLog("hdfs:///logs/frames")


@pytest.mark.parametrize("kind", [ParquetLog, TextLog])
def test_append_is_idempotent_and_preserves_order(spark, folder, kind):
    log = kind(folder)
    for batch_id, messages in ((0, "ba"), (0, "xy"), (1, "dc")):
        rows = make_log_rows("message", *messages, first_offset=2 * batch_id)
        log.append(
            to_dataframe(spark, CANDLE_MESSAGES_SCHEMA, rows).coalesce(1), batch_id
        )

    sorted_rows = to_sorted_tuples(log.read(spark, CANDLE_MESSAGES_SCHEMA))
    assert "".join(message for _, _, message in sorted_rows) == "badc"


def test_read_ignores_partially_written_batch(spark, folder):
    Path(folder, "_draft-1").mkdir()
    Path(folder, "_draft-1", "part").write_text("left behind by a made-up crash\n")

    assert TextLog(folder).read(spark, CANDLE_MESSAGES_SCHEMA).isEmpty()


def test_topic_records_get_unique_ids_in_partition_order(spark):
    schema = build_schema(partition=INT, offset=LONG, timestamp=TIMESTAMP, value=BINARY)
    rows = [
        {
            "partition": partition,
            "offset": offset,
            "timestamp": micros(offset),
            "value": b"{}",
        }
        for partition, offset in ((0, 1), (1, 0), (0, 0))
    ]
    frames = to_sorted_tuples(
        TOPIC.decode(to_dataframe(spark, schema, rows), FEED_FRAMES_SCHEMA)
    )

    assert len({frame[0] for frame in frames}) == 3
    assert [frame[1:] for frame in frames] == [
        ("frames", micros(s), "{}") for s in (0, 0, 1)
    ]


def test_topic_records_are_keyed_by_symbol(spark):
    df = spark.sql("SELECT 1 AS log_offset, 'AAAUSD' AS symbol, '{}' AS message")
    assert to_sorted_tuples(TOPIC.encode(df).select("key", "value")) == [
        ("AAAUSD", "{}")
    ]


def test_topic_source_starts_from_earliest_offset_or_timestamp():
    assert TOPIC.source_options()["startingOffsets"] == "earliest"
    options = TOPIC.source_options(batch_size=500, since_ms=7)
    assert (options["startingTimestamp"], options["maxOffsetsPerTrigger"]) == (7, 500)
    assert "startingOffsets" not in options
