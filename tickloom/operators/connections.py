"""Reconstruct each producer's feed connection history from its events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import seconds_between
from tickloom.operators.blocks import balanced_blocks
from tickloom.operators.frames import verdict_counts
from tickloom.operators.scans import (
    next_value,
    last_non_null,
    previous_non_null,
    running_count,
    scan,
)
from tickloom.operators.time_joins import asof_join
from tickloom.session import checkpoint_dataframe

_EVENT_COLUMNS = ("event_id", "instance", "run_id", "ts", "kind")


def connection_state(events: DataFrame) -> DataFrame:
    """Return the process's ``connected`` flag and cumulative ``reconnects`` after each event."""
    is_open = F.col("kind") == "open"
    is_close = F.col("kind") == "close"
    return scan(
        _distinct_event_blocks(events),
        ["instance", "run_id"],
        ["event_id"],
        state=last_non_null(F.when(is_open, 1).when(is_close, 0)),
        opens=running_count(is_open),
    ).select(
        *_EVENT_COLUMNS,
        F.zeroifnull("state").alias("connected"),
        F.greatest(F.col("opens") - 1, F.lit(0)).alias("reconnects"),
    )


def connection_outages(events: DataFrame) -> DataFrame:
    """Return each interval from a connection close to the next open, across restarts."""
    kind = F.col("kind")
    events_after_open = scan(
        _distinct_event_blocks(events),
        ["instance"],
        ["event_id"],
        opened_by=previous_non_null(F.when(kind == "open", F.col("event_id"))),
        errors=running_count(kind == "error"),
    ).dropna(subset="opened_by")

    # Each opened_by group contains at most one outage and ends with the next open event.
    boundary_columns = ("event_id", "ts", "run_id", "errors")
    start, end = (
        {
            name: F.min_by(name, F.when(kind == event_kind, F.col("event_id")))
            for name in boundary_columns
        }
        for event_kind in ("close", "open")
    )
    return (
        events_after_open.groupBy("instance", "opened_by")
        .agg(
            start["event_id"].alias("event_id"),
            start["ts"].alias("started_at"),
            end["ts"].alias("ended_at"),
            seconds_between(start["ts"], end["ts"]).alias("duration_s"),
            (start["run_id"] != end["run_id"]).alias("restarted"),
            (F.max("errors") - start["errors"]).alias("errors"),
        )
        .dropna(subset="event_id")
        .drop("opened_by")
    )


def connection_spans(events: DataFrame) -> DataFrame:
    """Return one interval per open, ending at the producer's next open or close by timestamp."""
    transitions = events.where(F.col("kind").isin("open", "close")).select(
        "event_id", "instance", "ts", "kind", F.unix_micros("ts").alias("at")
    )
    return (
        scan(
            balanced_blocks(transitions, "at", ties="event_id").distinct(),
            ["instance"],
            ["at", "event_id"],
            ended_at=next_value("ts"),
        )
        .where(F.col("kind") == "open")
        .select("event_id", "instance", F.col("ts").alias("opened_at"), "ended_at")
    )


def connection_traffic(events: DataFrame, classified_frames: DataFrame) -> DataFrame:
    """Summarize the classified frames received while each connection was open."""
    spans = checkpoint_dataframe(connection_spans(events))
    frames = checkpoint_dataframe(
        classified_frames.select("frame_id", "instance", "received_at", "status")
    )
    matched_frames = asof_join(
        frames,
        spans.where(~F.col("ended_at").eqNullSafe(F.col("opened_at"))),
        ["instance"],
        probe_id="frame_id",
        probe_time="received_at",
        fact_time="opened_at",
    ).where(F.col("ended_at").isNull() | (F.col("received_at") < F.col("ended_at")))
    traffic = matched_frames.groupBy("event_id").agg(
        F.count("*").alias("frames"),
        *verdict_counts(),
        F.min("received_at").alias("first_frame_at"),
        F.max("received_at").alias("last_frame_at"),
    )
    return spans.join(traffic, "event_id", "left").select(
        *spans.columns,
        F.zeroifnull("frames").alias("frames"),
        F.zeroifnull("published").alias("trades"),
        F.zeroifnull("parse_errors").alias("parse_errors"),
        "first_frame_at",
        "last_frame_at",
    )


def _distinct_event_blocks(events: DataFrame) -> DataFrame:
    return balanced_blocks(events.select(*_EVENT_COLUMNS), "event_id").distinct()
