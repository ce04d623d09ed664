"""Producer and consumer metric names, and the health statuses derived from those metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numbers import INFINITY, all_finite

SCRAPE_SECONDS = 5

# Metric names as exposed by the metrics endpoints.
PUBLISHED = "producer_messages_published_total"
PRODUCER_PARSE_ERRORS = "producer_parse_errors_total"
RECONNECTS = "producer_websocket_reconnects_total"
CONNECTED = "producer_websocket_connected"
PRODUCER_MEMORY = "producer_resident_memory_bytes"
CONSUMED = "consumer_messages_consumed_total"
COMMITTED = "consumer_rows_committed_total"
FLUSH_ERRORS = "consumer_flush_errors_total"
CONSUMER_PARSE_ERRORS = "consumer_parse_errors_total"
FLUSH_BUCKET = "consumer_flush_duration_seconds_bucket"
FLUSH_COUNT = "consumer_flush_duration_seconds_count"
FLUSH_SUM = "consumer_flush_duration_seconds_sum"
CONSUMER_MEMORY = "consumer_resident_memory_bytes"
BATCH_FILL = "consumer_batch_fill"

MESSAGE_COUNTERS = (PUBLISHED, CONSUMED)
ERROR_COUNTERS = (PRODUCER_PARSE_ERRORS, CONSUMER_PARSE_ERRORS, FLUSH_ERRORS)
MEMORY_GAUGES = (PRODUCER_MEMORY, CONSUMER_MEMORY)

# Bucket upper bounds of the flush duration histogram, in seconds.
FLUSH_BUCKET_BOUNDS = (
    0.001,
    0.005,
    0.01,
    0.025,
    0.05,
    0.1,
    0.25,
    0.5,
    1.0,
    2.5,
    INFINITY,
)

# Minimum reconnect counts for a yellow or red producer status.
RECONNECTS_YELLOW_THRESHOLD = 1
RECONNECTS_RED_THRESHOLD = 10


def is_finite_non_bucket_sample() -> Column:
    """Return true for a finite sample that is not a histogram bucket."""
    return F.col("le").isNull() & all_finite("value")


def is_counter() -> Column:
    """Return true for a counter metric, which is monotonic until its process restarts."""
    return F.col("metric").rlike(r"_(total|count|sum|bucket)\z")


def health_status(metric_col: str = "metric") -> Column:
    """Return UP/DOWN for the connection gauge, red/yellow/green for reconnects, else null."""
    value = F.col("value")
    connection_status = F.when(value == 1, "UP").when(value == 0, "DOWN")
    reconnect_status = (
        F.when(value >= RECONNECTS_RED_THRESHOLD, "red")
        .when(value >= RECONNECTS_YELLOW_THRESHOLD, "yellow")
        .when(value.isNotNull(), "green")
    )
    return F.when(F.col(metric_col) == CONNECTED, connection_status).when(
        F.col(metric_col) == RECONNECTS, reconnect_status
    )
