"""Run streaming jobs, either once over all available input or continuously until stopped."""

import threading
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.session import configured

_HEALTH_CHECK_SECONDS = 0.5
_IDLE_CHECK_SECONDS = 0.05
_STOP_TIMEOUT_SECONDS = 10


@dataclass(frozen=True)
class Job:
    """A restartable definition of a streaming query and its sink.

    ``folder`` holds the job's checkpoint, side outputs and state tables. The outputs and tables
    reference the checkpoint's batch ids, so all three must be retained or deleted together.
    """

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    settings: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def for_each_batch(
        cls, df: DataFrame, process_batch: Callable[[DataFrame, int], None], folder: str
    ) -> Self:
        """Create a job that passes each batch and its id to ``process_batch``; failed batches are replayed."""
        return cls(df.sparkSession, df.writeStream.foreachBatch(process_batch), folder)

    def start(self, interval_s: float | None = None) -> StreamingQuery:
        """Resume from the checkpoint; without an interval, stop after processing all available input."""
        if interval_s is None:
            writer = self.writer.trigger(availableNow=True)
        else:
            writer = self.writer.trigger(processingTime=f"{interval_s} seconds")
        # Spark never coalesces state partitions, so default to the core count instead of 200.
        num_cores = str(self.spark.sparkContext.defaultParallelism)
        num_partitions = (
            self.spark.conf.get("spark.sql.shuffle.partitions", None) or num_cores
        )
        settings = {
            "spark.sql.shuffle.partitions": num_partitions,
            # Let AQE coalesce the partitions of a small cached batch, producing fewer files.
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
            **self.settings,
        }
        with configured(self.spark, settings):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")


def drain(*jobs: Job) -> None:
    """Run the jobs sequentially over all available input. Open windows are not finalized."""
    for job in jobs:
        query = job.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def serve(*jobs: Job, stop: threading.Event, interval_s: float = 1.0) -> None:
    """Run the jobs concurrently until ``stop`` is set, then drain them in order.

    If a job fails, all jobs are stopped and its error is raised; its batch is replayed on restart.
    """
    queries = []
    try:
        for job in jobs:
            queries.append(job.start(interval_s))
        while not stop.wait(_HEALTH_CHECK_SECONDS):
            for query in queries:
                if error := query.exception():
                    raise error
        for query in queries:
            _stop_gracefully(query)
    finally:
        for query in queries:
            query.stop()
    drain(*jobs)


def _stop_gracefully(query: StreamingQuery) -> None:
    """Stop once the active batch finishes or the timeout expires; an interrupted batch is replayed."""
    deadline = time.monotonic() + _STOP_TIMEOUT_SECONDS
    while query.status["isTriggerActive"] and time.monotonic() < deadline:
        time.sleep(_IDLE_CHECK_SECONDS)
    query.stop()
