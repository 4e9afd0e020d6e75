"""Collect task metrics for a block of code from the Spark event log."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from time import sleep

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    """Metrics for all Spark tasks that ran in a measured block."""

    tasks: list[dict] = field(default_factory=list)

    @property
    def shuffled_rows(self) -> int:
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in self.tasks
        )

    @property
    def written_rows(self) -> int:
        return sum(task["Output Metrics"]["Records Written"] for task in self.tasks)

    @property
    def read_rows(self) -> int:
        return sum(task["Input Metrics"]["Records Read"] for task in self.tasks)

    @property
    def most_rows_dealt_to_a_task(self) -> int:
        return max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in self.tasks
        )


def _read_event_log(spark: SparkSession, log_file) -> list[bytes]:
    """Run a marker job and read the log up to it, since events are written in order but asynchronously."""
    marker, buffer = uuid.uuid4().hex, b""
    spark.range(1).toDF(marker).collect()
    for _ in range(600):
        buffer += log_file.read()
        if marker.encode() in buffer:
            return buffer.partition(marker.encode())[0].splitlines()[:-1]
        sleep(0.1)
    raise TimeoutError("The event log did not catch up")


@contextmanager
def measured(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Capture task metrics for a ``with`` block. The yielded object is populated when the block exits."""
    (path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    task_metrics = TaskMetrics()
    with path.open("rb") as log_file:
        log_file.seek(path.stat().st_size)
        _read_event_log(spark, log_file)
        yield task_metrics
        task_end_events = [
            line
            for line in _read_event_log(spark, log_file)
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        ]
    task_metrics.tasks = [
        metrics
        for line in task_end_events
        if (metrics := json.loads(line).get("Task Metrics"))
    ]
