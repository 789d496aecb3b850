"""Spark test configuration and helpers to inject task loss and inspect plans and scratch output."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession

# Disable automatic broadcast joins and partition coalescing to exercise slicing and salting.
# Use a time zone whose hour and day boundaries do not align with UTC.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@contextmanager
def killing_tasks(spark: SparkSession) -> Iterator[list[int]]:
    """Kill random recent tasks while the context is active, yielding a list of killed task IDs."""
    jvm_context = spark.sparkContext._jsc.sc()
    random = Random(0)
    stop_event = threading.Event()
    killed_task_ids = []

    def kill_tasks() -> None:
        while not stop_event.wait(random.uniform(0, 0.15)):
            task_id = jvm_context.taskScheduler().newTaskId() - random.randrange(1, 8)
            if jvm_context.killTaskAttempt(task_id, True, "test of task loss"):
                killed_task_ids.append(task_id)

    thread = threading.Thread(target=kill_tasks)
    thread.start()
    try:
        yield killed_task_ids
    finally:
        stop_event.set()
        thread.join()


def list_scratch_dirs(spark: SparkSession) -> set[Path]:
    """Return the paths of materialized intermediate results in the checkpoint directory."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    return {marker.parent for marker in checkpoint_dir.glob("*/*/_SUCCESS")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted `explain` output for a DataFrame."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
