"""Materialize intermediate results as Parquet on the cluster's shared storage.

Unlike a cache, a materialized result survives executor loss. It also truncates the lineage of
iterative jobs and gives Spark's planner accurate size statistics.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dbvitals.sources.folders import resolve_hadoop_path, temporary_folder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, split_by: str | None = None
) -> DataFrame:
    """Write `rows` to scratch storage and read them back, using `spark` if provided.

    The files are kept until the enclosing `scratch_scope` exits, or otherwise until the application
    ends. Output is partitioned by the `split_by` column, if given, to allow partition pruning.
    """
    spark = spark or rows.sparkSession
    return _store(rows, spark, _new_path(spark), split_by)


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch files."""
    path = _new_path(spark)
    with scratch_scope(spark):
        return _store(compute(), spark, path)


def _new_path(spark: SparkSession) -> str:
    return f"{_scope.get() or temporary_folder(spark, 'scratch')}/{uuid4().hex}"


def _store(
    rows: DataFrame, spark: SparkSession, path: str, split_by: str | None = None
) -> DataFrame:
    rows.write.parquet(path, partitionBy=split_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's materialized results on exit. Use for work that writes its own output."""
    scratch_dir = temporary_folder(spark, "scratch")
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)
