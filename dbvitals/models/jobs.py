"""Model jobs. Each reads its tables from `data_dir` and returns its result."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dbvitals.functions.times import DEFAULT_AS_OF
from dbvitals.models import plans, trends, workloads
from dbvitals.sources.readers import read_table


def learn_plan_runtime(
    spark: SparkSession, data_dir: str, *, test_from: datetime = plans.DEFAULT_TEST_FROM
) -> DataFrame:
    """Train a run time model on planner estimates to flag slow statements before they execute."""
    return plans.learn_plan_runtime(
        read_table(spark, data_dir, "query_plans"), test_from
    )


def learn_index_benefit(
    spark: SparkSession, data_dir: str, *, test_from: datetime = plans.DEFAULT_TEST_FROM
) -> DataFrame:
    """Train on before-and-after pairs to predict which statements get a 2x speedup from an index."""
    return plans.learn_index_benefit(
        read_table(spark, data_dir, "query_plans"), test_from
    )


def fit_read_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cached and disk block read costs per instance to show where more memory would help."""
    return trends.fit_read_cost(read_table(spark, data_dir, "query_log"))


def forecast_table_growth(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days_ahead: int = 30
) -> DataFrame:
    """Fit a growth trend to each table's snapshots and forecast its size."""
    table_stats = read_table(spark, data_dir, "table_stats")
    return trends.forecast_table_growth(table_stats, as_of, days_ahead)


def cluster_instance_workloads(
    spark: SparkSession, data_dir: str, *, groups: int = 4
) -> DataFrame:
    """Cluster instances by workload so that each cluster can share a tuning profile."""
    return workloads.cluster_instance_workloads(
        read_table(spark, data_dir, "query_log"), groups
    )
