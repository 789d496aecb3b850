"""Per-instance and per-table least-squares regressions, solved from aggregated moments."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.times import (
    DEFAULT_AS_OF,
    MICROS_PER_DAY,
    to_utc,
    timestamp_literal,
)
from dbvitals.operators.skew import skew_aware_join
from dbvitals.operators.snapshots import INSTANCE, latest_snapshot_times


def fit_read_cost(query_log: DataFrame, min_executions: int = 30) -> DataFrame:
    """Fit exec_ms = base_ms + ms_per_hit * blocks hit + ms_per_read * blocks read, per instance.

    Executions that waited for a lock are excluded. The coefficients are null when the fit is not
    unique, i.e. when all of an instance's (hit, read) points are collinear.

    Floating point cannot distinguish exact from near collinearity, so each point is transformed to
    coordinates `along` and `across` the line through the instance's min and max points, with
    `across` computed in exact arithmetic. The regression is solved in these well-conditioned
    coordinates and the coefficients are transformed back.
    """
    unblocked_df = query_log.filter(F.col("blocked_by").isNull())
    valid_df = unblocked_df.selectExpr(
        "exec_id",
        "instance_id",
        "exec_ms",
        "shared_blks_hit AS hit",
        "shared_blks_read AS read",
    ).dropna()
    point = F.struct("hit", "read")
    endpoints_df = valid_df.groupBy(*INSTANCE).agg(
        F.min(point).alias("origin"), F.max(point).alias("tip")
    )
    axes_df = endpoints_df.selectExpr(
        "instance_id",
        "origin",
        "tip.hit - origin.hit AS run",
        "tip.read - origin.read AS rise",
    )
    transformed_df = skew_aware_join(valid_df, axes_df, INSTANCE).selectExpr(
        *valid_df.columns,
        "run",
        "rise",
        "hit - origin.hit AS along",
        "double(CAST(run AS decimal(19,0)) * (read - origin.read)"
        " - CAST(rise AS decimal(19,0)) * (hit - origin.hit)) AS across",
    )
    executions_df = transformed_df.distinct()
    moments_df = executions_df.groupBy("instance_id", "run", "rise").agg(
        F.count("*").alias("executions"),
        *(F.avg(name).alias(name) for name in ("exec_ms", "hit", "read")),
        F.var_pop("along").alias("var_along"),
        F.var_pop("across").alias("var_across"),
        F.covar_pop("along", "across").alias("cov"),
        F.covar_pop("along", "exec_ms").alias("along_ms"),
        F.covar_pop("across", "exec_ms").alias("across_ms"),
    )
    determinant = F.expr("var_along * var_across - cov * cov")
    along_coef = F.try_divide(
        F.expr("var_across * along_ms - cov * across_ms"), determinant
    )
    across_coef = F.try_divide(
        F.expr("var_along * across_ms - cov * along_ms"), determinant
    )
    fitted_df = moments_df.filter(F.col("executions") >= min_executions).withColumns(
        {
            "ms_per_hit": along_coef - across_coef * F.col("rise"),
            "ms_per_read": across_coef * F.col("run"),
        }
    )
    return fitted_df.selectExpr(
        "instance_id",
        "executions",
        "exec_ms - ms_per_hit * hit - ms_per_read * read AS base_ms",
        "ms_per_hit",
        "ms_per_read",
    )


def forecast_table_growth(
    table_stats: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    days_ahead: int = 30,
    min_snapshots: int = 3,
) -> DataFrame:
    """Estimate daily growth and the size in `days_ahead` days for tables in the latest snapshot.

    Time is measured relative to the forecast date, so the forecast is the regression intercept.
    """
    horizon_micros = F.unix_micros(
        timestamp_literal(to_utc(as_of) + timedelta(days=days_ahead))
    )
    day_offset = (F.unix_micros("captured_at") - horizon_micros) / MICROS_PER_DAY
    table_key = ["instance_id", "relid"]
    sizes_df = table_stats.select(
        *table_key, "captured_at", "relname", "total_bytes"
    ).distinct()
    trends_df = sizes_df.groupBy(*table_key).agg(
        F.max("captured_at").alias("captured_at"),
        F.max_by("relname", "captured_at").alias("relname"),
        F.count("*").cast("int").alias("snapshots"),
        F.max_by("total_bytes", "captured_at").alias("current_bytes"),
        (F.min("total_bytes") == F.max("total_bytes")).alias("is_constant"),
        F.regr_slope("total_bytes", day_offset).alias("slope"),
        F.regr_intercept("total_bytes", day_offset).alias("intercept"),
    )
    latest_df = latest_snapshot_times(table_stats).withColumnRenamed(
        "captured_at", "latest_at"
    )
    joined_df = skew_aware_join(
        trends_df.filter(F.col("snapshots") >= min_snapshots), latest_df, INSTANCE
    )
    return joined_df.filter("captured_at = latest_at").selectExpr(
        *table_key,
        "relname",
        "snapshots",
        "current_bytes",
        "if(is_constant, 0D, slope) AS bytes_per_day",
        "if(is_constant, double(current_bytes), greatest(intercept, 0D)) AS forecast_bytes",
    )
