"""Column statistics for the shop tables: exact profiles and cheap estimates for planning."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.times import utc_text
from dbvitals.operators.sets import union_all
from dbvitals.operators.sketches import (
    distinct_sketch,
    frequent_values,
    group_for_sketch_merge,
)
from dbvitals.sources.schemas import MONEY, Tables

PROFILE_SCHEMA = (
    "table_name string, column_name string, row_count bigint, null_count bigint, "
    "distinct_count bigint, min_value string, max_value string"
)


def aggregate_per_column(
    table_name: str,
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Compute the aggregates from `build_aggregates` for every column in a single pass."""
    column_structs = (
        F.struct(
            F.lit(column).alias("column_name"),
            *(expr.alias(name) for name, expr in build_aggregates(column).items()),
        )
        for column in columns
    )
    summary_df = df.agg(F.array(*column_structs).alias("columns"))
    return summary_df.select(F.lit(table_name).alias("table_name"), F.inline("columns"))


def null_count_aggregates(column: str) -> dict[str, Column]:
    """Return aggregate expressions for the row count and the null count of `column`."""
    return {"row_count": F.count("*"), "null_count": F.count_if(F.isnull(column))}


def profile_table(table_name: str, df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, and min and max as strings.

    One grouping set per column reduces each distinct value to one row in a single shuffle.
    """
    dtypes = dict(df.dtypes)
    value_counts_df = df.groupingSets([[column] for column in dtypes], *dtypes).agg(
        F.count("*").alias("_rows"), F.grouping(df.columns[0]).alias("_other_set")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0))

    def to_string(value: Column, column: str) -> Column:
        return (
            utc_text(value) if dtypes[column] == "timestamp" else value.cast("string")
        )

    row_count = count_rows_where(F.col("_other_set") == 0)

    def build_aggregates(column: str) -> dict[str, Column]:
        return {
            "row_count": row_count,
            "null_count": row_count - count_rows_where(F.isnotnull(column)),
            "distinct_count": F.count(column),
            "min_value": to_string(F.min(column), column),
            "max_value": to_string(F.max(column), column),
        }

    return aggregate_per_column(
        table_name, value_counts_df, df.columns, build_aggregates
    )


def approx_column_distinct(tables: Tables) -> DataFrame:
    """Compute each column's null count and approximate distinct count in one scan per table."""

    def build_partial_sketches(df: DataFrame) -> DataFrame:
        def build_summary(column: str) -> Column:
            aggregates = {
                **null_count_aggregates(column),
                "sketch": distinct_sketch(column),
            }
            return F.struct(
                *(expr.alias(name) for name, expr in aggregates.items())
            ).alias(column)

        return group_for_sketch_merge(df).agg(*map(build_summary, df.columns))

    def merge_sketches(column: str) -> dict[str, Column]:
        row_count, null_count = (
            F.coalesce(F.sum(F.col(column)[name]), F.lit(0))
            for name in ("row_count", "null_count")
        )
        estimate = F.hll_sketch_estimate(F.hll_union_agg(F.col(column)["sketch"]))
        distinct_count = F.least(estimate, row_count - null_count)
        return {
            "row_count": row_count,
            "null_count": null_count,
            "est_distinct": distinct_count,
        }

    return union_all(
        aggregate_per_column(
            name, build_partial_sketches(df), df.columns, merge_sketches
        )
        for name, df in tables.items()
    )


def approx_common_values(shop_orders: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the customers, products and statuses that appear in at least `min_share` of orders."""
    frequent_df = frequent_values(
        shop_orders, ["customer_id", "product_id", "status"], min_share
    )
    return frequent_df.withColumnRenamed("value", "common_value")


def approx_order_histogram(
    shop_orders: DataFrame, num_buckets: int = 100, sketch_size: int = 8192
) -> DataFrame:
    """Compute approximate equi-depth histogram bounds for order dates and amounts.

    The outer bounds are exact. The inner bounds come from mergeable KLL quantile sketches, with a
    rank error below 3 / `sketch_size` at 99% confidence.
    """
    ranks = F.expr(
        f"array({', '.join(f'{n} / {num_buckets}' for n in range(1, num_buckets))})"
    )

    def build_sketch(values: Column) -> Column:
        sketch = F.kll_sketch_agg_bigint(values, sketch_size).alias("sketch")
        return F.struct(
            F.min(values).alias("least"), F.max(values).alias("greatest"), sketch
        )

    def compute_bounds(name: str) -> Column:
        min_value = F.min(f"{name}.least")
        max_value = F.max(f"{name}.greatest")
        merged_sketch = F.kll_merge_agg_bigint(f"{name}.sketch", sketch_size)
        quantiles = F.when(
            min_value.isNotNull(),
            F.kll_sketch_get_quantile_bigint(merged_sketch, ranks),
        )
        return F.concat(F.array(min_value), quantiles, F.array(max_value)).alias(name)

    sketches_df = group_for_sketch_merge(shop_orders).agg(
        build_sketch(F.unix_micros("order_date")).alias("micros"),
        build_sketch((F.col("total_amount") * 100).cast("bigint")).alias("cents"),
    )
    bounds_df = sketches_df.agg(compute_bounds("micros"), compute_bounds("cents"))
    exploded_df = bounds_df.withColumn(
        "bound_no", F.explode(F.sequence(F.lit(0), F.lit(num_buckets)))
    )
    return exploded_df.select(
        "bound_no",
        F.timestamp_micros(F.get("micros", "bound_no")).alias("date_bound"),
        (F.get("cents", "bound_no").cast("decimal(12,0)") / 100)
        .cast(MONEY)
        .alias("amount_bound"),
    )
