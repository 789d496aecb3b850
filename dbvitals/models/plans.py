"""Predict query runtime and index benefit from query plans.

Both models are linear in a few plan features. MLlib fits them from aggregated moments, in one pass
for runtime and a few passes for index benefit. Plans captured at or after `test_from` are held out
as a test set to evaluate the models on unseen data.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.times import timestamp_literal
from dbvitals.plans.flags import readable_plans
from dbvitals.plans.history import (
    BEFORE,
    STATEMENT_KEY,
    latest_captures_by_phase,
    speedup,
)
from dbvitals.plans.metrics import execution_ms
from dbvitals.plans.nodes import PlanNode, node_lines, node_texts
from dbvitals.plans.scans import is_full_scan
from dbvitals.sources.scratch import materialize

DEFAULT_TEST_FROM = datetime(2025, 6, 27, tzinfo=UTC)

# Node types whose share of the plan cost affects the runtime per unit of cost.
_NODE_KINDS = (
    "seq scan",
    "parallel",
    "index",
    "bitmap",
    "sort",
    "hash",
    "loop",
    "aggregate",
)
# Knots of the piecewise linear fit of runtime against ln(1 + cost).
_COST_KNOTS = (0, 2, 3, 4, 5, 6, 8, 10)
# Round predictions to hide noise from floating-point summation order.
_DECIMAL_PLACES = 6


def _parse_nodes(texts: Column, *fields: str) -> Column:
    return F.transform(texts, lambda text: F.struct(*PlanNode(text).fields(*fields)))


def _max_over_nodes(value_fn: Callable[[Column], Column]) -> Column:
    return F.array_max(F.transform("nodes", value_fn))


def _sum_over_nodes(value_fn: Callable[[Column], Column]) -> Column:
    return F.aggregate(
        "nodes",
        F.lit(0.0),
        lambda acc, node: acc + F.coalesce(value_fn(node), F.lit(0.0)),
    )


def _capped_ratio(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator, F.greatest(numerator, denominator))


def _feature_array(*features: Column) -> Column:
    """Build an array of doubles, replacing null and non-finite features with 0."""
    return F.transform(
        F.array(*(feature.cast("double") for feature in features)),
        lambda value: F.when(F.abs(value) < float("inf"), value).otherwise(0.0),
    )


def _fit_and_predict(
    examples_df: DataFrame, estimator: GeneralizedLinearRegression
) -> DataFrame:
    """Fit `estimator` on the training rows and add a `prediction` to all rows."""
    vectors_df = examples_df.withColumn("features", array_to_vector(F.col("features")))
    return estimator.fit(
        vectors_df.filter("NOT is_test AND label IS NOT NULL")
    ).transform(vectors_df)


def _planner_estimate_features() -> Column:
    """Build features from planner estimates only, excluding all runtime measurements."""
    root_node = F.get("nodes", 0)

    def cost_share(kind: str) -> Column:
        def matching_node_cost(node: Column) -> Column:
            return F.when(F.lower(node["node_type"]).contains(kind), node["total_cost"])

        return _capped_ratio(
            _max_over_nodes(matching_node_cost), root_node["total_cost"]
        )

    return _feature_array(
        *(
            F.greatest(F.log1p(root_node["total_cost"]) - knot, F.lit(0.0))
            for knot in _COST_KNOTS
        ),
        *map(cost_share, _NODE_KINDS),
        F.log1p(root_node["est_rows"]),
        F.log1p(root_node["width"]),
        F.log1p(_sum_over_nodes(lambda node: node["est_rows"])),
        F.log1p(F.size("nodes")),
        F.size("nodes") == 0,
    )


def learn_plan_runtime(
    query_plans: DataFrame, test_from: datetime = DEFAULT_TEST_FROM
) -> DataFrame:
    """Return `predicted_ms` for each measured plan, using ridge regression on ln(1 + ms)."""
    nodes = _parse_nodes(
        node_lines(F.col("plan_text")), "node_type", "total_cost", "est_rows", "width"
    )
    plans_df = readable_plans(query_plans).withColumn("nodes", nodes)
    examples_df = plans_df.select(
        "plan_id",
        (F.col("captured_at") >= timestamp_literal(test_from)).alias("is_test"),
        execution_ms().alias("execution_ms"),
        _planner_estimate_features().alias("features"),
    )
    examples_df = materialize(examples_df.distinct()).filter(
        F.col("execution_ms").isNotNull()
    )
    examples_df = examples_df.withColumn(
        "label", F.nullif(F.log1p("execution_ms"), F.lit(float("inf")))
    )

    max_label = examples_df.filter("NOT is_test").agg(F.max("label")).first()[0]
    if max_label is None:
        predicted_ms = F.lit(None).cast("double")
    else:
        examples_df = _fit_and_predict(
            examples_df, GeneralizedLinearRegression(regParam=1e-3)
        )
        # Clamp predictions: extrapolating far beyond the longest training runtime is unreliable.
        clamped = F.least(
            F.greatest("prediction", F.lit(0.0)), F.lit(min(max_label + 5, 700.0))
        )
        predicted_ms = F.expm1(F.round(clamped, _DECIMAL_PLACES))
    return examples_df.select(
        "plan_id", "is_test", "execution_ms", predicted_ms.alias("predicted_ms")
    )


def _scan_waste_features() -> Column:
    """Build features measuring the time full scans spent on rows they filtered out."""

    def discard_ratio(node: Column) -> Column:
        rows_removed = node["rows_removed"].cast("double")
        ratio = F.try_divide(rows_removed, rows_removed + node["actual_rows"])
        return F.when(is_full_scan(node["node_type"]), ratio)

    total_ms = _max_over_nodes(lambda node: node["actual_ms"])
    scan_ms = _sum_over_nodes(
        lambda node: F.when(is_full_scan(node["node_type"]), node["actual_ms"])
    )
    return _feature_array(
        _capped_ratio(
            _sum_over_nodes(lambda node: discard_ratio(node) * node["actual_ms"]),
            total_ms,
        ),
        _capped_ratio(scan_ms, total_ms),
        _max_over_nodes(discard_ratio),
        -F.log(1.001 - _max_over_nodes(discard_ratio)),
        F.exists("nodes", lambda node: is_full_scan(node["node_type"])),
        F.log1p(total_ms),
        F.log1p(F.size("nodes")),
    )


def learn_index_benefit(
    query_plans: DataFrame, test_from: datetime = DEFAULT_TEST_FROM
) -> DataFrame:
    """Estimate the `probability` that an index gave at least a 2x speedup, per before/after pair.

    Uses logistic regression on features of the "before" capture only.
    """
    texts = node_texts(F.when(F.col("phase") == BEFORE, F.col("plan_text")))
    nodes = _parse_nodes(texts, "node_type", "actual_ms", "actual_rows", "rows_removed")
    plans_df = query_plans.withColumn("nodes", nodes)
    pairs_df = latest_captures_by_phase(
        plans_df, ms=execution_ms(), features=_scan_waste_features()
    )
    pairs_df = pairs_df.withColumns(
        {"before_ms": F.col("before.ms"), "after_ms": F.col("after.ms")}
    )
    examples_df = pairs_df.filter(speedup().isNotNull()).select(
        *STATEMENT_KEY,
        (F.col("after.captured_at") >= timestamp_literal(test_from)).alias("is_test"),
        F.expr("before_ms >= 2 * after_ms").alias("helped"),
        "before.features",
    )
    examples_df = materialize(examples_df).withColumn(
        "label", F.col("helped").cast("double")
    )

    if examples_df.filter("NOT is_test").select("helped").distinct().count() < 2:
        probability = F.lit(0.5)
    else:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=0.01, maxIter=12
        )
        examples_df = _fit_and_predict(examples_df, estimator)
        probability = F.round("prediction", _DECIMAL_PLACES)
    return examples_df.select(
        *STATEMENT_KEY, "is_test", "helped", probability.alias("probability")
    )
