"""Model tests covering NumPy reference results, holdout performance and degenerate inputs."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dbvitals.models import jobs, plans, trends, workloads
from dbvitals.plans.sql import COMPARE_PLANS, PLAN_METRICS
from dbvitals.sources.readers import read_table
from tests.comparison import assert_same_rows, run_sql
from tests.rows import NOW, ago, table, values


def test_read_cost_matches_least_squares_fit(spark, data_dir):
    sql = """SELECT DISTINCT exec_id, instance_id, exec_ms, shared_blks_hit, shared_blks_read
             FROM query_log WHERE blocked_by IS NULL"""
    executions_pdf = run_sql(sql, data_dir).to_pandas().dropna()
    fits = {
        row.instance_id: row for row in jobs.fit_read_cost(spark, data_dir).collect()
    }
    for instance_id, pdf in executions_pdf.groupby("instance_id"):
        features = np.column_stack(
            [np.ones(len(pdf)), pdf.shared_blks_hit, pdf.shared_blks_read]
        )
        expected = (len(pdf), *np.linalg.lstsq(features, pdf.exec_ms)[0])
        assert fits[instance_id][1:] == pytest.approx(expected, rel=1e-8)


def test_read_cost_distinguishes_exact_from_near_collinearity(spark):
    collinear = [(3 * n * 10**6, 7 * n * 10**6 + 1) for n in range(30)]
    blocks_by_instance = {
        1: collinear,
        2: [(5, n) for n in range(30)],
        3: [(n, 0) for n in range(30)],
        4: [(hit, read + n % 2) for n, (hit, read) in enumerate(collinear)],
        5: [(n, n * n) for n in range(29)],
    }
    rows = [
        {
            "instance_id": n,
            "shared_blks_hit": h,
            "shared_blks_read": r,
            "exec_ms": 4 + h + 2.0 * r,
        }
        for n, pairs in blocks_by_instance.items()
        for h, r in pairs
    ]
    fits_df = trends.fit_read_cost(table(spark, "query_log", rows))
    actual = values(fits_df, "base_ms", "ms_per_hit", "ms_per_read", by="instance_id")
    assert actual == [*[(None, None, None)] * 3, pytest.approx((4, 1, 2), rel=1e-4)]


def test_plan_runtime_beats_mean_baseline_without_target_leakage(spark, data_dir):
    predictions_df = jobs.learn_plan_runtime(spark, data_dir)
    labels_sql = f"SELECT plan_id, execution_ms FROM ({PLAN_METRICS}) WHERE execution_ms IS NOT NULL"
    assert_same_rows(
        predictions_df.select("plan_id", "execution_ms"), run_sql(labels_sql, data_dir)
    )

    pdf = predictions_df.toPandas()
    y_true = np.log1p(pdf.execution_ms)
    test_mae = (np.log1p(pdf.predicted_ms) - y_true)[pdf.is_test].abs().mean()
    assert (
        test_mae
        <= 0.25 * (y_true[pdf.is_test] - y_true[~pdf.is_test].mean()).abs().mean()
    )

    measurement_re = r"(?i)(actual time=[\d.]+ rows=|Time: |Filter: (?=\d)|hit=|loops=)"
    perturbed_text = F.regexp_replace("plan_text", measurement_re, r"$1\7")
    holdout_text = F.when(
        F.col("captured_at") >= plans.DEFAULT_TEST_FROM, perturbed_text
    )
    plans_df = read_table(spark, data_dir, "query_plans")
    plans_df = plans_df.withColumn("plan_text", F.coalesce(holdout_text, "plan_text"))
    perturbed_df = plans.learn_plan_runtime(plans_df)
    assert values(perturbed_df, "plan_id", "execution_ms") != values(
        predictions_df, "plan_id", "execution_ms"
    )
    assert values(perturbed_df, "plan_id", "predicted_ms") == values(
        predictions_df, "plan_id", "predicted_ms"
    )


def test_index_benefit_meets_holdout_auc_threshold_without_target_leakage(
    spark, data_root
):
    input_dir = str(data_root / "sf0.1")
    scored_df = jobs.learn_index_benefit(spark, input_dir)
    labels_sql = f"""SELECT instance_id, query_id, before_ms >= 2 * after_ms AS helped
                 FROM ({COMPARE_PLANS}) WHERE speedup IS NOT NULL"""
    assert_same_rows(
        scored_df.select("instance_id", "query_id", "helped"),
        run_sql(labels_sql, input_dir),
    )

    test_pdf = scored_df.where("is_test").toPandas()
    positives, negatives = (
        test_pdf.probability[test_pdf.helped == x].to_numpy() for x in (True, False)
    )
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.8

    is_outcome = (F.col("phase") == "after") & (
        F.col("captured_at") >= plans.DEFAULT_TEST_FROM
    )
    holdout_text = F.when(
        is_outcome, F.regexp_replace("plan_text", "Execution Time: (?=[1-9])", r"$0\99")
    )
    plans_df = read_table(spark, input_dir, "query_plans")
    plans_df = plans_df.withColumn("plan_text", F.coalesce(holdout_text, "plan_text"))
    columns = ("instance_id", "query_id", "probability")
    assert values(plans.learn_index_benefit(plans_df), *columns) == values(
        scored_df, *columns
    )


def make_timed_plan(ms, captured_at, **columns):
    return {
        "plan_text": f"Execution Time: {ms} ms",
        "captured_at": captured_at,
        **columns,
    }


@pytest.mark.parametrize("times", [[], [3], [1, 7]])
def test_plan_runtime_handles_empty_or_minimal_training_set(spark, times):
    expected = pytest.approx(3, rel=1e-4) if times else None
    rows = [make_timed_plan(ms, ago(days=9)) for ms in times] + [
        make_timed_plan(50, NOW)
    ]
    predictions_df = plans.learn_plan_runtime(table(spark, "query_plans", rows))
    assert values(predictions_df, "predicted_ms") == [expected] * len(rows)


@pytest.mark.parametrize("after_times", [[1], [1, 8]], ids=["one label", "equal plans"])
def test_index_benefit_predicts_even_odds_on_uninformative_training_set(
    spark, after_times
):
    rows = [
        make_timed_plan(ms, ago(days=9), query_id=query_id, phase=phase)
        for query_id, after_ms in enumerate(after_times)
        for phase, ms in (("before", 8), ("after", after_ms))
    ]
    scored_df = plans.learn_index_benefit(table(spark, "query_plans", rows))
    assert values(scored_df, "probability") == [pytest.approx(0.5, abs=1e-3)] * len(
        after_times
    )


def test_workload_features_match_sql(spark, odd_dir):
    sql = r"""
        SELECT instance_id,
               avg(regexp_matches(upper(query_text), '^\s*(INSERT|UPDATE|DELETE)')::INT)
                   AS write_share,
               avg(ln(1 + exec_ms)) AS log_ms,
               sum(shared_blks_read) / (sum(shared_blks_hit) + sum(shared_blks_read)) AS miss_share
        FROM (SELECT DISTINCT * FROM query_log)
        WHERE query_text IS NOT NULL AND exec_ms IS NOT NULL GROUP BY instance_id"""
    clustered_df = jobs.cluster_instance_workloads(spark, odd_dir)
    assert_same_rows(clustered_df.drop("cluster_id"), run_sql(sql, odd_dir))
    assert values(clustered_df, "cluster_id") == [0, 1, 2, 3]


def squared_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_workload_clusters_are_near_optimal(spark, data_root):
    instances_pdf = jobs.cluster_instance_workloads(
        spark, str(data_root / "sf0.1")
    ).toPandas()
    features = instances_pdf[list(workloads.FEATURE_COLUMNS)].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    distances = squared_distances(points, instances_pdf.cluster_id)
    assert set(instances_pdf.cluster_id) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == instances_pdf.cluster_id).mean() >= 0.95

    def compute_kmeans_cost(seed):
        initial_centroids = points[Random(seed).sample(range(len(points)), 4)]
        centroid_distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(30):
            centroid_distances = squared_distances(
                points, centroid_distances.argmin(axis=1)
            )
        return centroid_distances.min(axis=1).sum()

    cost = distances[np.arange(len(points)), instances_pdf.cluster_id].sum()
    assert cost <= 1.2 * min(map(compute_kmeans_cost, range(50)))


def test_identical_workloads_share_cluster_regardless_of_execution_count(spark):
    calls_by_instance = {1: 3, 2: 7, 3: 10}
    rows = [
        {"instance_id": instance_id, "query_text": "SELECT", "exec_ms": 0.1}
        for instance_id, count in calls_by_instance.items()
        for _ in range(count)
    ]
    rows.append({"instance_id": 4, "query_text": "\n delete", "exec_ms": 0.1})
    clustered_df = workloads.cluster_instance_workloads(table(spark, "query_log", rows))
    assert values(clustered_df, "cluster_id", by="instance_id") == [0, 0, 0, 1]


def test_no_empty_clusters_when_most_workloads_are_identical(spark):
    times = [1.0] * 300 + [2.0, 3.0, 50.0, 9000.0]
    rows = [
        {"instance_id": n, "query_text": "SELECT", "exec_ms": ms}
        for n, ms in enumerate(times)
    ]
    clustered_df = workloads.cluster_instance_workloads(table(spark, "query_log", rows))
    assert set(values(clustered_df, "cluster_id")) == {0, 1, 2, 3}
