"""Tests that streaming results match batch results despite late data, restarts and crashes."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from dbvitals.sources.readers import read_stream
from dbvitals.streaming import jobs
from dbvitals.streaming.base import StreamJob
from dbvitals.streaming.bloat import BloatAlerts
from dbvitals.streaming.executions import SlowQueryWindows
from dbvitals.streaming.findings import SeverityCounts
from dbvitals.streaming.plans import PlanSpeedups
from dbvitals.streaming.seen import SeenIds
from tests.comparison import assert_same_rows, run_sql, get_reference_sql
from tests.rows import NOW, append_input_file, table, values
from tests.sessions import get_physical_plan

SOURCE_TABLE_BY_JOB = {
    jobs.stream_statement_stats: "query_log",
    jobs.stream_slow_query_windows: "query_log",
    jobs.stream_plan_findings: "query_plans",
    jobs.stream_plan_speedups: "query_plans",
    jobs.stream_bloat_alerts: "table_stats",
    jobs.stream_severity_counts: "diagnostic_log",
    jobs.stream_order_intake: "staged_rows",
}


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB)
def test_handles_late_and_duplicate_rows_after_crash(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    """Rows are shuffled across files, so the second batch contains late and duplicate rows."""
    input_dir = tmp_path / "inbox"
    out_dir = str(tmp_path / "out")
    source = f"{SOURCE_TABLE_BY_JOB[job]}.parquet"
    shutil.copytree(odd_dir, input_dir, ignore=shutil.ignore_patterns(source))
    (input_dir / source).mkdir()
    first_file, *remaining_files = sorted(Path(odd_dir, source).iterdir())

    shutil.copy(first_file, input_dir / source)
    job(spark, str(input_dir), out_dir=out_dir)

    original_take_batch = StreamJob._take_batch

    def write_then_crash(*args):
        original_take_batch(*args)
        raise OSError("lost between the write and the checkpoint")

    for path in remaining_files:
        shutil.copy(path, input_dir / source)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(StreamJob, "_take_batch", write_then_crash)
        job(spark, str(input_dir), out_dir=out_dir)

    result_df = job(spark, str(input_dir), out_dir=out_dir)
    expected = run_sql(get_reference_sql(job), odd_dir)
    if job is jobs.stream_plan_findings:
        assert values(result_df, "log_id") == sorted(expected["log_id"].to_pylist())
        result_df = result_df.drop("log_id")
        expected = expected.drop_columns("log_id")
    assert_same_rows(result_df, expected)
    assert any(Path(out_dir).glob("*/checkpoint/state")) == (
        job is jobs.stream_severity_counts
    )


def crash(*_):
    raise OSError("lost before the last write")


def test_crash_before_marking_ids_seen_does_not_duplicate_pairs(
    spark, tmp_path, monkeypatch
):
    plans = [
        {"plan_id": plan_id, "phase": phase, "plan_text": "Execution Time: 1 ms"}
        for plan_id, phase in enumerate(["before", "after", "after"], 1)
    ]
    append_input_file(tmp_path, "query_plans", plans[:2])
    job = PlanSpeedups(spark, str(tmp_path / "out"))
    stream_df = read_stream(spark, str(tmp_path), "query_plans")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(SeenIds, "add", crash)
        job.catch_up(stream_df)
    append_input_file(tmp_path, "query_plans", plans)
    assert values(job.catch_up(stream_df), "before_plan_id", "after_plan_id") == [
        (1, 2),
        (1, 3),
    ]


def test_snapshots_replayed_after_partial_write_alert_once(
    spark, tmp_path, monkeypatch
):
    dead_tuples = [0, 300, 600, 600, 0]
    job = BloatAlerts(spark, str(tmp_path / "out"))

    def ingest_snapshots(*days):
        snapshots = [
            {
                "captured_at": NOW + timedelta(day),
                "n_live_tup": 1000,
                "n_dead_tup": dead_tuples[day],
            }
            for day in days
        ]
        table_identity = {"instance_id": 1, "relid": 1, "relname": "carts"}
        append_input_file(
            tmp_path, "table_stats", [table_identity | row for row in snapshots]
        )
        return job.catch_up(read_stream(spark, str(tmp_path), "table_stats"))

    ingest_snapshots(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(job._newest, "upsert", crash)
        ingest_snapshots(0, 1, 2)
    alerts = values(
        ingest_snapshots(2, 3, 4, 4), "previous_severity", "severity", by="captured_at"
    )
    assert alerts == [("OK", "WARN"), ("WARN", "CRITICAL"), ("CRITICAL", "OK")]


def test_running_stream_retracts_slow_window_when_late_rows_lower_mean(spark, tmp_path):
    append_input_file(tmp_path, "query_log", [{"exec_ms": 100.0}] * 5)
    job = SlowQueryWindows(spark, str(tmp_path / "out"))
    query = job.start(
        read_stream(spark, str(tmp_path), "query_log"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert values(job.result(), "calls", "severity") == [(5, "OK")]
        append_input_file(tmp_path, "query_log", [{"exec_id": 6, "exec_ms": 99.999}])
        query.processAllAvailable()
        assert job.result().isEmpty()
    finally:
        query.stop()


def test_state_store_is_disk_backed_without_changing_session_config(spark, tmp_path):
    append_input_file(tmp_path, "diagnostic_log", [{}])
    job = SeverityCounts(spark, str(tmp_path / "out"))
    query = job.start(read_stream(spark, str(tmp_path), "diagnostic_log"))
    query.awaitTermination()
    assert "rocksdb" in str(query.recentProgress[0]).lower()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_seen_ids_are_stored_compactly_and_block_filters_are_pushed_down(
    spark, tmp_path
):
    seen_ids = SeenIds(spark, str(tmp_path), "id", compact_every=2)
    for batch_id in (-1, 0, 1, 1):
        seen_ids.add(
            spark.range(batch_id * 64_000, (batch_id + 1) * 64_000, 2),
            f"batch{batch_id}",
        )
    assert spark.read.parquet(str(tmp_path / "v000002" / "base")).count() == 3000
    ids = [-64_000, -63_999, 127_998, 127_999, 127_999, 128_000]
    unseen_df = seen_ids.unseen(
        spark.sql("SELECT bigint(col) AS id FROM explode(?)", [ids])
    )
    assert values(unseen_df, "id") == [-63_999, 127_999, 128_000]
    assert "LessThanOrEqual(block,-1000)" in get_physical_plan(unseen_df)


def test_plan_pairs_for_one_statement_are_distributed_across_tasks(cluster, tmp_path):
    plans = [
        {"phase": x, "plan_text": "Execution Time: 1 ms"}
        for x in ("before", "after") * 60
    ]
    append_input_file(tmp_path, "query_plans", plans)
    job = PlanSpeedups(cluster, str(tmp_path / "out"), pairs_per_task=100)
    pairs_df = job.catch_up(read_stream(cluster, str(tmp_path), "query_plans"))
    counts_per_task = values(pairs_df.groupBy("_metadata.file_name").count(), "count")
    assert sum(counts_per_task) == 3600 and max(counts_per_task) < 1500
