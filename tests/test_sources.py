"""Tests for input readers and the guarantees of stored tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dbvitals.operators.constraints import ConstraintError
from dbvitals.sources.folders import publishing, shared_folder
from dbvitals.sources.readers import SourceError, read_stream, read_table
from dbvitals.sources.scratch import materialize, scratch_scope
from dbvitals.sources.stored import StoredTable
from dbvitals.streaming.upserts import KeyedTable
from dbvitals.telemetry.ingest import CurrentTableStats, ingest_exports
from tests.rows import ago, build_arrow_table, append_input_file, table, values


def test_error_identifies_missing_source(spark, tmp_path):
    with pytest.raises(SourceError, match="table_stats is missing"):
        read_table(spark, str(tmp_path), "table_stats")


def test_error_identifies_missing_column_or_type_mismatch(spark, tmp_path):
    arrow_table = build_arrow_table("table_catalog", [{}]).drop_columns("parent_table")
    append_input_file(tmp_path / "a", "table_catalog", arrow_table)
    append_input_file(
        tmp_path / "b",
        "table_catalog",
        arrow_table.append_column("parent_table", [[1]]),
    )
    with pytest.raises(SourceError, match="lacks the column parent_table"):
        read_table(spark, str(tmp_path / "a"), "table_catalog")
    with pytest.raises(SourceError, match="parent_table is bigint instead of string"):
        read_table(spark, str(tmp_path / "b"), "table_catalog")


def test_extra_columns_are_ignored_and_numeric_types_are_widened(spark, tmp_path):
    arrow_table = build_arrow_table("table_catalog", [{}]).append_column(
        "owner", [["me"]]
    )
    append_input_file(
        tmp_path,
        "table_catalog",
        arrow_table.set_column(0, "instance_id", pa.array([9], pa.int32())),
    )
    result_df = read_table(spark, str(tmp_path), "table_catalog")
    assert "owner" not in result_df.columns
    assert (result_df.dtypes[0], values(result_df, "instance_id")) == (
        ("instance_id", "bigint"),
        [9],
    )


def test_partitioned_inputs_are_read_with_declared_schema(spark, tmp_path):
    df = table(spark, "table_catalog", [{"instance_id": 3}]).withColumn(
        "site", F.lit("north")
    )
    df.write.partitionBy("site", "instance_id").parquet(
        f"{tmp_path}/table_catalog.parquet"
    )
    result_df = read_table(spark, str(tmp_path), "table_catalog")
    assert result_df.collect() == df.drop("site").collect()
    assert (
        read_stream(spark, str(tmp_path), "table_catalog").dtypes
        == df.drop("site").dtypes
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_data_uses_shared_folder_and_is_deleted_on_scope_exit(spark):
    def get_first_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_file(materialize(spark.range(3)))
        assert scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_file.exists() and not scoped_file.exists()


def test_publishing_never_overwrites(spark, tmp_path):
    (tmp_path / "taken").mkdir()
    with pytest.raises(FileExistsError), publishing(
        spark, str(tmp_path / "taken")
    ) as staging_dir:
        Path(staging_dir, "file").touch()
    assert [path.name for path in tmp_path.rglob("*")] == ["taken"]


def test_stored_table_writes_are_atomic_and_idempotent(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), "id bigint")
    assert values(stored_table.read(), "id") == []
    stored_table.append(spark.range(2), "first")
    stored_table.append(spark.range(2), "first")
    snapshot_df = stored_table.read()

    failing_df = spark.range(8).selectExpr("if(id < 7, id, raise_error('lost')) AS id")
    with pytest.raises(PySparkException):
        stored_table.append(failing_df, "second")
    assert values(stored_table.read(), "id") == [0, 1] and not stored_table.has(
        "second"
    )

    stored_table.replace(stored_table.read().selectExpr("id + 10 AS id"))
    stored_table.append(spark.range(2), "first")
    assert values(stored_table.read(), "id") == [10, 11]
    assert values(snapshot_df, "id") == [0, 1]


def test_keyed_table_keeps_latest_row_per_key_after_compaction(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "k bigint, v bigint", ["k"], compact_every=2
    )
    for batch_id in (0, 1, 2, 2, 3):
        batch_df = spark.range(batch_id, 5).selectExpr(
            "nullif(id, 4) AS k", f"{batch_id}L AS v"
        )
        keyed_table.upsert(batch_df, batch_id)
    assert values(keyed_table.read(), "k", "v") == [
        (None, 3),
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["v000001", "v000002"]


def test_ingest_appends_new_snapshots_and_replaces_catalog_rows(spark, tmp_path):
    def ingest(snapshots, catalog_rows):
        exports = {
            "table_stats": table(spark, "table_stats", snapshots),
            "table_catalog": table(spark, "table_catalog", catalog_rows),
        }
        report_df = ingest_exports(spark, exports, str(tmp_path)).filter(
            "instance_id = 1"
        )
        return values(report_df, "rows_read", "rows_stored", "snapshots", by="source")

    old, new = ({"relid": 1, "captured_at": ago(days=days)} for days in (2, 1))
    catalog_rows = [{"tablename": "a"}, {"tablename": "b"}, {"instance_id": 2}]
    assert (
        ingest([old, old], catalog_rows)
        == ingest([old, old], catalog_rows)
        == [(2, 2, 1), (2, 1, 1)]
    )
    assert ingest([old, new], catalog_rows[:1]) == [(1, 1, 1), (2, 2, 2)]
    with pytest.raises(ConstraintError, match="table_stats: seq_scan breaks not_null"):
        ingest([{"seq_scan": None}], catalog_rows)


def test_current_table_stats_merge_is_order_independent_and_idempotent(spark, tmp_path):
    newer_rows = [{"relid": 1, "captured_at": ago(days=1), "idx_scan": None}]
    older_rows = [
        {"relid": relid, "captured_at": ago(days=2), "idx_scan": 5} for relid in (1, 2)
    ]
    for batch in (newer_rows, older_rows, older_rows):
        CurrentTableStats(spark, str(tmp_path)).merge(
            table(spark, "table_stats", batch)
        )
    merged_df = CurrentTableStats(spark, str(tmp_path)).read()
    assert values(merged_df, "relid", "idx_scan", "first_seen_at", "is_dropped") == [
        (1, None, ago(days=2), False),
        (2, 5, ago(days=2), True),
    ]
