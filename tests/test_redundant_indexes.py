"""Tests for redundant index detection on synthetic data: pre-shuffle filtering and edge cases."""

import re

import pytest

from dbvitals.operators import snapshots
from dbvitals.telemetry import coverage, jobs
from tests.rows import ago, append_input_file, table, values
from tests.sessions import get_physical_plan


def index(indexrelid, *keys, **overrides):
    return {
        "indexrelid": indexrelid,
        "key_columns": list(keys),
        "is_valid": True,
    } | overrides


def run_redundant_indexes_job(spark, input_dir, definitions, stats=()):
    append_input_file(input_dir, "index_definitions", definitions)
    append_input_file(input_dir, "index_stats", stats)
    return jobs.redundant_indexes(spark, str(input_dir))


def test_compares_only_overlapping_indexes(spark, tmp_path, monkeypatch):
    overlapping = [index(1, "a DESC"), index(2, "a", "b"), index(3, "a", "c")]
    non_overlapping = [
        *[index(4, "b", "a")] * 2,
        index(5, "a", instance_id=2),
        index(6, "a", schemaname="Public"),
        index(7, "a", relname="other"),
        index(8, "a", filter_column="status"),
    ]
    compared_ids = []
    original_superseded = coverage.superseded

    def superseded_spy(indexes, key):
        compared_ids.extend(values(indexes, key))
        return original_superseded(indexes, key)

    monkeypatch.setattr(coverage, "superseded", superseded_spy)
    result_df = run_redundant_indexes_job(
        spark, tmp_path, overlapping + non_overlapping
    )
    assert values(result_df, "indexrelid", "kind", "kept_indexrelid") == [
        (1, "covered", 2)
    ]
    assert compared_ids == [1, 2, 3]


def test_handles_definitions_with_nulls_duplicate_ids_or_no_keys(cluster, tmp_path):
    null_table_key = {"instance_id": None, "schemaname": None, "relname": None}
    definitions = [
        *(index(1, "a", **null_table_key), index(2, "a DESC", **null_table_key)),
        *(index(3, None), index(4, None, "b")),
        *(index(5), index(6), index(7, key_columns=None), index(8, key_columns=None)),
        *(index(9, ""), index(10, " DESC"), index(10, " DESC")),
        *(index(11, "c"), index(11, "c", "d")),
        *(index(12, "e"), index(13, "e"), index(13, "e", indexrelname="renamed")),
        *(index(None, "f", "g"), index(14, "f"), index(15, "f")),
        *(
            index(16, "h", is_unique=None),
            index(17, "h"),
            index(18, "h", is_unique=None),
        ),
        *(index(19, "i", is_valid=None), index(20, "i")),
        *(
            index(21, "j"),
            index(22, "j", "k", is_unique=None),
            index(23, "j", "k", "l"),
        ),
    ]
    result_df = run_redundant_indexes_job(cluster, tmp_path, definitions)
    assert values(result_df, "indexrelid", "kind", "kept_indexrelid") == [
        (2, "duplicate", 1),
        (3, "covered", 4),
        (10, "duplicate", 9),
        *[(13, "duplicate", 12)] * 2,
        (17, "duplicate", 16),
        (19, "covered", 20),
        (21, "covered", 23),
    ]


def test_returns_no_rows_for_empty_or_non_overlapping_catalog(spark, tmp_path):
    assert not run_redundant_indexes_job(spark, tmp_path, []).collect()
    assert not run_redundant_indexes_job(
        spark, tmp_path, [index(1, "a"), index(2, "b")]
    ).collect()


def test_filters_old_stats_snapshots_before_shuffle(cluster, tmp_path):
    stats = [
        {"indexrelid": 2, "captured_at": ago(days=n), "idx_scan": n}
        for n in (3, 1, 1, 2)
    ]
    stats.append({"indexrelid": 3, "captured_at": ago(days=2)})
    result_df = run_redundant_indexes_job(
        cluster, tmp_path, [index(n, "a") for n in (1, 2, 3)], stats
    )
    plan = get_physical_plan(result_df)
    assert re.search(r"Exchange \(\d+\)\W+BroadcastHashJoin LeftSemi", plan)
    assert len(re.findall(r"^\(\d+\) BroadcastExchange", plan, re.M)) == 1
    assert values(result_df, "indexrelid", "idx_scan") == [(2, 1), (3, None)]


@pytest.mark.parametrize(
    ("cutoffs", "passing"),
    [(snapshots.MAX_CUTOFFS, [0, 1, 1, 4]), (1, [0, 1, 1, 2, 4])],
)
def test_prefilter_retains_all_latest_snapshot_rows(
    cluster, monkeypatch, cutoffs, passing
):
    rows = [
        *((1, ago(days=1), scans) for scans in (0, 1, 1)),
        *((1, ago(days=2), 2), (1, ago(days=9), 3)),
        *((2, ago(days=5), 4), (2, ago(days=6), 5), (2, None, 6)),
        *((3, None, 7), (None, ago(days=20), 8)),
    ]
    columns = ("instance_id", "captured_at", "idx_scan")
    stats_df = table(
        cluster, "index_stats", (dict(zip(columns, row), indexrelid=1) for row in rows)
    )
    monkeypatch.setattr(snapshots, "MAX_CUTOFFS", cutoffs)
    is_recent = snapshots.latest_snapshot_prefilter(stats_df)
    assert values(stats_df.filter(is_recent), "idx_scan") == passing
    latest_df = snapshots.latest_snapshot(
        stats_df, ["indexrelid", "idx_scan"], is_recent
    )
    assert values(latest_df, "idx_scan") == [0, 1, 4]


def test_prefilter_retains_all_rows_when_timestamp_column_is_missing(spark):
    stats_df = table(spark, "index_stats", [{}, {}]).drop("captured_at")
    assert values(
        stats_df.filter(snapshots.latest_snapshot_prefilter(stats_df)), "indexrelid"
    ) == [1, 2]
