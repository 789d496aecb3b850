"""Tests that shards are balanced in size and source mix regardless of row order or partitioning."""

import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from dbvitals.llm import jobs
from dbvitals.llm.sharding import interleave_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    create_df_with_conflicting_columns,
)
from tests.rows import values
from tests.sessions import get_physical_plan


def test_shards_and_prefixes_preserve_source_proportions(cluster):
    source_counts = Counter({"hot": 3000, "b": 1201, None: 500, "": 90, "rare": 12})
    sources = list(source_counts.elements())
    input_df = create_df_with_conflicting_columns(
        cluster, doc_id=pa.array(range(len(sources))), source=pa.array(sources)
    )
    assignments = values(
        interleave_shards(input_df, 12), "shard", "slot", "source", "doc_id"
    )
    assert sorted(row[3] for row in assignments) == list(range(len(sources)))
    for shard in range(12):
        shard_rows = [row for row in assignments if row[0] == shard]
        assert [row[1] for row in shard_rows] == list(range(len(shard_rows))) and len(
            shard_rows
        ) in (400, 401)
        for length in (40, len(shard_rows)):
            counts = Counter(row[2] for row in shard_rows[:length])
            assert all(
                abs(counts[x] - length * n / len(sources)) < 2.5
                for x, n in source_counts.items()
            )

    def get_doc_order(df, seed):
        sharded_df = interleave_shards(df, 12, seed=seed)
        return [row[2] for row in values(sharded_df, "shard", "slot", "doc_id")]

    assert (
        get_doc_order(input_df.orderBy("source"), 0)
        == [row[3] for row in assignments]
        != get_doc_order(input_df, 1)
    )


def test_edge_case_rows_are_assigned_slots_and_written_in_order(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumnRenamed("hits", "slot")
    sharded_df = interleave_shards(docs_df, 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written = pq.read_table(tmp_path / "shards")
    assert written["slot"].to_pylist() == [0, 1, 2, 0, 1, 2, 0, 1]
    written_rows = zip(
        written["doc_id"].to_pylist(), written["text"].to_pylist(), strict=True
    )
    assert Counter(written_rows) == Counter(EDGE_CASE_ROWS) and set(
        written["rank"].to_pylist()
    ) == {"extra"}
    assert values(interleave_shards(docs_df, 100), "slot") == [0] * len(EDGE_CASE_ROWS)
    assert interleave_shards(documents(spark), 3).isEmpty()


def test_manifest_computes_sizes_and_checksums_without_python_udfs(spark, data_dir):
    manifest_df = jobs.mixture_shards(spark, data_dir)
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [(len(text.encode()) + 8, zlib.crc32(text.encode())) for text in texts]
    assert values(manifest_df, "size", "text_crc32", by="doc_id") == expected
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(manifest_df))
