"""Detect redundant indexes by checking which indexes cover others.

One index covers another on the same table if it is valid, the other's keys are a prefix of its own
(with sort directions all equal or all reversed), and it contains all the other's rows: either both
are unfiltered, or both filter on the same column and its values are a superset of the other's.

Indexes that cover each other share a normalized definition, or *shape*. Indexes are grouped by
shape before comparison, so thousands of identical indexes on a table cost no more than a few.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.operators.joins import sort_merge_join
from dbvitals.operators.snapshots import latest_snapshot, latest_snapshot_prefilter
from dbvitals.sources.scratch import materialize

TABLE = ("instance_id", "schemaname", "relname")
_DESCENDING = " DESC"


def _key_name(key: Column) -> Column:
    return F.regexp_replace(key, rf"{_DESCENDING}\z", "")


def shape() -> Column:
    """Return an index's table, keys and filter, with the first key ascending and values as a set."""
    is_reversed = F.get("key_columns", 0).endswith(_DESCENDING)

    def normalize_key(key: Column) -> Column:
        is_descending = key.endswith(_DESCENDING) != is_reversed
        return F.struct(_key_name(key).alias("name"), is_descending.alias("descends"))

    values = F.sort_array(F.array_distinct("filter_values"))
    filter_values = F.coalesce(
        F.when(F.col("filter_column").isNotNull(), values), F.array()
    )
    keys = F.transform("key_columns", normalize_key)
    return F.struct(
        *TABLE, "filter_column", keys.alias("keys"), filter_values.alias("held")
    )


def find_covering_indexes(shapes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each distinct `shape` to the `candidates` whose shape, renamed to `wider`, covers it.

    Candidates are exploded by key prefix and filter value, and each shape joins on its full keys
    and first filter value, so only likely matches are compared.
    """
    wider = F.col("wider")
    prefixes = F.transform(wider["keys"], lambda _, i: F.slice(wider["keys"], 1, i + 1))
    value_arrays = F.array_append(
        F.transform(wider["held"], lambda x: F.array(x)), F.array()
    )
    candidate_join_key = wider.withField("keys", F.col("prefix")).withField(
        "held", F.col("value")
    )
    exploded_candidates = (
        candidates.withColumnRenamed("shape", "wider")
        .withColumn("prefix", F.explode(prefixes))
        .withColumn("value", F.explode(value_arrays))
        .withColumn("meets", candidate_join_key)
    )
    shape_join_key = F.col("shape").withField("held", F.slice("shape.held", 1, 1))
    distinct_shapes = (
        shapes.select("shape").distinct().withColumn("meets", shape_join_key)
    )
    joined = sort_merge_join(distinct_shapes, exploded_candidates, "meets")
    covers_all_values = F.size(F.array_except("shape.held", "wider.held")) == 0
    return joined.filter(covers_all_values).drop("meets", "prefix", "value")


def superseded(indexes: DataFrame, key: str) -> DataFrame:
    """Return the non-unique indexes that a retained index, identified by `kept`, makes redundant.

    Within a shape, unique indexes are retained. If there are none, the valid index with the lowest
    `key` is retained unless a wider index covers it. `kept` is the lowest key among the retained
    covering indexes, and `is_duplicate` is true if the two cover each other.
    """
    with_shape = indexes.withColumn("shape", shape())
    min_unique_key = F.min(F.when(F.col("is_unique"), F.col(key))).alias("unique")
    valid_shapes = (
        with_shape.filter("is_valid")
        .groupBy("shape")
        .agg(F.min(key).alias("first"), min_unique_key)
    )
    wider_by_shape = (
        find_covering_indexes(valid_shapes, valid_shapes.select("shape"))
        .filter("shape != wider")
        .groupBy("shape")
    )
    retained_key = F.coalesce(
        "unique", F.when(F.col("count").isNull(), F.col("first"))
    ).alias("kept")
    retained = sort_merge_join(
        valid_shapes, wider_by_shape.count(), "shape", "left"
    ).select("shape", retained_key)
    replacements = (
        find_covering_indexes(with_shape, retained.dropna(subset="kept"))
        .groupBy("shape")
        .agg(
            F.min("kept").alias("kept"), F.expr("min_by(shape = wider, kept) AS alike")
        )
    )
    return (
        sort_merge_join(with_shape, replacements, "shape")
        .filter(~F.col("is_unique") & (F.col("kept") != F.col(key)))
        .select(*indexes.columns, "kept", F.expr("alike AND is_valid AS is_duplicate"))
    )


def find_overlapping_indexes(indexes: DataFrame, key: str) -> DataFrame:
    """Return the indexes that share table, filter column and first key column with another index.

    Only these can cover or be covered. Indexes are identified by `key` and grouped by a hash of
    the shared fields; a hash collision only adds false positives.
    """
    group_hash = F.xxhash64(*TABLE, "filter_column", _key_name(F.get("key_columns", 0)))
    hashed = indexes.withColumn("family", group_hash)
    # Grouping by the join key alone would put this aggregation in the join's stage, preventing
    # adaptive query execution from splitting a skewed partition.
    groups = hashed.groupBy("instance_id", "family")
    shared_groups = groups.agg((F.min(key) < F.max(key)).alias("is_shared")).filter(
        "is_shared"
    )
    return sort_merge_join(hashed, shared_groups, "family", "left_semi").drop("family")


def redundant_indexes(
    index_definitions: DataFrame, index_stats: DataFrame
) -> DataFrame:
    """Return indexes that are duplicates or covered by a wider one, with size and scan count."""
    columns = ["indexrelid", "index_bytes", "idx_scan"]
    usage = latest_snapshot(
        index_stats, columns, latest_snapshot_prefilter(index_stats)
    )
    # Materialize the candidates because the comparison reads them several times.
    candidates = materialize(find_overlapping_indexes(index_definitions, "indexrelid"))
    redundant = superseded(candidates.distinct(), "indexrelid")
    return redundant.join(usage, ["instance_id", "indexrelid"], "left").selectExpr(
        "instance_id",
        "indexrelid",
        "schemaname",
        "relname",
        "indexrelname",
        "if(is_duplicate, 'duplicate', 'covered') AS kind",
        "kept AS kept_indexrelid",
        "index_bytes",
        "idx_scan",
    )
