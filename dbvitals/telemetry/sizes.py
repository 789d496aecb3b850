"""Disk usage of tables and indexes, aggregated from the file inventory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.numbers import size_label


def relation_sizes(relation_files: DataFrame) -> DataFrame:
    """Sum file sizes per index, and per table (null `indexrelname`) including its indexes."""
    rollup_key = F.explode(F.array_distinct(F.array(F.lit(None), "indexrelname")))
    files = relation_files.distinct().withColumn("indexrelname", rollup_key)
    sizes = files.groupBy("instance_id", "schemaname", "relname", "indexrelname").agg(
        F.count("*").alias("file_count"), F.sum("file_size").alias("size_bytes")
    )
    return sizes.withColumn("size", size_label(F.col("size_bytes")))
