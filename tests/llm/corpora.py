"""Small test corpora generated from a synthetic vocabulary."""

from collections.abc import Iterable
from itertools import accumulate, product
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

VOCABULARY = [
    "".join(parts) for parts in product("bdgklmnprst", "aeiöu", "lmnrsßt", "aéiou")
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row rank count score fold toxic bucket class_id other size length part topic version host "
    "template redrawn new hits _group _slice stratum draw fraction"
).split()


def prose(rng: Random, num_words: int) -> list[str]:
    """Sample words from a Zipf distribution to approximate natural-language frequencies."""
    return rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words)


LONG_TEXT = " ".join(prose(Random(0), 300_000))

# Null, empty, whitespace-only and very long texts, a duplicate row, and a null ID.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \n\t"),
    (-4, LONG_TEXT),
    (-5, "😀" * 50_000),
    (-6, "a repeated row"),
    (-6, "a repeated row"),
    (None, "a row without an id"),
]


def create_df_with_conflicting_columns(
    spark: SparkSession, **columns: pa.Array
) -> DataFrame:
    """Create a three-partition DataFrame with the given columns plus `CONFLICTING_COLUMNS`."""
    num_rows = len(next(iter(columns.values())))
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS, pa.array(["extra"] * num_rows, pa.string())
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    """Create a documents DataFrame from (id, text) rows, with a null `source` column."""
    ids, texts = list(zip(*rows, strict=True)) or ((), ())
    return create_df_with_conflicting_columns(
        spark,
        doc_id=pa.array(ids, pa.int64()),
        text=pa.array(texts, pa.string()),
        source=pa.nulls(len(ids), pa.string()),
    )
