"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
other input tables. All stages but the last preserve the input columns. Null and empty texts get no
special handling. Rows with a null ID cannot be checked, so the filters drop them. Duplicate rows
are kept or dropped together until the second stage deduplicates them. Empty input produces no
sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbvitals.llm import jobs
from dbvitals.llm.decontamination import find_leaks
from dbvitals.llm.frames import run_with_cleanup, deduplicate_by_id, exclude_ids
from dbvitals.llm.near_duplicates import near_duplicate_classes
from dbvitals.llm.surrogates import replace_entities
from dbvitals.llm.toxicity import fit_toxicity, predict_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop documents it classifies as toxic."""
    model = fit_toxicity(docs, jobs.read(spark, sf_dir, "labels"))
    score = predict_toxicity(F.col("text"), model)["score"]
    return docs.filter(F.col("doc_id").isNotNull() & (score < jobs.TOXICITY_THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest ID in each near-duplicate cluster."""
    duplicates_df = near_duplicate_classes(docs).filter("doc_id != class_id")
    return deduplicate_by_id(exclude_ids(docs, duplicates_df))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain leaked benchmark items."""
    return exclude_ids(docs, find_leaks(docs, jobs.read(spark, sf_dir, "benchmark")))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute `n_chars` if present. No rows are dropped."""
    pseudonymized_df = replace_entities(
        docs, jobs.get_surrogate_key(spark), spans_as=None
    )
    if "n_chars" not in docs.columns:
        return pseudonymized_df
    return pseudonymized_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packing manifest, which maps each document chunk to its position in a sequence."""
    return jobs.packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written to the shared directory as Parquet and read by the next stage.
    It is cleaned up once the next stage has written its own output.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return jobs.read(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return run_with_cleanup(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
