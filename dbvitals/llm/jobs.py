"""Jobs that run each corpus operator on a directory of tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbvitals.llm import (
    decontamination,
    extraction,
    language_model,
    licenses,
    neighbours,
    packing,
    sharding,
    surrogates,
    toxicity,
)
from dbvitals.llm.near_duplicates import near_duplicate_classes

SURROGATE_KEY_SETTING = "spark.dbvitals.surrogates.secret"
TRIAL_KEY = "for trials only"
TOXICITY_THRESHOLD = 0.3
SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
TOKENIZER = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate that is true for documents whose `doc_id` hashes to `fold`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses and the offsets of their notices."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity, with 20% `held_out` from training."""
    scores = language_model.score_documents(
        read(spark, data_dir, "documents"), ~in_fold(1, 5)
    )
    return scores.withColumn("learnt", ~F.col("learnt")).withColumnRenamed(
        "learnt", "held_out"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per contaminated (document, benchmark item) pair, with the leaked passage."""
    docs, benchmark = (
        read(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its minimum ID."""
    return near_duplicate_classes(read(spark, data_dir, "documents"))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret, or a public default that offers no privacy."""
    return spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_KEY)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values and report their offsets."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = surrogates.replace_entities(docs, get_surrogate_key(spark))
    return pseudonymized.withColumn("n_entities", F.size("entities"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = extraction.extract_main_text(pages).drop("html")
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and find toxic passages, with 25% `held_out` from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = toxicity.fit_toxicity(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", toxicity.predict_toxicity(F.col("text"), model).alias("verdict")
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "verdict.score",
        (F.col("verdict.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "verdict.passages",
    )


def mixture_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 24, seed: int = 0
) -> DataFrame:
    """Build a manifest that assigns documents to shards with equal row counts and source mixtures.

    `size` is the text length in bytes plus an 8-byte length prefix. The sharding strategy (`law`)
    is `rows`, so adding a shard redistributes all rows and `grown_shard` is null.
    """
    text_bytes = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    records = read(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.interleave_shards(records, shards, seed=seed).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose ID is divisible by 100.

    The `score` column holds the distance.
    """
    vectors = read(spark, data_dir, "embeddings")
    nearest = neighbours.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), k
    )
    return nearest.withColumnRenamed("distance", "score")


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token ID checksum.

    The tokenizer is loaded from `tokenizer_dir`, or else the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksums, SEQUENCE_LENGTH)


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build a manifest that packs all documents into as few 1024-token sequences as it can."""
    return packing_manifest(read(spark, data_dir, "documents"), tokenizer_dir)
