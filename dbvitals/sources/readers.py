"""Read input tables from a folder, in batch or streaming mode, with their declared schemas.

An external table is read from <folder>/<name>.parquet, either a single file or a folder. If that
path is missing, readers fall back to the stored table in the folder, so that jobs can be chained.
"""

import hashlib
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dbvitals.session import run_concurrently
from dbvitals.sources.folders import exists, is_folder, resolve_hadoop_path
from dbvitals.sources.schemas import TABLES, TableSpec
from dbvitals.sources.stored import StoredTable

# Source types that the Parquet reader converts losslessly to each declared type.
_READABLE_AS = {
    "bigint": ("tinyint", "smallint", "int"),
    "int": ("tinyint", "smallint"),
    "double": ("float",),
    "timestamp": ("timestamp_ntz",),
}


class SourceError(ValueError):
    """Raised when an input table is missing or does not match its declared schema."""


def _resolve_and_validate_source(
    spark: SparkSession, folder: str, spec: TableSpec
) -> tuple[str, bool]:
    """Return a table's path and whether it is a stored table, whose files are in nested folders.

    Also validates the schema, because Spark would silently read a missing column as nulls.
    """
    external_path = f"{folder}/{spec.name}.parquet"
    is_stored = not exists(spark, external_path)
    path = StoredTable.of(spark, folder, spec).location if is_stored else external_path
    missing_error = SourceError(
        f"source {spec.name} is missing: no Parquet data at {external_path}"
    )
    if is_stored and not exists(spark, path):
        raise missing_error
    try:
        source_types = dict(
            spark.read.parquet(path, recursiveFileLookup=is_stored).dtypes
        )
    except AnalysisException as error:
        raise missing_error from error
    for column in spec.columns:
        source_type = source_types.get(column.name)
        if source_type is None:
            raise SourceError(f"source {spec.name} lacks the column {column.name}")
        if source_type != column.type and source_type not in _READABLE_AS.get(
            column.type, ()
        ):
            raise SourceError(
                f"{spec.name}.{column.name} is {source_type} instead of {column.type}"
            )
    return path, is_stored


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table, ignoring columns that are not in its declared schema."""
    spec = TABLES[name]
    path, is_stored = _resolve_and_validate_source(spark, folder, spec)
    if is_stored:
        return StoredTable.of(spark, folder, spec).read()
    return _select_declared_columns(spark.read.schema(spec.schema).parquet(path), spec)


def table_version(spark: SparkSession, folder: str, name: str) -> str:
    """Return a version string for change detection, without opening or listing individual files."""
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{name}.parquet")
    uri = file_system.makeQualified(hadoop_path).toString()
    if not file_system.exists(hadoop_path):
        return f"{uri}, {StoredTable.of(spark, folder, TABLES[name]).state}"
    summary = file_system.getContentSummary(hadoop_path)
    mtime = file_system.getFileStatus(hadoop_path).getModificationTime()
    return (
        f"{uri}, {summary.getFileCount()} file(s), {summary.getLength()} bytes, {mtime}"
    )


def fingerprint(df: DataFrame) -> str:
    """Hash the input file paths of `df`, their size, and the last file's modification time."""
    files = sorted(df.inputFiles())
    if not files:
        return f"memory-{df.semanticHash()}"
    file_system, last_path = resolve_hadoop_path(df.sparkSession, unquote(files[-1]))
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    hash_inputs = [
        *files,
        str(size_bytes),
        str(file_system.getFileStatus(last_path).getModificationTime()),
    ]
    return hashlib.sha256("\n".join(hash_inputs).encode()).hexdigest()[:16]


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Read several input tables, keyed by name. Transforms use the same names for parameters."""
    tables = run_concurrently(
        spark, lambda name: read_table(spark, folder, name), names
    )
    return dict(zip(names, tables, strict=True))


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream that ingests files as they arrive."""
    spec = TABLES[name]
    path, is_stored = _resolve_and_validate_source(spark, folder, spec)
    reader = spark.readStream.schema(spec.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Include late-arriving exports: by default, files a week older than the newest are skipped.
    reader = reader.option("maxFileAge", "36500d")
    if not is_folder(spark, path):
        # The file source rejects a single-file path, but accepts a glob matching only that file.
        path = f"{folder}/{{{name}.parquet}}"
    return _select_declared_columns(
        reader.parquet(path, recursiveFileLookup=is_stored), spec
    )


def _select_declared_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns in order, as Spark appends partition columns, declared or not."""
    return df if df.columns == spec.column_names else df.select(spec.column_names)
