"""Hadoop file system helpers for shared storage, folder listing and atomic output commits."""

import posixpath
import re
import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_VERSION = re.compile(r"v(\d+)")
_GLOB_SYMBOL = re.compile(r"[*?\[\]{}\\]")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder. The path must exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its fully qualified URI."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def list_visible_entries(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names visible to Spark readers, or an empty list if the folder is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a new file. Spark readers skip it if its name starts with _."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text_file(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Read the first file in `folder` that matches a glob pattern, or return None if none does."""
    file_system, glob_path = resolve_hadoop_path(
        spark, _GLOB_SYMBOL.sub(r"\\\g<0>", folder) + f"/{pattern}"
    )
    matches = file_system.globStatus(glob_path)
    if not matches:
        return None
    with closing(file_system.open(matches[0].getPath())) as stream:
        return stream.readAllBytes().decode()


def require_shared_folder(spark: SparkSession) -> str | None:
    """The folder that every executor can reach, which the cluster names in spark.checkpoint.dir.

    Only a session on a single machine may leave it unset. Work that needs the folder for some data
    asks for it whatever the data, so that a small trial fails where the real run would.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return folder


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder, falling back to a temporary one in local mode."""
    if not require_shared_folder(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dbvitals-"))
    return require_shared_folder(spark).rstrip("/")


def temporary_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder in shared storage that is deleted when the application exits."""
    path = f"{shared_folder(spark)}/dbvitals-{purpose}-{uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir`, or a `temporary_folder` if the caller only needs the job's result rows."""
    return out_dir or temporary_folder(spark, "output")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging folder, and rename it to `path` if the block succeeds.

    The commit is atomic, provided the file system supports atomic renames.
    Existing data at `path` is never overwritten.
    """
    staging_dir = posixpath.join(posixpath.dirname(path), f"_draft-{uuid4().hex}")
    file_system, staging_path = resolve_hadoop_path(spark, staging_dir)
    _, target_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(staging_path)
    try:
        yield staging_dir
        if file_system.exists(target_path) or not file_system.rename(
            staging_path, target_path
        ):
            raise FileExistsError(
                f"could not publish {path}; is another job writing there?"
            )
    except BaseException:
        file_system.delete(staging_path, True)
        raise


class VersionedFolder:
    """A folder whose content is replaced by publishing a new version: v000001, v000002 and so on.

    Earlier versions are retained, so in-flight queries reading them are unaffected.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _numbers(self) -> list[int]:
        matches = map(_VERSION.fullmatch, list_visible_entries(self.spark, self.path))
        return sorted(int(match[1]) for match in matches if match)

    def _location(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

    def all(self) -> list[str]:
        """Return the paths of all existing versions, oldest first."""
        return [self._location(version) for version in self._numbers()]

    def current(self) -> str:
        """Return the path of the latest version, or of the first if none exists yet."""
        return self._location(max(self._numbers(), default=1))

    def next(self) -> str:
        """Return the path at which to publish the next version."""
        return self._location(max(self._numbers(), default=0) + 1)
