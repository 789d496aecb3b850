"""Text reports, written in parallel as a folder of part files ordered by file name."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbvitals.functions.text import message, to_single_line
from dbvitals.functions.times import format_run_timestamp
from dbvitals.sources.folders import (
    VersionedFolder,
    publishing,
    read_text_file,
    write_text_file,
)

_ORIGIN = "_origin"


def format_paragraph(*templates: str, **values: Column) -> Column:
    """Render one line per `message` template, replacing line breaks in values with spaces."""
    return F.concat_ws(
        "\n", *(to_single_line(message(template, **values)) for template in templates)
    )


class Report:
    """A run's report, such as <folder>/reports/diagnostic_20250701_000000.

    Writing it again publishes a new version under the same name, and leaves the earlier ones.
    """

    def __init__(self, spark: SparkSession, folder: str, kind: str, as_of: datetime):
        self.spark = spark
        self._versions = VersionedFolder(
            spark, f"{folder}/reports/{kind}_{format_run_timestamp(as_of)}"
        )

    @property
    def location(self) -> str:
        """The folder containing the latest version's files."""
        return self._versions.current()

    def is_from(self, origin: str) -> bool:
        """Return whether the latest version was written with this `origin`."""
        return read_text_file(self.spark, self.location, _ORIGIN) == origin

    def write(
        self,
        paragraphs_df: DataFrame,
        sort_keys: Sequence[str],
        origin: str = "",
        split_by: str | None = None,
    ) -> None:
        """Write the `text` column, which may be multiline, as UTF-8 sorted by `sort_keys`.

        A single shuffle both sorts the rows and deduplicates them on the sort keys.
        `origin` identifies the report's source data. If given, `split_by` partitions the output
        into one folder per value and must be the first sort key.
        """
        deduplicated_df = paragraphs_df.repartitionByRange(*sort_keys).dropDuplicates(
            list(sort_keys)
        )
        sorted_df = deduplicated_df.sortWithinPartitions(*sort_keys).select(
            "text", *[split_by] if split_by else []
        )
        with publishing(self.spark, self._versions.next()) as staging_dir:
            sorted_df.write.save(
                staging_dir, "text", mode="append", partitionBy=split_by
            )
            write_text_file(self.spark, f"{staging_dir}/{_ORIGIN}", origin)

    def read(self) -> DataFrame:
        """Read each `line` with its file `block` and a `serial` that is consecutive per block.

        Sorting by `block` and `serial` restores the original line order.
        """
        file_name = F.col("_metadata.file_name")
        part_number = F.substring_index(
            F.substring_index(file_name, "-", 2), "-", -1
        ).cast("int")
        block = F.struct(
            part_number.alias("part"), file_name, F.col("_metadata.file_block_start")
        )
        return self.spark.read.text(self.location, lineSep="\n").select(
            F.col("value").alias("line"),
            block.alias("block"),
            F.monotonically_increasing_id().alias("serial"),
        )
