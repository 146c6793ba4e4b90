"""Read and write source files as DataFrames with ``file_name`` and ``line_text`` columns.

A source file is either a single file ``<folder>/<name>`` or, if it is too large for one writer, a set of part files in
``<folder>/file_name=<name>/``. Lines are split on LF only; carriage returns are preserved for the parser to validate.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.sets import union_all
from tallyhouse.session import create_local_dataframe
from tallyhouse.storage.filesystem import Folder
from tallyhouse.storage.layout import repartition_by_key_range

_PARTS_PREFIX = "file_name="
_PLAIN_COLUMNS = ["_metadata.file_name AS file_name", "value AS line_text"]


def list_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each source file name in a folder to its directory entry. Hidden files are skipped, as in Spark.

    Raises ``FileNotFoundError`` if the folder is missing, so that a mistyped path is not treated as empty input.
    """
    source_folder = Folder(spark, folder)
    if not source_folder.exists():
        raise FileNotFoundError(f"source folder {folder} does not exist")
    return {
        (
            unquote(entry.removeprefix(_PARTS_PREFIX))
            if entry.startswith(_PARTS_PREFIX)
            else entry
        ): entry
        for entry in source_folder.children()
        if not entry.startswith((".", "_"))
    }


def read_lines(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> DataFrame:
    """Read the given files in one splittable scan. Other files are not opened, and missing files are ignored."""
    entries = list_files(spark, folder)
    existing_names = [name for name in file_names if name in entries]
    single_file_paths = [
        f"{folder}/{name}" for name in existing_names if entries[name] == name
    ]
    multipart_paths = [
        f"{folder}/{entries[name]}" for name in existing_names if entries[name] != name
    ]
    scans = []
    if single_file_paths:
        scans.append(
            spark.read.text(single_file_paths, lineSep="\n").selectExpr(*_PLAIN_COLUMNS)
        )
    if multipart_paths:
        reader = spark.read.schema("value string, file_name string").option(
            "basePath", folder
        )
        scans.append(
            reader.text(multipart_paths, lineSep="\n").selectExpr(
                "file_name", "value AS line_text"
            )
        )
    return (
        union_all(scans)
        if scans
        else create_local_dataframe(spark, [], "file_name string, line_text string")
    )


def stream_lines(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream lines from the single and multipart source files in a folder. Other subfolders are filtered out."""
    options = (
        {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    )
    lines_df = spark.readStream.options(**options).text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    depth = len(list(filter(None, Folder(spark, folder).uri.split("/"))))
    segments = F.array_remove(F.split("_metadata.file_path", "/"), "")
    entry = F.get(segments, depth)
    is_part = (F.size(segments) == depth + 2) & entry.startswith(_PARTS_PREFIX)
    name = F.when(F.size(segments) == depth + 1, entry).when(
        is_part, F.substr(entry, F.lit(len(_PARTS_PREFIX) + 1))
    )
    return lines_df.select(
        name.alias("file_name"), F.col("value").alias("line_text")
    ).filter("file_name IS NOT NULL")


def filter_by_file_names(lines_df: DataFrame, file_names: Sequence[str]) -> DataFrame:
    """Filter lines to the given files. The predicate is pushed down to the scan."""
    return lines_df.filter(F.col("file_name").isin(list(file_names)))


def write_lines(lines_df: DataFrame, folder: str, line_order: Sequence[str]) -> None:
    """Write lines to a new source folder, partitioned by file name. Large files are written in parallel as parts."""
    sort_columns = ["file_name", *line_order]
    sorted_df = repartition_by_key_range(
        lines_df, sort_columns, sliced=True
    ).sortWithinPartitions(*sort_columns)
    sorted_df.select("file_name", "line_text").write.partitionBy("file_name").text(
        folder, lineSep="\n"
    )
