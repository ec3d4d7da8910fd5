"""File and folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Spark writes this file last, so a folder without it holds partial output from an interrupted job.
SUCCESS_MARKER = "_SUCCESS"

# Standard CSV. By default, Spark escapes quotes with a backslash and trims whitespace from names.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keeps each exported part file small enough to open, and to read back as a single binary value.
MAX_RECORDS_PER_PART = 100_000


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths in ``folder`` whose names match the glob ``pattern``."""
    fs, hadoop_path = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path)]


def copy_file(spark: SparkSession, source: str, target: str) -> str:
    """Copy a file and return the fully qualified target path."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_resolve(spark, source), *_resolve(spark, target), False, hadoop_conf
    )
    return qualify_path(spark, target)


def entries(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def has_success_marker(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def require_path(spark: SparkSession, path: str, what: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"No {what} found at {path}")


def require_decodable_names(spark: SparkSession, path: str) -> None:
    """Raise if a local folder has non-ASCII names and the JVM locale is not UTF-8; Spark would skip them silently."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.getUri().getScheme() == "file" and _file_name_encoding(spark) != "UTF-8":
        for entry in Path(hadoop_path.toUri().getPath()).rglob("*"):
            if not entry.name.isascii():
                raise ValueError(
                    f"Spark cannot see {entry}; start it with LC_ALL=C.UTF-8"
                )


def _file_name_encoding(spark: SparkSession) -> str:
    return spark._jvm.System.getProperty("sun.jnu.encoding")


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads from it."""
    _safe_overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_csv(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with UTF-8 CSV part files with headers. ``single_file`` coalesces to one partition."""
    writer = _safe_overwrite_writer(rows.coalesce(1) if single_file else rows, path)
    writer.options(
        **CSV_DIALECT, maxRecordsPerFile=0 if single_file else MAX_RECORDS_PER_PART
    ).csv(path)


def writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the success marker even if it is disabled in the cluster config."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def _safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite writer. Raise if ``path`` holds anything but Spark output, so a typo cannot delete it."""
    for name in entries(rows.sparkSession, path):
        if not name.startswith(("part-", SUCCESS_MARKER, "_temporary")):
            raise FileExistsError(
                f"{path} holds {name}, which is not part of an earlier output"
            )
    return writer_with_success_marker(rows).mode("overwrite")
