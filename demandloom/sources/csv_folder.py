"""Read CSV files from a file system with the uploads table schema: ``file_id, file_name, received_at, content``.

Each file is loaded as a single binary value. Spark limits these to 2 GB and raises an error for larger files.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    regexp_replace,
    replace,
    try_element_at,
    url_decode,
    xxhash64,
)

from demandloom.runtime import new_work_folder
from demandloom.sources import folders
from demandloom.sources.tables import batch_bytes

log = logging.getLogger(__name__)

_CSV_GLOB = "*.[cC][sS][vV]"
_CSV_READ_OPTIONS = {"pathGlobFilter": _CSV_GLOB, "recursiveFileLookup": "true"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LOCAL_SCHEME_PATTERN = r"\Afile:/+"
_MAX_REPORTED_NAMES = 5


def read_files(
    spark: SparkSession, paths: str | Sequence[str], description: str = "CSV files"
) -> DataFrame:
    """Read each file in ``paths`` regardless of its name, and the ``.csv`` files under each folder in ``paths``.

    Other files in a folder are logged as skipped. A missing path, or a folder with no ``.csv`` files, raises
    ``FileNotFoundError``. ``description`` identifies the files in error messages.
    """
    paths = [paths] if isinstance(paths, str) else paths
    if not paths:
        raise FileNotFoundError(f"No {description} was named")
    for path in paths:
        folders.require_path(spark, path, description)
        folders.require_decodable_names(spark, path)
    paths = sorted({folders.qualify_path(spark, path) for path in paths})
    file_paths = {path for path in paths if not folders.is_folder(spark, path)}
    copies = _copy_hidden_files(spark, sorted(file_paths))
    scans = [
        _scan_folder(spark, path, description)
        for path in paths
        if path not in file_paths
    ]
    scans += (
        [_scan(spark, [copies.get(path, path) for path in file_paths])]
        if file_paths
        else []
    )

    uris = [uri for scan in scans for uri in scan.inputFiles()]
    if len(set(uris)) < len(uris):
        raise ValueError(
            f"The paths of the {description} overlap, so that a file would count twice"
        )
    original_paths = {
        _strip_local_scheme(copy): _strip_local_scheme(path)
        for path, copy in copies.items()
    }
    files = reduce(
        DataFrame.union,
        (
            scan.select(*_file_metadata_columns(original_paths), "content")
            for scan in scans
        ),
    )

    # Spark lists zero-byte files but never scans them. Add them back so that they are reported too.
    listed_files = spark.createDataFrame(pa.table({"uri": uris})).select(
        _file_identity_columns(col("uri"), original_paths)
    )
    empty_files = listed_files.join(files, "file_id", "left_anti").withColumn(
        "content", lit(b"")
    )
    return files.unionByName(empty_files, allowMissingColumns=True)


def stream_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream the folder's ``.csv`` files, ingesting each once. Move files in only after they are fully written."""
    folders.require_decodable_names(spark, path)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**_CSV_READ_OPTIONS)
    )
    return (
        reader.option("maxBytesPerTrigger", batch_bytes(spark))
        .load(path)
        .select(*_file_metadata_columns({}), "content")
    )


def _scan(spark: SparkSession, paths: Sequence[str], **options: str) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        **{"recursiveFileLookup": "true"} | options
    )
    return reader.load([folders.escape_glob(path) for path in paths])


def _scan_folder(spark: SparkSession, path: str, description: str) -> DataFrame:
    visible = [unquote(uri) for uri in _scan(spark, [path]).inputFiles()]
    non_csv = [name for name in visible if not name.lower().endswith(".csv")]
    parents = {_strip_local_scheme(path): path} | {
        _strip_local_scheme(parent): parent
        for parent in {uri.rpartition("/")[0] for uri in visible}
    }
    hidden = [
        name
        for parent in parents.values()
        for name in folders.glob_paths(spark, parent, f"[_.]{_CSV_GLOB}")
    ]
    if skipped := sorted(map(_strip_local_scheme, non_csv + hidden)):
        examples = ", ".join(skipped[:_MAX_REPORTED_NAMES])
        log.warning(
            "Skipped %d files that are hidden or do not end in .csv, such as %s",
            len(skipped),
            examples,
        )
    if len(non_csv) == len(visible):
        raise FileNotFoundError(
            f"No {description} found at {_strip_local_scheme(path)}: the folder has no .csv file"
        )
    return _scan(spark, [path], **_CSV_READ_OPTIONS)


def _copy_hidden_files(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Copy hidden files to the shared folder, since Spark ignores names that start with ``_`` or ``.``."""
    hidden = (
        path
        for path in paths
        if path.rpartition("/")[2].startswith(("_", ".")) or path.endswith("._COPYING_")
    )
    return {
        path: folders.copy_file(spark, path, new_work_folder(spark, "named-file"))
        for path in hidden
    }


def _strip_local_scheme(path: str) -> str:
    return re.sub(_LOCAL_SCHEME_PATTERN, "/", path)


def _file_metadata_columns(original_paths: Mapping[str, str]) -> list[Column]:
    received_at = col("_metadata.file_modification_time").cast("timestamp_ntz")
    return [
        *_file_identity_columns(col("_metadata.file_path"), original_paths),
        received_at.alias("received_at"),
    ]


def _file_identity_columns(
    uri: Column, original_paths: Mapping[str, str]
) -> list[Column]:
    name = url_decode(
        replace(regexp_replace(uri, _LOCAL_SCHEME_PATTERN, "/"), lit("+"), lit("%2B"))
    )
    if original_paths:
        name = coalesce(
            try_element_at(create_map(*map(lit, chain(*original_paths.items()))), name),
            name,
        )
    return [xxhash64(name).alias("file_id"), name.alias("file_name")]
