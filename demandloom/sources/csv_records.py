"""Parse CSV records from rows that hold a ``file_id`` and the raw file bytes in ``content``.

Spark's CSV source and ``from_csv`` apply one encoding and one schema to all files, and do not number records.
Uploads vary in both and need record-level lineage, so they are parsed with string functions instead. The same
expressions handle files of any size, whether they come from a table, a folder or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    decode,
    explode,
    get,
    greatest,
    is_valid_utf8,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    substr,
    transform,
    when,
)

from demandloom.functions.evaluation import evaluate_once
from demandloom.runtime import has_few_files, spread

UTF_8 = "utf-8"
LATIN_1 = "latin-1"
RECORDS_PER_CHUNK = 1024

# Chunks of files above this size are repartitioned across all tasks. Smaller files skip the shuffle, unless
# the scan would leave most cores idle.
MAX_UNSPREAD_BYTES = 2**20

# A quote is special only at the start of a field; elsewhere, as in 1/2", it is a literal character.
_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\r\n])"{_INSIDE_QUOTES}"?|")++'
_FIELD = f',((?:"{_INSIDE_QUOTES}"?)?[^,]*+)'
_QUOTED_FIELD = f'(?s)"({_INSIDE_QUOTES})"?(.*)'


def read_chunks(files: DataFrame) -> DataFrame:
    """Parse ``content`` into chunks with ``encoding``, ``header`` and the ``records`` starting at ``first_record``.

    A long file produces multiple chunks, and a file with no records produces one. Empty lines are skipped.
    """
    if has_few_files(files):
        chunks = spread(_split_records(files), "file_id", "first_record")
    else:
        is_large = length("content") > MAX_UNSPREAD_BYTES
        large_file_chunks = spread(
            _split_records(files.filter(is_large)), "file_id", "first_record"
        )
        chunks = _split_records(files.filter(~is_large)).union(large_file_chunks)
    with_header = chunks.withColumn(
        "header", evaluate_once(coalesce(_fields(col("header")), array()))
    )
    return with_header.withColumn(
        "records", evaluate_once(transform("records", _fields))
    )


def explode_records(chunks: DataFrame) -> DataFrame:
    """Return one row per ``record``, with its zero-based ``record_no`` in the file, excluding the header."""
    records = chunks.select("*", posexplode("records").alias("record_no", "record"))
    return records.withColumn("record_no", col("first_record") + col("record_no")).drop(
        "records", "first_record"
    )


def header_position(name: str) -> Column:
    """Return the zero-based index of the first ``header`` field equal to ``name``, or -1 if there is none."""
    return array_position("header", name).cast("int") - 1


def _split_records(files: DataFrame) -> DataFrame:
    """Decode each file as UTF-8, falling back to Latin-1, and split it into chunks on record boundaries."""
    as_utf_8 = col("content").cast("string")
    without_bom = substr(
        as_utf_8, 1 + as_utf_8.startswith("\N{BYTE ORDER MARK}").cast("int")
    )
    text = when(col("encoding") == UTF_8, without_bom).otherwise(
        decode("content", "ISO-8859-1")
    )
    last_record = greatest(size("lines") - 2, lit(0)).cast("long")
    return (
        files.withColumn(
            "encoding", when(is_valid_utf8(as_utf_8), UTF_8).otherwise(LATIN_1)
        )
        .withColumn("lines", evaluate_once(regexp_extract_all(text, lit(_RECORD), 0)))
        .withColumn(
            "first_record",
            explode(sequence(lit(0), last_record, lit(RECORDS_PER_CHUNK))),
        )
        .withColumn("header", get("lines", 0))
        .withColumn(
            "records",
            F.slice("lines", col("first_record").cast("int") + 2, RECORDS_PER_CHUNK),
        )
        .drop("content", "lines")
    )


def _fields(record: Column) -> Column:
    def unquote_field(field: Column) -> Column:
        quoted, suffix = (
            regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
        )
        content = concat(replace(quoted, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), content).otherwise(field)

    fields = transform(
        regexp_extract_all(concat(lit(","), record), lit(_FIELD)), unquote_field
    )
    return when(record.contains('"'), fields).otherwise(split(record, ","))
