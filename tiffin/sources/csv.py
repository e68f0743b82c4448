"""CSV connector: the exports come in as CSV and the reports go out as CSV.

Reading follows the export format: a header row, ``"`` as both quote and
escape, line breaks allowed inside quoted fields.  Columns are bound by the
header name (outer spaces stripped) of each file, never by position, so files
with reordered, missing or unknown columns can lie in one folder.

Large exports are read by Spark's own reader, once for each header layout that
occurs.  Many small files that keep arriving are read whole, a file a row, and
bound as they come (``bind_files``), so a stream needs no layout in advance.

Writing doubles quotes, keeps values untrimmed and writes timestamps with
microseconds, so a folder written here reads back with the declared schema.
The one loss is that CSV cannot tell empty text from NULL: both read as NULL.
"""

from __future__ import annotations

import codecs
import csv
import io
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamp layout used for writing and reading CSV; keeps microseconds and the offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
}


class DuplicateColumnError(ValueError):
    """Two header names are equal once outer white space is removed."""


def trimmed_names(header: Sequence[str]) -> list[str]:
    """The header's names without outer white space; fail if two are equal then."""
    seen: dict[str, str] = {}
    for original in header:
        name = original.strip()
        if name in seen:
            raise DuplicateColumnError(
                f"columns {seen[name]!r} and {original!r} are both {name!r} after trimming"
            )
        seen[name] = original
    return list(seen)


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip outer white space from every column name; fail if two names collide."""
    return df.toDF(*trimmed_names(df.columns))


HEADER_READERS = 16


def _layouts(spark: SparkSession, path: str | Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by the names in their first record; no more of a file is read. Empty files are left out."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def header(uri: str) -> tuple[str, tuple[str, ...]]:
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        stream, codec = file.getFileSystem(conf).open(file), codecs.getCodec(file)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        lines = jvm.java.io.BufferedReader(text)
        try:
            return file.toString(), tuple(next(csv.reader(f"{line}\n" for line in iter(lines.readLine, None)), ()))
        finally:
            lines.close()

    found: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        for file, names in pool.map(header, spark.read.text(path).inputFiles()):
            if names:
                found.setdefault((names[0].removeprefix("\ufeff"), *names[1:]), []).append(file)
    return found


def scan_csv(spark: SparkSession, path: str | Sequence[str], multi_line: bool = True) -> DataFrame:
    """Read every CSV file under ``path`` with all fields as text, under the names of its own header without outer white space.

    Files may order their columns differently; a column that a file lacks is
    NULL there.  ``multi_line`` keeps quoted line breaks inside one record; it
    makes each file a single split, so land large exports as many files (or as
    Parquet).
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower()).option("enforceSchema", "false")
    layouts = _layouts(spark, path)
    for header in layouts:
        trimmed_names(header)
    if len(layouts) < 2:
        return trim_headers(reader.csv(path))
    tables = [trim_headers(reader.csv(files)) for files in layouts.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def bind_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Trim header names, then select the schema's columns by name and cast them.

    Unknown columns are dropped; a column the schema needs but the file lacks
    is an error.
    """
    trimmed = trim_headers(df)
    missing = [f.name for f in schema.fields if f.name not in trimmed.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    return trimmed.select(
        *[
            F.col(f"`{f.name}`") if f.dataType == T.StringType() else F.col(f"`{f.name}`").cast(f.dataType)
            for f in schema.fields
        ]
    ).toDF(*[f.name for f in schema.fields])


def read_export(spark: SparkSession, path: str | Sequence[str], schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read a CSV export folder and bind the known columns by header name."""
    return bind_columns(scan_csv(spark, path, multi_line=multi_line), schema)


def parse_file(text: str, names: Sequence[str], required: Sequence[str] = ()) -> pa.Table:
    """The records of one CSV file as text columns ``names``; see ``parse_records``."""
    schema = pa.schema([(name, pa.string()) for name in names])
    return pa.Table.from_batches(parse_records(pa.py_buffer(text.encode()), names, required), schema)


def parse_records(data: pa.Buffer, names: Sequence[str], required: Sequence[str] = ()) -> Iterator[pa.RecordBatch]:
    """The records of one CSV file in UTF-8 as text columns ``names``, bound by the file's own header.

    Other columns are dropped; one that the file lacks is NULL, or an error if
    it is ``required``.  A record with more or fewer fields than the header is
    an error.  Empty text reads as NULL.  Records come about a megabyte at a
    time, and ``data`` is never copied as a whole.
    """
    if data.slice(0, min(3, data.size)).to_pybytes() == codecs.BOM_UTF8:
        data = data.slice(3)
    read: list[str] = []
    lines = io.TextIOWrapper(pa.BufferReader(data), "utf-8", newline="")
    header = trimmed_names(next(csv.reader(read.append(line) or line for line in lines), []))
    if not header:
        return
    missing = [name for name in required if name not in header]
    if missing:
        raise ValueError(f"a file lacks columns {missing}: its header is {header}")
    records = data.slice(len("".join(read).encode()))
    if not records.size:
        return
    yield from arrow_csv.open_csv(
        pa.BufferReader(records),
        arrow_csv.ReadOptions(column_names=header, use_threads=False),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(
            column_types={name: pa.string() for name in {*header, *names}}, include_columns=list(names),
            include_missing_columns=True, null_values=[""], strings_can_be_null=True,
        ),
    )


def bind_files(files: DataFrame, schema: T.StructType, required: Sequence[str] = ()) -> DataFrame:
    """The records of whole CSV files (one text column, a file a row) with the schema's columns; works on streams too.

    Each file is held by one task while it is read, so this is for files of
    megabytes.  See ``parse_records`` for missing and unknown columns.
    """
    names = schema.names

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                yield from parse_records(text.as_buffer(), names, required)

    text_columns = files.mapInArrow(records, T.StructType([T.StructField(name, T.StringType()) for name in names]))
    return text_columns.select(*[_typed(f).alias(f.name) for f in schema.fields])


def _typed(field: T.StructField) -> Column:
    if field.dataType == T.TimestampType():
        return F.to_timestamp(field.name, CSV_TIMESTAMP_FORMAT)
    return F.col(field.name).cast(field.dataType)


# A file with quoted line breaks is read by one task, so large folders need many files.
RECORDS_PER_FILE = 200_000


def write_csv_folder(df: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Overwrite ``path`` with ``df`` as CSV parts with a header (detail export), each of at most ``records_per_file`` records."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).option("maxRecordsPerFile", records_per_file).csv(path)


def write_report(report: DataFrame, path: str, order_by: Sequence[Column]) -> None:
    """Overwrite ``path`` with the report sorted by ``order_by`` in exactly one CSV file.

    A range-partitioned sort followed by ``coalesce(1)`` keeps the global order
    while one task writes the single file.
    """
    report.orderBy(*order_by).coalesce(1).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def _has_data_files(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and status.getLen() > 0:
            return True
    return False


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a saved report folder (all part files) with a declared schema.

    A missing folder, or one without any data file, gives an empty DataFrame
    with the schema instead of an error.
    """
    if not _has_data_files(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**READ_OPTIONS).option("enforceSchema", "true").csv(path)
