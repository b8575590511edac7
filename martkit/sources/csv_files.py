"""Header CSV files: the form in which source systems deliver raw tables.

Values are written and read without trimming, quotes inside values are escaped by doubling,
and every column is read back as text by its header name.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HEADER_THREADS = 16
# Values may hold line breaks, so that a file is read by a single task; larger tables get more files.
FILE_ROWS = 500_000

# Writer and reader options that keep text byte-for-byte: RFC 4180 quoting, no trimming.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as header CSV files, replacing the destination. Every column is written as
    text; timestamps in ISO form with microseconds."""
    text = df.select(
        *[
            (
                F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss.SSSSSS")
                if f.dataType.typeName() in ("timestamp", "timestamp_ntz")
                else F.col(f.name).cast("string")
            ).alias(f.name)
            for f in df.schema.fields
        ]
    )
    text.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", FILE_ROWS).csv(path)


def _first_line(spark: SparkSession, file: str) -> str:
    """The first line of a text file, compressed or not, in any store that Spark reads."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    stream = path.getFileSystem(conf).open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        return jvm.java.io.BufferedReader(text).readLine() or ""
    finally:
        stream.close()


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files of a folder in groups that share a header line. Only the start of each file is
    read, by a few threads at a time."""
    files = sorted(spark.read.text(path).inputFiles())
    with ThreadPoolExecutor(HEADER_THREADS) as pool:
        headers = list(pool.map(lambda file: _first_line(spark, file), files))
    groups: dict[str, list[str]] = {}
    for header, file in zip(headers, files):
        # An empty file has neither a header nor rows.
        if header:
            groups.setdefault(header, []).append(unquote(file))
    return [groups[header] for header in sorted(groups)]


def read_csv_text(
    spark: SparkSession, path: str, columns: list[str] | None = None, multi_line: bool = True
) -> DataFrame:
    """Read header CSV with every column as text. Columns are bound by header name file by file,
    never by position; an empty field reads as NULL, as does a column that a file lacks.
    Without ``multi_line``, values hold no line breaks, and large files are read by many tasks."""
    reader = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").option("multiLine", multi_line)
    groups = _files_by_header(spark, path)
    parts = [reader.csv(files) for files in groups] if len(groups) > 1 else [reader.csv(path)]
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return df.select(*(columns or df.columns))


def infer_csv_schema(spark: SparkSession, path: str) -> list[tuple[int, str, str]]:
    """The column types Spark infers from a CSV file, as (position, column, type name).
    A diagnostic only: the transform reads every column as text."""
    df = spark.read.options(**CSV_OPTIONS).options(inferSchema="true", multiLine="true").csv(path)
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
