"""Plain-text formats: lines, key-value records, dictionaries and whole-file documents."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.sources.files import HadoopDirectory

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_ROW_NUMBER_BITS = 33
_DICTIONARY_LINE_PATTERN = r"(?s)\A *([+-]?[0-9]+)[ \t](.*)\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into a ``line`` column, one row per line."""
    return spark.read.text(path).toDF("line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line_id, line)`` rows with unique, non-consecutive IDs in input split order."""
    return read_lines(spark, path).select(
        F.monotonically_increasing_id().alias("line_id"), "line"
    )


def write_lines(df: DataFrame, path: str, *fields: Column | str) -> None:
    """Write each row as a line of tab-separated ``fields`` to a new directory.

    Null fields are omitted along with their delimiter.
    """
    lines = df.select(
        F.concat_ws("\t", *fields).alias("line"),
        (F.monotonically_increasing_id() % 2**_ROW_NUMBER_BITS == 0).alias(
            "opens_file"
        ),
    )
    # Readers strip a file's leading byte order mark (BOM), so double it when it is part of the data.
    needs_bom = F.col("opens_file") & F.col("line").startswith(_BYTE_ORDER_MARK)
    text = F.when(needs_bom, F.concat(F.lit(_BYTE_ORDER_MARK), "line")).otherwise(
        F.col("line")
    )
    lines.select(text).write.option("maxRecordsPerFile", 0).text(path)


def parse_key_values(lines: DataFrame) -> DataFrame:
    """Split each line on the first tab into ``(record_key, record_value)``.

    Lines without a tab get an empty value.
    """
    parts = F.split("line", "\t", 2)
    return lines.filter(F.col("line").isNotNull()).select(
        parts[0].alias("record_key"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("record_value"),
    )


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """Read files of ``key<TAB>value`` lines."""
    return parse_key_values(read_lines(spark, path))


def write_key_values(records: DataFrame, path: str) -> None:
    """Write ``key<TAB>value`` lines, or only the key if the value is empty."""
    write_lines(records, path, "record_key", F.nullif("record_value", F.lit("")))


def parse_dictionary(lines: DataFrame) -> DataFrame:
    r"""Parse lines into ``(id, text)`` rows, with a single tab or space as the delimiter.

    The escape sequences ``\n``, ``\r`` and ``\\`` in the text are decoded to line breaks and
    backslashes. Malformed lines are skipped.
    """

    def unescape_line_breaks(part: Column) -> Column:
        return F.replace(
            F.replace(part, F.lit(r"\n"), F.lit("\n")), F.lit(r"\r"), F.lit("\r")
        )

    parts = F.split(F.regexp_extract("line", _DICTIONARY_LINE_PATTERN, 2), r"\\\\")
    entries = lines.select(
        F.regexp_extract("line", _DICTIONARY_LINE_PATTERN, 1)
        .try_cast("bigint")
        .alias("id"),
        F.array_join(F.transform(parts, unescape_line_breaks), "\\").alias("text"),
    )
    return entries.filter(F.col("id").isNotNull())


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a vocabulary or a list of titles as ``(id, text)``."""
    return parse_dictionary(read_lines(spark, path))


def write_dictionary(
    entries: DataFrame, path: str, id_column: str, text_column: str
) -> None:
    """Write entries with non-null text in the format expected by :func:`read_dictionary`."""
    text = F.col(text_column)
    for character, escape in ("\\", r"\\"), ("\n", r"\n"), ("\r", r"\r"):
        text = F.replace(text, F.lit(character), F.lit(escape))
    write_lines(entries.filter(F.col(text_column).isNotNull()), path, id_column, text)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each UTF-8 file as a ``(file_name, text, n_bytes)`` row with its exact content."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.substring_index("path", "/", -1).alias("file_name"),
            F.col("content").cast("string").alias("text"),
            F.col("length").alias("n_bytes"),
        )
    )


def write_documents(documents: DataFrame, path: str) -> None:
    """Write each ``(file_name, text)`` row as a separate file in a new directory.

    Tasks write to a hidden temporary file and rename it, so retries leave no partial documents.
    The directory must be on a shared file system that PyArrow supports.
    """
    output_dir = HadoopDirectory(documents.sparkSession, path)
    output_dir.create()
    uri = output_dir.uri

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/.pending-{uuid.uuid4().hex}"
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if "/" in name:
                    raise ValueError(
                        f"A document's file name cannot hold a slash: {name!r}"
                    )
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{root}/{name}")
            yield batch.select(["file_name"])

    contents = documents.select(
        "file_name", F.col("text").cast("binary").alias("content")
    )
    written_files = contents.mapInArrow(write_batches, "file_name string")
    written_files.write.format("noop").mode("append").save()
