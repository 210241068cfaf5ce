"""Landing directory helpers. Files are ordered by the number or date in their name, then by path."""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
)

from yearwise.sources import files

_SCHEME_PATTERN = r"^[^/]*/+"
_EXTENSIONS_PATTERN = r"(\.[A-Za-z][A-Za-z0-9]*)+$"
# The entire name may be a negative number. A date with an optional time is parsed as one number.
_LAST_NUMBER_PATTERN = r"(^-[0-9]+|(?<![0-9])[0-9]{4}(?:[-_T][0-9]{2})+|[0-9]+)[^0-9]*$"
_DATE_SEPARATOR_PATTERN = r"(?<=.)[-_T]"


def file_name(path: Column | str) -> Column:
    """Extract the percent-decoded file name from a URI."""
    return url_decode(replace(substring_index(path, "/", -1), lit("+"), lit("%2B")))


def extract_file_number(path: Column | str) -> Column:
    """Extract the last number or date before a file name's extension, or 0 if there is none."""
    number = regexp_extract(
        regexp_replace(file_name(path), _EXTENSIONS_PATTERN, ""),
        _LAST_NUMBER_PATTERN,
        1,
    )
    return coalesce(
        regexp_replace(number, _DATE_SEPARATOR_PATTERN, "").try_cast("bigint"), lit(0)
    )


def _parse_file_number(path: str) -> int:
    match = re.search(
        _LAST_NUMBER_PATTERN,
        re.sub(_EXTENSIONS_PATTERN, "", unquote(path.rpartition("/")[2])),
    )
    number = int(re.sub(_DATE_SEPARATOR_PATTERN, "", match[1])) if match else 0
    return number if -(2**63) <= number < 2**63 else 0


@dataclass(frozen=True)
class FileListing:
    """A mapping of file paths to ``ids``, built from Spark's file index for a scan.

    Unlike the scanned rows, it includes empty files. Each id is the number from ``extract_file_number``,
    increased by the minimum needed to keep ids strictly increasing.
    """

    spark: SparkSession
    ids: dict[str, int]

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Build a listing from a DataFrame's input files."""
        ids, last_id = {}, -(2**63) - 1
        for number, path in sorted(
            (_parse_file_number(path), re.sub(_SCHEME_PATTERN, "", path))
            for path in df.inputFiles()
        ):
            ids[path] = last_id = max(number, last_id + 1)
        return cls(df.sparkSession, ids)

    def table(self) -> DataFrame:
        """Return a DataFrame with each file's ``path`` and ``file_id``."""
        columns = {
            "path": pa.array(self.ids, pa.string()),
            "file_id": pa.array(self.ids.values(), pa.int64()),
        }
        return self.spark.createDataFrame(pa.table(columns))

    def identify(self, df: DataFrame) -> DataFrame:
        """Add a ``file_id`` column based on each row's ``file_path``."""
        adjusted_ids = {
            path: file_id
            for path, file_id in self.ids.items()
            if file_id != _parse_file_number(path)
        }
        if not adjusted_ids:
            return df.withColumn("file_id", extract_file_number("file_path"))
        return (
            df.withColumn("path", regexp_replace("file_path", _SCHEME_PATTERN, ""))
            .join(FileListing(self.spark, adjusted_ids).table(), "path", "left")
            .withColumn(
                "file_id", coalesce("file_id", extract_file_number("file_path"))
            )
            .drop("path")
        )


def write_landing_files(
    df: DataFrame, number_column: str, text_column: str, directory: str, extension: str
) -> str:
    """Write each row's text to ``<directory>/<number>.<extension>`` from the executors.

    Null text produces an empty file. Task retries are idempotent: they write the same bytes to the same paths.
    Returns the directory.
    """
    files.make_folder(df.sparkSession, directory)
    uri = files.qualify_path(df.sparkSession, directory).replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_py())
                fs.move(temp_path, f"{root}/{name}")
        yield from ()

    files_df = df.select(
        concat(col(number_column).cast("string"), lit(f".{extension}")).alias("name"),
        coalesce(text_column, lit("")).cast("binary").alias("content"),
    )
    files_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
    return directory
