"""Read and parse panel CSV files.

Spark's CSV reader binds columns by position and does not expose line numbers, but column order varies
between files and deduplication needs the first line per key. Files are therefore read as splittable
text, and each line is parsed using its own file's header.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    count_if,
    expr,
    first,
    isnull,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    transform,
    when,
)
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from yearwise.functions.numbers import parse_integer, parse_number, truncate_to_long
from yearwise.functions.text import BYTE_ORDER_MARK, trimmed
from yearwise.operators.cleaning import first_missing_reason
from yearwise.schema import (
    CSV_HEADERS,
    IDENTITY_HEADERS,
    MEASURES,
    REQUIRED_COLUMNS,
    WIDE_PANEL,
)
from yearwise.sources.landing import FileListing, file_name
from yearwise.sources.scratch import materialize

TEXT_OPTIONS = {"lineSep": "\n"}
LINE_ORDER = ("file_id", "line_no")
NULL_VALUES = ("", "NA")

_LINE_POSITION_FIELDS = [
    StructField("file_id", LongType()),
    StructField("line_no", IntegerType()),
]
ACCEPTED_SCHEMA = StructType(
    _LINE_POSITION_FIELDS + [WIDE_PANEL[name] for name in CSV_HEADERS]
)
REJECTED_SCHEMA = StructType(
    _LINE_POSITION_FIELDS
    + [StructField(name, StringType()) for name in ("file_name", "line", "reason")]
)

# Match a comma followed by a cell. The cell may be double-quoted, with inner quotes escaped by doubling.
_CELL_PATTERN = r',([ \t]*+"(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
_QUOTED_CELL_PATTERN = r'(?Us)\A\s*+"(.*)"\s*+\z'


def _unquote_cell(cell: Column) -> Column:
    unquoted = replace(
        regexp_extract(cell, _QUOTED_CELL_PATTERN, 1), lit('""'), lit('"')
    )
    return when(
        cell.contains('"') & cell.rlike(_QUOTED_CELL_PATTERN), unquoted
    ).otherwise(cell)


def _split_csv_line(line: Column) -> Column:
    unquoted_cells = transform(
        regexp_extract_all(concat(lit(","), line), lit(_CELL_PATTERN)), _unquote_cell
    )
    return when(line.contains('"'), unquoted_cells).otherwise(split(line, ","))


def _parse_string_cell(cell: Column) -> Column:
    return when(~trimmed(cell).isin(*NULL_VALUES), trimmed(cell))


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select each line of a batch or streaming text scan with its source file path and block offset."""
    return text_df.select("value", "_metadata.file_path", "_metadata.file_block_start")


def _number_lines(lines: DataFrame, listing: FileListing) -> DataFrame:
    """Add ``file_id``, ``line_no`` and ``places``, the position of each known column in the file's header."""
    block_keys = ["file_path", "file_block_start"]
    # Ids are consecutive within a block. Materialize the scan, since a rescan might split files differently.
    sequence_id = monotonically_increasing_id().alias("ticket")
    lines = materialize(
        lines.select(*block_keys, rtrim("value", lit("\r")).alias("line"), sequence_id)
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    header = ltrim(first("first_line").over(file_window), lit(BYTE_ORDER_MARK))
    blocks = (
        lines.groupBy(*block_keys)
        .agg(
            count("*").alias("lines"),
            F.max("ticket").alias("last_ticket"),
            min_by("line", "ticket").alias("first_line"),
        )
        .select(
            *block_keys,
            (F.sum("lines").over(file_window) - col("last_ticket")).alias("shift"),
            transform(_split_csv_line(header), trimmed).alias("headers"),
        )
    )
    column_positions = array(
        *[array_position("headers", name) for name in CSV_HEADERS.values()]
    )
    blocks = listing.identify(blocks).select(
        *block_keys,
        "shift",
        "file_id",
        file_name("file_path").alias("file_name"),
        column_positions.cast("array<int>").alias("places"),
    )
    line_no = (col("ticket") + col("shift")).cast("int").alias("line_no")
    return lines.join(materialize(blocks), block_keys).select(
        "file_id", "file_name", line_no, "line", "places"
    )


def parse_lines(lines: DataFrame, listing: FileListing | None = None) -> DataFrame:
    """Parse non-empty data lines into typed columns, setting ``reason`` if a required value is missing or invalid.

    Without a ``listing``, as in streaming, files with the same number share a ``file_id``.
    """
    ordered_cells_sql = ", ".join(
        f"get(cells, places[{i}] - 1)" for i in range(len(CSV_HEADERS))
    )
    identity_cells = {name: col("texts")[i] for i, name in enumerate(IDENTITY_HEADERS)}
    measure_values = transform(
        F.slice("texts", len(IDENTITY_HEADERS) + 1, len(MEASURES)), parse_number
    )
    return (
        _number_lines(lines, listing or FileListing(lines.sparkSession, {}))
        .where("line_no > 1 AND line != ''")
        .withColumn("cells", _split_csv_line(col("line")))
        .withColumn("texts", expr(f"array({ordered_cells_sql})"))
        .withColumn("numbers", measure_values)
        .select(
            *LINE_ORDER,
            "file_name",
            "line",
            parse_integer(identity_cells["country_id"], "bigint").alias("country_id"),
            *[
                _parse_string_cell(identity_cells[name]).alias(name)
                for name in ("country_name", "currency")
            ],
            parse_integer(identity_cells["year"]).alias("year"),
            *[expr(f"numbers[{i}] AS {name}") for i, name in enumerate(MEASURES)],
        )
        .withColumns(
            {
                "population": truncate_to_long(col("population")),
                "reason": first_missing_reason(REQUIRED_COLUMNS),
            }
        )
        .withColumn("line", when(col("reason").isNotNull(), col("line")))
    )


def read_csv_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of CSV files and parse them with ``parse_lines``."""
    text_df = spark.read.text(directory, **TEXT_OPTIONS)
    return parse_lines(with_file_metadata(text_df), FileListing.of(text_df))


def accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return valid lines with their file id, line number and the 26 typed panel columns."""
    return parsed_df.where("reason IS NULL").selectExpr(*ACCEPTED_SCHEMA.names)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines with their raw text and rejection reason."""
    return parsed_df.where("reason IS NOT NULL").select(*REJECTED_SCHEMA.names)


def line_counts(parsed_df: DataFrame, *group_columns: str) -> DataFrame:
    """Count the data lines read, accepted and rejected, with a breakdown by rejection reason."""
    reasons = [f"missing_{name}" for name in REQUIRED_COLUMNS]
    return parsed_df.groupBy(*group_columns).agg(
        count("*").alias("lines_read"),
        count_if(isnull("reason")).alias("lines_accepted"),
        count("reason").alias("lines_rejected"),
        *[count_if(col("reason") == reason).alias(reason) for reason in reasons],
    )


def count_lines_per_file(spark: SparkSession, directory: str) -> DataFrame:
    """Return ``line_counts`` for each file in a directory, with zeros for files without data lines."""
    file_ids = FileListing.of(spark.read.text(directory)).table().select("file_id")
    return file_ids.join(
        line_counts(read_csv_files(spark, directory), "file_id"), "file_id", "left"
    ).fillna(0)


def read_release(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid lines of a CSV file or directory as a wide panel, with ``row_id`` in file and line order."""
    row_id = col("file_id").cast("decimal(19)") * 2**31 + col("line_no")
    lines = accepted_lines(materialize(read_csv_files(spark, path)))
    return lines.select(row_id.alias("row_id"), *CSV_HEADERS)
