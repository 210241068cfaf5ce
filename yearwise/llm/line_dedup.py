"""Cross-document line deduplication, to remove boilerplate such as menus, footers and licences."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

from yearwise.llm.batches import Batches, blocks
from yearwise.llm.bloom import (
    BITS_PER_HASH,
    DuplicateBloomFilter,
    build_duplicate_filter,
)
from yearwise.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    with_row_key,
    prepare_for_skew_join,
)
from yearwise.llm.findings import join_findings
from yearwise.sources.scratch import materialize


def _extract_line_keys(
    batches: Batches, min_chars: int
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield each block with the ``row``, ``line`` number, ``key`` and ``hash`` of lines meeting ``min_chars``."""
    for block in blocks(batches, 4 << 20):
        lines = pc.split_pattern(pc.ascii_lower(block["data"]), "\n")
        keys = pc.ascii_trim_whitespace(lines.flatten())
        row_indices = pc.list_parent_indices(lines).to_numpy()
        line_numbers = (
            np.arange(len(keys)) - lines.offsets.to_numpy()[row_indices]
        ).astype(np.int32)
        line_batch = pa.record_batch(
            {"row": row_indices, "line": line_numbers, "key": keys.cast(pa.binary())}
        )
        line_batch = line_batch.filter(
            pc.greater_equal(pc.utf8_length(keys), min_chars)
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, line_batch["key"].to_pylist()), np.uint64
        )
        yield block, line_batch.append_column("hash", pa.array(hashes))


def _line_hashes(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return one array of line hashes per block, deduplicated within each document."""

    def hash_lines(batches: Batches) -> Batches:
        for _, lines in _extract_line_keys(batches, min_chars):
            distinct_lines = (
                pa.table(lines)
                .group_by(["row", "hash"], use_threads=False)
                .aggregate([])
            )
            hashes = distinct_lines["hash"].to_numpy().view(np.int64)
            yield pa.record_batch(
                {"hashes": pa.ListArray.from_arrays([0, len(hashes)], hashes)}
            )

    return texts.select("data").mapInArrow(hash_lines, "hashes array<long>")


def _candidate_lines(
    texts: DataFrame, bloom_filter: DuplicateBloomFilter, min_chars: int
) -> DataFrame:
    def filter_candidates(batches: Batches) -> Batches:
        might_be_duplicate = bloom_filter.open()
        for block, lines in _extract_line_keys(batches, min_chars):
            lines = lines.filter(pa.array(might_be_duplicate(lines["hash"].to_numpy())))
            row_keys = block.select(ROW_KEY).take(lines["row"])
            yield row_keys.append_column("line", lines["line"]).append_column(
                "key", lines["key"]
            )

    return texts.mapInArrow(
        filter_candidates, f"{ROW_KEY_SCHEMA}, line int, key binary"
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 10, bits_per_line: float = BITS_PER_HASH
) -> DataFrame:
    """Deduplicate lines across documents, keeping each only in the document with the smallest id.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace, ignoring
    ASCII case; those with fewer than ``min_chars`` code points after trimming are always kept. Two
    Bloom filters select candidate duplicates. Only the candidates are shuffled and compared exactly,
    so ``bits_per_line`` affects performance but not the result.

    Returns all rows and columns of ``docs`` with ``text`` rewritten, plus ``n_lines`` (the original
    count) and ``n_dropped``. A null or empty text counts as one line and is unchanged. A text whose
    lines are all dropped becomes empty. Rows with the same id are treated as one document, and null
    ids sort last.
    """
    docs = with_row_key(docs)
    texts = docs.select(*ROW_KEY, coalesce("text", lit("")).alias("data"))
    bloom_filter = build_duplicate_filter(
        materialize(_line_hashes(texts, min_chars)), bits_per_line
    )
    candidates = materialize(_candidate_lines(texts, bloom_filter, min_chars))
    duplicate_keys = (
        candidates.groupBy("key")
        .agg(F.min("_id").alias("first_id"), F.max("_id").alias("last_id"))
        .where("first_id < last_id")
    )
    dropped_lines = (
        candidates.join(prepare_for_skew_join(duplicate_keys), "key")
        .where("_id > first_id")
        .groupBy(*ROW_KEY)
        .agg(collect_set("line").alias("_dropped"))
    )
    lines = col("_lines")
    retained_lines = transform(
        array_except(sequence(lit(0), size(lines) - 1), "_dropped"), lambda i: lines[i]
    )
    is_unchanged = col("_dropped").isNull()
    output_columns = {
        "text": when(is_unchanged, col("text")).otherwise(
            array_join(retained_lines, "\n")
        ),
        "n_lines": size(lines).cast("long"),
        "n_dropped": when(is_unchanged, 0).otherwise(size("_dropped")).cast("long"),
    }
    return (
        join_findings(docs.drop("_dropped"), dropped_lines, ROW_KEY, "left")
        .withColumn("_lines", split(coalesce("text", lit("")), "\n"))
        .withColumns(output_columns)
        .drop(*ROW_KEY, "_dropped", "_lines")
    )
