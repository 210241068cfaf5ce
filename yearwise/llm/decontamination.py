"""Detect benchmark passages in documents with a prefix-filtered set join, using only built-in functions.

Each window of a benchmark item is a set of positional word shingles. A document span missing at
most ``k`` of them must contain one of any ``k + 1``, so each window is joined only on its *prefix*:
the ``k + 1`` shingles that are rarest in the corpus. Each match determines a candidate span.
Candidates within the document bounds are then verified word by word.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from yearwise.llm.corpus import ROW_KEY, with_row_key, prepare_for_skew_join
from yearwise.llm.findings import join_findings
from yearwise.sources.scratch import materialize

# Every non-alphanumeric ASCII character is a word separator.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
# Benchmarks with more shingles than this use a shuffle join instead of a broadcast join.
MAX_BROADCAST_SHINGLES = 4_000_000


def _tokenize() -> Column:
    lowered = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    # Using a generator stops the optimizer from re-tokenizing the text wherever the words are referenced.
    return explode(array(regexp_extract_all(lowered, lit(WORD_PATTERN), 0))).alias(
        "words"
    )


def _explode_start_positions(words_col: str, length: Column | int) -> Column:
    """Generate one row for each zero-based position where a span of ``length`` words can start."""
    last_start = size(words_col) - length
    return explode(when(last_start >= 0, sequence(lit(0), last_start)))


def _shingle_hash(words_col: str, start_col: str, width: int) -> Column:
    """Hash ``width`` words from ``start_col``, or the remaining words if there are fewer."""
    return xxhash64(*[get(words_col, col(start_col) + n) for n in range(width)])


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    length = least(size("words"), lit(window_words))
    return (
        benchmark.select("item_id", _tokenize())
        .where(size("words") > 0)
        .withColumn("start", _explode_start_positions("words", length))
        .select("item_id", F.slice("words", col("start") + 1, length).alias("window"))
        .distinct()
        .withColumn("window_id", unhex(sha2(array_join("window", " "), 256)))
    )


def _explode_shingles(tokenized: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one ``shingle`` hash per ``position`` and width."""
    hashes = [_shingle_hash("words", "position", width) for width in widths]
    positions = tokenized.withColumn(
        "position", _explode_start_positions("words", min(widths))
    )
    return positions.withColumn(
        "shingle", explode(array(*hashes)) if hashes[1:] else hashes[0]
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose span lies within the document and matches enough of the window's shingles."""
    length = size("window")
    width = col("width")
    window = col("window")
    span = F.slice("context", col("start") - col("context_start") + 1, length)
    positions = sequence(lit(1), length - width + 1)
    match_count = size(
        F.filter(
            positions,
            lambda pos: F.slice(span, pos, width) == F.slice(window, pos, width),
        )
    )
    in_bounds = (col("start") >= 0) & (col("start") + length <= col("n_words"))
    is_match = when(
        in_bounds, (span == window) | (match_count >= col("needed"))
    ).otherwise(False)
    return candidates.withColumn("start", col("position") - col("offset")).where(
        is_match
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
    max_broadcast: int = MAX_BROADCAST_SHINGLES,
) -> DataFrame:
    """Find every match of ``window_words`` consecutive words of a benchmark item, or the whole item if shorter.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII alphanumeric and
    non-ASCII characters, ignoring ASCII case. A match contains at least the fraction ``containment``
    of the window's shingles at the same offsets, so a value of 1 requires an exact match.

    Returns every row and column of ``docs``, plus ``n_words``, ``hit_words`` (zero-based positions of
    words inside a match) and the sorted ``item_ids`` that matched. A null text has no words.
    Null and duplicate document ids do not affect matching. An item with a null id contributes to
    ``hit_words`` but not ``item_ids``, and items that share an id are listed once.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    item_windows = materialize(_item_windows(benchmark, window_words))
    shingles_per_window = size("window") - col("width") + 1
    windows = (
        item_windows.select("window_id", "window")
        .distinct()
        .withColumn("width", least(size("window"), lit(shingle_words)))
        .withColumn("needed", ceil(shingles_per_window * containment - 1e-9))
        .withColumn("offset", _explode_start_positions("window", col("width")))
        .withColumn("shingle", _shingle_hash("window", "offset", shingle_words))
    )
    windows = materialize(windows)
    shingle_count, widths = windows.agg(
        count_distinct("shingle"), collect_set("width")
    ).first()
    use_broadcast = shingle_count <= max_broadcast

    tokenized = with_row_key(docs).select(*ROW_KEY, _tokenize())
    shingles = _explode_shingles(tokenized, widths or [shingle_words])

    def find_matches(keys: DataFrame) -> DataFrame:
        keys = keys.select("shingle").distinct()
        return shingles.join(
            broadcast(keys) if use_broadcast else prepare_for_skew_join(keys),
            "shingle",
            "left_semi",
        )

    rarest_first = Window.partitionBy("window_id").orderBy(
        asc_nulls_first("count"), "shingle", "offset"
    )
    prefixes = materialize(
        windows.join(
            prepare_for_skew_join(find_matches(windows).groupBy("shingle").count()),
            "shingle",
            "left",
        )
        .withColumn("rank", row_number().over(rarest_first))
        .where(
            (col("rank") <= shingles_per_window - col("needed") + 1)
            & col("count").isNotNull()
        )
        .drop("rank", "count")
    )

    prefix_matches = find_matches(prefixes)
    if not use_broadcast:
        # Shuffling the full text with every position is too costly, so join it back for the few that match.
        doc_matches = prefix_matches.groupBy(*ROW_KEY).agg(
            collect_set(struct("position", "shingle")).alias("found")
        )
        prefix_matches = tokenized.join(doc_matches, ROW_KEY).select(
            *ROW_KEY, "words", inline("found")
        )
    context_start = greatest(col("position") - window_words + 1, lit(0))
    prefix_matches = prefix_matches.select(
        *ROW_KEY,
        "shingle",
        "position",
        size("words").alias("n_words"),
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, 2 * window_words - 1).alias("context"),
    )
    covered = sequence("start", col("start") + size("window") - 1).alias("covered")
    hits = (
        _verify_candidates(prefix_matches.join(prefixes, "shingle"))
        .select(*ROW_KEY, "window_id", covered)
        .join(item_windows.select("window_id", "item_id"), "window_id")
        .groupBy(*ROW_KEY)
        .agg(
            sort_array(array_distinct(flatten(collect_set("covered")))).alias(
                "hit_words"
            ),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        join_findings(
            with_row_key(docs).drop("hit_words", "item_ids"), hits, ROW_KEY, "left"
        )
        .withColumn(
            "n_words",
            regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long"),
        )
        .withColumns(
            {name: coalesce(name, array()) for name in ("hit_words", "item_ids")}
        )
        .drop(*ROW_KEY)
    )
