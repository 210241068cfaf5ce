"""Join per-document findings back to the corpus, using a prefilter to avoid shuffling unmatched texts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from yearwise.sources.scratch import materialize

BITS_PER_FINDING = 32
# Limits the broadcast bitmap to 256 MB. Above 64 million findings, the false positive rate rises.
MAX_PAGES = 1 << 16

_PAGE_BITS = 1 << 15


def build_bitmap_prefilter(
    findings: DataFrame, key: Sequence[str]
) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """Return a function that splits a DataFrame at scan time into rows that may have a finding and rows with none.

    Rows with the same integer ``key`` land on the same side in every DataFrame. Materialize ``findings`` first.
    """
    num_pages = min(findings.count() * BITS_PER_FINDING // _PAGE_BITS + 1, MAX_PAGES)
    key_hash = xxhash64(*[col(name).cast("long") for name in key])
    page = pmod(shiftright(key_hash, 32), num_pages)
    bit = pmod(key_hash, _PAGE_BITS).cast("int")
    bitmap = findings.groupBy(page.alias("page")).agg(
        bitmap_construct_agg(bit).alias("bits")
    )
    byte = conv(
        F.hex(substring(bitmap["bits"], shiftright(bit, 3) + 1, 1)), 16, 10
    ).cast("int")
    is_bit_set = (page == bitmap["page"]) & (getbit(byte, bit % 8) == 1)
    return lambda df: tuple(
        df.join(broadcast(bitmap), is_bit_set, how)
        for how in ("left_semi", "left_anti")
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute ``docs.join(findings, key, how)`` on integer join keys; ``how`` is inner, left, left_semi or left_anti.

    Rows are prefiltered at scan time with a bitmap of the findings' hashed keys. Only candidate matches
    are shuffled and joined, and no text is sorted. A left or anti join scans ``docs`` twice.
    """
    findings = materialize(findings)
    candidates, unmatched = build_bitmap_prefilter(findings, key)(docs)
    joined = candidates.join(findings.hint("shuffle_hash"), list(key), how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)
