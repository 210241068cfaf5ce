"""Binary search as a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, when


def last_index_where(predicate: Callable[[Column], Column], max_index: int) -> Column:
    """Return the largest ``i`` in ``1..max_index`` that satisfies ``predicate``, or 0 if there is none.

    ``predicate`` must be true up to some index and false or null after it, including beyond ``max_index``.
    """
    strides = [1 << bit for bit in reversed(range(max(max_index, 1).bit_length()))]
    return aggregate(
        lit(strides),
        lit(0),
        lambda index, stride: when(predicate(index + stride), index + stride).otherwise(
            index
        ),
    )
