"""Window frames and linear-time lookups of the previous and next non-null values."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import expr


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame covering the entire partition, keeping the window's ordering to reuse its sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def nearest_before(expression: str, window: WindowSpec) -> Column:
    """Return the last non-null value of a SQL expression before the current row."""
    return expr(f"last({expression}) IGNORE NULLS").over(preceding_rows_frame(window))


def nearest_after(expression: str, window: WindowSpec) -> Column:
    """Return the first non-null value of a SQL expression after the current row."""
    # Use lead because an unbounded-following frame would be re-aggregated for every row.
    return expr(f"lead({expression}) IGNORE NULLS").over(window)
