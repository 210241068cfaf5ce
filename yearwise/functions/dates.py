"""Date parsing and construction helpers, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    make_date,
    month,
    to_timestamp_ntz,
    try_to_timestamp,
    weekday,
    when,
)

from yearwise.functions.text import null_unless_matches

CALENDAR_FEATURES = ("day_of_week", "month")


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format, returning null if it is invalid."""
    return null_unless_matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}").try_cast(
        "date"
    )


def parse_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Parse a ``timestamp_ntz`` in ISO format or the given datetime pattern, returning null if invalid."""
    if pattern is None:
        return text.try_cast("timestamp_ntz")
    is_parseable = try_to_timestamp(text, lit(pattern)).isNotNull()
    return when(is_parseable, to_timestamp_ntz(text, lit(pattern)))


def year_start(year: Column) -> Column:
    """Return 1 January of the year, or null for years outside 1 to 9999."""
    return when(year.between(1, 9999), make_date(year, lit(1), lit(1)))


def year_start_text(year: Column) -> Column:
    """Append ``-01-01`` to the year to match the date format of flat records."""
    return concat(year.cast("string"), lit("-01-01"))


def calendar_features(timestamp: Column | str) -> dict[str, Column]:
    """Return ``day_of_week`` (Monday is 0) and ``month`` (1 to 12) expressions for ``withColumns``."""
    return dict(zip(CALENDAR_FEATURES, (weekday(timestamp), month(timestamp))))
