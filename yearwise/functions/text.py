"""Trimming, matching and padding text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    lower,
    regexp_extract,
    rpad,
    when,
)

BYTE_ORDER_MARK = chr(0xFEFF)


def quoted(name: str) -> str:
    """A column name made safe for use inside a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def trimmed(text: Column | str) -> Column:
    """The text without Unicode white space at either end; ``trim`` removes only plain spaces."""
    return regexp_extract(text, r"(?Us)\A\s*+(.*\S|)", 1)


def extract_trimmed_match(text: Column | str, pattern: str) -> Column:
    """The trimmed text if all of that matches the regular expression, otherwise empty text."""
    return regexp_extract(text, rf"(?U)\A\s*+({pattern})\s*+\z", 1)


def null_unless_matches(text: Column | str, pattern: str) -> Column:
    """The text if all of it matches the regular expression, otherwise null."""
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def matches_name(stored: Column | str, wanted: str) -> Column:
    """Whether a stored name equals the trimmed wanted one, ignoring case but not accents."""
    return lower(stored) == lower(trimmed(lit(wanted)))


def padded(text: Column | str, width: int) -> Column:
    """The text padded on the right to at least ``width`` code points; longer text is kept whole."""
    return rpad(text, greatest(length(text), lit(width)), " ")


def document_id(text: Column | str) -> Column:
    """A document id in its stored, lower-case form; null unless it is exactly 24 hex digits."""
    return lower(null_unless_matches(text, "[0-9a-fA-F]{24}"))
