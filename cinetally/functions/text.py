"""Text and number expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return and form feed. Vertical
# tab, no-break space and other Unicode spaces are token characters.
WHITESPACE_CLASS = " \\t\\n\\r\\f"
_TOKEN = f"[^{WHITESPACE_CLASS}]+"

# A plain decimal number with an optional sign, fraction and exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Greatest epoch second that a timestamp can hold (64-bit microseconds).
_MAX_EPOCH_SECONDS = 9223372036854

# Genre text that means "no genre".
NO_GENRES = "(no genres listed)"


def tokens(text: Column) -> Column:
    """Array of maximal runs of non-separator characters; empty for blank text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN), 0)


def decimal_number(text: Column) -> Column:
    """A decimal number read after trimming spaces; null if unparseable or not finite."""
    trimmed = F.trim(text)
    value = F.when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double"))
    # The pattern admits no NaN or infinity words; only an exponent overflow remains.
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def only_digits(text: Column) -> Column:
    return F.coalesce(text.rlike(r"^[0-9]+\z"), F.lit(False))


def unix_seconds(text: Column) -> Column:
    """A timestamp from text holding only digits, read as Unix seconds (UTC)."""
    seconds = F.when(only_digits(text), text.try_cast("bigint"))
    return F.when(seconds <= F.lit(_MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))


def zero_pad(count: Column, width: int = 5) -> Column:
    """Print a count with at least ``width`` digits; never truncates."""
    return F.format_string(f"%0{width}d", count)


def number_text(value: Column) -> Column:
    """Shortest round-trip decimal text of a number (``5.0``, ``4.083333333333333``)."""
    return value.cast("string")


def release_year(title: Column) -> Column:
    """Year from a final ``(dddd)`` after trailing spaces and tabs; else null."""
    trimmed = F.regexp_replace(title, "[ \\t]+$", "")
    year = F.regexp_extract(trimmed, r"\(([0-9]{4})\)$", 1)
    return F.when(year != "", year.cast("int"))


def genre_list(genres: Column) -> Column:
    """Distinct non-empty genre names of a ``|``-separated list, without the no-genre marker."""
    pieces = F.split(F.coalesce(genres, F.lit("")), r"\|", -1)
    return F.array_distinct(F.filter(pieces, lambda g: (g != "") & (g != NO_GENRES)))


def title_words(title: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and decimal digits."""
    return F.transform(
        F.regexp_extract_all(F.coalesce(title, F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), 0),
        lambda w: F.lower(w),
    )
