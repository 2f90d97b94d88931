"""Text expressions for display fields and dirty keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_pad(c, width: int) -> Column:
    """Left-pad a value's text with zeros to ``width``; longer text is kept whole.

    Restores leading zeros that numeric ZIP codes lose.
    """
    s = _col(c).cast("string")
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def strip(c) -> Column:
    """Remove leading and trailing spaces."""
    return F.trim(_col(c))


def remove_chars(c, chars: str = " ") -> Column:
    """Delete every occurrence of the given characters."""
    return F.translate(_col(c), chars, "")


def join_text(sep: str, *cols) -> Column:
    """Join values with ``sep``, trimming each and skipping NULL or empty parts.

    Gives empty text when every part is missing.
    """
    parts = [F.nullif(F.trim(_col(c)), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)


def fixed_width(c, width: int) -> Column:
    """The first ``width`` characters (characters, not bytes)."""
    return F.substring(_col(c), 1, width)


def digits_as_long(c, max_digits: int = 15) -> Column:
    """A text key as a 64-bit integer when it is 1 to ``max_digits`` decimal digits.

    Signs, blanks and anything else give NULL.
    """
    s = _col(c)
    return F.when(s.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), s.cast("bigint"))


def normalise_label(c) -> Column:
    """Trimmed, upper-cased label (category names arrive in case and blank variants)."""
    return F.upper(F.trim(_col(c)))


def folder_key(c) -> Column:
    """A folder-safe, collision-free name for any text value.

    A SHA-256 of the UTF-8 bytes keeps values that differ only in case or
    blanks apart and is short enough for every file system, however long the
    value; NULL gets its own name.
    """
    return F.coalesce(F.concat(F.lit("v"), F.sha2(F.encode(_col(c), "UTF-8"), 256)), F.lit("null"))
