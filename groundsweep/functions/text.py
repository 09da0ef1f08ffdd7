"""Text helpers: whitespace classes, trimming, number text and popups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode White_Space character plus the information separators
# U+001C..U+001F, which Python also counts as whitespace. Java's plain \s
# misses most of these, so the class is spelled out.
WHITESPACE_CLASS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(binary: Column | str) -> Column:
    """Decode a binary record value as UTF-8 text; NULL stays NULL."""
    return _col(binary).cast("string")


def strip_all_whitespace(text: Column | str) -> Column:
    """Delete every whitespace character wherever it occurs, inside JSON strings too."""
    return F.regexp_replace(_col(text), WHITESPACE_CLASS + "+", "")


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (see ``WHITESPACE_CLASS``)."""
    return F.regexp_replace(
        _col(text), "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$", ""
    )


def is_blank(text: Column | str) -> Column:
    """True for NULL text or text made only of whitespace."""
    t = _col(text)
    return t.isNull() | ~t.rlike("[^" + WHITESPACE_CLASS[1:])


def float_text(value: Column | str, decimals: int = 6, max_digits: int = 9) -> Column:
    """A 32-bit value rounded to ``decimals`` places, as the shortest plain decimal text.

    The text has at least one digit after the point, no exponent, and reads
    back as the same 32-bit value (13.83754, 109.0). Candidates with 1 to
    ``max_digits`` fraction digits are tried in order; nine always suffice
    for a 32-bit float.
    """
    rounded = F.round(_col(value).cast("float"), decimals)
    as_double = rounded.cast("double")
    choice = None
    for digits in range(1, max_digits + 1):
        text = F.format_string(f"%.{digits}f", as_double)
        reads_back = text.try_cast("float") == rounded
        choice = F.when(reads_back, text) if choice is None else choice.when(reads_back, text)
    return F.when(rounded.isNotNull(), choice.otherwise(as_double.cast("string")))


def marker_popup(mine_status: Column | str, latitude: Column | str, longitude: Column | str) -> Column:
    """Popup text of a map marker: action, then 'lat:' and 'long:' lines; NULL if any part is NULL."""
    return F.concat(
        _col(mine_status),
        F.lit("\nlat:"),
        float_text(latitude),
        F.lit("\nlong:"),
        float_text(longitude),
    )
