"""Normalize manually entered labels: sales groups, column headers and country names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, regexp_replace, upper

from simtally.settings import UNKNOWN

# Unicode whitespace. Java's ``\s`` and Spark's ``trim`` miss most of it, such as the non-breaking
# space that spreadsheets produce. The highest whitespace code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITE_SPACE_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"
_SEPARATOR = f"[{WHITE_SPACE_CLASS}_-]"


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def canonical_label(text: Column | str) -> Column:
    """Uppercase and remove whitespace, hyphens and underscores: ``web - shop`` -> ``WEBSHOP``."""
    return regexp_replace(upper(text), f"[^A-Z](?<={_SEPARATOR})", "")


def matches_label(text: Column | str, label: str) -> Column:
    """Return whether the text matches ``label``, ignoring case and separators; false for null.

    The regex fails at the first mismatch, which is much cheaper than normalizing every value.
    """
    escaped_chars = (rf"\x{{{ord(char):x}}}" for char in canonical_name(label))
    pattern = f"{_SEPARATOR}*+".join([r"\A", *escaped_chars, r"\z"])
    return upper(text).rlike(pattern).eqNullSafe(True)


def canonical_name(name: str) -> str:
    """Apply the :func:`canonical_label` normalization to a Python string, such as a column name."""
    return "".join(char for char in name.upper() if char not in WHITE_SPACE + "_-")


def category_or_unknown(text: Column | str) -> Column:
    """Trim a category and replace null with ``Unknown``. Empty strings are preserved."""
    return coalesce(trim_whitespace(text), lit(UNKNOWN))
