"""Normalize and validate SIM ids (ICCIDs), kept as strings because 20 digits overflow a long."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    left,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_replace,
    rtrim,
    when,
)

from simtally.functions.text import WHITE_SPACE_CLASS

_CLEAN_ID_PATTERN = r"\A[1-9]\w*+\z"
# Matching a non-digit first skips the long character class at nearly every position.
_QUOTE_OR_SPACE_PATTERN = rf"""\D(?<=['"{WHITE_SPACE_CLASS}])"""
_WELL_FORMED_ID_PATTERN = r"\A[0-9]{19,20}f?\z"


def clean_id(raw: Column) -> Column:
    """Normalize a SIM id for use as a join key.

    Removes quotes and whitespace, then strips leading zeros and lowercases. The result may be an
    empty string, which matches other empty ids in joins. Null stays null and never matches.
    """
    text = raw.cast("string")
    stripped = ltrim(regexp_replace(text, _QUOTE_OR_SPACE_PATTERN, ""), lit("0"))
    normalized = lower(when(text.rlike(_CLEAN_ID_PATTERN), text).otherwise(stripped))
    # Making it explicit that only null input yields null lets Spark apply its inferred
    # IS NOT NULL join filters to the raw column. Otherwise it normalizes every id twice.
    return when(text.isNotNull(), coalesce(normalized, lit("")))


def drop_last_char(sim_no: Column | str) -> Column:
    """Drop the trailing check digit, which some master tables omit. Empty ids stay empty."""
    return left(sim_no, length(sim_no) - 1)


def has_sim_id(sim_no: Column | str) -> Column:
    """Return whether the normalized id is non-null and non-empty."""
    return coalesce(octet_length(sim_no), lit(0)) > 0


def extract_card_digits(sim_no: Column) -> Column:
    """Return a normalized id's 19 or 20 digits without the ``f`` padding, or null if malformed."""
    return when(sim_no.rlike(_WELL_FORMED_ID_PATTERN), rtrim(sim_no, lit("f")))


def check_digit_verdict(sim_no: Column) -> Column:
    """Classify an id as ``valid`` or ``invalid`` (Luhn check), or ``malformed`` if not an ICCID."""
    is_valid = call_function("luhn_check", extract_card_digits(sim_no))
    return when(is_valid, "valid").when(~is_valid, "invalid").otherwise("malformed")
