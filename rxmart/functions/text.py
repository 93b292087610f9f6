"""Cleaning rules for the flags, codes and free text of the operational tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_replace,
    substring,
    trim,
    upper,
)

from rxmart.markers import (
    NATIONWIDE,
    NO,
    NOT_INFORMED,
    UNIT_PREFIX,
    UNKNOWN_STATE,
    FLAG_YES,
)

MAX_MEDICATION_LENGTH = 255

# All Latin-1 whitespace characters.
_WHITE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"


def is_yes(flag: str) -> Column:
    """Check whether the flag exactly equals `FLAG_YES`. Never returns null."""
    return col(flag).eqNullSafe(FLAG_YES)


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def fill_missing_flag(flag: Column | str) -> Column:
    """Default null or empty flags to `NO`. Unexpected values are preserved for auditing."""
    return coalesce(null_if_empty(flag), lit(NO))


def fill_not_informed(text: Column | str) -> Column:
    return coalesce(null_if_empty(text), lit(NOT_INFORMED))


def known_state(state: Column | str) -> Column:
    """Return a unit's state, or `UNKNOWN_STATE` if it is null or `NATIONWIDE`."""
    return coalesce(nullif(state, lit(NATIONWIDE)), lit(UNKNOWN_STATE))


def unit_label(unit_id: Column) -> Column:
    """Build a fallback label for a unit that is missing its name or facility code."""
    return concat(lit(UNIT_PREFIX), unit_id.cast("string"))


def strip(text: Column | str) -> Column:
    """Trim all leading and trailing Latin-1 whitespace; null becomes the empty string."""
    return btrim(coalesce(text, lit("")), lit(_WHITE_SPACE))


def medication_text(text: Column | str) -> Column:
    """Normalise medication text for aggregation: collapse whitespace, trim and uppercase.

    Accents are preserved. The result is the synonym table's key, so it is truncated to that key's
    limit of 255 characters.
    """
    normalised = upper(trim(regexp_replace(text, r"\s+", " ")))
    return substring(fill_not_informed(normalised), 1, MAX_MEDICATION_LENGTH)


def without_dose(text: Column | str) -> Column:
    """Strip the dose from medication text, starting at the first space followed by a digit."""
    return regexp_replace(text, r"(?s) [0-9].*", "")
