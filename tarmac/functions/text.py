"""Expressions for decoding, labelling and normalising the feed's text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

# The null marker used by publishers, and the report label for a missing group key.
NULL_PLACEHOLDER = "\\N"
UNKNOWN_LABEL = "Unknown"

# Accented Latin letters and their ASCII equivalents.
_ACCENTED_LETTERS = "àáâãäåçčèéêëìíîïłñòóôõöøšùúûüýž"
_UNACCENTED_LETTERS = "aaaaaacceeeeiiiilnoooooosuuuuyz"


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def label_or_unknown(value: Column) -> Column:
    """Replace null and empty strings with 'Unknown'."""
    return when(value != "", value).otherwise(UNKNOWN_LABEL)


def trim_to_null(value: Column) -> Column:
    """Trim surrounding spaces, returning null if the result is empty or the null placeholder."""
    trimmed = trim(value)
    return when(~trimmed.isin("", NULL_PLACEHOLDER), trimmed)


def normalise_for_matching(value: Column) -> Column:
    """Normalise a code or name for matching: apply `trim_to_null` and uppercase ASCII letters."""
    return translate(
        trim_to_null(value), string.ascii_lowercase, string.ascii_uppercase
    )


def normalised_words(value: Column) -> Column:
    """Apply `trim_to_null` and tokenise into lowercase words with accents removed."""
    normalised = translate(
        lower(trim_to_null(value)), _ACCENTED_LETTERS, _UNACCENTED_LETTERS
    )
    return regexp_extract_all(
        regexp_replace(normalised, r"\p{M}", ""), lit(r"[\p{L}\p{N}]+"), 0
    )
