"""String casts that return null for malformed input instead of failing, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when
from pyspark.sql.types import DataType

from tarmac.spec import Kind

# Filter out malformed values by regex first, because each failed `try_cast` throws internally.
_SHORT_INTEGER_PATTERN = r"\A-?\d{1,9}\z"
_INTEGER_PATTERN = r"\A\s*+([+-]?)(?:(\d++)(?:\.\d*+)?|\.\d*+)\s*+\z"
_FLOAT_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++(?:\.\d*+)?|\.\d++)(?:e[+-]?\d++)?|inf|infinity)\s*+\z"
)
_NAN_PATTERN = r"(?i)\A\s*+[+-]?nan\s*+\z"


def lenient_integer(text: Column, data_type: DataType) -> Column:
    """Parse an integer or decimal string, truncating towards zero: '-12.7' becomes -12.

    Returns null for scientific notation, non-numeric text and values that overflow `data_type`.
    """
    # Keep the sign and integer part, with a leading 0 in case the integer part is empty.
    truncated = regexp_replace(text, _INTEGER_PATTERN, r"$1\0$2")
    integer_text = when(text.rlike(_SHORT_INTEGER_PATTERN), text).when(
        text.rlike(_INTEGER_PATTERN), truncated
    )
    return integer_text.try_cast(data_type.simpleString())


def lenient_float(text: Column, data_type: DataType) -> Column:
    """Parse decimal or scientific notation, NaN or infinity to the nearest `data_type` value."""
    float_text = when(text.rlike(_FLOAT_PATTERN), text).when(
        text.rlike(_NAN_PATTERN), "NaN"
    )
    return float_text.try_cast(data_type.simpleString())


def lenient_cast(text: Column, kind: Kind) -> Column:
    """Cast a raw string to `kind`, or return it unchanged if `kind` is not numeric."""
    if kind.is_integer:
        return lenient_integer(text, kind.value)
    if kind.is_float:
        return lenient_float(text, kind.value)
    return text
