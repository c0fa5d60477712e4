"""Parse message bytes into raw string fields, and cast those fields to typed columns.

Both steps emit their results through a single-row generator to block predicate pushdown. Catalyst
pushes a filter through a plain projection by inlining its expressions at every reference, which
would parse and cast each message once per validation rule.
"""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    coalesce,
    col,
    contains,
    explode,
    from_json,
    get,
    inline,
    inline_outer,
    isnull,
    lit,
    map_keys,
    map_values,
    nullif,
    regexp_replace,
    reverse,
    size,
    struct,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tarmac.functions.casts import lenient_cast
from tarmac.functions.text import decode_utf8
from tarmac.spec import Field, Kind, RecordSpec

STRICT_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

_CORRUPT_RECORD_COLUMN = "_malformed_text"


def parse_values(messages: DataFrame, spec: RecordSpec) -> DataFrame:
    """Add the spec's raw columns, parsed from the JSON object in `msg_value`.

    Member names must match exactly. Non-string values become compact JSON text, in which a number
    with a decimal point or exponent is formatted as a double: `1e3` becomes '1000.0'. If the
    message is not a well-formed object, its row is kept with every raw column null.
    """
    json_schema = StructType(
        [StructField(raw.label, StringType()) for raw in spec.raw_fields]
    )
    payload = parse_well_formed_object(_json_text(col("msg_value")), json_schema)
    fields = inline_outer(payload).alias(*spec.raw_columns, _CORRUPT_RECORD_COLUMN)
    return messages.select("*", fields).drop(_CORRUPT_RECORD_COLUMN)


def parse_with_repaired_names(
    messages: DataFrame, spec: RecordSpec, aliases: Mapping[str, str]
) -> DataFrame:
    """Parse like `parse_values`, but fall back to alternative names for missing fields.

    The fallback is the last member that matches the field's name or one of its `aliases`, ignoring
    ASCII case and a leading byte-order mark.
    """
    if unknown_fields := set(aliases.values()) - {raw.label for raw in spec.raw_fields}:
        raise ValueError(
            f"aliases for fields that don't exist: {sorted(unknown_fields)}"
        )

    def normalize_name(name: Column) -> Column:
        without_bom = regexp_replace(name, r"\A\uFEFF", "")
        return translate(without_bom, ascii_uppercase, ascii_lowercase)

    def find_index(name: Column, array_col: str) -> Column:
        return nullif(array_position(array_col, name).cast("int"), lit(0)) - 1

    def resolve_value(label: str) -> Column:
        names = [
            label,
            *(alias for alias, target in aliases.items() if target == label),
        ]
        fallback_indices = array(
            *(find_index(normalize_name(lit(name)), "_plain_names") for name in names)
        )
        exact_index = find_index(lit(label), "_names")
        return get("_values", coalesce(exact_index, array_min(fallback_indices)))

    raw_values = [resolve_value(raw.label).alias(raw.column) for raw in spec.raw_fields]
    text = _json_text(col("msg_value"))
    is_object = size(parse_well_formed_object(text, StructType())) == 1
    members = when(
        is_object, from_json(text, "map<string, string>", STRICT_JSON_OPTIONS)
    )
    return (
        with_reversed_members(messages, members)
        .withColumn("_plain_names", explode(array(transform("_names", normalize_name))))
        .select(*messages.columns, *raw_values)
    )


def parse_well_formed_object(text: Column, json_schema: StructType) -> Column:
    """Parse a JSON object into a one-element array, or an empty array if it is malformed.

    On its own, `from_json` would return partial results for malformed input.
    """
    parsed = from_json(
        text,
        StructType([*json_schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    return F.filter(
        array(parsed), lambda record: isnull(record[_CORRUPT_RECORD_COLUMN])
    )


def with_reversed_members(df: DataFrame, members: Column) -> DataFrame:
    """Add reversed `_names` and `_values` arrays from a map that may have duplicate keys."""
    return df.withColumn("_members", explode(array(members))).select(
        *df.columns,
        reverse(map_keys("_members")).alias("_names"),
        reverse(map_values("_members")).alias("_values"),
    )


def member_names(value: Column) -> Column:
    """Return a message value's distinct top-level keys, or null if it is not a JSON object."""
    members = from_json(_json_text(value), "map<string, string>", STRICT_JSON_OPTIONS)
    return array_distinct(map_keys(members))


def clean_records(raw_records: DataFrame, spec: RecordSpec) -> DataFrame:
    """Add a typed column for each field backed by a raw column. Unparseable values become null."""
    text_cols = {
        field.name: col(field.raw)
        for field in spec.fed_fields
        if field.kind is Kind.TEXT
    }
    numeric_cols = [
        _cast_numeric_field(field)
        for field in spec.fed_fields
        if field.name not in text_cols
    ]
    cleaned = raw_records.withColumns(text_cols)
    return (
        cleaned.select("*", inline(array(struct(*numeric_cols))))
        if numeric_cols
        else cleaned
    )


def _json_text(value: Column) -> Column:
    # The parser replaces invalid bytes itself, but treats an encoded surrogate as one invalid byte.
    may_contain_surrogate = contains(value, lit(b"\xed"))
    return when(may_contain_surrogate, decode_utf8(value)).otherwise(
        value.cast("string")
    )


def _cast_numeric_field(field: Field) -> Column:
    value = lenient_cast(col(field.raw), field.kind)
    return value.cast(field.data_type.simpleString()).alias(field.name)
