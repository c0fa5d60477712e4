"""Record validation rules as column expressions.

Validation keeps every row and adds two columns: `accepted`, and `errors`, an array of (field, rule)
sorted by field. Each field reports only the first of these rules that it fails:

    required  a required field is missing
    unknown   the field isn't part of the record type
    null      the field is present but null
    type      the value doesn't match the declared kind
    empty     the string is empty and the field doesn't allow that
    width     the string contains U+0000, or exceeds the column width even without trailing spaces
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
)

from tarmac.operators.parsing import clean_records, parse_values
from tarmac.schemas import schema
from tarmac.spec import Field, Kind, RecordSpec

ERRORS_TYPE = ArrayType(schema(field=StringType(), rule=StringType()))


def validate_records(
    records: DataFrame, spec: RecordSpec, carried: Iterable[str] = ()
) -> DataFrame:
    """Validate typed records that have one column per field.

    Args:
        carried: Passthrough columns that aren't part of the record, such as its arrival order.
            Any other column outside the spec is an unknown field.
    """
    column_types = {column.name: column.dataType for column in records.schema}
    failed_rules = {
        name: lit("unknown") for name in column_types.keys() - {*spec.columns, *carried}
    }
    for field in spec.fields:
        if field.name in column_types:
            failed_rules[field.name] = _failed_rule(field, column_types[field.name])
        elif field.required:
            failed_rules[field.name] = lit("required")
    accepted = isnull(coalesce(*failed_rules.values()))
    errors = when(col("accepted"), array()).otherwise(build_error_array(failed_rules))
    return records.withColumn("accepted", accepted).withColumn("errors", errors)


def validate_raw(raw_records: DataFrame, spec: RecordSpec) -> DataFrame:
    """Clean and validate raw string records, keeping all their columns."""
    return validate_records(
        clean_records(raw_records, spec), spec, carried=raw_records.columns
    )


def validate_messages(messages: DataFrame, spec: RecordSpec) -> DataFrame:
    """Parse, clean and validate messages from a batch or streaming DataFrame."""
    return validate_raw(parse_values(messages, spec), spec)


def accepted_rows(
    validated: DataFrame, spec: RecordSpec, carried: Iterable[str] = ()
) -> DataFrame:
    """Return the accepted records in the storage schema, followed by the `carried` columns.

    Strings are truncated to their column width, which removes only trailing spaces, and missing
    fields become null. This must run after validation, which distinguishes missing from null.
    """
    column_types = {column.name: column.dataType for column in validated.schema}
    stored_cols = (
        _cast_to_stored_type(field, column_types.get(field.name, NullType()))
        for field in spec.fields
    )
    return validated.filter("accepted").select(*stored_cols, *carried)


def rejected_rows(validated: DataFrame, carried: Iterable[str]) -> DataFrame:
    """Return the `carried` columns and errors of the rejected records."""
    return validated.filter("NOT accepted").select(*carried, "errors")


def build_error_array(failed_rules: Mapping[str, Column]) -> Column:
    """Build an `errors` array from each field's failed rule, which is null for a valid field."""
    names = sorted(failed_rules)
    errors = arrays_zip(
        lit(names), array(*(failed_rules[name] for name in names))
    ).cast(ERRORS_TYPE)
    return F.filter(errors, lambda error: error["rule"].isNotNull())


def error_labels(errors: Column) -> Column:
    """Format an `errors` array as 'field:rule' strings."""
    return transform(
        errors, lambda error: concat_ws(":", error["field"], error["rule"])
    )


def has_only_width_errors(errors: Column) -> Column:
    """Return whether a record was rejected only for `width` violations."""
    return array_distinct(errors["rule"]) == array(lit("width"))


def text_checks(field: Field) -> dict[str, str]:
    """Map each of the field's string rules to the SQL predicate that detects a violation."""
    value_sql, checks = f"`{field.name}`", {}
    if not field.may_be_empty:
        checks["empty"] = f"{value_sql} = ''"
    if field.width is not None:
        too_long = f"{_exceeds_byte_length(value_sql, field)} AND length(rtrim({value_sql})) > {field.width}"
        checks["width"] = f"({too_long}) OR contains({value_sql}, char(0))"
    return checks


def first_failed_rule(checks: Mapping[str, str]) -> Column:
    """Return the first rule whose SQL predicate is true, or null if there is none."""
    cases = " ".join(
        f"WHEN {condition} THEN '{rule}'" for rule, condition in checks.items()
    )
    return expr(f"CASE {cases} END" if cases else "string(NULL)")


def _failed_rule(field: Field, actual_type: DataType) -> Column:
    value_sql = f"`{field.name}`"
    checks = {} if field.nullable else {"null": f"{value_sql} IS NULL"}
    if not _is_compatible_type(field.kind, actual_type):
        checks["type"] = f"{value_sql} IS NOT NULL"
    elif field.kind is Kind.INT32 and actual_type == LongType():
        checks["type"] = (
            f"{value_sql} IS NOT NULL AND try_cast({value_sql} AS int) IS NULL"
        )
    else:
        checks |= text_checks(field)
    return first_failed_rule(checks)


def _is_compatible_type(kind: Kind, actual_type: DataType) -> bool:
    if kind.is_integer:
        return isinstance(actual_type, IntegralType)
    return isinstance(actual_type, NumericType if kind.is_float else StringType)


def _cast_to_stored_type(field: Field, actual_type: DataType) -> Column:
    value_sql = (
        f"`{field.name}`" if _is_compatible_type(field.kind, actual_type) else "NULL"
    )
    if field.width is not None:
        value_sql = f"if({_exceeds_byte_length(value_sql, field)}, left({value_sql}, {field.width}), {value_sql})"
    return expr(
        f"cast({value_sql} AS {field.data_type.simpleString()}) AS `{field.name}`"
    )


def _exceeds_byte_length(value_sql: str, field: Field) -> str:
    """Build a cheap byte-length check that avoids counting code points for nearly all strings."""
    return f"octet_length({value_sql}) > {field.width}"
