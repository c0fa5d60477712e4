"""Pre-load checks that profile the input and preview the effect of loading it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    first,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DoubleType

from tarmac.airports import AIRPORTS
from tarmac.functions.casts import lenient_float
from tarmac.functions.changes import changed_columns
from tarmac.functions.numbers import is_finite
from tarmac.functions.text import NULL_PLACEHOLDER
from tarmac.operators.counting import count_by
from tarmac.operators.merge import latest_per_key
from tarmac.operators.parsing import clean_records
from tarmac.operators.validation import accepted_rows, validate_raw
from tarmac.sources.csv_files import (
    split_into_blocks,
    read_raw_records,
    split_fields,
    repartition_blocks,
)
from tarmac.spec import Field, Kind, RecordSpec


def profile_fields(raw_records: DataFrame, spec: RecordSpec = AIRPORTS) -> DataFrame:
    """Compute null, empty, placeholder and distinct counts and max length for each raw column."""
    values = raw_records.unpivot([], spec.raw_columns, "field", "value")
    # Zero-count rows ensure that every field appears in the result even if the input is empty.
    zero_counts = raw_records.sparkSession.tvf.explode(lit(spec.raw_columns)).select(
        col("col").alias("field"), lit(None).alias("value"), lit(0).alias("records")
    )
    value_counts = count_by(values, "field", "value", name="records").unionByName(
        zero_counts
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("records")).otherwise(0))

    value = col("value")
    return value_counts.groupBy("field").agg(
        F.sum("records").alias("record_count"),
        count_where(value.isNull()).alias("null_count"),
        count_where(value == "").alias("empty_count"),
        count_where(value == NULL_PLACEHOLDER).alias("placeholder_count"),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
    )


def count_cast_losses(raw_records: DataFrame, spec: RecordSpec = AIRPORTS) -> DataFrame:
    """Count missing, unparseable, altered and intact values when casting each numeric field.

    A value is altered if the cast result differs from the same text parsed as a 64-bit float.
    """
    numeric_fields = [field for field in spec.fed_fields if field.kind is not Kind.TEXT]

    def build_field_stats(field: Field) -> Column:
        loss = col(f"{field.name}_loss")
        nonzero_loss = when((loss > 0) & is_finite(loss), loss)
        return struct(
            lit(field.name).alias("field"),
            (count("*") - count(field.raw)).alias("missing"),
            (count(field.raw) - count(field.name)).alias("unreadable"),
            count(nonzero_loss).alias("altered"),
            (count(field.name) - count(nonzero_loss)).alias("intact"),
            coalesce(F.max(nonzero_loss), lit(0.0)).alias("max_loss"),
        )

    losses = {
        f"{field.name}_loss": F.abs(
            col(field.name) - lenient_float(col(field.raw), DoubleType())
        )
        for field in numeric_fields
    }
    stats = array(*map(build_field_stats, numeric_fields)).alias("tallies")
    return (
        clean_records(raw_records, spec)
        .withColumns(losses)
        .agg(stats)
        .select(inline("tallies"))
    )


def check_csv_layouts(
    files: DataFrame, file_id_columns: Sequence[str], spec: RecordSpec = AIRPORTS
) -> DataFrame:
    """Report missing/unexpected columns and short/long records per readable file with a header."""
    blocks = repartition_blocks(split_into_blocks(files), file_id_columns)
    header = col("header")
    expected = lit([raw.label for raw in spec.raw_fields])
    field_count_diffs = transform(
        "lines", lambda line: size(split_fields(line)) - size(header)
    )

    def format_names(names: Column) -> Column:
        return array_join(sort_array(names), "|")

    return (
        blocks.withColumn("surplus", field_count_diffs)
        .groupBy(*file_id_columns)
        .agg(
            first(header).alias("header"),
            F.sum(size("surplus")).alias("record_count"),
            F.sum(size(F.filter("surplus", lambda diff: diff < 0))).alias(
                "short_records"
            ),
            F.sum(size(F.filter("surplus", lambda diff: diff > 0))).alias(
                "long_records"
            ),
        )
        .filter(size(header) > 0)
        .select(
            *file_id_columns,
            format_names(array_except(expected, header)).alias("missing_fields"),
            format_names(array_except(header, expected)).alias("unexpected_fields"),
            "record_count",
            "short_records",
            "long_records",
        )
    )


def reconcile(
    files: DataFrame,
    file_id_columns: Sequence[str],
    stored: DataFrame,
    spec: RecordSpec = AIRPORTS,
) -> DataFrame:
    """Dry-run a load by comparing each key's last valid input record with its stored row."""
    order_by = [*file_id_columns, "row_no"]
    valid_records = accepted_rows(
        validate_raw(read_raw_records(files, file_id_columns, spec), spec),
        spec,
        order_by,
    )
    value_columns = [name for name in spec.columns if name != spec.key]

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(spec.key, struct(*value_columns).alias(alias))

    old, new = col("old"), col("new")
    joined = pack_values(stored, "old").join(
        pack_values(latest_per_key(valid_records, [spec.key], order_by), "new"),
        spec.key,
        "full",
    )
    changed = when(old.isNull() | new.isNull(), "").otherwise(
        changed_columns(old, new, value_columns)
    )
    status = (
        when(old.isNull(), "only_in_files")
        .when(new.isNull(), "only_in_table")
        .when(changed == "", "same")
        .otherwise("different")
    )
    return joined.select(
        spec.key, status.alias("status"), changed.alias("changed_columns")
    )
