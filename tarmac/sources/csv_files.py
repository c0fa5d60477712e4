"""Parse CSV files with differing headers using only built-in Spark expressions.

Spark's CSV reader applies one header to all files, reads empty fields as null and doesn't number
records. This parser maps fields using each file's own header, reads empty fields as '' and missing
trailing fields as null, and assigns each record a row number within its file.

Files are UTF-8, with or without a byte-order mark. CRLF and CR are normalized to LF. A double-quoted
field may contain commas, line breaks and doubled quotes. Empty lines are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    contains,
    endswith,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    replace,
    reverse,
    sequence,
    split,
    startswith,
    struct,
    substring,
    transform,
    try_validate_utf8,
    when,
)

from tarmac.spec import RecordSpec

RECORDS_PER_BLOCK = 1000
RECORDS_PER_TASK = 2_000_000

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}")?+[^,\n]*+'
_HEADER_OR_NONEMPTY_LINE = rf"(?:\A\x{{FEFF}}?+|(?=[^\n]))({_FIELD}(?:,{_FIELD})*+)"


def split_into_blocks(files: DataFrame, max_records: int | None = None) -> DataFrame:
    """Split each file into blocks of complete records, so large files can be parsed in parallel.

    Args:
        files: One row per file, with its content in `file_bytes`. Other columns are passed through.
            A row may instead be a chunk of a file: the header and a range of records, with
            `records_before` as its offset and `record_count` as the file's total.
        max_records: Maximum number of records to keep from the start of each file; None keeps all.

    Returns:
        At least one row per file, with the block's `lines` and `records_before`, and the file's
        `header` (its column names, null if it isn't UTF-8), `record_count` and `kept_count`.
    """
    if max_records is not None and max_records < 0:
        raise ValueError(f"the record cap can't be negative: {max_records}")
    chunk_cols = ("records_before", "record_count")
    passthrough_cols = [
        name for name in files.columns if name not in ("file_bytes", *chunk_cols)
    ]
    chunks = files.withColumns(
        {name: lit(None) for name in chunk_cols if name not in files.columns}
    )

    all_lines = col("all_lines")
    chunk_start = coalesce("records_before", lit(0).cast("long"))
    first_line = get(all_lines, 0)
    header = when(first_line == "", array()).otherwise(split_fields(first_line))
    chunk_end = chunk_start + coalesce(array_size(all_lines) - 1, lit(0))
    record_count = coalesce("record_count", chunk_end)
    limit = lit(max_records)
    counts = {
        "record_count": record_count,
        "kept_count": least(record_count, limit),
        "kept_through": least(chunk_end, limit),
    }

    def build_block(start: Column) -> Column:
        size = least(col("kept_through") - start, lit(RECORDS_PER_BLOCK))
        return struct(start, F.slice(all_lines, start - chunk_start + 2, size))

    last_index = greatest(col("kept_through") - 1, lit(0))
    starts = when(
        chunk_start <= last_index,
        sequence(chunk_start, last_index, lit(RECORDS_PER_BLOCK)),
    )
    blocks = inline(transform(starts, build_block)).alias("records_before", "lines")
    return (
        chunks.withColumn("all_lines", _split_lines(col("file_bytes")))
        .withColumns({"header": header, **counts})
        .select(*passthrough_cols, "header", "record_count", "kept_count", blocks)
    )


def repartition_blocks(
    blocks: DataFrame, origin_cols: Sequence[str], record_count: int | None = None
) -> DataFrame:
    """Repartition blocks so that a large file is spread across tasks.

    Args:
        record_count: Total number of records, if known. It is a better basis for sizing tasks than
            the input partition count, which may reflect many small files or a few highly
            compressed archives.
    """
    min_partitions = (
        blocks.rdd.getNumPartitions()
        if record_count is None
        else record_count // RECORDS_PER_TASK
    )
    num_partitions = max(
        min_partitions, blocks.sparkSession.sparkContext.defaultParallelism
    )
    return blocks.repartition(num_partitions, *origin_cols, "records_before")


def parse_blocks(blocks: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Parse blocks into one row per record: `passthrough_cols`, a 1-based `row_no` and a `record` map.

    The map has one entry per header name. For duplicate names the last occurrence is used, and
    fields beyond the header are dropped.
    """
    with_names = blocks.withColumn("names", array_distinct("header"))
    values = transform("places", lambda index: get("fields", index))
    record = map_from_arrays("names", values).alias("record")
    return _split_records(with_names, col("names")).select(
        *passthrough_cols, "row_no", record
    )


def read_raw_records(
    files: DataFrame, origin_cols: Sequence[str], spec: RecordSpec
) -> DataFrame:
    """Parse files into `origin_cols`, `row_no` and the spec's raw columns, which are null if missing."""
    blocks = repartition_blocks(split_into_blocks(files), origin_cols)
    labels = lit([raw.label for raw in spec.raw_fields])
    raw_columns = (
        expr(f"get(fields, places[{index}])").alias(name)
        for index, name in enumerate(spec.raw_columns)
    )
    return _split_records(blocks, labels).select(*origin_cols, "row_no", *raw_columns)


def split_fields(line: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    has_quotes = contains(line, lit('"'))
    return when(has_quotes, transform(raw_fields, _unquote)).otherwise(split(line, ","))


def _split_records(blocks: DataFrame, names: Column) -> DataFrame:
    """Explode blocks into records with `row_no`, `fields` and `places` (the field indexes of `names`)."""

    def find_last_index(name: Column) -> Column:
        reverse_position = array_position(reverse("header"), name).cast("int")
        return when(reverse_position > 0, F.size("header") - reverse_position)

    return (
        blocks.withColumn("places", transform(names, find_last_index))
        .select(
            "*", posexplode(transform("lines", split_fields)).alias("line_no", "fields")
        )
        .withColumn("row_no", col("records_before") + col("line_no") + 1)
    )


def _split_lines(content: Column) -> Column:
    """Split content into the header line followed by its records; null if it isn't valid UTF-8."""
    text = try_validate_utf8(content.cast("string"))
    text = replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    return regexp_extract_all(text, lit(_HEADER_OR_NONEMPTY_LINE), 1)


def _unquote(field: Column) -> Column:
    quote = lit('"')
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), quote)
    is_quoted = startswith(field, quote) & endswith(field, quote) & (field != quote)
    return when(is_quoted, unquoted).otherwise(field)
