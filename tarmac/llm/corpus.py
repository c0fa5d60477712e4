"""Corpus table loading and the row conventions shared by all operators.

No column is assumed to be a unique key. A row is identified by its id plus a content hash, so rows
with duplicate or null ids are still processed separately, and exact duplicates get the same
result. A column added by an operator replaces any input column with the same name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, xxhash64

from tarmac.schemas import unique_column_name


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `documents`, `pages`, `conversations` or `benchmark` from `<name>.parquet`."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def row_key(id_column: str, *content_cols: str) -> Column:
    """Build a non-null join key from a row's id and content hash."""
    hashed = xxhash64(
        *(part for name in content_cols for part in (isnull(name), col(name)))
    )
    # Match the exact type the key is read back as, so joins need no extra cast and shuffle.
    return F.struct(id_column, hashed).cast("struct<id: long, content: long>")


def join_by_key(df: DataFrame, key: Column, keyed_df: DataFrame, how: str) -> DataFrame:
    """Join `df` to `keyed_df` on its `key` column. Its other columns replace same-named ones."""
    key_col = unique_column_name("_key", df, keyed_df)
    added_cols = [column for column in keyed_df.columns if column != "key"]
    left_df = df.withColumn(key_col, key).drop(*added_cols)
    return left_df.join(keyed_df.withColumnRenamed("key", key_col), key_col, how).drop(
        key_col
    )


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, evaluating the struct only once."""
    temp_col = unique_column_name("_fields", df)
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)
