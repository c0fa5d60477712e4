"""Keyed merges: select the latest update per key and upsert updates into a target table.

The target table is always on the streamed side of a join. As long as the updates are small enough
for Spark to broadcast, a table of any size can be merged without being shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the full row with the highest `order_by` value for each key.

    Partial aggregation reduces each task's input to one row per key before the shuffle, so a hot
    key costs no more than any other.

    Args:
        aggregates: Additional aggregates over all rows of a key, added as columns.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    reduced = (
        df.groupBy(*keys)
        .agg(latest, *agg_exprs)
        .select(*keys, "_latest.*", *aggregates)
    )
    return reduced.select(*df.columns, *aggregates)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert rows with new keys and overwrite existing rows, including with null values.

    Both inputs must have one row per key. Target columns missing from `updates` keep their values.
    """
    keys = list(keys)
    target_only_columns = [
        name for name in target.columns if name not in updates.columns
    ]
    replacements = updates
    if target_only_columns:
        matched = target.select(*keys, *target_only_columns).join(
            updates, keys, "left_semi"
        )
        replacements = updates.join(matched, keys, "left")
    return (
        target.join(updates, keys, "left_anti")
        .unionByName(replacements)
        .select(*target.columns)
    )


def classify_upserts(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each key in `updates` with its upsert `action`: 'inserted' or 'replaced'."""
    keys = list(keys)
    matched = target.select(*keys, lit("replaced").alias("action")).join(
        updates, keys, "left_semi"
    )
    return (
        updates.select(*keys).join(matched, keys, "left").fillna({"action": "inserted"})
    )


def latest_per_key_sql(
    source: str, columns: Sequence[str], keys: Sequence[str], order_by: Sequence[str]
) -> str:
    """Build the SQL equivalent of `latest_per_key`, for use in a view definition."""
    value_columns = quoted(*(name for name in columns if name not in keys))
    return (
        f"SELECT {quoted(*columns)} FROM (SELECT {quoted(*keys)}, latest.* FROM ("
        f"SELECT {quoted(*keys)}, max_by(struct({value_columns}), struct({quoted(*order_by)})) AS latest "
        f"FROM {source} GROUP BY {quoted(*keys)}))"
    )


def upsert_newer_sql(
    target: str, updates: str, keys: Sequence[str], order_by: Sequence[str]
) -> str:
    """Build an upsert query that replaces a row only if its `order_by` value is lower or null.

    This makes late, out-of-order and duplicate updates safe. Both inputs need the same columns.
    """
    keys_match = " AND ".join(f"s.{quoted(name)} = u.{quoted(name)}" for name in keys)
    is_newer = f"struct({quoted(*order_by, prefix='u.')}) > struct({quoted(*order_by, prefix='s.')})"
    up_to_date_rows = f"SELECT * FROM {target} s SEMI JOIN {updates} u ON {keys_match} AND NOT {is_newer}"
    return (
        f"SELECT * FROM {target} s ANTI JOIN {updates} u ON {keys_match} AND {is_newer} "
        f"UNION ALL SELECT * FROM {updates} u ANTI JOIN ({up_to_date_rows}) s ON {keys_match}"
    )


def quoted(*names: str, prefix: str = "") -> str:
    """Format names as a comma-separated list of backtick-quoted Spark SQL identifiers."""
    return ", ".join(f"{prefix}`{name.replace('`', '``')}`" for name in names)
