"""Balance task load when keys are skewed or the input has too few splits."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tarmac.schemas import unique_column_name
from tarmac.session import get_shuffle_partitions

# Count rows per hash slot rather than per key, so the result is bounded at any key cardinality.
SLOTS_PER_SALT = 16
MAX_SALTS = 4096
# A single task easily handles this many rows, so smaller keys aren't worth salting.
MIN_ROWS_PER_SALT = 64
# Spark's default minimum split size, which is also its estimated cost of opening a file.
MIN_SPLIT_BYTES = 4 * 2**20


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one row per `key`, salting any hot keys.

    Spark's own skew handling skips a join that reuses an aggregation's partitioning, which is the
    usual case here. Instead, a first pass finds keys with more than half an average task's rows.
    Each gets one salt per half-task of rows, and only the matching lookup rows are replicated. The
    join key of `df` is evaluated twice, so it should be cheap to compute.

    Args:
        spread_by: A column of `df` that varies within a key, hashed to choose the salt.
        how: 'inner' or 'left'.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    num_salts = estimate_salt_counts(df, key)
    if num_salts is None:
        return df.join(lookup_df, key, how)

    salt_col = unique_column_name("_salt", df, lookup_df)
    salted = df.withColumn(salt_col, pmod(xxhash64(spread_by), num_salts).cast("int"))
    replicated = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, salt_col], how).drop(salt_col)


def estimate_salt_counts(df: DataFrame, key: str) -> Column | None:
    """Return the salt count for each `key` (1 unless it is hot), or None if no key is hot."""
    num_buckets = min(2 * get_shuffle_partitions(df.sparkSession), MAX_SALTS)
    # Equal keys of different types hash differently.
    typed_key = col(key).try_cast(df.schema[key].dataType.simpleString())
    slot = pmod(F.hash(typed_key), SLOTS_PER_SALT * num_buckets)
    counts = dict(df.groupBy(slot.alias("slot")).count().collect())
    rows_per_salt = max(sum(counts.values()) / num_buckets, MIN_ROWS_PER_SALT)
    hot_slots = {
        slot_id: math.ceil(count / rows_per_salt)
        for slot_id, count in counts.items()
        if count > rows_per_salt
    }
    if not hot_slots:
        return None
    salts_by_slot = expr(
        f"map({', '.join(f'{slot_id}, {n}' for slot_id, n in hot_slots.items())})"
    )
    return when(slot.isin(list(hot_slots)), salts_by_slot[slot]).otherwise(1)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input too small to give each core a split, before expensive per-row work.

    Uses the optimizer's size estimate, so no job is triggered. The downstream plan is the same for
    any input size, and a large input is never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    idle_cores = cores - size_bytes // MIN_SPLIT_BYTES
    is_small = idle_cores > 0 and idle_cores > len(df.inputFiles())
    return df.repartition(cores) if is_small else df
