"""Recover updates quarantined due to a bad header by retrying them with corrected field names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, struct, when

from tarmac.operators import feed
from tarmac.operators.parsing import parse_with_repaired_names
from tarmac.operators.skew import repartition_small_input, salted_join
from tarmac.operators.validation import accepted_rows, validate_raw
from tarmac.schemas import POSITION_COLUMNS
from tarmac.session import materialize_as_parquet
from tarmac.sinks.keyed_table import KeyedTable
from tarmac.streaming.quarantine import Quarantine


def retry_quarantined(
    quarantine: Quarantine, table: KeyedTable, aliases: Mapping[str, str]
) -> DataFrame:
    """Revalidate all quarantined messages, and upsert those that are now valid and not superseded.

    Valid messages are released from quarantine. They keep their log positions, so they never
    overwrite a newer update and retrying is idempotent. Stop the table's consumer before running.

    Args:
        aliases: A mapping from each incorrect field name to the correct raw field name.

    Returns:
        One row per message with its position, key, `errors` and `outcome`: 'rejected',
        'superseded' (by a later message), 'replaced' or 'inserted'.
    """
    spec = quarantine.spec
    key = quarantine.spec.key
    position = struct(*POSITION_COLUMNS)
    parsed = parse_with_repaired_names(
        repartition_small_input(quarantine.read()), spec, aliases
    )
    validated = materialize_as_parquet(
        validate_raw(parsed, spec).select(
            *POSITION_COLUMNS, key, *spec.fed_values, "accepted", "errors"
        )
    )
    latest_updates = materialize_as_parquet(
        feed.get_latest_updates(accepted_rows(validated, spec, POSITION_COLUMNS), spec)
    )

    existing = table.read_with_order().join(latest_updates, key, "left_semi")
    latest_positions = materialize_as_parquet(
        latest_updates.join(
            existing.select(key, position.alias("held")), key, "left"
        ).select(
            key,
            isnotnull("held").alias("was_held"),
            greatest(position, "held").alias("latest"),
        )
    )
    outcome = (
        when(~col("accepted"), "rejected")
        .when(position < col("latest"), "superseded")
        .when(col("was_held"), "replaced")
        .otherwise("inserted")
    )
    joined = salted_join(
        validated, latest_positions, key, spread_by="msg_offset", how="left"
    )
    if not latest_updates.isEmpty():
        table.upsert_newer(latest_updates)
    return quarantine.release(
        joined.select(*POSITION_COLUMNS, key, "errors", outcome.alias("outcome"))
    )
