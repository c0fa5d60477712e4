"""Change detection between two versions of a record."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, equal_null, when


def changed_columns(
    before: Column, after: Column, field_names: Iterable[str]
) -> Column:
    """Return the sorted, comma-separated names of the fields that differ between two structs.

    The comparison is null-safe and treats NaN as equal to NaN.
    """
    changed = (
        when(~equal_null(before[name], after[name]), name)
        for name in sorted(field_names)
    )
    return concat_ws(",", *changed)
