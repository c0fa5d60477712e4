"""Remove boilerplate lines that repeat across many pages of the same host.

A navigation menu appears on most pages of one site and on none of another, so line frequency is
computed per host: the number of pages containing the line divided by the host's total page count.
Only 64-bit line hashes are counted, with partial aggregation before the shuffle.
"""

from functools import partial

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    split,
    transform,
    xxhash64,
)

from tarmac.llm.batches import batched_udf
from tarmac.llm.corpus import row_key, expand_struct
from tarmac.operators.skew import salted_join
from tarmac.schemas import unique_column_name
from tarmac.session import materialize_as_parquet

# ASCII whitespace trimmed from both ends of a line.
TRIM_CHARS = " \t\x0b\x0c\r"
# Must match the seed of Spark's xxhash64.
SEED = 42

# DuckDB SQL equivalent of `drop_boilerplate_lines` with default arguments.
TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH pages AS (
    SELECT row_number() OVER () AS page, doc_id, source, text,
           count(*) OVER (PARTITION BY source) AS host_pages, string_split(text, chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM (SELECT page, source, host_pages, unnest(lines) AS line,
                 generate_subscripts(lines, 1) AS place FROM pages)
), boilerplate AS (
    SELECT source, bare, true AS dropped FROM lines WHERE bare <> ''
    GROUP BY source, bare, host_pages
    HAVING count(DISTINCT page) >= 3 AND count(DISTINCT page) / host_pages > 0.1
), cleaned AS (
    SELECT page, count(*) AS n_lines, count(dropped) AS n_dropped_lines,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate USING (source, bare) GROUP BY page
)
SELECT doc_id, source, cleaned.text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_dropped_lines, 0) AS n_dropped_lines
FROM pages LEFT JOIN cleaned USING (page)
"""


def drop_boilerplate_lines(
    docs: DataFrame,
    host_col: str = "source",
    max_share: float = 0.1,
    min_pages: int = 3,
    with_counts: bool = True,
) -> DataFrame:
    """Remove the lines identified by `find_boilerplate_lines` from each document's `text`.

    Every occurrence is removed along with its line break; all other bytes are preserved. Rows are
    never dropped, even if their text becomes empty. Null text stays null and counts as zero lines,
    and documents with a null host are unchanged. Empty input produces empty output.

    Args:
        with_counts: Whether to add `n_lines` (the original line count) and `n_dropped_lines`.
    """
    host_key = unique_column_name("_host", docs)
    hashes_col = unique_column_name("_boilerplate", docs)
    # A host has at most (average lines per page) / max_share boilerplate lines, so this list
    # doesn't grow with its page count. Spark broadcasts the table when it is small enough.
    hashes_by_host = materialize_as_parquet(
        find_boilerplate_lines(docs, host_col, max_share, min_pages)
        .groupBy(col("host").alias(host_key))
        .agg(collect_list("line_hash").alias(hashes_col))
    )
    keyed_docs = docs.withColumn(host_key, col(host_col))
    joined = salted_join(
        keyed_docs, hashes_by_host, host_key, row_key("doc_id", "text"), how="left"
    )
    remove_lines_udf = batched_udf(
        partial(map, _remove_lines), "text binary, n_lines long, n_dropped_lines long"
    )
    result = remove_lines_udf(col("text").cast("binary"), hashes_col)
    cleaned = (
        expand_struct(joined, result)
        if with_counts
        else joined.withColumn("text", result.text)
    )
    return cleaned.withColumn("text", col("text").cast("string")).drop(
        host_key, hashes_col
    )


def find_boilerplate_lines(
    docs: DataFrame,
    host_col: str = "source",
    max_share: float = 0.1,
    min_pages: int = 3,
) -> DataFrame:
    """Find lines that appear on more than `max_share` of their host's pages.

    Returns `host`, `line_hash`, `n_pages` and `share`. Lines are trimmed before comparison, and
    blank lines are ignored. Every row counts as a page, including duplicate and empty ones, and a
    line is counted once per page.

    Args:
        min_pages: Minimum number of pages a line must appear on to be boilerplate. This protects
            small hosts, where a single page is already a large share.
    """
    if not 0 < max_share <= 1:
        raise ValueError(
            f"max_share must lie above 0 and at most at 1, not {max_share}"
        )
    pages = docs.select(col(host_col).alias("host"), "text").filter(isnotnull("host"))
    lines = transform(split("text", "\n"), lambda line: btrim(line, lit(TRIM_CHARS)))
    hashes = array_distinct(
        transform(array_remove(lines, ""), lambda line: xxhash64(line))
    )
    frequent_lines = materialize_as_parquet(
        pages.select("host", explode(hashes).alias("line_hash"))
        .groupBy("host", "line_hash")
        .agg(count("*").alias("n_pages"))
        .filter(col("n_pages") >= min_pages)
    )
    page_counts = pages.groupBy("host").agg(count("*").alias("host_pages"))
    return (
        salted_join(frequent_lines, page_counts, "host", spread_by="line_hash")
        .withColumn("share", col("n_pages") / col("host_pages"))
        .filter(col("share") > max_share)
        .drop("host_pages")
    )


def _remove_lines(text: bytes | None, hashes: list[int] | None) -> tuple:
    if text is None:
        return None, 0, 0
    if not hashes:
        return text, text.count(b"\n") + 1, 0
    hashes_to_drop = {value % 2**64 for value in hashes}
    lines = text.split(b"\n")
    kept_lines = [
        line
        for line in lines
        if xxhash.xxh64_intdigest(line.strip(), SEED) not in hashes_to_drop
    ]
    return b"\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)
