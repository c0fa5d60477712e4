"""SimHash near-duplicate detection using an inverted index of positional bytes.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d of their eight bytes.
Candidate pairs are generated from the index and filtered by their number of matching bytes. Pairs
that meet that minimum are then verified by exact Hamming distance.

The posting list for a single byte would hold 1/256 of the corpus, so each index term combines
several positional bytes. The positions are chosen so that any 8 - d matching bytes contain at least
one full term, which rules out false negatives. Fingerprints are deduplicated before indexing, long
posting lists are split into tiles, and each task emits only enough edges to preserve connectivity.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    lower,
    lpad,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tarmac.llm.batches import batched_udf, run_starts
from tarmac.llm.corpus import row_key, to_utf8_bytes
from tarmac.operators.components import find_component_roots, compute_spanning_edges
from tarmac.operators.skew import repartition_small_input, salted_join
from tarmac.schemas import unique_column_name
from tarmac.session import materialize_as_parquet
from tarmac.tasks import Batches

SEED = 42
FINGERPRINT_BYTES = 8
# Longer posting lists are split into blocks of about this length. A tile is a pair of blocks.
BLOCK_LENGTH = 1024
SHINGLE_BATCH_SIZE = 65_536


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, the hexadecimal `fingerprint` and `component_id` for each row of `docs`.

    Two documents share an edge if their fingerprints differ in at most `max_distance` bits.
    `component_id` is the smallest id in the document's connected component, including its own.

    Null and blank texts have fingerprint zero and are matched like any other text. Duplicate rows
    are preserved. A row with a null id can connect other rows, but never supplies the component id.
    Empty input produces empty output.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        col("key.id").alias("doc_id"),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.key.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by text hash, and duplicate rows are
    reduced to one.
    """
    key_col = unique_column_name("_key", docs)
    row_number_col = unique_column_name("_copy", docs)
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = (
        _find_components(fingerprints, max_distance)
        .groupBy("root")
        .agg(F.min("first").alias("first"))
    )
    return (
        docs.withColumn(key_col, row_key("doc_id", "text"))
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(col(row_number_col) == 1)
        .join(
            representatives.select(col("first.key").alias(key_col)),
            key_col,
            "left_semi",
        )
        .drop(key_col, row_number_col)
    )


def fingerprint(text: str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer.

    The text is lowercased (A-Z only) and split on ASCII whitespace. Each shingle of `shingle_words`
    words, or all words of a shorter text, is joined with spaces and hashed with XXH64. A
    fingerprint bit is set if it is set in more than half of the hashes.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle_words}")
    return batched_udf(partial(map, partial(_simhash, shingle_words)), "long")(
        to_utf8_bytes(text)
    )


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`node`, `other`) connecting distinct `fingerprint`s within `max_distance`."""
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(f"no byte need match at a distance of {max_distance} bits")
    fingerprint_col = col("fingerprint")
    terms = [
        xxhash64(lit(mask), fingerprint_col.bitwiseAND(mask))
        for mask in _select_term_masks(max_distance)
    ]
    postings = fingerprints.select(
        explode(array(*terms)).alias("term"), fingerprint_col
    )
    hot_terms = materialize_as_parquet(
        postings.groupBy("term")
        .agg(ceil(count("*") / BLOCK_LENGTH).alias("blocks"))
        .filter(col("blocks") > 1)
    )

    num_blocks = coalesce("blocks", lit(1))
    block_id = pmod(xxhash64(fingerprint_col), num_blocks)
    tiles = transform(
        sequence(lit(1), greatest(num_blocks - 1, lit(1))),
        lambda offset: xxhash64(
            "term", sort_array(array(block_id, (block_id + offset) % num_blocks))
        ),
    )
    return (
        postings.join(hot_terms, "term", "left")
        .select(explode(tiles).alias("tile"), fingerprint_col)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            lambda batches: compute_spanning_edges(
                _verify_candidate_pairs(batches, max_distance)
            ),
            "node long, other long",
        )
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = _compute_fingerprints(docs, shingle_words)
    components = materialize_as_parquet(_find_components(fingerprints, max_distance))
    representatives = components.groupBy("root").agg(F.min("first").alias("first"))
    labeled_components = salted_join(
        components.drop("first"), representatives, "root", spread_by="fingerprint"
    )
    return salted_join(fingerprints, labeled_components, "fingerprint", spread_by="key")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize_as_parquet(
        repartition_small_input(docs.select("doc_id", "text")).select(
            row_key("doc_id", "text").alias("key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )


def _find_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the `first` document and the component `root` for each distinct `fingerprint`."""
    nulls_last = struct(isnull("key.id").alias("unnamed"), "key")
    distinct_fingerprints = materialize_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    )
    # Materialize the edges, or each task would start a second Python worker for the next step.
    edges = materialize_as_parquet(
        find_near_duplicate_edges(
            repartition_small_input(distinct_fingerprints), max_distance
        )
    )
    roots = find_component_roots(edges)
    return distinct_fingerprints.join(
        roots, col("fingerprint") == col("node"), "left"
    ).select("fingerprint", "first", coalesce("root", "fingerprint").alias("root"))


def _simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, SHINGLE_BATCH_SIZE):
        shifted = (
            words[i : i + SHINGLE_BATCH_SIZE] for i in range(start, start + width)
        )
        hashes = b"".join(
            map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "big", signed=True
    )


def _select_term_masks(max_distance: int) -> list[int]:
    """Return signed byte masks such that any pair within `max_distance` matches on at least one.

    Masks are selected by greedy set cover. With tens of billions of fingerprints, three-byte terms
    give posting lists of a few thousand entries and need a third as many terms as four bytes would.
    """
    min_matches = FINGERPRINT_BYTES - max_distance
    positions = range(FINGERPRINT_BYTES)
    uncovered = [set(match) for match in combinations(positions, min_matches)]
    term_bytes = max(min_matches - 1, min(min_matches, 3))
    candidates = [set(term) for term in combinations(positions, term_bytes)]
    masks = []
    while uncovered:
        best = max(
            candidates, key=lambda term: sum(term <= match for match in uncovered)
        )
        uncovered = [match for match in uncovered if not best <= match]
        masks.append(
            int.from_bytes(bytes(255 * (pos in best) for pos in positions), signed=True)
        )
    return masks


def _verify_candidate_pairs(
    batches: Batches, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the fingerprint pairs in each tile that are within `max_distance`.

    Comparisons are vectorized across all tiles of a batch, one index offset at a time.
    """
    for tiles, fingerprints in _rebatch_by_tile(batches):
        starts = np.flatnonzero(run_starts(tiles))
        ends = np.append(starts[1:], len(tiles))
        remaining_in_tile = np.repeat(ends, ends - starts) - np.arange(len(tiles)) - 1
        active = np.flatnonzero(remaining_in_tile)
        for offset in range(1, remaining_in_tile.max(initial=0) + 1):
            active = active[remaining_in_tile[active] >= offset]
            diff_bits = (fingerprints[active] ^ fingerprints[active + offset]).view(
                np.uint64
            )
            matching_bytes = np.bitwise_count(
                (diff_bits.view(np.uint8) == 0).view(np.uint64)
            )
            candidates = np.flatnonzero(
                matching_bytes >= FINGERPRINT_BYTES - max_distance
            )
            matches = active[
                candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
            ]
            if len(matches):
                yield np.stack([fingerprints[matches], fingerprints[matches + offset]])


def _rebatch_by_tile(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch sorted postings into two-row (tile, fingerprint) arrays without splitting a tile."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        postings = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        if postings.size:
            last_tile_start = np.searchsorted(postings[0], postings[0, -1])
            yield postings[:, :last_tile_start]
            pending = postings[:, last_tile_start:]
    yield pending
