"""Detect and remove test set contamination in training documents.

Documents and test items are normalised the same way: A-Z are lower-cased, and words are runs of
digits, letters and non-ASCII characters. The test items' word windows (n-grams) are broadcast as a
hash index. Each task hashes all windows of its documents and verifies the few candidate matches
against the indexed text, so the result is exact and matching never shuffles the documents.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from tarmac.llm.batches import (
    batched_udf,
    broadcast,
    chunk_by_size,
    concat_ranges,
    mix64,
    sliding_uint64_words,
)
from tarmac.llm.corpus import to_utf8_bytes, expand_struct
from tarmac.llm.spans import SPANS_SCHEMA, merge_spans, remove_spans
from tarmac.operators.skew import repartition_small_input
from tarmac.schemas import unique_column_name
from tarmac.session import IterationCheckpoint

WINDOW_WORDS = 10
# A larger index is broadcast in shards of about this size, with one scan per shard.
MAX_BROADCAST_BYTES = 256 * 2**20
# In the worst case a window starts at every other byte and takes 32 bytes in the index.
SET_BYTES_PER_TEXT_BYTE = 17
SET_BYTES_PER_ITEM = 100
SCAN_BYTES = 2**20

# Lower-cases word bytes and maps all other bytes to a space.
NORMALISATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()

FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, hit_spans {SPANS_SCHEMA}"
)

# DuckDB reference query for the counts that `find_contamination` returns with its defaults.
CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), onward AS (
    SELECT row_id, is_item, id, n_words, place, list(word) OVER (
               PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT row_id, is_item, id, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM texts)
), item_windows AS (
    SELECT id AS item_id, words FROM onward WHERE is_item AND len(words) = least(n_words, 10)
), document_windows AS (
    SELECT row_id, place, words[1:width] AS words
    FROM onward JOIN (SELECT DISTINCT len(words) AS width FROM item_windows) ON width <= len(words)
    WHERE NOT is_item
), hits AS (
    SELECT row_id, count(DISTINCT place) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT row_id, item_id, unnest(range(place, place + len(words))) AS place
          FROM document_windows JOIN item_windows USING (words))
    GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_id) WHERE NOT is_item
"""


def find_contamination(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Match `docs` against test items, adding `n_words`, `n_hit`, `item_ids` and `hit_spans`.

    A window is `window_words` consecutive words of one of the test `items` (`item_id`, `text`), or
    all words of a shorter item. A word is a hit if it falls within a matching window. `item_ids`
    holds the distinct ids of the matched items, sorted as strings, and `hit_spans` holds the runs
    of matched words as UTF-8 byte ranges.

    Null and empty texts have no words, so such items match nothing. An item with a null id can
    match, but isn't listed. Duplicate items count once, and duplicate documents each get a row. If
    `items` is empty, nothing matches.
    """
    scanned_df, findings_col = _scan(docs, items, window_words)
    return expand_struct(scanned_df, col(findings_col)).drop(findings_col)


def drop_contaminated_documents(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of `docs` in which `find_contamination` finds no matches."""
    scanned_df, findings_col = _scan(docs, items, window_words)
    return scanned_df.filter(col(findings_col)["n_hit"] == 0).drop(findings_col)


def cut_contaminated_spans(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the spans matched by `find_contamination` from `text`, keeping all rows of `docs`."""
    scanned_df, findings_col = _scan(docs, items, window_words)
    clean_text = remove_spans(
        col("text").cast("binary"), col(findings_col)["hit_spans"]
    )
    return scanned_df.withColumn("text", clean_text.cast("string")).drop(findings_col)


class WindowHashIndex:
    """A sorted index of the test items' window hashes and their byte ranges in the item text.

    A boolean lookup table acts as a prefilter and rejects nearly all non-matching hashes.
    """

    def __init__(
        self, items: Sequence[tuple[str | None, bytes]], window_words: int
    ) -> None:
        texts = [
            b" ".join(text.translate(NORMALISATION_TABLE).split()) for _, text in items
        ]
        self._ids = [item_id for item_id, _ in items]
        self._text = b" ".join(texts)
        self._offsets = _offsets(texts)
        starts, ends = _word_bounds(self._text)
        word_offsets = np.searchsorted(starts, self._offsets)
        word_counts = np.diff(word_offsets)
        widths = np.minimum(word_counts, window_words)
        self._widths = set(widths.tolist()) - {0}

        hashes = [np.empty(0, np.uint64)]
        bounds = [np.empty((0, 2), np.uint32)]
        for width, window_hashes in self._hashes_in(self._text, starts, ends):
            item_indices = np.flatnonzero(widths == width)
            positions = concat_ranges(
                word_offsets[item_indices], word_counts[item_indices] - width + 1
            )
            hashes.append(window_hashes[positions])
            bounds.append(
                np.stack([starts[positions], ends[positions + width - 1]], 1).astype(
                    np.uint32
                )
            )
        hash_order = np.argsort(hashes := np.concatenate(hashes))
        self._hashes = hashes[hash_order]
        self._bounds = np.concatenate(bounds)[hash_order]
        bits = max((8 * len(hashes)).bit_length(), 20)
        self._shift = np.uint64(64 - bits)
        self._flags = np.zeros(2**bits, bool)
        self._flags[hashes >> self._shift] = True

    def scan(
        self, texts: list[bytes], prior_findings: list[dict | None]
    ) -> Iterator[tuple]:
        """Yield each text's findings, merged with `prior_findings` from other index shards."""
        text = b" ".join(texts).translate(NORMALISATION_TABLE)
        offsets = _offsets(texts)
        starts, ends = _word_bounds(text)
        word_offsets = np.searchsorted(starts, offsets)

        word_spans = [[] for _ in texts]
        item_ids = [set() for _ in texts]
        for doc_idx, findings in enumerate(prior_findings):
            for span in findings["hit_spans"] if findings else ():
                bounds = offsets[doc_idx] + [span["start"], span["end"]]
                word_spans[doc_idx].append(
                    tuple(np.searchsorted(starts, bounds).tolist())
                )
            item_ids[doc_idx].update(findings["item_ids"] if findings else ())
        lookup_item_ids = cache(self._items_with)
        for width, hashes in self._hashes_in(text, starts, ends):
            positions = np.flatnonzero(
                self._flags[(hashes >> self._shift).view(np.int64)]
            )
            nearest = self._hashes.take(
                np.searchsorted(self._hashes, hashes[positions]), mode="clip"
            )
            doc_indices = np.searchsorted(word_offsets, positions, "right") - 1
            is_hit = (nearest == hashes[positions]) & (
                positions + width <= word_offsets[doc_indices + 1]
            )
            for pos, doc_idx in zip(
                positions[is_hit].tolist(), doc_indices[is_hit].tolist()
            ):
                window = b" ".join(text[starts[pos] : ends[pos + width - 1]].split())
                if ids := lookup_item_ids(window, hashes[pos]):
                    word_spans[doc_idx].append((pos, pos + width))
                    item_ids[doc_idx].update(ids)

        for offset, n_words, hits, ids in zip(
            offsets, np.diff(word_offsets), word_spans, item_ids
        ):
            hits = merge_spans(hits)
            spans = [
                (starts[first] - offset, ends[stop - 1] - offset)
                for first, stop in hits
            ]
            yield n_words, sum(stop - first for first, stop in hits), sorted(
                ids - {None}
            ), spans

    def _items_with(self, window: bytes, hashed: np.uint64) -> set[str | None]:
        first, stop = (
            np.searchsorted(self._hashes, hashed, side) for side in ("left", "right")
        )
        starts = [
            start
            for start, end in self._bounds[first:stop]
            if self._text[start:end] == window
        ]
        return {
            self._ids[idx - 1]
            for idx in np.searchsorted(self._offsets, starts, "right")
        }

    def _hashes_in(
        self, text: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed window width with the hashes of the windows starting at each word."""
        chunks = sliding_uint64_words(np.frombuffer(text, np.uint8))
        lengths = ends - starts
        # A word is hashed by its length and its first and last eight bytes.
        unused_bits = (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
        heads, tails = (
            chunks[pos] << unused_bits for pos in (starts, np.maximum(ends - 8, starts))
        )
        word_hashes = window_hashes = mix64(
            mix64(heads + lengths.view(np.uint64)) + tails
        )
        for width in range(1, max(self._widths, default=0) + 1):
            if width in self._widths:
                yield width, mix64(window_hashes)
            window_hashes = (
                window_hashes[:-1] * np.uint64(1_000_003) + word_hashes[width:]
            )


def _scan(
    docs: DataFrame, items: DataFrame, window_words: int
) -> tuple[DataFrame, str]:
    """Return `docs` with a findings struct column added, and the name of that column."""
    if window_words < 1:
        raise ValueError(f"a window has at least one word, not {window_words}")
    findings_col = unique_column_name("_findings", docs)
    scanned_df = repartition_small_input(docs).withColumn(
        findings_col, lit(None).cast(f"struct<{FINDINGS_SCHEMA}>")
    )
    texts = items.select(
        col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    ).distinct()
    item_bytes = (
        SET_BYTES_PER_TEXT_BYTE * length("text").cast("long") + SET_BYTES_PER_ITEM
    )
    n_shards = math.ceil(
        (texts.agg(F.sum(item_bytes)).first()[0] or 1) / MAX_BROADCAST_BYTES
    )
    checkpoint = None
    for shard in range(n_shards):
        shard_rows = texts.filter(
            pmod(xxhash64("item_id", "text"), n_shards) == shard
        ).collect()
        broadcast_index = broadcast(
            docs.sparkSession, WindowHashIndex(shard_rows, window_words)
        )
        scan_udf = batched_udf(partial(_scan_texts, broadcast_index), FINDINGS_SCHEMA)
        scanned_df = scanned_df.withColumn(
            findings_col, scan_udf(to_utf8_bytes("text"), findings_col)
        )
        if shard < n_shards - 1:
            # Materialize this scan so that no executor holds two index shards at once.
            scanned_df = (
                checkpoint.advance(scanned_df)
                if checkpoint
                else (checkpoint := IterationCheckpoint(scanned_df)).rows
            )
            broadcast_index.destroy()
    return scanned_df, findings_col


def _scan_texts(
    shared: Broadcast, texts: list[bytes], prior_findings: list
) -> Iterator[tuple]:
    for chunk in chunk_by_size(
        zip(texts, prior_findings), lambda row: len(row[0]), SCAN_BYTES
    ):
        yield from shared.value.scan(*zip(*chunk))


def _offsets(texts: Sequence[bytes]) -> np.ndarray:
    """Return each text's start offset when joined by spaces, plus where a next text would start."""
    return np.cumsum([0, *(len(text) + 1 for text in texts)])


def _word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.frombuffer(text, np.uint8) != 0x20
    edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()
