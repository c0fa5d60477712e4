"""Executor-side steps of `substring_dedup`: extract anchors, sort shards and merge sorted runs.

The corpus has one anchor every few dozen bytes. Anchors are shuffled as compressed blocks, one per
bucket, which takes a fraction of the space and time of shuffling them as individual rows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql.pandas.types import from_arrow_schema

from tarmac.llm.batches import (
    chunk_by_size,
    concat_ranges,
    iter_rows,
    run_starts,
    mix64,
    sliding_uint64_words,
)
from tarmac.llm.suffix_array import (
    SEPARATOR,
    compute_lcp_array,
    distance_to_separator,
    invert_permutation,
    suffix_array,
)
from tarmac.tasks import Batches

BatchTransform = Callable[[Batches], Batches]

# Hash text in chunks that fit in the CPU cache.
HASHED_BYTES_AT_ONCE = 2**15
# At 100 TB, about 1% of anchors pass the prefilter through hash collisions, which is harmless.
SCREENING_BITS = 48
ANCHORS_PER_BATCH = 500_000
TEXT_BUFFER_BYTES = 16 * 2**20
ANCHORS_PER_SHARD = 8192

# Each row holds either a block of `records` or a duplicate span being passed downstream.
_SHUFFLE_BLOCK_ARROW_SCHEMA = pa.schema(
    [
        ("bucket", pa.int32()),
        ("records", pa.binary()),
        ("id", pa.int64()),
        ("variant", pa.int32()),
        ("start", pa.int64()),
        ("end", pa.int64()),
    ]
)
SHUFFLE_BLOCK_SCHEMA = from_arrow_schema(_SHUFFLE_BLOCK_ARROW_SCHEMA)
SHARED_ANCHORS_SCHEMA = "id long, variant int, place long, slot int"

# The windows of an anchor at byte offset `at` cover the range [`at` - `before`, `at` + `after`).
_POSITION_DTYPE = np.dtype([("after", "<i2"), ("before", "<i2"), ("at", "<i4")])
_ORIGIN_FIELDS = [("id", "<i8"), ("variant", "<i4"), *_POSITION_DTYPE.descr]
_ANCHOR_DTYPE = np.dtype([*_ORIGIN_FIELDS, ("hash", "<u8"), ("shared", "?")])


@dataclass(frozen=True)
class WindowSizes:
    """Sizes derived from `length`, the minimum length of a duplicate substring."""

    length: int

    @property
    def anchor(self) -> int:
        """Anchor length in bytes. Longer anchors have fewer chance matches but are more numerous."""
        return min(max(self.length // 3, 1), 32)

    @property
    def reach(self) -> int:
        """Maximum number of bytes a window can start before its anchor."""
        return self.length - self.anchor

    @property
    def suffix_type(self) -> np.dtype:
        """Record dtype for the suffix at an anchor. Its `context` starts `reach` bytes earlier."""
        return np.dtype(
            [*_ORIGIN_FIELDS, ("context", "u1", (self.reach + self.length,))]
        )

    def slots(self, suffixes: np.ndarray, width: int) -> np.ndarray:
        """Hash the first `width` bytes of each suffix to a slot."""
        prefixes = suffixes["context"][:, self.reach : self.reach + width]
        return _hashes_to_slots(_hashes(prefixes.ravel(), width, step=width))


@dataclass(frozen=True)
class BucketRouting:
    """The total number of `buckets` and the number of `salts` for each hot slot."""

    buckets: int
    salts: dict[int, int]

    def salts_of(self, slots: np.ndarray) -> np.ndarray:
        hot_slots, salt_counts = np.array([(-1, 1), *sorted(self.salts.items())]).T
        indices = np.searchsorted(hot_slots, slots, "right") - 1
        return np.where(hot_slots[indices] == slots, salt_counts[indices], 1)

    def buckets_of(self, slots: np.ndarray, records: np.ndarray) -> np.ndarray:
        return (slots + _origin_salt(records) % self.salts_of(slots)) % self.buckets


def list_anchors(sizes: WindowSizes, num_buckets: int) -> BatchTransform:
    """Build a transform from (id, variant, text) rows to shuffle blocks of anchors.

    One occurrence of each hash per batch is bucketed by hash, so equal hashes from different
    batches reach the same bucket.
    """

    def iter_segments(batches: Batches) -> Iterator[tuple]:
        for doc_id, variant, text in iter_rows(batches):
            for start in range(0, len(text) - sizes.length + 1, HASHED_BYTES_AT_ONCE):
                end = start + HASHED_BYTES_AT_ONCE + sizes.length - 1
                yield doc_id, variant, start, text[start:end]

    def transform(batches: Batches) -> Batches:
        chunks = chunk_by_size(
            iter_segments(batches), lambda row: len(row[-1]), HASHED_BYTES_AT_ONCE
        )
        anchor_chunks = (_find_anchors(chunk, sizes) for chunk in chunks)
        for anchors in map(
            np.concatenate, chunk_by_size(anchor_chunks, len, ANCHORS_PER_BATCH)
        ):
            # A hash's own bucket needs only one occurrence. Salt the others to avoid skew.
            partition_keys = _origin_salt(anchors)
            representatives = _mark_shared(anchors)
            partition_keys[representatives] = _hashes_to_slots(
                anchors["hash"][representatives]
            )
            yield _pack_shuffle_blocks(anchors, partition_keys % num_buckets)

    return transform


def keep_shared(batches: Batches) -> Batches:
    """Unpack one bucket's blocks and yield its recurring anchors as `SHARED_ANCHORS_SCHEMA` rows."""
    if anchor_chunks := [
        _unpack_shuffle_block(records, _ANCHOR_DTYPE)
        for _, records in iter_rows(batches)
    ]:
        _mark_shared(anchors := np.concatenate(anchor_chunks))
        anchors = anchors[anchors["shared"]]
        anchors = anchors.take(np.argsort(anchors["id"], kind="stable"))
        packed_positions = (
            anchors[list(_POSITION_DTYPE.names)].astype(_POSITION_DTYPE).view("<i8")
        )
        slots = _hashes_to_slots(anchors["hash"]).astype(np.int32)
        columns = anchors["id"], anchors["variant"], packed_positions, slots
        yield pa.record_batch(
            list(map(pa.array, columns)), ["id", "variant", "place", "slot"]
        )


def sort_shards(sizes: WindowSizes, routing: BucketRouting) -> BatchTransform:
    """Build a transform that yields the duplicate spans and sorted runs of each shard.

    Its input is sorted documents with the positions of their shared anchors.
    """

    def transform(batches: Batches) -> Batches:
        distinct_docs = (
            next(duplicates)
            for _, duplicates in groupby(iter_rows(batches), lambda row: row[:2])
        )
        candidate_docs = (row for row in distinct_docs if row[3])
        for rows in chunk_by_size(
            candidate_docs, lambda row: len(row[2]), TEXT_BUFFER_BYTES
        ):
            ids, variants, texts, packed_positions = zip(*rows)
            counts = list(map(len, packed_positions))
            anchors = np.empty(sum(counts), _ORIGIN_FIELDS)
            anchors["id"], anchors["variant"] = np.repeat(ids, counts), np.repeat(
                variants, counts
            )
            anchors[list(_POSITION_DTYPE.names)] = np.concatenate(
                packed_positions
            ).view(_POSITION_DTYPE)
            data = np.frombuffer(b"".join([*texts, b" "]), np.uint8)
            data_offsets = anchors["at"] + np.repeat(
                np.cumsum([0, *map(len, texts[:-1])]), counts
            )
            by_start = np.argsort(data_offsets - anchors["before"])
            for shard in np.array_split(
                by_start, math.ceil(len(anchors) / ANCHORS_PER_SHARD)
            ):
                yield from _sort_shard(
                    data, anchors[shard], data_offsets[shard], sizes, routing
                )

    return transform


def merge_runs(
    sizes: WindowSizes, routing: BucketRouting, next_routing: BucketRouting
) -> BatchTransform:
    """Build a transform that merges one bucket's sorted runs and yields duplicate spans.

    The remaining windows of hot anchors are emitted as new runs for the next merge pass.
    """

    def transform(batches: Batches) -> Batches:
        runs = []
        for batch in batches:
            blocks = batch["records"].drop_null().to_pylist()
            runs += [
                _unpack_shuffle_block(block, sizes.suffix_type) for block in blocks
            ]
            yield batch.filter(batch["records"].is_null())
        if not runs:
            return
        suffixes = _merge(runs, sizes)
        has_window, is_duplicate = _find_repeated_windows(suffixes, sizes)
        # All windows of an anchor overlap, so its duplicate windows form a single span.
        matches = np.flatnonzero(is_duplicate.any(axis=0))
        first_start = (
            suffixes["at"][matches]
            - sizes.reach
            + is_duplicate[:, matches].argmax(axis=0)
        )
        last_start = suffixes["at"][matches] - is_duplicate[::-1, matches].argmax(
            axis=0
        )
        yield _build_span_batch(
            suffixes.take(matches), first_start, last_start + sizes.length, next_routing
        )

        is_hot = routing.salts_of(sizes.slots(suffixes, sizes.anchor)) > 1
        starts, suffix_idx = np.nonzero(has_window & ~is_duplicate & is_hot)
        for chunk in np.array_split(
            np.arange(len(suffix_idx)), len(suffix_idx) // len(suffixes) + 1
        ):
            window_records = _build_single_window_run(
                suffixes.take(suffix_idx[chunk]), starts[chunk], sizes
            )
            slots = sizes.slots(window_records, sizes.length)
            yield _pack_shuffle_blocks(
                window_records, next_routing.buckets_of(slots, window_records)
            )

    return transform


def _find_anchors(segments: list[tuple], sizes: WindowSizes) -> np.ndarray:
    """Return the anchors of all windows in the given (id, variant, start, text) segments."""
    ids, variants, starts, texts = zip(*segments)
    lengths = np.array(list(map(len, texts)))
    offsets = np.cumsum(lengths) - lengths
    hashes = _hashes(np.frombuffer(b"".join(texts), np.uint8), sizes.anchor)

    # Sliding-window minimum by doubling. The low bits hold the position, so ties go to the leftmost.
    position_mask = np.uint64(2**32 - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, sizes.reach + 1 - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    ends = offsets + lengths - sizes.length + 1
    is_boundary = np.append(run_starts(minimizers), True)
    is_boundary[offsets] = is_boundary[ends] = True
    boundaries = np.flatnonzero(is_boundary)
    segment_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_segment = boundaries[:-1] < ends[segment_idx]
    first = boundaries[:-1][in_segment]
    stop = boundaries[1:][in_segment]
    segment_idx = segment_idx[in_segment]

    positions = (minimizers[first] & position_mask).view(np.int64)
    anchors = np.zeros(len(positions), _ANCHOR_DTYPE)
    anchors["id"], anchors["variant"] = np.take(ids, segment_idx), np.take(
        variants, segment_idx
    )
    anchors["at"] = positions + (starts - offsets)[segment_idx]
    anchors["hash"] = mix64(hashes[positions]) >> np.uint64(64 - SCREENING_BITS)
    anchors["before"], anchors["after"] = (
        positions - first,
        stop - 1 + sizes.length - positions,
    )
    return anchors


def _mark_shared(anchors: np.ndarray) -> np.ndarray:
    """Set `shared` in place on anchors whose hash recurs, and return one index per distinct hash."""
    by_hash = np.argsort(anchors["hash"])
    is_group_start = run_starts(anchors["hash"][by_hash])
    anchors["shared"][
        by_hash[~(is_group_start & np.append(is_group_start[1:], True))]
    ] = True
    return by_hash[is_group_start]


def _sort_shard(
    data: np.ndarray,
    anchors: np.ndarray,
    data_offsets: np.ndarray,
    sizes: WindowSizes,
    routing: BucketRouting,
) -> Batches:
    """Yield the duplicate spans in the passages around `anchors`, then the run left to merge."""
    starts = data_offsets - anchors["before"]
    ends = data_offsets + anchors["after"]
    is_passage_start = np.append(True, starts[1:] >= ends[:-1])
    lengths = ends[np.append(is_passage_start[1:], True)] - starts[is_passage_start] + 1
    passage_offsets = np.cumsum(lengths) - lengths
    text = data[concat_ranges(starts[is_passage_start], lengths)]
    symbols = text + np.uint16(1)
    symbols[passage_offsets + lengths - 1] = SEPARATOR
    shard_offsets = (
        data_offsets
        + (passage_offsets - starts[is_passage_start])[np.cumsum(is_passage_start) - 1]
    )

    order = suffix_array(symbols, sizes.length)
    is_group_start = compute_lcp_array(symbols, order, sizes.length) < sizes.length
    is_duplicate = np.ones(len(order), bool)
    is_duplicate[np.minimum.reduceat(order, np.flatnonzero(is_group_start))] = False

    first, stop = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    anchor_idx = np.flatnonzero(is_passage_start)[
        np.searchsorted(passage_offsets, first, "right") - 1
    ]
    shift = anchors["at"][anchor_idx] - shard_offsets[anchor_idx]
    yield _build_span_batch(
        anchors[anchor_idx], first + shift, stop - 1 + sizes.length + shift, routing
    )

    cumulative_distinct = np.append(0, np.cumsum(~is_duplicate))
    last_window_starts = shard_offsets + anchors["after"] - sizes.length
    remaining = np.flatnonzero(
        cumulative_distinct[last_window_starts + 1]
        > cumulative_distinct[shard_offsets - anchors["before"]]
    )
    remaining = remaining[
        np.argsort(invert_permutation(order)[shard_offsets[remaining]])
    ]
    context_offsets = np.arange(-sizes.reach, sizes.length, dtype=np.int16)
    suffix_lengths = np.minimum(
        distance_to_separator(symbols)[shard_offsets[remaining]], sizes.length
    )
    context_mask = (context_offsets >= -anchors["before"][remaining, None]) & (
        context_offsets < suffix_lengths.astype(np.int16)[:, None]
    )
    padded = np.pad(text, (sizes.reach, sizes.length))
    suffixes = np.empty(len(remaining), sizes.suffix_type)
    suffixes[list(anchors.dtype.names)] = anchors[remaining]
    suffixes["context"] = (
        sliding_window_view(padded, len(context_offsets))[shard_offsets[remaining]]
        * context_mask
    )
    yield _pack_shuffle_blocks(
        suffixes, routing.buckets_of(sizes.slots(suffixes, sizes.anchor), suffixes)
    )


def _merge(runs: list[np.ndarray], sizes: WindowSizes) -> np.ndarray:
    """Merge sorted runs pairwise into one, using binary search to find the insertion points."""
    run_ends = np.cumsum(list(map(len, runs)))
    suffixes = np.concatenate(runs)
    runs.clear()
    keys = _as_strings(suffixes["context"][:, sizes.reach :])
    queue = np.split(np.arange(len(suffixes)), run_ends[:-1])
    for i in range(0, 2 * len(run_ends) - 2, 2):
        left, right = queue[i : i + 2]
        queue.append(
            np.insert(left, np.searchsorted(keys.take(left), keys.take(right)), right)
        )
    return suffixes.take(queue[-1])


def _find_repeated_windows(
    suffixes: np.ndarray, sizes: WindowSizes
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the windows that belong to each suffix and of those that are duplicates.

    Both masks are indexed by window start within the context, then by sorted suffix.

    Two windows are equal if they match both forward and backward from the anchor. Forward matches
    are adjacent in the input order, and backward matches are adjacent when sorted by the reversed
    context.
    """
    forward = suffixes["context"][:, sizes.reach :]
    backward = suffixes["context"][:, sizes.length - 1 :: -1]
    backward_order = np.argsort(_as_strings(backward))
    forward_lcp = _common_prefix_lengths(forward)
    backward_lcp = _common_prefix_lengths(backward[backward_order])
    backward_ranks = invert_permutation(backward_order)
    corpus_ranks = invert_permutation(
        np.lexsort((suffixes["at"], suffixes["variant"], suffixes["id"]))
    )

    anchor_offsets = np.arange(sizes.reach, -1, -1, dtype=np.int16)
    before = suffixes["before"].copy()
    after = suffixes["after"].copy()
    has_window = (before >= anchor_offsets[:, None]) & (
        after >= sizes.length - anchor_offsets[:, None]
    )
    is_duplicate = np.zeros_like(has_window)
    for start, anchor_offset in enumerate(anchor_offsets):
        suffix_idx = np.flatnonzero(has_window[start])
        if not len(suffix_idx):
            continue
        group_ids = (
            np.cumsum(forward_lcp < sizes.length - anchor_offset)[suffix_idx] << 32
        )
        group_ids |= np.cumsum(backward_lcp < sizes.anchor + anchor_offset)[
            backward_ranks[suffix_idx]
        ]
        by_group = np.argsort(group_ids, kind="stable")
        suffix_idx = suffix_idx[by_group]
        is_group_start = run_starts(group_ids[by_group])
        min_ranks = np.minimum.reduceat(
            corpus_ranks[suffix_idx], np.flatnonzero(is_group_start)
        )
        is_duplicate[start, suffix_idx] = (
            corpus_ranks[suffix_idx] > min_ranks[np.cumsum(is_group_start) - 1]
        )
    return has_window, is_duplicate


def _build_single_window_run(
    suffixes: np.ndarray, starts: np.ndarray, sizes: WindowSizes
) -> np.ndarray:
    """Extract one window per suffix into its own suffix record and return them as a sorted run."""
    windows = sliding_window_view(suffixes["context"], sizes.length, axis=1)
    window_records = np.zeros(len(suffixes), suffixes.dtype)
    window_records[["id", "variant"]] = suffixes[["id", "variant"]]
    window_records["at"], window_records["after"] = (
        suffixes["at"] - sizes.reach + starts,
        sizes.length,
    )
    window_records["context"][:, sizes.reach :] = texts = windows[
        np.arange(len(suffixes)), starts
    ]
    return window_records.take(np.argsort(_as_strings(texts)))


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the number of leading bytes each row shares with the previous row."""
    is_mismatch = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=is_mismatch[1:, :-1])
    return is_mismatch.argmax(axis=1).astype(np.int16)


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _hashes(data: np.ndarray, width: int, step: int = 1) -> np.ndarray:
    """Hash the `width` bytes starting at every `step`-th position."""
    words = sliding_uint64_words(data)
    count = max(len(data) - width + 1, 0)
    if width < 8:
        words = words << np.uint64(8 * (8 - width))
    hashes = np.uint64(width)
    for offset in (*range(0, width - 8, 8), max(width - 8, 0)):
        hashes = mix64(hashes + words[offset : offset + count : step])
    return hashes


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    """Rehash to uniformly distributed 31-bit slots, since anchor selection favors small hashes."""
    return (mix64(hashes) >> np.uint64(33)).view(np.int64)


def _origin_salt(records: np.ndarray) -> np.ndarray:
    """Derive a salt from each record's document id and offset, independent of its text."""
    return _hashes_to_slots(
        mix64(records["id"].astype(np.uint64)) + records["at"].astype(np.uint64)
    )


def _build_span_batch(
    origins: np.ndarray, starts: np.ndarray, ends: np.ndarray, routing: BucketRouting
) -> pa.RecordBatch:
    buckets = _origin_salt(origins) % routing.buckets
    null_records = pa.nulls(len(origins), pa.binary())
    columns = [buckets, null_records, origins["id"], origins["variant"], starts, ends]
    return pa.record_batch(columns, schema=_SHUFFLE_BLOCK_ARROW_SCHEMA)


def _pack_shuffle_blocks(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one compressed columnar block per bucket, preserving their order."""
    by_bucket = np.argsort(buckets, kind="stable")
    bucket_ids, starts = np.unique(buckets[by_bucket], return_index=True)
    fields = [records[name][by_bucket] for name in records.dtype.names]
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        compressor.compress(b"".join(field[start:stop].tobytes() for field in fields))
        for start, stop in zip(starts, [*starts[1:], None])
    ]
    null_span_columns = [
        pa.nulls(len(blocks), field.type)
        for field in list(_SHUFFLE_BLOCK_ARROW_SCHEMA)[2:]
    ]
    return pa.record_batch(
        [bucket_ids, blocks, *null_span_columns], schema=_SHUFFLE_BLOCK_ARROW_SCHEMA
    )


def _unpack_shuffle_block(block: bytes, record_type: np.dtype) -> np.ndarray:
    data = zstandard.decompress(block)
    records = np.empty(len(data) // record_type.itemsize, record_type)
    for name, (field_type, offset) in record_type.fields.items():
        records[name] = np.frombuffer(
            data, field_type, len(records), offset * len(records)
        )
    return records
