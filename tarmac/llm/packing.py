"""Pack documents into fixed-length training sequences with little padding.

Implements shortest-pack-first histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). The packing plan is computed from the length histogram alone, which has
at most one row per possible length regardless of corpus size. Pieces are then assigned to slots by
their rank among pieces of the same length. Lengths that pack poorly, such as texts that all fill
just over half a sequence, are split further until they pack well.

    pieces = pack(tokenize_and_split(docs, vocab_path, end_id=1))
    sequences = assemble_sequences(pieces)
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    call_function,
    col,
    collect_list,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tarmac.llm.batches import broadcast, chunk_by_size, iter_rows
from tarmac.llm.corpus import to_utf8_bytes
from tarmac.llm.tokenizing import ID_TYPE, load_tokenizer
from tarmac.operators.skew import repartition_small_input
from tarmac.operators.split_window import SplitWindow, row_number
from tarmac.session import IterationCheckpoint
from tarmac.tasks import Batches

SEQUENCE_CAPACITY = 2048
MAX_PADDING_RATIO = 0.01
# Bytes of text to tokenize per batch.
TOKENIZE_BATCH_BYTES = 2**22

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "packs",
    "copies",
    "first_sequence",
    "first_offset",
)


@dataclass(frozen=True, order=True)
class Pattern:
    """A layout of piece lengths within a sequence, and the number of sequences that use it.

    Attributes:
        used: Number of tokens in each sequence, excluding padding.
        runs: The piece lengths in order, run-length encoded as (length, count).
    """

    used: int
    runs: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, copies: int, packs: int) -> "Pattern":
        """Return a pattern for `packs` sequences with `copies` pieces of `length` appended.

        `length` must not exceed any length already in the pattern.
        """
        runs, existing_copies = self.runs, 0
        if runs and runs[-1][0] == length:
            runs, existing_copies = runs[:-1], runs[-1][1]
        return Pattern(
            self.used + copies * length,
            (*runs, (length, existing_copies + copies)),
            packs,
        )


def tokenize_and_split(
    docs: DataFrame, vocab_path: str, end_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and split documents longer than `capacity`.

    Each piece has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and
    `ids`, encoded as little-endian uint32. Null or empty text produces only the end id.
    Duplicate rows and rows with a null id are treated as ordinary documents.

    Args:
        vocab_path: Path of the vocabulary file passed to `load_tokenizer`.
    """
    tokenizer = broadcast(docs.sparkSession, load_tokenizer(vocab_path))
    bytes_per_id = ID_TYPE.itemsize
    end_bytes = end_id.to_bytes(bytes_per_id, "little")
    int_fields = [
        (name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")
    ]
    piece_type = pa.struct([*int_fields, ("ids", pa.binary())])

    def split_document(doc_id: int, ids: bytes) -> Iterator[tuple]:
        doc_tokens = len(ids) // bytes_per_id
        for start in range(0, doc_tokens, capacity):
            piece = ids[bytes_per_id * start : bytes_per_id * (start + capacity)]
            yield doc_id, start, len(piece) // bytes_per_id, doc_tokens, piece

    def tokenize_partition(batches: Batches) -> Batches:
        for rows in chunk_by_size(
            iter_rows(batches), lambda row: len(row[1]) + 8, TOKENIZE_BATCH_BYTES
        ):
            doc_ids, texts = zip(*rows)
            encoded = zip(doc_ids, tokenizer.value.ids(texts))
            pieces = [
                piece
                for doc_id, ids in encoded
                for piece in split_document(doc_id, ids + end_bytes)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(pieces, piece_type))
        # The worker outlives the task and would otherwise hold on to this memory while idle.
        pa.default_memory_pool().release_unused()

    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes("text").alias("text"))
    return repartition_small_input(texts).mapInArrow(tokenize_partition, PIECES_SCHEMA)


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    max_padding: float = MAX_PADDING_RATIO,
    in_place_of_ids: Column | None = None,
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece (`doc_id`, `start`, `length`).

    Sequences are numbered from 0, and their pieces are contiguous from offset 0. Other columns are
    passed through, so drop any that aren't needed. Pieces of equal length are assigned in `doc_id`
    and `start` order; duplicate rows each get their own position. Empty input produces empty
    output.

    Args:
        max_padding: Maximum fraction of total capacity that may be padding, plus an allowance of
            one sequence. If exceeded, `pieces` is read again and some pieces are split, along with
            their `ids` if present. Set to 1 to disable splitting.
        in_place_of_ids: An expression over the final `ids`, such as a checksum, to store instead
            of them.

    Raises:
        ValueError: If a length is null, or not between 1 and `capacity`.
    """

    def select_checkpoint_columns(df: DataFrame) -> DataFrame:
        df = df.drop("sequence_id", "offset")
        return (
            df
            if in_place_of_ids is None
            else df.select("*", in_place_of_ids).drop("ids")
        )

    checkpoint = IterationCheckpoint(select_checkpoint_columns(pieces))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(checkpoint.rows.groupBy(valid_length).agg(F.count("*")).collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    splits, patterns = plan_splits(histogram, capacity, max_padding)
    if any(len(lengths) > 1 for lengths in splits.values()):
        checkpoint.advance(select_checkpoint_columns(_apply_splits(pieces, splits)))
    materialized = checkpoint.rows

    # Full-length pieces may dominate the corpus, so avoid ranking any one length in a single task.
    length_window = SplitWindow(["length"], ["doc_id", "start"])
    nested = materialized.select(
        "length", "doc_id", "start", struct("*").alias("piece")
    )
    ranked = length_window.with_columns(
        length_window.split(nested), number=row_number()
    )

    # Safe to broadcast: the capacity bounds the number of slots (see `shortest_pack_first`).
    slots = _create_lookup_df(pieces.sparkSession, _iter_slots(patterns), SLOT_COLUMNS)
    rank_in_slot = col("number") - 1 - col("first_rank")
    packs = col("packs")
    in_slot = (col("length") == col("slot_length")) & rank_in_slot.between(
        0, packs * slots.copies - 1
    )
    copy_index = call_function("div", rank_in_slot, packs)
    return ranked.join(F.broadcast(slots), in_slot).select(
        "piece.*",
        (col("first_sequence") + rank_in_slot % packs).alias("sequence_id"),
        (col("first_offset") + copy_index * col("slot_length")).alias("offset"),
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Combine packed pieces into one row per `sequence_id` with `ids`, `n_tokens` and `boundaries`.

    The ids are padded to `capacity`, unless the token count is already a power of two. `boundaries`
    lists each piece's `offset`, `length` and `doc_id`, for building an attention mask.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    pieces = col("pieces")
    n_tokens = col("n_tokens")
    joined_ids = array_join(
        transform(pieces, lambda piece: piece["ids"].cast("string")), ""
    )
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    padding = lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(
                joined_ids.cast("binary"), ID_TYPE.itemsize * padded_length, padding
            ).alias("ids"),
            n_tokens,
            transform(pieces, lambda piece: piece.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )


def plan_splits(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> tuple[dict[int, list[int]], list[Pattern]]:
    """Return the sizes to split each length into to limit padding, and the resulting patterns.

    The longest pieces of the least-filled packs are split so that one more fits in a sequence, and
    the remainders fill gaps elsewhere. This repeats until the padding is within `max_padding`.
    """
    if not 0 <= max_padding <= 1:
        raise ValueError(f"max_padding must lie between 0 and 1, not {max_padding}")
    splits = {length: [length] for length in histogram}
    while True:
        counts = Counter()
        for length, count in histogram.items():
            for size in splits[length]:
                counts[size] += count
        patterns = shortest_pack_first(counts, capacity)
        padding = sum((capacity - p.used) * p.packs for p in patterns)
        excess = padding - capacity * (1 + max_padding * sum(p.packs for p in patterns))
        if excess <= 0:
            return splits, patterns

        new_splits = {}
        for pattern in reversed(patterns):
            longest, _ = pattern.runs[0]
            if excess > 0 and (head_length := capacity // (capacity // longest + 1)):
                new_splits[longest] = [head_length, longest - head_length]
                excess -= (capacity - pattern.used) * pattern.packs
        for length, sizes in splits.items():
            splits[length] = [
                new for old in sizes for new in new_splits.get(old, [old])
            ]


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Build packing patterns by adding each piece, longest first, to the shortest pack it fits.

    Identical packs are filled together. Each length splits at most one pattern or creates two, so
    there are at most twice as many patterns as distinct lengths.
    """
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(shortest.packs, remaining)
            heapq.heappush(patterns, shortest.extended(length, 1, n_assigned))
            if n_assigned < shortest.packs:
                heapq.heappush(
                    patterns, replace(shortest, packs=shortest.packs - n_assigned)
                )
            remaining -= n_assigned
        # No existing pack has room, so fill each new pack with as many of these pieces as fit.
        full_packs, remainder = divmod(remaining, capacity // length)
        for copies, packs in ((capacity // length, full_packs), (remainder, 1)):
            if copies and packs:
                heapq.heappush(
                    patterns, Pattern(copies * length, ((length, copies),), packs)
                )
    return sorted(patterns, reverse=True)


def _apply_splits(pieces: DataFrame, splits: Mapping[int, list[int]]) -> DataFrame:
    """Split each piece into the sizes planned for its length.

    The lookup table is safe to broadcast: the sequence capacity bounds both the number of lengths
    and the number of parts per length.
    """
    split_rows = (
        (length, offset, size)
        for length, sizes in splits.items()
        for offset, size in zip(accumulate(sizes, initial=0), sizes)
    )
    split_lookup = _create_lookup_df(
        pieces.sparkSession, split_rows, ("whole", "skipped", "size")
    )
    offset, size = col("skipped"), col("size")
    part = col("piece").withField("start", col("piece.start") + offset)
    if "ids" in pieces.columns:
        bytes_per_id = ID_TYPE.itemsize
        part = part.withField(
            "ids",
            substring("piece.ids", 1 + bytes_per_id * offset, bytes_per_id * size),
        )
    return (
        pieces.select(struct("*").alias("piece"))
        .join(F.broadcast(split_lookup), col("piece.length") == col("whole"))
        .select(part.withField("length", size).alias("part"))
        .select("part.*")
    )


def _create_lookup_df(
    spark: SparkSession, rows: Iterable[tuple], columns: Sequence[str]
) -> DataFrame:
    struct_array = pa.array(
        list(rows), pa.struct([(name, pa.int64()) for name in columns])
    )
    return spark.createDataFrame(pa.Table.from_struct_array(struct_array))


def _iter_slots(patterns: list[Pattern]) -> Iterator[tuple]:
    """Yield a `SLOT_COLUMNS` row for each run of each pattern, with its rank range and position."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.runs:
            yield length, next_rank[
                length
            ], pattern.packs, copies, first_sequence, offset
            next_rank[length] += pattern.packs * copies
            offset += length * copies
        first_sequence += pattern.packs
