"""Token counts per field or section of a document.

Tokenizing each section separately gives wrong counts, because tokens can cross section boundaries.
Instead, each document is tokenized once in full, and the character spans of its tokens are
interval-joined to its sections. Both are sorted and belong to the same row, so the join is a binary
search within the task and tokens are never shuffled.
"""

import enum
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    length,
    lit,
    regexp_extract,
    struct,
)

from tarmac.llm.batches import (
    batched_udf,
    broadcast,
    chunk_by_size,
    concat_ranges,
    run_starts,
)
from tarmac.llm.corpus import to_utf8_bytes
from tarmac.llm.tokenizing import JsonTokenizer, RankTokenizer, load_tokenizer
from tarmac.operators.skew import repartition_small_input

SECTIONS_SCHEMA = "array<struct<name: string, start: long, end: long>>"
COUNTS_SCHEMA = (
    "n_tokens long, n_crossing long, n_unattributed long, "
    "sections array<struct<name: string, start: long, end: long, n_tokens: long>>"
)
JOIN_BATCH_CHARS = 2**17


class BoundaryRule(enum.Enum):
    """Rule for assigning a token that overlaps multiple sections."""

    FIRST = "first"
    LAST = "last"
    # The section with the largest character overlap. Ties go to the first.
    MAJORITY = "majority"


def count_tokens(
    docs: DataFrame,
    sections: Column,
    tokenizer_path: str,
    rule: BoundaryRule = BoundaryRule.MAJORITY,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_crossing`, `n_unattributed` and `sections` for each document.

    Every token is counted exactly once: in the `n_tokens` of one of the returned `sections`, or in
    `n_unattributed` if it overlaps none. `n_crossing` counts the tokens that overlap multiple
    sections, which are assigned according to `rule`.

    Null text and null sections are treated as empty. Sections are returned sorted and clipped to
    the text. Where sections overlap, the one that starts first keeps the overlap, and a section
    with a null bound is empty. Duplicate rows are preserved. Empty input produces empty output.

    Args:
        sections: Named code point ranges in `text`, of type `SECTIONS_SCHEMA`, such as those
            returned by `prose_sections` and `join_fields`.
        tokenizer_path: Path of the file to pass to `load_tokenizer`.
    """
    tokenizer = broadcast(docs.sparkSession, load_tokenizer(tokenizer_path))

    def count_batch(texts: list[bytes], section_lists: list) -> Iterator[tuple]:
        rows = zip((text.decode(errors="replace") for text in texts), section_lists)
        for chunk in chunk_by_size(rows, lambda row: len(row[0]), JOIN_BATCH_CHARS):
            yield from _count_batch_tokens(chunk, tokenizer.value, rule)

    counts = batched_udf(count_batch, COUNTS_SCHEMA)(
        to_utf8_bytes("text"), sections.cast(SECTIONS_SCHEMA)
    )
    return (
        repartition_small_input(docs)
        .select("doc_id", counts.alias("counts"))
        .select("doc_id", "counts.*")
    )


def join_fields(
    fields: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate `fields` and return the text and its sections. Nulls are treated as empty."""
    texts = [coalesce(value.cast("string"), lit("")) for value in fields.values()]
    sections, start = [], lit(0)
    for name, text in zip(fields, texts):
        sections.append(_section_struct(name, start, start + length(text)))
        start += length(text) + len(separator)
    return concat_ws(separator, *texts), array(*sections)


def prose_sections(text: Column) -> Column:
    """Split plain text into the `opening` sentence, the rest of the `lead` paragraph and the `body`.

    Each section includes its trailing whitespace, so together they cover the whole text.
    """
    lead = regexp_extract(text, r"\A[^\n]*\n?", 0)
    opening = regexp_extract(lead, r"(?s)\A.*?(?:[.!?] |\z)", 0)
    spans = pairwise([lit(0), length(opening), length(lead), length(text)])
    return array(
        *(
            _section_struct(name, *span)
            for name, span in zip(("opening", "lead", "body"), spans)
        )
    )


def _section_struct(name: str, start: Column, end: Column) -> Column:
    return struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))


def _count_batch_tokens(
    rows: list[tuple], tokenizer: JsonTokenizer | RankTokenizer, rule: BoundaryRule
) -> Iterator[tuple]:
    """Yield per-document token counts, using batch-wide offsets so one interval join suffices."""
    doc_offsets = np.cumsum([0, *(len(text) + 1 for text, _ in rows)])
    token_spans = [
        np.add(tokenizer.offsets(text), offset)
        for (text, _), offset in zip(rows, doc_offsets)
    ]
    sections = [
        _normalise_sections(raw_sections, len(text)) for text, raw_sections in rows
    ]
    bounds = [
        (offset + s, offset + e)
        for doc_sections, offset in zip(sections, doc_offsets)
        for _, s, e in doc_sections
    ]
    bounds = np.array(bounds, np.int64).reshape(-1, 2).T

    assignments, crossing = _assign_tokens_to_sections(
        np.hstack(token_spans), bounds, rule
    )
    counts = iter(
        np.bincount(assignments[assignments >= 0], minlength=bounds.shape[1]).tolist()
    )
    n_tokens = [doc_tokens.shape[1] for doc_tokens in token_spans]
    n_crossing = np.diff(np.searchsorted(crossing, np.cumsum([0, *n_tokens])))
    for total, crossing_count, doc_sections in zip(n_tokens, n_crossing, sections):
        section_counts = [(*section, next(counts)) for section in doc_sections]
        yield total, crossing_count, total - sum(
            section[-1] for section in section_counts
        ), section_counts


def _normalise_sections(
    sections: list[dict | None] | None, text_length: int
) -> list[tuple]:
    """Return sorted, non-overlapping (name, start, end) tuples clipped to the text."""
    section_tuples = [
        (name, 0, 0) if start is None or end is None else (name, start, end)
        for name, start, end in (
            section.values() for section in sections or () if section
        )
    ]
    normalised, last_end = [], 0
    for name, start, end in sorted(section_tuples, key=lambda section: section[1]):
        start = min(max(start, last_end), text_length)
        last_end = min(max(end, start), text_length)
        normalised.append((name, start, last_end))
    return normalised


def _assign_tokens_to_sections(
    token_spans: np.ndarray, sections: np.ndarray, rule: BoundaryRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index (-1 if none) and the indices of multi-section tokens."""
    non_empty = np.flatnonzero(sections[0] < sections[1])
    starts, ends = sections[:, non_empty]
    # Treat a zero-length token as covering the character at its offset.
    token_starts = token_spans[0]
    token_ends = np.maximum(token_spans[1], token_spans[0] + 1)
    first = np.searchsorted(ends, token_starts, "right")
    last = np.searchsorted(starts, token_ends, "left") - 1
    crossing = np.flatnonzero(first < last)

    assignments = np.where(
        first <= last, last if rule is BoundaryRule.LAST else first, -1
    )
    if rule is BoundaryRule.MAJORITY:
        num_overlaps = last[crossing] - first[crossing] + 1
        token_idx = np.repeat(crossing, num_overlaps)
        section_idx = concat_ranges(first[crossing], num_overlaps)
        overlap = np.minimum(token_ends[token_idx], ends[section_idx])
        overlap -= np.maximum(token_starts[token_idx], starts[section_idx])
        by_overlap = np.lexsort((-overlap, token_idx))
        assignments[crossing] = section_idx[by_overlap][run_starts(token_idx)]
    return np.append(non_empty, -1)[assignments], crossing
