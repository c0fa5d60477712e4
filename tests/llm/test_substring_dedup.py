"""Tests for suffix arrays and substring deduplication against brute-force references."""

import hashlib
import random
from itertools import takewhile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.llm import plans, suffix_runs
from tarmac.llm.spans import merge_spans
from tarmac.llm.substring_dedup import remove_duplicate_substrings
from tarmac.llm.suffix_array import compute_lcp_array, suffix_array
from tests.llm.samples import (
    make_documents_df,
    edge_case_documents,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import rows


def dedup_by_brute_force(documents, min_length=100):
    """Return removed spans and kept bytes by document ID, using a set of all windows seen."""
    seen, results = set(), {}
    for doc_id, text in sorted(documents):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                spans.append((start, start + min_length))
            seen.add(window)
        spans = merge_spans(spans)
        bounds = [0, *(offset for span in spans for offset in span), len(data)]
        results[doc_id] = spans, b"".join(
            data[a:b] for a, b in zip(bounds[::2], bounds[1::2])
        )
    return results


def dedup_by_suffix_arrays(spark, documents, min_length=100):
    result = remove_duplicate_substrings(
        make_documents_df(spark, documents), min_length
    ).collect()
    assert len(result) == len(documents)
    return {
        row.doc_id: (list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in result
    }


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 1, 2, 2]), max_size=300),
    st.sampled_from([1, 100, 300, 70_000, 2**40]),
    st.integers(1, 80),
)
def test_suffix_and_lcp_arrays_match_brute_force(values, scale, depth):
    symbols = [scale * value for value in [*values, 0]]
    order = suffix_array(np.array(symbols), depth)
    prefixes = [(symbols[start:] + [0] * depth)[:depth] for start in order]
    assert sorted(order) == list(range(len(symbols))) and prefixes == sorted(prefixes)
    expected = [
        len(
            list(takewhile(lambda pair: pair[0] == pair[1] != 0, zip(previous, prefix)))
        )
        for previous, prefix in zip([[], *prefixes], prefixes)
    ]
    assert compute_lcp_array(np.array(symbols), order, depth).tolist() == expected


def test_min_length_is_exact_and_first_occurrence_is_kept(spark):
    passage = "".join(random.Random(1).choices("abcdefghij", k=100))
    documents = [
        (5, f"X{passage}Y"),
        (3, f"<{passage}>"),
        (7, f"({passage[:99]})"),
        (8, passage[:50]),
        (9, passage[50:]),
        (10, "z" * 150),
    ]
    actual = dedup_by_suffix_arrays(spark, documents)
    assert {doc_id: spans for doc_id, (spans, _) in actual.items() if spans} == {
        5: [(1, 101)],
        10: [(1, 150)],
    }
    assert actual[5][1] == b"XY"


@pytest.mark.parametrize("length", [100, 14, 2])
def test_matches_brute_force_with_many_shards_and_skew(
    spark, as_if_large, monkeypatch, length
):
    monkeypatch.setattr(suffix_runs, "ANCHORS_PER_SHARD", 64 if length > 2 else 4096)
    monkeypatch.setattr(suffix_runs, "HASHED_BYTES_AT_ONCE", 300)
    rng = random.Random(length)
    passages = [random_text(seed, 60) for seed in range(12)] + ["\x00" * 130, "ab" * 90]

    def sample_excerpt():
        passage = rng.choice(passages)
        return passage[rng.randrange(40) : len(passage) - rng.randrange(40)]

    texts = [
        f"{sample_excerpt()}{random_text(n, rng.randrange(30))}{sample_excerpt()}"
        for n in range(100, 180)
    ]
    # These texts share the same anchors in different contexts, so they overflow a bucket.
    hot_passage = random_text(99, 30).encode()[:97].decode(errors="ignore")
    texts += [
        "".join([*rng.choices("ab", k=6), hot_passage, *rng.choices("ab", k=6)])
        for _ in range(900)
    ]
    documents = list(zip(rng.sample(range(-5000, 5000), len(texts)), texts))
    assert dedup_by_suffix_arrays(spark, documents, length) == dedup_by_brute_force(
        documents, length
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    documents = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in documents}
    expected = [
        (
            n,
            sizes[n],
            sizes[n] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for n, (spans, kept_bytes) in dedup_by_brute_force(documents).items()
    ]
    assert rows(plans.repeated_strings(spark, sample_dir)) == expected


def test_edge_case_rows(spark):
    documents = [
        *edge_case_documents(),
        (None, random_text(4, 80)),
        (9, random_text(7, 80)),
        (10, random_text(6, 80)),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, documents))
    result = remove_duplicate_substrings(docs_df)
    assert result.columns == [*docs_df.columns, "removed_spans", "kept_bytes"]
    result = result.collect()
    assert len(result) == len(documents)
    changed = {row.doc_id: row.kept_bytes for row in result if row.removed_spans}
    assert changed == {7: b"la ", 10: b""}
    assert all(
        row.removed_spans or row.kept_bytes == (row.text or "").encode()
        for row in result
    )


def test_empty_input(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).isEmpty()
