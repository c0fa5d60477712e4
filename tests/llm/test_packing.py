"""Tests that packing preserves all tokens, respects sequence capacity and limits padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarmac.llm import plans, tokenizing
from tarmac.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack,
    plan_splits,
    shortest_pack_first,
)
from tarmac.llm.tokenizing import load_tokenizer, vocabulary_path
from tests.llm.samples import (
    make_documents_df,
    sort_rows,
    edge_case_documents,
    read_stored_rows,
    with_conflicting_columns,
)

CHUNKS_SCHEMA = "doc_id long, start long, length long"


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(plans.PACKING_VOCABULARY)


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    )


def expected_chunks(documents, encode, capacity):
    for doc_id, text, *_ in documents:
        ids = np.append(encode(text), np.uint32(1))
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids), ids[start : start + capacity].tobytes()


def sequence_lengths(chunks):
    """Return each sequence's length, asserting that its chunks are contiguous from offset 0."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)))
def test_histogram_packing_matches_per_chunk_packing(histogram):
    packs = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        packs.sort()
        packs.append(
            length + (packs.pop(0) if packs and packs[0] + length <= 40 else 0)
        )

    patterns = shortest_pack_first(histogram, 40)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: copies * pattern.packs for length, copies in pattern.runs}
        )
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)
    assert sorted(
        pattern.used for pattern in patterns for _ in range(pattern.packs)
    ) == sorted(packs)


def test_plan_size_is_bounded_for_trillions_of_chunks():
    patterns = shortest_pack_first(
        {n: 10**12 // (n + 50) for n in range(1, 2049)}, 2048
    )
    assert len(patterns) <= 4096


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 97), st.integers(1, 10**9)),
    st.sampled_from([0, 0.01, 1]),
)
def test_splits_keep_padding_within_limit_for_any_histogram(histogram, max_padding):
    splits, patterns = plan_splits(histogram, 97, max_padding)
    assert all(
        sum(splits[length]) == length and min(splits[length]) > 0
        for length in histogram
    )
    total_tokens = sum(length * count for length, count in histogram.items())
    assert sum(pattern.used * pattern.packs for pattern in patterns) == total_tokens
    total_capacity = 97 * sum(pattern.packs for pattern in patterns)
    assert total_capacity - total_tokens <= 97 + max_padding * total_capacity


def test_chunks_are_not_split_when_padding_is_within_limit():
    assert plan_splits({1100: 500, 940: 500}, 2048, 0.01)[0] == {
        1100: [1100],
        940: [940],
    }
    assert plan_splits({1100: 500}, 2048, 1)[0] == {1100: [1100]}


def test_documents_just_over_half_capacity_pack_efficiently(spark, plain_ids):
    documents = [
        (n, " ".join("abcde"[i * n % 5] for i in range(1100 + n % 3)))
        for n in range(200)
    ]
    chunks = plans.packing_layout(make_documents_df(spark, documents)).collect()
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 2048 and sum(lengths) > 0.98 * 2048 * len(lengths)

    ids_by_doc = {n: np.append(plain_ids(text), np.uint32(1)) for n, text in documents}
    next_start = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == next_start[chunk.doc_id]
        next_start[chunk.doc_id] += chunk.length
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
    assert next_start == {n: len(ids) for n, ids in ids_by_doc.items()}


def test_per_word_encoding_matches_full_text_encoding(
    vocabulary, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    tokenizer = load_tokenizer(vocabulary)
    fragments = [
        *" \t\n\x0b\x0c\r\x1c\x85\xa0 ́'sΣİe1.?水",
        "<|endoftext|>",
        "'ll",
        "\U0001f6eb",
    ]

    @settings(deadline=None, database=None, max_examples=400)
    @given(st.lists(st.lists(st.sampled_from(fragments)).map("".join) | st.text()))
    def assert_encodings_match(texts):
        actual = tokenizer.ids([text.encode() for text in texts])
        assert list(actual) == [plain_ids(text).tobytes() for text in texts]

    assert_encodings_match()


def test_sample_corpus_packs_efficiently_without_token_loss(
    spark, sample_dir, plain_ids
):
    chunks = plans.packed_documents(spark, sample_dir).collect()
    expected = expected_chunks(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), plain_ids, 2048
    )
    actual = sorted(
        (c.doc_id, c.start, c.doc_tokens, c.length, c.ids_crc32) for c in chunks
    )
    assert actual == sorted(
        (*metadata, len(ids) // 4, zlib.crc32(ids)) for *metadata, ids in expected
    )
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)


def test_edge_case_rows_round_trip_through_sequences(
    spark, as_if_large, vocabulary, plain_ids
):
    docs_df = with_conflicting_columns(make_documents_df(spark, edge_case_documents()))
    packed_df = pack(
        with_conflicting_columns(tokenize_and_split(docs_df, vocabulary, 1, 300)), 300
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df, 300).collect()
    }
    assert max(sequence_lengths(chunks)) <= 300
    assert sort_rows(
        (
            c.doc_id,
            c.start,
            c.doc_tokens,
            sequences[c.sequence_id][4 * c.offset :][: 4 * c.length],
        )
        for c in chunks
    ) == sort_rows(expected_chunks(edge_case_documents(), plain_ids, 300))


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    chunks = [(n, 0, n, n, b"\xff\x00\x00\x00" * n) for n in (4, 5)]
    schema = "sequence_id long, offset long, length long, doc_id long, ids binary"
    sequences = assemble_sequences(
        spark.createDataFrame(chunks, schema), 8, pad_id=7
    ).collect()
    assert sorted(np.frombuffer(row.ids, "<u4").tolist() for row in sequences) == [
        [255] * 4,
        [255] * 5 + [7] * 3,
    ]


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 0, length)], CHUNKS_SCHEMA))


def test_empty_input(spark):
    assert plans.packing_layout(make_documents_df(spark, [])).isEmpty()
