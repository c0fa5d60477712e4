"""Tests for per-section token counts against a brute-force check of every token-section pair."""

import random

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tarmac.llm import plans
from tarmac.llm.token_counts import (
    SECTIONS_SCHEMA,
    BoundaryRule,
    count_tokens,
    join_fields,
    prose_sections,
)
from tarmac.llm.tokenizing import load_tokenizer, vocabulary_path
from tests.llm.samples import (
    make_documents_df,
    edge_case_documents,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import rows


@pytest.fixture(scope="module")
def ranks():
    return vocabulary_path(plans.COUNTING_VOCABULARY)


@pytest.fixture(scope="module")
def plain_offsets():
    """Provide reference offsets computed natively by `tokenizers` with the same vocabulary."""
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def count_by_brute_force(offsets, sections, rule=BoundaryRule.MAJORITY):
    counts, n_crossing = [0] * len(sections), 0
    for start, end in offsets:
        overlaps = [
            min(end, section_end) - max(start, section_start)
            for _, section_start, section_end, *_ in sections
        ]
        if overlapping := [i for i, overlap in enumerate(overlaps) if overlap > 0]:
            index_by_rule = {
                "first": overlapping[0],
                "last": overlapping[-1],
                "majority": overlaps.index(max(overlaps)),
            }
            counts[index_by_rule[rule.value]] += 1
            n_crossing += len(overlapping) > 1
    return len(offsets), n_crossing, len(offsets) - sum(counts), counts


def counts_of(row):
    return (*row[1:4], [section.n_tokens for section in row.sections])


@pytest.mark.parametrize("rule", BoundaryRule)
def test_random_sections_match_brute_force(spark, ranks, plain_offsets, rule):
    rng, documents = random.Random(3), []
    for doc_id in range(60):
        text = random_text(doc_id, rng.randrange(1, 40)) + " \U0001f6eb information"
        bounds = sorted(rng.choices(range(len(text) + 1), k=30))
        sections = [
            ("s", *span) for span in zip(bounds, bounds[1:]) if rng.random() < 0.8
        ]
        documents.append((doc_id, text, sections))
    docs_df = spark.createDataFrame(
        documents, f"doc_id long, text string, parts {SECTIONS_SCHEMA}"
    )
    actual = sorted(count_tokens(docs_df, col("parts"), ranks, rule).collect())
    expected = [
        count_by_brute_force(plain_offsets(text), parts, rule)
        for _, text, parts in documents
    ]
    assert list(map(counts_of, actual)) == expected


def test_sample_corpus_matches_brute_force(spark, sample_dir, plain_offsets):
    texts = dict(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    actual = plans.tokens_per_section(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        assert counts_of(row) == count_by_brute_force(
            plain_offsets(texts[row.doc_id]), row.sections
        )
        assert row.n_unattributed == 0


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_token_spanning_two_fields_is_counted_once(spark, vocabulary):
    fields_df = spark.sql(
        "SELECT 1 AS doc_id, 'the in' AS a, 'formation age' AS b, NULL AS c"
    )
    text, sections = join_fields({name: col(name) for name in "abc"}, separator="")
    counts_df = count_tokens(
        fields_df.withColumn("text", text), sections, vocabulary_path(vocabulary)
    )
    assert counts_of(counts_df.first()) == (3, 1, 0, [1, 2, 0])


def test_normalizes_unsorted_overlapping_and_invalid_sections(spark, ranks):
    sections = [
        ("late", 4, 99),
        None,
        ("early", -5, 7),
        ("open", None, 3),
        ("inside", 1, 2),
    ]
    documents = [(1, "one two three", sections), (2, "one two", None)]
    docs_df = spark.createDataFrame(
        documents, f"doc_id long, text string, parts {SECTIONS_SCHEMA}"
    )
    first, second = sorted(count_tokens(docs_df, col("parts"), ranks).collect())
    assert list(map(tuple, first.sections)) == [
        ("early", 0, 7, 2),
        ("open", 7, 7, 0),
        ("inside", 7, 7, 0),
        ("late", 7, 13, 1),
    ]
    assert counts_of(second) == (2, 0, 2, [])


def test_edge_case_rows(spark, ranks, plain_offsets):
    docs_df = with_conflicting_columns(make_documents_df(spark, edge_case_documents()))
    counts_df = count_tokens(docs_df, prose_sections(col("text")), ranks)
    assert sorted(rows(counts_df, "n_tokens", "n_unattributed")) == sorted(
        (len(plain_offsets(text)), 0) for _, text, _ in edge_case_documents()
    )


def test_encodes_very_long_whitespace_run(ranks):
    _, ends = load_tokenizer(ranks).offsets(" " * 1_500_000 + "end")
    assert len(ends) == 1_500_000 and ends[-1] == 1_500_003


def test_empty_input(spark, ranks):
    assert count_tokens(
        make_documents_df(spark, []), prose_sections(col("text")), ranks
    ).isEmpty()
