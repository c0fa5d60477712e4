"""Tests that benchmark passages are matched exactly, regardless of broadcast size."""

from pyspark.sql.functions import lit

from tarmac.llm import decontamination, plans
from tarmac.llm.decontamination import (
    CONTAMINATION_SQL,
    cut_contaminated_spans,
    drop_contaminated_documents,
    find_contamination,
)
from tests.llm.samples import (
    make_documents_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.compare import assert_same_as_sql, rows

# Synthetic benchmark items.
TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, TWELVE_WORDS),
    (9, "Größe, matters"),
    (9, "Größe, matters"),
    (3, "?!"),
    (4, None),
]


def items(spark, item_rows=BENCHMARK_ITEMS):
    return spark.createDataFrame(item_rows, "item_id long, text string")


def test_matches_ignore_case_and_punctuation_and_never_span_documents(spark):
    documents = [
        (
            1,
            "So: ONE, two; three four five six seven eight_nine\nten... and größe matters!",
        ),
        (2, "one two three four five six seven eight nine"),
        (3, "ten eleven twelve GRÖSSE matters GRÖßE matters"),
    ]
    docs_df = make_documents_df(spark, documents).coalesce(1)
    contamination_df = find_contamination(docs_df, items(spark))
    assert rows(contamination_df, "doc_id", "n_words", "n_hit", "item_ids") == [
        (1, 14, 12, ["10", "9"]),
        (2, 9, 0, []),
        (3, 7, 0, []),
    ]
    clean_df = cut_contaminated_spans(
        docs_df.union(make_documents_df(spark, [(4, None)])), items(spark)
    )
    assert rows(clean_df, "doc_id", "text") == [
        (1, "So: ... and !"),
        *documents[1:],
        (4, None),
    ]


def test_sample_corpus_matches_sql(spark, sample_dir):
    assert_same_as_sql(
        plans.benchmark_overlap(spark, sample_dir), CONTAMINATION_SQL, sample_dir
    )


def test_edge_cases_match_sql_with_multiple_broadcast_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", 5000)
    item_rows = [
        *BENCHMARK_ITEMS,
        (5, random_text(5, 40)),
        (6, random_text(300, 50)),
        (None, random_text(4, 12)),
        (7, "LA"),
    ]
    corpus_dir = write_corpus(
        tmp_path, [*edge_case_documents(), (20, TWELVE_WORDS * 2, "a")], item_rows
    )
    assert_same_as_sql(
        plans.benchmark_overlap(spark, corpus_dir), CONTAMINATION_SQL, corpus_dir
    )


def test_drop_contaminated_documents_preserves_clean_rows_and_all_columns(spark):
    documents = [
        (1, TWELVE_WORDS),
        (1, "clean"),
        (None, None),
        (2, "clean"),
        (2, "clean"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, documents)).withColumn(
        "n_hit", lit(5)
    )
    clean_df = drop_contaminated_documents(docs_df, items(spark))
    assert rows(clean_df) == [row for row in rows(docs_df) if row[1] != TWELVE_WORDS]


def test_empty_benchmark_or_corpus(spark):
    docs_df = make_documents_df(spark, [(1, TWELVE_WORDS), (2, "")])
    assert rows(find_contamination(docs_df, items(spark, [])), "n_words", "n_hit") == [
        (0, 0),
        (12, 0),
    ]
    assert find_contamination(make_documents_df(spark, []), items(spark)).isEmpty()


def test_hash_collision_is_not_a_match():
    # Words are hashed by length, prefix and suffix, so these two collide.
    word, colliding_word = (
        b"abcdefgh" + middle + b"abcdefgh" for middle in (b"1", b"2")
    )
    index = decontamination.WindowHashIndex([("item", word)], 10)
    assert [
        n_hit for _, n_hit, *_ in index.scan([word, colliding_word], [None, None])
    ] == [1, 0]
