"""Tests for quality signals against reference SQL, and for host-level filtering."""

from pyspark.sql.functions import col, count

from tarmac.llm import plans
from tarmac.llm.quality import (
    QUALITY_VERDICTS_SQL,
    evaluate_documents,
    drop_low_quality_documents,
    compute_text_signals,
)
from tests.llm.samples import (
    make_documents_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.compare import assert_same_as_sql, rows


def hosts_of_mixed_quality():
    """Return documents for ten good hosts and two mostly failing ones, one large and one tiny."""
    host_counts = {f"decent-{n}": (40, 2 + n % 4) for n in range(10)}
    host_counts |= {"junk": (60, 54), "tiny": (3, 2)}
    documents = [
        (random_text(i, 5 if i < n_failing else 60), host)
        for host, (n_docs, n_failing) in host_counts.items()
        for i in range(n_docs)
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(documents)]


def test_text_signals_match_known_values(spark):
    expected_by_text = {
        "a b c a b c d": (7, 7, 0, 0, 6),
        "x x x x": (4, 4, 0, 0, 4),
        "x x x": (3, 3, 0, 0, 0),
        "é#<\n \n \né#<\né#< ": (3, 9, 6, 1, 0),
        "ab c d a bc d": (6, 8, 0, 0, 0),
        None: (0, 0, 0, 0, 0),
    }
    signals_df = make_documents_df(spark, enumerate(expected_by_text)).select(
        "text", compute_text_signals(col("text"))
    )
    assert dict(signals_df.collect()) == expected_by_text


def test_sample_corpus_matches_sql(spark, sample_dir):
    assert_same_as_sql(
        plans.quality_verdicts(spark, sample_dir), QUALITY_VERDICTS_SQL, sample_dir
    )


def test_edge_cases_and_low_quality_hosts_match_sql(spark, tmp_path, as_if_large):
    corpus_dir = write_corpus(
        tmp_path, edge_case_documents() + hosts_of_mixed_quality()
    )
    assert_same_as_sql(
        plans.quality_verdicts(spark, corpus_dir), QUALITY_VERDICTS_SQL, corpus_dir
    )


def test_drops_entire_low_quality_host_unless_sample_is_small(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, hosts_of_mixed_quality())
    )
    filtered_df = drop_low_quality_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    counts = dict(filtered_df.groupBy("source").agg(count("*")).collect())
    assert "junk" not in counts and counts["tiny"] == 1 and counts["decent-0"] == 38


def test_rows_with_duplicate_or_null_ids_are_evaluated_independently(spark):
    good_text = random_text(1, 60)
    documents = [
        (1, good_text),
        (1, good_text),
        (1, "short"),
        (None, good_text, None),
        (None, None, None),
    ]
    filtered_df = drop_low_quality_documents(make_documents_df(spark, documents))
    assert rows(filtered_df, "doc_id", "text") == [
        (None, good_text),
        (1, good_text),
        (1, good_text),
    ]


def test_empty_input(spark):
    assert evaluate_documents(make_documents_df(spark, [])).isEmpty()


def test_text_signals_use_no_python_udf_or_shuffle(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = (
        docs_df.select(compute_text_signals(col("text")))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
