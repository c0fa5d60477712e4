"""Tests for every stage of the corpus pipeline on clean and edge-case rows."""

from pyspark.sql.functions import col

import corpus_pipeline
from tarmac.llm.corpus import read_table
from tests.llm.samples import (
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    write_corpus,
)

MENU = "Home News Contact"


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    clean_texts = {n: random_text(n, 200) for n in range(30)}
    bad_texts = {
        50: "too short",
        51: clean_texts[3],
        52: f"{random_text(52, 99)} {random_text(90, 12)}",
    }
    documents = [
        (n, f"{MENU}\n{text}", "site") for n, text in (clean_texts | bad_texts).items()
    ]
    corpus_dir = write_corpus(tmp_path, documents, [(1, random_text(90, 30))])

    docs_df, remaining_bad_ids = (
        with_conflicting_columns(read_table(spark, corpus_dir, "documents")),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, corpus_dir).write.parquet(path := str(tmp_path / name))
        assert (output_df := spark.read.parquet(path)).dtypes == docs_df.dtypes
        remaining_bad_ids.append(
            sorted({row.doc_id for row in output_df.collect()} - set(clean_texts))
        )
        docs_df = output_df
    assert remaining_bad_ids == [[51, 52], [51, 52], [52], []]
    assert {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()} == {
        n: (text, len(text)) for n, text in clean_texts.items()
    }
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    assert sorted(row.doc_id for row in packed_df.collect()) == sorted(clean_texts)


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, edge_case_documents(), [(None, None)])
    )
    first_chunks_df = packed_df.filter(col("start") == 0).orderBy("doc_id")
    assert [row.doc_id for row in first_chunks_df.collect()] == [None, 4, 5, 5, 6]


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
