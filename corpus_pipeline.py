"""Clean raw documents and compute the packing layout of training sequences.

The quality filter runs first because it is cheap. Boilerplate is removed before near-duplicate
detection, since it makes unrelated pages from the same site look similar. Benchmark decontamination
runs on the final training text. Every stage except the last preserves its input columns.

    spark-submit corpus_pipeline.py /data/corpus /data/layout
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tarmac.llm.corpus import read_table
from tarmac.llm.decontamination import drop_contaminated_documents
from tarmac.llm.line_dedup import drop_boilerplate_lines
from tarmac.llm.plans import packing_layout
from tarmac.llm.quality import drop_low_quality_documents
from tarmac.llm.simhash import drop_near_duplicates
from tarmac.session import IterationCheckpoint, session_builder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have short, repetitive or null text, or a mostly low-quality source."""
    return drop_low_quality_documents(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated frequently within a source and recompute `n_chars`. Keeps all rows."""
    cleaned_df = drop_boilerplate_lines(docs, with_counts=False)
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the benchmark in `sf_dir`. Keeps null-text rows."""
    return drop_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into training sequences. Null text is treated as empty."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Empty input produces an empty DataFrame.

    Each stage's output is checkpointed as Parquet under `spark.checkpoint.dir` and read back, so
    losing an executor requires recomputing at most part of one stage. Each checkpoint is deleted
    once the next one is complete.
    """
    (_, first_stage), *remaining_stages = STAGES
    checkpoint = IterationCheckpoint(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in remaining_stages:
        checkpoint.advance(stage(spark, checkpoint.rows, sf_dir))
    return checkpoint.rows


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    session = session_builder("corpus-pipeline").getOrCreate()
    run(session, arguments.corpus).write.parquet(arguments.output)
