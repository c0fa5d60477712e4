"""Plans that run each operator with production settings on a full table in a corpus directory.

Where the output is large, the plan returns counts and digests that can be used to compare runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    isnotnull,
    length,
    raise_error,
    sha1,
    sha2,
    size,
    when,
)

from tarmac.llm.chat import format_logs
from tarmac.llm.corpus import read_table, to_utf8_bytes
from tarmac.llm.decontamination import find_contamination
from tarmac.llm.html_extraction import extract_main_text
from tarmac.llm.line_dedup import drop_boilerplate_lines
from tarmac.llm.packing import tokenize_and_split, pack
from tarmac.llm.quality import evaluate_documents
from tarmac.llm.simhash import find_near_duplicate_groups
from tarmac.llm.spans import total_length
from tarmac.llm.substring_dedup import remove_duplicate_substrings
from tarmac.llm.token_counts import count_tokens, prose_sections
from tarmac.llm.tokenizing import vocabulary_path
from tarmac.llm.warc_reader import read_records, resolve_revisits
from tarmac.llm.warc_writer import write_packages
from tarmac.session import new_folder_path

COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 10% of the documents from the same source."""
    cleaned = drop_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped_lines")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report how much was removed from each document."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        total_length(col("removed_spans")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def training_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each logged conversation as one text with turn markers and the spans to train on."""
    return format_logs(read_table(spark, data_dir, "conversations"))


def tokens_per_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's opening sentence, lead paragraph and body."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(
        docs, prose_sections(col("text")), vocabulary_path(COUNTING_VOCABULARY)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash and group fingerprints within a Hamming distance of 4."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC with deduplicated payloads, then read back and summarize each record."""
    packages = write_packages(
        read_table(spark, data_dir, "pages"), new_folder_path(spark, "archives")
    )
    records = read_records(packages).select(
        col("page_id").cast("long"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        when(isnotnull("error"), raise_error(col("error")))
        .otherwise(col("record_type"))
        .alias("record_type"),
        "record_id",
        "refers_to",
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    return resolve_revisits(records, "page_id", *payload_cols).select(
        "page_id",
        *(coalesce(f"original.{name}", name).alias(name) for name in payload_cols),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack `docs`, replacing each piece's token ids with a checksum."""
    pieces = tokenize_and_split(
        docs, vocabulary_path(PACKING_VOCABULARY), END_OF_DOCUMENT_ID
    )
    return pack(pieces, in_place_of_ids=crc32("ids").alias("ids_crc32")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and the items hit."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality signals and whether it and its source pass the rules."""
    return evaluate_documents(read_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_repeated_chars",
    )
