"""Small test corpora. All texts, hosts and addresses are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SYLLABLES = "ka lo mi ru te zan qué öst 水 ber on Thi".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key _key _salt _host _boilerplate _fields _findings _copy _signals host id variant place "
    "places first root number piece length start count fingerprint _slice _group"
).split()


def random_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_documents():
    """Return documents with nulls in every column, empty and long texts, duplicate IDs and rows."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\n\x0b\x0c\r ", None),
        (4, random_text(4, 80), "a"),
        (4, random_text(4, 80), "a"),
        (5, random_text(5, 80), "b"),
        (5, random_text(6, 80), "b"),
        (None, random_text(7, 80), "b"),
        (6, "\n".join(random_text(line, 50) for line in range(100, 700)), "a"),
        (7, "la " * 20_000, "b"),
        (-8, "ÀB\x00c d e \U0001f6eb İ", ""),
        (2**62, "one", "a"),
    ]


def make_documents_df(spark, documents):
    return spark.createDataFrame(
        [(*row, "host")[:3] for row in documents], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df):
    missing_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_columns, lit("mine")))


def write_corpus(corpus_dir, documents, items=()):
    """Write documents and benchmark items as Parquet and return the corpus directory."""
    doc_rows = [
        dict(zip(("doc_id", "text", "source"), row), lang="xx", n_chars=0)
        for row in documents
    ]
    int64, string = pa.int64(), pa.string()
    columns = {
        "doc_id": int64,
        "text": string,
        "lang": string,
        "source": string,
        "n_chars": int64,
    }
    pq.write_table(
        pa.Table.from_pylist(doc_rows, pa.schema(columns)),
        corpus_dir / "documents.parquet",
    )
    item_rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    benchmark = pa.Table.from_pylist(
        item_rows, pa.schema({"item_id": int64, "text": string})
    )
    pq.write_table(benchmark, corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


def read_stored_rows(corpus_dir, table_name, *columns):
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def sort_rows(rows):
    """Return rows as tuples sorted with nulls first, matching `compare.rows`."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])
