"""Builders for small test corpora. All text is synthetic, including PII and toxic content."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.comparing import assert_same_tables

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key row row_id spans size score length offset piece ids node rank count fingerprint weight "
    "target taken copies source_id toxic label term entity a.b"
).split()

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        *((name, pa.string()) for name in ("text", "lang", "source")),
    ]
    + [("n_chars", pa.int64()), *((name, pa.string()) for name in CONFLICTING_COLUMNS)]
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64()} | dict.fromkeys(("url", "html", "text"), pa.string())
)


def generate_prose(seed: int, num_words: int = 60) -> str:
    """Generate text that mixes random words with English stop words."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices("bcdfgkpvzaeuy", k=rng.randint(4, 8)))
        for _ in range(num_words)
    )
    return " ".join(
        rng.choice(["the", "and", word, word, word]) for word in random_words
    )


def make_document(doc_id: int | None, text: str | None, **overrides) -> dict:
    defaults = {
        "lang": "en",
        "source": "web",
        "n_chars": None if text is None else len(text),
    }
    return (
        {"doc_id": doc_id, "text": text}
        | defaults
        | dict.fromkeys(CONFLICTING_COLUMNS, "extra")
        | overrides
    )


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[dict]:
    """Build rows with nulls in every column, blank and very long texts, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\f",
        "one",
        "Two\xa0words, ÉTÉ",
        "𝒜 猫 🙂 a\x00b c d e",
        "12 34",
    ]
    texts += [
        generate_prose(1, 30_000),
        "x" * 50_000,
        "la " * 3000,
        generate_prose(2),
        generate_prose(2),
        generate_prose(2).upper(),
    ]
    return [
        *make_documents(texts),
        *[make_document(20, generate_prose(3) + " ann@example.com")] * 3,
        make_document(21, generate_prose(4)),
        make_document(21, generate_prose(5), source="books"),
        make_document(None, generate_prose(6)),
        make_document(None, generate_prose(2), lang=None, source=None, n_chars=None),
        make_document(-(2**63), generate_prose(7), source=None),
        make_document(2**63 - 1, generate_prose(8), lang="de", source=""),
        dict.fromkeys(DOCUMENTS_SCHEMA.names),
    ]


def write_corpus(data_dir: Path, documents=(), labels=(), pages=()) -> str:
    """Write the three corpus tables to ``data_dir`` as Parquet and return its path."""
    tables = dict(
        documents=(documents, DOCUMENTS_SCHEMA),
        labels=(labels, LABELS_SCHEMA),
        pages=(pages, PAGES_SCHEMA),
    )
    for name, (records, schema) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(list(records), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``actual_df`` matches a DuckDB query over the documents in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_tables(actual_df.toArrow(), connection.sql(query).to_arrow_table())
