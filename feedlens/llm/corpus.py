"""Corpus table readers and shared text, word and document key expressions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, which cover a subset of the documents: ``doc_id, quality, toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: ``page_id, url, html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern`` in ``text``, or an empty array if it is null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the stable hash of ``doc_id`` falls in ``fold``. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``.

    Keys sort by ``doc_id``, nulls last.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("anonymous"),
        F.col("doc_id"),
        F.xxhash64(null_to_empty("text")).alias("text_hash"),
    )


def key_documents(docs: DataFrame) -> DataFrame:
    """Return each document as a ``key`` and a ``row`` struct, avoiding column name collisions."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))
