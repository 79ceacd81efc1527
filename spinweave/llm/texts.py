"""Document loading and text column expressions. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinweave.sources import files
from spinweave.sources.tables import table_path

# In JVM regular expressions, whitespace is the space character and ASCII codes 9 to 13.
_WORD_PATTERN = r"\S+"
_WORD_END_PATTERN = r"(?<=\S)(?=\s)"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """`<folder>/documents.parquet`, with all the columns that it has."""
    return spark.read.parquet(files.escape_glob(table_path(spark, folder, "documents")))


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def ids_and_texts(documents: DataFrame) -> DataFrame:
    return documents.select(doc_id(), sanitized_text())


def is_held_out(n_folds: int) -> Column:
    """Flag about one in `n_folds` documents by a checksum of the id. Null ids are never held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return fold.eqNullSafe(1)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_WORD_PATTERN)).cast("bigint")


def has_word(text: Column) -> Column:
    return text.rlike(_WORD_PATTERN)


def first_words(text: Column, n_words: Column) -> Column:
    """Truncate the text after `n_words` words, preserving the original whitespace."""
    return F.array_join(
        F.slice(F.split(text, _WORD_END_PATTERN), 1, n_words.cast("int")), ""
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it inside an array loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap a select expression so downstream filters read its column instead of recomputing it."""
    return F.explode(F.array(value))


def hash_sample(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Sample about `n_rows` rows (all, if there are no more), independently of partitioning."""
    n_buckets = 2**62
    cutoff = n_buckets * n_rows // max(df.count(), n_rows, 1)
    return df.where(F.pmod(F.xxhash64(key), n_buckets) < cutoff)
