"""From raw documents to token ids: clean, deduplicate twice, mix the sources and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input schema. Edge cases follow the underlying operators: the
first stage drops null and empty texts and the second drops duplicate rows, while null ids, null
sources and extra columns pass through. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from spinweave.llm.exact_dedup import drop_exact_duplicates
from spinweave.llm.jobs import MIXTURE, NEAR_DUPLICATE_SIMHASH, encode_and_verify
from spinweave.llm.mixing import mix_sources
from spinweave.llm.quality_rules import clean_documents
from spinweave.llm.simhash import drop_near_duplicates
from spinweave.llm.texts import read_documents
from spinweave.session import get_spark_session
from spinweave.sources.scratch import resolve_output_folder, temporary_tables
from spinweave.sources.versions import publish_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that are too short, repetitive or noisy."""
    return clean_documents(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMHASH)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its word budget. Oversampled documents repeat with the same id."""
    return mix_sources(docs, MIXTURE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and compute digests of the token ids and the decoded text."""
    return encode_and_verify(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("source_mix", mix_to_weights),
    ("bpe_round_trip", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to `<sf_dir>/documents.parquet`, and return the last one's result.

    Each is written as Parquet to `<output>/<name>`, and reread by the next.
    """
    output = resolve_output_folder(spark, output)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = publish_parquet(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", metavar="INPUT", help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="where each stage's result goes"
    )
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    args = parser.parse_args()
    run(get_spark_session(args.master), args.folder, args.output).show()


if __name__ == "__main__":
    main()
