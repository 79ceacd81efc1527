"""Jobs that run each corpus operator on the tables in a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinweave.llm.bpe import encode_and_decode
from spinweave.llm.exact_dedup import find_duplicates
from spinweave.llm.lm_scoring import score_documents
from spinweave.llm.mixing import Mixture, plan_mix
from spinweave.llm.personal_data import RULE_KINDS, find_personal_data
from spinweave.llm.quality_classifier import classify, extract_features, fit_classifier
from spinweave.llm.quality_rules import evaluate_documents
from spinweave.llm.randomness import RandomnessModel, build_default_samples
from spinweave.llm.secret_scan import RULES, SecretScanner, find_secrets
from spinweave.llm.simhash import SimHash, find_near_duplicates
from spinweave.llm.spans import summarize_spans
from spinweave.llm.texts import is_held_out, read_documents
from spinweave.llm.token_files import read_token_files, write_token_files
from spinweave.sources import files
from spinweave.sources.scratch import materialize, resolve_output_folder
from spinweave.sources.tables import table_path
from spinweave.sources.versions import new_version

MIXTURE = Mixture(weights=(5, 2, 1), total_share=1.5, max_epochs=2)
NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=3, max_distance=3)
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
# One in every N documents is held out from training.
CLASSIFIER_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    held_out = is_held_out(CLASSIFIER_FOLDS)
    labels = spark.read.parquet(files.escape_glob(table_path(spark, folder, "labels")))
    features = materialize(extract_features(read_documents(spark, folder)))
    scored = classify(features, fit_classifier(features, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with language models trained on all but the held-out documents."""
    scored = score_documents(
        read_documents(spark, folder), ~is_held_out(LANGUAGE_MODEL_FOLDS)
    )
    return scored.selectExpr(
        "doc_id", "NOT is_training AS held_out", *scored.columns[2:]
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """List the credentials and other random-looking strings in each document."""
    documents = read_documents(spark, folder)
    scanner = SecretScanner(RandomnessModel.fit(build_default_samples(documents)))
    return summarize_spans(find_secrets(documents, scanner), list(RULES))


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """List the addresses, numbers and other personal identifiers (PII) in each document."""
    spans, _ = find_personal_data(read_documents(spark, folder))
    return summarize_spans(spans, RULE_KINDS)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics and flag the documents to keep after removing junk lines."""
    return evaluate_documents(read_documents(spark, folder)).drop("clean_text")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group."""
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    groups = find_duplicates(read_documents(spark, folder))
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    groups = find_near_duplicates(read_documents(spark, folder), NEAR_DUPLICATE_SIMHASH)
    return groups.withColumn("fingerprint", fingerprint_hex)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words to sample from each document for a weighted mix of sources."""
    plan = plan_mix(read_documents(spark, folder), MIXTURE)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as packed token IDs to `<output>/tokens`, then read back a summary."""
    with new_version(
        spark, f"{resolve_output_folder(spark, output)}/tokens", "simple8b"
    ) as version:
        write_token_files(read_documents(spark, folder), BYTE_TOKENIZER, version.path)
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, version.path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded text."""
    return encode_and_verify(read_documents(spark, folder)).drop("token_ids")


def encode_and_verify(
    documents: DataFrame, tokenizer_file: str = WORD_TOKENIZER
) -> DataFrame:
    """Return each document's `token_ids`, with digests for comparison against other tokenizers."""
    return encode_and_decode(documents, tokenizer_file).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
        "token_ids",
    )
