"""Score text quality with an additive model over language-agnostic features."""

from __future__ import annotations

import math
import operator
import zlib
from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinweave.llm.additive_model import AdditiveModel, BoostingSettings
from spinweave.llm.batches import rebatch_by_text_size, iter_word_chunks
from spinweave.llm.texts import doc_id, hash_sample, ids_and_texts
from spinweave.sources.scratch import create_local_table

MAX_TRAINING_ROWS = 100_000

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = {
    "lower_case": ascii_lowercase.encode(),
    "upper_case": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "blanks": whitespace.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&^~=+@\\",
    "markup": b"|<>{}[]",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()]
)
_SHORT_WORD_BYTES = 3

FEATURES = (
    *(f"share_of_{name}" for name in _BYTE_CLASSES),
    "log_words",
    "mean_word_length",
    "share_of_short_words",
    "share_of_distinct_words",
    "share_of_top_word",
    "share_of_doubled_words",
    "share_of_repeated_triples",
    "log_words_per_line",
    "share_of_distinct_lines",
    "share_of_finished_lines",
    "compression_ratio",
)


def describe_text(text: bytes) -> list[float]:
    """Compute `FEATURES` for the full text. Word repetition is counted within ~1 MB chunks."""
    n_words, word_stats = 0, np.zeros(6)
    for words in filter(None, iter_word_chunks(text.lower())):
        lengths = np.fromiter(map(len, words), np.int64)
        frequencies = Counter(words)
        n_words += len(words)
        word_stats += (
            lengths.sum(),
            np.count_nonzero(lengths <= _SHORT_WORD_BYTES),
            len(frequencies),
            max(frequencies.values()),
            sum(map(operator.eq, words, words[1:])),
            len(words[2:]) - len(set(zip(words, words[1:], words[2:]))),
        )
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    n_bytes = max(len(text), 1)
    n_lines = max(len(lines), 1)
    return [
        *_BYTE_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes,
        math.log1p(n_words),
        *word_stats / max(n_words, 1),
        math.log1p(n_words / n_lines),
        len(set(lines)) / n_lines,
        sum(line[-1] in b'.!?"' for line in lines) / n_lines,
        len(zlib.compress(text, 1)) / n_bytes,
    ]


def extract_features(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `features` for every input row, including duplicates and null ids."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            features = pa.array(map(describe_text, texts), pa.list_(pa.float64()))
            yield batch.drop_columns("text").append_column("features", features)

    return ids_and_texts(documents).mapInArrow(
        featurize_batches, "doc_id bigint, features array<double>"
    )


def fit_classifier(
    features_df: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit a classifier for `label_col` on at most `max_rows` documents, sampled by id hash.

    Labels other than 0 or 1 are ignored, as are ids labelled both 0 and 1.
    """
    numeric_labels = labels.select(
        doc_id(), F.col(label_col).cast("double").alias("label")
    )
    valid_labels = (
        numeric_labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where("label IN (0, 1)")
    )
    sort_keys = (F.xxhash64("doc_id"), "doc_id")
    sampled = (
        hash_sample(valid_labels, "doc_id", max_rows)
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    labelled = features_df.join(F.broadcast(sampled), "doc_id")
    train_df = labelled.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    table = train_df.toArrow().sort_by("doc_id")
    features = _to_feature_matrix(table["features"].combine_chunks())
    return AdditiveModel.fit(features, table["label"].to_numpy(), settings)


def classify(features_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return each row's `doc_id`, `score` (the probability of label 1) and `predicted` label.

    Empty texts are scored like any other. A score of exactly 0.5 predicts 1.
    """

    @F.arrow_udf("double")
    def probability(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(features)))

    scored = features_df.select("doc_id", probability("features").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def build_lookup_tables(spark: SparkSession, model: AdditiveModel) -> DataFrame:
    """Export the model for inspection: the upper bin edges and log-odds of each term's cells."""
    rows = [
        (
            [FEATURES[feature] for feature in term.features],
            [
                float([*edges, math.inf][bin_index])
                for edges, bin_index in zip(term.edges, cell)
            ],
            float(log_odds),
        )
        for term in model.terms
        for cell, log_odds in np.ndenumerate(term.table)
    ]
    schema = "features array<string>, upper_edges array<double>, log_odds double"
    return create_local_table(spark, [([], [], model.intercept), *rows], schema)


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))
