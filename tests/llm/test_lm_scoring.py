"""Tests that check context-tree weighting against its mathematical definition."""

import random

import pytest
from pyspark.sql import functions as F

from spinweave.llm import jobs
from spinweave.llm.context_tree import compute_ngram_log_probs
from spinweave.llm.lm_scoring import score_documents
from tests.llm.brute_force import is_held_out, weighted_log10
from tests.llm.corpora import make_documents, prose
from tests.support import assert_same_rows, to_pandas


def test_scores_match_brute_force_with_and_without_broadcast(spark):
    training_texts = [
        "The cat sat on the mat",
        "the  cat\nate",
        "",
        "abab abab é " + "x" * 70,
    ]
    texts = [*training_texts, "the rat sat", None, "x" * 70 + " 中"]
    broadcast_scores, join_scores = (
        to_pandas(
            score_documents(make_documents(spark, texts), F.col("doc_id") < 4, 2, limit)
        )
        for limit in (1000, 5)
    )
    assert_same_rows(join_scores, broadcast_scores)
    expected = [weighted_log10(training_texts, text or "", depth=2) for text in texts]
    assert list(join_scores.sort_values("doc_id").score) == pytest.approx(
        expected, rel=1e-8
    )


def test_next_byte_probabilities_sum_to_one_per_context(spark):
    counts = "if(id % 97 = 0 AND id < 512, id * 10000000, 0) AS n_train"
    log_probs = compute_ngram_log_probs(
        spark.range(3 * 256).selectExpr("id AS gram", counts), depth=1
    )
    totals = (
        log_probs.groupBy(F.expr("gram DIV 256"))
        .agg(F.expr("sum(pow(10, log_p))"))
        .collect()
    )
    assert [total for _, total in totals] == pytest.approx([1, 1, 1])


def test_held_out_text_has_fewer_bits_per_byte_than_shuffled_text(spark):
    texts = [prose(seed) for seed in range(60)]
    texts += ["".join(random.Random(0).sample(text, len(text))) for text in texts[50:]]
    scored = to_pandas(
        score_documents(make_documents(spark, texts), F.col("doc_id") < 50, depth=3)
    )
    bits = scored.sort_values("doc_id").bits_per_byte
    assert bits.iloc[50:60].max() < 2.6 and bits.iloc[60:].min() > 5


def test_every_document_is_scored(by_id, corpus, texts):
    scored = by_id(jobs.lm_scores, corpus)
    assert list(scored.held_out) == [is_held_out(doc_id, 5) for doc_id in texts.index]
    assert (scored.score < 0).all() and scored.bits_per_byte.median() < 3
