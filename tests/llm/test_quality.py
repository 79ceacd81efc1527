"""Tests for the line-level quality rules and the quality classifier."""

import numpy as np
import pandas as pd

from spinweave.llm import jobs
from spinweave.llm.additive_model import AdditiveModel, BoostingSettings
from spinweave.llm.quality_classifier import (
    classify,
    extract_features,
    fit_classifier,
    build_lookup_tables,
)
from spinweave.llm.quality_rules import (
    QualityRules,
    clean_documents,
    first_failed_rule,
    evaluate_documents,
)
from spinweave.sources.scratch import materialize
from tests.llm.brute_force import is_held_out
from tests.llm.corpora import make_documents, prose
from tests.support import get_executed_plan

LINES = {
    "A whole sentence.": None,
    '"Was it quoted?"': None,
    "One sentence ends. The next is cut": None,
    "这是一句话。还有": None,
    "Wow!! That was a long way round to say it.": None,
    "If x > y then the claim holds.": None,
    " \t": None,
    "Home | News | About us.": "navigation",
    "Shop > Tools > Saws": "navigation",
    "» Read more...": "navigation",
    "© 2020 Someone. ALL RIGHTS RESERVED.": "boilerplate",
    "Few people read a privacy policy. " * 8: None,
    "A heading without an end": "punctuation",
    "version 1.2 of it": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "deal$$$ now### ok.": "punctuation",
}


def test_first_failed_rule_returns_expected_rule_per_line(spark):
    lines = make_documents(spark, LINES)
    assert (
        dict(
            lines.select(
                "text", first_failed_rule(lines.text, QualityRules())
            ).collect()
        )
        == LINES
    )


def test_removes_bad_lines_before_filtering_documents(spark):
    clean, menu = prose(1), "Home | News | Contact"
    noisy = "\n".join(f"{word}### {word}s%%%" for word in prose(2).split())
    texts = [
        clean,
        f"{menu}\n{clean}\nAll rights reserved.",
        f"{clean}\n{noisy}",
        prose(3, 49),
    ]
    documents = make_documents(spark, texts)
    results = evaluate_documents(documents).orderBy("doc_id").collect()
    assert [(row.base_failed, row.kept) for row in results] == [
        (0, 1),
        (0, 1),
        (0, 0),
        (1, 0),
    ]
    assert (results[1].n_navigation_lines, results[1].n_boilerplate_lines) == (1, 1)
    cleaned_df = clean_documents(documents.selectExpr("*", "-1 AS n_chars"))
    assert sorted(cleaned_df.collect()) == [(0, clean, -1), (1, clean, len(clean))]


def test_rules_run_once_per_row_and_without_a_shuffle(spark, folder):
    plan = get_executed_plan(
        evaluate_documents(jobs.read_documents(spark, folder)).where("kept")
    )
    assert "Exchange" not in plan
    assert plan.count("xxhash64") == 1


def test_every_document_gets_a_score(by_id, corpus, texts):
    scored = by_id(jobs.quality_classifier, corpus)
    assert list(scored.held_out) == [is_held_out(doc_id, 3) for doc_id in texts.index]
    assert scored.score.between(0, 1).all()
    assert list(scored.predicted) == list(scored.score >= 0.5)


def test_predicts_held_out_labels_without_leakage(by_id, folder, tmp_path):
    larger_corpus = f"{folder}/../sf0.01"
    labels = pd.read_parquet(f"{larger_corpus}/labels.parquet").set_index("doc_id")
    scored = by_id(jobs.quality_classifier, larger_corpus)
    held_out = scored.join(labels, how="inner").query("held_out")
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9

    labels.loc[held_out.index, "quality"] ^= 1
    labels.reset_index().to_parquet(tmp_path / "labels.parquet")
    documents = pd.read_parquet(
        f"{larger_corpus}/documents.parquet", columns=["doc_id", "text"]
    )
    documents[::-1].to_parquet(tmp_path / "documents.parquet")
    assert by_id(jobs.quality_classifier, str(tmp_path)).equals(scored)


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)

    def accuracy(model):
        return ((model.probabilities(features[2000:]) > 0.5) == labels[2000:]).mean()

    pairwise_model, baseline_model = (
        AdditiveModel.fit(features[:2000], labels[:2000], BoostingSettings(n_pairs=n))
        for n in (1, 0)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracy(pairwise_model) > 0.95 and accuracy(baseline_model) < 0.6


def test_training_caps_rows_and_ignores_conflicting_labels(spark, monkeypatch):
    features_df = materialize(
        extract_features(make_documents(spark, map(prose, range(40))))
    )
    labels = spark.range(50).selectExpr("id % 40 AS doc_id", "id DIV 40 AS quality")
    sizes, original_fit = [], AdditiveModel.fit
    monkeypatch.setattr(
        AdditiveModel,
        "fit",
        lambda x, *args: sizes.append(len(x)) or original_fit(x, *args),
    )
    fit_classifier(features_df, labels, max_rows=8)
    model = fit_classifier(features_df, labels)
    assert 0 < sizes[0] <= 8 and sizes[1] == 30
    assert {row.predicted for row in classify(features_df, model).collect()} == {0}
    assert build_lookup_tables(spark, model).count() == 1 + sum(
        term.table.size for term in model.terms
    )
