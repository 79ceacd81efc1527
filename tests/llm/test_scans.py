"""Tests for secret and personal data (PII) scans. All keys, addresses and numbers are synthetic."""

import base64
import hashlib
import logging
import random
import re
import unittest

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinweave.llm import contexts, jobs
from spinweave.llm.bootstrapping import BootstrapSettings
from spinweave.llm.personal_data import RULE_KINDS, find_personal_data, find_rule_spans
from spinweave.llm.randomness import RandomnessModel, build_default_samples
from spinweave.llm.secret_scan import RULES, SecretScanner
from spinweave.sources.scratch import MAX_LOCAL_ROWS_SETTING, create_local_table
from tests.llm import brute_force
from tests.llm.corpora import make_documents, prose

NEAR_MISSES = [*"a@.-_ +(0", "@a.a", "1.", "256", "4111 1111", "0000000"]


@pytest.fixture(scope="module")
def scanner(spark):
    samples = build_default_samples(make_documents(spark, [prose(0, 5000)]))
    return SecretScanner(RandomnessModel.fit(samples))


@pytest.mark.parametrize(
    ("job", "kinds", "find"),
    [
        (jobs.secret_scan, RULES, brute_force.secret_spans),
        (jobs.personal_data_scan, RULE_KINDS, brute_force.personal_spans),
    ],
)
def test_rule_spans_match_reference_regexes(job, kinds, find, by_id, corpus, texts):
    for text, (_, row) in zip(texts, by_id(job, corpus).iterrows(), strict=True):
        spans = find(text)
        assert row.base_sha256 == brute_force.sha256(brute_force.format_spans(spans))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans) for kind in kinds
        )
        rule_spans = [
            span for span in row.spans.split(",") if span.split(":")[0] in kinds
        ]
        assert ",".join(rule_spans) == brute_force.format_spans(spans)


@settings(deadline=None, database=None, derandomize=True, max_examples=1000)
@given(st.lists(st.sampled_from(NEAR_MISSES), max_size=30))
def test_linear_search_matches_reference_regexes(parts):
    assert find_rule_spans("".join(parts)) == brute_force.personal_spans("".join(parts))


def test_scans_repetitive_text_in_linear_time(scanner):
    for fragment in ("a", "7", "1.", "a@", "+1 ", "token "):
        text = fragment * 200_000
        assert len(find_rule_spans(text) + scanner.scan(text)) <= 50_000


def test_unseen_keys_are_random_and_unseen_names_are_not(scanner):
    digests = [hashlib.sha256(bytes([number])).digest() for number in range(200)]
    encodings = (base64.urlsafe_b64encode, base64.b32encode, base64.b16encode)
    keys = [encode(digest).decode()[:24] for digest in digests for encode in encodings]
    namespaces = (unittest.TestCase, logging, pytest)
    names = [
        name for namespace in namespaces for name in dir(namespace) if len(name) >= 16
    ]
    names += [
        "".join(prose(seed, 8).lower().strip(".").split()) for seed in range(1, 50)
    ]
    assert sum(map(scanner.is_random, keys)) >= 0.98 * len(keys)
    assert sum(map(scanner.is_random, names)) <= 0.02 * len(names)


def test_model_detects_secrets_missed_by_rules(scanner):
    key = "qZ8xK2vLp9Rw4TnB7yHc3Js0=="
    text = f"é {key} get_user_account_name 1234567890123456 token={key}"
    assert scanner.scan(text) == [("random", 2, 28), ("assign", 68, 100)]


def test_randomness_model_learns_only_from_labels(spark):
    samples = [("abab" * 9, True), ("cd cd" * 9, False), (None, True), ("cdcd", None)]
    model = RandomnessModel.fit(
        create_local_table(spark, samples, "sample string, is_random boolean")
    )
    assert model.evidence("abab") > 0 > model.evidence("cdcd")


@pytest.mark.parametrize(("max_steps", "max_local_rows"), [(1, 10_000), (3, 4)])
def test_bootstrapping_discovers_identifiers_iteratively(
    spark, configure, max_steps, max_local_rows
):
    """Seed emails yield a pattern that finds handles; those yield a second pattern and a new handle."""
    configure({MAX_LOCAL_ROWS_SETTING: max_local_rows})
    handles = [f"user_{number}x" for number in range(12)]
    texts = [f"Reach me at person{number}@example.com today" for number in range(90)]
    texts += [
        f"Reach me at {handle} today. Ping handle ({handle}) now" for handle in handles
    ]
    texts += [
        "Ping handle stranger_7 now",
        f"{handles[0]}!",
        "Reach me at midnight today",
    ]
    texts += [f"See build 2024.{number}-rc1 instead" for number in range(9)]
    texts += ["See build 10.0.0.1 instead"] * 50
    documents = make_documents(spark, texts)
    spans_df, patterns = find_personal_data(
        documents, BootstrapSettings(max_steps=max_steps)
    )
    discovered = [
        texts[row.doc_id][span.start : span.end]
        for row in spans_df.collect()
        for span in row.spans
        if span.kind == "identifier"
    ]
    later_step_handles = ["stranger_7"] if max_steps > 1 else []
    assert sorted(discovered) == sorted(
        [*handles, *handles, handles[0], *later_step_handles]
    )
    accepted = {row.pattern for row in patterns.collect()}
    assert "me at _" in accepted and "see build _" not in accepted
    assert ("ping handle _" in accepted) == bool(later_step_handles)


@pytest.mark.parametrize(
    ("method", "marked"),
    [
        (BootstrapSettings(), ["user_77x"]),
        (BootstrapSettings(min_specificity=0), ["1500000", "user_77x"]),
    ],
)
def test_min_specificity_rejects_common_word_patterns(spark, method, marked):
    texts = [f"Of person{number}@example.com" for number in range(20)]
    texts += [f"Contact: other{number}@example.com" for number in range(20)]
    texts += ["Contact: user_77x", "A crowd of 1500000", "Of mice and of men. " * 500]
    spans_df, _ = find_personal_data(make_documents(spark, texts), method)
    spans = [
        (texts[row.doc_id], *span) for row in spans_df.collect() for span in row.spans
    ]
    assert (
        sorted(
            text[start:end] for text, kind, start, end in spans if kind == "identifier"
        )
        == marked
    )


@pytest.mark.parametrize("limits", [{}, {"FILTER_SIZE": 3, "MAX_PENDING_CODES": 2}])
def test_pattern_counts_match_regex_search(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(contexts, name, limit)
    rng = random.Random(0)
    texts = [" ".join(rng.choices("aAbé", k=length)) for length in [*range(9), 5000]]
    regexes = {"a _": "a", "a b _": "a b", "b _ é": "b . é", "_ é a": "é a", "z _": "z"}
    patterns = create_local_table(spark, zip(regexes), "pattern string")
    counts_df = contexts.count_occurrences(
        make_documents(spark, [*texts, None]), patterns
    )
    assert dict(counts_df.collect()) == {
        pattern: sum(len(re.findall(f"(?={regex})", text.lower())) for text in texts)
        for pattern, regex in regexes.items()
    }
