"""Test each pipeline stage on documents with injected data quality issues."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spinweave.llm import jobs
from spinweave.sources.scratch import materialize
from tests.llm.brute_force import words
from tests.llm.corpora import prose, write_corpus
from tests.llm.test_odd_rows import CONFLICTING_COLUMNS
from tests.support import to_pandas

LONG_TEXT = prose("long", 20_000)
ROWS = [
    *((doc_id, prose(doc_id, 2000), "abc"[doc_id % 3]) for doc_id in range(20)),
    (20, None, "a"),
    (21, "Too short.", "a"),
    (22, " | ".join(prose(22).split()), "a"),
    (23, prose(0, 2000).upper(), "b"),
    (24, "Home | News | Contact\n" + prose(1, 2000), None),
    *[(25, LONG_TEXT, "c")] * 2,
    (26, LONG_TEXT + " Again.", "c"),
    (None, prose("nameless"), "a"),
]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    folder = write_corpus(tmp_path_factory.mktemp("planted"), ROWS)
    extra_columns = dict.fromkeys([*CONFLICTING_COLUMNS, "a.b"], F.lit(7))
    docs = jobs.read_documents(spark, folder).withColumns(extra_columns)
    results = [to_pandas(docs)]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        results.append(to_pandas(docs))
    return results


def test_each_stage_removes_only_its_targeted_defects(stages):
    _, cleaned, exact_deduped, near_deduped, _, _ = stages
    assert set(cleaned.doc_id) == {*range(20), 23, 24, 25, 26, None}
    assert cleaned.text[cleaned.doc_id == 24].item() == prose(1, 2000)
    assert (
        set(cleaned.doc_id) - set(exact_deduped.doc_id) == {0, 1}
        and exact_deduped.doc_id.is_unique
    )
    assert (
        set(exact_deduped.doc_id) - set(near_deduped.doc_id) == {26}
        and near_deduped.doc_id.is_unique
    )


def test_intermediate_stages_preserve_columns(stages):
    for stage_output in stages[1:-1]:
        assert list(stage_output) == list(stages[0])
        assert (stage_output[CONFLICTING_COLUMNS] == 7).all(axis=None)


def test_mix_reaches_target_size_and_each_row_is_tokenized(stages, library_tokenizer):
    *_, near_deduped, mixed, encoded = stages
    n_words_before, n_words_after = (
        df.text.map(words).map(len).sum() for df in (near_deduped, mixed)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, abs=2)
    tokenizer = library_tokenizer(jobs.WORD_TOKENIZER)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in mixed.text
    ]
    assert sorted(map(list, encoded.token_ids)) == sorted(expected)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0
