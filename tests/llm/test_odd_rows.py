"""Test every operator on empty tables, null IDs, duplicate rows and conflicting column names."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from spinweave.llm import jobs
from spinweave.llm.__main__ import JOBS, main
from spinweave.session import run_concurrently
from spinweave.sources.versions import read_published
from tests.llm.corpora import prose, write_corpus
from tests.support import to_pandas

ROWS = [(1, prose(1), "a")] * 3 + [
    (1, prose(2), "a"),
    (None, prose(3), None),
    (None, None, None),
]
CONFLICTING_COLUMNS = "row size key digest fingerprint identity verdict features spans score tie left".split()


def run_all_jobs(spark, folder):
    def run_job(job):
        return to_pandas(job(spark, folder))

    results = run_concurrently(spark, *(partial(run_job, job) for job in JOBS.values()))
    return dict(zip(JOBS, results, strict=True))


def test_empty_tables_produce_empty_results(spark, tmp_path):
    results = run_all_jobs(spark, write_corpus(tmp_path, []))
    assert len(results) == 10
    assert all(
        actual.empty and actual.columns[0] == "doc_id" for actual in results.values()
    )


def test_edge_case_rows_are_preserved_and_duplicates_get_identical_results(
    spark, tmp_path, monkeypatch
):
    folder = write_corpus(tmp_path, ROWS, [(1, 1), (1, 1), (None, 0), (5, None)])
    documents = jobs.read_documents(spark, folder).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x"))
    )
    monkeypatch.setattr(jobs, "read_documents", lambda *_: documents)
    results = run_all_jobs(spark, folder)
    for name, actual in results.items():
        assert (len(actual), actual.doc_id.count()) == (6, 4), name
        duplicates = actual[actual.doc_id == 1].drop(columns="start", errors="ignore")
        assert duplicates.value_counts().max() >= 3, name
    dedup_result = results["exact_dedup"]
    assert (
        sorted(dedup_result.group_size) == [1, 1, 1, 3, 3, 3]
        and dedup_result.kept.all()
    )
    assert list(results["token_files"].sort_values("start").doc_id) == [
        1,
        1,
        1,
        1,
        None,
        None,
    ]
    assert results["simhash_dedup"].component_id.equals(results["simhash_dedup"].doc_id)


@pytest.mark.parametrize("job", [jobs.quality_rules, jobs.exact_dedup, jobs.source_mix])
def test_job_uses_only_built_in_functions(job, spark, folder, monkeypatch):
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(record_plan))
    record_plan(job(spark, folder))
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans))


def test_cli_publishes_result(spark, tmp_path):
    main(["quality_rules", write_corpus(tmp_path, ROWS), "--output", f"{tmp_path}/out"])
    assert read_published(
        spark, f"{tmp_path}/out/results/quality_rules"
    ).count() == len(ROWS)
