"""Check job results against their SQL definitions, for the columns that SQL can express."""

import duckdb
import pytest

from spinweave.llm import jobs
from spinweave.llm.definitions import load_sql_definition
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (jobs.exact_dedup, "exact_copies"),
        (jobs.quality_rules, "text_measures"),
        (jobs.lm_scores, "word_frequency_scores"),
        (jobs.source_mix, "source_targets"),
    ],
)
def test_job_matches_sql_definition(job, name, corpus, by_id):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'")
    expected = connection.sql(load_sql_definition(name)).df()
    assert_same_rows(by_id(job, corpus).reset_index()[list(expected)], expected)
