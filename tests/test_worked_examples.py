"""Test jobs on small synthetic datasets against hand-calculated results."""

from datetime import UTC, datetime
from math import nan

import pytest

from spinweave.molecules.pairs import LABEL
from spinweave.plans import ingestion, quality, revisions
from tests.support import write_table

NOON = datetime(2025, 2, 1, 12, tzinfo=UTC)
LINES = ["n,x,gap,word,none", '1,2,3,"4",', '"-2",2.5e1,,x,', "", "too,short"]
TABLES = {
    "structures": [
        ("a", 0, "H", 0.0, 0.0, 0.0),
        ("a", 1, "C", 1.0, 0.0, 0.0),
        ("a", 1, "C", 1.0, 0.0, 0.0),
        ("a", 2, "C", 0.0, 3.0, 4.0),
        ("b", 0, "H", 0.0, 0.0, 0.0),
        ("b", 1, "N", 0.0, 1.0, 0.0),
        ("b", 2, "N", nan, 1.0, 0.0),
    ],
    "train_pairs": [
        (1, "a", 0, 1, "1JHC", 13.0),
        (2, "a", 0, 1, "1JHC", 7.0),
        (3, "a", 0, 2, "2JHC", nan),
        (4, "b", 0, 1, "1jhn", 11.0),
        (5, "b", 0, 9, None, 13.0),
    ],
    "test_pairs": [
        (6, "a", 0, 2, "2JHC"),
        (7, "b", 0, 1, "1JHN"),
        (8, "c", 0, 1, "1JHC"),
    ],
    "scalar_coupling_contributions": [
        ("a", 0, 1, "1JHC", 1.0, 1.0, 1.0, 1.0),
        ("b", 0, 9, None, 1.0, None, 1.0, 1.0),
    ],
    "sample_submission": [(6, 0.0), (7, 0.0), (9, 0.0), (10, 0.0)],
    "structure_revisions": [(1, "a", 2, "C", 0.0, 1.5, 0.0, NOON, NOON)],
    # Predicts 10 when dist <= 2, and 20 when dist is greater or missing.
    "saved_forests": [
        (LABEL, 0, 1, "dist", 2.0, 15.0, 2, 25.0),
        (LABEL, 0, 2, None, None, 10.0, 1, 0.0),
        (LABEL, 0, 3, None, None, 20.0, 1, 0.0),
    ],
    "csv_lines": [
        ("d/t.csv", line_no, line, NOON) for line_no, line in enumerate(LINES, start=1)
    ],
}


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    for table, rows in TABLES.items():
        write_table(input_dir / f"{table}.parquet", table, rows)
    return lambda job: sorted(job(spark, str(input_dir)).collect())


def test_rule_violations_are_counted(rows_of):
    assert rows_of(quality.validate_inputs) == [
        ("sample_submission", "no_pair", 4, 2),
        ("scalar_coupling_contributions", "bad_label", 2, 1),
        ("scalar_coupling_contributions", "no_pair", 2, 1),
        ("structures", "bad_coordinate", 7, 1),
        ("structures", "repeated_key", 7, 1),
        ("test_pairs", "not_in_template", 3, 1),
        ("test_pairs", "repeated_key", 3, 0),
        ("test_pairs", "unknown_atom", 3, 1),
        ("test_pairs", "unknown_type", 3, 0),
        ("train_pairs", "bad_label", 5, 1),
        ("train_pairs", "no_contributions", 5, 3),
        ("train_pairs", "repeated_key", 5, 1),
        ("train_pairs", "unknown_atom", 5, 1),
        ("train_pairs", "unknown_type", 5, 2),
    ]


def test_types_are_inferred_from_the_well_formed_lines(rows_of):
    assert [row[1:] for row in rows_of(ingestion.infer_csv_types)] == [
        (1, "n", "bigint", 2, 0),
        (2, "x", "double", 2, 0),
        (3, "gap", "double", 1, 1),
        (4, "word", "string", 2, 0),
        (5, "none", "double", 0, 2),
    ]


def test_only_the_revised_molecule_is_rescored(rows_of):
    assert rows_of(revisions.upsert_submission) == [
        (6, 20.0, 10.0, True),
        (7, 10.0, 10.0, False),
        (9, None, None, False),
        (10, None, None, False),
    ]
