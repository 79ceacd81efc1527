"""Data quality jobs that find rows violating the assumptions of the joins, models and export."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinweave.functions.numeric import all_finite
from spinweave.molecules.pairs import (
    ATOM_KEY,
    AXES,
    LABEL,
    LABELS,
    PAIR_KEY,
    SPLITS,
    TERMS,
    TRAIN_ONLY,
    attach_atom_columns,
    deduplicate_atoms,
    filter_split,
    position,
    read_pairs,
)
from spinweave.operators.joins import lookup
from spinweave.session import run_concurrently
from spinweave.sources.scratch import (
    create_local_table,
    materialize,
    resolve_output_folder,
    temporary_tables,
)
from spinweave.sources.tables import SCHEMAS, read_table, read_tables
from spinweave.sources.versions import publish_parquet

# Format: the number of bonds between the atoms, 'J', then both element symbols.
COUPLING_TYPES = ("1JHC", "1JHN", "2JHC", "2JHH", "2JHN", "3JHC", "3JHH", "3JHN")
SUM_TOLERANCE_HZ = 0.001

_TRAIN = "train_pairs"
_TEST = "test_pairs"
_ATOMS = "structures"
_CONTRIBUTIONS = "scalar_coupling_contributions"
_TEMPLATE = "sample_submission"
_MISSING_ATOM_SQL = "known_0 IS NULL OR known_1 IS NULL"

# Count aggregates keyed by (table, rule).
_Rules = dict[tuple[str, str], Column]


def _flag_known_atoms(pairs: DataFrame, structures: DataFrame) -> DataFrame:
    return attach_atom_columns(
        pairs, deduplicate_atoms(structures).withColumn("known", F.lit(True))
    )


def _count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count each table's rows per key. Unlike a join, this pre-aggregates skewed keys map-side."""
    unioned = left.selectExpr(*keys, "1 AS in_left").union(
        right.selectExpr(*keys, "0 AS in_left")
    )
    return unioned.groupBy(*keys).agg(
        F.sum("in_left").alias("n_left"), F.sum(1 - F.col("in_left")).alias("n_right")
    )


def _total(count_expr: str, condition: str) -> Column:
    return F.expr(f"coalesce(sum({count_expr}) FILTER (WHERE {condition}), 0)")


def _pair_rules(table: str) -> _Rules:
    unknown_type = F.col("type").isNull() | ~F.col("type").isin(*COUPLING_TYPES)
    return {
        (table, "rows"): F.count("*"),
        (table, "unknown_atom"): F.count_if(F.expr(_MISSING_ATOM_SQL)),
        (table, "unknown_type"): F.count_if(unknown_type),
    }


def _iter_rule_scans(
    spark: SparkSession, folder: str
) -> Iterator[tuple[DataFrame, _Rules]]:
    """Yield each DataFrame to aggregate, along with the rules to evaluate on it."""
    train, test, atoms, contributions, template = read_tables(
        spark, folder, _TRAIN, _TEST, _ATOMS, _CONTRIBUTIONS, _TEMPLATE
    )
    yield _flag_known_atoms(train, atoms), {
        **_pair_rules(_TRAIN),
        (_TRAIN, "bad_label"): F.count_if(~all_finite(LABEL)),
    }
    yield _flag_known_atoms(test, atoms), {
        **_pair_rules(_TEST),
        (_TEST, "repeated_key"): F.count("type") - F.count_distinct(*PAIR_KEY),
    }
    yield atoms, {
        (_ATOMS, "rows"): F.count("*"),
        (_ATOMS, "bad_coordinate"): F.count_if(~all_finite(*AXES)),
        (_ATOMS, "repeated_key"): F.count("*") - F.count_distinct(*ATOM_KEY),
    }
    yield contributions, {
        (_CONTRIBUTIONS, "rows"): F.count("*"),
        (_CONTRIBUTIONS, "bad_label"): F.count_if(~all_finite(*TERMS)),
    }
    yield _count_rows_per_key(train, contributions, PAIR_KEY), {
        (_TRAIN, "repeated_key"): _total(
            "n_left - 1", "type IS NOT NULL AND n_left > 1"
        ),
        (_TRAIN, "no_contributions"): _total("n_left", "type IS NULL OR n_right = 0"),
        (_CONTRIBUTIONS, "no_pair"): _total("n_right", "type IS NULL OR n_left = 0"),
    }
    yield _count_rows_per_key(test, template, ["id"]), {
        (_TEST, "not_in_template"): _total("n_left", "n_right = 0"),
        (_TEMPLATE, "rows"): _total("n_right", "true"),
        (_TEMPLATE, "no_pair"): _total("n_right", "n_left = 0"),
    }


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per table and rule, the rows that would be dropped, duplicated or unusable in a run.

    Rules are evaluated independently, duplicate rows are counted, and a null type never matches.
    """

    def evaluate_rules(df: DataFrame, rules: _Rules) -> dict[tuple[str, str], int]:
        return dict(zip(rules, df.agg(*rules.values()).first(), strict=True))

    results = run_concurrently(
        spark,
        *(partial(evaluate_rules, *scan) for scan in _iter_rule_scans(spark, folder)),
    )
    counts = {rule: count for result in results for rule, count in result.items()}
    rows = [
        (table, rule, counts[table, "rows"], count)
        for (table, rule), count in sorted(counts.items())
        if rule != "rows"
    ]
    return create_local_table(
        spark, rows, "table_name string, rule string, n_rows bigint, n_bad bigint"
    )


def _first_failure_reason() -> Column:
    same_position_sql = " AND ".join(f"{axis}_0 = {axis}_1" for axis in AXES)
    valid_type_sql = "left(type, 1) IN ('1', '2', '3') AND substr(type, 2) = concat('J', atom_0, atom_1)"
    return (
        F.when(F.expr(_MISSING_ATOM_SQL), "unknown_atom")
        .when(~all_finite(*position(0), *position(1)), "bad_coordinate")
        .when(F.expr(same_position_sql), "zero_distance")
        .when(F.expr(f"({valid_type_sql}) IS NOT TRUE"), "bad_type")
        .when((F.col("split") == "train") & ~all_finite(LABEL), "bad_label")
    )


def quarantine_pairs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine pairs with an invalid geometry, type or label, with their first failure reason.

    Invalid pairs are written to `<output>/quarantined_pairs` and returned. Valid pairs are written
    unchanged to `<output>/passed_train_pairs` and `<output>/passed_test_pairs`.
    """
    output = resolve_output_folder(spark, output)
    structures = read_table(spark, folder, "structures")
    pairs = read_pairs(spark, folder)
    with temporary_tables(spark):
        with_atoms = _flag_known_atoms(pairs, structures)
        checked = materialize(
            with_atoms.select(*pairs.columns, _first_failure_reason().alias("reason"))
        )

        # Only a pair that already failed validation can belong to an unknown molecule.
        molecules = (
            structures.select("molecule_name")
            .distinct()
            .withColumn("known", F.lit(True))
        )
        failed = lookup(
            checked.where("reason IS NOT NULL"), molecules, ["molecule_name"]
        )
        reason = "if(known, reason, 'unknown_molecule') AS reason"
        outputs = {
            "quarantined_pairs": failed.selectExpr(
                "split", "id", "molecule_name", reason
            )
        }
        for split in SPLITS:
            passed = filter_split(checked, split).where("reason IS NULL")
            outputs[f"passed_{split}_pairs"] = passed.select(*SCHEMAS[f"{split}_pairs"])
        writes = (
            partial(publish_parquet, outputs[name], f"{output}/{name}")
            for name in outputs
        )
        quarantined, *_ = run_concurrently(spark, *writes)
    return quarantined


def contribution_sum_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return train pairs whose label and contribution sum differ by more than the tolerance."""
    return (
        read_pairs(spark, folder, TRAIN_ONLY, with_terms=True)
        .where(all_finite(*LABELS))
        .withColumn("contribution_sum", F.expr(" + ".join(TERMS)))
        .withColumn("residual", F.col(LABEL) - F.col("contribution_sum"))
        .where(F.abs("residual") > SUM_TOLERANCE_HZ)
        .select("id", "molecule_name", "type", LABEL, "contribution_sum", "residual")
    )
