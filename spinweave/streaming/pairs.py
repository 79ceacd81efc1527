"""Streaming jobs that aggregate, join and score atom pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinweave.molecules.pairs import (
    LABEL,
    PAIR_KEY,
    TERMS,
    attach_contributions,
    attach_distance,
)
from spinweave.molecules.properties import distance_statistics
from spinweave.molecules.supplied_forests import read_final_forest, score_pairs
from spinweave.operators.joins import lookup, lookup_distinct
from spinweave.sources.buckets import BUCKET, Buckets
from spinweave.sources.keyed_table import KeyedTable
from spinweave.sources.scratch import (
    materialize,
    resolve_output_folder,
    collect_or_materialize,
)
from spinweave.sources.tables import SCHEMAS, read_table, stream_table
from spinweave.streaming.runner import Pace, run_stream


def stream_group_stats(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Update distance statistics per molecule and coupling type as training pairs arrive."""
    output = resolve_output_folder(spark, output)
    keys = ["molecule_name", "type"]
    pairs = stream_table(spark, folder, "train_pairs", pace.files_per_batch).dropna(
        subset="type"
    )
    pairs_with_distance = attach_distance(
        pairs, read_table(spark, folder, "structures")
    )
    statistics = pairs_with_distance.groupBy(*keys).agg(
        F.count("*").alias("n_pairs"),
        F.count("dist").alias("n_distances"),
        *distance_statistics("mean", "min", "max", "std"),
    )
    table = KeyedTable(spark, f"{output}/group_stats", dict(statistics.dtypes), keys)
    run_stream(
        statistics, table.upsert, f"{output}/checkpoints/group_stats", pace, "update"
    )
    return table.read()


def stream_join_contributions(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Join training pairs to their contributions when the two arrive as separate streams.

    Rows can be arbitrarily late, so a stream-stream join would keep both inputs in state forever.
    Instead, past rows are persisted in tables, and each batch is joined along with the stored rows
    that share its join keys. A pair is written immediately and updated when its contributions arrive.
    """
    output = resolve_output_folder(spark, output)
    keys_by_source = {
        "train_pairs": ["id", *PAIR_KEY],
        "scalar_coupling_contributions": PAIR_KEY,
    }
    state_tables = [
        KeyedTable(spark, f"{output}/arrived_{name}", SCHEMAS[name], keys)
        for name, keys in keys_by_source.items()
    ]
    schema = {
        "id": "bigint",
        "molecule_name": "string",
        LABEL: "double",
        "matched": "boolean",
    }
    schema |= dict.fromkeys(TERMS, "double")
    table = KeyedTable(spark, f"{output}/matched_pairs", schema, ["id"], ["matched"])

    def union_with_state(
        df: DataFrame, state_table: KeyedTable, other_df: DataFrame
    ) -> DataFrame:
        if not state_table.exists():
            return df
        return df.union(
            state_table.read(
                matching=collect_or_materialize(other_df.select(*PAIR_KEY).distinct())
            )
        )

    def join_batch(batch: DataFrame) -> None:
        incoming = [
            batch.where(F.col("side") == name).select(*SCHEMAS[name])
            for name in keys_by_source
        ]
        pairs, contributions = map(
            union_with_state, incoming, state_tables, reversed(incoming)
        )
        for state_table, df in zip(state_tables, incoming, strict=True):
            state_table.upsert(df)
        # Skip task sizing for this join, as it would rescan the stored rows in every batch.
        flagged_contributions = contributions.withColumn("matched", F.lit(True))
        joined = attach_contributions(pairs, flagged_contributions, lookup_distinct)
        table.upsert(joined.fillna(False, ["matched"]))

    pairs, contributions = (
        stream_table(spark, folder, name, pace.files_per_batch).withColumn(
            "side", F.lit(name)
        )
        for name in keys_by_source
    )
    combined_stream = pairs.unionByName(contributions, allowMissingColumns=True)
    run_stream(
        combined_stream,
        join_batch,
        f"{output}/checkpoints/pairs_and_contributions",
        pace,
    )
    return table.read()


def stream_score_pairs(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: Pace = Pace(),
    n_buckets: int = 32,
) -> DataFrame:
    """Score test pairs as they arrive, and rescore existing pairs of the affected molecules.

    A new pair changes the features of its whole molecule. Past pairs are stored in a table because
    per-molecule streaming state would not scale to very large molecules. Pairs and atoms are
    bucketed by molecule, so each batch reads only the affected buckets. Set `n_buckets` well above
    the number of molecules per batch, and do not change it for an existing output.
    """
    output = resolve_output_folder(spark, output)
    buckets = Buckets("molecule_name", n_buckets)
    structures = materialize(
        buckets.add(read_table(spark, folder, "structures")), [BUCKET]
    )
    forest = read_final_forest(spark, folder)
    keys = ["id", "molecule_name"]
    stored_pairs = KeyedTable(
        spark, f"{output}/arrived_pairs", SCHEMAS["test_pairs"], keys, (), buckets
    )
    schema = {"id": "bigint", "molecule_couples": "bigint", "prediction": "double"}
    predictions = KeyedTable(spark, f"{output}/pair_predictions", schema, ["id"])

    def rescore_molecules(batch: DataFrame) -> None:
        stored_pairs.upsert(batch)
        affected_molecules = collect_or_materialize(
            batch.select("molecule_name").distinct()
        )
        pruned_structures = structures.where(
            F.col(BUCKET).isin(buckets.holding(affected_molecules))
        )
        atoms = lookup(
            pruned_structures, affected_molecules, ["molecule_name"], "left_semi"
        )
        predictions.upsert(
            score_pairs(stored_pairs.read(matching=affected_molecules), atoms, forest)
        )

    stream = stream_table(spark, folder, "test_pairs", pace.files_per_batch)
    run_stream(
        stream, rescore_molecules, f"{output}/checkpoints/pair_predictions", pace
    )
    return predictions.read()
