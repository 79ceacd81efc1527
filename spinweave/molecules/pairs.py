"""Read atom pairs and join them to their atoms and coupling contributions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinweave.functions.numeric import euclidean_distance
from spinweave.operators.columns import with_suffix
from spinweave.operators.joins import Join, lookup, lookup_distinct_in_tasks
from spinweave.session import run_concurrently
from spinweave.sources.tables import read_table, read_tables

SPLITS = ("train", "test")
TRAIN_ONLY = ("train",)

# The coupling constant and the four contributions that sum to it.
LABEL = "scalar_coupling_constant"
TERMS = ("fc", "sd", "pso", "dso")
LABELS = (LABEL, *TERMS)
MAIN_TERM = "fc"

ATOM_KEY = ("molecule_name", "atom_index")
PAIR_KEY = ("molecule_name", "atom_index_0", "atom_index_1", "type")
PAIR_ENDS = (0, 1)
AXES = ("x", "y", "z")


def position(end: int) -> list[str]:
    """Return the coordinate column names of a pair's first (0) or second (1) atom."""
    return [f"{axis}_{end}" for axis in AXES]


def union_splits(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Union the splits and tag each row with its `split`. Missing columns are filled with nulls."""
    tagged_dfs = [
        df.select(F.lit(name).alias("split"), "*") for name, df in splits.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def filter_split(pairs: DataFrame, split: str) -> DataFrame:
    return pairs.where(F.col("split") == split)


def deduplicate_atoms(atoms: DataFrame) -> DataFrame:
    """Deduplicate a per-atom table on `ATOM_KEY`."""
    # Catalyst needs exactly this key to infer that a join adds no rows and eliminate unused joins.
    return atoms.dropDuplicates(list(ATOM_KEY))


def attach_atom_columns(
    pairs: DataFrame, atoms: DataFrame, join: Join = lookup
) -> DataFrame:
    """Join a table with one row per atom to both atoms, suffixing its columns `_0` and `_1`."""
    atom_cols = [name for name in atoms.columns if name != "molecule_name"]
    for end in PAIR_ENDS:
        renamed_df = with_suffix(atoms, atom_cols, f"_{end}")
        pairs = join(pairs, renamed_df, ["molecule_name", f"atom_index_{end}"])
    return pairs


def attach_atoms(
    pairs: DataFrame, structures: DataFrame, join: Join = lookup
) -> DataFrame:
    """Add the element and position of both atoms. Unmatched pairs are kept, with nulls."""
    return attach_atom_columns(
        pairs, deduplicate_atoms(structures.select(*ATOM_KEY, "atom", *AXES)), join
    )


def attach_contributions(
    pairs: DataFrame, contributions: DataFrame, join: Join = lookup_distinct_in_tasks
) -> DataFrame:
    """Add the four contributions, null for unmatched pairs. `join` must deduplicate them."""
    return join(pairs, contributions, PAIR_KEY)


def attach_distance(
    pairs: DataFrame, structures: DataFrame, join: Join = lookup
) -> DataFrame:
    """Add both atoms and their Euclidean distance `dist`, null unless both positions are valid."""
    distance = euclidean_distance(position(0), position(1))
    return attach_atoms(pairs, structures, join).withColumn("dist", distance)


def read_pairs(
    spark: SparkSession,
    folder: str,
    splits: Sequence[str] = SPLITS,
    with_terms: bool = False,
) -> DataFrame:
    """Read the given splits as one table, optionally with the train pairs' contributions."""
    table_names = [f"{split}_pairs" for split in splits]
    if with_terms:
        table_names.append("scalar_coupling_contributions")
    tables = read_tables(spark, folder, *table_names)
    split_dfs = dict(zip(splits, tables))
    if with_terms:
        split_dfs["train"] = attach_contributions(split_dfs["train"], tables[-1])
    return union_splits(split_dfs)


def read_pairs_and_atoms(
    spark: SparkSession,
    folder: str,
    splits: Sequence[str] = SPLITS,
    with_terms: bool = False,
) -> list[DataFrame]:
    """Read the pairs and structures, listing and validating their files concurrently."""
    return run_concurrently(
        spark,
        lambda: read_pairs(spark, folder, splits, with_terms),
        lambda: read_table(spark, folder, "structures"),
    )


def count_splits(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Return `n_rows` and an exact `n_molecules` for each split, including empty splits."""
    counts = (
        F.count("*").alias("n_rows"),
        F.count_distinct("molecule_name").alias("n_molecules"),
    )
    return union_splits({split: pairs.agg(*counts) for split, pairs in splits.items()})
