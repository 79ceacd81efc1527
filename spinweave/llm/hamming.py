"""Link 64-bit fingerprints within a given Hamming distance by intersecting their Hamming balls.

Two fingerprints are within radius r if and only if some variant is within ceil(r / 2) of one and
floor(r / 2) of the other. Each fingerprint therefore emits all variants within ceil(r / 2) (2,081
for a radius of 3), and equal variants are matched.

Variants are shuffled by bit prefix. A fingerprint's variants that share a prefix are shuffled as
one row and expanded afterwards, which takes 137 rows instead of 2,081. Skewed prefixes are extended
before the shuffle, up to the full variant, at which point the group size is bounded by the size of
a Hamming ball.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinweave.llm.batches import chunk_ranges
from spinweave.operators.components import label_components
from spinweave.operators.joins import split_by_group_size

BITS = 64
BITS_PER_STEP = 16
# A larger radius would need at least 679,121 variants per fingerprint.
MAX_RADIUS = 6
ROWS_PER_BATCH = 2**13
VARIANTS_PER_BATCH = 2**18


def hamming_ball(n_bits: int, radius: int) -> np.ndarray:
    """Return every bitmask with at most `radius` of the lowest `n_bits` bits set."""
    flips = (bits for n in range(radius + 1) for bits in combinations(range(n_bits), n))
    return np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64).view(
        np.int64
    )


def link_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges (`a`, `b`) connecting the distinct `fingerprint` values within `radius`.

    Each task reduces its verified pairs to a spanning forest. This preserves connected components
    while keeping a dense cluster's edge count linear in its size rather than quadratic.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS}")
    remaining = fingerprints.select(
        "fingerprint", F.lit(0).cast("bigint").alias("head")
    )
    edges = []
    for suffix_bits in range(BITS - BITS_PER_STEP, -1, -BITS_PER_STEP):
        remaining = _extend_prefixes(remaining, suffix_bits, reach=(radius + 1) // 2)
        if suffix_bits:
            partitioned, remaining = split_by_group_size(remaining, ["head"])
        else:
            partitioned = remaining.repartition("head")
            remaining = None
        edges.append(_link_within_partitions(partitioned, suffix_bits, radius))
        if remaining is None:
            break
    return reduce(DataFrame.unionByName, edges).distinct()


def _extend_prefixes(df: DataFrame, suffix_bits: int, reach: int) -> DataFrame:
    """Explode each variant prefix (`head`) into all extensions within `reach` total bit flips."""
    # Build the masks as SQL text, since a literal array takes one JVM call per element.
    mask_lists = (
        ", ".join(f"{mask}L" for mask in hamming_ball(BITS_PER_STEP, n))
        for n in range(reach + 1)
    )
    masks = F.expr(
        f"array({', '.join(f'array({mask_list})' for mask_list in mask_lists)})"
    )
    fingerprint = F.col("fingerprint")
    prefix = F.col("head")
    flipped = F.shiftrightunsigned(fingerprint.bitwiseXOR(prefix), suffix_bits)
    flips_left = reach - F.bit_count(F.shiftrightunsigned(flipped, BITS_PER_STEP))
    next_bits = F.shiftrightunsigned(fingerprint, suffix_bits).bitwiseAND(
        2**BITS_PER_STEP - 1
    )
    extended_prefix = prefix.bitwiseOR(
        F.shiftleft(next_bits.bitwiseXOR(F.col("mask")), suffix_bits)
    )
    exploded = df.select(
        fingerprint, prefix, F.explode(masks[flips_left]).alias("mask")
    )
    return exploded.select(fingerprint, extended_prefix.alias("head"))


def _link_within_partitions(df: DataFrame, suffix_bits: int, radius: int) -> DataFrame:
    suffix_masks = [hamming_ball(suffix_bits, n) for n in range((radius + 1) // 2 + 1)]

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prefixes, fingerprints in _rebatch_by_prefix(batches):
            nodes = np.unique(fingerprints)
            roots = np.arange(len(nodes))
            for pairs in _colliding_pairs(prefixes, fingerprints, suffix_masks, radius):
                pair_ids = np.unique(
                    np.dot([len(nodes), 1], np.searchsorted(nodes, pairs))
                )
                a, b = np.divmod(pair_ids, len(nodes))
                in_radius = (
                    np.bitwise_count((nodes[a] ^ nodes[b]).view(np.uint64)) <= radius
                )
                roots = label_components(
                    roots[a[in_radius]], roots[b[in_radius]], len(nodes)
                )[roots]
            is_linked = nodes != nodes[roots]
            if is_linked.any():
                yield pa.record_batch(
                    {"a": nodes[is_linked], "b": nodes[roots[is_linked]]}
                )

    return df.sortWithinPartitions("head").mapInArrow(
        link_partition, "a bigint, b bigint"
    )


def _rebatch_by_prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch prefix-sorted rows into small (prefix, fingerprint) arrays, keeping groups intact."""
    rows = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [rows, [batch["head"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        group_starts = np.concatenate(
            [[0], np.flatnonzero(rows[0, 1:] != rows[0, :-1]) + 1]
        )
        for start, end in chunk_ranges(np.diff(group_starts), ROWS_PER_BATCH):
            yield rows[:, group_starts[start] : group_starts[end]]
        rows = rows[:, group_starts[-1] :]
    yield rows


def _colliding_pairs(
    prefixes: np.ndarray,
    fingerprints: np.ndarray,
    suffix_masks: list[np.ndarray],
    radius: int,
) -> Iterator[np.ndarray]:
    """Pair each fingerprint that generates a variant with that variant's representative.

    The representative is one fingerprint within floor(radius / 2) of the variant, so it is within
    `radius` of all the others. Variants without a representative can be skipped safely.
    """
    # Suffix bits do not count towards the flips used by a prefix.
    all_suffix_bits = np.bitwise_or.reduce(suffix_masks[-1])
    centres = prefixes | (fingerprints & all_suffix_bits)
    flips_used = np.bitwise_count((centres ^ fingerprints).view(np.uint64))

    def generate_variants(reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for n_flips in range(reach + 1):
            masks = suffix_masks[reach - n_flips]
            indices = np.flatnonzero(flips_used == n_flips)
            for chunk in np.array_split(
                indices, len(indices) * len(masks) // VARIANTS_PER_BATCH + 1
            ):
                yield (centres[chunk, None] ^ masks).ravel(), fingerprints[
                    chunk
                ].repeat(len(masks))

    inner_variants, representatives = map(
        np.concatenate, zip(*generate_variants(radius // 2))
    )
    inner_variants, first_indices = np.unique(inner_variants, return_index=True)
    variant_index = pd.Index(inner_variants)
    representatives = representatives[first_indices]
    for variants, source_fingerprints in generate_variants((radius + 1) // 2):
        matches = variant_index.get_indexer(variants)
        collisions = np.flatnonzero(matches >= 0)
        pairs = np.stack(
            [source_fingerprints[collisions], representatives[matches[collisions]]]
        )
        if (is_distinct := pairs[0] != pairs[1]).any():
            yield pairs[:, is_distinct]
