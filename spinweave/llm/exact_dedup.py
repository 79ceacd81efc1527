"""Exact deduplication that avoids shuffling the most heavily duplicated texts.

Misra-Gries summaries identify candidate heavy-hitter digests. These are counted exactly and the ID
to keep for each is broadcast, so their duplicates are resolved map-side. All other digests are
guaranteed to be rare and go through a regular shuffle. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinweave.llm.skew import first_per_key
from spinweave.llm.texts import ascii_lower, bind, doc_id, sanitized_text
from spinweave.operators.joins import get_max_group_rows
from spinweave.sources.scratch import materialize

MIN_COUNTERS = 2**8
# Bounds the broadcast size, at 48 bytes per heavy hitter.
MAX_COUNTERS = 2**19
ROWS_PER_COUNTER = 2
SUMMARIES_PER_MERGE = 32


def text_digest() -> Column:
    """Return the deduplication key: the SHA-256 of the ASCII-lowercased text."""
    return F.unhex(F.sha2(bind(sanitized_text(), ascii_lower), 256)).alias("digest")


def find_duplicates(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `digest`, `group_size`, `keep_id` and `kept` for each input row.

    `keep_id` is the largest ID in the duplicate group, and is null only if all IDs are null. Null
    and empty texts are duplicates of each other. Repeated rows each count and get the same result.
    """
    digests = materialize(documents.select(doc_id(), text_digest()))
    heavy_hitters = F.broadcast(find_heavy_hitters(digests))
    digest_window = Window.partitionBy("digest")
    rare_digests = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    resolved = digests.join(heavy_hitters, "digest").unionByName(rare_digests)
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return resolved.select("doc_id", "digest", "group_size", "keep_id", is_kept)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep exactly one row per `find_duplicates` group: the `keep_id` row, with all its columns."""
    heavy_hitters = find_heavy_hitters(
        materialize(documents.select(doc_id(), text_digest()))
    )
    rows = documents.select(F.struct("*").alias("row"), doc_id(), text_digest())
    candidates = rows.join(F.broadcast(heavy_hitters), "digest", "left").where(
        "group_size IS NULL OR doc_id <=> keep_id"
    )
    return first_per_key(candidates, "digest", F.desc_nulls_last("doc_id")).select(
        "row.*"
    )


def find_heavy_hitters(digests: DataFrame) -> DataFrame:
    """Return the exact `keep_id` and `group_size` of each digest in over 1/(k + 1) of the rows.

    k is the number of counters and bounds the result size. It is chosen so that no other digest has
    more than `spinweave.maxGroupRows` rows, subject to the `MAX_COUNTERS` limit.
    """
    n_rows = digests.count()
    n_counters = min(
        max(n_rows // get_max_group_rows(digests), MIN_COUNTERS), MAX_COUNTERS
    )
    candidates = misra_gries(digests, "digest", n_counters, n_rows)
    exact_counts = (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return materialize(
        exact_counts.where(F.col("group_size") > n_rows // (n_counters + 1))
    )


def misra_gries(df: DataFrame, key: str, n_counters: int, n_rows: int) -> DataFrame:
    """Return at most `n_counters` candidate frequent keys, each with an approximate `counter`.

    Counters undercount by at most n_rows / (n_counters + 1), and every key more frequent than that
    is included. Small chunks of rows are summarised independently and then tree-merged, as in
    Agarwal et al., "Mergeable Summaries" (2012). The guarantee holds for any chunking of the rows.
    """

    def merge_summaries(counters: DataFrame, n_summaries: int) -> DataFrame:
        """Sum counters by key, then subtract each summary's (n_counters + 1)-th largest count."""
        summary_id = F.pmod("summary", n_summaries).alias("summary")
        totals = counters.groupBy(summary_id, key).agg(F.sum("counter").alias("n"))
        rank_window = Window.partitionBy("summary").orderBy(F.desc("n"))
        top_keys = totals.withColumn("place", F.row_number().over(rank_window)).where(
            F.col("place") <= n_counters + 1
        )
        overflow = F.when(F.col("place") > n_counters, F.col("n")).otherwise(0)
        counter = F.col("n") - F.max(overflow).over(Window.partitionBy("summary"))
        return top_keys.select("summary", key, counter.alias("counter")).where(
            "counter > 0"
        )

    chunk_size = ROWS_PER_COUNTER * n_counters
    n_summaries = n_rows // chunk_size + 1
    chunk_id = F.expr(f"monotonically_increasing_id() DIV {chunk_size}")
    counters = df.select(
        F.xxhash64(chunk_id).alias("summary"), key, F.lit(1).alias("counter")
    )
    while n_summaries > 1:
        counters = merge_summaries(counters, n_summaries)
        n_summaries = -(-n_summaries // SUMMARIES_PER_MERGE)
    return merge_summaries(counters, 1).drop("summary")
