"""Tests for exact and near-duplicate detection and removal."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spinweave.llm import batches, jobs
from spinweave.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicates,
    find_heavy_hitters,
    misra_gries,
)
from spinweave.llm.hamming import link_fingerprints
from spinweave.llm.simhash import SimHash, drop_near_duplicates, find_near_duplicates
from spinweave.operators.joins import MAX_GROUP_ROWS_SETTING
from spinweave.sources.scratch import MAX_LOCAL_ROWS_SETTING, create_local_table
from tests.brute_force import components
from tests.llm import brute_force
from tests.llm.corpora import make_documents, prose
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed documents where one text fills a third of the rows and another about a tenth.

    The remaining texts mostly occur two or three times each.
    """
    text = "CASE WHEN id % 3 = 0 THEN 'Hot' WHEN id % 7 = 0 THEN 'warm' ELSE string(id DIV 4) END"
    return spark.range(0, 6000, 1, 40).selectExpr("id AS doc_id", f"{text} AS text")


def test_misra_gries_error_bound_holds_after_tree_merge(skewed):
    counts = Counter(row.text for row in skewed.collect())
    counters = dict(misra_gries(skewed, "text", n_counters=12, n_rows=6000).collect())
    assert len(counters) <= 12
    for text, count in counts.items():
        assert count - 6000 / 13 <= counters.get(text, 0) <= count


def test_heavy_hitters_and_rare_texts_are_deduplicated_consistently(skewed):
    heavy_hitters = find_heavy_hitters(skewed.withColumnRenamed("text", "digest"))
    assert sorted(heavy_hitters.collect()) == [("Hot", 5997, 2000), ("warm", 5999, 572)]

    rows = skewed.toPandas()
    groups = rows.groupby("text").doc_id
    actual = find_duplicates(skewed).toPandas().sort_values("doc_id")
    assert list(actual.keep_id) == list(groups.transform("max"))
    assert list(actual.group_size) == list(groups.transform("size"))
    assert sorted(
        row.doc_id for row in drop_exact_duplicates(skewed).collect()
    ) == sorted(groups.max())


def test_fingerprints_and_components_match_brute_force(by_id, corpus, texts):
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    actual = by_id(jobs.simhash_dedup, corpus)
    assert list(actual.fingerprint) == [
        f"{value:016x}" for value in fingerprints.values()
    ]
    assert actual.component_id.to_dict() == brute_force.cluster_near_duplicates(
        fingerprints, 3
    )


@pytest.mark.parametrize("text", ["a", "a          b", "a b  c", prose(5, 33)])
def test_shingles_span_chunk_boundaries(text, monkeypatch):
    monkeypatch.setattr(batches, "PIECE_BYTES", 1)
    assert SimHash().fingerprint(text.encode()) % 2**64 == brute_force.fingerprint(text)


@pytest.mark.parametrize(
    ("radius", "max_rows"), [(3, 100_000), (3, 3), (0, 3), (2, 100), (4, 100)]
)
def test_links_connect_exactly_the_fingerprints_within_radius(
    spark, configure, radius, max_rows
):
    """With a limit of three rows, oversized variant groups are expanded down to the last bit."""
    configure({MAX_GROUP_ROWS_SETTING: max_rows})
    rng = random.Random(radius)
    values = {1 << bit for bit in range(0, 64, 3)} | {0, 2**64 - 1}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(6):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), radius + rng.randint(0, 1))
            )
            values.add(value)
    signed = {(value + 2**63) % 2**64 - 2**63 for value in values}
    df = create_local_table(
        spark, [(value,) for value in signed], "fingerprint bigint"
    ).coalesce(2)
    edges = [(0, *edge) for edge in link_fingerprints(df, radius).collect()]
    actual = dict(zip(signed, signed)) | {
        node: root for _, node, root, _ in components(edges)
    }
    assert actual == brute_force.cluster_near_duplicates(
        dict(zip(signed, signed)), radius
    )


def test_keeps_one_document_per_near_duplicate_cluster(spark, configure):
    configure({MAX_LOCAL_ROWS_SETTING: 3})
    base = prose("base", 20_000)
    texts = [
        *map(prose, range(6)),
        *(f"{base} {word}" for word in "abc"),
        *[prose(0).upper()] * 6,
    ]
    documents = make_documents(spark, texts)
    groups = (
        find_near_duplicates(documents)
        .orderBy("doc_id")
        .select(F.collect_list("component_id"))
    )
    assert groups.first()[0] == [*range(6), 6, 6, 6, *[0] * 6]
    assert sorted(drop_near_duplicates(documents).collect()) == list(
        enumerate(texts[:7])
    )


def test_drop_near_duplicates_shuffles_texts_once(spark, configure, folder):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_executed_plan(drop_near_duplicates(jobs.read_documents(spark, folder)))
    assert plan.count("Exchange hashpartitioning") == 2
