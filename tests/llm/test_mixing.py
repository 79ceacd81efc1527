"""Tests for sampling each source to its target budget."""

import pytest
from pyspark.sql import functions as F

from spinweave.llm import jobs
from spinweave.llm.mixing import Mixture, mix_sources, plan_mix
from spinweave.llm.skew import skew_join, with_prefix_sum
from spinweave.sources.scratch import MAX_LOCAL_ROWS_SETTING, materialize
from tests.llm.brute_force import words
from tests.support import to_pandas


@pytest.fixture
def hot_source(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            MAX_LOCAL_ROWS_SETTING: 4,
        }
    )
    source = "if(id % 3 = 0, 'hot', string(id % 50)) AS source"
    return spark.range(3000).selectExpr(
        "id AS doc_id", source, "repeat('w ', id % 9) AS text"
    )


def test_each_source_meets_its_budget_with_balanced_epochs(by_id, corpus):
    for _, group in by_id(jobs.source_mix, corpus).groupby("source", dropna=False):
        assert group.taken.sum() == pytest.approx(group.target.iloc[0], abs=0.5)
        assert group.taken.between(0, 2 * group["size"]).all()
        epochs = (group.taken / group["size"]).dropna()
        assert epochs.max() - epochs.min() <= 1 and (epochs % 1 > 0).sum() <= 1


def test_sampled_rows_match_mix_plan(spark, by_id, corpus, texts):
    documents = jobs.read_documents(spark, corpus).repartition(3)
    mixed = to_pandas(mix_sources(documents, jobs.MIXTURE))
    word_counts = mixed.text.map(words).map(len).groupby(mixed.doc_id).sum()
    assert (
        word_counts.to_dict()
        == by_id(jobs.source_mix, corpus).query("taken > 0").taken.to_dict()
    )
    assert all(texts[row.doc_id].startswith(row.text) for row in mixed.itertuples())
    assert list(mixed.n_chars) == list(mixed.text.map(len))


def test_source_weights_and_seed_determine_sample(hot_source):
    mixtures = (Mixture({"hot": 1, "7": 9}, 0.25, 1.5, seed) for seed in (1, 2))
    first, second = (
        to_pandas(plan_mix(hot_source, mixture).orderBy("doc_id"))
        for mixture in mixtures
    )
    capped_budget = int(1.5 * first["size"][first.source == "7"].sum())
    for plan in (first, second):
        word_counts = plan.query("taken > 0").groupby("source").taken.sum().to_dict()
        assert word_counts == pytest.approx(
            {"7": capped_budget, "hot": plan["size"].sum() / 4 - capped_budget}, abs=1
        )
    assert not first.taken.equals(second.taken)


def test_prefix_sum_spreads_hot_key_across_partitions(hot_source):
    summed = with_prefix_sum(
        hot_source, ["source"], ["doc_id"], F.col("doc_id"), "before"
    )
    rows = to_pandas(summed.withColumn("task", F.spark_partition_id())).sort_values(
        "doc_id"
    )
    assert list(rows.before) == list(
        rows.groupby("source").doc_id.cumsum() - rows.doc_id
    )
    assert rows.task[rows.source == "hot"].nunique() > 1


def test_skew_join_does_not_shuffle_hot_key_rows(hot_source, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    counts = materialize(hot_source.groupBy("source").count())
    joined = skew_join(hot_source.repartition(8), counts, "source", "count")
    rows = to_pandas(joined.withColumn("task", F.spark_partition_id()))
    assert list(rows["count"]) == list(rows.groupby("source").doc_id.transform("size"))
    assert len(rows) == 3000 and rows.task[rows.source == "hot"].nunique() == 8


@pytest.mark.parametrize("weights", [(), {}, (1, -1), {"a": float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Mixture(weights)
