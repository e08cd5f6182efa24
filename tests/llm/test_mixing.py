"""Test source mixing: exact targets, disjoint samples and distribution across shards."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from stafflake.llm import block_draws, mixing, queries
from stafflake.llm.block_draws import SplittingTree, SourceStream
from tests.llm.support import documents, read_stored_rows, text_of
from tests.support import row_multiset


def redistributed_targets(sizes, weights):
    capped = set()
    while True:
        uncapped = [name for name in sizes if name not in capped]
        remaining_words = sum(sizes.values()) - sum(3 * sizes[name] for name in capped)
        words_per_weight = Fraction(remaining_words, sum(map(weights.get, uncapped)))
        targets = {name: words_per_weight * weights[name] for name in uncapped}
        over_cap = {name for name in uncapped if targets[name] > 3 * sizes[name]}
        if not over_cap:
            return {name: targets.get(name, 3 * sizes[name]) for name in sizes}
        capped |= over_cap


def test_small_source_shortfall_is_redistributed():
    sizes = [1, 0, 60, 1000, 7]
    weights = [5, 2, 5, 1, 0]
    assert mixing.compute_source_targets(sizes, weights) == [3, 0, 180, 885, 0]


@pytest.mark.parametrize(
    ("good", "bad", "draws"), [(7, 12, 9), (4 * 10**10, 10**10, 3000)]
)
def test_hypergeometric_samples_have_expected_mean_and_variance(good, bad, draws):
    rng, total = np.random.default_rng(1), good + bad
    samples = [
        block_draws.sample_hypergeometric(rng, good, bad, draws) for _ in range(4000)
    ]
    variance = draws * good * bad * (total - draws) / (total**2 * (total - 1))
    assert np.mean(samples) == pytest.approx(
        draws * good / total, abs=0.06 * math.sqrt(variance)
    )
    assert np.var(samples) == pytest.approx(variance, rel=0.08)


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutation_contains_each_block_once(size):
    assert sorted(block_draws.permute(np.arange(size), size, [1])) == list(range(size))


def test_shards_are_balanced_disjoint_and_independently_reproducible():
    streams = [
        SourceStream(0, 10, 995, 2501),
        SourceStream(100, 10, 5000, 777),
        SourceStream(600, 10, 0, 0),
    ]
    tree = SplittingTree(streams, shards=7, seed=1)
    draws_by_shard = dict(tree.draws(range(7)))
    for shard, draws in draws_by_shard.items():
        assert np.array_equal(draws, dict(tree.draws(range(shard, shard + 1)))[shard])
    assert np.ptp([draws.shape[1] for draws in draws_by_shard.values()]) <= 1
    blocks, epochs, word_counts = np.hstack(list(draws_by_shard.values()))
    assert len(set(zip(blocks, epochs))) == len(blocks)
    assert (word_counts[blocks < 100].sum(), word_counts[blocks >= 100].sum()) == (
        2501,
        777,
    )


def test_passages_and_documents_match_mix_plan(spark):
    rows = [(doc_id, text_of(doc_id, doc_id % 40), "hot") for doc_id in range(100, 400)]
    rows += [
        (1, None, "blank"),
        (2, "a b", "tiny"),
        (2, "a b", "tiny"),
        (2, "c\n d ", "tiny"),
    ]
    rows += [(None, text_of(1, 5000), None), (3, "left out", "unweighted")]
    docs_df = documents(spark, rows)
    weights = {"hot": 1, "blank": 9, "tiny": 9, None: 3}
    mix = mixing.plan_mix(
        docs_df, weights, mixing.MixConfig(block_words=16, blocks_per_shard=50)
    )

    usage = mix.usage().collect()
    passages = mix.passages(docs_df).collect()
    assert Counter(row.doc_id for row in usage) == Counter(row[0] for row in rows)
    assert [row[:2] for row in passages] == sorted(row[:2] for row in passages)
    for source, target in {row.source: row.target for row in usage}.items():
        word_count = sum(
            len(row.text.split()) for row in passages if row.source == source
        )
        assert (
            sum(row.taken for row in usage if row.source == source)
            == word_count
            == int(target)
        )
    first_epoch = [
        (row.first_word, row.text) for row in passages if not (row.source or row.epoch)
    ]
    assert "".join(text for _, text in sorted(first_epoch)) == text_of(1, 5000)

    mixed_df = mix.documents(docs_df)
    counts = row_multiset(mixed_df, "doc_id", "text", "source")
    assert mixed_df.columns == docs_df.columns
    assert set(counts) <= set(rows)
    assert (
        counts[2, "a b", "tiny"],
        counts[2, "c\n d ", "tiny"],
        counts[rows[-1]],
    ) == (6, 3, 0)


def test_whole_document_mix_is_within_half_a_document_of_target(spark):
    rows = [
        (doc_id, text_of(doc_id, 5 + doc_id % 90), "abc"[doc_id % 3])
        for doc_id in range(900)
    ]
    docs_df = documents(spark, rows)
    config = mixing.MixConfig(block_words=16, blocks_per_shard=200)
    mix = mixing.plan_mix(docs_df, {"a": 5, "b": 2, "c": 1}, config)
    usage = mix.usage().collect()
    mixed_rows = mix.documents(docs_df).collect()
    for source, target in {row.source: row.target for row in usage}.items():
        partial_doc_sizes = [
            row.size for row in usage if row.source == source and row.taken % row.size
        ]
        word_count = sum(
            len(row.text.split()) for row in mixed_rows if row.source == source
        )
        assert len(partial_doc_sizes) <= 1
        assert abs(word_count - int(target)) <= sum(partial_doc_sizes) / 2
    sampled_ids = [row.doc_id for row in mixed_rows if row.source == "c"]
    assert np.mean(sampled_ids) == pytest.approx(450, abs=60)


def test_mix_is_balanced_across_partitions(spark):
    docs_df = documents(
        spark, [(doc_id, text_of(doc_id, 16), "hot") for doc_id in range(800)]
    )
    mix = mixing.plan_mix(
        docs_df, {"hot": 1}, mixing.MixConfig(block_words=16, blocks_per_shard=300)
    )
    partition_sizes = row_multiset(mix.documents(docs_df), F.spark_partition_id())
    assert len(partition_sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert np.ptp(list(partition_sizes.values())) <= 3


def test_empty_input_returns_no_rows(spark):
    assert queries.plan_default_mix(documents(spark, [])).usage().collect() == []


def test_query_meets_targets_and_is_independent_of_partitioning(spark, medium_dir):
    sizes, sampled_words = defaultdict(int), Counter()
    for doc in read_stored_rows(medium_dir, "documents"):
        sizes[doc["source"]] += len(doc["text"].encode().split())
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted(sizes))}
    targets = redistributed_targets(sizes, weights)
    usage = queries.source_mix(spark, medium_dir).collect()
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            float(targets[row.source]),
        )
        assert row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == {
        name: math.floor(target) for name, target in targets.items()
    }
    repartitioned_df = spark.read.parquet(
        f"{medium_dir}/documents.parquet"
    ).repartition(5)
    assert sorted(
        queries.plan_default_mix(repartitioned_df).usage().collect()
    ) == sorted(usage)
