"""Tests for sharding: hypergeometric sampling, exact shard sizes and uniform shuffling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cartlake.llm.hypergeometric import communication_matrix, hypergeometric
from cartlake.llm.sharding import shuffle_into_shards, write_shards
from cartlake.session import create_small_dataframe
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import create_documents_df


def draw_samples(spark, params, num_samples):
    sample_col = hypergeometric(
        *[lit(param).cast("bigint") for param in params],
        (col("id") + 0.5) / num_samples,
    )
    return [row[0] for row in collect_rows(spark.range(num_samples).select(sample_col))]


@pytest.mark.parametrize(
    "urn", [(0, 0, 0), (10, 10, 4), (10, 7, 8), (50, 20, 15), (3000, 1000, 1500)]
)
def test_samples_follow_hypergeometric_distribution(spark, urn):
    population, successes, draws = urn
    for count, frequency in Counter(draw_samples(spark, urn, 2000)).items():
        expected_pmf = (
            math.comb(successes, count)
            * math.comb(population - successes, draws - count)
            / math.comb(population, draws)
        )
        assert frequency / 2000 == pytest.approx(expected_pmf, abs=1 / 2000)


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    samples = draw_samples(spark, (4 * 10**9, 2 * 10**9, 2 * 10**9), 16)
    assert np.mean(samples) == pytest.approx(10**9, abs=5) and np.std(
        samples
    ) == pytest.approx(15_811, rel=0.05)


def test_communication_matrix_has_exact_marginals_and_hypergeometric_variance(spark):
    sizes = [(sender, 20 + sender % 41) for sender in range(700)]
    rows = sorted(
        collect_rows(
            communication_matrix(
                create_small_dataframe(spark, sizes, "sender int, size bigint"), 5, 0
            )
        )
    )
    matrix = np.array([counts for _, counts in rows])
    expected = np.array([size for _, size in sizes])[:, None] / 5
    assert [(sender, sum(counts)) for sender, counts in rows] == sizes and np.ptp(
        matrix.sum(axis=0)
    ) <= 1
    assert ((matrix - expected) ** 2 / expected).sum() == pytest.approx(
        699 * 4, rel=0.1
    )


def test_shards_are_balanced_contiguous_shuffled_and_deterministic(spark):
    ids_df = spark.range(0, 10_003, numPartitions=11)
    rows = sorted(collect_rows(shuffle_into_shards(ids_df, 7)))
    assert [row[0] for row in rows] == list(range(10_003))
    assert sorted(row[1:] for row in rows) == [
        (shard, slot) for shard in range(7) for slot in range(1429)
    ]
    assert np.abs(np.corrcoef(np.array(rows).T)[0, 1:]).max() < 0.04
    assert np.mean(np.diff([row[1] for row in rows]) == 0) == pytest.approx(1 / 7, 0.1)
    assert sorted(collect_rows(shuffle_into_shards(ids_df, 7))) == rows
    assert sorted(collect_rows(shuffle_into_shards(ids_df, 7, seed=1))) != rows


def test_edge_case_rows_are_assigned_slots_and_written(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [(1, "same")] * 6 + [(None, None), (2, ""), (3, "z" * 2_000_000)]
    )
    docs_df = docs_df.withColumns({"_rank": lit("mine"), "shard": lit("old")})
    write_shards(docs_df, str(tmp_path / "shards"), 16)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(
        written_df.select("doc_id", "text", "_rank"),
        docs_df.select("doc_id", "text", "_rank"),
    )
    assert_rows(written_df.select("shard", "slot"), [(shard, 0) for shard in range(9)])


def test_empty_input_returns_no_shards(spark):
    assert_rows(shuffle_into_shards(create_documents_df(spark, []), 4), [])
