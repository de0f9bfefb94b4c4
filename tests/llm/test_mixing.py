"""Tests for Poisson source mixing: inverse CDF sampling, source proportions and shuffling."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cartlake.llm.mixing import (
    mix_sources,
    poisson_quantiles,
    source_sizes,
    tempered_weights,
)
from cartlake.session import create_small_dataframe
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import create_documents_df

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.mark.parametrize("mean", [0.001, 0.7, 3.0, 900.0, 1e6])
def test_quantiles_follow_poisson_distribution(mean):
    probabilities = (np.arange(200_000) + 0.5) / 200_000
    counts, frequencies = np.unique(
        poisson_quantiles(probabilities, mean), return_counts=True
    )
    expected_pmf = [
        math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        for count in counts
    ]
    assert np.allclose(frequencies / len(probabilities), expected_pmf, atol=1e-5)


def test_source_proportions_match_weights_and_shuffle_is_deterministic(spark):
    sources = ["hot"] * 6 + ["rare", "unwanted", None]
    docs_df = create_documents_df(
        spark, [(n, "x" * (n % 50), sources[n % 9]) for n in range(18_000)]
    )
    weights_df = create_small_dataframe(
        spark,
        [("hot", 2.0), ("rare", 5.0), (None, 3.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    mixed_df = mix_sources(docs_df, weights_df, epochs=2, with_order=True)
    target_size = 2 * sum(size for _, size in collect_rows(source_sizes(docs_df)))
    proportions = {
        source: size / target_size
        for source, size in collect_rows(source_sizes(mixed_df))
    }
    assert proportions == pytest.approx({"hot": 0.2, "rare": 0.5, None: 0.3}, abs=0.015)

    rows = collect_rows(mixed_df.select("shuffle_key", "doc_id", "copy_no"))
    assert rows == sorted(rows) and len({row[1:] for row in rows}) == len(rows)
    assert abs(np.corrcoef([row[1] for row in rows], np.arange(len(rows)))[0, 1]) < 0.03
    rerun_df = mix_sources(
        docs_df.repartition(7), weights_df, epochs=2, with_order=True
    )
    assert collect_rows(rerun_df.select("shuffle_key", "doc_id", "copy_no")) == rows


def test_preserves_edge_case_rows_and_columns_with_conflicting_names(spark):
    docs_df = create_documents_df(
        spark, [(None, None, None), (1, ""), (1, ""), (2, "y" * 2_000_000, "long")]
    )
    docs_df = docs_df.withColumns(
        {
            name: lit("mine")
            for name in ("rate", "copy_no", "identity", "size", "weight")
        }
    )
    mixed_df = mix_sources(docs_df, tempered_weights(docs_df, 1), epochs=20)
    assert_rows(mixed_df.distinct(), docs_df.distinct())
    assert mixed_df.filter("doc_id = 1").count() % 2 == 0


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert_rows(
        mix_sources(
            create_documents_df(spark, []),
            tempered_weights(create_documents_df(spark, [])),
        ),
        [],
    )
    with pytest.raises(ValueError, match="negative"):
        mix_sources(
            create_documents_df(spark, [(1, "a")]),
            create_small_dataframe(spark, [("web", -1.0)], WEIGHTS_SCHEMA),
        )
