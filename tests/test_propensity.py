"""Tests for the propensity models: holdout accuracy, data leakage and agreement with reference implementations."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from cartlake import Lake
from cartlake.plans.queries import gold_rows
from cartlake.propensity import baselines, queries, targeting
from cartlake.propensity.dataset import get_train_split
from cartlake.propensity.jobs import SCORES_TABLE, score_new_rows, train_and_score
from cartlake.schemas import ATTRIBUTES, NUMERIC_ATTRIBUTES
from cartlake.tables import SchemaMismatchError
from tests.builders import create_df
from tests.compare import assert_rows, pairwise_auc, collect_rows


@pytest.fixture(scope="module")
def labelled(spark, sample_dir):
    return queries.propensity_training_set(spark, sample_dir)


@pytest.fixture(scope="module")
def trained(spark, labelled):
    lake = Lake.scratch(spark)
    train_and_score(lake, labelled, note="first")
    return lake


def test_random_forest_meets_auc_threshold_on_test_split(trained, labelled):
    scores_df = trained.table(SCORES_TABLE).read()
    assert_rows(scores_df.drop("score", "prediction"), labelled)
    scores_pdf = scores_df.toPandas()
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    assert pairwise_auc(test_pdf.label, test_pdf.score) >= 0.8
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.prediction == (scores_pdf.score > 0.5)).all()
    )
    assert scores_pdf.groupby(ATTRIBUTES, dropna=False).score.nunique().max() == 1


def test_holdout_rows_do_not_leak_into_training(lake, trained, labelled):
    def override_in_test_split(col_name, value):
        return when(col("split") == "test", value).otherwise(col(col_name))

    overrides = {
        "label": override_in_test_split("label", 1),
        "age": override_in_test_split("age", 999),
        "device": override_in_test_split("device", "fridge"),
    }
    scores_table = train_and_score(lake, labelled.withColumns(overrides))
    assert_rows(
        get_train_split(scores_table.read()),
        get_train_split(trained.table(SCORES_TABLE).read()),
    )


def test_scoring_rejects_missing_or_wrongly_typed_features(trained, labelled):
    for invalid_df in (
        labelled.drop("age"),
        labelled.withColumn("age", col("age").cast("string")),
    ):
        with pytest.raises(SchemaMismatchError, match="age"):
            score_new_rows(trained, invalid_df)


def test_audience_is_top_decile_of_non_buyers(spark, many_stripes):
    prospects = [(f"user{i:02}", 0, 0.25) for i in range(20)]
    rows = [
        *prospects,
        ("keen", 0, 0.25),
        ("keen", 0, 0.75),
        ("buyer", 1, 1.0),
        ("buyer", 0, 0.5),
        (None, 0, 1.0),
    ]
    assert_rows(
        targeting.rank_audience(
            create_df(spark, rows, "user_id string, label int, score double")
        ),
        [
            ("buyer", 2, True, 0.75, None, False),
            ("keen", 2, False, 0.5, 1, True),
            *[
                (user, 1, False, 0.25, rank, rank <= 3)
                for rank, (user, *_) in enumerate(prospects, start=2)
            ],
        ],
    )


def test_logistic_regression_matches_newtons_method(labelled):
    train_df = get_train_split(labelled).withColumn("support_chats", lit(2))
    train_pdf = train_df.toPandas()
    features = train_pdf[NUMERIC_ATTRIBUTES].astype(float)
    features = features.fillna(features.mean())
    design_matrix = np.column_stack(
        [
            np.ones(len(train_pdf)),
            ((features - features.mean()) / features.std()).fillna(0),
        ]
    )
    l2_penalty = np.diag([0] + [0.01] * 7)
    weights = np.zeros(8)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (probs - train_pdf.label.to_numpy()) / len(train_pdf)
            + l2_penalty @ weights
        )
        weights -= (
            np.linalg.solve(
                (design_matrix.T * probs * (1 - probs)) @ design_matrix / len(train_pdf)
                + l2_penalty,
                gradient,
            )
            / 2
        )
    odds_ratios = dict(collect_rows(baselines.compute_odds_ratios(train_df)))
    assert odds_ratios == pytest.approx(
        dict(zip(["intercept", *NUMERIC_ATTRIBUTES], np.exp(weights), strict=True)),
        rel=1e-6,
    )
    assert odds_ratios["support_chats"] == 1
    assert_rows(
        baselines.compute_odds_ratios(train_df.where("label = 0")).select("odds_ratio"),
        [(None,)] * 8,
    )


def test_clustering_converges_to_compact_segments(spark, sample_dir):
    shoppers_pdf = queries.shopper_segments(spark, sample_dir).toPandas()
    features = shoppers_pdf[list(targeting.CLUSTERING_FEATURES)]
    scaled_features = ((features - features.mean()) / features.std()).fillna(0)
    centroids = scaled_features.groupby(shoppers_pdf.segment_no).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4] and shoppers_pdf.user_id.is_unique
    assert (squared_distances.argmin(axis=1) == shoppers_pdf.segment_no).mean() >= 0.97
    assert (
        squared_distances[
            np.arange(len(scaled_features)), shoppers_pdf.segment_no
        ].sum()
        <= 0.7 * (scaled_features**2).to_numpy().sum()
    )


def test_clustering_handles_fewer_shoppers_than_segments(labelled):
    shoppers_df, centroids_df = targeting.segment_shoppers(
        labelled.withColumn("user_id", lit("only"))
    )
    assert_rows(shoppers_df.select("user_id", "segment_no"), [("only", 0)])
    assert_rows(centroids_df, [(0, 0.0, 0.0, 0.0, 0.0)])
